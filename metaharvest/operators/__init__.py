"""DataFrame operators: harvest, flatten, promote, search documents, analytics."""
