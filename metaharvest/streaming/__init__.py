"""Structured Streaming jobs over the landing tables read as append-only streams."""
