"""metaharvest: open-data catalog harvesting and analytics on Spark.

Dataset metadata recorded from CKAN-style portal APIs is cleaned, flattened
into a staging table, promoted into a nested catalog table, shaped into
search-index documents and summarised by format, author, host and country.
Every operator is a DataFrame-in / DataFrame-out function (or a Column
expression) so that Catalyst plans the whole job.
"""

__version__ = "0.1.0"
