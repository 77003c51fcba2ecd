"""entityflow: metadata-driven extraction, reshaping and replication of CRM entity data on Spark.

The package turns landed service responses, metadata documents, key files, change
scripts and change files into DataFrames, and keeps typed replica tables current.

Layout:

- ``sources``: readers for the landed tables (metadata documents, response pages,
  decoded records, key files, change scripts, link requests, write responses).
- ``functions``: column-level building blocks (text cleaning, value classification,
  type conversion, JSON command parsing).
- ``operators``: DataFrame-to-DataFrame operators (filters, projections, numbering,
  joins to the catalog, change replay, replica maintenance, link sets).
- ``plans``: end-to-end jobs with their parameters, each a function of
  ``(spark, tables_dir)``; sinks (CSV, key files, replica snapshots) live here.
- ``streaming``: Structured Streaming jobs that keep decoded pages and replicas current.
"""

__version__ = "0.1.0"
