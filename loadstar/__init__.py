"""loadstar: load, merge and reconcile tables at scale with Spark.

The package turns the chores of a database loading library (bulk inserts,
keyed upserts, CSV ingest, resumable loads, statement audits, error triage)
into DataFrame jobs that partition, shuffle and publish like any other Spark
work.

Layout:

- ``sources``: readers for lake tables, object listings, CSV objects, SQL.
- ``functions``: column expressions shared by the jobs (number parsing,
  rounding to cents, normalisation, statement and error rules).
- ``operators``: DataFrame-to-DataFrame building blocks (upsert, validation,
  chunking, reconciliation, classification).
- ``sinks``: writers that publish tables atomically and write objects.
- ``plans``: the named jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
