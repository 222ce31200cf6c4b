"""Page-view time series and hyperlink graphs on Spark.

The package turns hourly page-view dumps, converted JSON view records and
page/link snapshots into keyed tables (hourly and daily views, adjacency
lists, two-hop link graphs) and answers lookups and analytics over them.
Every operator is a function from DataFrames to DataFrames built on Spark's
built-in column functions, so Catalyst prunes columns, pushes filters into
the Parquet scan and keeps the work inside whole-stage code generation.

Layout:

* ``functions`` -- column expressions (title normalisation, count parsing,
  time keys).
* ``sources`` -- readers for the raw tables, gzip dumps, JSON Lines, CSV and
  SQL snapshot dumps, and bucket listings.
* ``operators`` -- table-level transformations (ingest, views, graph,
  graph algorithms, lookups, approximate statistics, models).
* ``sinks`` -- keyed table writers, partition replacement and upserts.
* ``plans`` -- end-to-end jobs of ``(spark, root)`` that read the raw tables
  under ``root`` and return their result.
* ``streaming`` -- Structured Streaming jobs that keep tables current.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
