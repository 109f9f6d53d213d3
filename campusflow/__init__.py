"""campusflow: batch and streaming analytics for an online-course site, built on Spark.

The package is a set of DataFrame -> DataFrame transforms plus the jobs that wire them to
tables, files, databases and streams:

- ``functions``: column expressions (token splitting, strict number parsing, JSON click events,
  zone-explicit time formatting, quoted CSV rendering).
- ``sources`` and ``sinks``: readers and writers for text, CSV, JSON, Parquet, JDBC and catalog
  tables, and the file table of a landing area.
- ``operators``: relational building blocks (flagged joins, one-match lookups, snapshot
  expansion, first row per group, top-k, hierarchy flattening).
- ``plans``: the jobs themselves, one function per report, each taking ``(spark, folder)``.
- ``streaming``: restart-safe running totals and word counts on Structured Streaming.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
