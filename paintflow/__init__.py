"""Paint-shop analytics on Spark.

Conveyor tag messages become the current state of every conveyor position,
read/write-station passes fold into a one-row-per-body registry, paint
inspections are summarized per inspection, and the three are joined into
facts, marts, trend queries and data-quality checks. Everything is expressed
with DataFrames, Spark SQL and Structured Streaming.

Layout:
  sources/    table readers with declared schemas, device-file flattening, message streams
  functions/  reusable column expressions (tag normalization, flags, shop time)
  operators/  pure DataFrame -> DataFrame operators, grouped by subject
  plans/      jobs with side effects: versioned tables, watermarks, run logs, refreshes
  streaming/  Structured Streaming jobs (position tracking, tag log, incremental refreshes)
  jobs/       one function per named query, taking (spark, tables_dir)
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
