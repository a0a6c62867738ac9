"""Streaming readers for landed tables.

A landed table is a folder of Parquet files (or one file) that only grows.
The file source tracks which files it has read in the query's checkpoint, so
a restarted query neither loses nor re-reads a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paintflow.sources.tables import SCHEMAS, table_path


def landed_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files landed at `path` (a folder, or one file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # A glob path lets the same call watch a folder or a single landed file
    # (the file source needs a folder unless the path is a pattern).
    glob = path.rstrip("/")
    if not any(ch in glob for ch in "*?[{"):
        glob = glob[:-1] + f"[{glob[-1]}]"
    return reader.parquet(glob)


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over one source table of a tables folder, with its declared schema."""
    return landed_stream(spark, table_path(tables_dir, name), SCHEMAS[name], max_files_per_trigger)


def read_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The conveyor messages landed at `path`, as an unbounded stream in the envelope schema."""
    return landed_stream(spark, path, SCHEMAS["tag_messages"], max_files_per_trigger)
