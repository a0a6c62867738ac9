"""Device configuration files as shipped: one JSON document per file.

A document holds `config`, a map from PLC name to its device list, plus
`description`, `version`, `lastModified` and `metadata.totalDevices`. The
reader turns documents into the `device_files` table shape (config as an
ordered array of (plc, devices) entries), so every device operator works on
either form. Map entries keep the order of the document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paintflow.sources.tables import DEVICE_STRUCT

DEVICE_JSON_SCHEMA = (
    f"description string, version string, lastModified string, config map<string, array<{DEVICE_STRUCT}>>, "
    "metadata struct<totalDevices: int, deviceTypes: array<string>>"
)


def read_device_files(spark: SparkSession, paths) -> DataFrame:
    """Device JSON documents -> device_files rows; file_id numbers the files by path."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    docs = spark.read.schema(DEVICE_JSON_SCHEMA).option("multiLine", True).json(paths)
    docs = docs.withColumn("file_name", F.input_file_name())
    # Files are few (one per PLC group), so numbering them in path order is cheap.
    numbered = docs.withColumn("file_id", F.row_number().over(Window.orderBy("file_name")).cast("bigint"))
    entries = F.transform(
        F.map_entries("config"), lambda e: F.struct(e["key"].alias("plc"), e["value"].alias("devices"))
    )
    return numbered.select(
        "file_id", "file_name", "description", "version", F.col("lastModified").alias("last_modified"),
        entries.alias("config"), "metadata",
    )
