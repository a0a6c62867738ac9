"""Seed files for the dictionaries.

A seed file is a JSON document with one array per dictionary:
`process_areas` (area_name, description, sort_order), `carrier_types`
(type_code, type_name_cn, description, sort_order) and `models` (model,
type_name, black_roof). Missing text in areas and carrier types becomes ''
and a missing sort_order 0; the model map is taken as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEED_SCHEMA = (
    "process_areas array<struct<area_name: string, description: string, sort_order: int>>, "
    "carrier_types array<struct<type_code: string, type_name_cn: string, description: string, sort_order: int>>, "
    "models array<struct<model: int, type_name: string, black_roof: string>>"
)


def read_seed(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """One row per seed document, with its position kept for last-row-wins upserts."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.schema(SEED_SCHEMA).option("multiLine", True).json(paths).withColumn(
        "_file", F.input_file_name()
    )


def seed_rows(seed: DataFrame, which: str) -> DataFrame:
    """The rows of one dictionary from seed documents, with a batch_order column (file, then place)."""
    e = seed.select("_file", F.posexplode(which).alias("pos", "r"))
    rows = e.select(F.struct(F.col("_file"), F.col("pos")).alias("batch_order"), "r.*")
    if which == "process_areas":
        return rows.select(
            "area_name", F.coalesce("description", F.lit("")).alias("description"),
            F.coalesce("sort_order", F.lit(0)).alias("sort_order"), "batch_order",
        )
    if which == "carrier_types":
        return rows.select(
            "type_code", F.coalesce("type_name_cn", F.lit("")).alias("type_name_cn"),
            F.coalesce("description", F.lit("")).alias("description"),
            F.coalesce("sort_order", F.lit(0)).alias("sort_order"), "batch_order",
        )
    if which == "models":
        return rows.select("model", "type_name", "black_roof", "batch_order")
    raise ValueError(f"unknown dictionary {which!r}")


def read_dictionaries(spark: SparkSession, paths) -> dict[str, DataFrame]:
    """Areas, carrier types and the model map from seed files, each with a batch_order."""
    seed = read_seed(spark, paths)
    return {which: seed_rows(seed, which) for which in ("process_areas", "carrier_types", "models")}
