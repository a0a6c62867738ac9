"""Named queries over station passes and the body registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paintflow.jobs.context import Warehouse
from paintflow.operators import registry


def summarize_station_passes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.summarize_station_passes(Warehouse(spark, tables_dir).passes)


def latest_mds_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.latest_mds_attributes(Warehouse(spark, tables_dir).passes)


def latest_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.latest_checkpoint(Warehouse(spark, tables_dir).passes)


def rebuild_carbody_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse(spark, tables_dir).registry


def stranded_bodies(spark: SparkSession, tables_dir: str, as_of=None, hours: float = 24) -> DataFrame:
    """Bodies idle at a checkpoint for `hours` or more (as_of default: the newest pass)."""
    w = Warehouse(spark, tables_dir)
    at = as_of if as_of is not None else w.passes.agg(F.max("date_evt")).scalar()
    return registry.stranded_bodies(w.registry, at, hours)


def station_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.station_throughput(Warehouse(spark, tables_dir).passes)


def station_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The routes that bodies take between read/write stations."""
    return registry.station_transitions(Warehouse(spark, tables_dir).passes)
