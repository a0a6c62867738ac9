"""Named queries that follow positions and vehicles over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paintflow.jobs.tracking import Tracking
from paintflow.operators import history
from paintflow.plans import maintenance
from paintflow.plans.store import TableStore


def position_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of each position with its validity interval, written as a fact table of a new store."""
    t = Tracking(spark, tables_dir)
    states = history.position_history(t.routed(dedupe=True), t.positions, t.slice_width)
    return maintenance.write_table(spark, TableStore.create(spark, "history"), "fct_position_history", states, "position_history")


def area_dwell_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tracking(spark, tables_dir)
    return history.area_dwell_summary(t.stays, t.positions)


def inspection_station_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tracking(spark, tables_dir)
    return history.inspection_station_gap(t.detections, t.passes)


def defects_by_station_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tracking(spark, tables_dir)
    return history.defects_by_station_shift(t.detections, t.passes)


def pre_inspection_features(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    t = Tracking(spark, tables_dir)
    return history.pre_inspection_features(t.detections, t.passes, t.stays, hours)


def vehicle_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tracking(spark, tables_dir)
    return history.vehicle_timeline(t.passes, t.stays, t.detections)
