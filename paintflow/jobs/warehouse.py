"""Named queries for the warehouse facts, dimensions and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paintflow.jobs.context import Warehouse
from paintflow.plans import maintenance
from paintflow.plans.store import TableStore
from paintflow.operators import warehouse


def fct_position_current_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse(spark, tables_dir).all_positions


def classify_vehicles(spark: SparkSession, tables_dir: str, prefix: str = warehouse.PRODUCT_PREFIX) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return warehouse.classify_vehicles(w.positions, w.orders, prefix)


def fct_vehicle_position_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse(spark, tables_dir).tracking


def fct_abnormal_vehicle_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse(spark, tables_dir).abnormal


def fct_vehicle_defect_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse(spark, tables_dir).detections


def fct_vehicle_defect_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse(spark, tables_dir).enriched


def dim_process_area(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return Warehouse(spark, tables_dir, as_of).dim_area


def latest_defect_per_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse(spark, tables_dir).latest_defect


def vehicle_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return warehouse.vehicle_universe(w.tracking, w.latest_defect, w.registry)


def dim_vehicle_profile(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return Warehouse(spark, tables_dir, as_of).profile


def mart_vehicle_quality_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse(spark, tables_dir).quality360


def mart_abnormal_vehicle_current(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return Warehouse(spark, tables_dir, as_of).abnormal_mart


def mart_position_current_overview(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return Warehouse(spark, tables_dir, as_of).overview


def source_watermarks(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Freshness marks, upserted into the watermark table of a new store."""
    w = Warehouse(spark, tables_dir, as_of)
    return maintenance.upsert_watermarks(spark, TableStore.create(spark, "watermarks"), w.watermarks)
