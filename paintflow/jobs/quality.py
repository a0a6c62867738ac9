"""Named data-quality queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paintflow.jobs.context import Warehouse
from paintflow.operators import quality

SOURCE_TABLES = (
    "tag_messages", "device_files", "rb_positions", "station_passes", "inspections", "inspection_defects",
    "project_orders", "model_attributes", "process_areas", "carrier_types", "vehicle_codes",
)


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return quality.table_row_counts({name: w.table(name) for name in SOURCE_TABLES})


def attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.attribute_conflicts(Warehouse(spark, tables_dir).enriched)


def registry_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.registry_violations(Warehouse(spark, tables_dir).registry)


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return quality.warehouse_duplicate_keys(w.passes, w.orders, w.positions, w.inspections)


def mds_fill_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.mds_fill_rates(Warehouse(spark, tables_dir).registry)


def reconcile_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return quality.reconcile_detections(w.detections, w.enriched)
