"""Named analytic queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paintflow.jobs.context import Warehouse
from paintflow.operators import analytics


def vehicle_defect_totals(spark: SparkSession, tables_dir: str, vehicle_id: str | None = None) -> DataFrame:
    return analytics.vehicle_defect_totals(Warehouse(spark, tables_dir).enriched, vehicle_id)


def monthly_defect_trend(spark: SparkSession, tables_dir: str, body_type: str | None = None) -> DataFrame:
    return analytics.monthly_defect_trend(Warehouse(spark, tables_dir).enriched, body_type)


def uninspected_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.uninspected_vehicles(Warehouse(spark, tables_dir).enriched)


def latest_inspections(spark: SparkSession, tables_dir: str, body_type: str | None = None, k: int = 10) -> DataFrame:
    """The k latest inspections of a body type (default: the most inspected body type)."""
    w = Warehouse(spark, tables_dir)
    e = w.enriched
    if body_type is None:
        top = (
            e.where(F.col("has_defect_record") & F.col("body_type").isNotNull())
            .groupBy("body_type").count()
            .orderBy(F.desc("count"), "body_type").limit(1)
            .select("body_type")
        )
        body_type = top.scalar()
    return analytics.latest_inspections(e, body_type, k)


def vehicles_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return analytics.vehicles_per_area(w.profile, w.quality360)


def area_quality_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return analytics.area_quality_rollup(w.profile, w.quality360)


def vehicle_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return analytics.vehicle_quality_summary(w.profile, w.summary)


def project_vehicle_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return analytics.project_vehicle_details(w.profile, w.orders)


def missed_inspection_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.missed_inspection_vehicles(Warehouse(spark, tables_dir).profile)


def inspection_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.inspection_coverage(Warehouse(spark, tables_dir).enriched)


def repeat_inspections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.repeat_inspections(Warehouse(spark, tables_dir).enriched)


def position_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.position_status_counts(Warehouse(spark, tables_dir).overview)


def latest_abnormal_positions(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return analytics.latest_abnormal_positions(Warehouse(spark, tables_dir).abnormal, k)


def newest_bodies(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return analytics.newest_bodies(Warehouse(spark, tables_dir).registry, k)


def daily_defects_by_model(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return analytics.daily_defects_by_model(Warehouse(spark, tables_dir).detections, start, end)


def defect_station_distribution(spark: SparkSession, tables_dir: str, by: str = "model") -> DataFrame:
    return analytics.defect_station_distribution(Warehouse(spark, tables_dir).detections, by)


def compare_defects_by_tunnel_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.compare_defects_by_tunnel_cycle(Warehouse(spark, tables_dir).detections)


def compare_black_roof(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.compare_black_roof(Warehouse(spark, tables_dir).detections)


def high_defect_inspections(spark: SparkSession, tables_dir: str, z: float = 3.0) -> DataFrame:
    return analytics.high_defect_inspections(Warehouse(spark, tables_dir).detections, z)


def weekly_defect_alarms(spark: SparkSession, tables_dir: str, limit: float = 3.0) -> DataFrame:
    return analytics.weekly_defect_alarms(analytics.defect_moments(Warehouse(spark, tables_dir).detections), limit)
