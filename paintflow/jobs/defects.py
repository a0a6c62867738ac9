"""Named queries over the defect summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paintflow.jobs.context import Warehouse
from paintflow.plans import maintenance
from paintflow.plans.store import TableStore
from paintflow.operators import defects


def summarize_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect counts per inspection at each body zone and in total."""
    w = Warehouse(spark, tables_dir)
    return defects.summarize_defects(w.inspections, w.detail)


def attach_model_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The defect summary: zone counts plus model type name and black-roof label."""
    return Warehouse(spark, tables_dir).summary


def select_candidates(spark: SparkSession, tables_dir: str, watermark: int = 0, replay: int = 500, batch_size: int = 2000) -> DataFrame:
    """Ids one refresh batch recomputes, for a stored watermark (0 when there is none)."""
    w = Warehouse(spark, tables_dir)
    return defects.select_candidates(w.inspections, watermark, replay, batch_size)


def retain_last_rows(spark: SparkSession, tables_dir: str, n: int = 60000) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return defects.retain_last_rows(w.summary, n, w.inspections)


def _latest_inspection_time(w: Warehouse):
    return w.inspections.agg(F.max("date_time")).scalar()


def retain_last_months(spark: SparkSession, tables_dir: str, as_of=None, months: int = 3) -> DataFrame:
    """Rows no older than `months` calendar months before as_of (default: the newest inspection)."""
    w = Warehouse(spark, tables_dir)
    return defects.retain_last_months(w.summary, as_of if as_of is not None else _latest_inspection_time(w), months)


def apply_retention(spark: SparkSession, tables_dir: str, mode: str = "off", n: int = 60000, months: int = 3, as_of=None) -> DataFrame:
    """Rows kept by the retention policy, written with a before/deleted/after report."""
    w = Warehouse(spark, tables_dir)
    at = as_of if as_of is not None else _latest_inspection_time(w)
    return maintenance.retain(spark, TableStore.create(spark, "retention"), w.summary, mode, n, months, at)


def summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return defects.summary_stats(Warehouse(spark, tables_dir).summary)


def defect_type_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return defects.defect_type_breakdown(w.inspections, w.detail)


def defect_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places on the body map where findings pile up, per model and zone."""
    w = Warehouse(spark, tables_dir)
    return defects.defect_hotspots(w.inspections, w.detail)
