"""Named queries that run the stored refresh jobs.

Each call starts from an empty store in a new folder under the shared work
folder (spark.checkpoint.dir), runs the job there and returns what it stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paintflow.jobs.context import Warehouse
from paintflow.plans import audit, catalog, defect_refresh, registry_refresh, warehouse_refresh
from paintflow.plans.store import TableStore


def _store(spark: SparkSession, name: str) -> TableStore:
    return TableStore.create(spark, name)


def refresh_defect_summary(spark: SparkSession, tables_dir: str, replay: int = 500, batch_size: int | None = None) -> DataFrame:
    """The stored defect summary after refreshing from an empty target until nothing is new."""
    w = Warehouse(spark, tables_dir)
    store = _store(spark, "defect_summary")
    return defect_refresh.refresh_defect_summary(spark, store, w.inspections, w.detail, w.model_map, replay, batch_size)


def sync_station_passes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pass copy after syncing from an empty copy."""
    w = Warehouse(spark, tables_dir)
    return registry_refresh.sync_station_passes(spark, _store(spark, "passes"), w.passes)


def reload_station_passes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pass copy after a full reload."""
    w = Warehouse(spark, tables_dir)
    return registry_refresh.reload_station_passes(spark, _store(spark, "passes"), w.passes)


def refresh_carbody_registry(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The stored registry after one refresh from an empty registry."""
    w = Warehouse(spark, tables_dir, as_of)
    return registry_refresh.refresh_carbody_registry(spark, _store(spark, "registry"), w.passes, w.orders, w.as_of)


def refresh_warehouse(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Row counts of every table one warehouse refresh published."""
    w = Warehouse(spark, tables_dir, as_of)
    return warehouse_refresh.refresh_warehouse(spark, _store(spark, "warehouse"), w.table, w.as_of)


def publish_warehouse(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Refreshes the warehouse, makes its tables readable by name in SQL and returns their data dictionary."""
    w = Warehouse(spark, tables_dir, as_of)
    store = _store(spark, "published")
    written = warehouse_refresh.refresh_warehouse(spark, store, w.table, w.as_of)
    names = sorted(row.table_name for row in written.collect())
    catalog.publish_names(spark, store, names)
    return catalog.data_dictionary(spark, names)


def refresh_cycle(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Status of each step of one scheduled cycle."""
    w = Warehouse(spark, tables_dir, as_of)
    return warehouse_refresh.refresh_cycle(spark, _store(spark, "cycle"), w.table, w.as_of)


def refresh_audit(spark: SparkSession, tables_dir: str, job: str | None = None, k: int = 5) -> DataFrame:
    """Run log after a registry refresh and a batched defect-summary refresh: latest k runs per job."""
    w = Warehouse(spark, tables_dir)
    store = _store(spark, "audit")
    registry_refresh.refresh_carbody_registry(spark, store, w.passes, w.orders, w.as_of)
    defect_refresh.refresh_defect_summary(spark, store, w.inspections, w.detail, w.model_map, batch_size=2000)
    return audit.refresh_audit(audit.read_run_log(spark, store.root), job, k)
