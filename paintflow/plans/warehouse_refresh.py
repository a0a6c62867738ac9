"""Full warehouse refresh and the scheduled cycle.

`refresh_warehouse` first reloads the source copies (positions, orders,
dictionaries, defect summary) as staged parts and reads every fact from those
copies, so all tables derive from one snapshot even while the sources keep
changing. The registry is refreshed (and committed) before the facts. All
facts, dimensions and marts are then staged and committed with a single log
append: readers see either the previous set or the new one. Column and table
descriptions travel with the data (column comments in the Parquet schema,
table descriptions in the commit metadata).
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from paintflow.jobs.context import Warehouse
from paintflow.operators.defects import defect_summary
from paintflow.plans import defect_refresh, registry_refresh, summary_parts
from paintflow.plans.audit import Run
from paintflow.plans.descriptions import COLUMN_DESCRIPTIONS, TABLE_DESCRIPTIONS
from paintflow.plans.store import TableStore, with_comments
from paintflow.sources.increments import read_snapshot
from paintflow.sources.tables import SCHEMAS

#: Gives a source table by name: from a folder (`tables.folder_source`), a catalog or a remote database.
Source = Callable[[str], DataFrame]

ODS_TABLES = ("rb_positions", "project_orders", "vehicle_codes", "process_areas", "carrier_types", "model_attributes")


def with_descriptions(df: DataFrame) -> DataFrame:
    return with_comments(df, COLUMN_DESCRIPTIONS)


class _Snapshot(Warehouse):
    """A warehouse whose source tables are the staged copies of one refresh."""

    def __init__(self, spark, paths: dict[str, str], summary: DataFrame, registry: DataFrame, as_of):
        super().__init__(spark, "", as_of)
        self._paths = paths
        self._summary = summary
        self._registry = registry

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._paths[name])

    @property
    def summary(self) -> DataFrame:
        return self._summary

    @property
    def inspections(self) -> DataFrame:
        # Freshness marks read the summary copy, which carries history_id and date_time.
        return self._summary

    @property
    def registry(self) -> DataFrame:
        return self._registry


def _stage_all(store: TableStore, frames: dict[str, DataFrame], threads: int = 4) -> dict[str, tuple[str, int]]:
    """Stage independent tables with concurrent Spark jobs."""
    with ThreadPoolExecutor(max_workers=threads) as pool:
        futures = {name: pool.submit(store.stage_counted, name, df) for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}


def refresh_warehouse(spark: SparkSession, store: TableStore, source: Source, as_of) -> DataFrame:
    """Reload source copies, refresh the registry, then publish every fact and mart at once."""
    with Run(spark, store.root, "refresh_warehouse") as run:
        src = {f"ods_{name}": read_snapshot(source(name), SCHEMAS[name]) for name in ODS_TABLES}
        if store.exists(summary_parts.SUMMARY_TABLE):
            summary = defect_refresh.stored_summary(store)
        else:
            summary = defect_summary(source("inspections"), source("inspection_defects"), source("model_attributes"))
        # The summary takes longest, so it starts first.
        staged = {name: path for name, (path, _) in _stage_all(store, {"ods_defect_summary": summary, **src}).items()}
        paths = {name: staged[f"ods_{name}"] for name in ODS_TABLES}
        orders = spark.read.schema(SCHEMAS["project_orders"]).parquet(paths["project_orders"])
        reg = registry_refresh.refresh_carbody_registry(spark, store, source("station_passes"), orders, as_of)
        summary = spark.read.schema(summary_parts.SUMMARY_SCHEMA).parquet(staged["ods_defect_summary"])
        reg_snapshot = reg.drop("etl_loaded_at")
        w = _Snapshot(spark, paths, summary, reg_snapshot, as_of)
        # Staged in dependency waves; each later wave reads the staged copies of
        # the earlier ones, so no fact is computed twice and lineage stays short.
        # Tables of one wave are independent and are written by concurrent jobs.
        waves = [
            [("rebuild_carbody_registry", None), ("fct_position_current_all", "all_positions"),
             ("fct_vehicle_defect_detection", "detections"), ("dim_process_area", "dim_area"),
             ("source_watermarks", "watermarks")],
            [("fct_vehicle_position_current", "tracking"), ("fct_abnormal_vehicle_current", "abnormal"),
             ("fct_vehicle_defect_enriched", "enriched")],
            [("dim_vehicle_profile", "profile"), ("mart_vehicle_quality_360", "quality360"),
             ("mart_abnormal_vehicle_current", "abnormal_mart"), ("mart_position_current_overview", "overview")],
        ]
        outputs = []
        counts = {}
        for wave in waves:
            frames = {name: (reg_snapshot if attr is None else getattr(w, attr)) for name, attr in wave}
            written = _stage_all(store, {name: with_descriptions(df) for name, df in frames.items()})
            for name, attr in wave:
                staged[name], counts[name] = written[name]
                if attr is not None:
                    setattr(w, attr, spark.read.parquet(staged[name]))
                outputs.append(name)
        meta = {name: {"description": TABLE_DESCRIPTIONS.get(name, ""), "row_count": counts[name]} for name in outputs}
        store.commit(staged, meta)
        run.set(upserted_count=sum(counts.values()), message="published " + ", ".join(outputs))
    rows = [(name, int(c)) for name, c in counts.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def refresh_cycle(spark: SparkSession, store: TableStore, source: Source, as_of) -> DataFrame:
    """Pass sync and registry, defect summary, then warehouse refresh; a failure skips the rest.

    Meant to be started every few minutes by the caller's scheduler or a
    streaming trigger. Returns one row per step with its status.
    """
    steps = []
    plan = [
        ("refresh_carbody_registry", lambda: registry_refresh.refresh_carbody_registry(spark, store, source("station_passes"), source("project_orders"), as_of)),
        ("refresh_defect_summary", lambda: defect_refresh.refresh_defect_summary(spark, store, source("inspections"), source("inspection_defects"), source("model_attributes"))),
        ("refresh_warehouse", lambda: refresh_warehouse(spark, store, source, as_of)),
    ]
    failed = False
    for name, step in plan:
        if failed:
            steps.append((name, "skipped", ""))
            continue
        try:
            step()
            steps.append((name, "success", ""))
        except Exception as e:
            failed = True
            steps.append((name, "failed", f"{type(e).__name__}: {e}"))
    return spark.createDataFrame(steps, "step string, status string, message string")
