"""Named queries that run the streaming jobs over the landed tables.

Each call uses a new store and checkpoint folder under the shared work
folder, processes everything landed (an available-now trigger) and returns
what the job stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paintflow.jobs.tracking import Tracking
from paintflow.plans.defect_refresh import stored_summary
from paintflow.plans.registry_refresh import stored_registry
from paintflow.plans.store import TableStore, fresh_root
from paintflow.sources.streams import table_stream
from paintflow.sources.tables import SCHEMAS
from paintflow.streaming import defects as sdef
from paintflow.streaming import positions as spos
from paintflow.streaming import registry as sreg
from paintflow.streaming import tag_log as slog


def track_positions_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, by_event_time: bool = False) -> DataFrame:
    """The position table after the message stream has been applied; rejected messages go to the quarantine."""
    t = Tracking(spark, tables_dir)
    store = TableStore.create(spark, "positions")
    messages = table_stream(spark, tables_dir, "tag_messages", max_files_per_trigger)
    spos.track_positions_stream(spark, store, messages, t.positions, t.routes, t.codes, f"{store.root}/_checkpoint", by_event_time=by_event_time)
    spos.quarantine_stream(store, messages, t.positions, t.routes, f"{store.root}/_rejects_checkpoint")
    return spos.current_positions(store, t.positions)


def archive_tag_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tag log after archiving every landed message."""
    root = fresh_root(spark, "tag_log")
    messages = table_stream(spark, tables_dir, "tag_messages")
    slog.archive_tag_log(messages, f"{root}/log", f"{root}/_checkpoint")
    return slog.read_tag_log(spark, f"{root}/log")


def stream_carbody_registry(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The registry folded from the station-pass stream (without the load stamp)."""
    t = Tracking(spark, tables_dir, as_of)
    store = TableStore.create(spark, "registry_stream")
    passes = table_stream(spark, tables_dir, "station_passes")
    sreg.stream_carbody_registry(spark, store, passes, t.orders, t.as_of, f"{store.root}/_checkpoint")
    return stored_registry(store).drop("etl_loaded_at")


def stream_defect_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The defect summary maintained from the inspection and finding streams."""
    t = Tracking(spark, tables_dir)
    store = TableStore.create(spark, "defects_stream")
    ins = table_stream(spark, tables_dir, "inspections")
    det = table_stream(spark, tables_dir, "inspection_defects")
    sdef.stream_defect_summary(spark, store, ins, det, t.model_map, f"{store.root}/_checkpoint")
    return stored_summary(store)


__all__ = ["track_positions_stream", "archive_tag_log", "stream_carbody_registry", "stream_defect_summary", "SCHEMAS"]
