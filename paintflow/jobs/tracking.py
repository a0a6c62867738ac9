"""Named queries over the conveyor messages and the position table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paintflow.jobs.context import Warehouse
from paintflow.plans import maintenance
from paintflow.plans.store import TableStore
from paintflow.operators import devices as dev
from paintflow.operators import tracking as trk


class Tracking(Warehouse):
    """Message-side derivations on top of the warehouse sources."""

    @property
    def raw(self) -> DataFrame:
        return self.table("tag_messages")

    @cached_property
    def slice_width(self) -> int:
        """Range of seq numbers for computations that follow the order of arrival."""
        return trk.slice_width(self.raw)

    @cached_property
    def stays(self) -> DataFrame:
        """Every stay of a vehicle on a position."""
        return trk.position_stays(self.applied_telegrams, self.slice_width)

    @cached_property
    def devices(self) -> DataFrame:
        return dev.read_devices(self.table("device_files"))

    @cached_property
    def current(self) -> DataFrame:
        return dev.current_devices(self.devices)

    @cached_property
    def routes(self) -> DataFrame:
        return trk.tag_routes(dev.carrier_tag_present(self.current))

    def routed(self, dedupe: bool = False) -> DataFrame:
        return trk.routed_messages(self.raw, self.routes, dedupe=dedupe)

    @cached_property
    def applied_telegrams(self) -> DataFrame:
        """Valid telegrams of known positions, one row per message."""
        return trk.applied_telegrams(self.routed(dedupe=True), self.positions)


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trk.decode_messages(Tracking(spark, tables_dir).raw)


def normalize_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trk.normalize_tags(trk.decode_messages(Tracking(spark, tables_dir).raw, dedupe=False))


def tag_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tracking(spark, tables_dir).routes


def route_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tracking(spark, tables_dir).routed(dedupe=True)


def decode_body_telegrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trk.decode_body_telegrams(Tracking(spark, tables_dir).routed(dedupe=True))


def resolve_update_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trk.resolve_update_time(Tracking(spark, tables_dir).routed(dedupe=True))


def apply_body_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tracking(spark, tables_dir)
    return trk.apply_body_updates(t.positions, t.routed())


def apply_carrier_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tracking(spark, tables_dir)
    return trk.apply_carrier_updates(t.positions, t.routed())


def track_positions_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed messages applied to the position table in one run.

    Writes the position table, the new codes and the quarantine to a new store
    and returns the stored position table.
    """
    t = Tracking(spark, tables_dir)
    store = TableStore.create(spark, "positions_batch")
    return maintenance.apply_messages(spark, store, t.raw, t.positions, t.routes, t.codes, t.as_of)


def track_positions_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed messages applied to the position table by event time, so late ones overwrite nothing newer."""
    t = Tracking(spark, tables_dir)
    store = TableStore.create(spark, "positions_event_time")
    return maintenance.apply_messages(spark, store, t.raw, t.positions, t.routes, t.codes, t.as_of, by_event_time=True)


def discover_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes first seen in applied telegrams, appended to the code dictionary of a new store."""
    t = Tracking(spark, tables_dir)
    tel = trk.applied_telegrams(t.routed(), t.positions)
    new = trk.discover_codes(tel, t.codes)
    return maintenance.append_codes(spark, TableStore.create(spark, "codes"), t.codes, new, t.as_of)


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that change no position, written to the quarantine table of a new store."""
    t = Tracking(spark, tables_dir)
    rejected = trk.rejected_messages(t.raw, t.routes, t.positions)
    return maintenance.quarantine(spark, TableStore.create(spark, "quarantine"), rejected)


def find_position(spark: SparkSession, tables_dir: str, tag: str | None = None, rb_index: str | None = None) -> DataFrame:
    """One position by tag or by roller-bed index (default: the first position's rb_index)."""
    t = Tracking(spark, tables_dir)
    if tag is None and rb_index is None:
        first = t.positions.orderBy("id").limit(1).select("rb_index")
        return t.positions.where(F.col("rb_index") == first.scalar()).orderBy("id").limit(1)
    return trk.find_position(t.positions, tag, rb_index)


def list_positions(spark: SparkSession, tables_dir: str, plc: str | None = None) -> DataFrame:
    return trk.list_positions(Tracking(spark, tables_dir).positions, plc)


def occupied_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trk.occupied_positions(Tracking(spark, tables_dir).positions)


def empty_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trk.empty_positions(Tracking(spark, tables_dir).positions)


def occupancy_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trk.occupancy_stats(Tracking(spark, tables_dir).positions)


def position_dwell_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tracking(spark, tables_dir)
    return trk.position_dwell_times(t.applied_telegrams, t.slice_width)


def position_at_inspection(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tracking(spark, tables_dir)
    return trk.position_at_inspection(t.detections, t.applied_telegrams, t.positions)


def carrier_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tracking(spark, tables_dir)
    return trk.carrier_changes(t.routed(dedupe=True), t.positions, t.slice_width)
