"""Continuous position tracking from the conveyor message stream.

The latest messages per position are a streaming aggregate, kept in Spark's state store. After
each micro-batch it hands on the positions and codes that the batch told of; only these
rows are appended to the stored tables, so a micro-batch's cost follows its messages and not the table.
A position's newest row is its current one. Rejected messages have a query of their own,
as they need no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paintflow.operators import position_state
from paintflow.operators import tracking as trk
from paintflow.plans.maintenance import CODE_COLUMNS, QUARANTINE, code_rows, current_table, unseen_rejects
from paintflow.plans.store import TableStore
from paintflow.streaming.common import already_applied, run_available

POSITIONS = "positions"
NEW_CODES = "vehicle_codes"
REJECTED = QUARANTINE


def track_positions_stream(
    spark: SparkSession,
    store: TableStore,
    messages: DataFrame,
    positions: DataFrame,
    routes: DataFrame,
    codes: DataFrame,
    checkpoint: str,
    trigger_once: bool = True,
    by_event_time: bool = False,
):
    """Apply the message stream to the position table; returns the streaming query.

    By event time, late messages never overwrite newer ones (see `position_state`).
    """
    if by_event_time:
        positions = positions.withColumns({c: F.col("vehicle_updated_at") for c in position_state.TIME_COLUMNS if c not in positions.columns})
    routed = trk.routed_messages(messages, routes)
    latest = position_state.latest_facts(position_state.applied_facts(routed, positions, by_event_time))
    if store.exists(POSITIONS):
        # Earlier runs left a part for each micro-batch; start again from one.
        store.publish({POSITIONS: _newest(store)}, {POSITIONS: store.meta(POSITIONS)})
    else:
        store.publish({POSITIONS: positions.withColumn("batch_id", F.lit(-1).cast("bigint")), NEW_CODES: codes.select(*CODE_COLUMNS)})

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        if already_applied(store, POSITIONS, batch_id):
            return
        batch.persist()
        try:
            # The state holds all messages so far, so it applies to the start table.
            told = position_state.apply_latest(positions, batch, by_event_time, only_told=True)
            dictionary = store.read(NEW_CODES)
            new = trk.unknown_codes(batch.where("kind <> 'position'").select("kind", F.col("key").alias("code"), "first_seen"), dictionary)
            # New codes are stamped with the micro-batch's latest landing time, not the clock.
            stamp = batch.agg(F.max("last_seen")).scalar()
            tables = {POSITIONS: told.withColumn("batch_id", F.lit(batch_id).cast("bigint"))}
            if not new.isEmpty():
                tables[NEW_CODES] = code_rows(new, dictionary, stamp)
            store.publish(tables, dict.fromkeys(tables, {"batch_id": batch_id}), dict.fromkeys(tables, "append"))
        finally:
            batch.unpersist()

    return run_available(latest, write_changes, checkpoint, trigger_once, output_mode="update")


def quarantine_stream(
    store: TableStore, messages: DataFrame, positions: DataFrame, routes: DataFrame, checkpoint: str, trigger_once: bool = True
):
    """Append the stream's rejected messages to the quarantine, each once; returns the streaming query."""

    def append(batch: DataFrame, batch_id: int) -> None:
        if not already_applied(store, REJECTED, batch_id):
            rejected = unseen_rejects(store, trk.rejected_messages(batch, routes, positions))
            store.publish({REJECTED: rejected}, {REJECTED: {"batch_id": batch_id}}, {REJECTED: "append" if store.exists(REJECTED) else "full"})

    return run_available(messages, append, checkpoint, trigger_once)


def _newest(store: TableStore) -> DataFrame:
    rows = store.read(POSITIONS)
    return rows.groupBy("id").agg(F.max_by(F.struct("*"), "batch_id").alias("row")).select("row.*")


def current_positions(store: TableStore, start: DataFrame) -> DataFrame:
    """The tracked position table, or the start table before any micro-batch."""
    return _newest(store).drop("batch_id") if store.exists(POSITIONS) else start
