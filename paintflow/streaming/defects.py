"""Defect summary maintained from the inspection and finding streams.

Both streams are mapped to one shape and unioned; each micro-batch
pre-aggregates its findings to counts per inspection and zone. Counts add to
stored rows inside the replay window (history_id at most `replay` below the
highest id already processed); findings for older inspections are not
applied. An inspection that lands again replaces the header fields of its row
and keeps the counts. Findings whose inspection has not arrived yet wait in a pending
table (also bounded by the replay window). New inspections are inserted with
their pending and current counts. Summary, pending counts, watermark and
batch id are committed together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paintflow.operators import defects
from paintflow.plans.store import TableStore
from paintflow.plans.summary_parts import (
    MAX_PARTS,
    SUMMARY_SCHEMA,
    SUMMARY_TABLE,
    clip_parts,
    read_summary_parts,
    summary_parts,
)
from paintflow.streaming.common import already_applied, run_available

PENDING = "pending_defect_counts"
PENDING_SCHEMA = "history_id bigint, " + ", ".join(f"{c} int" for c in defects.STATION_COUNTS)

_INSPECTION_FIELDS = "model int, serial_number string, date_time timestamp_ntz, color_code string, tunnel int, cycle int"


def unified_stream(inspections: DataFrame, detail: DataFrame) -> DataFrame:
    """One stream of (is_inspection, history_id, inspection fields, station, diameter)."""
    i = inspections.select(
        F.lit(True).alias("is_inspection"), "history_id", "model", "serial_number", "date_time", "color_code",
        "tunnel", "cycle", F.lit(None).cast("int").alias("station"), F.lit(None).cast("double").alias("diameter"),
    )
    d = detail.select(
        F.lit(False).alias("is_inspection"), "history_id", F.lit(None).cast("int").alias("model"),
        F.lit(None).cast("string").alias("serial_number"), F.lit(None).cast("timestamp_ntz").alias("date_time"),
        F.lit(None).cast("string").alias("color_code"), F.lit(None).cast("int").alias("tunnel"),
        F.lit(None).cast("int").alias("cycle"), "station", "diameter",
    )
    return i.unionByName(d)


def _sum_counts(frames: list) -> DataFrame:
    u = reduce(DataFrame.unionByName, frames)
    return u.groupBy("history_id").agg(*[F.sum(c).cast("int").alias(c) for c in defects.STATION_COUNTS])


def stream_defect_summary(
    spark: SparkSession,
    store: TableStore,
    inspections: DataFrame,
    detail: DataFrame,
    model_map: DataFrame,
    checkpoint: str,
    replay: int = 500,
    trigger_once: bool = True,
):
    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if already_applied(store, SUMMARY_TABLE, batch_id):
            return
        batch = batch.persist()
        try:
            meta = store.meta(SUMMARY_TABLE)
            w_id = int(meta.get("history_id") or 0)
            w_time = meta.get("date_time")
            # Findings apply to ids at most `replay` below the processed maximum;
            # `low` is the exclusive lower bound of that window.
            low = w_id - replay - 1 if w_id > 0 else w_id
            ins = batch.where("is_inspection").select("history_id", *[c.split()[0] for c in _INSPECTION_FIELDS.split(", ")])
            ins = ins.dropDuplicates(["history_id"])
            counts = defects.station_counts(batch.where(~F.col("is_inspection")).select("history_id", "station", "diameter"))
            old_pending = store.read(PENDING, PENDING_SCHEMA)
            frames = [counts] if old_pending is None else [counts, old_pending]
            pend = _sum_counts(frames).where(F.col("history_id") > low)
            parts = summary_parts(store)
            current = read_summary_parts(spark, parts)
            # Landed inspections with every count gathered so far; one that landed before keeps its counts.
            stored = current.join(ins.select("history_id"), "history_id", "left_semi").select("history_id", *defects.STATION_COUNTS)
            gathered = _sum_counts([pend, stored])
            new_rows = defects.attach_model_attributes(
                ins.join(gathered, "history_id", "left").select(
                    *defects.INSPECTION_COLUMNS, *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in defects.STATION_COUNTS]
                ).withColumn("total_defect_count", sum(F.col(c) for c in defects.STATION_COUNTS).cast("int")),
                model_map,
            )
            # Stored rows inside the replay window take their new counts.
            add = pend.select("history_id", *[F.col(c).alias(f"_a_{c}") for c in defects.STATION_COUNTS])
            upd = current.join(add, "history_id", "inner").join(ins.select("history_id"), "history_id", "left_anti")
            upd = upd.select(
                *[
                    (F.col(c) + F.col(f"_a_{c}")).cast("int").alias(c) if c in defects.STATION_COUNTS else F.col(c)
                    for c in defects.SUMMARY_COLUMNS
                    if c != "total_defect_count"
                ]
            ).withColumn("total_defect_count", sum(F.col(c) for c in defects.STATION_COUNTS).cast("int"))
            changed = new_rows.unionByName(upd.select(*defects.SUMMARY_COLUMNS))
            late = ins.where(F.col("history_id") <= low).limit(1).count() > 0
            if late or not parts or len(parts) >= MAX_PARTS:
                # Compaction (or inspections older than the window): one part for the whole table.
                path = store.stage(SUMMARY_TABLE, defects.upsert_summary(current, changed))
                parts = [{"path": path, "lo": None, "hi": None}]
            else:
                # Only the window above `low` changes: write it as a new part.
                window = defects.upsert_summary(current.where(F.col("history_id") > low), changed)
                path = store.stage(SUMMARY_TABLE, window)
                parts = clip_parts(parts, low) + [{"path": path, "lo": low, "hi": None}]
            summary = read_summary_parts(spark, parts)
            placed = summary.select("history_id")
            top = ins.agg(F.max("history_id").alias("h"), F.max_by("date_time", "history_id").alias("t")).first()
            if top.h is not None and top.h > w_id:
                w_id, w_time = int(top.h), top.t
            still = pend.join(placed, "history_id", "left_anti").where(F.col("history_id") >= (w_id - replay if w_id > 0 else 0))
            m = {"history_id": w_id, "date_time": w_time, "batch_id": batch_id, "parts": parts}
            staged = {SUMMARY_TABLE: path, PENDING: store.stage(PENDING, still)}
            store.commit(staged, {SUMMARY_TABLE: m, PENDING: m})
        finally:
            batch.unpersist()

    return run_available(unified_stream(inspections, detail), apply_batch, checkpoint, trigger_once)


__all__ = ["stream_defect_summary", "unified_stream", "SUMMARY_SCHEMA"]
