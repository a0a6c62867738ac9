"""Stored versions of the table-maintenance jobs.

Each function computes its result with the operators, writes the affected
tables to a `TableStore` in one commit (so readers never see half of a
change) and appends a run-log row.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paintflow.operators import defects, devices, position_state, tracking
from paintflow.plans.audit import Run
from paintflow.plans.store import TableStore, work_root

POSITIONS = "rb_positions"
CODES = "vehicle_codes"
QUARANTINE = "rejected_messages"
WATERMARKS = "refresh_watermark"
CODE_COLUMNS = ["id", "kind", "code", "name", "description", "is_defined", "first_seen", "created_at", "updated_at"]


def current_table(store: TableStore, name: str, start: DataFrame) -> DataFrame:
    """The stored table, or `start` before the store holds one."""
    df = store.read(name)
    return df if df is not None else start


def numbered(df: DataFrame, order: list[str]) -> DataFrame:
    """`df` with `number`, which counts its rows from 1 in the given order without gaps.

    Each partition counts its own rows; only the partitions' sizes are added up. The sorted rows are
    kept in the shared folder, so a lost executor can't change their order.
    """
    work_root(df.sparkSession)
    rows = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    part = F.spark_partition_id()
    sizes = dict(rows.groupBy(part.alias("part")).count().collect())
    before = list(accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)), initial=0))
    in_part = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return rows.withColumn("number", F.element_at(F.lit(before), part + 1) + in_part + 1)


def code_rows(new: DataFrame, codes: DataFrame, as_of) -> DataFrame:
    """Discovered codes in the dictionary's shape, with ids above the current maximum."""
    max_id = codes.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    at = F.lit(as_of).cast("timestamp")
    return numbered(new, ["kind", "code"]).select(
        (max_id + F.col("number")).cast("int").alias("id"),
        "kind", "code", "name", F.lit("").alias("description"), "is_defined", "first_seen",
        at.alias("created_at"), at.alias("updated_at"),
    )


def unseen_rejects(store: TableStore, rejected: DataFrame) -> DataFrame:
    """Rejected messages whose seq the quarantine does not hold yet."""
    held = store.read(QUARANTINE)
    return rejected if held is None else rejected.join(held.select("seq"), "seq", "left_anti")


def apply_messages(
    spark: SparkSession, store: TableStore, raw: DataFrame, positions: DataFrame, routes: DataFrame, codes: DataFrame, as_of,
    by_event_time: bool = False,
) -> DataFrame:
    """Apply landed messages to the stored position table in one batch run.

    Writes the position table, appends newly seen codes to the code
    dictionary and the rejected messages to the quarantine table, together. By event time,
    messages may come in any order and in any runs (see `position_state`).
    """
    with Run(spark, store.root, "track_positions_batch") as run:
        base = current_table(store, POSITIONS, positions)
        dictionary = current_table(store, CODES, codes)
        # Parsed once and reused by the three outputs, which are written concurrently.
        parsed = tracking.parse_messages(raw).persist()
        routed = tracking.route_messages(tracking.decode_parsed(parsed, dedupe=False), routes)
        track = position_state.track_by_event_time if by_event_time else tracking.track_positions
        table = track(base, routed)
        new_codes = tracking.discover_codes(tracking.applied_telegrams(routed, base), dictionary)
        rejected = unseen_rejects(store, tracking.rejected_parsed(parsed, routes, base))
        staged = store.stage_many({POSITIONS: table, CODES: code_rows(new_codes, dictionary, as_of), QUARANTINE: rejected})
        modes = {POSITIONS: "full", CODES: "append" if store.exists(CODES) else "full", QUARANTINE: "append" if store.exists(QUARANTINE) else "full"}
        if not store.exists(CODES):
            # The first commit carries the start dictionary plus the new codes.
            staged[CODES] = store.stage(CODES, codes.select(*CODE_COLUMNS).unionByName(spark.read.parquet(staged[CODES])))
        store.commit(staged, mode=modes)
        parsed.unpersist()
        run.set(message="positions, codes and quarantine written")
    return store.read(POSITIONS)


def upsert_watermarks(spark: SparkSession, store: TableStore, rows: DataFrame) -> DataFrame:
    """Upsert name/value watermark rows into the watermark table by source_name."""
    with Run(spark, store.root, "source_watermarks"):
        old = store.read(WATERMARKS)
        merged = rows if old is None else old.join(rows.select("source_name"), "source_name", "left_anti").unionByName(rows)
        store.publish({WATERMARKS: merged})
    return store.read(WATERMARKS)


def write_table(spark: SparkSession, store: TableStore, name: str, df: DataFrame, job: str) -> DataFrame:
    """Write one maintained table (a dictionary, the order table) and return it as stored."""
    with Run(spark, store.root, job):
        store.publish({name: df})
    return store.read(name)


def init_positions(spark: SparkSession, store: TableStore, positions: DataFrame, current: DataFrame, as_of) -> DataFrame:
    """Insert missing positions, write the table and log the per-PLC counts."""
    with Run(spark, store.root, "init_positions") as run:
        table = devices.init_positions(current_table(store, POSITIONS, positions), current, as_of)
        store.publish({POSITIONS: table})
        stored = store.read(POSITIONS)
        report = devices.verify_positions(current, stored).orderBy("plc").collect()
        run.set(message="; ".join(f"{r.plc}: {r.positions} positions, {r.missing_positions} missing" for r in report))
    return store.read(POSITIONS)


def retain(spark: SparkSession, store: TableStore, summary: DataFrame, mode: str, n: int, months: int, as_of) -> DataFrame:
    """Apply retention to a stored summary and record rows before, deleted and after."""
    with Run(spark, store.root, "apply_retention") as run:
        kept = defects.apply_retention(summary, mode, n, months, as_of)
        report = defects.retention_report(summary, kept).first()
        store.publish({"defect_summary_retained": kept}, {"defect_summary_retained": report.asDict()})
        run.set(message=f"before {report.rows_before}, deleted {report.rows_deleted}, after {report.rows_after}",
                candidate_count=report.rows_before, upserted_count=report.rows_after)
    return store.read("defect_summary_retained")


def append_codes(spark: SparkSession, store: TableStore, codes: DataFrame, new: DataFrame, as_of) -> DataFrame:
    """Append discovered codes to the stored code dictionary; returns the appended codes."""
    with Run(spark, store.root, "discover_codes") as run:
        dictionary = current_table(store, CODES, codes.select(*CODE_COLUMNS))
        rows = code_rows(new.join(dictionary.select("kind", "code"), ["kind", "code"], "left_anti"), dictionary, as_of)
        if store.exists(CODES):
            path, n = store.stage_counted(CODES, rows)
            store.commit({CODES: path}, mode={CODES: "append"})
        else:
            path, n = store.stage_counted(CODES, codes.select(*CODE_COLUMNS).unionByName(rows))
            store.commit({CODES: path})
        run.set(upserted_count=n)
    return spark.read.parquet(path).join(codes.select("kind", "code"), ["kind", "code"], "left_anti").select(
        "kind", "code", "name", "is_defined", "first_seen"
    )


def quarantine(spark: SparkSession, store: TableStore, rejected: DataFrame) -> DataFrame:
    """Append rejected messages to the quarantine table; returns the table."""
    with Run(spark, store.root, "rejected_messages") as run:
        path, n = store.stage_counted(QUARANTINE, unseen_rejects(store, rejected))
        store.commit({QUARANTINE: path}, mode={QUARANTINE: "append" if store.exists(QUARANTINE) else "full"})
        run.set(upserted_count=n)
    return store.read(QUARANTINE)
