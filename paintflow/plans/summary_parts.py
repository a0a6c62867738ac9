"""The stored defect summary as parts by id range.

Each part is an immutable folder with the rows of one range of history ids, and the
commit records which ids, and from which time on, it still answers for. Replacing the newest
ids or dropping the oldest rows therefore only changes that record. A part also bears
its row count and its first and last id and time, taken while it was written, so retention
reads no part but the one that its limit cuts through.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paintflow.operators import defects
from paintflow.plans.store import TableStore

SUMMARY_TABLE = "defect_summary"
SUMMARY_SCHEMA = (
    "history_id bigint, model int, serial_number string, date_time timestamp_ntz, color_code string, "
    "tunnel int, cycle int, type_name string, black_roof string, station_1_defect_count int, "
    "station_2_defect_count int, station_3_defect_count int, station_4_defect_count int, "
    "station_5_defect_count int, total_defect_count int"
)
MAX_PARTS = 32
#: Parts that one refresh in batches writes at most; with more batches, several share one.
NEW_PARTS = 16


def _figures() -> list:
    """Aggregates that describe a part's rows. Times are strings, which sort like the times."""
    return [
        F.count(F.lit(1)).alias("rows"),
        F.min("history_id").alias("first_id"),
        F.max("history_id").alias("last_id"),
        F.min("date_time").cast("string").alias("first_time"),
        F.max("date_time").cast("string").alias("last_time"),
        F.count_if(F.col("date_time").isNull()).alias("untimed"),
    ]


def summary_parts(store: TableStore) -> list[dict]:
    return list(store.meta(SUMMARY_TABLE).get("parts", []))


def read_summary_parts(spark: SparkSession, parts: list[dict]) -> DataFrame:
    """The rows that the parts answer for; the ranges are pushed down to their files."""
    out = None
    for p in parts:
        df = spark.read.schema(SUMMARY_SCHEMA).parquet(p["path"])
        if p.get("lo") is not None:
            df = df.where(F.col("history_id") > p["lo"])
        if p.get("hi") is not None:
            df = df.where(F.col("history_id") <= p["hi"])
        if p.get("since") is not None:
            df = df.where(F.col("date_time") >= F.lit(p["since"]).cast("timestamp_ntz"))
        out = df if out is None else out.unionByName(df)
    return spark.createDataFrame([], SUMMARY_SCHEMA) if out is None else out


def write_part(store: TableStore, rows: DataFrame, lo: int | None, hi: int | None, *more) -> tuple[dict, dict]:
    """Write a part for ids in (lo, hi]; returns it and the further aggregates `more`.

    All figures are observed during the write, so `rows` are computed once.
    """
    seen = Observation(f"part_{uuid.uuid4().hex[:8]}")
    path = store.stage(SUMMARY_TABLE, rows.observe(seen, *_figures(), *more))
    found = seen.get
    part = {"path": path, "lo": lo, "hi": hi, "rows": 0, "untimed": 0}
    names = ("rows", "first_id", "last_id", "first_time", "last_time", "untimed")
    return {**part, **{k: found[k] for k in names if k in found}}, {k: v for k, v in found.items() if k not in names}


def write_parts(store: TableStore, rows: DataFrame, lo: int, limits: list[int]) -> tuple[list[dict], str | None]:
    """Write `rows` as a part for the ids up to each of the rising `limits`, in one pass; returns them and the time of the last id."""
    place = sum(((F.col("history_id") > limit).cast("int") for limit in limits[:-1]), F.lit(0))
    # In order of their ids, few tasks write to the same part.
    path = store.stage(SUMMARY_TABLE, rows.repartitionByRange("history_id").withColumn("part", place), "part")
    written = store.spark.read.schema(f"{SUMMARY_SCHEMA}, part int").parquet(path)
    newest = F.max_by(F.col("date_time").cast("string"), "history_id").alias("newest")
    found = {r.pop("part"): r for r in (row.asDict() for row in written.groupBy("part").agg(*_figures(), newest).collect())}
    times = [found[i].pop("newest") for i in sorted(found)]
    return [{"path": f"{path}/part={i}", "lo": ([lo, *limits])[i], "hi": limits[i], **found[i]} for i in sorted(found)], times[-1]


def clip_parts(parts: list[dict], low: int) -> list[dict]:
    """Parts restricted to ids <= low; parts left empty are dropped."""
    out = []
    for p in parts:
        lo, hi = p.get("lo"), p.get("hi")
        hi = low if hi is None else min(hi, low)
        if lo is None or lo < hi:
            out.append({**p, "hi": hi})
    return out


def measured(spark: SparkSession, part: dict) -> dict:
    """The part with its figures; it is read only if it was clipped since they were taken."""
    hi, last = part.get("hi"), part.get("last_id")
    if part.get("rows") == 0 or ("rows" in part and (hi is None or last <= hi)):
        return part
    return {**part, **read_summary_parts(spark, [part]).agg(*_figures()).first().asDict()}


def compacted(store: TableStore, parts: list[dict]) -> list[dict]:
    """Parts with those after the largest merged into one; all of them if the largest is the last.

    The bulk of an old table is thus rarely written again.
    """
    parts = [measured(store.spark, p) for p in parts]
    largest = max(range(len(parts)), key=lambda i: parts[i]["rows"])
    kept, merged = (parts[: largest + 1], parts[largest + 1 :]) if largest < len(parts) - 1 else ([], parts)
    return [*kept, write_part(store, read_summary_parts(store.spark, merged), merged[0].get("lo"), merged[-1].get("hi"))[0]]


def _last_rows(spark: SparkSession, parts: list[dict], n: int) -> list[dict]:
    """Parts restricted to the rows whose id is among the n largest."""
    kept, left = [], n
    for part in reversed(parts):
        if left <= 0:
            break
        if part["rows"] > left:
            boundary = defects.nth_largest_id(read_summary_parts(spark, [part]), left)
            part = measured(spark, {"path": part["path"], "hi": part.get("hi"), "since": part.get("since"), "lo": boundary - 1})
        kept.append(part)
        left -= part["rows"]
    return kept[::-1]


def _last_months(spark: SparkSession, parts: list[dict], since: str) -> list[dict]:
    """Parts restricted to rows of the time `since` or later."""
    kept = []
    for part in parts:
        if part["rows"] == 0 or part["last_time"] is None or part["last_time"] < since:
            continue
        if part["first_time"] < since or part["untimed"]:
            part = measured(spark, {"path": part["path"], "lo": part.get("lo"), "hi": part.get("hi"), "since": since})
        kept.append(part)
    return kept


def retain_parts(spark: SparkSession, parts: list[dict], mode: str, n: int = 60000, months: int = 3, as_of=None) -> tuple[list[dict], dict]:
    """(parts, report) under the retention policy of `defects.apply_retention`.

    Parts outside the limit leave the record, those within it stay as they are, and the one
    that the limit cuts through is clipped. Nothing is rewritten.
    """
    defects.check_retention(mode, as_of)
    parts = [measured(spark, p) for p in parts]
    before = sum(p["rows"] for p in parts)
    if mode in ("max_rows", "both"):
        parts = _last_rows(spark, parts, int(n))
    if mode in ("max_months", "both"):
        since = spark.range(1).select(defects.months_before(as_of, months).cast("string")).first()[0]
        parts = _last_months(spark, parts, since)
    after = sum(p["rows"] for p in parts)
    return parts, {"rows_before": before, "rows_deleted": before - after, "rows_after": after}
