"""Per-inspection defect summary and the pieces of its incremental refresh.

An inspection (`inspections`, one row per history_id) has findings
(`inspection_defects`). The summary counts findings with a positive diameter
at each of the five body zones: 1 right, 2 left, 3 roof, 4 hood, 5 tailgate.
Findings at other stations and findings with a NULL, zero or negative diameter
count nowhere; a finding stored twice counts twice.

The findings are aggregated per history_id before the join (map-side partial
aggregation), so the shuffle carries one row per inspection and map task, not
one row per finding.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATIONS = (1, 2, 3, 4, 5)
STATION_COUNTS = [f"station_{s}_defect_count" for s in STATIONS]

INSPECTION_COLUMNS = ["history_id", "model", "serial_number", "date_time", "color_code", "tunnel", "cycle"]

SUMMARY_COLUMNS = INSPECTION_COLUMNS + ["type_name", "black_roof"] + STATION_COUNTS + ["total_defect_count"]


def station_counts(detail: DataFrame) -> DataFrame:
    """Counted findings per history_id and station 1-5 (one row per inspection id)."""
    counted = detail.where((F.col("diameter") > 0) & F.col("station").between(1, 5))
    return counted.groupBy("history_id").agg(
        *[F.count_if(F.col("station") == s).cast("int").alias(c) for s, c in zip(STATIONS, STATION_COUNTS)]
    )


def summarize_defects(inspections: DataFrame, detail: DataFrame) -> DataFrame:
    """One row per inspection with defect counts per zone and in total."""
    counts = station_counts(detail)
    joined = inspections.select(*INSPECTION_COLUMNS).join(counts, "history_id", "left")
    zeroed = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in STATION_COUNTS]
    out = joined.select(*INSPECTION_COLUMNS, *zeroed)
    total = sum((F.col(c) for c in STATION_COUNTS[1:]), F.col(STATION_COUNTS[0]))
    return out.withColumn("total_defect_count", total.cast("int"))


def attach_model_attributes(summary: DataFrame, model_map: DataFrame) -> DataFrame:
    """Add type_name and black_roof by model; NULL for an unmapped model.

    The model map is a fixed plant dictionary (tens of rows), so it is
    broadcast; the summary is never shuffled for this join.
    """
    models = model_map.select("model", "type_name", "black_roof").dropDuplicates(["model"])
    return summary.join(F.broadcast(models), "model", "left").select(*SUMMARY_COLUMNS)


def defect_summary(inspections: DataFrame, detail: DataFrame, model_map: DataFrame) -> DataFrame:
    """The defect summary: summarize_defects then attach_model_attributes."""
    return attach_model_attributes(summarize_defects(inspections, detail), model_map)


def select_candidates(history: DataFrame, watermark: int = 0, replay: int = 500, batch_size: int | None = 2000) -> DataFrame:
    """Inspection ids one refresh batch recomputes.

    Replay ids are the ids in (max(W - R, 0), W] when W > 0 and R > 0 (an id
    range, not a row count). New ids are the `batch_size` smallest ids above W,
    or all of them when batch_size is None.
    """
    w = int(watermark or 0)
    ids = history.select("history_id")
    new = ids.where(F.col("history_id") > w)
    if batch_size is not None:
        new = new.orderBy("history_id").limit(int(batch_size))
    new = new.withColumn("is_new", F.lit(True))
    if w > 0 and replay > 0:
        low = max(w - replay, 0)
        old = ids.where((F.col("history_id") > low) & (F.col("history_id") <= w)).withColumn("is_new", F.lit(False))
        return old.unionByName(new)
    return new


def upsert_summary(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Replace whole rows by history_id and insert new ones; nothing is deleted."""
    kept = target.join(rows.select("history_id"), "history_id", "left_anti")
    return kept.select(*SUMMARY_COLUMNS).unionByName(rows.select(*SUMMARY_COLUMNS))


def summary_watermark(state: DataFrame | None, summary: DataFrame | None, batch: DataFrame, mode: str = "from_summary") -> DataFrame:
    """Advance the watermark to the batch's largest id and that row's time, never back.

    The start is the stored state when it has a row; else, in mode
    'from_summary', the summary's max history_id and max date_time (0 and NULL
    when empty); in mode 'from_zero', 0 and NULL. All candidates are folded
    with one aggregate, so nothing is collected.
    """
    if mode not in ("from_summary", "from_zero"):
        raise ValueError(f"unknown watermark mode {mode!r}")
    spark = batch.sparkSession
    cols = "watermark_history_id bigint, watermark_date_time timestamp_ntz, prio int"
    starts = spark.createDataFrame([(0, None, 0)], cols)
    if mode == "from_summary" and summary is not None:
        s = summary.agg(
            F.coalesce(F.max("history_id"), F.lit(0)).cast("bigint").alias("watermark_history_id"),
            F.max("date_time").alias("watermark_date_time"),
        ).withColumn("prio", F.lit(1))
        starts = starts.unionByName(s)
    if state is not None:
        st = state.select(
            F.col("history_id").cast("bigint").alias("watermark_history_id"),
            F.col("date_time").alias("watermark_date_time"),
            F.lit(2).alias("prio"),
        )
        starts = starts.unionByName(st)
    start = starts.agg(F.max_by(F.struct("watermark_history_id", "watermark_date_time"), "prio").alias("s")).select(
        "s.*", F.lit(1).alias("rank")
    )
    top = batch.agg(
        F.max("history_id").cast("bigint").alias("watermark_history_id"),
        F.max_by("date_time", "history_id").alias("watermark_date_time"),
    ).where(F.col("watermark_history_id").isNotNull()).withColumn("rank", F.lit(0))
    # The batch wins only with a strictly larger id; on a tie the start stays.
    both = start.unionByName(top)
    best = both.agg(
        F.max_by(
            F.struct("watermark_history_id", "watermark_date_time"),
            F.struct("watermark_history_id", "rank"),
        ).alias("w")
    )
    return best.select("w.*")


def nth_largest_id(ids: DataFrame, n: int, col: str = "history_id", buckets: int = 4096) -> int | None:
    """The n-th largest value of a column of whole numbers; None if there are fewer than n.

    The range that holds it is cut into equal buckets, whose rows are counted,
    and the search goes on in the bucket with the n-th row. Each pass narrows the range by the
    number of buckets, so a few passes find the value and no rows are gathered or sorted.
    """
    v = ids.select(F.col(col).cast("bigint").alias("v")).dropna()
    low, high, total = v.agg(F.min("v"), F.max("v"), F.count("v")).first()
    if n < 1 or total < n:
        return None
    left = n
    while low < high:
        width = (high - low) // buckets + 1
        place = F.expr(f"(v - {low}L) div {width}L").alias("place")
        counts = v.where(F.col("v").between(low, high)).groupBy(place).count().collect()
        for bucket in sorted(counts, key=lambda r: -r.place):
            if left <= bucket["count"]:
                low, high = low + bucket.place * width, min(high, low + (bucket.place + 1) * width - 1)
                break
            left -= bucket["count"]
    return low


def retain_last_rows(summary: DataFrame, n: int = 60000, ids: DataFrame | None = None) -> DataFrame:
    """Keep the rows whose history_id is among the n largest: all if there are fewer, none if n is 0.

    `ids` may name a table with the same history_id values that is cheaper to read than the summary.
    """
    if n < 1:
        return summary.where(F.lit(False))
    boundary = nth_largest_id((summary if ids is None else ids).select("history_id"), int(n))
    return summary if boundary is None else summary.where(F.coalesce(F.col("history_id") >= boundary, F.lit(True)))


def months_before(as_of: dt.datetime | str, months: int):
    """as_of moved back by whole calendar months, the day clamped to the month end."""
    return F.lit(as_of).cast("timestamp_ntz") - F.make_interval(F.lit(0), F.lit(int(months)))


def retain_last_months(summary: DataFrame, as_of: dt.datetime | str, months: int = 3) -> DataFrame:
    """Keep rows with date_time >= as_of - months (shop wall-clock, inclusive)."""
    return summary.where(F.col("date_time") >= months_before(as_of, months))


RETENTION_MODES = ("off", "max_rows", "max_months", "both")


def check_retention(mode: str, as_of) -> None:
    """Raise if the retention policy is unknown or lacks the time that it counts from."""
    if mode not in RETENTION_MODES:
        raise ValueError(f"unknown retention mode {mode!r}")
    if mode in ("max_months", "both") and as_of is None:
        raise ValueError("as_of is required for month retention")


def apply_retention(summary: DataFrame, mode: str = "off", n: int = 60000, months: int = 3, as_of=None) -> DataFrame:
    """Rows kept by the retention policy: off, max_rows, max_months or both."""
    check_retention(mode, as_of)
    kept = summary
    if mode in ("max_rows", "both"):
        kept = retain_last_rows(summary, n)
    if mode in ("max_months", "both"):
        kept = retain_last_months(kept, as_of, months)
    return kept


def retention_report(before: DataFrame, kept: DataFrame) -> DataFrame:
    """One row: rows before, deleted and after."""
    after = kept.agg(F.count(F.lit(1))).scalar()
    b = before.agg(F.count(F.lit(1)).alias("rows_before")).withColumn("rows_after", after)
    return b.select("rows_before", (F.col("rows_before") - F.col("rows_after")).alias("rows_deleted"), "rows_after")


def summary_stats(summary: DataFrame) -> DataFrame:
    """Row count, min and max history_id, min and max date_time."""
    return summary.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("history_id").alias("min_history_id"),
        F.max("history_id").alias("max_history_id"),
        F.min("date_time").alias("min_date_time"),
        F.max("date_time").alias("max_date_time"),
    )


def defect_type_breakdown(inspections: DataFrame, detail: DataFrame) -> DataFrame:
    """Counted findings per (model, station, part, defect) with their share in the zone.

    Findings are pre-aggregated per (history_id, station, part, defect) before
    the join with the inspections, so the join sees at most one row per
    inspection and defect type instead of one per finding.
    """
    counted = detail.where(F.col("diameter") > 0)
    per_insp = counted.groupBy("history_id", "station", "part", "defect").agg(
        F.count(F.lit(1)).alias("n"), F.sum("diameter").alias("dsum")
    )
    joined = per_insp.join(inspections.select("history_id", "model"), "history_id", "inner")
    g = joined.groupBy("model", "station", "part", "defect").agg(
        F.sum("n").alias("findings"),
        F.count(F.lit(1)).alias("inspections"),
        (F.sum("dsum") / F.sum("n")).alias("mean_diameter"),
    )
    zone = Window.partitionBy("model", "station")
    return g.withColumn("share", F.col("findings") / F.sum("findings").over(zone)).select(
        "model", "station", "part", "defect", "findings", "inspections", "mean_diameter", "share"
    )


def defect_hotspots(inspections: DataFrame, detail: DataFrame, cell: int = 100) -> DataFrame:
    """Counted findings per model, body zone and square cell of the body map, to spot faults that return.

    `rate` is the share of the model's inspections with a finding in the cell; `place` ranks
    the cells of a zone by these inspections. Findings are counted per inspection before the
    join, and again per cell before the ranking, so no window sees single findings.
    """
    at = {f"cell_{axis}": F.floor(F.col(f"{axis}_manto") / cell).cast("int") for axis in "xy"}
    counted = detail.where(F.col("diameter") > 0).withColumns(at)
    per_insp = counted.groupBy("history_id", "station", *at).agg(F.count(F.lit(1)).alias("n"))
    g = per_insp.join(inspections.select("history_id", "model", "date_time"), "history_id").groupBy("model", "station", *at).agg(
        F.sum("n").alias("findings"),
        F.count(F.lit(1)).alias("inspections"),
        F.min("date_time").alias("first_found_at"),
        F.max("date_time").alias("last_found_at"),
    )
    totals = inspections.groupBy(F.col("model").alias("_m")).agg(F.count(F.lit(1)).alias("_all"))
    g = g.join(F.broadcast(totals), F.col("model").eqNullSafe(F.col("_m")))
    zone = Window.partitionBy("model", "station").orderBy(F.desc("inspections"))
    return g.select(
        "model", "station", *at, "findings", "inspections", (F.col("inspections") / F.col("_all")).alias("rate"),
        F.rank().over(zone).alias("place"), "first_found_at", "last_found_at",
    )
