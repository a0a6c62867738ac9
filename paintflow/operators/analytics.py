"""Analytic queries over the enriched fact, the profile and the detections.

Where a table can repeat a vehicle (one row per inspection), queries that
count vehicles aggregate to one row per vehicle first, so join fan-out never
inflates a count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paintflow.functions.columns import trim_spaces
from paintflow.operators.warehouse import latest_position_order

STATION_COUNTS = [f"station_{s}_defect_count" for s in (1, 2, 3, 4, 5)]


def _inspected(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("has_defect_record"))


def vehicle_defect_totals(enriched: DataFrame, vehicle_id: str | None = None) -> DataFrame:
    e = _inspected(enriched)
    if vehicle_id is not None:
        e = e.where(F.col("vehicle_id") == vehicle_id)
    return e.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("detection_count"), F.sum("total_defect_count").cast("bigint").alias("total_defects")
    )


def monthly_defect_trend(enriched: DataFrame, body_type: str | None = None) -> DataFrame:
    """Mean defects (2 decimals, half up) and inspection count per month and body type."""
    e = _inspected(enriched)
    if body_type is not None:
        e = e.where(F.col("body_type") == body_type)
    month = F.date_trunc("month", F.col("detect_time")).cast("timestamp_ntz")
    g = e.groupBy(month.alias("month"), "body_type").agg(
        F.sum("total_defect_count").alias("_s"), F.count(F.lit(1)).alias("detection_count")
    )
    # Exact decimal mean, rounded half up, so the value does not depend on float rounding.
    avg = F.round(F.col("_s").cast("decimal(38,10)") / F.col("detection_count"), 2).cast("decimal(10,2)")
    return g.select("month", "body_type", avg.alias("avg_defects"), "detection_count").orderBy("month", "body_type")


def uninspected_vehicles(enriched: DataFrame) -> DataFrame:
    e = enriched.where(~F.col("has_defect_record"))
    return e.select("vehicle_id", "body_type", "first_seen_at", "last_seen_at").orderBy(
        F.desc_nulls_last("first_seen_at"), "vehicle_id"
    )


def latest_inspections(enriched: DataFrame, body_type: str, k: int = 10) -> DataFrame:
    e = _inspected(enriched).where(F.col("body_type") == body_type)
    return e.orderBy(F.desc_nulls_last("detect_time"), F.desc("history_id")).limit(int(k)).select(
        "vehicle_id", "history_id", "body_type", "detect_time", "total_defect_count",
        "station_1_defect_count", "station_2_defect_count",
    )


def vehicles_per_area(profile: DataFrame, quality: DataFrame) -> DataFrame:
    """Distinct vehicles per current process area, safe against fan-out.

    The quality mart can only repeat a vehicle, so it is reduced to its
    distinct ids before the join; the distinct count is then unaffected.
    """
    q = quality.select(F.col("vehicle_id").alias("_q")).distinct()
    j = profile.join(q, profile["vehicle_id"] == q["_q"], "left")
    return j.groupBy("current_process_area").agg(F.countDistinct("vehicle_id").alias("vehicle_count"))


def area_quality_rollup(profile: DataFrame, quality: DataFrame) -> DataFrame:
    """Per current area: profile vehicles, inspections and defect sum (per vehicle first)."""
    per_vehicle = (
        quality.where(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(
            F.count_if(F.col("has_defect_record")).alias("inspections"),
            F.coalesce(F.sum("total_defect_count"), F.lit(0)).alias("defects"),
        )
    )
    j = profile.select("vehicle_id", "current_process_area").join(per_vehicle, "vehicle_id", "left")
    return j.groupBy("current_process_area").agg(
        F.count(F.lit(1)).alias("real_vehicle_count"),
        F.coalesce(F.sum("inspections"), F.lit(0)).cast("bigint").alias("inspection_count"),
        F.coalesce(F.sum("defects"), F.lit(0)).cast("bigint").alias("total_defect_count"),
    )


PASS_LABEL = "合格"  # pass: no defects
FAIL_LABEL = "不合格"  # fail: at least one defect


def vehicle_quality_summary(profile: DataFrame, summary: DataFrame) -> DataFrame:
    """Per profiled vehicle: inspections and defect sum by trimmed serial, pass/fail by the sum."""
    per = (
        summary.where(F.col("serial_number").isNotNull())
        .groupBy(trim_spaces("serial_number").alias("vehicle_id"))
        .agg(F.count(F.lit(1)).alias("inspection_count"), F.sum("total_defect_count").alias("total_defects"))
    )
    j = profile.select("vehicle_id").join(per, "vehicle_id", "left")
    total = F.coalesce(F.col("total_defects"), F.lit(0)).cast("bigint")
    return j.select(
        "vehicle_id",
        F.coalesce(F.col("inspection_count"), F.lit(0)).cast("bigint").alias("inspection_count"),
        total.alias("total_defects"),
        F.when(total == 0, PASS_LABEL).otherwise(FAIL_LABEL).alias("quality_status"),
    )


def project_vehicle_details(profile: DataFrame, orders: DataFrame) -> DataFrame:
    p = profile.where(F.col("project_vehicle_no").isNotNull())
    o = orders.select("project_vehicle_no", "project_stage", "block_no", "code_6bit").dropDuplicates(["project_vehicle_no"])
    j = p.join(o, "project_vehicle_no", "left")
    return j.select(
        "vehicle_id", "project_vehicle_no", "project_stage", "block_no", "code_6bit", "current_process_area",
        "carbody_last_rw_station", "carbody_last_seen_at",
    )


def missed_inspection_vehicles(profile: DataFrame) -> DataFrame:
    p = profile.where(~F.col("has_defect_record") & F.col("current_position_id").isNull())
    return p.select(
        "vehicle_id", "tracking_type_name", "carbody_first_rw_station", "carbody_last_rw_station",
        "carbody_station_pass_count",
    )


def inspection_coverage(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("has_defect_record").agg(F.count(F.lit(1)).alias("row_count"))


def repeat_inspections(enriched: DataFrame) -> DataFrame:
    g = _inspected(enriched).groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("inspection_count"))
    return g.where(F.col("inspection_count") > 1)


def position_status_counts(overview: DataFrame) -> DataFrame:
    return overview.groupBy("entity_type", "vehicle_status_code").agg(F.count(F.lit(1)).alias("position_count"))


def latest_abnormal_positions(abnormal: DataFrame, k: int = 20) -> DataFrame:
    o = latest_position_order()
    cols = ["position_id", "vehicle_id", "abnormal_type", "abnormal_reason", "plc", "full_rb_code", "carrier_id",
            "position_created_at", "vehicle_updated_at"]
    return abnormal.withColumn("_o", o).orderBy(F.desc("_o")).limit(int(k)).select(*cols)


def newest_bodies(registry: DataFrame, k: int = 10) -> DataFrame:
    return registry.orderBy(F.desc_nulls_last("first_seen_at"), F.desc("vehicle_id")).limit(int(k))


def daily_defects_by_model(detections: DataFrame, start=None, end=None) -> DataFrame:
    day = F.to_date("detect_time")
    d = detections
    if start is not None:
        d = d.where(day >= F.lit(start).cast("date"))
    if end is not None:
        d = d.where(day <= F.lit(end).cast("date"))
    g = d.groupBy(day.alias("day"), "model", "type_name", "black_roof", "tunnel", "cycle").agg(
        F.count(F.lit(1)).alias("inspections"), F.sum("total_defect_count").cast("bigint").alias("total_defects")
    )
    return g.withColumn("mean_defects", F.col("total_defects") / F.col("inspections"))


def defect_station_distribution(detections: DataFrame, by: str = "model") -> DataFrame:
    """Per group and zone: defects, share of the group's zone total, and rank."""
    g = detections.groupBy(by).agg(*[F.sum(c).cast("bigint").alias(f"s{i}") for i, c in enumerate(STATION_COUNTS, 1)])
    stack = "stack(5, " + ", ".join(f"{i}, s{i}" for i in range(1, 6)) + ") as (station, defects)"
    long = g.select(by, F.expr(stack))
    w = Window.partitionBy(by)
    total = F.sum("defects").over(w)
    return long.select(
        by,
        F.col("station").cast("int").alias("station"),
        F.col("defects").cast("bigint").alias("defects"),
        F.when(total != 0, F.col("defects") / total).alias("share"),
        F.rank().over(w.orderBy(F.desc("defects"))).cast("int").alias("zone_rank"),
    )


def compare_defects_by_tunnel_cycle(detections: DataFrame) -> DataFrame:
    g = detections.groupBy("tunnel", "cycle").agg(
        F.count(F.lit(1)).alias("inspections"), F.sum("total_defect_count").cast("bigint").alias("total_defects")
    )
    return g.withColumn("mean_defects", F.col("total_defects") / F.col("inspections"))


def compare_black_roof(detections: DataFrame) -> DataFrame:
    """Roof defects of black-roof models against all other inspections."""
    g = detections.groupBy(F.col("black_roof").isNotNull().alias("is_black_roof")).agg(
        F.count(F.lit(1)).alias("inspections"), F.sum("station_3_defect_count").cast("bigint").alias("roof_defects")
    )
    return g.withColumn("mean_roof_defects", F.col("roof_defects") / F.col("inspections"))


def high_defect_inspections(detections: DataFrame, z: float = 3.0) -> DataFrame:
    """Inspections more than z sample standard deviations above their model's mean.

    Model statistics are one row per model, so they are broadcast; a shuffle would
    send all inspections to a task for each of a few dozen models.
    """
    stats = detections.groupBy("model").agg(
        F.avg("total_defect_count").alias("model_mean"), F.stddev_samp("total_defect_count").alias("model_stddev")
    ).where(F.col("model_stddev").isNotNull() & (F.col("model_stddev") > 0))
    j = detections.select("history_id", "vehicle_id", "model", "total_defect_count").join(F.broadcast(stats), "model", "inner")
    j = j.where(F.col("total_defect_count") > F.col("model_mean") + F.lit(z) * F.col("model_stddev"))
    return j.select(
        "history_id", "vehicle_id", "model", "total_defect_count", "model_mean", "model_stddev",
        ((F.col("total_defect_count") - F.col("model_mean")) / F.col("model_stddev")).alias("z_score"),
    )


BASE_WEEKS = 4


def defect_moments(detections: DataFrame) -> DataFrame:
    """(model, week_start, station, n, sum, squares): the counts of a week, which add up over weeks and increments.

    Defect counts are whole numbers, so sums and squares are exact and any split of the inspections gives the same.
    """
    stations = F.array(*(F.struct(F.lit(i).alias("station"), F.col(f"station_{i}_defect_count").cast("decimal(38,0)").alias("x")) for i in range(1, 6)))
    counts = detections.select("model", F.trunc("detect_time", "week").alias("week_start"), F.explode(stations).alias("s"))
    return counts.groupBy("model", "week_start", F.col("s.station").alias("station")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("s.x").alias("sum"), F.sum(F.col("s.x") * F.col("s.x")).alias("squares")
    )


def weekly_defect_alarms(moments: DataFrame, limit: float = 3.0) -> DataFrame:
    """Whether a model's defects at a station rose in a week against the four weeks before.

    Reads the weekly moments only (see `defect_moments`). Each week is handed on to the four that follow it, so a
    week is compared without a look at its inspections.
    """
    keys = ["model", "week_start", "station"]
    own = moments.select(*keys, "n", "sum", *(F.lit(0).cast("decimal(38,0)").alias(c) for c in ("base_n", "base_sum", "base_squares")))
    later = F.explode(F.array(*(F.date_add("week_start", 7 * i) for i in range(1, BASE_WEEKS + 1))))
    base = moments.select(
        "model", later.alias("week_start"), "station", F.lit(0).alias("n"), F.lit(0).cast("decimal(38,0)").alias("sum"),
        *(F.col(a).cast("decimal(38,0)").alias(f"base_{a}") for a in ("n", "sum", "squares")),
    )
    w = own.unionByName(base).groupBy(*keys).agg(*(F.sum(c).alias(c) for c in own.columns[3:])).where("n > 0")
    base_n, total = F.col("base_n").cast("double"), F.col("base_sum").cast("double")
    spread = (F.col("base_n") * F.col("base_squares") - F.col("base_sum") * F.col("base_sum")).cast("double")
    w = w.select(
        *keys, F.col("n").cast("bigint").alias("inspections"), (F.col("sum").cast("double") / F.col("n")).alias("mean_defects"),
        F.col("base_n").cast("bigint").alias("base_inspections"), F.when(base_n > 0, total / base_n).alias("base_mean"),
        F.when(base_n > 1, F.sqrt(spread / F.when(base_n > 1, base_n * (base_n - 1)))).alias("base_stddev"),
    )
    rise = F.col("mean_defects") - F.col("base_mean")
    z = F.when(F.col("base_stddev") > 0, rise / (F.col("base_stddev") / F.sqrt("inspections")))
    raised = F.when(F.col("base_stddev") > 0, z > limit).when(F.col("base_stddev") == 0, rise > 0)
    return w.withColumns({"z_score": z, "is_raised": F.coalesce(raised, F.lit(False))})
