"""Histories that join conveyor messages, station passes and inspections over time.

Events of one position or vehicle are ordered in two levels: within slices of
the order or the time, and then across slices on one summary row per slice.
A position or vehicle with a large share of all events so spreads over many
tasks. "The last event before" is a running maximum, not a range join, so the
work does not grow with the product of events and inspections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paintflow.functions.columns import shop_wall_clock, trim_spaces
from paintflow.operators.tracking import (
    SLICE_WIDTH,
    VEHICLE_FIELDS,
    is_applied_carrier,
    is_valid_telegram,
    seq_slice,
    telegram_fields,
    time_slice,
)

HISTORY_FIELDS = [c for c in VEHICLE_FIELDS if c not in ("reserved_1", "reserved_2", "raw_data")]
NO_VEHICLE = "-" * 14
TIMELINE_PREFIX = "78"


def _seconds(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1e6)


def nearest_event(probes: DataFrame, events: DataFrame, key: str, at: str, value: str, later: bool = False, slice_unit: str = "hour") -> DataFrame:
    """`probes` with `value` of the events of their key at or before their time `at`.

    The greatest value is taken; with `later`, the smallest value at or after that
    time. Values are comparable, such as structs that start with what decides. NULL where
    there is no such event.
    """
    best, pick, order = (F.min, F.least, F.desc) if later else (F.max, F.greatest, F.asc)
    events = events.select(key, at, value).join(probes.select(key).distinct(), key, "left_semi")
    both = events.withColumn("_probe", F.lit(None).cast(probes.select(F.struct("*")).schema[0].dataType)).unionByName(
        probes.select(key, at, F.lit(None).cast(events.schema[value].dataType).alias(value), F.struct("*").alias("_probe"))
    ).withColumn("_slice", time_slice(at, slice_unit))
    # Events come before the probes of the same moment.
    inside = Window.partitionBy(key, "_slice").orderBy(order(at), F.col("_probe").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    across = Window.partitionBy(key).orderBy(order("_slice")).rowsBetween(Window.unboundedPreceding, -1)
    slices = both.groupBy(key, "_slice").agg(best(value).alias("_best")).select(key, "_slice", best("_best").over(across).alias("_carried"))
    found = both.withColumn(value, best(value).over(inside)).where(F.col("_probe").isNotNull())
    return found.join(slices, [key, "_slice"]).select("_probe.*", pick(value, "_carried").alias(value))


def position_history(routed: DataFrame, positions: DataFrame, slice_width: int = SLICE_WIDTH) -> DataFrame:
    """Every state of each position with the time from which and until which it held.

    A position starts with its stored state (kind 'stored', without seq and start). Each
    applied message gives the next state, in seq order: a telegram replaces the vehicle
    fields, a carrier message the carrier. `routed` holds one row per message.
    """
    body = F.when(is_valid_telegram(), F.struct(*telegram_fields(F.col("value"))[: len(HISTORY_FIELDS)]))
    carrier = F.when(is_applied_carrier(), F.col("value"))
    known = positions.select(F.col("tag").alias("body_tag")).distinct()
    changes = (
        routed.where(is_valid_telegram() | is_applied_carrier())
        .select("body_tag", "seq", "received_at", "kind", body.alias("_body"), carrier.alias("_carrier"), seq_slice(slice_width).alias("_slice"))
        .join(known, "body_tag", "left_semi")
    )
    slices = changes.groupBy("body_tag", "_slice").agg(
        F.max_by("_body", F.when(F.col("_body").isNotNull(), F.col("seq"))).alias("_body"),
        F.max_by("_carrier", F.when(F.col("_carrier").isNotNull(), F.col("seq"))).alias("_carrier"),
        F.min_by("received_at", "seq").alias("_first_at"),
    )
    across = Window.partitionBy("body_tag").orderBy("_slice")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        "body_tag", "_slice",
        F.last("_body", ignorenulls=True).over(before).alias("_old_body"),
        F.last("_carrier", ignorenulls=True).over(before).alias("_old_carrier"),
        F.lead("_first_at").over(across).alias("_next_at"),
        F.when(F.row_number().over(across) == 1, F.col("_first_at")).alias("_opened_until"),
    )
    inside = Window.partitionBy("body_tag", "_slice").orderBy("seq")
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    states = changes.select(
        "body_tag", "_slice", "seq", "received_at", "kind",
        F.last("_body", ignorenulls=True).over(so_far).alias("_body"),
        F.last("_carrier", ignorenulls=True).over(so_far).alias("_carrier"),
        F.lead("received_at").over(inside).alias("_until"),
    ).join(slices, ["body_tag", "_slice"])
    states = states.select(
        "body_tag", "seq", "kind",
        F.col("received_at").alias("valid_from"),
        F.coalesce("_until", "_next_at").alias("valid_to"),
        F.coalesce("_body", "_old_body").alias("_body"),
        F.coalesce("_carrier", "_old_carrier").alias("_carrier"),
    )
    stored = positions.select(F.col("id").alias("position_id"), "tag", "carrier_id", *HISTORY_FIELDS)
    first = slices.where(F.col("_opened_until").isNotNull()).select(F.col("body_tag").alias("tag"), F.col("_opened_until").alias("valid_to"))
    opening = stored.join(first, "tag", "left").select(
        "position_id", F.lit(None).cast("bigint").alias("seq"), F.lit("stored").alias("kind"), "tag",
        F.lit(None).cast("timestamp").alias("valid_from"), "valid_to", "carrier_id", *HISTORY_FIELDS,
    )
    later = states.join(stored, states["body_tag"] == stored["tag"]).select(
        "position_id", "seq", "kind", "tag", "valid_from", "valid_to",
        F.coalesce("_carrier", "carrier_id").alias("carrier_id"),
        *[F.when(F.col("_body").isNotNull(), F.col(f"_body.{c}")).otherwise(F.col(c)).alias(c) for c in HISTORY_FIELDS],
    )
    return opening.unionByName(later)


def area_dwell_summary(stays: DataFrame, positions: DataFrame) -> DataFrame:
    """Median and 90th percentile of the finished stays of vehicles, per process area and shop day of arrival."""
    areas = positions.groupBy("tag").agg(F.min_by(F.struct("process_area"), "id").alias("_position"))
    finished = stays.where(F.col("left_at").isNotNull() & (trim_spaces("vehicle_id") != "") & (F.col("vehicle_id") != NO_VEHICLE))
    day = F.to_date(shop_wall_clock("arrived_at"))
    return finished.join(areas, "tag").groupBy(F.col("_position.process_area").alias("process_area"), day.alias("day")).agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.percentile("dwell_seconds", 0.5).alias("median_dwell_seconds"),
        F.percentile("dwell_seconds", 0.9).alias("p90_dwell_seconds"),
    )


def inspection_station_gap(detections: DataFrame, passes: DataFrame) -> DataFrame:
    """Each inspection with the vehicle's last station pass at or before it, and the time between them."""
    probes = detections.select("history_id", "vehicle_id", "detect_time", F.col("detect_time").alias("_at"))
    last = F.struct("date_evt", "id", "rw_station_id").alias("_pass")
    events = passes.where(F.col("date_evt").isNotNull()).select(F.col("body_id").alias("vehicle_id"), F.col("date_evt").alias("_at"), last)
    return nearest_event(probes, events, "vehicle_id", "_at", "_pass").select(
        "history_id", "vehicle_id", "detect_time",
        F.col("_pass.id").alias("last_pass_id"),
        F.col("_pass.rw_station_id").alias("last_rw_station"),
        F.col("_pass.date_evt").alias("last_pass_at"),
        _seconds(F.col("_pass.date_evt"), F.col("detect_time")).alias("gap_seconds"),
    )


def defects_by_station_shift(detections: DataFrame, passes: DataFrame) -> DataFrame:
    """Defects found after passing each station, by the shift of the pass.

    A pass counts for the vehicle's next inspection, or inspections if several share that
    time. `lift` compares the mean defects with those of all inspections that have a pass.
    """
    found = detections.groupBy("vehicle_id", F.col("detect_time").alias("_at")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_defect_count").alias("defects")
    )
    # Passes of a vehicle at the same station, shift and time lead to the same inspection.
    passed = passes.where(F.col("date_evt").isNotNull()).select(
        F.col("body_id").alias("vehicle_id"), F.col("date_evt").alias("_at"), "rw_station_id", "shift_nr"
    ).distinct()
    events = found.withColumn("_next", F.struct("_at", "n", "defects"))
    led = nearest_event(passed, events, "vehicle_id", "_at", "_next", later=True).where(F.col("_next").isNotNull())
    led = led.select("vehicle_id", "rw_station_id", "shift_nr", "_next").distinct()
    overall = led.select("vehicle_id", "_next").distinct().agg(F.sum("_next.defects") / F.sum("_next.n")).scalar()
    groups = led.groupBy("rw_station_id", "shift_nr").agg(
        F.sum("_next.n").alias("inspections"), F.sum("_next.defects").alias("total_defects")
    )
    mean = F.col("total_defects") / F.col("inspections")
    return groups.withColumn("mean_defects", mean).withColumn("lift", F.try_divide("mean_defects", overall))


def pre_inspection_features(detections: DataFrame, passes: DataFrame, stays: DataFrame, hours: int = 24) -> DataFrame:
    """Per inspection, the vehicle's station passes and time on positions in the `hours` before it.

    Stays are cut to that window; an open stay lasts until the inspection. Passes and stays
    meet the inspections by vehicle and window-sized slice of time, not by vehicle alone.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    width = hours * 3_600_000_000

    def micros(at: str | Column) -> Column:
        return F.timestamp_diff("MICROSECOND", epoch, F.col(at) if isinstance(at, str) else at)

    def slice_of(at: Column) -> Column:
        return F.floor(at / width)

    looks = detections.select("history_id", "vehicle_id", micros("detect_time").alias("_to")).withColumn("_from", F.col("_to") - width)
    probes = looks.withColumn("_slice", F.explode(F.sequence(slice_of(F.col("_from")), slice_of(F.col("_to")))))

    passed = passes.where(F.col("date_evt").isNotNull()).select("id", F.col("body_id").alias("vehicle_id"), "rw_station_id", micros("date_evt").alias("_at"))
    passed = passed.join(looks.select("vehicle_id").distinct(), "vehicle_id", "left_semi").dropDuplicates(["id"]).withColumn("_slice", slice_of(F.col("_at")))
    by_station = probes.join(passed, ["vehicle_id", "_slice"]).where("_at > _from and _at <= _to").groupBy("history_id", "rw_station_id").count()
    by_station = by_station.groupBy("history_id").agg(F.sum("count").alias("passes"), F.count("rw_station_id").alias("stations"))

    # An open stay ends for all purposes with the vehicle's last inspection.
    last = looks.groupBy(F.col("vehicle_id")).agg(F.max("_to").alias("_last"))
    stayed = stays.select(
        trim_spaces("vehicle_id").alias("vehicle_id"), "tag",
        micros(shop_wall_clock("arrived_at")).alias("_in"), micros(shop_wall_clock("left_at")).alias("_out"),
    ).join(last, "vehicle_id").withColumn("_out", F.least(F.coalesce("_out", "_last"), "_last")).where("_out > _in")
    stayed = stayed.withColumn("_slice", F.explode(F.sequence(slice_of(F.col("_in")), slice_of(F.col("_out")))))
    # A stay and a window can share two slices; they meet in the first.
    meets = F.col("_slice") == F.greatest(slice_of(F.col("_in")), slice_of(F.col("_from")))
    time = F.least("_out", "_to") - F.greatest("_in", "_from")
    by_position = probes.join(stayed, ["vehicle_id", "_slice"]).where(meets & (time > 0)).groupBy("history_id", "tag").agg(
        F.sum(time).alias("_sum"), F.max(time).alias("_longest")
    )
    by_position = by_position.groupBy("history_id").agg(
        F.count(F.lit(1)).alias("positions"), F.sum("_sum").alias("_sum"), F.max("_longest").alias("_longest")
    )
    joined = detections.select("history_id", "vehicle_id", "detect_time", "total_defect_count").join(by_station, "history_id", "left").join(by_position, "history_id", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("passes", "stations", "positions")]
    return joined.select(
        "history_id", "vehicle_id", "detect_time", *counts,
        (F.coalesce("_sum", F.lit(0)) / F.lit(1e6)).alias("dwell_seconds"),
        (F.coalesce("_longest", F.lit(0)) / F.lit(1e6)).alias("longest_dwell_seconds"),
        "total_defect_count",
    )


def vehicle_timeline(passes: DataFrame, stays: DataFrame, detections: DataFrame, prefix: str = TIMELINE_PREFIX) -> DataFrame:
    """Station passes, arrivals on positions and inspections of each vehicle, numbered in order of time.

    `stays` carry `first_seq`. Events without a time come last.
    """

    def events(df: DataFrame, kind: str, vehicle: str, source: str, at: Column, place: Column, defects: Column) -> DataFrame:
        named = df.select(
            trim_spaces(vehicle).alias("vehicle_id"), at.alias("event_time"), F.lit(kind).alias("kind"),
            F.col(source).alias("source_id"), place.cast("string").alias("place"), defects.cast("int").alias("defects"),
        )
        return named.where(F.col("vehicle_id").startswith(prefix))

    none = F.lit(None)
    passed = events(passes, "pass", "body_id", "id", F.col("date_evt"), F.col("rw_station_id"), none).dropDuplicates(["source_id"])
    stayed = events(stays, "position", "vehicle_id", "first_seq", shop_wall_clock("arrived_at"), F.col("tag"), none)
    seen = events(detections, "inspection", "vehicle_id", "history_id", F.col("detect_time"), none, F.col("total_defect_count"))
    every = passed.unionByName(stayed).unionByName(seen).withColumn("_slice", time_slice("event_time", "day"))

    across = Window.partitionBy("vehicle_id").orderBy(F.asc_nulls_last("_slice"))
    slices = every.groupBy("vehicle_id", "_slice").agg(F.count(F.lit(1)).alias("_n"), F.max("event_time").alias("_last")).select(
        "vehicle_id", F.col("_slice").alias("_day"),
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier"),
        F.lag("_last").over(across).alias("_last"),
    )
    inside = Window.partitionBy("vehicle_id", "_slice").orderBy("event_time", "kind", "source_id")
    numbered = every.withColumn("_number", F.row_number().over(inside)).withColumn("_previous", F.lag("event_time").over(inside))
    numbered = numbered.withColumnRenamed("vehicle_id", "_vehicle")
    joined = numbered.join(slices, (F.col("_vehicle") == F.col("vehicle_id")) & F.col("_slice").eqNullSafe(F.col("_day")))
    return joined.select(
        "vehicle_id", (F.col("_earlier") + F.col("_number")).alias("event_no"), "event_time", "kind", "source_id", "place", "defects",
        _seconds(F.coalesce("_previous", "_last"), F.col("event_time")).alias("seconds_since_previous"),
    )
