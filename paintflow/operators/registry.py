"""Body registry: station passes folded into one row per car body.

A pass is one row of `station_passes`; rows sharing an id are copies of one
pass. Only bodies whose id starts with the registry prefix ('78') are
registered. Passes are ordered by date_evt then id, with a NULL date_evt last
ascending and first descending; every "first" and "last" below uses that
order.

The per-body summary, the fields of the latest long body record (MDS) and the
latest checkpoint pass are computed in one aggregate with `min_by`/`max_by`,
which copies don't change. Only the pass count needs distinct ids; it comes
from the two narrow id columns. Partial aggregation keeps a body with very many
passes from landing on one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paintflow.functions.columns import first_13

REGISTRY_PREFIX = "78"

# Read/write stations used to spot bodies stranded on the line.
CHECKPOINT_STATIONS = ("1J440RB", "K3IS140", "K2IS075", "K1IS135")

# Field positions in the body record (1-based start, length); a record needs
# at least MDS_MIN_LENGTH characters to be decoded.
MDS_MIN_LENGTH = 140
MDS_FIELDS = (
    ("body_type", 45, 5),
    ("platform_code", 51, 3),
    ("color_code", 59, 4),
    ("black_roof_flag", 137, 1),
    ("reserved_1", 138, 1),
    ("rework_flag", 139, 1),
    ("reserved_2", 140, 1),
)

SUMMARY_COLUMNS = [
    "vehicle_id", "first_seen_at", "last_seen_at", "first_rw_station", "last_rw_station",
    "first_body_type", "last_body_type", "station_pass_count",
]
MDS_COLUMNS = ["body_type", "platform_code", "color_code", "black_roof_flag", "rework_flag", "reserved_1", "reserved_2"]
CHECKPOINT_COLUMNS = ["retention_checkpoint_station", "retention_checkpoint_pass_at"]
REGISTRY_COLUMNS = SUMMARY_COLUMNS + MDS_COLUMNS + CHECKPOINT_COLUMNS + ["project_vehicle_no"]


def registry_passes(passes: DataFrame, prefix: str = REGISTRY_PREFIX) -> DataFrame:
    """Passes of registered bodies, copies included, with the fields of a long record as `_mds`."""
    record = F.when(F.length("mds_data") >= MDS_MIN_LENGTH, F.struct(*_mds_fields(F.col("mds_data"))))
    cols = ["id", "date_evt", "rw_station_id", "body_id", "body_type"]
    return passes.where(F.col("body_id").startswith(prefix)).select(*cols, record.alias("_mds"))


def _pass_order() -> "F.Column":
    # Ascending pass order: date_evt with NULL last, then id.
    return F.struct(F.col("date_evt").isNull(), F.col("date_evt"), F.col("id"))


def _fold(passes: DataFrame, checkpoints=CHECKPOINT_STATIONS) -> DataFrame:
    order = _pass_order()
    at_checkpoint = F.col("rw_station_id").isin(*checkpoints)
    body = F.col("body_id").alias("vehicle_id")
    counts = passes.select(body, "id").distinct().groupBy("vehicle_id").agg(F.count(F.lit(1)).cast("int").alias("station_pass_count"))
    folded = passes.groupBy(body).agg(
        F.min("date_evt").alias("first_seen_at"),
        F.max("date_evt").alias("last_seen_at"),
        F.min_by(F.struct("rw_station_id", "body_type"), order).alias("_first"),
        F.max_by(F.struct("rw_station_id", "body_type"), order).alias("_last"),
        F.max_by("_mds", F.when(F.col("_mds").isNotNull(), order)).alias("_mds"),
        F.max_by(F.struct("rw_station_id", "date_evt"), F.when(at_checkpoint, order)).alias("_cp"),
    )
    return folded.join(counts, "vehicle_id")


def _mds_fields(mds: "F.Column") -> list:
    return [F.substr(mds, F.lit(start), F.lit(length)).alias(name) for name, start, length in MDS_FIELDS]


def _expand(folded: DataFrame) -> DataFrame:
    return folded.select(
        "vehicle_id", "first_seen_at", "last_seen_at",
        F.col("_first.rw_station_id").alias("first_rw_station"),
        F.col("_last.rw_station_id").alias("last_rw_station"),
        F.col("_first.body_type").alias("first_body_type"),
        F.col("_last.body_type").alias("last_body_type"),
        "station_pass_count",
        *[F.col(f"_mds.{c}").alias(c) for c in MDS_COLUMNS],
        F.col("_cp.rw_station_id").alias("retention_checkpoint_station"),
        F.col("_cp.date_evt").alias("retention_checkpoint_pass_at"),
    )


def fold_passes(passes: DataFrame, prefix: str = REGISTRY_PREFIX, checkpoints=CHECKPOINT_STATIONS) -> DataFrame:
    """Per body: summary, latest long MDS record and latest checkpoint (no project tag)."""
    return _expand(_fold(registry_passes(passes, prefix), checkpoints))


def pass_states(passes: DataFrame, prefix: str = REGISTRY_PREFIX, checkpoints=CHECKPOINT_STATIONS) -> DataFrame:
    """Per body, what `merge_states` needs to add later passes without reading these again."""
    p = registry_passes(passes, prefix).dropDuplicates(["id"]).withColumn("_order", _pass_order())
    place = F.struct("_order", "rw_station_id", "body_type")
    mds = F.struct("_order", *[F.col(f"_mds.{c}").alias(c) for c in MDS_COLUMNS])
    return p.groupBy(F.col("body_id").alias("vehicle_id")).agg(
        F.min("date_evt").alias("first_seen_at"),
        F.max("date_evt").alias("last_seen_at"),
        F.min(place).alias("_first"),
        F.max(place).alias("_last"),
        F.max(F.when(F.col("_mds").isNotNull(), mds)).alias("_mds"),
        F.max(F.when(F.col("rw_station_id").isin(*checkpoints), F.struct("_order", "rw_station_id", "date_evt"))).alias("_cp"),
        F.count(F.lit(1)).alias("station_pass_count"),
    )


def merge_states(states: DataFrame) -> DataFrame:
    """One state per body from those of several sets of passes, none of which share a pass."""
    smallest = [F.min(c).alias(c) for c in ("first_seen_at", "_first")]
    largest = [F.max(c).alias(c) for c in ("last_seen_at", "_last", "_mds", "_cp")]
    return states.groupBy("vehicle_id").agg(*smallest, *largest, F.sum("station_pass_count").alias("station_pass_count"))


def registry_of_states(states: DataFrame, orders: DataFrame) -> DataFrame:
    """The rows that `rebuild_registry` gives for the passes behind these states."""
    m = with_project_match(_expand(states.withColumn("station_pass_count", F.col("station_pass_count").cast("int"))), orders)
    return m.withColumnRenamed("_matched_project_vehicle_no", "project_vehicle_no").select(*REGISTRY_COLUMNS)


def summarize_station_passes(passes: DataFrame, prefix: str = REGISTRY_PREFIX) -> DataFrame:
    """Per body: first and last time, station and body type, and the pass count."""
    return fold_passes(passes, prefix).select(*SUMMARY_COLUMNS)


def latest_mds_attributes(passes: DataFrame, prefix: str = REGISTRY_PREFIX) -> DataFrame:
    """Per body with a long record: the fields decoded from its latest one."""
    p = registry_passes(passes, prefix).where(F.col("_mds").isNotNull())
    latest = p.groupBy(F.col("body_id").alias("vehicle_id")).agg(F.max_by("_mds", _pass_order()).alias("_mds"))
    return latest.select("vehicle_id", "_mds.*")


def latest_checkpoint(passes: DataFrame, prefix: str = REGISTRY_PREFIX, checkpoints=CHECKPOINT_STATIONS) -> DataFrame:
    """Per body with a checkpoint pass: station and time of the latest one."""
    p = registry_passes(passes, prefix).where(F.col("rw_station_id").isin(*checkpoints))
    latest = p.groupBy(F.col("body_id").alias("vehicle_id")).agg(
        F.max_by(F.struct("rw_station_id", "date_evt"), _pass_order()).alias("_cp")
    )
    return latest.select(
        "vehicle_id",
        F.col("_cp.rw_station_id").alias("retention_checkpoint_station"),
        F.col("_cp.date_evt").alias("retention_checkpoint_pass_at"),
    )


def pin_matches(orders: DataFrame) -> DataFrame:
    """composite_pin_no -> smallest project_vehicle_no, over usable PINs.

    A PIN may be shared by two orders; taking the smallest number keeps every
    join on the PIN free of fan-out.
    """
    usable = orders.where(F.col("composite_pin_no").isNotNull() & (F.col("composite_pin_no") != ""))
    return usable.groupBy(F.col("composite_pin_no").alias("_pin")).agg(
        F.min("project_vehicle_no").alias("_matched_project_vehicle_no")
    )


def with_project_match(df: DataFrame, orders: DataFrame, id_col: str = "vehicle_id") -> DataFrame:
    """Add _matched_project_vehicle_no: the order whose PIN equals the id's first 13 characters."""
    pins = pin_matches(orders)
    return df.join(pins, first_13(F.col(id_col)) == pins["_pin"], "left").drop("_pin")


def tag_project_vehicles(registry: DataFrame, orders: DataFrame) -> DataFrame:
    """Set project_vehicle_no where the PIN matches; never clear an existing tag."""
    cols = registry.columns
    m = with_project_match(registry, orders)
    return m.withColumn(
        "project_vehicle_no", F.coalesce(F.col("_matched_project_vehicle_no"), F.col("project_vehicle_no"))
    ).select(*cols)


def rebuild_registry(passes: DataFrame, orders: DataFrame, prefix: str = REGISTRY_PREFIX) -> DataFrame:
    """The registry from all passes, independent of batch boundaries."""
    folded = fold_passes(passes, prefix)
    m = with_project_match(folded, orders)
    return m.withColumnRenamed("_matched_project_vehicle_no", "project_vehicle_no").select(*REGISTRY_COLUMNS)


def merge_registry(registry: DataFrame, batch: DataFrame) -> DataFrame:
    """Fold a batch (per-body fold of new passes) into an existing registry.

    Known bodies keep their first_* values; last_*, the seven MDS fields and
    the checkpoint come from the batch (MDS fields become NULL when the batch
    had no long record, the checkpoint stays when the batch has none); pass
    counts add up; the project tag is kept. New bodies come from the batch.
    """
    r = registry.select(*[F.col(c).alias(f"r_{c}") for c in REGISTRY_COLUMNS])
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in SUMMARY_COLUMNS + MDS_COLUMNS + CHECKPOINT_COLUMNS])
    j = r.join(b, r["r_vehicle_id"] == b["b_vehicle_id"], "full_outer")
    in_batch = F.col("b_vehicle_id").isNotNull()
    known = F.col("r_vehicle_id").isNotNull()

    def old_first(c):
        return F.when(known, F.col(f"r_{c}")).otherwise(F.col(f"b_{c}")).alias(c)

    def batch_first(c):
        return F.when(in_batch, F.col(f"b_{c}")).otherwise(F.col(f"r_{c}")).alias(c)

    has_cp = F.col("b_retention_checkpoint_station").isNotNull() | F.col("b_retention_checkpoint_pass_at").isNotNull()
    return j.select(
        F.coalesce("r_vehicle_id", "b_vehicle_id").alias("vehicle_id"),
        old_first("first_seen_at"),
        batch_first("last_seen_at"),
        old_first("first_rw_station"),
        batch_first("last_rw_station"),
        old_first("first_body_type"),
        batch_first("last_body_type"),
        (F.coalesce("r_station_pass_count", F.lit(0)) + F.coalesce("b_station_pass_count", F.lit(0)))
        .cast("int")
        .alias("station_pass_count"),
        *[batch_first(c) for c in MDS_COLUMNS],
        F.when(has_cp, F.col("b_retention_checkpoint_station")).otherwise(F.col("r_retention_checkpoint_station")).alias("retention_checkpoint_station"),
        F.when(has_cp, F.col("b_retention_checkpoint_pass_at")).otherwise(F.col("r_retention_checkpoint_pass_at")).alias("retention_checkpoint_pass_at"),
        F.col("r_project_vehicle_no").alias("project_vehicle_no"),
    )


def stranded_bodies(registry: DataFrame, as_of, hours: float = 24) -> DataFrame:
    """Bodies whose last pass is a checkpoint at least `hours` before as_of (shop wall clock)."""
    at = F.lit(as_of).cast("timestamp_ntz")
    dwell = F.timestamp_diff("MICROSECOND", F.col("retention_checkpoint_pass_at"), at) / F.lit(3.6e9)
    return (
        registry.where(
            F.col("retention_checkpoint_pass_at").isNotNull()
            & (F.col("last_seen_at") == F.col("retention_checkpoint_pass_at"))
        )
        .select("vehicle_id", "retention_checkpoint_station", "retention_checkpoint_pass_at", dwell.alias("dwell_hours"))
        .where(F.col("dwell_hours") >= hours)
    )


def station_throughput(passes: DataFrame) -> DataFrame:
    """Per read/write station and shop day: passes, distinct bodies and empty-skid passes.

    Copies of a pass (same id) count once. A body counts when the pass is not
    an empty skid and its body id is not blank.
    """
    p = passes.select("id", "rw_station_id", "date_evt", "skid_is_empty", "body_id").dropDuplicates(["id"])
    empty = F.coalesce(F.col("skid_is_empty") == 1, F.lit(False))
    body = F.when(~empty & (F.trim("body_id") != ""), F.col("body_id"))
    return p.groupBy("rw_station_id", F.to_date("date_evt").alias("day")).agg(
        F.count(F.lit(1)).alias("passes"),
        F.countDistinct(body).alias("bodies"),
        F.count_if(empty).alias("empty_skid_passes"),
    )


def station_transitions(passes: DataFrame) -> DataFrame:
    """How often each station follows another on the way of a body, and how long that takes.

    A body's passes are ordered by time, then id; those without a time are left out.
    """
    cols = ["id", "date_evt", "rw_station_id", "body_id"]
    p = passes.where(F.col("body_id").startswith(REGISTRY_PREFIX) & F.col("date_evt").isNotNull()).select(*cols).dropDuplicates(["id"])
    way = Window.partitionBy("body_id").orderBy("date_evt", "id")
    following = F.lead(F.struct(F.col("rw_station_id").alias("to_station"), F.col("date_evt").alias("at"))).over(way)
    steps = p.withColumn("_next", following).where(F.col("_next").isNotNull())
    seconds = F.timestamp_diff("MICROSECOND", F.col("date_evt"), F.col("_next.at")) / F.lit(1e6)
    g = steps.groupBy(F.col("rw_station_id").alias("from_station"), F.col("_next.to_station").alias("to_station")).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("body_id").alias("bodies"),
        F.percentile(seconds, 0.5).alias("median_seconds"),
        F.percentile(seconds, 0.9).alias("p90_seconds"),
    )
    share = F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_station"))
    return g.select("from_station", "to_station", "transitions", "bodies", share.alias("share"), "median_seconds", "p90_seconds")
