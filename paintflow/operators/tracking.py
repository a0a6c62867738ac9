"""Conveyor tracking: tag messages -> current state of every position.

A landed message is `(seq, received_at, message)`; `seq` is the arrival order
and rows sharing a seq are copies. A data change carries a PLC tag and a
value. Body tags carry a 30-character telegram describing the body on the
position; carrier tags carry the skid number. Devices map each carrier tag to
the body tag of its position.

The position state is last-write-wins per position, by seq. It is computed
as one aggregate per body tag with conditional `max_by` (the body fields from
the highest-seq valid telegram, the carrier from the highest-seq non-empty
carrier message, the update time from the highest-seq applied message of
either kind). The aggregate is partial before the shuffle, so a tag carrying a
large share of all messages never gathers its raw rows on one task, and copies
of a message are harmless because `max_by` is idempotent. Because every field
is a max over seq, applying the messages in consecutive runs gives the same
table as applying them at once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paintflow.functions.columns import normalize_tag, shop_instant, shop_wall_clock, trim_spaces

TELEGRAM_LENGTH = 30
# Telegram fields (1-based start, length).
TELEGRAM_FIELDS = (
    ("vehicle_id", 1, 14),
    ("body_type", 15, 5),
    ("color_code", 20, 4),
    ("platform_code", 24, 3),
    ("black_roof_flag", 27, 1),
    ("rework_flag", 28, 1),
    ("reserved_1", 29, 1),
    ("reserved_2", 30, 1),
)
VEHICLE_FIELDS = [f[0] for f in TELEGRAM_FIELDS] + ["raw_data"]

POSITION_COLUMNS = [
    "id", "plc", "tag", "rb_index", "remark", "process_area", "carrier_id", "carrier_type", "vehicle_id",
    "body_type", "color_code", "platform_code", "black_roof_flag", "rework_flag", "reserved_1", "reserved_2",
    "raw_data", "position_created_at", "vehicle_updated_at",
]

# Carrier ts accepted as an instant: ISO date-time with 1-6 fraction digits and 'Z'.
CARRIER_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}Z$"

# ts accepted as a message's event time: ISO date-time with up to 6 fraction digits and 'Z' or an offset.
EVENT_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"

# Names given to codes first seen in telegrams, by dictionary kind.
UNDEFINED_CODE_PREFIX = {
    "body_type": "未定义车型-",
    "color_code": "未定义颜色-",
    "platform_code": "未定义平台-",
}

_NUMBER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def parse_messages(raw: DataFrame) -> DataFrame:
    """Parse every landed message once; keep the fields the later steps need.

    Adds: is_object, type, raw_tag, value, value_is_number, ts, has_value.
    The parse is projected on its own so that it runs once per row: the
    parsed variant is referenced by many later expressions, and the optimizer
    does not inline an expensive expression into several consumers.
    """
    parsed = raw.select(
        "seq", "received_at", "message",
        # As the only element of an array, so that text after the object makes the message invalid.
        F.try_parse_json(F.concat(F.lit("["), "message", F.lit("]"))).alias("_v"),
    )
    fields = parsed.select(
        "seq", "received_at",
        (
            F.try_variant_get("_v", "$[0]", "variant").isNotNull()
            & F.try_variant_get("_v", "$[1]", "variant").isNull()
            & F.regexp_like(F.col("message"), F.lit(r"(?s)^\s*\{.*\}\s*$"))
        ).alias("is_object"),
        F.try_variant_get("_v", "$[0].type", "string").alias("_type"),
        F.try_variant_get("_v", "$[0].tag", "variant").alias("_tag"),
        F.try_variant_get("_v", "$[0].value", "variant").alias("_value"),
        F.try_variant_get("_v", "$[0].ts", "variant").alias("_ts"),
    )
    kinds = fields.select(
        "seq", "received_at", "is_object", "_type", "_tag", "_value", "_ts",
        F.schema_of_variant("_tag").alias("_tag_kind"),
        F.schema_of_variant("_value").alias("_value_kind"),
        F.schema_of_variant("_ts").alias("_ts_kind"),
    )
    # Parse metrics (messages seen, JSON objects among them). The observation
    # also keeps filters on the parsed fields from being pushed below the
    # parse, where they would re-parse each message once per referenced field.
    kinds = kinds.observe(
        f"message_parse_{uuid.uuid4().hex[:12]}",
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("is_object")).alias("json_objects"),
    )
    obj = F.col("is_object")
    value_kind = F.col("_value_kind")
    is_number = value_kind.isin(*_NUMBER_KINDS) | value_kind.startswith("DECIMAL")
    present = F.col("_value").isNotNull() & (value_kind != "VOID")
    return kinds.select(
        "seq",
        "received_at",
        F.coalesce(obj, F.lit(False)).alias("is_object"),
        F.when(obj, F.col("_type")).alias("type"),
        F.when(obj & (F.col("_tag_kind") == "STRING"), F.col("_tag").cast("string")).alias("raw_tag"),
        F.when(obj, F.when(present, F.col("_value").cast("string")).otherwise(F.lit(""))).alias("value"),
        F.coalesce(obj & is_number, F.lit(False)).alias("value_is_number"),
        F.when(obj, F.when(F.col("_ts_kind") == "STRING", F.col("_ts").cast("string")).otherwise(F.lit(""))).alias("ts"),
        F.when(obj, present).alias("has_value"),
    )


def is_data_change() -> "F.Column":
    return (
        F.col("is_object")
        & F.coalesce(F.col("type") == "dataChange", F.lit(False))
        & F.coalesce(F.col("raw_tag") != "", F.lit(False))
    )


def decode_messages(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Data changes with a non-empty tag: seq, received_at, tag, value, value_is_number, ts.

    With dedupe=False copies of a message are kept; callers that only take
    maxima per key skip the shuffle that removing them costs.
    """
    return decode_parsed(parse_messages(raw), dedupe)


def decode_parsed(parsed: DataFrame, dedupe: bool = True) -> DataFrame:
    """decode_messages over the output of parse_messages."""
    p = parsed.where(is_data_change())
    out = p.select("seq", "received_at", F.col("raw_tag").alias("tag"), "value", "value_is_number", "ts")
    return out.dropDuplicates(["seq"]) if dedupe else out


def normalize_tags(decoded: DataFrame) -> DataFrame:
    """One row per distinct raw tag with its normalized form and message count."""
    g = decoded.groupBy(F.col("tag").alias("raw_tag")).agg(F.countDistinct("seq").alias("message_count"))
    return g.select("raw_tag", normalize_tag("raw_tag").alias("tag"), "message_count")


def tag_routes(devices: DataFrame) -> DataFrame:
    """Body routes (each device tag to itself) and carrier routes (carrier tag to body tag).

    `devices` are the current devices with file_id, plc_index and list_index
    giving file order, and a raw `carrier_tag`, where '' means none; when a carrier
    tag belongs to several devices the last one in file order wins.
    """
    d = devices.where(F.col("tag").isNotNull())
    body = d.select(normalize_tag("tag").alias("route_tag")).distinct().select(
        "route_tag", F.lit("body").alias("kind"), F.col("route_tag").alias("body_tag")
    )
    order = F.struct("file_id", "plc_index", "list_index")
    car = d.where(F.col("carrier_tag").isNotNull() & (F.col("carrier_tag") != ""))
    car = car.groupBy(normalize_tag("carrier_tag").alias("route_tag")).agg(
        F.max_by(normalize_tag("tag"), order).alias("body_tag")
    )
    return body.unionByName(car.select("route_tag", F.lit("carrier").alias("kind"), "body_tag"))


def route_messages(decoded: DataFrame, routes: DataFrame) -> DataFrame:
    """Label each data change as a carrier update for a body tag, or as a body update."""
    carriers = routes.where(F.col("kind") == "carrier").select(F.col("route_tag").alias("_rt"), F.col("body_tag").alias("_bt"))
    d = decoded.withColumn("_nt", normalize_tag("tag"))
    j = d.join(carriers, d["_nt"] == carriers["_rt"], "left")
    is_carrier = F.col("_bt").isNotNull()
    return j.select(
        "seq",
        "received_at",
        F.when(is_carrier, "carrier").otherwise("body").alias("kind"),
        F.when(is_carrier, F.col("_bt")).otherwise(F.col("_nt")).alias("body_tag"),
        "value",
        "value_is_number",
        "ts",
    )


def is_valid_telegram() -> "F.Column":
    return (F.col("kind") == "body") & ~F.col("value_is_number") & (F.length("value") == TELEGRAM_LENGTH)


def telegram_fields(value: "F.Column") -> list:
    return [F.substr(value, F.lit(s), F.lit(n)).alias(name) for name, s, n in TELEGRAM_FIELDS]


def decode_body_telegrams(routed: DataFrame) -> DataFrame:
    """Valid 30-character body telegrams sliced into the vehicle fields."""
    t = routed.where(is_valid_telegram())
    return t.select("seq", "received_at", "body_tag", *telegram_fields(F.col("value")), F.col("value").alias("raw_data"))


def carrier_ts_instant() -> "F.Column":
    ok = F.coalesce(F.regexp_like(F.col("ts"), F.lit(CARRIER_TS_PATTERN)), F.lit(False))
    # The cast reads the trailing 'Z' as UTC, whatever the session zone is.
    return F.when(ok, F.col("ts").try_cast("timestamp"))


def legacy_ts_instant() -> "F.Column":
    """The older service's reading of ts, for every message kind.

    With a 'T': '+08:00' and '-08:00' are removed, then the text must be
    'yyyy-MM-ddTHH:mm:ss' with or (when it has a '.') without a 1-6 digit
    fraction; without a 'T' it must be 'yyyy-MM-dd HH:mm:ss'. The wall-clock
    time is shop time. Anything else gives NULL (the caller falls back to the
    landing clock).
    """
    ts = F.col("ts")
    clean = F.replace(F.replace(ts, F.lit("+08:00"), F.lit("")), F.lit("-08:00"), F.lit(""))

    def parse(text, fmt):
        # Parsed in the session zone and read back as wall-clock time.
        return F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz")

    wall = (
        F.when(ts.contains("T") & clean.contains("."), parse(clean, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
        .when(ts.contains("T"), parse(clean, "yyyy-MM-dd'T'HH:mm:ss"))
        .otherwise(parse(ts, "yyyy-MM-dd HH:mm:ss"))
    )
    return shop_instant(wall)


def event_ts_instant() -> "F.Column":
    """ts as an instant if it is an ISO date and time with up to 6 fraction digits and 'Z' or an offset."""
    ok = F.coalesce(F.regexp_like(F.col("ts"), F.lit(EVENT_TS_PATTERN)), F.lit(False))
    return F.when(ok, F.col("ts").try_cast("timestamp"))


UPDATE_TIME_MODES = ("current", "legacy", "event_time")


def with_update_time(routed: DataFrame, mode: str = "current") -> DataFrame:
    """Add update_time and used_ts.

    current: body updates use received_at; carrier updates use ts when it is a
    well-formed UTC time ('...Z'), else received_at. legacy: every message uses
    its ts read by the older rule (see legacy_ts_instant), else received_at.
    event_time: every message uses its ts if that names an instant, else received_at.
    """
    if mode not in UPDATE_TIME_MODES:
        raise ValueError(f"unknown update-time mode {mode!r}")
    if mode == "current":
        inst = F.when(F.col("kind") == "carrier", carrier_ts_instant())
    elif mode == "event_time":
        inst = event_ts_instant()
    else:
        inst = F.when(F.col("ts") != "", legacy_ts_instant())
    return routed.withColumn("used_ts", inst.isNotNull()).withColumn(
        "update_time", F.coalesce(inst, F.col("received_at"))
    )


def resolve_update_time(routed: DataFrame, mode: str = "current") -> DataFrame:
    return with_update_time(routed, mode).select("seq", "kind", "update_time", "used_ts")


def is_applied_carrier() -> "F.Column":
    """Carrier value that sets carrier_id: a non-empty string ('0' included) or a non-zero number."""
    nonzero_number = F.col("value_is_number") & (F.col("value").try_cast("double") != 0)
    nonempty_string = ~F.col("value_is_number") & (F.col("value") != "")
    return (F.col("kind") == "carrier") & F.coalesce(nonzero_number | nonempty_string, F.lit(False))


def position_updates(routed: DataFrame, time_mode: str = "current") -> DataFrame:
    """Per body tag: last body telegram, last carrier value and last update, by seq.

    Output: body_tag, body (struct of the vehicle fields, seq), carrier
    (struct of carrier_id, update_time, seq), last (struct of update_time, seq).
    Rows that change nothing (invalid telegrams, empty carriers) are ignored.
    time_mode picks the update-time rule (see with_update_time).
    """
    r = with_update_time(routed, time_mode)
    body_ok = is_valid_telegram()
    carrier_ok = is_applied_carrier()
    r = r.where(body_ok | carrier_ok)
    body = F.struct(*telegram_fields(F.col("value")), F.col("value").alias("raw_data"), F.col("update_time"), F.col("seq"))
    carrier = F.struct(F.col("value").alias("carrier_id"), F.col("update_time"), F.col("seq"))
    return r.groupBy("body_tag").agg(
        F.max_by(body, F.when(body_ok, F.col("seq"))).alias("body"),
        F.max_by(carrier, F.when(carrier_ok, F.col("seq"))).alias("carrier"),
        F.max_by(F.struct(F.col("update_time"), F.col("seq")), F.col("seq")).alias("last"),
    )


def merge_position_updates(old: DataFrame, new: DataFrame) -> DataFrame:
    """Combine two update aggregates per body tag, keeping the higher seq of each part."""
    u = old.unionByName(new)
    return u.groupBy("body_tag").agg(
        F.max_by("body", F.col("body.seq")).alias("body"),
        F.max_by("carrier", F.col("carrier.seq")).alias("carrier"),
        F.max_by("last", F.col("last.seq")).alias("last"),
    )


def apply_position_updates(positions: DataFrame, updates: DataFrame, body: bool = True, carrier: bool = True) -> DataFrame:
    """Overwrite positions with their updates; unknown tags insert nothing."""
    u = updates.withColumnRenamed("body_tag", "_ut")
    j = positions.join(u, positions["tag"] == u["_ut"], "left")
    cols = []
    for c in POSITION_COLUMNS:
        if body and c in VEHICLE_FIELDS:
            cols.append(F.when(F.col("body").isNotNull(), F.col(f"body.{c}")).otherwise(F.col(c)).alias(c))
        elif carrier and c == "carrier_id":
            cols.append(F.when(F.col("carrier").isNotNull(), F.col("carrier.carrier_id")).otherwise(F.col(c)).alias(c))
        elif c == "vehicle_updated_at":
            parts = []
            if body:
                parts.append(F.col("body"))
            if carrier:
                parts.append(F.col("carrier"))
            if body and carrier:
                newest = F.when(F.col("last").isNotNull(), F.col("last.update_time"))
            elif body:
                newest = F.col("body.update_time")
            else:
                newest = F.col("carrier.update_time")
            cols.append(F.coalesce(newest, F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def routed_messages(raw: DataFrame, routes: DataFrame, dedupe: bool = False) -> DataFrame:
    return route_messages(decode_messages(raw, dedupe=dedupe), routes)


def apply_body_updates(positions: DataFrame, routed: DataFrame) -> DataFrame:
    """Vehicle fields from each position's last valid telegram; vehicle_updated_at its received_at."""
    body_only = routed.where(is_valid_telegram())
    return apply_position_updates(positions, position_updates(body_only), body=True, carrier=False)


def apply_carrier_updates(positions: DataFrame, routed: DataFrame) -> DataFrame:
    """carrier_id from each position's last non-empty carrier message; vehicle fields stay."""
    carrier_only = routed.where(F.col("kind") == "carrier")
    return apply_position_updates(positions, position_updates(carrier_only), body=False, carrier=True)


def track_positions(positions: DataFrame, routed: DataFrame, time_mode: str = "current") -> DataFrame:
    """Apply all routed messages: body and carrier fields, last write wins per position."""
    return apply_position_updates(positions, position_updates(routed, time_mode))


def clear_positions(positions: DataFrame, tags) -> DataFrame:
    """Null the vehicle fields and update time of the listed tags; keep the carrier."""
    hit = F.col("tag").isin(*list(tags)) if tags else F.lit(False)
    cols = [
        F.when(hit, F.lit(None).cast("string" if c != "vehicle_updated_at" else "timestamp")).otherwise(F.col(c)).alias(c)
        if c in VEHICLE_FIELDS + ["vehicle_updated_at"]
        else F.col(c)
        for c in POSITION_COLUMNS
    ]
    return positions.select(*cols)


def applied_telegrams(routed: DataFrame, positions: DataFrame) -> DataFrame:
    """Every valid telegram whose body tag is a known position (not only the latest)."""
    t = decode_body_telegrams(routed)
    known = positions.select(F.col("tag").alias("_pt")).distinct()
    return t.join(known, t["body_tag"] == known["_pt"], "left_semi")


def discover_codes(telegrams: DataFrame, codes: DataFrame) -> DataFrame:
    """Codes seen in applied telegrams but missing from the dictionary, marked undefined."""
    kinds = list(UNDEFINED_CODE_PREFIX)
    stack = "stack(3, " + ", ".join(f"'{k}', {k}" for k in kinds) + ") as (kind, code)"
    seen = telegrams.select("received_at", F.expr(stack)).groupBy("kind", "code").agg(
        F.min("received_at").alias("first_seen")
    )
    return unknown_codes(seen, codes)


def unknown_codes(seen: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows of `seen` (kind, code, first_seen) that the dictionary lacks, named as undefined."""
    known = codes.select("kind", "code")
    new = seen.join(known, ["kind", "code"], "left_anti")
    prefix = F.create_map(*[x for k, v in UNDEFINED_CODE_PREFIX.items() for x in (F.lit(k), F.lit(v))])
    return new.select(
        "kind", "code", F.concat(prefix[F.col("kind")], F.col("code")).alias("name"),
        F.lit(False).alias("is_defined"), "first_seen",
    )


def rejected_messages(raw: DataFrame, routes: DataFrame, positions: DataFrame) -> DataFrame:
    """Every landed message that changes no position, with the first reason that holds."""
    return rejected_parsed(parse_messages(raw), routes, positions)


def rejected_parsed(parsed: DataFrame, routes: DataFrame, positions: DataFrame) -> DataFrame:
    """rejected_messages over the output of parse_messages."""
    carriers = routes.where(F.col("kind") == "carrier").select(F.col("route_tag").alias("_rt"), F.col("body_tag").alias("_bt"))
    known = positions.select(F.col("tag").alias("_pt")).distinct()
    p = parsed.withColumn("_nt", F.when(F.col("raw_tag").isNotNull(), normalize_tag("raw_tag")))
    j = p.join(carriers, p["_nt"] == carriers["_rt"], "left")
    j = j.withColumn("kind", F.when(F.col("_bt").isNotNull(), "carrier").otherwise("body"))
    j = j.withColumn("body_tag", F.coalesce("_bt", "_nt"))
    j = j.join(known, j["body_tag"] == known["_pt"], "left")
    empty_carrier = (F.col("kind") == "carrier") & ~is_applied_carrier()
    bad_length = (F.col("kind") == "body") & ~is_valid_telegram()
    reason = (
        F.when(~F.col("is_object"), "bad_json")
        .when(F.coalesce(F.col("type") != "dataChange", F.lit(True)), "other_type")
        .when(F.coalesce(F.col("raw_tag") == "", F.lit(True)), "no_tag")
        .when(F.col("_pt").isNull(), "unknown_tag")
        .when(empty_carrier, "empty_carrier")
        .when(bad_length, "bad_length")
    )
    out = j.select("seq", "received_at", reason.alias("reason"), "raw_tag")
    # Copies of a message have the same reason, so only rejected rows need to be shuffled.
    return out.where(F.col("reason").isNotNull()).dropDuplicates(["seq"])


# Position queries -----------------------------------------------------------


def find_position(positions: DataFrame, tag: str | None = None, rb_index: str | None = None) -> DataFrame:
    if tag is not None:
        return positions.where(F.col("tag") == tag).orderBy("id").limit(1)
    if rb_index is not None:
        return positions.where(F.col("rb_index") == rb_index).orderBy("id").limit(1)
    raise ValueError("give tag or rb_index")


def list_positions(positions: DataFrame, plc: str | None = None) -> DataFrame:
    p = positions if plc is None else positions.where(F.col("plc") == plc)
    return p.orderBy("id")


def occupied_positions(positions: DataFrame) -> DataFrame:
    return positions.where(F.col("vehicle_id").isNotNull()).orderBy(F.desc_nulls_first("vehicle_updated_at"), "id")


def empty_positions(positions: DataFrame) -> DataFrame:
    return positions.where(F.col("vehicle_id").isNull()).orderBy("id")


def occupancy_stats(positions: DataFrame) -> DataFrame:
    """Total, occupied and empty positions per PLC, plus one overall row (plc NULL, is_total)."""
    g = positions.rollup("plc").agg(
        F.grouping("plc").alias("_g"),
        F.count(F.lit(1)).alias("total_positions"),
        F.count_if(F.col("vehicle_id").isNotNull()).alias("occupied"),
        F.count_if(F.col("vehicle_id").isNull()).alias("empty"),
    )
    return g.select("plc", (F.col("_g") == 1).alias("is_total"), "total_positions", "occupied", "empty")


# History-based queries ------------------------------------------------------


def mark_run_starts(df: DataFrame, key: str, seq: str, value: str, slice_col: str) -> DataFrame:
    """Flag `_start` on rows whose value differs from the previous row of their key.

    Rows are ordered by `seq` within each key. The comparison runs in two
    levels so that a key holding a large share of the rows is split over many
    tasks: a window per (key, slice) finds changes inside a slice, and one
    summary row per slice (its first and last value) is stitched per key to
    decide the first row of each slice. Slices must follow the seq order.
    """
    in_slice = Window.partitionBy(key, slice_col).orderBy(seq)
    t = df.withColumn("_prev", F.lag(value).over(in_slice)).withColumn("_rn", F.row_number().over(in_slice))
    slices = df.groupBy(key, slice_col).agg(F.max_by(value, seq).alias("_last_value"))
    by_key = Window.partitionBy(key).orderBy(F.asc_nulls_first(slice_col))
    slices = slices.select(
        key, slice_col,
        F.lag("_last_value").over(by_key).alias("_prev_slice_value"),
        F.lag(F.lit(1)).over(by_key).isNotNull().alias("_has_prev_slice"),
    )
    t = t.join(slices, [key, slice_col], "left")
    first_in_slice = F.col("_rn") == 1
    prev = F.when(first_in_slice, F.col("_prev_slice_value")).otherwise(F.col("_prev"))
    has_prev = F.when(first_in_slice, F.col("_has_prev_slice")).otherwise(F.lit(True))
    starts = ~has_prev | ~F.col(value).eqNullSafe(prev)
    return t.withColumn("_start", starts).drop("_prev", "_rn", "_prev_slice_value", "_has_prev_slice")


# Width of the time slices that ordered per-key computations are split into.
SLICE_UNIT = "hour"


def time_slice(c: str | F.Column, unit: str = SLICE_UNIT) -> F.Column:
    """The slice a time falls in (a truncated timestamp)."""
    return F.date_trunc(unit, F.col(c) if isinstance(c, str) else c)


# Range of seq numbers in each slice of a computation that follows the order of arrival.
SLICE_WIDTH = 1_000_000
# Messages (of all keys) that such a slice should hold; see `slice_width`.
SLICE_MESSAGES = 1_000_000


def slice_width(raw: DataFrame, messages: int = SLICE_MESSAGES) -> int:
    """The range of seq numbers that holds about so many messages; seq may have wide gaps."""
    low, high, n = raw.agg(F.min("seq"), F.max("seq"), F.count("seq")).first()
    return max(1, -(-(high - low + 1) * messages // n)) if n else SLICE_WIDTH


def seq_slice(width: int = SLICE_WIDTH) -> F.Column:
    """The slice a message falls in by its place in the order of arrival."""
    return F.expr(f"seq div {int(width)}L")


def position_dwell_times(telegrams: DataFrame, slice_width: int = SLICE_WIDTH) -> DataFrame:
    """position_stays without the seq of their first telegram."""
    return position_stays(telegrams, slice_width).drop("first_seq")


def position_stays(telegrams: DataFrame, slice_width: int = SLICE_WIDTH) -> DataFrame:
    """Stays: maximal runs of consecutive telegrams with the same vehicle id per tag.

    One row per stay with its first seq, its arrival, the next stay's arrival as departure,
    the dwell in seconds (NULL while open) and the telegram count. `telegrams`
    must hold one row per message (copies removed). Only `seq` orders them; landing
    times may run backwards.

    Telegrams are ordered only within slices of seq and reduced to runs there, so a tag
    with a large share of the messages is spread over many tasks. Only the first run of a
    slice can continue an earlier one, so one summary row per slice is enough to
    stitch the slices of a tag.
    """
    t = telegrams.select(F.col("body_tag").alias("tag"), "seq", "received_at", "vehicle_id", seq_slice(slice_width).alias("_slice"))
    in_slice = Window.partitionBy("tag", "_slice").orderBy("seq")
    is_first = F.lag("seq").over(in_slice).isNull()
    changed = is_first | ~F.col("vehicle_id").eqNullSafe(F.lag("vehicle_id").over(in_slice))
    t = t.withColumn("_changed", changed.cast("int")).withColumn("_run", F.sum("_changed").over(in_slice))
    start = F.struct("seq", F.col("received_at").alias("at"), "vehicle_id")
    runs = t.groupBy("tag", "_slice", "_run").agg(F.min(start).alias("_start"), F.count(F.lit(1)).alias("telegrams"))

    slices = runs.groupBy("tag", "_slice").agg(
        F.min("_start").alias("_first"),
        F.min(F.when(F.col("_run") == 2, F.col("_start"))).alias("_second"),
        F.max("_start").alias("_last"),
    )
    of_tag = Window.partitionBy("tag").orderBy("_slice")
    before = F.lag("_last").over(of_tag)
    slices = slices.withColumn("_continues", before.isNotNull() & before["vehicle_id"].eqNullSafe(F.col("_first.vehicle_id")))
    # The stays that begin in a slice: the first of them, and the last.
    begins = F.when(~F.col("_continues"), F.col("_first")).otherwise(F.col("_second"))
    open_stay = F.when(F.col("_second").isNotNull() | ~F.col("_continues"), F.col("_last.seq"))
    # Later slices come first in the second order: a frame that only grows takes one pass.
    earlier = of_tag.rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("tag").orderBy(F.desc("_slice")).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        "tag", "_slice", "_continues",
        F.last(open_stay, ignorenulls=True).over(earlier).alias("_carried"),
        F.last(begins["at"], ignorenulls=True).over(later).alias("_next_at"),
    )
    following = F.lead("_start").over(Window.partitionBy("tag", "_slice").orderBy("_run"))
    pieces = runs.withColumn("_following", following).join(slices, ["tag", "_slice"])
    continues = F.col("_continues") & (F.col("_run") == 1)
    stay = F.when(continues, F.col("_carried")).otherwise(F.col("_start.seq"))
    left_at = F.when(F.col("_following").isNotNull(), F.col("_following.at")).otherwise(F.col("_next_at"))
    stays = pieces.select("tag", stay.alias("first_seq"), "_start", left_at.alias("left_at"), "telegrams").groupBy("tag", "first_seq").agg(
        F.min("_start").alias("_start"), F.max_by("left_at", "_start.seq").alias("left_at"), F.sum("telegrams").alias("telegrams")
    )
    dwell = (F.unix_micros("left_at") - F.unix_micros("_start.at")) / F.lit(1e6)
    return stays.select(
        "first_seq", "tag", F.col("_start.at").alias("arrived_at"), "_start.vehicle_id", "left_at", dwell.alias("dwell_seconds"), "telegrams"
    )


def carrier_changes(routed: DataFrame, positions: DataFrame, slice_width: int = SLICE_WIDTH) -> DataFrame:
    """Per position: how often its carrier number changed in the messages, and when last.

    The sequence of a position starts with its stored carrier_id, followed by
    its applied carrier values in seq order; each adjacent pair with different
    values is a change, stamped with the update time of the message.
    """
    r = with_update_time(routed).where(is_applied_carrier())
    msgs = r.select(F.col("body_tag").alias("tag"), "seq", F.col("value").alias("carrier"), "update_time",
                    seq_slice(slice_width).alias("_slice"))
    known = positions.select(F.col("tag").alias("_pt")).distinct()
    msgs = msgs.join(known, msgs["tag"] == known["_pt"], "left_semi")
    start = positions.select(
        "tag", F.lit(None).cast("bigint").alias("seq"), F.col("carrier_id").alias("carrier"),
        F.lit(None).cast("timestamp").alias("update_time"), F.lit(None).cast("bigint").alias("_slice"),
    ).withColumn("seq", F.lit(-(2**63)).cast("bigint"))
    marked = mark_run_starts(start.unionByName(msgs), "tag", "seq", "carrier", "_slice")
    changes = marked.where(F.col("_start") & (F.col("seq") > F.lit(-(2**63)).cast("bigint")))
    per = changes.groupBy("tag").agg(F.count(F.lit(1)).alias("changes"), F.max_by("update_time", "seq").alias("last_changed_at"))
    out = positions.select(F.col("id").alias("position_id"), "tag", F.col("carrier_id").alias("start_carrier_id")).join(per, "tag", "left")
    return out.select(
        "position_id", "tag", "start_carrier_id",
        F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes"), "last_changed_at",
    )


def position_at_inspection(detections: DataFrame, telegrams: DataFrame, positions: DataFrame, slice_unit: str = SLICE_UNIT) -> DataFrame:
    """For each inspection, the last telegram of that vehicle at or before the inspection.

    An as-of join expressed as a union plus a running maximum: telegrams and
    inspections of one vehicle are ordered by shop time (telegrams first on
    ties) and each inspection takes the highest-seq telegram seen so far.
    The window is keyed by (vehicle, time slice) with the carried maximum of
    earlier slices joined back from one summary row per (vehicle, slice), so a
    placeholder vehicle id with very many telegrams is split across tasks.
    """
    tel = telegrams.select(
        trim_spaces("vehicle_id").alias("vehicle_id"),
        shop_wall_clock("received_at").alias("_t"),
        F.lit(0).alias("_kind"),
        F.struct("seq", F.col("body_tag").alias("tag"), "received_at").alias("_tel"),
        F.lit(None).cast("bigint").alias("history_id"),
        F.lit(None).cast("timestamp_ntz").alias("detect_time"),
    )
    det = detections.select(
        "vehicle_id",
        F.col("detect_time").alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(tel.schema["_tel"].dataType).alias("_tel"),
        "history_id",
        "detect_time",
    )
    # Only telegrams of inspected vehicles take part in the ordering.
    tel = tel.join(det.select("vehicle_id").distinct(), "vehicle_id", "left_semi")
    u = tel.unionByName(det).withColumn("_day", time_slice("_t", slice_unit))
    w = Window.partitionBy("vehicle_id", "_day").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    u = u.withColumn("_best_in_day", F.max_by("_tel", F.col("_tel.seq")).over(w))
    # One row per (vehicle, day) holding telegrams or inspections: the best
    # telegram of the day, and the best of all earlier days carried forward.
    tel_days = tel.withColumn("_day", time_slice("_t", slice_unit)).groupBy("vehicle_id", "_day").agg(
        F.max_by("_tel", F.col("_tel.seq")).alias("_db")
    )
    det_days = det.select("vehicle_id", time_slice("_t", slice_unit).alias("_day"), F.lit(None).cast(tel.schema["_tel"].dataType).alias("_db"))
    days = tel_days.unionByName(det_days).groupBy("vehicle_id", "_day").agg(F.max_by("_db", F.col("_db.seq")).alias("_db"))
    carry_w = Window.partitionBy("vehicle_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_carry", F.max_by("_db", F.col("_db.seq")).over(carry_w))
    d = u.where(F.col("_kind") == 1).join(days.select("vehicle_id", "_day", "_carry"), ["vehicle_id", "_day"], "left")
    best = F.when(
        F.col("_carry").isNull() | (F.coalesce(F.col("_best_in_day.seq"), F.lit(-(2**62))) > F.col("_carry.seq")),
        F.col("_best_in_day"),
    ).otherwise(F.col("_carry"))
    d = d.withColumn("_b", best)
    pos = positions.groupBy(F.col("tag").alias("_ptag")).agg(F.min("id").alias("position_id"))
    d = d.join(pos, F.col("_b.tag") == pos["_ptag"], "left")
    return d.select(
        "history_id", "vehicle_id", "detect_time", F.col("_b.tag").alias("tag"), "position_id",
        F.col("_b.received_at").alias("seen_at"),
    )
