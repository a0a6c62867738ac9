"""Warehouse facts, dimensions and marts.

Inputs are the position table, project orders, the body registry, the
defect summary and the small dictionaries. Dictionaries (process areas,
carrier types, vehicle codes) are fixed plant tables and are broadcast; the
project orders are folded to one row per PIN first, so every lookup join is
free of fan-out. Per-vehicle "latest row" choices use `max_by` on an ordering
struct, which aggregates partially before the shuffle; a placeholder id
repeated on many rows therefore never gathers its rows on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paintflow.functions.columns import blank_to_null, is_true_flag, shop_wall_clock, trim_spaces
from paintflow.operators.registry import with_project_match

PRODUCT_PREFIX = "782026"
EMPTY_VEHICLE_ID = "-" * 14

# Reason texts for abnormal positions, by abnormal type, and the fallback.
ABNORMAL_REASONS = {
    "non_product_prefix": "carrier_id 非 0，但 vehicle_id 前缀不是 782026 且无项目车编号。",
    "empty_vehicle_id_with_carrier": "carrier_id 非 0，但 vehicle_id 为 --------------。",
    "blank_vehicle_id_with_carrier": "carrier_id 非 0，但 vehicle_id 为空。",
}
ABNORMAL_REASON_OTHER = "carrier_id 非 0，但当前占位不满足正常车规则。"

# Display names of the entity types.
ENTITY_TYPE_NAMES = {
    "project_vehicle": "项目车",
    "product_vehicle": "产品车(量产车)",
    "abnormal_vehicle": "异常车",
}

POSITION_FACT_COLUMNS = [
    "position_id", "plc", "tag", "rb_index", "full_rb_code", "remark", "process_area", "carrier_id",
    "carrier_type", "vehicle_id", "project_vehicle_no", "body_type", "color_code", "platform_code",
    "black_roof_flag", "rework_flag", "raw_data", "position_created_at", "vehicle_updated_at",
    "entity_type", "abnormal_type",
]


def classify(positions: DataFrame, orders: DataFrame, prefix: str = PRODUCT_PREFIX) -> DataFrame:
    """Positions with trimmed vehicle_id, project match, entity_type and abnormal_type."""
    p = positions.withColumn("vehicle_id", blank_to_null("vehicle_id"))
    m = with_project_match(p, orders).withColumnRenamed("_matched_project_vehicle_no", "project_vehicle_no")
    entity = (
        F.when(F.col("project_vehicle_no").isNotNull(), "project_vehicle")
        .when(F.col("vehicle_id").startswith(prefix), "product_vehicle")
        .otherwise("abnormal_vehicle")
    )
    abnormal = (
        F.when(F.col("vehicle_id") == EMPTY_VEHICLE_ID, "empty_vehicle_id_with_carrier")
        .when(F.col("vehicle_id").isNull(), "blank_vehicle_id_with_carrier")
        .otherwise("non_product_prefix")
    )
    m = m.withColumn("entity_type", entity)
    return m.withColumn("abnormal_type", F.when(F.col("entity_type") == "abnormal_vehicle", abnormal))


def classify_vehicles(positions: DataFrame, orders: DataFrame, prefix: str = PRODUCT_PREFIX) -> DataFrame:
    """Classification of every position, carrier or not."""
    c = classify(positions, orders, prefix)
    return c.select(F.col("id").alias("position_id"), "vehicle_id", "project_vehicle_no", "entity_type", "abnormal_type")


def has_carrier(c="carrier_id") -> "F.Column":
    t = trim_spaces(c)
    return t.isNotNull() & ~t.isin("", "0")


def fct_position_current_all(positions: DataFrame, orders: DataFrame, prefix: str = PRODUCT_PREFIX) -> DataFrame:
    """Positions holding a carrier, classified."""
    held = positions.where(has_carrier())
    c = classify(held, orders, prefix)
    full = F.concat(F.coalesce("plc", F.lit("")), F.coalesce("rb_index", F.lit("")))
    return c.withColumn("full_rb_code", full).withColumnRenamed("id", "position_id").select(*POSITION_FACT_COLUMNS)


def latest_position_order() -> "F.Column":
    """vehicle_updated_at desc NULL last, position_created_at desc NULL first, position_id desc."""
    return F.struct(
        F.col("vehicle_updated_at").isNotNull(),
        F.col("vehicle_updated_at"),
        F.col("position_created_at").isNull(),
        F.col("position_created_at"),
        F.col("position_id"),
    )


def fct_vehicle_position_current(all_positions: DataFrame) -> DataFrame:
    """One row per product or project vehicle: its most recently updated position."""
    cols = [
        "position_id", "plc", "tag", "rb_index", "full_rb_code", "remark", "process_area", "carrier_id",
        "carrier_type", "project_vehicle_no", "body_type", "color_code", "platform_code", "black_roof_flag",
        "rework_flag", "raw_data", "position_created_at", "vehicle_updated_at",
    ]
    normal = all_positions.where(F.col("entity_type").isin("product_vehicle", "project_vehicle"))
    best = normal.groupBy("vehicle_id").agg(F.max_by(F.struct(*cols), latest_position_order()).alias("r"))
    return best.select("vehicle_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def abnormal_reason(c="abnormal_type") -> "F.Column":
    expr = F.lit(ABNORMAL_REASON_OTHER)
    for k, v in reversed(list(ABNORMAL_REASONS.items())):
        expr = F.when(F.col(c) == k, v).otherwise(expr)
    return expr


def fct_abnormal_vehicle_current(all_positions: DataFrame) -> DataFrame:
    """Abnormal carrier positions with a reason text; not deduplicated."""
    ab = all_positions.where(F.col("entity_type") == "abnormal_vehicle")
    return ab.select(*POSITION_FACT_COLUMNS, abnormal_reason().alias("abnormal_reason"))


DETECTION_COLUMNS = [
    "history_id", "vehicle_id", "model", "type_name", "black_roof", "detect_time", "color_code", "tunnel", "cycle",
    "station_1_defect_count", "station_2_defect_count", "station_3_defect_count", "station_4_defect_count",
    "station_5_defect_count", "total_defect_count",
]


def usable_serial(c="serial_number") -> "F.Column":
    return F.col(c).isNotNull() & (trim_spaces(c) != "")


def fct_vehicle_defect_detection(summary: DataFrame) -> DataFrame:
    """Inspections with a usable serial, keyed by the trimmed vehicle id."""
    s = summary.where(usable_serial())
    return s.withColumn("vehicle_id", trim_spaces("serial_number")).withColumnRenamed("date_time", "detect_time").select(
        *DETECTION_COLUMNS
    )


ENRICHED_REGISTRY_COLUMNS = [
    "vehicle_id", "body_type", "platform_code", "color_code", "black_roof_flag", "rework_flag", "reserved_1",
    "reserved_2", "first_seen_at", "last_seen_at", "first_rw_station", "last_rw_station", "first_body_type",
    "last_body_type", "station_pass_count", "retention_checkpoint_station", "retention_checkpoint_pass_at",
    "project_vehicle_no",
]
STATION_COUNTS = [f"station_{s}_defect_count" for s in (1, 2, 3, 4, 5)]


def fct_vehicle_defect_enriched(registry: DataFrame, summary: DataFrame) -> DataFrame:
    """Every registered body with each inspection, or one NULL-padded row.

    The join key is the untrimmed serial, as the warehouse defines it: a
    padded serial matches nothing here.
    """
    s = summary.where(F.col("serial_number") != "").select(
        F.col("serial_number").alias("_serial"),
        "history_id",
        F.col("model").alias("defect_model"),
        F.col("type_name").alias("defect_type_name"),
        F.col("black_roof").alias("defect_black_roof"),
        F.col("color_code").alias("defect_color_code"),
        F.col("date_time").alias("detect_time"),
        "tunnel",
        "cycle",
        *STATION_COUNTS,
        "total_defect_count",
    )
    r = registry.select(*ENRICHED_REGISTRY_COLUMNS)
    # Written as inner join plus the unmatched bodies rather than one left
    # join: a serial inspected very often is then a skewed key of an inner
    # join, which adaptive execution can split on both sides, and the
    # unmatched side only needs the distinct serials (pre-aggregated).
    matched = r.join(s, r["vehicle_id"] == s["_serial"], "inner").drop("_serial")
    serials = s.select("_serial").distinct()
    unmatched = r.join(serials, r["vehicle_id"] == serials["_serial"], "left_anti")
    padding = [F.lit(None).cast(s.schema[c].dataType).alias(c) for c in s.columns if c != "_serial"]
    j = matched.unionByName(unmatched.select(*ENRICHED_REGISTRY_COLUMNS, *padding))
    return j.withColumn("has_defect_record", F.col("history_id").isNotNull())


def dim_process_area(areas: DataFrame, as_of) -> DataFrame:
    return areas.select(
        F.col("area_name").alias("process_area_name"),
        F.col("id").alias("source_area_id"),
        "description",
        "sort_order",
        "created_at",
        "updated_at",
        F.lit(as_of).cast("timestamp").alias("etl_loaded_at"),
    )


def latest_defect_per_vehicle(summary: DataFrame) -> DataFrame:
    """Each vehicle's most recent inspection (date_time desc NULL last, history_id desc)."""
    s = summary.where(usable_serial()).withColumn("vehicle_id", trim_spaces("serial_number"))
    order = F.struct(F.col("date_time").isNotNull(), F.col("date_time"), F.col("history_id"))
    payload = F.struct(
        F.col("model").alias("defect_model"),
        F.col("type_name").alias("defect_type_name"),
        F.col("black_roof").alias("black_roof_raw_defect"),
        F.col("color_code").alias("defect_color_code"),
        F.col("date_time").alias("defect_last_seen_at"),
        "history_id",
    )
    return s.groupBy("vehicle_id").agg(F.max_by(payload, order).alias("r")).select("vehicle_id", "r.*")


def vehicle_universe(tracking: DataFrame, latest_defect: DataFrame, registry: DataFrame) -> DataFrame:
    """Every vehicle id seen in tracking, inspections or the registry, with where it occurs."""
    t = tracking.select("vehicle_id", F.lit(1).alias("t"), F.lit(0).alias("d"), F.lit(0).alias("c"))
    d = latest_defect.select("vehicle_id", F.lit(0).alias("t"), F.lit(1).alias("d"), F.lit(0).alias("c"))
    c = registry.select("vehicle_id", F.lit(0).alias("t"), F.lit(0).alias("d"), F.lit(1).alias("c"))
    u = t.unionByName(d).unionByName(c).where(F.col("vehicle_id").isNotNull())
    return u.groupBy("vehicle_id").agg(
        (F.max("t") == 1).alias("in_tracking"), (F.max("d") == 1).alias("in_defects"), (F.max("c") == 1).alias("in_registry")
    )


def code_names(df: DataFrame, codes: DataFrame, lookups) -> DataFrame:
    """Add dictionary names: lookups is a list of (kind, code column, output column).

    `(kind, code)` is unique in the code dictionary, so no lookup multiplies rows. The
    dictionary grows with the codes that messages bring, so Spark decides by its size
    whether to broadcast it.
    """
    for kind, code_col, out_col in lookups:
        names = codes.where(F.col("kind") == kind).select(F.col("code").alias(f"_k_{out_col}"), F.col("name").alias(out_col))
        names = names.dropDuplicates([f"_k_{out_col}"])
        df = df.join(names, F.col(code_col) == F.col(f"_k_{out_col}"), "left").drop(f"_k_{out_col}")
    return df


def carrier_type_names(df: DataFrame, carrier_types: DataFrame, code_col: str = "carrier_type") -> DataFrame:
    ct = carrier_types.select(F.col("type_code").alias("_ct"), "type_name_cn").dropDuplicates(["_ct"])
    return df.join(F.broadcast(ct), F.col(code_col) == F.col("_ct"), "left").drop("_ct").withColumnRenamed(
        "type_name_cn", "carrier_type_name_cn"
    )


def area_lookup(df: DataFrame, dim_area: DataFrame, area_col: str = "process_area") -> DataFrame:
    """Area description and sort order by area name (lowest id if a name repeats)."""
    a = dim_area.groupBy(F.col("process_area_name").alias("_area")).agg(
        F.min_by(F.struct("description", "sort_order"), "source_area_id").alias("_a")
    )
    return (
        df.join(F.broadcast(a), F.col(area_col) == F.col("_area"), "left")
        .withColumn("process_area_description", F.col("_a.description"))
        .withColumn("process_area_sort_order", F.col("_a.sort_order"))
        .drop("_area", "_a")
    )


TRACKING_NAME_LOOKUPS = [
    ("body_type", "body_type", "tracking_type_name"),
    ("color_code", "color_code", "tracking_color_name"),
    ("platform_code", "platform_code", "platform_name"),
]


def dim_vehicle_profile(tracking: DataFrame, latest_defect: DataFrame, registry: DataFrame, codes: DataFrame, as_of) -> DataFrame:
    """One row per vehicle: current position, latest inspection and registry combined."""
    u = vehicle_universe(tracking, latest_defect, registry).select("vehicle_id")
    t = tracking.select(*[F.col(c).alias(f"t_{c}") for c in tracking.columns])
    d = latest_defect.select(*[F.col(c).alias(f"d_{c}") for c in latest_defect.columns])
    c = registry.select(*[F.col(x).alias(f"c_{x}") for x in registry.columns])
    j = (
        u.join(t, u["vehicle_id"] == t["t_vehicle_id"], "left")
        .join(d, u["vehicle_id"] == d["d_vehicle_id"], "left")
        .join(c, u["vehicle_id"] == c["c_vehicle_id"], "left")
    )
    j = j.select(
        "vehicle_id",
        F.coalesce("t_body_type", "c_body_type").alias("body_type"),
        F.col("d_defect_model").alias("defect_model"),
        F.col("d_defect_type_name").alias("defect_type_name"),
        F.coalesce("t_platform_code", "c_platform_code").alias("platform_code"),
        F.coalesce("t_color_code", "d_defect_color_code", "c_color_code").alias("color_code"),
        (
            is_true_flag("t_black_roof_flag")
            | F.coalesce(F.col("d_black_roof_raw_defect").contains("黑"), F.lit(False))
            | is_true_flag("c_black_roof_flag")
        ).alias("is_black_roof"),
        F.coalesce(F.col("c_rework_flag") == "1", F.lit(False)).alias("is_rework"),
        F.col("d_vehicle_id").isNotNull().alias("has_defect_record"),
        F.col("t_black_roof_flag").alias("black_roof_raw_tracking"),
        F.col("d_black_roof_raw_defect").alias("black_roof_raw_defect"),
        F.col("t_vehicle_updated_at").alias("tracking_last_seen_at"),
        F.col("d_defect_last_seen_at").alias("defect_last_seen_at"),
        F.col("c_first_seen_at").alias("carbody_first_seen_at"),
        F.col("c_last_seen_at").alias("carbody_last_seen_at"),
        F.col("c_first_rw_station").alias("carbody_first_rw_station"),
        F.col("c_last_rw_station").alias("carbody_last_rw_station"),
        F.col("c_station_pass_count").alias("carbody_station_pass_count"),
        F.col("c_reserved_1").alias("carbody_reserved_1"),
        F.col("c_reserved_2").alias("carbody_reserved_2"),
        F.col("c_retention_checkpoint_station").alias("retention_checkpoint_station"),
        F.col("c_retention_checkpoint_pass_at").alias("retention_checkpoint_pass_at"),
        F.col("c_project_vehicle_no").alias("project_vehicle_no"),
        F.col("t_position_id").alias("current_position_id"),
        F.col("t_carrier_id").alias("current_carrier_id"),
        F.col("t_carrier_type").alias("current_carrier_type"),
        F.col("t_process_area").alias("current_process_area"),
        F.col("t_full_rb_code").alias("current_full_rb_code"),
        F.col("t_vehicle_updated_at").alias("current_position_updated_at"),
        F.lit(as_of).cast("timestamp").alias("etl_loaded_at"),
    )
    j = code_names(
        j,
        codes,
        [
            ("body_type", "body_type", "tracking_type_name"),
            ("platform_code", "platform_code", "platform_name"),
            ("color_code", "color_code", "color_name"),
        ],
    )
    return j.select(
        "vehicle_id", "body_type", "tracking_type_name", "defect_model", "defect_type_name", "platform_code",
        "platform_name", "color_code", "color_name", "is_black_roof", "is_rework", "has_defect_record",
        "black_roof_raw_tracking", "black_roof_raw_defect", "tracking_last_seen_at", "defect_last_seen_at",
        "carbody_first_seen_at", "carbody_last_seen_at", "carbody_first_rw_station", "carbody_last_rw_station",
        "carbody_station_pass_count", "carbody_reserved_1", "carbody_reserved_2", "retention_checkpoint_station",
        "retention_checkpoint_pass_at", "project_vehicle_no", "current_position_id", "current_carrier_id",
        "current_carrier_type", "current_process_area", "current_full_rb_code", "current_position_updated_at",
        "etl_loaded_at",
    )


def mart_vehicle_quality_360(enriched: DataFrame, tracking: DataFrame, codes: DataFrame, carrier_types: DataFrame) -> DataFrame:
    """Each body-inspection row with the vehicle's current position and dictionary names."""
    p = tracking.select(
        F.col("vehicle_id").alias("p_vehicle_id"),
        F.col("process_area").alias("p_process_area"),
        F.col("plc").alias("p_plc"),
        F.col("full_rb_code").alias("p_full_rb_code"),
        F.col("carrier_id").alias("p_carrier_id"),
        F.col("carrier_type").alias("p_carrier_type"),
        F.col("position_created_at").alias("p_position_created_at"),
        F.col("vehicle_updated_at").alias("p_vehicle_updated_at"),
    )
    j = enriched.join(p, enriched["vehicle_id"] == p["p_vehicle_id"], "left")
    j = code_names(j, codes, TRACKING_NAME_LOOKUPS)
    j = carrier_type_names(j, carrier_types, "p_carrier_type")
    return j.select(
        "history_id", "vehicle_id", "detect_time", "defect_model", "defect_type_name", "defect_black_roof",
        "defect_color_code", "tunnel", "cycle", *STATION_COUNTS, "total_defect_count", "has_defect_record",
        "body_type", "tracking_type_name", F.col("color_code").alias("tracking_color_code"), "tracking_color_name",
        "platform_code", "platform_name", "black_roof_flag", "rework_flag", "project_vehicle_no",
        F.col("first_seen_at").alias("carbody_first_seen_at"),
        F.col("last_seen_at").alias("carbody_last_seen_at"),
        F.col("first_rw_station").alias("carbody_first_rw_station"),
        F.col("last_rw_station").alias("carbody_last_rw_station"),
        F.col("station_pass_count").alias("carbody_station_pass_count"),
        F.col("retention_checkpoint_station").alias("carbody_retention_checkpoint_station"),
        F.col("retention_checkpoint_pass_at").alias("carbody_retention_checkpoint_pass_at"),
        F.col("p_process_area").alias("process_area"),
        F.col("p_plc").alias("plc"),
        F.col("p_full_rb_code").alias("full_rb_code"),
        F.col("p_carrier_id").alias("carrier_id"),
        F.col("p_carrier_type").alias("carrier_type"),
        "carrier_type_name_cn",
        F.col("p_position_created_at").alias("position_created_at"),
        F.col("p_vehicle_updated_at").alias("vehicle_updated_at"),
    )


def mart_abnormal_vehicle_current(abnormal: DataFrame, dim_area: DataFrame, codes: DataFrame, carrier_types: DataFrame) -> DataFrame:
    """Abnormal carrier positions with area, carrier-type and code names."""
    j = code_names(abnormal, codes, TRACKING_NAME_LOOKUPS)
    j = carrier_type_names(j, carrier_types)
    j = area_lookup(j, dim_area)
    return j.select(
        "position_id", "vehicle_id", "project_vehicle_no", "abnormal_type", "abnormal_reason", "process_area",
        "process_area_description", "process_area_sort_order", "carrier_id", "carrier_type", "carrier_type_name_cn",
        "plc", "rb_index", "full_rb_code", "remark", "body_type", "tracking_type_name", "color_code",
        "tracking_color_name", "platform_code", "platform_name", "black_roof_flag", "rework_flag",
        "position_created_at", "vehicle_updated_at",
    )


def mart_position_current_overview(all_positions: DataFrame, dim_area: DataFrame, codes: DataFrame, carrier_types: DataFrame) -> DataFrame:
    """Every carrier position with labels, status, area, names and true/false flags.

    The abnormal reason is derived in place from abnormal_type rather than by
    joining the abnormal fact back, which saves a shuffle.
    """
    names = F.create_map(*[x for k, v in ENTITY_TYPE_NAMES.items() for x in (F.lit(k), F.lit(v))])
    is_abnormal = F.col("entity_type") == "abnormal_vehicle"
    reason = F.when(is_abnormal, abnormal_reason())
    j = (
        all_positions.withColumn("entity_type_name", names[F.col("entity_type")])
        .withColumn("abnormal_reason", reason)
        .withColumn("vehicle_status_code", F.when(is_abnormal, F.col("abnormal_type")).otherwise(F.col("entity_type")))
        .withColumn("vehicle_status_name", F.when(is_abnormal, F.col("abnormal_reason")).otherwise(F.col("entity_type_name")))
        .withColumn("is_black_roof", is_true_flag("black_roof_flag"))
        .withColumn("is_rework", is_true_flag("rework_flag"))
    )
    j = code_names(j, codes, TRACKING_NAME_LOOKUPS)
    j = carrier_type_names(j, carrier_types)
    j = area_lookup(j, dim_area)
    return j.select(
        "position_id", "entity_type", "entity_type_name", "vehicle_status_code", "vehicle_status_name",
        "abnormal_type", "abnormal_reason", "process_area", "process_area_description", "process_area_sort_order",
        "carrier_id", "carrier_type", "carrier_type_name_cn", "plc", "tag", "rb_index", "full_rb_code", "remark",
        "vehicle_id", "project_vehicle_no", "body_type", "tracking_type_name", "color_code", "tracking_color_name",
        "platform_code", "platform_name", "black_roof_flag", "rework_flag", "is_black_roof", "is_rework",
        "position_created_at", "vehicle_updated_at",
    )


WATERMARK_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def source_watermarks(positions: DataFrame, inspections: DataFrame, as_of) -> DataFrame:
    """Three name/value rows: latest position update (shop time), inspection time and id."""
    p = positions.agg(F.max("vehicle_updated_at").alias("m"))
    i = inspections.agg(F.max("date_time").alias("t"), F.max("history_id").alias("h"))
    pv = p.select(
        F.lit("ods.rb_position_data.max_vehicle_updated_at").alias("source_name"),
        F.coalesce(F.date_format(shop_wall_clock("m"), WATERMARK_FORMAT), F.lit("")).alias("watermark_value"),
    )
    it = i.select(
        F.lit("ods.history_station_defect_summary.max_date_time").alias("source_name"),
        F.coalesce(F.date_format("t", WATERMARK_FORMAT), F.lit("")).alias("watermark_value"),
    )
    ih = i.select(
        F.lit("ods.history_station_defect_summary.max_history_id").alias("source_name"),
        F.coalesce(F.col("h").cast("string"), F.lit("")).alias("watermark_value"),
    )
    return pv.unionByName(it).unionByName(ih).withColumn("updated_at", F.lit(as_of).cast("timestamp"))
