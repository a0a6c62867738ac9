"""Device files, the position table's set-up, dictionaries and project orders.

A device file lists, per PLC, the conveyor devices (positions) with their body
tag, roller-bed index, area and carrier settings. Files are flattened with
`posexplode`, which keeps each device's place in its file, so "file order"
(file_id, then place of the PLC entry, then place in the list) is data and
every merge rule below is a set-based query rather than a loop over files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paintflow.functions.columns import normalize_tag
from paintflow.operators.tracking import POSITION_COLUMNS, VEHICLE_FIELDS

DEFAULT_TYPE = "advise"
DEFAULT_AREA = "待填充"  # "to be filled"
DEFAULT_CARRIER_TYPE = "Topcoat Skid"

DEVICE_COLUMNS = ["plc", "device_index", "id", "type", "tag", "rb_index", "remark", "process_area", "carrier_type", "tag_carrier_id"]


def read_devices(files: DataFrame) -> DataFrame:
    """One row per listed device with defaults for missing fields; duplicates kept."""
    e = files.select("file_id", F.posexplode("config").alias("plc_index", "entry"))
    d = e.select(
        "file_id",
        F.col("entry.plc").alias("plc_key"),
        F.col("plc_index").cast("int").alias("plc_index"),
        F.posexplode("entry.devices").alias("device_index", "d"),
    )

    def txt(f):
        return F.coalesce(F.col(f"d.{f}"), F.lit(""))

    return d.select(
        "file_id",
        "plc_key",
        "plc_index",
        F.col("device_index").cast("int").alias("device_index"),
        F.coalesce(F.col("d.plc"), F.col("plc_key")).alias("plc"),
        txt("id").alias("id"),
        F.coalesce(F.col("d.type"), F.lit(DEFAULT_TYPE)).alias("type"),
        txt("tag").alias("tag"),
        txt("RBindex").alias("rb_index"),
        txt("remark").alias("remark"),
        txt("process_area").alias("process_area"),
        txt("carrier_type").alias("carrier_type"),
        F.col("d.tag_carrier_id").alias("tag_carrier_id"),
        F.col("d.DataSkidNo").alias("data_skid_no"),
        F.col("d.tagSkidNo").alias("tag_skid_no"),
    )


def carrier_tag_present(devices: DataFrame) -> DataFrame:
    """Carrier tag: the first present (non-NULL) of the legacy keys and tag_carrier_id."""
    return devices.withColumn("carrier_tag", F.coalesce("data_skid_no", "tag_skid_no", "tag_carrier_id"))


def normalize_devices(devices: DataFrame, process_area: str = DEFAULT_AREA, carrier_type: str = DEFAULT_CARRIER_TYPE, remark: str = "") -> DataFrame:
    """The nine standard fields, carrier tag from legacy keys, area/carrier type/remark stamped."""
    d = carrier_tag_present(devices)
    return d.select(
        "file_id", "plc_index", "device_index", "plc", "id", "type", "tag", "rb_index",
        F.lit(remark).alias("remark"), F.lit(process_area).alias("process_area"),
        F.lit(carrier_type).alias("carrier_type"), F.col("carrier_tag").alias("tag_carrier_id"),
    )


def _merged(devices: DataFrame, keep) -> DataFrame:
    """Keep the rows selected by `keep` and number them per PLC key in file order."""
    d = carrier_tag_present(devices).where(keep)
    w = Window.partitionBy("plc_key").orderBy("file_id", "plc_index", "device_index")
    return d.withColumn("list_index", F.col("device_index")).withColumn(
        "device_index", (F.row_number().over(w) - 1).cast("int")
    ).withColumnRenamed("carrier_tag", "_ct")


def _device_output(d: DataFrame, *keys: str) -> DataFrame:
    return d.select(
        *keys, "plc", "device_index", "id", "type", "tag", "rb_index", "remark", "process_area", "carrier_type",
        F.col("_ct").alias("tag_carrier_id"),
    )


def current_devices(devices: DataFrame) -> DataFrame:
    """Per PLC key, the whole list of the newest file that lists it (with file-order columns)."""
    latest = devices.groupBy("plc_key").agg(F.max("file_id").alias("_latest"))
    d = devices.join(latest, "plc_key", "inner")
    return _merged(d, F.col("file_id") == F.col("_latest")).drop("_latest")


def merge_devices_replace(devices: DataFrame) -> DataFrame:
    """The current devices; `device_index` counts places in the list of `plc_key`, whatever PLC a device names itself."""
    d = current_devices(devices)
    return _device_output(d, "plc_key").select("plc_key", "device_index", "plc", *DEVICE_COLUMNS[2:])


def merge_devices_append(devices: DataFrame) -> DataFrame:
    return _device_output(_merged(devices, F.lit(True)))


def merge_devices_keep(devices: DataFrame, base_file_id: int | None = None, key: str = "plc") -> DataFrame:
    """The base file's PLC lists, plus each missing PLC from the first other file listing it.

    With key='tag' the unit is a device instead of a PLC list: every base device
    stays, and a device of another file is added when its normalized tag is
    in neither the base nor an earlier file (file order).
    """
    if key == "tag":
        return _merge_devices_keep_tags(devices, base_file_id)
    if key != "plc":
        raise ValueError(f"unknown key {key!r}")
    if base_file_id is None:
        base = devices.agg(F.min("file_id")).scalar()
    else:
        base = F.lit(base_file_id)
    d = devices.withColumn("_base", base)
    base_plcs = d.where(F.col("file_id") == F.col("_base")).select(F.col("plc_key").alias("_bk")).distinct()
    others = d.where(F.col("file_id") != F.col("_base")).join(base_plcs, F.col("plc_key") == F.col("_bk"), "left_anti")
    first_other = others.groupBy("plc_key").agg(F.min("file_id").alias("_first"))
    extra = others.join(first_other, "plc_key").where(F.col("file_id") == F.col("_first")).drop("_first")
    kept = d.where(F.col("file_id") == F.col("_base")).unionByName(extra)
    return _device_output(_merged(kept.drop("_base"), F.lit(True)))


def _merge_devices_keep_tags(devices: DataFrame, base_file_id: int | None) -> DataFrame:
    base = devices.agg(F.min("file_id")).scalar() if base_file_id is None else F.lit(base_file_id)
    d = devices.withColumn("_base", base).withColumn("_ntag", normalize_tag("tag"))
    in_base = d.where(F.col("file_id") == F.col("_base"))
    base_tags = in_base.select(F.col("_ntag").alias("_bt")).distinct()
    others = d.where(F.col("file_id") != F.col("_base")).join(base_tags, F.col("_ntag") == F.col("_bt"), "left_anti")
    first = others.groupBy("_ntag").agg(F.min_by(F.struct("file_id", "plc_index", "device_index"), F.struct("file_id", "plc_index", "device_index")).alias("_f"))
    extra = others.join(first, "_ntag").where(
        (F.col("file_id") == F.col("_f.file_id")) & (F.col("plc_index") == F.col("_f.plc_index")) & (F.col("device_index") == F.col("_f.device_index"))
    ).drop("_f")
    kept = in_base.unionByName(extra).drop("_base", "_ntag")
    return _device_output(_merged(kept, F.lit(True)))


def device_summary(files: DataFrame) -> DataFrame:
    """Per file: device count, sorted distinct PLC keys, declared total and whether they match."""
    count = F.aggregate(F.col("config"), F.lit(0).cast("bigint"), lambda acc, e: acc + F.coalesce(F.size(e["devices"]), F.lit(0)))
    plcs = F.array_sort(F.array_distinct(F.transform("config", lambda e: e["plc"])))
    return files.select(
        "file_id",
        F.coalesce(count, F.lit(0).cast("bigint")).alias("device_count"),
        plcs.alias("plcs"),
        F.col("metadata.totalDevices").alias("declared_total"),
    ).withColumn("matches", F.coalesce(F.col("declared_total") == F.col("device_count"), F.lit(False)))


def verify_positions(current: DataFrame, positions: DataFrame) -> DataFrame:
    """Per PLC: device tags, positions, device tags without a position, positions without a device."""
    dev = current.select("plc", normalize_tag("tag").alias("ntag")).distinct()
    all_dev_tags = dev.select(F.col("ntag").alias("_dt")).distinct()
    pos_tags = positions.select(F.col("tag").alias("_pt")).distinct()
    dev_side = dev.join(pos_tags, dev["ntag"] == pos_tags["_pt"], "left").groupBy("plc").agg(
        F.count(F.lit(1)).alias("device_tags"), F.count_if(F.col("_pt").isNull()).alias("missing_positions")
    )
    pos_side = positions.select("plc", "tag").join(all_dev_tags, F.col("tag") == F.col("_dt"), "left").groupBy("plc").agg(
        F.count(F.lit(1)).alias("positions"), F.count_if(F.col("_dt").isNull()).alias("extra_positions")
    )
    j = dev_side.join(pos_side, "plc", "full_outer")
    z = F.lit(0).cast("bigint")
    return j.select(
        "plc",
        F.coalesce("device_tags", z).alias("device_tags"),
        F.coalesce("positions", z).alias("positions"),
        F.coalesce("missing_positions", z).alias("missing_positions"),
        F.coalesce("extra_positions", z).alias("extra_positions"),
    )


def init_positions(positions: DataFrame, current: DataFrame, as_of, clear_first: bool = False) -> DataFrame:
    """Existing positions plus one empty position per device tag not yet present.

    With clear_first the existing rows are dropped first and every device tag
    gets a new empty position (ids still above the old maximum).

    The first device in file order wins a repeated tag. New ids are larger than
    every existing id: the current maximum plus a unique increasing offset
    (monotonically_increasing_id), so no global sort or single-task window is
    needed.
    """
    cand = current.withColumn("_ntag", normalize_tag("tag"))
    order = F.struct("file_id", "plc_index", "list_index")
    first = cand.groupBy("_ntag").agg(
        F.min_by(F.struct("plc", "rb_index", "remark", "process_area", "carrier_type"), order).alias("d")
    )
    existing = positions.select(F.col("tag").alias("_pt")).distinct()
    new = first if clear_first else first.join(existing, first["_ntag"] == existing["_pt"], "left_anti")
    max_id = positions.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()
    s = F.lit(None).cast("string")
    rows = new.select(
        (max_id + 1 + F.monotonically_increasing_id()).alias("id"),
        F.coalesce(F.col("d.plc"), F.lit("")).alias("plc"),
        F.col("_ntag").alias("tag"),
        F.coalesce(F.col("d.rb_index"), F.lit("")).alias("rb_index"),
        F.coalesce(F.col("d.remark"), F.lit("")).alias("remark"),
        F.coalesce(F.col("d.process_area"), F.lit("")).alias("process_area"),
        s.alias("carrier_id"),
        F.coalesce(F.col("d.carrier_type"), F.lit("")).alias("carrier_type"),
        *[s.alias(c) for c in VEHICLE_FIELDS],
        F.lit(as_of).cast("timestamp").alias("position_created_at"),
        F.lit(None).cast("timestamp").alias("vehicle_updated_at"),
    )
    if clear_first:
        return rows.select(*POSITION_COLUMNS)
    return positions.select(*POSITION_COLUMNS).unionByName(rows.select(*POSITION_COLUMNS))


# Dictionaries and orders ----------------------------------------------------


def last_per_key(batch: DataFrame, key: str, order_col: str) -> DataFrame:
    cols = [c for c in batch.columns if c not in (key, order_col)]
    g = batch.groupBy(key).agg(F.max_by(F.struct(*cols), order_col).alias("_r"))
    return g.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def upsert_dictionary(target: DataFrame, batch: DataFrame, key: str, as_of, fields=("description", "sort_order"), order_col: str = "batch_order") -> DataFrame:
    """Upsert dictionary rows by key; ids and created_at stay, updated_at is renewed.

    In the batch a missing description is '' and a missing sort_order 0; a
    repeated key keeps its last row (by `order_col`). New keys get ids above
    the current maximum, numbered in key order (dictionaries are small plant
    tables, so this numbering window is cheap).
    """
    b = batch
    if "description" in b.columns:
        b = b.withColumn("description", F.coalesce("description", F.lit("")))
    if "sort_order" in b.columns:
        b = b.withColumn("sort_order", F.coalesce("sort_order", F.lit(0)))
    b = last_per_key(b.select(key, *fields, order_col), key, order_col)
    at = F.lit(as_of).cast("timestamp")
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in target.columns])
    j = t.join(b, t[f"t_{key}"] == b[key], "full_outer")
    in_batch = F.col(key).isNotNull()
    in_target = F.col(f"t_{key}").isNotNull()
    max_id = target.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    new_rank = F.row_number().over(Window.partitionBy(in_target).orderBy(F.col(key)))
    j = j.withColumn("_new_id", F.when(~in_target, max_id + new_rank))
    cols = [F.coalesce(F.col("t_id"), F.col("_new_id")).cast("int").alias("id"), F.coalesce(F.col(f"t_{key}"), F.col(key)).alias(key)]
    for c in target.columns:
        if c in ("id", key):
            continue
        if c in fields:
            cols.append(F.when(in_batch, F.col(c)).otherwise(F.col(f"t_{c}")).alias(c))
        elif c == "created_at":
            cols.append(F.when(in_target, F.col("t_created_at")).otherwise(at).alias(c))
        elif c == "updated_at":
            cols.append(F.when(in_batch, at).otherwise(F.col("t_updated_at")).alias(c))
        else:
            cols.append(F.col(f"t_{c}").alias(c))
    return j.select(*cols).select(*target.columns)


ORDER_FIELDS = (
    "file_name", "project_stage", "code_6bit", "color_interior", "kom_no", "knr_no", "pin_no", "pin_prefix",
    "composite_pin_no", "block_no",
)


def upsert_project_orders(target: DataFrame, batch: DataFrame, as_of, order_col: str = "batch_order") -> DataFrame:
    """Upsert orders by project_vehicle_no: order fields overwritten, created_at kept."""
    key = "project_vehicle_no"
    b = last_per_key(batch.select(key, *ORDER_FIELDS, order_col), key, order_col)
    at = F.lit(as_of).cast("timestamp")
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in target.columns])
    j = t.join(b, t[f"t_{key}"] == b[key], "full_outer")
    in_batch = F.col(key).isNotNull()
    in_target = F.col(f"t_{key}").isNotNull()
    cols = [F.coalesce(F.col(f"t_{key}"), F.col(key)).alias(key)]
    cols += [F.when(in_batch, F.col(c)).otherwise(F.col(f"t_{c}")).alias(c) for c in ORDER_FIELDS]
    cols.append(F.when(in_target, F.col("t_created_at")).otherwise(at).alias("created_at"))
    cols.append(F.when(in_batch, at).otherwise(F.col("t_updated_at")).alias("updated_at"))
    return j.select(*cols)


def list_dictionary(table: DataFrame, which: str) -> DataFrame:
    """Areas or carrier types by sort order (NULL last), then key."""
    if which == "process_areas":
        t = table.select(F.col("area_name").alias("key"), F.col("description").alias("name"), "sort_order")
    elif which == "carrier_types":
        t = table.select(F.col("type_code").alias("key"), F.col("type_name_cn").alias("name"), "sort_order")
    else:
        raise ValueError(f"unknown dictionary {which!r}")
    return t.orderBy(F.asc_nulls_last("sort_order"), "key")
