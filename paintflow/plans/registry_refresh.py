"""Warehouse copy of the station passes and the incremental body registry.

The pass copy grows by appends: each sync adds the passes whose id is above
the copy's largest id, as a new committed part, so a rerun adds nothing and a
sync never rewrites what is already stored. A reload replaces the copy and
resets its watermark, and deliberately leaves the registry alone (replaying
old passes into it would count them twice).

The registry is folded by its own id watermark: passes above it are folded
per body and merged into the stored registry with the batch-dependent rules of
`merge_registry`. The new watermark is the largest id of all passes, registered body or not.

The registry lies in buckets by a hash of the body. A refresh reads and writes only the buckets
of bodies that passed, and those in which a changed project order changes a tag; the commit
record names the folder of each bucket. The load time is the same for all rows, so it is kept in
that record too and not in the files. As the passes grow, buckets are split in two.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from paintflow.operators import registry as reg
from paintflow.plans.audit import Run
from paintflow.plans.store import TableStore
from paintflow.sources.increments import read_increment
from paintflow.sources.tables import PASS_COLUMNS

PASS_COPY = "station_passes"
MAX_APPEND_PARTS = 64
REGISTRY = "carbody_registry"
REGISTRY_SCHEMA = (
    "vehicle_id string, first_seen_at timestamp_ntz, last_seen_at timestamp_ntz, first_rw_station string, "
    "last_rw_station string, first_body_type string, last_body_type string, station_pass_count int, "
    "body_type string, platform_code string, color_code string, black_roof_flag string, rework_flag string, "
    "reserved_1 string, reserved_2 string, retention_checkpoint_station string, "
    "retention_checkpoint_pass_at timestamp_ntz, project_vehicle_no string"
)
#: Passes behind a bucket of the registry before buckets are split, and the largest number of buckets, a power of two.
BUCKET_PASSES = 1 << 21
MAX_BUCKETS = 4096


def pass_copy(store: TableStore) -> DataFrame:
    df = store.read(PASS_COPY, PASS_COLUMNS)
    return df if df is not None else store.spark.createDataFrame([], PASS_COLUMNS)


def copy_watermark(store: TableStore) -> int:
    return int(store.meta(PASS_COPY).get("max_id") or 0)


def append_increment(spark: SparkSession, store: TableStore, table: str, source: DataFrame, id_col: str = "id", job: str | None = None) -> int:
    """Append the source rows whose id is above the stored copy's largest id.

    The copy's watermark is its largest id, committed with each append, so a
    rerun on unchanged input appends nothing; copies of a row land once. Past
    MAX_APPEND_PARTS appends the copy is compacted into one part. Returns the
    number of rows appended.
    """
    w = int(store.meta(table).get("max_id") or 0)
    with Run(spark, store.root, job or f"append_{table}", watermark_before=w) as run:
        new = read_increment(source, id_col, w).dropDuplicates([id_col])
        stats = new.agg(F.count(F.lit(1)).alias("n"), F.min(id_col).alias("lo"), F.max(id_col).alias("hi")).first()
        run.set(candidate_count=stats.n, upserted_count=stats.n, batch_min_id=stats.lo, batch_max_id=stats.hi, watermark_after=w)
        if stats.n:
            parts = len(store.entries(table))
            meta = {table: {"max_id": stats.hi}}
            if parts >= MAX_APPEND_PARTS:
                store.publish({table: store.read(table).unionByName(new)}, meta, {table: "full"})
            else:
                store.publish({table: new}, meta, {table: "append" if parts else "full"})
            run.set(watermark_after=stats.hi)
    return int(stats.n)


def reload_snapshot(spark: SparkSession, store: TableStore, table: str, source: DataFrame, id_col: str = "id", job: str | None = None) -> None:
    """Replace a stored copy with a full reload; its watermark becomes its largest id."""
    before = int(store.meta(table).get("max_id") or 0)
    with Run(spark, store.root, job or f"reload_{table}", watermark_before=before) as run:
        rows = source.dropDuplicates([id_col])
        hi = rows.agg(F.max(id_col)).first()[0]
        store.publish({table: rows}, {table: {"max_id": hi or 0}}, {table: "full"})
        run.set(watermark_after=hi or 0)


def sync_station_passes(spark: SparkSession, store: TableStore, source: DataFrame) -> DataFrame:
    """Append passes above the copy's largest id; copies of a pass land once."""
    append_increment(spark, store, PASS_COPY, source, "id", "sync_station_passes")
    return pass_copy(store)


def reload_station_passes(spark: SparkSession, store: TableStore, source: DataFrame) -> DataFrame:
    """Replace the copy with a full reload; the registry is left alone."""
    reload_snapshot(spark, store, PASS_COPY, source, "id", "reload_station_passes")
    return pass_copy(store)


def _read_buckets(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.schema(REGISTRY_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], REGISTRY_SCHEMA)


def stored_registry(store: TableStore) -> DataFrame:
    meta = store.meta(REGISTRY)
    rows = _read_buckets(store.spark, list(meta.get("buckets", {}).values()))
    return rows.withColumn("etl_loaded_at", F.timestamp_micros(F.lit(meta.get("loaded_at")).cast("bigint")))


def registry_watermark(store: TableStore) -> int:
    return int(store.meta(REGISTRY).get("max_id") or 0)


def _bucket(body: str, n: int) -> Column:
    return F.pmod(F.xxhash64(body), F.lit(n)).cast("int")


def _retagged(registry: DataFrame, orders: DataFrame, n: int) -> set[int]:
    """The buckets in which the orders change a tag."""
    tagged = reg.tag_project_vehicles(registry.withColumn("_before", F.col("project_vehicle_no")), orders)
    changed = tagged.where(~F.col("_before").eqNullSafe(F.col("project_vehicle_no")))
    return {r[0] for r in changed.select(_bucket("vehicle_id", n)).distinct().collect()}


def _write_buckets(store: TableStore, rows: DataFrame, n: int) -> dict[str, str]:
    """Bucket -> its new folder. Large buckets are written by several tasks."""
    path = f"{store.root}/{REGISTRY}/part-{uuid.uuid4().hex}"
    rows.withColumn("bucket", _bucket("vehicle_id", n)).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
    files = store.spark.read.schema(REGISTRY_SCHEMA).parquet(path).inputFiles()
    written = {f.rsplit("/", 2)[1].removeprefix("bucket=") for f in files}
    return {b: f"{path}/bucket={b}" for b in written}


def fold_into_registry(store: TableStore, new: DataFrame, orders: DataFrame, as_of, **more) -> Row:
    """Merge new passes into the stored registry, tag it and commit it with its watermark.

    `more` is kept with the commit. Returns the count `n` and the ids `lo` and `hi` of the passes.
    """
    meta = store.meta(REGISTRY)
    old, n = meta.get("buckets", {}), meta.get("n_buckets", 0)
    registered = F.when(F.col("body_id").startswith(reg.REGISTRY_PREFIX), _bucket("body_id", MAX_BUCKETS))
    stats = new.agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("lo"), F.max("id").alias("hi"), F.collect_set(registered).alias("buckets"),
        F.unix_micros(F.lit(as_of).cast("timestamp")).alias("loaded_at"),
    ).first()
    pins = reg.pin_matches(orders)
    tags = str(pins.agg(F.sum(F.xxhash64(*pins.columns).cast("decimal(38,0)"))).first()[0])
    passes = meta.get("passes", 0) + stats.n
    wanted = min(MAX_BUCKETS, 1 << (passes // BUCKET_PASSES).bit_length())
    if wanted > n:
        n, touched = wanted, set(old)
    else:
        touched = {str(b % n) for b in stats.buckets}
        if tags != meta.get("tags"):
            touched |= {str(b) for b in _retagged(_read_buckets(store.spark, list(old.values())), orders, n)}
    buckets = {b: path for b, path in old.items() if b not in touched}
    if touched or stats.buckets:
        known = _read_buckets(store.spark, [path for b, path in old.items() if b in touched])
        merged = reg.tag_project_vehicles(reg.merge_registry(known, reg.fold_passes(new)), orders)
        buckets |= _write_buckets(store, merged, n)
    state = {"buckets": buckets, "n_buckets": n, "passes": passes, "tags": tags, "loaded_at": stats.loaded_at}
    state["max_id"] = max(int(meta.get("max_id") or 0), stats.hi or 0)
    store.commit({REGISTRY: f"{store.root}/{REGISTRY}"}, {REGISTRY: {**state, **more}})
    return stats


def refresh_carbody_registry(spark: SparkSession, store: TableStore, source: DataFrame, orders: DataFrame, as_of) -> DataFrame:
    """Sync the pass copy, then fold the passes above the registry watermark."""
    copy = sync_station_passes(spark, store, source)
    w = registry_watermark(store)
    with Run(spark, store.root, "refresh_carbody_registry", watermark_before=w) as run:
        stats = fold_into_registry(store, copy.where(F.col("id") > w), orders, as_of)
        run.set(candidate_count=stats.n, upserted_count=stats.n, batch_min_id=stats.lo, batch_max_id=stats.hi, watermark_after=registry_watermark(store))
    return stored_registry(store)
