"""Keeps the vehicle profiles and the quality mart up to date without rebuilding them.

A refresh reads only the passes and inspections above its marks, finds the vehicles that they or
changed positions touch, and computes those anew. Their rows are appended with the refresh's
number; a vehicle's newest number counts, and a row marked `removed` says that nothing is left of it. What
earlier passes and inspections say is kept per body and per inspection, so old rows of the
sources aren't read again. The tables and the marks are committed together.

Dictionaries and project orders may touch any vehicle. When one of them changes, all vehicles
are computed anew, still without reading old passes or inspections.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paintflow.operators import registry as reg
from paintflow.operators import warehouse as wh
from paintflow.operators.defects import defect_summary
from paintflow.plans.audit import Run
from paintflow.plans.store import TableStore
from paintflow.sources.increments import read_increment, read_snapshot
from paintflow.sources.tables import SCHEMAS

PROFILES = "dim_vehicle_profile"
QUALITY = "mart_vehicle_quality_360"
STATES = "body_pass_states"
INSPECTIONS = "vehicle_inspections"
POSITIONS = "vehicle_positions"
DICTIONARIES = ("project_orders", "model_attributes", "vehicle_codes", "carrier_types")
#: Appended parts of a table before it is written in one again.
MAX_PARTS = 32

CHANGES = "vehicle_id string, change string, changed_columns array<string>"


def _newest(parts: DataFrame | None) -> DataFrame | None:
    """The rows of each vehicle's newest refresh."""
    if parts is None:
        return None
    first = parts.agg(F.min("refresh")).scalar()
    later = parts.where(F.col("refresh") > first).groupBy("vehicle_id").agg(F.max("refresh").alias("_newest"))
    current = parts.join(later, "vehicle_id", "left").where(F.coalesce(F.col("refresh") == F.col("_newest"), F.lit(True)))
    return current.where("not removed").drop("_newest", "refresh", "removed")


def stored_table(store: TableStore, name: str) -> DataFrame | None:
    """`PROFILES` or `QUALITY` as the last refresh left it; None before the first."""
    return _newest(store.read(name))


def _digest(df: DataFrame) -> str:
    """A number that changes with any row of a small table, whatever their order."""
    return str(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())


def _differs(columns: list[str], other: str) -> list:
    return [F.when(~F.col(c).eqNullSafe(F.col(f"{other}{c}")), F.lit(c)) for c in columns]


def compare_profiles(old: DataFrame, new: DataFrame) -> DataFrame:
    """(vehicle_id, change, changed_columns) of each vehicle whose profile differs, its load stamp aside."""
    columns = sorted(set(new.columns) - {"vehicle_id", "etl_loaded_at"})
    before = old.select("vehicle_id", F.lit(True).alias("_old"), *[F.col(c).alias(f"_old_{c}") for c in columns])
    both = new.withColumn("_new", F.lit(True)).join(before, "vehicle_id", "full_outer")
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    names = F.when(change == "changed", F.array_compact(F.array(*_differs(columns, "_old_")))).otherwise(F.array().cast("array<string>"))
    out = both.select("vehicle_id", change.alias("change"), names.alias("changed_columns"))
    return out.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def _touched_by_positions(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Vehicle ids on positions that changed, before and after."""
    vehicle = wh.blank_to_null("vehicle_id").alias("vehicle_id")
    if old is None:
        return new.select(vehicle)
    a, b = (df.select("id", F.xxhash64(*new.columns).alias("hash"), vehicle) for df in (old, new))
    both = a.alias("a").join(b.alias("b"), "id", "full_outer").where("not (a.hash <=> b.hash)")
    return both.select(F.explode(F.array("a.vehicle_id", "b.vehicle_id")).alias("vehicle_id"))


def _serials(inspections: DataFrame) -> DataFrame:
    """Vehicle ids that an inspection may belong to: its serial as it is, and without padding."""
    return inspections.select(F.explode(F.array("serial_number", F.trim("serial_number"))).alias("vehicle_id"))


def refresh_vehicles(spark: SparkSession, store: TableStore, source: Callable[[str], DataFrame], as_of) -> DataFrame:
    """Brings the stored profiles and quality mart up to date; returns the vehicles whose profile changed.

    `source` gives a source table by name. Passes and inspections must get ids above those of
    earlier ones; findings count with their inspection. A run without new data returns no row.
    """
    marks = store.meta(PROFILES)
    with Run(spark, store.root, "refresh_vehicles", watermark_before=marks.get("passes")) as run:
        number = int(marks.get("refresh", 0)) + 1
        small = {name: read_snapshot(source(name), SCHEMAS[name]) for name in DICTIONARIES}
        digest = "; ".join(_digest(small[name]) for name in DICTIONARIES)
        all_vehicles = digest != marks.get("dictionaries")

        passes = read_increment(source("station_passes"), "id", marks.get("passes"))
        inspections = read_increment(source("inspections"), "history_id", marks.get("inspections"))
        findings = read_increment(source("inspection_defects"), "history_id", marks.get("inspections"))
        old_states, old_positions = store.read(STATES), store.read(POSITIONS)
        states = reg.pass_states(passes)
        if old_states is not None:
            known = _newest(old_states).join(states.select("vehicle_id"), "vehicle_id", "left_semi")
            states = reg.merge_states(known.unionByName(states))
        # Model attributes are joined later, as they may change.
        counted = defect_summary(inspections, findings, small["model_attributes"]).drop("type_name", "black_roof")
        staged = store.stage_many({
            STATES: states.withColumns({"refresh": F.lit(number), "removed": F.lit(False)}),
            INSPECTIONS: counted,
            POSITIONS: read_snapshot(source("rb_positions"), SCHEMAS["rb_positions"]),
        })
        new_states, new_inspections, positions = (spark.read.parquet(staged[name]) for name in (STATES, INSPECTIONS, POSITIONS))

        touched = new_states.select("vehicle_id").union(_serials(new_inspections)).union(_touched_by_positions(old_positions, positions))
        touched_path = store.stage("touched_vehicles", touched.where("vehicle_id is not null").distinct())
        touched = spark.read.parquet(touched_path)

        def of_touched(df: DataFrame, key: str = "vehicle_id") -> DataFrame:
            return df if all_vehicles else df.join(touched.withColumnRenamed("vehicle_id", key), key, "left_semi")

        every_state = _newest(new_states if old_states is None else old_states.unionByName(new_states))
        bodies = reg.registry_of_states(of_touched(every_state), small["project_orders"])
        old_inspections = store.read(INSPECTIONS)
        every_inspection = new_inspections if old_inspections is None else old_inspections.unionByName(new_inspections)
        trimmed = of_touched(every_inspection.withColumn("_vehicle", F.trim("serial_number")), "_vehicle").drop("_vehicle")
        models = small["model_attributes"].select("model", "type_name", "black_roof").dropDuplicates(["model"])
        summary = trimmed.join(models, "model", "left")
        current = of_touched(wh.fct_vehicle_position_current(wh.fct_position_current_all(positions, small["project_orders"])))

        profiles = wh.dim_vehicle_profile(current, wh.latest_defect_per_vehicle(summary), bodies, small["vehicle_codes"], as_of)
        enriched = wh.fct_vehicle_defect_enriched(bodies, summary)
        quality = wh.mart_vehicle_quality_360(enriched, current, small["vehicle_codes"], small["carrier_types"])
        written = store.stage_many({"new_profiles": profiles, "new_quality": quality})
        profiles, quality = (spark.read.parquet(written[name]) for name in ("new_profiles", "new_quality"))

        before = stored_table(store, PROFILES)
        before = profiles.limit(0) if before is None else of_touched(before)
        changes_path, n = store.stage_counted("changed_vehicles", compare_profiles(before, profiles))
        changes = spark.read.schema(CHANGES).parquet(changes_path)
        gone = changes.where("change = 'removed'").select("vehicle_id")
        rows = profiles.join(changes.select("vehicle_id"), "vehicle_id", "left_semi")
        old_quality = stored_table(store, QUALITY)
        if old_quality is None:
            replaced = quality.select("vehicle_id").limit(0)
        else:
            replaced = of_touched(old_quality).select("vehicle_id").distinct().join(quality.select("vehicle_id"), "vehicle_id", "left_anti")
        tables = {PROFILES: _part(rows, gone, number), QUALITY: _part(quality, replaced, number)}
        staged |= store.stage_many(tables)

        last = {name: df.agg(F.max(c)).first()[0] for name, df, c in (("passes", passes, "id"), ("inspections", inspections, "history_id"))}
        marks = {name: marks.get(name) if value is None else value for name, value in last.items()} | {"refresh": number, "dictionaries": digest}
        modes = {name: "append" if store.exists(name) and name != POSITIONS else "full" for name in staged}
        store.commit(staged, dict.fromkeys(staged, marks), modes)
        run.set(upserted_count=n, watermark_after=marks["passes"], message=f"{n} profiles changed")
    _compact(store)
    return changes


def _part(rows: DataFrame, gone: DataFrame, number: int) -> DataFrame:
    """Rows of one refresh, and a mark for each vehicle of which nothing is left."""
    part = rows.withColumn("removed", F.lit(False)).unionByName(gone.withColumn("removed", F.lit(True)), allowMissingColumns=True)
    return part.withColumn("refresh", F.lit(number))


def _compact(store: TableStore) -> None:
    """Writes tables of many parts in one again."""
    for name in (PROFILES, QUALITY, STATES):
        if len(store.entries(name)) > MAX_PARTS:
            marks = store.meta(name)
            rows = _newest(store.read(name)).withColumns({"removed": F.lit(False), "refresh": F.lit(int(marks["refresh"]))})
            store.publish({name: rows}, {name: marks})
