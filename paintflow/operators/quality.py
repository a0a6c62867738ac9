"""Data-quality and reconciliation checks.

Each check returns a small DataFrame (counts or offending keys). Global
counts are combined with scalar subqueries, never with cross joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paintflow.functions.columns import trim_spaces


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table, repeated rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def attribute_conflicts(enriched: DataFrame) -> DataFrame:
    e = enriched.where(F.col("has_defect_record"))
    g = e.groupBy("vehicle_id").agg(
        F.countDistinct("body_type").alias("body_types"), F.countDistinct("color_code").alias("color_codes")
    )
    return g.where((F.col("body_types") > 1) | (F.col("color_codes") > 1))


def registry_violations(registry: DataFrame, prefix: str = "78") -> DataFrame:
    dup = registry.groupBy("vehicle_id").count().where(F.col("count") > 1).agg(F.count(F.lit(1))).scalar()
    return registry.agg(
        F.count_if(F.col("first_seen_at") > F.col("last_seen_at")).alias("first_after_last"),
        F.count_if(~F.coalesce(F.col("vehicle_id").startswith(prefix), F.lit(False))).alias("non_78_prefix"),
    ).withColumn("duplicate_ids", dup)


def duplicate_keys(checks: dict[str, "F.Column | tuple"]) -> DataFrame:
    """Repeated key values: checks maps a check name to (DataFrame, key column)."""
    parts = []
    for name, (df, key) in checks.items():
        k = df.select(key.cast("string").alias("key_value")).where(F.col("key_value").isNotNull())
        g = k.groupBy("key_value").agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
        parts.append(g.select(F.lit(name).alias("check_name"), "key_value", "occurrences"))
    return reduce(DataFrame.unionByName, parts)


def warehouse_duplicate_keys(passes: DataFrame, orders: DataFrame, positions: DataFrame, inspections: DataFrame) -> DataFrame:
    """The uniqueness checks the warehouse relies on."""
    pin = F.col("composite_pin_no")
    vid = trim_spaces("vehicle_id")
    return duplicate_keys(
        {
            "station_passes.id": (passes, F.col("id")),
            "project_orders.composite_pin_no": (orders.where(pin != ""), pin),
            "rb_positions.vehicle_id": (positions.where(vid != ""), vid),
            "inspections.history_id": (inspections, F.col("history_id")),
        }
    )


def mds_fill_rates(registry: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))

    def pct(c):
        return F.round(F.try_divide(F.count(c) * F.lit(100).cast("decimal(10,0)"), n), 1).cast("decimal(4,1)")

    g = registry.agg(
        pct("body_type").alias("body_type_pct"), pct("platform_code").alias("platform_pct"), pct("color_code").alias("color_pct")
    )
    ok = (F.col("body_type_pct") > 90) & (F.col("platform_pct") > 90) & (F.col("color_pct") > 90)
    return g.withColumn("all_above_90", F.coalesce(ok, F.lit(False)))


def reconcile_detections(detections: DataFrame, enriched: DataFrame) -> DataFrame:
    inspected = enriched.where(F.col("has_defect_record")).agg(F.count(F.lit(1))).scalar()
    d = detections.agg(F.count(F.lit(1)).alias("detection_count")).withColumn("enriched_inspected", inspected)
    return d.withColumn("gap", F.col("detection_count") - F.col("enriched_inspected"))
