"""Incremental vehicle tables equal a full rebuild after every increment."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from paintflow.jobs.context import Warehouse
from paintflow.jobs.tracking import Tracking
from paintflow.plans import vehicle_refresh as vr
from paintflow.plans.audit import read_run_log
from paintflow.plans.store import TableStore
from tests.helpers import assert_same, spark_rows


def rebuilt(spark, tables):
    """Profiles and quality mart of a warehouse over the given tables, computed in full."""

    class Given(Warehouse):
        def table(self, name):
            return tables(name)

    w = Given(spark, "", "2026-08-01 00:00:00")
    return w.profile.drop("etl_loaded_at"), w.quality360


def check(spark, store, tables, label):
    profiles, quality = rebuilt(spark, tables)
    got = vr.stored_table(store, vr.PROFILES)
    assert_same(spark_rows(got.select(*profiles.columns)), spark_rows(profiles), f"profiles {label}")
    assert_same(spark_rows(vr.stored_table(store, vr.QUALITY).select(*quality.columns)), spark_rows(quality), f"quality {label}")


def test_random_increments_equal_a_full_rebuild(spark, odd, monkeypatch):
    monkeypatch.setattr(vr, "MAX_PARTS", 2)
    t = Tracking(spark, odd)
    rng = random.Random(4)
    passes, inspections = (t.table(n).agg(F.max(c)).first()[0] for n, c in (("station_passes", "id"), ("inspections", "history_id")))
    store = TableStore.create(spark, "t-vehicles")
    shares = [0.3, *sorted(rng.uniform(0.4, 0.95) for _ in range(1)), 1]
    for step, share in enumerate(shares):
        cut = {
            "station_passes": t.passes.where(F.col("id") <= share * passes),
            "inspections": t.inspections.where(F.col("history_id") <= share * inspections),
            # Some positions empty, move to another vehicle or vanish between refreshes.
            "rb_positions": t.positions.where(F.col("id") % 7 != step).withColumn("vehicle_id", F.when(F.col("id") % 5 != step, F.col("vehicle_id"))),
        }
        vr.refresh_vehicles(spark, store, lambda name, cut=cut: cut.get(name, t.table(name)), "2026-08-01 00:00:00")
        check(spark, store, lambda name, cut=cut: cut.get(name, t.table(name)), f"after step {step}")
    again = vr.refresh_vehicles(spark, store, lambda name: cut.get(name, t.table(name)), "2026-08-02 00:00:00")
    assert again.isEmpty()
    orders = t.orders.where("false")
    changed = vr.refresh_vehicles(spark, store, lambda name: orders if name == "project_orders" else cut.get(name, t.table(name)), "2026-08-02 00:00:00")
    assert {"project_vehicle_no"} <= {c for r in changed.collect() for c in r.changed_columns}
    check(spark, store, lambda name: orders if name == "project_orders" else cut.get(name, t.table(name)), "without orders")


def test_a_failure_leaves_the_tables_and_is_logged(spark, tiny):
    t = Tracking(spark, tiny)
    store = TableStore.create(spark, "t-vehicles-failure")
    vr.refresh_vehicles(spark, store, t.table, t.as_of)
    before = store.last_version()
    broken = t.positions.withColumn("vehicle_id", F.raise_error(F.lit("made-up failure")))
    try:
        vr.refresh_vehicles(spark, store, lambda name: broken if name == "rb_positions" else t.table(name), t.as_of)
        raise AssertionError("the refresh should have failed")
    except Exception as e:
        assert "made-up failure" in str(e)
    assert store.last_version() == before
    assert sorted(r.status for r in read_run_log(spark, store.root).collect()) == ["failed", "success"]
