"""Small increments leave the other buckets of the stored registry alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paintflow.operators import registry as reg
from paintflow.plans import registry_refresh
from paintflow.plans.store import TableStore
from paintflow.sources.tables import SCHEMAS
from tests.helpers import assert_same, spark_rows


@pytest.fixture
def small_buckets(monkeypatch):
    monkeypatch.setattr(registry_refresh, "BUCKET_PASSES", 16)


def table(spark, name, rows, columns):
    kinds = SCHEMAS[name]
    some = spark.createDataFrame(rows, columns)
    fields = spark.createDataFrame([], kinds).schema
    return some.select(*(F.col(f.name).cast(f.dataType) if f.name in some.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in fields))


def passes(spark, ids):
    rows = [(i, f"78{i % 40:011d}", f"S{i % 3}", f"2026-01-01 00:{i // 60 % 60:02d}:{i % 60:02d}") for i in ids]
    return table(spark, "station_passes", rows, "id long, body_id string, rw_station_id string, date_evt string")


def orders(spark, bodies):
    rows = [(f"P{b}", f"78{b:011d}") for b in bodies]
    return table(spark, "project_orders", rows, "project_vehicle_no string, composite_pin_no string")


def buckets(store):
    return store.meta(registry_refresh.REGISTRY)["buckets"]


def test_only_touched_buckets_are_written(spark, small_buckets):
    store = TableStore.create(spark, "t-buckets")
    first, more = passes(spark, range(1, 201)), passes(spark, [*range(1, 201), 203, 243])
    none = orders(spark, [0])
    registry_refresh.refresh_carbody_registry(spark, store, first, none, "2026-01-02 00:00:00")
    before = buckets(store)
    assert len(before) > 8

    got = registry_refresh.refresh_carbody_registry(spark, store, more, none, "2026-01-03 00:00:00")
    after = buckets(store)
    assert after.keys() == before.keys()
    assert sum(after[b] != before[b] for b in after) == 1
    want = reg.tag_project_vehicles(reg.merge_registry(reg.rebuild_registry(first, none), reg.fold_passes(passes(spark, [203, 243]))), none)
    assert_same(spark_rows(got.drop("etl_loaded_at")), spark_rows(want), "registry")
    assert {str(r[0]) for r in got.select("etl_loaded_at").distinct().collect()} == {"2026-01-03 00:00:00"}

    tagged = registry_refresh.refresh_carbody_registry(spark, store, more, orders(spark, [0, 7]), "2026-01-04 00:00:00")
    assert sum(buckets(store)[b] != after[b] for b in after) == 1
    assert {r.vehicle_id for r in tagged.where("project_vehicle_no = 'P7'").collect()} == {f"78{7:011d}"}


def test_buckets_split_as_passes_grow(spark, small_buckets):
    store = TableStore.create(spark, "t-split")
    none = orders(spark, [0])
    for last in (10, 100, 300):
        got = registry_refresh.refresh_carbody_registry(spark, store, passes(spark, range(1, last + 1)), none, "2026-01-02 00:00:00")
        assert got.agg(F.sum("station_pass_count"), F.count("*")).first() == (last, min(last, 40))
    assert store.meta(registry_refresh.REGISTRY)["n_buckets"] == 32
