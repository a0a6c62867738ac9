"""Tracking by event time: any order and any split of the messages leads to the same table."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from paintflow.jobs.tracking import Tracking
from paintflow.operators import position_state as ps
from paintflow.operators import tracking as trk
from paintflow.plans import maintenance
from paintflow.plans.store import TableStore
from paintflow.sources.streams import landed_stream
from paintflow.sources.tables import SCHEMAS
from paintflow.streaming import positions as spos
from tests.helpers import assert_same, spark_rows
from tests.rows import make, message, position, ts

BODY = "{:014d}AAAAACCCCPPP1000"


@pytest.fixture
def one_position(spark):
    start = make(spark, "rb_positions", [position(1, ".a", vehicle_id="OLD", raw_data="x", carrier_id="7", vehicle_updated_at=ts("2026-01-01 10:00:00"))])
    routes = spark.createDataFrame([(".a", "body", ".a"), (".c", "carrier", ".a")], "route_tag string, kind string, body_tag string")

    def apply(*messages, to=start):
        rows = [{"seq": i, "received_at": ts("2026-01-01 12:00:00"), "message": message(*m)} for i, m in enumerate(messages)]
        return ps.track_by_event_time(to, trk.routed_messages(make(spark, "tag_messages", rows), routes))

    return apply


def test_older_messages_change_nothing(one_position):
    old = one_position((".a", BODY.format(1), "2026-01-01T09:59:59Z"), (".c", "8", "2026-01-01T17:59:59+08:00")).first()
    assert (old.vehicle_id, old.carrier_id, old.vehicle_updated_at) == ("OLD", "7", old.body_time)
    new = one_position((".a", BODY.format(2), "2026-01-01T11:00:00.5Z"), (".a", BODY.format(1), "2026-01-01T10:30:00Z"), (".c", "8", "2026-01-01T18:00:00+08:00")).first()
    assert (new.vehicle_id, new.carrier_id) == ("2".zfill(14), "8")
    assert new.vehicle_updated_at == new.body_time > new.carrier_time


def test_unreadable_times_fall_back_to_the_landing_time(one_position):
    for text in ("2026-02-30T11:00:00Z", "2026-01-01 11:00:00", "2026-01-01T11:00:00", "", None, "2026-01-01T11:00:00.1234567Z"):
        row = one_position((".a", BODY.format(1), text)).first()
        assert row.body_time.hour == 12 and row.vehicle_id == "1".zfill(14)


def test_ties_take_the_greater_text_in_any_runs(one_position):
    a, b = ((".a", BODY.format(n), "2026-01-01T11:00:00Z") for n in (1, 2))
    want = spark_rows(one_position(a, b))
    assert want[0][8] == "2".zfill(14)
    assert spark_rows(one_position(b, a)) == want
    assert spark_rows(one_position(a, to=one_position(b))) == spark_rows(one_position(b, to=one_position(a))) == want


def test_batch_and_stream_agree_in_any_order(spark, small):
    t = Tracking(spark, small)
    want = spark_rows(ps.track_by_event_time(t.positions, t.routed()))
    store = TableStore.create(spark, "t-event-runs")
    shuffled = t.raw.withColumn("run", F.pmod(F.xxhash64("seq"), F.lit(3)))
    landing = tempfile.mkdtemp(prefix="paintflow-landing-")
    streamed = TableStore.create(spark, "t-event-stream")
    for run in (2, 0, 1):
        part = shuffled.where(F.col("run") == run).drop("run")
        maintenance.apply_messages(spark, store, part, t.positions, t.routes, t.codes, t.as_of, by_event_time=True)
        part.coalesce(1).write.mode("append").parquet(landing)
        # Each run restarts the stream, which picks up the newly landed file.
        stream = landed_stream(spark, landing, SCHEMAS["tag_messages"])
        spos.track_positions_stream(spark, streamed, stream, t.positions, t.routes, t.codes, f"{streamed.root}/_checkpoint", by_event_time=True)
    assert_same(spark_rows(store.read(maintenance.POSITIONS)), want, "runs")
    assert_same(spark_rows(spos.current_positions(streamed, t.positions)), want, "stream")


def test_a_micro_batch_writes_only_positions_that_it_tells_of(spark, tiny):
    t = Tracking(spark, tiny)
    tag = t.positions.orderBy("id").first().tag
    landing = tempfile.mkdtemp(prefix="paintflow-landing-")
    rows = [{"seq": 1, "received_at": ts("2027-01-01 00:00:00"), "message": message(tag, BODY.format(5))}]
    make(spark, "tag_messages", rows).write.mode("append").parquet(landing)
    store = TableStore.create(spark, "t-changed")
    stream = landed_stream(spark, landing, SCHEMAS["tag_messages"])
    spos.track_positions_stream(spark, store, stream, t.positions, t.routes, t.codes, f"{store.root}/_checkpoint")
    start, change = store.entries(spos.POSITIONS)
    assert [r.tag for r in spark.read.parquet(change.path).collect()] == [tag]
    assert spark.read.parquet(start.path).count() == t.positions.count() == spos.current_positions(store, t.positions).count()
