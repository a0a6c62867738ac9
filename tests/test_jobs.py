"""Laws of the stored and streaming jobs.

- A refresh from an empty target equals the full recomputation; a rerun on
  unchanged tables changes nothing.
- Late findings inside the replay window are repaired, older ones are not.
- A stream cut into several micro-batches gives the batch result, also across a
  restart from its checkpoint.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from paintflow.jobs import defects as jdef
from paintflow.jobs import stateful
from paintflow.jobs.context import Warehouse
from paintflow.jobs.tracking import Tracking
from paintflow.operators import tracking as trk
from paintflow.plans import audit, registry_refresh
from paintflow.plans.store import TableStore, fresh_root
from paintflow.sources.streams import landed_stream
from paintflow.sources.tables import SCHEMAS, folder_source
from paintflow.streaming import positions as spos
from paintflow.streaming import registry as sreg
from paintflow.streaming import tag_log as slog
from tests.helpers import assert_same, spark_rows
from tests.rows import make


def store(spark, name):
    return TableStore.create(spark, name)


def split_files(spark, df, col, parts):
    """Write df as `parts` Parquet files cut by ranges of `col`, in order; returns (folder, files)."""
    folder = tempfile.mkdtemp(prefix="paintflow-landed-")
    bounds = df.agg(F.min(col), F.max(col)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    files = []
    for i in range(parts):
        part = df.where((F.col(col) >= lo + i * step) & (F.col(col) < lo + (i + 1) * step))
        path = f"{folder}/part-{i:03d}"
        part.coalesce(1).write.parquet(path)
        files.append(path)
    return folder, files


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_registry_refresh_equals_rebuild(spark, request, folder):
    d = request.getfixturevalue(folder)
    w = Warehouse(spark, d)
    s = store(spark, "t-reg")
    out = registry_refresh.refresh_carbody_registry(spark, s, w.passes, w.orders, "2026-07-01 00:00:00")
    assert_same(spark_rows(out.drop("etl_loaded_at")), spark_rows(w.registry), "registry")
    copy = registry_refresh.pass_copy(s)
    assert copy.count() == w.passes.select("id").distinct().count()
    v = s.last_version()
    again = registry_refresh.refresh_carbody_registry(spark, s, w.passes, w.orders, "2026-07-01 00:00:00")
    assert_same(spark_rows(again.drop("etl_loaded_at")), spark_rows(w.registry), "registry rerun")
    assert registry_refresh.pass_copy(s).count() == copy.count()
    assert s.last_version() == v + 1


def test_reload_resets_copy_but_not_registry(spark, tiny):
    w = Warehouse(spark, tiny)
    s = store(spark, "t-reload")
    registry_refresh.refresh_carbody_registry(spark, s, w.passes, w.orders, "2026-07-01 00:00:00")
    reg_before = spark_rows(registry_refresh.stored_registry(s))
    registry_refresh.reload_station_passes(spark, s, w.passes)
    assert registry_refresh.copy_watermark(s) == w.passes.agg(F.max("id")).first()[0]
    assert spark_rows(registry_refresh.stored_registry(s)) == reg_before


def test_position_stream_equals_batch_for_any_split_and_restart(spark, small):
    t = Tracking(spark, small)
    want = spark_rows(trk.track_positions(t.positions, t.routed()))
    folder, files = split_files(spark, t.raw, "seq", 4)
    s = store(spark, "t-pos")
    cp = f"{s.root}/_checkpoint"
    # First run sees only the first two landed files.
    staged = tempfile.mkdtemp(prefix="paintflow-landing-")
    for f in files[:2]:
        spark.read.parquet(f).coalesce(1).write.mode("append").parquet(staged)
    stream = landed_stream(spark, staged, SCHEMAS["tag_messages"], max_files_per_trigger=1)
    spos.track_positions_stream(spark, s, stream, t.positions, t.routes, t.codes, cp)
    # More files land; the restarted query picks up only the new ones.
    for f in files[2:]:
        spark.read.parquet(f).coalesce(1).write.mode("append").parquet(staged)
    stream = landed_stream(spark, staged, SCHEMAS["tag_messages"], max_files_per_trigger=1)
    spos.track_positions_stream(spark, s, stream, t.positions, t.routes, t.codes, cp)
    assert_same(spark_rows(spos.current_positions(s, t.positions)), want, "stream vs batch")
    assert int(s.meta(spos.POSITIONS)["batch_id"]) >= 3
    stored_codes = s.read(spos.NEW_CODES)
    new_codes = spark_rows(stored_codes.join(t.codes.select("kind", "code"), ["kind", "code"], "left_anti").select("kind", "code"))
    all_codes = spark_rows(trk.discover_codes(trk.applied_telegrams(t.routed(), t.positions), t.codes).select("kind", "code"))
    assert new_codes == all_codes
    assert stored_codes.count() == t.codes.count() + len(all_codes)


def test_registry_stream_keeps_counts_for_any_split(spark, small):
    w = Warehouse(spark, small)
    folder, files = split_files(spark, w.passes, "id", 3)
    s = store(spark, "t-regstream")
    stream = landed_stream(spark, folder + "/*", SCHEMAS["station_passes"], max_files_per_trigger=1)
    sreg.stream_carbody_registry(spark, s, stream, w.orders, "2026-07-01 00:00:00", f"{s.root}/_checkpoint")
    got = {r.vehicle_id: (r.station_pass_count, r.project_vehicle_no) for r in registry_refresh.stored_registry(s).collect()}
    want = {r.vehicle_id: (r.station_pass_count, r.project_vehicle_no) for r in w.registry.collect()}
    assert got == want


def test_tag_log_keeps_every_data_change_once(spark, odd):
    t = Tracking(spark, odd)
    root = fresh_root(spark, "t-taglog")
    stream = landed_stream(spark, f"{odd}/tag_messages.parquet", SCHEMAS["tag_messages"])
    slog.archive_tag_log(stream, f"{root}/log", f"{root}/_checkpoint")
    got = slog.read_tag_log(spark, f"{root}/log")
    p = trk.parse_messages(t.raw).where(trk.is_data_change() & F.col("has_value")).dropDuplicates(["seq"])
    want = p.select(F.col("seq").alias("id"), F.col("raw_tag").alias("tag"), "value", F.col("received_at").alias("ts"))
    assert_same(spark_rows(got), spark_rows(want), "tag log")


def made_up_messages(spark, folder, *rows):
    """Lands one file of made-up tag messages: (seq, hour of landing, value or whole text)."""
    whole = lambda v: v if isinstance(v, str) else json.dumps({"type": "dataChange", "tag": "P.t", "value": v})
    data = [(seq, dt.datetime(2026, 1, 1, hour), whole(value)) for seq, hour, value in rows]
    spark.createDataFrame(data, SCHEMAS["tag_messages"]).coalesce(1).write.mode("append").parquet(folder)


def test_tag_log_takes_late_messages_and_copies_in_later_files(spark):
    root = fresh_root(spark, "t-late")
    for rows in ([(1, 9, 10), (3, 12, 30)], [(2, 1, 20), (3, 12, 30)], [(1, 9, 10)], [(4, 2, 40), (4, 2, 40)]):
        made_up_messages(spark, f"{root}/in", *rows)
        stream = landed_stream(spark, f"{root}/in", SCHEMAS["tag_messages"])
        slog.archive_tag_log(stream, f"{root}/log", f"{root}/_checkpoint")
    got = slog.read_tag_log(spark, f"{root}/log").orderBy("id").collect()
    assert [(r.id, r.value) for r in got] == [(1, "10"), (2, "20"), (3, "30"), (4, "40")]


def test_quarantine_keeps_one_row_per_message(spark, tiny):
    t = Tracking(spark, tiny)
    root = fresh_root(spark, "t-rejects")
    s = store(spark, "t-rejects")
    for _ in range(2):
        made_up_messages(spark, f"{root}/in", (1, 1, "no json"), (2, 1, '{"type": "dataChange"} junk'), (2, 1, '{"type": "dataChange"} junk'))
        stream = landed_stream(spark, f"{root}/in", SCHEMAS["tag_messages"])
        spos.quarantine_stream(s, stream, t.positions, t.routes, f"{root}/_checkpoint")
    assert sorted((r.seq, r.reason) for r in s.read(spos.REJECTED).collect()) == [(1, "bad_json"), (2, "bad_json")]


def test_new_codes_in_many_partitions_get_ids_in_a_row(spark):
    from paintflow.plans.maintenance import CODE_COLUMNS, code_rows

    row = (7, "body_type", "A", "A", "", True, None, None, None)
    codes = spark.createDataFrame([row], "id int, kind string, code string, name string, description string, is_defined boolean, first_seen timestamp, created_at timestamp, updated_at timestamp")
    new = spark.range(40).repartition(8).selectExpr("'body_type' kind", "string(id) code", "'n' name", "false is_defined", "timestamp'2026-01-01' first_seen")
    rows = code_rows(new, codes, "2026-01-02 00:00:00")
    assert rows.columns == CODE_COLUMNS
    assert sorted(r.id for r in rows.collect()) == list(range(8, 48))


@pytest.mark.parametrize("ids", [range(1000), [*range(500), 10**15], [-5, -5, 3, 3, 3, 2**62], [4]])
def test_nth_largest_id(spark, ids):
    from paintflow.operators.defects import nth_largest_id

    df = spark.createDataFrame([(i,) for i in [*ids, None]], "history_id long")
    ranked = sorted(ids, reverse=True)
    for n in (1, 2, len(ranked), len(ranked) + 1):
        assert nth_largest_id(df, n, buckets=16) == (ranked[n - 1] if n <= len(ranked) else None)


def test_select_candidates_job_defaults(spark, tiny):
    assert jdef.select_candidates(spark, tiny).where(~F.col("is_new")).count() == 0


def test_warehouse_refresh_publishes_all_tables_at_once(spark, tiny):
    from paintflow.plans import warehouse_refresh

    s = store(spark, "t-wh")
    counts = {r.table_name: r.row_count for r in warehouse_refresh.refresh_warehouse(spark, s, folder_source(spark, tiny), "2026-07-01 00:00:00").collect()}
    assert len(counts) == 12
    assert counts["fct_position_current_all"] == counts["mart_position_current_overview"]
    assert counts["fct_vehicle_defect_enriched"] == counts["mart_vehicle_quality_360"]
    w = Warehouse(spark, tiny)
    assert counts["rebuild_carbody_registry"] == w.registry.count()
    profile = s.read("dim_vehicle_profile")
    assert profile.select("vehicle_id").distinct().count() == profile.count() == counts["dim_vehicle_profile"]
    assert profile.schema["vehicle_id"].metadata.get("comment")
    version = s.last_version()
    empty = tempfile.mkdtemp(prefix="paintflow-missing-")
    with pytest.raises(Exception):
        warehouse_refresh.refresh_warehouse(spark, s, folder_source(spark, empty), "2026-07-02 00:00:00")
    s.reload()
    assert s.last_version() == version
    assert s.read("dim_vehicle_profile").count() == counts["dim_vehicle_profile"]
    statuses = [r.status for r in audit.read_run_log(spark, s.root).where(F.col("job_name") == "refresh_warehouse").collect()]
    assert sorted(statuses) == ["failed", "success"]


def test_batch_tracking_writes_positions_codes_and_quarantine(spark, tiny):
    from paintflow.plans import maintenance

    t = Tracking(spark, tiny)
    s = store(spark, "t-track")
    out = maintenance.apply_messages(spark, s, t.raw, t.positions, t.routes, t.codes, t.as_of)
    assert_same(spark_rows(out), spark_rows(trk.track_positions(t.positions, t.routed())), "positions")
    new = trk.discover_codes(trk.applied_telegrams(t.routed(), t.positions), t.codes)
    codes = s.read(maintenance.CODES)
    assert codes.count() == t.codes.count() + new.count()
    assert codes.select("kind", "code").distinct().count() == codes.count()
    assert_same(spark_rows(s.read(maintenance.QUARANTINE)), spark_rows(trk.rejected_messages(t.raw, t.routes, t.positions)), "quarantine")
    # A second run over the same messages changes nothing and finds no new code.
    again = maintenance.apply_messages(spark, s, t.raw, t.positions, t.routes, t.codes, t.as_of)
    assert_same(spark_rows(again), spark_rows(out), "rerun")
    assert s.read(maintenance.CODES).count() == codes.count()


def test_watermark_table_is_upserted_by_name(spark, tiny):
    from paintflow.plans import maintenance

    w = Warehouse(spark, tiny, "2026-07-01 00:00:00")
    s = store(spark, "t-wm")
    maintenance.upsert_watermarks(spark, s, w.watermarks)
    later = Warehouse(spark, tiny, "2026-07-02 00:00:00").watermarks
    out = maintenance.upsert_watermarks(spark, s, later)
    assert out.count() == 3
    assert {r.updated_at.day for r in out.collect()} == {2}


def test_redelivered_micro_batch_is_not_counted_twice(spark, tiny):
    import os

    w = Warehouse(spark, tiny)
    folder, _ = split_files(spark, w.passes, "id", 3)
    s = store(spark, "t-redeliver")
    cp = f"{s.root}/_checkpoint"

    def run():
        stream = landed_stream(spark, folder + "/*", SCHEMAS["station_passes"], max_files_per_trigger=1)
        sreg.stream_carbody_registry(spark, s, stream, w.orders, "2026-07-01 00:00:00", cp)

    run()
    want = {r.vehicle_id: r.station_pass_count for r in w.registry.collect()}
    got = {r.vehicle_id: r.station_pass_count for r in registry_refresh.stored_registry(s).collect()}
    assert got == want
    # Forget that the last micro-batch was committed: Spark delivers it again on restart.
    commits = f"{cp}/commits".removeprefix("file:")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    s.reload()
    run()
    got_again = {r.vehicle_id: r.station_pass_count for r in registry_refresh.stored_registry(s).collect()}
    assert got_again == want


def test_cycle_skips_the_rest_after_a_failure(spark, tiny):
    from paintflow.plans import warehouse_refresh

    ok = {r.step: r.status for r in warehouse_refresh.refresh_cycle(spark, store(spark, "t-cycle"), folder_source(spark, tiny), "2026-07-01").collect()}
    assert ok == {"refresh_carbody_registry": "success", "refresh_defect_summary": "success", "refresh_warehouse": "success"}
    missing = tempfile.mkdtemp(prefix="paintflow-missing-")
    bad = {r.step: r.status for r in warehouse_refresh.refresh_cycle(spark, store(spark, "t-cycle-bad"), folder_source(spark, missing), "2026-07-01").collect()}
    assert bad == {"refresh_carbody_registry": "failed", "refresh_defect_summary": "skipped", "refresh_warehouse": "skipped"}


def test_published_tables_are_read_by_name(spark, tiny):
    w = Warehouse(spark, tiny)
    for _ in range(2):
        words = stateful.publish_warehouse(spark, tiny).collect()
    assert len({r.table_name for r in words}) == 12
    assert len({(r.table_name, r.column_name) for r in words}) == len(words)
    assert all(r.table_comment.strip() and r.column_comment.strip() for r in words)
    types = {r.column_name: r.data_type for r in words if r.table_name == "mart_vehicle_quality_360"}
    assert (types["history_id"], types["detect_time"]) == ("bigint", "timestamp_ntz")
    assert_same(spark_rows(spark.sql("SELECT * FROM mart_vehicle_quality_360")), spark_rows(w.quality360), "by name")
    assert_same(spark_rows(spark.table("rebuild_carbody_registry")), spark_rows(w.registry), "by name")


def test_position_history_in_short_slices(spark, tiny):
    from paintflow.operators.history import position_history

    t = Tracking(spark, tiny)
    routed = t.routed(dedupe=True)
    states = position_history(routed, t.positions, slice_width=50)
    assert_same(spark_rows(states), spark_rows(position_history(routed, t.positions)), "slices")
    last = states.where("valid_to is null").select("position_id", "carrier_id", "vehicle_id", "rework_flag")
    current = trk.track_positions(t.positions, t.routed()).select("id", "carrier_id", "vehicle_id", "rework_flag")
    assert_same(spark_rows(last), spark_rows(current), "last states")


def test_seed_files_fill_the_dictionaries(spark, tiny):
    from paintflow.plans.dictionaries import dictionary_rows, seed_dictionaries

    s = store(spark, "t-seed")
    path = f"{fresh_root(spark, 't-seed-in')}/seed"
    # Made up for the test: a changed area, a new one, a carrier type without texts, a changed model.
    seed = {
        "process_areas": [{"area_name": "A", "description": "new", "sort_order": 5}, {"area_name": "B"}],
        "carrier_types": [{"type_code": "S9"}],
        "models": [{"model": 1, "type_name": "T1b", "black_roof": None}],
    }
    spark.createDataFrame([(json.dumps(seed),)], "value string").coalesce(1).write.text(path)
    areas = make(spark, "process_areas", [{"id": 4, "area_name": "A", "description": "old", "sort_order": 1}, {"id": 6, "area_name": "C", "description": "kept", "sort_order": 2}])
    models = make(spark, "model_attributes", [{"model": 1, "type_name": "T1"}, {"model": 2, "type_name": "T2"}])
    out = seed_dictionaries(spark, s, [path], areas, make(spark, "carrier_types", []), models, "2026-01-01 00:00:00")
    got = {(r.dictionary, r.key): (r.name, r.description, r.sort_order) for r in dictionary_rows(out).collect()}
    assert got == {
        ("process_areas", "A"): ("A", "new", 5),
        ("process_areas", "B"): ("B", "", 0),
        ("process_areas", "C"): ("C", "kept", 2),
        ("carrier_types", "S9"): ("", "", 0),
        ("model_attributes", "1"): ("T1b", None, None),
        ("model_attributes", "2"): ("T2", None, None),
    }
    assert {r.area_name: r.id for r in s.read("process_areas").collect()}["A"] == 4
