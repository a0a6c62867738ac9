"""Hand-written rows for the semantics that are easy to get wrong."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paintflow.functions.columns import normalize_tag
from paintflow.operators import defects, registry, tracking, warehouse
from tests.rows import make, message, ntz, position, ts


def routes_for(spark, body_tags, carrier_map=None):
    rows = [(t, "body", t) for t in body_tags] + [(c, "carrier", b) for c, b in (carrier_map or {}).items()]
    return spark.createDataFrame(rows, "route_tag string, kind string, body_tag string")


def raw(spark, messages):
    return make(spark, "tag_messages", [{"seq": i + 1, "received_at": t, "message": m} for i, (t, m) in enumerate(messages)])


def test_tag_normalization(spark):
    df = spark.createDataFrame([("P.a.b",), (".a.b",), ("abc",)], "t string")
    got = [r[0] for r in df.select(normalize_tag("t")).collect()]
    assert got == [".a.b", ".a.b", ".abc"]
    again = df.select(normalize_tag(normalize_tag("t"))).collect()
    assert [r[0] for r in again] == got


def test_telegram_slicing_and_lengths(spark):
    good = "782025836495102N54Y2T2TMQB000-"
    msgs = [
        (ts("2026-03-01 00:00:00"), message(".t1", good)),
        (ts("2026-03-01 00:00:01"), message(".t1", good + "X")),  # 31 characters
        (ts("2026-03-01 00:00:02"), message(".t1", good[:29])),  # 29 characters
        (ts("2026-03-01 00:00:03"), message(".t1", 12345)),  # a number is never a telegram
    ]
    routed = tracking.routed_messages(raw(spark, msgs), routes_for(spark, [".t1"]))
    t = tracking.decode_body_telegrams(routed).collect()
    assert len(t) == 1
    r = t[0]
    assert (r.vehicle_id, r.body_type, r.color_code, r.platform_code) == ("78202583649510", "2N54Y", "2T2T", "MQB")
    assert (r.black_roof_flag, r.rework_flag, r.reserved_1, r.reserved_2) == ("0", "0", "0", "-")


def test_carrier_update_time_rule(spark):
    msgs = [
        (ts("2026-03-18 20:00:00"), message(".c1", "17", "2026-03-18T19:08:21.123Z")),
        (ts("2026-03-18 21:00:00"), message(".c1", "18", "2025-09-05T14:27:34.781+08:00")),
        (ts("2026-03-18 22:00:00"), message(".c1", "19", "18/03/2026 19:08:21")),
    ]
    routed = tracking.routed_messages(raw(spark, msgs), routes_for(spark, [".b1"], {".c1": ".b1"}))
    got = {r.seq: (r.update_time, r.used_ts) for r in tracking.resolve_update_time(routed).collect()}
    assert got[1][1] and got[1][0].isoformat().startswith("2026-03-18T19:08:21.123")
    assert not got[2][1] and got[2][0] == ts("2026-03-18 21:00:00").replace(tzinfo=None)
    assert not got[3][1]


def test_carrier_values_zero_and_empty(spark):
    positions = make(spark, "rb_positions", [position(1, ".b1", carrier_id="5")])
    routes = routes_for(spark, [".b1"], {".c1": ".b1"})
    t0 = "2026-03-01 00:00:0"
    seq1 = [
        (ts(t0 + "1"), message(".c1", "17")),
        (ts(t0 + "2"), message(".c1", "")),
        (ts(t0 + "3"), message(".c1", 0)),
    ]
    out = tracking.track_positions(positions, tracking.routed_messages(raw(spark, seq1), routes)).first()
    assert out.carrier_id == "17"
    seq2 = seq1 + [(ts(t0 + "4"), message(".c1", "0"))]
    out2 = tracking.track_positions(positions, tracking.routed_messages(raw(spark, seq2), routes))
    assert out2.first().carrier_id == "0"
    orders = make(spark, "project_orders", [])
    assert warehouse.fct_position_current_all(out2, orders).count() == 0


def test_code_discovery_counts_every_applied_telegram(spark):
    positions = make(spark, "rb_positions", [position(1, ".b1")])
    msgs = [
        (ts("2026-03-01 00:00:01"), message(".b1", "78202600000001AAAAACOL1PL10000")),
        (ts("2026-03-01 00:00:02"), message(".b1", "78202600000001AAAAACOL2PL10000")),
        (ts("2026-03-01 00:00:03"), message(".nope", "78202600000001AAAAACOL3PL10000")),
    ]
    routed = tracking.routed_messages(raw(spark, msgs), routes_for(spark, [".b1"]))
    codes = make(spark, "vehicle_codes", [])
    new = tracking.discover_codes(tracking.applied_telegrams(routed, positions), codes)
    colours = sorted(r.code for r in new.where(F.col("kind") == "color_code").collect())
    assert colours == ["COL1", "COL2"]
    names = {r.code: r.name for r in new.collect()}
    assert names["COL1"] == "未定义颜色-COL1"


def test_rejected_reasons(spark):
    positions = make(spark, "rb_positions", [position(1, ".b1")])
    routes = routes_for(spark, [".b1"], {".c1": ".b1"})
    t = ts("2026-03-01 00:00:00")
    msgs = [
        (t, '{"type":"dataChange","tag":".b1","value":"x'),  # made-up broken message
        (t, message(".b1", "ok", type_="heartbeat")),
        (t, message("", "78202600000001AAAAACOL1PL10000")),
        (t, message(".other", "78202600000001AAAAACOL1PL10000")),
        (t, message(".c1", 0)),
        (t, message(".b1", "too short")),
        (t, message(".b1", "78202600000001AAAAACOL1PL10000")),
    ]
    got = {r.seq: r.reason for r in tracking.rejected_messages(raw(spark, msgs), routes, positions).collect()}
    assert got == {1: "bad_json", 2: "other_type", 3: "no_tag", 4: "unknown_tag", 5: "empty_carrier", 6: "bad_length"}


def test_zone_counts(spark):
    ins = make(spark, "inspections", [{"history_id": 1, "model": 1, "color": 1, "date_time": ntz("2026-01-01 00:00:00")}])
    rows = [(1, 0.5), (1, 0.0), (2, None), (5, 1.0), (6, 2.0)]
    det = make(spark, "inspection_defects", [{"history_id": 1, "station": s, "diameter": d} for s, d in rows])
    r = defects.summarize_defects(ins, det).first()
    assert [r[f"station_{s}_defect_count"] for s in (1, 2, 3, 4, 5)] == [1, 0, 0, 0, 1]
    assert r.total_defect_count == 2


def test_candidate_selection(spark):
    ins = spark.range(1, 11).withColumnRenamed("id", "history_id")
    got = {r.history_id: r.is_new for r in defects.select_candidates(ins, 6, 2, 3).collect()}
    assert got == {5: False, 6: False, 7: True, 8: True, 9: True}


def test_month_retention_clamps_day(spark):
    rows = [(1, ntz("2026-02-28 09:59:59")), (2, ntz("2026-02-28 10:00:00")), (3, ntz("2026-05-01 00:00:00"))]
    s = spark.createDataFrame(rows, "history_id bigint, date_time timestamp_ntz")
    kept = sorted(r.history_id for r in defects.retain_last_months(s, "2026-05-31 10:00:00", 3).collect())
    assert kept == [2, 3]


def test_row_retention(spark):
    s = spark.range(1, 101).withColumnRenamed("id", "history_id")
    assert sorted(r.history_id for r in defects.retain_last_rows(s, 3).collect()) == [98, 99, 100]
    assert defects.retain_last_rows(s, 1000).count() == 100
    assert defects.retain_last_rows(s, 0).isEmpty()


def _pass(id_, body, t, station="S1", mds=None, body_type="BT"):
    return {"id": id_, "body_id": body, "date_evt": ntz(t) if t else None, "rw_station_id": station, "mds_data": mds, "body_type": body_type}


def mds(body_type="AAAAA", tail="1010"):
    s = "-" * 44 + body_type + "-" + "PL1" + "-----" + "COL1" + "-" * 74 + tail
    assert len(s) == 140
    return s


def test_latest_long_body_record_wins(spark):
    passes = make(spark, "station_passes", [
        _pass(1, "78000000000001", "2026-01-01 00:00:00", mds=mds("EARLY")),
        _pass(2, "78000000000001", "2026-01-02 00:00:00", mds=mds("LATER")[:139]),
    ])
    r = registry.latest_mds_attributes(passes).first()
    assert r.body_type == "EARLY"


def test_registry_merge_is_batch_dependent(spark):
    orders = make(spark, "project_orders", [])
    old_passes = make(spark, "station_passes", [
        _pass(1, "78000000000001", "2026-01-01 00:00:00", station="S1"),
        _pass(2, "78000000000001", "2026-01-03 00:00:00", station="K3IS140", mds=mds()),
    ])
    reg = registry.rebuild_registry(old_passes, orders)
    late = make(spark, "station_passes", [_pass(3, "78000000000001", "2026-01-02 00:00:00", station="S9", mds="SHORT")])
    r = registry.merge_registry(reg, registry.fold_passes(late)).first()
    assert r.station_pass_count == 3
    assert r.last_seen_at == ntz("2026-01-02 00:00:00") and r.last_rw_station == "S9"
    assert r.first_rw_station == "S1"
    assert r.body_type is None and r.color_code is None
    assert r.retention_checkpoint_station == "K3IS140"


def test_null_pass_time_sorts_last_ascending(spark):
    passes = make(spark, "station_passes", [
        _pass(1, "78000000000001", None, station="NULLTIME"),
        _pass(2, "78000000000001", "2026-01-01 00:00:00", station="REAL"),
        _pass(2, "78000000000001", "2026-01-01 00:00:00", station="REAL"),  # the same pass landed twice
    ])
    r = registry.summarize_station_passes(passes).first()
    assert r.first_rw_station == "REAL" and r.last_rw_station == "NULLTIME"
    assert r.station_pass_count == 2


def test_vehicle_classification(spark):
    orders = make(spark, "project_orders", [{"project_vehicle_no": "PV1", "file_name": "f", "composite_pin_no": "7820260000001"}])
    rows = [
        position(1, ".a", vehicle_id="78202600000011", carrier_id="1"),
        position(2, ".b", vehicle_id="78202600000022", carrier_id="1"),
        position(3, ".c", vehicle_id="78202583649510", carrier_id="1"),
        position(4, ".d", vehicle_id="-" * 14, carrier_id="1"),
        position(5, ".e", vehicle_id=" " * 14, carrier_id="1"),
    ]
    got = {r.position_id: (r.entity_type, r.abnormal_type) for r in warehouse.classify_vehicles(make(spark, "rb_positions", rows), orders).collect()}
    assert got == {
        1: ("project_vehicle", None),
        2: ("product_vehicle", None),
        3: ("abnormal_vehicle", "non_product_prefix"),
        4: ("abnormal_vehicle", "empty_vehicle_id_with_carrier"),
        5: ("abnormal_vehicle", "blank_vehicle_id_with_carrier"),
    }


def test_current_position_prefers_null_creation_time_on_ties(spark):
    orders = make(spark, "project_orders", [])
    t = ts("2026-01-01 00:00:00")
    rows = [
        position(1, ".a", vehicle_id="78202600000011", carrier_id="1", vehicle_updated_at=t, position_created_at=ts("2025-01-01 00:00:00")),
        position(2, ".b", vehicle_id="78202600000011", carrier_id="1", vehicle_updated_at=t, position_created_at=None),
        position(3, ".c", vehicle_id="88888888888888", carrier_id="1"),
        position(4, ".d", vehicle_id="88888888888888", carrier_id="1"),
    ]
    allp = warehouse.fct_position_current_all(make(spark, "rb_positions", rows), orders)
    cur = warehouse.fct_vehicle_position_current(allp).collect()
    assert len(cur) == 1 and cur[0].position_id == 2
    assert warehouse.fct_abnormal_vehicle_current(allp).count() == 2


def test_padded_serial_and_rework_flags(spark):
    orders = make(spark, "project_orders", [])
    vid = "78202600000011"
    passes = make(spark, "station_passes", [_pass(1, vid, "2026-01-01 00:00:00", mds=mds(tail="1Y0Y"))])
    reg = registry.rebuild_registry(passes, orders)
    ins = make(spark, "inspections", [{"history_id": 1, "model": 1, "color": 1, "serial_number": vid + " ", "date_time": ntz("2026-01-02 00:00:00")}])
    det = make(spark, "inspection_defects", [])
    models = make(spark, "model_attributes", [])
    summary = defects.defect_summary(ins, det, models)
    enriched = warehouse.fct_vehicle_defect_enriched(reg, summary)
    assert enriched.first().has_defect_record is False
    codes = make(spark, "vehicle_codes", [])
    positions = make(spark, "rb_positions", [position(1, ".a", vehicle_id=vid, carrier_id="1", rework_flag="Y")])
    allp = warehouse.fct_position_current_all(positions, orders)
    profile = warehouse.dim_vehicle_profile(
        warehouse.fct_vehicle_position_current(allp), warehouse.latest_defect_per_vehicle(summary), reg, codes,
        "2026-01-03 00:00:00",
    ).first()
    assert profile.has_defect_record is True
    assert profile.is_rework is False
    areas = make(spark, "process_areas", [])
    carriers = make(spark, "carrier_types", [])
    over = warehouse.mart_position_current_overview(allp, warehouse.dim_process_area(areas, "2026-01-03"), codes, carriers).first()
    assert over.is_rework is True


def test_row_retention_boundary_matches_a_sort(spark):
    import random

    rng = random.Random(7)
    for _ in range(4):
        ids = rng.sample(range(1, 10 ** rng.randint(2, 7)), k=rng.randint(1, 80))
        df = spark.createDataFrame([(i,) for i in ids], "history_id bigint")
        for n in (1, 3, len(ids), len(ids) + 2):
            got = sorted(r[0] for r in defects.retain_last_rows(df, n).collect())
            assert got == sorted(ids)[-n:] if n <= len(ids) else sorted(ids)


def test_device_json_files_match_the_table_form(spark, tmp_path):
    import json

    from paintflow.operators import devices
    from paintflow.sources.device_json import read_device_files

    # Made-up device files for the test.
    docs = [
        {"description": "a", "version": "1", "lastModified": "2026-01-01", "metadata": {"totalDevices": 3},
         "config": {"P2": [{"tag": "P2.x.BodyData", "RBindex": "1"}], "P1": [{"tag": ".y", "plc": "P1", "DataSkidNo": ".c"}, {"tag": "z"}]}},
        {"description": "b", "version": "2", "lastModified": "2026-02-01", "metadata": {"totalDevices": 9},
         "config": {"P1": [{"tag": ".y2"}]}},
    ]
    paths = []
    for i, d in enumerate(docs):
        p = tmp_path / f"dev{i}.json"
        p.write_text(json.dumps(d))
        paths.append(str(p))
    files = read_device_files(spark, paths)
    assert [r.file_id for r in files.orderBy("file_id").collect()] == [1, 2]
    flat = devices.read_devices(files).orderBy("file_id", "plc_index", "device_index").collect()
    assert [(r.file_id, r.plc_key, r.device_index, r.tag) for r in flat] == [
        (1, "P2", 0, "P2.x.BodyData"), (1, "P1", 0, ".y"), (1, "P1", 1, "z"), (2, "P1", 0, ".y2")]
    assert flat[0].type == "advise" and flat[0].remark == ""
    current = {(r.plc, r.tag) for r in devices.merge_devices_replace(devices.read_devices(files)).collect()}
    assert current == {("P2", "P2.x.BodyData"), ("P1", ".y2")}
    summary = {r.file_id: (r.device_count, list(r.plcs), r.matches) for r in devices.device_summary(files).collect()}
    assert summary == {1: (3, ["P1", "P2"], True), 2: (1, ["P1"], False)}


@pytest.mark.parametrize("slice_width", [7, 1000])
def test_dwell_runs_follow_seq_when_landing_times_do_not(spark, slice_width):
    import datetime as dt
    import random

    rng = random.Random(11)
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows, t = [], start
    for seq in range(1, 400):
        t = t + dt.timedelta(minutes=rng.choice([1, 5, 30, 240, 900, -700]), seconds=1)
        tag = ".hot" if rng.random() < 0.8 else ".cold"
        vid = rng.choice(["V1", "V1", "V2", "V3"])
        rows.append((seq, t, tag, vid))
    tel = spark.createDataFrame(rows, "seq bigint, received_at timestamp, body_tag string, vehicle_id string")
    stays = tracking.position_dwell_times(tel, slice_width).collect()
    got = [(r.tag, r.arrived_at, r.vehicle_id, r.left_at, r.telegrams) for r in stays]
    want = []
    for tag in (".hot", ".cold"):
        seqs = [r for r in rows if r[2] == tag]
        stays = []
        for r in seqs:
            if not stays or stays[-1][2] != r[3]:
                stays.append([r[1], None, r[3], 1])
            else:
                stays[-1][3] += 1
        for i, s in enumerate(stays):
            left = stays[i + 1][0] if i + 1 < len(stays) else None
            want.append((tag, s[0].replace(tzinfo=None), s[2], left.replace(tzinfo=None) if left else None, s[3]))
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("slice_width", [2, 1000])
def test_carrier_changes_follow_seq_when_landing_times_do_not(spark, slice_width):
    carriers = ["5", "7", "7", "5", "9", "9", "7"]
    hours = [9, 3, 12, 1, 8, 2, 4]
    msgs = [(ts(f"2026-03-18 {hour:02}:00:00"), message(".c1", carrier, "")) for hour, carrier in zip(hours, carriers)]
    routed = tracking.routed_messages(raw(spark, msgs), routes_for(spark, [".b1"], {".c1": ".b1"}))
    positions = spark.createDataFrame([(1, ".b1", "5")], "id bigint, tag string, carrier_id string")
    row = tracking.carrier_changes(routed, positions, slice_width).first()
    assert (row.changes, row.last_changed_at.hour) == (4, 4)


def test_legacy_update_time_rule(spark):
    msgs = [
        (ts("2026-03-18 20:00:00"), message(".b1", "x", "2025-09-05T14:27:34.781+08:00")),
        (ts("2026-03-18 20:00:01"), message(".b1", "x", "2026-01-05 08:00:00")),
        (ts("2026-03-18 20:00:02"), message(".b1", "x", "2026-03-18T19:08:21.123Z")),
        (ts("2026-03-18 20:00:03"), message(".b1", "x", "2026-01-05T08:00:00")),
        (ts("2026-03-18 20:00:04"), message(".b1", "x", "")),
        (ts("2026-03-18 20:00:05"), message(".b1", "x", "2026-01-05T08:00:00.5")),
    ]
    routed = tracking.routed_messages(raw(spark, msgs), routes_for(spark, [".b1"]))
    got = {r.seq: (r.update_time, r.used_ts) for r in tracking.resolve_update_time(routed, "legacy").collect()}
    def naive(s):
        return ts(s).replace(tzinfo=None)

    assert got[1] == (naive("2025-09-05 06:27:34.781"), True)
    assert got[2] == (naive("2026-01-05 00:00:00"), True)
    assert got[3] == (naive("2026-03-18 20:00:02"), False)
    assert got[4] == (naive("2026-01-05 00:00:00"), True)
    assert got[5] == (naive("2026-03-18 20:00:04"), False)
    assert got[6] == (naive("2026-01-05 00:00:00.5"), True)


def test_keep_merge_by_tag_and_clear_first(spark, tiny):
    from paintflow.jobs.tracking import Tracking
    from paintflow.operators import devices

    t = Tracking(spark, tiny)
    by_tag = devices.merge_devices_keep(t.devices, key="tag")
    tags = {r[0] for r in by_tag.select(normalize_tag("tag")).collect()}
    all_tags = {r[0] for r in t.devices.select(normalize_tag("tag")).collect()}
    assert tags == all_tags
    base_id = t.devices.agg(F.min("file_id")).first()[0]
    base = t.devices.where(F.col("file_id") == base_id)
    base_tags = {r[0] for r in base.select(normalize_tag("tag")).collect()}
    assert by_tag.count() == base.count() + len(all_tags - base_tags)
    fresh = devices.init_positions(t.positions, t.current, "2026-07-01 00:00:00", clear_first=True)
    max_old = t.positions.agg(F.max("id")).first()[0]
    assert fresh.where(F.col("id") <= max_old).count() == 0
    assert fresh.select("tag").distinct().count() == t.current.select(normalize_tag("tag")).distinct().count()


def test_carrier_tags_and_places_of_current_devices(spark):
    """Made-up devices: an empty first carrier key, and one that names another PLC than the list it is in."""
    from paintflow.operators import devices

    keys = ("id", "type", "plc", "tag", "RBindex", "remark", "process_area", "carrier_type", "tag_carrier_id", "carrier_id", "DataSkidNo", "tagSkidNo")

    def device(**values):
        return tuple(values.get(k) for k in keys)

    listed = [device(tag="a", DataSkidNo="", tag_carrier_id="ca"), device(tag="b", plc="P2", tagSkidNo="P1.cb"), device(tag="c", tag_carrier_id=".cb")]
    rows = [{"file_id": 1, "file_name": "f", "config": [("P1", listed), ("P2", [device(tag="d")])]}]
    read = devices.read_devices(make(spark, "device_files", rows))
    merged = sorted(tuple(r)[:3] + (r.tag, r.tag_carrier_id) for r in devices.merge_devices_replace(read).collect())
    assert merged == [("P1", 0, "P1", "a", ""), ("P1", 1, "P2", "b", "P1.cb"), ("P1", 2, "P1", "c", ".cb"), ("P2", 0, "P2", "d", None)]
    routes = tracking.tag_routes(devices.carrier_tag_present(devices.current_devices(read)))
    assert sorted(map(tuple, routes.where("kind = 'carrier'").collect())) == [(".cb", "carrier", ".c")]


def test_weekly_moments_add_up_over_increments(spark, tiny):
    from paintflow.jobs.context import Warehouse
    from paintflow.operators import analytics
    from tests.helpers import spark_rows

    d = Warehouse(spark, tiny).detections
    halves = [analytics.defect_moments(d.where(F.col("history_id") % 2 == half)) for half in (0, 1)]
    assert spark_rows(analytics.weekly_defect_alarms(halves[0].union(halves[1]))) == spark_rows(analytics.weekly_defect_alarms(analytics.defect_moments(d)))
