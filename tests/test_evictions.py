"""Detection, detector log, identity, notices and handler replies on hand-built rows.

Poll payloads, metadata documents and notice bodies here are made up for the tests,
including the broken ones.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from spotflow.operators import evictions as E
from spotflow.operators import fleet as FL
from spotflow.operators import notices as N
from spotflow.operators import risk as RK

T = dt.datetime(2026, 3, 10, 8, 0, 0)
HIT = '{"Events":[{"EventType":"Preempt","Resources":["vm"]}]}'
MISS = '{"Events":[]}'
POLLS = "vm_id string, run_started_at timestamp, polled_at timestamp, payload string"


def s(seconds):
    return T + dt.timedelta(seconds=seconds)


def polls(spark, rows):
    return spark.createDataFrame(rows, POLLS)


def sample_polls(spark):
    return polls(spark, [
        # run 1 of vm a: miss, miss, hit, hit (polling goes on after the hit); a copy row
        ("a", s(0), s(0), MISS), ("a", s(0), s(10), MISS), ("a", s(0), s(10), MISS),
        ("a", s(0), s(20), HIT), ("a", s(0), s(30), HIT),
        # run 2 of vm a: preemption only in a description, then lower case
        ("a", s(60), s(60), '{"Events":[{"EventType":"Freeze","Description":"Preempt soon"}]}'),
        ("a", s(60), s(70), '{"Events":[{"EventType":"preempt"}]}'),
        # run of vm b: null, empty and error payloads, cut short
        ("b", s(0), s(0), None), ("b", s(0), s(10), ""), ("b", s(0), s(20), "Error 500"),
    ])


def test_flags_are_case_sensitive_substring_tests(spark):
    got = [(r["polled_at"], r["is_preemption"])
           for r in E.flag_polls(sample_polls(spark)).where("vm_id = 'a'").collect()]
    assert sorted(got) == [(s(0), False), (s(10), False), (s(10), False), (s(20), True),
                           (s(30), True), (s(60), True), (s(70), False)]


def test_first_hit_per_run(spark):
    got = sorted((r["vm_id"], r["run_started_at"], r["detected_at"], r["poll_index"])
                 for r in E.detections(sample_polls(spark)).collect())
    assert got == [("a", s(0), s(20), 2), ("a", s(60), s(60), 0)]


def test_detector_log(spark):
    got = sorted((r["vm_id"], r["run_started_at"], r["logged_at"], r["status"])
                 for r in E.detector_log(sample_polls(spark)).collect())
    assert got == sorted([
        ("a", s(0), s(0), "running"), ("a", s(0), s(10), "no_eviction"),
        ("a", s(0), s(20), "no_eviction"), ("a", s(0), s(20), "detected"),
        ("a", s(60), s(60), "running"), ("a", s(60), s(60), "detected"),
        ("b", s(0), s(0), "running"), ("b", s(0), s(10), "no_eviction"),
        ("b", s(0), s(20), "no_eviction"), ("b", s(0), s(30), "no_eviction"),
    ])


def test_repeated_reports_and_sessions(spark):
    got = [(r["first_run"], r["second_run"], r["gap_seconds"])
           for r in E.repeated_reports(sample_polls(spark)).collect()]
    assert got == [(s(0), s(60), 60)]
    rows = polls(spark, [("c", s(0), s(0), MISS), ("c", s(60), s(60), HIT),
                         ("c", s(120), s(120), MISS), ("c", s(1000), s(1000), MISS)])
    sessions = sorted((r["session_start"], r["runs"], r["ended_by_eviction"])
                      for r in E.uptime_sessions(rows).collect())
    assert sessions == [(s(0), 2, True), (s(120), 1, False), (s(1000), 1, False)]


def test_run_order_and_sessions_across_days_equal_brute_force(spark):
    import random
    rnd = random.Random(11)
    midnight = dt.datetime(2026, 3, 10)
    rows = []
    for vm in ["a", "b", None]:
        t = midnight - dt.timedelta(hours=1)
        for _ in range(60):
            t += dt.timedelta(seconds=rnd.choice([60, 60, 120, 301, 600, 3600 * 20]))
            payload = HIT if rnd.random() < 0.2 else MISS
            rows += [(vm, t, t, payload)] * rnd.randint(1, 2)      # repeated polls
    rows += [("a", None, s(0), HIT), ("c", midnight, midnight, MISS)]
    # Close runs on both sides of midnight: a detection repeated across the day edge,
    # and a session that spans it.
    for vm, seconds, payload in [("d", -120, MISS), ("d", -60, HIT), ("d", 0, HIT),
                                 ("d", 60, MISS), ("e", -60, MISS), ("e", 0, MISS)]:
        t = midnight + dt.timedelta(seconds=seconds)
        rows.append((vm, t, t, payload))
    df = polls(spark, rows)
    flagged = {}
    for vm, start, _, payload in rows:
        flagged[(vm, start)] = flagged.get((vm, start), False) or "Preempt" in payload
    by_vm = {}
    for (vm, start), hit in flagged.items():
        by_vm.setdefault(vm, []).append((start, hit))
    want_repeats, want_sessions = [], []
    for vm, runs in by_vm.items():
        runs.sort(key=lambda r: (r[0] is not None, r[0] or midnight))
        session = []
        for i, (start, hit) in enumerate(runs):
            prev = runs[i - 1] if i else None
            if i + 1 < len(runs) and hit and runs[i + 1][1]:
                nxt = runs[i + 1][0]
                want_repeats.append((vm, start, nxt, int((nxt - start).total_seconds())))
            opens = (prev is None or prev[0] is None or prev[1]
                     or (start - prev[0]).total_seconds() > 300)
            if opens and session:
                want_sessions.append(session)
                session = []
            session.append((vm, start, hit))
        want_sessions.append(session)
    want_sessions = [(ss[0][0], ss[0][1], ss[-1][1], len(ss), ss[-1][2] if ss[-1][1] else None)
                     for ss in want_sessions]
    key = str
    got_repeats = [(r["vm_id"], r["first_run"], r["second_run"], r["gap_seconds"])
                   for r in E.repeated_reports(df).collect()]
    assert sorted(got_repeats, key=key) == sorted(want_repeats, key=key)
    got_sessions = [(r["vm_id"], r["session_start"], r["session_end"], r["runs"],
                     r["ended_by_eviction"]) for r in E.uptime_sessions(df).collect()]
    assert len(want_sessions) > 20 and any(w[4] for w in want_sessions)
    assert sorted(got_sessions, key=key) == sorted(want_sessions, key=key)


def doc(name, rg, loc, size, ips, sku="Ubuntu"):
    interfaces = [{"ipv4": {"ipAddress": [{"privateIpAddress": ip} for ip in group]}}
                  for group in ips]
    return json.dumps({"compute": {"name": name, "resourceGroupName": rg, "location": loc,
                                   "vmSize": size, "sku": sku, "tags": "x" * 50},
                       "network": {"interface": interfaces}})


def metadata(spark):
    return spark.createDataFrame([
        ("a", s(0), doc("vm-a", "rg", "eastus", "Standard_D2", [["10.0.0.4", "10.0.0.5"]])),
        ("a", s(100), doc("vm-a", "rg", "eastus", "Standard_D4", [["10.0.0.9"], ["10.1.0.1"]])),
        ("a", s(200), '{"compute": {"name": "vm-a"'),                  # truncated, newest
        ("b", s(0), doc("vm-b", None, "westus", "Standard_D2", [])),   # no interface
        ("c", s(0), None), ("c", s(5), ""), ("c", s(9), "[1]"),        # nothing usable
        ("d", s(0), doc("vm-d", "rg", "eastus", "Standard_D2", [[]])),  # no address
    ], "vm_id string, fetched_at timestamp, document string")


def test_identity_from_latest_usable_document(spark):
    got = {r["vm_id"]: r for r in FL.vm_identity(metadata(spark)).collect()}
    assert set(got) == {"a", "b", "d"}
    a = got["a"]
    assert (a["fetched_at"], a["name"], a["vmSize"], a["privateIP"], a["sku"]) == (
        s(100), "vm-a", "Standard_D4", "10.0.0.9", "Ubuntu")
    assert got["b"]["rgname"] is None and got["b"]["privateIP"] is None
    assert got["d"]["privateIP"] is None


def test_identity_changes(spark):
    got = sorted((r["vm_id"], r["field"], r["old_value"], r["new_value"])
                 for r in FL.identity_changes(metadata(spark)).collect())
    assert got == [("a", "privateIP", "10.0.0.4", "10.0.0.9"),
                   ("a", "vmSize", "Standard_D2", "Standard_D4")]


def size_prices(spark):
    return spark.createDataFrame(
        [("Standard_D4", "eastus", Decimal("0.2"), Decimal("0.04")),
         ("Standard_D2", "westus", Decimal("0.1"), None)],
        "armSkuName string, armRegionName string, on_demand_price decimal(18,6), "
        "spot_price decimal(18,6)")


def test_notices_keep_every_detection_and_null_fields(spark, scratch_dir):
    dets = spark.createDataFrame([("a", s(0), s(20)), ("b", s(0), s(0)), ("z", s(0), s(0))],
                                 "vm_id string, run_started_at timestamp, detected_at timestamp")
    built = N.build_notices(dets, FL.vm_identity(metadata(spark)), size_prices(spark))
    path = f"{scratch_dir}/notices"
    N.write_notices(built, path)
    lines = [json.loads(r[0]) for r in spark.read.text(path).collect()]
    assert all(set(line) == set(N.NOTICE_COLUMNS) for line in lines)   # nulls written
    back = {r["vm_id"]: r for r in N.read_notices(spark, path).collect()}
    assert set(back) == {"a", "b", "z"}
    assert (back["a"]["vmPrice"], back["a"]["spotVmPrice"]) == (Decimal("0.2"), Decimal("0.04"))
    assert (back["b"]["vmPrice"], back["b"]["spotVmPrice"]) == (Decimal("0.1"), None)
    assert back["z"]["name"] is None and back["z"]["vmPrice"] is None
    targets = {r["vm_id"] for r in N.restart_targets(built).collect()}
    assert targets == {"a"}   # b has no resource group, z no identity


def posts(spark):
    bodies = [None, "", "null", "  null \n", "{not json", '{"name":"vm-a"}',
              '{"name":"vm-a","rgname":"rg","extra":1}', '{"name":"","rgname":"rg"}',
              '{"name":5,"rgname":"rg"}', "[]", '{"name":"vm-x","rgname":"rg2"}']
    return spark.createDataFrame(
        [(i, s(30 + i), "application/json" if i % 2 else None, b) for i, b in enumerate(bodies)],
        "post_id bigint, received_at timestamp, content_type string, body string")


def test_acknowledgements(spark):
    got = {r["post_id"]: r["status"] for r in N.acknowledge(posts(spark)).collect()}
    assert got == {0: 500, 1: 500, 2: 500, 3: 500, 4: 202, 5: 202, 6: 202, 7: 202, 8: 202,
                   9: 202, 10: 202}


def test_restart_requests_need_both_names(spark):
    got = sorted((r["post_id"], r["rgname"], r["name"])
                 for r in N.restart_requests(posts(spark)).collect())
    assert got == [(6, "rg", "vm-a"), (10, "rg2", "vm-x")]


def test_delivery_gaps(spark):
    dets = spark.createDataFrame([("a", s(0), s(20)), ("a", s(60), s(500)), ("b", s(0), s(0))],
                                 "vm_id string, run_started_at timestamp, detected_at timestamp")
    gaps = sorted((r["vm_id"], r["run_started_at"]) for r in
                  N.delivery_gaps(dets, FL.vm_identity(metadata(spark)), posts(spark)).collect())
    # a's first detection got notices within a minute; its second and b's did not
    assert gaps == [("a", s(60)), ("b", s(0))]


def test_risk_model_beats_the_fleet_rate_on_held_out_runs(spark):
    """Fit on the first half of every VM's runs, score log-loss on the second half."""
    import math
    import random
    rng = random.Random(7)
    hazard = {("eastus", "Standard_D2"): 0.02, ("westus", "Standard_D2"): 0.20,
              ("eastus", "Standard_D4"): 0.05}
    runs, ident = [], []
    for cell_no, ((loc, size), h) in enumerate(hazard.items()):
        for v in range(6):
            vm = f"vm{cell_no}-{v}"
            ident.append((vm, loc, size))
            runs += [(vm, s(60 * k), rng.random() < h) for k in range(200)]
    runs_df = spark.createDataFrame(runs, "vm_id string, run_started_at timestamp, evicted boolean")
    ident_df = spark.createDataFrame(ident, "vm_id string, location string, vmSize string")
    cut = s(60 * 100)
    train, test = runs_df.where(runs_df.run_started_at < cut), runs_df.where(
        runs_df.run_started_at >= cut)
    model = RK.eviction_risk(train, ident_df)
    scored = RK.score_runs(test, ident_df, model).collect()
    base = sum(r["evicted"] for r in train.collect()) / train.count()

    def loss(p, y):
        p = min(max(p, 1e-6), 1 - 1e-6)
        return -(math.log(p) if y else math.log(1 - p))
    model_loss = sum(loss(r["hazard_per_minute"], r["evicted"]) for r in scored)
    base_loss = sum(loss(base, r["evicted"]) for r in scored)
    assert model_loss < base_loss
    ranks = {(r["location"], r["vmSize"]): r["placement_rank"] for r in model.collect()}
    assert ranks[("eastus", "Standard_D2")] == 1 and ranks[("westus", "Standard_D2")] == 2


def test_notice_times_keep_microseconds(spark, scratch_dir):
    start = T + dt.timedelta(microseconds=674845)
    dets = spark.createDataFrame([("a", start, start)],
                                 "vm_id string, run_started_at timestamp, detected_at timestamp")
    path = f"{scratch_dir}/notices"
    N.write_notices(N.build_notices(dets, FL.vm_identity(metadata(spark)), size_prices(spark)),
                    path)
    (r,) = N.read_notices(spark, path).collect()
    assert r["run_started_at"] == start
