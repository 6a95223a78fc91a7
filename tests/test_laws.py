"""Queries without a SQL statement, checked by their laws or by brute force."""

import json
import math
from collections import Counter, defaultdict

import duckdb
import pytest

from pacekit.operators import extract, fetchlog, graph, inventory, versions
from pacekit.plans import api_reports, store_reports
from pacekit.sinks import tables, versioned
from pacekit.sources.tables import read_table


def _distinct_store(folder):
    return duckdb.connect().execute(
        f"SELECT DISTINCT * FROM read_parquet('{folder}/activity_store.parquet')").fetchall()


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = defaultdict(set)
    counts = Counter()
    for r in _distinct_store(sf001):
        exact[r[3]].add(r[2])
        counts[r[3]] += 1
    for r in store_reports.approx_distinct_athletes_by_type(spark, sf001).collect():
        n = len(exact[r.activity_type])
        assert r.activities == counts[r.activity_type]
        assert abs(r.athletes - n) <= 0.05 * n
        assert n == 0 or r.athletes >= 1


def test_speed_quantile_ranks(spark, sf001):
    values = defaultdict(list)
    for r in _distinct_store(sf001):
        v = r[9]
        if r[3] is not None and v is not None and not math.isnan(v):
            values[r[3]].append(v)
    for r in store_reports.approx_speed_quantiles_by_type(spark, sf001).collect():
        vs = sorted(values[r.activity_type])
        n = len(vs)
        assert r.activities == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in vs
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_sample_laws(spark, sf001):
    rows = _distinct_store(sf001)
    per_type = Counter(r[3] for r in rows)
    first = store_reports.sample_activities_by_type(spark, sf001).collect()
    again = store_reports.sample_activities_by_type(spark, sf001).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    got = Counter(r.activity_type for r in first)
    keys = Counter((r[0], r[2], r[3]) for r in rows)
    for r in first:
        assert keys[(r.activity_id, r.athlete_id, r.activity_type)] >= 1
    for t, n in per_type.items():
        assert abs(got.get(t, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_heavy_hitters(spark, sf001):
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT response_id, account_id "
        f"FROM read_parquet('{sf001}/api_responses.parquet')").fetchall()
    n = len(rows)
    exact = Counter(a for _, a in rows)
    got = {r.account_id: r.responses for r in api_reports.heavy_hitter_accounts(spark, sf001)
           .collect()}
    for acc, c in exact.items():
        if c > 0.01 * n:
            assert acc in got
        if c <= 0.005 * n:
            assert acc not in got
    for acc, c in got.items():
        assert abs(c - exact[acc]) <= 0.001 * n


def test_components_match_union_find(spark, odd):
    store = read_table(spark, odd, "activity_store")
    got = {r.athlete_id: (r.component_id, r.component_size)
           for r in graph.group_activity_components(spark, store).collect()}
    groups = defaultdict(set)
    for r in _distinct_store(odd):
        if r[3] is None or r[4] is None or r[11] is None or r[12] is None or len(r[4]) < 16:
            continue
        key = (r[3], r[4][:16], _round3(r[11]), _round3(r[12]))
        groups[key].add(r[2])
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    linked = set()
    for members in groups.values():
        members = sorted(members)
        if len(members) > 1:
            for m in members[1:]:
                parent[find(m)] = find(members[0])
            linked.update(members)
    comps = defaultdict(set)
    for a in linked:
        comps[find(a)].add(a)
    expected = {a: (min(c), len(c)) for c in comps.values() for a in c}
    assert got == expected


def _round3(x):
    from decimal import ROUND_HALF_UP, Decimal
    return float(Decimal(repr(x)).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP))


def test_key_and_type_inventories(spark, sf001):
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT response_id, endpoint, status, body "
        f"FROM read_parquet('{sf001}/api_responses.parquet')").fetchall()
    keys, nulls, types = Counter(), Counter(), Counter()
    for _, ep, st, body in rows:
        if ep != "activities" or st != 200:
            continue
        try:
            arr = json.loads(body)
        except ValueError:
            continue
        if not isinstance(arr, list):
            continue
        for rec in arr:
            if isinstance(rec, dict):
                for k, v in rec.items():
                    keys[k] += 1
                    nulls[k] += v is None
                    types[(k, _json_type(v))] += 1
    responses = read_table(spark, sf001, "api_responses")
    inv = {r.key_name: (r.records, r.null_records, r.used)
           for r in inventory.unknown_field_inventory(responses).collect()}
    assert inv == {k: (keys[k], nulls[k], k in extract.ACTIVITY_KEYS) for k in keys}
    prof = {(r.key_name, r.json_type): r.records
            for r in inventory.json_type_profile(responses).collect()}
    assert prof == dict(types)


def _json_type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def test_run_audit_adds_up(spark, sf001):
    responses = read_table(spark, sf001, "api_responses")
    requests = read_table(spark, sf001, "fetch_requests")
    audit = fetchlog.fetch_run_audit(requests, responses).collect()
    totals = {c: sum(getattr(r, c) for r in audit) for c in audit[0].asDict() if c != "run_id"}
    assert totals["requests"] == requests.count()
    assert totals["valid_records"] == extract.flatten_activities(responses).count()
    assert totals["profiles"] == extract.flatten_athletes(responses).count()
    assert totals["failed"] == extract.response_errors(responses).count()
    invalid = (extract.record_problems(responses).filter("endpoint = 'activities'")
               .select("response_id", "position").distinct().count())
    assert totals["invalid_records"] == invalid
    assert totals["records"] == totals["valid_records"] + totals["invalid_records"]


def test_upsert_is_idempotent_and_keeps_everything(spark, sf001):
    store = read_table(spark, sf001, "activity_store")
    candidates = extract.flatten_activities(read_table(spark, sf001, "api_responses"))
    once = versions.upsert_activities(store, candidates)
    twice = versions.upsert_activities(once, candidates)
    a = sorted(tuple(r) for r in once.collect())
    assert a == sorted(tuple(r) for r in twice.collect())
    ids = {r.activity_id for r in store.select("activity_id").collect()} | {
        r.activity_id for r in candidates.filter("activity_id is not null").collect()}
    assert {r[0] for r in a} == ids and len(a) == len(ids)
    api = {r.activity_id: r for r in versions.latest_activity_versions(candidates).collect()}
    for row in once.collect():
        if row.activity_id in api:
            assert row.source == "api" and row.version_at == api[row.activity_id].fetched_at
        else:
            assert row.source == "store"


def test_upsert_replaces_the_published_table(spark, sf001, tmp_path):
    target = tables.Target.under(str(tmp_path), "activities")
    versioned.replace_version(read_table(spark, sf001, "activity_store"), target.root)
    responses = read_table(spark, sf001, "api_responses")
    once = api_reports.upsert_published_activities(spark, responses, target)
    twice = api_reports.upsert_published_activities(spark, responses, target)
    assert once.exceptAll(twice).count() == twice.exceptAll(once).count() == 0
    assert set(tables.read_table(spark, target).inputFiles()) == set(twice.inputFiles())


def test_second_export_replaces_the_first(spark, sf001, tmp_path):
    first = api_reports.export_partitioned_activities(spark, sf001, str(tmp_path))
    second = api_reports.export_partitioned_activities(spark, sf001, str(tmp_path))
    current = versioned.read_current(spark, str(tmp_path))
    assert current.inputFiles() and set(current.inputFiles()) == set(second.inputFiles())
    assert first.count() == second.count() == first.select("activity_id").distinct().count()
    months = {r.activity_month for r in first.select("activity_month").distinct().collect()}
    assert all(m is None or len(m) == 7 for m in months)


def test_store_vs_api_classes(spark, sf001):
    diff = {r.activity_id: r.change for r in api_reports.store_vs_api_diff(spark, sf001)
            .collect()}
    store = _distinct_store(sf001)
    latest = {r.activity_id: r for r in api_reports.latest_activity_versions(spark, sf001)
              .collect()}
    stored = defaultdict(list)
    for r in store:
        stored[r[0]].append(r[:15])
    for key, change in diff.items():
        if key not in stored:
            assert change == "new"
        elif key not in latest:
            assert change == "store_only"
        else:
            lv = tuple(getattr(latest[key], c) for c in versions.ACTIVITY_COLUMNS)
            same = any(all((a is None and b is None) or a == b for a, b in zip(lv, s))
                       for s in stored[key])
            assert change == ("unchanged" if same else "changed")
    assert set(diff) == set(stored) | set(latest)


def test_latency_quantile_ranks(spark, sf001):
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT response_id, endpoint, status, elapsed_ms "
        f"FROM read_parquet('{sf001}/api_responses.parquet')").fetchall()
    groups = defaultdict(list)
    for _, ep, st, ms in rows:
        if ms is not None:
            groups[(ep, st)].append(ms)
    got = api_reports.approx_fetch_latency_quantiles(spark, sf001).collect()
    assert {(r.endpoint, r.status) for r in got} == set(groups)
    for r in got:
        vs = sorted(groups[(r.endpoint, r.status)])
        n = len(vs)
        assert r.responses == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1e-9


def test_planned_requests_one_page_and_one_profile_each(spark, sf001):
    plan = api_reports.plan_fetch_requests(spark, sf001)
    rows = fetchlog.planned_requests(plan, 7, "2026-01-01 00:00:00",
                                     first_request_id=10**9).collect()
    accounts = {r.account_id for r in plan.collect()}
    assert len(rows) == 2 * len(accounts) == len({r.request_id for r in rows})
    by_endpoint = Counter(r.endpoint for r in rows)
    assert by_endpoint == {"activities": len(accounts), "athlete": len(accounts)}
    assert all(r.page == 1 for r in rows if r.endpoint == "activities")
    assert all(r.request_id >= 10**9 and r.run_id == 7 for r in rows)


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(1, 200)] + [(1000, 1001), (1002, 1000)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.node: r.component for r in graph.connected_components(spark, df).collect()}
    expected = {i: 1 for i in range(1, 201)} | {1000: 1000, 1001: 1000, 1002: 1000}
    assert got == expected


def test_problem_counts_add_up_to_the_quarantine(spark, sf001):
    from pacekit.plans import parsing
    counts = parsing.problem_counts_by_run(spark, sf001).collect()
    quarantine = parsing.required_field_check(spark, sf001).collect()
    assert sum(r.records for r in counts) == len(quarantine)
    by_problem = Counter(r.problem for r in quarantine)
    summed = Counter()
    for r in counts:
        summed[r.problem] += r.records
    assert summed == by_problem
