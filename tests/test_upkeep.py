"""Recovering quarantined records and syncing the published activities table."""

import json

import pytest
from pyspark.sql import functions as F

from pacekit.operators import extract, repair
from pacekit.plans import maintenance, refresh
from pacekit.schemas import ACTIVITY_COLUMNS, API_RESPONSES
from pacekit.sinks import tables, versioned
from pacekit.sinks.tables import Target
from pacekit.sources.tables import read_table


def made_up_record(number, **changes):
    record = {"id": number, "name": "Lap", "athlete": {"id": 9}, "type": "Run", "start_date_local": "2024-05-01T07:00:00Z",
              "distance": 5.5, "elapsed_time": 60, "elev_high": 1, "elev_low": 1, "average_speed": 1.0, "max_speed": 2.0,
              "start_latlng": [46.5, 7.5], "end_latlng": [46.5, 7.5]}
    record.update(changes)
    return {key: value for key, value in record.items() if value != "absent"}


# Changes to a valid record, and the keys that are repaired; None if it can't be.
REPAIRS = [
    ({"elev_high": "absent", "elev_low": "absent", "start_latlng": [], "end_latlng": []},
     ["elev_high", "elev_low", "end_latlng", "start_latlng"]),
    ({"start_latlng": None, "end_latlng": [7]}, ["end_latlng", "start_latlng"]),
    ({"start_latlng": "absent"}, ["start_latlng"]),
    ({"distance": "12.3 km"}, ["distance"]), ({"distance": "7 km", "elapsed_time": "10:02:03"}, ["distance", "elapsed_time"]),
    ({"distance": "12.3km"}, None), ({"distance": "12. km"}, None), ({"distance": "12 km\n"}, None), ({"distance": " 12 km"}, None),
    ({"elapsed_time": "1:60:00"}, None), ({"elapsed_time": "02:03"}, None), ({"elapsed_time": "1:02:3"}, None),
    ({"elapsed_time": "9" * 30 + ":00:00"}, None), ({"elapsed_time": 5.5}, None),
    ({"athlete": None, "elev_low": "absent"}, None), ({"start_latlng": ["a", 2]}, None), ({"name": "absent"}, None),
    ({"distance": "12 km", "type": 5}, None),
    ({}, None),
]


@pytest.fixture(scope="module")
def pages(spark):
    bodies = [json.dumps([made_up_record(n, **changes) for n, (changes, _) in enumerate(REPAIRS)]), '[5, {"id": 1}]']
    rows = [(i, i, 1, 7, "activities", 1, 1, 200, body, None, None, 5) for i, body in enumerate([*bodies, bodies[0]])]
    profile = (50, 50, 1, 7, "athlete", None, 1, 200, '{"id": 9, "firstname": "Ada", "lastname": "L"}', None, None, 5)
    return spark.createDataFrame([*rows, rows[0], profile], API_RESPONSES)


def test_harmless_faults_are_repaired(pages):
    got = {(r.response_id, r.position): r for r in repair.recover_records(pages).collect()}
    assert {key: r.repairs for key, r in got.items()} == {
        (i, n): repairs for i in (0, 2) for n, (_, repairs) in enumerate(REPAIRS) if repairs}
    assert got[0, 0].activity_begin_latitude is None and got[0, 0].activity_elevation_high is None
    assert (got[0, 3].activity_distance, got[0, 4].activity_duration_seconds) == (12.3 * 1000, 36123)


def test_recovered_records_are_added_once(spark, pages, tmp_path):
    folder = str(tmp_path)
    refresh.full_refresh(pages, folder, on_invalid="quarantine")
    before = refresh.published_table(spark, folder, "activities").count()
    for _ in range(2):
        recovered = refresh.recover_quarantined(pages, folder)
        table = refresh.published_table(spark, folder, "activities")
        assert table.columns == ACTIVITY_COLUMNS and table.count() == before + recovered.count()
    remaining = {(r.response_id, r.position) for r in refresh.published_table(spark, folder, "quarantine").collect()}
    assert not remaining & {(r.response_id, r.position) for r in recovered.collect()}
    invalid = {(r.response_id, r.position) for r in extract.record_problems(pages).collect()}
    assert len(remaining) == len(invalid) - recovered.count()


def synced_by_hand(merged, candidates, revoked):
    """Rows that stay: not proven deleted by a later fetch, and not of a revoked athlete."""
    return {r.activity_id for r in merged if r.athlete_id not in revoked and (r.activity_id, r.athlete_id) not in candidates}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sync_merges_and_removes_in_one_version(spark, request, folder, tmp_path):
    from pacekit.operators import fetchlog, versions
    folder = request.getfixturevalue(folder)
    store, responses, requests, accounts = [
        read_table(spark, folder, name) for name in ("activity_store", "api_responses", "fetch_requests", "accounts")]
    target = Target.under(str(tmp_path), "activities")
    versioned.replace_version(store, target.root)
    first = maintenance.sync_published_activities(spark, target, responses, requests, accounts)
    assert versioned.commits(spark, target.root).count() == 2

    merged = versions.upsert_activities(store, extract.flatten_activities(responses)).filter("activity_id is not null").collect()
    fetches = fetchlog.complete_full_history_fetches(requests, responses).collect()
    returned = {(r.run_id, r.account_id, r.record_id) for r in extract.page_record_ids(responses).collect()}
    owners = [(a.account_id, a.athlete_id) for a in accounts.collect()]
    proven = {(m.activity_id, m.athlete_id) for f in fetches for account, athlete in owners if account == f.account_id
              for m in merged if m.athlete_id == athlete and f.first_fetched_at > m.version_at
              and (f.run_id, account, m.activity_id) not in returned}
    revoked = {r.athlete_id for r in maintenance.revoked_athletes(accounts).collect()}
    stay = synced_by_hand(merged, proven, revoked)
    assert len(stay) < len(merged)
    assert sorted(r.activity_id for r in first.collect()) == sorted(stay)
    by_id = {r.activity_id: r for r in merged}
    assert all(r.version_at == by_id[r.activity_id].version_at for r in first.collect())

    again = maintenance.sync_published_activities(spark, target, responses, requests, accounts)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, first.collect()), key=repr)


def test_a_failed_sync_keeps_the_table(spark, sf0001, tmp_path):
    store, responses, requests, accounts = [
        read_table(spark, sf0001, name) for name in ("activity_store", "api_responses", "fetch_requests", "accounts")]
    target = Target.under(str(tmp_path), "activities")
    versioned.replace_version(store, target.root)
    for broken in range(3):
        inputs = [responses, requests, accounts]
        column = ["body", "endpoint", "deauthorized_at"][broken]
        kind = inputs[broken].schema[column].dataType
        inputs[broken] = inputs[broken].withColumn(column, F.raise_error(F.lit("unreadable")).cast(kind))
        with pytest.raises(Exception):
            maintenance.sync_published_activities(spark, target, *inputs)
        assert tables.read_table(spark, target).count() == store.count()


def test_change_log_of_an_activity_that_fills_half_the_table(spark, sf0001):
    from collections import Counter

    from pacekit.plans import api_reports
    flat = extract.flatten_activities(read_table(spark, sf0001, "sync_responses")).collect()
    hot = Counter(r.activity_id for r in flat).most_common(1)[0][1]
    assert hot > 0.3 * len(flat)
    expected, last = [], {}
    for r in sorted((r for r in flat if r.activity_id is not None), key=lambda r: (r.fetched_at, r.response_id, r.position)):
        before = last.get(r.activity_id)
        changed = sorted(c for c in ACTIVITY_COLUMNS if before is not None and r[c] != before[c])
        if changed:
            expected.append((r.activity_id, r.response_id, r.position, r.fetched_at, changed))
        last[r.activity_id] = r
    assert expected and sorted(map(tuple, api_reports.sync_change_log(spark, sf0001).collect())) == sorted(expected)


def test_purge_keeps_other_athletes_as_they_are(spark, sf001, tmp_path):
    athletes, accounts = read_table(spark, sf001, "athlete_store"), read_table(spark, sf001, "accounts")
    target = Target.under(str(tmp_path), "athletes")
    versioned.replace_version(athletes, target.root)
    revoked = {r.athlete_id for r in maintenance.revoked_athletes(accounts).collect()}
    kept = sorted((tuple(r) for r in athletes.collect() if r.athlete_id not in revoked), key=repr)
    for removed in (athletes.count() - len(kept), 0):
        assert maintenance.purge_published_tables(spark, accounts, [target]) == {"athletes": removed}
        assert sorted(map(tuple, tables.read_table(spark, target).collect()), key=repr) == kept
