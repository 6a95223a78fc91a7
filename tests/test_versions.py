"""Version queries against brute-force Python over the flat rows they start from."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pacekit.operators import extract, versions
from pacekit.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.fixture(scope="module")
def flats(spark):
    root = os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    out = {}
    for name in FOLDERS:
        folder = f"{root}/{name}"
        resp = read_table(spark, folder, "api_responses")
        out[name] = (extract.flatten_activities(resp), extract.flatten_athletes(resp))
    return out


@pytest.mark.parametrize("name", FOLDERS)
def test_change_log(flats, name):
    flat = flats[name][0]
    got = {(r.response_id, r.position): (r.activity_id, r.version_at, tuple(r.changed_columns))
           for r in versions.activity_change_log(flat).collect()}
    by = defaultdict(list)
    for r in flat.filter("activity_id is not null").collect():
        by[r.activity_id].append(r)
    expected = {}
    for key, rows in by.items():
        rows.sort(key=lambda r: (r.fetched_at, r.response_id, r.position))
        for prev, cur in zip(rows, rows[1:]):
            changed = tuple(sorted(c for c in versions.VALUE_COLUMNS
                                   if not _same(getattr(prev, c), getattr(cur, c))))
            if changed:
                expected[(cur.response_id, cur.position)] = (key, cur.fetched_at, changed)
    assert got == expected


@pytest.mark.parametrize("name", FOLDERS)
def test_profile_history(flats, name):
    flat = flats[name][1]
    got = sorted(tuple(r) for r in versions.profile_history(flat).collect())
    by = defaultdict(list)
    for r in flat.collect():
        by[r.athlete_id].append(r)
    expected = []
    for key, rows in by.items():
        rows.sort(key=lambda r: (r.fetched_at, r.response_id))
        vs = []
        for r in rows:
            if not vs or vs[-1][1] != r.athlete_full_name:
                vs.append([key, r.athlete_full_name, r.fetched_at, None])
        for v, n in zip(vs, vs[1:]):
            v[3] = n[2]
        expected += [tuple(v) for v in vs]
    assert got == sorted(expected)


@pytest.mark.parametrize("name", FOLDERS)
def test_latest_versions_and_duplicates(flats, name):
    flat = flats[name][0]
    rows = flat.filter("activity_id is not null").collect()
    by = defaultdict(list)
    for r in rows:
        by[r.activity_id].append(r)
    latest = {r.activity_id: r for r in versions.latest_activity_versions(flat).collect()}
    dups = {r.activity_id: r for r in versions.duplicate_activity_report(flat).collect()}
    assert set(latest) == set(by)
    for key, rs in by.items():
        best = max(rs, key=lambda r: (r.fetched_at, r.response_id, -r.position))
        got = latest[key]
        assert got.copies == len(rs)
        assert all(_same(getattr(got, c), getattr(best, c)) for c in versions.VALUE_COLUMNS)
        if len(rs) >= 2:
            distinct = {tuple("nan" if isinstance(v, float) and math.isnan(v) else v
                              for v in (getattr(r, c) for c in versions.VALUE_COLUMNS))
                        for r in rs}
            assert dups[key].copies == len(rs) and dups[key].versions == len(distinct)
        else:
            assert key not in dups


def test_late_profile_splits_the_version_it_falls_into(spark, tmp_path):
    from pacekit.plans.api_reports import maintain_profile_history
    # Names are made up for the test.
    rows = [(1, "Ada L", "2024-01-01 00:00:00", 10), (1, "Ada L", "2024-02-01 00:00:00", 11),
            (1, "Ada K", "2024-03-01 00:00:00", 12), (1, "Ada M", "2024-01-15 00:00:00", 13)]
    profiles = spark.createDataFrame(rows, "athlete_id bigint, athlete_full_name string, "
                                           "fetched_at string, response_id bigint") \
        .withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    maintain_profile_history(spark, str(tmp_path), profiles.filter("response_id < 13"))
    for _ in range(2):   # adding the late one again changes nothing
        merged = maintain_profile_history(spark, str(tmp_path), profiles.filter("response_id = 13"))
        assert sorted((str(r.valid_from)[:10], r.athlete_full_name, str(r.valid_to)[:10])
                      for r in merged.collect()) == [
            ("2024-01-01", "Ada L", "2024-01-15"), ("2024-01-15", "Ada M", "2024-02-01"),
            ("2024-02-01", "Ada L", "2024-03-01"), ("2024-03-01", "Ada K", "None")]


def test_unreadable_commits_are_not_taken_for_an_empty_table(spark, tmp_path):
    from pacekit.sinks import versioned
    assert versioned.commits(spark, str(tmp_path)).count() == 0
    with pytest.raises(Exception):
        versioned.commits(spark, "nosuchstore://host/table").count()


def test_previous_row_comparison_splits_a_hot_key(spark):
    from pacekit.operators.sequence import changes_from_previous
    # Made-up rows: key 1 holds most of them, values change every 7th row.
    rows = [(1, i, f"v{i // 7}") for i in range(3000)] + \
        [(k, i, f"w{i % 2}") for k in range(2, 40) for i in range(20)]
    df = spark.createDataFrame(rows, "k bigint, t bigint, v string")
    out = changes_from_previous(df, "k", ["t"], ["v"], previous=["t"], partitions=8)
    spread = (out.filter("k = 1").select(F.spark_partition_id().alias("p"))
              .distinct().count())
    assert spread > 1
    got = {(r.k, r.t): (r._has_prev, r._chg_v, r._prev_t) for r in out.collect()}
    expected = {}
    by = defaultdict(list)
    for k, t, v in rows:
        by[k].append((t, v))
    for k, items in by.items():
        items.sort()
        for i, (t, v) in enumerate(items):
            if i == 0:
                expected[(k, t)] = (False, True, None)
            else:
                pt, pv = items[i - 1]
                expected[(k, t)] = (True, v != pv, pt)
    assert got == expected


def test_history_table_merges_in_two_steps(spark, flats):
    import tempfile

    from pyspark.sql import functions as F

    from pacekit.plans.api_reports import maintain_profile_history
    profiles = flats["sf0.01"][1]
    cut = profiles.agg(F.expr("percentile_approx(unix_micros(cast(fetched_at as timestamp)), 0.5)")
                       .alias("m")).first().m
    micros = F.unix_micros(F.col("fetched_at").cast("timestamp"))
    early, late = profiles.filter(micros <= cut), profiles.filter(micros > cut)
    root = tempfile.mkdtemp(prefix="pacekit-history-")
    maintain_profile_history(spark, root, early)
    merged = maintain_profile_history(spark, root, late)
    whole = versions.profile_history(profiles)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))


def test_change_flags_do_not_depend_on_how_tasks_read_the_rows(spark):
    from pacekit.operators.sequence import changes_from_previous
    df = spark.createDataFrame([(i % 3, i, i // 30) for i in range(300)], "k int, t int, v int")
    flagged = changes_from_previous(df, "k", ["t"], ["v"], partitions=7)
    for form in (flagged, flagged.coalesce(1), flagged.union(flagged.limit(0))):
        assert form.filter("not _has_prev").count() == 3
        assert form.filter("_chg_v").count() == 30
