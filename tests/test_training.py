"""Sessions and training load against sweeping and stepping through every day.

All activities are made up for the tests.
"""

import datetime as dt
import random

import pytest

from pacekit.operators import training

SCHEMA = "activity_id bigint, athlete_id bigint, activity_timestamp string, activity_duration_seconds bigint"


def made_up_activities(count, days, seed=4):
    """Half of the rows belong to one athlete; some are repeated or unusable."""
    rnd = random.Random(seed)
    first = dt.datetime(2023, 12, 30, 22)
    rows = []
    for n in range(count):
        start = first + dt.timedelta(seconds=rnd.randrange(days * 1440) * 60)
        rows.append((n, 1 if n % 2 else rnd.randrange(2, 9), start.strftime("%Y-%m-%dT%H:%M:%SZ"),
                     rnd.choice([60, 600, 3600, 7200, 90_000, 0, None, -5])))
    odd = ["2024-02-30T10:00:00Z", "2024-01-05 10:00:00", "2024-01-05T10:00Z", "", None, "2024-01-05T25:00:00Z"]
    return rows + [(count + i, 1, text, 600) for i, text in enumerate(odd)] + rows[:20]


def sweep(rows):
    spans = {}
    for _, athlete, text, seconds in set(rows):
        try:
            start = dt.datetime.strptime(text or "", "%Y-%m-%dT%H:%M:%SZ")
        except ValueError:
            continue
        if seconds and seconds > 0:
            spans.setdefault(athlete, []).append((start, start + dt.timedelta(seconds=seconds), seconds))
    found = []
    for athlete, intervals in spans.items():
        sessions = []
        for start, end, seconds in sorted(intervals):
            if sessions and start < sessions[-1][1]:
                last = sessions[-1]
                last[1], last[2], last[3] = max(last[1], end), last[2] + 1, last[3] + seconds
            else:
                sessions.append([start, end, 1, seconds])
        found += [(athlete, s, e, n, total, int((e - s).total_seconds())) for s, e, n, total in sessions]
    return sorted(found)


@pytest.mark.parametrize("count,days", [(600, 400), (600, 6), (0, 1)])
def test_sessions_equal_a_sweep(spark, count, days):
    rows = made_up_activities(count, days) if count else []
    got = training.merge_recordings(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, got.collect())) == sweep(rows)


def test_recordings_that_touch_stay_apart_and_chains_join(spark):
    rows = [(1, 1, "2024-01-01T23:50:00Z", 600), (2, 1, "2024-01-02T00:00:00Z", 600),
            (3, 2, "2024-01-01T23:00:00Z", 7200), (4, 2, "2024-01-02T00:59:59Z", 60), (5, 2, "2024-01-02T01:00:59Z", 1)]
    got = training.merge_recordings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.athlete_id, r.recordings, r.session_seconds) for r in got) == [
        (1, 1, 600), (1, 1, 600), (2, 1, 1), (2, 2, 7259)]


def stepped(rows):
    loads = {}
    for _, athlete, text, seconds in set(rows):
        try:
            day = dt.date.fromisoformat((text or "")[:10])
        except ValueError:
            continue
        days = loads.setdefault(athlete, {})
        days[day] = days.get(day, 0) + (seconds or 0)
    found = {}
    for athlete, days in loads.items():
        fitness = fatigue = 0.0
        day = min(days)
        while day <= max(days):
            load = days.get(day, 0) / 3600
            fitness, fatigue = fitness + (load - fitness) / 42, fatigue + (load - fatigue) / 7
            if day in days:
                found[athlete, day] = (load, fitness, fatigue)
            day += dt.timedelta(days=1)
    return found


def test_trend_equals_stepping_through_every_day(spark):
    rows = made_up_activities(500, 2500)
    rows += [(9001, 3, "1960-05-01T08:00:00Z", 36_000), (9002, 3, "2024-05-01T08:00:00Z", 3600)]
    got = {(r.athlete_id, r.activity_date): (r.load_hours, r.fitness, r.fatigue)
           for r in training.load_trend(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = stepped(rows)
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values, rel=1e-9, abs=1e-12), key
