"""Calling the API within its limit, landing answers, and going on after a stop.

All requests and answers here are made up for the tests.
"""

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from pacekit.operators import extract
from pacekit.plans import fetching, refresh
from pacekit.schemas import ACTIVITY_COLUMNS, FETCH_REQUESTS
from pacekit.sources import api
from pacekit.sources.api import RateLimit, fetch_in_windows, fetch_responses

# Statuses by request_id; the last one repeats. None is a call without an answer.
STATUSES = {1: [200], 2: [429, 200], 3: [None, 503, 200], 4: [500], 5: [404], 6: [599, 401], 7: [200], 8: [None]}


def requests(spark):
    rows = [(i, 5, 40 + i, "athlete" if i == 7 else "activities", None if i == 7 else i, None if i == 7 else 30, None, None)
            for i in STATUSES]
    return spark.createDataFrame(rows, FETCH_REQUESTS)


def transport_into(folder):
    """A transport that answers with STATUSES and leaves a file for every call it gets."""
    statuses = dict(STATUSES)
    coordinates = [46.5, 7.5]

    def answer(request, call):
        name = f"{request['request_id']}-{call}-{request['page']!r}-{uuid.uuid4().hex}"
        open(os.path.join(folder, name), "w").close()
        known = statuses[request["request_id"]]
        status = known[min(call, len(known)) - 1]
        if status is None:
            raise ConnectionError("no answer")
        activity = {"id": request["request_id"], "name": "Lap", "athlete": {"id": 9}, "type": "Run",
                    "start_date_local": "2024-05-01T07:00:00Z", "distance": 5.5, "elapsed_time": 60,
                    "elev_high": None, "elev_low": None, "average_speed": 1.0, "max_speed": 2.0,
                    "start_latlng": coordinates, "end_latlng": coordinates}
        body = {"id": 9, "firstname": "Ada", "lastname": "L"} if request["endpoint"] == "athlete" else [activity, activity]
        return status, json.dumps(body), 3
    return answer


def calls_seen(folder):
    return sorted(tuple(name.split("-")[:3]) for name in os.listdir(folder))


EXPECTED_CALLS = {1: 1, 2: 2, 3: 3, 4: 3, 5: 1, 6: 2, 7: 1, 8: 3}


def test_answers_are_landed_with_integers_and_times_in_order(spark, tmp_path):
    landed = fetch_responses(requests(spark), transport_into(str(tmp_path)), partitions=2).collect()
    assert {i: sum(r.request_id == i for r in landed) for i in STATUSES} == EXPECTED_CALLS
    assert all(r.landed_at >= r.fetched_at for r in landed)
    pages = {name[0]: name[2] for name in calls_seen(tmp_path)}
    assert pages == {str(i): "None" if i == 7 else str(i) for i in STATUSES}
    assert len({r.response_id for r in landed}) == len(landed)


def test_windows_hold_no_more_calls_than_allowed(spark, tmp_path, monkeypatch):
    calls, landing = tmp_path / "calls", str(tmp_path / "landing")
    calls.mkdir()
    seen, pauses = [], []

    def pause(seconds):
        seen.append(len(os.listdir(calls)))
        pauses.append(seconds)

    monkeypatch.setattr(api, "sleep", pause)
    landed = fetch_in_windows(requests(spark), transport_into(str(calls)), landing, RateLimit(5, 60.0), partitions=3)
    assert landed.count() == sum(EXPECTED_CALLS.values()) == len(os.listdir(calls))
    assert [b - a for a, b in zip([0, *seen], seen)] == [5, 5, 4, 2] and set(pauses) == {60.0}


def test_requests_are_worked_out_once_for_all_windows(spark, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()
    worked_out = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            worked_out.add(batch.num_rows)
            yield batch

    counted = requests(spark).mapInArrow(count, FETCH_REQUESTS)
    landed = fetch_in_windows(counted, transport_into(str(calls)), str(tmp_path / "landing"), RateLimit(5, 0.0))
    assert landed.count() == sum(EXPECTED_CALLS.values()) and worked_out.value == len(STATUSES)


def test_a_stopped_job_goes_on_without_repeating_calls(spark, tmp_path, monkeypatch):
    calls, folder = tmp_path / "calls", str(tmp_path / "tables")
    calls.mkdir()
    transport = transport_into(str(calls))

    def run():
        return fetching.fetch_and_refresh(requests(spark), transport, folder, RateLimit(5, 0.0), allow_partial=True)

    def stop(seconds):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(api, "sleep", stop)
        with pytest.raises(KeyboardInterrupt):
            run()
    assert len(os.listdir(calls)) == 5
    result = {r.request_id: tuple(r)[1:] for r in run().collect()}
    assert result == {1: (1, 200, 2), 2: (2, 200, 2), 3: (3, 200, 2), 4: (3, 500, 0), 5: (1, 404, 0),
                      6: (2, 401, 0), 7: (1, 200, 1), 8: (3, None, 0)}
    made = calls_seen(calls)
    assert len(made) == len(set(made)) == sum(EXPECTED_CALLS.values())

    # The tables hold what the landed answers give; a finished job calls nothing more.
    landed = api.read_landing(spark, os.path.join(folder, "landing"))
    expected = sorted(map(tuple, extract.flatten_activities(landed).select(*ACTIVITY_COLUMNS).collect()), key=repr)
    for _ in range(2):
        table = refresh.published_table(spark, folder, "activities")
        assert table.columns == ACTIVITY_COLUMNS
        assert sorted(map(tuple, table.collect()), key=repr) == expected
        assert [r.athlete_full_name for r in refresh.published_table(spark, folder, "athletes").collect()] == ["Ada L"]
        assert run().count() == len(STATUSES) and len(os.listdir(calls)) == len(made)
    assert refresh.published_table(spark, folder, "response_errors").filter(F.col("error_kind") == "http").count() == 8


def test_invalid_answers_stay_landed_when_they_stop_the_refresh(spark, tmp_path):
    def answer(request, call):
        return 200, '[{"id": 1}]', 1

    folder = str(tmp_path)
    one = requests(spark).filter("request_id = 1")
    with pytest.raises(extract.InvalidRecords):
        fetching.fetch_and_refresh(one, answer, folder, RateLimit(5, 0.0))
    assert os.listdir(folder) == ["landing"]
    assert api.read_landing(spark, os.path.join(folder, "landing")).count() == 1
