"""Parsing and validation of landed responses, on small responses built here.

All records below are made up for the test.
"""

import json

import pytest
from pyspark.sql import functions as F

from pacekit.operators import extract
from pacekit.schemas import API_RESPONSES


def good(**over):
    rec = {"id": 10000000001, "name": "click 1", "athlete": {"id": 46}, "type": "Ride",
           "start_date_local": "2024-01-01T00:03:52Z", "distance": 1231.0,
           "elapsed_time": 3270, "elev_high": 99.5, "elev_low": 44.5,
           "average_speed": 0.37, "max_speed": 0.75,
           "start_latlng": [22.25, -45.5], "end_latlng": [22.375, -45.75]}
    for k, v in over.items():
        if v is ...:
            rec.pop(k)
        else:
            rec[k] = v
    return rec


def responses(spark, rows):
    """rows: (response_id, endpoint, status, body) -> a landed-responses DataFrame."""
    data = [(rid, rid, 1, 7, ep, 1 if ep == "activities" else None, 1, st, body,
             None, None, 10) for rid, ep, st, body in rows]
    df = spark.createDataFrame(data, API_RESPONSES)
    return df.withColumn("fetched_at", F.lit("2024-01-02 00:00:00").cast("timestamp_ntz")) \
             .withColumn("landed_at", F.lit("2024-01-02 00:00:01").cast("timestamp_ntz"))


def problems_of(spark, record_text):
    df = responses(spark, [(1, "activities", 200, "[" + record_text + "]")])
    rows = extract.record_problems(df).collect()
    return sorted(r.problem for r in rows)


def test_valid_record_flattens_unchanged(spark):
    df = responses(spark, [(1, "activities", 200, json.dumps([good()]))])
    rows = extract.flatten_activities(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.activity_id, r.athlete_id, r.activity_distance) == (10000000001, 46, 1231.0)
    assert (r.activity_begin_latitude, r.activity_end_longitude) == (22.25, -45.75)
    assert r.activity_timestamp == "2024-01-01T00:03:52Z"


@pytest.mark.parametrize("record,expected", [
    (good(elev_high=...), ["missing:elev_high"]),
    (good(elev_high=None), []),
    (good(athlete=None), ["null:athlete"]),
    (good(athlete={}), ["missing:athlete.id"]),
    (good(start_latlng=None), ["null:start_latlng"]),
    (good(start_latlng=[]), ["short:start_latlng"]),
    (good(start_latlng=[1.0]), ["short:start_latlng"]),
    (good(start_latlng=[1.0, 2.0, 3.0]), []),
    (good(start_latlng=["a", 2.0]), ["type:start_latlng"]),
    (good(distance=5), []),
    (good(distance="far"), ["type:distance"]),
    (good(elapsed_time="1:02:03"), ["type:elapsed_time"]),
    (good(elapsed_time=12.5), ["type:elapsed_time"]),
    (good(name=7), ["type:name"]),
    (good(id=None), []),
])
def test_record_problems(spark, record, expected):
    assert problems_of(spark, json.dumps(record)) == expected


def test_non_objects_are_single_problem(spark):
    assert problems_of(spark, "5") == ["not_object"]
    assert problems_of(spark, "null") == ["not_object"]
    assert problems_of(spark, '"text"') == ["not_object"]


def test_whole_number_written_with_fraction_is_not_an_integer(spark):
    text = json.dumps(good()).replace('"elapsed_time": 3270', '"elapsed_time": 3270.0')
    assert problems_of(spark, text) == ["type:elapsed_time"]


def test_pages_and_errors(spark):
    df = responses(spark, [
        (1, "activities", 200, "[]"),
        (2, "activities", 200, '{"message": "error object"}'),
        (3, "activities", 200, '[{"id": 1, "name": "cut'),
        (4, "activities", 429, '{"message": "slow down"}'),
        (5, "activities", None, None),
        (6, "athlete", 200, '{"id": 3, "firstname": "Ada", "lastname": ""}'),
        (7, "athlete", 200, '{"id": 4, "firstname": "Bo", "lastname": null}'),
        (8, "athlete", 502, "<html>bad gateway</html>"),
        (9, "activities", 200, "[1, 2] trailing"),
    ])
    errors = {r.response_id: (r.error_kind, r.message)
              for r in extract.response_errors(df).collect()}
    assert errors == {2: ("malformed", "error object"), 3: ("malformed", None),
                      4: ("http", "slow down"), 5: ("transport", None),
                      8: ("http", None), 9: ("malformed", None)}
    assert extract.flatten_activities(df).count() == 0
    athletes = {r.response_id: r.athlete_full_name
                for r in extract.flatten_athletes(df).collect()}
    assert athletes == {6: "Ada "}
    quarantined = [(r.response_id, r.problem) for r in extract.record_problems(df).collect()]
    assert quarantined == [(7, "null:lastname")]


def test_repeated_landing_counts_once_but_repeated_records_stay(spark):
    body = json.dumps([good(), good()])
    df = responses(spark, [(1, "activities", 200, body), (1, "activities", 200, body),
                           (2, "activities", 200, body)])
    assert extract.flatten_activities(df).count() == 4


def test_exact_element_text(spark):
    # Spacing, an emoji, an exponent and 5.0 must all survive unchanged.
    elements = ['{"a": 5.0,  "b":null}', '{"n":"run \U0001F3C3"}', "1e3", "null", '"s"']
    body = "[ " + " ,\n".join(elements) + " ]"
    canonical = '[{"x":1},2]'
    df = responses(spark, [(1, "activities", 200, body), (2, "activities", 200, canonical)])
    rows = sorted((r.response_id, r.position, r.record)
                  for r in extract.scan_activity_pages(df).collect())
    assert rows == [(1, i, e) for i, e in enumerate(elements)] + \
        [(2, 0, '{"x":1}'), (2, 1, "2")]


def test_validation_policies(spark):
    body = json.dumps([good(), good(distance="far")])
    df = responses(spark, [(1, "activities", 200, body)])
    with pytest.raises(extract.InvalidRecords):
        extract.validated_activities(df, "fail")
    rows, quarantine = extract.validated_activities(df, "quarantine")
    assert rows.count() == 1 and quarantine.count() == 1
    rows, _ = extract.validated_activities(df, "keep")
    kept = sorted(rows.collect(), key=lambda r: r.position)
    assert len(kept) == 2 and kept[1].activity_distance is None


def test_brute_force_agrees_on_landed_tables(spark, sf001):
    """Every record of the sf0.01 pages, checked by Python's json against Spark."""
    import duckdb
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT response_id, endpoint, status, body "
        f"FROM read_parquet('{sf001}/api_responses.parquet')").fetchall()
    expected = set()
    for rid, ep, st, body in rows:
        if ep != "activities" or st != 200:
            continue
        try:
            arr = json.loads(body)
        except ValueError:
            continue
        if not isinstance(arr, list):
            continue
        for pos, rec in enumerate(arr):
            for p in _python_problems(rec):
                expected.add((rid, pos, p))
    from pacekit.sources.tables import read_table
    got = {(r.response_id, r.position, r.problem)
           for r in extract.record_problems(read_table(spark, sf001, "api_responses"))
           .filter("endpoint = 'activities'").collect()}
    assert got == expected


def _jt(x):
    if x is None:
        return "null"
    if isinstance(x, bool):
        return "boolean"
    if isinstance(x, int):
        return "integer"
    if isinstance(x, float):
        return "number"
    if isinstance(x, str):
        return "string"
    return "array" if isinstance(x, list) else "object"


def _python_problems(r):
    if not isinstance(r, dict):
        return ["not_object"]
    out = [f"missing:{k}" for k in extract.ACTIVITY_KEYS if k not in r]
    for keys, ok in ((extract.INTEGER_KEYS, ("integer", "null")),
                     (extract.NUMBER_KEYS, ("integer", "number", "null")),
                     (extract.STRING_KEYS, ("string", "null"))):
        out += [f"type:{k}" for k in keys if k in r and _jt(r[k]) not in ok]
    if "athlete" in r:
        a = r["athlete"]
        if a is None:
            out.append("null:athlete")
        elif not isinstance(a, dict):
            out.append("type:athlete")
        elif "id" not in a:
            out.append("missing:athlete.id")
        elif _jt(a["id"]) not in ("integer", "null"):
            out.append("type:athlete.id")
    for k in extract.LATLNG_KEYS:
        if k in r:
            a = r[k]
            if a is None:
                out.append(f"null:{k}")
            elif not isinstance(a, list):
                out.append(f"type:{k}")
            elif len(a) < 2:
                out.append(f"short:{k}")
            elif _jt(a[0]) not in ("integer", "number") or _jt(a[1]) not in ("integer", "number"):
                out.append(f"type:{k}")
    return out


def test_page_scan_rebuilds_every_stored_body(spark, sf001):
    """Joined with commas inside brackets, a page's records give back its body."""
    import duckdb
    from pacekit.plans import parsing
    bodies = dict(duckdb.connect().execute(
        f"SELECT DISTINCT response_id, body FROM read_parquet('{sf001}/api_responses.parquet') "
        f"WHERE endpoint = 'activities' AND status = 200").fetchall())
    pages = {}
    for r in parsing.activity_page_scan(spark, sf001).collect():
        pages.setdefault(r.response_id, []).append((r.position, r.record))
    expected = set()
    for rid, body in bodies.items():
        try:
            if isinstance(json.loads(body), list):
                expected.add(rid)
        except ValueError:
            pass
    non_empty = {rid for rid in expected if json.loads(bodies[rid])}
    assert set(pages) == non_empty
    for rid, recs in pages.items():
        texts = [t for _, t in sorted(recs)]
        assert "[" + ",".join(texts) + "]" == bodies[rid]
        assert [json.loads(t) for t in texts] == json.loads(bodies[rid])


def test_page_bodies_are_read_strictly(spark):
    """Made-up bodies: white space around the value, text after it, objects inside strings."""
    from pacekit.functions.json import array_elements, is_json_object
    bodies = {'\n [{"id":1}] \r\n': ['{"id":1}'], '[1] [2]': None, '[1]]': None, '[1],[2]': None,
              '["{\\"id\\":1}"]': ['"{"id":1}"'], '["a"]': ["a"], "[]": [], '{"a":1}': None}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select(
        "body", array_elements("body").alias("e"), is_json_object("body").alias("o")).collect()
    assert {r.body: r.e for r in rows} == bodies
    assert [r.body for r in rows if r.o] == ['{"a":1}']
