"""Property tests: exact element text, and record checks against a Python reference.

All records are generated for the test.
"""

import json
import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pacekit.functions.json import CUT_TOGETHER, _exact_split_one, exact_array_elements
from pacekit.operators import extract

scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**15, 10**15),
                    st.floats(allow_nan=False, allow_infinity=False),
                    st.text(max_size=8))
values = st.recursive(scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=4), inner, max_size=3)),
    max_leaves=8)
spaces = st.sampled_from(["", " ", "\n", "\t ", "  "])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(values, spaces, spaces, st.booleans()), max_size=6), spaces, spaces)
def test_exact_split_returns_source_slices(items, lead, trail):
    texts = [json.dumps(v, ensure_ascii=a) for v, _, _, a in items]
    body = lead + "[" + ",".join(b + t + c for (_, b, c, _), t in zip(items, texts)) + "]" + trail
    got = _exact_split_one(body)
    assert got == texts
    assert [json.loads(t) for t in got] == [v for v, _, _, _ in items]


@given(st.text(max_size=30))
def test_exact_split_never_accepts_what_json_rejects(text):
    got = _exact_split_one(text)
    if got is not None:
        assert isinstance(json.loads(text), list)


def _mutations(seed):
    rnd = random.Random(seed)
    base = {"id": 1, "name": "n", "athlete": {"id": 2}, "type": "Ride",
            "start_date_local": "2024-01-01T00:00:00Z", "distance": 1.5,
            "elapsed_time": 10, "elev_high": 2.0, "elev_low": 1.0,
            "average_speed": 0.5, "max_speed": 0.7,
            "start_latlng": [1.0, 2.0], "end_latlng": [1.5, 2.5]}
    odd_values = [None, "text", 5, 5.5, True, [], [1.0], [1, 2, 3], ["a", 1.0], {},
                  {"id": None}, {"id": "x"}, {"other": 1}, {"id": 7}]
    records = []
    for _ in range(120):
        rec = dict(base)
        for key in rnd.sample(sorted(base), rnd.randint(0, 3)):
            if rnd.random() < 0.25:
                rec.pop(key)
            else:
                rec[key] = rnd.choice(odd_values)
        records.append(rec)
    records += [3, None, "x", [1]]
    return records


def test_random_records_match_python_reference(spark):
    from test_extract import _python_problems, responses
    records = _mutations(7)
    body = json.dumps(records)
    # A whole number written with a fraction must not count as an integer.
    body = body.replace('"elapsed_time": 10,', '"elapsed_time": 10.0,', 3)
    df = responses(spark, [(1, "activities", 200, body)])
    got = sorted((r.position, r.problem) for r in extract.record_problems(df).collect())
    expected = sorted((i, p) for i, rec in enumerate(json.loads(body))
                      for p in _python_problems(rec))
    assert got == expected
    flat = {r.position for r in extract.flatten_activities(df).collect()}
    assert flat == {i for i, rec in enumerate(json.loads(body)) if not _python_problems(rec)}


def test_a_batch_of_pages_is_cut_a_few_at_a_time():
    pages = ['[{"a": 1.0}, null]', None, "[1"] * CUT_TOGETHER
    parts = list(exact_array_elements.func(iter([pa.array(pages)])))
    assert max(map(len, parts)) <= CUT_TOGETHER
    assert [e for part in parts for e in part.to_pylist()] == [['{"a": 1.0}', "null"], None, None] * CUT_TOGETHER
