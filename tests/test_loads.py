"""Column profiling, type inference, coercion and all-or-nothing table replacement."""

import datetime as dt
import decimal
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacekit.operators.profile import coerce, collect_load_types, infer_column_types
from pacekit.sinks import tables, versioned
from pacekit.sinks.tables import Target
from pacekit.sinks.versioned import LoadError


def one_column(spark, dtype, values):
    schema = T.StructType([T.StructField("c", dtype)])
    return spark.createDataFrame([(v,) for v in values], schema)


# Boundary values for each inference rule; names and texts are made up for the test.
@pytest.mark.parametrize("dtype,values,sql_type,load_type", [
    (T.LongType(), [None, None], "VARCHAR(255)", "VARCHAR(255)"),
    (T.DoubleType(), [float("nan"), None], "VARCHAR(255)", "VARCHAR(255)"),
    (T.BooleanType(), [True, False, None], "BOOLEAN", "BOOLEAN"),
    (T.LongType(), [0, 1], "BOOLEAN", "INTEGER"),
    (T.DoubleType(), [0.0, 1.0], "BOOLEAN", "DOUBLE"),
    (T.LongType(), [1000000000], "BIGINT", "BIGINT"),
    (T.LongType(), [-9223372036854775808], "BIGINT", "BIGINT"),
    (T.LongType(), [999999999, -999999999], "INTEGER", "INTEGER"),
    (T.LongType(), [5, None], "INTEGER", "INTEGER"),
    (T.DoubleType(), [2.0, 3.0], "FLOAT", "DOUBLE"),
    (T.DecimalType(10, 2), [decimal.Decimal("12.34")], "FLOAT", "DOUBLE"),
    (T.StringType(), ["O'Neil", "é\U0001F6B4", None], "VARCHAR(6)", "VARCHAR(6)"),
    (T.StringType(), ["0", "1"], "VARCHAR(1)", "VARCHAR(1)"),
    (T.StringType(), ["", ""], "VARCHAR(0)", "VARCHAR(1)"),
    (T.TimestampNTZType(), [dt.datetime(2024, 1, 1, 7, 30)], "VARCHAR(255)", "VARCHAR(255)"),
    (T.ArrayType(T.IntegerType()), [[1, 2]], "VARCHAR(255)", "VARCHAR(255)"),
])
def test_inference_rules(spark, dtype, values, sql_type, load_type):
    row = infer_column_types(one_column(spark, dtype, values)).collect()[0]
    assert (row.sql_type, row.load_type) == (sql_type, load_type)


def test_no_rows_is_rule_one(spark):
    row = infer_column_types(one_column(spark, T.LongType(), [])).collect()[0]
    assert row.sql_type == "VARCHAR(255)"


def test_inference_ignores_partitioning(spark, sf001):
    from pacekit.sources.tables import read_table
    store = read_table(spark, sf001, "activity_store")
    a = {tuple(r) for r in infer_column_types(store).collect()}
    b = {tuple(r) for r in infer_column_types(store.repartition(7)).collect()}
    assert a == b


def test_coerce_keeps_meaning(spark):
    df = spark.createDataFrame(
        [(1, float("nan"), "it's \\ é ", dt.datetime(2024, 1, 1, 7, 30, 0, 123456))],
        "n bigint, x double, s string, t timestamp_ntz")
    types, rows, _ = collect_load_types(df)
    out = coerce(df, types).collect()[0]
    assert types["n"] == "BOOLEAN" or types["n"] == "INTEGER"
    assert out.n == 1 and out.x is None and out.s == "it's \\ é "
    assert out.t.startswith("2024-01-01 07:30:00.123456")
    assert rows == 1


def _target():
    return Target.under(tempfile.mkdtemp(prefix="pacekit-sink-"), "activities")


def test_replace_keeps_old_table_on_failure(spark):
    target = _target()
    old = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    tables.replace_table(old, target)
    failing = spark.range(5).select(
        F.when(F.col("id") == 3, F.raise_error(F.lit("write failed")))
        .otherwise(F.col("id")).alias("k"))
    with pytest.raises(Exception):
        tables.replace_table(failing, target)
    got = sorted(tuple(r) for r in tables.read_table(spark, target).collect())
    assert got == [(1, "a"), (2, "b")]


def test_empty_input_is_rejected_unless_allowed(spark):
    target = _target()
    tables.replace_table(spark.createDataFrame([(1,)], "k bigint"), target)
    empty = spark.createDataFrame([], "k bigint, w string")
    with pytest.raises(LoadError):
        tables.replace_table(empty, target)
    assert tables.read_table(spark, target).count() == 1
    tables.replace_table(empty, target, allow_empty=True)
    assert tables.read_table(spark, target).count() == 0
    assert tables.read_table(spark, target).columns == ["k", "w"]


def test_replace_twice_same_contents_and_new_schema(spark):
    target = _target()
    tables.replace_table(spark.createDataFrame([(1, "x", 3.5)], "a int, b string, c double"),
                         target)
    df = spark.createDataFrame([(7, "q'uote"), (7, "q'uote")], "k bigint, Name string")
    tables.replace_table(df, target)
    tables.replace_table(df, target)
    got = tables.read_table(spark, target)
    assert got.columns == ["k", "Name"]
    assert sorted(tuple(r) for r in got.collect()) == [(7, "q'uote"), (7, "q'uote")]


def test_slice_replacement_leaves_other_slices(spark):
    root = tempfile.mkdtemp(prefix="pacekit-slice-")
    target = Target.under(root, "activities", "acct")
    base = spark.createDataFrame([(1, 10, "a"), (2, 10, "b"), (3, 20, "c")],
                                 "id bigint, acct bigint, v string")
    tables.typed_load(base, target)
    tables.replace_slice(spark.createDataFrame([(4, 10, "d")], "id bigint, acct bigint, v string"),
                         target, "10")
    got = sorted(tuple(r) for r in tables.read_table(spark, target, with_slice=True).collect())
    assert got == [(3, 20, "c"), (4, 10, "d")]


def test_table_names_are_validated():
    with pytest.raises(ValueError):
        Target.under("/tmp", "activities; DROP TABLE x")
    assert versioned.quote_identifier("we`ird") == "`we``ird`"


def test_uncommitted_version_is_invisible(spark):
    target = _target()
    tables.replace_table(spark.createDataFrame([(1,)], "k bigint"), target)
    # A version folder written without a commit record is never read.
    versioned.write_version(spark.createDataFrame([(9,)], "k bigint"), target.root)
    assert [r.k for r in tables.read_table(spark, target).collect()] == [1]
    assert len(os.listdir(os.path.join(target.root, "versions"))) == 2


def test_purge_removes_revoked_athletes_from_both_tables(spark, sf001):
    from pacekit.plans import maintenance, refresh
    from pacekit.sources.tables import read_table
    folder = tempfile.mkdtemp(prefix="pacekit-purge-")
    responses = read_table(spark, sf001, "api_responses")
    refresh.full_refresh(responses, folder, on_invalid="quarantine", allow_partial=True)
    accounts = read_table(spark, sf001, "accounts")
    revoked = {r.athlete_id for r in maintenance.revoked_athletes(accounts).collect()}
    targets = [Target.under(folder, "activities", refresh.SLICE_COLUMN),
               Target.under(folder, "athletes", refresh.SLICE_COLUMN)]
    before = {t.name: tables.read_table(spark, t).collect() for t in targets}
    removed = maintenance.purge_published_tables(spark, accounts, targets)
    for t in targets:
        after = tables.read_table(spark, t).collect()
        assert not {r.athlete_id for r in after} & revoked
        kept = [r for r in before[t.name] if r.athlete_id not in revoked]
        assert sorted(map(tuple, after)) == sorted(map(tuple, kept))
        assert removed[t.name] == len(before[t.name]) - len(kept)


def test_range_read_keeps_null_keys_and_edges(spark):
    from pacekit.sources import ranged
    folder = tempfile.mkdtemp(prefix="pacekit-ranged-")
    rows = [(None, "a"), (None, "a"), (1, "b"), (5, "c"), (5, "c"), (9, "d"), (10, "e")]
    spark.createDataFrame(rows, "k bigint, v string").write.parquet(f"{folder}/t.parquet")
    got = ranged.read_parquet_in_ranges(spark, f"{folder}/t.parquet", "k", slices=3)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(rows, key=repr)
    assert ranged.range_predicates("k", [])[0] == "1 = 1"
    cuts = ranged.range_bounds(1, 10, 3)
    preds = ranged.range_predicates("k", cuts)
    assert preds[0].endswith("OR k IS NULL") and len(preds) == len(cuts) + 1


def test_default_refresh_publishes_nothing_when_anything_failed(spark, sf001):
    from pacekit.operators.extract import InvalidRecords
    from pacekit.plans import refresh
    from pacekit.sources.tables import read_table
    folder = tempfile.mkdtemp(prefix="pacekit-refresh-")
    responses = read_table(spark, sf001, "api_responses")
    with pytest.raises(InvalidRecords):
        refresh.full_refresh(responses, folder)
    with pytest.raises(refresh.PartialFetch):
        refresh.full_refresh(responses, folder, on_invalid="quarantine")
    assert os.listdir(folder) == []
    counts = {r.table_name: r.row_count for r in refresh.full_refresh(
        responses, folder, on_invalid="quarantine", allow_partial=True).collect()}
    again = {r.table_name: r.row_count for r in refresh.full_refresh(
        responses, folder, on_invalid="quarantine", allow_partial=True).collect()}
    assert counts == again
    for name in ("activities", "athletes"):
        t = refresh.published_table(spark, folder, name)
        assert t.count() == counts[name]


def test_jdbc_statements_and_column_types():
    from pacekit.sinks import jdbc
    types = {"activity_id": "BIGINT", "Name": "VARCHAR(12)", "speed": "DOUBLE"}
    text = jdbc.column_types_option(types, ["activity_id", "Name", "speed"])
    assert text == "`activity_id` BIGINT, `Name` VARCHAR(12), `speed` DOUBLE"
    assert jdbc.swap_statements("activities", "activities_staging_1", "sb") == [
        "DROP TABLE IF EXISTS sb.activities",
        "ALTER TABLE sb.activities_staging_1 RENAME TO activities"]
    with pytest.raises(ValueError):
        jdbc.swap_statements("x; drop", "y")


def test_sql_source_with_parameters_and_row_helper(spark, sf001):
    from pacekit.sources.sql import columns_and_rows, run_sql
    from pacekit.sources.tables import read_table
    store = read_table(spark, sf001, "activity_store")
    df = run_sql(spark, "SELECT activity_type, count(*) AS n FROM activity_store "
                        "WHERE activity_distance > :d GROUP BY activity_type",
                 {"activity_store": store}, args={"d": 1000.0})
    cols, rows = columns_and_rows(df)
    assert cols == ["activity_type", "n"]
    expected = (store.filter("activity_distance > 1000").groupBy("activity_type").count()
                .collect())
    assert sorted(rows, key=repr) == sorted((tuple(r) for r in expected), key=repr)


# ---------------------------------------------------------------- slices, types and side tables

def _paths(spark, target):
    return len(versioned.latest_commit(spark, target.root).parts)


def test_reads_stay_one_scan_however_many_accounts_were_refreshed(spark):
    target = Target.under(tempfile.mkdtemp(prefix="pacekit-slice-"), "activities", "acct")
    schema = "id bigint, acct bigint, v string"
    rows = [(n, n % 300, "a") for n in range(600)]
    tables.typed_load(spark.createDataFrame(rows, schema), target)
    plan = tables.read_table(spark, target)._jdf.queryExecution().executedPlan().toString()
    assert _paths(spark, target) <= versioned.BUCKETS
    for account in range(0, 300, 60):
        tables.replace_slice(spark.createDataFrame([(account, account, "b")], schema), target, account)
    again = tables.read_table(spark, target)._jdf.queryExecution().executedPlan().toString()
    assert again.count("FileScan") == plan.count("FileScan") == 1 and "Union" not in again
    assert _paths(spark, target) <= versioned.BUCKETS
    got = sorted(map(tuple, tables.read_table(spark, target, with_slice=True).collect()))
    changed = set(range(0, 300, 60))
    assert got == sorted([r for r in rows if r[1] not in changed] + [(a, a, "b") for a in changed])


def test_a_failed_slice_keeps_the_old_one(spark):
    target = Target.under(tempfile.mkdtemp(prefix="pacekit-slice-"), "activities", "acct")
    tables.typed_load(spark.createDataFrame([(1, 10), (2, 20)], "id bigint, acct bigint"), target)
    failing = spark.range(3).select(
        F.when(F.col("id") == 2, F.raise_error(F.lit("write failed"))).otherwise(F.col("id")).alias("id"),
        F.lit(10).cast("bigint").alias("acct"))
    with pytest.raises(Exception):
        tables.replace_slice(failing, target, 10)
    assert sorted(map(tuple, tables.read_table(spark, target, with_slice=True).collect())) == [(1, 10), (2, 20)]


# Stored values, new values and the type both are read with afterwards.
@pytest.mark.parametrize("old,new,dtype,expected", [
    ([7, None], [3_000_000_000], "bigint", "bigint"),
    ([3_000_000_000], [7], "bigint", "bigint"),
    ([None, None], [5], "bigint", "int"),
    ([5], [None], "bigint", "int"),
    ([None], ["text"], "string", "string"),
    ([None], [1.5], "double", "double"),
])
@pytest.mark.parametrize("load", ["slice", "append"])
def test_types_widen_with_new_values(spark, old, new, dtype, expected, load):
    target = Target.under(tempfile.mkdtemp(prefix="pacekit-types-"), "t", "acct")
    schema = f"v {dtype}, acct bigint"
    tables.typed_load(spark.createDataFrame([(v, 1) for v in old], schema), target)
    added = spark.createDataFrame([(v, 2) for v in new], schema)
    if load == "slice":
        tables.replace_slice(added, target, 2)
    else:
        tables.append_table(added, target)
    table = tables.read_table(spark, target)
    assert dict(table.dtypes)["v"] == expected
    assert sorted((r.v for r in table.collect()), key=repr) == sorted(old + new, key=repr)


def test_types_without_a_common_one_are_refused(spark):
    target = Target.under(tempfile.mkdtemp(prefix="pacekit-types-"), "t")
    tables.typed_load(spark.createDataFrame([(5,)], "v bigint"), target)
    with pytest.raises(ValueError):
        tables.append_table(spark.createDataFrame([("five",)], "v string"), target)
    assert [r.v for r in tables.read_table(spark, target).collect()] == [5]


def test_side_tables_are_written_or_stop_the_run(spark, sf001):
    from pacekit.operators import extract
    from pacekit.plans import refresh
    from pacekit.sources.tables import read_table
    folder = tempfile.mkdtemp(prefix="pacekit-side-")
    responses = read_table(spark, sf001, "api_responses")
    with pytest.raises(extract.InvalidRecords):
        refresh.write_quarantine(responses, folder)
    with pytest.raises(refresh.PartialFetch):
        refresh.write_response_errors(responses, folder)
    assert os.listdir(folder) == []
    problems = refresh.write_quarantine(responses, folder, on_invalid="quarantine")
    errors = refresh.write_response_errors(responses, folder, allow_partial=True)
    for name, written, expected in (("quarantine", problems, extract.record_problems(responses)),
                                    ("response_errors", errors, extract.response_errors(responses))):
        stored = refresh.published_table(spark, folder, name)
        rows = sorted(map(tuple, stored.collect()), key=repr)
        assert rows and rows == sorted(map(tuple, expected.select(*stored.columns).collect()), key=repr)
        assert written.count() == len(rows)
    # With nothing wrong, the default modes replace the tables by empty ones.
    assert refresh.write_quarantine(responses.limit(0), folder).count() == 0
    assert refresh.write_response_errors(responses.limit(0), folder).count() == 0


def test_runs_widen_types_as_if_appended_one_by_one(spark):
    target = Target.under(tempfile.mkdtemp(prefix="pacekit-runs-"), "t")
    schema = f"n bigint, s string, x double, {tables.RUN_COLUMN} bigint"
    runs = {3: [(5, None, None), (5, None, None)], 7: [(3_000_000_000, "é", None)], 9: [(None, "longer text", 1.5)],
            11: [(1, "x", float("nan"))]}
    rows = [(*row, run) for run, some in runs.items() for row in some]
    expected, old = [], {}
    for run in runs:
        so_far = spark.createDataFrame([r for r in rows if r[-1] <= run], schema).drop(tables.RUN_COLUMN)
        new = {r.column_name: r.load_type for r in infer_column_types(so_far).collect()}
        expected += [(run, c, old.get(c), t) for c, t in new.items() if old.get(c) != t]
        old = new
    # The first two runs are appended alone; a run that is there already isn't added again.
    got = []
    for last in (7, 11, 11):
        some = spark.createDataFrame([r for r in rows if r[-1] <= last], schema)
        got += map(tuple, tables.append_runs(some, target).collect())
    assert sorted(got) == sorted(expected)
    stored = tables.read_table(spark, target)
    assert stored.columns == ["n", "s", "x"]
    assert sorted(((r.n, r.s, r.x) for r in stored.collect()), key=repr) == sorted(
        ((n, s, None if x != x else x) for n, s, x, _ in rows), key=repr)
