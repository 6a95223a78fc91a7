"""Compare each row with the previous row of its key, without a per-key task.

A window partitioned by key sends every row of a key to one task, so a key
holding a large share of the rows (one activity fetched in every run) would
sort alone. Here the rows are range-partitioned on (key, order...): Spark
samples boundaries over the composite order, so a hot key is split across
several tasks. Each partition is sorted and checkpointed; one small pass
collects the last row of every partition (one row per partition, so its size
is bounded by the partition count), and a second pass compares every row with
its predecessor, using the previous partition's last row for the first row.
The comparison runs on Arrow batches with vectorised compute kernels.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacekit.session import work_root


def _same(cur: pa.Array, prev: pa.Array) -> pa.Array:
    """Null-safe equality; NaN equals NaN."""
    both_null = pc.and_(pc.is_null(cur), pc.is_null(prev))
    eq = pc.fill_null(pc.equal(cur, prev), False)
    if pa.types.is_floating(cur.type):
        eq = pc.or_(eq, pc.fill_null(pc.and_(pc.is_nan(cur), pc.is_nan(prev)), False))
    return pc.or_(both_null, eq)


def _ranges(batches):
    """(range number, rows) in order; a task may read several ranges one after another."""
    for batch in batches:
        numbers = batch.column("_pid").to_numpy()
        start = 0
        while start < batch.num_rows:
            end = start + int((numbers[start:] == numbers[start]).argmin() or batch.num_rows - start)
            yield int(numbers[start]), batch.slice(start, end - start)
            start = end


def _tails(batches):
    last = None
    for pid, rows in _ranges(batches):
        if last is not None and pid != last[0]:
            yield last[1]
        last = pid, rows.slice(rows.num_rows - 1, 1)
    if last is not None:
        yield last[1]


def _compare(key: str, values: list[str], previous: list[str], carried: dict,
             out_schema: pa.Schema):
    tracked = list(dict.fromkeys([key] + values + previous))

    def run(batches):
        current = carry = None
        for pid, batch in _ranges(batches):
            if pid != current:
                current, carry = pid, carried.get(pid)
            batch = batch.drop_columns(["_pid"])
            cols = {}
            for name in tracked:
                arr = batch.column(name)
                head = pa.array([carry[name] if carry else None], arr.type)
                cols[name] = pa.concat_arrays([head, arr.slice(0, batch.num_rows - 1)])
            has_prev = pc.fill_null(pc.equal(batch.column(key), cols[key]), False)
            out = [batch.column(n) for n in batch.schema.names] + [has_prev]
            for name in values:
                same = pc.and_(has_prev, _same(batch.column(name), cols[name]))
                out.append(pc.invert(same))
            for name in previous:
                out.append(pc.if_else(has_prev, cols[name], pa.nulls(batch.num_rows,
                                                                    cols[name].type)))
            yield pa.RecordBatch.from_arrays(out, schema=out_schema)
            carry = {n: batch.column(n)[batch.num_rows - 1].as_py() for n in tracked}
    return run


def changes_from_previous(df: DataFrame, key: str, order: list[str], values: list[str],
                          previous: list[str] | None = None,
                          partitions: int | None = None) -> DataFrame:
    """Every row plus ``_has_prev`` and one ``_chg_<value>`` flag per value column.

    ``_has_prev`` is false for the first row of a key (in ``order``); a flag is
    true when the value differs from the previous row's (NULL equals NULL), and
    for the first row of a key.
    Columns named in ``previous`` are also returned as ``_prev_<column>``, the
    previous row's value (NULL for the first row of a key).
    """
    previous = previous or []
    tracked = list(dict.fromkeys([key] + values + previous))
    spark = df.sparkSession
    work_root(spark)  # makes sure a checkpoint folder exists
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = list(dict.fromkeys([key] + order + tracked + df.columns))
    ranged = (df.select(*cols)
              .repartitionByRange(n, key, *order)
              .sortWithinPartitions(key, *order)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint())
    tail_schema = T.StructType(
        [ranged.schema[c] for c in tracked] + [T.StructField("_pid", T.IntegerType())])
    tails = ranged.select(*tracked, "_pid").mapInArrow(_tails, tail_schema)
    last_rows = {r["_pid"]: r for r in tails.collect()}
    carried, prev = {}, None
    for pid in sorted(last_rows):
        if prev is not None:
            carried[pid] = prev
        prev = {c: last_rows[pid][c] for c in tracked}
    out_fields = [f for f in ranged.schema.fields if f.name != "_pid"] + [T.StructField("_has_prev", T.BooleanType())] + [
        T.StructField(f"_chg_{v}", T.BooleanType()) for v in values] + [
        T.StructField(f"_prev_{c}", ranged.schema[c].dataType) for c in previous]
    out_schema = T.StructType(out_fields)
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in out_fields])
    return ranged.mapInArrow(_compare(key, values, previous, carried, arrow_schema), out_schema)


def _arrow_type(dt):
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(dt)


def changed_columns(values: list[str]):
    """Sorted names of the values flagged as changed by ``changes_from_previous``."""
    flags = [F.when(F.col(f"_chg_{v}"), F.lit(v)) for v in sorted(values)]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())
