"""Parallel reads split by ranges of a numeric key.

The key's range is cut into contiguous slices; the first slice also takes the
rows whose key is NULL, so every row is read exactly once. Each slice becomes a
predicate the source evaluates itself: a JDBC source gets one connection per
slice (``numPartitions`` caps the connections), a Parquet source skips row
groups outside the slice using their statistics.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekit.sinks.versioned import quote_identifier


def range_bounds(lo: int, hi: int, slices: int) -> list[int]:
    """Interior cut points splitting [lo, hi] into up to ``slices`` ranges."""
    if slices <= 1 or hi <= lo:
        return []
    step = (hi - lo) / slices
    cuts = sorted({int(lo + step * i) for i in range(1, slices)})
    return [c for c in cuts if lo < c <= hi]


def range_predicates(column: str, cuts: list[int]) -> list[str]:
    """SQL predicates covering every value of ``column`` once, NULL in the first."""
    q = quote_identifier(column) if not column.isidentifier() else column
    if not cuts:
        return ["1 = 1"]
    preds = [f"{q} < {cuts[0]} OR {q} IS NULL"]
    for a, b in zip(cuts, cuts[1:]):
        preds.append(f"{q} >= {a} AND {q} < {b}")
    preds.append(f"{q} >= {cuts[-1]}")
    return preds


def key_range(df: DataFrame, column: str) -> tuple[int | None, int | None]:
    """Smallest and largest key (one aggregate over the key column only)."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return row.lo, row.hi


def read_parquet_in_ranges(spark: SparkSession, path: str, column: str,
                           slices: int = 8, columns: list[str] | None = None,
                           where: str | None = None) -> DataFrame:
    """Read a Parquet table as the union of range slices of ``column``.

    Column selection and the optional row filter are applied to every slice,
    so both are pushed down to the scan.
    """
    base = spark.read.parquet(path)
    if where:
        base = base.filter(where)
    if columns:
        base = base.select(*columns)
    lo, hi = key_range(base, column)
    cuts = range_bounds(lo, hi, slices) if lo is not None else []
    parts = [base.filter(p) for p in range_predicates(column, cuts)]
    return reduce(lambda a, b: a.unionAll(b), parts)


def read_jdbc_in_ranges(spark: SparkSession, url: str, table: str, column: str,
                        lo: int, hi: int, connections: int = 8,
                        properties: dict | None = None) -> DataFrame:
    """Read a JDBC table with one connection per key range (at most ``connections``)."""
    preds = range_predicates(column, range_bounds(lo, hi, connections))
    return spark.read.jdbc(url, table, predicates=preds, properties=properties or {})
