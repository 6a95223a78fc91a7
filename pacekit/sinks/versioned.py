"""Versioned Parquet tables with all-or-nothing publication.

A table is a folder::

    <root>/versions/<version>/...parquet   one folder per load, never changed
    <root>/commits/part-*.json             one record per published version

A load writes a new version folder, checks the written row count against the
expected count, and only then appends a commit record. The commit record is a
single file that appears when its Spark job commits, so readers see either the
previous version or the new one, never a mix, an empty table or half a write.
A failed or rejected load leaves no commit, and the previous version stays
current. Old versions are kept for readers that still use them.

A table whose rows are refreshed key by key (one account at a time) is kept in
BUCKETS folders by the key's hash. Refreshing a key writes its bucket's folder
anew and commits the table with that folder in place of the old one, so a read
is one scan over at most BUCKETS folders, however many keys were refreshed.
"""

from __future__ import annotations

import json
import logging
import os
import re
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger("pacekit.sinks")

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]{0,127}$")

BUCKETS = 64
BUCKET_COLUMN = "_bucket"

COMMIT_SCHEMA = ("version string, parts array<struct<bucket: int, path: string, rows: bigint>>, "
                 "table_schema string, column_types string, committed_at string")

# Stored types that Spark's Parquet reader widens while it reads.
READ_AS = {("int", "bigint"), ("int", "double"), ("float", "double")}


class LoadError(RuntimeError):
    """A load was rejected or failed; the previous version stays published."""


class NothingPublished(LoadError):
    """The table has no published version yet."""


def validate_table_name(name: str) -> str:
    if not isinstance(name, str) or not _NAME.match(name):
        raise ValueError(f"invalid table name: {name!r}")
    return name


def quote_identifier(name: str) -> str:
    """Quote a column name for SQL, keeping its case."""
    return "`" + name.replace("`", "``") + "`"


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


# ---------------------------------------------------------------- commits

def commits(spark: SparkSession, root: str) -> DataFrame:
    """All commit records of a table (empty when nothing was published).

    The path's own file system is asked. Only a missing folder counts as
    unpublished; any other read error is raised, so no history is taken for absent.
    """
    try:
        return spark.read.schema(COMMIT_SCHEMA).json(os.path.join(root, "commits"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], COMMIT_SCHEMA)


def latest_commit(spark: SparkSession, root: str) -> Row | None:
    """The current version's record; only this one reaches the driver."""
    return commits(spark, root).orderBy(F.desc("version")).first()


def _read_parts(spark: SparkSession, schema: T.StructType, parts: list) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[part.path for part in parts])


def _schema(commit: Row) -> T.StructType:
    return T.StructType.fromJson(json.loads(commit.table_schema))


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The published contents of a table."""
    commit = latest_commit(spark, root)
    if commit is None:
        raise NothingPublished(f"nothing published at {root}")
    return _read_parts(spark, _schema(commit), commit.parts)


def published_types(spark: SparkSession, root: str) -> dict[str, str] | None:
    """Load types of the columns that have values; None when nothing was published."""
    commit = latest_commit(spark, root)
    return None if commit is None else json.loads(commit.column_types)


def publish(spark: SparkSession, root: str, version: str, parts: list[Row], schema: T.StructType,
            column_types: dict | None = None) -> None:
    """Make written folders the current version by appending a commit record."""
    record = [(version, parts, schema.json(), json.dumps(column_types or {}),
               time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime()))]
    (spark.createDataFrame(record, COMMIT_SCHEMA).coalesce(1)
     .write.mode("append").json(os.path.join(root, "commits")))
    log.info("published %s rows as version %s", sum(part.rows for part in parts), version)


# ---------------------------------------------------------------- writes

def write_version(df: DataFrame, root: str, expected_rows: int | None = None,
                  partition_by: list[str] | None = None) -> tuple[str, list[Row]]:
    """Write a new version folder in parallel and check its row count.

    Returns the version and its parts: the whole folder, or one part per bucket
    when the rows are partitioned by BUCKET_COLUMN. Raises LoadError when the
    written count differs from ``expected_rows``.
    """
    spark, version = df.sparkSession, _new_version()
    path = os.path.join(root, "versions", version)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if partition_by == [BUCKET_COLUMN]:
        counts = spark.read.schema(df.schema).parquet(path).groupBy(BUCKET_COLUMN).count().collect()
        parts = [Row(bucket=r[0], path=f"{path}/{BUCKET_COLUMN}={r[0]}", rows=r[1]) for r in sorted(counts)]
    else:
        parts = [Row(bucket=None, path=path, rows=spark.read.parquet(path).count())]
    written = sum(part.rows for part in parts)
    if expected_rows is not None and written != expected_rows:
        raise LoadError(f"wrote {written} rows, expected {expected_rows}")
    return version, parts


def _bucket(key: Column) -> Column:
    """The bucket of a key; its text is hashed, so a wider number type changes nothing."""
    return F.pmod(F.xxhash64(key.cast("string")), F.lit(BUCKETS)).cast("int")


def _write(df: DataFrame, root: str, slice_column: str | None, expected_rows: int | None = None):
    """A new version, in buckets if the table has a slice column.

    Small buckets go to one task each, large ones to several.
    """
    if slice_column is None:
        return write_version(df, root, expected_rows)
    rows = df.withColumn(BUCKET_COLUMN, _bucket(F.col(quote_identifier(slice_column))))
    return write_version(rows.hint("rebalance", BUCKET_COLUMN), root, expected_rows, [BUCKET_COLUMN])


def replace_version(df: DataFrame, root: str, expected_rows: int | None = None,
                    allow_empty: bool = False, column_types: dict | None = None,
                    slice_column: str | None = None) -> DataFrame:
    """Stage a new version, check it and publish it atomically; return it read back.

    With ``slice_column`` the table is kept in buckets, so that ``replace_slice``
    can refresh the rows of one key later.
    """
    spark = df.sparkSession
    version, parts = _write(df, root, slice_column, expected_rows)
    if not allow_empty and not any(part.rows for part in parts):
        raise LoadError("refusing to publish an empty table (allow_empty not set)")
    publish(spark, root, version, parts, df.schema, column_types)
    return _read_parts(spark, df.schema, parts)


def _aligned(df: DataFrame, commit: Row) -> DataFrame:
    """``df`` in the column order of the table it is added to."""
    names = _schema(commit).names
    if set(names) != set(df.columns):
        raise LoadError(f"columns differ from the table's: {sorted(set(names) ^ set(df.columns))}")
    return df.select(*[quote_identifier(name) for name in names])


def _readable(commit: Row, df: DataFrame) -> bool:
    """Whether the stored files can be read with the types of ``df``."""
    return all(field.dataType.simpleString() == new or (field.dataType.simpleString(), new) in READ_AS
               for field, (_, new) in zip(_schema(commit), df.dtypes))


def _stored_rows(commit: Row, parts: list, df: DataFrame) -> DataFrame:
    """Rows of stored parts with the types of ``df``."""
    stored = _read_parts(df.sparkSession, _schema(commit), parts)
    return stored.select(*[F.col(quote_identifier(name)).cast(new).alias(name) for name, new in df.dtypes])


def replace_slice(df: DataFrame, root: str, slice_column: str, key, column_types: dict | None = None) -> DataFrame:
    """Replace the rows whose ``slice_column`` is ``key`` by ``df``, all-or-nothing; return the table.

    ``df`` has the table's columns, with types at least as wide as the stored ones.
    Only the key's bucket is written. All buckets are written once if a new type can't
    be read from the stored files, as when a column without values gets numbers.
    """
    spark = df.sparkSession
    commit = latest_commit(spark, root)
    if commit is None:
        return replace_version(df, root, allow_empty=True, column_types=column_types, slice_column=slice_column)
    df = _aligned(df, commit)
    in_place = _readable(commit, df) and all(part.bucket is not None for part in commit.parts)
    bucket = spark.range(1).select(_bucket(F.lit(key))).first()[0]
    kept = [part for part in commit.parts if in_place and part.bucket != bucket]
    others = (_stored_rows(commit, [part for part in commit.parts if part not in kept], df)
              .filter(~F.col(quote_identifier(slice_column)).cast("string").eqNullSafe(str(key))))
    version, parts = _write(others.unionByName(df), root, slice_column)
    publish(spark, root, version, kept + parts, df.schema, column_types)
    return _read_parts(spark, df.schema, kept + parts)


def append_rows(df: DataFrame, root: str, column_types: dict | None = None,
                slice_column: str | None = None) -> DataFrame:
    """Add rows to a table, all-or-nothing; return the table.

    The rows get a folder of their own beside the stored ones. As in ``replace_slice``,
    the whole table is written only if the stored files don't fit the new types.
    """
    spark = df.sparkSession
    commit = latest_commit(spark, root)
    if commit is None:
        return replace_version(df, root, allow_empty=True, column_types=column_types, slice_column=slice_column)
    df = _aligned(df, commit)
    kept = commit.parts if _readable(commit, df) else []
    added = df if kept else _stored_rows(commit, commit.parts, df).unionByName(df)
    version, parts = _write(added, root, slice_column)
    publish(spark, root, version, kept + parts, df.schema, column_types)
    return _read_parts(spark, df.schema, kept + parts)
