"""Typed loads into a database over JDBC, published by swapping a staging table.

The rows are written in parallel into a uniquely named staging table, created
with the inferred column types (``createTableColumnTypes``, quoted names) and at
most ``connections`` concurrent connections. The written count is checked by
reading the staging table back. Publication then drops the old table and renames
the staging table inside one database transaction. Spark has no API for running
DDL, so the caller passes an ``execute`` callable that runs a list of statements
in one transaction on a connection of their choice; a failure before the commit
leaves the old table in place.

JDBC partitions commit separately, so a retried task could write a partition
twice; the count check catches it before anything is published.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from pacekit.operators.profile import coerce, collect_load_types
from pacekit.sinks.versioned import LoadError, quote_identifier, validate_table_name

# Spark DDL types used in createTableColumnTypes for each load type; DOUBLE is
# spelled out so that no dialect maps it to a 4-byte float.
SPARK_DDL = {"BIGINT": "BIGINT", "INTEGER": "INTEGER", "DOUBLE": "DOUBLE",
             "BOOLEAN": "BOOLEAN"}


def column_types_option(load_types: dict[str, str], columns: list[str]) -> str:
    """The ``createTableColumnTypes`` text: quoted names with their load types."""
    parts = []
    for c in columns:
        t = load_types[c].upper()
        parts.append(f"{quote_identifier(c)} {SPARK_DDL.get(t, t)}")
    return ", ".join(parts)


def swap_statements(target: str, staging: str, schema: str | None = None) -> list[str]:
    """Statements that replace ``target`` with ``staging`` (run in one transaction)."""
    validate_table_name(target)
    validate_table_name(staging)
    prefix = f"{validate_table_name(schema)}." if schema else ""
    return [f"DROP TABLE IF EXISTS {prefix}{target}",
            f"ALTER TABLE {prefix}{staging} RENAME TO {target}"]


def replace_table_jdbc(df: DataFrame, url: str, target: str,
                       execute: Callable[[list[str]], None],
                       properties: dict | None = None, schema: str | None = None,
                       connections: int = 8, batch_size: int = 10000,
                       allow_empty: bool = False) -> int:
    """Replace a database table with ``df`` all-or-nothing; returns the rows loaded."""
    validate_table_name(target)
    load_types, rows, _ = collect_load_types(df)
    if rows == 0 and not allow_empty:
        raise LoadError(f"{target}: empty input (allow_empty not set)")
    staging = f"{target}_staging_{uuid.uuid4().hex[:8]}"
    qualified = f"{schema}.{staging}" if schema else staging
    props = dict(properties or {})
    (coerce(df, load_types).coalesce(connections).write
     .option("createTableColumnTypes", column_types_option(load_types, df.columns))
     .option("batchsize", str(batch_size))
     .option("numPartitions", str(connections))
     .mode("errorifexists")
     .jdbc(url, qualified, properties=props))
    written = df.sparkSession.read.jdbc(url, qualified, properties=props).count()
    if written != rows:
        raise LoadError(f"{target}: staged {written} rows, expected {rows}; not published")
    execute(swap_statements(target, staging, schema))
    return rows
