"""Reading the landed and published tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacekit.schemas import DECLARED


class SchemaMismatch(ValueError):
    """A stored table does not carry the columns and types it declares."""


def table_path(folder: str, name: str) -> str:
    """Tables live as ``<folder>/<name>.parquet`` (a file or a folder of parts)."""
    return os.path.join(folder, f"{name}.parquet")


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """Raise unless every declared column exists with exactly the declared type.

    Nothing is cast: a column of another type is an error. Extra columns are
    dropped and the declared order is restored.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables and enforce its declared schema."""
    df = spark.read.parquet(table_path(folder, name))
    declared = DECLARED.get(name)
    if declared is None:
        return df
    return check_schema(df, declared, name)


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id.

    A response that landed twice is stored as identical rows, so any copy will
    do. Call this after filtering and projecting, so that the shuffle carries
    only the columns the caller needs.
    """
    return responses.dropDuplicates(["response_id"])


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread rows over as many tasks as ``pacekit.parse.tasks`` says, before CPU-heavy work.

    By default the scan's own splits are used, as fits a large table. The setting
    helps where a table has fewer row groups than the session has cores.
    """
    tasks = df.sparkSession.conf.get("pacekit.parse.tasks", None)
    return df.repartition(int(tasks)) if tasks else df
