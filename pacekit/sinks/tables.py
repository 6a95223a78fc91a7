"""Typed table loads: infer column types, coerce, write in parallel, publish.

``typed_load`` creates a table and ``replace_table`` swaps its contents and schema,
all-or-nothing. ``replace_slice`` does so for the rows of one key (for example one
account) and leaves the others untouched; ``append_table`` adds rows. These two widen
the table's column types where the new values need it.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pacekit.operators.profile import (
    coerce, collect_value_types, collect_value_types_by, complete_types, widen_types,
)
from pacekit.sinks import versioned
from pacekit.sinks.versioned import LoadError, validate_table_name

log = logging.getLogger("pacekit.sinks")

# Columns that record which account, response and page element a row came from.
# They are stored with the rows; readers of the table don't see them.
RUN_COLUMN = "source_run_id"
ORIGIN_COLUMNS = ["source_account_id", "source_response_id", "source_position", RUN_COLUMN]


@dataclass(frozen=True)
class Target:
    """A published table: a Parquet root folder and the name readers use."""

    root: str
    name: str
    slice_column: str | None = None

    def __post_init__(self):
        validate_table_name(self.name)

    @classmethod
    def under(cls, folder: str, name: str, slice_column: str | None = None) -> "Target":
        return cls(os.path.join(folder, validate_table_name(name)), name, slice_column)


def _seen_by_readers(df: DataFrame, target: Target) -> DataFrame:
    hidden = [*ORIGIN_COLUMNS, target.slice_column]
    return df.drop(*[c for c in df.columns if c in hidden])


def load_typed(df: DataFrame, target: Target, allow_empty: bool = False,
               slice_key=None) -> tuple[DataFrame, int]:
    """Infer load types, coerce and publish a new version; return the table and the rows loaded.

    Two jobs touch the input: the one-pass profile (which also counts the rows)
    and the parallel write; the written count must equal the profiled count.
    With ``slice_key`` only the rows of that key are replaced.
    """
    value_types, rows = collect_value_types(df)
    if rows == 0 and not allow_empty:
        raise LoadError(f"{target.name}: empty input (allow_empty not set)")
    if slice_key is None:
        typed = coerce(df, complete_types(value_types, df.columns))
        out = versioned.replace_version(typed, target.root, expected_rows=rows, allow_empty=allow_empty,
                                        column_types=value_types, slice_column=target.slice_column)
    else:
        typed, types = _widened(df, target, value_types)
        out = versioned.replace_slice(typed, target.root, target.slice_column, slice_key, types)
    log.info("%s: loaded %d rows", target.name, rows)
    _seen_by_readers(out, target).createOrReplaceTempView(target.name)
    return out, rows


def _widened(df: DataFrame, target: Target, value_types: dict[str, str]) -> tuple[DataFrame, dict[str, str]]:
    """New rows with types that also hold the stored values, and these types."""
    stored = versioned.published_types(df.sparkSession, target.root) or {}
    types = widen_types(stored, value_types)
    return coerce(df, complete_types(types, df.columns)), types


def typed_load(df: DataFrame, target: Target, allow_empty: bool = False) -> DataFrame:
    """Infer load types, coerce and publish a new version; return it read back."""
    return load_typed(df, target, allow_empty=allow_empty)[0]


def replace_table(df: DataFrame, target: Target, allow_empty: bool = False) -> DataFrame:
    """Replace a table's rows and schema all-or-nothing; return the new contents.

    If anything fails before the commit record is written, the previous
    version stays current and the error propagates.
    """
    return typed_load(df, target, allow_empty=allow_empty)


def replace_slice(df: DataFrame, target: Target, slice_key, allow_empty: bool = True) -> DataFrame:
    """Replace the rows of one slice (e.g. one account) all-or-nothing; return the table."""
    return load_typed(df, target, allow_empty=allow_empty, slice_key=slice_key)[0]


def append_table(df: DataFrame, target: Target) -> tuple[DataFrame, dict[str, str]]:
    """Add rows to a table, all-or-nothing; return the table and its load types afterwards."""
    value_types, _ = collect_value_types(df)
    typed, types = _widened(df, target, value_types)
    out = versioned.append_rows(typed, target.root, types, target.slice_column)
    return out, complete_types(types, out.columns)


def append_runs(df: DataFrame, target: Target) -> DataFrame:
    """Add the rows of every run that the table doesn't have yet, and report each change of a type.

    ``df`` has a RUN_COLUMN. Runs count in ascending order, each as if it were appended by
    itself: a column's type is that of all values up to the run. All new runs are typed in
    one pass and appended in one commit, so a failure leaves the table as it was.

    Returns (run_id, column_name, old_type, new_type): the columns whose type is new or
    changed with a run.
    """
    spark = df.sparkSession
    types = versioned.published_types(spark, target.root)
    if types is not None:
        known = versioned.read_current(spark, target.root).select(RUN_COLUMN).distinct()
        df = df.join(known, RUN_COLUMN, "left_anti").select(*df.columns)
    columns = [c for c in df.columns if c != RUN_COLUMN]
    changes = []
    for run, found in collect_value_types_by(df, RUN_COLUMN):
        old = {} if types is None else complete_types(types, columns)
        types = widen_types(types or {}, found)
        new = complete_types(types, columns)
        changes += [(run, c, old.get(c), new[c]) for c in columns if old.get(c) != new[c]]
    if changes or not df.isEmpty():
        append_table(df, target)
    return spark.createDataFrame(changes, "run_id bigint, column_name string, old_type string, new_type string")


def rewrite_table(df: DataFrame, target: Target) -> DataFrame:
    """Replace a table by changed rows of its own, all-or-nothing, with its column types as they are."""
    types = versioned.published_types(df.sparkSession, target.root)
    return versioned.replace_version(df, target.root, allow_empty=True, column_types=types,
                                     slice_column=target.slice_column)


def read_table(spark: SparkSession, target: Target, with_slice: bool = False) -> DataFrame:
    """The table as readers see it (with the columns on its rows' origin only if asked)."""
    df = versioned.read_current(spark, target.root)
    return df if with_slice else _seen_by_readers(df, target)
