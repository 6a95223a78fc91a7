"""Typed load jobs: coercion, bulk load, table replacement and the full refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekit.operators import extract
from pacekit.operators.profile import coerce, collect_load_types
from pacekit.plans import refresh as refresh_plan
from pacekit.schemas import ACTIVITY_COLUMNS
from pacekit.session import new_work_dir
from pacekit.sinks import tables
from pacekit.sinks.tables import Target
from pacekit.sources.tables import read_table


def coerce_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat activities cast to the load types inferred from them."""
    flat = extract.flatten_activities(read_table(spark, tables_dir, "api_responses")).select(
        *ACTIVITY_COLUMNS)
    load_types, _, _ = collect_load_types(flat)
    return coerce(flat, load_types)


def typed_bulk_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the published activities into a new typed table and read it back."""
    source = read_table(spark, tables_dir, "activity_store")
    target = Target.under(new_work_dir(spark, "typed_load"), "activity_store_copy")
    return tables.typed_load(source, target)


def replace_activity_table(spark: SparkSession, tables_dir: str, target: Target,
                           allow_empty: bool = False) -> DataFrame:
    """Replace ``target`` with the published activities, all-or-nothing."""
    source = read_table(spark, tables_dir, "activity_store")
    return tables.replace_table(source, target, allow_empty=allow_empty)


def append_runs_widening_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every fetch run's activities to a new table, and report how its column types changed."""
    rows = extract.activity_rows(read_table(spark, tables_dir, "api_responses"))
    runs = rows.filter(F.size("problems") == 0).select(*ACTIVITY_COLUMNS, F.col("run_id").alias(tables.RUN_COLUMN))
    folder = new_work_dir(spark, "runs")
    runs.write.parquet(f"{folder}/parsed")
    return tables.append_runs(spark.read.parquet(f"{folder}/parsed"), Target.under(folder, "activities"))


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse all landed responses and replace the activities and athletes tables.

    Invalid records are quarantined and failed responses kept aside, so the
    refresh publishes what could be parsed.
    """
    responses = read_table(spark, tables_dir, "api_responses")
    folder = new_work_dir(spark, "refresh")
    return refresh_plan.full_refresh(responses, folder, on_invalid="quarantine",
                                     allow_partial=True)
