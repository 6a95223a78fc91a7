"""Parsing jobs over a folder of landed tables: pages, profiles, errors, flat rows.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekit.operators import extract
from pacekit.plans import refresh
from pacekit.session import new_work_dir
from pacekit.sources.tables import read_table


def responses(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "api_responses")


def activity_page_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Every element of every successful activities page, as exact source text."""
    return extract.scan_activity_pages(responses(spark, tables))


def athlete_profile_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Every successful profile response decoded into typed fields."""
    return extract.athlete_profiles(responses(spark, tables)).select(
        "response_id", "account_id", "fetched_at", "athlete_id", "username", "firstname",
        "lastname", "city", "state", "country", "sex", "created_at", "updated_at",
        "premium", "weight")


def response_status_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Unusable responses with their kind ('transport', 'http', 'malformed') and message.

    They are written to an errors table and read back.
    """
    errors = refresh.write_response_errors(responses(spark, tables), new_work_dir(spark, "errors"),
                                           allow_partial=True)
    return errors.select("response_id", "request_id", "run_id", "account_id", "endpoint", "page",
                         "attempt", "status", "error_kind", "message")


def flatten_activities(spark: SparkSession, tables: str) -> DataFrame:
    """Every valid activity record as a flat 15-column row with its page provenance."""
    return extract.flatten_activities(responses(spark, tables))


def flatten_athletes(spark: SparkSession, tables: str) -> DataFrame:
    """Every valid profile as athlete id and full name."""
    return extract.flatten_athletes(responses(spark, tables))


def required_field_check(spark: SparkSession, tables: str) -> DataFrame:
    """The quarantine table: one row per invalid record or profile and problem."""
    quarantine = refresh.write_quarantine(responses(spark, tables), new_work_dir(spark, "quarantine"),
                                          on_invalid="quarantine")
    return quarantine.select("response_id", "endpoint", "position", "record_id", "problem")


def activities_with_athlete_names(spark: SparkSession, tables: str) -> DataFrame:
    """Every parsed activity with its athlete's current full name (NULL if unknown)."""
    from pacekit.operators.versions import latest_athlete_profiles
    resp = responses(spark, tables)
    acts = extract.flatten_activities(resp).select(
        "response_id", "position", "activity_id", "athlete_id")
    names = latest_athlete_profiles(extract.flatten_athletes(resp)).select(
        "athlete_id", "athlete_full_name")
    return acts.join(names, "athlete_id", "left").select(
        "response_id", "position", "activity_id", "athlete_id", "athlete_full_name")


def orphan_activities(spark: SparkSession, tables: str) -> DataFrame:
    """Athletes with parsed activities but no valid profile, and whether an account knows them."""
    resp = responses(spark, tables)
    acts = (extract.flatten_activities(resp).filter(F.col("athlete_id").isNotNull())
            .groupBy("athlete_id").agg(F.count(F.lit(1)).alias("activities")))
    profiled = extract.flatten_athletes(resp).select("athlete_id")
    known = read_table(spark, tables, "accounts").select("athlete_id").distinct()
    orphans = acts.join(profiled, "athlete_id", "left_anti")
    return (orphans.join(known.withColumn("known_account", F.lit(True)), "athlete_id", "left")
            .select("athlete_id", "activities",
                    F.coalesce("known_account", F.lit(False)).alias("known_account")))


def problem_counts_by_run(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantined records per fetch run, endpoint and problem code.

    A rise of one code in a run (say 'type:distance') points at a change in the
    API before it spreads through the published tables.
    """
    return (extract.record_problems(responses(spark, tables))
            .groupBy("run_id", "endpoint", "problem")
            .agg(F.count(F.lit(1)).alias("records")))
