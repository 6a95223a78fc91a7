"""Jobs over the landed responses and the request log: versions, audits, inventories."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekit.operators import approx, extract, fetchlog, inventory, profile, versions
from pacekit.schemas import ACTIVITY_COLUMNS
from pacekit.session import new_work_dir
from pacekit.sinks import tables as sink_tables
from pacekit.sinks import versioned
from pacekit.sinks.tables import Target
from pacekit.sources.tables import read_table


def _responses(spark, tables):
    return read_table(spark, tables, "api_responses")


def _requests(spark, tables):
    return read_table(spark, tables, "fetch_requests")


def latest_activity_versions(spark: SparkSession, tables: str) -> DataFrame:
    """The newest fetched version of every activity, with its number of copies."""
    return versions.latest_activity_versions(extract.flatten_activities(_responses(spark, tables)))


def latest_athlete_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """One current profile per athlete, with first and last sighting."""
    return versions.latest_athlete_profiles(extract.flatten_athletes(_responses(spark, tables)))


def duplicate_activity_report(spark: SparkSession, tables: str) -> DataFrame:
    """Activities that arrived more than once: copies and distinct versions."""
    return versions.duplicate_activity_report(
        extract.flatten_activities(_responses(spark, tables)))


def activity_change_log(spark: SparkSession, tables: str) -> DataFrame:
    """Each edit between consecutive fetches of an activity, with the changed columns."""
    return versions.activity_change_log(extract.flatten_activities(_responses(spark, tables)))


def sync_change_log(spark: SparkSession, tables: str) -> DataFrame:
    """Each edit of activities fetched by small frequent syncs; one activity may hold half of all rows."""
    return versions.activity_change_log(extract.flatten_activities(read_table(spark, tables, "sync_responses")))


def store_vs_api_diff(spark: SparkSession, tables: str) -> DataFrame:
    """new / changed / unchanged / store_only per activity between store and API."""
    latest = versions.latest_activity_versions(
        extract.flatten_activities(_responses(spark, tables)))
    return versions.store_vs_api_diff(latest, read_table(spark, tables, "activity_store"))


def maintain_profile_history(spark: SparkSession, root: str,
                             new_profiles: DataFrame) -> DataFrame:
    """Add newly fetched profiles to the history table at ``root`` and publish it.

    Every observation is kept in a table of its own beside the history. A profile
    that lands late thus splits the version it falls into, as if it had come in
    time, and adding the same profiles again changes nothing.
    """
    folder = os.path.join(root, "observations")
    seen = new_profiles.select("athlete_id", "athlete_full_name", "fetched_at", "response_id")
    try:
        seen = versioned.read_current(spark, folder).unionByName(seen)
    except versioned.NothingPublished:
        pass
    seen = versioned.replace_version(seen.distinct(), folder, allow_empty=True)
    return versioned.replace_version(versions.profile_history(seen), root, allow_empty=True)


def athlete_profile_history(spark: SparkSession, tables: str) -> DataFrame:
    """Name versions of every athlete as validity intervals, kept as a merged table."""
    profiles = extract.flatten_athletes(_responses(spark, tables))
    root = Target.under(new_work_dir(spark, "history"), "athlete_profile_history").root
    return maintain_profile_history(spark, root, profiles)


def upsert_published_activities(spark: SparkSession, responses: DataFrame,
                                target: Target) -> DataFrame:
    """Merge the newest fetched versions into a published table and replace it atomically."""
    merged = versions.upsert_activities(sink_tables.read_table(spark, target),
                                        extract.flatten_activities(responses))
    return versioned.replace_version(merged, target.root)


def export_partitioned_activities(spark: SparkSession, tables: str,
                                  root: str | None = None) -> DataFrame:
    """Replace the month-partitioned export at ``root`` with current versions; read it back.

    Without a root, the export goes to a new working folder.
    """
    latest = versions.latest_activity_versions(
        extract.flatten_activities(_responses(spark, tables)))
    ts = F.col("activity_timestamp")
    month = F.when(F.length(ts) >= 7, F.substring(ts, 1, 7))
    rows = latest.select(*ACTIVITY_COLUMNS, month.alias("activity_month"))
    return export_by_month(rows, root or new_work_dir(spark, "export"))


def export_by_month(rows: DataFrame, root: str) -> DataFrame:
    """Publish ``rows`` as a new month-partitioned version of the export at ``root``.

    Rows of a month go to one task while they are few; a large month is split.
    """
    spark = rows.sparkSession
    version, parts = versioned.write_version(rows.hint("rebalance", "activity_month"), root,
                                             partition_by=["activity_month"])
    versioned.publish(spark, root, version, parts, rows.schema)
    return versioned.read_current(spark, root).select(*rows.columns)


def schema_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Columns whose inferred load type differs between the store and new API rows."""
    stored = profile.infer_column_types(read_table(spark, tables, "activity_store"))
    new = profile.infer_column_types(
        extract.flatten_activities(_responses(spark, tables)).select(*ACTIVITY_COLUMNS))
    s = stored.select("column_name", F.col("load_type").alias("stored_type"))
    n = new.select("column_name", F.col("load_type").alias("new_type"))
    change = (F.when(F.col("stored_type").isNull(), F.lit("added"))
              .when(F.col("new_type").isNull(), F.lit("removed"))
              .otherwise(F.lit("changed")))
    return (s.join(n, "column_name", "full_outer")
            .filter(~F.col("stored_type").eqNullSafe(F.col("new_type")))
            .select("column_name", "stored_type", "new_type", change.alias("change")))


def unknown_field_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Every top-level key of activity records, with record and null counts."""
    return inventory.unknown_field_inventory(_responses(spark, tables))


def json_type_profile(spark: SparkSession, tables: str) -> DataFrame:
    """JSON value types carried by each top-level key of activity records."""
    return inventory.json_type_profile(_responses(spark, tables))


def request_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Attempts, final status and time to success of every planned request."""
    return fetchlog.request_outcomes(_requests(spark, tables), _responses(spark, tables))


def account_fetch_health(spark: SparkSession, tables: str) -> DataFrame:
    """Per account: successes, rate limits, server, auth and transport errors."""
    return fetchlog.account_fetch_health(_requests(spark, tables), _responses(spark, tables))


def rate_limit_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly share of rate-limited answers."""
    return fetchlog.rate_limit_by_hour(_responses(spark, tables))


def late_landing_report(spark: SparkSession, tables: str) -> DataFrame:
    """Responses that landed more than an hour after they were fetched."""
    return fetchlog.late_landing_report(_responses(spark, tables))


def fetch_run_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per fetch run: requests, answers, failures, pages, records and profiles.

    The audit is published as a table (a new version on every call) and read back.
    """
    audit = fetchlog.fetch_run_audit(_requests(spark, tables), _responses(spark, tables))
    target = Target.under(new_work_dir(spark, "audit"), "fetch_run_audit")
    return versioned.replace_version(audit, target.root, allow_empty=True)


def resume_stopped_fetch(spark: SparkSession, tables: str) -> DataFrame:
    """Requests still to fetch, and profile requests never planned."""
    return fetchlog.resume_stopped_fetch(_requests(spark, tables), _responses(spark, tables))


def plan_fetch_requests(spark: SparkSession, tables: str,
                        as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Accounts a new run covers, token refresh need and incremental start.

    The run's first requests (page 1 of activities and the profile for every
    chosen account) are written as a new request table; the plan is returned.
    """
    plan = fetchlog.plan_fetch_requests(read_table(spark, tables, "accounts"),
                                        _responses(spark, tables), as_of)
    requests = _requests(spark, tables)
    last = requests.agg(F.max("run_id").alias("run"), F.max("request_id").alias("req")).first()
    planned = fetchlog.planned_requests(plan, run_id=(last.run or 0) + 1, planned_at=as_of,
                                        first_request_id=(last.req or 0) + 1)
    target = Target.under(new_work_dir(spark, "planned"), "fetch_requests_next")
    versioned.replace_version(planned, target.root, allow_empty=True)
    return plan


def stale_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """Eligible accounts without a successful page for 30 days."""
    return fetchlog.stale_accounts(read_table(spark, tables, "accounts"),
                                   _responses(spark, tables))


def deleted_activity_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Published activities missing from a later complete full-history fetch."""
    return fetchlog.deleted_activity_candidates(
        read_table(spark, tables, "activity_store"), _requests(spark, tables),
        _responses(spark, tables), read_table(spark, tables, "accounts"))


def load_landed_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Declared-schema read, request check and de-duplication of the landing table.

    Mismatched rows go to a quarantine table; the de-duplicated landing table
    is published and returned.
    """
    good, bad = fetchlog.landed_responses(_responses(spark, tables), _requests(spark, tables))
    folder = new_work_dir(spark, "landing")
    sink_tables.replace_table(bad, Target.under(folder, "landing_quarantine"), allow_empty=True)
    return versioned.replace_version(good, Target.under(folder, "api_responses_clean").root,
                                     allow_empty=True)


def heavy_hitter_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """Accounts producing more than 1% of API traffic."""
    return approx.heavy_hitter_accounts(_responses(spark, tables))


def approx_fetch_latency_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate round-trip percentiles per endpoint and status."""
    return approx.approx_fetch_latency_quantiles(_responses(spark, tables))
