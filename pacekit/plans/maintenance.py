"""Maintenance jobs on the published activities table and ad-hoc SQL over it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekit.operators import extract, fetchlog, versions
from pacekit.session import new_work_dir
from pacekit.sinks import tables as sink_tables
from pacekit.sinks import versioned
from pacekit.sinks.tables import Target
from pacekit.sources import ranged
from pacekit.sources.sql import run_sql
from pacekit.sources.tables import read_table, table_path

log = logging.getLogger("pacekit.maintenance")

# Example question a caller may send to the SQL source: activities and distance
# per type from the published table.
ACTIVITIES_PER_TYPE_SQL = """
SELECT activity_type,
       count(*)               AS activities,
       count(DISTINCT athlete_id) AS athletes,
       sum(activity_distance) AS distance
FROM activity_store
GROUP BY activity_type
"""


def revoked_athletes(accounts: DataFrame) -> DataFrame:
    """Athletes whose every account is deauthorized."""
    return (accounts.groupBy("athlete_id")
            .agg(F.count(F.lit(1)).alias("n"), F.count("deauthorized_at").alias("revoked"))
            .filter(F.col("n") == F.col("revoked"))
            .select("athlete_id"))


def purge_published_tables(spark: SparkSession, accounts: DataFrame,
                           targets: list[Target]) -> dict[str, int]:
    """Remove revoked athletes from published tables (e.g. activities and athletes).

    Each table is filtered and published as a new version, all-or-nothing and
    with its column types unchanged. Returns the number of removed rows per
    table; only counts are logged.
    """
    revoked = revoked_athletes(accounts)
    removed = {}
    for target in targets:
        current = sink_tables.read_table(spark, target, with_slice=True)
        kept = current.join(revoked, "athlete_id", "left_anti").select(*current.columns)
        before = current.count()
        out = sink_tables.rewrite_table(kept, target)
        removed[target.name] = before - out.count()
        log.info("purge removed %d rows from %s", removed[target.name], target.name)
    return removed


def sync_published_activities(spark: SparkSession, target: Target, responses: DataFrame,
                              requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Bring a published activities table up to date: merge, remove, and publish once.

    The newest fetched version of every activity is merged in. Activities that a later
    complete fetch no longer returned go, and so do those of athletes who revoked access on
    every account. The merged rows are staged in the shared work folder; the table is
    replaced in a single commit after all of this, so a failure at any step keeps the old
    one. The same responses again change nothing.
    """
    staged = f"{new_work_dir(spark, 'sync')}/merged"
    (versions.upsert_activities(sink_tables.read_table(spark, target), extract.flatten_activities(responses))
     .filter(F.col("activity_id").isNotNull()).write.parquet(staged))
    merged = spark.read.parquet(staged)
    gone = fetchlog.missing_upstream(merged.select("activity_id", "athlete_id", F.col("version_at").alias("since")),
                                     requests, responses, accounts).select("activity_id")
    kept = (merged.join(gone, "activity_id", "left_anti").join(revoked_athletes(accounts), "athlete_id", "left_anti")
            .select(*merged.columns))
    out = versioned.replace_version(kept, target.root, allow_empty=True)
    log.info("sync merged %d rows and removed %d", merged.count(), merged.count() - out.count())
    return out


def dedupe_published_table(spark: SparkSession, target: Target) -> DataFrame:
    """Remove exactly repeated rows from a published table and replace it atomically."""
    current = sink_tables.read_table(spark, target, with_slice=True)
    before = current.count()
    out = sink_tables.rewrite_table(current.distinct(), target)
    log.info("dedupe removed %d rows from %s", before - out.count(), target.name)
    return out


def parallel_table_read(spark: SparkSession, tables: str, slices: int = 8) -> DataFrame:
    """Read the published table back in parallel activity_id ranges."""
    return ranged.read_parquet_in_ranges(spark, table_path(tables, "activity_store"),
                                         "activity_id", slices=slices)


def sql_query_source(spark: SparkSession, tables: str,
                     sql: str = ACTIVITIES_PER_TYPE_SQL) -> DataFrame:
    """Run a caller's SQL over the published table registered as ``activity_store``."""
    return run_sql(spark, sql, {"activity_store": read_table(spark, tables, "activity_store")})
