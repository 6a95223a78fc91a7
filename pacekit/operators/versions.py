"""Versions of activities and profiles across fetches.

The newest version of each key is chosen with ``max(struct(order..., values...))``,
an algebraic aggregate that Spark combines map-side, so even an activity fetched
in every run never gathers all its copies in one task before reduction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekit.functions.dates import EPOCH
from pacekit.operators.sequence import changed_columns, changes_from_previous
from pacekit.schemas import ACTIVITY_COLUMNS

VALUE_COLUMNS = [c for c in ACTIVITY_COLUMNS if c != "activity_id"]


def _newest(order: list[Column], values: list[str]) -> Column:
    return F.max(F.struct(*order, *[F.col(c) for c in values]))


def latest_activity_versions(flat: DataFrame) -> DataFrame:
    """Newest version per activity_id: latest fetched_at, then greatest response_id,
    then smallest position; ``copies`` counts all its rows."""
    order = [F.col("fetched_at").alias("_f"), F.col("response_id").alias("_r"),
             (-F.col("position")).alias("_p")]
    return (flat.filter(F.col("activity_id").isNotNull())
            .groupBy("activity_id")
            .agg(_newest(order, VALUE_COLUMNS + ["fetched_at"]).alias("v"),
                 F.count(F.lit(1)).alias("copies"))
            .select("activity_id", *[F.col(f"v.{c}").alias(c) for c in VALUE_COLUMNS],
                    F.col("v.fetched_at").alias("fetched_at"), "copies"))


def latest_athlete_profiles(flat_athletes: DataFrame) -> DataFrame:
    """One current name per athlete (latest fetched_at, then greatest response_id)."""
    newest = F.max(F.struct("fetched_at", "response_id", "athlete_full_name"))
    return (flat_athletes.groupBy("athlete_id")
            .agg(newest.alias("v"), F.count(F.lit(1)).alias("profiles"),
                 F.min("fetched_at").alias("first_seen"),
                 F.max("fetched_at").alias("last_seen"))
            .select("athlete_id", F.col("v.athlete_full_name").alias("athlete_full_name"),
                    "profiles", "first_seen", "last_seen"))


def duplicate_activity_report(flat: DataFrame) -> DataFrame:
    """Activities seen more than once, with copies and distinct versions."""
    version = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    return (flat.filter(F.col("activity_id").isNotNull())
            .groupBy("activity_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.countDistinct(version).alias("versions"),
                 F.min("fetched_at").alias("first_seen"),
                 F.max("fetched_at").alias("last_seen"))
            .filter(F.col("copies") >= 2))


def activity_change_log(flat: DataFrame) -> DataFrame:
    """One row per fetched row whose values differ from the activity's previous row.

    Rows are ordered per activity by fetched_at, response_id and position; the
    comparison with the previous row is range-partitioned, so an activity with
    very many copies is spread over several tasks.
    """
    rows = (flat.filter(F.col("activity_id").isNotNull())
            .select("activity_id", "response_id", "position", "fetched_at", *VALUE_COLUMNS))
    compared = changes_from_previous(rows, "activity_id",
                                     ["fetched_at", "response_id", "position"], VALUE_COLUMNS)
    return (compared.filter(F.col("_has_prev"))
            .select("activity_id", "response_id", "position",
                    F.col("fetched_at").alias("version_at"),
                    changed_columns(VALUE_COLUMNS).alias("changed_columns"))
            .filter(F.size("changed_columns") > 0))


def store_vs_api_diff(latest: DataFrame, store: DataFrame) -> DataFrame:
    """Classify every activity_id as new, changed, unchanged or store_only."""
    api = latest.select(*ACTIVITY_COLUMNS, F.lit(True).alias("_api"))
    st = store.select(*[F.col(c).alias("_s_" + c) for c in ACTIVITY_COLUMNS])
    same = F.lit(True)
    for c in VALUE_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col("_s_" + c))
    joined = api.join(st, api["activity_id"] == st["_s_activity_id"], "full_outer")
    key = F.coalesce(F.col("activity_id"), F.col("_s_activity_id"))
    agg = (joined.groupBy(key.alias("key"))
           .agg(F.max(F.col("_api").isNotNull()).alias("has_api"),
                F.max(F.col("_s_activity_id").isNotNull()).alias("has_store"),
                F.max(F.coalesce(same & F.col("_s_activity_id").isNotNull(), F.lit(False)))
                .alias("match")))
    change = (F.when(~F.col("has_store"), F.lit("new"))
              .when(~F.col("has_api"), F.lit("store_only"))
              .when(F.col("match"), F.lit("unchanged"))
              .otherwise(F.lit("changed")))
    return agg.select(F.col("key").alias("activity_id"), change.alias("change"))


def upsert_activities(store: DataFrame, candidates: DataFrame) -> DataFrame:
    """Merge the newest candidate of each activity over the published rows.

    Candidates win (source 'api', version_at = fetched_at); activities that were
    not fetched again keep their latest published row (source 'store',
    version_at = loaded_at). Nothing is deleted, and merging the same
    candidates into the result again gives the same result.
    """
    api = (latest_activity_versions(candidates)
           .select(*ACTIVITY_COLUMNS, F.lit("api").alias("source"),
                   F.col("fetched_at").alias("version_at")))
    if "source" in store.columns and "version_at" in store.columns:
        order = [F.col("version_at").alias("_t")]
        stamped = store
        stamp = "version_at"
    else:
        order = [F.col("loaded_at").alias("_t")]
        stamped = store
        stamp = "loaded_at"
    kept = (stamped.groupBy("activity_id")
            .agg(_newest(order, VALUE_COLUMNS + [stamp]).alias("v"))
            .select("activity_id", *[F.col(f"v.{c}").alias(c) for c in VALUE_COLUMNS],
                    F.col(f"v.{stamp}").alias("version_at")))
    if stamp == "version_at":
        src = store.groupBy("activity_id").agg(F.max("source").alias("source"))
        kept = kept.join(src, "activity_id")
    else:
        kept = kept.withColumn("source", F.lit("store"))
    kept = kept.join(api.select("activity_id"), "activity_id", "left_anti")
    return api.unionByName(kept.select(*ACTIVITY_COLUMNS, "source", "version_at"))


def profile_history(flat_athletes: DataFrame) -> DataFrame:
    """Validity intervals of athlete names: consecutive equal names form one version.

    Both steps (finding where a name changes, and closing each version at the
    next one's start) compare rows with their neighbours through the
    range-partitioned comparison, so no athlete's history sorts in one task.
    """
    obs = flat_athletes.select("athlete_id", "athlete_full_name", "fetched_at", "response_id")
    marked = changes_from_previous(obs, "athlete_id", ["fetched_at", "response_id"],
                                   ["athlete_full_name"])
    starts = (marked.filter(~F.col("_has_prev") | F.col("_chg_athlete_full_name"))
              .select("athlete_id", "athlete_full_name",
                      F.col("fetched_at").alias("valid_from"), "response_id"))
    # Walking the versions backwards, a version's predecessor is the next version.
    backwards = starts.select(
        "*", (-F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"),
                                F.col("valid_from"))).alias("_t"),
        (-F.col("response_id")).alias("_r"))
    closed = changes_from_previous(backwards, "athlete_id", ["_t", "_r"], [],
                                   previous=["valid_from"])
    return closed.select("athlete_id", "athlete_full_name", "valid_from",
                         F.col("_prev_valid_from").alias("valid_to"))
