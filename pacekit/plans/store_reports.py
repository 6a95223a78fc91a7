"""Report jobs over the published activities table (``activity_store``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pacekit.operators import approx, graph, profile, reports, training
from pacekit.sources.tables import read_table


def store(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "activity_store")


def athlete_activity_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per athlete: activities, distance, time, climb, types, first and last activity."""
    return reports.athlete_activity_summary(store(spark, tables))


def weekly_training_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Per athlete and Monday-started local week: activities, distance and time."""
    return reports.weekly_training_volume(store(spark, tables))


def monthly_distance_by_type(spark: SparkSession, tables: str) -> DataFrame:
    """Per month and type: activities, distinct athletes and distance."""
    return reports.monthly_distance_by_type(store(spark, tables))


def personal_bests(spark: SparkSession, tables: str) -> DataFrame:
    """Each athlete's longest activity of every type."""
    return reports.personal_bests(store(spark, tables))


def top_athletes_by_distance(spark: SparkSession, tables: str) -> DataFrame:
    """The ten athletes with the greatest total distance."""
    return reports.top_athletes_by_distance(store(spark, tables), k=10)


def leaderboard_by_type_month(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly distance podium per type, ties sharing a rank."""
    return reports.leaderboard_by_type_month(store(spark, tables))


def training_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Each athlete's longest run of consecutive active local days."""
    return reports.training_streaks(store(spark, tables))


def merge_overlapping_recordings(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions of every athlete, with recordings that overlap counted as one outing."""
    return training.merge_recordings(store(spark, tables))


def training_load_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Daily load of every athlete, with the fitness and fatigue that it leads to."""
    return training.load_trend(store(spark, tables))


def rolling_7day_distance(spark: SparkSession, tables: str) -> DataFrame:
    """Per athlete and active day: distance and activities over the trailing 7 days."""
    return reports.rolling_7day_distance(store(spark, tables))


def monthly_cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Active athletes per first-activity cohort and month."""
    return reports.monthly_cohort_retention(store(spark, tables))


def daily_active_athletes(spark: SparkSession, tables: str) -> DataFrame:
    """Active athletes and activities per local day."""
    return reports.daily_active_athletes(store(spark, tables))


def distance_histogram_by_type(spark: SparkSession, tables: str) -> DataFrame:
    """Activities per type in one-kilometre distance bins."""
    return reports.distance_histogram_by_type(store(spark, tables))


def start_location_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Activities and athletes per 0.1-degree start cell."""
    return reports.start_location_grid(store(spark, tables))


def round_trip_activities(spark: SparkSession, tables: str) -> DataFrame:
    """Activities ending within 200 m of their start."""
    return reports.round_trip_activities(store(spark, tables))


def activity_data_quality_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Activities breaking plausibility rules, with every rule broken."""
    return reports.activity_data_quality_flags(store(spark, tables))


def activity_type_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Each athlete's activity counts and shares per type."""
    return reports.activity_type_mix(store(spark, tables))


def approx_distinct_athletes_by_type(spark: SparkSession, tables: str) -> DataFrame:
    """Exact activities and estimated distinct athletes per type."""
    return approx.approx_distinct_athletes_by_type(store(spark, tables))


def approx_speed_quantiles_by_type(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median, p90 and p99 of average speed per type."""
    return approx.approx_speed_quantiles_by_type(store(spark, tables))


def sample_activities_by_type(spark: SparkSession, tables: str) -> DataFrame:
    """A reproducible 1% sample of distinct rows, the same rate for every type."""
    return approx.sample_by_type(store(spark, tables), fraction=0.01, seed=42)


def group_activity_components(spark: SparkSession, tables: str) -> DataFrame:
    """Athletes linked by shared activities, grouped into connected circles."""
    return graph.group_activity_components(spark, store(spark, tables))


def column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """One-pass profile of every column of the published table."""
    return profile.profile_columns(store(spark, tables)).select(
        "ordinal", "column_name", "spark_type", "non_null", "boolean_domain",
        "max_digits", "max_length")


def infer_column_types(spark: SparkSession, tables: str) -> DataFrame:
    """SQL and load types inferred for every column of the published table."""
    return profile.infer_column_types(store(spark, tables))
