"""Reports over the published activities table.

Inputs are activity-store shaped DataFrames (the 15 activity columns plus
``loaded_at``). Every report first drops exactly repeated rows. Aggregations
are algebraic, so Spark combines them map-side before the shuffle and a single
very active athlete never lands whole in one task; the few windows run after
rows have been reduced to one per athlete and day, which the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacekit.functions.dates import (
    local_date, local_month, month_index, valid_local_timestamp, week_start,
)
from pacekit.functions.geo import grid_cell, haversine_m


def distinct_rows(store: DataFrame) -> DataFrame:
    """Drop exactly repeated rows (all columns equal, NULL equal to NULL)."""
    return store.distinct()


def _dated(store: DataFrame) -> DataFrame:
    return (distinct_rows(store)
            .withColumn("activity_date", local_date("activity_timestamp"))
            .filter(F.col("activity_date").isNotNull()))


def athlete_activity_summary(store: DataFrame) -> DataFrame:
    s = distinct_rows(store)
    climb = F.col("activity_elevation_high") - F.col("activity_elevation_low")
    return s.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("activities"),
        F.sum("activity_distance").alias("total_distance"),
        F.sum("activity_duration_seconds").alias("total_duration_seconds"),
        F.sum(climb).alias("total_climb"),
        F.countDistinct("activity_type").alias("activity_types"),
        F.min("activity_timestamp").alias("first_activity"),
        F.max("activity_timestamp").alias("last_activity"),
    )


def weekly_training_volume(store: DataFrame) -> DataFrame:
    return (_dated(store)
            .groupBy("athlete_id", week_start("activity_date").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("activities"),
                 F.coalesce(F.sum("activity_distance"), F.lit(0.0)).alias("distance"),
                 F.coalesce(F.sum("activity_duration_seconds"), F.lit(0))
                 .cast("bigint").alias("duration_seconds")))


def monthly_distance_by_type(store: DataFrame) -> DataFrame:
    return (distinct_rows(store)
            .filter(F.col("activity_timestamp").isNotNull())
            .groupBy(local_month("activity_timestamp").alias("month"), "activity_type")
            .agg(F.count(F.lit(1)).alias("activities"),
                 F.countDistinct("athlete_id").alias("athletes"),
                 F.coalesce(F.sum("activity_distance"), F.lit(0.0)).alias("distance")))


def personal_bests(store: DataFrame) -> DataFrame:
    """Longest activity per athlete and type; ties go to the smallest activity_id."""
    best = F.min(F.struct((-F.col("activity_distance")).alias("neg_distance"),
                          F.col("activity_id"), F.col("activity_timestamp")))
    return (distinct_rows(store)
            .filter(F.col("activity_type").isNotNull()
                    & F.col("activity_distance").isNotNull())
            .groupBy("athlete_id", "activity_type").agg(best.alias("b"))
            .select("athlete_id", "activity_type",
                    (-F.col("b.neg_distance")).alias("best_distance"),
                    F.col("b.activity_id").alias("activity_id"),
                    F.col("b.activity_timestamp").alias("activity_timestamp")))


def athlete_distance(store: DataFrame) -> DataFrame:
    return (distinct_rows(store)
            .groupBy("athlete_id")
            .agg(F.sum("activity_distance").alias("total_distance"))
            .filter(F.col("total_distance").isNotNull()))


def top_athletes_by_distance(store: DataFrame, k: int = 10) -> DataFrame:
    """The k athletes with the greatest total distance, ties to the smaller id.

    ``orderBy(...).limit(k)`` runs as a per-partition top-k merged on one task,
    so only k rows per partition cross the network.
    """
    top = (athlete_distance(store)
           .orderBy(F.col("total_distance").desc(), F.col("athlete_id").asc())
           .limit(k))
    w = Window.orderBy(F.col("total_distance").desc(), F.col("athlete_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "athlete_id", "total_distance")


def leaderboard_by_type_month(store: DataFrame, podium: int = 3) -> DataFrame:
    """Athletes ranked 1..podium by monthly distance per type, ties sharing a rank.

    The rank filter lets Spark cut each partition to its own top ranks before
    the shuffle (a partial window-group limit), so a popular type and month
    does not send all of its athletes to one task.
    """
    per = (distinct_rows(store)
           .filter(F.col("activity_timestamp").isNotNull()
                   & F.col("activity_type").isNotNull())
           .groupBy(local_month("activity_timestamp").alias("month"),
                    "activity_type", "athlete_id")
           .agg(F.sum("activity_distance").alias("distance"))
           .filter(F.col("distance").isNotNull()))
    w = Window.partitionBy("month", "activity_type").orderBy(F.col("distance").desc())
    return (per.withColumn("rank", F.rank().over(w))
            .filter(F.col("rank") <= podium)
            .select("month", "activity_type", F.col("rank").cast("int").alias("rank"),
                    "athlete_id", "distance"))


def training_streaks(store: DataFrame) -> DataFrame:
    """Longest run of consecutive active days per athlete (gaps and islands)."""
    days = _dated(store).select("athlete_id", "activity_date").distinct()
    w = Window.partitionBy("athlete_id").orderBy("activity_date")
    islands = (days
               .withColumn("island", F.date_sub("activity_date",
                                                F.row_number().over(w).cast("int")))
               .groupBy("athlete_id", "island")
               .agg(F.count(F.lit(1)).alias("length"),
                    F.min("activity_date").alias("start")))
    best = F.min(F.struct((-F.col("length")).alias("neg_length"), F.col("start")))
    return (islands.groupBy("athlete_id")
            .agg(F.sum("length").alias("active_days"), best.alias("b"))
            .select("athlete_id", F.col("active_days").cast("bigint").alias("active_days"),
                    (-F.col("b.neg_length")).cast("int").alias("longest_streak_days"),
                    F.col("b.start").alias("streak_start")))


def daily_athlete_totals(store: DataFrame) -> DataFrame:
    return (_dated(store).groupBy("athlete_id", "activity_date")
            .agg(F.coalesce(F.sum("activity_distance"), F.lit(0.0)).alias("day_distance"),
                 F.count(F.lit(1)).alias("day_activities")))


def rolling_7day_distance(store: DataFrame) -> DataFrame:
    days = daily_athlete_totals(store).withColumn(
        "day_number", F.unix_date("activity_date").cast("bigint"))
    w = Window.partitionBy("athlete_id").orderBy("day_number").rangeBetween(-6, 0)
    return days.select(
        "athlete_id", "activity_date", "day_distance",
        F.sum("day_distance").over(w).alias("distance_7d"),
        F.sum("day_activities").over(w).cast("bigint").alias("activities_7d"))


def monthly_cohort_retention(store: DataFrame) -> DataFrame:
    active = (distinct_rows(store)
              .filter(F.col("activity_timestamp").isNotNull())
              .select("athlete_id", local_month("activity_timestamp").alias("month"))
              .distinct())
    cohorts = active.groupBy("athlete_id").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (active.join(cohorts, "athlete_id")
            .groupBy("cohort", "month")
            .agg(F.count(F.lit(1)).alias("active_athletes"))
            .join(sizes, "cohort")
            .select("cohort", "month",
                    (month_index("month") - month_index("cohort")).cast("int")
                    .alias("months_since"),
                    "cohort_size", "active_athletes"))


def daily_active_athletes(store: DataFrame) -> DataFrame:
    return (_dated(store).groupBy("activity_date")
            .agg(F.countDistinct("athlete_id").alias("athletes"),
                 F.count(F.lit(1)).alias("activities")))


def distance_histogram_by_type(store: DataFrame, bin_m: float = 1000.0) -> DataFrame:
    d = F.col("activity_distance")
    return (distinct_rows(store)
            .filter(d.isNotNull() & (d >= 0) & ~F.isnan(d))
            .groupBy("activity_type", F.floor(d / F.lit(bin_m)).cast("bigint").alias("bin_km"))
            .agg(F.count(F.lit(1)).alias("activities")))


def start_location_grid(store: DataFrame) -> DataFrame:
    lat, lon = F.col("activity_begin_latitude"), F.col("activity_begin_longitude")
    return (distinct_rows(store)
            .filter(lat.isNotNull() & lon.isNotNull())
            .groupBy(grid_cell(lat).alias("cell_lat"), grid_cell(lon).alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("activities"),
                 F.countDistinct("athlete_id").alias("athletes")))


def round_trip_activities(store: DataFrame, within_m: float = 200.0) -> DataFrame:
    cols = ["activity_begin_latitude", "activity_begin_longitude",
            "activity_end_latitude", "activity_end_longitude"]
    present = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        present = present & F.col(c).isNotNull()
    return (distinct_rows(store).filter(present)
            .withColumn("gap_m", haversine_m(*[F.col(c) for c in cols]))
            .filter(F.col("gap_m") < within_m)
            .select("activity_id", "athlete_id", "activity_type", "gap_m"))


# Plausibility rules: name and condition. A NULL operand never triggers a rule.
def _quality_rules():
    c = F.col
    coords = ["activity_begin_latitude", "activity_begin_longitude",
              "activity_end_latitude", "activity_end_longitude"]
    nulls = sum(F.when(c(x).isNull(), 1).otherwise(0) for x in coords)
    lat_bad = (F.abs(c("activity_begin_latitude")) > 90) | (F.abs(c("activity_end_latitude")) > 90)
    lon_bad = (F.abs(c("activity_begin_longitude")) > 180) | \
        (F.abs(c("activity_end_longitude")) > 180)
    return [
        ("bad_timestamp", ~valid_local_timestamp("activity_timestamp")),
        ("coordinates_out_of_range", F.coalesce(lat_bad, F.lit(False))
         | F.coalesce(lon_bad, F.lit(False))),
        ("implausible_max_speed", c("activity_max_speed") > 100),
        ("low_above_high", c("activity_elevation_low") > c("activity_elevation_high")),
        ("max_below_avg", c("activity_max_speed") < c("activity_avg_speed")),
        ("negative_distance", c("activity_distance") < 0),
        ("partial_coordinates", (nulls > 0) & (nulls < 4)),
        ("zero_duration", c("activity_duration_seconds") <= 0),
    ]


def activity_data_quality_flags(store: DataFrame) -> DataFrame:
    flags = F.array_sort(F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                  for name, cond in _quality_rules()]),
        lambda x: x.isNotNull()))
    return (distinct_rows(store)
            .select("activity_id", "athlete_id", flags.alias("flags"))
            .filter(F.size("flags") > 0))


def activity_type_mix(store: DataFrame) -> DataFrame:
    counts = (distinct_rows(store).groupBy("athlete_id", "activity_type")
              .agg(F.count(F.lit(1)).alias("activities")))
    w = Window.partitionBy("athlete_id")
    return counts.withColumn("share", F.col("activities") / F.sum("activities").over(w))
