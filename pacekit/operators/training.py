"""Training time and load: recordings merged into sessions, and fitness from day to day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacekit.functions.dates import EPOCH, local_date, valid_local_timestamp

# Time constants of the load model, in days.
FITNESS_DAYS = 42
FATIGUE_DAYS = 7
# Days that are summed up at once. Powers of the decay stay within a double for so many
# days, and after LASTING_SPANS of them nothing of an old load is left in one.
SPAN_DAYS = 1000
LASTING_SPANS = 32


# ---------------------------------------------------------------- sessions

def _union_of_intervals(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Merge intervals of a key that overlap by more than an instant, adding up what they hold."""
    earlier = Window.partitionBy(*keys).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*keys).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    latest_end = F.max("end").over(earlier)
    opens = F.when(latest_end.isNull() | (F.col("start") >= latest_end), F.col("start"))
    return (rows.withColumn("opens", opens).withColumn("session", F.max("opens").over(so_far))
            .groupBy(*keys, "session")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("recordings").alias("recordings"),
                 F.sum("seconds").alias("seconds"))
            .drop("session"))


def merge_recordings(activities: DataFrame) -> DataFrame:
    """Sessions of every athlete: recordings that overlap, directly or through others, as one.

    Recordings are merged per athlete and day of start first. What is left of a day are
    intervals that don't overlap, so an athlete has no more of them than days have seconds,
    however many recordings there were; these are merged across days. Repeated rows count
    once. Rows without a valid start or a duration above 0 are left out.
    """
    start = F.timestamp_diff("SECOND", F.lit(EPOCH).cast("timestamp_ntz"),
                             F.substring("activity_timestamp", 1, 19).try_cast("timestamp_ntz"))
    recordings = (activities.distinct()
                  .filter(valid_local_timestamp("activity_timestamp") & (F.col("activity_duration_seconds") > 0))
                  .select("athlete_id", F.substring("activity_timestamp", 1, 10).alias("day"), start.alias("start"),
                          (start + F.col("activity_duration_seconds")).alias("end"),
                          F.lit(1).cast("bigint").alias("recordings"), F.col("activity_duration_seconds").alias("seconds")))
    sessions = _union_of_intervals(_union_of_intervals(recordings, ["athlete_id", "day"]).drop("day"), ["athlete_id"])

    def moment(seconds):
        return F.timestamp_add("SECOND", F.col(seconds), F.lit(EPOCH).cast("timestamp_ntz"))

    return sessions.select("athlete_id", moment("start").alias("session_start"), moment("end").alias("session_end"),
                           "recordings", F.col("seconds").alias("recorded_seconds"),
                           (F.col("end") - F.col("start")).alias("session_seconds"))


# ---------------------------------------------------------------- load

def _decay(days: int, elapsed) -> Column:
    """What is left of a value after so many days."""
    return F.pow(F.lit(1 - 1 / days), elapsed)


def _with_trend(daily: DataFrame, days: int, name: str) -> DataFrame:
    """Add the exponentially weighted load: each day moves it by 1/days of the way to the day's load.

    On day t it is the sum of load / days * decay ^ (t - day) over the athlete's days up to t.
    A span of days is summed relative to its own first day; what earlier spans left over is
    added, decayed by the days since.
    """
    day = F.pmod("day", F.lit(SPAN_DAYS))
    share = F.col("load_hours") / days
    within = Window.partitionBy("athlete_id", "span").orderBy("day")
    own = _decay(days, day) * F.sum(share * _decay(days, -day)).over(within)

    left = (daily.groupBy("athlete_id", "span")
            .agg(F.sum(share * _decay(days, SPAN_DAYS - 1 - day)).alias("at_end")))
    before = Window.partitionBy("athlete_id").orderBy("span").rangeBetween(-LASTING_SPANS, -1)
    carried = F.aggregate(
        F.collect_list(F.struct("span", "at_end")).over(before), F.lit(0.0),
        lambda total, old: total + old["at_end"] * _decay(days, SPAN_DAYS * (F.col("span") - old["span"] - 1)))
    carried = left.select("athlete_id", "span", carried.alias("carried"))
    return (daily.withColumn("own", own).join(carried, ["athlete_id", "span"])
            .withColumn(name, F.col("own") + F.col("carried") * _decay(days, day + 1)).drop("own", "carried"))


def load_trend(activities: DataFrame) -> DataFrame:
    """Load, fitness and fatigue of every athlete on every day with an activity.

    The load is the hours recorded on the day. Rest days have no row: they only lower both
    values, by the decay to the power of their number. Repeated rows count once; rows
    without a valid date are left out.
    """
    daily = (activities.distinct().withColumn("activity_date", local_date("activity_timestamp"))
             .filter(F.col("activity_date").isNotNull() & F.col("athlete_id").isNotNull())
             .groupBy("athlete_id", "activity_date")
             .agg((F.coalesce(F.sum("activity_duration_seconds"), F.lit(0)) / 3600).alias("load_hours"))
             .withColumn("day", F.unix_date("activity_date").cast("bigint"))
             .withColumn("span", F.floor(F.col("day") / SPAN_DAYS)))
    trend = _with_trend(_with_trend(daily, FITNESS_DAYS, "fitness"), FATIGUE_DAYS, "fatigue")
    return trend.select("athlete_id", "activity_date", "load_hours", "fitness", "fatigue")
