"""Repair invalid activity records whose faults lose nothing.

Indoor activities come without position and elevation, and some clients write distance
and time as text. Such a record is repaired, and recovered if nothing else is wrong with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekit.operators import extract
from pacekit.schemas import ACTIVITY_COLUMNS

KILOMETRES = r"\A([0-9]+(?:\.[0-9]+)?) km\z"
CLOCK = r"\A([0-9]+):([0-5][0-9]):([0-5][0-9])\z"

# Problems that an absent value explains.
HARMLESS = (["missing:elev_high", "missing:elev_low"]
            + [f"{fault}:{key}" for key in extract.LATLNG_KEYS for fault in ("missing", "null", "short")])


def kilometres_as_metres(text: Column) -> Column:
    """'12.3 km' as 12300.0; NULL for any other text."""
    return F.when(text.rlike(KILOMETRES), F.regexp_extract(text, KILOMETRES, 1).try_cast("double") * 1000)


def clock_as_seconds(text: Column) -> Column:
    """'1:02:03' as 3723; NULL for any other text, or hours beyond any number."""
    hours, minutes, seconds = [F.regexp_extract(text, CLOCK, n).try_cast("bigint") for n in (1, 2, 3)]
    return F.when(text.rlike(CLOCK), F.try_add(F.try_multiply(hours, F.lit(3600)), minutes * 60 + seconds))


def recover_records(responses: DataFrame) -> DataFrame:
    """Invalid records that repairs make valid: flat activity rows with their origin and ``repairs``.

    ``repairs`` names the repaired keys in ascending order. Every element of every
    distinct page is judged by itself.
    """
    def text_of(key):
        return F.when(F.col(f"_t_{key}") == "string", F.try_variant_get(F.col("_f")[key], "$", "string"))

    parsed = (extract.parse_page_records(extract.activity_pages(responses))
              .withColumn("distance_text", text_of("distance"))
              .withColumn("time_text", text_of("elapsed_time")))
    invalid = (extract.check_activity_records(parsed).filter(F.size("problems") > 0)
               .withColumn("metres", kilometres_as_metres(F.col("distance_text")))
               .withColumn("seconds", clock_as_seconds(F.col("time_text"))))
    repairable = F.array_compact(F.concat(
        F.array(*[F.lit(problem) for problem in HARMLESS]),
        F.array(F.when(F.col("metres").isNotNull(), F.lit("type:distance")),
                F.when(F.col("seconds").isNotNull(), F.lit("type:elapsed_time")))))
    keys = F.transform("problems", lambda problem: F.substring_index(problem, ":", -1))
    return (invalid.filter(F.size(F.array_except("problems", repairable)) == 0)
            .withColumn("activity_distance", F.coalesce("activity_distance", "metres"))
            .withColumn("activity_duration_seconds", F.coalesce("activity_duration_seconds", "seconds"))
            .select(*ACTIVITY_COLUMNS, "account_id", "response_id", "position",
                    F.array_sort(F.array_distinct(keys)).alias("repairs"))
            .dropDuplicates(["response_id", "position"]))
