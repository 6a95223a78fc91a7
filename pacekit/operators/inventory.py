"""Key and value-type inventories of activity records, to spot API schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekit.functions.json import STRICT_JSON, json_type, object_keys
from pacekit.operators.extract import ACTIVITY_KEYS, activity_pages, page_records


def record_entries(responses: DataFrame) -> DataFrame:
    """One row per (distinct page record, top-level key): its JSON type.

    Records that are not JSON objects contribute nothing. De-duplication of
    re-landed pages happens here, on the narrow per-key rows.
    """
    records = page_records(activity_pages(responses)).filter(object_keys("record").isNotNull())
    entries = records.select(
        "response_id", "position",
        F.explode(F.from_json("record", "map<string,variant>", STRICT_JSON))
        .alias("key_name", "value"))
    return (entries.select("response_id", "position", "key_name",
                           json_type("value").alias("json_type"))
            .dropDuplicates(["response_id", "position", "key_name"]))


def unknown_field_inventory(responses: DataFrame) -> DataFrame:
    used = F.col("key_name").isin(*ACTIVITY_KEYS)
    return (record_entries(responses).groupBy("key_name")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("json_type") == "null", 1)).alias("null_records"))
            .withColumn("used", used))


def json_type_profile(responses: DataFrame) -> DataFrame:
    return (record_entries(responses).groupBy("key_name", "json_type")
            .agg(F.count(F.lit(1)).alias("records")))
