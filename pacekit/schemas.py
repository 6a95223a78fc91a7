"""Declared schemas of the landed and published tables, and of the flat outputs."""

from __future__ import annotations

from pyspark.sql import types as T

ACCOUNTS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("athlete_id", T.LongType()),
    T.StructField("connected_at", T.TimestampNTZType()),
    T.StructField("token_expires_at", T.LongType()),
    T.StructField("scopes", T.StringType()),
    T.StructField("deauthorized_at", T.TimestampNTZType()),
    T.StructField("client_label", T.StringType()),
])

FETCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("per_page", T.IntegerType()),
    T.StructField("after_epoch", T.LongType()),
    T.StructField("planned_at", T.TimestampNTZType()),
])

API_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("elapsed_ms", T.IntegerType()),
])

# The 15 columns of a flat activity row, in table order.
ACTIVITY_FIELDS = [
    ("activity_id", T.LongType()),
    ("activity_name", T.StringType()),
    ("athlete_id", T.LongType()),
    ("activity_type", T.StringType()),
    ("activity_timestamp", T.StringType()),
    ("activity_distance", T.DoubleType()),
    ("activity_duration_seconds", T.LongType()),
    ("activity_elevation_high", T.DoubleType()),
    ("activity_elevation_low", T.DoubleType()),
    ("activity_avg_speed", T.DoubleType()),
    ("activity_max_speed", T.DoubleType()),
    ("activity_begin_latitude", T.DoubleType()),
    ("activity_begin_longitude", T.DoubleType()),
    ("activity_end_latitude", T.DoubleType()),
    ("activity_end_longitude", T.DoubleType()),
]
ACTIVITY_COLUMNS = [name for name, _ in ACTIVITY_FIELDS]

ACTIVITY_STORE = T.StructType(
    [T.StructField(n, t) for n, t in ACTIVITY_FIELDS]
    + [T.StructField("loaded_at", T.TimestampNTZType())]
)

ATHLETE_COLUMNS = ["athlete_id", "athlete_full_name"]

ATHLETE_STORE = T.StructType([
    T.StructField("athlete_id", T.LongType()),
    T.StructField("athlete_full_name", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

DECLARED = {
    "athlete_store": ATHLETE_STORE,
    "sync_responses": API_RESPONSES,
    "accounts": ACCOUNTS,
    "fetch_requests": FETCH_REQUESTS,
    "api_responses": API_RESPONSES,
    "activity_store": ACTIVITY_STORE,
}
