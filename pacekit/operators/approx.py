"""Approximate aggregates: distinct counts, quantiles, heavy hitters and samples.

All run as a single aggregation with map-side partial results (HyperLogLog++
registers, quantile sketches), so their shuffle size is independent of the row
count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekit.operators.reports import distinct_rows

# Relative standard deviation of the HyperLogLog++ estimate; 5 sigma stays
# inside a 5% error budget.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_distinct_athletes_by_type(store: DataFrame) -> DataFrame:
    return (distinct_rows(store).groupBy("activity_type")
            .agg(F.count(F.lit(1)).alias("activities"),
                 F.approx_count_distinct("athlete_id", DISTINCT_RSD).alias("athletes")))


def approx_speed_quantiles_by_type(store: DataFrame) -> DataFrame:
    v = F.col("activity_avg_speed")
    q = F.percentile_approx(v, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (distinct_rows(store)
            .filter(F.col("activity_type").isNotNull() & v.isNotNull() & ~F.isnan(v))
            .groupBy("activity_type")
            .agg(F.count(F.lit(1)).alias("activities"), q.alias("q"))
            .select("activity_type", "activities",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_fetch_latency_quantiles(responses: DataFrame) -> DataFrame:
    v = F.col("elapsed_ms")
    q = F.percentile_approx(v, [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (responses.select("response_id", "endpoint", "status", "elapsed_ms")
            .dropDuplicates(["response_id"])
            .filter(v.isNotNull())
            .groupBy("endpoint", "status")
            .agg(F.count(F.lit(1)).alias("responses"), q.alias("q"))
            .select("endpoint", "status", "responses",
                    F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p95"),
                    F.col("q")[2].cast("int").alias("p99")))


def heavy_hitter_accounts(responses: DataFrame, support: float = 0.01,
                          slack: float = 0.005) -> DataFrame:
    """Accounts with more than ``support`` x N responses.

    Counts are exact (a grouped count combined map-side, one row per account
    per partition); accounts are kept above the midpoint between the reporting
    floor (``slack`` x N) and the guaranteed support, so both bounds hold.
    """
    distinct = responses.select("response_id", "account_id").dropDuplicates(["response_id"])
    counts = distinct.groupBy("account_id").agg(F.count(F.lit(1)).alias("responses"))
    cut = (support + slack) / 2.0
    # The total comes from the same per-account counts, so the exchange is reused.
    total = counts.select(F.sum("responses")).scalar()
    return counts.filter(F.col("responses") > total * F.lit(cut))


def sample_by_type(store: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A Bernoulli sample of distinct rows, the same rate in every type.

    A row is kept when a seeded 64-bit hash of its full contents falls below
    the fraction, so the sample is reproducible under any partitioning and
    needs no shuffle beyond the de-duplication.
    """
    rows = distinct_rows(store)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in rows.columns])
    buckets = 1_000_000
    keep = F.pmod(h, F.lit(buckets)) < F.lit(int(round(fraction * buckets)))
    return rows.filter(keep).select("activity_id", "athlete_id", "activity_type")
