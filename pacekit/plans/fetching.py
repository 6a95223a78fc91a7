"""From planned requests to refreshed tables in one job: call the API, land, parse, publish."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekit.plans import refresh
from pacekit.sources.api import RateLimit, fetch_in_windows


def fetch_and_refresh(requests: DataFrame, transport: Callable, folder: str, limit: RateLimit,
                      on_invalid: str = "fail", allow_partial: bool = False,
                      partitions: int = 8, max_calls: int = 3) -> DataFrame:
    """Fetch every request, land the answers and refresh the activities and athletes tables from them.

    Everything lies under ``folder``: the ``landing`` table and the refreshed tables with
    their side tables. Each answer is landed before any is parsed, so a job that stopped,
    or that refused invalid records, starts again with what it has: it calls only
    requests that are still due. Running a finished job again calls nothing and publishes
    the same tables.

    Returns (request_id, calls, final_status, published_rows): the calls made for each
    request, the last one's status, and the rows its answers gave to the two tables.
    """
    landed = fetch_in_windows(requests, transport, os.path.join(folder, "landing"), limit,
                              partitions=partitions, max_calls=max_calls)
    refresh.refresh(landed, folder, on_invalid=on_invalid, allow_partial=allow_partial)
    return request_results(requests, landed, folder)


def request_results(requests: DataFrame, landed: DataFrame, folder: str) -> DataFrame:
    """What became of each request: calls, last status, and published rows of its answers."""
    calls = landed.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("calls"), F.max(F.struct("attempt", "status")).alias("last"))
    origins = [refresh.published_table(requests.sparkSession, folder, name, with_origin=True)
               .select(F.col("source_response_id").cast("bigint").alias("response_id"))
               for name in ("activities", "athletes")]
    published = (origins[0].unionByName(origins[1]).groupBy("response_id").agg(F.count(F.lit(1)).alias("rows"))
                 .join(landed.select("response_id", "request_id"), "response_id")
                 .groupBy("request_id").agg(F.sum("rows").alias("rows")))
    return (requests.select("request_id").join(calls, "request_id", "left").join(published, "request_id", "left")
            .select("request_id", F.coalesce("calls", F.lit(0)).alias("calls"), F.col("last.status").alias("final_status"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("published_rows")))
