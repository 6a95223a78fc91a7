"""Calling the activity API for many accounts: planned requests -> landed responses.

A transport is a picklable callable that receives one request as a dict (every column
of the request row; integers stay integers, NULL is None) and the number of the call,
and returns ``(status, body, elapsed_ms)``; a raised exception counts as a transport
failure. It brings its own authentication, so tokens never enter a DataFrame.

``fetch_in_windows`` is the job to run against a live API. It lands the answers of one
window of calls after another, and the landed table alone says which requests are still
due. A stopped job therefore goes on where it stopped. All tasks share one budget: a
window never holds more calls than the API allows. ``fetch_responses`` calls once through
a list of requests and leaves landing to the caller.

Calls are spread over ``partitions`` tasks by request, so one busy account is spread out
too, and no more than ``partitions`` connections are open at a time. Each call becomes one
row with a deterministic response_id, so a task that runs again lands the same ids.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from time import monotonic, sleep

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from pacekit.schemas import API_RESPONSES
from pacekit.session import new_work_dir

log = logging.getLogger("pacekit.api")

# Answers that leave a task's memory together; bodies can be large.
LANDED_TOGETHER = 64


class StopFetching(Exception):
    """Raised by a transport to end a request's attempts without landing a row."""


@dataclass(frozen=True)
class RateLimit:
    """What the API allows: so many calls in any period of so many seconds."""

    calls: int
    seconds: float


def retryable(status: int | None) -> bool:
    """Whether a request may be called again: no answer, too many requests, or a server error."""
    return status is None or status == 429 or 500 <= status <= 599


def _retryable(status: Column) -> Column:
    return status.isNull() | (status == 429) | status.between(500, 599)


def response_id_for(request_id: int, attempt: int) -> int:
    """Deterministic key of an attempt: request_id * 10 + attempt."""
    return request_id * 10 + attempt


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _call(transport: Callable, request: dict, attempt: int) -> dict:
    """One call as a landed row. It is fetched when the answer is there, and landed after that."""
    started = monotonic()
    try:
        status, body, elapsed = transport(request, attempt)
    except StopFetching:
        raise
    except Exception:
        status, body, elapsed = None, None, int((monotonic() - started) * 1000)
    return {"response_id": response_id_for(request["request_id"], attempt), "request_id": request["request_id"],
            "run_id": request["run_id"], "account_id": request["account_id"], "endpoint": request["endpoint"],
            "page": request.get("page"), "attempt": attempt, "status": status, "body": body,
            "fetched_at": _now(), "landed_at": None, "elapsed_ms": elapsed}


def _landed(answers: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(API_RESPONSES)
    while some := list(islice(answers, LANDED_TOGETHER)):
        landed_at = _now()
        yield pa.RecordBatch.from_pylist([answer | {"landed_at": landed_at} for answer in some], schema)


def _requests(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (request for batch in batches for request in batch.to_pylist())


def _caller(transport: Callable, max_attempts: int, interval: float, backoff_seconds: float):
    """Calls a task's requests one after another, each until it is answered or given up."""
    def answers(batches):
        last_call = -interval
        for request in _requests(batches):
            for attempt in range(1, max_attempts + 1):
                sleep(max(0.0, last_call + interval - monotonic()))
                last_call = monotonic()
                try:
                    answer = _call(transport, request, attempt)
                except StopFetching:
                    break
                yield answer
                if not retryable(answer["status"]):
                    break
                if attempt < max_attempts:
                    sleep(backoff_seconds * 2 ** (attempt - 1))
    return lambda batches: _landed(answers(batches))


def fetch_responses(requests: DataFrame, transport: Callable, partitions: int = 8,
                    max_attempts: int = 3, calls_per_second: float = 0.0,
                    backoff_seconds: float = 0.0) -> DataFrame:
    """Call the API for every request row; one row per attempt.

    ``calls_per_second`` paces each task (0: no pacing); with ``partitions``
    tasks the whole job stays under ``partitions * calls_per_second``. Write the
    result before using it: Spark may run a task again, which repeats its calls.
    """
    interval = 1.0 / calls_per_second if calls_per_second > 0 else 0.0
    return (requests.repartition(partitions, "request_id")
            .mapInArrow(_caller(transport, max_attempts, interval, backoff_seconds), API_RESPONSES))


# ---------------------------------------------------------------- landing in windows

def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    """The landed answers, none if the folder is missing."""
    try:
        return spark.read.schema(API_RESPONSES).parquet(landing)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], API_RESPONSES)


def due_requests(requests: DataFrame, landed: DataFrame, max_calls: int = 3) -> DataFrame:
    """(request_id, attempt): requests without a final answer, and the number of their next call."""
    last = (landed.groupBy("request_id").agg(F.max(F.struct("attempt", "status")).alias("last")))
    attempt = F.coalesce(F.col("last.attempt"), F.lit(0)) + 1
    open_ = F.col("last").isNull() | _retryable(F.col("last.status"))
    return (requests.select("request_id").join(last, "request_id", "left")
            .filter(open_ & (attempt <= max_calls)).select("request_id", attempt.alias("attempt")))


def _call_once(transport: Callable):
    def answers(batches):
        for request in _requests(batches):
            attempt = request.pop("attempt")
            try:
                yield _call(transport, request, attempt)
            except StopFetching:
                yield _call(_no_answer, request, attempt)
    return lambda batches: _landed(answers(batches))


def _no_answer(request: dict, attempt: int):
    return None, None, 0


def fetch_in_windows(requests: DataFrame, transport: Callable, landing: str, limit: RateLimit,
                     partitions: int = 8, max_calls: int = 3) -> DataFrame:
    """Call the API until every request has a final answer or ``max_calls`` calls; return all landed answers.

    Each window takes the due requests with the fewest calls, at most ``limit.calls``,
    and lands their answers before the next window is planned. ``limit.seconds`` pass
    between two windows, so no period of that length sees more calls than allowed, and
    a request that was turned away isn't called again at once. Start a stopped job again
    with the same folder: landed answers are kept and only the window that was under way
    is called again.

    ``requests`` is worked out once and kept in the shared work folder. A window only picks
    its own rows there, so further windows don't shuffle all requests again.
    """
    spark = requests.sparkSession
    planned = f"{new_work_dir(spark, 'requests')}/planned"
    requests.write.parquet(planned)
    requests = spark.read.schema(requests.schema).parquet(planned)
    while True:
        due = (due_requests(requests, read_landing(spark, landing), max_calls)
               .orderBy("attempt", "request_id").limit(limit.calls))
        window = Observation()
        (requests.join(F.broadcast(due), "request_id").repartition(partitions, "request_id")
         .mapInArrow(_call_once(transport), API_RESPONSES)
         .observe(window, F.count(F.lit(1)).alias("calls"))
         .write.mode("append").parquet(landing))
        calls = window.get["calls"]
        if calls == 0:
            return read_landing(spark, landing)
        log.info("landed the answers to %d calls", calls)
        sleep(limit.seconds)
