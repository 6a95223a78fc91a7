"""Structured Streaming jobs over the landing table.

The landing folder is read as a file stream with the declared schema. Every
job keeps its progress (and its state, such as the set of response_ids seen)
in a checkpoint folder, so a stopped job restarts where it stopped. Sinks are
written either by the exactly-once Parquet file sink or by ``foreachBatch``
writing each micro-batch to its own ``batch_id`` folder with overwrite, so a
re-run batch replaces its own output instead of duplicating it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pacekit.functions.dates import instant_wall_clock, wall_clock_instant
from pacekit.operators import extract
from pacekit.schemas import ACTIVITY_COLUMNS, API_RESPONSES


def read_landing_stream(spark: SparkSession, folder: str,
                        files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of response rows (declared schema)."""
    reader = spark.readStream.schema(API_RESPONSES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _triggered(writer, trigger: dict | None):
    """Apply a trigger: ``None`` drains what has landed and stops (``availableNow``);
    e.g. ``{"processingTime": "1 minute"}`` keeps the job running."""
    return writer.trigger(**(trigger or {"availableNow": True}))


def _batch_dir(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def start_activity_ingest(stream: DataFrame, sink: str, quarantine: str,
                          checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Flatten activities continuously; invalid records go to the quarantine sink.

    A response that lands twice is dropped by the streaming de-duplication on
    response_id, whose state is kept in the checkpoint.
    """
    unique = stream.dropDuplicates(["response_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = extract.check_activity_records(
            extract.parse_page_records(extract.activity_pages(batch)))
        rows.persist()
        try:
            (rows.filter(F.size("problems") == 0)
             .select(*ACTIVITY_COLUMNS, "response_id",
                     F.col("position").cast("int").alias("position"), "fetched_at")
             .write.mode("overwrite").parquet(_batch_dir(sink, batch_id)))
            (rows.filter(F.size("problems") > 0)
             .select("response_id", F.lit("activities").alias("endpoint"),
                     F.col("position").cast("int").alias("position"), "record_id",
                     F.explode("problems").alias("problem"))
             .write.mode("overwrite").parquet(_batch_dir(quarantine, batch_id)))
        finally:
            rows.unpersist()

    writer = (unique.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return _triggered(writer, trigger).start()


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """Everything a ``foreachBatch`` sink has written (without the batch column)."""
    if not os.path.exists(root) and "://" not in root:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(root).drop("batch_id")


def start_response_dedup(stream: DataFrame, sink: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Append each response_id once to a Parquet sink (exactly-once file sink)."""
    writer = (stream.dropDuplicates(["response_id"]).writeStream
              .format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint)
              .outputMode("append"))
    return _triggered(writer, trigger).start()


def start_status_windows(stream: DataFrame, sink: str, checkpoint: str,
                         lateness: str = "4 days",
                         trigger: dict | None = None) -> StreamingQuery:
    """Hourly response counts by status, by event time (fetched_at).

    Rows landing up to ``lateness`` after their fetch still count; a response
    landing twice counts once (de-duplicated within the watermark). Updated
    window counts are written per micro-batch; the latest batch holds the
    current count of a window.
    """
    # Watermarks need an instant; fetched_at is UTC wall-clock time.
    timed = stream.withColumn("event_time", wall_clock_instant("fetched_at"))
    counts = (timed.withWatermark("event_time", lateness)
              .dropDuplicatesWithinWatermark(["response_id"])
              .groupBy(F.window("event_time", "1 hour").alias("w"), "status")
              .agg(F.count(F.lit(1)).alias("responses")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.select(instant_wall_clock(F.col("w.start")).alias("window_start"), "status",
                      "responses")
         .write.mode("overwrite").parquet(_batch_dir(sink, batch_id)))

    writer = (counts.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint)
              .outputMode("update"))
    return _triggered(writer, trigger).start()


def current_window_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The latest count of every (window_start, status) written by the window job."""
    updates = spark.read.parquet(sink)
    newest = F.max(F.struct("batch_id", "responses"))
    return (updates.groupBy("window_start", "status").agg(newest.alias("v"))
            .select("window_start", "status", F.col("v.responses").cast("bigint")
                    .alias("responses")))
