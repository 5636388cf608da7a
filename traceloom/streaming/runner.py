"""Run a streaming query until its input is exhausted."""

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from traceloom.scaling.scratch import scratch_scope
from traceloom.sources.tables import KeyedTable
from traceloom.sources.topics import open_topic

_POLL_SECONDS = 1


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming job.

    By default the job processes all available data and stops. With `idle_seconds` it keeps running
    until no data has arrived for that long, which may be infinite. `batch_limit` is the maximum
    number of files or offsets per micro-batch.
    """

    idle_seconds: float | None = None
    batch_limit: int | None = None


def read_records(
    spark: SparkSession, source: str, pace: Pace, binary: bool = False
) -> DataFrame:
    """Read the `source` topic as a streaming DataFrame."""
    return open_topic(spark, source, binary).read_stream(pace.batch_limit)


def run_writer(
    writer: DataStreamWriter,
    checkpoint: str,
    pace: Pace,
    on_idle: Callable[[], None] = lambda: None,
) -> None:
    """Run a query from its checkpoint. On return, every started batch is complete.

    If `pace.idle_seconds` is set, `on_idle` is called every second while the source has no new data.
    """
    writer = writer.option("checkpointLocation", f"{checkpoint}/query")
    if pace.idle_seconds is not None:
        _await_idle_timeout(writer.start(), pace.idle_seconds, on_idle)
    # Stopping can interrupt a batch that has just started; this `availableNow` run completes it.
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    pace: Pace,
) -> None:
    """Call `handler(batch_df, batch_id)` on each micro-batch, then clean up its scratch tables."""
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            handler(batch_df, batch_id)

    run_writer(stream.writeStream.foreachBatch(process_batch), checkpoint, pace)


def run_aggregation(
    stream: DataFrame, table: KeyedTable, checkpoint: str, pace: Pace
) -> None:
    """Upsert the rows of a stateful aggregation whenever they change."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.changes.has(batch_id):
            # Spark only commits its state if the batch is evaluated, even for a replayed batch.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id)

    run_writer(
        stream.writeStream.outputMode("update").foreachBatch(upsert_batch),
        checkpoint,
        pace,
    )


def _await_idle_timeout(
    query: StreamingQuery, idle_seconds: float, on_idle: Callable[[], None]
) -> None:
    """Wait until the query has been idle for `idle_seconds`, then stop it."""
    last_next_batch_id = None
    last_active_at = time.monotonic()
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            progress = query.lastProgress
            next_batch_id = progress and (
                progress.batchId + bool(progress.numInputRows)
            )
            if (
                progress is None
                or next_batch_id != last_next_batch_id
                or query.status["isDataAvailable"]
            ):
                last_next_batch_id, last_active_at = next_batch_id, time.monotonic()
            elif time.monotonic() - last_active_at >= idle_seconds:
                break
            else:
                on_idle()
    finally:
        query.stop()
