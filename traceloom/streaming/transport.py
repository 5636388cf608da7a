"""Streaming jobs that copy, clean and compact records without running process mining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traceloom.functions.text import non_empty, safe_file_name
from traceloom.functions.times import HOUR_MS
from traceloom.functions.wire import LOG_KEYED
from traceloom.jobs.screening import validate_records
from traceloom.operators.records import (
    RECORD_ID,
    arrival_order_struct,
    get_latest_per_key,
)
from traceloom.scaling.scratch import materialize
from traceloom.sources.files import MAX_NAME_LENGTH, FileFolder
from traceloom.sources.tables import BatchTable, KeyedTable
from traceloom.sources.topics import open_topic
from traceloom.streaming.linking import link, release_due_events
from traceloom.streaming.progress import Step, run_steps
from traceloom.streaming.runner import (
    Pace,
    read_records,
    run_aggregation,
    run_batches,
    run_writer,
)
from traceloom.streaming.waiting import PendingRowBuffer, read_candidate_events


def relay_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    binary: bool = False,
    pace: Pace = Pace(),
) -> None:
    """Copy the keys and values of one topic to another, unchanged.

    A Parquet target gets only these two columns, with no offsets or arrival times.
    """
    records_df = read_records(spark, source, pace, binary)
    run_writer(
        open_topic(spark, target, binary).stream_writer(records_df), checkpoint, pace
    )


def ingest_log_records(
    spark: SparkSession,
    source: str,
    events: str,
    quarantine: str,
    checkpoint: str,
    strict: bool = False,
    pace: Pace = Pace(),
) -> None:
    """Parse a log-keyed feed into the `events` table, writing malformed records to `quarantine`."""
    events_table = BatchTable(spark, events)

    def process_batch(records_df: DataFrame, batch_id: int) -> None:
        events_table.append(
            validate_records(records_df, LOG_KEYED, quarantine, strict, batch_id),
            batch_id,
        )

    run_batches(read_records(spark, source, pace), process_batch, checkpoint, pace)


def drop_resends_stream(
    spark: SparkSession,
    source: str,
    events: str,
    checkpoint: str,
    within_ms: int = HOUR_MS,
    pace: Pace = Pace(),
) -> None:
    """Deduplicate resent events in a log-keyed feed and upsert the result into the `events` table.

    A record is a duplicate if the previous occurrence of the same event, whether retained or
    dropped, arrived at most `within_ms` earlier. The table is keyed by record ID, so a record can
    be retracted if an earlier occurrence is processed later and makes it a duplicate.
    """
    events_table = KeyedTable(spark, events, RECORD_ID)
    buffer = PendingRowBuffer(spark, f"{checkpoint}/events", index="arrival_ms")
    dedup_keys = ["log_id", "case_id", "event_ms", "activity"]
    is_duplicate = F.expr(
        f"previous IS NOT NULL AND arrival_ms - previous <= {within_ms}"
    )

    def process_step(step: Step) -> int | None:
        new_df = release_due_events(buffer, step)
        ranges_df = new_df.selectExpr(
            "log_id", f"arrival_ms - {within_ms}", f"arrival_ms + {within_ms}"
        )
        candidates_df = read_candidate_events(buffer.table, step.number, ranges_df)
        prior_df = candidates_df.filter(f"is_due AND batch < {step.number}").join(
            new_df, dedup_keys, "left_semi"
        )
        linked_df = materialize(link(new_df, prior_df, dedup_keys, "arrival_ms"))
        deduped_df = linked_df.filter(F.col("is_new") & ~is_duplicate).select(
            new_df.columns
        )
        events_table.upsert(
            deduped_df,
            step.number,
            withdrawn=linked_df.filter(~F.col("is_new") & is_duplicate),
        )
        return buffer.wait_ms(step.number)

    run_steps(spark, source, process_step, checkpoint, pace)


def compact_stream(
    spark: SparkSession, source: str, latest: str, checkpoint: str, pace: Pace = Pace()
) -> None:
    """Upsert a topic's latest record per key into the `latest` table, keyed by `msg_key`."""
    latest_df = get_latest_per_key(read_records(spark, source, pace))
    run_aggregation(latest_df, KeyedTable(spark, latest, ["msg_key"]), checkpoint, pace)


def save_files_stream(
    spark: SparkSession,
    source: str,
    folder: str,
    index: str,
    quarantine: str,
    checkpoint: str,
    suffix: str = ".png",
    pace: Pace = Pace(),
) -> None:
    """Write the latest value for each key of a binary topic to its own file in `folder`.

    The `index` table, keyed by `msg_key`, tracks each file's name and source record. Records with
    a missing key or value, or a key too long for a file name, go to the `quarantine` table.
    """
    output_folder = FileFolder(spark, folder)
    index_table = KeyedTable(spark, index, ["msg_key"])
    quarantine_table = BatchTable(spark, quarantine)
    file_name = safe_file_name("msg_key", suffix)
    reject_reason = (
        F.when(~non_empty("msg_key"), "no key")
        .when(F.col("msg_value").isNull(), "no value")
        .when(F.length(file_name) > MAX_NAME_LENGTH, "file name too long")
    )

    def process_batch(records_df: DataFrame, batch_id: int) -> None:
        quarantine_table.append(
            records_df.withColumn("reason", reject_reason).filter("reason IS NOT NULL"),
            batch_id,
        )
        latest_df = records_df.filter(reject_reason.isNull()).groupBy(
            "msg_key", file_name.alias("file_name")
        )
        latest_df = latest_df.agg(
            F.max(arrival_order_struct()).alias("arrival"),
            F.max_by("msg_value", arrival_order_struct()).alias("content"),
        )
        prior_index_df = index_table.read(before=batch_id)
        if prior_index_df is not None:
            saved_arrivals_df = prior_index_df.selectExpr("msg_key", "arrival AS saved")
            latest_df = latest_df.join(saved_arrivals_df, "msg_key", "left")
            latest_df = latest_df.filter("saved IS NULL OR saved < arrival").drop(
                "saved"
            )
        latest_df = materialize(latest_df)
        output_folder.save(latest_df)
        index_table.upsert(latest_df.drop("content"), batch_id)

    run_batches(
        read_records(spark, source, pace, binary=True), process_batch, checkpoint, pace
    )
