"""Publish lines, variant files, archives and nets as records on a topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from traceloom.functions.wire import CASE_KEYED, LOG_KEYED, WireFormat
from traceloom.jobs.fan_out import run_concurrent_writes
from traceloom.jobs.ingest import report_malformed_lines
from traceloom.jobs.screening import raise_if_rejected
from traceloom.operators import records, windows
from traceloom.operators.alpha import discover_nets
from traceloom.operators.nets import nets_to_dot, nets_to_pnml
from traceloom.operators.variant_files import variant_feed
from traceloom.scaling.scratch import materialize
from traceloom.sources.inputs import (
    read_archive,
    read_keyed_lines,
    read_logs,
    read_variant_texts,
)
from traceloom.sources.tables import BatchTable
from traceloom.sources.topics import open_topic


def publish_keyed_lines(
    spark: SparkSession, source: str, target: str, quarantine: str, strict: bool = False
) -> None:
    """Publish a table of `key:value` lines as records, preserving line order within each key.

    Lines without a colon are written to the `quarantine` table, or fail the job in strict mode.
    """
    lines = read_keyed_lines(spark, source)
    malformed = lines.filter(~records.has_key_separator())
    if strict:
        raise_if_rejected(malformed)
    else:
        BatchTable(spark, quarantine).append_load(malformed)
    open_topic(spark, target).publish_load(
        records.split_keyed_lines(lines), ["line_no"]
    )


def publish_variant_logs(
    spark: SparkSession,
    source: str,
    target: str,
    report: str,
    first_day: str = "2018-01-01",
    text_folder: bool = False,
) -> None:
    """Publish variant files as a log-keyed feed, with one day per file starting at `first_day`.

    Malformed non-blank lines are written to the `report` table.
    """
    files = read_variant_texts(spark, source, text_folder)
    feed = variant_feed(files, first_day)
    report_malformed_lines(files, report)
    open_topic(spark, target).publish_load(feed, ["feed_pos"])


def publish_archive(
    spark: SparkSession, source: str, case_target: str, log_target: str, quarantine: str
) -> None:
    """Replay an event archive in both wire formats, preserving load order within each case.

    Rows that a format cannot encode are written to the `quarantine` table with that format's name.
    """
    events = read_archive(spark, source)
    failed_formats = (
        F.when(~wire.can_carry(), wire.name) for wire in (CASE_KEYED, LOG_KEYED)
    )
    rejected = events.withColumn(
        "wire_format", F.explode(F.array_compact(F.array(*failed_formats)))
    )

    def publish(wire: WireFormat, target: str, case_id: Column | None = None) -> None:
        open_topic(spark, target).publish_load(
            records.encode_events(events, wire), ["seq"], case_id
        )

    run_concurrent_writes(
        spark,
        lambda: publish(CASE_KEYED, case_target),
        lambda: publish(LOG_KEYED, log_target, F.substring_index("msg_value", ",", 1)),
        lambda: BatchTable(spark, quarantine).append_load(rejected),
    )


def pack_entries(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    size_ms: int = windows.WINDOW_MS,
    advance_ms: int = windows.ADVANCE_MS,
) -> DataFrame:
    """Publish the raw values of each key and sliding window as one pipe-delimited string.

    Values that contain a pipe are written to the `quarantine` table. Returns the joined entries.
    """
    feed = open_topic(spark, source).read()
    BatchTable(spark, quarantine).append_new(
        feed.filter(windows.contains_entry_separator()), records.RECORD_ID
    )
    joined_entries = windows.join_entries(feed, size_ms, advance_ms)
    return publish_latest(joined_entries, "window_key", "entry_text", target)


def export_pnml(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Mine every log in an archive and publish its net as PNML, keyed by log ID."""
    logs = read_logs(spark, source)
    return publish_latest(
        nets_to_pnml(discover_nets(logs), logs.keys), "log_id", "pnml", target
    )


def export_dot(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Mine every log in an archive and publish its net as a DOT graph, keyed by log ID."""
    logs = read_logs(spark, source)
    return publish_latest(
        nets_to_dot(discover_nets(logs), logs.keys), "log_id", "dot", target
    )


def publish_latest(
    df: DataFrame, key_col: str, value_col: str, target: str
) -> DataFrame:
    """Materialize `df`, publish each value as the latest record for its key, and return the rows."""
    df = materialize(df)
    topic = open_topic(
        df.sparkSession, target, binary=dict(df.dtypes)[value_col] == "binary"
    )
    topic.publish_changes(records.to_records(df, key_col, value_col))
    return df
