"""Queries that ingest, publish, audit and window feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traceloom.functions.wire import CASE_KEYED, LOG_KEYED
from traceloom.jobs import ingest, publish
from traceloom.operators import records, timing, windows
from traceloom.plans.dataset import (
    Dataset,
    read_ingestion_results,
    create_output_paths,
    table_path,
)
from traceloom.sources.inputs import read_keyed_lines
from traceloom.sources.tables import BatchTable


def ingest_case_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the case-keyed feed into an event table by day; return valid and invalid records."""
    paths = create_output_paths(spark, "ingest", "events", "quarantine")
    ingest.ingest_case_records(spark, table_path(data_dir, "case_records"), **paths)
    return read_ingestion_results(
        spark, paths, "case_id", "event_ms", "activity", "day"
    )


def wire_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records matching each wire format, per feed and partition."""

    def audit_table(table: str) -> DataFrame:
        counts = records.audit_wire_formats(Dataset(spark, data_dir).records(table))
        return counts.select(F.lit(table).alias("source_table"), "*")

    return audit_table("case_records").unionByName(audit_table("log_records"))


def read_variant_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the variant files into trace variants and their case counts, one row per line."""
    paths = create_output_paths(spark, "variants", "variants", "report")
    ingest.import_variant_files(spark, table_path(data_dir, "variant_files"), **paths)
    return BatchTable(spark, paths["variants"]).read()


def publish_variant_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the variant files as a log-keyed feed, with one day per file from 2018-01-01."""
    paths = create_output_paths(spark, "variant-feed", "target", "report")
    publish.publish_variant_logs(spark, table_path(data_dir, "variant_files"), **paths)
    return (
        BatchTable(spark, paths["target"])
        .read()
        .select("msg_key", "feed_pos", "msg_value")
    )


def publish_keyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the `key:value` lines as records."""
    paths = create_output_paths(spark, "lines", "target", "quarantine")
    publish.publish_keyed_lines(spark, table_path(data_dir, "keyed_lines"), **paths)
    return (
        BatchTable(spark, paths["target"])
        .read()
        .select("line_no", "msg_key", "msg_value")
    )


def split_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the pipe-delimited values of the `key:value` lines into one row per entry."""
    lines = read_keyed_lines(spark, table_path(data_dir, "keyed_lines"))
    entries = records.split_entries(records.split_keyed_lines(lines))
    return entries.select("line_no", "pos", "msg_key", "entry")


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive in both wire formats, to replay it through the feed jobs."""
    paths = create_output_paths(
        spark, "replay", "case_target", "log_target", "quarantine"
    )
    publish.publish_archive(spark, table_path(data_dir, "process_events"), **paths)

    def read_feed(target: str, wire_format: str) -> DataFrame:
        feed = (
            BatchTable(spark, paths[target])
            .read()
            .withColumn("wire_format", F.lit(wire_format))
        )
        return feed.select("seq", "wire_format", "msg_key", "msg_value")

    return read_feed("case_target", CASE_KEYED.name).union(
        read_feed("log_target", LOG_KEYED.name)
    )


def publish_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published models and images by key, flagging missing or stale outputs."""
    dataset = Dataset(spark, data_dir)
    return records.reconcile_outputs(
        dataset.records("model_records"), dataset.records("image_records")
    )


def local_daily_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the case-keyed feed's log size per calendar day in the Europe/Berlin time zone."""
    events = Dataset(spark, data_dir).case_events()
    return windows.compute_log_sizes(windows.split_by_day(events, "Europe/Berlin"))


def day_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive same-day records per partition; late records split a run."""
    return windows.day_runs(Dataset(spark, data_dir).case_events())


def idle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each partition on inactivity gaps of more than ten seconds."""
    return windows.sessionize_by_idle_gap(Dataset(spark, data_dir).case_events())


def hopping_entry_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate raw values into a pipe-delimited string per key and hopping window."""
    paths = create_output_paths(spark, "entries", "target", "quarantine")
    return publish.pack_entries(spark, table_path(data_dir, "log_records"), **paths)


def tumbling_entry_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect raw values per key and ten-second tumbling window."""
    feed = Dataset(spark, data_dir).records("log_records")
    return windows.collect_entries(
        feed, windows.WINDOW_MS, advance_ms=windows.WINDOW_MS
    )


def window_cut_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cases per log that span multiple windows of 3, 10, 60 and 300 seconds."""
    split_counts = windows.count_split_cases(
        Dataset(spark, data_dir).log_events(), [3, 10, 60, 300]
    )
    return split_counts.withColumnRenamed("log_id", "msg_key")


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure delay and out-of-order arrivals in the case-keyed feed, per partition and day."""
    return timing.measure_feed_lateness(Dataset(spark, data_dir).case_events())
