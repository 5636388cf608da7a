"""Queries that run a streaming job over a stored topic to completion and return its output."""

from pyspark.sql import DataFrame, SparkSession

from traceloom.functions.text import leading_word
from traceloom.operators.nets import net_list_columns
from traceloom.operators.records import KEY_AND_VALUE, RECORD_ID
from traceloom.operators.windows import RUN_KEYS, WINDOW_KEYS
from traceloom.plans.dataset import (
    read_ingestion_results,
    create_output_paths,
    table_path,
)
from traceloom.sources.files import FileFolder
from traceloom.sources.tables import KeyedTable
from traceloom.sources.topics import open_topic
from traceloom.streaming import analysis, discovery, follows, monitoring, transport


def daily_discovery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover one net per run of a partition's records, closed on day change or idle timeout."""
    outputs = [
        "model_target",
        "image_target",
        "folder",
        "nets",
        "quarantine",
        "checkpoint",
    ]
    paths = create_output_paths(spark, "daily-stream", *outputs)
    discovery.daily_discovery_stream(
        spark, table_path(data_dir, "case_records"), **paths
    )
    nets = KeyedTable(spark, paths["nets"], RUN_KEYS).read()
    return nets.select(
        "msg_partition", "first_offset", "day", "n_events", *net_list_columns(), "pnml"
    )


def live_log_analysis_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a custom analysis as each live log closes: find its top variant by activity class."""
    paths = create_output_paths(
        spark, "analysis-stream", "target", "results", "quarantine", "checkpoint"
    )
    source = table_path(data_dir, "case_records")
    analysis.log_analysis_stream(spark, source, classifier=leading_word, **paths)
    return analysis.read_findings(spark, paths["results"])


def tumbling_discovery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover one net per key and ten-second tumbling window, published when the window closes."""
    paths = create_output_paths(
        spark, "tumbling-stream", "target", "nets", "quarantine", "checkpoint"
    )
    discovery.tumbling_discovery_stream(
        spark, table_path(data_dir, "log_records"), **paths
    )
    nets = (
        KeyedTable(spark, paths["nets"], WINDOW_KEYS)
        .read()
        .withColumnRenamed("log_id", "msg_key")
    )
    return nets.select("msg_key", "start_ms", "n_events", *net_list_columns(), "pnml")


def hopping_discovery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published net per key and ten-second hopping window (three-second hop)."""
    paths = create_output_paths(
        spark, "hopping-stream", "target", "nets", "quarantine", "checkpoint"
    )
    discovery.hopping_discovery_stream(
        spark, table_path(data_dir, "log_records"), **paths
    )
    nets = KeyedTable(spark, paths["nets"], ["model_key"]).read()
    return nets.select("model_key", "n_events", *net_list_columns(), "pnml")


def closed_daily_logs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each day's traces two hours after the day ends, excluding late records."""
    paths = create_output_paths(spark, "closed-days", "traces", "late", "checkpoint")
    discovery.closed_daily_logs_stream(
        spark, table_path(data_dir, "case_records"), **paths
    )
    return KeyedTable(spark, paths["traces"], ["day", "case_id"]).read()


def relay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the keys and values of the log-keyed feed to another topic."""
    paths = create_output_paths(spark, "relay", "target", "checkpoint")
    transport.relay_stream(spark, table_path(data_dir, "log_records"), **paths)
    return open_topic(spark, paths["target"]).read().select(*KEY_AND_VALUE)


def ingest_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log-keyed feed into an event table; return valid and invalid records."""
    paths = create_output_paths(
        spark, "ingest-stream", "events", "quarantine", "checkpoint"
    )
    transport.ingest_log_records(spark, table_path(data_dir, "log_records"), **paths)
    return read_ingestion_results(
        spark, paths, "log_id", "case_id", "event_ms", "activity"
    )


def drop_resends_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log-keyed feed, dropping events resent within an hour."""
    paths = create_output_paths(spark, "resends", "events", "checkpoint")
    transport.drop_resends_stream(spark, table_path(data_dir, "log_records"), **paths)
    return KeyedTable(spark, paths["events"], RECORD_ID).read().drop("arrival_ms")


def latest_models_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the model topic to the latest payload per key."""
    paths = create_output_paths(spark, "compaction", "latest", "checkpoint")
    transport.compact_stream(spark, table_path(data_dir, "model_records"), **paths)
    return KeyedTable(spark, paths["latest"], ["msg_key"]).read()


def save_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the image topic to one file per key; return each file's size and SHA-256 digest."""
    paths = create_output_paths(
        spark, "images", "folder", "index", "quarantine", "checkpoint"
    )
    transport.save_files_stream(spark, table_path(data_dir, "image_records"), **paths)
    file_index = (
        KeyedTable(spark, paths["index"], ["msg_key"])
        .read()
        .select("msg_key", "file_name")
    )
    return (
        FileFolder(spark, paths["folder"])
        .load(file_index)
        .selectExpr(
            "msg_key",
            "file_name",
            "bigint(length(content)) AS n_bytes",
            "sha2(content, 256) AS sha256",
        )
    )


def hopping_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and malformed input entries for each hopping window's model."""
    paths = create_output_paths(spark, "window-counts", "counts", "checkpoint")
    monitoring.hopping_counts_stream(
        spark, table_path(data_dir, "log_records"), **paths
    )
    return KeyedTable(spark, paths["counts"], ["msg_key", "start_ms"]).read()


def case_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each case, emitting a session after one day of inactivity."""
    paths = create_output_paths(spark, "sessions", "sessions", "checkpoint")
    monitoring.case_sessions_stream(
        spark, table_path(data_dir, "case_records"), **paths
    )
    return (
        KeyedTable(spark, paths["sessions"], monitoring.SESSION_KEYS)
        .read()
        .drop("first", "last")
    )


def follows_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each log's directly-follows pairs over the whole feed, without splitting cases."""
    paths = create_output_paths(spark, "follows", "counts", "checkpoint")
    follows.follows_counts_stream(spark, table_path(data_dir, "log_records"), **paths)
    return KeyedTable(spark, paths["counts"], follows.PAIR_KEYS).read()


def frequent_follows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feed's most frequent directly-follows pairs using a bounded number of counters."""
    paths = create_output_paths(spark, "busiest-steps", "counters", "checkpoint")
    follows.frequent_follows_stream(spark, table_path(data_dir, "log_records"), **paths)
    return follows.read_frequent_follows(spark, paths["counters"])


def deviation_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each live event whose behavior never occurs in its log's archive."""
    paths = create_output_paths(spark, "alerts", "alerts", "checkpoint")
    source = table_path(data_dir, "log_records")
    archive = table_path(data_dir, "process_events")
    follows.deviation_alerts_stream(spark, source, archive, **paths)
    return KeyedTable(spark, paths["alerts"], RECORD_ID).read()
