"""Readers for stored inputs. All use explicit schemas rather than schema inference."""

from pyspark.sql import DataFrame, SparkSession

from traceloom.functions.wire import WireFormat
from traceloom.operators.logs import EventLogs
from traceloom.operators.records import parse_events
from traceloom.scaling.groups import repartition_across_cores
from traceloom.sources.files import FileFolder
from traceloom.sources.topics import open_topic

ARCHIVE_SCHEMA = (
    "seq long, log_id string, case_id string, activity string, "
    "event_ts timestamp, arrival_ts timestamp"
)
KEYED_LINES_SCHEMA = "line_no long, line_text string"
VARIANT_FILES_SCHEMA = "file_name string, file_text string"


def read_archive(
    spark: SparkSession, path: str, after_ms: int | None = None
) -> DataFrame:
    """Read an event archive without validation, with timestamps as `event_ms` and `arrival_ms`.

    If `after_ms` is set, the filter `arrival_ms > after_ms` is pushed down to the Parquet scan.
    """
    archive_df = spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
    if after_ms is not None:
        archive_df = archive_df.filter(
            f"arrival_ts >= timestamp_millis({after_ms + 1})"
        )
    return archive_df.selectExpr(
        "seq",
        "log_id",
        "case_id",
        "activity",
        "unix_millis(event_ts) AS event_ms",
        "unix_millis(arrival_ts) AS arrival_ms",
    )


def read_logs(spark: SparkSession, path: str, after_ms: int | None = None) -> EventLogs:
    """Read event logs from an archive, optionally using only rows that arrived after `after_ms`."""
    return EventLogs.from_archive(read_archive(spark, path, after_ms))


def read_feed_events(
    spark: SparkSession, address: str, wire_format: WireFormat
) -> DataFrame:
    """Parse the records currently in a topic into events, skipping malformed records."""
    return parse_events(open_topic(spark, address).read(), wire_format)


def read_keyed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of numbered `key:value` text lines."""
    return spark.read.schema(KEYED_LINES_SCHEMA).parquet(path)


def read_variant_texts(
    spark: SparkSession, path: str, text_folder: bool = False
) -> DataFrame:
    """Read each variant file's `file_name` and `file_text` from a table or a text directory."""
    if not text_folder:
        return spark.read.schema(VARIANT_FILES_SCHEMA).parquet(path)
    folder = FileFolder(spark, path)
    files_df = folder.load(repartition_across_cores(folder.names()))
    return files_df.selectExpr(
        "file_name", "make_valid_utf8(string(content)) AS file_text"
    )
