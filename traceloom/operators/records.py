"""Parse feed records into events, encode events as records, and audit topics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traceloom.functions.text import non_empty
from traceloom.functions.wire import CASE_KEYED, LOG_KEYED, WireFormat

RECORD_COLUMNS = ["msg_offset", "msg_partition", "arrival_ts", "msg_key", "msg_value"]
RECORD_ID = ["msg_partition", "msg_offset"]
KEY_AND_VALUE = ["msg_key", "msg_value"]
ARRIVAL_ORDER = ["arrival_ms", "msg_partition", "msg_offset"]


def arrival_ms() -> Column:
    """Return a record's arrival time in epoch milliseconds."""
    return F.expr("unix_millis(arrival_ts) AS arrival_ms")


def arrival_order_struct(*columns: str) -> Column:
    """Wrap `columns` in a struct that sorts by arrival time, partition and offset."""
    return F.struct(arrival_ms(), *RECORD_ID, *columns)


def get_partition_bounds(records: DataFrame) -> DataFrame:
    """Return the `arrival_ms` and `msg_offset` of each partition's `first` and `last` record."""
    position = F.struct(arrival_ms(), "msg_offset")
    bounds = F.min(position).alias("first"), F.max(position).alias("last")
    return records.groupBy("msg_partition").agg(*bounds)


def parse_events(records: DataFrame, wire_format: WireFormat) -> DataFrame:
    """Parse well-formed records into events, keeping their partition, offset and `arrival_ms`."""
    return records.filter(wire_format.is_well_formed()).select(
        *RECORD_ID, arrival_ms(), *wire_format.decode()
    )


def get_malformed_records(records: DataFrame, wire_format: WireFormat) -> DataFrame:
    """Return the raw records that `parse_events` rejects, with an added `reason` column."""
    return records.filter(~wire_format.is_well_formed()).withColumn(
        "reason", wire_format.fault()
    )


def encode_events(events: DataFrame, wire_format: WireFormat) -> DataFrame:
    """Return `seq`, `msg_key` and `msg_value` for the archived events the format can encode."""
    return events.filter(wire_format.can_carry()).select("seq", *wire_format.encode())


def to_records(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Select two columns as `msg_key` and `msg_value` for writing to a topic."""
    return df.select(key_col, value_col).toDF(*KEY_AND_VALUE)


def has_key_separator() -> Column:
    """Return whether a text line contains the colon that separates key and value."""
    return F.expr("line_text IS NOT NULL AND contains(line_text, ':')")


def split_keyed_lines(lines: DataFrame) -> DataFrame:
    """Split each line at its first colon into `msg_key` and `msg_value`; either may be empty."""
    return lines.filter(has_key_separator()).selectExpr(
        "line_no",
        "substring_index(line_text, ':', 1) AS msg_key",
        "substr(line_text, instr(line_text, ':') + 1) AS msg_value",
    )


def split_entries(records: DataFrame) -> DataFrame:
    """Explode the pipe-delimited `msg_value` into one row per `entry`, with a 1-based `pos`.

    Trailing empty entries are dropped; other empty entries are kept.
    """
    other_cols = [name for name in records.columns if name != "msg_value"]
    trimmed = records.withColumn(
        "msg_value", F.expr("trim(TRAILING '|' FROM msg_value)")
    )
    entries = F.posexplode(F.split("msg_value", r"\|")).alias("pos", "entry")
    exploded = trimmed.filter("msg_value <> ''").select(*other_cols, entries)
    return exploded.withColumn("pos", F.expr("pos + 1L"))


def get_latest_per_key(records: DataFrame) -> DataFrame:
    """Return the latest record per key by arrival order, with `n_versions`. Supports streaming.

    Records with a null or empty key, or a null value, are ignored.
    """
    versions = records.filter(non_empty("msg_key") & F.col("msg_value").isNotNull())
    latest = versions.groupBy("msg_key").agg(
        F.max(arrival_order_struct("msg_value")).alias("last"),
        F.count("*").alias("n_versions"),
    )
    return latest.select(
        "msg_key",
        "last.msg_partition",
        "last.msg_offset",
        "last.msg_value",
        "n_versions",
    )


def audit_wire_formats(records: DataFrame) -> DataFrame:
    """Count the records per partition that match one wire format, both or neither."""
    flagged = records.select(
        *RECORD_ID,
        CASE_KEYED.is_well_formed().alias("by_case"),
        LOG_KEYED.is_well_formed().alias("by_log"),
    )
    return flagged.groupBy("msg_partition").agg(
        F.expr("count(*) AS n_records"),
        F.expr("count_if(by_case AND NOT by_log) AS n_case_keyed"),
        F.expr("count_if(by_log AND NOT by_case) AS n_log_keyed"),
        F.expr("count_if(by_case AND by_log) AS n_both"),
        F.expr("count_if(NOT by_case AND NOT by_log) AS n_neither"),
        F.expr("min(msg_offset) AS min_offset"),
        F.expr("max(msg_offset) AS max_offset"),
    )


def reconcile_outputs(models: DataFrame, images: DataFrame) -> DataFrame:
    """Report per key whether the model or image is missing or the image is older than the model."""

    def get_arrival_times(records: DataFrame, alias: str) -> DataFrame:
        non_empty_records = records.filter(
            "msg_key <> '' AND octet_length(msg_value) > 0"
        )
        return non_empty_records.selectExpr(
            "msg_key", f"unix_millis(arrival_ts) AS {alias}"
        )

    arrivals = get_arrival_times(models, "model_ms").unionByName(
        get_arrival_times(images, "image_ms"), allowMissingColumns=True
    )
    status_expr = """CASE WHEN n_models = 0 THEN 'no_model'
                     WHEN n_images = 0 THEN 'no_image'
                     WHEN last_image_ms < last_model_ms THEN 'stale_image'
                     ELSE 'ok' END"""
    per_key = arrivals.groupBy("msg_key").agg(
        F.expr("count(model_ms) AS n_models"),
        F.expr("count(image_ms) AS n_images"),
        F.expr("max(model_ms) AS last_model_ms"),
        F.expr("max(image_ms) AS last_image_ms"),
    )
    return per_key.withColumn("status", F.expr(status_expr))
