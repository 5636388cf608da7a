"""Serialize archived logs to XES (IEEE 1849), the format used by desktop process mining tools."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traceloom.functions.documents import escape_xml_attribute
from traceloom.functions.text import short_file_name
from traceloom.functions.times import format_iso_timestamp
from traceloom.operators.logs import EventLogs
from traceloom.operators.traces import (
    XES_CLASSIFIER,
    XES_EXTENSIONS,
    XES_LIFECYCLE_MODEL,
    XES_TRANSITION,
    assemble_traces,
)

# Standard XES header: the opening log tag, the extension declarations and the classifier.
_NAMESPACE = "http://www.xes-standard.org/"
_EXTENSION_TEMPLATE = (
    '  <extension name="{name}" prefix="{prefix}" uri="{namespace}{prefix}.xesext"/>\n'
)
_XES_HEADER = (
    '<?xml version="1.0" encoding="UTF-8"?>\n<log xes.version="1.0" xes.features="">\n'
    + "".join(
        _EXTENSION_TEMPLATE.format(
            name=prefix.title(), prefix=prefix, namespace=_NAMESPACE
        )
        for prefix in XES_EXTENSIONS
    )
    + f'  <classifier name="Event Name" keys="{XES_CLASSIFIER}"/>\n'
)


def serialize_xes_traces(logs: EventLogs) -> DataFrame:
    """Return one row per trace with `n_events`, its log's `file_name` and its XML as `trace_xml`.

    Names round-trip unchanged, except that characters invalid in XML are replaced with U+FFFD.
    `time:timestamp` is omitted for events without a timestamp.
    """

    def serialize_event(event: Column) -> Column:
        return _concat_non_null(
            "    <event>",
            _name_attribute(event["activity"]),
            _xes_attribute("string", "lifecycle:transition", F.lit(XES_TRANSITION)),
            _xes_attribute(
                "date", "time:timestamp", format_iso_timestamp(event["event_ms"])
            ),
            "</event>\n",
        )

    trace_xml = _concat_non_null(
        "<trace>\n    ",
        _name_attribute(F.col("case_id")),
        "\n",
        F.transform("events", serialize_event),
        "  </trace>",
    )
    return assemble_traces(logs, ["event_ms"]).select(
        *logs.trace_keys,
        "n_events",
        short_file_name("log_id", ".xes").alias("file_name"),
        trace_xml.alias("trace_xml"),
    )


def build_xes_fragments(traces: DataFrame) -> DataFrame:
    """Build header, trace and footer fragments from the output of `serialize_xes_traces`.

    Concatenating a file's `content` in `section` and `case_id` order gives its XES document.
    """
    header = _concat_non_null(
        f"{_XES_HEADER}  ",
        _name_attribute(F.col("log_id")),
        "\n  ",
        _xes_attribute("string", "lifecycle:model", F.lit(XES_LIFECYCLE_MODEL)),
        "\n",
    )
    files = traces.select("log_id", "file_name").distinct()
    headers_and_footers = files.withColumn("header", header).selectExpr(
        "file_name",
        r"stack(2, 0, header, 2, '</log>\n') AS (section, content)",
        "'' AS case_id",
    )
    body_expr = r"'  ' || trace_xml || '\n' AS content"
    return headers_and_footers.unionByName(
        traces.selectExpr("file_name", "1 AS section", body_expr, "case_id")
    )


def _name_attribute(name: Column) -> Column:
    return _xes_attribute("string", "concept:name", escape_xml_attribute(name))


def _xes_attribute(attribute_type: str, key: str, value: Column) -> Column:
    """Build an XES attribute element, or null if `value` is null."""
    return F.concat(
        F.lit(f'<{attribute_type} key="{key}" value="'), value, F.lit('"/>')
    )


def _concat_non_null(*parts: str | Column) -> Column:
    """Concatenate string literals, string columns and string array columns, skipping nulls."""
    return F.concat_ws("", *map(F.lit, parts))
