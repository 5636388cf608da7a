"""Builders for small synthetic test inputs."""

from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from traceloom.operators.logs import EventLogs
from traceloom.operators.models import get_latest_models, parse_models

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
ARCHIVE_COLUMNS = {
    "seq": pa.int64(),
    "log_id": pa.string(),
    "case_id": pa.string(),
    "activity": pa.string(),
    "event_ts": TIMESTAMP_TYPE,
    "arrival_ts": TIMESTAMP_TYPE,
}
LINE_COLUMNS = {"line_no": pa.int64(), "line_text": pa.string()}
FILE_COLUMNS = {"file_name": pa.string(), "file_text": pa.string()}


def record_columns(binary: bool = False) -> dict:
    return {
        "msg_partition": pa.int64(),
        "msg_offset": pa.int64(),
        "arrival_ts": TIMESTAMP_TYPE,
        "msg_key": pa.string(),
        "msg_value": pa.binary() if binary else pa.string(),
    }


def make_arrow_table(rows, columns: dict) -> pa.Table:
    """Build an Arrow table from tuples. Timestamps are given in epoch ms and may be fractional."""
    arrays = {}
    for index, (name, dtype) in enumerate(columns.items()):
        values = [row[index] for row in rows]
        if pa.types.is_timestamp(dtype):
            values = [None if ms is None else round(ms * 1000) for ms in values]
        arrays[name] = pa.array(values, dtype)
    return pa.table(arrays)


def write_rows(path: Path, rows, columns: dict) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, columns), path)
    return str(path)


def assign_offsets(messages, first_offset: int = 0) -> list[tuple]:
    """Convert `(arrival ms, key, value)` tuples to partition 0 records with consecutive offsets."""
    return [
        (0, offset, *message) for offset, message in enumerate(messages, first_offset)
    ]


def make_records_df(spark: SparkSession, messages, binary: bool = False) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(assign_offsets(messages), record_columns(binary))
    )


def make_event_logs(spark: SparkSession, traces_by_log: dict) -> EventLogs:
    """Build archived logs from lists of traces. A string trace has one activity per character."""
    events = [
        (log_id, f"case-{case_index}", activity)
        for log_id, traces in traces_by_log.items()
        for case_index, trace in enumerate(traces)
        for activity in trace
    ]
    columns = {
        name: ARCHIVE_COLUMNS[name] for name in ("seq", "log_id", "case_id", "activity")
    }
    rows = [(seq, *event) for seq, event in enumerate(events)]
    return EventLogs(spark.createDataFrame(make_arrow_table(rows, columns)))


def make_pnml(transitions: dict[str, tuple], extra: str = "") -> str:
    """Build a PNML document from a mapping of transition name to (input places, output places)."""
    places = {"Start", "End"}.union(
        *(side for sides in transitions.values() for side in sides)
    )
    initial_marking = "<initialMarking><text>1</text></initialMarking>"
    elements = [
        f'<place id="{p}"><name><text>{p}</text></name>{initial_marking * (p == "Start")}</place>'
        for p in sorted(places)
    ]
    for index, (name, (inputs, outputs)) in enumerate(transitions.items()):
        label = escape(name, {"\r": "&#13;"})
        elements.append(
            f'<transition id="t{index}"><name><text>{label}</text></name></transition>'
        )
        elements += [f'<arc source="{place}" target="t{index}"/>' for place in inputs]
        elements += [f'<arc source="t{index}" target="{place}"/>' for place in outputs]
    return f"<pnml><net><page>{''.join(elements)}{extra}</page></net></pnml>"


def make_models_df(spark: SparkSession, nets_by_log: dict) -> DataFrame:
    """Build a DataFrame of the latest models from nets in the format `make_pnml` accepts."""
    messages = [(0, log_id, make_pnml(net)) for log_id, net in nets_by_log.items()]
    return get_latest_models(parse_models(make_records_df(spark, messages)))
