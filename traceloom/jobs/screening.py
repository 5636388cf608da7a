"""Validate job input, quarantining malformed records or failing in strict mode."""

from pyspark.sql import DataFrame

from traceloom.functions.wire import WireFormat
from traceloom.operators.records import RECORD_ID, get_malformed_records, parse_events
from traceloom.sources.tables import BatchTable


class MalformedInputError(ValueError):
    """Raised when a job in strict mode encounters a malformed record or line."""


def raise_if_rejected(rejected: DataFrame) -> None:
    """Raise `MalformedInputError` with an example row if `rejected` is not empty."""
    example = rejected.first()
    if example is not None:
        raise MalformedInputError(f"malformed input, for example {example.asDict()}")


def validate_records(
    records: DataFrame,
    wire: WireFormat,
    quarantine: str,
    strict: bool,
    batch: int | None = None,
) -> DataFrame:
    """Write malformed records to the `quarantine` table and return the rest as parsed events.

    Streaming jobs pass their micro-batch ID as `batch`; batch jobs append only records that are not
    already quarantined. In `strict` mode, a malformed record fails the job before any write.
    """
    malformed = get_malformed_records(records, wire)
    quarantine_table = BatchTable(records.sparkSession, quarantine)
    if strict:
        raise_if_rejected(malformed)
    elif batch is None:
        quarantine_table.append_new(malformed, RECORD_ID)
    else:
        quarantine_table.append(malformed, batch)
    return parse_events(records, wire)
