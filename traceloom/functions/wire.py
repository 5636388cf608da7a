"""The two wire formats for serializing an event as a key-value record.

Values are comma-separated fields with no quoting or trimming. The activity is the last field, so it
may contain commas.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from traceloom.functions.text import non_empty

# Validation regex for each value field. An activity only needs to be non-empty.
_FIELD_PATTERNS = {
    "case_id": "[^,]+",
    "event_ms": "[+-]?[0-9]{1,13}",
    "activity": "(?s:.)",
}


@dataclass(frozen=True)
class WireFormat:
    """Mapping from event fields to a record's key and value."""

    name: str
    key_field: str
    value_fields: tuple[str, ...]

    def is_well_formed(self) -> Column:
        """Check whether a record matches the format. The result is never null."""
        pattern = ",".join(_FIELD_PATTERNS[field] for field in self.value_fields)
        return non_empty("msg_key", "msg_value") & F.col("msg_value").rlike(
            f"^{pattern}"
        )

    def fault(self) -> Column:
        """Return a record's first validation error, or null if it is well-formed."""
        parts = self._parts()
        error = (
            F.when(~non_empty("msg_key"), "no key")
            .when(~non_empty("msg_value"), "no value")
            .when(parts["activity"].isNull(), "too few fields")
        )
        for field in self.value_fields[:-1]:
            is_valid = parts[field].rlike(rf"^{_FIELD_PATTERNS[field]}\z")
            error = error.when(~is_valid, f"bad {field}")
        return error.when(parts["activity"] == "", "no activity")

    def decode(self) -> list[Column]:
        """Parse a well-formed record into event columns."""
        parts = self._parts()
        parts["event_ms"] = parts["event_ms"].try_cast("long")
        fields = {self.key_field: F.col("msg_key"), **parts}
        return [column.alias(name) for name, column in fields.items()]

    def can_carry(self) -> Column:
        """Check that an event has all required fields and none that would be split on decoding."""
        is_encodable = (
            non_empty(self.key_field, "case_id", "activity")
            & F.col("event_ms").isNotNull()
        )
        if "case_id" in self.value_fields:
            is_encodable &= ~F.col("case_id").contains(",")
        return is_encodable

    def encode(self) -> list[Column]:
        """Serialize an event that satisfies `can_carry` into `msg_key` and `msg_value`."""
        value = F.concat_ws(
            ",", *(F.col(field).cast("string") for field in self.value_fields)
        )
        return [F.col(self.key_field).alias("msg_key"), value.alias("msg_value")]

    def _parts(self) -> dict[str, Column]:
        parts = F.split("msg_value", ",", len(self.value_fields))
        return {
            field: F.get(parts, index) for index, field in enumerate(self.value_fields)
        }


CASE_KEYED = WireFormat("case_keyed", "case_id", ("event_ms", "activity"))
LOG_KEYED = WireFormat("log_keyed", "log_id", ("case_id", "event_ms", "activity"))
