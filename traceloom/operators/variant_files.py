"""Parse variant files, which summarize logs as lines of `<count>x <label> <activity> <activity> ...`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traceloom.functions.times import DAY_MS, day_start_ms
from traceloom.functions.wire import LOG_KEYED
from traceloom.operators.relations import count_steps
from traceloom.scaling.groups import (
    explode_range,
    repartition_across_cores,
    repartition_small_scan,
)
from traceloom.scaling.ordering import RowNumber, annotate, annotate_all
from traceloom.scaling.scratch import materialize

# Fields are separated by spaces, tabs and carriage returns. A variant line has a count, a label
# and at least one activity.
_WHITESPACE_PATTERN = r"[ \t\r]"
_FIELD_PATTERN = r"[^ \t\r]+"
_VARIANT_LINE_PATTERN = f"^{_WHITESPACE_PATTERN}*([0-9]{{1,6}})x?{_WHITESPACE_PATTERN}+{_FIELD_PATTERN}{_WHITESPACE_PATTERN}+{_FIELD_PATTERN}"

# A variant's event timestamps are spread across its day, ending at 23:59:59.
_LAST_SECOND_OF_DAY = 86_399


def parse_variants(files: DataFrame) -> DataFrame:
    """Parse file text into one row per variant, with `line_no`, `n_cases`, `label` and `activities`."""
    fields = F.regexp_extract_all("line_text", F.lit(_FIELD_PATTERN), 0)
    variant_lines = (
        _split_lines(files).filter("n_cases > 0").withColumn("fields", fields)
    )
    return variant_lines.selectExpr(
        "* EXCEPT (line_text, fields)",
        "get(fields, 1) AS label",
        "slice(fields, 3, size(fields)) AS activities",
    )


def get_malformed_lines(files: DataFrame) -> DataFrame:
    """Return the non-blank lines that are not valid variant lines."""
    non_variant_lines = _split_lines(files).filter("n_cases = 0").drop("n_cases")
    return non_variant_lines.filter(F.col("line_text").rlike(_FIELD_PATTERN))


def steps_from_variants(variants: DataFrame) -> DataFrame:
    """Build each file's step table directly from its variants, without expanding them into cases."""
    events = variants.select("*", F.posexplode("activities").alias("index", "activity"))
    linked = events.selectExpr(
        "file_name",
        "n_cases",
        "activity",
        "get(activities, index - 1) AS previous",
        "index = size(activities) - 1 AS is_last",
    )
    return count_steps(linked, ["file_name"], weight="n_cases")


def expand_variants(files: DataFrame, first_day: str) -> DataFrame:
    """Explode variants into one event per case and activity, with one day and one log per file.

    Files are numbered from 0 in name order. Case `i` of a variant in file `d` gets the ID
    `<label>.<i>.<d>`, and its events are evenly spaced over day `d`.
    """
    file_days = annotate_all(
        files.select("file_name"), ["file_name"], file_no=RowNumber()
    )
    file_days = file_days.selectExpr("file_name", "file_no - 1 AS day_no")
    variants = parse_variants(
        repartition_across_cores(files.join(file_days, "file_name"))
    )
    cases = explode_range(variants, "n_cases", "case_no")
    second_of_day = f"{_LAST_SECOND_OF_DAY} * (index + 1L) div size(activities)"
    return cases.select(
        "*", F.posexplode("activities").alias("index", "activity")
    ).selectExpr(
        "concat(day_no, '_', file_name) AS log_id",
        "concat(label, '.', case_no, '.', day_no) AS case_id",
        "line_no",
        "index + 1L AS pos",
        "activity",
        f"{day_start_ms(first_day)}L + day_no * {DAY_MS} + ({second_of_day}) * 1000 AS event_ms",
    )


def variant_feed(files: DataFrame, first_day: str) -> DataFrame:
    """Encode the expanded events as log-keyed records, with `feed_pos` in event-time order per key."""
    events = materialize(expand_variants(files, first_day))
    order_cols = ["event_ms", "pos", "case_id", "line_no"]
    key, value = LOG_KEYED.encode()
    return annotate(events, ["log_id"], order_cols, feed_pos=RowNumber()).select(
        key, "feed_pos", value
    )


def _split_lines(files: DataFrame) -> DataFrame:
    """Split files into numbered lines with `n_cases`, which is 0 for non-variant lines."""
    passthrough_cols = [name for name in files.columns if name != "file_text"]
    exploded_lines = F.posexplode(F.split("file_text", "\n")).alias(
        "index", "line_text"
    )
    case_count = F.regexp_extract("line_text", _VARIANT_LINE_PATTERN, 1).try_cast(
        "long"
    )
    lines = repartition_small_scan(files).select(*passthrough_cols, exploded_lines)
    return lines.select(
        *passthrough_cols,
        F.expr("index + 1L AS line_no"),
        "line_text",
        F.zeroifnull(case_count).alias("n_cases"),
    )
