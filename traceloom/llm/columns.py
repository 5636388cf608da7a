"""Column expressions and row helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(column: str | Column) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # `lower` is several times faster than `translate` and is equivalent for ASCII-only text.
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def count_words(column: str | Column) -> Column:
    """Count the words in a column, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(column), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "long"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def pack_row() -> Column:
    """Pack all input columns into a `row` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
    """Select the fields of `row`, then `output_cols`, which replace any fields of the same name."""
    field_names = df.schema["row"].dataType.fieldNames()
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in field_names
        if name.lower() not in output_cols
    ]
    return df.select(*passthrough_cols, *output_cols)


def seeded_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Deterministically sample up to `max_rows` distinct rows, regardless of input partitioning."""
    return df.distinct().orderBy(F.xxhash64(F.lit(seed), *df.columns)).limit(max_rows)
