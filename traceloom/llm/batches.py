"""Run vectorized functions on Arrow batches in slices of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from traceloom.llm.columns import text_or_empty

SLICE_BYTES = 2**20


def to_arrow_safe_text(column: str | Column) -> Column:
    """Sanitize text for Arrow UDFs: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(column))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most `slice_bytes` plus one text. Texts are never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
    _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
    for start, length in zip(starts, lengths):
        yield texts.slice(start, length)


def compute_text_columns(
    text: str | Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> dict[str, Column]:
    """Apply `compute` as an Arrow UDF and return the columns of `schema`, keyed by name.

    `compute(texts)` must return one array per field and never receives nulls. Only the text column
    is serialized to Python, once for all output columns.
    """
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_schema))

    def to_struct(arrays: Sequence) -> pa.Array:
        typed_arrays = [
            pa.array(array, field.type)
            for array, field in zip(arrays, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(typed_arrays, fields=fields)

    @F.arrow_udf(result_schema)
    def compute_in_slices(texts: pa.Array) -> pa.Array:
        chunks = [
            to_struct(compute(text_slice))
            for text_slice in iter_text_slices(texts, slice_bytes)
        ]
        return pa.chunked_array(chunks, pa.struct(fields)).combine_chunks()

    result_col = compute_in_slices(to_arrow_safe_text(text))
    return {name: result_col[name] for name in result_schema.fieldNames()}
