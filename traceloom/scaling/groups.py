"""Split groups by size, repartition them, and apply Python functions to bounded groups."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from traceloom.scaling.limits import get_min_partitions, is_small
from traceloom.scaling.scratch import materialize
from traceloom.session import session_settings

_ROWS_PER_BATCH = 4_096
_BYTES_PER_BATCH = 2**20
_BYTES_PER_SLICE = 2**18
_RANGE_BLOCK_SIZE = 1_024


def split_by_size(
    df: DataFrame, keys: Sequence[str], limit: int, size: Column | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of groups within `limit` and the rows of larger groups (None if none exist).

    `size` is an aggregate expression, by default the row count; rows of large groups include it as
    `group_size`. `df` is read more than once, so it should be materialized.
    """
    size = F.count("*") if size is None else size
    large_groups = (
        df.groupBy(*keys).agg(size.alias("group_size")).where(f"group_size > {limit}")
    )
    if large_groups.isEmpty():
        return df, None
    large_groups = materialize(large_groups)
    return df.join(large_groups, list(keys), "left_anti"), df.join(
        large_groups, list(keys)
    )


def join_skewed_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join `df`, which may have hot keys, to a `lookup_df` that was aggregated by the join keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. An aggregate already partitioned by the join keys does not, so it is rebalanced first.
    """
    return df.join(lookup_df.hint("rebalance"), list(keys))


def repartition_across_cores(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Repartition across all cores, by `keys` or round-robin, ahead of compute-heavy work."""
    return df.repartition(get_min_partitions(df), *keys)


def join_tiles(
    left: DataFrame, right: DataFrame, tile_keys: Sequence[str]
) -> DataFrame:
    """Run a many-to-many join within tiles of bounded size, partitioned across all cores.

    The output is far larger than the inputs, so the join avoids broadcasting and coalescing.
    """
    return repartition_across_cores(left, tile_keys).join(
        repartition_across_cores(right, tile_keys).hint("merge"), list(tile_keys)
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Apply `repartition_across_cores` only if `df` is too small for its scan to use all cores."""
    return repartition_across_cores(df) if is_small(df) else df


def explode_range(df: DataFrame, count_expr: str, index_col: str) -> DataFrame:
    """Repeat each row `count_expr` (at least 1) times, numbered from 1 in `index_col`.

    Large ranges are split into blocks and repartitioned, so one row cannot cause a straggler task.
    """
    block_size = _RANGE_BLOCK_SIZE
    blocks = df.selectExpr(
        "*", f"explode(sequence(1L, {count_expr}, {block_size}L)) AS _first"
    )
    index_expr = f"explode(sequence(_first, least(_first + {block_size - 1}, {count_expr}))) AS {index_col}"
    return repartition_across_cores(blocks).selectExpr("*", index_expr).drop("_first")


def limit_arrow_batch_size(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that caps Arrow batches at about 1 MB in the session of `df`.

    Spark's default of 10,000 rows is too many when each row is a whole document, net or graph. Only
    actions run inside the context are affected.
    """
    settings = {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BYTES_PER_BATCH)}
    return session_settings(df.sparkSession, settings)


def flat_map_rows(
    df: DataFrame,
    keep_cols: Sequence[str],
    arg_cols: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call `func` on each row's `arg_cols`; emit `keep_cols` followed by each tuple it yields.

    Data is exchanged as Arrow batches. Results are streamed, so one row may yield any number of
    them. Rows are many times larger as Python objects, so wide rows are processed a few at a time.
    """
    added_schema = StructType.fromDDL(schema)
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]
    input_df = df.select(*dict.fromkeys([*keep_cols, *arg_cols]))
    output_schema = StructType(
        [*(input_df.schema[name] for name in keep_cols), *added_schema]
    )
    output_cols = output_schema.fieldNames()

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            results = (
                (index, *values)
                for index, cells in enumerate(zip(*(batch[name] for name in arg_cols)))
                for values in func(*(cell.as_py() for cell in cells))
            )
            while chunk := list(islice(results, _ROWS_PER_BATCH)):
                indices, *columns = zip(*chunk)
                passthrough_arrays = (
                    batch.select(list(keep_cols)).take(pa.array(indices)).columns
                )
                added_arrays = [
                    pa.array(column, arrow_type)
                    for column, arrow_type in zip(columns, arrow_types)
                ]
                yield pa.record_batch(
                    passthrough_arrays + added_arrays, names=output_cols
                )

    return input_df.mapInArrow(map_batches, output_schema)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield all rows in order, in slices of about `_BYTES_PER_SLICE` bytes and at least one row."""
    for batch in batches:
        rows_per_slice = max(1, len(batch) * _BYTES_PER_SLICE // max(1, batch.nbytes))
        for start in range(0, len(batch), rows_per_slice):
            yield batch.slice(start, rows_per_slice)
