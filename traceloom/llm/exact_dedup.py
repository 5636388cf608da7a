"""Exact deduplication using most-significant-digit (MSD) radix partitioning.

Documents are bucketed by their leading bytes, and each bucket is split on the following bytes until
it holds a single document or its texts are exhausted. Bytes are compared directly, so hash
collisions cannot cause false matches.

Buckets too large for one task are split across the cluster using only aggregate counts. All other
buckets are shuffled once and fully refined within a task. A large bucket whose texts are exhausted
is a duplicate group; it is reduced by partial aggregation and never shuffled to a single task.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from traceloom.llm.columns import lower_ascii, pack_row, text_or_empty, unpack_row
from traceloom.llm.ragged import find_runs
from traceloom.scaling.limits import get_shuffle_partitions
from traceloom.scaling.scratch import materialize, materialize_with_metric

_OUTPUT_COLUMNS = ["keep_id", "group_size", "kept"]
# A radix digit is a byte slice. Its width grows at each level, so long texts need few levels.
_INITIAL_DIGIT_BYTES = 128
_DIGIT_GROWTH_FACTOR = 8
_ROW_OVERHEAD_BYTES = 64
_MIN_BUCKET_BYTES = 2**16
_BUCKET_KEY = ["parent", "digit"]


def mark_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    ignore_ascii_case: bool = True,
    max_part_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept`, marking the largest id per distinct text as kept.

    Exactly one row per group is `kept`, even if rows or ids are duplicated. Null ids sort lowest,
    and null text is treated as an empty string. `max_part_bytes` limits the size of a bucket that a
    task refines in memory; it does not affect the result.
    """
    text = text_or_empty(F.col("row")[text_col])
    row_bytes = F.octet_length(text) + _ROW_OVERHEAD_BYTES
    rows = docs.select(pack_row(), F.lit(0).cast("long").alias("parent"))
    small_bucket_dfs = []
    results = []
    byte_limit = None
    depth, width = 0, _INITIAL_DIGIT_BYTES
    while True:
        rows = rows.withColumn(
            "digit", _radix_digit(text, depth, width, ignore_ascii_case)
        )
        buckets, total_bytes = _find_large_buckets(
            rows, row_bytes, min(max_part_bytes, _MIN_BUCKET_BYTES)
        )
        target_bytes = max(
            total_bytes // (2 * get_shuffle_partitions(docs)), _MIN_BUCKET_BYTES
        )
        byte_limit = byte_limit or min(max_part_bytes, target_bytes)
        large_buckets = buckets.filter(F.col("n_bytes") > byte_limit).drop("n_bytes")
        small_bucket_rows = rows.join(large_buckets, _BUCKET_KEY, "left_anti")
        small_bucket_dfs.append(
            small_bucket_rows.select("row", F.lit(depth).alias("depth"), *_BUCKET_KEY)
        )

        is_exhausted = F.length("digit") < width
        n_exhausted, n_active = large_buckets.agg(
            F.count_if(is_exhausted), F.count_if(~is_exhausted)
        ).first()
        if n_exhausted or n_active:
            row_id = F.monotonically_increasing_id().alias("serial")
            rows = rows.join(large_buckets, _BUCKET_KEY).select(
                "row",
                F.col("part").alias("parent"),
                is_exhausted.alias("has_ended"),
                row_id,
            )
            rows = materialize(rows)
        if n_exhausted:
            results.append(_mark_known_duplicates(rows.filter("has_ended"), id_col))
        if not n_active:
            break
        rows = rows.filter("NOT has_ended")
        depth = depth + width
        width = width * _DIGIT_GROWTH_FACTOR

    small_bucket_rows = reduce(DataFrame.unionByName, small_bucket_dfs)
    results.append(
        _mark_within_partitions(small_bucket_rows, id_col, text_col, ignore_ascii_case)
    )
    return unpack_row(reduce(DataFrame.unionByName, results), _OUTPUT_COLUMNS)


def _radix_digit(
    text: Column, depth: int, width: int, ignore_ascii_case: bool
) -> Column:
    """Return up to `width` bytes of `text`, starting at byte offset `depth`."""
    prefix = F.substring(text, 1, min(depth + width, 2**31 - 1))
    prefix = lower_ascii(prefix) if ignore_ascii_case else prefix
    return F.substring(prefix.cast("binary"), depth + 1, min(width, 2**31 - 2 - depth))


def _find_large_buckets(
    rows: DataFrame, row_bytes: Column, min_bytes: int
) -> tuple[DataFrame, int]:
    """Return the multi-row buckets over `min_bytes`, with unique ids, and the total input bytes."""
    observation = Observation()
    buckets = (
        rows.groupBy(_BUCKET_KEY)
        .agg(F.count("*").alias("n_rows"), F.sum(row_bytes).alias("n_bytes"))
        .observe(observation, F.sum("n_bytes").alias("n_bytes"))
        .filter((F.col("n_rows") > 1) & (F.col("n_bytes") > min_bytes))
        .select(*_BUCKET_KEY, "n_bytes", F.monotonically_increasing_id().alias("part"))
    )
    buckets, n_buckets = materialize_with_metric(buckets, F.count("*"))
    return buckets, observation.get["n_bytes"] if n_buckets else 0


def _mark_known_duplicates(rows: DataFrame, id_col: str) -> DataFrame:
    """Mark rows whose `parent` bucket is known to contain only identical texts."""
    sort_key = F.struct(F.col("row")[id_col].alias("id"), "serial")
    groups = rows.groupBy("parent").agg(
        F.max(sort_key).alias("top"), F.count("*").alias("group_size")
    )
    return rows.join(materialize(groups), "parent").selectExpr(
        "row", "top.id AS keep_id", "group_size", "serial = top.serial AS kept"
    )


def _mark_within_partitions(
    rows: DataFrame, id_col: str, text_col: str, ignore_case: bool
) -> DataFrame:
    row_field = rows.schema["row"]
    id_type = rows.select(F.col("row")[id_col]).schema[0].dataType
    schema = StructType([row_field]).add("keep_id", id_type).add("group_size", "long")
    partition_cols = ["depth", *_BUCKET_KEY]
    sorted_rows = rows.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols
    )
    mark_batch = partial(_mark_batch, id_col, text_col, ignore_case)
    return sorted_rows.mapInArrow(
        lambda batches: map(mark_batch, _rebatch_by_bucket(batches)),
        schema.add("kept", "boolean"),
    )


def _find_bucket_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    digit_codes = batch["digit"].dictionary_encode().indices
    return find_runs(
        batch["depth"].to_numpy(), batch["parent"].to_numpy(), digit_codes.to_numpy()
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no bucket spans two batches."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        last_start = _find_bucket_runs(batch)[0][-1]
        if last_start:
            yield batch.slice(0, last_start)
        pending = batch.take(np.arange(last_start, len(batch)))
    if pending is not None:
        yield pending


def _mark_batch(
    id_col: str, text_col: str, ignore_case: bool, batch: pa.RecordBatch
) -> pa.RecordBatch:
    ids = batch["row"].field(id_col)
    texts = (
        batch["row"].field(text_col).cast(pa.string()).fill_null("").cast(pa.binary())
    )
    groups = _refine_radix_groups(
        texts, np.repeat(*_find_bucket_runs(batch)), ignore_case
    )
    id_order = pc.array_sort_indices(ids, order="descending").to_numpy()
    _, first_idx, group_idx, sizes = np.unique(
        groups[id_order], return_index=True, return_inverse=True, return_counts=True
    )
    group_idx = group_idx[np.argsort(id_order)]
    keep_idx = id_order[first_idx][group_idx]
    output_arrays = [
        ids.take(keep_idx),
        sizes[group_idx],
        keep_idx == np.arange(len(batch)),
    ]
    return pa.record_batch(
        [batch["row"], *output_arrays], names=["row", *_OUTPUT_COLUMNS]
    )


def _refine_radix_groups(
    texts: pa.BinaryArray, groups: np.ndarray, ignore_case: bool
) -> np.ndarray:
    """Split `groups` by digit until each holds identical texts. A group's id is a member's index."""
    active = np.flatnonzero(np.bincount(groups)[groups] > 1)
    suffixes = texts.take(active)
    width = _INITIAL_DIGIT_BYTES
    while len(active):
        digits = pc.binary_slice(suffixes, 0, width)
        digits = pc.ascii_lower(digits.view(pa.string())) if ignore_case else digits
        bucket_keys = (
            groups[active] * len(texts) + digits.dictionary_encode().indices.to_numpy()
        )
        _, first_idx, bucket_idx, sizes = np.unique(
            bucket_keys, return_index=True, return_inverse=True, return_counts=True
        )
        groups[active] = active[first_idx][bucket_idx]
        still_active = (sizes[bucket_idx] > 1) & (
            pc.binary_length(digits).to_numpy() == width
        )
        suffixes = pc.binary_replace_slice(suffixes.filter(still_active), 0, width, b"")
        active, width = active[still_active], 2 * width
    return groups
