"""Compress the shingle sets of a corpus into equivalence classes of shared shingles.

Shingles that occur in exactly the same sets are interchangeable when computing overlaps, so they
form one class. Each set becomes a short list of weighted classes, and the intersection size of two
sets is the total weight of their common classes. Shingles unique to one set are dropped.

A shingle is identified by a 64-bit hash, and a set by its size and a 64-bit hash of its shingles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traceloom.llm import ragged
from traceloom.llm.batches import (
    to_arrow_safe_text,
    compute_text_columns,
    iter_text_slices,
)
from traceloom.scaling.limits import get_shuffle_partitions
from traceloom.scaling.scratch import AppendableScratchTable
from traceloom.session import session_settings

SET_KEY = ["size", "digest"]

_IS_WORD_BYTE = ~ragged.byte_lookup_table(b" \t\n\v\f\r")
_SET_RECORD_DTYPE = np.dtype(
    [("digest", "<i8"), ("size", "<i4"), ("n_shingles", "<i4")]
)
_BLOCK_SCHEMA = "shard int, holders binary, shingles binary"
_CLASS_SCHEMA = "size int, digest long, class long, n_sets double, weight long"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SHINGLES_PER_SHARD = 2**21
_SHINGLES_PER_BLOCK = 2**20
_MAX_CACHED_SETS = 2**18
# A shingle found in at least this many sets of one slice is a hot-key candidate.
# At most `_MAX_HOT_SHINGLES` are sent to the tasks.
_HOT_SHINGLE_MIN_COUNT = 8
_MAX_HOT_SHINGLES = 2**18


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct shingles of each text in a batch, with the `sizes` of these sets."""

    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Build the shingle set of each text.

        A text with fewer than `shingle_words` words yields one shingle, or none if it has no words.
        """
        words = ragged.Words.of(pc.ascii_lower(texts), _IS_WORD_BYTE)
        # Zero-pad each text so that a short text's shingle does not extend into the next text.
        text_starts = ragged.segment_starts(words.per_text + shingle_words)
        padded = np.zeros(
            len(words.starts) + (len(texts) + 1) * shingle_words, np.uint64
        )
        padded[ragged.concat_ranges(text_starts, words.per_text)] = words.hashes()
        hashes = np.zeros(len(padded) - shingle_words, np.uint64)
        for offset in range(shingle_words):
            hashes = ragged.mix64(hashes + padded[offset : offset + len(hashes)])

        counts = np.maximum(words.per_text - shingle_words + 1, words.per_text > 0)
        return cls(
            *ragged.sorted_distinct(
                hashes[ragged.concat_ranges(text_starts, counts)], counts
            )
        )

    def digests(self) -> np.ndarray:
        return ragged.segment_sums(self.shingles, self.sizes).view(np.int64)

    def unseen(self, seen: set[tuple[int, int]]) -> "ShingleSets":
        """Return the distinct sets that are not yet in `seen`, and add their keys to it."""
        is_new = np.zeros(len(self.sizes), bool)
        for i, key in enumerate(zip(self.sizes.tolist(), self.digests().tolist())):
            is_new[i] = key not in seen
            seen.add(key)
        return ShingleSets(
            self.shingles[np.repeat(is_new, self.sizes)], self.sizes[is_new]
        )


def shingle_set_columns(text_col: str, shingle_words: int) -> dict[str, Column]:
    """Return columns for the `size` and `digest` of each text's shingle set.

    The `frequent` column lists each slice's hot-key candidates in the first row of that slice.
    """

    def summarize_sets(texts: pa.Array) -> tuple:
        sets = ShingleSets.of(texts, shingle_words)
        shingles, counts = np.unique(sets.unseen(set()).shingles, return_counts=True)
        frequent = shingles[counts >= _HOT_SHINGLE_MIN_COUNT].view(np.int64)
        list_lengths = len(frequent) * (np.arange(len(texts)) == 0)
        return sets.sizes, sets.digests(), ragged.to_list_array(frequent, list_lengths)

    return compute_text_columns(
        text_col, summarize_sets, "size int, digest long, frequent array<long>"
    )


@dataclass(frozen=True)
class _ShardBatch:
    """One wave of `count` shards out of `n_shards`, starting at `first`, with the `hot` shingles."""

    first: int
    count: int
    n_shards: int
    hot: np.ndarray

    def shards_of(self, shingles: np.ndarray, digests: np.ndarray) -> np.ndarray:
        """Return each shingle's shard relative to `first`; at least `count` if in another wave."""
        keys = shingles.copy()
        hot_positions, _ = ragged.find_hashes(self.hot, shingles)
        keys[hot_positions] ^= digests.view(np.uint64)[hot_positions]
        return keys % self.n_shards - self.first


def compute_shared_classes(
    docs: DataFrame, sets: DataFrame, text_col: str, shingle_words: int, n_waves: int
) -> DataFrame:
    """Return one row per distinct set and `class`, with its `weight` and set frequency `n_sets`.

    `sets` holds the `shingle_set_columns` of `docs`. Every shingle is shuffled once, packed into
    blocks, to a shard of bounded size. Shards are processed in `n_waves` passes, each of which
    rescans the texts and deletes its shuffle files before the next begins.

    To avoid skew, each hot shingle forms its own class and is salted across all shards. Its
    `n_sets` is not a true count and only serves to rank it above all other classes. The choice of
    hot shingles does not affect the overlaps.
    """
    spark, (hot_shingles, slice_counts) = docs.sparkSession, _find_hot_shingles(sets)
    n_rows, n_shingles = sets.agg(F.count("*"), F.zeroifnull(F.sum("size"))).first()
    wave_size = max(
        spark.sparkContext.defaultParallelism,
        n_shingles // _SHINGLES_PER_SHARD // n_waves,
    )

    def classify_shard(shard: pa.Table) -> pa.Table:
        return _classify_shingles(shard, hot_shingles, slice_counts * float(n_rows))

    class_table = AppendableScratchTable(spark)
    for wave_index in range(n_waves):
        wave = _ShardBatch(
            wave_index * wave_size, wave_size, n_waves * wave_size, hot_shingles
        )
        pack = partial(_pack_blocks, shingle_words, wave)
        blocks = docs.select(to_arrow_safe_text(text_col)).mapInArrow(
            pack, _BLOCK_SCHEMA
        )
        shards = blocks.repartitionById(
            min(wave_size, get_shuffle_partitions(docs)), "shard"
        ).groupBy("shard")
        with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
            class_table.add(shards.applyInArrow(classify_shard, _CLASS_SCHEMA))
    by_set = (
        class_table.read().repartition(*SET_KEY).groupBy(*SET_KEY, "class", "n_sets")
    )
    return by_set.agg(F.sum("weight").alias("weight"))


def _find_hot_shingles(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles frequent in the most slices, sorted by hash, and their slice counts."""
    slice_counts = (
        sets.select(F.explode("frequent").alias("shingle")).groupBy("shingle").count()
    )
    top_shingles = (
        slice_counts.orderBy(F.desc("count"), "shingle")
        .limit(_MAX_HOT_SHINGLES)
        .toArrow()
    )
    shingles = top_shingles["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], top_shingles["count"].to_numpy()[order]


def _pack_blocks(
    shingle_words: int, wave: _ShardBatch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack shingle sets into blocks, deduplicating per task so duplicate texts do not cause skew."""
    pending, n_pending, seen = [], 0, set()
    for texts in chain.from_iterable(iter_text_slices(batch[0]) for batch in batches):
        if len(seen) > _MAX_CACHED_SETS:
            seen.clear()
        pending.append(ShingleSets.of(texts, shingle_words).unseen(seen))
        n_pending += len(pending[-1].shingles) + len(texts)
        if n_pending >= _SHINGLES_PER_BLOCK:
            yield _pack_by_shard(pending, wave)
            pending, n_pending = [], 0
    if pending:
        yield _pack_by_shard(pending, wave)


def _pack_by_shard(parts: list[ShingleSets], wave: _ShardBatch) -> pa.RecordBatch:
    """Return one row per shard, with its shingles grouped by set and a metadata record per set."""
    shingles = np.concatenate([part.shingles for part in parts])
    sizes = np.concatenate([part.sizes for part in parts])
    digests = ShingleSets(shingles, sizes).digests()
    set_ids = ragged.segment_ids(sizes)
    shards = wave.shards_of(shingles, digests[set_ids])
    selected = np.flatnonzero(shards < wave.count)
    selected = selected[
        shards[selected].astype(np.min_scalar_type(wave.count)).argsort(kind="stable")
    ]
    shards = shards[selected]
    set_ids = set_ids[selected]

    starts, counts = ragged.find_runs(shards, set_ids)
    set_records = np.empty(len(starts), _SET_RECORD_DTYPE)
    set_records["digest"], set_records["size"] = (
        digests[set_ids[starts]],
        sizes[set_ids[starts]],
    )
    set_records["n_shingles"] = counts
    shard_starts, n_records = ragged.find_runs(shards[starts])
    packed = ragged.to_binary_array(
        shingles[selected], ragged.segment_sums(counts, n_records)
    )
    return pa.record_batch(
        {
            "shard": shards[starts[shard_starts]].astype(np.int32),
            "holders": ragged.to_binary_array(set_records, n_records).cast(pa.binary()),
            "shingles": packed.cast(pa.binary()),
        }
    )


def _classify_shingles(
    shard: pa.Table, hot_shingles: np.ndarray, hot_ranks: np.ndarray
) -> pa.Table:
    """Group a shard's shared shingles by the sets containing them; emit class weights per set."""
    set_records = np.frombuffer(
        b"".join(shard["holders"].to_pylist()), _SET_RECORD_DTYPE
    )
    shingles = np.frombuffer(b"".join(shard["shingles"].to_pylist()), np.uint64)
    set_hashes = ragged.mix64(
        set_records["digest"].astype(np.uint64) + set_records["size"].astype(np.uint64)
    )
    set_hashes, first_record, record_to_set = np.unique(
        set_hashes, return_index=True, return_inverse=True
    )

    sorted_shingles = np.sort(shingles)
    candidates = np.union1d(
        sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]], hot_shingles
    )
    positions, shingle_ids = ragged.find_hashes(candidates, shingles)
    owner_ids = np.searchsorted(
        np.cumsum(set_records["n_shingles"]), positions, side="right"
    )
    # Deduplicate (shingle, set) pairs: duplicate texts have the same set, which must count once.
    shingle_ids, owner_ids = np.divmod(
        _deduplicate_sorted(shingle_ids * len(set_hashes) + record_to_set[owner_ids]),
        len(set_hashes),
    )
    starts, n_sets = ragged.find_runs(shingle_ids)

    class_ids = ragged.segment_sums(set_hashes[owner_ids], n_sets)
    frequencies = n_sets.astype(float)
    hot_positions, hot_indices = ragged.find_hashes(
        hot_shingles, candidates[shingle_ids[starts]]
    )
    class_ids[hot_positions], frequencies[hot_positions] = (
        hot_shingles[hot_indices],
        hot_ranks[hot_indices],
    )
    shared = np.flatnonzero(frequencies > 1)
    class_ids, first_indices, weights = np.unique(
        class_ids[shared], return_index=True, return_counts=True
    )
    starts = starts[shared[first_indices]]
    n_sets = n_sets[shared[first_indices]]
    members = set_records[first_record[owner_ids[ragged.concat_ranges(starts, n_sets)]]]
    return pa.table(
        {
            "size": members["size"],
            "digest": members["digest"],
            "class": np.repeat(class_ids, n_sets).view(np.int64),
            "n_sets": np.repeat(frequencies[shared[first_indices]], n_sets),
            "weight": np.repeat(weights, n_sets),
        }
    )


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[ragged.find_runs(values)[0]]
