"""Ragged arrays: variable-length segments stored as a flat NumPy array plus segment lengths."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 with full avalanche."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def segment_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment."""
    return np.cumsum(lengths) - lengths


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - segment_starts(lengths), lengths
    )


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each segment of 64-bit integers. Empty segments sum to 0."""
    prefix_sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[np.cumsum(lengths)], prepend=prefix_sums[:1])


def count_per_segment(positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Count how many of the sorted `positions` fall in each segment."""
    return np.diff(np.searchsorted(positions, np.cumsum(lengths)), prepend=0)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def sorted_distinct(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate each segment and return the new values and lengths. Sorts `values` in place."""
    for segment in np.split(values, np.cumsum(lengths)):
        segment.sort()
    segment_indices = segment_ids(lengths)
    run_starts, _ = find_runs(values, segment_indices)
    return values[run_starts], np.bincount(
        segment_indices[run_starts], minlength=len(lengths)
    )


def find_hashes(
    sorted_keys: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up `hashes` in `sorted_keys` and return the indices of the matches in both arrays."""
    # Prefilter with a bitmap of leading bits, which rejects most misses faster than binary search.
    n_bits = len(sorted_keys).bit_length() + 4
    prefix_bitmap = np.zeros(2**n_bits, bool)
    prefix_bitmap[sorted_keys >> (64 - n_bits)] = True
    hash_indices = np.flatnonzero(
        prefix_bitmap.take((hashes >> (64 - n_bits)).view(np.int64))
    )
    key_indices = np.minimum(
        np.searchsorted(sorted_keys, hashes[hash_indices]), len(sorted_keys) - 1
    )
    is_found = sorted_keys[key_indices] == hashes[hash_indices]
    return hash_indices[is_found], key_indices[is_found]


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Convert the segments to an Arrow list array."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.LargeBinaryArray:
    """Return the raw bytes of each segment as an Arrow binary array."""
    offsets = np.append(0, np.cumsum(lengths, dtype=np.int64)) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def from_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and value lengths of an Arrow string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the bytes in `members`."""
    return np.isin(np.arange(256), list(members))


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as spans of their UTF-8 bytes."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, is_word_byte: np.ndarray) -> "Words":
        """Tokenize `texts` into runs of word bytes. `is_word_byte` must be false for a space."""
        data, text_lengths = from_binary_array(
            pc.binary_replace_slice(texts, 0, 0, " ")
        )
        # Padding terminates the last word and makes an 8-byte read safe at any position.
        data = np.append(data, np.full(8, ord(" "), np.uint8))
        in_word = is_word_byte.take(data)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        return cls(data, starts, ends - starts, count_per_segment(starts, text_lengths))

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `max_bytes` bytes."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        hashes = (
            mix64(self._chunks(self.starts, lengths))
            + lengths.astype(np.uint64) * _GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        offsets = 8 * concat_ranges(np.ones_like(long_words), n_extra_chunks)
        chunks = self._chunks(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        hashes[long_words] += segment_sums(
            mix64(mix64(chunks) + offsets.astype(np.uint64)), n_extra_chunks
        )
        return hashes

    def _chunks(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian uint64."""
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
