"""Vectorized byte-pair encoding (BPE) merges over batches of symbol sequences."""

import heapq
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from traceloom.llm import ragged

_NO_RANK = np.iinfo(np.int32).max
# Each merge round scans all symbols, so the vectorized path is quadratic in sequence length.
_MAX_VECTORIZED_LENGTH = 256


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: the symbol each pair merges into, and the rank of each merged symbol.

    Symbol `len(ranks) - 1` is the `none` sentinel, which never merges and has no rank.
    `neighbours` holds the pairs of base symbols that are adjacent in any vocabulary token.
    """

    pairs: np.ndarray
    products: np.ndarray
    ranks: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[str, int] | Mapping[bytes, int]) -> "MergeTable":
        """Build a table with ids in `ranks` order. Two tokens merge if their concatenation is a token."""
        vocab = {token: token_id for token_id, token in enumerate(ranks)}
        sentinel = len(vocab)
        merges = sorted(
            (vocab[token[:split]] * (sentinel + 1) + vocab[token[split:]], merged_id)
            for token, merged_id in vocab.items()
            for split in range(1, len(token))
            if token[:split] in vocab and token[split:] in vocab
        )
        pair_keys, merged_ids = np.array([*merges, ((sentinel + 1) ** 2, sentinel)]).T
        base_sequences = (
            [vocab.get(t[i : i + 1], sentinel) for i in range(len(t))] for t in vocab
        )
        bigrams = [
            a * (sentinel + 1) + b
            for sequence in base_sequences
            for a, b in pairwise(sequence)
        ]
        all_ranks = np.int32([*ranks.values(), _NO_RANK])
        return cls(
            pair_keys.copy(), merged_ids.astype(np.int32), all_ranks, np.unique(bigrams)
        )

    @property
    def none(self) -> int:
        return len(self.ranks) - 1

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged symbol for each pair, or `none` if no merge rule applies."""
        pair_keys = left.astype(np.int64) * len(self.ranks) + right
        indices = np.searchsorted(self.pairs, pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.products[indices], self.none
        )

    def count_survivors(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's token count after all merges. Sequences must be non-empty."""
        # Split long sequences (e.g. from scripts without spaces) at boundaries no token can span.
        long_idx = np.flatnonzero(np.repeat(lengths > _MAX_VECTORIZED_LENGTH, lengths))
        bigrams = (
            symbols[long_idx - 1].astype(np.int64) * len(self.ranks) + symbols[long_idx]
        )
        is_start = np.zeros(len(symbols), bool)
        is_start[long_idx] = ~np.isin(bigrams, self.neighbours, kind="sort")
        is_start[ragged.segment_starts(lengths)] = True
        starts = np.flatnonzero(is_start)
        token_counts = self._count_in_parts(
            symbols, np.diff(starts, append=len(symbols))
        )
        return ragged.segment_sums(
            token_counts, ragged.count_per_segment(starts, lengths)
        )

    def _count_in_parts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        is_long = lengths > _MAX_VECTORIZED_LENGTH
        token_counts = lengths.copy()
        short_symbols = symbols[np.repeat(~is_long, lengths)]
        token_counts[~is_long] = self._merge_in_rounds(short_symbols, lengths[~is_long])
        if is_long.any():
            merge_rules = dict(zip(self.pairs.tolist(), self.products.tolist()))
            starts = ragged.segment_starts(lengths)
            ranks = self.ranks.tolist()
            for index in np.flatnonzero(is_long):
                sequence = symbols[starts[index] :][: lengths[index]].tolist()
                token_counts[index] = _merge_with_priority_queue(
                    sequence, merge_rules, ranks
                )
        return token_counts

    def _merge_in_rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge the leftmost lowest-rank pair of every sequence per round; return the token counts."""
        token_counts = lengths.copy()
        active = np.arange(len(lengths))
        candidates = self.merged(symbols, np.roll(symbols, -1))
        candidates[np.cumsum(lengths) - 1] = self.none
        while len(active):
            starts = ragged.segment_starts(lengths)
            priorities = (self.ranks[candidates].astype(np.int64) << 32) + np.arange(
                len(symbols)
            )
            min_priorities = np.minimum.reduceat(priorities, starts)
            can_merge = min_priorities >> 32 != _NO_RANK
            merge_idx = min_priorities[can_merge] & 0xFFFFFFFF
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[merge_idx + 1] = False
            active = active[can_merge]
            starts = starts[can_merge]
            lengths = lengths[can_merge]

            symbols[merge_idx], candidates[merge_idx] = candidates[merge_idx], self.none
            with_prev = merge_idx[merge_idx > starts]
            with_next = merge_idx[merge_idx + 2 < starts + lengths]
            candidates[with_prev - 1] = self.merged(
                symbols[with_prev - 1], symbols[with_prev]
            )
            candidates[with_next] = self.merged(
                symbols[with_next], symbols[with_next + 2]
            )
            symbols = symbols[keep_mask]
            candidates = candidates[keep_mask]
            lengths = lengths - 1
            token_counts[active] = lengths
        return token_counts


def _merge_with_priority_queue(
    symbols: list[int], merge_rules: dict[int, int], ranks: list[int]
) -> int:
    """Return the token count of one long sequence, merging in O(n log n) with a heap and linked list."""
    n_tokens, sentinel = len(symbols), len(ranks) - 1
    symbols = [sentinel, *symbols, sentinel]
    next_idx = list(range(1, n_tokens + 3))
    prev_idx = list(range(-1, n_tokens + 1))
    heap = []

    def lookup_merge(index: int) -> int | None:
        return merge_rules.get(symbols[index] * len(ranks) + symbols[next_idx[index]])

    def push_candidate(index: int) -> None:
        if (merged_id := lookup_merge(index)) is not None:
            heapq.heappush(heap, (ranks[merged_id], index, merged_id))

    for position in range(1, n_tokens):
        push_candidate(position)
    while heap:
        _, position, candidate = heapq.heappop(heap)
        if lookup_merge(position) == candidate:
            right_idx = next_idx[position]
            symbols[position], symbols[right_idx] = candidate, sentinel
            next_idx[position] = next_idx[right_idx]
            prev_idx[next_idx[position]] = position
            n_tokens -= 1
            push_candidate(prev_idx[position])
            push_candidate(position)
    return n_tokens
