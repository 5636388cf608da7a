"""Choose how many documents of each length to select to fill a token budget."""

import numpy as np

from traceloom.llm.ragged import concat_ranges


def fit_budget(
    lengths: np.ndarray,
    counts: np.ndarray,
    budget: int,
    reserve: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return how many of the `counts` documents of each positive length to select for `budget`.

    All but roughly `reserve` tokens are allocated proportionally to preserve the length
    distribution. The remainder is filled as closely as possible by solving subset sum on the
    unselected documents, so a budget of at most `reserve` is met exactly if any subset sums to it.
    """
    order = rng.permutation(len(lengths))
    lengths, counts = lengths[order], counts[order]
    selected = _allocate_proportionally(lengths, counts, max(budget - reserve, 0))
    selected += _solve_subset_sum(
        lengths, counts - selected, budget - int(selected @ lengths), rng
    )
    return selected[np.argsort(order)]


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Select the same fraction of each length within `budget`, carrying rounding error forward."""
    total_tokens = int(lengths @ counts)
    cumulative_tokens = 0
    allocated_tokens = 0
    selected = np.zeros_like(counts)
    for index, (length, count) in enumerate(zip(lengths.tolist(), counts.tolist())):
        cumulative_tokens += length * count
        n_docs = min(
            count,
            (cumulative_tokens * budget // total_tokens - allocated_tokens) // length,
        )
        selected[index] = n_docs
        allocated_tokens += n_docs * length
    return selected


def _solve_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Solve bounded subset sum by dynamic programming over sums up to twice the budget.

    Binary splitting turns each count into 0/1 knapsack items of 1, 2, 4, ... documents. The first
    item to reach each sum is recorded so the subset can be recovered by backtracking. If two sums
    are equally close to the budget, the smaller is chosen.
    """
    counts = np.minimum(counts, 2 * budget // lengths)
    n_items = np.frexp(counts)[1]
    length_idx = np.repeat(np.arange(len(counts)), n_items)
    powers = 2 ** concat_ranges(np.zeros_like(counts), n_items)
    docs_per_item = np.minimum(powers, counts[length_idx] - powers + 1)
    weights = docs_per_item * lengths[length_idx]

    weight_gcd = max(int(np.gcd.reduce(weights)), 1)
    target_sum = (budget + (weight_gcd - 1) // 2) // weight_gcd * weight_gcd
    is_reachable = np.zeros(2 * budget + 1, bool)
    is_reachable[0] = True
    backpointers = np.zeros(2 * budget + 1, np.int64)
    for item in rng.permutation(len(weights)):
        if is_reachable[target_sum]:
            break
        weight = weights[item]
        new_sums = (
            np.flatnonzero(is_reachable[:-weight] > is_reachable[weight:]) + weight
        )
        is_reachable[new_sums], backpointers[new_sums] = True, item

    reachable_sums = np.flatnonzero(is_reachable)
    remaining = reachable_sums[np.argmin(np.abs(reachable_sums - budget))]
    selected = np.zeros_like(counts)
    while remaining:
        item = backpointers[remaining]
        selected[length_idx[item]] += docs_per_item[item]
        remaining -= weights[item]
    return selected
