from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    make_docs_df,
    replace_random_words,
    make_text_df,
    prose,
    words,
)
from traceloom.llm import jaccard_join, shingle_classes
from traceloom.llm.jaccard_join import (
    SimilarityConfig,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from traceloom.scaling import limits


def shingle_set(text, size):
    tokens = (text or "").encode().lower().split()
    n_shingles = max(len(tokens) - size + 1, bool(tokens))
    return frozenset(tuple(tokens[start : start + size]) for start in range(n_shingles))


def brute_force_similar_pairs(texts, config):
    shingle_sets = [shingle_set(text, config.shingle_words) for text in texts]
    return [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and 100 * len(x & y) >= config.percent * len(x | y)
    ]


def brute_force_components(texts, config):
    labels = list(range(len(texts)))
    for a, b, _ in brute_force_similar_pairs(texts, config):
        low, high = sorted([labels[a], labels[b]])
        labels = [low if label == high else label for label in labels]
    return labels


def generate_overlapping_texts(seed):
    """Generate texts with many pairs close to any similarity threshold.

    Combines chained edits, sliding-window excerpts and recombined passages.
    """
    rng, texts = Random(seed), list(EDGE_CASE_TEXTS)
    for _ in range(3):
        variants = [prose(rng, 80)]
        for _ in range(14):
            variants.append(
                replace_random_words(rng, rng.choice(variants), rng.randint(0, 3))
            )
        texts += variants
    tokens = words(rng, 200)
    texts += [
        " ".join(tokens[start:][: rng.randint(50, 80)]) for start in range(0, 120, 5)
    ]
    passages = [prose(rng, 25) for _ in range(6)]
    texts += [" ".join(rng.sample(passages, rng.randint(1, 5))) for _ in range(40)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(2, 50, 1, 1), SimilarityConfig(1, 90)],
)
def test_groups_match_brute_force(spark, set_limit, similarity):
    set_limit(limits.TILE_MEMBERS, 3)
    texts = generate_overlapping_texts(similarity.percent)
    groups_df = find_near_duplicate_groups(make_docs_df(spark, texts), similarity)
    assert collect_ordered_by_id(groups_df, "component_id") == brute_force_components(
        texts, similarity
    )


def test_pairs_and_link_counts_match_brute_force(spark, set_limit):
    set_limit(limits.TILE_MEMBERS, 3)
    texts = generate_overlapping_texts(0)
    expected_pairs = brute_force_similar_pairs(texts, SimilarityConfig())
    pairs_df, members_df = find_similar_pairs(make_docs_df(spark, texts))
    duplicate_ids = {b for _, b, jaccard in expected_pairs if jaccard == 1}
    assert_same_rows(
        pairs_df.collect(),
        [pair for pair in expected_pairs if not duplicate_ids & set(pair[:2])],
    )
    degrees = [
        sum(doc_id in pair[:2] for pair in expected_pairs)
        for doc_id in range(len(texts))
    ]
    assert collect_ordered_by_id(members_df, "n_links") == degrees


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"]
    assert collect_ordered_by_id(
        find_near_duplicate_groups(make_docs_df(spark, texts)), "component_id"
    ) == [0, 0, 2, 3]


def test_large_near_duplicate_group_requires_few_comparisons(spark, monkeypatch):
    rng = Random(3)
    original_verify = jaccard_join._verified
    comparison_counts = []

    def verify_spy(pairs_df, *args):
        comparison_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    base = prose(rng, 200)
    texts = [replace_random_words(rng, base, 1) for _ in range(600)] + [
        base[: len(base) // 2]
    ] * 200
    groups_df = find_near_duplicate_groups(make_docs_df(spark, texts))
    assert collect_ordered_by_id(groups_df, "component_id") == [0] * 600 + [600] * 200
    assert sum(comparison_counts) < 3 * 600


def test_skips_comparing_texts_with_high_overlap_below_threshold(spark, monkeypatch):
    monkeypatch.delattr(jaccard_join, "_pairs_across_labels")
    rng = Random(5)
    boilerplate = prose(rng, 84)
    texts = [f"{boilerplate} own{doc_id} {prose(rng, 19)}" for doc_id in range(500)]
    assert collect_ordered_by_id(
        find_near_duplicate_groups(make_docs_df(spark, texts)), "component_id"
    ) == list(range(500))


def test_duplicates_and_hot_shingles_do_not_cause_shard_skew():
    rng = Random(4)
    shared_passage = prose(rng, 6)
    texts = [prose(rng, 6)] * 3_000 + [
        f"{shared_passage} {prose(rng, 9)}" for _ in range(3_000)
    ]
    hot_shingles = shingle_classes.ShingleSets.of(
        pa.array([shared_passage]), 5
    ).shingles
    shard_batch = shingle_classes._ShardBatch(0, 100, 100, hot_shingles)
    [blocks] = shingle_classes._pack_blocks(
        5, shard_batch, [pa.record_batch({"text": texts})]
    )
    block_sizes = [len(block) for block in blocks["shingles"].to_pylist()]
    assert max(block_sizes) < 2 * np.median(block_sizes)


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    rows = [
        (None, "a b"),
        (7, "a b"),
        (7, "a b"),
        (7, "c"),
        (None, "d"),
        (None, None),
        (2, ""),
    ]
    docs_df = make_text_df(spark, rows).withColumns(
        {name: F.lit(1) for name in ("size", "id", "digest")}
    )
    assert collect_sorted_rows(find_near_duplicate_groups(docs_df)) == [
        (None, 0, None),
        (None, 1, None),
        (None, 1, 7),
        (2, 0, 2),
        (7, 1, 7),
        (7, 1, 7),
        (7, 1, 7),
    ]
