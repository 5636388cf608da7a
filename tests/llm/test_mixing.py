from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from traceloom.llm.knapsack import fit_budget
from traceloom.llm.mixing import plan_mix, explode_copies
from traceloom.llm.queries import round_robin_weights


def make_sized_docs_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, size long")


def make_weights_df(spark, weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight int")


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 6), max_size=4), st.floats(0, 1)
)
def test_knapsack_finds_subset_sum_closest_to_budget(counts_by_length, budget_fraction):
    lengths = np.array([*counts_by_length], int)
    counts = np.array([*counts_by_length.values()], int)
    budget = int(budget_fraction * (lengths @ counts))
    selected_counts = fit_budget(
        lengths, counts, budget, 10**6, np.random.default_rng(0)
    )
    subset_sums = [
        lengths @ np.array(selection, int)
        for selection in product(*map(range, counts + 1))
    ]
    assert (selected_counts >= 0).all() and (selected_counts <= counts).all()
    assert abs(lengths @ selected_counts - budget) == min(
        abs(total - budget) for total in subset_sums
    )


def test_meets_large_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 5_001)
    counts = np.full(5_000, 10**6)
    budget = int(lengths @ counts) * 3 // 7
    selected_counts = fit_budget(
        lengths, counts, budget, 2**17, np.random.default_rng(0)
    )
    assert lengths @ selected_counts == budget
    assert np.median(np.abs(selected_counts / counts - 3 / 7)) < 1e-4


def test_source_targets_are_capped_redistributed_and_met(spark):
    rng = Random(4)
    doc_counts = {"tiny": 2, "small": 40, "large": 400, None: 200}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, rng.choice([7, rng.randint(1, 90)]))
        for doc_id, source in enumerate(sources)
    ]
    source_sizes = Counter()
    for _, source, size in rows:
        source_sizes[source] += size
    weights_df = make_weights_df(spark, {"tiny": 30, "small": 3, "large": 1, None: 2})
    plan_df = plan_mix(make_sized_docs_df(spark, rows), weights_df)
    remaining_budget = source_sizes.total() - 3 * (
        source_sizes["tiny"] + source_sizes["small"]
    )
    expected = {
        "tiny": 3 * source_sizes["tiny"],
        "small": 3 * source_sizes["small"],
        "large": remaining_budget / 3,
    }
    expected[None] = 2 * remaining_budget / 3
    for source, target, sampled_size in (
        plan_df.groupBy("source", "target").sum("taken").collect()
    ):
        assert target == pytest.approx(expected[source]) and sampled_size == round(
            target
        )

    reordered_plan_df = plan_mix(
        make_sized_docs_df(spark, rows[::-1]).repartition(5), weights_df
    )
    assert (
        collect_sorted_rows(reordered_plan_df)
        == collect_sorted_rows(plan_df)
        != collect_sorted_rows(
            plan_mix(make_sized_docs_df(spark, rows), weights_df, seed=1)
        )
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(1, "a", 5)] * 4 + [
        (None, "a", None),
        (2, "a", 0),
        (3, "unweighted", 9),
        (4, "b", 0),
    ]
    docs_df = make_sized_docs_df(spark, rows).withColumns(
        {name: F.lit("x") for name in ("lot", "target", "row")}
    )
    plan_df = plan_mix(
        docs_df, make_weights_df(spark, {"a": 1, "b": 1, "absent": 5}), budget=25
    )
    assert collect_sorted_rows(plan_df, "doc_id", "copies", "lot") == [
        (None, 0, "x"),
        *[(1, 1, "x")] * 3,
        (1, 2, "x"),
        (2, 0, "x"),
        (3, 0, "x"),
        (4, 0, "x"),
    ]
    assert collect_sorted_rows(explode_copies(plan_df), "epoch") == [(1,)] * 4 + [(2,)]


def test_round_robin_weights_use_code_point_order_with_nulls_last(spark):
    docs_df = make_sized_docs_df(
        spark, [(0, source, 1) for source in ["é", None, "a", "B", "a", ""]]
    )
    assert dict(round_robin_weights(docs_df).collect()) == {
        "": 1,
        "B": 2,
        "a": 3,
        "é": 1,
        None: 2,
    }
