"""Markov chain metrics estimated from each log's step counts."""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traceloom.operators.logs import EventLogs
from traceloom.operators.relations import BOUNDARY
from traceloom.scaling.groups import (
    flat_map_rows,
    split_by_size,
    repartition_across_cores,
)
from traceloom.scaling.limits import CHAIN_STATES
from traceloom.scaling.ordering import Lead, Lag
from traceloom.scaling.scratch import materialize

# Sentinel for an equation's constant term, whose factor multiplies 1 instead of an unknown.
_CONSTANT_TERM = BOUNDARY


def expected_remaining_steps(logs: EventLogs) -> DataFrame:
    """Compute the trace end probability and expected remaining steps per log and activity."""
    keys = list(logs.keys)
    state_keys = [*keys, "activity"]
    transition_counts = materialize(
        logs.annotate(next=Lead("activity")).groupBy(*state_keys, "next").count()
    )
    totals = transition_counts.groupBy(state_keys).agg(
        F.expr("sum(count) AS n_events"),
        F.expr("sum(if(next IS NULL, count, 0)) / sum(count) AS end_probability"),
    )
    # E(a) = P(trace continues after a) + sum over b of P(b | a) * E(b)
    non_terminal = transition_counts.filter("next IS NOT NULL").join(totals, state_keys)
    terms = non_terminal.selectExpr(
        *state_keys, "next AS term", "count / n_events AS factor"
    ).union(
        totals.selectExpr(*state_keys, f"'{_CONSTANT_TERM}'", "1 - end_probability")
    )
    solved = totals.join(_solve_linear_systems(terms, keys), state_keys)
    expected_steps_expr = "if(end_probability = 1, 0D, value) AS expected_steps"
    return solved.selectExpr(*state_keys, "end_probability", expected_steps_expr)


def compute_trace_surprisal(logs: EventLogs) -> DataFrame:
    """Compute each trace's mean and maximum step surprisal (-ln P), including start and end steps.

    P is estimated from the trace's own log, with add-one (Laplace) smoothing.
    """
    keys = list(logs.keys)
    annotated = logs.annotate(previous=Lag("activity"), next=Lead("activity"))
    incoming_step = (
        f"named_struct('src', coalesce(previous, '{BOUNDARY}'), 'dst', activity)"
    )
    end_step = f"named_struct('src', activity, 'dst', '{BOUNDARY}')"
    steps_expr = f"inline(if(next IS NULL, array({incoming_step}, {end_step}), array({incoming_step})))"
    steps = annotated.selectExpr(*logs.trace_keys, steps_expr).groupBy(
        *logs.trace_keys, "src", "dst"
    )
    steps = materialize(steps.agg(F.expr("count(*) AS n")))

    pair_counts = steps.groupBy(*keys, "src", "dst").agg(F.expr("sum(n) AS n_pair"))
    source_counts = pair_counts.groupBy(*keys, "src").agg(
        F.expr("sum(n_pair) AS n_from")
    )
    # With k activities there are k + 1 sources (including the start marker) and k + 1 targets
    # (including the end marker), so counting sources gives the number of targets.
    target_counts = source_counts.groupBy(keys).agg(F.expr("count(*) AS n_targets"))
    surprisals = pair_counts.join(source_counts, [*keys, "src"]).join(
        target_counts, keys
    )
    surprisals = surprisals.selectExpr(
        *keys, "src", "dst", "ln((n_from + n_targets) / (n_pair + 1)) AS cost"
    )

    scored = steps.join(materialize(surprisals), [*keys, "src", "dst"])
    return scored.groupBy(*logs.trace_keys).agg(
        F.expr("sum(n) - 1 AS n_events"),
        F.expr("sum(n * cost) / sum(n) AS surprise"),
        F.expr("max(cost) AS worst_step"),
    )


def _solve_linear_systems(terms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Solve value(activity) = sum of factor * value(term), with one linear system per log.

    Small systems are solved within a single task. Large ones are first reduced by eliminating
    unknowns with joins; those values are then recovered by back-substitution. The method is direct
    rather than iterative, so loops with a low exit probability do not reduce accuracy.
    """
    state_keys = [*keys, "activity"]
    max_states = CHAIN_STATES.of(terms)
    small_systems, eliminated = [], []
    while True:
        terms = materialize(terms)
        small, large = split_by_size(
            terms, keys, max_states, F.count_if(F.col("term") == _CONSTANT_TERM)
        )
        small_systems.append(small)
        if large is None:
            break
        substitutions, terms = _eliminate_independent_unknowns(
            materialize(large.drop("group_size")), keys
        )
        eliminated.append(substitutions)

    systems = repartition_across_cores(
        reduce(DataFrame.unionByName, small_systems), keys
    ).groupBy(*keys)
    systems = systems.agg(F.expr("collect_list((activity, term, factor)) AS terms"))
    values = flat_map_rows(
        systems, keys, ["terms"], _solve_dense, "activity string, value double"
    )
    for substitutions in reversed(eliminated):
        values = materialize(values)
        term_values = values.withColumnRenamed("activity", "term")
        resolved_terms = substitutions.join(term_values, [*keys, "term"], "left")
        value = F.expr(
            f"sum(factor * if(term = '{_CONSTANT_TERM}', 1, value)) AS value"
        )
        values = values.unionByName(resolved_terms.groupBy(state_keys).agg(value))
    return values


def _eliminate_independent_unknowns(
    terms: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Eliminate an independent set of unknowns; return their substitutions and the reduced system.

    An unknown is selected if its degree is lower than that of all its neighbours, with ties broken
    by hash. This keeps the system sparse.
    """
    state_keys = [*keys, "activity"]
    edges = terms.filter(f"term NOT IN (activity, '{_CONSTANT_TERM}')").selectExpr(
        *keys, "stack(2, activity, term, term, activity) AS (activity, other)"
    )
    ranks = edges.groupBy(state_keys).agg(
        F.expr("(count(*), xxhash64(activity), activity) AS turn")
    )
    neighbour_ranks = ranks.selectExpr(*keys, "activity AS other", "turn AS other_turn")
    deferred = (
        edges.join(ranks, state_keys)
        .join(neighbour_ranks, [*keys, "other"])
        .filter("other_turn < turn")
    )
    selected = terms.join(deferred, state_keys, "left_anti")
    exit_probabilities = selected.groupBy(state_keys).agg(
        F.expr("1 - sum(if(term = activity, factor, 0)) AS exit")
    )
    substitutions = selected.filter("term <> activity").join(
        exit_probabilities, state_keys
    )
    substitutions = materialize(
        substitutions.selectExpr(*state_keys, "term", "factor / exit AS factor")
    )

    inner_terms = substitutions.toDF(*keys, "term", "inner_term", "inner_factor")
    remaining = terms.join(substitutions, state_keys, "left_anti").join(
        inner_terms, [*keys, "term"], "left"
    )
    remaining = remaining.groupBy(
        *state_keys, F.expr("coalesce(inner_term, term) AS term")
    )
    return substitutions, remaining.agg(
        F.expr("sum(factor * coalesce(inner_factor, 1)) AS factor")
    )


def _solve_dense(terms: list[dict]) -> Iterator[tuple[str, float]]:
    unknowns = sorted({entry["activity"] for entry in terms})
    column_index = {
        name: index for index, name in enumerate([*unknowns, _CONSTANT_TERM])
    }
    coefficients = np.zeros((len(unknowns), len(column_index)))
    for entry in terms:
        coefficients[column_index[entry["activity"]], column_index[entry["term"]]] = (
            entry["factor"]
        )
    values = np.linalg.solve(
        np.eye(len(unknowns)) - coefficients[:, :-1], coefficients[:, -1]
    )
    yield from zip(unknowns, values.tolist())
