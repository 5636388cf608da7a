"""Pure-Python reference implementations of process tree semantics and the basic Inductive Miner."""

import json
import math
from functools import cache
from itertools import combinations, groupby, pairwise, permutations, product


def check_mined_tree(row, traces) -> float:
    """Assert that a mined tree fits its traces; return its precision gain over `mine_baseline_tree`."""
    tree, traces = frozen(json.loads(row.tree)), set(map(tuple, traces))
    activities = {name for trace in traces for name in trace}
    assert sorted(leaves(tree)) == sorted(activities) and row.n_activities == len(
        activities
    )
    assert all(accepts_trace(tree, trace) for trace in traces)
    assert math.isclose(row.pair_precision, compute_precision(tree, traces))
    return row.pair_precision - compute_precision(mine_baseline_tree(traces), traces)


def frozen(tree):
    if not isinstance(tree, list):
        return tree
    assert tree[0] in ("seq", "xor", "and", "loop") and len(tree) > 2
    return tuple(map(frozen, tree))


@cache
def leaves(tree) -> tuple:
    if isinstance(tree, tuple):
        return tuple(name for child in tree[1:] for name in leaves(child))
    return () if tree is None else (tree,)


@cache
def may_end(tree) -> bool:
    if not isinstance(tree, tuple):
        return tree is None
    accepts_empty = [may_end(child) for child in tree[1:]]
    return {"xor": any(accepts_empty), "loop": accepts_empty[0]}.get(
        tree[0], all(accepts_empty)
    )


@cache
def after(tree, name) -> frozenset:
    """Return the possible residual trees after executing the activity `name`."""
    if name not in leaves(tree):
        return frozenset()
    if tree == name:
        return frozenset([None])
    operator, *children = tree
    if operator == "loop":
        redo = ("xor", *children[1:])
        optional_repeat = ("xor", None, ("seq", redo, tree))
        redo_residuals = after(redo, name) if may_end(children[0]) else []
        residuals = [
            _make_sequence(residual, optional_repeat)
            for residual in after(children[0], name)
        ]
        return frozenset(
            residuals + [_make_sequence(residual, tree) for residual in redo_residuals]
        )
    residuals = set()
    for index, child in enumerate(children):
        for residual in after(child, name):
            if operator == "and":
                residuals.add(
                    ("and", *children[:index], residual, *children[index + 1 :])
                )
            else:
                residuals.add(
                    _make_sequence(residual, *children[index + 1 :])
                    if operator == "seq"
                    else residual
                )
        if operator == "seq" and not may_end(child):
            break
    return frozenset(residuals)


def _make_sequence(*children):
    children = [child for child in children if child is not None]
    return (
        ("seq", *children) if len(children) > 1 else children[0] if children else None
    )


def accepts_trace(tree, trace) -> bool:
    states = {tree}
    for name in trace:
        states = {next_state for state in states for next_state in after(state, name)}
    return any(map(may_end, states))


def brute_force_directly_follows(tree) -> set:
    """Compute the directly-follows pairs by enumerating all reachable states of a small tree."""
    transitions, states = set(), [tree]
    for state in states:
        for name in set(leaves(tree)):
            transitions |= {(name, next_state) for next_state in after(state, name)}
            states += [
                next_state
                for next_state in after(state, name)
                if next_state not in states
            ]
    return {(a, b) for a, state in transitions for b in leaves(tree) if after(state, b)}


def _start_activities(tree) -> set:
    return {name for name in leaves(tree) if after(tree, name)}


def _reverse_tree(tree):
    if not isinstance(tree, tuple):
        return tree
    return tree[0], *map(_reverse_tree, tree[:0:-1] if tree[0] == "seq" else tree[1:])


def pairs(tree) -> set:
    """Compute the directly-follows pairs recursively from the tree structure."""
    if not isinstance(tree, tuple):
        return set()
    operator, *children = tree
    edges = set().union(*map(pairs, children))
    if operator == "and":
        edges.update(
            *(product(leaves(a), leaves(b)) for a, b in permutations(children, 2))
        )
    elif operator != "xor":
        sequence = (
            children if operator == "seq" else [children[0], ("xor", *children[1:])] * 2
        )
        for index, child in enumerate(sequence, 1):
            edges.update(
                product(
                    _start_activities(_reverse_tree(child)),
                    _start_activities(("seq", *sequence[index:])),
                )
            )
    return edges


def compute_precision(tree, traces) -> float:
    allowed = pairs(tree)
    observed = {pair for trace in traces for pair in pairwise(trace)}
    return len(allowed & observed) / len(allowed) if allowed else 1.0


def _equivalence_classes(activities, are_related) -> list[set]:
    groups = {name: {name} for name in activities}
    for a, b in combinations(activities, 2):
        if groups[a] is not groups[b] and are_related(a, b):
            groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    return [group for name, group in sorted(groups.items()) if name == min(group)]


def mine_baseline_tree(traces):
    """Mine a tree with choice, sequence, parallel and loop cuts, falling back to the flower model."""
    activities = sorted({name for trace in traces for name in trace})
    if () in traces:
        return "xor", None, mine_baseline_tree(traces - {()})
    if traces == {(activities[0],)}:
        return activities[0]
    edges = {pair for trace in traces for pair in pairwise(trace)}
    starts = {trace[0] for trace in traces}
    ends = {trace[-1] for trace in traces}
    reachable = {name: {b for a, b in edges if a == name} for name in activities}
    for via, name in product(activities, activities):
        if via in reachable[name]:
            reachable[name] |= reachable[via]

    def are_adjacent(a, b):
        return (a, b) in edges or (b, a) in edges

    def mine_projection(part):
        return mine_baseline_tree(
            {tuple(name for name in trace if name in part) for trace in traces}
        )

    def mine_subtraces(part):
        runs = (run for trace in traces for run in groupby(trace, part.__contains__))
        return mine_baseline_tree(
            {tuple(run) for is_in_part, run in runs if is_in_part}
        )

    if len(parts := _equivalence_classes(activities, are_adjacent)) > 1:
        return "xor", *map(mine_subtraces, parts)
    if (
        len(
            parts := _equivalence_classes(
                activities, lambda a, b: (a in reachable[b]) == (b in reachable[a])
            )
        )
        > 1
    ):
        parts.sort(key=lambda part: -len(reachable[min(part)] - part))
        return "seq", *map(mine_projection, parts)
    parts = _equivalence_classes(activities, lambda a, b: not {(a, b), (b, a)} <= edges)
    if len(parts := [part for part in parts if part & starts and part & ends]) > 1:
        return "and", *map(
            mine_projection, [set(activities).difference(*parts[1:]), *parts[1:]]
        )
    redo_parts = [
        part
        for part in _equivalence_classes(set(activities) - starts - ends, are_adjacent)
        if all(
            {a for a, b in edges if b == name} - part in (set(), ends) for name in part
        )
        and all(
            {b for a, b in edges if a == name} - part in (set(), starts)
            for name in part
        )
    ]
    if redo_parts:
        return "loop", *map(
            mine_subtraces, [set(activities).difference(*redo_parts), *redo_parts]
        )
    return "loop", None, *activities
