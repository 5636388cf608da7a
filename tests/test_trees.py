"""Tests for process tree and dependency graph discovery on known and random logs."""

import json
import statistics
from random import Random

from tests import process_trees
from tests.building import make_event_logs
from tests.comparing import collect_sorted_rows
from traceloom.operators.heuristics import build_dependency_graph
from traceloom.operators.trees import discover_trees

EXPECTED_TREES = {
    "a": "a",
    "a aaa": ["loop", "a", None],
    "abc ac": ["seq", "a", ["xor", "b", None], "c"],
    "abcd ad": ["seq", "a", ["xor", ["seq", "b", "c"], None], "d"],
    "abcd acbd aed": ["seq", "a", ["xor", ["and", "b", "c"], "e"], "d"],
    "abd abcbd": ["seq", "a", ["loop", "b", "c"], "d"],
    "abc acb cab": ["and", ["seq", "a", "b"], "c"],
    "ab ba abrba barab": ["loop", ["and", "a", "b"], "r"],
    "abc abcabc": ["loop", ["seq", "a", "b", "c"], None],
    "xabc axbc abxc abcx xbac bxac baxc": ["and", ["seq", ["and", "a", "b"], "c"], "x"],
}


def random_tree(rng, names):
    if len(names) == 1:
        return rng.choice(
            [names, names, names, ("xor", names, None), ("loop", names, None)]
        )
    split_index = rng.randrange(1, len(names))
    operator = rng.choice(["seq", "seq", "xor", "and", "loop"])
    return (
        operator,
        random_tree(rng, names[:split_index]),
        random_tree(rng, names[split_index:]),
    )


def random_trace(rng, tree):
    trace = []
    names = sorted(process_trees.leaves(tree))
    while not (trace and process_trees.may_end(tree) and rng.random() < 0.6):
        moves = [
            (name, next_tree)
            for name in names
            for next_tree in process_trees.after(tree, name)
        ]
        if moves:
            name, tree = rng.choice(sorted(moves, key=str))
            trace.append(name)
    return trace


def test_discovers_known_models(spark):
    trees_df = discover_trees(
        make_event_logs(spark, {log: log.split() for log in EXPECTED_TREES})
    )
    assert {
        row.log_id: json.loads(row.tree) for row in trees_df.collect()
    } == EXPECTED_TREES


def test_trees_fit_random_logs_and_are_at_least_as_precise_as_baseline(spark):
    rng, logs = Random(0), {}
    for i in range(150):
        tree = random_tree(rng, "abcdef")
        logs[f"clean {i}"] = [
            random_trace(rng, tree) for _ in range(rng.choice([3, 40]))
        ]
        logs[f"noise {i}"] = [
            rng.choices("abcde", k=rng.randint(1, 6)) for _ in range(3)
        ]
    rows = discover_trees(make_event_logs(spark, logs)).collect()
    assert len(rows) == len(logs)
    assert (
        statistics.fmean(
            process_trees.check_mined_tree(row, logs[row.log_id]) for row in rows
        )
        > 0
    )
    for tree in (process_trees.frozen(json.loads(row.tree)) for row in rows):
        assert process_trees.pairs(tree) == process_trees.brute_force_directly_follows(
            tree
        )


def test_discovers_sequence_of_thousands_of_activities(spark):
    activities = [f"step {i}" for i in range(5_000)]
    [row] = discover_trees(make_event_logs(spark, {"chain": [activities]})).collect()
    assert json.loads(row.tree) == ["seq", *activities] and row.pair_precision == 1


def test_dependency_graph_tolerates_single_swapped_pair(spark):
    logs = {
        "swap": ["ab"] * 28 + ["ba"],
        "loop": ["ab" * 5 + "a"],
        "rare": ["aab", "ac"],
    }
    assert collect_sorted_rows(
        build_dependency_graph(make_event_logs(spark, logs)),
        "log_id",
        "src",
        "dst",
        "reason",
    ) == [
        ("loop", "a", "b", "short_loop"),
        ("loop", "b", "a", "short_loop"),
        ("rare", "a", "b", "best"),
        ("rare", "a", "c", "best"),
        ("swap", "a", "b", "strong"),
    ]
