"""Process tree discovery: sound, block-structured models that fit all traces, including skips and loops.

A log is split recursively by the `cuts` of its directly-follows graph (DFG) down to single
activities. For choice, sequence and loop cuts, each child DFG can be derived from the parent DFG,
so a task can recurse without reading events. Parallel branches interleave, which hides their own
directly-follows pairs, so Spark projects the events onto each branch and recounts them. This runs
for all logs at once, with one pass per nesting level of parallel blocks. A task holds one graph or
one tree in memory, never a trace.
"""

import json
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traceloom.operators import cuts
from traceloom.operators.logs import EventLogs
from traceloom.operators.relations import BOUNDARY, count_steps
from traceloom.scaling.groups import flat_map_rows, repartition_across_cores
from traceloom.scaling.ordering import Lead, OrderedGroups, RowNumber, Lag, RunningMax
from traceloom.scaling.scratch import AppendableScratchTable, materialize

_ROOT = "root"
_SILENT = "silent"
_NEIGHBOUR_COLUMNS = {"previous": Lag("activity"), "next": Lead("activity")}
# Try the loop cut before the parallel cut, which would mistake the redo part for part of a branch.
_CUT_FINDERS = {
    "xor": cuts.choice_parts,
    "seq": cuts.sequence_parts,
    "loop": cuts.loop_parts,
    "and": cuts.parallel_parts,
}
# A node's label is its operator, or its activity for a leaf. A parallel block has one route per
# DFG edge into or within the block, which maps the edge's target event to its branch.
_NODE_SCHEMA = """node string, label string, children array<string>, routes array<struct<
    previous string, activity string, branch string, opens_visit boolean, n_visits long>>"""


def discover_trees(logs: EventLogs) -> DataFrame:
    """Discover a process tree per log, returning `n_activities`, `tree` (JSON) and `pair_precision`.

    A tree is an activity, null for a silent step, or a list of an operator and its subtrees: `seq`
    (sequence), `xor` (exclusive choice), `and` (parallel) or `loop` (the body, then zero or more
    repetitions of a redo part and the body). Each activity appears in exactly one leaf. Precision
    is the fraction of the tree's directly-follows pairs observed in the log, or 1 if it has none.
    """
    sublog_keys = [*logs.keys, "sublog"]
    node_table = AppendableScratchTable(logs.events.sparkSession)
    linked = logs.annotate(pos=RowNumber(), **_NEIGHBOUR_COLUMNS)
    linked = linked.withColumns({"branch": F.lit(_ROOT), "n_visits": F.lit(0)})
    while True:
        events = materialize(
            linked.selectExpr(
                *logs.trace_keys,
                "branch AS sublog",
                "n_visits",
                "pos",
                "activity",
                f"coalesce(previous, '{BOUNDARY}') AS previous",
                "next IS NULL AS is_last",
            )
        )
        nodes, _ = node_table.add(_discover_nodes(events, sublog_keys))
        routes = nodes.selectExpr(*sublog_keys, "inline(routes)")
        if routes.isEmpty():
            return _assemble_trees(node_table.read(), logs.keys)
        routed_events = events.drop("n_visits").join(
            routes, [*sublog_keys, "previous", "activity"]
        )
        linked = _link_within_branches(
            materialize(routed_events), [*sublog_keys, "case_id"]
        )


def _discover_nodes(events: DataFrame, sublog_keys: Sequence[str]) -> DataFrame:
    keys = [*sublog_keys, "n_visits"]
    graphs = repartition_across_cores(count_steps(events, keys), sublog_keys).groupBy(
        keys
    )
    graphs = graphs.agg(
        F.expr("collect_list(struct(src, dst, n_steps, n_ends)) AS steps"),
        F.expr(f"count_if(src <> '{BOUNDARY}') AS n_pairs"),
    )
    return flat_map_rows(
        graphs,
        [*sublog_keys, "n_pairs"],
        ["sublog", "n_visits", "steps"],
        _expand_sublog,
        _NODE_SCHEMA,
    )


def _link_within_branches(
    routed_events: DataFrame, trace_keys: Sequence[str]
) -> DataFrame:
    """Add each event's previous and next activity within the same branch and block visit."""
    visit_start_pos = RunningMax(F.when(F.col("opens_visit"), F.col("pos")))
    visits = OrderedGroups.of(routed_events, trace_keys, ["pos"]).annotate(
        visit=visit_start_pos
    )
    branches = visits.subgroups(lambda events: events, [*trace_keys, "branch", "visit"])
    return branches.annotate(**_NEIGHBOUR_COLUMNS).result()


def _assemble_trees(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    trees = repartition_across_cores(nodes.drop("routes"), keys).groupBy(*keys)
    trees = trees.agg(
        F.expr("collect_list(struct(node, label, children)) AS nodes"),
        F.expr(f"max(n_pairs) FILTER (WHERE node = '{_ROOT}') AS n_pairs"),
    )
    schema = "n_activities long, tree string, pair_precision double"
    return flat_map_rows(
        trees.dropna(), keys, ["nodes", "n_pairs"], _serialize_tree, schema
    )


def _expand_sublog(root: str, n_visits: int, steps: list[dict]) -> Iterator[tuple]:
    """Yield the tree nodes of a sublog, stopping at leaves and parallel blocks.

    The sublog is a branch of a block visited `n_visits` times. It is optional if it has fewer
    traces than that.
    """
    sublog_graph, predecessors = Counter(), {}
    for src, dst, n_steps, n_ends in map(dict.values, steps):
        sublog_graph.update({(src, dst): n_steps, (dst, BOUNDARY): n_ends})
        predecessors.setdefault(dst, []).append(src)
    node_ids = (f"{root}.{index}" for index in count())
    stack = [(root, _add_empty_traces(sublog_graph, n_visits))]
    while stack:
        node_id, graph = stack.pop()
        label, parts = _find_top_level_cut(graph)
        children = [next(node_ids) if part else _SILENT for part in parts]
        routes = []
        if label == "and":
            n_traces = cuts.count_traces(graph)
            routes = [
                (
                    src,
                    dst,
                    children[part_index],
                    src == BOUNDARY or (src, dst) not in graph,
                    n_traces,
                )
                for dst, part_index in cuts.index_parts_by_activity(parts).items()
                for src in predecessors[dst]
            ]
        else:
            stack += [(child, part) for child, part in zip(children, parts) if part]
        yield node_id, label, children, routes


def _find_top_level_cut(graph: cuts.DirectlyFollowsGraph) -> tuple[str, list]:
    """Return the node label and child DFGs (None if silent, only activities for a parallel cut)."""
    if graph.pop(cuts.EMPTY_TRACE_EDGE, 0):
        return "xor", [graph, None]
    activities = cuts.get_activities(graph)
    if len(activities) == 1 and all(BOUNDARY in edge for edge in graph):
        return activities.pop(), []
    for operator, find_parts in _CUT_FINDERS.items():
        parts = find_parts(graph)
        if len(parts) < 2:
            continue
        if operator == "and":
            return operator, parts
        n_visits = cuts.count_traces(graph) if operator == "seq" else 0
        return operator, [
            _add_empty_traces(part, n_visits) for part in cuts.split(graph, parts)
        ]
    return "loop", [cuts.split_into_iterations(graph), None]


def _add_empty_traces(
    graph: cuts.DirectlyFollowsGraph, n_visits: int
) -> cuts.DirectlyFollowsGraph:
    return graph + Counter({cuts.EMPTY_TRACE_EDGE: n_visits - cuts.count_traces(graph)})


class _SubtreeSummary(NamedTuple):
    """Bitsets of a subtree's activities (`held`), start activities and end activities."""

    held: int
    first: int
    last: int
    may_be_empty: bool

    def leading_to(self, next_activities: int) -> int:
        """Return the start activities of this subtree followed by one of `next_activities`."""
        return self.first | (next_activities if self.may_be_empty else 0)


def _serialize_tree(nodes: list[dict], n_pairs: int) -> Iterator[tuple]:
    """Serialize a tree to JSON bottom-up and compute its directly-follows pair precision."""
    nodes_by_id = {node["node"]: node for node in nodes}
    bfs_order = [nodes_by_id[_ROOT]]
    for node in bfs_order:
        bfs_order.extend(
            nodes_by_id[child] for child in node["children"] if child != _SILENT
        )
    subtrees = {}
    successors = []
    silent_leaf = ("null", _SubtreeSummary(0, 0, 0, True))
    for node_id, label, children in map(dict.values, reversed(bfs_order)):
        label_json = json.dumps(label, ensure_ascii=False)
        if children:
            child_jsons, summaries = zip(
                *(subtrees.pop(child, silent_leaf) for child in children)
            )
            subtrees[node_id] = (
                f"[{', '.join([label_json, *child_jsons])}]",
                _combine_summaries(label, summaries, successors),
            )
        else:
            bit = 1 << len(successors)
            successors.append(0)
            subtrees[node_id] = label_json, _SubtreeSummary(bit, bit, bit, False)
    n_allowed = sum(bitset.bit_count() for bitset in successors)
    yield len(successors), subtrees[_ROOT][0], n_pairs / n_allowed if n_allowed else 1.0


def _combine_summaries(
    operator: str, children: Sequence[_SubtreeSummary], successors: list[int]
) -> _SubtreeSummary:
    """Summarize a block from its children, adding the edges between them to `successors` in place."""

    def add_edges(sources: int, targets: int) -> None:
        while sources:
            index = sources.bit_length() - 1
            successors[index] |= targets
            sources ^= 1 << index

    union = _union_summaries(children)
    if operator == "xor":
        return union
    if operator == "loop":
        body = children[0]
        redo = _union_summaries(children[1:])
        first = body.leading_to(redo.first)
        add_edges(body.last, redo.leading_to(body.first))
        add_edges(redo.last, first)
        last = union.last if body.may_be_empty else body.last
        return _SubtreeSummary(union.held, first, last, body.may_be_empty)
    if operator == "and":
        for child in children:
            add_edges(child.held, union.held ^ child.held)
        return union._replace(
            may_be_empty=all(child.may_be_empty for child in children)
        )
    first, last, may_be_empty = 0, 0, True
    for child in reversed(children):
        add_edges(child.last, first)
        first = child.leading_to(first)
        last = last | (child.last if may_be_empty else 0)
        may_be_empty &= child.may_be_empty
    return _SubtreeSummary(union.held, first, last, may_be_empty)


def _union_summaries(summaries: Sequence[_SubtreeSummary]) -> _SubtreeSummary:
    return _SubtreeSummary(*(reduce(or_, values) for values in zip(*summaries)))
