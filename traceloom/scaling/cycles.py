"""Strongly connected components of many directed graphs at once."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traceloom.scaling.groups import (
    flat_map_rows,
    join_skewed_lookup,
    split_by_size,
    repartition_across_cores,
)
from traceloom.scaling.limits import GRAPH_EDGES
from traceloom.scaling.scratch import (
    AppendableScratchTable,
    materialize,
    materialize_with_metric,
)


def strongly_connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `keys`, `node` and `component` for components of two or more nodes.

    `component` is the minimum node in the component. `edges` holds one graph per value of `keys`,
    with string columns `src` and `dst`. Small graphs use Tarjan's algorithm within a task, and
    large ones use label propagation. Neither enumerates all reachable node pairs.
    """
    edges = materialize(edges.filter("src <> dst").select(*keys, "src", "dst"))
    small_edges, large_edges = split_by_size(edges, keys, GRAPH_EDGES.of(edges))
    graphs = (
        repartition_across_cores(small_edges, keys)
        .groupBy(*keys)
        .agg(F.expr("collect_list(array(src, dst)) edges"))
    )
    components = flat_map_rows(
        graphs, keys, ["edges"], tarjan, "node string, component string"
    )
    return (
        components
        if large_edges is None
        else components.unionByName(
            _components_by_label_propagation(large_edges.drop("group_size"), keys)
        )
    )


def tarjan(edges: list[list[str]]) -> Iterator[tuple[str, str]]:
    """Yield (node, minimum node) for components of two or more nodes, using Tarjan's algorithm.

    The depth-first search uses an explicit stack, so long chains cannot hit the recursion limit.
    """
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    component_stack, lowlink = [], {}
    for root in list(adjacency):
        dfs_stack = [] if root in lowlink else [(root, 0)]
        while dfs_stack:
            node, index = dfs_stack[-1]
            if node not in lowlink:
                lowlink[node] = index
                component_stack.append(node)
            elif adjacency[node] and adjacency[node][-1] not in lowlink:
                dfs_stack.append((adjacency[node][-1], len(component_stack)))
            elif adjacency[node]:
                lowlink[node] = min(lowlink[node], lowlink[adjacency[node].pop()])
            elif lowlink[dfs_stack.pop()[0]] == index:
                members, component_stack[index:] = component_stack[index:], []
                lowlink |= dict.fromkeys(members, len(edges) + 1)
                min_node = min(members)
                yield from (
                    (member, min_node) for member in members if len(members) > 1
                )


def _components_by_label_propagation(
    edges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find components by propagating randomly ranked labels forward and backward.

    Each node is labeled with its lowest-ranked ancestor and its lowest-ranked descendant. If the
    two match, the node belongs to that label's component. Among the remaining nodes, only edges
    whose endpoints share both labels can lie on a cycle, so the next iteration keeps only those.
    """
    resolved = AppendableScratchTable(edges.sparkSession)
    for iteration in count():
        edges, n_edges = materialize_with_metric(
            _trim_sources_and_sinks(materialize(edges), keys), F.count("*")
        )
        reversed_edges = edges.selectExpr(*keys, "dst AS src", "src AS dst")
        descendant_labels = _propagate_min_labels(
            reversed_edges, keys, iteration
        ).withColumnRenamed("label", "ahead")
        labels = materialize(
            _propagate_min_labels(edges, keys, iteration).join(
                descendant_labels, [*keys, "node"]
            )
        )
        resolved.add(labels.filter("label = ahead").select(*keys, "node", "label"))
        if not n_edges:
            break
        for endpoint in "src", "dst":
            unresolved = labels.filter("label <> ahead").withColumnRenamed(
                "node", endpoint
            )
            edges = edges.join(
                unresolved,
                [name for name in unresolved.columns if name in edges.columns],
            )
        edges = edges.select(*keys, "src", "dst")
    components = (
        resolved.read()
        .groupBy(*keys, "label")
        .agg(F.expr("min(node) component"), F.count("*"))
    )
    members = join_skewed_lookup(
        resolved.read(), components.filter("`count(1)` > 1"), [*keys, "label"]
    )
    return members.select(*keys, "node", "component")


def _trim_sources_and_sinks(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop edges that start at a source node or end at a sink node."""
    with_incoming = edges.selectExpr(*keys, "dst AS src")
    with_outgoing = edges.selectExpr(*keys, "src AS dst")
    return edges.join(with_incoming, [*keys, "src"], "left_semi").join(
        with_outgoing, [*keys, "dst"], "left_semi"
    )


def _propagate_min_labels(
    edges: DataFrame, keys: Sequence[str], seed: int
) -> DataFrame:
    """Return each `node` with the minimum `label` among itself and its ancestors."""
    nodes = edges.selectExpr(*keys, "explode(array(src, dst)) AS node").distinct()
    labels = nodes.withColumn(
        "label", F.expr(f"struct(xxhash64({seed}, node) AS rank, node)")
    )
    while True:
        # Pointer jumping: also propagate from each node's labeled ancestor to shorten long paths.
        augmented_edges = edges.unionByName(
            labels.selectExpr(*keys, "label.node AS src", "node AS dst")
        )
        messages = augmented_edges.join(
            labels.withColumnRenamed("node", "src"), [*keys, "src"]
        )
        candidates = labels.withColumn("old", F.col("label")).unionByName(
            messages.selectExpr(*keys, "dst AS node", "label"), allowMissingColumns=True
        )
        min_labels = candidates.groupBy(*keys, "node").agg(
            F.expr("min(label) label"), F.expr("min(old) old")
        )
        min_labels, has_changed = materialize_with_metric(
            min_labels, F.expr("max(label <> old)")
        )
        labels = min_labels.drop("old")
        if not has_changed:
            return labels
