"""Shortest paths in many graphs at once, and connected components of one large graph."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traceloom.scaling.groups import (
    flat_map_rows,
    join_skewed_lookup,
    split_by_size,
    repartition_across_cores,
)
from traceloom.scaling.limits import GRAPH_EDGES, TILE_MEMBERS
from traceloom.scaling.scratch import AppendableScratchTable, materialize


def shortest_paths(
    edges: DataFrame, keys: Sequence[str], origin: str | None = None
) -> DataFrame:
    """Return `keys`, `src`, `dst` and the `distance` of the shortest path of one or more edges.

    `edges` holds one directed graph per value of `keys`, with string columns `src` and `dst` and
    an optional non-negative integer `weight` (default 1). Paths start at `origin`, or at every node
    if it is None. Small graphs are solved within a task, and large ones by iterative joins.
    """
    weight = F.col("weight") if "weight" in edges.columns else F.lit(1)
    edges = materialize(
        edges.select(*keys, "src", "dst", weight.cast("long").alias("weight"))
    )
    small_edges, large_edges = split_by_size(edges, keys, GRAPH_EDGES.of(edges))
    paths = _shortest_paths_in_tasks(small_edges, keys, origin)
    if large_edges is None:
        return paths
    return paths.unionByName(
        _shortest_paths_by_joins(materialize(large_edges), keys, origin)
    )


def _shortest_paths_in_tasks(
    edges: DataFrame, keys: Sequence[str], origin: str | None
) -> DataFrame:
    """Run Dijkstra's algorithm on small graphs, sharding large sets of start nodes across tasks."""
    graphs = edges.groupBy(*keys).agg(
        F.expr("collect_list((src, dst, weight)) AS edges")
    )
    n_origins = "size(array_distinct(edges.src))" if origin is None else "1"
    n_shares = F.expr(f"ceil({n_origins} / {TILE_MEMBERS.of(edges)})")
    shards = graphs.withColumn("n_shares", n_shares)
    shards = shards.withColumn("share", F.expr("explode(sequence(0, n_shares - 1))"))
    return flat_map_rows(
        repartition_across_cores(shards),
        keys,
        ["edges", "share", "n_shares"],
        partial(_run_dijkstra, origin),
        "src string, dst string, distance long",
    )


def _run_dijkstra(
    origin: str | None, edges: list[dict], share: int, n_shares: int
) -> Iterator:
    """Run Dijkstra's algorithm on one small graph, from `origin` or one shard of start nodes."""
    adjacency = defaultdict(list)
    for edge in edges:
        adjacency[edge["src"]].append((edge["weight"], edge["dst"]))
    for start in sorted(adjacency)[share::n_shares] if origin is None else [origin]:
        queue, settled = sorted(adjacency[start]), set()
        while queue:
            distance, node = heapq.heappop(queue)
            if node in settled:
                continue
            settled.add(node)
            yield start, node, distance
            for weight, neighbour in adjacency[node]:
                if neighbour not in settled:
                    heapq.heappush(queue, (distance + weight, neighbour))


def _shortest_paths_by_joins(
    edges: DataFrame, keys: Sequence[str], origin: str | None
) -> DataFrame:
    """Extend the paths that improved in the last iteration by one edge, until convergence."""
    path_keys = [*keys, "src", "dst"]
    all_paths = AppendableScratchTable(edges.sparkSession)

    def get_min_distances(paths: DataFrame, output_col: str = "distance") -> DataFrame:
        return paths.groupBy(path_keys).agg(F.min("distance").alias(output_col))

    initial_edges = edges if origin is None else edges.filter(F.col("src") == origin)
    frontier, n_improved = all_paths.add(
        get_min_distances(initial_edges.withColumnRenamed("weight", "distance"))
    )
    next_edges = edges.selectExpr(*keys, "src AS dst", "dst AS next", "weight")
    while n_improved:
        candidates = frontier.join(next_edges, [*keys, "dst"])
        candidates = get_min_distances(
            candidates.selectExpr(
                *keys, "src", "next dst", "distance + weight distance"
            )
        )
        known_distances = get_min_distances(
            all_paths.read().join(candidates, path_keys, "left_semi"), "known"
        )
        improved = candidates.join(known_distances, path_keys, "left").filter(
            "known IS NULL OR distance < known"
        )
        frontier, n_improved = all_paths.add(improved.drop("known"))
    return get_min_distances(all_paths.read())


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component` (minimum node), given undirected edges `a`, `b`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014) until the graph is a star forest. Long chains shrink geometrically,
    and a high-degree node costs one partial aggregate per task.
    """
    edges = materialize(
        undirected_edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    members = edges.selectExpr("explode(array(high, low)) AS node", "low AS component")
    return members.distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = _symmetrize_edges(edges)
    min_nodes = symmetric_edges.groupBy("node").agg(
        F.min(F.least("node", "other")).alias("low")
    )
    joined = join_skewed_lookup(
        symmetric_edges.filter("other > node"), min_nodes, ["node"]
    )
    return joined.selectExpr("other AS high", "low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_nodes = edges.groupBy("high").agg(F.min("low").alias("root"))
    joined = join_skewed_lookup(edges, min_nodes, ["high"])
    return joined.selectExpr(
        "if(low = root, high, low) AS high", "root AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    is_inner = F.expr("min(other) < node AND count(*) > 1").alias("is_inner")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_inner)
        .filter("is_inner")
        .isEmpty()
    )
