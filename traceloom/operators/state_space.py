"""State-space exploration and soundness checks for Petri nets, starting from one token on Start.

A safe marking is a set of places, encoded as a hexadecimal bitmask in which Start is bit 0 and End
is bit 1.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traceloom.scaling.graphs import shortest_paths
from traceloom.scaling.groups import (
    flat_map_rows,
    join_skewed_lookup,
    limit_arrow_batch_size,
    repartition_across_cores,
    repartition_small_scan,
)
from traceloom.scaling.limits import EXPLORED_MARKINGS
from traceloom.scaling.scratch import (
    AppendableScratchTable,
    materialize,
    materialize_with_metric,
)

INITIAL_MARKING = "1"
FINAL_MARKING = "2"

_MARKING_SCHEMA = """
    marking string, marks_end boolean, overflows boolean,
    moves array<struct<activity string, target string>>"""


def find_reachable_markings(models: DataFrame) -> DataFrame:
    """Return a materialized table of the `moves` for each `log_id` and reachable `marking`.

    `overflows` is true if a move would put a second token on a place; such a net is unsafe and is
    not fully explored. A single task explores each net up to `EXPLORED_MARKINGS` markings. Beyond
    that, the search continues level by level with the frontier partitioned across tasks.
    """
    markings_per_task = EXPLORED_MARKINGS.of(models)

    def explore(nets: DataFrame, budget: int) -> DataFrame:
        explore_fn = partial(_explore_markings, budget=budget)
        return flat_map_rows(
            nets, ["log_id"], ["nodes", "seeds"], explore_fn, _MARKING_SCHEMA
        )

    seeded_nets = repartition_small_scan(models).withColumn(
        "seeds", F.lit([INITIAL_MARKING])
    )
    with limit_arrow_batch_size(models):
        explored, has_more = materialize_with_metric(
            explore(seeded_nets, markings_per_task), F.expr("max(moves IS NULL)")
        )
    visited = last_level = initial_batch = explored.filter("moves IS NOT NULL")
    levels = AppendableScratchTable(models.sparkSession)
    while has_more:
        successors = last_level.selectExpr(
            "log_id", "explode(moves.target) AS marking"
        ).distinct()
        frontier = materialize(
            successors.join(visited, ["log_id", "marking"], "left_anti").join(
                visited.filter("overflows"), "log_id", "left_anti"
            )
        )
        bucket_counts = frontier.groupBy("log_id").agg(
            F.expr(f"ceil(count(*) / {markings_per_task}) AS n_shares")
        )
        buckets = join_skewed_lookup(frontier, bucket_counts, ["log_id"]).groupBy(
            "log_id", F.expr("pmod(xxhash64(marking), n_shares) AS share")
        )
        nets = buckets.agg(F.collect_list("marking").alias("seeds")).join(
            models, "log_id"
        )
        next_level = explore(repartition_across_cores(nets), budget=0).filter(
            "moves IS NOT NULL"
        )
        with limit_arrow_batch_size(models):
            last_level, has_more = levels.add(next_level)
        visited = initial_batch.unionByName(levels.read())
    return visited


def extract_firings(markings: DataFrame) -> DataFrame:
    """Explode `moves` into one row per firing of `activity` from `marking` to `target`."""
    return markings.select("log_id", "marking", F.inline("moves"))


def check_soundness(models: DataFrame) -> DataFrame:
    """Check whether each log's net is safe and, if so, count its deadlocks and check soundness."""
    markings = find_reachable_markings(models)
    is_final = f"marking = '{FINAL_MARKING}'"
    marking_stats = markings.groupBy("log_id").agg(
        F.expr("NOT bool_or(overflows) AS is_safe"),
        F.expr("count(*) AS n_markings"),
        F.expr(f"count_if(size(moves) = 0 AND NOT {is_final}) AS n_deadlocks"),
        F.expr(
            f"bool_or({is_final}) AND bool_and({is_final} OR NOT marks_end) AS ends_properly"
        ),
    )
    firings = extract_firings(markings)
    fired_counts = firings.groupBy("log_id").agg(
        F.expr("count(DISTINCT activity) AS n_fired")
    )
    reversed_edges = firings.selectExpr("log_id", "target AS src", "marking AS dst")
    coreachable_counts = (
        shortest_paths(reversed_edges, ["log_id"], FINAL_MARKING)
        .groupBy("log_id")
        .agg(F.expr(f"count_if(dst <> '{FINAL_MARKING}') AS n_leading"))
    )
    with limit_arrow_batch_size(models):
        coreachable_counts = materialize(coreachable_counts)
    transition_counts = models.selectExpr(
        "log_id", "size(array_remove(nodes.kind, 'place')) AS n_transitions"
    )
    net_stats = marking_stats.join(transition_counts, "log_id").join(
        fired_counts, "log_id", "left"
    )
    net_stats = net_stats.join(coreachable_counts, "log_id", "left").fillna(
        0, ["n_fired", "n_leading"]
    )
    is_sound = (
        "ends_properly AND n_fired = n_transitions AND n_leading = n_markings - 1"
    )
    return net_stats.selectExpr(
        "log_id",
        "is_safe",
        "if(is_safe, n_markings, null) AS n_markings",
        "if(is_safe, n_deadlocks, null) AS n_deadlocks",
        "if(is_safe, n_transitions - n_fired, null) AS n_dead_transitions",
        f"if(is_safe, {is_sound}, null) AS is_sound",
    )


def _explore_markings(
    nodes: list[dict], seeds: list[str], budget: int
) -> Iterator[tuple]:
    """Expand all seeds, then continue breadth-first until `budget` markings have been expanded.

    If unexpanded markings remain, one of them is yielded with null moves as a sentinel.
    """
    places = [node for node in nodes if node["kind"] == "place"]
    places.sort(key=lambda place: (place["name"] != "Start", place["name"] != "End"))
    place_masks = {place["node_id"]: 1 << index for index, place in enumerate(places)}
    transitions = [
        (
            node["name"],
            sum(map(place_masks.get, node["sources"])),
            sum(map(place_masks.get, node["targets"])),
        )
        for node in nodes
        if node["kind"] == "transition"
    ]
    queue = [int(seed, 16) for seed in seeds]
    seen = set(queue)
    for n_expanded, marking in enumerate(queue):
        if n_expanded >= max(budget, len(seeds)):
            yield f"{marking:x}", None, None, None
            return
        enabled = [
            (name, marking ^ inputs, outputs)
            for name, inputs, outputs in transitions
            if marking & inputs == inputs
        ]
        overflows = any(remaining & outputs for _, remaining, outputs in enabled)
        moves = [
            (name, f"{remaining | outputs:x}") for name, remaining, outputs in enabled
        ]
        yield f"{marking:x}", bool(marking & 2), overflows, moves
        if overflows:
            return
        new_markings = sorted(
            {remaining | outputs for _, remaining, outputs in enabled} - seen
        )
        seen.update(new_markings)
        queue.extend(new_markings)
