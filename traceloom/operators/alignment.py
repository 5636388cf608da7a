"""Compute the minimum deletions and insertions to align each trace with its log's Petri net.

Each variant is aligned once, against the complete runs of the net. Nets with few markings use
dynamic programming within a task. Long traces are split into segments (`piece`), each yielding a
marking-to-marking cost matrix, and these matrices are combined by a tree reduction using the
(min, +) product. For nets with many markings, a task keeps one cost per marking and propagates it
along the net's moves. Only if the moves or the trace do not fit in a task does alignment fall back
to a shortest-path search over a product graph built with joins.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from io import BytesIO
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traceloom.operators.logs import EventLogs
from traceloom.operators.per_log import LogAnalysis, apply_per_log
from traceloom.operators.replay import filter_logs_with_model
from traceloom.operators.state_space import (
    FINAL_MARKING,
    INITIAL_MARKING,
    extract_firings,
    find_reachable_markings,
)
from traceloom.operators.traces import select_one_trace_per_variant, summarize_traces
from traceloom.scaling.graphs import shortest_paths
from traceloom.scaling.groups import (
    flat_map_rows,
    join_skewed_lookup,
    limit_arrow_batch_size,
    repartition_across_cores,
)
from traceloom.scaling.limits import (
    ALIGNED_MARKINGS,
    GRAPH_EDGES,
    GROUP_ROWS,
    PIECE_EVENTS,
    get_shuffle_partitions,
)
from traceloom.scaling.ordering import GroupSum, RowNumber
from traceloom.scaling.scratch import materialize, materialize_with_metric

_VARIANT = ["log_id", "variant"]
_PIECE_SCHEMA = """
    variant struct<high long, low long>, piece long, n_pieces long, cost long, costs binary"""
_PIECES_PER_PRODUCT = 8


def alignment_costs(logs: EventLogs, models: DataFrame) -> DataFrame:
    """Return `n_events` and the alignment `cost` for each trace whose log has a model.

    The cost is null if the net is unsafe or has no complete run.
    """
    markings = find_reachable_markings(models)
    nets = markings.groupBy("log_id").agg(
        F.expr(
            f"bool_or(marking = '{FINAL_MARKING}') AND NOT bool_or(overflows) AS can_align"
        ),
        F.expr(f"count(*) > {ALIGNED_MARKINGS.of(models)} AS is_large"),
        F.expr(f"sum(size(moves)) <= {GRAPH_EDGES.of(models)} AS fits_in_task"),
    )
    nets, any_large = materialize_with_metric(
        nets.filter("can_align"), F.max("is_large")
    )

    def filter_by_net(df: DataFrame, condition: str) -> DataFrame:
        return df.join(nets.filter(condition), "log_id", "left_semi")

    traces = materialize(summarize_traces(filter_logs_with_model(logs, models)))
    variants = select_one_trace_per_variant(logs, filter_by_net(traces, "true"))
    events = variants.annotate(pos=RowNumber(), length=GroupSum(F.lit(1)))
    moves = extract_firings(markings)
    costs = _align_in_tasks(
        filter_by_net(events, "NOT is_large"), filter_by_net(moves, "NOT is_large")
    )
    if any_large:
        fits_in_task = F.expr(f"fits_in_task AND length <= {GROUP_ROWS.of(models)}")
        large_net_events = events.join(nets.filter("is_large"), "log_id")
        large_net_events, all_fit = materialize_with_metric(
            large_net_events, F.min(fits_in_task)
        )
        in_task_moves = filter_by_net(moves, "is_large AND fits_in_task")
        costs = costs.unionByName(
            _align_with_transition_graph(
                large_net_events.filter(fits_in_task), in_task_moves
            )
        )
        if all_fit is False:
            costs = costs.unionByName(
                _align_by_joins(large_net_events.filter(~fits_in_task), markings)
            )
    return traces.join(costs, _VARIANT, "left").select(
        "log_id", "case_id", "n_events", "cost"
    )


def _align_in_tasks(events: DataFrame, moves: DataFrame) -> DataFrame:
    segment_size = PIECE_EVENTS.of(events)
    pieces = events.groupBy(
        *_VARIANT,
        F.expr(f"(pos - 1) div {segment_size} AS piece"),
        F.expr(f"(length - 1) div {segment_size} + 1 AS n_pieces"),
    ).agg(F.expr("sort_array(collect_list((pos, activity))).activity AS activities"))
    pieces = materialize(pieces)
    # Hash segments into bundles of about `segment_size` events, each with its own copy of the net.
    bundle_counts = pieces.groupBy("log_id").agg(
        F.expr(f"ceil(sum(size(activities)) / {segment_size}) AS n_bundles")
    )
    bundles = (
        join_skewed_lookup(pieces, bundle_counts, ["log_id"])
        .groupBy(
            "log_id", F.expr("pmod(xxhash64(variant, piece), n_bundles) AS bundle")
        )
        .agg(F.expr("collect_list((variant, piece, n_pieces, activities)) AS pieces"))
    )
    nets = moves.groupBy("log_id").agg(
        F.expr("collect_list((marking, activity, target)) AS moves")
    )
    task_inputs = repartition_across_cores(
        join_skewed_lookup(bundles, nets, ["log_id"])
    )
    results = flat_map_rows(
        task_inputs, ["log_id"], ["moves", "pieces"], _align_bundle, _PIECE_SCHEMA
    )

    completed = []
    while True:
        with limit_arrow_batch_size(results):
            results, any_pending = materialize_with_metric(
                results, F.expr("max(cost IS NULL)")
            )
        completed.append(results.filter("cost IS NOT NULL").select(*_VARIANT, "cost"))
        if not any_pending:
            return reduce(DataFrame.unionByName, completed)
        adjacent_segments = results.filter("cost IS NULL").groupBy(
            *_VARIANT,
            F.expr(f"piece div {_PIECES_PER_PRODUCT} AS product"),
            F.expr(f"(n_pieces - 1) div {_PIECES_PER_PRODUCT} + 1 AS n_products"),
        )
        task_inputs = adjacent_segments.agg(
            F.expr("sort_array(collect_list((piece, costs))).costs AS tables")
        )
        input_cols = ["variant", "product", "n_products", "tables"]
        results = flat_map_rows(
            task_inputs, ["log_id"], input_cols, _merge_segment_costs, _PIECE_SCHEMA
        )


def _align_with_transition_graph(events: DataFrame, moves: DataFrame) -> DataFrame:
    ordered_activities = F.expr(
        "sort_array(collect_list((pos, activity))).activity AS activities"
    )
    bundle = F.pmod(F.xxhash64("variant"), get_shuffle_partitions(events)).alias(
        "bundle"
    )
    traces = events.groupBy(_VARIANT).agg(ordered_activities).select("*", bundle)
    # Replicate the net once per bundle of variants. Its null `variant` sorts it before the traces.
    nets = moves.groupBy("log_id").agg(
        F.expr("collect_list((marking, activity, target)) AS moves")
    )
    nets = join_skewed_lookup(
        traces.select("log_id", "bundle").distinct(), nets, ["log_id"]
    )
    analysis = LogAnalysis(
        "variant struct<high long, low long>, cost long", _align_traces
    )
    rows = nets.unionByName(traces, allowMissingColumns=True)
    return apply_per_log(rows, analysis, ["log_id", "bundle"], ["variant"]).drop(
        "bundle"
    )


def _align_traces(batches: Iterator[pa.RecordBatch]) -> dict:
    """Compute each trace's cost. The first row holds the net's moves; the rest hold the traces."""
    rows = (row for batch in batches for row in batch.to_pylist())
    n_markings, arcs = _index_moves(next(rows)["moves"])
    arcs_by_activity = {activity: np.array(pairs).T for activity, pairs in arcs.items()}
    src, dst = np.array(sorted(set(chain(*arcs.values())), key=itemgetter(1))).T
    targets, arc_offsets = np.unique(dst, return_index=True)

    def relax_insertions(costs: np.ndarray) -> np.ndarray:
        while (
            (candidates := np.minimum.reduceat(costs[src], arc_offsets) + 1)
            < costs[targets]
        ).any():
            costs[targets] = np.minimum(costs[targets], candidates)
        return costs

    results = {"variant": [], "cost": []}
    initial_costs = relax_insertions(np.where(np.arange(n_markings), np.inf, 0))
    for row in rows:
        costs = initial_costs
        for activity in row["activities"]:
            match_src, match_dst = arcs_by_activity.get(activity, ([], []))
            deleted_or_matched = costs + 1
            np.minimum.at(deleted_or_matched, match_dst, costs[match_src])
            costs = relax_insertions(deleted_or_matched)
        results["variant"].append(row["variant"])
        results["cost"].append(int(costs[1]))
    return results


def _align_by_joins(events: DataFrame, markings: DataFrame) -> DataFrame:
    """Align by shortest paths over `<events consumed>/<marking>` nodes; only matches cost zero."""

    def build_edges(
        df: DataFrame, src: tuple[str, str], dst: tuple[str, str], weight: int
    ):
        endpoints = [
            f"concat({position}, '/', {marking})" for position, marking in (src, dst)
        ]
        return df.selectExpr(
            *_VARIANT,
            "length",
            f"{endpoints[0]} AS src",
            f"{endpoints[1]} AS dst",
            f"{weight} AS weight",
        )

    moves = extract_firings(markings)
    # Transitions can be inserted after every event, and before the first.
    insertion_points = events.withColumn(
        "pos", F.expr("explode(if(pos = 1, array(0, 1), array(pos)))")
    )
    prev_node = ("pos - 1", "marking")
    matched = build_edges(
        events.join(moves, ["log_id", "activity"]), prev_node, ("pos", "target"), 0
    )
    deleted = build_edges(
        events.join(markings, "log_id"), prev_node, ("pos", "marking"), 1
    )
    inserted = build_edges(
        insertion_points.join(moves, "log_id"), ("pos", "marking"), ("pos", "target"), 1
    )
    graph = matched.union(deleted).union(inserted)
    paths = shortest_paths(graph, [*_VARIANT, "length"], f"0/{INITIAL_MARKING}")
    complete_paths = paths.filter(f"dst = concat(length, '/{FINAL_MARKING}')")
    return complete_paths.selectExpr(*_VARIANT, "distance AS cost")


def _index_moves(moves: list[dict]) -> tuple[int, dict[str, list[tuple[int, int]]]]:
    """Return the marking count and each activity's arcs; marking 0 is initial and 1 is final."""
    intermediate = sorted(
        {move["target"] for move in moves} - {INITIAL_MARKING, FINAL_MARKING}
    )
    index = {
        name: i
        for i, name in enumerate([INITIAL_MARKING, FINAL_MARKING, *intermediate])
    }
    arcs = defaultdict(list)
    for move in moves:
        arcs[move["activity"]].append((index[move["marking"]], index[move["target"]]))
    return len(index), arcs


def _align_bundle(moves: list[dict], pieces: list[dict]) -> Iterator[tuple]:
    """Compute the minimum marking-to-marking costs for each segment in a bundle."""
    n_markings, arcs = _index_moves(moves)
    insertion_costs = _all_pairs_shortest_paths(n_markings, chain(*arcs.values()))
    for piece in pieces:
        costs = insertion_costs[:1] if piece["piece"] == 0 else insertion_costs
        for activity in piece["activities"]:
            match_costs = (
                costs[:, src, None] + insertion_costs[dst]
                for src, dst in arcs[activity]
            )
            costs = reduce(np.minimum, match_costs, costs + 1)
        yield _build_segment_result(
            piece["variant"], piece["piece"], piece["n_pieces"], costs
        )


def _all_pairs_shortest_paths(
    n_markings: int, arcs: Iterable[tuple[int, int]]
) -> np.ndarray:
    """Return the distances between all markings, relaxing outgoing arcs until convergence."""
    src, dst = np.array(sorted(set(arcs))).T
    sources, arc_offsets = np.unique(src, return_index=True)
    distances = np.where(np.eye(n_markings), 0, np.inf)
    while True:
        candidates = np.minimum.reduceat(distances[dst], arc_offsets) + 1
        if (candidates >= distances[sources]).all():
            return distances
        distances[sources] = np.minimum(distances[sources], candidates)


def _merge_segment_costs(
    variant: dict, piece: int, n_pieces: int, tables: list[bytes]
) -> Iterator:
    def min_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return reduce(
            np.minimum, (left[:, k, None] + right[k] for k in range(len(right)))
        )

    costs = reduce(min_plus_product, (np.load(BytesIO(table)) for table in tables))
    yield _build_segment_result(variant, piece, n_pieces, costs)


def _build_segment_result(
    variant: dict, piece: int, n_pieces: int, costs: np.ndarray
) -> tuple:
    """Return a row with the final cost for a whole trace, or else the serialized cost matrix."""
    if n_pieces == 1:
        return variant, piece, n_pieces, int(costs[0, 1]), None
    buffer = BytesIO()
    np.save(buffer, costs)
    return variant, piece, n_pieces, None, buffer.getvalue()
