"""Reachability and cycle analysis of a log's directly-follows graph and Petri net."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traceloom.operators.alpha import find_linkable_pairs
from traceloom.operators.logs import EventLogs
from traceloom.operators.relations import BOUNDARY, get_follows_pairs, build_step_table
from traceloom.scaling.cycles import strongly_connected_components
from traceloom.scaling.graphs import shortest_paths
from traceloom.scaling.scratch import materialize


def compute_reachability(logs: EventLogs) -> DataFrame:
    """Return the activity pairs connected by one or more steps, with the minimum `hops`."""
    paths = shortest_paths(
        get_follows_pairs(build_step_table(logs), logs.keys), logs.keys
    )
    return paths.selectExpr(*logs.keys, "src", "dst", "int(distance) AS hops")


def find_loop_groups(logs: EventLogs) -> DataFrame:
    """Find strongly connected components of two or more activities and measure their rework.

    `n_repeats` counts the events that repeat an earlier activity in the same trace.
    """
    keys = list(logs.keys)
    components = strongly_connected_components(
        get_follows_pairs(build_step_table(logs), keys), keys
    )
    components = components.selectExpr(
        *keys, "node AS activity", "component AS group_id"
    )
    repeat_counts = logs.events.groupBy(*keys, "activity").agg(
        F.expr("count(*) - count(DISTINCT case_id) AS n_repeats")
    )
    groups = components.join(repeat_counts, [*keys, "activity"]).groupBy(
        *keys, "group_id"
    )
    return groups.agg(
        F.expr("sort_array(collect_list(activity)) AS activities"),
        F.expr("sum(n_repeats) AS n_repeats"),
    )


def check_workflow_nets(logs: EventLogs) -> DataFrame:
    """Find the activities in each log's net that are unreachable from Start or cannot reach End.

    A place connects two activities if and only if they are a linkable pair, so the places
    themselves do not need to be computed.
    """
    keys = list(logs.keys)
    steps = materialize(build_step_table(logs))
    # Build two graphs per log, both rooted at BOUNDARY: forward from Start and reversed from End.
    inner_edges = find_linkable_pairs(get_follows_pairs(steps, keys), keys).selectExpr(
        *keys, "stack(2, true, src, dst, false, dst, src) AS (is_forward, src, dst)"
    )
    start_edges = steps.filter(F.col("src") == BOUNDARY).selectExpr(
        *keys, "true", "src", "dst"
    )
    end_edges = steps.filter("n_ends > 0").selectExpr(
        *keys, "false", f"'{BOUNDARY}'", "dst"
    )
    reachable = shortest_paths(
        inner_edges.union(start_edges).union(end_edges), [*keys, "is_forward"], BOUNDARY
    )
    activities = (
        steps.select(*keys, "dst")
        .unionByName(
            reachable.select(*keys, "dst", "is_forward"), allowMissingColumns=True
        )
        .groupBy(*keys, "dst")
        .agg(
            F.expr("count_if(is_forward) > 0 AS from_start"),
            F.expr("count_if(NOT is_forward) > 0 AS to_end"),
        )
    )
    return activities.groupBy(keys).agg(
        F.expr("sort_array(collect_list(if(from_start, null, dst))) AS unreachable"),
        F.expr("sort_array(collect_list(if(to_end, null, dst))) AS dead_ends"),
        F.expr("bool_and(from_start AND to_end) AS is_workflow_net"),
    )
