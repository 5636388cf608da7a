"""Build node and arc tables for mined Petri nets, export them to PNML or DOT, and compare them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traceloom.functions.documents import arc_count, dot_graph, pnml_document
from traceloom.operators.alpha import places_from_steps
from traceloom.operators.logs import EventLogs
from traceloom.operators.relations import BOUNDARY, build_step_table
from traceloom.scaling.groups import join_skewed_lookup
from traceloom.scaling.ordering import Lag, annotate_all
from traceloom.scaling.scratch import materialize


def net_list_columns() -> list[Column]:
    """Return the `transitions`, `starts`, `ends` and `places` columns as arrays of names."""
    return [
        *map(F.col, ["transitions", "starts", "ends"]),
        F.col("places.name").alias("places"),
    ]


def join_net_attributes(
    nets: DataFrame, attributes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join one row of `attributes` to each net.

    Uses a sort-merge join: Spark cannot estimate the size of a net or its image from the input,
    so neither side is safe to broadcast.
    """
    return nets.join(attributes.hint("merge"), list(keys))


def transition_id(activity: str) -> Column:
    """Return a transition's ID, a content hash that matches across independently built tables."""
    return F.expr(f"'t' || md5({activity})")


def place_id() -> Column:
    """Return an inner place's ID, hashed from its inputs and outputs as names are not unique."""
    return F.expr("'p' || md5(to_json(array(inputs, outputs)))")


def nodes_from_steps(steps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per transition and place of each net, given a materialized step table."""

    def with_node_columns(df: DataFrame, kind: str, node_id: Column) -> DataFrame:
        return df.withColumns({"kind": F.lit(kind), "node_id": node_id})

    activities = steps.selectExpr(*keys, "dst AS name").distinct()
    boundary_places = (
        steps.select(*keys)
        .distinct()
        .selectExpr("*", "explode(array('Start', 'End')) AS name")
    )
    return (
        with_node_columns(activities, "transition", transition_id("name"))
        .unionByName(with_node_columns(boundary_places, "place", F.lower("name")))
        .unionByName(
            with_node_columns(places_from_steps(steps, keys), "place", place_id()), True
        )
        .selectExpr(
            *keys,
            "kind",
            "name",
            "coalesce(inputs, array()) AS inputs",
            "coalesce(outputs, array()) AS outputs",
            "int(node_id = 'start') AS initial_tokens",
            "node_id",
        )
    )


def arcs_from_steps(steps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per arc of each net, with its node IDs, given a materialized step table."""
    place_arcs_expr = """inline(concat(
        transform(inputs, name -> named_struct('activity', name, 'leaves_place', false)),
        transform(outputs, name -> named_struct('activity', name, 'leaves_place', true))))"""
    places = places_from_steps(steps, keys).withColumn("place_id", place_id())
    starts = steps.filter(F.col("src") == BOUNDARY)
    ends = steps.filter("n_ends > 0").select(*keys, "dst").distinct()
    arcs = (
        places.selectExpr(*keys, "name", "place_id", place_arcs_expr)
        .union(starts.selectExpr(*keys, "'Start'", "'start'", "dst", "true"))
        .union(ends.selectExpr(*keys, "'End'", "'end'", "dst", "false"))
        .withColumn("transition_id", transition_id("activity"))
    )
    return arcs.selectExpr(
        *keys,
        "if(leaves_place, 'place', 'transition') AS source_kind",
        "if(leaves_place, name, activity) AS source_name",
        "if(leaves_place, activity, name) AS target_name",
        "if(leaves_place, place_id, transition_id) AS source_id",
        "if(leaves_place, transition_id, place_id) AS target_id",
    )


def nets_to_pnml(nets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Serialize each net to a `pnml` document, with its place, transition and arc counts."""
    return nets.select(
        *keys,
        F.expr("size(places) + 2L AS n_places"),
        F.expr("bigint(size(transitions)) AS n_transitions"),
        arc_count().alias("n_arcs"),
        pnml_document().alias("pnml"),
    )


def nets_to_dot(nets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Serialize each net to a `dot` graph, with its node and arc counts."""
    return nets.select(
        *keys,
        F.expr("size(places) + size(transitions) + 2L AS n_nodes"),
        arc_count().alias("n_arcs"),
        dot_graph().alias("dot"),
    )


def group_identical_nets(nets: DataFrame) -> DataFrame:
    """Group logs with identical nets, returning each log's group size and minimum `log_id`."""
    digest_expr = (
        "sha2(to_json(struct(transitions, starts, ends, places)), 256) AS digest"
    )
    digests = materialize(nets.selectExpr("log_id", digest_expr))
    groups = digests.groupBy("digest").agg(
        F.expr("min(log_id) AS group_log_id"), F.expr("count(*) AS group_size")
    )
    return join_skewed_lookup(digests, groups, ["digest"]).drop("digest")


def diff_daily_places(daily_logs: EventLogs) -> DataFrame:
    """Return the places `added` to or `removed` from each day's net since the previous one."""
    steps = materialize(build_step_table(daily_logs))
    days = annotate_all(
        steps.select("day").distinct(), ["day"], previous_day=Lag("day")
    )
    # Each comparison covers two days; a place that appears on both sides is unchanged.
    diff_sides = days.filter("previous_day IS NOT NULL").selectExpr(
        "*", "stack(2, day, 'added', previous_day, 'removed') AS (net_day, change_kind)"
    )
    places = places_from_steps(steps, ["day"]).withColumnRenamed("day", "net_day")
    grouped = places.join(diff_sides, "net_day").groupBy(
        "day", "inputs", "outputs", "previous_day"
    )
    changes = grouped.agg(
        F.expr("count(*) AS n_sides"), F.expr("min(change_kind) AS change_kind")
    )
    return changes.filter("n_sides = 1").drop("n_sides")
