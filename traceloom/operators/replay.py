"""Token-based replay of archived traces on their log's Petri net, computed with running sums.

A place's token count depends only on the events whose transitions are connected to it. Replay is
therefore a window function partitioned by trace and place, and no trace is collected or iterated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traceloom.functions.fingerprints import event_hashes
from traceloom.operators.logs import EventLogs
from traceloom.operators.traces import select_one_trace_per_variant, summarize_traces
from traceloom.scaling.ordering import (
    GroupMax,
    GroupMin,
    WindowMeasure,
    OrderedGroups,
    RowNumber,
    RunningSum,
    RunningXor,
)
from traceloom.scaling.scratch import materialize

_TRACE_KEYS = ["log_id", "case_id"]


def filter_logs_with_model(logs: EventLogs, models: DataFrame) -> EventLogs:
    """Return only the logs that have a model."""
    return logs.with_events(
        logs.events.join(models.select("log_id"), "log_id", "left_semi")
    )


def replay_tokens(logs: EventLogs, models: DataFrame) -> DataFrame:
    """Compute each trace's produced, consumed, missing and remaining tokens, and its `fitness`.

    Replay inserts a missing token as soon as it is needed. A place's total of missing tokens
    therefore equals the largest deficit in its unadjusted running balance.
    """
    moves = materialize(_build_token_moves(models))

    def join_moves(events: DataFrame) -> DataFrame:
        return events.join(moves, ["log_id", "activity"], "left")

    flows = (
        filter_logs_with_model(logs, models)
        .traces()
        .subgroups(join_moves, [*_TRACE_KEYS, "place"])
        .annotate(balance=RunningSum(F.expr("coalesce(gives - takes, 0)")))
        .result()
    )
    place_totals = flows.groupBy(*_TRACE_KEYS, "place").agg(
        F.expr("count_if(takes IS NULL) AS n_unknown"),
        F.expr("coalesce(sum(gives), 0) AS given"),
        F.expr("coalesce(sum(takes), 0) AS taken"),
        F.expr("greatest(-min(initial + balance - gives), 0) AS missing"),
        F.expr("bool_or(is_end) AS is_end"),
    )
    final_token_missing = "1 - count_if(is_end AND given + missing > taken)"
    trace_totals = place_totals.groupBy(_TRACE_KEYS).agg(
        F.expr("sum(n_unknown) AS n_unknown"),
        F.expr("1 + sum(given) AS n_produced"),
        F.expr("1 + sum(taken) AS n_consumed"),
        F.expr(f"sum(missing) + {final_token_missing} AS n_missing"),
    )
    return trace_totals.selectExpr(
        "*",
        "n_produced + n_missing - n_consumed AS n_remaining",
        "1 - n_missing / (2 * n_consumed) - n_remaining / (2 * n_produced) AS fitness",
    )


def model_precision(logs: EventLogs, models: DataFrame) -> DataFrame:
    """Compute each log's precision from its escaping edges (transitions enabled but never taken).

    An event is counted only if all preceding events can fire. Each variant is replayed once.
    """
    moves = materialize(_add_consumer_stats(_build_token_moves(models)))
    flows = materialize(_build_token_flows(_get_indexed_variants(logs, models), moves))
    counts = _count_enabled_transitions(flows, moves).unionByName(
        _count_observed_transitions(flows), allowMissingColumns=True
    )
    totals = (
        counts.fillna(0)
        .groupBy("log_id")
        .agg(
            F.expr("sum(n_at_first) * sum(n_events) + sum(change) AS n_enabled"),
            F.expr("sum(n_taken) AS n_taken"),
            F.expr("sum(n_events) > 0 AS has_traces"),
        )
    )
    return totals.filter("has_traces").selectExpr(
        "log_id",
        "n_enabled",
        "n_enabled - n_taken AS n_escaping",
        "1 - try_divide(n_escaping, n_enabled) AS precision_score",
    )


def _build_token_moves(models: DataFrame) -> DataFrame:
    """Return the tokens consumed (`takes`) and produced (`gives`) per log, `activity` and `place`.

    `initial` is 1 on Start, and `is_end` marks End. A transition without arcs has a null place.
    """
    place_id_template = (
        "filter(nodes, node -> node.kind = 'place' AND node.name = '{}')[0].node_id"
    )
    nodes = models.selectExpr(
        "*",
        f"{place_id_template.format('Start')} AS start_id",
        f"{place_id_template.format('End')} AS end_id",
    ).selectExpr("log_id", "start_id", "end_id", "inline(nodes)")
    transition_places = nodes.filter("kind = 'transition'").selectExpr(
        "*", "explode_outer(array_union(sources, targets)) AS place"
    )
    return transition_places.selectExpr(
        "log_id",
        "name AS activity",
        "place",
        "if(array_contains(sources, place), 1, 0) AS takes",
        "if(array_contains(targets, place), 1, 0) AS gives",
        "if(place = start_id, 1, 0) AS initial",
        "place = end_id AS is_end",
    )


def _add_consumer_stats(moves: DataFrame) -> DataFrame:
    """Add statistics about each move's transition and about the consumers of its place.

    `n_inputs` counts the transition's input places, and `empty_at_first` those initially empty.
    `n_sole` counts the transitions whose only input is this place, and `is_joint` is true if the
    place feeds a multi-input transition. `is_lead` flags one move per transition, which represents
    the event in event counts. `activity_no` and `place_no` are numeric surrogate keys that reduce
    shuffle size.
    """
    by_transition = "PARTITION BY log_id, activity"
    by_place = "PARTITION BY log_id, place"
    # Repartition once so all windows share a shuffle. Each log has one net, which fit in one row.
    indexed_moves = moves.repartition("log_id").withColumn(
        "move_no", F.monotonically_increasing_id()
    )
    with_input_counts = indexed_moves.selectExpr(
        "*",
        f"min(move_no) OVER ({by_transition}) AS activity_no",
        f"sum(takes) OVER ({by_transition}) AS n_inputs",
        f"sum(takes * (1 - initial)) OVER ({by_transition}) AS empty_at_first",
    )
    return with_input_counts.selectExpr(
        "*",
        "move_no = activity_no AS is_lead",
        f"min(move_no) OVER ({by_place}) AS place_no",
        f"count_if(takes = 1 AND n_inputs = 1) OVER ({by_place}) AS n_sole",
        f"bool_or(takes = 1 AND n_inputs > 1) OVER ({by_place}) AS is_joint",
    )


def _get_indexed_variants(logs: EventLogs, models: DataFrame) -> EventLogs:
    """Return one trace per variant for the logs that have a model, ordered by `pos`."""

    def filter_events_with_model(events: DataFrame) -> DataFrame:
        # Filter nulls explicitly: Spark infers this filter for only one use of the events, which
        # would shuffle them twice.
        return filter_logs_with_model(
            logs.with_events(events.filter("case_id IS NOT NULL")), models
        ).events

    # Detect skewed traces before the join, which would otherwise also run for the sample.
    events = (
        logs.traces()
        .subgroups(filter_events_with_model, logs.trace_keys)
        .annotate(pos=RowNumber())
        .result()
    )
    indexed_logs = EventLogs(events, logs.keys, ["pos"])
    return select_one_trace_per_variant(
        indexed_logs, summarize_traces(indexed_logs, is_numbered=True)
    )


def _build_token_flows(variants: EventLogs, moves: DataFrame) -> DataFrame:
    """Return one row per event counted for precision and place connected to its transition.

    `n_later` is the number of counted events that follow, weighted by `n_cases`. `emptied` is +1 if
    the event empties the place and -1 if it fills an empty one. An event's lead row holds its
    `prefix` and, unless the event is blocked, its activity as `fired`.
    """

    def join_moves(events: DataFrame) -> DataFrame:
        flows = events.join(moves, ["log_id", "activity"], "left").fillna(
            {"is_lead": True}
        )
        # Unknown activities have a null key, but they block replay, so no counted prefix has one.
        return flows.withColumn("activity", F.col("activity_no"))

    def add_firing_outcome(flows: DataFrame) -> DataFrame:
        return flows.selectExpr(
            "*",
            "int(initial + balance = 0) - int(initial + balance - gives + takes = 0) AS emptied",
            "if(takes IS NULL OR initial + balance < gives, pos, null) AS blocked_pos",
        )

    # Each task holds two sorts, each with two rows per event (input place and output place).
    traces = variants.traces().kept_together(n_sorted=2 * 2 * variants.events.count())
    flows = (
        traces.subgroups(join_moves, [*_TRACE_KEYS, "place_no"])
        .annotate(balance=RunningSum(F.expr("coalesce(gives - takes, 0)")))
        .subgroups(add_firing_outcome, _TRACE_KEYS)
    )
    counted_flows = (
        _add_prefix_fingerprints(
            flows, blocked_at=GroupMin("blocked_pos"), length=GroupMax("pos")
        )
        .withColumn("n_counting", F.least("blocked_at", "length"))
        .filter("pos <= n_counting")
    )
    return counted_flows.selectExpr(
        *_TRACE_KEYS,
        "n_cases",
        "pos",
        "place_no",
        "n_sole",
        "is_joint",
        "is_lead",
        "emptied",
        "n_cases * (n_counting - pos) AS n_later",
        "prefix",
        "if(pos <=> blocked_at, null, activity) AS fired",
    )


def _add_prefix_fingerprints(
    flows: OrderedGroups, **measures: WindowMeasure
) -> DataFrame:
    """Add `prefix`, a fingerprint of the preceding activities, to each lead row.

    Any additional window `measures` are computed over the traces in the same pass.
    """
    high, low = (
        F.when(F.col("is_lead"), hash_part).otherwise(0) for hash_part in event_hashes()
    )
    annotated = flows.annotate(
        high=RunningXor(high), low=RunningXor(low), **measures
    ).result()
    prefix = F.struct(
        F.col("high").bitwiseXOR(high).alias("high"),
        F.col("low").bitwiseXOR(low).alias("low"),
    )
    return annotated.withColumn("prefix", F.when(F.col("is_lead"), prefix))


def _count_enabled_transitions(flows: DataFrame, moves: DataFrame) -> DataFrame:
    """Return partial counts of initially enabled transitions (`n_at_first`) and deltas (`change`).

    Sum the rows per log to get totals. A transition is enabled while none of its input places is
    empty. Initially enabled transitions count for the whole trace, and each state change adds or
    subtracts the number of remaining events. A single-input transition changes state whenever its
    input place is emptied or filled.
    """
    initially_enabled = moves.filter("is_lead AND empty_at_first = 0").selectExpr(
        "log_id", "1 AS n_at_first"
    )
    changes = flows.selectExpr("log_id", "-emptied * n_sole * n_later AS change")
    changes = changes.unionByName(_compute_multi_input_changes(flows, moves))
    return initially_enabled.unionByName(changes, allowMissingColumns=True)


def _compute_multi_input_changes(flows: DataFrame, moves: DataFrame) -> DataFrame:
    """Compute each `change` to a log's enabled count caused by multi-input transitions."""
    consumers = moves.filter("takes = 1 AND n_inputs > 1").selectExpr(
        "log_id", "place_no", "activity_no AS transition", "empty_at_first"
    )
    empty_input_deltas = (
        OrderedGroups.of(
            flows.filter("is_joint AND emptied <> 0 AND n_later > 0"),
            _TRACE_KEYS,
            ["pos"],
        )
        .subgroups(
            lambda df: df.join(consumers, ["log_id", "place_no"]),
            [*_TRACE_KEYS, "transition"],
        )
        .annotate(shift=RunningSum("emptied"))
    )
    enabled_delta = (
        "int(empty_at_first + shift = 0) - int(empty_at_first + shift = emptied)"
    )
    return empty_input_deltas.result().selectExpr(
        "log_id", f"({enabled_delta}) * n_later AS change"
    )


def _count_observed_transitions(flows: DataFrame) -> DataFrame:
    """Count each prefix's events and the distinct transitions fired after it, weighted by them."""
    by_prefix = flows.filter("is_lead").groupBy("log_id", "prefix")
    # Only activities that fire are collected, so the set size is bounded by the size of the net.
    counts = by_prefix.agg(
        F.expr("sum(n_cases) AS n_events"), F.expr("collect_set(fired) AS next")
    )
    return counts.selectExpr("log_id", "n_events", "n_events * size(next) AS n_taken")
