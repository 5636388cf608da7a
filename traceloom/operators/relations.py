"""Ordering relations between the activities of a log.

`a > b` holds if b directly follows a in some trace. The step table stores this relation, along
with everything else process discovery needs from a log, as one row per activity pair:

    src      the preceding activity, or BOUNDARY if `dst` starts a trace
    dst      the current activity
    n_steps  the number of occurrences of this pair
    n_ends   the number of those occurrences that end a trace

Its size depends on the number of distinct activities rather than events, and its counts are
additive.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traceloom.operators.logs import EventLogs
from traceloom.scaling.groups import join_tiles, repartition_across_cores
from traceloom.scaling.limits import TILE_MEMBERS
from traceloom.scaling.ordering import Lead, GroupMin, Lag
from traceloom.scaling.scratch import materialize

# Sentinel for a trace boundary. Activities are never empty, and unlike null it works as a join key.
BOUNDARY = ""


def build_step_table(logs: EventLogs) -> DataFrame:
    """Build each log's step table using one shuffle of the events, then partial aggregation."""
    events = logs.annotate(previous=Lag("activity"), next=Lead("activity"))
    return count_steps(events.withColumn("is_last", F.col("next").isNull()), logs.keys)


def count_steps(
    events: DataFrame, keys: Sequence[str], weight: str = "1L"
) -> DataFrame:
    """Aggregate events that have `previous` and `is_last` columns into a step table."""
    steps = events.groupBy(
        *keys,
        F.expr(f"coalesce(previous, '{BOUNDARY}') AS src"),
        F.expr("activity AS dst"),
    )
    return steps.agg(
        F.expr(f"sum({weight}) AS n_steps"),
        F.expr(f"sum(if(is_last, {weight}, 0)) AS n_ends"),
    )


def get_follows_pairs(steps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the directly-follows pairs (`src > dst`) in a step table."""
    return steps.filter(F.col("src") != BOUNDARY).select(*keys, "src", "dst")


def get_causal_pairs(follows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the pairs where `src > dst` holds but `dst > src` does not."""
    reversed_pairs = follows.selectExpr(*keys, "dst AS src", "src AS dst")
    return follows.join(reversed_pairs, [*keys, "src", "dst"], "left_anti")


def count_activities(logs: EventLogs) -> DataFrame:
    """Count each activity's events per log, and the traces that contain, start or end with it."""
    events = logs.annotate(previous=Lag("activity"), next=Lead("activity"))
    per_trace = events.groupBy(*logs.trace_keys, "activity").agg(
        F.expr("count(*) AS n_events"),
        F.expr("count_if(previous IS NULL) AS n_starts"),
        F.expr("count_if(next IS NULL) AS n_ends"),
    )
    return per_trace.groupBy(*logs.keys, "activity").agg(
        F.expr("sum(n_events) AS n_events"),
        F.expr("count(*) AS n_cases"),
        F.expr("sum(n_starts) AS n_starts"),
        F.expr("sum(n_ends) AS n_ends"),
    )


def count_directly_follows(logs: EventLogs) -> DataFrame:
    """Count occurrences (`n_steps`) and distinct cases (`n_cases`) per log and `src > dst` pair."""
    steps = logs.annotate(src=Lag("activity")).filter("src IS NOT NULL")
    return steps.groupBy(*logs.keys, "src", F.col("activity").alias("dst")).agg(
        F.expr("count(*) AS n_steps"), F.expr("count(DISTINCT case_id) AS n_cases")
    )


def build_footprint_matrix(logs: EventLogs) -> DataFrame:
    """Return every ordered pair `a`, `b` of a log's activities with its `relation`.

    The result is a dense matrix by definition. For logs with many activities, the columns are
    hashed into buckets (`band`) so that each bucket is built by a separate task.
    """
    keys = list(logs.keys)
    steps = materialize(build_step_table(logs))
    activities = steps.select(*keys, "dst").distinct()
    bucket_count = F.expr(f"ceil(count(*) / {TILE_MEMBERS.of(steps)}) AS n_bands")
    activities = activities.join(activities.groupBy(keys).agg(bucket_count), keys)
    rows = activities.selectExpr(
        *keys, "dst AS a", "explode(sequence(0, n_bands - 1)) AS band"
    )
    columns = activities.selectExpr(
        *keys, "dst AS b", "pmod(xxhash64(dst), n_bands) AS band"
    )
    cells = join_tiles(rows, columns, [*keys, "band"])
    relation_expr = """CASE WHEN forwards AND backwards THEN 'parallel'
                       WHEN forwards THEN 'causal'
                       WHEN backwards THEN 'reverse'
                       ELSE 'unrelated' END AS relation"""
    flagged_cells = cells.join(
        _build_relation_cells(steps, keys), [*keys, "a", "b"], "left"
    )
    return flagged_cells.selectExpr(*keys, "a", "b", relation_expr)


def _build_relation_cells(steps: DataFrame, keys: Sequence[str]) -> DataFrame:
    directions_expr = "stack(2, src, dst, true, dst, src, false) AS (a, b, is_forward)"
    cells = (
        get_follows_pairs(steps, keys)
        .selectExpr(*keys, directions_expr)
        .groupBy(*keys, "a", "b")
    )
    return cells.agg(
        F.expr("bool_or(is_forward) AS forwards"),
        F.expr("bool_or(NOT is_forward) AS backwards"),
    )


def compare_footprints(first_logs: EventLogs, second_logs: EventLogs) -> DataFrame:
    """Count differing footprint cells, and the fraction that match, for each log in both inputs.

    Cells can only differ for pairs observed in one input, so the full matrix is never built.
    """
    keys = list(first_logs.keys)
    first_steps = build_step_table(first_logs).withColumn("is_first", F.lit(True))
    second_steps = build_step_table(second_logs).withColumn("is_first", F.lit(False))
    pairs = (
        first_steps.unionByName(second_steps)
        .groupBy(*keys, "src", "dst")
        .agg(
            F.expr("bool_or(is_first) AS in_first"),
            F.expr("bool_or(NOT is_first) AS in_second"),
        )
    )
    is_mismatch = f"src <> '{BOUNDARY}' AND in_first <> in_second"
    mismatched_pair = f"if({is_mismatch} AND src <> dst, array(least(src, dst), greatest(src, dst)), null)"
    per_log = pairs.groupBy(keys).agg(
        F.expr("bool_or(in_first) AND bool_or(in_second) AS on_both_sides"),
        F.expr("count(DISTINCT dst) AS n_activities"),
        F.expr(
            f"2 * count(DISTINCT {mismatched_pair}) + count_if({is_mismatch} AND src = dst) AS n_differing"
        ),
    )
    return per_log.filter("on_both_sides").selectExpr(
        *keys,
        "n_activities",
        "n_differing",
        "1 - n_differing / (n_activities * n_activities) AS conformance",
    )


def find_short_loops(logs: EventLogs) -> DataFrame:
    """Find loops of the form a,a and a,b,a per log, with `loop_length`, `n_loops` and `n_cases`."""
    events = logs.annotate(a=Lag("activity"), next=Lead("activity"))
    loops = events.filter("a = activity OR a = next").selectExpr(
        *logs.trace_keys, "a", "activity AS b", "if(a = activity, 1, 2) AS loop_length"
    )
    return loops.groupBy(*logs.keys, "a", "b", "loop_length").agg(
        F.expr("count(*) AS n_loops"), F.expr("count(DISTINCT case_id) AS n_cases")
    )


def eventually_follows(logs: EventLogs) -> DataFrame:
    """Count the cases per archived log in which `dst` occurs any time after `src`.

    `confidence` is that count as a fraction of the cases that contain `src`.

    The relation holds if and only if the first `src` precedes the last `dst`. Each trace is
    therefore reduced to an `outline`: a first- and a last-occurrence marker per distinct activity.
    Identical outlines are grouped and processed once, and only pairs that occur in an outline are
    generated.
    """
    keys = list(logs.keys)
    spans = logs.events.groupBy(*logs.trace_keys, "activity").agg(
        F.expr("min(seq) AS first_seq"),
        F.expr("max(seq) AS last_seq"),
        F.expr("count(*) AS n"),
    )
    # If an activity occurs once, sort its last marker before its first so it cannot follow itself.
    markers_expr = """array(
        named_struct('seq', first_seq, 'turn', 0, 'mark', struct(activity, true AS is_first)),
        named_struct('seq', last_seq, 'turn', if(n > 1, 1, -1),
                     'mark', struct(activity, false AS is_first)))"""
    outlines = spans.groupBy(*logs.trace_keys).agg(
        F.expr(f"sort_array(flatten(collect_list({markers_expr}))).mark AS outline")
    )
    outlines = outlines.groupBy(*keys, "outline").agg(F.expr("count(*) AS n_cases"))
    # Split long outlines into chunks of markers to distribute the work across tasks.
    chunk_size = TILE_MEMBERS.of(outlines)
    chunks = outlines.selectExpr(
        "*", f"explode(sequence(0, size(outline) - 1, {chunk_size})) AS band"
    )
    explode_chunk_expr = (
        f"posexplode(slice(outline, band + 1, {chunk_size})) AS (index, mark)"
    )
    markers = repartition_across_cores(chunks).selectExpr("*", explode_chunk_expr)
    # Also pair each `src` with BOUNDARY to count the total number of traces that contain it.
    successors_expr = "filter(outline, (other, i) -> i > band + index AND NOT other.is_first).activity"
    pairs = markers.filter("mark.is_first").selectExpr(
        *keys,
        "n_cases",
        "mark.activity AS src",
        f"explode(array_append({successors_expr}, '{BOUNDARY}')) AS dst",
    )
    support = materialize(
        pairs.groupBy(*keys, "src", "dst").agg(F.expr("sum(n_cases) AS n_cases"))
    )
    is_total = F.col("dst") == BOUNDARY
    totals = support.filter(is_total).selectExpr(*keys, "src", "n_cases AS n_with_src")
    with_totals = support.filter(~is_total).join(totals, [*keys, "src"])
    return with_totals.selectExpr(
        *keys, "src", "dst", "n_cases", "n_cases / n_with_src AS confidence"
    )


def measure_completeness(logs: EventLogs) -> DataFrame:
    """Measure the completeness of each archived log's directly-follows relation.

    Counts the distinct pairs, the pairs seen in only one case, and the cases needed, in start
    order, to observe every pair.
    """
    keys = list(logs.keys)
    events = logs.annotate(src=Lag("activity"), opened=GroupMin("seq"))
    trace_pairs = events.groupBy(*logs.trace_keys, "src", "activity").agg(
        F.expr("min(opened) AS opened")
    )
    pairs = trace_pairs.filter("src IS NOT NULL").groupBy(*keys, "src", "activity")
    pairs = pairs.agg(
        F.expr("count(*) AS n_cases"), F.expr("min(opened) AS first_shown")
    )
    per_log = pairs.groupBy(keys).agg(
        F.expr("count(*) AS n_pairs"),
        F.expr("count_if(n_cases = 1) AS n_single_case_pairs"),
        F.expr("max(first_shown) AS complete_from"),
    )
    traces = logs.events.groupBy(*logs.trace_keys).agg(F.expr("min(seq) AS opened"))
    traces_with_stats = traces.join(materialize(per_log), keys, "left")
    return traces_with_stats.groupBy(keys).agg(
        F.expr("count(*) AS n_cases"),
        F.expr("coalesce(max(n_pairs), 0) AS n_pairs"),
        F.expr("coalesce(max(n_single_case_pairs), 0) AS n_single_case_pairs"),
        F.expr("count_if(opened <= complete_from) AS cases_needed"),
    )
