"""Metrics for case durations, wait times, and late or out-of-order events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traceloom.functions.fingerprints import sequence_fingerprint
from traceloom.functions.times import to_local_day
from traceloom.operators.logs import EventLogs
from traceloom.operators.traces import summarize_traces
from traceloom.scaling.ordering import RowNumber, Lag, RunningMax, RunningSum, annotate
from traceloom.scaling.percentiles import summarize_groups
from traceloom.scaling.scratch import materialize


def compute_case_durations(logs: EventLogs) -> DataFrame:
    """Compute exact case duration statistics (in event time) per archived log and end activity."""
    traces = logs.events.groupBy(*logs.trace_keys).agg(
        F.expr("max_by(activity, seq) AS end_activity"),
        F.expr("max(event_ms) - min(event_ms) AS duration_ms"),
    )
    keys = [*logs.keys, "end_activity"]
    durations = traces.filter("duration_ms IS NOT NULL")
    return summarize_groups(
        durations, keys, "duration_ms", {"p50_ms": 50, "p95_ms": 95}
    ).selectExpr(
        *keys, "n AS n_cases", "mean AS mean_ms", "p50_ms", "p95_ms", "max AS max_ms"
    )


def compute_wait_times(logs: EventLogs) -> DataFrame:
    """Compute `wait_ms` for each step from `src` to `dst`, dropping null and negative waits."""
    with_previous = logs.annotate(src=Lag("activity"), previous_ms=Lag("event_ms"))
    valid_steps = with_previous.filter("event_ms >= previous_ms")
    return valid_steps.selectExpr(
        *logs.keys, "src", "activity AS dst", "event_ms - previous_ms wait_ms"
    )


def rank_bottlenecks(logs: EventLogs) -> DataFrame:
    """Compute mean and median wait per activity pair, ranked in each log by descending median."""
    pair_keys = [*logs.keys, "src", "dst"]
    pair_stats = summarize_groups(
        compute_wait_times(logs), pair_keys, "wait_ms", {"median_wait_ms": 50}
    )
    pair_stats = materialize(pair_stats.selectExpr("*", "-median_wait_ms AS speed"))
    tie_counts = pair_stats.groupBy(*logs.keys, "speed").count()
    ranks = annotate(
        tie_counts, logs.keys, ["speed"], at_least_as_slow=RunningSum("count")
    )
    return pair_stats.join(ranks, [*logs.keys, "speed"]).selectExpr(
        *pair_keys,
        "n AS n_steps",
        "mean AS mean_wait_ms",
        "median_wait_ms",
        "at_least_as_slow - count + 1 AS wait_rank",
    )


def estimate_wait_percentiles(logs: EventLogs, accuracy: int = 2_000) -> DataFrame:
    """Estimate percentiles of the wait before each activity across logs (rank error 1/accuracy)."""
    by_activity = compute_wait_times(logs).groupBy(F.col("dst").alias("activity"))
    summary = by_activity.agg(
        F.count("*").alias("n_waits"),
        F.percentile_approx("wait_ms", [0.5, 0.9, 0.99], accuracy).alias("ms"),
    )
    return summary.selectExpr(
        "activity", "n_waits", "ms[0] AS p50_ms", "ms[1] AS p90_ms", "ms[2] AS p99_ms"
    )


def find_out_of_order_cases(logs: EventLogs) -> DataFrame:
    """Find traces with out-of-order events and flag those whose variant changes when sorted."""
    timestamped_logs = logs.with_events(logs.events.filter("event_ms IS NOT NULL"))
    events = timestamped_logs.annotate(
        pos=RowNumber(), latest_ms=RunningMax("event_ms")
    )
    traces = events.groupBy(*logs.trace_keys).agg(
        F.expr("count_if(event_ms < latest_ms) AS n_behind"),
        F.expr("max(latest_ms - event_ms) AS max_behind_ms"),
        sequence_fingerprint().alias("as_arrived"),
    )
    out_of_order_traces = materialize(traces.filter("n_behind > 0"))
    affected_events = timestamped_logs.events.join(
        out_of_order_traces, logs.trace_keys, "left_semi"
    )
    sorted_traces = summarize_traces(
        EventLogs(affected_events, logs.keys, ["event_ms", *logs.order])
    )
    return out_of_order_traces.join(sorted_traces, logs.trace_keys).selectExpr(
        *logs.trace_keys,
        "n_behind",
        "max_behind_ms",
        "as_arrived <> variant AS changes_variant",
    )


def measure_feed_lateness(events: DataFrame) -> DataFrame:
    """Compute exact delay statistics and out-of-order counts per partition and UTC arrival day."""
    with_previous = annotate(
        events,
        ["msg_partition"],
        ["arrival_ms", "msg_offset"],
        previous_ms=Lag("event_ms"),
    )
    delays = with_previous.select(
        "msg_partition",
        to_local_day(F.col("arrival_ms")).alias("arrival_day"),
        F.expr("arrival_ms - event_ms AS delay_ms"),
        F.expr("if(event_ms < previous_ms, 1, 0) AS n_backwards"),
    )
    keys = ["msg_partition", "arrival_day"]
    percentiles = {"p50_delay_ms": 50, "p99_delay_ms": 99}
    return summarize_groups(
        delays, keys, "delay_ms", percentiles, sums=["n_backwards"]
    ).selectExpr(
        *keys, "n AS n_events", "n_backwards", *percentiles, "max AS max_delay_ms"
    )
