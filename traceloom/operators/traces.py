"""Trace-, variant- and log-level operators.

Only `assemble_traces` and the operators that return activity lists collect a trace into one row.
All others work on individual events, so a very long case does not become a bottleneck.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traceloom.functions.fingerprints import sequence_fingerprint
from traceloom.operators.logs import EventLogs
from traceloom.scaling.ordering import GroupSum, RowNumber, RunningSum, annotate
from traceloom.scaling.scratch import materialize

# XES metadata shared by every log and event in this data model.
XES_LIFECYCLE_MODEL = "standard"
XES_EXTENSIONS = ["time", "lifecycle", "concept"]
XES_CLASSIFIER = "concept:name"
XES_TRANSITION = "complete"

TOP_VARIANT_SCHEMA = (
    "n_events long, n_cases long, n_variants long, top_variant array<string>"
)


def assemble_traces(logs: EventLogs, attributes: Sequence[str] = ()) -> DataFrame:
    """Collect each trace into one row with `n_events` and ordered `events` and `activities`.

    Each event struct contains the order columns, the given `attributes` and the activity.
    """
    event_struct = F.struct(*logs.order, *attributes, "activity")
    traces = logs.events.groupBy(*logs.trace_keys).agg(
        F.count("*").alias("n_events"),
        F.sort_array(F.collect_list(event_struct)).alias("events"),
    )
    return traces.withColumn("activities", F.col("events.activity"))


def summarize_logs(logs: EventLogs) -> DataFrame:
    """Return one row per log with its size, event-time range and XES header."""
    keys = list(logs.keys)
    trace_stats = logs.events.groupBy(*logs.trace_keys).agg(
        F.expr("count(*) AS n_events"),
        F.expr("min(event_ms) AS first_ms"),
        F.expr("max(event_ms) AS last_ms"),
    )
    log_stats = trace_stats.groupBy(keys).agg(
        F.expr("count(*) AS n_traces"),
        F.expr("sum(n_events) AS n_events"),
        F.expr("min(first_ms) AS first_ms"),
        F.expr("max(last_ms) AS last_ms"),
    )
    return log_stats.join(count_distinct_activities(logs), keys).select(
        *keys,
        "n_traces",
        "n_events",
        "n_activities",
        "first_ms",
        "last_ms",
        F.lit(XES_LIFECYCLE_MODEL).alias("lifecycle_model"),
        F.lit(XES_EXTENSIONS).alias("extensions"),
        F.lit(XES_CLASSIFIER).alias("classifier"),
    )


def count_distinct_activities(logs: EventLogs) -> DataFrame:
    """Count each log's distinct activities as `n_activities`."""
    return logs.events.groupBy(*logs.keys).agg(
        F.count_distinct("activity").alias("n_activities")
    )


def to_xes_attributes(logs: EventLogs) -> DataFrame:
    """Map archived events to their XES attribute names and add their position in the trace."""
    return logs.annotate(pos=RowNumber()).selectExpr(
        "log_id AS log_name",
        "case_id AS trace_name",
        "pos",
        "seq",
        "activity AS concept_name",
        f"'{XES_TRANSITION}' AS lifecycle_transition",
        "event_ms AS time_ms",
    )


def interleave_events(logs: EventLogs) -> DataFrame:
    """Number each log's events as `feed_pos`, ordered by time (nulls last), `pos` and case."""
    columns = ["case_id", "pos", "activity", "event_ms"]
    events = logs.annotate(pos=RowNumber())
    events = materialize(
        events.selectExpr(*logs.keys, *columns, "event_ms IS NULL AS is_untimed")
    )
    sort_keys = ["is_untimed", "event_ms", "pos", "case_id"]
    feed = annotate(events, logs.keys, sort_keys, feed_pos=RowNumber())
    return feed.select(*logs.keys, "feed_pos", *columns)


def order_by_event_time(logs: EventLogs) -> EventLogs:
    """Order the logs by event time, dropping null timestamps and deduplicating resent events."""
    timestamped_events = logs.events.filter("event_ms IS NOT NULL")
    first_sent = F.min(F.struct(*logs.order) if len(logs.order) > 1 else logs.order[0])
    events = timestamped_events.groupBy(*logs.trace_keys, "activity", "event_ms").agg(
        first_sent.alias("sent")
    )
    return EventLogs(materialize(events), logs.keys, ["event_ms", "sent"])


def summarize_traces(
    logs: EventLogs, *aggregates: str, is_numbered: bool = False
) -> DataFrame:
    """Aggregate each trace into `n_events`, a `variant` fingerprint and any SQL `aggregates`.

    Set `is_numbered` if the events already have a 1-based `pos` within their trace.
    """
    events = logs.events if is_numbered else logs.annotate(pos=RowNumber())
    return events.groupBy(*logs.trace_keys).agg(
        F.count("*").alias("n_events"),
        sequence_fingerprint().alias("variant"),
        *map(F.expr, aggregates),
    )


def select_one_trace_per_variant(logs: EventLogs, summaries: DataFrame) -> EventLogs:
    """Select one trace per variant in `summaries`, adding `variant` and `n_cases` to its events."""
    representatives = summaries.groupBy(*logs.keys, "variant").agg(
        F.min("case_id").alias("case_id"), F.count("*").alias("n_cases")
    )
    events = logs.events.select(*logs.trace_keys, *logs.order, "activity")
    return logs.with_events(materialize(events.join(representatives, logs.trace_keys)))


def count_variants(logs: EventLogs) -> DataFrame:
    """Return each log's variants with their `n_cases`, `variant_rank` and `case_share`."""
    keys = list(logs.keys)
    representatives = assemble_traces(
        select_one_trace_per_variant(logs, summarize_traces(logs)), ["n_cases"]
    )
    variants = materialize(
        representatives.selectExpr(*keys, "activities", "events[0].n_cases AS n_cases")
    )
    # Rank distinct counts to keep the window small: a log of n cases has at most sqrt(2n) of them.
    tie_counts = variants.groupBy(*keys, "n_cases").agg(
        F.count("*").alias("n_variants")
    )
    log_window = Window.partitionBy(keys)
    cumulative_variants = F.sum("n_variants").over(
        log_window.orderBy(F.desc("n_cases"))
    )
    ranks = tie_counts.select(
        *keys,
        "n_cases",
        (cumulative_variants - F.col("n_variants") + 1).alias("variant_rank"),
        (F.col("n_cases") / F.expr("sum(n_cases * n_variants)").over(log_window)).alias(
            "case_share"
        ),
    )
    ranked = variants.join(ranks, [*keys, "n_cases"])
    return ranked.select(*keys, "activities", "n_cases", "variant_rank", "case_share")


def top_variants(logs: EventLogs) -> DataFrame:
    """Return each log's size and most frequent variant, with the `TOP_VARIANT_SCHEMA` columns.

    Ties go to the variant seen first. Only one trace per log is collected.
    """
    keys = list(logs.keys)
    traces = summarize_traces(
        logs, f"min(struct({', '.join(logs.order)}, case_id)) AS opening"
    )
    variants = traces.groupBy(*keys, "variant").agg(
        F.expr("sum(n_events) AS n_events"),
        F.expr("count(*) AS n_traces"),
        F.expr("min(opening) AS opening"),
    )
    log_stats = variants.groupBy(keys).agg(
        F.expr("sum(n_events) AS n_events"),
        F.expr("sum(n_traces) AS n_cases"),
        F.expr("count(*) AS n_variants"),
        F.expr("min_by(opening.case_id, struct(-n_traces, opening)) AS case_id"),
    )
    log_stats = materialize(log_stats)
    top_traces = assemble_traces(
        logs.with_events(logs.events.join(log_stats, logs.trace_keys, "left_semi"))
    )
    return log_stats.drop("case_id").join(
        top_traces.selectExpr(*keys, "activities AS top_variant"), keys
    )


def select_frequent_variants(logs: EventLogs, percent: int = 80) -> DataFrame:
    """Select the fewest top variants that cover `percent` per cent of each archived log's traces.

    Ties go to the variant seen first. Each row has `n_cases` and a representative `case_id`.
    """
    traces = summarize_traces(logs, "min(seq) AS first_seq")
    variants = traces.groupBy(*logs.keys, "variant").agg(
        F.expr("count(*) AS n_cases"),
        F.expr("-count(*) AS rarity"),
        F.expr("min(first_seq) AS first_seq"),
        F.expr("min(case_id) AS case_id"),
    )
    ranked = annotate(
        materialize(variants.drop("variant")),
        logs.keys,
        ["rarity", "first_seq"],
        covered=RunningSum("n_cases"),
        total=GroupSum("n_cases"),
    )
    frequent_variants = ranked.filter(f"(covered - n_cases) * 100 < total * {percent}")
    return frequent_variants.select(*logs.trace_keys, "n_cases")


def sample_traces(logs: EventLogs, per_log: int = 20, seed: int = 0) -> DataFrame:
    """Sample whole traces uniformly from each log, with a `weight` that scales to the full log.

    The sample is deterministic: it depends only on the seed and the log and case IDs, not on row
    order.
    """
    keys = list(logs.keys)
    cases = materialize(logs.events.select(*logs.trace_keys).distinct())
    sample_window = Window.partitionBy(keys).orderBy(
        F.xxhash64(F.lit(seed), *logs.trace_keys), "case_id"
    )
    # Spark applies the rank limit in each task before shuffling, so a skewed log shuffles few rows.
    sampled_cases = cases.withColumn("draw", F.row_number().over(sample_window)).filter(
        F.col("draw") <= per_log
    )
    weights = cases.groupBy(keys).agg(
        F.expr(f"count(*) / least(count(*), {per_log}) AS weight")
    )
    events = logs.events.join(sampled_cases, logs.trace_keys, "left_semi")
    traces = assemble_traces(logs.with_events(events)).join(weights, keys)
    return traces.select(*logs.trace_keys, "activities", "weight")
