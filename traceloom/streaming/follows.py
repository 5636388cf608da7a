"""Streaming jobs that track directly-follows transitions in unbounded, log-keyed traces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traceloom.operators.records import RECORD_ID
from traceloom.operators.relations import BOUNDARY, build_step_table
from traceloom.operators.windows import by_log
from traceloom.scaling.ordering import Lag
from traceloom.scaling.scratch import materialize, materialize_with_metric
from traceloom.sources.inputs import read_logs
from traceloom.sources.tables import BatchTable, KeyedTable
from traceloom.streaming.linking import TRACE_KEYS, LiveTraces
from traceloom.streaming.progress import Step, run_steps
from traceloom.streaming.runner import Pace

PAIR_KEYS = ["log_id", "src", "dst"]


def follows_counts_stream(
    spark: SparkSession, source: str, counts: str, checkpoint: str, pace: Pace = Pace()
) -> None:
    """Maintain each log's directly-follows counts in the `counts` table, keyed by log, src and dst.

    A late event that falls between two already counted events triggers a full recount of its log.
    """
    traces = LiveTraces(spark, checkpoint)
    counts_table = KeyedTable(spark, counts, PAIR_KEYS)

    def process_step(step: Step) -> int | None:
        linked_events, has_relinked = traces.extend(step)
        prior_counts, stale_counts = (
            counts_table.read(before=step.number, matching=linked_events),
            None,
        )
        if has_relinked:
            affected_logs = (
                linked_events.filter("NOT is_new").select("log_id").distinct()
            )
            events = traces.released(range(step.number + 1)).join(
                affected_logs, "log_id", "left_semi"
            )
            recomputed = by_log(materialize(events)).annotate(previous=Lag("activity"))
            linked_events = recomputed.unionByName(
                linked_events.join(affected_logs, "log_id", "left_anti").select(
                    recomputed.columns
                )
            )
            stale_counts, prior_counts = (
                prior_counts.join(affected_logs, "log_id", how)
                for how in ("semi", "anti")
            )
        pair_counts = _aggregate_transitions(_to_transitions(linked_events))
        if prior_counts is not None:
            pair_counts = _aggregate_transitions(
                pair_counts.unionByName(
                    prior_counts.join(pair_counts, PAIR_KEYS, "left_semi")
                )
            )
        counts_table.upsert(pair_counts, step.number, withdrawn=stale_counts)
        return traces.waiting.wait_ms(step.number)

    run_steps(spark, source, process_step, checkpoint, pace)


def _to_transitions(linked_events: DataFrame) -> DataFrame:
    return linked_events.filter("previous IS NOT NULL").selectExpr(
        "log_id",
        "previous AS src",
        "activity AS dst",
        "1L AS n_steps",
        "arrival_ms AS first_seen_ms",
        "arrival_ms AS last_seen_ms",
    )


def _aggregate_transitions(transitions: DataFrame) -> DataFrame:
    return transitions.groupBy(PAIR_KEYS).agg(
        F.expr("sum(n_steps) AS n_steps"),
        F.expr("min(first_seen_ms) AS first_seen_ms"),
        F.expr("max(last_seen_ms) AS last_seen_ms"),
    )


def deviation_alerts_stream(
    spark: SparkSession,
    source: str,
    archive: str,
    alerts: str,
    checkpoint: str,
    pace: Pace = Pace(),
) -> None:
    """Write a row to the `alerts` table for each event whose transition is not in its log's archive.

    The `reason` is `new_activity`, `new_start` or `new_step`. Logs without an archive produce no
    alerts. The table is keyed by record ID, and a record is re-evaluated if a late event is
    inserted immediately before it.
    """
    traces = LiveTraces(spark, checkpoint)
    alerts_table = KeyedTable(spark, alerts, RECORD_ID)
    known_transitions = materialize(build_step_table(read_logs(spark, archive)))
    known_activities = materialize(
        known_transitions.selectExpr("log_id", "dst", "true AS is_known").distinct()
    )
    alert_columns = [
        *RECORD_ID,
        *TRACE_KEYS,
        "previous AS previous_activity",
        "activity",
    ]
    reason = """CASE WHEN is_known IS NULL THEN 'new_activity'
                     WHEN previous IS NULL THEN 'new_start'
                     ELSE 'new_step' END AS reason"""

    def process_step(step: Step) -> int | None:
        linked_events, has_relinked = traces.extend(step)
        deviations = (
            linked_events.selectExpr(
                "*", f"coalesce(previous, '{BOUNDARY}') AS src", "activity AS dst"
            )
            .join(known_transitions, PAIR_KEYS, "left_anti")
            .join(known_activities.select("log_id").distinct(), "log_id", "left_semi")
            .join(known_activities, ["log_id", "dst"], "left")
        )
        relinked_ids = (
            linked_events.filter("NOT is_new").select(RECORD_ID)
            if has_relinked
            else None
        )
        alerts_table.upsert(
            deviations.selectExpr(*alert_columns, reason),
            step.number,
            withdrawn=relinked_ids,
        )
        return traces.waiting.wait_ms(step.number)

    run_steps(spark, source, process_step, checkpoint, pace)


def frequent_follows_stream(
    spark: SparkSession,
    source: str,
    counters: str,
    checkpoint: str,
    n_counters: int = 4_000,
    pace: Pace = Pace(),
) -> None:
    """Track the most frequent transitions across all logs, using at most `n_counters` counters.

    This is a Misra-Gries summary: when there are too many counters, the largest count beyond the
    limit is subtracted from all of them. Counts are never overestimated, and are underestimated by
    at most `n_total` / `n_counters`. The latest batch of the `counters` table is the current summary.
    """
    traces = LiveTraces(spark, checkpoint)
    counters_table = BatchTable(spark, counters)
    # Emit -1 to retract a transition that a late event has invalidated.
    deltas_expr = (
        "stack(2, previous, 1L, if(is_new, null, formerly), -1L) AS (src, n_new)"
    )

    def process_step(step: Step) -> int | None:
        linked_events, _ = traces.extend(step)
        counts = linked_events.selectExpr("activity AS dst", deltas_expr).filter(
            "src IS NOT NULL"
        )
        counts = counts.withColumn("approx_steps", F.col("n_new"))
        n_total = 0
        if step.number:
            counts = counts.unionByName(
                counters_table.read([step.number - 1]), allowMissingColumns=True
            )
            n_total = counters_table.note(step.number - 1)["n_total"]
        counts = counts.groupBy("src", "dst").agg(
            F.expr("sum(approx_steps) AS approx_steps"), F.expr("sum(n_new) AS n_new")
        )
        counts, n_new = materialize_with_metric(
            counts, F.expr("coalesce(sum(n_new), 0)")
        )
        cutoff_row = counts.orderBy(F.desc("approx_steps")).offset(n_counters).first()
        decremented = F.col("approx_steps") - (
            max(cutoff_row["approx_steps"], 0) if cutoff_row else 0
        )
        summary = counts.select("src", "dst", decremented.alias("approx_steps")).filter(
            "approx_steps > 0"
        )
        counters_table.append(summary, step.number, n_total=F.lit(n_total + n_new))
        return traces.waiting.wait_ms(step.number)

    run_steps(spark, source, process_step, checkpoint, pace)


def read_frequent_follows(
    spark: SparkSession, counters: str, min_share: float = 0.0015
) -> DataFrame:
    """Return the transitions whose approximate count is at least `min_share` of `n_total`."""
    counters_table = BatchTable(spark, counters)
    batch_id = counters_table.last_batch()
    n_total = F.lit(counters_table.note(batch_id)["n_total"]).cast("long")
    summary = counters_table.read([batch_id]).withColumn("n_total", n_total)
    return summary.filter(F.col("approx_steps") >= n_total * min_share)
