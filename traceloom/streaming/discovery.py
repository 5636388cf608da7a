"""Streaming process discovery: split a stream into event logs and publish a Petri net for each.

The three mining jobs accept an activity `classifier` and a user-defined `analysis`. The analysis
receives the logs mined in each step, and its output is appended to the `findings` table. To write
an analysis in Python, see `operators.per_log`.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traceloom.functions.documents import pnml_document
from traceloom.functions.times import floor_to, window_label
from traceloom.functions.wire import CASE_KEYED, LOG_KEYED
from traceloom.jobs.daily import mine_and_render, save_documents
from traceloom.jobs.fan_out import run_concurrent_writes
from traceloom.jobs.screening import validate_records
from traceloom.operators import windows
from traceloom.operators.alpha import discover_nets, nets_from_steps
from traceloom.operators.logs import Classifier, EventLogs
from traceloom.operators.records import to_records, parse_events
from traceloom.operators.traces import assemble_traces
from traceloom.operators.windows import RUN_KEYS, WINDOW_KEYS
from traceloom.scaling.limits import is_small, scale_partitions_for
from traceloom.scaling.ordering import GroupSizes, group_size_upper_bound
from traceloom.scaling.scratch import materialize, materialize_with_metric
from traceloom.sources.tables import BatchTable, KeyedTable
from traceloom.sources.topics import open_topic
from traceloom.streaming.progress import Step, run_steps
from traceloom.streaming.runner import Pace, read_records, run_batches
from traceloom.streaming.runs import LiveRuns
from traceloom.streaming.waiting import PendingRowBuffer, read_candidate_events

logger = logging.getLogger(__name__)

Analysis = Callable[[EventLogs], DataFrame]


def daily_discovery_stream(
    spark: SparkSession,
    source: str,
    model_target: str,
    image_target: str,
    folder: str,
    nets: str,
    quarantine: str,
    checkpoint: str,
    time_zone: str = "UTC",
    idle_gap_ms: int = windows.IDLE_GAP_MS,
    drawing: str = "dot",
    strict: bool = False,
    pace: Pace = Pace(),
    *,
    classifier: Classifier | None = None,
    analysis: Analysis | None = None,
    findings: str | None = None,
) -> None:
    """Mine a case-keyed stream, closing each partition's log on a day change or idle timeout.

    Each net is upserted into the `nets` table, keyed by `msg_partition` and `first_offset`. It is
    also published, with its day as the message key, as PNML and as a `dot` graph or `png` image.
    Both documents are saved to `folder` for the latest log of each day.
    """
    nets_table = KeyedTable(spark, nets, RUN_KEYS)
    saved_days_table = KeyedTable(spark, f"{checkpoint}/saved", ["day"])
    runs = LiveRuns(spark, checkpoint, idle_gap_ms)
    analyse = _make_analyser(spark, analysis, findings)

    def process_step(step: Step) -> int | None:
        events = validate_records(
            step.records, CASE_KEYED, quarantine, strict, step.number
        )
        closed_runs = runs.close(
            windows.split_by_day(events, time_zone).events, step, nets_table, mine_logs
        )
        if closed_runs:
            run_concurrent_writes(
                spark,
                lambda: publish_documents(
                    closed_runs.rows, "pnml", model_target, step.number
                ),
                lambda: publish_documents(
                    closed_runs.rows, drawing, image_target, step.number
                ),
                lambda: save_latest_per_day(closed_runs.rows, step.number),
                lambda: analyse(closed_runs.logs.classified(classifier), step.number),
            )
        return runs.waiting.wait_ms(step.number)

    def mine_logs(logs: EventLogs) -> DataFrame:
        return mine_and_render(logs.classified(classifier), drawing)

    def publish_documents(
        nets_df: DataFrame, document_col: str, target: str, step_number: int
    ) -> None:
        records = nets_df.selectExpr(
            "day AS msg_key", f"{document_col} AS msg_value", "last"
        )
        open_topic(spark, target, binary=document_col == "png").publish(
            records, step_number, ["last"]
        )

    def save_latest_per_day(nets_df: DataFrame, step_number: int) -> None:
        run_ends = nets_df.select("day", "last")
        saved_ends = saved_days_table.read(before=step_number, matching=nets_df)
        run_ends = run_ends if saved_ends is None else run_ends.unionByName(saved_ends)
        latest_ends = saved_days_table.upsert(
            run_ends.groupBy("day").agg(F.max("last").alias("last")), step_number
        )
        save_documents(
            nets_df.join(latest_ends, ["day", "last"], "left_semi"), drawing, folder
        )

    run_steps(spark, source, process_step, checkpoint, pace)


def tumbling_discovery_stream(
    spark: SparkSession,
    source: str,
    target: str,
    nets: str,
    quarantine: str,
    checkpoint: str,
    size_ms: int = windows.WINDOW_MS,
    strict: bool = False,
    pace: Pace = Pace(),
    *,
    classifier: Classifier | None = None,
    analysis: Analysis | None = None,
    findings: str | None = None,
) -> None:
    """Mine a log-keyed stream in tumbling arrival-time windows and publish each net by `log_id`.

    A window closes once every partition's watermark has passed its end. The nets are also upserted
    into the `nets` table, keyed by `log_id` and `start_ms`.
    """
    nets_table = KeyedTable(spark, nets, WINDOW_KEYS)
    analyse = _make_analyser(spark, analysis, findings)
    events_table = BatchTable(spark, f"{checkpoint}/events", index="start_ms")
    open_windows = PendingRowBuffer(spark, f"{checkpoint}/windows")

    def process_step(step: Step) -> int | None:
        events = validate_records(
            step.records, LOG_KEYED, quarantine, strict, step.number
        )
        logs = windows.split_by_tumbling_window(events, size_ms).classified(classifier)
        events = events_table.append(logs.events, step.number)
        pending_windows = events.select(
            *WINDOW_KEYS, (F.col("start_ms") + size_ms).alias("due_ms")
        )
        pending_windows = open_windows.carried_into(
            step.number, pending_windows
        ).distinct()
        due_windows = open_windows.settle(pending_windows, step.number, step.horizon)
        if open_windows.has_output(step.number):
            candidates = read_candidate_events(
                events_table, step.number, due_windows.select(*WINDOW_KEYS, "start_ms")
            )
            logs = logs.with_events(
                candidates.join(due_windows, WINDOW_KEYS, "left_semi").drop("batch")
            )
            nets_df = discover_nets(logs).withColumn("pnml", pnml_document())
            nets_df = nets_table.upsert(nets_df, step.number)
            records = nets_df.selectExpr(
                "log_id AS msg_key", "pnml AS msg_value", "start_ms"
            )
            open_topic(spark, target).publish(records, step.number, order=["start_ms"])
            analyse(logs, step.number)
        return open_windows.wait_ms(step.number)

    run_steps(spark, source, process_step, checkpoint, pace)


def hopping_discovery_stream(
    spark: SparkSession,
    source: str,
    target: str,
    nets: str,
    quarantine: str,
    checkpoint: str,
    size_ms: int = windows.WINDOW_MS,
    advance_ms: int = windows.ADVANCE_MS,
    strict: bool = False,
    pace: Pace = Pace(),
    *,
    classifier: Classifier | None = None,
    analysis: Analysis | None = None,
    findings: str | None = None,
) -> None:
    """Mine a log-keyed stream in hopping arrival-time windows, recomputing each on new events.

    A window's full net is published with the key `key[start,end)` and upserted into the `nets`
    table, which stores that key as `model_key`.
    """
    nets_table = KeyedTable(spark, nets, ["model_key"])
    analyse = _make_analyser(spark, analysis, findings)
    events_table = BatchTable(spark, f"{checkpoint}/events", index="arrival_ms")

    def process_batch(records: DataFrame, batch_id: int) -> None:
        events = validate_records(records, LOG_KEYED, quarantine, strict, batch_id)
        new_logs = windows.by_log(events).classified(classifier)
        events_table.append(
            new_logs.events,
            batch_id,
            longest_trace=group_size_upper_bound(new_logs.trace_keys),
        )
        events, sizes, filter_updated_windows = _load_updated_windows(
            events_table, batch_id, size_ms, advance_ms
        )
        with scale_partitions_for(
            events, max(1, size_ms / advance_ms), sizes.n_rows if sizes else None
        ):
            transitions = filter_updated_windows(
                windows.build_hopping_step_table(events, size_ms, advance_ms, sizes)
            )
            nets_df = nets_from_steps(materialize(transitions), WINDOW_KEYS)
            model_key = window_label(F.col("log_id"), F.col("start_ms"), size_ms)
            nets_df = nets_df.withColumns(
                {"model_key": model_key, "pnml": pnml_document()}
            )
            output_records = to_records(
                nets_table.upsert(nets_df, batch_id), "model_key", "pnml"
            )
            open_topic(spark, target).publish(output_records, batch_id)
        logs = windows.split_by_hopping_window(events, size_ms, advance_ms)
        analyse(logs.with_events(filter_updated_windows(logs.events)), batch_id)

    run_batches(read_records(spark, source, pace), process_batch, checkpoint, pace)


def _load_updated_windows(
    events_table: BatchTable, batch_id: int, size_ms: int, advance_ms: int
) -> tuple[DataFrame, GroupSizes | None, Callable[[DataFrame], DataFrame]]:
    """Return all events in the windows a batch updates, their trace sizes, and a window filter.

    Trace sizes are collected when the events are written, and may be None for small inputs.
    """
    metadata = events_table.note(batch_id)
    sizes = GroupSizes(
        metadata["n_rows"], metadata.get("longest_trace", metadata["n_rows"])
    )
    new_events, (first_ms, last_ms) = events_table.read(
        [batch_id]
    ), events_table.bounds(batch_id)
    time_ranges = [] if first_ms is None else [(first_ms - size_ms, last_ms + size_ms)]
    if not events_table.overlapping(range(batch_id), time_ranges):
        return new_events, sizes, lambda df: df
    updated_windows = windows.split_by_hopping_window(
        new_events, size_ms, advance_ms
    ).events.select(WINDOW_KEYS)
    updated_windows = materialize(updated_windows.distinct())
    # Split each window into hops, the intervals between consecutive window starts, to join on.
    hops_expr = (
        f"explode(sequence(start_ms, start_ms + {size_ms - 1}, {advance_ms}L)) AS hop"
    )
    prior_events = (
        read_candidate_events(
            events_table,
            batch_id - 1,
            updated_windows.select("*", F.col("start_ms") + size_ms - 1),
        )
        .withColumn("hop", floor_to(F.col("arrival_ms"), advance_ms))
        .join(
            updated_windows.selectExpr("log_id", hops_expr),
            ["log_id", "hop"],
            "left_semi",
        )
        .select(new_events.columns)
    )
    if is_small(new_events.unionByName(prior_events)):
        sizes = None
    else:
        prior_events, n_prior = materialize_with_metric(prior_events, F.count("*"))
        sizes = GroupSizes(sizes.n_rows + n_prior, sizes.largest + n_prior)
    return (
        new_events.unionByName(prior_events),
        sizes,
        lambda df: df.join(updated_windows, WINDOW_KEYS, "left_semi"),
    )


def closed_daily_logs_stream(
    spark: SparkSession,
    source: str,
    traces: str,
    late: str,
    checkpoint: str,
    grace_ms: int = windows.DAY_GRACE_MS,
    pace: Pace = Pace(),
) -> int:
    """Write each UTC day's traces to the `traces` table once, `grace_ms` after the day ends.

    The table is keyed by `day` and `case_id`. Lateness is based on arrival time, so a wrong event
    timestamp cannot close a day. Late events are appended to the `late` table, whose total row
    count is returned.
    """
    trace_keys = ["day", "case_id"]
    trace_table = KeyedTable(spark, traces, trace_keys)
    late_table = BatchTable(spark, late)
    events_table = BatchTable(spark, f"{checkpoint}/events", ["due_ms"], index="due_ms")
    open_days = PendingRowBuffer(spark, f"{checkpoint}/days")

    def process_step(step: Step) -> int | None:
        logs = windows.split_by_day(parse_events(step.records, CASE_KEYED))
        events = logs.events.withColumn("due_ms", windows.day_deadline(grace_ms))
        late_table.append(events.filter("arrival_ms >= due_ms"), step.number)
        logger.info(
            "step %d: %d late records",
            step.number,
            late_table.note(step.number)["n_rows"],
        )
        events = events_table.append(events.filter("arrival_ms < due_ms"), step.number)

        days = events.select("day", "due_ms", F.lit(step.number).alias("since"))
        days = open_days.carried_into(step.number, days).groupBy("day", "due_ms")
        days = days.agg(F.min("since").alias("since"))
        due_days = open_days.settle(days, step.number, step.horizon)
        if open_days.has_output(step.number):
            events = read_candidate_events(
                events_table, step.number, due_days.select("day", "due_ms", "due_ms")
            )
            # If a day closes again, only write the cases with new events since it last closed.
            new_events = events.join(due_days, ["day", "due_ms"]).filter(
                "batch >= since"
            )
            logs = logs.with_events(
                events.join(
                    new_events.select(trace_keys).distinct(), trace_keys, "left_semi"
                )
            )
            trace_table.upsert(assemble_traces(logs).drop("events"), step.number)
        return open_days.wait_ms(step.number)

    run_steps(spark, source, process_step, checkpoint, pace)
    return sum(late_table.note(batch_id)["n_rows"] for batch_id in late_table.batches())


def _make_analyser(
    spark: SparkSession, analysis: Analysis | None, findings: str | None
) -> Callable[[EventLogs, int], None]:
    if (analysis is None) != (findings is None):
        raise ValueError("an analysis and a table for its findings go together")

    def analyse(logs: EventLogs, step_number: int) -> None:
        if analysis is not None:
            BatchTable(spark, findings).append(analysis(logs), step_number)

    return analyse
