"""Windowed stream aggregations. Neither uses a Spark watermark, so late records are never dropped."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from traceloom.functions.times import DAY_MS, floor_to
from traceloom.functions.wire import CASE_KEYED
from traceloom.operators.records import ARRIVAL_ORDER, parse_events
from traceloom.operators.windows import ADVANCE_MS, WINDOW_MS, count_entries
from traceloom.scaling.scratch import materialize_with_metric
from traceloom.sources.tables import KeyedTable
from traceloom.streaming.progress import END_OF_INPUT, Step, run_steps
from traceloom.streaming.runner import Pace, read_records, run_aggregation
from traceloom.streaming.waiting import PendingRowBuffer

SESSION_KEYS = ["case_id", "start_ms"]

_SEGMENT_COLUMNS = ["case_id", "n_events", "first", "last"]


def hopping_counts_stream(
    spark: SparkSession,
    source: str,
    counts: str,
    checkpoint: str,
    size_ms: int = WINDOW_MS,
    advance_ms: int = ADVANCE_MS,
    pace: Pace = Pace(),
) -> None:
    """Count the entries and malformed entries per key in hopping arrival-time windows.

    Changed windows are upserted into the `counts` table, keyed by `msg_key` and `start_ms`. Every
    window stays in Spark's state store, so a long-running job should use the RocksDB provider.
    """
    window_counts = count_entries(
        read_records(spark, source, pace), size_ms, advance_ms
    )
    run_aggregation(
        window_counts,
        KeyedTable(spark, counts, ["msg_key", "start_ms"]),
        checkpoint,
        pace,
    )


def case_sessions_stream(
    spark: SparkSession,
    source: str,
    sessions: str,
    checkpoint: str,
    gap_ms: int = DAY_MS,
    pace: Pace = Pace(),
) -> None:
    """Sessionize each case, writing a session to the `sessions` table after `gap_ms` of inactivity.

    The table is keyed by `case_id` and `start_ms`. Open sessions are closed at the end of the input.
    If a late record belongs to closed sessions, they are retracted and merged with it.
    """
    sessions_table = KeyedTable(spark, sessions, SESSION_KEYS, index="end_ms")
    open_sessions = PendingRowBuffer(spark, f"{checkpoint}/sessions")
    due_ms = F.col("last.arrival_ms") + gap_ms + 1

    def process_step(step: Step) -> int | None:
        new_segments = _build_segments(parse_events(step.records, CASE_KEYED), gap_ms)
        new_segments, first_ms = materialize_with_metric(
            new_segments, F.min("first.arrival_ms")
        )
        time_ranges = [] if first_ms is None else [(first_ms - gap_ms, END_OF_INPUT)]
        reopened_sessions = sessions_table.read(
            before=step.number, matching=new_segments, ranges=time_ranges
        )
        if reopened_sessions is not None:
            reopened_sessions = _filter_within_gap(
                reopened_sessions, new_segments, gap_ms
            )
            new_segments = new_segments.unionByName(
                reopened_sessions.select(_SEGMENT_COLUMNS)
            )
        segments = open_sessions.carried_into(
            step.number, new_segments.withColumn("due_ms", due_ms)
        )
        merged_sessions = _merge_segments(segments, gap_ms).withColumn("due_ms", due_ms)
        due_sessions = open_sessions.settle(merged_sessions, step.number, step.horizon)
        sessions_table.upsert(
            _format_sessions(due_sessions), step.number, withdrawn=reopened_sessions
        )
        return open_sessions.wait_ms(step.number)

    run_steps(spark, source, process_step, checkpoint, pace)


def _build_segments(events: DataFrame, gap_ms: int) -> DataFrame:
    """Pre-aggregate each case into time buckets of `gap_ms`, reducing hot keys to a few rows.

    A bucket is too short to contain a session gap, so it never needs to be split.
    """
    event = F.struct(*ARRIVAL_ORDER, "activity")
    event_segments = events.withColumns(
        {"n_events": F.lit(1), "first": event, "last": event}
    )
    return _aggregate_segments(
        event_segments.groupBy("case_id", floor_to(F.col("arrival_ms"), max(gap_ms, 1)))
    )


def _merge_segments(segments: DataFrame, gap_ms: int) -> DataFrame:
    case_window = Window.partitionBy("case_id").orderBy("first")
    prior_end_ms = F.max("last.arrival_ms").over(
        case_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_boundaries = segments.withColumn(
        "is_cut", F.col("first.arrival_ms") - prior_end_ms > gap_ms
    )
    with_session_ids = with_boundaries.withColumn(
        "session", F.count_if("is_cut").over(case_window)
    )
    return _aggregate_segments(with_session_ids.groupBy("case_id", "session"))


def _aggregate_segments(grouped_segments: GroupedData) -> DataFrame:
    agg_exprs = (
        F.expr("sum(n_events) n_events"),
        F.expr("min(first) first"),
        F.expr("max(last) last"),
    )
    return grouped_segments.agg(*agg_exprs).select(_SEGMENT_COLUMNS)


def _filter_within_gap(
    sessions: DataFrame, segments: DataFrame, gap_ms: int
) -> DataFrame:
    segment_structs = segments.selectExpr("struct(*) AS other")
    join_condition = f"""case_id = other.case_id AND other.first.arrival_ms - end_ms <= {gap_ms}
                  AND start_ms - other.last.arrival_ms <= {gap_ms}"""
    return sessions.join(segment_structs, F.expr(join_condition), "left_semi")


def _format_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.selectExpr(
        "case_id",
        "first.arrival_ms AS start_ms",
        "last.arrival_ms AS end_ms",
        "n_events",
        "first.activity AS first_activity",
        "last.activity AS last_activity",
        "first",
        "last",
    )
