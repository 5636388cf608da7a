"""Split a feed into logs by calendar day, by run or session, or by arrival-time window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traceloom.functions.text import non_empty
from traceloom.functions.times import (
    DAY_MS,
    HOUR_MS,
    to_local_day,
    floor_to,
    format_interval,
    window_label,
    window_starts,
)
from traceloom.functions.wire import LOG_KEYED
from traceloom.operators.logs import EventLogs
from traceloom.operators.records import ARRIVAL_ORDER, arrival_order_struct
from traceloom.operators.relations import count_steps
from traceloom.scaling.ordering import (
    Lead,
    GroupSizes,
    OrderedGroups,
    Lag,
    RunningMax,
    RunningSum,
)

WINDOW_MS = 10_000
ADVANCE_MS = 3_000
IDLE_GAP_MS = 10_000
DAY_GRACE_MS = 2 * HOUR_MS

WINDOW_KEYS = ["log_id", "start_ms"]
RUN_KEYS = ["msg_partition", "first_offset"]


def by_log(events: DataFrame) -> EventLogs:
    """Group the events of the log-keyed feed into one unwindowed log per key."""
    return EventLogs(events, ["log_id"], ARRIVAL_ORDER)


def to_single_log(events: DataFrame) -> EventLogs:
    """Treat the events of the case-keyed feed as a single unwindowed log."""
    return EventLogs(events, [], ARRIVAL_ORDER)


def split_by_day(events: DataFrame, time_zone: str = "UTC") -> EventLogs:
    """Split events into one log per calendar `day` of event time, including late arrivals."""
    events_with_day = events.withColumn(
        "day", to_local_day(F.col("event_ms"), time_zone)
    )
    return EventLogs(events_with_day, ["day"], ARRIVAL_ORDER)


def day_deadline(grace_ms: int = DAY_GRACE_MS) -> Column:
    """Return the arrival time at or after which an event is late for its UTC day."""
    return floor_to(F.col("event_ms"), DAY_MS) + (DAY_MS + grace_ms)


def compute_log_sizes(logs: EventLogs) -> DataFrame:
    """Compute the event count, case count and event-time range of each log."""
    return logs.events.groupBy(*logs.keys).agg(
        F.expr("count(*) AS n_events"),
        F.expr("count(DISTINCT case_id) AS n_cases"),
        F.expr("min(event_ms) AS first_ms"),
        F.expr("max(event_ms) AS last_ms"),
    )


def split_into_runs(
    events: DataFrame,
    at_day_change: bool = True,
    idle_gap_ms: int | None = None,
    name_from: str = "msg_offset",
) -> DataFrame:
    """Split each topic partition into runs, adding `run_no` and `first_offset` to every event.

    A run ends when the `day` column changes in either direction (if `at_day_change` is set), or
    when the gap between arrivals exceeds `idle_gap_ms`. `first_offset` is the value of the
    `name_from` column for the run's first event.
    """
    lag_columns = {"previous_ms": Lag("arrival_ms")}
    start_conditions = ["previous_ms IS NULL"]
    if at_day_change:
        lag_columns["previous_day"] = Lag("day")
        start_conditions.append("previous_day <> day")
    if idle_gap_ms is not None:
        start_conditions.append(f"arrival_ms - previous_ms > {idle_gap_ms}")
    is_run_start = F.expr(" OR ".join(start_conditions))
    run_start = F.struct("arrival_ms", "msg_offset", F.col(name_from).alias("name"))
    runs = (
        OrderedGroups.of(events, ["msg_partition"], ["arrival_ms", "msg_offset"])
        .annotate(**lag_columns)
        .annotate(
            run_no=RunningSum(is_run_start.cast("long")),
            opening=RunningMax(F.when(is_run_start, run_start)),
        )
    )
    first_offset = F.col("opening.name").alias("first_offset")
    return runs.result().select(*events.columns, "run_no", first_offset)


def day_runs(events: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Return one row per run of consecutive same-day events in a topic partition."""
    runs = split_into_runs(split_by_day(events, time_zone).events)
    return runs.groupBy("msg_partition", "run_no", "day", "first_offset").agg(
        F.expr("max(struct(arrival_ms, msg_offset)).msg_offset AS last_offset"),
        F.expr("count(*) AS n_events"),
        F.expr("count(DISTINCT case_id) AS n_cases"),
    )


def sessionize_by_idle_gap(
    events: DataFrame, idle_gap_ms: int = IDLE_GAP_MS
) -> DataFrame:
    """Return one row per session, splitting each topic partition at gaps over `idle_gap_ms`."""
    runs = split_into_runs(events, at_day_change=False, idle_gap_ms=idle_gap_ms)
    sessions = runs.groupBy("msg_partition", "run_no").agg(
        F.expr("min(arrival_ms) AS start_ms"),
        F.expr("max(arrival_ms) AS end_ms"),
        F.expr("count(*) AS n_events"),
        F.expr("count(DISTINCT case_id) AS n_cases"),
    )
    return sessions.drop("run_no")


def split_by_tumbling_window(events: DataFrame, size_ms: int = WINDOW_MS) -> EventLogs:
    """Split events into one log per key and tumbling arrival-time window, starting at `start_ms`."""
    windowed = events.withColumn("start_ms", floor_to(F.col("arrival_ms"), size_ms))
    return EventLogs(windowed, WINDOW_KEYS, ARRIVAL_ORDER)


def split_by_hopping_window(
    events: DataFrame, size_ms: int = WINDOW_MS, advance_ms: int = ADVANCE_MS
) -> EventLogs:
    """Build one log per key and hopping arrival-time window, copying events to each of their windows."""
    starts = window_starts(F.col("arrival_ms"), size_ms, advance_ms)
    return EventLogs(
        events.withColumn("start_ms", F.explode(starts)), WINDOW_KEYS, ARRIVAL_ORDER
    )


def build_hopping_step_table(
    events: DataFrame,
    size_ms: int = WINDOW_MS,
    advance_ms: int = ADVANCE_MS,
    trace_sizes: GroupSizes | None = None,
) -> DataFrame:
    """Build the step table for the logs of `split_by_hopping_window`.

    Each event is shuffled once instead of once per window: lag and lead are computed over the full
    trace, and neighbours that fall outside a window are then ignored.
    """
    linked = by_log(events).annotate(
        trace_sizes,
        previous=Lag("activity"),
        previous_ms=Lag("arrival_ms"),
        next_ms=Lead("arrival_ms"),
    )
    windowed = split_by_hopping_window(linked, size_ms, advance_ms).events.selectExpr(
        *WINDOW_KEYS,
        "activity",
        "if(previous_ms >= start_ms, previous, null) AS previous",
        f"next_ms IS NULL OR next_ms >= start_ms + {size_ms} AS is_last",
    )
    return count_steps(windowed, WINDOW_KEYS)


def collect_entries(records: DataFrame, size_ms: int, advance_ms: int) -> DataFrame:
    """Collect the raw values of each key and window into `entries`, in arrival order."""
    valid_records = records.filter(
        non_empty("msg_key") & F.col("msg_value").isNotNull()
    )
    starts = window_starts(F.unix_millis("arrival_ts"), size_ms, advance_ms)
    entries = F.sort_array(F.collect_list(arrival_order_struct("msg_value")))[
        "msg_value"
    ]
    windows = valid_records.withColumn("start_ms", F.explode(starts)).groupBy(
        "msg_key", "start_ms"
    )
    return windows.agg(entries.alias("entries")).selectExpr(
        "msg_key", "start_ms", f"start_ms + {size_ms} AS end_ms", "entries"
    )


def count_entries(records: DataFrame, size_ms: int, advance_ms: int) -> DataFrame:
    """Count total and malformed log-keyed records per key and window. Supports streaming input."""
    entries = records.filter(non_empty("msg_key")).withColumn(
        "is_bad", ~LOG_KEYED.is_well_formed()
    )
    window = F.window(
        "arrival_ts", format_interval(size_ms), format_interval(advance_ms)
    )
    counts = entries.groupBy("msg_key", window).agg(
        F.expr("count(*) AS n_entries"), F.expr("count_if(is_bad) AS n_malformed")
    )
    return counts.selectExpr(
        "msg_key",
        "unix_millis(window.start) AS start_ms",
        "unix_millis(window.end) AS end_ms",
        "n_entries",
        "n_malformed",
    )


def contains_entry_separator() -> Column:
    """Check whether a value contains the pipe delimiter, which would break a join/split round trip."""
    return F.col("msg_value").contains("|")


def join_entries(records: DataFrame, size_ms: int, advance_ms: int) -> DataFrame:
    """Concatenate the values of each key and window into a pipe-delimited string.

    Values that are empty or contain a pipe are excluded.
    """
    windows = collect_entries(
        records.filter(non_empty("msg_value") & ~contains_entry_separator()),
        size_ms,
        advance_ms,
    )
    return windows.select(
        window_label(F.col("msg_key"), F.col("start_ms"), size_ms).alias("window_key"),
        F.size("entries").cast("long").alias("n_entries"),
        F.array_join("entries", "|").alias("entry_text"),
    )


def count_split_cases(events: DataFrame, sizes_s: Sequence[int]) -> DataFrame:
    """Count the cases that span multiple tumbling windows, per log and window size in seconds."""
    events_with_size = events.withColumn(
        "size_s", F.explode(F.lit(sorted(set(sizes_s))))
    )
    start_ms = floor_to(F.col("arrival_ms"), F.expr("size_s * 1000L"))
    fragments = events_with_size.select(
        "log_id", "size_s", "case_id", start_ms.alias("start_ms")
    ).distinct()
    window_counts = fragments.groupBy("log_id", "size_s").agg(
        F.expr("count(DISTINCT start_ms) AS n_windows")
    )
    fragments_per_case = fragments.groupBy("log_id", "size_s", "case_id").agg(
        F.expr("count(*) AS n")
    )
    case_counts = fragments_per_case.groupBy("log_id", "size_s").agg(
        F.expr("count(*) AS n_cases"),
        F.expr("count_if(n > 1) AS n_cut_cases"),
        F.expr("sum(n) AS n_fragments"),
    )
    return window_counts.join(case_counts, ["log_id", "size_s"])
