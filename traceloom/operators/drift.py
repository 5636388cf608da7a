"""Detect concept drift in event logs and split them into stable periods."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traceloom.functions.times import DAY_MS, day_number, format_day
from traceloom.operators.logs import EventLogs
from traceloom.operators.relations import BOUNDARY
from traceloom.scaling.limits import scale_partitions_for
from traceloom.scaling.ordering import GroupMin, Lag
from traceloom.scaling.scratch import materialize

# An event time is trusted only if it precedes the arrival time by at most this much.
_MAX_PLAUSIBLE_DELAY_MS = 14 * DAY_MS


def drift_points(
    logs: EventLogs, window_days: int = 14, significance: float = 0.05
) -> DataFrame:
    """Return one row per log and `day` on which case behaviour changes significantly.

    For each day and step, a G-test compares the share of cases containing the step between cases
    started in the `window_days` before that day and in the `window_days` starting on it. A day's
    `score` is its highest test statistic. The day is a drift point if no day within the window
    scores higher and the score is significant at level `significance`, Bonferroni-corrected over
    all of the log's tests. `src` and `dst` identify the step that changed most; a null `src`
    marks the start of a case.
    """
    with scale_partitions_for(logs.events):
        return materialize(_detect_drift_points(logs, window_days, significance))


def _detect_drift_points(
    logs: EventLogs, window_days: int, significance: float
) -> DataFrame:
    keys = list(logs.keys)
    annotated = logs.annotate(previous=Lag("activity"), day_no=GroupMin(_event_day()))
    steps = annotated.selectExpr(
        "*", f"coalesce(previous, '{BOUNDARY}') AS src", "activity AS dst"
    )
    daily_counts = steps.groupBy(*keys, "day_no", "src", "dst").agg(
        F.expr("count(DISTINCT case_id) AS n")
    )
    daily_counts = materialize(daily_counts)
    daily_starts = (
        daily_counts.filter(F.col("src") == BOUNDARY)
        .groupBy(*keys, "day_no")
        .agg(F.expr("sum(n) n"))
    )

    case_counts = _sum_before_and_after(daily_starts, keys, window_days).filter(
        "before > 0"
    )
    case_counts = case_counts.selectExpr(
        *keys, "day_no", "before AS n_before", "after AS n_after"
    )
    # Test every step on every day the log has cases, even if none of them contains the step.
    step_day_grid = (
        daily_counts.select(*keys, "src", "dst").distinct().join(case_counts, keys)
    )
    tests = daily_counts.unionByName(step_day_grid, allowMissingColumns=True)
    tests = _sum_before_and_after(tests, [*keys, "src", "dst"], window_days)
    tests = tests.filter("n_before IS NOT NULL AND before + after > 0")
    daily_scores = tests.groupBy(*keys, "day_no", "n_before", "n_after").agg(
        F.expr("count(*) AS n_tests"),
        F.expr(
            f"max(struct({_g_statistic()} AS score, src, dst, before, after)) AS best"
        ),
    )

    # These window partitions stay small: one row per calendar day of a log.
    log_window = Window.partitionBy(keys)
    peak_window = log_window.orderBy("day_no").rangeBetween(-window_days, window_days)
    rank_key = F.expr("struct(best.score, -day_no AS earliness)")
    candidates = daily_scores.withColumns(
        {
            "is_peak": rank_key == F.max(rank_key).over(peak_window),
            # The chi-squared tail probability of a score is at most exp(-score / 2).
            "threshold": 2 * F.ln(F.sum("n_tests").over(log_window) / significance),
        }
    )
    return candidates.filter("is_peak AND best.score >= threshold").select(
        *keys,
        format_day(F.col("day_no")).alias("day"),
        "best.score",
        F.expr("n_before AS n_cases_before"),
        F.expr("n_after AS n_cases_after"),
        F.expr(f"nullif(best.src, '{BOUNDARY}') AS src"),
        "best.dst",
        F.expr("best.before / n_before AS share_before"),
        F.expr("best.after / n_after AS share_after"),
    )


def split_by_stable_period(logs: EventLogs, points: DataFrame) -> EventLogs:
    """Split each log at its drift `points` into `period_no` 1, 2, ..., keeping cases intact."""
    keys = list(logs.keys)
    drift_days = points.groupBy(keys).agg(
        F.expr("collect_list(unix_date(date(day))) AS cuts")
    )
    trace_starts = logs.events.groupBy(*logs.trace_keys).agg(
        F.min(_event_day()).alias("day_no")
    )
    periods = trace_starts.join(drift_days, keys, "left").selectExpr(
        *logs.trace_keys,
        "1 + size(filter(coalesce(cuts, array()), cut -> cut <= day_no)) AS period_no",
    )
    with scale_partitions_for(logs.events):
        events = materialize(logs.events.join(periods, logs.trace_keys))
    return EventLogs(events, [*keys, "period_no"], logs.order)


def _event_day() -> Column:
    """Return the day number of the event time, falling back to arrival time if implausible."""
    is_plausible = f"arrival_ms - event_ms BETWEEN 0 AND {_MAX_PLAUSIBLE_DELAY_MS}"
    return day_number(F.expr(f"if({is_plausible}, event_ms, arrival_ms)"))


def _sum_before_and_after(
    daily_counts: DataFrame, keys: list[str], window_days: int
) -> DataFrame:
    """Add rolling sums of `n` for the windows preceding (`before`) and from (`after`) each day."""
    window = Window.partitionBy(keys).orderBy("day_no")
    frames = {"before": (-window_days, -1), "after": (0, window_days - 1)}
    return daily_counts.withColumns(
        {
            name: F.zeroifnull(F.sum("n").over(window.rangeBetween(*bounds)))
            for name, bounds in frames.items()
        }
    )


def _g_statistic() -> str:
    """Build SQL for the G statistic of the 2x2 table of before/after by step present/absent."""

    def sum_n_log_n(*counts: str) -> str:
        return " + ".join(f"({n}) * ln(greatest({n}, 1))" for n in counts)

    cells = sum_n_log_n(
        "before", "n_before - before", "after", "n_after - after", "n_before + n_after"
    )
    margins = sum_n_log_n(
        "n_before", "n_after", "before + after", "n_before + n_after - before - after"
    )
    return f"2 * ({cells} - ({margins}))"
