"""Backoff models that are trained on historical cases and make predictions for running ones.

A model is a lookup table with the median or mode of the target for each context seen in training.
Contexts are defined at several levels of granularity, and a prediction uses the most specific one
that meets its minimum support. Training is therefore an aggregation and scoring is a join, so the
model size can scale with the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traceloom.operators.logs import EventLogs
from traceloom.operators.relations import BOUNDARY
from traceloom.scaling.ordering import Lead, GroupMax, RowNumber, Lag
from traceloom.scaling.percentiles import summarize_groups


@dataclass(frozen=True)
class BackoffLevel:
    """The string columns that define a context, and the minimum training rows needed to use it."""

    columns: Sequence[str]
    min_support: int = 1


@dataclass(frozen=True)
class Predictor:
    """Predicts the `actual` column, using its median if `is_numeric` and its mode otherwise.

    `levels` are ordered from most to least specific. `baseline_level` is the index of the level
    that, used alone, serves as the baseline for evaluating the full model.
    """

    levels: Sequence[BackoffLevel]
    baseline_level: int
    is_numeric: bool = False

    def fit(self, train_df: DataFrame) -> DataFrame:
        """Build the model table: one `answer` and its `support` per `level` and context.

        Contexts below the level's `min_support` are dropped. Columns that a level does not use
        are set to the empty string.
        """
        columns = list(
            dict.fromkeys(name for level in self.levels for name in level.columns)
        )
        keys = ["level", *columns]
        stack_args = ", ".join(
            ", ".join(
                [
                    str(index),
                    *(name if name in level.columns else "''" for name in columns),
                ]
            )
            for index, level in enumerate(self.levels)
        )
        stacked = train_df.selectExpr(
            f"stack({len(self.levels)}, {stack_args})", "actual"
        )
        stacked = stacked.toDF(*keys, "actual")
        if self.is_numeric:
            model = summarize_groups(stacked, keys, "actual", {"answer": 50})
        else:
            label_counts = stacked.groupBy(*keys, "actual").count().groupBy(keys)
            model = label_counts.agg(
                F.expr("sum(count) AS n"),
                F.expr("min((-count, actual)).actual AS answer"),
            )
        min_support = F.lit([level.min_support for level in self.levels])[
            F.col("level")
        ]
        return model.filter(F.col("n") >= min_support).selectExpr(
            *keys, "answer", "n AS support"
        )

    def predict(self, df: DataFrame, model: DataFrame) -> DataFrame:
        """Add `predicted` and `baseline` columns, which are null where no context matches."""
        scored, predictions = df, []
        for index, level in enumerate(self.levels):
            lookup = model.filter(F.col("level") == index)
            lookup = lookup.selectExpr(*level.columns, f"answer AS answer_{index}")
            if level.columns:
                scored = scored.join(lookup, list(level.columns), "left")
                predictions.append(F.col(f"answer_{index}"))
            else:
                predictions.append(lookup.scalar())
        return scored.select(
            *df.columns,
            F.coalesce(*predictions).alias("predicted"),
            predictions[self.baseline_level].alias("baseline"),
        )


NEXT_ACTIVITY = Predictor(
    [
        BackoffLevel(["log_id", "previous", "activity"], min_support=20),
        BackoffLevel(["log_id", "activity"]),
        BackoffLevel(["activity"]),
        BackoffLevel([]),
    ],
    baseline_level=1,
)

REMAINING_TIME = Predictor(
    [
        BackoffLevel(["log_id", "activity"]),
        BackoffLevel(["log_id"]),
        BackoffLevel(["activity"]),
        BackoffLevel([]),
    ],
    baseline_level=3,
    is_numeric=True,
)

OUTCOME = Predictor(
    [
        BackoffLevel(["first", "second", "third"], min_support=3),
        BackoffLevel(["first", "second"], min_support=2),
        BackoffLevel(["first"]),
        BackoffLevel([]),
    ],
    baseline_level=2,
)


def build_event_contexts(logs: EventLogs) -> DataFrame:
    """Return each archived event with its context, `next` activity and trace's `remaining_ms`."""
    return logs.annotate(
        pos=RowNumber(),
        previous=Lag("activity"),
        next=Lead("activity"),
        last_event=GroupMax(F.struct(*logs.order, "event_ms")),
        last_arrival_ms=GroupMax("arrival_ms"),
    ).selectExpr(
        *logs.trace_keys,
        "pos",
        f"coalesce(previous, '{BOUNDARY}') AS previous",
        "activity",
        "next",
        "last_event.event_ms - event_ms AS remaining_ms",
        "last_arrival_ms",
    )


def build_trace_contexts(logs: EventLogs) -> DataFrame:
    """Return each trace's first three activities, `n_events` and last activity (`outcome`)."""
    traces = logs.annotate(pos=RowNumber()).groupBy(*logs.trace_keys)
    return traces.agg(
        F.expr("max(if(pos = 1, activity, null)) AS first"),
        F.expr("max(if(pos = 2, activity, null)) AS second"),
        F.expr("max(if(pos = 3, activity, null)) AS third"),
        F.expr("count(*) AS n_events"),
        F.expr("max_by(activity, pos) AS outcome"),
        F.expr("max(arrival_ms) AS last_arrival_ms"),
    )
