"""Event logs: a DataFrame of events with its grouping and ordering columns."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traceloom.functions.text import non_empty
from traceloom.scaling.ordering import GroupSizes, WindowMeasure, OrderedGroups

Classifier = Callable[[Column], Column]


@dataclass(frozen=True)
class EventLogs:
    """A collection of event logs stored in one DataFrame.

    Every row of `events` has a `case_id` and a non-empty `activity`. The `keys` columns identify
    its log and are never null. A trace is the events of one log and case, sorted by `order`.
    """

    events: DataFrame
    keys: Sequence[str] = ("log_id",)
    order: Sequence[str] = ("seq",)

    @classmethod
    def from_archive(cls, df: DataFrame) -> Self:
        """Build logs from the archive rows that have a log, case and activity, in load order."""
        return cls(df.filter(non_empty("log_id", "case_id", "activity")))

    @classmethod
    def from_table(
        cls,
        df: DataFrame,
        log: Sequence[str],
        case: str,
        activity: str,
        order: Sequence[str],
        attributes: Sequence[str] = (),
    ) -> Self:
        """Build logs from any DataFrame, given its log, case, activity and ordering columns.

        Rows missing a log, case or activity are dropped. The `attributes` columns are retained.
        Ties in `order` are broken by activity, so results do not depend on input row order.
        """
        order = [*order, activity]
        order_aliases = [f"order_{index}" for index in range(len(order))]
        events = df.dropna(subset=[*log, case]).select(
            *log,
            *attributes,
            F.col(case).alias("case_id"),
            F.col(activity).cast("string").alias("activity"),
            *(F.col(name).alias(alias) for name, alias in zip(order, order_aliases)),
        )
        return cls(events.filter(non_empty("activity")), log, order_aliases)

    @property
    def trace_keys(self) -> list[str]:
        return [*self.keys, "case_id"]

    def with_events(self, events: DataFrame) -> Self:
        return replace(self, events=events)

    def classified(self, classifier: Classifier | None) -> Self:
        """Replace each activity with its class, dropping events whose class is null or empty.

        The classifier receives the activity column and may also reference other event columns.
        """
        if classifier is None:
            return self
        events = self.events.withColumn(
            "activity", classifier(F.col("activity")).cast("string")
        )
        return self.with_events(events.filter(non_empty("activity")))

    def traces(self, sizes: GroupSizes | None = None) -> OrderedGroups:
        """Group events into ordered traces for windowing. Passing known `sizes` may save a scan."""
        return OrderedGroups.of(self.events, self.trace_keys, self.order, sizes)

    def annotate(
        self, sizes: GroupSizes | None = None, /, **measures: WindowMeasure
    ) -> DataFrame:
        """Return the events with one added column per window measure, computed over each trace."""
        return self.traces(sizes).annotate(**measures).result()
