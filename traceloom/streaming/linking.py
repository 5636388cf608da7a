"""Link each event in a stream to its predecessor, across partitions, batches and restarts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traceloom.functions.wire import LOG_KEYED
from traceloom.operators.records import ARRIVAL_ORDER, parse_events
from traceloom.scaling.ordering import Lead, OrderedGroups, Lag, RunningMax
from traceloom.scaling.scratch import materialize_with_metric
from traceloom.sources.tables import KeyedTable
from traceloom.streaming.progress import Step
from traceloom.streaming.waiting import PendingRowBuffer

TRACE_KEYS = ["log_id", "case_id"]


def release_due_events(buffer: PendingRowBuffer, step: Step) -> DataFrame:
    """Return the log-keyed events that every partition's watermark has passed; buffer the rest."""
    events = parse_events(step.records, LOG_KEYED).withColumn(
        "due_ms", F.col("arrival_ms") + 1
    )
    events = buffer.carried_into(step.number, events)
    return buffer.settle(events, step.number, step.horizon).drop("due_ms")


def link(
    new_events: DataFrame,
    prior_events: DataFrame | None,
    keys: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Return `new_events` with `previous` set to the preceding event's `value_col` in each group.

    A row of `prior_events` is also returned if a new event was inserted immediately before it. It
    has `is_new` set to false and its old predecessor's value in `formerly`. `is_last` marks the
    last event of a group.
    """
    events = new_events.withColumn("is_new", F.lit(True))
    if prior_events is not None:
        events = events.unionByName(
            prior_events.select(*new_events.columns, F.lit(False).alias("is_new"))
        )
    prior_event_struct = F.when(
        ~F.col("is_new"), F.struct(*ARRIVAL_ORDER, F.col(value_col).alias("value"))
    )
    linked_events = (
        OrderedGroups.of(events, keys, ARRIVAL_ORDER)
        .annotate(last_earlier=RunningMax(prior_event_struct), next=Lead("is_new"))
        .annotate(before=Lag(F.struct(value_col, "is_new", "last_earlier")))
        .result()
    )
    return linked_events.filter("is_new OR before.is_new").selectExpr(
        *events.columns,
        f"before.{value_col} AS previous",
        "before.last_earlier.value AS formerly",
        "next IS NULL AS is_last",
    )


class LiveTraces:
    """Trace state for a log-keyed stream, in two tables: all events, and the last event per case."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.waiting = PendingRowBuffer(spark, f"{checkpoint}/events", index="case_id")
        self._tails = KeyedTable(
            spark, f"{checkpoint}/tails", TRACE_KEYS, index="case_id"
        )

    def extend(self, step: Step) -> tuple[DataFrame, bool]:
        """Link a step's due events by activity; return them and whether any existing link changed."""
        new_events = release_due_events(self.waiting, step)
        linked_events = link(
            new_events,
            self._continued_events(new_events, step.number),
            TRACE_KEYS,
            "activity",
        )
        linked_events, n_relinked = materialize_with_metric(
            linked_events, F.expr("count_if(NOT is_new)")
        )
        self._tails.upsert(
            linked_events.filter("is_last").select(new_events.columns), step.number
        )
        return linked_events, n_relinked > 0

    def released(self, step_numbers: Sequence[int]) -> DataFrame:
        """Return the events released from the buffer in the given steps."""
        return (
            self.waiting.table.read(step_numbers)
            .filter("is_due")
            .drop("is_due", "due_ms")
        )

    def _continued_events(
        self, new_events: DataFrame, step_number: int
    ) -> DataFrame | None:
        """Return each updated case's last stored event, or all of them if a new one is out of order."""
        case_id_ranges = [self.waiting.table.bounds(step_number)]
        tails = self._tails.read(
            before=step_number, matching=new_events, ranges=case_id_ranges
        )
        if tails is None:
            return None
        position = F.struct(*ARRIVAL_ORDER)
        heads = new_events.groupBy(TRACE_KEYS).agg(F.min(position).alias("head"))
        tails = tails.join(heads, TRACE_KEYS).withColumn(
            "is_overtaken", F.col("head") < position
        )
        tails, has_out_of_order = materialize_with_metric(tails, F.max("is_overtaken"))
        in_order_tails = tails.filter("NOT is_overtaken").select(new_events.columns)
        if not has_out_of_order:
            return in_order_tails
        prior_events = self.released(
            self.waiting.table.overlapping(range(step_number), case_id_ranges)
        )
        return in_order_tails.unionByName(
            prior_events.join(tails.filter("is_overtaken"), TRACE_KEYS, "left_semi")
        )
