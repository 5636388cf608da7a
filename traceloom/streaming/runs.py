"""Split each partition of a stream into runs that end at a day change or an idle gap."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traceloom.operators.logs import EventLogs
from traceloom.operators.nets import join_net_attributes
from traceloom.operators.records import ARRIVAL_ORDER
from traceloom.operators.windows import RUN_KEYS, split_into_runs
from traceloom.scaling.ordering import GroupMax, annotate
from traceloom.scaling.scratch import materialize
from traceloom.sources.tables import BatchTable, KeyedTable
from traceloom.streaming.progress import END_OF_INPUT, Step, lookup_partition_time
from traceloom.streaming.waiting import PendingRowBuffer, read_candidate_events


class ClosedRuns(NamedTuple):
    """The `logs` of the runs that closed in a step, and the `rows` that were upserted for them."""

    logs: EventLogs
    rows: DataFrame


class LiveRuns:
    """Run state for a stream. Events are stored with the `first_offset` of their run.

    Each run is a row with its `day`, the positions of its `first` and `last` events, and `since`,
    the first step that stored its events. A run closes based only on its own partition's watermark.
    The latest run of each partition stays in state after closing, so a record that extends it causes
    the whole run to be emitted again.
    """

    def __init__(self, spark: SparkSession, checkpoint: str, idle_gap_ms: int):
        self.waiting = PendingRowBuffer(spark, f"{checkpoint}/runs")
        self._events = BatchTable(spark, f"{checkpoint}/events", index="arrival_ms")
        self._gap_ms = idle_gap_ms

    def close(
        self,
        events: DataFrame,
        step: Step,
        table: KeyedTable,
        summarize: Callable[[EventLogs], DataFrame],
    ) -> ClosedRuns | None:
        """Append a step's events and upsert a row into `table` for each run that closes.

        `events` must have a `day` column. `summarize` builds the rows, which must include
        `n_events`. If a late record changes a run, its row is replaced or retracted. Returns None if
        there is nothing to write.
        """
        keys = [*RUN_KEYS, "day"]
        stored_runs = table.read(before=step.number) if step.setbacks else None
        affected_runs = (
            None
            if stored_runs is None
            else materialize(self._disturbed(stored_runs, step))
        )
        due_runs = self._extend(events, step, affected_runs)
        if affected_runs is None and not self.waiting.has_output(step.number):
            return None
        logs = EventLogs(self._events_of(due_runs, step.number), keys, ARRIVAL_ORDER)
        summaries = join_net_attributes(
            summarize(logs), due_runs.select(*keys, "first", "last"), keys
        )
        if affected_runs is None:
            return ClosedRuns(logs, table.upsert(summaries, step.number))
        changed_summaries = summaries.join(
            affected_runs, [*keys, "last", "n_events"], "left_anti"
        )
        obsolete_runs = self._vanished(affected_runs, step.number)
        return ClosedRuns(
            logs, table.upsert(changed_summaries, step.number, obsolete_runs)
        )

    def _disturbed(self, closed_runs: DataFrame, step: Step) -> DataFrame:
        """Return the closed runs that out-of-order records in their partition may have changed."""
        return closed_runs.filter(
            F.col("last.arrival_ms") + self._gap_ms
            >= lookup_partition_time(step.setbacks)
        )

    def _extend(
        self, events: DataFrame, step: Step, affected_runs: DataFrame | None
    ) -> DataFrame:
        """Append a step's events, which must have a `day` column, and return the runs that close."""
        latest_runs = None
        if step.number:
            latest_runs = self.waiting.table.read([step.number - 1]).filter("is_latest")
        if affected_runs is not None:
            events = events.unionByName(
                self._events_to_cut_again(step, latest_runs, affected_runs)
            )
            latest_runs = latest_runs.filter(
                lookup_partition_time(step.setbacks).isNull()
            )
        events = self._events.append(self._labelled(events, latest_runs), step.number)

        position = F.struct(*ARRIVAL_ORDER)
        segments = events.select(
            *RUN_KEYS,
            "day",
            position.alias("first"),
            position.alias("last"),
            F.lit(step.number).alias("since"),
            (F.col("arrival_ms") + self._gap_ms + 1).alias("due_ms"),
        )
        if latest_runs is not None:
            # Clear `due_ms` on closed runs so they are not emitted again without new events.
            carryover_runs = latest_runs.withColumn(
                "due_ms", F.expr("if(is_due, null, due_ms)")
            )
            segments = segments.unionByName(carryover_runs.select(segments.columns))
        return self.waiting.settle(
            _merge_run_segments(segments),
            step.number,
            lookup_partition_time(step.horizons),
        )

    def _events_of(self, runs: DataFrame, step_number: int) -> DataFrame:
        """Return the events of the runs that close in a step."""
        time_ranges = runs.select(
            "msg_partition", "first.arrival_ms", "last.arrival_ms"
        )
        candidates = read_candidate_events(self._events, step_number, time_ranges)
        events = candidates.join(runs.select(*RUN_KEYS, "since"), RUN_KEYS)
        return events.filter("batch >= since").drop("batch", "since")

    def _vanished(self, affected_runs: DataFrame, step_number: int) -> DataFrame:
        """Return the affected runs whose first event no longer starts a run."""
        return affected_runs.join(
            self.waiting.table.read([step_number]), RUN_KEYS, "left_anti"
        )

    def _labelled(self, events: DataFrame, latest_runs: DataFrame | None) -> DataFrame:
        """Assign events to runs, extending each latest run via a placeholder for its last event."""
        events = events.withColumn("run_name", F.col("msg_offset"))
        if latest_runs is not None:
            placeholders = latest_runs.selectExpr(
                "last.*", "day", "first_offset AS run_name"
            )
            events = events.unionByName(placeholders, allowMissingColumns=True)
        runs = split_into_runs(events, idle_gap_ms=self._gap_ms, name_from="run_name")
        return runs.filter("activity IS NOT NULL").drop("run_no", "run_name")

    def _events_to_cut_again(
        self, step: Step, latest_runs: DataFrame, affected_runs: DataFrame
    ) -> DataFrame:
        """Return each out-of-order partition's stored events from its first affected run onward."""
        runs = latest_runs.unionByName(affected_runs, allowMissingColumns=True)
        runs = runs.filter(lookup_partition_time(step.setbacks).isNotNull())
        start_positions = materialize(
            runs.groupBy("msg_partition").agg(F.min("first").alias("first"))
        )
        time_ranges = start_positions.select(
            "msg_partition", "first.arrival_ms", F.lit(END_OF_INPUT)
        )
        candidates = read_candidate_events(
            self._events, step.number - 1, time_ranges
        ).join(start_positions, "msg_partition")
        events_to_reprocess = candidates.filter(
            F.struct(*ARRIVAL_ORDER) >= F.col("first")
        )
        # Deduplicate, since previously reprocessed events are stored more than once.
        return materialize(
            events_to_reprocess.drop("batch", "first", "first_offset").distinct()
        )


def _merge_run_segments(segments: DataFrame) -> DataFrame:
    """Merge segments into runs. All but the latest run of each partition are due immediately."""
    runs = segments.groupBy(*RUN_KEYS, "day").agg(
        F.expr("min(first) AS first"),
        F.expr("max(last) AS last"),
        F.expr("min(since) AS since"),
        F.expr("max(due_ms) AS due_ms"),
    )
    return annotate(
        runs, ["msg_partition"], ["first_offset"], newest=GroupMax("last")
    ).selectExpr(
        "* EXCEPT (newest, due_ms)",
        "last = newest AS is_latest",
        "if(is_latest OR due_ms IS NULL, due_ms, last.arrival_ms) AS due_ms",
    )
