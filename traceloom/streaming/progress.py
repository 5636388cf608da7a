"""Run a streaming job with per-partition watermarks.

Spark's watermark follows the fastest partition and drops records behind it. Closing a log requires
a low watermark instead: the time up to which even the slowest partition is complete (`Step.horizon`).
A partition with a backlog is complete up to its last delivered record. Without a backlog, its
watermark advances with wall-clock time while it is idle, and becomes `END_OF_INPUT` once the input
is exhausted.
"""

import json
import time
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from traceloom.filesystem import Location
from traceloom.operators.records import get_partition_bounds
from traceloom.scaling.scratch import scratch_scope
from traceloom.sources.topics import open_topic
from traceloom.streaming.runner import Pace, run_writer

END_OF_INPUT = 2**62


@dataclass(frozen=True)
class Step:
    """A micro-batch, or an idle step with no records. Steps are numbered from 0.

    `horizons` maps each partition to its watermark: the arrival time before which all its records
    have been delivered. `setbacks` maps each partition that delivered out-of-order records in this
    step to the earliest arrival time among them.
    """

    number: int
    records: DataFrame
    horizons: Mapping[int, int]
    setbacks: Mapping[int, int]

    @property
    def horizon(self) -> Column:
        """The low watermark: the arrival time before which all partitions are fully delivered."""
        return F.lit(min(self.horizons.values(), default=END_OF_INPUT))


def lookup_partition_time(partition_times: Mapping[int, int]) -> Column:
    """Look up the time for each row's `msg_partition`, returning null if there is none."""
    map_entries = ", ".join(
        f"{partition_id}L, {time_ms}L"
        for partition_id, time_ms in partition_times.items()
    )
    return F.expr(
        f"try_element_at(CAST(map({map_entries}) AS map<long, long>), msg_partition)"
    )


def run_steps(
    spark: SparkSession,
    source: str,
    handler: Callable[[Step], int | None],
    checkpoint: str,
    pace: Pace,
) -> None:
    """Call `handler` on each micro-batch of the `source` topic.

    If the handler has buffered rows, it returns how many ms the watermarks must advance before it
    has more output. It is then called with an empty step after that much idle time, and at the end
    of the input. An interrupted step is retried with the same number and watermarks.
    """
    _StepRunner(spark, source, handler, checkpoint, pace).run()


@dataclass
class _PartitionState:
    """A partition's progress as `[arrival_ms, offset]`; `end` is the source's last known position."""

    reached: list[int]
    heard_at: float
    end: list[int] | None = None

    def has_backlog(self) -> bool:
        return self.end is not None and self.reached < self.end


@dataclass
class _Note:
    """A write-ahead log entry with per-partition state, persisted before a step is processed."""

    batch: int | None = None
    is_silence: bool = False
    made_at: float = 0.0
    partitions: dict[int, _PartitionState] = field(default_factory=dict)
    horizons: dict[int, int] = field(default_factory=dict)
    setbacks: dict[int, int] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> "_Note":
        def decode_object(fields: dict) -> object:
            target_cls = (
                cls
                if "batch" in fields
                else _PartitionState if "reached" in fields else None
            )
            return (
                target_cls(**fields)
                if target_cls
                else {int(key): value for key, value in fields.items()}
            )

        return json.loads(text, object_hook=decode_object)


class _StepRunner:
    def __init__(self, spark, source, handler, checkpoint, pace):
        self._spark = spark
        self._handle = handler
        self._checkpoint = checkpoint
        self._pace = pace
        self._topic = open_topic(spark, source)
        self._stream = self._topic.read_stream(pace.batch_limit)
        self._has_probed = False
        # Micro-batches run in Spark's thread and idle steps in the caller's, so they need a lock.
        self._turn = Lock()
        started_steps = Location(spark, f"{checkpoint}/steps").numbered_children(
            "begun="
        )
        self._number = max(started_steps, default=-1)
        self._note = (
            _Note.from_json(self._file("begun").read_text())
            if started_steps
            else _Note()
        )
        self._wait_ms = None

    def run(self) -> None:
        if self._note.is_silence or self._file("done").exists():
            self._finish_step(self._no_records())
        writer = self._stream.writeStream.foreachBatch(self._on_batch)
        run_writer(writer, self._checkpoint, self._pace, self._on_idle)
        if self._wait_ms is not None:
            self._pass_time(has_ended=True)

    def _on_batch(self, records: DataFrame, batch_id: int) -> None:
        with self._turn:
            if batch_id != self._note.batch:
                out_of_order_times = self._take_in(records)
                self._probe_backlog()
                self._begin_step(
                    batch_id, out_of_order_times, is_silence=False, has_ended=False
                )
            self._finish_step(records)

    def _on_idle(self) -> None:
        with self._turn:
            idle_ms = 1000 * (time.time() - self._note.made_at)
            if self._wait_ms is not None and idle_ms >= self._wait_ms:
                self._pass_time(has_ended=False)

    def _pass_time(self, has_ended: bool) -> None:
        self._begin_step(self._note.batch, {}, is_silence=True, has_ended=has_ended)
        self._finish_step(self._no_records())

    def _take_in(self, records: DataFrame) -> dict[int, int]:
        """Advance partition positions and return the earliest out-of-order time per partition."""
        out_of_order_times = {}
        for partition_id, first, last in get_partition_bounds(records).collect():
            partition = self._partition(partition_id, first)
            if list(first) < partition.reached:
                out_of_order_times[partition_id] = first.arrival_ms
            partition.reached, partition.heard_at = (
                max(partition.reached, list(last)),
                time.time(),
            )
        return out_of_order_times

    def _probe_backlog(self) -> None:
        """Fetch the source's end positions at startup and whenever rate-limited batches catch up."""
        partitions = self._note.partitions.values()
        has_caught_up = not any(partition.has_backlog() for partition in partitions)
        backlog_may_grow = (
            self._pace.idle_seconds is not None and self._pace.batch_limit is not None
        )
        if self._has_probed and not (has_caught_up and backlog_may_grow):
            return
        delivered_times = [partition.reached[0] for partition in partitions]
        since_ms = min(delivered_times, default=None) if self._number >= 0 else None
        for partition_id, first, last in self._topic.spans(since_ms):
            self._partition(partition_id, first).end = list(last)
        self._has_probed = True

    def _partition(
        self, partition_id: int, first_position: tuple[int, int]
    ) -> _PartitionState:
        initial_state = _PartitionState(
            [first_position[0], first_position[1] - 1], time.time()
        )
        return self._note.partitions.setdefault(partition_id, initial_state)

    def _horizons(self, has_ended: bool) -> dict[int, int]:
        partitions = self._note.partitions
        is_draining = self._pace.idle_seconds is None
        lagging_times = [
            state.reached[0] for state in partitions.values() if state.has_backlog()
        ]

        def compute_watermark(partition: _PartitionState) -> int:
            delivered_ms = partition.reached[0]
            if partition.has_backlog():
                return delivered_ms
            if has_ended or (is_draining and partition.end is not None):
                return END_OF_INPUT
            if lagging_times:
                return max(delivered_ms, min(lagging_times))
            return delivered_ms + round(1000 * (time.time() - partition.heard_at))

        return {
            partition_id: compute_watermark(partition)
            for partition_id, partition in partitions.items()
        }

    def _begin_step(
        self, batch_id: int, out_of_order_times: dict, is_silence: bool, has_ended: bool
    ) -> None:
        partitions = self._note.partitions
        watermarks = self._horizons(has_ended)
        self._note = _Note(
            batch_id,
            is_silence,
            time.time(),
            partitions,
            watermarks,
            out_of_order_times,
        )
        self._number += 1
        self._file("begun").publish_text(json.dumps(asdict(self._note)))

    def _finish_step(self, records: DataFrame) -> None:
        commit_file = self._file("done")
        if not commit_file.exists():
            step = Step(self._number, records, self._note.horizons, self._note.setbacks)
            with scratch_scope(self._spark):
                commit_file.publish_text(json.dumps(self._handle(step)))
        self._wait_ms = json.loads(commit_file.read_text())

    def _no_records(self) -> DataFrame:
        null_columns = (
            F.lit(None).cast(dtype).alias(name) for name, dtype in self._stream.dtypes
        )
        return self._spark.range(0).select(*null_columns)

    def _file(self, state: str) -> Location:
        return Location(self._spark, f"{self._checkpoint}/steps/{state}={self._number}")
