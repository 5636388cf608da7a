"""Incrementally update each log's Petri net as new batches of events arrive."""

from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from traceloom.functions.times import to_week_start
from traceloom.operators.alpha import discover_nets, nets_from_steps
from traceloom.operators.logs import EventLogs
from traceloom.operators.relations import build_step_table
from traceloom.scaling.scratch import new_scratch_path, materialize, scratch_scope
from traceloom.sources.inputs import read_logs
from traceloom.sources.tables import BatchTable, KeyedTable

_TRACE_KEY = ["log_id", "case_id"]
_STEP_KEY = ["log_id", "src", "dst"]


class IncrementalMiner:
    """Maintain the events, step counts and current nets of an archive in `folder`.

    Each load applies a delta to the step counts, computed by counting the steps of the affected
    traces before and after the load. If a load only appends to a case, the previous last event is
    enough to represent the old trace. A case is reread in full only when it receives an out-of-order
    event, which can retract a step. The affected logs are then mined from their counts alone.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._events = BatchTable(spark, f"{folder}/events")
        self._cases = KeyedTable(spark, f"{folder}/cases", _TRACE_KEY)
        self._steps = KeyedTable(spark, f"{folder}/steps", _STEP_KEY)
        self.nets = KeyedTable(spark, f"{folder}/nets", ["log_id"])

    def resume(self) -> int | None:
        """Complete any interrupted load and return the latest load ID, or None if there is none."""
        load = self._events.last_batch()
        if load is not None and not self.nets.changes.has(load):
            with scratch_scope(self._events.spark):
                self._update_cases(load)
                self._steps.upsert(self._steps_after(load), load)
                self.nets.upsert(self._nets_after(load), load)
        return load

    def apply(self, events: DataFrame, load: int) -> None:
        """Merge valid archive `events` under the ID `load`. This operation is idempotent."""
        last_load = self.resume()
        if last_load is not None and load < last_load and not self._events.has(load):
            raise ValueError(
                f"load {load} is out of turn: load {last_load} is already applied"
            )
        self._events.append(events.select(*_TRACE_KEY, "seq", "activity"), load)
        self.resume()

    def _update_cases(self, load: int) -> None:
        """Upsert each affected case's `loads`, `last` event and last event `before` this load."""
        cases = (
            self._events.read([load])
            .groupBy(_TRACE_KEY)
            .agg(
                F.expr("min(seq) AS first_seq"),
                F.expr("max((seq, activity)) AS last"),
                F.expr(f"array({load}L) AS loads"),
            )
        )
        existing_cases = self._cases.read(before=load, matching=cases)
        existing_cases = cases.limit(0) if existing_cases is None else existing_cases
        existing_cases = existing_cases.selectExpr(
            *_TRACE_KEY, "last AS before", "loads AS earlier_loads"
        )
        cases = cases.join(existing_cases, _TRACE_KEY, "left").selectExpr(
            *_TRACE_KEY,
            "before",
            "greatest(last, before) AS last",
            "first_seq < before.seq AS is_reordered",
            "coalesce(concat(earlier_loads, loads), loads) AS loads",
        )
        self._cases.upsert(cases, load, any_reordered=F.max("is_reordered"))

    def _continued_events(self, load: int) -> DataFrame:
        """Return the previously loaded events needed to compute the step deltas for `load`."""
        cases = self._cases.changes.read([load])
        events = cases.filter("NOT is_reordered").select(*_TRACE_KEY, "before.*")
        if not self._cases.changes.note(load)["any_reordered"]:
            return events
        reordered = materialize(
            cases.filter("is_reordered").select(*_TRACE_KEY, "loads")
        )
        load_ids = reordered.select(F.explode("loads")).distinct().collect()
        history = self._events.read(
            sorted(load_id for (load_id,) in load_ids if load_id != load)
        )
        return events.unionByName(history.join(reordered, _TRACE_KEY, "left_semi"))

    def _steps_after(self, load: int) -> DataFrame:
        """Return the full step table of each log in the load. Retracted steps remain with count 0."""
        new_events = self._events.read([load])
        existing_steps = self._steps.read(
            before=load, matching=self._cases.changes.read([load])
        )
        if existing_steps is None:
            return build_step_table(EventLogs(new_events))
        prior_events = self._continued_events(load).withColumn(
            "sign", F.explode(F.lit([-1, 1]))
        )
        signed_events = prior_events.unionByName(
            new_events.withColumn("sign", F.lit(1))
        )
        deltas = build_step_table(EventLogs(signed_events, ["log_id", "sign"]))
        deltas = deltas.selectExpr(
            *_STEP_KEY, "sign * n_steps AS n_steps", "sign * n_ends AS n_ends"
        )
        grouped = deltas.unionByName(existing_steps).groupBy(_STEP_KEY)
        return grouped.agg(
            F.expr("sum(n_steps) AS n_steps"), F.expr("sum(n_ends) AS n_ends")
        )

    def _nets_after(self, load: int) -> DataFrame:
        # Extending a case retracts its end count on a different row, so only per-activity sums are valid.
        n_ends = F.sum("n_ends").over(Window.partitionBy("log_id", "dst"))
        steps = self._steps.changes.read([load]).withColumn("n_ends", n_ends)
        return nets_from_steps(steps.filter("n_steps > 0"), ["log_id"])


def weekly_discovery(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Load an archive into `folder` one arrival week at a time, maintaining a table of current nets.

    Each load ID is the load's latest arrival time in ms. Later runs resume from that high-water
    mark, even mid-week. Returns every version of the nets with its `week_start`.
    """
    miner = IncrementalMiner(spark, folder)
    new_events = read_logs(spark, source, after_ms=miner.resume()).events
    with scratch_scope(spark):
        # Partition the archive by week in one pass so that each load scans only its own partition.
        staging_path = new_scratch_path(spark, "weeks")
        weekly_events = new_events.drop("event_ms").withColumn(
            "week", to_week_start(F.col("arrival_ms"))
        )
        weekly_events.write.parquet(staging_path, partitionBy="week")
        weekly_events = spark.read.schema(weekly_events.schema).parquet(staging_path)
        weeks = weekly_events.groupBy("week").agg(F.max("arrival_ms")).collect()
        for week, max_arrival_ms in sorted(weeks, key=itemgetter(1)):
            miner.apply(weekly_events.filter(F.col("week") == week), max_arrival_ms)
    versions = miner.nets.changes.read(with_batch=True)
    if versions is None:
        versions = discover_nets(EventLogs(new_events.limit(0))).withColumn(
            "batch", F.lit(0)
        )
    return versions.withColumn("week_start", to_week_start(F.col("batch"))).drop(
        "batch"
    )
