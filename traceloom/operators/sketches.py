"""Mergeable daily sketches for estimating the size of a log over any date range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traceloom.functions.times import to_local_day
from traceloom.operators.logs import EventLogs
from traceloom.operators.traces import summarize_traces


def build_daily_sketches(logs: EventLogs, precision: int = 13) -> DataFrame:
    """Compute `n_events` and HyperLogLog sketches of `cases` and `variants` per log and `day`.

    Days are based on arrival time. A case is counted on every day it has an event, and its variant
    only on the last of those days. A sketch has at most 2^precision buckets; 13 gives 4 KB and a
    standard error near 1%.
    """
    keys = [*logs.keys, "day"]
    arrival_day = to_local_day(F.col("arrival_ms"))
    case_sketches = logs.events.withColumn("day", arrival_day).groupBy(keys)
    case_sketches = case_sketches.agg(
        F.count("*").alias("n_events"),
        F.hll_sketch_agg("case_id", precision).alias("cases"),
    )
    traces = summarize_traces(logs, "max(arrival_ms) AS arrival_ms").withColumn(
        "day", arrival_day
    )
    variant_sketches = traces.groupBy(keys).agg(
        F.hll_sketch_agg("variant.high", precision).alias("variants")
    )
    return case_sketches.join(variant_sketches, keys, "left")


def estimate_log_sizes(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into size estimates per `log_id`. Filter by `day` first for a period."""
    return sketches.groupBy("log_id").agg(
        F.expr("sum(n_events) AS n_events"),
        F.expr("hll_sketch_estimate(hll_union_agg(cases)) AS approx_cases"),
        F.expr("hll_sketch_estimate(hll_union_agg(variants)) AS approx_variants"),
    )
