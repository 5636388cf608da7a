"""Apply a user-defined analysis to each log."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from traceloom.operators.logs import EventLogs
from traceloom.operators.traces import summarize_traces
from traceloom.scaling.limits import GROUP_ROWS, get_shuffle_partitions
from traceloom.scaling.scratch import materialize


@dataclass(frozen=True)
class LogAnalysis:
    """A per-log analysis function and its output `schema`.

    `on_log` receives one entire log as an iterator of Arrow batches, so the log does not need to
    fit in memory. It may return anything `pyarrow.table` accepts, such as a pandas DataFrame or a
    dict of lists. Each log is processed by a single task, so pre-aggregate skewed logs in Spark
    where possible.
    """

    schema: str
    on_log: Callable[[Iterator[pa.RecordBatch]], object]

    def __call__(self, logs: EventLogs) -> DataFrame:
        """Run the analysis on each log's events, sorted by case and then by event order."""
        return apply_per_log(logs.events, self, logs.keys, ["case_id", *logs.order])


def apply_per_log(
    df: DataFrame,
    analysis: LogAnalysis,
    keys: Sequence[str] = ("log_id",),
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply `analysis` to each log in `df`, sorted by `order_by`, and prepend the key columns."""
    result_schema = StructType.fromDDL(analysis.schema)
    schema = StructType([*(df.schema[key] for key in keys), *result_schema])
    on_log = analysis.on_log
    result_cols = result_schema.fieldNames()
    arrow_schema = to_arrow_schema(schema)

    def analyze_group(
        key: tuple[pa.Scalar, ...], log: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        result = pa.table(on_log(log))
        columns = [pa.repeat(value, len(result)) for value in key] + result.select(
            result_cols
        ).columns
        yield from pa.table(columns, schema=arrow_schema).to_batches()

    sorted_df = df.repartition(get_shuffle_partitions(df), *keys).sortWithinPartitions(
        *keys, *order_by
    )
    return sorted_df.groupBy(*keys).applyInArrow(analyze_group, schema)


def compute_entropy_and_concurrency(logs: EventLogs) -> DataFrame:
    """Compute the variant count, variant entropy and peak concurrent cases per archived log.

    Each log is pre-aggregated before the analysis runs, into a histogram of variants by case count
    plus the net change and peak of open cases in each `seq` bucket.
    """
    keys = list(logs.keys)
    traces = materialize(
        summarize_traces(logs, "min(seq) AS first_seq", "max(seq) AS last_seq")
    )
    variants = traces.groupBy(*keys, "variant").agg(F.expr("count(*) AS n_cases"))
    histogram = variants.groupBy(*keys, "n_cases").agg(F.expr("count(*) AS n_variants"))

    deltas = traces.selectExpr(
        *keys, "stack(2, first_seq, 1, last_seq, -1) AS (seq, change)"
    )
    deltas = deltas.withColumn("stretch", F.expr(f"seq div {GROUP_ROWS.of(traces)}"))
    bucket_window = Window.partitionBy(*keys, "stretch").orderBy(
        "seq", F.desc("change")
    )
    concurrency = deltas.withColumn(
        "open", F.sum("change").over(bucket_window)
    ).groupBy(*keys, "stretch")
    concurrency = concurrency.agg(
        F.expr("sum(change) AS rise"), F.expr("max(open) AS peak")
    )

    schema = "n_variants long, entropy_bits double, peak_open_cases long"
    summaries = histogram.unionByName(concurrency, allowMissingColumns=True)
    return apply_per_log(
        summaries,
        LogAnalysis(schema, _analyze_entropy_and_concurrency),
        keys,
        ["stretch"],
    )


def _analyze_entropy_and_concurrency(log: Iterator[pa.RecordBatch]) -> dict:
    variants_by_size, n_open, peak = {}, 0, 0
    for row in (row for batch in log for row in batch.to_pylist()):
        if row["stretch"] is None:
            variants_by_size[row["n_cases"]] = row["n_variants"]
        else:
            peak = max(peak, n_open + row["peak"])
            n_open = n_open + row["rise"]
    total = sum(size * count for size, count in variants_by_size.items())
    entropy = sum(
        n * size / total * log2(total / size) for size, n in variants_by_size.items()
    )
    return {
        "n_variants": [sum(variants_by_size.values())],
        "entropy_bits": [entropy],
        "peak_open_cases": [peak],
    }
