"""Buffer rows until the watermark reaches their due time, and look up related historical events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from traceloom.sources.tables import BatchTable


class PendingRowBuffer:
    """Table-backed buffer with one batch per step; rows not flagged `is_due` carry over to the next."""

    def __init__(self, spark: SparkSession, path: str, index: str | None = None):
        self.table = BatchTable(spark, path, index=index)

    def carried_into(self, step: int, new_df: DataFrame) -> DataFrame:
        """Return the union of `new_df` and the rows still pending from the previous step."""
        if step == 0:
            return new_df
        return new_df.unionByName(
            self.table.read([step - 1]).filter("NOT is_due").drop("is_due")
        )

    def settle(self, df: DataFrame, step: int, watermark: Column) -> DataFrame:
        """Write a step's rows and return those whose `due_ms` is at or before the watermark."""
        self.table.append(
            df.withColumn(
                "is_due", F.coalesce(F.col("due_ms") <= watermark, F.lit(False))
            ),
            step,
            n_due=F.count_if("is_due"),
            wait_ms=F.min(F.when(~F.col("is_due"), F.col("due_ms") - watermark)),
        )
        return self.table.read([step]).filter("is_due").drop("is_due")

    def has_output(self, step: int) -> bool:
        """Return whether any row became due. Always true for the first step, which creates the outputs."""
        return step == 0 or self.table.note(step)["n_due"] > 0

    def wait_ms(self, step: int) -> int | None:
        """Return how far the watermark must advance until the next row is due, or None if none is pending."""
        return self.table.note(step)["wait_ms"]


def read_candidate_events(
    history_table: BatchTable, step: int, ranges_df: DataFrame
) -> DataFrame:
    """Read the events up to and including `step` that may fall within the ranges in `ranges_df`.

    `ranges_df` has a key column of `history_table`, followed by inclusive start and end times on
    its index column. Ranges are bucketed by log2 of their age and merged into at most 64 range
    predicates that are pushed down to the file scan. A very late record therefore reads only nearby
    events rather than all subsequent history. The result is a superset, so the caller must apply
    the exact filter.
    """
    key_col = ranges_df.columns[0]
    latest_ms = history_table.note(step)["high"] or 0
    merged_ranges = (
        ranges_df.toDF("key", "low", "high")
        .groupBy(F.floor(F.log2(F.abs(F.col("low") - latest_ms) + 1)).alias("age"))
        .agg(F.min("low"), F.max("high"), F.min("key"), F.max("key"))
        .drop("age")
        .collect()
    )
    in_range = F.lit(False)
    for start_ms, end_ms, min_key, max_key in merged_ranges:
        in_range |= F.col(history_table.index).between(start_ms, end_ms) & F.col(
            key_col
        ).between(min_key, max_key)
    batch_ids = history_table.overlapping(
        range(step + 1), [bounds[:2] for bounds in merged_ranges]
    )
    return history_table.read(batch_ids or [step], with_batch=True).filter(in_range)
