"""Instrumentation helpers that capture row counts, Arrow batch sizes and physical plans."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark import Accumulator
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import DataFrame, SparkSession

from traceloom.scaling import scratch
from traceloom.sources.tables import BatchTable


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts rows as they are evaluated."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_counter


def count_rows_read(job: Callable[[], object]) -> int:
    """Run `job` and count the rows in the `BatchTable` batches it reads, including repeat reads."""
    original_read, row_counts = BatchTable.read, []

    def read_and_count(table, batches=None, with_batch=False):
        batch_ids = table.batches() if batches is None else batches
        row_counts.extend(table.note(batch_id)["n_rows"] for batch_id in batch_ids)
        return original_read(table, batches, with_batch)

    with patch.object(BatchTable, "read", read_and_count):
        job()
    return sum(row_counts)


@contextmanager
def python_batch_bytes(spark: SparkSession) -> Iterator[Accumulator]:
    """Record the size in bytes of every `mapInArrow` input and output batch within the context."""
    batch_sizes = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def record_sizes(batches):
        for batch in batches:
            batch_sizes.add([batch.nbytes])
            yield batch

    def instrumented_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: record_sizes(func(record_sizes(batches))), schema
        )

    with patch.object(df_class, "mapInArrow", instrumented_map_in_arrow):
        yield batch_sizes


@contextmanager
def rows_stored_per_task(column: str) -> Iterator[list[int]]:
    """Record how many rows each task writes to intermediate tables that contain `column`."""
    original_write_table = scratch.write_table
    row_counts = []

    def write_and_count(df, path):
        written_df = original_write_table(df, path)
        if column in df.columns:
            file_counts_df = (
                written_df.select("_metadata.file_name").groupBy("file_name").count()
            )
            row_counts.extend(row["count"] for row in file_counts_df.collect())
        return written_df

    with patch.object(scratch, "write_table", write_and_count):
        yield row_counts


@contextmanager
def stored_plans() -> Iterator[list[str]]:
    """Record the physical plan of each intermediate table written within the context."""
    original_write_table = scratch.write_table
    plans = []

    def record_plan_and_write(df, path):
        plans.append(get_executed_plan(df))
        return original_write_table(df, path)

    with patch.object(scratch, "write_table", record_plan_and_write):
        yield plans


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
