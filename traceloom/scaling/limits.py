"""Limits on how much of one group a single task may process.

Work that exceeds a limit is split across tasks or done with joins. Limits affect the query plan,
never the result. Each one is configurable as a session setting.
"""

from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame

from traceloom.session import session_settings

_INITIAL_TASKS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SCAN_TASKS = "spark.sql.files.minPartitionNum"
# This is the compressed shuffle size; rows take far more memory in a sort or an aggregation.
_SHUFFLED_BYTES_PER_ROW = 16


@dataclass(frozen=True)
class Limit:
    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the session of `df`, or the default."""
        value = int(df.sparkSession.conf.get(self.setting, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.setting} must be at least 1, not {value}")
        return value


# Row count up to which an ordered group is not worth splitting.
GROUP_ROWS = Limit("spark.traceloom.groupRows", 200_000)
# Target rows per task in a sort or aggregation whose groups can be spread across more tasks.
TASK_ROWS = Limit("spark.traceloom.taskRows", 250_000)
# Maximum bytes of file data sorted by one task.
FILE_BYTES = Limit("spark.traceloom.fileBytes", 32 * 2**20)
# Stored size in bytes up to which an input is not worth checking for skew.
SMALL_BYTES = Limit("spark.traceloom.smallBytes", 8 * 2**20)
# Maximum directly-follows pairs per log for a single-task search for Petri net places.
SEARCH_PAIRS = Limit("spark.traceloom.searchPairs", 2_000)
# Maximum edges per graph for a single-task shortest-path search.
GRAPH_EDGES = Limit("spark.traceloom.graphEdges", 250_000)
# Maximum activities per Markov chain for one task to solve it as a dense matrix.
CHAIN_STATES = Limit("spark.traceloom.chainStates", 4_096)
# Maximum markings per net explored by one task.
EXPLORED_MARKINGS = Limit("spark.traceloom.exploredMarkings", 50_000)
# Maximum markings per net for single-task trace alignment, which uses a marking distance table.
ALIGNED_MARKINGS = Limit("spark.traceloom.alignedMarkings", 2_048)
# Maximum events per trace segment aligned by one task.
PIECE_EVENTS = Limit("spark.traceloom.pieceEvents", 10_000)
# Maximum members of a group per self-join tile.
TILE_MEMBERS = Limit("spark.traceloom.tileMembers", 128)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, or its default parallelism if higher."""
    spark = df.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


def is_small(df: DataFrame) -> bool:
    """Return whether `df` is within SMALL_BYTES, by the size estimate Spark uses for broadcasts."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= SMALL_BYTES.of(df)


def get_min_partitions(df: DataFrame) -> int:
    """Return one partition per core, or the session's minimum scan partition count if higher."""
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(_SCAN_TASKS, None) or 1),
    )


def estimate_partitions(df: DataFrame, n_rows: float) -> int | None:
    """Return the partition count for `n_rows` at TASK_ROWS each; None if one per core suffices."""
    n_tasks = ceil(n_rows / TASK_ROWS.of(df))
    return (
        n_tasks if n_tasks > df.sparkSession.sparkContext.defaultParallelism else None
    )


def scale_partitions_for(
    rows: DataFrame, copies: float = 1, n_rows: int | None = None
) -> AbstractContextManager[None]:
    """Return a context manager that sizes scans and shuffles for `copies` times the `rows`.

    By default, Spark uses one task per core until each holds millions of these narrow rows. The
    rows are counted eagerly, unless the input is small or `n_rows` is given. Only actions run
    inside the context are affected.
    """
    if is_small(rows):
        return nullcontext()
    n_tasks = estimate_partitions(
        rows, (rows.count() if n_rows is None else n_rows) * copies
    )
    if n_tasks is None:
        return nullcontext()
    spark = rows.sparkSession
    task_bytes = TASK_ROWS.of(rows) * _SHUFFLED_BYTES_PER_ROW
    settings = {
        _SCAN_TASKS: max(n_tasks, get_min_partitions(rows)),
        _INITIAL_TASKS: max(
            n_tasks,
            int(spark.conf.get(_INITIAL_TASKS, None) or get_shuffle_partitions(rows)),
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 4 * task_bytes,
    }
    return session_settings(
        spark, {name: str(value) for name, value in settings.items()}
    )
