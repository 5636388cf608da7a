"""Intermediate tables in the shared folder named by `spark.checkpoint.dir`.

A written table cuts lineage, survives the loss of any executor and shows the optimizer its real
size, so Spark broadcasts it only when it is in fact small.
"""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from traceloom.filesystem import OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors.

    It may be left unset only in local mode, in which case a temporary directory is created and
    then removed when the process exits.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if scratch_dir:
        return scratch_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="traceloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the active `scratch_scope`, or else in the scratch directory."""
    return f"{_scope.get() or get_scratch_dir(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the context's intermediate tables to a new directory, and remove it on exit.

    DataFrames built on those tables cannot be used after the context exits.
    """
    scope_dir = OwnedFolder(spark, get_scratch_dir(spark), "scope")
    token = _scope.set(scope_dir.path)
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.remove()


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if `path` already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table, so a plan can reuse them without recomputation."""
    return write_table(rows, new_scratch_path(rows.sparkSession, "table"))


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize `rows` and evaluate the aggregate `metric` in the same pass."""
    observation = Observation()
    table = materialize(rows.observe(observation, metric.alias("value")))
    return table, observation.get["value"]


class AppendableScratchTable:
    """An intermediate table that a loop can append to without rewriting earlier rows."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = new_scratch_path(spark, "table")
        self._n_parts, self._schema = 0, None

    def add(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Append `rows`, and return the materialized rows and their count."""
        observation = Observation()
        self._n_parts, self._schema = self._n_parts + 1, rows.schema
        observed = rows.observe(observation, F.count("*").alias("n_rows"))
        return (
            write_table(observed, f"{self._path}/{self._n_parts}"),
            observation.get["n_rows"],
        )

    def read(self) -> DataFrame:
        """Return all rows appended so far."""
        return self._spark.read.schema(self._schema).parquet(f"{self._path}/*")
