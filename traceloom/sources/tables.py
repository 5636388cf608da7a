"""Parquet tables with idempotent writes, so a retried job neither duplicates nor loses rows.

A table is a directory with one `batch=<n>` partition per write, so any Parquet reader can open it.
Each batch is written to a hidden staging directory, committed atomically by a rename, and
immutable afterwards. As with streaming checkpoints, a table supports one writer at a time and
requires a file system with atomic directory renames.
"""

import json
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from traceloom.filesystem import Location, OwnedFolder
from traceloom.scaling.scratch import materialize

_BATCH_METADATA_FILE = "_batch.json"
_TOMBSTONE_COLUMN = "is_withdrawn"

# Inclusive (min, max) ranges over a table's index column.
Ranges = Sequence[tuple[Any, Any]]


class BatchTable:
    """An append-only table that commits each batch ID at most once.

    Min/max statistics for the `index` column are stored with each batch to enable data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        index: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.index = index
        self._partition_by = list(partition_by)
        self._notes: dict[int, dict[str, Any]] = {}

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        batch_ids = Location(self.spark, self.path).numbered_children("batch=")
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def last_batch(self, before: int | None = None) -> int | None:
        return max(self.batches(before), default=None)

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def has(self, batch_id: int) -> bool:
        return Location(self.spark, self._folder(batch_id)).exists()

    def note(self, batch_id: int) -> dict[str, Any]:
        """Return a batch's metadata: `schema`, `n_rows` and any other metrics observed on write."""
        if batch_id not in self._notes:
            metadata_file = Location(
                self.spark, f"{self._folder(batch_id)}/{_BATCH_METADATA_FILE}"
            )
            self._notes[batch_id] = json.loads(metadata_file.read_text())
        return self._notes[batch_id]

    def bounds(self, batch_id: int) -> tuple[Any, Any]:
        """Return the min and max index values of a batch, or (None, None) if it is empty."""
        return self.note(batch_id)["low"], self.note(batch_id)["high"]

    def overlapping(self, batch_ids: Sequence[int], ranges: Ranges | None) -> list[int]:
        """Return the `batch_ids` whose index bounds overlap `ranges`, or all if it is None."""

        def overlaps(left: tuple, right: tuple) -> bool:
            return (
                None not in (*left, *right)
                and left[0] <= right[1]
                and right[0] <= left[1]
            )

        if ranges is None:
            return list(batch_ids)
        return [
            n for n in batch_ids if any(overlaps(self.bounds(n), r) for r in ranges)
        ]

    def append(self, rows: DataFrame, batch_id: int, **metrics: Column) -> DataFrame:
        """Write `rows` as `batch_id` unless it already exists, and return the stored batch.

        The `metrics` aggregates are saved in the batch metadata.
        """
        if not self.has(batch_id):
            staging_dir, metadata = self._stage(rows, metrics)
            staging_dir.rename(self._folder(batch_id))
            self._notes[batch_id] = metadata
        return self.read([batch_id])

    def append_load(self, rows: DataFrame, checksum_cols: Sequence[str] = ()) -> int:
        """Append `rows` unless an identical load exists, and return the ID of their batch.

        Loads are compared by a checksum over `checksum_cols`, which defaults to all columns.
        """
        row_hash = F.xxhash64(*(checksum_cols or rows.columns)).cast("decimal(38, 0)")
        checksum = F.zeroifnull(F.sum(row_hash)).cast("string")
        staging_dir, metadata = self._stage(rows, {"checksum": checksum})
        for batch_id in self.batches():
            if self.note(batch_id).get("checksum") == metadata["checksum"]:
                staging_dir.remove()
                return batch_id
        batch_id = self.next_batch()
        staging_dir.rename(self._folder(batch_id))
        return batch_id

    def append_new(self, rows: DataFrame, id_cols: Sequence[str]) -> None:
        """Append only rows whose `id_cols` are not yet in the table, so loads may overlap.

        If the last ID column increases over time, like an offset, older files are skipped.
        """
        existing_df = self.read()
        if existing_df is not None:
            existing_df = existing_df.filter(
                F.col(id_cols[-1]) >= F.lit(rows.agg(F.min(id_cols[-1])).first()[0])
            )
            rows = rows.join(existing_df, list(id_cols), "left_anti").select(
                *rows.columns
            )
        self.append_if_any(rows)

    def append_if_any(self, rows: DataFrame) -> None:
        """Append `rows` as the next batch. An empty batch is committed only if it is the first."""
        staging_dir, metadata = self._stage(rows, {})
        if metadata["n_rows"] or not self.batches():
            staging_dir.rename(self._folder(self.next_batch()))
        else:
            staging_dir.remove()

    def read(
        self, batch_ids: Sequence[int] | None = None, with_batch: bool = False
    ) -> DataFrame | None:
        """Read the given batches (all by default), or return None if there are none."""
        batch_ids = self.batches() if batch_ids is None else batch_ids
        if not batch_ids:
            return None
        schemas = (self.note(batch_id)["schema"] for batch_id in reversed(batch_ids))
        fields = {
            field["name"]: field for schema in schemas for field in schema["fields"]
        }
        schema = StructType.fromJson({"fields": fields.values()}).add("batch", "long")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        columns = schema.fieldNames() if with_batch else schema.fieldNames()[:-1]
        return reader.parquet(*map(self._folder, batch_ids)).select(*columns)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def _stage(
        self, rows: DataFrame, metrics: Mapping[str, Column]
    ) -> tuple[OwnedFolder, dict]:
        staging_dir = OwnedFolder(self.spark, self.path, "_staging")
        observation = Observation()
        metrics = {"n_rows": F.count("*"), **metrics}
        if self.index:
            metrics |= {"low": F.min(self.index), "high": F.max(self.index)}
        if self._partition_by:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            rows = rows.hint("rebalance", *self._partition_by)
        rows = rows.observe(
            observation, *(m.alias(name) for name, m in metrics.items())
        )
        rows.write.parquet(staging_dir.path, partitionBy=self._partition_by or None)
        metadata = {"schema": rows.schema.jsonValue(), **observation.get}
        Location(self.spark, f"{staging_dir.path}/{_BATCH_METADATA_FILE}").write_text(
            json.dumps(metadata)
        )
        return staging_dir, metadata


class KeyedTable:
    """A merge-on-read table where each key's current row comes from the latest batch containing it.

    An upsert writes only the given rows. A tombstone row (`is_withdrawn`) deletes its key. After
    `snapshot_every` upserts the current rows are compacted into a snapshot, but only once the
    changes are at least as large as the last snapshot, so snapshots cost no more than the upserts.

    A key's `index` value must never decrease from one version to the next.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        snapshot_every: int = 32,
        index: str | None = None,
    ):
        self.keys = list(keys)
        self.changes = BatchTable(spark, path, index=index)
        self._snapshots = BatchTable(spark, f"{path}/_snapshots", index=index)
        self._snapshot_every = snapshot_every

    def upsert(
        self,
        rows: DataFrame,
        batch_id: int,
        withdrawn: DataFrame | None = None,
        **metrics: Column,
    ) -> DataFrame:
        """Upsert `rows`, which must be unique by key, and return them as stored.

        Keys that are in `withdrawn` but not in `rows` are deleted. Replaying a batch is a no-op.
        """
        if withdrawn is not None:
            rows = materialize(rows)
            common_cols = [name for name in rows.columns if name in withdrawn.columns]
            tombstones_df = withdrawn.join(rows, self.keys, "left_anti")
            tombstones_df = tombstones_df.select(
                *common_cols, F.lit(True).alias(_TOMBSTONE_COLUMN)
            )
            rows = rows.unionByName(tombstones_df, allowMissingColumns=True)
        stored_df = self.changes.append(rows, batch_id, **metrics)
        self._snapshot_if_due()
        return _drop_tombstones(stored_df)

    def upsert_changed(self, rows: DataFrame) -> None:
        """Upsert only new or changed rows, so a rerun writes nothing."""
        current_df = self.read(matching=rows)
        self.changes.append_if_any(
            rows if current_df is None else rows.subtract(current_df)
        )
        self._snapshot_if_due()

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        ranges: Ranges | None = None,
    ) -> DataFrame | None:
        """Return the latest row per key, or None if there are no batches to read.

        `before` restricts the read to earlier batch IDs. `matching`, which has some or all of the
        key columns, restricts it to those keys. `ranges` restricts it to rows whose index falls in
        one of the ranges; unless the index is a key column, they must be unbounded above.
        """
        snapshot_ids, delta_ids = self._since_snapshot(before)
        snapshot_ids = self._snapshots.overlapping(snapshot_ids, ranges)
        delta_ids = self.changes.overlapping(delta_ids, ranges)
        sources = [(self.changes, delta_ids), (self._snapshots, snapshot_ids)]
        dfs = [
            table.read(batch_ids, with_batch=True)
            for table, batch_ids in sources
            if batch_ids
        ]
        if not dfs:
            return None
        rows = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        columns = rows.drop("batch").columns
        if ranges is not None:
            rows = rows.filter(
                reduce(or_, (rows[self.changes.index].between(*r) for r in ranges))
            )
        if matching is not None:
            join_keys = [key for key in self.keys if key in matching.columns]
            rows = rows.join(
                matching.select(join_keys).distinct(), join_keys, "left_semi"
            )
        if len(delta_ids) + len(snapshot_ids) > 1:
            latest_row = F.max_by(F.struct(*columns), "batch").alias("row")
            rows = rows.groupBy(*self.keys).agg(latest_row).select("row.*")
        return _drop_tombstones(rows.select(*columns))

    def _since_snapshot(self, before: int | None = None) -> tuple[list[int], list[int]]:
        """Return the latest snapshot ID (as a list of at most one) and the batch IDs after it."""
        snapshot_ids = self._snapshots.batches(before)[-1:]
        return snapshot_ids, [
            n for n in self.changes.batches(before) if [n] > snapshot_ids
        ]

    def _snapshot_if_due(self) -> None:
        def estimate_size(table: BatchTable, batch_ids: list[int]) -> int:
            return sum(table.note(batch_id)["n_rows"] + 1 for batch_id in batch_ids)

        snapshot_ids, delta_ids = self._since_snapshot()
        interval_reached = len(delta_ids) >= self._snapshot_every
        if interval_reached and estimate_size(self.changes, delta_ids) >= estimate_size(
            self._snapshots, snapshot_ids
        ):
            rows, index = self.read(), self.changes.index
            self._snapshots.append(
                rows.orderBy(index) if index else rows, delta_ids[-1]
            )


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return (
        rows.filter(F.isnull(_TOMBSTONE_COLUMN)).drop(_TOMBSTONE_COLUMN)
        if _TOMBSTONE_COLUMN in rows.columns
        else rows
    )
