"""Helpers for delivering records to a streaming job one file at a time."""

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tests.building import record_columns, write_rows
from traceloom.streaming.runner import Pace

ONE_FILE_PER_BATCH = Pace(batch_limit=1)


def partitions_lagging(records: pa.Table) -> list[pa.Table]:
    """Split into half of partition 0, all of partition 1, the rest of 0, then all other partitions."""
    partition = pc.field("msg_partition")
    partition_0 = records.filter(partition == 0)
    midpoint = len(partition_0) // 2
    partition_1 = records.filter(partition == 1)
    other_partitions = records.filter(partition > 1)
    return [
        partition_0[:midpoint],
        partition_1,
        partition_0[midpoint:],
        other_partitions,
    ]


def in_no_order(records: pa.Table) -> list[pa.Table]:
    """Simulate out-of-order delivery by delaying every third record to a second batch."""
    return [
        records.filter([(n % 3 == 0) == late for n in range(len(records))])
        for late in (0, 1)
    ]


def copy_with_split_topics(
    source: Path, target: Path, split_fn: Callable[[pa.Table], list[pa.Table]]
) -> Path:
    """Copy a data directory, sorting each topic by arrival and splitting it into files with `split_fn`."""
    for path in source.iterdir():
        table = pq.read_table(path)
        (target / path.name).mkdir(parents=True)
        parts = [table]
        if path.stem.endswith("_records"):
            arrival_ms = table["arrival_ts"].cast("int64").to_numpy() // 1000
            sort_keys = [
                (name, "ascending") for name in ("ms", "msg_partition", "msg_offset")
            ]
            parts = split_fn(
                table.append_column("ms", [arrival_ms])
                .sort_by(sort_keys)
                .drop_columns("ms")
            )
        for index, part in enumerate(parts, 1):
            pq.write_table(part, target / path.name / f"{index}.parquet")
            os.utime(target / path.name / f"{index}.parquet", (index, index))
    return target


class FakeTopic:
    """A directory-backed topic that tests append to one file of records at a time."""

    def __init__(self, base_dir: Path):
        self.folder = base_dir
        self.path = str(base_dir / "feed")
        self._n_records = 0

    def deliver(self, *messages, binary: bool = False) -> None:
        """Write `(arrival ms, key, value[, partition])` messages as one file. Partition defaults to 0."""
        rows = [
            (*(message[3:] or [0]), offset, *message[:3])
            for offset, message in enumerate(messages, self._n_records)
        ]
        self._n_records += len(rows)
        staging_path = write_rows(
            self.folder / "feed/_draft", rows, record_columns(binary)
        )
        os.utime(staging_path, (self._n_records, self._n_records))
        os.rename(staging_path, f"{self.path}/{self._n_records}.parquet")

    def outputs(self, *names: str) -> dict[str, str]:
        return {name: str(self.folder / name) for name in [*names, "checkpoint"]}
