"""Distributed reads and writes for a directory that stores one file per key."""

from collections.abc import Iterable, Iterator, Sequence
from fnmatch import fnmatchcase
from functools import partial
from itertools import groupby
from math import ceil
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traceloom.filesystem import Location, OwnedFolder
from traceloom.scaling.groups import (
    flat_map_rows,
    limit_arrow_batch_size,
    repartition_across_cores,
)
from traceloom.scaling.limits import FILE_BYTES, get_min_partitions
from traceloom.scaling.scratch import materialize_with_metric

# Maximum file name length supported by common file systems.
MAX_NAME_LENGTH = 255
_BUFFER_BYTES = 2**18
_PART_SCHEMA = "file_name string, part_no long, part_name string"
# Maps Arrow S3FileSystem arguments to their Hadoop config keys.
_S3_SETTINGS = {
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
}


class FileFolder:
    """A directory on shared storage, keyed by a `file_name` column that is already sanitized."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Location(spark, path)
        self._system, self._root = _resolve_file_system(spark, self._folder.qualified())

    def names(self) -> DataFrame:
        """Return the `file_name` of every file. The listing runs on an executor.

        Unlike Spark's readers, this includes empty files and names starting with `_` or `.`. Only
        the `.crc` checksum files that Hadoop writes next to local files are excluded.
        """
        list_fn = partial(_list_files, self._system, self._root)
        return flat_map_rows(
            self._spark.range(0, 1, 1, 1), [], ["id"], list_fn, "file_name string"
        )

    def save(self, files_df: DataFrame) -> None:
        """Write each row's `content` to its `file_name`. File names must be unique."""
        self._folder.make_folder()
        contents_df = files_df.select(
            "file_name", F.col("content").cast("binary").alias("content")
        )
        save_fn = partial(_save_file, self._system, self._root)
        saved_df = flat_map_rows(
            contents_df, ["file_name"], ["file_name", "content"], save_fn, "size long"
        )
        saved_df.write.format("noop").mode("append").save()

    def save_pieces(self, chunks_df: DataFrame, order_by: Sequence[str]) -> None:
        """Write one file per `file_name` by concatenating its `content` chunks in `order_by` order.

        Each task sorts about FILE_BYTES of data. Larger files are sorted into part files by several
        tasks and then streamed into place by one, so a file need not fit in a task's memory.
        `chunks_df` is scanned more than once, so it should be materialized.
        """
        self._folder.make_folder()
        sorted_df = _sort_into_parts(chunks_df, order_by)
        staging = OwnedFolder(self._spark, self._folder.qualified(), ".parts")
        fs_args = (
            self._system,
            self._root,
            f"{self._root}/{staging.path.rpartition('/')[2]}",
        )
        parts_df = sorted_df.mapInArrow(partial(_save_parts, *fs_args), _PART_SCHEMA)
        try:
            with limit_arrow_batch_size(parts_df):
                parts_df, n_parts = materialize_with_metric(parts_df, F.count("*"))
            if n_parts:
                part_names = F.expr(
                    "sort_array(collect_list((part_no, part_name))).part_name AS names"
                )
                files_df = repartition_across_cores(
                    parts_df.groupBy("file_name").agg(part_names)
                )
                concat_fn = partial(_concatenate_parts, *fs_args)
                saved_df = flat_map_rows(
                    files_df,
                    ["file_name"],
                    ["file_name", "names"],
                    concat_fn,
                    "size long",
                )
                saved_df.write.format("noop").mode("append").save()
        finally:
            staging.remove()

    def load(self, files_df: DataFrame) -> DataFrame:
        """Return `files_df` with a `content` column read from each row's `file_name`."""
        load_fn = partial(_load_file, self._system, self._root)
        return flat_map_rows(
            files_df, files_df.columns, ["file_name"], load_fn, "content binary"
        )


def _resolve_file_system(spark: SparkSession, uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for `uri`. S3 uses the session's Hadoop config."""
    scheme, _, path = uri.partition("://")
    if scheme not in ("s3", "s3a"):
        return fs.FileSystem.from_uri(quote(uri, safe="/:@"))
    hadoop_conf = spark._jsc.hadoopConfiguration()
    s3_options = {
        name: hadoop_conf.get(conf_key) for name, conf_key in _S3_SETTINGS.items()
    }
    return (
        fs.S3FileSystem(**{name: value for name, value in s3_options.items() if value}),
        path,
    )


def _list_files(system: fs.FileSystem, root: str, _: int) -> Iterator[tuple[str]]:
    for entry in system.get_file_info(fs.FileSelector(root)):
        if not entry.is_file:
            raise IsADirectoryError(
                f"expected only files in {root}, but found {entry.base_name}"
            )
        if not fnmatchcase(entry.base_name, ".*.crc"):
            yield (entry.base_name,)


def _save_file(
    system: fs.FileSystem, root: str, name: str, content: bytes
) -> Iterator[tuple]:
    yield (_write_file_atomically(system, root, name, [content]),)


def _sort_into_parts(chunks_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return sorted `file_name`, `part_no` and `content`. `part_no` is null for small files."""
    max_bytes = FILE_BYTES.of(chunks_df)
    chunks_df = chunks_df.select(
        "file_name", *order_by, F.col("content").cast("binary")
    )
    sizes_df = chunks_df.groupBy("file_name").agg(
        F.sum(F.length("content")).alias("_size")
    )
    sizes_df, total_bytes = materialize_with_metric(sizes_df, F.sum("_size"))
    n_partitions = max(
        get_min_partitions(chunks_df), ceil((total_bytes or 0) / max_bytes)
    )
    # Safe to broadcast: there are fewer large files than partitions.
    flagged_df = chunks_df.join(
        F.broadcast(sizes_df.filter(F.col("_size") > max_bytes)), "file_name", "left"
    )
    is_large = F.col("_size").isNotNull()
    partitioned_df = flagged_df.repartitionByRange(
        n_partitions, "file_name", F.when(is_large, F.struct(*order_by))
    )
    part_no = F.when(is_large, F.spark_partition_id()).alias("part_no")
    return partitioned_df.sortWithinPartitions("file_name", *order_by).select(
        "file_name", part_no, "content"
    )


def _save_parts(
    system: fs.FileSystem, root: str, staging: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write complete files to `root` and part files to `staging`, yielding a row per part file."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (name, part_no), part_rows in groupby(rows, key=itemgetter(0, 1)):
        chunks = map(itemgetter(2), part_rows)
        if part_no is None:
            _write_file_atomically(system, root, name, chunks)
            continue
        part_name = uuid4().hex
        system.create_dir(staging)
        _write_file_atomically(system, staging, part_name, chunks)
        yield pa.record_batch(
            {"file_name": [name], "part_no": [part_no], "part_name": [part_name]}
        )


def _concatenate_parts(
    system: fs.FileSystem, root: str, staging: str, name: str, part_names: list[str]
) -> Iterator[tuple]:
    def read_chunks() -> Iterator[bytes]:
        for part_name in part_names:
            with system.open_input_stream(
                f"{staging}/{part_name}", compression=None
            ) as stream:
                yield from iter(partial(stream.read, _BUFFER_BYTES), b"")

    yield (_write_file_atomically(system, root, name, read_chunks()),)


def _write_file_atomically(
    system: fs.FileSystem, root: str, name: str, chunks: Iterable[bytes]
) -> int:
    """Write to a hidden temp file and rename it, so no partial file is visible if a task fails."""
    temp_path = f"{root}/.draft-{uuid4().hex}"
    with system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        bytes_written = sum(stream.write(chunk) for chunk in chunks)
    system.move(temp_path, f"{root}/{name}")
    return bytes_written


def _load_file(system: fs.FileSystem, root: str, name: str) -> Iterator[tuple]:
    with system.open_input_stream(f"{root}/{name}", compression=None) as stream:
        yield (stream.read(),)
