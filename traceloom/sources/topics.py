"""Topics of keyed records, backed by Kafka or Parquet files.

Jobs identify a topic by its address: `kafka://host:port[,host:port]/name[?option=value&...]` for
Kafka, or any other path for Parquet. Both backends return `msg_offset`, `msg_partition`,
`arrival_ts`, `msg_key` and `msg_value` on read, and expect `msg_key` and `msg_value` on write.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from urllib.parse import parse_qsl, urlencode

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from traceloom.filesystem import Location
from traceloom.operators.records import (
    KEY_AND_VALUE,
    RECORD_COLUMNS,
    get_latest_per_key,
    get_partition_bounds,
)
from traceloom.sources.tables import BatchTable

# monotonically_increasing_id() keeps per-partition row numbers below this value, so it also serves
# as the offset stride between batches.
_OFFSETS_PER_BATCH = 2**33

# Session configs with this prefix are passed to every Kafka client, which is handy for credentials.
KAFKA_CONF_PREFIX = "spark.traceloom.kafka."
# Deduplication header: a record that is resent after a failure keeps the same value.
RECORD_ID_HEADER = "record-id"


class Topic(ABC):
    """A source or sink of records whose values are strings, or bytes if `binary` is set."""

    def __init__(self, spark: SparkSession, binary: bool):
        self.spark = spark
        self.value_type = "binary" if binary else "string"

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the topic is available to read."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all records currently in the topic."""

    @abstractmethod
    def read_stream(self, max_per_trigger: int | None = None) -> DataFrame:
        """Stream the topic, reading at most `max_per_trigger` files or offsets per micro-batch."""

    @abstractmethod
    def publish(
        self, records: DataFrame, batch_id: int | None = None, order: Sequence[str] = ()
    ):
        """Publish records as `batch_id` or as a new batch, sorted by `order` within each key."""

    @abstractmethod
    def publish_load(
        self, records: DataFrame, order: Sequence[str], subkey: Column | None = None
    ) -> None:
        """Publish a bulk load that may be repeated by a rerun.

        If `subkey` is set, ordering is guaranteed only among records with the same key and subkey.
        """

    @abstractmethod
    def stream_writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that publishes only the keys and values of `records`."""

    def spans(self, since_ms: int | None = None) -> list[Row]:
        """Return `get_partition_bounds` for records from `since_ms` on, if cheap to compute."""
        return []

    def publish_changes(self, records: DataFrame) -> None:
        """Publish `records` (one per key), skipping any that match their key's latest value."""
        if self.exists():
            existing_df = self.read().join(
                records.select("msg_key"), "msg_key", "left_semi"
            )
            records = records.join(
                get_latest_per_key(existing_df), KEY_AND_VALUE, "left_anti"
            )
            if records.isEmpty():
                return
        self.publish(records)


class ParquetTopic(Topic):
    """A topic backed by a Parquet file or directory. Republishing a batch or load is a no-op."""

    def __init__(self, spark: SparkSession, path: str, binary: bool = False):
        super().__init__(spark, binary)
        self._path = path
        self._table = BatchTable(spark, path)
        # Declare `batch` so that a stream accepts `batch=<n>` partitions created after it starts.
        self._schema = (
            "msg_offset long, msg_partition long, arrival_ts timestamp, "
            f"msg_key string, msg_value {self.value_type}, batch long"
        )

    def exists(self):
        return Location(self.spark, self._path).exists()

    def read(self):
        return (
            self.spark.read.schema(self._schema)
            .parquet(self._path)
            .select(*RECORD_COLUMNS)
        )

    def spans(self, since_ms=None):
        is_recent = (
            "true"
            if since_ms is None
            else f"arrival_ts >= timestamp_millis({since_ms})"
        )
        return get_partition_bounds(self.read().filter(is_recent)).collect()

    def read_stream(self, max_per_trigger=None):
        reader = self.spark.readStream.schema(self._schema)
        # By default, the file source ignores files more than a week older than the newest file.
        reader = reader.option("maxFileAge", "36500d")
        if max_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_per_trigger)
        path = self._path
        if Location(self.spark, path).is_file():
            # The file source requires a directory or glob, so pass a single file as a glob.
            path = re.sub(r"[^/]+$", r"{\g<0>}", path)
        return reader.parquet(path).select(*RECORD_COLUMNS)

    def publish(self, records, batch_id=None, order=()):
        batch_id = self._table.next_batch() if batch_id is None else batch_id
        self._table.append(self._stamped(records, batch_id, order), batch_id)

    def publish_load(self, records, order, subkey=None):
        records_with_offsets = self._stamped(records, self._table.next_batch(), order)
        self._table.append_load(records_with_offsets, [*KEY_AND_VALUE, *order])

    def stream_writer(self, records):
        writer = records.select(*KEY_AND_VALUE).writeStream
        return writer.format("parquet").option("path", self._path)

    def _stamped(
        self, records: DataFrame, batch_id: int, order: Sequence[str]
    ) -> DataFrame:
        """Assign each record an offset, partition and arrival time, keeping the `order` columns.

        A hot key is split across adjacent partitions, which are read sequentially in arrival order.
        """
        records = records.select(*KEY_AND_VALUE, *order)
        if order:
            sort_cols = ["msg_key", *order]
            records = records.repartitionByRange(*sort_cols).sortWithinPartitions(
                *sort_cols
            )
        row_index_expr = f"monotonically_increasing_id() % {_OFFSETS_PER_BATCH}"
        return records.selectExpr(
            f"{batch_id * _OFFSETS_PER_BATCH} + {row_index_expr} AS msg_offset",
            "bigint(spark_partition_id()) AS msg_partition",
            "current_timestamp() AS arrival_ts",
            "msg_key",
            f"CAST(msg_value AS {self.value_type}) AS msg_value",
            *order,
        )


class KafkaTopic(Topic):
    """A topic backed by Kafka. Requires Spark's Kafka connector, to which `options` are passed.

    Delivery is at least once. Published records carry an ID header for deduplication.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        binary: bool = False,
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, binary)
        client_options = {
            "kafka." + conf_key.removeprefix(KAFKA_CONF_PREFIX): value
            for conf_key, value in spark.conf.getAll.items()
            if conf_key.startswith(KAFKA_CONF_PREFIX)
        }
        client_options |= {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }
        self.source_options = {
            "subscribe": name,
            "startingOffsets": "earliest",
            **client_options,
        }
        self.target_options = {"topic": name, **client_options}

    def exists(self):
        return True

    def read(self):
        return self.to_records(
            self.spark.read.load(format="kafka", **self.source_options)
        )

    def read_stream(self, max_per_trigger=None):
        reader = self.spark.readStream.format("kafka").options(**self.source_options)
        if max_per_trigger is not None:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return self.to_records(reader.load())

    def publish(self, records, batch_id=None, order=()):
        self._send(self.to_identified_messages(records, batch_id, order))

    def publish_load(self, records, order, subkey=None):
        self._send(self.to_identified_messages(records, None, order, subkey))

    def stream_writer(self, records):
        return (
            self.to_messages(records)
            .writeStream.format("kafka")
            .options(**self.target_options)
        )

    def to_records(self, messages: DataFrame) -> DataFrame:
        """Convert Kafka source rows to records. Invalid UTF-8 in strings becomes U+FFFD."""
        value_expr = (
            "make_valid_utf8(string(value))" if self.value_type == "string" else "value"
        )
        return messages.selectExpr(
            "offset AS msg_offset",
            "bigint(partition) AS msg_partition",
            "timestamp AS arrival_ts",
            "make_valid_utf8(string(key)) AS msg_key",
            f"{value_expr} AS msg_value",
        )

    @staticmethod
    def to_messages(records: DataFrame) -> DataFrame:
        """Convert records to the Kafka sink schema."""
        return records.selectExpr("msg_key AS key", "msg_value AS value")

    @staticmethod
    def to_identified_messages(
        records: DataFrame,
        batch_id: int | None,
        order: Sequence[str],
        subkey: Column | None = None,
    ) -> DataFrame:
        """Like `to_messages`, but sorted in send order and with a `RECORD_ID_HEADER` header."""
        if order:
            # Kafka preserves ordering only among records sent by the same producer.
            partition_cols = ["msg_key"] if subkey is None else ["msg_key", subkey]
            records = records.repartition(*partition_cols).sortWithinPartitions(
                "msg_key", *order
            )
        id_fields = F.struct(
            F.lit(batch_id).cast("long").alias("batch"), *KEY_AND_VALUE, *order
        )
        record_id = F.md5(F.to_json(id_fields)).cast("binary")
        header = F.struct(
            F.lit(RECORD_ID_HEADER).alias("key"), record_id.alias("value")
        )
        return records.select(*KEY_AND_VALUE, F.array(header)).toDF(
            "key", "value", "headers"
        )

    def _send(self, messages: DataFrame) -> None:
        messages.write.save(format="kafka", **self.target_options)


def with_client_options(address: str, client_id: str = "", group_id: str = "") -> str:
    """Add the client and consumer group IDs to a Kafka address. Paths are returned unchanged."""
    client_options = {"kafka.client.id": client_id, "kafka.group.id": group_id}
    query = urlencode(
        {option: value for option, value in client_options.items() if value}
    )
    if not query or not address.startswith("kafka://"):
        return address
    return f"{address}{'&' if '?' in address else '?'}{query}"


def open_topic(spark: SparkSession, address: str, binary: bool = False) -> Topic:
    """Return the Kafka or Parquet topic at `address`."""
    if not address.startswith("kafka://"):
        return ParquetTopic(spark, address, binary)
    location, _, query = address.removeprefix("kafka://").partition("?")
    bootstrap_servers, _, name = location.partition("/")
    if not bootstrap_servers or not name:
        raise ValueError(f"expected kafka://host:port/topic, not kafka://{location}")
    return KafkaTopic(
        spark, bootstrap_servers, name, binary, dict(parse_qsl(query, True))
    )
