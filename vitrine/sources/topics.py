"""Topic sources and sinks for the streaming jobs, backed by Kafka or by directories."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.clock import to_utc_ntz
from vitrine.schemas import RAW_MESSAGE_SCHEMA
from vitrine.sources import files
from vitrine.sources.tables import create_empty_table
from vitrine.workspace import get_max_batch_rows

BATCH_BYTES = 1 << 30
# Offsets are not comparable across partitions, so a broker record's seq is a composite sort key.
RECORD_SEQ_TYPE = (
    "struct<at: timestamp_ntz, topic: string, partition: bigint, offset: bigint>"
)
ARCHIVED_RECORD_SCHEMA = (
    "topic_name string, partition_no bigint, offset_no bigint, appended_at timestamp_ntz,"
    " payload string"
)

_MAX_START_FILE_BYTES = 64 << 20


class Source(Protocol):
    """A readable topic."""

    def subscribe(self, spark: SparkSession, topic: str, start_file: str) -> DataFrame:
        """Return a stream of seq, arrived_at, payload and ``topic``, where seq defines the order.

        Implementations may persist their initial offsets in ``start_file``.
        """


class Sink(Protocol):
    """A writable topic."""

    def publish(self, messages: DataFrame) -> None:
        """Publish the ``message`` column of each row, without a key."""


def _read_parquet_stream(
    spark: SparkSession, path: str, schema: str, batch_bytes: int | None
) -> DataFrame:
    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def _get_initial_offsets(
    spark: SparkSession,
    path: str,
    schema: str,
    start_file: str,
    get_end_offsets: Callable[[DataFrame], object],
):
    """Return the backlog's end offsets as of the job's first start, persisted in ``start_file``."""
    if not files.exists(spark, start_file):
        path_exists = files.glob_exists(spark, path)
        backlog = (
            spark.read.schema(schema).parquet(path)
            if path_exists
            else create_empty_table(spark, schema)
        )
        files.publish_text(spark, start_file, json.dumps(get_end_offsets(backlog)))
    return json.loads(files.read_bytes(spark, start_file, _MAX_START_FILE_BYTES))


def _record_seq(
    timestamp: Column, topic: Column, partition: str, offset: str
) -> Column:
    return (
        F.struct(timestamp, topic, partition, offset).cast(RECORD_SEQ_TYPE).alias("seq")
    )


@dataclass(frozen=True)
class LogFolder:
    """A source that streams raw messages from Parquet files in a directory or directory glob.

    With ``from_latest``, messages that already exist when the job first starts are skipped. Each
    micro-batch reads the oldest files up to ``batch_bytes`` and defers the rest to later batches.
    """

    path: str
    from_latest: bool = False
    batch_bytes: int | None = BATCH_BYTES

    def subscribe(self, spark: SparkSession, topic: str, start_file: str) -> DataFrame:
        stream = _read_parquet_stream(
            spark, self.path, RAW_MESSAGE_SCHEMA, self.batch_bytes
        )
        if self.from_latest:
            backlog_end_seq = _get_initial_offsets(
                spark, self.path, RAW_MESSAGE_SCHEMA, start_file, self._last_seq
            )
            stream = (
                stream
                if backlog_end_seq is None
                else stream.filter(F.col("seq") > backlog_end_seq)
            )
        return stream.withColumn("topic", F.lit(topic))

    @staticmethod
    def _last_seq(backlog: DataFrame) -> int | None:
        return backlog.agg(F.max("seq")).first()[0]


@dataclass(frozen=True)
class RecordArchive:
    """A Parquet archive of broker records, consumed like the broker itself.

    ``topics`` maps each subscribed broker topic name to its message type. Each partition is read
    starting after its latest offset as of the job's first start.
    """

    path: str
    topics: Mapping[str, str]
    batch_bytes: int | None = BATCH_BYTES

    def subscribe(self, spark: SparkSession, start_file: str) -> DataFrame:
        """Return the raw messages of all topics as one stream, so the topics advance together."""
        topic_partition = F.concat_ws("/", "topic_name", "partition_no")

        def get_latest_offsets(backlog: DataFrame) -> dict[str, int]:
            return dict(
                backlog.groupBy(topic_partition).agg(F.max("offset_no")).collect()
            )

        def lookup(mapping: Mapping, value_type: str, key: Column) -> Column:
            return F.from_json(
                F.lit(json.dumps(mapping)), f"map<string, {value_type}>"
            )[key]

        initial_offsets = _get_initial_offsets(
            spark, self.path, ARCHIVED_RECORD_SCHEMA, start_file, get_latest_offsets
        )
        is_new = F.coalesce(
            F.col("offset_no") > lookup(initial_offsets, "bigint", topic_partition),
            F.lit(True),
        )
        topic = lookup(self.topics, "string", F.col("topic_name"))
        timestamp = F.col("appended_at")
        records = _read_parquet_stream(
            spark, self.path, ARCHIVED_RECORD_SCHEMA, self.batch_bytes
        )
        return records.filter(topic.isNotNull() & is_new).select(
            _record_seq(timestamp, topic, "partition_no", "offset_no"),
            timestamp.alias("arrived_at"),
            "payload",
            topic.alias("topic"),
        )


@dataclass(frozen=True)
class JsonFolder:
    """A sink that appends messages to a directory as JSON lines."""

    path: str

    def publish(self, messages: DataFrame) -> None:
        messages.select("message").write.mode("append").text(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, read from its latest offsets. Requires Spark's Kafka connector.

    If no consumer ``group`` is set, Spark generates one per query. ``options`` are passed to the
    connector.
    """

    brokers: str
    name: str
    group: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def subscribe(self, spark: SparkSession, topic: str, start_file: str) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "latest",
            "maxOffsetsPerTrigger": get_max_batch_rows(spark),
            **(
                {"kafka.group.id": self.group}
                if self.group
                else {"groupIdPrefix": "vitrine"}
            ),
        }
        timestamp = to_utc_ntz("timestamp")
        return spark.readStream.load(format="kafka", **options | self.options).select(
            _record_seq(timestamp, F.lit(topic), "partition", "offset"),
            timestamp.alias("arrived_at"),
            F.col("value").cast("string").alias("payload"),
            F.lit(topic).alias("topic"),
        )

    def publish(self, messages: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
        } | self.options
        records = messages.selectExpr("binary(message) AS value")
        records.write.save(None, "kafka", "append", **options)
