"""Shared helpers for message stream jobs: subscription, parsing, quarantine and checkpointing."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from vitrine.operators.messages import (
    filter_valid_messages,
    parse_messages,
    filter_invalid_messages,
    require_valid,
    drop_valid_payloads,
)
from vitrine.sources.tables import append_batch
from vitrine.sources.topics import Source
from vitrine.workspace import materialize

BatchHandler = Callable[[DataFrame, int], None]


def subscribe(
    spark: SparkSession, sources: Mapping[str, Source], work_dir: str
) -> DataFrame:
    """Union several topics into one stream of raw messages, each tagged with its ``topic``."""
    streams = (
        source.subscribe(spark, topic, f"{work_dir}/start/{topic}")
        for topic, source in sources.items()
    )
    return reduce(DataFrame.unionByName, streams)


def foreach_batch(
    stream: DataFrame, work_dir: str, handler: BatchHandler
) -> DataStreamWriter:
    """Build a job that passes each micro-batch to ``handler`` and checkpoints in ``work_dir``."""
    writer = stream.writeStream.foreachBatch(handler)
    return writer.option("checkpointLocation", f"{work_dir}/checkpoint")


def foreach_valid_batch(
    stream: DataFrame,
    topics: Sequence[str],
    work_dir: str,
    handler: BatchHandler,
    strict: bool = False,
) -> DataStreamWriter:
    """Build a job that passes each micro-batch's valid, parsed messages to ``handler``.

    Invalid messages go to the ``quarantine`` table in ``work_dir``, or fail the job if ``strict``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(drop_valid_payloads(parse_messages(batch_df, *topics)))
        if strict:
            require_valid(parsed_df)
        else:
            append_batch(
                filter_invalid_messages(parsed_df), f"{work_dir}/quarantine", batch_id
            )
        handler(filter_valid_messages(parsed_df), batch_id)

    return foreach_batch(stream, work_dir, process_batch)


def archive_messages(
    stream: DataFrame, topics: Sequence[str], work_dir: str
) -> DataStreamWriter:
    """Append valid messages from ``topics``, with all parsed fields, to the ``messages`` table."""

    def archive_batch(messages: DataFrame, batch_id: int) -> None:
        append_batch(messages, f"{work_dir}/messages", batch_id)

    return foreach_valid_batch(stream, topics, work_dir, archive_batch)
