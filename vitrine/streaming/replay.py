"""Replay a stored log through a streaming job to run backtests or rebuild its tables."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vitrine.operators.skew import equal_frequency_segments
from vitrine.sources import files
from vitrine.sources.tables import repartition_if_small
from vitrine.sources.topics import LogFolder
from vitrine.workspace import get_max_batch_rows


def run_until_caught_up(job: DataStreamWriter) -> bool:
    """Run a job from its checkpoint until it catches up, and return whether it read any rows."""
    query = job.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return any(progress.numInputRows for progress in query.recentProgress)


@dataclass(frozen=True)
class LogReplay:
    """Replays a log with a ``topic`` column into topic folders, in ascending ``order``.

    Each delivery covers a range of ``order`` across all topics. It is published by a single rename
    while the job is stopped, so the topics advance together. Rows covered by an earlier replay into
    the same ``folder`` are skipped.
    """

    log: DataFrame
    order: str
    folder: str

    def path(self, topic: str) -> str:
        """Return the glob pattern for a topic's delivery folders."""
        return f"{self.folder}/delivered/*/topic={topic}"

    def source(self, topic: str, from_latest: bool = False) -> LogFolder:
        """Return a topic's message source, with no batch size limit as deliveries are bounded."""
        return LogFolder(self.path(topic), from_latest, batch_bytes=None)

    def stream(self, topic: str) -> DataFrame:
        """Read a topic's deliveries as a stream."""
        reader = self.log.sparkSession.readStream.schema(self.log.drop("topic").schema)
        return reader.parquet(self.path(topic))

    def deliveries(
        self, predicate: Column | None = None, at_least: int = 2
    ) -> Iterator[str]:
        """Deliver the remaining rows, or the prefix matching ``predicate``, and yield each folder."""
        spark = self.log.sparkSession
        df = self.log if predicate is None else self.log.filter(predicate)
        num_delivered = len(files.list_names(spark, f"{self.folder}/delivered"))
        if num_delivered:
            delivered_df = spark.read.schema(df.select(self.order).schema).parquet(
                self.path("*")
            )
            (high_water_mark,) = delivered_df.agg(
                F.max(self.order).cast("string")
            ).first()
            df = df.filter(
                F.col(self.order)
                > F.lit(high_water_mark).cast(delivered_df.dtypes[0][1])
            )
        num_deliveries = max(
            at_least, math.ceil(df.count() / get_max_batch_rows(spark))
        )
        staging_path = f"{self.folder}/staged/{uuid4().hex}"
        partition_col = F.lpad(
            equal_frequency_segments(df, self.order, num_deliveries), 8, "0"
        )
        staging_df = repartition_if_small(df, self.order).withColumn(
            "part", partition_col
        )
        staging_df.write.partitionBy("part", "topic").parquet(staging_path)
        partitions = [
            name
            for name in files.list_names(spark, staging_path)
            if name.startswith("part=")
        ]
        for delivery_id, name in enumerate(partitions, num_delivered):
            target_path = f"{self.folder}/delivered/{delivery_id:08d}"
            files.move(spark, f"{staging_path}/{name}", target_path)
            yield target_path

    def run(
        self, job: DataStreamWriter, predicate: Column | None = None, at_least: int = 2
    ) -> None:
        """Restart ``job`` from its checkpoint for each of the ``deliveries``.

        With no new deliveries, the job still runs once in case it failed on the previous one.
        """
        started = False
        for _ in self.deliveries(predicate, at_least):
            run_until_caught_up(job)
            started = True
        if not started:
            run_until_caught_up(job)

    def feed(self, job: DataStreamWriter, at_least: int = 2) -> None:
        """Start ``job`` once and keep it running while ``deliveries`` are published one at a time.

        The job must have a single source, as two would not detect a delivery at the same time.
        """
        query = job.start()
        try:
            query.processAllAvailable()
            for _ in self.deliveries(at_least=at_least):
                # The first call may return based on a file listing taken before the delivery.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()
