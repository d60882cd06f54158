"""Utilities for shared storage, checkpointing, caching, broadcast joins and partition sizing."""

import math
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000
_BATCH_ROWS_PER_TASK = 1_000_000
_IN_MEMORY_ROWS_PER_TASK = 400_000


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="vitrine-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if provided, otherwise a unique path under the shared storage root."""
    return output_dir or f"{get_shared_root(spark)}/vitrine-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage to avoid recomputing an expensive result."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_count_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is at most ``MAX_BROADCAST_ROWS``.

    Assumes narrow rows, since the threshold is a row count rather than a size in bytes.
    """
    return F.broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if small enough. Assumes narrow rows."""
    materialized_df = materialize(rows)
    return broadcast_if_count_small(materialized_df, materialized_df.count())


def prefilter_by_keys(table_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter a large table by ``keys``, the join key columns of a materialized micro-batch.

    If the batch is small enough to broadcast, a semi join drops unmatched rows during the scan to
    avoid shuffling them for every batch. Otherwise, the table is returned unchanged.
    """
    if keys.count() > MAX_BROADCAST_ROWS:
        return table_df
    return table_df.join(F.broadcast(keys), keys.columns, "left_semi")


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_partition_count(rows: DataFrame) -> int:
    """Estimate how many partitions ``rows`` needs for each to fit in memory. Triggers a count.

    Spark sizes partitions by compressed shuffle bytes, which underestimates memory usage when rows
    get wider downstream.
    """
    default_parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return max(default_parallelism, math.ceil(rows.count() / _IN_MEMORY_ROWS_PER_TASK))


def get_max_batch_rows(spark: SparkSession) -> int:
    """Return the micro-batch row limit, sized so that each partition fits in memory."""
    return _BATCH_ROWS_PER_TASK * get_shuffle_parallelism(spark)
