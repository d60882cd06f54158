"""Readers for the shop's Parquet tables and writers for result tables."""

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.schemas import TABLE_SCHEMAS
from vitrine.sources import files


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the shop's tables with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_log(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    """Union the stored raw messages of ``topics`` into a log: seq, arrived_at, payload, topic."""
    logs = (
        read_table(spark, data_dir, f"{topic}_messages").withColumn(
            "topic", F.lit(topic)
        )
        for topic in topics
    )
    return reduce(DataFrame.unionByName, logs)


def _has_balanced_files(df: DataFrame, num_cores: int) -> bool:
    """Return whether ``df`` has input files and none exceeds one core's share of the total size."""
    file_sizes = files.sizes(df.sparkSession, map(unquote, df.inputFiles()))
    return bool(file_sizes) and max(file_sizes) * num_cores <= sum(file_sizes)


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    Large scans are returned unchanged, as are scans whose files already keep every core busy. The
    partition count alone does not show that: when several tasks split a row group, only one of
    them receives rows.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if num_partitions > 4 * num_cores or (
        num_partitions >= num_cores and _has_balanced_files(df, num_cores)
    ):
        return df
    return df.repartition(num_cores, *keys)


def create_empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(columns).limit(0)


def read_saved_table(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read a job's output table, or return an empty DataFrame if the job wrote nothing."""
    if not files.exists(spark, path):
        return create_empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return read_saved_table(df.sparkSession, path, df.schema)


def overwrite_partitions(df: DataFrame, path: str, partition_column: str) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the full table.

    Rebalancing reduces the file count and lets Spark split a large partition across writers.
    """
    writer = df.hint("rebalance", partition_column).write.partitionBy(partition_column)
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)
    return read_saved_table(df.sparkSession, path, df.schema).select(df.columns)


def save_text_files(
    df: DataFrame, path: str, by: str, whole_files: bool = False
) -> DataFrame:
    """Overwrite ``path`` with text files partitioned on the ``by`` column, and read them back.

    ``df`` must have exactly one other column, holding the text. The result has one row per line,
    or one per file if ``whole_files`` is set.
    """
    spark = df.sparkSession
    df.write.mode("overwrite").partitionBy(by).text(path)
    if not files.glob_exists(spark, f"{path}/{by}=*"):
        return create_empty_table(spark, df.schema)
    return (
        spark.read.schema(df.schema)
        .text(path, wholetext=whole_files)
        .select(df.columns)
    )


def append_batch(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Append a batch to a table and return the batch. A retry overwrites the earlier attempt."""
    return save_table(df, f"{path}/batch={batch_id}")


def read_batch(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """Read one batch of a table, or return an empty DataFrame if ``batch_id`` does not exist."""
    return read_saved_table(spark, f"{path}/batch={batch_id}", schema)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all batches of a table, selecting only the columns in ``schema``."""
    return read_saved_table(spark, path, schema).select(
        StructType.fromDDL(schema).names
    )
