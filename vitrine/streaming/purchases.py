"""Deduplication of an at-least-once purchase stream, with no limit on how late duplicates arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vitrine.sources import files
from vitrine.streaming.intake import BatchHandler, foreach_batch
from vitrine.workspace import materialize


def deduplicate_deliveries(
    deliveries: DataFrame, seen_path: str, batch_id: int
) -> DataFrame:
    """Return the purchases not seen in earlier batches and record their ids in ``seen_path``.

    Duplicates of a purchase have the same ``loaded_at``, so ids are partitioned by load date and a
    batch reads only the partitions for its own dates. Late data is never dropped, and retrying a
    batch returns the same result.
    """
    spark = deliveries.sparkSession
    new_df = materialize(
        deliveries.distinct().withColumn("day", F.expr("unix_date(date(loaded_at))"))
    )
    partition_paths = (
        f"{seen_path}/day={day}" for (day,) in new_df.select("day").distinct().collect()
    )
    if existing_paths := [
        path for path in partition_paths if files.exists(spark, path)
    ]:
        reader = spark.read.schema("purchase_id bigint, day int, batch bigint")
        seen_df = (
            reader.option("basePath", seen_path)
            .parquet(*existing_paths)
            .filter(f"batch < {batch_id}")
        )
        new_df = materialize(new_df.join(seen_df, "purchase_id", "left_anti"))
    ids_df = new_df.select("purchase_id", "day", F.lit(batch_id).alias("batch")).hint(
        "rebalance", "day"
    )
    writer = ids_df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
        "day", "batch"
    )
    writer.parquet(seen_path, mode="overwrite")
    return new_df.drop("day")


def foreach_purchase_batch(
    stream: DataFrame, work_dir: str, handler: BatchHandler
) -> DataStreamWriter:
    """Build a job that passes each batch's deduplicated, materialized purchases to ``handler``."""

    def process_batch(deliveries: DataFrame, batch_id: int) -> None:
        handler(
            deduplicate_deliveries(deliveries, f"{work_dir}/checkpoint/seen", batch_id),
            batch_id,
        )

    return foreach_batch(stream, work_dir, process_batch)
