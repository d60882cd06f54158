"""Jobs that monitor the raw stream of published decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vitrine.functions.clock import timestamp_ntz_lit
from vitrine.operators.messages import message_schema
from vitrine.operators.published import (
    RESEND_WINDOW,
    count_correct_by_day,
    count_by_hour,
    deduplicate_decisions,
    merge_latest,
)
from vitrine.operators.skew import hot_key_segments
from vitrine.schemas import PREDICTION
from vitrine.sources.tables import append_batch, read_batch
from vitrine.sources.upsert_table import UpsertTable, merge_sum
from vitrine.streaming.intake import foreach_valid_batch
from vitrine.workspace import prefilter_by_keys


def get_decision_lookup_table(spark: SparkSession, work_dir: str) -> UpsertTable:
    """Return the lookup table of the latest decision per token and customer."""
    schema = "token string, uuid bigint, value int, first_seq bigint, last_seq bigint"
    return UpsertTable(
        spark, f"{work_dir}/lookup", schema, merge_latest, bucket_by="uuid"
    )


def maintain_lookup(stream: DataFrame, work_dir: str) -> DataStreamWriter:
    """Upsert decisions into the lookup table, regardless of arrival order."""
    table = get_decision_lookup_table(stream.sparkSession, work_dir)

    def upsert_decisions(decisions: DataFrame, batch_id: int) -> None:
        updates_df = decisions.selectExpr("*", "seq AS first_seq", "seq AS last_seq")
        table.upsert(merge_latest(updates_df), batch_id)

    return foreach_valid_batch(stream, [PREDICTION], work_dir, upsert_decisions)


def deduplicate_decision_stream(stream: DataFrame, work_dir: str) -> DataStreamWriter:
    """Drop resent decisions and append the rest to the ``kept`` table.

    The only state carried between batches is the last minute of decisions, stored in ``tail``.
    """
    spark = stream.sparkSession
    state_path = f"{work_dir}/tail"

    def deduplicate_batch(decisions: DataFrame, batch_id: int) -> None:
        previous_df = read_batch(
            spark, state_path, message_schema(PREDICTION), batch_id - 1
        )
        incoming_df = decisions.withColumn("is_new", F.lit(True))
        recent_df = incoming_df.unionByName(previous_df, allowMissingColumns=True)
        segmented_df = recent_df.withColumn(
            "segment", hot_key_segments(decisions, "uuid", "seq")
        )
        deduplicated_df = (
            deduplicate_decisions(segmented_df)
            .filter("is_new")
            .select(decisions.columns)
        )
        append_batch(deduplicated_df, f"{work_dir}/kept", batch_id)
        if max_arrived_at := decisions.agg(F.max("arrived_at")).first()[0]:
            recent_df = recent_df.filter(
                F.col("arrived_at") >= timestamp_ntz_lit(max_arrived_at - RESEND_WINDOW)
            )
        append_batch(recent_df.drop("is_new"), state_path, batch_id)

    return foreach_valid_batch(stream, [PREDICTION], work_dir, deduplicate_batch)


def get_hourly_count_table(spark: SparkSession, work_dir: str) -> UpsertTable:
    """Return the table of decision and show counts per token and clock hour."""
    schema = "token string, hour_start timestamp_ntz, decisions bigint, shown bigint"
    merge = merge_sum("token", "hour_start")
    return UpsertTable(
        spark, f"{work_dir}/hourly", schema, merge, bucket_by="hour_start"
    )


def maintain_show_rates(stream: DataFrame, work_dir: str) -> DataStreamWriter:
    """Aggregate decisions into the hourly table. Late and out-of-order data is always counted."""
    table = get_hourly_count_table(stream.sparkSession, work_dir)

    def upsert_counts(decisions: DataFrame, batch_id: int) -> None:
        table.upsert(count_by_hour(decisions), batch_id)

    return foreach_valid_batch(stream, [PREDICTION], work_dir, upsert_counts)


def get_accuracy_table(spark: SparkSession, work_dir: str) -> UpsertTable:
    """Return the table of total, labelled and correct decision counts per token and day."""
    schema = "token string, arrived_on date, decisions bigint, labelled bigint, correct bigint"
    merge = merge_sum("token", "arrived_on")
    return UpsertTable(
        spark, f"{work_dir}/daily_accuracy", schema, merge, bucket_by="arrived_on"
    )


def maintain_accuracy(
    stream: DataFrame, labels: DataFrame, work_dir: str
) -> DataStreamWriter:
    """Update daily decision accuracy using one label per customer, regardless of arrival order."""
    table = get_accuracy_table(stream.sparkSession, work_dir)

    def upsert_accuracy(decisions: DataFrame, batch_id: int) -> None:
        batch_labels_df = prefilter_by_keys(labels, decisions.selectExpr("uuid AS idx"))
        table.upsert(count_correct_by_day(decisions, batch_labels_df), batch_id)

    return foreach_valid_batch(stream, [PREDICTION], work_dir, upsert_accuracy)
