"""Jobs that maintain the customer tables: profiles, category counts and decisions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vitrine.functions.stats import predicted_class
from vitrine.models.ensemble import TreeEnsemble
from vitrine.models.layouts import PairFeatures
from vitrine.models.scoring import margin
from vitrine.operators.profiles import (
    PROFILE_SCHEMA,
    filter_complete_profiles,
    get_latest_profiles,
    merge_profiles,
)
from vitrine.operators.purchases import countable
from vitrine.schemas import INPUT_TOPICS
from vitrine.sources.upsert_table import UpsertTable, merge_latest
from vitrine.streaming.intake import foreach_valid_batch
from vitrine.streaming.purchases import foreach_purchase_batch


def get_profile_table(spark: SparkSession, work_dir: str) -> UpsertTable:
    """Return the table of each customer's latest demographics and latest products."""
    return UpsertTable(
        spark, f"{work_dir}/profiles", PROFILE_SCHEMA, merge_profiles, bucket_by="uuid"
    )


def maintain_profiles(stream: DataFrame, work_dir: str) -> DataStreamWriter:
    """Upsert the raw stream of both topics into the profile table, regardless of arrival order."""
    table = get_profile_table(stream.sparkSession, work_dir)

    def upsert_profiles(messages: DataFrame, batch_id: int) -> None:
        table.upsert(get_latest_profiles(messages), batch_id)

    return foreach_valid_batch(stream, INPUT_TOPICS, work_dir, upsert_profiles)


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("uuid", "category").agg(
        F.sum("purchase_count").alias("purchase_count"),
        F.max("last_purchased_at").alias("last_purchased_at"),
    )


def get_category_count_table(spark: SparkSession, work_dir: str) -> UpsertTable:
    """Return the table of purchase counts and latest purchase times per customer and category."""
    schema = "uuid bigint, category string, purchase_count bigint, last_purchased_at timestamp_ntz"
    return UpsertTable(
        spark, f"{work_dir}/category_counts", schema, _merge_counts, bucket_by="uuid"
    )


def maintain_counts(deliveries: DataFrame, work_dir: str) -> DataStreamWriter:
    """Deduplicate a purchase stream and update the count table, regardless of arrival order."""
    table = get_category_count_table(deliveries.sparkSession, work_dir)

    def upsert_counts(purchases: DataFrame, batch_id: int) -> None:
        increments_df = purchases.selectExpr(
            "*", "1 AS purchase_count", "purchased_at AS last_purchased_at"
        )
        table.upsert(_merge_counts(increments_df), batch_id)

    return foreach_purchase_batch(
        countable(deliveries).drop("amount"), work_dir, upsert_counts
    )


def get_customer_decision_table(spark: SparkSession, work_dir: str) -> UpsertTable:
    """Return the table of each customer's latest decision, with scoring and change counts."""
    schema = "uuid bigint, value int, week_start date, scorings int, flips int"
    return UpsertTable(
        spark, f"{work_dir}/standing_decisions", schema, merge_latest("uuid"), "uuid"
    )


def rescore_week(
    messages: DataFrame, week: date, model: TreeEnsemble, work_dir: str
) -> None:
    """Upsert a week's valid messages into the profiles and rescore only the affected customers."""
    spark = messages.sparkSession
    batch_id = week.toordinal()
    profile_table = get_profile_table(spark, work_dir)
    decision_table = get_customer_decision_table(spark, work_dir)
    if decision_table.has_passed(batch_id):
        return
    changed_keys_df = profile_table.upsert(
        get_latest_profiles(messages), batch_id
    ).select("uuid")
    scored_df = filter_complete_profiles(
        profile_table.read(keys=changed_keys_df)
    ).select("uuid", predicted_class(margin(model, PairFeatures())).alias("new_value"))
    updates_df = scored_df.join(
        decision_table.read(before=batch_id, keys=changed_keys_df), "uuid", "left"
    ).selectExpr(
        "uuid",
        "new_value AS value",
        f"DATE '{week}' AS week_start",
        "coalesce(scorings, 0) + 1 AS scorings",
        "coalesce(flips + int(value != new_value), 0) AS flips",
    )
    decision_table.upsert(updates_df, batch_id)
