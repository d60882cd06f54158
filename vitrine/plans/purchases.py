"""Jobs that build histories and features from the raw purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.models.scoring import score
from vitrine.operators import purchases
from vitrine.operators.messages import serialize_message, with_product_totals
from vitrine.operators.skew import hot_key_segments
from vitrine.plans.inputs import (
    create_purchase_replay,
    load_stored_model,
    read_valid_messages,
)
from vitrine.schemas import DEMOGRAPHIC, DEMOGRAPHIC_FEATURES, HISTORY
from vitrine.sources.tables import read_table
from vitrine.streaming.customers import get_category_count_table, maintain_counts
from vitrine.workspace import resolve_output_dir, materialize, estimate_partition_count


def _read_distinct_purchases(
    spark: SparkSession, data_dir: str, *columns: str, tasks: int | None = None
) -> DataFrame:
    valid_purchases = purchases.countable(read_table(spark, data_dir, "purchases"))
    if tasks:
        valid_purchases = valid_purchases.repartition(tasks, "purchase_id")
    return purchases.distinct_purchases(valid_purchases, "uuid", "category", *columns)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases by customer and category, ignoring product returns.

    Redelivered purchases are deduplicated, and category names are compared exactly.
    """
    return purchases.count_categories(_read_distinct_purchases(spark, data_dir))


def category_counts_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the category counts from the purchase stream, across job restarts.

    Returns the rows of ``category_counts``, each with its latest purchase timestamp.
    """
    work_dir = resolve_output_dir(spark, output_dir)
    replay, stream = create_purchase_replay(spark, data_dir, work_dir)
    replay.run(maintain_counts(stream, work_dir))
    return get_category_count_table(spark, work_dir).read()


def publish_histories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one history message per customer as JSON lines, and return the messages.

    A message maps each category that the customer bought to its count in ``category_counts``.
    """
    histories = purchases.to_histories(category_counts(spark, data_dir))
    with_totals = with_product_totals(
        histories.withColumn("message", serialize_message(HISTORY))
    )
    messages = materialize(with_totals)
    writer = messages.select("message").write.mode("overwrite")
    writer.text(f"{resolve_output_dir(spark, output_dir)}/histories")
    return messages.select("uuid", "n_categories", "n_purchases", "message")


def export_feature_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write training features from demographics and purchases as CSV files, and read them back.

    Returns one row per customer with a valid demographic message. Categories without purchases
    are filled with 0.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/features"
    demographics = read_valid_messages(spark, data_dir, DEMOGRAPHIC)
    num_partitions = estimate_partition_count(read_table(spark, data_dir, "purchases"))
    deduped_purchases = _read_distinct_purchases(spark, data_dir, tasks=num_partitions)
    features = purchases.wide_features(
        demographics, deduped_purchases, tasks=num_partitions
    )
    features.write.csv(path, mode="overwrite", header=True)
    return spark.read.csv(path, features.schema, header=True)


def score_at_visit(
    spark: SparkSession, data_dir: str, model_name: str = "champion"
) -> DataFrame:
    """Score each visit on point-in-time features, to avoid data leakage in backtests.

    A visit is a valid demographic message, and only purchases loaded by its arrival are used.
    Returns one row per visit, with its purchase totals, margin and decision.
    """
    visits = materialize(
        read_valid_messages(spark, data_dir, DEMOGRAPHIC).drop("topic")
    )
    load_times = read_table(spark, data_dir, "purchases").select("uuid", "loaded_at")
    events = load_times.union(visits.select("uuid", "arrived_at"))
    segment = hot_key_segments(events, "uuid", "loaded_at")
    num_partitions = estimate_partition_count(events)
    deduped_purchases = _read_distinct_purchases(
        spark, data_dir, "loaded_at", tasks=num_partitions
    )
    counts_at_visit = purchases.known_at_visit(
        visits, deduped_purchases, segment, tasks=num_partitions
    )
    with_features = counts_at_visit.withColumn(
        "features", F.concat(F.array(*DEMOGRAPHIC_FEATURES), "counts")
    )
    return score(
        with_features, load_stored_model(spark, data_dir, model_name)
    ).selectExpr(
        "seq", "uuid", "n_purchases", "n_categories", "margin", "prediction AS value"
    )
