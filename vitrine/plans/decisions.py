"""Jobs that publish decisions to the experiment service and monitor the published decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.models.scoring import score
from vitrine.operators import published
from vitrine.operators.examples import get_valid_labels
from vitrine.operators.messages import (
    coerce_decisions,
    message_schema,
    serialize_message,
)
from vitrine.operators.purchases import payments
from vitrine.operators.skew import hot_key_segments
from vitrine.plans.inputs import (
    load_customer_vectors,
    load_participant_outcomes,
    load_participants,
    create_log_replay,
    load_stored_model,
    read_valid_messages,
)
from vitrine.schemas import PREDICTION
from vitrine.sources.tables import (
    read_batches,
    read_log,
    read_table,
    save_text_files,
    repartition_if_small,
)
from vitrine.streaming import monitoring
from vitrine.workspace import resolve_output_dir, materialize


def write_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "champion",
) -> DataFrame:
    """Write a decision for each treatment-arm customer as JSON Lines with the experiment's token.

    Returns the written messages, one per experiment and treatment-arm participant with features.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/predictions"
    treatment_df = load_participants(spark, data_dir).filter("arm = 'treatment'")
    vectors_df = load_customer_vectors(spark, data_dir).withColumnRenamed("idx", "uuid")
    # Force a sort-merge join: Spark estimates an array's size as a single element, so it would
    # otherwise broadcast millions of vectors.
    features_df = treatment_df.join(vectors_df.hint("merge"), "uuid")
    scored_df = score(features_df, load_stored_model(spark, data_dir, model_name))
    message_col = serialize_message(PREDICTION).alias("message")
    messages_df = scored_df.withColumnRenamed("prediction", "value").select(
        "experiment_id", message_col
    )
    written_df = save_text_files(messages_df, path, by="experiment_id")
    uuid_expr = "from_json(message, 'uuid bigint').uuid AS uuid"
    return written_df.selectExpr("experiment_id", uuid_expr, "message")


def coerce_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each published decision to an integer, defaulting to 0 if coercion fails.

    Returns one row per JSON object with a valid uuid. ``defaulted`` flags the failed coercions.
    """
    return coerce_decisions(
        repartition_if_small(read_log(spark, data_dir, PREDICTION), "seq")
    )


def drop_resent_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the prediction stream, which is published with at-least-once delivery.

    A message is a duplicate if it has the same value as the previous message for its customer and
    token, and arrives at most a minute later. Returns all other valid messages.
    """
    work_dir = resolve_output_dir(spark, output_dir)
    replay, stream_df = create_log_replay(spark, data_dir, work_dir, PREDICTION)
    replay.run(monitoring.deduplicate_decision_stream(stream_df, work_dir))
    deduplicated_df = read_batches(
        spark, f"{work_dir}/kept", message_schema(PREDICTION)
    )
    return deduplicated_df.select("seq", "uuid", "value", "token")


def latest_decisions_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest decision per customer and token into the website's lookup table.

    Keeps the message with the highest seq, regardless of arrival order.
    """
    work_dir = resolve_output_dir(spark, output_dir)
    replay, stream_df = create_log_replay(spark, data_dir, work_dir, PREDICTION)
    replay.run(monitoring.maintain_lookup(stream_df, work_dir))
    return monitoring.get_decision_lookup_table(spark, work_dir).read()


def show_rate_hourly_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor each deployment's hourly decision count and show rate.

    Returns one row per token and clock hour. Only a value of exactly 1 counts as shown.
    """
    work_dir = resolve_output_dir(spark, output_dir)
    replay, stream_df = create_log_replay(spark, data_dir, work_dir, PREDICTION)
    replay.run(monitoring.maintain_show_rates(stream_df, work_dir))
    hourly_counts_df = monitoring.get_hourly_count_table(spark, work_dir).read()
    return hourly_counts_df.selectExpr("*", "shown / decisions AS show_rate")


def live_accuracy_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the daily accuracy of the prediction stream against the known labels.

    Returns one row per token and day. Accuracy is null for days with no labelled decisions.
    """
    work_dir = resolve_output_dir(spark, output_dir)
    replay, stream_df = create_log_replay(spark, data_dir, work_dir, PREDICTION)
    labels_df = materialize(
        get_valid_labels(read_table(spark, data_dir, "session_labels"))
    )
    replay.run(monitoring.maintain_accuracy(stream_df, labels_df, work_dir))
    daily_counts_df = monitoring.get_accuracy_table(spark, work_dir).read()
    return daily_counts_df.withColumn("accuracy", F.try_divide("correct", "labelled"))


def daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and rolling 7-day count of distinct customers shown the category.

    Returns one row per token and day with a show decision. The estimates are typically within 1%.
    """
    return published.estimate_reach(read_valid_messages(spark, data_dir, PREDICTION))


def spend_by_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join decisions to experiments on token, and aggregate participants and spend by decision.

    Uses each participant's first decision. Returns one row per experiment, arm and decision.
    """
    return published.aggregate_spend_by_decision(
        load_participant_outcomes(spark, data_dir),
        read_valid_messages(spark, data_dir, PREDICTION),
        read_table(spark, data_dir, "experiments"),
    )


def decision_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the customer's active decision at the time of purchase.

    A decision is active until the customer's next one. Returns one row per valid decision, with
    its outcome.
    """
    decisions_df = materialize(read_valid_messages(spark, data_dir, PREDICTION))
    purchases_df = read_table(spark, data_dir, "purchases")
    events_df = purchases_df.select("uuid", "purchased_at").union(
        decisions_df.select("uuid", "arrived_at")
    )
    segment = hot_key_segments(events_df, "uuid", "purchased_at")
    return published.attribute_purchases(decisions_df, payments(purchases_df), segment)
