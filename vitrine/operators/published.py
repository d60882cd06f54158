"""Reports on published decisions. The inputs are valid prediction messages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.skew import with_preceding_max

# After a failure, a publisher resends all messages since its last checkpoint.
RESEND_WINDOW = timedelta(seconds=60)

# HyperLogLog sketches with 2^14 registers have a relative standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def deduplicate_decisions(
    decisions: DataFrame, resend_window: timedelta = RESEND_WINDOW
) -> DataFrame:
    """Drop consecutive duplicates per customer and token that arrive within ``resend_window``.

    ``decisions`` must have a ``segment`` that is non-decreasing in seq.
    """
    message = F.struct("seq", "arrived_at", "value")
    with_previous = with_preceding_max(
        decisions, ["uuid", "token"], ["seq"], message, "previous"
    )
    is_within_window = F.expr("arrived_at - previous.arrived_at") <= F.lit(
        resend_window
    )
    return with_previous.filter(
        ~(F.expr("value <=> previous.value") & is_within_window)
    ).drop("previous")


def merge_latest(decisions: DataFrame) -> DataFrame:
    """Merge rows of (token, uuid, value, first_seq, last_seq) into the latest decision per key."""
    return decisions.groupBy("token", "uuid").agg(
        F.max_by("value", "last_seq").alias("value"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
    )


def count_by_hour(decisions: DataFrame) -> DataFrame:
    """Count all decisions and 'show' decisions per token and clock hour."""
    hour_start = (
        "make_timestamp_ntz(year(at), month(at), day(at), hour(at), 0, 0) AS hour_start"
    )
    grouped = decisions.withColumnRenamed("arrived_at", "at").groupBy(
        "token", F.expr(hour_start)
    )
    return grouped.agg(
        F.count("*").alias("decisions"), F.expr("count_if(value = 1) AS shown")
    )


def count_correct_by_day(decisions: DataFrame, labels: DataFrame) -> DataFrame:
    """Count total, labelled and correct decisions per token and day."""
    day = F.to_date("arrived_at").alias("arrived_on")
    counts = decisions.groupBy(
        "token", day, F.col("uuid").alias("idx"), "value"
    ).count()
    return (
        counts.join(labels, "idx", "left")
        .groupBy("token", "arrived_on")
        .agg(
            F.sum("count").alias("decisions"),
            F.expr("sum(if(label IS NULL, 0, count)) AS labelled"),
            F.expr("sum(if(label = value, count, 0)) AS correct"),
        )
    )


def estimate_reach(decisions: DataFrame) -> DataFrame:
    """Count 'show' decisions and estimate daily and rolling 7-day reach per token and day.

    One HyperLogLog sketch of customers is built per day; weekly reach unions seven small sketches.
    """
    daily_sketches = (
        decisions.filter("value = 1")
        .groupBy("token", F.to_date("arrived_at").alias("day"))
        .agg(
            F.count("*").alias("shows"),
            F.hll_sketch_agg("uuid", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    return (
        daily_sketches.selectExpr("*", "explode(sequence(day, day + 6)) AS arrived_on")
        .groupBy("token", "arrived_on")
        .agg(
            F.expr("max(if(day = arrived_on, shows, NULL)) AS shows"),
            F.expr(
                "max(if(day = arrived_on, hll_sketch_estimate(sketch), NULL)) AS reach_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reach_week"),
        )
        .filter("shows IS NOT NULL")
    )


def attribute_purchases(
    decisions: DataFrame, purchases: DataFrame, segment: Column
) -> DataFrame:
    """Attribute each purchase to its customer's latest decision with an as-of join, then aggregate.

    ``segment`` splits hot keys into ``purchased_at`` ranges. Their rows are read twice.
    """
    decision_events = decisions.selectExpr(
        "uuid", "arrived_at AS purchased_at", "seq", "value", "token"
    )
    purchase_events = purchases.select("uuid", "purchased_at", "amount")
    events = decision_events.unionByName(
        purchase_events, allowMissingColumns=True
    ).withColumns({"segment": segment, "is_purchase": F.isnull("seq")})
    with_latest_decision = with_preceding_max(
        events, ["uuid"], ["purchased_at", "is_purchase"], F.col("seq"), "in_force"
    )
    return (
        with_latest_decision.withColumn("seq", F.coalesce("seq", "in_force"))
        .filter("seq IS NOT NULL")
        .groupBy("seq", "uuid")
        .agg(
            F.max("value").alias("value"),
            F.max("token").alias("token"),
            F.count_if("is_purchase").alias("n_purchases"),
            F.expr("coalesce(sum(amount), 0) AS revenue"),
        )
    )


def aggregate_spend_by_decision(
    outcomes: DataFrame, decisions: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Aggregate participants and spend by arm and first decision ('show', 'hide' or 'none')."""
    first_decisions = (
        decisions.join(experiments, "token")
        .filter("arrived_at < ends_at")
        .groupBy("experiment_id", "uuid")
        .agg(F.expr("if(min_by(value, seq) = 1, 'show', 'hide') AS decision"))
    )
    return (
        outcomes.join(first_decisions, ["experiment_id", "uuid"], "left")
        .fillna("none", "decision")
        .groupBy("experiment_id", "arm", "decision")
        .agg(
            F.count("*").alias("participants"),
            F.sum("spend").cast("decimal(20,2)").alias("total_spend"),
            F.expr("double(sum(spend)) / count(*) AS mean_spend"),
        )
    )
