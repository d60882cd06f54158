"""Streaming jobs for live experiments: enrolling visitors and updating verdicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vitrine.operators.participants import enrol_visitors, get_experiment_purchases
from vitrine.operators.uplift import (
    squared_spend_increment,
    sum_spend_cents,
    compare_arms_from_totals,
    compute_verdicts,
)
from vitrine.schemas import DEMOGRAPHIC
from vitrine.sources.tables import read_saved_table, save_table
from vitrine.sources.upsert_table import UpsertTable, merge_sum
from vitrine.streaming.intake import foreach_valid_batch
from vitrine.streaming.purchases import foreach_purchase_batch
from vitrine.workspace import materialize, prefilter_by_keys

_PARTICIPANT_KEY = ["experiment_id", "uuid"]
_SPEND_SCHEMA = "experiment_id bigint, uuid bigint, arm string, cents bigint"
_TOTALS_SCHEMA = (
    "experiment_id bigint, arm string, n bigint, cents bigint, squares decimal(38,0)"
)
_VERDICT_SCHEMA = (
    "experiment_id bigint, n_control bigint, n_treatment bigint,"
    " uplift double, z double, success int"
)


def get_assignment_table(spark: SparkSession, work_dir: str) -> UpsertTable:
    """Return the insert-only table of each enrolled customer's arm per experiment."""
    schema = "experiment_id bigint, uuid bigint, arm string, enrolled_at timestamp_ntz"
    return UpsertTable(spark, f"{work_dir}/assignments", schema, lambda df: df, "uuid")


def enrol_visitor_stream(
    stream: DataFrame, experiments: DataFrame, work_dir: str
) -> DataStreamWriter:
    """Insert visitors from a raw demographic stream into the assignment table if not yet enrolled."""
    table = get_assignment_table(stream.sparkSession, work_dir)

    def enrol_batch(visits: DataFrame, batch_id: int) -> None:
        existing_df = table.read(before=batch_id, keys=visits.select("uuid"))
        new_df = enrol_visitors(visits, experiments).join(
            existing_df, _PARTICIPANT_KEY, "left_anti"
        )
        table.upsert(new_df, batch_id)

    return foreach_valid_batch(stream, [DEMOGRAPHIC], work_dir, enrol_batch)


def maintain_verdicts(
    deliveries: DataFrame,
    experiments: DataFrame,
    participants: DataFrame,
    work_dir: str,
) -> DataStreamWriter:
    """Aggregate a purchase stream into per-arm totals and refresh the ``verdicts`` table.

    Updating the variances requires prior spend, which each batch looks up only for its own buyers.
    """
    spark = deliveries.sparkSession
    spend_table = UpsertTable(
        spark,
        f"{work_dir}/spend",
        _SPEND_SCHEMA,
        merge_sum(*_PARTICIPANT_KEY, "arm"),
        "uuid",
    )
    sum_by_arm = merge_sum("experiment_id", "arm")
    totals_table = UpsertTable(
        spark, f"{work_dir}/totals", _TOTALS_SCHEMA, sum_by_arm, "experiment_id"
    )

    def refresh_verdicts(purchases: DataFrame, batch_id: int) -> None:
        if batch_id and purchases.isEmpty():
            return
        buyers_df = materialize(
            prefilter_by_keys(participants, purchases.select("uuid"))
        )
        attributed_df = get_experiment_purchases(buyers_df, purchases)
        batch_spend_df = spend_table.upsert(
            attributed_df.groupBy(*_PARTICIPANT_KEY, "arm").agg(sum_spend_cents()),
            batch_id,
        )
        snapshot_df = spend_table.read(
            before=batch_id, keys=batch_spend_df.select(_PARTICIPANT_KEY)
        )
        prior_spend_df = snapshot_df.selectExpr(*_PARTICIPANT_KEY, "cents AS earlier")
        increments_df = batch_spend_df.join(
            prior_spend_df, _PARTICIPANT_KEY, "left"
        ).select(
            "experiment_id",
            "arm",
            F.expr("0 AS n"),
            "cents",
            squared_spend_increment("coalesce(earlier, 0)"),
        )
        if batch_id == 0:
            enrolments_df = participants.selectExpr("experiment_id", "arm", "1 AS n")
            increments_df = increments_df.unionByName(
                enrolments_df, allowMissingColumns=True
            )
        totals_table.upsert(totals_table.merge(increments_df), batch_id)
        verdicts_df = compute_verdicts(
            experiments, compare_arms_from_totals(totals_table.read(), "experiment_id")
        )
        save_table(
            verdicts_df.filter("n_control + n_treatment > 0"), f"{work_dir}/verdicts"
        )

    valid_df = deliveries.filter("uuid IS NOT NULL AND amount IS NOT NULL").drop(
        "category"
    )
    return foreach_purchase_batch(valid_df, work_dir, refresh_verdicts)


def read_current_verdicts(spark: SparkSession, work_dir: str) -> DataFrame:
    """Read the latest verdicts written by ``maintain_verdicts``."""
    return read_saved_table(spark, f"{work_dir}/verdicts", _VERDICT_SCHEMA)
