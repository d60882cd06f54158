"""Incremental pairing for micro-batches and scheduled runs, with pending messages in a state table.

Each increment reads its customers' pending messages, orders them before the new ones, and resolves
outcomes with the window functions in ``operators.pairing``. It then upserts a row for each message
that entered or left the pending state. Payloads are parsed once and all processing stays in the
JVM. Unlike with a stateful function, which receives all rows for a key in one call, a hot key such
as a shared account stays distributed across all tasks.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vitrine.functions.clock import timestamp_ntz_lit
from vitrine.operators.messages import message_schema
from vitrine.operators.pairing import get_completed_pairs, compute_wait_outcomes
from vitrine.operators.skew import equal_frequency_segments
from vitrine.schemas import INPUT_TOPICS
from vitrine.sources.tables import append_batch
from vitrine.sources.upsert_table import UpsertTable, merge_latest
from vitrine.streaming.intake import BatchHandler, foreach_valid_batch
from vitrine.workspace import materialize

WAIT_OUTCOME_SCHEMA = (
    "topic string, seq bigint, uuid bigint, outcome string, partner_seq bigint"
)


def get_pending_table(
    spark: SparkSession, work_dir: str, seq_type: str = "bigint"
) -> UpsertTable:
    """Return the table of each customer's pending message. Upserting ``waiting`` false deletes it."""
    schema = f"{message_schema(*INPUT_TOPICS, seq_type=seq_type)}, waiting boolean"

    def merge(df: DataFrame) -> DataFrame:
        return merge_latest("uuid", "topic", "seq")(df).filter("waiting")

    return UpsertTable(spark, f"{work_dir}/waiting", schema, merge, bucket_by="uuid")


def pair_increment(
    messages: DataFrame,
    segment: Column,
    pending_table: UpsertTable,
    batch_id: int,
    max_wait: timedelta | None = None,
) -> DataFrame:
    """Pair the next batch of valid, materialized messages and return the resolved wait outcomes.

    ``segment`` splits the messages into seq ranges. Retrying an increment returns the same outcomes
    and leaves the table unchanged. With ``max_wait``, any message advances the expiry cutoff for
    all customers, so the whole table is read; expiry keeps it small.
    """
    keys_df = messages.select("uuid") if max_wait is None else None
    pending_df = pending_table.read(before=batch_id, keys=keys_df).withColumn(
        "segment", F.lit(-1)
    )
    incoming_df = messages.withColumns({"waiting": F.lit(False), "segment": segment})
    # Use segments for every customer so that a pending message sorts first regardless of its seq.
    outcomes_df = compute_wait_outcomes(
        incoming_df.unionByName(pending_df), max_wait, split=F.lit(True)
    )
    if max_wait is not None and (
        max_arrived_at := messages.agg(F.max("arrived_at")).first()[0]
    ):
        is_expired = (F.col("outcome") == "pending") & (
            F.col("arrived_at") < timestamp_ntz_lit(max_arrived_at - max_wait)
        )
        outcomes_df = outcomes_df.withColumn(
            "outcome", F.when(is_expired, "expired").otherwise(F.col("outcome"))
        )
    outcomes_df = materialize(outcomes_df)
    changed_df = outcomes_df.filter("waiting != (outcome = 'pending')")
    pending_table.upsert(
        changed_df.selectExpr(*messages.columns, "NOT waiting AS waiting"), batch_id
    )
    return outcomes_df.filter("outcome != 'pending'")


def _foreach_increment(
    stream: DataFrame,
    work_dir: str,
    handler: BatchHandler,
    strict: bool,
    max_wait: timedelta | None,
) -> DataStreamWriter:
    """Build a pairing job. Its state is tied to the source offsets, so is stored in the checkpoint."""
    seq_type = dict(stream.dtypes)["seq"]
    pending_table = get_pending_table(
        stream.sparkSession, f"{work_dir}/checkpoint", seq_type
    )
    # A broker's seq is not numeric, but it sorts by timestamp first.
    order_col = "seq" if seq_type == "bigint" else "arrived_at"

    def pair_batch(messages: DataFrame, batch_id: int) -> None:
        segment = equal_frequency_segments(messages, order_col)
        handler(
            pair_increment(messages, segment, pending_table, batch_id, max_wait),
            batch_id,
        )

    return foreach_valid_batch(stream, INPUT_TOPICS, work_dir, pair_batch, strict)


def foreach_paired_batch(
    stream: DataFrame, work_dir: str, handler: BatchHandler, strict: bool = False
) -> DataStreamWriter:
    """Build a job that pairs both topics and passes each batch's completed pairs to ``handler``."""

    def emit_pairs(resolved_df: DataFrame, batch_id: int) -> None:
        handler(get_completed_pairs(resolved_df), batch_id)

    return _foreach_increment(stream, work_dir, emit_pairs, strict, max_wait=None)


def pair_with_expiry(
    stream: DataFrame, work_dir: str, max_wait: timedelta
) -> DataStreamWriter:
    """Pair both topics and append paired and expired wait outcomes to the ``outcomes`` table."""

    def write_outcomes(resolved_df: DataFrame, batch_id: int) -> None:
        partner_seq_expr = "if(outcome = 'paired', next_seq, NULL) AS partner_seq"
        paired_or_expired_df = resolved_df.filter("outcome != 'replaced'")
        outcomes_df = paired_or_expired_df.selectExpr(
            "topic", "seq", "uuid", "outcome", partner_seq_expr
        )
        append_batch(outcomes_df, f"{work_dir}/outcomes", batch_id)

    return _foreach_increment(
        stream, work_dir, write_outcomes, strict=False, max_wait=max_wait
    )
