"""Consume-once pairing of demographic and history messages.

A customer's messages are ordered by seq, demographic first on ties. Each one either pairs with a
waiting message of the other topic, consuming both, or waits and replaces any waiting message.

This needs no iteration. A message that cannot pair with its predecessor always waits, and starts a
sequence of alternating topics; it is the *opener*. Within a sequence, messages of the opener's topic
wait and the others complete a pair, so window functions only need the latest opener's topic.

Windows are partitioned by customer and segment (see ``operators.skew``) to spread a hot key, such
as a shared account, over many tasks. A message still waiting at the end of a segment is *carried*
over: it is copied to the start of the customer's next segment, which can then be paired
independently. Other customers use ``UNSPLIT_SEGMENT``: they have so few messages that, if split,
most would be the last in their segment.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.skew import (
    UNSPLIT_SEGMENT,
    hot_key_segments,
    is_frequent_key,
    with_running_sums,
)
from vitrine.schemas import DEMOGRAPHIC, DEMOGRAPHIC_FEATURES
from vitrine.workspace import get_shuffle_parallelism

PAIR_KEY = ("demographic_seq", "history_seq", "uuid")

_CONTENT_COLUMNS = (*DEMOGRAPHIC_FEATURES, "products")
_WAIT_OUTCOMES = ("paired", "replaced", "pending")

_SEGMENT_WINDOW = "PARTITION BY uuid, segment ORDER BY carried DESC, seq, topic"
_CROSS_SEGMENT_WINDOW = "PARTITION BY uuid ORDER BY segment"
_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"


def _is_expired_sql(start_time: str, end_time: str, max_wait: timedelta | None) -> str:
    if max_wait is None:
        return "false"
    return f"{end_time} - {start_time} > INTERVAL '{max_wait.total_seconds():f}' SECOND"


def _starts_sequence_sql(
    topic_col: str, time_col: str, window: str, max_wait: timedelta | None
) -> str:
    """Build SQL that is true if a message cannot pair with the previous row; null if none exists."""
    is_expired = _is_expired_sql(f"lag(arrived_at) OVER ({window})", time_col, max_wait)
    return f"(lag(topic) OVER ({window}) = {topic_col} OR {is_expired})"


def _with_sequence_start(
    messages: DataFrame, max_wait: timedelta | None, lead_cols: list[str]
) -> DataFrame:
    """Add columns for the segment's first message, the latest opener after it, and the next row."""
    return messages.selectExpr(
        "*",
        f"first(topic) OVER ({_SEGMENT_WINDOW} {_CUMULATIVE_FRAME}) AS first_topic",
        f"first(arrived_at) OVER ({_SEGMENT_WINDOW} {_CUMULATIVE_FRAME}) AS first_arrived_at",
        f"if({_starts_sequence_sql('topic', 'arrived_at', _SEGMENT_WINDOW, max_wait)}, topic, NULL) AS opening",
        *(
            f"lead({name}) OVER ({_SEGMENT_WINDOW}) AS next_{name}"
            for name in lead_cols
        ),
    ).selectExpr(
        "*",
        f"last(opening, true) OVER ({_SEGMENT_WINDOW} {_CUMULATIVE_FRAME}) AS opener",
    )


def _get_pending_at_segment_end(
    messages: DataFrame, max_wait: timedelta | None
) -> DataFrame:
    """Return messages pending at the end of a split customer's segments, with ``next_segment``."""
    first_starts_sequence = _starts_sequence_sql(
        "first_topic", "first_arrived_at", _CROSS_SEGMENT_WINDOW, max_wait
    )
    opening_topic = (
        f"coalesce(opener, if({first_starts_sequence} IS NOT false, first_topic, NULL))"
    )
    # Filtering before the windows would parse and shuffle the messages a second time.
    flagged = messages.withColumn("is_split", F.col("segment") != UNSPLIT_SEGMENT)
    return (
        _with_sequence_start(flagged, max_wait, ["topic"])
        .filter("is_split AND next_topic IS NULL")
        .selectExpr(*messages.columns, f"{opening_topic} AS opening")
        .selectExpr(
            *messages.columns,
            f"last(opening, true) OVER ({_CROSS_SEGMENT_WINDOW} {_CUMULATIVE_FRAME}) AS opener",
            f"lead(segment) OVER ({_CROSS_SEGMENT_WINDOW}) AS next_segment",
        )
        .filter("topic = opener")
        .drop("opener", "carried")
    )


def resolve_segment_waits(
    messages: DataFrame, max_wait: timedelta | None = None
) -> DataFrame:
    """Resolve the waits that end within segments already starting with their ``carried`` message.

    Each row holds the message that waited, its ``outcome`` ('paired', 'replaced' or 'expired'),
    and the customer's next message in ``next_...`` columns. No segment follows ``UNSPLIT_SEGMENT``,
    so a message still waiting at its end is also returned, as 'pending'.
    """
    lead_cols = [
        "topic",
        "seq",
        "arrived_at",
        *(c for c in _CONTENT_COLUMNS if c in messages.columns),
    ]
    outcome = f"""CASE
        WHEN next_topic IS NULL THEN 'pending'
        WHEN {_is_expired_sql("arrived_at", "next_arrived_at", max_wait)} THEN 'expired'
        WHEN next_topic = topic THEN 'replaced'
        ELSE 'paired'
    END AS outcome"""
    return (
        _with_sequence_start(messages, max_wait, lead_cols)
        .filter(f"next_topic IS NOT NULL OR segment = {UNSPLIT_SEGMENT}")
        .filter("topic = coalesce(opener, first_topic)")
        .selectExpr(
            "* EXCEPT (carried, first_topic, first_arrived_at, opening, opener)",
            outcome,
        )
    )


def compute_wait_outcomes(
    messages: DataFrame, max_wait: timedelta | None = None, split: Column | None = None
) -> DataFrame:
    """Return one row per message that waited, as in ``resolve_segment_waits`` or as 'pending'.

    ``messages`` must be valid and have a ``segment`` that is non-decreasing in seq. With
    ``max_wait``, a message expires if the customer's next one arrives after that timeout. Messages
    are shuffled once: both passes reuse that shuffle, and carried copies are co-partitioned.

    ``split`` is a predicate on uuid that selects the customers who keep their segments, by default
    the frequent keys. All others are assigned ``UNSPLIT_SEGMENT`` and need no carry-over.
    """
    if split is None:
        split = is_frequent_key(messages, "uuid", "seq")
    segmented = messages.withColumn(
        "segment", F.when(split, F.col("segment")).otherwise(UNSPLIT_SEGMENT)
    )
    partitioning = (get_shuffle_parallelism(messages.sparkSession), "uuid", "segment")
    partitioned = segmented.repartition(*partitioning).selectExpr(
        "*", "false AS carried"
    )
    pending_at_end = _get_pending_at_segment_end(partitioned, max_wait)
    carryover = pending_at_end.filter("next_segment IS NOT NULL").selectExpr(
        "* EXCEPT (segment, next_segment)", "next_segment AS segment", "true AS carried"
    )
    pending = pending_at_end.filter("next_segment IS NULL").selectExpr(
        "* EXCEPT (next_segment)", "'pending' AS outcome"
    )
    resolved = resolve_segment_waits(
        partitioned.unionByName(carryover.repartition(*partitioning)), max_wait
    )
    return resolved.unionByName(pending, allowMissingColumns=True)


def get_completed_pairs(waits: DataFrame) -> DataFrame:
    """Return one row per completed pair, with the content of both messages."""
    return waits.filter("outcome = 'paired'").selectExpr(
        f"if(topic = '{DEMOGRAPHIC}', seq, next_seq) AS demographic_seq",
        f"if(topic = '{DEMOGRAPHIC}', next_seq, seq) AS history_seq",
        "uuid",
        "arrived_at AS opened_at",
        "next_arrived_at AS completed_at",
        "next_topic AS completed_by",
        "bigint(floor(cast(next_arrived_at - arrived_at AS decimal(18, 6)) * 1000)) AS wait_ms",
        *(
            f"coalesce({c}, next_{c}) AS {c}"
            for c in _CONTENT_COLUMNS
            if c in waits.columns
        ),
    )


def with_pair_number(pairs: DataFrame) -> DataFrame:
    """Add ``pair_no`` to materialized pairs: a 1-based index per customer in completion order."""
    segmented = pairs.withColumn(
        "segment", hot_key_segments(pairs, "uuid", "demographic_seq")
    )
    numbered = with_running_sums(
        segmented, ["uuid"], ["demographic_seq"], {"pair_no": F.lit(1)}
    )
    return numbered.select(*pairs.columns, "pair_no")


def get_pending_messages(waits: DataFrame) -> DataFrame:
    """Return each customer's pending message and the number replaced since their last pair."""

    def aggregate_since_last_pair(
        df: DataFrame, keys: list[str], order_col: str
    ) -> DataFrame:
        last_pair = (
            f"max(if(paired, {order_col}, NULL)) OVER (PARTITION BY {', '.join(keys)})"
        )
        return (
            df.selectExpr("*", f"coalesce({order_col} >= {last_pair}, true) AS recent")
            .filter("recent")
            .groupBy(*keys)
            .agg(
                F.max("paired").alias("paired"),
                F.sum("replaced").alias("replaced"),
                F.max("pending").alias("pending"),
            )
        )

    flagged = waits.selectExpr(
        "uuid",
        "segment",
        "(seq, topic) AS message",
        "outcome = 'paired' AS paired",
        "int(outcome = 'replaced') AS replaced",
        "if(outcome = 'pending', (seq, topic), NULL) AS pending",
    )
    per_segment = aggregate_since_last_pair(flagged, ["uuid", "segment"], "message")
    per_customer = aggregate_since_last_pair(per_segment, ["uuid"], "segment")
    return per_customer.filter("pending IS NOT NULL").select(
        "uuid", "pending.*", "replaced"
    )


def compute_daily_message_counts(log: DataFrame, waits: DataFrame) -> DataFrame:
    """Count received messages, their outcomes and the end-of-day backlog per topic and day."""
    count_deltas = waits.selectExpr("""stack(4,
            topic, arrived_at, outcome, 1,
            next_topic, next_arrived_at, if(outcome = 'paired', outcome, NULL), 1,
            topic, arrived_at, 'backlog', 1,
            topic, next_arrived_at, 'backlog', -1
        ) AS (topic, arrived_at, account, amount)""")
    received = log.selectExpr(
        "topic", "arrived_at", "'received' AS account", "1 AS amount"
    )
    daily_counts = (
        count_deltas.unionByName(received)
        .filter("arrived_at IS NOT NULL AND account IS NOT NULL")
        .groupBy("topic", F.to_date("arrived_at").alias("arrived_on"))
        .pivot("account", ["received", *_WAIT_OUTCOMES, "backlog"])
        .sum("amount")
        .fillna(0)
    )
    backlog = F.sum("backlog").over(Window.partitionBy("topic").orderBy("arrived_on"))
    invalid_count = F.expr("received - paired - replaced - pending").alias("invalid")
    return daily_counts.select(
        "topic",
        "arrived_on",
        "received",
        invalid_count,
        *_WAIT_OUTCOMES,
        backlog.alias("backlog"),
    ).filter("received > 0")


def compute_wait_quantiles(pairs: DataFrame) -> DataFrame:
    """Compute the pair count and wait time quantiles and maximum per completing topic."""
    wait_stats = pairs.groupBy("completed_by").agg(
        F.count("*").alias("pairs"),
        F.approx_percentile("wait_ms", [0.5, 0.9, 0.99], 10_000).alias("q"),
        F.max("wait_ms").alias("max_ms"),
    )
    return wait_stats.selectExpr(
        "completed_by",
        "pairs",
        "q[0] AS p50_ms",
        "q[1] AS p90_ms",
        "q[2] AS p99_ms",
        "max_ms",
    )


def find_heavy_hitters(messages: DataFrame, share: float) -> DataFrame:
    """Find the customers who send at least ``share`` of a topic's messages, with exact counts."""
    counts = messages.groupBy("topic", "uuid").agg(F.count("*").alias("messages"))
    topic_totals = counts.groupBy("topic").agg(F.sum("messages").alias("total"))
    with_total = counts.join(F.broadcast(topic_totals), "topic")
    return with_total.filter(F.col("messages") >= share * F.col("total"))
