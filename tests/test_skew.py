"""Tests that skew handling distributes hot keys across tasks without changing results."""

import random
from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import HUGE_KEY, START, collect_sorted_rows, settings
from vitrine.operators import skew
from vitrine.operators.examples import with_folds
from vitrine.operators.published import attribute_purchases, deduplicate_decisions

NUM_ROWS = 30_000
SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which the first third of the rows share one hot key."""
    return spark.range(NUM_ROWS).selectExpr(
        f"if(id < {NUM_ROWS // 3}, {HUGE_KEY}, id % 999) AS key", "id"
    )


def _random_customer_id(rng: random.Random) -> int:
    return rng.choice([*range(20), *[HUGE_KEY] * 10])


def _random_timestamp(rng: random.Random):
    return START + timedelta(minutes=rng.randrange(80))


def test_only_the_hot_key_is_split(skewed):
    segment = skew.hot_key_segments(skewed, "key", "id").alias("segment")
    sizes = skewed.groupBy("key", segment).count().collect()
    assert {row.key for row in sizes if row.segment != skew.UNSPLIT_SEGMENT} == {
        HUGE_KEY
    }
    assert max(row["count"] for row in sizes) < NUM_ROWS / 15


def test_segments_are_equal_frequency_not_equal_width(spark):
    df = spark.range(NUM_ROWS).selectExpr(
        f"if(id % 100 = 0, {HUGE_KEY} + id, id) AS idx"
    )
    sizes = df.groupBy(skew.equal_frequency_segments(df, "idx", 8)).count().collect()
    assert len(sizes) == 8
    assert max(row["count"] for row in sizes) < NUM_ROWS / 5


def test_empty_table_has_one_segment_and_no_hot_keys(skewed):
    empty_df = skewed.filter("id < 0")
    assert skew.find_hot_keys(empty_df, "key") == []
    assert collect_sorted_rows(
        skewed.select(skew.equal_frequency_segments(empty_df, "id")).distinct()
    ) == [(0,)]


def test_salted_join_returns_all_rows_in_balanced_partitions(spark, skewed):
    right_df = (
        skewed.select("key").distinct().withColumn("copy", F.explode(F.lit([1, 2])))
    )
    with settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = skew.salted_join(
            skewed, right_df, ["key"], skew.find_hot_keys(skewed, "key"), "id"
        )
        rows = collect_sorted_rows(
            joined_df.withColumn("task", F.spark_partition_id()), "id", "copy", "task"
        )
    assert [row[:2] for row in rows] == [
        (n, copy) for n in range(NUM_ROWS) for copy in (1, 2)
    ]
    assert max(Counter(row[2] for row in rows).values()) < len(rows) / 8


def test_segmented_windows_match_unsegmented_windows(skewed):
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy("id")
    value = F.hash("id").cast("bigint")
    segmented_df = skewed.withColumn(
        "segment", skew.hot_key_segments(skewed, "key", "id")
    )
    summed_df = skew.with_running_sums(segmented_df, ["key"], ["id"], {"sum": value})
    actual_df = skew.with_preceding_max(summed_df, ["key"], ["id"], value, "max")
    expected_df = skewed.select(
        "id",
        F.sum(value).over(ordered_window),
        F.sum(value).over(key_window),
        F.max(value).over(ordered_window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    assert collect_sorted_rows(
        actual_df, "id", "sum", "sum_total", "max"
    ) == collect_sorted_rows(expected_df)


def test_folds_are_contiguous_and_stratified_by_label(spark):
    examples_df = spark.range(20).selectExpr(
        "id * id - 50 AS idx", "int(id % 3 = 0) AS label"
    )
    folds_df = with_folds(
        examples_df, skew.equal_frequency_segments(examples_df, "idx")
    )
    folds = [
        fold for _, _, fold in collect_sorted_rows(folds_df, "label", "idx", "fold")
    ]
    assert folds == [0] * 5 + [1] * 4 + [2] * 4 + [0] * 3 + [1] * 2 + [2] * 2


def test_purchases_are_attributed_to_latest_decision(spark):
    rng = random.Random(2)
    timestamps = sorted(_random_timestamp(rng) for _ in range(60))
    decision_rows = [
        (seq, _random_customer_id(rng), ts, 7, "t") for seq, ts in enumerate(timestamps)
    ]
    amounts = [None, Decimal("-1.25"), Decimal("3.10")]
    purchase_rows = [
        (_random_customer_id(rng), _random_timestamp(rng), rng.choice(amounts))
        for _ in range(400)
    ]
    amounts_by_seq = {seq: [] for seq in range(-1, len(decision_rows))}
    for customer_id, purchased_at, amount in purchase_rows:
        prior_seqs = [
            seq
            for seq, uuid, ts, *_ in decision_rows
            if uuid == customer_id and ts <= purchased_at
        ]
        amounts_by_seq[max(prior_seqs, default=-1)].append(amount or 0)
    decisions_df = spark.createDataFrame(
        decision_rows,
        "seq long, uuid long, arrived_at timestamp_ntz, value int, token string",
    )
    purchases_df = spark.createDataFrame(
        purchase_rows, "uuid long, purchased_at timestamp_ntz, amount decimal(10,2)"
    )
    segment = skew.hot_key_segments(purchases_df, "uuid", "purchased_at")
    actual_df = attribute_purchases(decisions_df, purchases_df, segment)
    expected = [
        (seq, len(payments), sum(payments))
        for seq, payments in amounts_by_seq.items()
        if seq >= 0
    ]
    assert collect_sorted_rows(actual_df, "seq", "n_purchases", "revenue") == expected


def test_deduplication_compares_previous_message_across_segments(spark):
    messages = [
        (0, 1, "a"),
        (60, 1, "a"),
        (61, 1, "b"),
        (120, 1, "a"),
        (181, 1, "a"),
        (182, 0, "a"),
    ]
    decisions_df = spark.createDataFrame(
        [
            (seq, 5, START + timedelta(seconds=seq), value, token)
            for seq, value, token in messages
        ],
        "seq long, uuid long, arrived_at timestamp_ntz, value int, token string",
    )
    deduplicated_df = deduplicate_decisions(
        decisions_df.withColumn("segment", F.expr("seq DIV 100"))
    )
    assert collect_sorted_rows(deduplicated_df, "seq") == [(0,), (61,), (181,), (182,)]
