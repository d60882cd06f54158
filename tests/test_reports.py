"""Tests of report metrics against hand-computed cases and of estimates against exact counts."""

import json
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.pairing_rule import (
    arrivals_to_log_df,
    generate_skewed_arrivals,
    reference_waits,
)
from tests.support import HUGE_KEY, START, collect_sorted_rows, write_tables
from vitrine.operators.features import profile_features
from vitrine.operators.messages import filter_valid_messages, parse_messages
from vitrine.operators.pairing import find_heavy_hitters
from vitrine.plans.decisions import daily_reach
from vitrine.plans.pairing import pairing_wait_quantiles
from vitrine.schemas import DEMOGRAPHIC, HISTORY, INPUT_TOPICS


def test_feature_quantiles_are_exact(spark):
    values = sorted([-(2**31), 2**31 - 1, *(n**3 for n in range(-300, 698))])
    vectors = [
        [value, None, None if n % 2 else n // 900] for n, value in enumerate(values)
    ]
    df = spark.createDataFrame(
        [("a", v) for v in vectors], "split string, features array<int>"
    )
    assert collect_sorted_rows(
        profile_features(df, "split", ["spread", "empty", "sparse"])
    ) == [
        ("a", "empty", 0, 1000, None, None, None, None, None),
        ("a", "sparse", 500, 500, 0, 1, 0, 0, 1),
        (
            "a",
            "spread",
            1000,
            0,
            values[0],
            values[-1],
            values[499],
            values[899],
            values[989],
        ),
    ]


def test_wait_quantiles_are_within_rank_error_tolerance(spark, tmp_path):
    arrivals = generate_skewed_arrivals(6000)
    waits_ms = defaultdict(list)
    for topic, seq, _, outcome, partner_seq in reference_waits(arrivals):
        if outcome == "paired":
            waits_ms[HISTORY if topic == DEMOGRAPHIC else DEMOGRAPHIC].append(
                1000 * (partner_seq - seq)
            )
    tables = {f"{topic}_messages": [(-1, START, None)] for topic in INPUT_TOPICS}
    for *message, topic in arrivals_to_log_df(spark, arrivals).collect():
        tables[f"{topic}_messages"].append(message)
    actual = collect_sorted_rows(
        pairing_wait_quantiles(spark, write_tables(tmp_path, **tables))
    )
    for (topic, num_pairs, *quantiles, max_wait), expected_topic in zip(
        actual, INPUT_TOPICS, strict=True
    ):
        sorted_waits = sorted(waits_ms[topic])
        assert (topic, num_pairs, max_wait) == (
            expected_topic,
            len(sorted_waits),
            sorted_waits[-1],
        )
        for quantile, probability in zip(quantiles, (0.5, 0.9, 0.99)):
            allowed_ranks = range(
                int((probability - 0.001) * num_pairs),
                int((probability + 0.001) * num_pairs) + 1,
            )
            assert quantile in [sorted_waits[rank] for rank in allowed_ranks]


def test_heavy_hitter_counts_are_exact(spark):
    arrivals = generate_skewed_arrivals(1000)
    totals = Counter(arrival.topic for arrival in arrivals)
    counts = Counter((arrival.topic, arrival.uuid) for arrival in arrivals)
    count_rows = sorted(
        (topic, uuid, n, totals[topic]) for (topic, uuid), n in counts.items()
    )
    actual_df = find_heavy_hitters(
        filter_valid_messages(
            parse_messages(arrivals_to_log_df(spark, arrivals), *INPUT_TOPICS)
        ),
        share=0.02,
    )
    assert collect_sorted_rows(actual_df) == [
        row for row in count_rows if row[2] >= 0.02 * row[3]
    ]


def test_reach_counts_distinct_customers_per_day_and_week(spark, tmp_path):
    uuids_by_day = {
        0: range(3),
        1: range(9000),
        6: range(5000, 20_000),
        7: [HUGE_KEY],
        20: [1, 1],
    }
    rows = [
        (day, "a", uuid, 1) for day, uuids in uuids_by_day.items() for uuid in uuids
    ]
    rows += [(0, "A", 1, 1), (3, "a", 2, 7), (0, "a", -1, 0), (4, "a", 5, "1")]
    impressions, messages = defaultdict(list), []
    for seq, (day, token, uuid, value) in enumerate(sorted(rows)):
        payload = json.dumps({"uuid": uuid, "value": value, "token": token})
        messages.append((seq, START + timedelta(days=day), payload))
        if value == 1:
            impressions[token, day].append(uuid)
    reach_df = daily_reach(spark, write_tables(tmp_path, prediction_messages=messages))
    for actual, (token, day) in zip(
        collect_sorted_rows(reach_df), sorted(impressions), strict=True
    ):
        daily_uuids = impressions[token, day]
        weekly_uuids = {
            uuid
            for days_ago in range(7)
            for uuid in impressions.get((token, day - days_ago), [])
        }
        assert actual[:3] == (
            token,
            START.date() + timedelta(days=day),
            len(daily_uuids),
        )
        assert actual[3:] == pytest.approx(
            [len(set(daily_uuids)), len(weekly_uuids)], rel=0.03
        )
