"""Tests that every pairing mode matches the reference for any segment and batch boundaries."""

from collections import Counter
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.pairing_rule import (
    SHARED_ACCOUNT,
    Arrival,
    generate_all_arrival_orders,
    arrivals_to_log_df,
    generate_skewed_arrivals,
    reference_pairs,
    reference_waits,
)
from tests.support import (
    executed_plans,
    get_final_plan,
    make_raw_log_df,
    collect_sorted_rows,
)
from vitrine.operators import pairing
from vitrine.operators.messages import filter_valid_messages, parse_messages
from vitrine.operators.pairing import PAIR_KEY
from vitrine.operators.skew import (
    UNSPLIT_SEGMENT,
    equal_frequency_segments,
    is_frequent_key,
)
from vitrine.plans.features import assemble_features
from vitrine.plans.inputs import load_pairs
from vitrine.schemas import DEMOGRAPHIC, HISTORY, INPUT_TOPICS
from vitrine.sources.tables import read_batches
from vitrine.streaming import pairing as increments
from vitrine.streaming.intake import subscribe
from vitrine.streaming.replay import LogReplay


def run_trace_waits(spark, arrivals, num_segments=None, **options):
    log_df = arrivals_to_log_df(spark, arrivals)
    messages_df = filter_valid_messages(parse_messages(log_df, *INPUT_TOPICS))
    segmented_df = messages_df.withColumn(
        "segment", equal_frequency_segments(log_df, "seq", num_segments)
    )
    return pairing.compute_wait_outcomes(segmented_df, **options)


def make_replay_stream(log_df, work_dir):
    replay = LogReplay(log_df, "seq", f"{work_dir}/topics")
    sources = {topic: replay.source(topic) for topic in INPUT_TOPICS}
    return replay, subscribe(log_df.sparkSession, sources, str(work_dir))


def collect_wait_outcomes(waits_df) -> list[tuple]:
    partner_seq = F.expr("if(outcome = 'paired', next_seq, NULL)")
    return collect_sorted_rows(
        waits_df.select("topic", "seq", "uuid", "outcome", partner_seq)
    )


def with_expected_payloads(pairs: list[tuple]) -> list[tuple]:
    return [(*pair, pair[0], pair[1]) for pair in pairs]


def test_messages_pair_at_most_once_and_latest_stays_pending(spark):
    topics = [DEMOGRAPHIC, DEMOGRAPHIC, HISTORY, HISTORY, DEMOGRAPHIC, HISTORY]
    waits_df = run_trace_waits(
        spark, [Arrival(seq, topic, 9) for seq, topic in enumerate(topics, 1)]
    )
    assert collect_sorted_rows(pairing.get_completed_pairs(waits_df), *PAIR_KEY) == [
        (2, 3, 9),
        (5, 4, 9),
    ]
    assert collect_sorted_rows(pairing.get_pending_messages(waits_df)) == [
        (9, 6, HISTORY, 0)
    ]


@pytest.mark.parametrize("segments", [1, 3, 50])
def test_all_arrival_orders_match_reference(spark, segments):
    arrivals = generate_all_arrival_orders(8)
    partner_seq = F.expr("if(outcome = 'paired', next_seq, NULL)")
    waits_df = run_trace_waits(spark, arrivals, segments).select(
        "topic", "seq", "uuid", "outcome", partner_seq
    )
    assert collect_sorted_rows(waits_df) == reference_waits(arrivals)


@pytest.mark.parametrize(
    "segments, split", [(1, "true"), (3, "true"), (50, "true"), (3, "uuid % 2 = 0")]
)
def test_all_arrival_orders_match_reference_with_split_keys(spark, segments, split):
    arrivals = generate_all_arrival_orders(8)
    assert collect_wait_outcomes(
        run_trace_waits(spark, arrivals, segments, split=F.expr(split))
    ) == reference_waits(arrivals)


def test_hot_key_is_split_with_few_false_positives(spark):
    arrivals = [
        Arrival(
            seq, INPUT_TOPICS[seq % 2], 100 + seq % 2003 if seq % 3 else SHARED_ACCOUNT
        )
        for seq in range(8000)
    ]
    waits_df = run_trace_waits(spark, arrivals)
    assert collect_wait_outcomes(waits_df) == reference_waits(arrivals)
    sizes = Counter(collect_sorted_rows(waits_df, "uuid", "segment"))
    split_keys = {uuid for uuid, segment in sizes if segment != UNSPLIT_SEGMENT}
    assert SHARED_ACCOUNT in split_keys and len(split_keys) < 60
    assert max(sizes.values()) < sizes.total() / 16


def test_pairing_uses_single_exchange_without_hot_keys(spark):
    arrivals = generate_skewed_arrivals(300)
    pairs_df = pairing.get_completed_pairs(
        run_trace_waits(spark, arrivals, split=F.col("uuid").isin([]))
    )
    assert get_final_plan(pairs_df).count("Exchange") == 1
    assert collect_sorted_rows(pairs_df, *PAIR_KEY) == reference_pairs(arrivals)


def test_hot_key_detection_parses_only_sampled_rows(spark):
    messages_df = filter_valid_messages(
        parse_messages(
            arrivals_to_log_df(spark, generate_skewed_arrivals(300)), *INPUT_TOPICS
        )
    )
    with executed_plans(spark) as plans:
        is_hot_key = is_frequent_key(messages_df, "uuid", "seq")
    (plan,) = plans
    assert plan.index("xxhash64") < plan.index("from_json")
    # The sample is too small to rule out any key, so all keys are treated as hot.
    assert messages_df.where(~is_hot_key).isEmpty()


def test_splitting_does_not_change_edge_case_outcomes(spark):
    # Synthetic edge cases: null uuid, null seq, tied seq and duplicate delivery.
    rows = [
        (seq, None, topic, uuid, (seq or 0) // 2)
        for uuid in (None, 1)
        for seq, topic in zip(
            [None, 1, 2, 2, 3, 3, 4], [*INPUT_TOPICS * 2, *[HISTORY] * 3]
        )
    ]
    schema = (
        "seq bigint, arrived_at timestamp_ntz, topic string, uuid bigint, segment int"
    )
    messages_df = spark.createDataFrame(rows, schema)
    unsplit_counts, split_counts = (
        Counter(
            pairing.compute_wait_outcomes(messages_df, split=should_split)
            .drop("segment")
            .collect()
        )
        for should_split in (F.lit(False), F.lit(True))
    )
    assert unsplit_counts == split_counts
    assert Counter(row.outcome for row in unsplit_counts.elements()) == dict(
        paired=4, replaced=4, pending=2
    )
    assert pairing.compute_wait_outcomes(messages_df.where("seq < 0")).collect() == []


def test_shared_account_pairs_preserve_payload_and_order(spark):
    arrivals = generate_skewed_arrivals(1500)
    pairs_df = pairing.with_pair_number(
        pairing.get_completed_pairs(run_trace_waits(spark, arrivals))
    )
    pair_counts, expected = Counter(), []
    for pair in with_expected_payloads(reference_pairs(arrivals)):
        pair_counts[pair[2]] += 1
        expected.append((*pair, pair_counts[pair[2]]))
    assert (
        collect_sorted_rows(pairs_df, *PAIR_KEY, "age", "products.cat1", "pair_no")
        == expected
    )


def test_batch_pairing_parses_once_and_stays_in_the_jvm(spark, tiny_tables):
    plan = get_final_plan(load_pairs(spark, tiny_tables))
    assert plan.count("Generate inline") == 1
    assert "ReusedExchange" in plan
    assert not any(
        keyword in plan for keyword in ("Python", "Pandas", "Join", "SinglePartition")
    )


def test_features_are_assembled_without_shuffling_raw_messages(spark, tmp_path):
    arrivals = generate_skewed_arrivals(3000)
    arrivals += arrivals[:100]
    # Synthetic invalid messages: one with a null payload and one with a null uuid.
    invalid_df = make_raw_log_df(
        spark, [(HISTORY, -1, None), (DEMOGRAPHIC, -2, '{"uuid":null}')]
    )
    log_df = arrivals_to_log_df(spark, arrivals).union(invalid_df)
    for topic in INPUT_TOPICS:
        topic_df = log_df.where(F.col("topic") == topic).drop("topic")
        topic_df.repartition(8).write.parquet(f"{tmp_path}/{topic}_messages.parquet")
    features_df = assemble_features(spark, str(tmp_path))
    plan = get_final_plan(features_df)
    assert "hashpartitioning(seq" not in plan
    assert plan.count("Generate inline") == 1
    assert collect_sorted_rows(features_df) == sorted(
        (*pair, *feature)
        for pair in reference_pairs(arrivals)
        for feature in dict(age=pair[0], man=0, woman=1, cat1=pair[1]).items()
    )


def test_streaming_pairs_messages_across_restarts(spark, tmp_path):
    arrivals = generate_skewed_arrivals(900)
    actual = []
    # Synthetic invalid messages for a hot key; they must not pair with or replace pending messages.
    invalid_df = make_raw_log_df(
        spark, [(HISTORY, -1, None), (DEMOGRAPHIC, 2000, '{"uuid":7}')]
    )
    replay, stream = make_replay_stream(
        arrivals_to_log_df(spark, arrivals).union(invalid_df), tmp_path
    )

    def collect_batch(pairs_df, _):
        actual.extend(collect_sorted_rows(pairs_df, *PAIR_KEY, "age", "products.cat1"))

    with executed_plans(spark) as plans:
        replay.run(
            increments.foreach_paired_batch(stream, str(tmp_path), collect_batch),
            at_least=4,
        )
    assert sum("from_json" in plan for plan in plans) == 4
    assert not any(
        keyword in plan
        for plan in plans
        for keyword in ("EvalPython", "Pandas", "InArrow")
    )
    pending_rows = collect_sorted_rows(
        increments.get_pending_table(spark, f"{tmp_path}/checkpoint").read(), "uuid"
    )
    assert sorted(actual) == with_expected_payloads(reference_pairs(arrivals))
    assert pending_rows == sorted(
        (wait[2],) for wait in reference_waits(arrivals) if wait[3] == "pending"
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_sorted_rows(quarantine_df, "seq", "reason") == [
        (-1, "empty"),
        (2000, "bad_field"),
    ]


def test_expired_messages_are_reported_and_evicted_from_state(spark, tmp_path):
    arrivals = generate_skewed_arrivals(900)
    work_dir = str(tmp_path)
    replay, stream = make_replay_stream(arrivals_to_log_df(spark, arrivals), work_dir)
    replay.run(
        increments.pair_with_expiry(stream, work_dir, timedelta(seconds=20)), at_least=3
    )
    expected = reference_waits(arrivals, max_wait=20)
    assert any(
        outcome == "paired" and partner_seq - seq == 20
        for _, seq, _, outcome, partner_seq in expected
    )
    outcomes_df = read_batches(
        spark, f"{work_dir}/outcomes", increments.WAIT_OUTCOME_SCHEMA
    )
    assert collect_sorted_rows(outcomes_df) == [
        wait for wait in expected if wait[3] in ("paired", "expired")
    ]
    pending_df = increments.get_pending_table(spark, f"{work_dir}/checkpoint").read()
    expected_pending = [wait[:3] for wait in expected if wait[3] == "pending"]
    assert collect_sorted_rows(pending_df, "topic", "seq", "uuid") == expected_pending


def test_pair_increment_is_idempotent(spark, tmp_path):
    arrivals = generate_skewed_arrivals(300)
    messages_df = filter_valid_messages(
        parse_messages(arrivals_to_log_df(spark, arrivals), *INPUT_TOPICS)
    )
    pending_table = increments.get_pending_table(spark, str(tmp_path))

    def run_batch(batch_id: int) -> tuple[list, list]:
        batch_df = messages_df.where(f"seq DIV 150 = {batch_id}")
        outcomes_df = increments.pair_increment(
            batch_df, F.expr("int(seq DIV 40)"), pending_table, batch_id
        )
        return collect_sorted_rows(
            pairing.get_completed_pairs(outcomes_df), *PAIR_KEY
        ), collect_sorted_rows(pending_table.read(), "seq")

    first, second = run_batch(0), run_batch(1)
    assert run_batch(1) == second
    assert sorted(first[0] + second[0]) == reference_pairs(arrivals)


def test_compaction_does_not_restore_consumed_messages(spark, tmp_path):
    arrivals = generate_skewed_arrivals(300)
    actual = []
    messages_df = filter_valid_messages(
        parse_messages(arrivals_to_log_df(spark, arrivals), *INPUT_TOPICS)
    )
    pending_table = replace(
        increments.get_pending_table(spark, str(tmp_path)), compact_at=2, kept_batches=2
    )
    for batch_id in range(4):
        batch_df = messages_df.where(f"seq DIV 75 = {batch_id}")
        outcomes_df = increments.pair_increment(
            batch_df, F.lit(0), pending_table, batch_id
        )
        actual += collect_sorted_rows(
            pairing.get_completed_pairs(outcomes_df), *PAIR_KEY, "age", "products.cat1"
        )
    assert sorted(actual) == with_expected_payloads(reference_pairs(arrivals))


def test_single_message_writes_state_only_for_its_customer(spark, tmp_path):
    pending_table = increments.get_pending_table(spark, str(tmp_path))
    batches = [
        [Arrival(uuid, HISTORY, uuid) for uuid in range(100)],
        [Arrival(100, HISTORY, 5)],
    ]
    for batch_id, arrivals in enumerate(batches):
        files_before = set(pending_table.read().inputFiles())
        messages_df = filter_valid_messages(
            parse_messages(arrivals_to_log_df(spark, arrivals), *INPUT_TOPICS)
        )
        increments.pair_increment(messages_df, F.lit(0), pending_table, batch_id)
    written_df = spark.read.parquet(
        *set(pending_table.read().inputFiles()) - files_before
    )
    assert collect_sorted_rows(written_df, "uuid", "seq", "waiting") == [
        (5, 5, False),
        (5, 100, True),
    ]


def test_single_key_burst_is_split_across_segments(spark, tmp_path):
    log_df = arrivals_to_log_df(
        spark, [Arrival(seq, INPUT_TOPICS[seq % 2], 7) for seq in range(800)]
    )
    messages_df = filter_valid_messages(parse_messages(log_df, *INPUT_TOPICS))
    pending_table = increments.get_pending_table(spark, str(tmp_path))
    outcomes_df = increments.pair_increment(
        messages_df, equal_frequency_segments(messages_df, "seq"), pending_table, 0
    )
    sizes = Counter(collect_sorted_rows(outcomes_df, "segment"))
    assert sizes.total() == 400 and max(sizes.values()) < 80
