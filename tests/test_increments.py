"""Tests for incremental streaming tables, using out-of-order input and hand-computed results."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame

from tests.support import START, make_raw_log_df, collect_sorted_rows
from vitrine.operators.participants import find_participants
from vitrine.schemas import DEMOGRAPHIC, HISTORY, PREDICTION, TABLE_SCHEMAS
from vitrine.streaming import customers, experiments, monitoring
from vitrine.streaming.purchases import deduplicate_deliveries
from vitrine.streaming.replay import run_until_caught_up

HOUR, DAY = 3600, 86_400
EPOCH = datetime(1970, 1, 1)


def day(offset: float) -> datetime:
    return START + timedelta(days=offset)


def run_incremental_batches(base_dir, batches: list[DataFrame], make_job) -> str:
    """Run a job on each batch in turn, restarting in between, and return its work directory."""
    spark = batches[0].sparkSession
    work_dir = f"{base_dir}/work"
    for batch_df in batches:
        batch_df.coalesce(1).write.parquet(f"{base_dir}/in", mode="append")
        run_until_caught_up(
            make_job(
                spark.readStream.schema(batch_df.schema).parquet(f"{base_dir}/in"),
                work_dir,
            )
        )
    return work_dir


@pytest.fixture
def late_purchases(spark) -> list[DataFrame]:
    """Return three purchase batches.

    The second is 40 days late. The third redelivers a row from each earlier batch and adds
    one with a 1970 load timestamp.
    """
    newest = (1, 1, "cat1", Decimal(4), day(2), day(41))
    late = (2, 1, "cat1", Decimal(6), day(1), day(1))
    other_late = [
        (3, 2, "cat2", Decimal(2), *late[4:]),
        (4, 3, "cat1", Decimal(-1), *late[4:]),
    ]
    loaded_at_epoch = (5, 4, "cat1", Decimal(3), day(3), EPOCH)
    batch_rows = [
        [newest, newest],
        [late, *other_late],
        [late, newest, loaded_at_epoch],
    ]
    return [
        spark.createDataFrame(rows, TABLE_SCHEMAS["purchases"]) for rows in batch_rows
    ]


def test_purchases_are_counted_once_regardless_of_lateness(
    spark, tmp_path, late_purchases
):
    work_dir = run_incremental_batches(
        tmp_path, late_purchases, customers.maintain_counts
    )
    counts = collect_sorted_rows(
        customers.get_category_count_table(spark, work_dir).read()
    )
    assert counts == [
        (1, "cat1", 2, day(2)),
        (2, "cat2", 1, day(1)),
        (4, "cat1", 1, day(3)),
    ]


def test_deduplication_is_idempotent_on_batch_retry(tmp_path, late_purchases):
    actual = [
        collect_sorted_rows(
            deduplicate_deliveries(late_purchases[batch_id], str(tmp_path), batch_id),
            "purchase_id",
        )
        for batch_id in (0, 2, 2)
    ]
    assert actual == [[(1,)], [(2,), (5,)], [(2,), (5,)]]


def test_verdicts_include_late_purchases_once(spark, tmp_path, late_purchases):
    design = (1, "exp1", 0.05, 0.8, 0.7, 2, day(0), day(7))
    experiments_df = spark.createDataFrame([design], TABLE_SCHEMAS["experiments"])
    enrolments = [
        (uuid, 1, "treatment" if uuid < 3 else "control", day(0))
        for uuid in (1, 2, 3, 4)
    ]
    participants_df = find_participants(
        experiments_df, spark.createDataFrame(enrolments, TABLE_SCHEMAS["enrolments"])
    )
    work_dir = run_incremental_batches(
        tmp_path,
        late_purchases,
        lambda stream_df, job_dir: experiments.maintain_verdicts(
            stream_df, experiments_df, participants_df, job_dir
        ),
    )
    # Treatment spends 10 and 2, control -1 and 3, so the sample variances are 32 and 8.
    z = pytest.approx(5 / (32 / 2 + 8 / 2) ** 0.5)
    assert collect_sorted_rows(experiments.read_current_verdicts(spark, work_dir)) == [
        (1, 2, 2, 5.0, z, 0)
    ]


@pytest.fixture
def late_decisions(spark) -> list[DataFrame]:
    """Return decision batches in reverse time order; all but the first are about 40 days late."""
    batch_rows = [
        [(40 * DAY, 1, 0)],
        [(HOUR, 1, 1), (HOUR - 1, 2, 7)],
        [(5, 1, 1), (6, 3, 1)],
    ]
    return [
        make_raw_log_df(
            spark,
            [
                (PREDICTION, seq, {"uuid": uuid, "value": value, "token": "t"})
                for seq, uuid, value in rows
            ],
        )
        for rows in batch_rows
    ]


def test_hourly_counts_include_late_decisions(spark, tmp_path, late_decisions):
    work_dir = run_incremental_batches(
        tmp_path, late_decisions, monitoring.maintain_show_rates
    )
    hourly_counts = collect_sorted_rows(
        monitoring.get_hourly_count_table(spark, work_dir).read()
    )
    assert hourly_counts == [
        ("t", day(0), 3, 2),
        ("t", day(1 / 24), 1, 1),
        ("t", day(40), 1, 0),
    ]


def test_older_decision_does_not_overwrite_newer(spark, tmp_path, late_decisions):
    work_dir = run_incremental_batches(
        tmp_path, late_decisions, monitoring.maintain_lookup
    )
    lookup = collect_sorted_rows(
        monitoring.get_decision_lookup_table(spark, work_dir).read().drop("token")
    )
    assert lookup == [(1, 0, 5, 40 * DAY), (2, 7, HOUR - 1, HOUR - 1), (3, 1, 6, 6)]


def test_accuracy_accumulates_across_out_of_order_batches(
    spark, tmp_path, late_decisions
):
    labels_df = spark.createDataFrame([(1, 1), (2, 0)], TABLE_SCHEMAS["session_labels"])
    work_dir = run_incremental_batches(
        tmp_path,
        late_decisions,
        lambda stream_df, job_dir: monitoring.maintain_accuracy(
            stream_df, labels_df, job_dir
        ),
    )
    daily_counts = collect_sorted_rows(
        monitoring.get_accuracy_table(spark, work_dir).read().drop("token")
    )
    assert daily_counts == [(day(0).date(), 4, 3, 2), (day(40).date(), 1, 1, 0)]


def test_profile_uses_latest_message_per_topic(spark, tmp_path):
    def make_demographic_message(seq: int, age: int) -> tuple:
        return DEMOGRAPHIC, seq, {"uuid": 1, "age": age, "man": 0, "woman": 1}

    batch_rows = [
        [
            make_demographic_message(9, 31),
            (HISTORY, 2, {"uuid": 1, "products": {"old": 1}}),
        ],
        [
            make_demographic_message(1, 30),
            (HISTORY, 3, {"uuid": 1, "products": {"new": 2}}),
        ],
        [(HISTORY, 4, {"uuid": 2})],
    ]
    batches = [make_raw_log_df(spark, rows) for rows in batch_rows]
    work_dir = run_incremental_batches(tmp_path, batches, customers.maintain_profiles)
    profiles = collect_sorted_rows(customers.get_profile_table(spark, work_dir).read())
    assert profiles == [
        (1, 9, 31, 0, 1, 3, {"new": 2}),
        (2, None, None, None, None, 4, {}),
    ]
