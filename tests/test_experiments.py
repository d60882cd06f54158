"""Tests for experiment sample sizing and analysis, using small edge-case tables."""

import math
import re
from datetime import timedelta
from decimal import Decimal
from statistics import fmean, pvariance

import pytest
from pyspark.sql import functions as F

from tests.support import (
    HUGE_KEY,
    START,
    assert_same_table,
    executed_plans,
    expected_table,
    get_final_plan,
    collect_sorted_rows,
    settings,
    write_tables,
)
from vitrine import workspace
from vitrine.functions.stats import required_sample_size
from vitrine.operators.uplift import bootstrap_uplift, compare_arms, compute_verdicts
from vitrine.plans.catalog import JOBS
from vitrine.plans.inputs import load_participant_outcomes
from vitrine.schemas import TABLE_SCHEMAS

OUTCOME_SCHEMA = "experiment_id long, arm string, spend double"


def day(offset: float):
    return START + timedelta(days=offset)


def make_experiment_row(experiment_id: int, start_day: int, end_day: int) -> tuple:
    return (
        experiment_id,
        f"exp{experiment_id}",
        0.05,
        0.8,
        0.7,
        2,
        day(start_day),
        day(end_day),
    )


def test_default_design_requires_5678_customers_per_arm(spark):
    assert (
        spark.range(1).select(required_sample_size(15.0, 0.7, 0.05, 0.8)).first()[0]
        == 5678
    )


@pytest.mark.parametrize(
    ("shift", "z", "success"), [(3, 1.643168, 0), (4, 2.190890, 1)]
)
def test_verdict_uses_one_sided_z_test(spark, shift, z, success):
    arm_offsets = {"control": 0, "treatment": shift}
    rows = [
        (1, arm, float(n + offset))
        for arm, offset in arm_offsets.items()
        for n in (10, 12, 14, 16)
    ]
    experiments_df = spark.createDataFrame(
        [make_experiment_row(1, 0, 7)], TABLE_SCHEMAS["experiments"]
    )
    comparison_df = compare_arms(
        spark.createDataFrame(rows, OUTCOME_SCHEMA), "experiment_id"
    )
    (verdict,) = compute_verdicts(experiments_df, comparison_df).collect()
    assert (verdict.uplift, verdict.z, verdict.success) == (
        shift,
        pytest.approx(z),
        success,
    )


@pytest.fixture(scope="module")
def awkward_tables(spark, tmp_path_factory):
    """Write tables for four edge-case experiments.

    Experiment 1 has dirty data, 2 has zero variance, 3 has one arm and starts when 1 ends,
    and 4 has no participants.
    """
    enrolments = [
        *[
            (1, 1, "control", day(-3)),
            (1, 1, "control", day(1)),
            (1, 1, "holdout", day(-9)),
        ],
        *[(2, 1, "control", day(1.5))] * 2,
        *[(3, 1, "treatment", day(0)), (HUGE_KEY, 1, "treatment", day(2))],
        *[
            (4, 1, "treatment", day(9)),
            (5, 1, "control", day(0)),
            (5, 1, "treatment", day(1)),
        ],
        *[
            (6, 1, None, day(0)),
            (7, 1, "Treatment", day(0)),
            (1, 99, "control", day(0)),
        ],
        *[
            (20 + n, 2, arm, day(2))
            for n, arm in enumerate(["control", "treatment"] * 3)
        ],
        *[(1, 3, "control", day(4)), (20, 3, "control", day(4))],
    ]
    purchase_specs = [
        *[
            (1, "9.99", -5),
            (1, "1.10", -1),
            (1, "2.00", 3.9),
            (1, "4.00", 4),
            (2, "7.00", 1.4),
        ],
        *[
            (2, "-3.50", 1.5),
            (3, None, 1),
            (3, "8.00", -2),
            (HUGE_KEY, "99999999.99", 3),
        ],
        *[(None, "5.00", 1), (5, "6.00", 2), *((20 + n, "0.10", 3) for n in range(6))],
    ]
    purchases = [
        (
            purchase_id,
            uuid,
            None,
            amount and Decimal(amount),
            day(offset),
            day(offset + 40 * (purchase_id % 2)),
        )
        for purchase_id, (uuid, amount, offset) in enumerate(purchase_specs)
    ]
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        experiments=[
            make_experiment_row(1, 0, 4),
            make_experiment_row(2, 2, 6),
            make_experiment_row(3, 4, 5),
            make_experiment_row(4, 30, 31),
        ],
        enrolments=enrolments,
        purchases=purchases + purchases[1:4],
        session_features=[
            (1, "train", 30, 1, 0),
            (2, "test", 30, 1, 1),
            (3, "test", 30, 1, 0),
        ]
        * 2,
    )


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name.startswith("experiment_")] + ["sample_size"]
)
def test_edge_case_experiments_match_reference_sql(spark, awkward_tables, name):
    actual = JOBS[name](spark, awkward_tables).toArrow()
    assert_same_table(actual, expected_table(name, awkward_tables))


@pytest.mark.parametrize(
    "few", [True, False], ids=["few participants", "many participants"]
)
def test_purchases_are_pruned_and_shuffled_at_most_once(
    spark, tiny_tables, monkeypatch, few
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 10**6 * few)
    no_auto_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    verbose_plan_conf = {"spark.sql.maxMetadataStringLength": "999"}
    with settings(spark, no_auto_broadcast_conf | verbose_plan_conf), executed_plans(
        spark
    ) as plans:
        outcomes_df = load_participant_outcomes(spark, tiny_tables)
        final_plan = get_final_plan(outcomes_df)
    assert sum("enrolments.parquet" in plan for plan in plans) == 1
    (pushed_filters,) = re.findall(
        r"purchases\.parquet.*PushedFilters: \[(.*?)\]", final_plan
    )
    assert (
        "GreaterThanOrEqual(purchased_at," in pushed_filters
        and "LessThan(purchased_at," in pushed_filters
    )
    join_subplan = final_plan[
        final_plan.index("Join") : final_plan.index("purchases.parquet")
    ]
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\(\w+#\w+, (\w+)", join_subplan
    )
    assert shuffle_keys == ["salt"] * 2 * (not few)
    actual = outcomes_df.withColumn(
        "spend", F.col("spend").cast("decimal(20,2)")
    ).toArrow()
    assert_same_table(actual, expected_table("experiment_outcomes", tiny_tables))


def test_bootstrap_includes_only_experiments_with_both_arms(spark, awkward_tables):
    dirty_result, zero_variance_result = collect_sorted_rows(
        JOBS["uplift_bootstrap"](spark, awkward_tables)
    )
    assert dirty_result[:2] == (
        1,
        pytest.approx(99999999.99 / 3 - (3.10 - 3.50) / 2, abs=1e-6),
    )
    assert dirty_result[3] <= dirty_result[1] <= dirty_result[4]
    assert zero_variance_result == pytest.approx((2, 0, 0, 0, 0))


def test_bootstrap_interval_matches_normal_approximation_for_any_partitioning(spark):
    spend_by_arm = {
        "control": [0.0] * 500 + [n * n / 100 for n in range(-10, 100)],
        "treatment": [0.0] * 200 + [n * 1.01 for n in range(-5, 90)],
    }
    rows = [
        (1, arm, amount) for arm, amounts in spend_by_arm.items() for amount in amounts
    ]
    rows += [(2, "control", 1.0), (3, "control", 1.0), (3, "treatment", 3.0)]
    outcomes_df = spark.createDataFrame(rows, OUTCOME_SCHEMA)
    large_result, minimal_result = collect_sorted_rows(bootstrap_uplift(outcomes_df))
    uplift = fmean(spend_by_arm["treatment"]) - fmean(spend_by_arm["control"])
    std_error = math.sqrt(
        sum(pvariance(amounts) / len(amounts) for amounts in spend_by_arm.values())
    )
    assert large_result[:3] == (
        1,
        pytest.approx(uplift),
        pytest.approx(std_error, rel=0.1),
    )
    assert large_result[3:] == pytest.approx(
        [uplift - 1.96 * std_error, uplift + 1.96 * std_error], abs=std_error / 3
    )
    assert minimal_result == (3, 2, 0, 2, 2)
    assert collect_sorted_rows(bootstrap_uplift(outcomes_df.repartition(7, F.rand(1))))[
        0
    ] == pytest.approx(large_result)
