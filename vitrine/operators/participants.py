"""A/B test enrolment and participant spend.

``raw_purchases`` arguments may contain duplicate purchases. Functions that take them read
``participants`` several times, so it should be materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine import workspace
from vitrine.functions.clock import timestamp_ntz_lit
from vitrine.functions.stats import even_split_chi2
from vitrine.operators.skew import find_hot_keys, salted_join
from vitrine.schemas import ARMS

# Chi-squared critical value for one degree of freedom at significance level 0.001.
_CHI2_CRITICAL_VALUE = 10.828

_DURING_EXPERIMENT_SQL = "purchased_at >= entered_at AND purchased_at < ends_at"
_BEFORE_EXPERIMENT_SQL = "purchased_at < starts_at"


def enrol_visitors(visits: DataFrame, experiments: DataFrame) -> DataFrame:
    """Enrol each visitor in every running experiment at their first visit during it.

    Arm assignment is deterministic, as it depends only on token and customer. The join key is the
    day plus a customer hash bucket, so that no single task processes a whole day.
    """
    num_buckets = workspace.get_shuffle_parallelism(visits.sparkSession)
    experiment_days = experiments.selectExpr(
        "*", "explode(sequence(date(starts_at), date(ends_at))) AS day"
    )
    arm = "if(md5(concat(token, ':', uuid)) < '8', 'treatment', 'control') AS arm"
    return (
        visits.selectExpr("uuid", "arrived_at", "date(arrived_at) AS day")
        .withColumn("lane", F.pmod(F.hash("uuid"), F.lit(num_buckets)))
        .join(
            experiment_days.selectExpr(
                "*", f"explode(sequence(0, {num_buckets - 1})) AS lane"
            ),
            ["day", "lane"],
        )
        .filter("arrived_at >= starts_at AND arrived_at < ends_at")
        .groupBy("experiment_id", "token", "uuid")
        .agg(F.min("arrived_at").alias("enrolled_at"))
        .selectExpr("experiment_id", "uuid", arm, "enrolled_at")
    )


def _resolve_enrolments(experiments: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Return one row per experiment and enrolled customer; ``arm`` is null unless unambiguous."""
    first_enrolments = enrolments.groupBy("experiment_id", "uuid").agg(
        *(F.expr(f"min(if(arm = '{arm}', enrolled_at, NULL)) AS {arm}") for arm in ARMS)
    )
    return first_enrolments.selectExpr(
        "experiment_id",
        "uuid",
        "int(control IS NOT NULL) + int(treatment IS NOT NULL) AS n_arms",
        "if(n_arms = 1, nvl2(control, 'control', 'treatment'), NULL) AS arm",
        "coalesce(control, treatment) AS entered_at",
    ).join(
        experiments.select("experiment_id", "token", "starts_at", "ends_at"),
        "experiment_id",
    )


def find_participants(experiments: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Return the customers enrolled in exactly one arm of an experiment, with their entry time."""
    return (
        _resolve_enrolments(experiments, enrolments).filter("n_arms = 1").drop("n_arms")
    )


def _get_participant_purchases(
    participants: DataFrame, raw_purchases: DataFrame, prior: bool
) -> DataFrame:
    """Return participants' distinct purchases during the experiment, and before it if ``prior``.

    The scan is limited to the participants' overall time range, and only matches are deduplicated.
    Unmatched purchases are shuffled once, or not at all if the participants can be broadcast.
    """
    participant_stats = participants.selectExpr(
        "count(*)", "min(entered_at)", "max(ends_at)"
    )
    num_participants, start_time, end_time = participant_stats.first()
    time_filter = (
        F.lit(False)
        if end_time is None
        else F.col("purchased_at") < timestamp_ntz_lit(end_time)
    )
    if start_time is not None and not prior:
        time_filter &= F.col("purchased_at") >= timestamp_ntz_lit(start_time)
    purchases = raw_purchases.filter(time_filter).select(
        "purchase_id", "uuid", "amount", "purchased_at"
    )
    enrolments = participants.drop("token")
    if num_participants <= workspace.MAX_BROADCAST_ROWS:
        matched = purchases.join(F.broadcast(enrolments), "uuid")
    else:
        matched = salted_join(
            purchases,
            enrolments,
            ["uuid"],
            find_hot_keys(purchases, "uuid"),
            "purchase_id",
        )
    return matched.filter(
        f"{_DURING_EXPERIMENT_SQL} OR {_BEFORE_EXPERIMENT_SQL}"
        if prior
        else _DURING_EXPERIMENT_SQL
    ).distinct()


def get_experiment_purchases(
    participants: DataFrame, raw_purchases: DataFrame
) -> DataFrame:
    """Return each participant's purchases from their entry until the experiment ends."""
    return _get_participant_purchases(participants, raw_purchases, prior=False)


def compute_total_spend(
    participants: DataFrame, raw_purchases: DataFrame, prior: bool = False
) -> DataFrame:
    """Compute ``n_purchases``, ``spend`` and, if ``prior``, ``prior_spend`` per participant."""
    period_filters = {"spend": _DURING_EXPERIMENT_SQL} | (
        {"prior_spend": _BEFORE_EXPERIMENT_SQL} if prior else {}
    )
    purchases = _get_participant_purchases(participants, raw_purchases, prior)
    totals = (
        F.expr(f"coalesce(sum(if({condition}, amount, NULL)), 0) AS {name}")
        for name, condition in period_filters.items()
    )
    return (
        purchases.unionByName(participants, allowMissingColumns=True)
        .groupBy("experiment_id", "uuid", "arm", "entered_at")
        .agg(F.expr(f"count_if({_DURING_EXPERIMENT_SQL}) AS n_purchases"), *totals)
    )


def compute_experiment_health(
    experiments: DataFrame, enrolments: DataFrame
) -> DataFrame:
    """Report sample ratio mismatch, invalid enrolments and participant overlap per experiment."""
    window_prefix = (
        "OVER (PARTITION BY uuid, arm IS NULL ORDER BY starts_at, experiment_id"
    )
    is_overlapping = f"""max(ends_at) {window_prefix} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        > starts_at OR lead(starts_at) {window_prefix}) < ends_at AS overlapping"""
    counts = (
        _resolve_enrolments(experiments, enrolments)
        .selectExpr("*", is_overlapping)
        .groupBy("experiment_id")
        .agg(
            *(F.expr(f"count_if(arm = '{arm}') AS n_{arm}") for arm in ARMS),
            F.expr("count_if(n_arms = 2) AS both_arms"),
            F.expr("count_if(n_arms = 0) AS no_arm"),
            F.expr("count_if(n_arms = 1 AND overlapping) AS shared"),
        )
    )
    return (
        experiments.select("experiment_id")
        .join(counts, "experiment_id", "left")
        .fillna(0)
        .withColumn("chi2", even_split_chi2(F.col("n_treatment"), F.col("n_control")))
        .withColumn(
            "uneven", F.coalesce(F.col("chi2") > _CHI2_CRITICAL_VALUE, F.lit(False))
        )
    )
