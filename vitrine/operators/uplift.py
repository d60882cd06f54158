"""Sample size estimation and spend uplift analysis for A/B tests."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.stats import normal_quantile, required_sample_size
from vitrine.operators.participants import get_experiment_purchases
from vitrine.schemas import ARMS

# Default design: one-sided significance, power, target uplift and assumed stddev of spend.
SIGNIFICANCE_LEVEL = 0.05
POWER = 0.8
EFFECT_DOLLARS = 0.7
SIGMA_DOLLARS = 15.0

_DRAW_BUCKETS = 64
_DRAWS_PER_CHUNK = 1 << 22


def _aggregate_per_arm(**aggregates: str) -> list[Column]:
    return [
        F.expr(f"{aggregate} FILTER (WHERE arm = '{arm}') AS {name}_{arm}")
        for name, aggregate in aggregates.items()
        for arm in ARMS
    ]


def _z_test(moments: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute Welch's statistic from each arm's ``n``, ``mean`` and sample ``variance``."""
    uplift_variance = " + ".join(f"try_divide(variance_{arm}, n_{arm})" for arm in ARMS)
    return moments.selectExpr(
        *passthrough_cols,
        "n_control",
        "n_treatment",
        "mean_treatment - mean_control AS uplift",
        f"try_divide(mean_treatment - mean_control, sqrt({uplift_variance})) AS z",
    )


def compare_arms(outcomes: DataFrame, *group_cols: str) -> DataFrame:
    """Compute arm sizes, mean spend ``uplift`` and its ``z`` (null if undefined) per group."""
    moments = _aggregate_per_arm(
        n="count(*)", mean="avg(double(spend))", variance="var_samp(spend)"
    )
    return _z_test(outcomes.groupBy(*group_cols).agg(*moments), *group_cols)


def sum_spend_cents() -> Column:
    """Return an aggregate expression that sums purchase amounts as ``cents``."""
    return F.expr("coalesce(sum(bigint(amount * 100)), 0) AS cents")


def squared_spend_increment(previous_cents: str) -> Column:
    """Return the increase in a participant's squared spend from adding ``cents`` to their total."""
    return F.expr(
        f"cast(cents AS decimal(18)) * (2 * ({previous_cents}) + cents) AS squares"
    )


def compare_arms_from_totals(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``compare_arms`` from partial sums of each arm's ``n``, ``cents`` and ``squares``.

    These totals can be maintained incrementally. They are integers, so the derived variance avoids
    catastrophic cancellation.
    """
    sums = _aggregate_per_arm(n="sum(n)", cents="sum(cents)", squares="sum(squares)")
    moments = totals.groupBy(*group_cols).agg(*sums).fillna(0)
    for arm in ARMS:
        n, cents = f"n_{arm}", f"cents_{arm}"
        quotient = f"cast({cents} DIV {n} AS decimal(18))"
        remainder = f"({cents} % {n})"
        squared_deviations = f"double(squares_{arm} - {quotient} * ({cents} + {remainder})) - pow({remainder}, 2) / {n}"
        moments = moments.selectExpr(
            "*",
            f"try_divide({cents}, 100 * {n}) AS mean_{arm}",
            f"if({n} > 1, ({squared_deviations}) / ({n} - 1) / 10000, NULL) AS variance_{arm}",
        )
    return _z_test(moments, *group_cols)


def compute_verdicts(
    experiments: DataFrame, comparisons: DataFrame, sigma: float = SIGMA_DOLLARS
) -> DataFrame:
    """Report each experiment's required and actual sample sizes and whether treatment succeeded."""
    significance = F.col("significance")
    required_size = required_sample_size(
        sigma, F.col("effect_size"), significance, F.col("target_power")
    )
    succeeded = F.when(F.col("z") > normal_quantile(1 - significance), 1).otherwise(0)
    results = experiments.join(comparisons, "experiment_id", "left")
    return results.fillna(0, ["n_control", "n_treatment"]).select(
        "experiment_id",
        required_size.alias("required_size"),
        "n_control",
        "n_treatment",
        F.expr("least(n_control, n_treatment) >= planned_size AS size_reached"),
        "uplift",
        "z",
        succeeded.alias("success"),
    )


def compare_arms_cuped(outcomes: DataFrame) -> DataFrame:
    """Compare the arms after subtracting ``theta`` times prior spend (CUPED, Deng et al. 2013).

    Theta and the adjusted moments are derived from the joint moments, so one pass is enough.
    """
    moments = outcomes.groupBy("experiment_id").agg(
        F.expr("coalesce(regr_slope(spend, prior_spend), 0D) AS theta"),
        *_aggregate_per_arm(
            n="count(*)",
            now="avg(double(spend))",
            prior="avg(double(prior_spend))",
            var_now="var_samp(spend)",
            var_prior="var_samp(prior_spend)",
            covariance="covar_samp(spend, prior_spend)",
        ),
    )
    for arm in ARMS:
        # If prior spend fully explains spend, the residual variance is rounding error; set it to 0.
        moments = moments.selectExpr(
            "*",
            f"now_{arm} - theta * prior_{arm} AS mean_{arm}",
            f"var_now_{arm} + theta * theta * var_prior_{arm} AS gross_{arm}",
            f"gross_{arm} - 2 * theta * covariance_{arm} AS net_{arm}",
            f"if(net_{arm} <= 1e-13 * gross_{arm}, 0D, net_{arm}) AS variance_{arm}",
        )
    return _z_test(moments, "experiment_id", "theta")


def compare_arms_daily(
    experiments: DataFrame, participants: DataFrame, raw_purchases: DataFrame
) -> DataFrame:
    """Compare the arms cumulatively as of the end of each day of each experiment.

    To avoid replicating participants per day, only the daily deltas of the arm totals are exploded
    over the following days.
    """
    keys = ("experiment_id", "arm", "ends_at")
    entered_on = "date(greatest(entered_at, starts_at)) AS day"
    enrolments = participants.selectExpr(*keys, entered_on, "1 AS n")
    cumulative_cents = "sum(cents) OVER (PARTITION BY experiment_id, uuid ORDER BY day)"
    daily_spend = (
        get_experiment_purchases(participants, raw_purchases)
        .groupBy(
            *keys, "uuid", F.expr("date(greatest(purchased_at, starts_at)) AS day")
        )
        .agg(sum_spend_cents())
        .select("*", squared_spend_increment(f"{cumulative_cents} - cents"))
    )
    totals = (
        experiments.selectExpr("experiment_id", "ends_at", "date(starts_at) AS day")
        .unionByName(enrolments, allowMissingColumns=True)
        .unionByName(daily_spend, allowMissingColumns=True)
        .filter("day < date(ends_at)")
        .groupBy(*keys, "day")
        .agg(*(F.sum(name).alias(name) for name in ("n", "cents", "squares")))
        .withColumn("as_of", F.expr("explode(sequence(day, date(ends_at) - 1))"))
    )
    return compare_arms_from_totals(totals, "experiment_id", "as_of")


def bootstrap_uplift(
    outcomes: DataFrame, num_resamples: int = 1000, seed: int = 42
) -> DataFrame:
    """Estimate uplift per experiment with a bootstrap standard error and 95% confidence interval.

    Uses the Poisson bootstrap: each participant gets a Poisson(1) weight, so those with equal spend
    are sampled together and no task needs a whole arm. Each hash bucket of spend values has its own
    random stream, so the weights depend only on the data and not on its partitioning.
    """

    def resample_bucket(key: tuple[pa.Scalar, ...], spend_counts: pa.Table) -> pa.Table:
        """Return participant count and total spend per resample; index 0 is the original sample."""
        (experiment_id, arm, bucket_seed), spend_counts = key, spend_counts.sort_by(
            "spend"
        )
        rng = np.random.default_rng(bucket_seed.as_py() % 2**64)
        counts = spend_counts["count"].to_numpy()
        spend = spend_counts["spend"].to_numpy()
        sample_sizes, spend_totals = np.zeros((2, num_resamples + 1))
        chunk_size = _DRAWS_PER_CHUNK // len(sample_sizes) + 1
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(counts), chunk_size)
        ):
            weights = rng.poisson(
                counts[chunk], (len(sample_sizes), len(counts[chunk]))
            )
            weights[0] = counts[chunk]
            sample_sizes += weights.sum(axis=1)
            spend_totals += weights @ spend[chunk]
        key_arrays = [
            pa.repeat(experiment_id, len(sample_sizes)),
            pa.repeat(arm, len(sample_sizes)),
        ]
        column_names = ["experiment_id", "arm", "resample", "drawn", "spent"]
        return pa.table(
            [*key_arrays, np.arange(len(sample_sizes)), sample_sizes, spend_totals],
            column_names,
        )

    sums_schema = (
        "experiment_id bigint, arm string, resample bigint, drawn double, spent double"
    )
    bucket = F.pmod(F.hash("spend"), F.lit(_DRAW_BUCKETS))
    resample_filter = "FILTER (WHERE resample > 0)"
    return (
        outcomes.groupBy("experiment_id", "arm", F.col("spend").cast("double"))
        .count()
        .withColumn("stream", F.xxhash64(F.lit(seed), "experiment_id", "arm", bucket))
        .groupBy("experiment_id", "arm", "stream")
        .applyInArrow(resample_bucket, sums_schema)
        .groupBy("experiment_id", "resample")
        .agg(*_aggregate_per_arm(drawn="sum(drawn)", spent="sum(spent)"))
        .selectExpr(
            "*",
            "try_divide(spent_treatment, drawn_treatment)"
            " - try_divide(spent_control, drawn_control) AS uplift",
        )
        .groupBy("experiment_id")
        .agg(
            F.expr("max(uplift) FILTER (WHERE resample = 0) AS uplift"),
            F.expr(f"stddev_samp(uplift) {resample_filter} AS std_error"),
            F.expr(f"percentile(uplift, 0.025) {resample_filter} AS low"),
            F.expr(f"percentile(uplift, 0.975) {resample_filter} AS high"),
        )
        .filter("uplift IS NOT NULL")
    )


def estimate_sample_size_by_segment(
    customers: DataFrame, purchases: DataFrame, segment_col: str
) -> DataFrame:
    """Estimate the default design's sample size per arm from past spend, per segment and 'all'."""
    totals = purchases.groupBy("uuid").agg(
        F.sum("amount").cast("double").alias("spend")
    )
    required_size = required_sample_size(
        F.col("sigma"), EFFECT_DOLLARS, SIGNIFICANCE_LEVEL, POWER
    )
    return (
        customers.join(totals, "uuid", "left")
        .fillna(0, "spend")
        .rollup(segment_col)
        .agg(
            F.count("*").alias("customers"),
            F.avg("spend").alias("mean_spend"),
            F.stddev_samp("spend").alias("sigma"),
        )
        .fillna("all", segment_col)
        .withColumn("required_size", required_size)
    )
