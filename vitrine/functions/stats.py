"""Statistical functions for model evaluation and A/B testing."""

from statistics import NormalDist

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_PROBABILITY_FLOOR = 1e-15


def margin_to_probability(margin: Column) -> Column:
    """Convert a margin to the probability of label 1 using the sigmoid function."""
    return 1 / (1 + F.exp(-margin))


def predicted_class(margin: Column) -> Column:
    """Return 1 for a positive margin and 0 otherwise, including for a null margin."""
    return F.when(margin > 0, 1).otherwise(0)


def log_loss(label: Column, margin: Column) -> Column:
    """Compute per-example cross-entropy, clipping probabilities to keep the loss finite."""
    floor = F.lit(_PROBABILITY_FLOOR)
    ceiling = F.lit(1 - _PROBABILITY_FLOOR)
    clipped = F.least(F.greatest(margin_to_probability(margin), floor), ceiling)
    return -F.log(F.when(label == 1, clipped).otherwise(1 - clipped))


def even_split_chi2(count_a: Column, count_b: Column) -> Column:
    """Compute the chi-squared statistic against a 50/50 split, or null if both counts are 0."""
    return F.try_divide(F.pow(count_a - count_b, 2), count_a + count_b)


def normal_quantile(level: Column | float) -> Column:
    """Compute the exact standard normal quantile (inverse CDF), which Spark does not provide."""
    if not isinstance(level, Column):
        return F.lit(NormalDist().inv_cdf(level))

    @F.arrow_udf("double")
    def quantile(levels: pa.Array) -> pa.Array:
        return pa.array(
            [NormalDist().inv_cdf(p) for p in levels.to_pylist()], pa.float64()
        )

    return quantile(level)


def required_sample_size(
    sigma: Column | float,
    effect: Column | float,
    significance: Column | float,
    power: Column | float,
) -> Column:
    """Compute the per-arm sample size for a one-sided test to detect ``effect`` at ``power``."""
    z_sum = normal_quantile(1 - significance) + normal_quantile(power)
    return F.ceil(2 * sigma**2 * z_sum**2 / effect**2)
