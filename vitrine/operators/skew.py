"""Joins and window operations that stay parallel under heavy key skew.

A window partitioned by key alone sends all of that key's rows to one task. Here the sort order is
first split into *segments*, ranges of roughly equal size. Windows are partitioned by key and
segment, and one summary row per segment propagates the result across segment boundaries.

Boundaries and hot keys are estimated from a sample. The data collected to the driver scales with
the task count, not the row count. Sampling only affects partitioning: results are always exact.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.workspace import get_shuffle_parallelism

# Sentinel segment for keys that are not split and therefore need no summary rows.
UNSPLIT_SEGMENT = -(2**31)

_SEGMENTS_PER_TASK = 4
_SAMPLE_ROWS_PER_TASK = 100
_MAX_SAMPLE_ROWS = 1_000_000
_ROWS_PER_DRAW = 200
_BUSY_KEYS_PER_TASK = 20


def _sample_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a random sample of roughly fixed size, dropping rows that contain nulls."""
    sample_size = min(
        _SAMPLE_ROWS_PER_TASK * get_shuffle_parallelism(df.sparkSession),
        _MAX_SAMPLE_ROWS,
    )
    sampled = df.select(*columns).sample(
        sample_size / max(df.count(), sample_size), seed=0
    )
    return list(zip(*sampled.toArrow().drop_null().to_pydict().values()))


def _find_frequent_values(df: DataFrame, sample: list[tuple]) -> set:
    """Find the values in the sample's first column that exceed half of one task's share of rows."""
    threshold = max(1, len(sample) / (2 * get_shuffle_parallelism(df.sparkSession)))
    return {
        key
        for key, count in Counter(row[0] for row in sample).items()
        if count > threshold
    }


def _quantile_bucket(
    df: DataFrame, column: str, values: list, num_buckets: int | None = None
) -> Column:
    """Bucket ``column`` by the quantiles of ``values``, using binary search over the boundaries."""
    num_buckets = num_buckets or _SEGMENTS_PER_TASK * get_shuffle_parallelism(
        df.sparkSession
    )
    if not values or num_buckets == 1:
        return F.lit(0)
    sorted_values = sorted(values)
    boundaries_csv = ",".join(
        str(sorted_values[len(sorted_values) * i // num_buckets])
        for i in range(1, num_buckets)
    )
    boundaries = (
        f"cast(split('{boundaries_csv}', ',') AS array<{dict(df.dtypes)[column]}>)"
    )
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range((num_buckets - 1).bit_length()))
    )
    return F.expr(
        f"""aggregate(array({steps}), 0, (passed, step) ->
            if(get({boundaries}, passed + step - 1) <= {column}, passed + step, passed))"""
    )


def equal_frequency_segments(
    df: DataFrame, column: str, num_segments: int | None = None
) -> Column:
    """Build an expression that maps a numeric or time column to ascending equal-frequency segments.

    Computing the boundaries scans only that column. The expression works on any table that has it.
    """
    return _quantile_bucket(
        df, column, [value for (value,) in _sample_rows(df, column)], num_segments
    )


def hot_key_segments(df: DataFrame, key: str, column: str) -> Column:
    """Segment hot keys as in ``equal_frequency_segments``; other keys get ``UNSPLIT_SEGMENT``."""
    sample = _sample_rows(df, key, column)
    hot_keys = _find_frequent_values(df, sample)
    segment = _quantile_bucket(
        df, column, [value for row_key, value in sample if row_key in hot_keys]
    )
    return F.when(F.col(key).isin(sorted(hot_keys)), segment).otherwise(UNSPLIT_SEGMENT)


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Find the keys that would cause straggler tasks. There are fewer than two per task."""
    return sorted(_find_frequent_values(df, _sample_rows(df, key)))


def is_frequent_key(df: DataFrame, key: str, row_id: str) -> Column:
    """Build a predicate for keys with over 5% of one task's rows; true if the sample is too small.

    Unlike ``find_hot_keys``, this suits keys that must be parsed first. It skips the row count and
    samples by a hash of ``row_id``, which Spark evaluates at the scan, so only the sample is parsed.
    """
    parallelism = get_shuffle_parallelism(df.sparkSession)
    counts = (
        df.filter(F.pmod(F.xxhash64(row_id), _ROWS_PER_DRAW) == 0).groupBy(key).count()
    )
    is_frequent = (
        F.col("count") * _BUSY_KEYS_PER_TASK * parallelism
        > counts.agg(F.sum("count")).scalar()
    )
    flagged = counts.withColumn("busy_key", F.when(is_frequent, F.col(key)))
    sample_size, frequent_keys = flagged.agg(
        F.sum("count"), F.collect_list("busy_key")
    ).first()
    return (
        F.col(key).isin(frequent_keys)
        if (sample_size or 0) >= _SEGMENTS_PER_TASK * parallelism
        else F.lit(True)
    )


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    join_keys: Sequence[str],
    hot_keys: Sequence,
    salt_by: str,
) -> DataFrame:
    """Inner join with salting, spreading the hot-key rows of ``skewed`` across all tasks.

    ``hot_keys`` are values of the first join key, and the salt is a hash of the column ``salt_by``.
    Only the hot-key rows of ``other`` are replicated.
    """
    num_salts = _SEGMENTS_PER_TASK * get_shuffle_parallelism(skewed.sparkSession)
    salts_per_key = F.when(
        F.col(join_keys[0]).isin(list(hot_keys)), num_salts
    ).otherwise(1)
    salted = skewed.withColumn("salt", F.pmod(F.hash(salt_by), salts_per_key))
    replicated = other.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return replicated.join(salted, [*join_keys, "salt"]).drop("salt")


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's running sum per key as NAME, and its total per key as NAME_total.

    ``df`` must have a ``segment`` that is non-decreasing in ``order_cols``. Rows of split keys are
    read twice.
    """
    key_window = Window.partitionBy(*keys)
    segment_window = Window.partitionBy(*keys, "segment")
    preceding_segments = key_window.orderBy("segment").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = segment_window.orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    summaries = (
        df.filter(F.col("segment") != UNSPLIT_SEGMENT)
        .groupBy(*keys, "segment")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            *keys,
            "segment",
            F.struct(
                *(F.sum(name).over(preceding_segments).alias(name) for name in measures)
            ).alias("before"),
            F.struct(
                *(F.sum(name).over(key_window).alias(name) for name in measures)
            ).alias("overall"),
        )
    )
    sums = {}
    for name, measure in measures.items():
        sums[name] = F.sum(measure).over(running_window) + F.coalesce(
            f"before.{name}", F.lit(0)
        )
        sums[f"{name}_total"] = F.coalesce(
            f"overall.{name}", F.sum(measure).over(segment_window)
        )
    joined = df.join(summaries, [*keys, "segment"], "left")
    return joined.withColumns(sums).drop("before", "overall")


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum ``value`` over each key's preceding rows, for use in lags and as-of joins.

    ``df`` must have a ``segment`` that is non-decreasing in ``order_cols``. Rows of split keys are
    read twice.
    """
    frame = (Window.unboundedPreceding, -1)
    preceding_segments = (
        Window.partitionBy(*keys).orderBy("segment").rowsBetween(*frame)
    )
    preceding_rows = (
        Window.partitionBy(*keys, "segment").orderBy(*order_cols).rowsBetween(*frame)
    )
    summaries = (
        df.filter(F.col("segment") != UNSPLIT_SEGMENT)
        .groupBy(*keys, "segment")
        .agg(F.max(value).alias(output_col))
        .withColumn(output_col, F.max(output_col).over(preceding_segments))
    )
    joined = df.join(summaries, [*keys, "segment"], "left")
    return joined.withColumn(
        output_col, F.greatest(F.max(value).over(preceding_rows), F.col(output_col))
    )
