"""Feature extraction and reporting for message pairs and feature tables."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.models.ensemble import TreeEnsemble
from vitrine.models.layouts import PairFeatures
from vitrine.models.scoring import margin
from vitrine.operators.skew import with_running_sums
from vitrine.schemas import DEMOGRAPHIC_FEATURES, FEATURES, MODEL_INPUTS_TYPE

_MIN_BIN_PROPORTION = 0.0001


def _array_literal(values: Sequence, sql_type: str = "array<string>") -> Column:
    """Build an array literal with one JVM call instead of several per element."""
    return F.from_json(F.lit(json.dumps(values)), sql_type)


def build_feature_map() -> Column:
    """Merge a pair's demographics and products into one map. Products override duplicate keys."""
    demographics_sql = ", ".join(f"'{name}', {name}" for name in DEMOGRAPHIC_FEATURES)
    return F.expr(
        f"map_zip_with(map({demographics_sql}), products, (name, own, n) -> coalesce(n, own))"
    )


def _feature_names() -> Column:
    return F.array_union(_array_literal(DEMOGRAPHIC_FEATURES), F.map_keys("products"))


def missing_input_names(model: TreeEnsemble) -> Column:
    """Return the names of the model inputs missing from each pair."""
    return F.array_except(_array_literal(model.input_names), _feature_names())


def build_feature_positions(
    spark: SparkSession, feature_names: Sequence[str]
) -> DataFrame:
    """Build a lookup table of each ``feature`` and its ``position`` in the feature vector."""
    return spark.tvf.posexplode(_array_literal(feature_names)).toDF(
        "position", "feature"
    )


def align_model_inputs(pairs_df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Return one row per pair and model input, with the input's raw and scaled values."""
    inputs_col = _array_literal(
        [field._asdict() for field in model.inputs], MODEL_INPUTS_TYPE
    )
    return (
        pairs_df.withColumn("features", build_feature_map())
        .select("*", F.posexplode(inputs_col).alias("input_no", "input"))
        .selectExpr("*", "input.field_name", "features[input.field_name] AS raw_value")
        .selectExpr("*", "(raw_value - input.mean) / input.scale AS scaled_value")
        .drop("features", "input")
    )


def compute_coverage(pairs_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Count the pairs with and without each feature, and the models that take it as input."""
    pair_features_df = pairs_df.select(F.explode(_feature_names()).alias("feature"))
    model_inputs_df = models_df.selectExpr(
        "explode(inputs.field_name) AS feature", "model_name"
    )
    counts_df = (
        pair_features_df.unionByName(model_inputs_df, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            F.expr("count_if(model_name IS NULL) AS pairs_with"),
            F.count("*").alias("mentions"),
        )
    )
    # Every pair has an age, so the highest feature count is the total number of pairs. Selecting both
    # counts keeps the subquery's aggregate identical to the outer one, so Spark computes it only once.
    max_counts = counts_df.selectExpr("max((pairs_with, mentions))").scalar()
    return counts_df.withColumn("commonest", max_counts).selectExpr(
        "feature",
        "pairs_with",
        "commonest.pairs_with - pairs_with AS pairs_without",
        "int(mentions - pairs_with) AS models",
    )


def _aggregate_bins(values_df: DataFrame) -> DataFrame:
    """Compute the row count ``rows``, non-null count ``n`` and sum ``total`` per feature and bin."""
    bin_sql = """CASE
        WHEN value IS NULL THEN -1
        WHEN feature = 'age' THEN least(greatest(value DIV 10, 1), 8)
        ELSE least(greatest(value, 0), 5)
    END AS bin"""
    return values_df.groupBy("feature", F.expr(bin_sql)).agg(
        F.count("*").alias("rows"),
        F.count("value").alias("n"),
        F.sum("value").alias("total"),
    )


def _aggregate_serving_bins(pairs_df: DataFrame) -> DataFrame:
    """Apply ``_aggregate_bins`` to pairs, treating absent counts as 0 without densifying them.

    Every pair has an age, so each age bin adds its row count to bin 0 of every feature. Each
    observed bin then subtracts its row count from its feature's bin 0, leaving the implicit zeros.
    """
    observed_bins_df = _aggregate_bins(
        pairs_df.select(F.explode(build_feature_map()).alias("feature", "value"))
    )
    bin_deltas_sql = """concat(
        array(struct(feature, bin, rows, total)),
        array(struct(feature, 0 AS bin, -rows AS rows, 0 AS total)),
        transform(zeroed, name -> struct(name AS feature, 0 AS bin, rows, 0 AS total)))"""
    zero_fill_features = F.when(
        F.col("feature") == "age", _array_literal(FEATURES)
    ).otherwise(F.array())
    return (
        observed_bins_df.filter(
            F.array_contains(_array_literal(FEATURES), F.col("feature"))
        )
        .withColumn("zeroed", zero_fill_features)
        .selectExpr(f"inline({bin_deltas_sql})")
        .selectExpr("*", "rows AS n")
    )


def compute_drift(training_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Compute each feature's training mean, serving mean and population stability index (PSI)."""
    values_df = training_df.select(F.posexplode("features").alias("position", "value"))
    feature_values_df = values_df.withColumn(
        "feature", _array_literal(FEATURES)[F.col("position")]
    )
    bins_by_side = {
        "train": _aggregate_bins(feature_values_df),
        "serve": _aggregate_serving_bins(pairs_df),
    }
    train_bins_df, serve_bins_df = (
        df.withColumn("side", F.lit(side)) for side, df in bins_by_side.items()
    )

    def bin_proportion(side: str) -> Column:
        total_rows = F.sum(f"{side}_rows").over(Window.partitionBy("feature"))
        return F.when(
            total_rows > 0,
            F.greatest(F.col(f"{side}_rows") / total_rows, F.lit(_MIN_BIN_PROPORTION)),
        )

    drift_df = (
        train_bins_df.unionByName(serve_bins_df)
        .groupBy("feature", "bin")
        .pivot("side", list(bins_by_side))
        .agg(*(F.sum(name).alias(name) for name in ("rows", "n", "total")))
        .withColumns({"t": bin_proportion("train"), "s": bin_proportion("serve")})
        .groupBy("feature")
        .agg(
            F.expr("try_divide(sum(train_total), sum(train_n)) AS train_mean"),
            F.expr("try_divide(sum(serve_total), sum(serve_n)) AS serve_mean"),
            F.expr("sum((s - t) * ln(s / t)) AS psi"),
        )
    )
    all_features_df = build_feature_positions(training_df.sparkSession, FEATURES)
    return all_features_df.select("feature").join(drift_df, "feature", "left")


def profile_features(
    df: DataFrame, group_col: str, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute value and null counts, min, max and quantiles per group and feature.

    Integer features have low cardinality, so exact value counts are cheaper than a quantile sketch.
    There are 2^16 segments of 2^16 values each, which bounds the size of every window partition.
    """
    value_counts_df = (
        df.select(group_col, F.posexplode("features").alias("position", "value"))
        .groupBy(group_col, "position", "value")
        .agg(F.count("value").alias("n"), F.count_if(F.isnull("value")).alias("nulls"))
        .withColumn("segment", F.expr("shiftright(coalesce(value, 0), 16)"))
    )
    sum_cols = {"rank": F.col("n"), "gaps": F.col("nulls")}
    ranked_df = with_running_sums(
        value_counts_df, [group_col, "position"], ["value"], sum_cols
    )
    summary_df = ranked_df.groupBy(group_col, "position").agg(
        F.max("rank_total").alias("n_values"),
        F.max("gaps_total").alias("n_nulls"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        *(
            F.expr(
                f"min(value) FILTER (WHERE 100 * rank >= {percentile} * rank_total) AS p{percentile}"
            )
            for percentile in (50, 90, 99)
        ),
    )
    profile_df = summary_df.join(
        build_feature_positions(df.sparkSession, feature_names), "position"
    )
    return profile_df.select(
        group_col, "feature", *summary_df.drop(group_col, "position").columns
    )


def compare_missing_input_policies(
    pairs_df: DataFrame, models: Mapping[str, TreeEnsemble]
) -> DataFrame:
    """Count incomplete pairs per model and compare decisions under the 'missing' and 'zero' policies."""
    flag_cols, summary_cols = [], []
    for index, (name, model) in enumerate(models.items()):
        flag_cols += [
            (F.size(missing_input_names(model)) > 0).alias(f"lacking_{index}"),
            (margin(model, PairFeatures()) > 0).alias(f"missing_{index}"),
            (margin(model, PairFeatures(absent=0)) > 0).alias(f"zero_{index}"),
        ]
        summary_col = F.struct(
            F.lit(name).alias("model_name"),
            F.count("*").alias("pairs"),
            F.count_if(f"lacking_{index}").alias("incomplete"),
            F.count_if(f"missing_{index}").alias("shown_missing"),
            F.count_if(f"zero_{index}").alias("shown_zero"),
            F.expr(f"count_if(missing_{index} != zero_{index}) AS flipped"),
        )
        summary_cols.append(summary_col)
    return (
        pairs_df.select(flag_cols)
        .agg(F.array(*summary_cols).alias("rows"))
        .select(F.inline("rows"))
    )
