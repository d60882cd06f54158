"""Model scoring for batch and streaming DataFrames. Scoring never shuffles."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.stats import predicted_class, margin_to_probability
from vitrine.models.ensemble import TreeEnsemble
from vitrine.models.layouts import CUSTOMER_FEATURES, FeatureLayout
from vitrine.models.walker import COMPARISONS, Branch, TreeEvaluator

# Above this size, generated code exceeds the JVM's compilation limit and an Arrow UDF is faster.
MAX_EXPRESSION_NODES = 32


def _build_margin_expression(model: TreeEnsemble, layout: FeatureLayout) -> Column:
    evaluator = TreeEvaluator(model)
    scaled_cols = [
        (layout.value(name) - mean) / scale for name, mean, scale in model.tested_inputs
    ]

    def compile_branch(branch: Branch, leaf_values: np.ndarray) -> Column:
        if isinstance(branch, int):
            return F.lit(float(leaf_values[branch]))
        test_index, if_true, if_false = branch
        input_index, op, threshold = evaluator.tests[test_index]
        condition = COMPARISONS[op](scaled_cols[input_index], threshold)
        return F.when(condition, compile_branch(if_true, leaf_values)).otherwise(
            compile_branch(if_false, leaf_values)
        )

    return sum(
        map(compile_branch, evaluator.roots, evaluator.leaf_values),
        F.lit(evaluator.base_margin),
    )


def _build_margin_udf_column(model: TreeEnsemble, layout: FeatureLayout) -> Column:
    evaluator = TreeEvaluator(model)

    @F.arrow_udf("double")
    def predict_margins(*arrays: pa.Array) -> pa.Array:
        return pa.array(evaluator.margins(layout.matrix(evaluator.input_names, arrays)))

    return predict_margins(*layout.columns)


def margin(model: TreeEnsemble, layout: FeatureLayout = CUSTOMER_FEATURES) -> Column:
    """Return the model's margin for each row, or null if any tree produces no score."""
    is_small = len(model.nodes) <= MAX_EXPRESSION_NODES
    margin_col = (_build_margin_expression if is_small else _build_margin_udf_column)(
        model, layout
    )
    return F.nanvl(margin_col, F.lit(None).cast("double"))


def staged_margins(
    model: TreeEnsemble, layout: FeatureLayout = CUSTOMER_FEATURES
) -> Column:
    """Return an array column with the cumulative margin after each tree."""
    evaluator = TreeEvaluator(model)

    @F.arrow_udf("array<double>")
    def predict_staged_margins(*arrays: pa.Array) -> pa.Array:
        stages = list(
            evaluator.staged_margins(layout.matrix(evaluator.input_names, arrays))
        )
        offsets = np.arange(len(arrays[0]) + 1, dtype=np.int32) * len(stages)
        return pa.ListArray.from_arrays(offsets, np.ravel(stages, order="F"))

    return predict_staged_margins(*layout.columns)


def _with_prediction(scored_df: DataFrame) -> DataFrame:
    margin_col = F.col("margin")
    return scored_df.withColumns(
        {
            "probability": margin_to_probability(margin_col),
            "prediction": predicted_class(margin_col),
        }
    )


def score(
    df: DataFrame, model: TreeEnsemble, layout: FeatureLayout = CUSTOMER_FEATURES
) -> DataFrame:
    """Add ``margin``, ``probability`` and ``prediction`` to each row."""
    return _with_prediction(df.withColumn("margin", margin(model, layout)))


def score_with_models(
    df: DataFrame,
    models: Mapping[str, TreeEnsemble],
    layout: FeatureLayout = CUSTOMER_FEATURES,
) -> DataFrame:
    """Score with several models in one pass, returning one row per input row and ``model_name``."""
    margins = [
        F.struct(F.lit(name), margin(model, layout)) for name, model in models.items()
    ]
    entry_type = "struct<model_name: string, margin: double>"
    entries = F.array(*(entry.cast(entry_type) for entry in margins)).cast(
        f"array<{entry_type}>"
    )
    return _with_prediction(df.select("*", F.inline(entries)))
