"""Jobs that evaluate the stored models."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.functions.audiences import age_band, gender
from vitrine.models.importance import compute_permutation_importance
from vitrine.models.layouts import CUSTOMER_FEATURES
from vitrine.models.scoring import margin, score, score_with_models, staged_margins
from vitrine.operators import metrics
from vitrine.plans.inputs import (
    examples,
    load_examples_with_folds,
    load_stored_model,
    load_stored_models,
)
from vitrine.schemas import DEMOGRAPHIC_FEATURES
from vitrine.sources.tables import read_table
from vitrine.training.from_files import write_report
from vitrine.workspace import resolve_output_dir


def _score_test_examples(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Score the test examples with the named stored models, or all models if none are named."""
    return score_with_models(
        examples(spark, data_dir, "test"), load_stored_models(spark, data_dir, *names)
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, model_name: str = "champion"
) -> DataFrame:
    """Count the test examples by actual and predicted class."""
    return metrics.confusion_cells(
        metrics.quality(_score_test_examples(spark, data_dir, model_name))
    )


def classification_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "champion",
) -> DataFrame:
    """Write a model's precision, recall, F1 and support per class, with accuracy and averages."""
    model = load_stored_model(spark, data_dir, model_name)
    scored_df = score(examples(spark, data_dir, "test"), model)
    metadata = {"model_name": model_name, "n_trees": len(model.trees)}
    return write_report(
        scored_df, f"{resolve_output_dir(spark, output_dir)}/report", **metadata
    ).drop(*metadata)


def log_loss_curve(
    spark: SparkSession, data_dir: str, model_name: str = "challenger"
) -> DataFrame:
    """Compute log loss and accuracy per split after each tree, to see when they stop improving."""
    margins = staged_margins(load_stored_model(spark, data_dir, model_name))
    return metrics.learning_curve(examples(spark, data_dir), margins, "split")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all stored models by accuracy, F1 and log loss on the test set."""
    metrics_df = metrics.quality(
        _score_test_examples(spark, data_dir), ["model_name"], metrics.mean_log_loss()
    )
    f1_exprs = ("macro.f1 AS macro_f1", "weighted.f1 AS weighted_f1")
    return metrics_df.selectExpr(
        "model_name", "examples", "accuracy", *f1_exprs, "log_loss"
    )


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of stored models on the same test examples using McNemar's test.

    ``better`` names a model only if the difference is significant at the 5% level.
    """
    models = load_stored_models(spark, data_dir)
    margins = {name: margin(model) for name, model in models.items()}
    return metrics.disagreement(examples(spark, data_dir, "test"), margins)


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best stored model by mean accuracy over the three training folds.

    Models are not refitted. Returns one row per model; ties are broken by ascending model name.
    """
    scored_df = score_with_models(
        load_examples_with_folds(spark, data_dir), load_stored_models(spark, data_dir)
    )
    return metrics.fold_scores(scored_df, "model_name").drop("accuracies")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each stored model on the test set."""
    auc_df = metrics.area_under_roc(_score_test_examples(spark, data_dir), "model_name")
    model_names_df = read_table(spark, data_dir, "tree_models").select("model_name")
    return model_names_df.join(auc_df, "model_name", "left").fillna(
        0, ["positives", "negatives"]
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, model_name: str = "champion"
) -> DataFrame:
    """Compute a model's reach, precision and recall at each threshold, and flag the most accurate.

    Returns one row per distinct test margin. Examples at or above the threshold count as shown.
    """
    return metrics.cutoffs(_score_test_examples(spark, data_dir, model_name))


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored model's predicted probabilities with the observed positive rate.

    Uses ten equal-width probability bins. Returns one row per model and bin with test examples.
    """
    return metrics.calibration(_score_test_examples(spark, data_dir), "model_name")


def segment_metrics(
    spark: SparkSession, data_dir: str, model_name: str = "champion"
) -> DataFrame:
    """Compute a model's show rate and test metrics by gender and age band, with subtotals."""
    demographic_exprs = CUSTOMER_FEATURES.unpack(*DEMOGRAPHIC_FEATURES)
    scored_df = _score_test_examples(spark, data_dir, model_name).selectExpr(
        "label", "prediction", *demographic_exprs
    )
    return metrics.by_segment(scored_df, {"gender": gender(), "age_band": age_band()})


def permutation_importance(
    spark: SparkSession, data_dir: str, model_name: str = "champion"
) -> DataFrame:
    """Compute the expected drop in a model's test accuracy from permuting each input feature.

    Returns one row per input feature. A feature that no tree splits on has an importance of
    exactly 0.
    """
    model = load_stored_model(spark, data_dir, model_name)
    return compute_permutation_importance(examples(spark, data_dir, "test"), model)
