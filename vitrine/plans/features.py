"""Jobs that prepare and profile features and labelled examples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.models.layouts import CUSTOMER_FEATURES
from vitrine.operators import features
from vitrine.operators.examples import NUM_FOLDS, find_orphans
from vitrine.operators.pairing import PAIR_KEY
from vitrine.operators.scaling import apply_scaler, fit_fold_scalers, fit_scaler
from vitrine.plans.inputs import (
    load_customer_vectors,
    examples,
    load_exported_model,
    load_examples_with_folds,
    load_pairs,
)
from vitrine.schemas import FEATURES
from vitrine.sources.tables import read_table, save_table
from vitrine.workspace import resolve_output_dir


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each pair's demographic and product features, preferring products on a name collision.

    Returns one row per pair and feature, including features that no model uses.
    """
    exploded_features = F.explode(features.build_feature_map()).alias(
        "feature", "feature_value"
    )
    return load_pairs(spark, data_dir).select(*PAIR_KEY, exploded_features)


def align_features(
    spark: SparkSession, data_dir: str, model_name: str = "pilot"
) -> DataFrame:
    """Align each pair's features with an exported model's inputs, as raw and scaled values.

    Returns one row per pair and input, with nulls for missing features.
    """
    model = load_exported_model(spark, data_dir, model_name)
    aligned_df = features.align_model_inputs(load_pairs(spark, data_dir), model)
    return aligned_df.select(
        *PAIR_KEY, "input_no", "field_name", "raw_value", "scaled_value"
    )


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which serving features no model uses, and which model inputs are often missing.

    Returns one row per feature that appears in any pair or stored model.
    """
    models_df = read_table(spark, data_dir, "tree_models")
    return features.compute_coverage(load_pairs(spark, data_dir), models_df)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training set and the served pairs.

    Ages are binned by decade and all other features by value from 0 to 5. Missing counts default
    to 0. A population stability index (PSI) above about 0.2 usually calls for retraining.
    """
    return features.compute_drift(
        load_customer_vectors(spark, data_dir, "train"), load_pairs(spark, data_dir)
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature per split: missing values, range and quantiles."""
    return features.profile_features(load_customer_vectors(spark, data_dir), "split")


def attach_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the examples table: each customer's features with their binary label.

    Features and labels are joined by key. ``label_orphans`` lists the excluded customers.
    """
    examples_df = examples(spark, data_dir)
    wide_df = examples_df.selectExpr(
        "idx", "split", *CUSTOMER_FEATURES.unpack(), "label"
    )
    return save_table(wide_df, f"{resolve_output_dir(spark, output_dir)}/examples")


def label_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers excluded from the examples because they lack features or a valid label.

    Reports the first problem that applies: 'no_features', 'no_label' or 'bad_label'.
    """
    labels_df = read_table(spark, data_dir, "session_labels")
    return find_orphans(read_table(spark, data_dir, "session_features"), labels_df)


def standardize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a scaler on the training split only, then standardize all customers' features.

    Returns one row per customer. Nulls are preserved, and constant features are scaled to 0.
    """
    scaler_df = fit_scaler(load_customer_vectors(spark, data_dir, "train"), FEATURES)
    saved_scaler_df = save_table(
        scaler_df, f"{resolve_output_dir(spark, output_dir)}/scaler"
    )
    scaled_df = apply_scaler(load_customer_vectors(spark, data_dir), saved_scaler_df)
    return scaled_df.selectExpr("idx", "split", *CUSTOMER_FEATURES.unpack())


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training examples into three stratified, unshuffled folds.

    Each fold holds a contiguous third of each label's examples, ordered by idx.
    """
    return load_examples_with_folds(spark, data_dir).select("idx", "label", "fold")


def fold_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scaler for each cross-validation fold, excluding its held-out examples.

    Returns one row per fold and feature.
    """
    return fit_fold_scalers(
        load_examples_with_folds(spark, data_dir), FEATURES, NUM_FOLDS
    ).drop("position")
