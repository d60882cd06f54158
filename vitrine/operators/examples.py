"""Build labelled examples and assign cross-validation folds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.models.layouts import CUSTOMER_FEATURES, FeatureVector
from vitrine.operators.skew import with_running_sums

NUM_FOLDS = 3


def get_valid_labels(labels_df: DataFrame) -> DataFrame:
    """Keep labels that are 0 or 1 and deduplicate them by customer."""
    return labels_df.filter("label IN (0, 1)").dropDuplicates(["idx"])


def build_feature_vectors(
    features_df: DataFrame, layout: FeatureVector = CUSTOMER_FEATURES
) -> DataFrame:
    """Pack a wide table's feature columns into an array and deduplicate by customer.

    Rows with the same idx are exact duplicates. They are deduplicated before the shuffle, whose
    partitioning is then reused by any join on idx.
    """
    return layout.pack(features_df).dropDuplicates(["idx"])


def join_labels(vectors_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Join valid labels to feature vectors on ``idx``, never by row position."""
    # Both sides are already partitioned by idx, so a broadcast join would only add overhead.
    return vectors_df.join(get_valid_labels(labels_df).hint("merge"), "idx")


def find_orphans(features_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return customers missing features or a valid label, with the first applicable ``problem``."""
    feature_keys_df = features_df.selectExpr(
        "idx", "split", "true AS has_features"
    ).dropDuplicates(["idx"])
    label_keys_df = labels_df.selectExpr(
        "idx", "label", "true AS has_label"
    ).dropDuplicates(["idx"])
    problem_sql = """CASE
        WHEN has_features IS NULL THEN 'no_features'
        WHEN has_label IS NULL THEN 'no_label'
        WHEN (label IN (0, 1)) IS NOT true THEN 'bad_label'
    END AS problem"""
    customers_df = feature_keys_df.join(label_keys_df, "idx", "full")
    return customers_df.selectExpr("idx", problem_sql, "split", "label").filter(
        "problem IS NOT NULL"
    )


def with_folds(
    examples_df: DataFrame, segment: Column, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Add a stratified, unshuffled ``fold`` by splitting each label into equal contiguous idx ranges.

    ``segment`` buckets ``idx`` into ranges so that ranking does not put each label in a single task.
    """
    segmented_df = examples_df.withColumn("segment", segment)
    ranked_df = with_running_sums(segmented_df, ["label"], ["idx"], {"rank": F.lit(1)})
    fold_col = F.expr(f"int({num_folds} * (rank - 1) DIV rank_total) AS fold")
    return ranked_df.select(*examples_df.columns, fold_col)
