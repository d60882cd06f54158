"""Random forest baseline for comparison with boosted trees."""

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.training.pipeline import prepare_training_vectors, with_vector


def fit_forest(
    examples: DataFrame, num_trees: int = 60, max_depth: int = 8, seed: int = 42
) -> RandomForestClassificationModel:
    """Fit MLlib's random forest on materialized examples. Null features are filled with 0."""
    classifier = RandomForestClassifier(
        featuresCol="vector",
        probabilityCol="votes",
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=10,
        featureSubsetStrategy="onethird",
        seed=seed,
    )
    return classifier.fit(prepare_training_vectors(examples))


def predict_forest(df: DataFrame, model: RandomForestClassificationModel) -> DataFrame:
    """Add the ``probability`` of label 1 and the ``prediction`` to each row."""
    scored_df = model.transform(with_vector(df))
    probability_df = scored_df.select(
        *df.columns, vector_to_array(F.col("votes"))[1].alias("probability")
    )
    return probability_df.selectExpr("*", "int(probability > 0.5) AS prediction")
