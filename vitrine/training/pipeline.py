"""Train an MLlib pipeline of a scaler and boosted trees, and convert it to a serving model."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.models.ensemble import MAX_LOADED_NODES, Input, Node, TreeEnsemble
from vitrine.training.bins import distinct_values
from vitrine.training.blocks import deal_examples
from vitrine.training.boosting import BoostParams
from vitrine.workspace import get_shared_root

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def with_vector(df: DataFrame) -> DataFrame:
    """Add ``features`` as a ``vector`` column. MLlib does not support nulls, so they become 0."""
    filled_features = F.expr("transform(features, value -> coalesce(value, 0D))")
    return df.withColumn("vector", array_to_vector(filled_features))


def prepare_training_vectors(examples: DataFrame) -> DataFrame:
    """Prepare materialized examples for an MLlib classifier."""
    return with_vector(deal_examples(examples)).withMetadata(
        "label", _BINARY_LABEL_METADATA
    )


def fit_pipeline(examples: DataFrame, params: BoostParams) -> PipelineModel:
    """Fit MLlib's scaler and first-order boosted trees, which have no regularization penalty."""
    get_shared_root(examples.sparkSession)
    scaler = StandardScaler(inputCol="vector", outputCol="scaled", withMean=True)
    classifier = GBTClassifier(
        featuresCol="scaled",
        maxIter=params.trees,
        maxDepth=params.depth,
        maxBins=params.max_bins or max([2, *distinct_values(examples).values()]),
        stepSize=params.rate,
        subsamplingRate=params.row_share,
        featureSubsetStrategy=str(float(params.feature_share)),
        seed=params.seed,
    )
    return Pipeline(stages=[scaler, classifier]).fit(prepare_training_vectors(examples))


def convert_pipeline(
    spark: SparkSession, path: str, feature_names: tuple[str, ...]
) -> TreeEnsemble:
    """Convert the pipeline at ``path`` to an ensemble on raw features with the same probabilities."""
    scaler, gbt_model = PipelineModel.load(path).stages
    if gbt_model.totalNumNodes > MAX_LOADED_NODES:
        raise ValueError(f"{path} has more than {MAX_LOADED_NODES} nodes")
    scales = (float(std) or 1.0 for std in scaler.std)
    inputs = tuple(map(Input, feature_names, map(float, scaler.mean), scales))
    weights, nodes = gbt_model.treeWeights, []
    nodes_df = spark.read.parquet(f"{path}/stages/1_{gbt_model.uid}/data").select(
        "treeID", "nodeData"
    )
    for tree_id, node in nodes_df.collect():
        if node.leftChild < 0:
            # MLlib's probability is the logistic function of twice the weighted sum.
            nodes.append(
                Node(tree_id, node.id, leaf=2 * weights[tree_id] * node.prediction)
            )
            continue
        name, mean, scale = inputs[node.split.featureIndex]
        (threshold,) = node.split.leftCategoriesOrThreshold
        left_child = node.leftChild
        right_child = node.rightChild
        default_child = left_child if -mean / scale <= threshold else right_child
        nodes.append(
            Node(
                tree_id,
                node.id,
                name,
                "<=",
                threshold,
                left_child,
                right_child,
                default_child,
            )
        )
    return TreeEnsemble(0.0, inputs, tuple(sorted(nodes)))
