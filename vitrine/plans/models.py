"""Jobs that import, verify, export and apply models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.models.ensemble import load_models
from vitrine.models.scoring import margin, score, score_with_models
from vitrine.models.store import verify_documents, export_documents, import_documents
from vitrine.operators.features import compare_missing_input_policies
from vitrine.plans.inputs import (
    load_customer_vectors,
    load_exported_model,
    load_pairs,
    load_stored_model,
    load_stored_models,
)
from vitrine.sources.tables import read_table, save_table
from vitrine.workspace import cached, resolve_output_dir, materialize

_MARGIN_TOLERANCE = 1e-9


def import_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the model files into tables of models, inputs and nodes, and return all tree nodes.

    The ``models`` table also lists malformed or unsupported files, with the reason.
    """
    work_dir = resolve_output_dir(spark, output_dir)
    with cached(
        import_documents(read_table(spark, data_dir, "model_files"))
    ) as imported_df:
        save_table(imported_df.drop("samples"), f"{work_dir}/models")
        fields_df = imported_df.selectExpr(
            "model_name", "posexplode(inputs) AS (input_no, input)"
        )
        inputs_df = save_table(
            fields_df.select("model_name", "input_no", "input.*"), f"{work_dir}/inputs"
        )
        nodes_df = save_table(
            imported_df.select("model_name", F.inline("nodes")), f"{work_dir}/nodes"
        )
    features_df = inputs_df.withColumnRenamed("field_name", "feature")
    return nodes_df.join(features_df, ["model_name", "feature"], "left").select(
        *("model_name", "tree", "node", "feature", "input_no", "mean", "scale"),
        *("op", "threshold", "yes_node", "no_node", "missing_node", "leaf"),
    )


def _verify_model_files(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return verify_documents(
        materialize(import_documents(read_table(spark, data_dir, table)))
    )


def verify_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each model file before deployment by scoring its embedded sample records.

    Returns one row per file with its status: 'malformed', 'unsupported', 'mismatch' or 'ok'.
    """
    count_exprs = (
        "array_size(inputs) AS n_inputs",
        "n_trees",
        "array_size(samples) AS n_samples",
    )
    verification_df = _verify_model_files(spark, data_dir, "model_files")
    return verification_df.selectExpr(
        "model_name", "status", *count_exprs, "mismatches"
    )


def publish_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored models to files, and verify the round trip by scoring all customers.

    Returns one row per reloaded file. ``mismatches`` counts margins that differ from the stored
    model's and should be 0.
    """
    models_df = read_table(spark, data_dir, "tree_models")
    documents_df = export_documents(
        models_df, f"{resolve_output_dir(spark, output_dir)}/model_files"
    )
    reloaded_df = materialize(import_documents(documents_df))
    stored_models = load_models(models_df)
    margin_structs = [
        F.struct(F.lit(name), margin(model), margin(stored_models[name]))
        for name, model in load_models(reloaded_df).items()
    ]
    margins_schema = (
        "array<struct<model_name: string, exported: double, stored: double>>"
    )
    comparison_df = (
        load_customer_vectors(spark, data_dir)
        .select(F.inline(F.array(*margin_structs).cast(margins_schema)))
        .groupBy("model_name")
        .agg(
            F.expr("count_if(exported > 0) AS shown"),
            F.expr(
                f"count_if(abs(exported - stored) > {_MARGIN_TOLERANCE}D) AS differing"
            ),
        )
    )
    return reloaded_df.join(comparison_df, "model_name", "left").selectExpr(
        "model_name",
        "array_join(inputs.field_name, ',') AS feature_names",
        "target",
        "base_margin",
        "n_trees",
        "array_size(nodes) AS n_nodes",
        "coalesce(shown, 0) AS shown",
        "coalesce(differing, 0) AS mismatches",
    )


def predict_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "champion",
) -> DataFrame:
    """Score all customers with a stored model, and overwrite the scores table.

    Returns one row per customer. Null features are treated as missing, not as 0.
    """
    model = load_stored_model(spark, data_dir, model_name)
    scored_df = score(load_customer_vectors(spark, data_dir), model)
    output_df = scored_df.select("idx", "margin", "probability", "prediction")
    return save_table(output_df, f"{resolve_output_dir(spark, output_dir)}/scores")


def score_imported(
    spark: SparkSession, data_dir: str, model_name: str = "live"
) -> DataFrame:
    """Verify a model file, then score all customers with it.

    Returns one row per customer. Null features are treated as missing, not as 0.
    """
    model = load_exported_model(spark, data_dir, model_name)
    scored_df = score(load_customer_vectors(spark, data_dir), model)
    return scored_df.selectExpr(
        "idx", "margin", "probability", "prediction AS predicted_label"
    )


def score_foreign_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the models exported by third-party tools, and score all customers with each.

    Files that cannot be imported accurately or fail verification against their sample records are
    written to the ``refused`` table with the reason. Returns one row per accepted model and
    customer. If a model produces no prediction, margin and probability are null and value is 0.
    """
    verification_df = materialize(
        _verify_model_files(spark, data_dir, "foreign_model_files")
    )
    rejected_df = verification_df.filter("status != 'ok'").select(
        "model_name", "status", "detail"
    )
    save_table(rejected_df, f"{resolve_output_dir(spark, output_dir)}/refused")
    scored_df = score_with_models(
        load_customer_vectors(spark, data_dir),
        load_models(verification_df.filter("status = 'ok'")),
    )
    return scored_df.selectExpr(
        "model_name", "idx", "margin", "probability", "prediction AS value"
    )


def score_missing_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored model's decisions with absent inputs treated as missing, 0 or an error.

    ``incomplete`` counts the pairs that the 'error' policy would reject, and ``flipped`` counts
    those on which the other two policies disagree.
    """
    return compare_missing_input_policies(
        load_pairs(spark, data_dir), load_stored_models(spark, data_dir)
    )
