"""Import and export tables of model files, and load individual models for serving."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitrine.functions.stats import predicted_class
from vitrine.models.ensemble import TreeEnsemble
from vitrine.models.layouts import FeatureVector
from vitrine.models.pmml import (
    ModelDocument,
    ModelFileError,
    VerificationSample,
    parse_pmml,
    serialize_pmml,
)
from vitrine.models.scoring import score
from vitrine.schemas import TABLE_SCHEMAS
from vitrine.sources import files
from vitrine.sources.tables import save_text_files, repartition_if_small
from vitrine.workspace import materialize

MAX_DOCUMENT_BYTES = 256 * 2**20
NUM_VERIFICATION_SAMPLES = 32

_IMPORT_SCHEMA = (
    f"{TABLE_SCHEMAS['tree_models']}, target string, n_trees int, fault string, detail string,"
    " samples array<struct<values: map<string, double>, expected: double>>"
)
_TREE_TRAVERSAL_SQL = """aggregate(sequence(1, size(nodes)), nodes[0], (at, _) -> CASE
    WHEN at.leaf IS NOT NULL THEN at
    WHEN nanvl(values[at.feature], NULL) IS NULL THEN nodes[at.missing_node]
    WHEN (values[at.feature] - at.mean) / at.scale < at.threshold THEN nodes[at.yes_node]
    WHEN at.op = '<=' AND (values[at.feature] - at.mean) / at.scale = at.threshold
        THEN nodes[at.yes_node]
    ELSE nodes[at.no_node]
END).leaf"""


def _parse_model_record(text: str | None) -> dict:
    try:
        model, samples, target = parse_pmml(text or "")
    except ModelFileError as error:
        return {"fault": error.status, "detail": error.detail}
    metadata = {"target": target, "n_trees": len(model.trees)}
    return (
        model.to_record()
        | metadata
        | {"samples": [sample._asdict() for sample in samples]}
    )


def import_documents(model_files_df: DataFrame) -> DataFrame:
    """Parse a table of model files in parallel on the executors, returning one row per file.

    The result has the ``tree_models`` columns plus ``samples``. If a file cannot be parsed, these
    are null, ``fault`` is 'malformed' or 'unsupported', and ``detail`` describes the error.
    """
    schema = StructType.fromDDL(_IMPORT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch["model_name"], batch["pmml"]):
                record = {
                    "model_name": name.as_py(),
                    **_parse_model_record(text.as_py()),
                }
                yield pa.RecordBatch.from_pylist([record], arrow_schema)

    return repartition_if_small(
        model_files_df.select("model_name", "pmml"), "model_name"
    ).mapInArrow(parse_batches, schema)


def _score_samples(imported_df: DataFrame) -> DataFrame:
    """Compute each verification sample's ``margin`` by joining it to every tree of its model."""
    inputs_df = imported_df.select(
        "model_name", F.inline("inputs").alias("feature", "mean", "scale")
    )
    nodes_df = imported_df.where("size(samples) > 0").select(
        "model_name", F.inline("nodes")
    )
    nodes_df = nodes_df.join(inputs_df, ["model_name", "feature"], "left")
    node_entry = F.struct(
        "node", F.struct(*nodes_df.drop("model_name", "tree", "node").columns)
    )
    trees_df = nodes_df.groupBy("model_name", "tree").agg(
        F.map_from_entries(F.collect_list(node_entry)).alias("nodes")
    )
    exploded_df = imported_df.select(
        "model_name", "base_margin", F.posexplode("samples")
    )
    samples_df = exploded_df.select("model_name", "base_margin", "pos", "col.*")
    leaves_df = samples_df.join(trees_df, "model_name", "left").withColumn(
        "leaf", F.expr(_TREE_TRAVERSAL_SQL)
    )
    margin_sql = """aggregate(sort_array(collect_list((tree, leaf))), base_margin,
        (so_far, step) -> so_far + coalesce(step.leaf, 0D))"""
    return leaves_df.groupBy("model_name", "pos", "base_margin", "expected").agg(
        F.expr(f"nanvl({margin_sql}, NULL) AS margin")
    )


def verify_documents(imported_df: DataFrame) -> DataFrame:
    """Add ``mismatches`` and ``status`` to the persisted output of ``import_documents``.

    A mismatch is a verification sample whose predicted class differs from the expected one. The
    status is the file's ``fault`` if set, otherwise 'mismatch' or 'ok'.
    """
    is_mismatch = ~predicted_class(F.col("margin")).eqNullSafe(F.col("expected"))
    mismatch_counts_df = (
        _score_samples(imported_df).where(is_mismatch).groupBy("model_name").count()
    )
    return imported_df.join(mismatch_counts_df, "model_name", "left").selectExpr(
        "* EXCEPT (count, fault, detail)",
        "if(fault IS NULL, int(coalesce(count, 0)), NULL) AS mismatches",
        "coalesce(fault, if(count > 0, 'mismatch', 'ok')) AS status",
        "coalesce(detail, count || ' sample records get another class') AS detail",
    )


def export_documents(models_df: DataFrame, output_dir: str) -> DataFrame:
    """Write one PMML file per model row, then read the files back as a DataFrame."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for record in (row.as_py() for row in batch.to_struct_array()):
                text = serialize_pmml(ModelDocument(TreeEnsemble.from_record(record)))
                yield pa.record_batch(
                    {"model_name": [record["model_name"]], "pmml": [text]}
                )

    documents_df = repartition_if_small(models_df, "model_name").mapInArrow(
        serialize_batches, TABLE_SCHEMAS["model_files"]
    )
    return save_text_files(documents_df, output_dir, by="model_name", whole_files=True)


def export_model(model: TreeEnsemble, examples_df: DataFrame, path: str) -> None:
    """Write a PMML file, scoring a subset of the training examples as its verification samples."""
    layout = FeatureVector(tuple(model.input_names))
    # Materialize first, or Spark would push scoring below the limit and sort all examples.
    sampled_df = materialize(
        examples_df.orderBy(F.xxhash64("idx")).limit(NUM_VERIFICATION_SAMPLES)
    )
    samples = [
        VerificationSample(
            {n: v for n, v in zip(layout.names, row.features) if v is not None},
            row.prediction,
        )
        for row in score(sampled_df, model, layout).collect()
    ]
    files.write_text(
        examples_df.sparkSession, path, serialize_pmml(ModelDocument(model, samples))
    )


def parse_verified_model(text: str | bytes) -> TreeEnsemble:
    """Parse a model from PMML. Raises ``ModelFileError`` if parsing or verification fails."""
    document = parse_pmml(text)
    if mismatches := document.mismatches():
        detail = (
            f"{mismatches} of {len(document.samples)} sample records get another class"
        )
        raise ModelFileError("mismatch", detail)
    return document.model


def load_model_file(spark: SparkSession, path: str) -> TreeEnsemble:
    """Load and verify the model file at ``path``."""
    return parse_verified_model(files.read_bytes(spark, path, MAX_DOCUMENT_BYTES))


def get_document_text(model_files_df: DataFrame, model_name: str) -> str:
    """Return the PMML text of the named model from a table of model files."""
    within_size_limit = F.octet_length("pmml") <= MAX_DOCUMENT_BYTES
    row = model_files_df.where(
        (F.col("model_name") == model_name) & within_size_limit
    ).first()
    if row is None:
        raise LookupError(
            f"no model file of at most {MAX_DOCUMENT_BYTES} bytes is named {model_name}"
        )
    return row["pmml"]
