"""Tests that boosting passes transfer only the data they need and return splits, not histograms."""

import pickle

import pytest
from pyspark.sql import DataFrame

from tests.support import executed_plans, random_model, write_tables
from vitrine.models.ensemble import Input
from vitrine.models.pmml import parse_pmml
from vitrine.models.store import NUM_VERIFICATION_SAMPLES, export_model

NUM_EXAMPLES = 1200
FEATURE_NAMES = ("a", "b")
INPUTS = [Input(name) for name in FEATURE_NAMES]


def make_noisy_examples(spark) -> DataFrame:
    """Build examples in three folds, with hundreds of distinct values per feature."""
    return spark.range(NUM_EXAMPLES).selectExpr(
        "id AS idx",
        "array(pmod(hash(id, 1), 300), pmod(hash(id, 2), 300)) AS features",
        "int(features[0] + features[1] > pmod(hash(id, 3), 600)) AS label",
        "int(id % 3) AS fold",
    )


def write_noisy_tables(spark, data_dir) -> str:
    """Write the examples as feature and label tables, using fold 0 as the test split."""
    rows = make_noisy_examples(spark).collect()
    return write_tables(
        data_dir,
        session_features=[
            (r.idx, "train" if r.fold else "test", *r.features) for r in rows
        ],
        session_labels=[(r.idx, r.label) for r in rows],
    )


def test_export_selects_verification_samples_without_global_sort(spark, tmp_path):
    path = tmp_path / "model.pmml"
    with executed_plans(spark) as plans:
        export_model(
            random_model(FEATURE_NAMES, 20, 4), make_noisy_examples(spark), str(path)
        )
    assert "rangepartitioning" not in "".join(plans)
    assert len(parse_pmml(path.read_text()).samples) == NUM_VERIFICATION_SAMPLES
