"""Tests that scoring matches a reference tree traversal and that models round-trip through PMML."""

import random
from dataclasses import replace
from statistics import fmean

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import (
    get_final_plan,
    reference_margin,
    random_model,
    collect_sorted_rows,
    write_tables,
)
from vitrine.models import ensemble
from vitrine.models.ensemble import Input, Node, TreeEnsemble, load_models, model_table
from vitrine.models.layouts import FeatureVector
from vitrine.models.pmml import (
    ModelDocument,
    ModelFileError,
    VerificationSample,
    parse_pmml,
    serialize_pmml,
)
from vitrine.models.scoring import margin, score, staged_margins
from vitrine.models.store import parse_verified_model
from vitrine.operators.decisions import score_pairs
from vitrine.plans.evaluation import permutation_importance
from vitrine.plans.models import publish_model, verify_model
from vitrine.schemas import DEMOGRAPHIC_FEATURES

FEATURE_NAMES = ("age", "cat1", "it's <茶器>")
LAYOUT = FeatureVector(FEATURE_NAMES)
# The first shape is scored as a column expression and the others in Arrow batches.
ENSEMBLE_SHAPES = [(2, 2), (12, 4), (2, 11)]
PAIR_SCHEMA = "uuid long, age int, man int, woman int, products map<string, int>"


def random_feature_vectors(count: int = 200) -> list[list]:
    rng = random.Random(0)
    return [
        [rng.choice([None, -1, 0, 1, 2, 3, 999]) for _ in FEATURE_NAMES]
        for _ in range(count)
    ]


@pytest.fixture
def vectors(spark):
    return spark.createDataFrame(
        list(enumerate(random_feature_vectors())), "idx long, features array<int>"
    )


@pytest.mark.parametrize("shape", ENSEMBLE_SHAPES)
def test_vector_margins_match_reference(vectors, shape):
    model = random_model((*FEATURE_NAMES, "not in the data"), *shape)
    expected = [
        reference_margin(model, dict(zip(FEATURE_NAMES, row)))
        for row in random_feature_vectors()
    ]
    assert collect_sorted_rows(score(vectors, model, LAYOUT), "idx", "margin") == list(
        enumerate(expected)
    )


@pytest.mark.parametrize("shape", ENSEMBLE_SHAPES[:2])
@pytest.mark.parametrize(("on_absent", "absent"), [("missing", None), ("zero", 0)])
def test_pair_margins_match_reference(spark, shape, on_absent, absent):
    model = random_model((*FEATURE_NAMES, "man"), *shape)
    products = [
        {name: n for name, n in zip(FEATURE_NAMES, row) if n is not None} | {"Cat1": 5}
        for row in random_feature_vectors()
    ] + [{}]
    pairs_df = spark.createDataFrame(
        [(n, 2, 1, 0, counts) for n, counts in enumerate(products)], PAIR_SCHEMA
    )
    defaults = dict.fromkeys(FEATURE_NAMES, absent) | {"age": 2, "man": 1}
    expected = [reference_margin(model, defaults | counts) for counts in products]
    actual = collect_sorted_rows(
        score_pairs(pairs_df, model, "t", on_absent), "uuid", "margin", "value"
    )
    assert actual == [(n, value, int(value > 0)) for n, value in enumerate(expected)]


def test_error_policy_reports_absent_inputs(spark):
    model = random_model(("age", "cat1", "cat2"), 1, 1)
    pairs_df = spark.createDataFrame(
        [(1, 30, 0, 1, {"cat1": 0, "cat2": 1})], PAIR_SCHEMA
    )
    assert score_pairs(pairs_df, model, "t", "error").count() == 1
    incomplete_df = spark.createDataFrame([(2, 30, 0, 1, {"cat1": 4})], PAIR_SCHEMA)
    with pytest.raises(SparkRuntimeException, match="customer 2 lacks cat2"):
        score_pairs(incomplete_df, model, "t", "error").collect()


@pytest.mark.parametrize("copies", [1, 20])
def test_scoring_supports_separate_missing_value_branch(vectors, copies):
    def build_tree(tree_id: int) -> list[Node]:
        leaves = [
            Node(tree_id, node, leaf=leaf)
            for node, leaf in [(1, -1.0), (2, 0.0), (3, 1.0)]
        ]
        return [*leaves, Node(tree_id, 0, "age", "<", 1.0, 1, 2, 3)]

    model = TreeEnsemble(
        0.0, (Input("age"),), tuple(n for t in range(copies) for n in build_tree(t))
    )
    leaves = [1 if age is None else -(age < 1) for age, *_ in random_feature_vectors()]
    actual = collect_sorted_rows(
        score(vectors, model, LAYOUT), "idx", "margin", "prediction"
    )
    assert actual == [
        (n, copies * leaf, int(leaf > 0)) for n, leaf in enumerate(leaves)
    ]


def test_leaf_only_trees_return_constant_margin(vectors):
    model = TreeEnsemble(
        0.5, (Input("age"),), tuple(Node(t, 0, leaf=0.25) for t in range(40))
    )
    assert collect_sorted_rows(vectors.select(margin(model, LAYOUT)).distinct()) == [
        (10.5,)
    ]


def test_staged_margins_match_truncated_ensembles(vectors):
    model = random_model(FEATURE_NAMES, 5, 3)
    expected = [
        [
            reference_margin(model.first_trees(count), dict(zip(FEATURE_NAMES, row)))
            for count in range(1, 6)
        ]
        for row in random_feature_vectors()
    ]
    staged_df = vectors.select("idx", staged_margins(model, LAYOUT))
    assert collect_sorted_rows(staged_df) == list(enumerate(expected))


def test_scoring_does_not_shuffle_and_uses_at_most_one_udf(vectors):
    plans = [
        get_final_plan(score(vectors, random_model(FEATURE_NAMES, *s), LAYOUT))
        for s in ENSEMBLE_SHAPES[:2]
    ]
    assert [plan.count("walk_trees") for plan in plans] == [0, 1]
    assert not any("Exchange" in plan for plan in plans)


def test_permutation_importance_averages_over_all_replacements(spark, tmp_path):
    names = DEMOGRAPHIC_FEATURES
    rows = random_feature_vectors(40)
    model = random_model(names[:2], 6, 3)
    model = replace(model, inputs=(*model.inputs, Input(names[2])))
    labelled = [(dict(zip(names, row)), int((row[0] or 0) > 0)) for row in rows]

    def compute_accuracy(overrides: dict) -> float:
        return fmean(
            (reference_margin(model, features | overrides) > 0) == label
            for features, label in labelled
        )

    data_dir = write_tables(
        tmp_path,
        session_features=[(idx, "test", *row) for idx, row in enumerate(rows)] * 2,
        session_labels=[(idx, label) for idx, (_, label) in enumerate(labelled)],
        tree_models=[("champion", *model.to_record().values())],
    )
    actual = collect_sorted_rows(permutation_importance(spark, data_dir))
    for (feature, used, baseline, drop), name in zip(actual, names, strict=True):
        permuted_accuracy = fmean(
            compute_accuracy({name: features[name]}) for features, _ in labelled
        )
        assert (feature, used, baseline) == (
            name,
            name != names[2],
            compute_accuracy({}),
        )
        assert drop == (pytest.approx(baseline - permuted_accuracy) if used else 0)


def test_pmml_round_trip_preserves_document():
    document = ModelDocument(
        random_model(FEATURE_NAMES, 5, 4),
        [VerificationSample({FEATURE_NAMES[2]: 2.0}, 1), VerificationSample({}, 0)],
    )
    pmml = serialize_pmml(document)
    assert parse_pmml(pmml) == document
    reformatted_pmml = pmml.replace("><", ">\n  <").replace(
        "<PMML ", '<PMML xmlns="urn:example" '
    )
    assert parse_pmml(reformatted_pmml) == document


def test_invalid_documents_are_reported_and_rejected(spark, tmp_path):
    model = random_model(FEATURE_NAMES, 3, 2)
    correct_sample = VerificationSample(
        {"age": 1.0}, int(reference_margin(model, {"age": 1}) > 0)
    )
    flipped_sample = correct_sample._replace(expected=1 - correct_sample.expected)
    valid_pmml = serialize_pmml(ModelDocument(model, [correct_sample]))
    # Synthetic documents; all but one are intentionally invalid.
    documents = {
        "malformed": valid_pmml[:-20],
        "mismatch": serialize_pmml(
            ModelDocument(model, [correct_sample, flipped_sample, flipped_sample])
        ),
        "ok": valid_pmml,
        "unsupported": "<PMML><RegressionModel/></PMML>",
    }
    data_dir = write_tables(tmp_path, model_files=list(documents.items()))
    assert collect_sorted_rows(verify_model(spark, data_dir)) == [
        ("malformed", "malformed", None, None, None, None),
        ("mismatch", "mismatch", 3, 3, 3, 2),
        ("ok", "ok", 3, 3, 1, 0),
        ("unsupported", "unsupported", None, None, None, None),
    ]
    assert parse_verified_model(documents.pop("ok")) == model
    for status, pmml in documents.items():
        with pytest.raises(ModelFileError, match=status):
            parse_verified_model(pmml)


def test_invalid_label_does_not_affect_other_files(spark, tmp_path):
    model = random_model(FEATURE_NAMES, 3, 2)
    correct_sample = VerificationSample({}, int(reference_margin(model, {}) > 0))
    valid_pmml = serialize_pmml(ModelDocument(model, [correct_sample, correct_sample]))
    label_xml = f"<predicted_label>{correct_sample.expected}<"
    # Synthetic labels that no model can predict.
    corrupted = {
        label: valid_pmml.replace(label_xml, f"<predicted_label>{label}<", 1)
        for label in ("INF", "yes")
    }
    data_dir = write_tables(
        tmp_path, model_files=[*corrupted.items(), ("intact", valid_pmml)]
    )
    actual = collect_sorted_rows(
        verify_model(spark, data_dir), "model_name", "status", "mismatches"
    )
    assert actual == [
        ("INF", "mismatch", 1),
        ("intact", "ok", 0),
        ("yes", "mismatch", 1),
    ]


def test_verification_sample_predictions_match_reference(spark, tmp_path):
    model = random_model(FEATURE_NAMES, 7, 4)
    records = [
        {n: v for n, v in zip(FEATURE_NAMES, row) if v is not None}
        for row in random_feature_vectors()
    ]
    samples = [
        VerificationSample(values, int(reference_margin(model, values) > 0))
        for values in records
    ]
    flipped = [VerificationSample(values, 1 - expected) for values, expected in samples]
    documents = [
        serialize_pmml(ModelDocument(model, sample_set))
        for sample_set in (samples, flipped)
    ]
    data_dir = write_tables(tmp_path, model_files=list(zip("ab", documents)))
    actual = collect_sorted_rows(
        verify_model(spark, data_dir), "model_name", "mismatches"
    )
    assert actual == [("a", 0), ("b", 200)]


@pytest.mark.parametrize(
    ("ours", "theirs"),
    [
        ('Method="sum"', 'Method="average"'),
        ('Method="modelChain"', 'Method="selectFirst"'),
        ('coefficient="1"', 'coefficient="-1"'),
        ('"logit"', '"probit"'),
        ('Strategy="defaultChild"', 'Strategy="lastPrediction"'),
        ('function="-"', 'function="+"'),
        (
            '<MiningField name="age"',
            '<MiningField missingValueReplacement="0" name="age"',
        ),
        ('<Segment id="1"><True', '<Segment id="1"><False'),
    ],
)
def test_unsupported_pmml_semantics_are_rejected(ours, theirs):
    pmml = serialize_pmml(ModelDocument(random_model(FEATURE_NAMES, 3, 2)))
    with pytest.raises(ModelFileError, match="unsupported"):
        parse_pmml(pmml.replace(ours, theirs))


def test_publishing_preserves_missing_value_branch(spark, tmp_path):
    leaves = [
        Node(0, node, leaf=leaf) for node, leaf in [(1, -1.0), (2, -2.0), (3, 1.0)]
    ]
    root = Node(0, 0, "age", "<", 1.0, 1, 2, 3)
    model = TreeEnsemble(0.0, (Input("age", 2, 3),), (root, *leaves))
    assert parse_pmml(serialize_pmml(ModelDocument(model))).model == model
    data_dir = write_tables(
        tmp_path,
        session_features=[(idx, "test", age) for idx, age in enumerate([1, 9, None])],
        tree_models=[("three ways", *model.to_record().values())],
    )
    assert collect_sorted_rows(
        publish_model(spark, data_dir), "n_nodes", "shown", "mismatches"
    ) == [(4, 1, 0)]


def test_verify_model_reports_status_of_stored_files(spark, tiny_tables):
    results = {
        row.model_name: row for row in verify_model(spark, tiny_tables).collect()
    }
    assert {name: (row.status, row.n_trees) for name, row in results.items()} == {
        "live": ("ok", 200),
        "pilot": ("ok", 12),
        "autumn": ("mismatch", 1),
        "upload": ("malformed", None),
        "linear": ("unsupported", None),
    }


def test_load_models_validates_names_and_node_limit(spark, monkeypatch):
    models = {
        "a": random_model(FEATURE_NAMES, 1, 2),
        "b": random_model(FEATURE_NAMES, 9, 3),
    }
    models_df = model_table(spark, models)
    assert load_models(models_df) == models
    with pytest.raises(LookupError, match="named c"):
        load_models(models_df, "a", "c")
    monkeypatch.setattr(ensemble, "MAX_LOADED_NODES", 10)
    assert load_models(models_df, "a") == {"a": models["a"]}
    with pytest.raises(Exception, match="at most 10 nodes"):
        load_models(models_df)
