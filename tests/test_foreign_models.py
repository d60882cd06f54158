"""Tests that third-party PMML model scores match a reference evaluator that walks the XML."""

import math
import operator
import random
from xml.etree.ElementTree import Element, fromstring

import pytest

from tests.support import reference_margin, collect_sorted_rows, read_table_rows
from vitrine.models.pmml import ModelDocument, parse_pmml, serialize_pmml
from vitrine.models.store import parse_verified_model
from vitrine.plans.models import score_foreign_models
from vitrine.schemas import FEATURES

OPERATORS = {
    "lessThan": operator.lt,
    "lessOrEqual": operator.le,
    "greaterThan": operator.gt,
    "greaterOrEqual": operator.ge,
}


class ReferencePmmlEvaluator:
    """Evaluate a PMML document directly from its XML elements."""

    def __init__(self, pmml: str):
        root = fromstring(pmml)
        self.trees = root.findall(".//{*}TreeModel")
        self.derived = root.findall(".//{*}DerivedField")
        self.base = float(
            root.find(".//{*}RegressionTable[@targetCategory='1']").get("intercept")
        )

    def margin(self, features: dict) -> float | None:
        values = dict(features)
        for field in self.derived:
            (source, mean), scale = field[0]
            if (value := features.get(source.get("field"))) is not None:
                values[field.get("name")] = (value - float(mean.text)) / float(
                    scale.text
                )
        scores = [
            self._score(tree, tree.find("{*}Node"), values) for tree in self.trees
        ]
        return None if None in scores else self.base + sum(map(float, scores))

    def _score(self, tree: Element, node: Element, values: dict) -> str | None:
        children = node.findall("{*}Node")
        for child in children:
            predicate = child[0].attrib
            value = values.get(predicate.get("field"))
            if predicate and value is None:
                if tree.get("missingValueStrategy") == "defaultChild":
                    default_child = node.find(f"*[@id='{node.get('defaultChild')}']")
                    return self._score(tree, default_child, values)
            elif not predicate or OPERATORS[predicate["operator"]](
                value, float(predicate["value"])
            ):
                return self._score(tree, child, values)
        use_node_score = (
            not children or tree.get("noTrueChildStrategy") == "returnLastPrediction"
        )
        return node.get("score") if use_node_score else None


def random_pmml_document(rng: random.Random) -> str:
    """Generate random PMML with up to three children per node and multiple scalings of an input."""
    scalings = {"a up": ("a", 0.3, 0.7), "a down": ("a", 1, -3), "b up": ("b", -1, 0.1)}
    fields = scalings | {"a": ("a", 0, 1)}

    def build_node(node_id: str, predicate: str, depth: int) -> str:
        child_ids = [f"{node_id}.{n}" for n in range(rng.randint(1, 3) if depth else 0)]
        score_attr = f'score="{rng.uniform(-1, 1)}"' if rng.random() < 0.9 else ""
        default_attr = f'defaultChild="{rng.choice(child_ids)}"' if child_ids else ""
        children = "".join(
            build_node(child_id, build_predicate(), depth - 1) for child_id in child_ids
        )
        return f'<Node id="{node_id}" {score_attr} {default_attr}>{predicate}{children}</Node>'

    def build_predicate() -> str:
        field, (_, mean, scale) = rng.choice(list(fields.items()))
        threshold = (rng.randrange(2) - mean) / scale
        attrs = f'operator="{rng.choice(list(OPERATORS))}" value="{threshold}"'
        return (
            "<True/>"
            if rng.random() < 0.3
            else f'<SimplePredicate field="{field}" {attrs}/>'
        )

    missing_value_strategy = rng.choice(["none", "defaultChild"])
    no_true_child_strategy = rng.choice(
        ["returnLastPrediction", "returnNullPrediction"]
    )
    derived_fields = "".join(
        f'<DerivedField name="{name}"><Apply function="/"><Apply function="-">'
        f'<FieldRef field="{source}"/><Constant>{mean}</Constant></Apply>'
        f"<Constant>{scale}</Constant></Apply></DerivedField>"
        for name, (source, mean, scale) in scalings.items()
    )
    return f"""<PMML xmlns="urn:example"><MiningModel>
        <MiningSchema><MiningField name="a"/><MiningField name="b"/></MiningSchema>
        <LocalTransformations>{derived_fields}</LocalTransformations>
        <Segmentation multipleModelMethod="modelChain"><Segment><True/><MiningModel>
            <Output><OutputField name="sum"/></Output>
            <Segmentation multipleModelMethod="sum"><Segment><Extension/><True/>
                <TreeModel missingValueStrategy="{missing_value_strategy}" noTrueChildStrategy="{no_true_child_strategy}">
                    {build_node("root", "<True/>", 3)}
                </TreeModel>
            </Segment></Segmentation>
        </MiningModel></Segment><Segment><True/><RegressionModel normalizationMethod="logit">
            <RegressionTable intercept="25e-2" targetCategory="1">
                <NumericPredictor name="sum" coefficient="1"/>
            </RegressionTable>
        </RegressionModel></Segment></Segmentation></MiningModel></PMML>"""


def test_random_trees_match_reference_before_and_after_round_trip():
    rows = [{"a": a, "b": b} for a in (None, -1, 0, 0.5, 1, 2) for b in (None, 0, 1, 2)]
    for seed in range(300):
        pmml = random_pmml_document(random.Random(seed))
        reference, parsed_model = ReferencePmmlEvaluator(pmml), parse_pmml(pmml).model
        round_trip_model = parse_pmml(serialize_pmml(ModelDocument(parsed_model))).model
        expected = [
            math.nan if (margin := reference.margin(row)) is None else margin
            for row in rows
        ]
        for model in (parsed_model, round_trip_model):
            assert [reference_margin(model, row) for row in rows] == pytest.approx(
                expected, nan_ok=True
            )


def test_stored_models_are_scored_or_rejected(spark, tiny_tables, tmp_path):
    scored_df = score_foreign_models(spark, tiny_tables, str(tmp_path))
    rejected_df = spark.read.parquet(f"{tmp_path}/refused").filter("detail IS NOT NULL")
    statuses = dict(collect_sorted_rows(rejected_df, "model_name", "status"))
    unsupported = dict.fromkeys(
        ["alder", "cedar", "hazel", "oak", "rowan"], "unsupported"
    )
    assert statuses == unsupported | {"larch": "mismatch", "willow": "malformed"}

    customer_features = {
        idx: values
        for idx, _, *values in read_table_rows(tiny_tables, "session_features")
    }
    expected = []
    for name, pmml in sorted(read_table_rows(tiny_tables, "foreign_model_files")):
        if name not in statuses:
            reference = ReferencePmmlEvaluator(pmml)
            assert len(parse_verified_model(pmml).trees) == len(reference.trees)
            for idx in sorted(customer_features):
                margin = reference.margin(dict(zip(FEATURES, customer_features[idx])))
                expected.append(
                    (name, idx, pytest.approx(margin), int((margin or 0) > 0))
                )
    assert collect_sorted_rows(scored_df.drop("probability")) == expected
    assert collect_sorted_rows(
        scored_df.filter("margin IS NULL").select("probability").distinct()
    ) == [(None,)]
