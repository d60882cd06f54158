"""Read and write the PMML 4.4 documents that carry a model from training to serving.

A document contains the scaler as derived fields, a model chain (tree sum, then logit link), and
verification samples with the exporter's predictions. Documents from other tools are accepted with
any namespace, names and ids. Other ensemble methods, links and transformations are rejected.
"""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple
from xml.etree.ElementTree import Element, ParseError, SubElement, fromstring, tostring

import numpy as np

from vitrine.models.ensemble import Input, Node, TreeEnsemble
from vitrine.models.pmml_trees import (
    OPERATORS,
    build_ensemble,
    resolve_element_ids,
    get_predicate,
    parse_tree,
    require_supported,
)
from vitrine.models.walker import TreeEvaluator
from vitrine.schemas import TARGET

_OUTPUT_FIELD = "predicted_label"
_TREE_SUM_FIELD = "leaf_sum"
_SCALED_PREFIX = "scaled_"
_OPERATOR_NAMES = {comparison: name for name, comparison in OPERATORS.items()}


class ModelFileError(ValueError):
    """Raised for an invalid model file, with status 'malformed', 'unsupported' or 'mismatch'."""

    def __init__(self, status: str, detail: str):
        super().__init__(f"{status}: {detail}")
        self.status, self.detail = status, detail


class VerificationSample(NamedTuple):
    """Raw input values and their expected class. Missing values are omitted."""

    values: Mapping[str, float]
    expected: float | None


class ModelDocument(NamedTuple):
    """The model, verification samples and target name stored in a model file."""

    model: TreeEnsemble
    samples: Sequence[VerificationSample] = ()
    target: str = TARGET

    def mismatches(self) -> int:
        """Count the verification samples whose predicted class differs from the expected one."""
        evaluator = TreeEvaluator(self.model)
        samples = self.samples
        raw = [
            [s.values.get(name, np.nan) for s in samples]
            for name in evaluator.input_names
        ]
        margins = evaluator.margins(np.reshape(raw, (len(raw), len(samples))))
        return sum(int(margin > 0) != s.expected for margin, s in zip(margins, samples))


def parse_pmml(text: str | bytes) -> ModelDocument:
    """Parse a PMML document. Raises ``ModelFileError`` if it is malformed or unsupported."""
    try:
        root = fromstring(text)
    except (ParseError, LookupError, ValueError) as error:
        raise ModelFileError("malformed", str(error)) from error
    for element in root.iter():
        element.tag = element.tag.rpartition("}")[2]
    for element in root.findall(".//Extension/.."):
        element[:] = [child for child in element if child.tag != "Extension"]
    try:
        return _parse_model_chain(root)
    except (
        ArithmeticError,
        LookupError,
        RecursionError,
        TypeError,
        ValueError,
    ) as error:
        detail = (
            f"{error} is missing or unknown"
            if isinstance(error, KeyError)
            else str(error)
        )
        raise ModelFileError("unsupported", detail) from error


def _parse_model_chain(root: Element) -> ModelDocument:
    chain = _require_child(root, "MiningModel")
    for field in chain.iter("MiningField"):
        require_supported(
            field.get("missingValueReplacement"), "missingValueReplacement", None
        )
        require_supported(
            field.get("outliers", "asIs"), "the treatment of outliers", "asIs"
        )
    for target in chain.iter("Target"):
        require_supported(
            sorted(target.attrib.keys() - {"field", "optype"}),
            "a target's rescaling",
            [],
        )
    usage_types = {
        f.attrib["name"]: f.get("usageType")
        for f in chain.findall("MiningSchema/MiningField")
    }
    targets = [
        name for name, usage in usage_types.items() if usage in ("target", "predicted")
    ] or [TARGET]
    input_names = [name for name in usage_types if name not in targets]

    stages = _get_segments(chain, "modelChain")
    require_supported(len(stages), "the number of chained models", 2)
    sum_model = _require_child(stages[0], "MiningModel")
    fields = {name: Input(name) for name in input_names}
    for scope in (root, chain, sum_model):
        fields |= _parse_derived_fields(scope, input_names)
    segments = _get_segments(sum_model, "sum")
    nodes = []
    for tree_id, segment in zip(resolve_element_ids(segments), segments):
        tree = _require_child(segment, "TreeModel")
        nodes += parse_tree(
            tree, tree_id, fields | _parse_derived_fields(tree, input_names)
        )
    model = build_ensemble(
        _parse_intercept(_require_child(stages[1], "RegressionModel"), sum_model),
        input_names,
        fields,
        nodes,
    )
    return ModelDocument(
        model, list(_parse_verification_samples(chain, input_names)), targets[0]
    )


def _require_child(parent: Element, path: str) -> Element:
    child = parent.find(path)
    if child is None:
        raise ValueError(f"{parent.tag} has no {path}")
    return child


def _get_segments(model: Element, method: str) -> list[Element]:
    segmentation = _require_child(model, "Segmentation")
    require_supported(
        segmentation.get("multipleModelMethod"), "multipleModelMethod", method
    )
    segments = segmentation.findall("Segment")
    for segment in segments:
        require_supported(
            get_predicate(segment).tag, "the predicate of a segment", "True"
        )
    return segments


def _parse_intercept(link_model: Element, sum_model: Element) -> float:
    """Validate that the link is a plain logit of the tree sum and return its base margin."""
    require_supported(link_model.get("normalizationMethod"), "the link", "logit")
    table = _require_child(link_model, "RegressionTable[@targetCategory='1']")
    require_supported(
        [term.tag for term in table],
        "the list of the link's terms",
        ["NumericPredictor"],
    )
    for attribute in ("coefficient", "exponent"):
        require_supported(
            float(table[0].get(attribute, 1)), f"the {attribute} of the tree sum", 1
        )
    outputs = {
        field.get("name"): field for field in sum_model.findall("Output/OutputField")
    }
    output_feature = outputs[table[0].get("name")].get("feature", "predictedValue")
    require_supported(
        output_feature, "what the link takes of the tree sum", "predictedValue"
    )
    return float(table.attrib["intercept"])


def _parse_derived_fields(scope: Element, input_names: list[str]) -> dict[str, Input]:
    """Parse the scaled inputs declared by a document or model, keyed by derived field name."""
    expected_structure = [("Apply", "/", 2), ("Apply", "-", 2), ("FieldRef", None, 0)]
    expected_structure += [("Constant", None, 0)] * 2
    fields = {}
    for field in scope.findall("*/DerivedField"):
        name, parts = field.attrib["name"], field.findall(".//*")
        structure = [(part.tag, part.get("function"), len(part)) for part in parts]
        if structure != expected_structure or any(
            {"mapMissingTo", "defaultValue"} & {*p.attrib} for p in parts
        ):
            raise ValueError(f"{name} is not (input - constant) / constant")
        source = parts[2].get("field")
        mean = float(parts[3].text)
        scale = float(parts[4].text)
        if source not in input_names or not (
            scale and math.isfinite(mean) and math.isfinite(scale)
        ):
            raise ValueError(f"{name} does not scale an input by finite numbers")
        fields[name] = Input(source, mean, scale)
    return fields


def _parse_verification_samples(
    chain: Element, input_names: list[str]
) -> Iterator[VerificationSample]:
    """Yield verification samples. A missing or non-numeric expected class is always a mismatch."""
    fields = chain.findall("ModelVerification/VerificationFields/VerificationField")
    field_by_column = {
        f.get("column", "").rpartition(":")[2]: f.attrib["field"] for f in fields
    }
    for row in chain.findall("ModelVerification//row"):
        cells = {
            field_by_column.get(cell.tag, cell.tag): (cell.text or "").strip()
            for cell in row
        }
        try:
            expected = float(cells.get(_OUTPUT_FIELD, ""))
        except ValueError:
            expected = None
        yield VerificationSample(
            {name: float(cells[name]) for name in input_names if cells.get(name)},
            expected,
        )


def serialize_pmml(document: ModelDocument) -> str:
    """Serialize a document to PMML at full precision, so a round trip preserves every margin."""
    model, samples, target = document
    root = Element("PMML", version="4.4")
    _add_element(root, "Header", description="whether to show the category")
    data_dictionary = _add_element(root, "DataDictionary")
    transformations = _add_element(root, "TransformationDictionary")
    numeric_attrs = {"optype": "continuous", "dataType": "double"}
    for name, mean, scale in model.inputs:
        _add_element(data_dictionary, "DataField", name=name, **numeric_attrs)
        derived_field = _add_element(
            transformations, "DerivedField", name=_SCALED_PREFIX + name, **numeric_attrs
        )
        division = _add_element(derived_field, "Apply", function="/")
        difference = _add_element(division, "Apply", function="-")
        _add_element(difference, "FieldRef", field=name)
        _add_element(difference, "Constant").text = str(mean)
        _add_element(division, "Constant").text = str(scale)
    target_field = _add_element(
        data_dictionary,
        "DataField",
        name=target,
        optype="categorical",
        dataType="integer",
    )
    for label in (0, 1):
        _add_element(target_field, "Value", value=label)

    chain = _add_model(root, "MiningModel", model.input_names, target)
    _add_output(chain, _OUTPUT_FIELD, "integer")
    stages = _add_element(chain, "Segmentation", multipleModelMethod="modelChain")
    sum_model = _add_model(_add_segment(stages, 1), "MiningModel", model.input_names)
    _add_output(sum_model, _TREE_SUM_FIELD, "double")
    _add_trees(
        _add_element(sum_model, "Segmentation", multipleModelMethod="sum"), model
    )
    link_model = _add_model(
        _add_segment(stages, 2), "RegressionModel", [_TREE_SUM_FIELD], target
    )
    link_model.set("normalizationMethod", "logit")
    positive_table = _add_element(
        link_model, "RegressionTable", intercept=model.base_margin, targetCategory=1
    )
    _add_element(
        positive_table, "NumericPredictor", name=_TREE_SUM_FIELD, coefficient=1
    )
    _add_element(link_model, "RegressionTable", intercept=0, targetCategory=0)
    if samples:
        _add_verification_samples(
            _add_element(chain, "ModelVerification"), model.input_names, samples
        )
    return '<?xml version="1.0" encoding="UTF-8"?>' + tostring(root, encoding="unicode")


def _add_element(parent: Element, tag: str, **attributes) -> Element:
    return SubElement(
        parent, tag, {key: str(value) for key, value in attributes.items()}
    )


def _add_model(
    parent: Element, tag: str, input_names: list[str], target: str | None = None
) -> Element:
    model = _add_element(
        parent, tag, functionName="classification" if target else "regression"
    )
    schema = _add_element(model, "MiningSchema")
    for name in input_names:
        _add_element(schema, "MiningField", name=name)
    if target:
        _add_element(schema, "MiningField", name=target, usageType="target")
    return model


def _add_output(model: Element, name: str, data_type: str) -> None:
    output = _add_element(model, "Output")
    _add_element(
        output, "OutputField", name=name, feature="predictedValue", dataType=data_type
    )


def _add_segment(segmentation: Element, number: int) -> Element:
    segment = _add_element(segmentation, "Segment", id=number)
    _add_element(segment, "True")
    return segment


def _add_trees(segmentation: Element, model: TreeEnsemble) -> None:
    for tree_id, nodes in model.nodes_by_tree().items():
        split_features = {node.feature for node in nodes.values()}
        input_names = [name for name in model.input_names if name in split_features]
        element = _add_model(
            _add_segment(segmentation, tree_id), "TreeModel", input_names
        )
        element.set("missingValueStrategy", "defaultChild")
        _add_node(element, nodes, 0, "True")


def _add_node(
    parent: Element, nodes: dict[int, Node], number: int, predicate_tag: str, **test
) -> None:
    node = nodes[number]
    element = _add_element(parent, "Node", id=number)
    _add_element(element, predicate_tag, **test)
    if node.leaf is not None:
        element.set("score", str(node.leaf))
        return
    element.set("defaultChild", str(node.missing_node))
    for child_id, is_yes_branch in ((node.yes_node, True), (node.no_node, False)):
        operator = _OPERATOR_NAMES[node.op, is_yes_branch]
        test = {
            "field": _SCALED_PREFIX + node.feature,
            "operator": operator,
            "value": node.threshold,
        }
        _add_node(element, nodes, child_id, "SimplePredicate", **test)
    if node.missing_node not in (node.yes_node, node.no_node):
        _add_node(element, nodes, node.missing_node, "False")


def _add_verification_samples(
    verification: Element, input_names: list[str], samples: Sequence[VerificationSample]
) -> None:
    tags = {
        name: name if re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII) else f"_{index}"
        for index, name in enumerate([*input_names, _OUTPUT_FIELD])
    }
    fields = _add_element(verification, "VerificationFields")
    for name, tag in tags.items():
        _add_element(fields, "VerificationField", field=name, column=tag)
    table = _add_element(verification, "InlineTable")
    for values, expected in samples:
        row = _add_element(table, "row")
        for name, value in {**values, _OUTPUT_FIELD: expected}.items():
            _add_element(row, tags[name]).text = str(value)
