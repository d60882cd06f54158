"""Parse multiway PMML trees into binary splits.

PMML traversal follows the first child whose predicate is true. Here the children become a chain of
binary splits, each leading either to its child or to the next split. Where a tree has no score, the
chain ends in a NaN leaf.
"""

import math
import struct
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import count
from xml.etree.ElementTree import Element

from vitrine.models.ensemble import Input, Node, TreeEnsemble
from vitrine.models.walker import COMPARISONS

# Maps each PMML operator to a comparison and a flag: True if equivalent, False if negated.
OPERATORS = {
    "lessThan": ("<", True),
    "greaterOrEqual": ("<", False),
    "lessOrEqual": ("<=", True),
    "greaterThan": ("<=", False),
}

_PREDICATE_TAGS = (
    "True",
    "False",
    "SimplePredicate",
    "SimpleSetPredicate",
    "CompoundPredicate",
)
_INFINITY_BITS = 0x7FF << 52


def require_supported(value: object, description: str, *allowed: object) -> None:
    """Raise ``ValueError`` for an unsupported setting that would change the model's semantics."""
    if value not in allowed:
        raise ValueError(
            f"{description} is {value}, not {' or '.join(map(str, allowed))}"
        )


def get_predicate(element: Element) -> Element:
    """Return the single predicate of a node or segment."""
    predicates = [child for child in element if child.tag in _PREDICATE_TAGS]
    require_supported(
        len(predicates), f"the number of predicates of a {element.tag}", 1
    )
    return predicates[0]


def resolve_element_ids(elements: Sequence[Element]) -> list[int]:
    """Return the elements' ids if they are unique non-negative integers, else their positions."""
    raw_ids = [element.get("id", "") for element in elements]
    numeric_ids = [int(text) for text in raw_ids if text.isdecimal() and len(text) < 10]
    return (
        numeric_ids
        if len(set(numeric_ids)) == len(raw_ids)
        else list(range(len(raw_ids)))
    )


def parse_tree(model: Element, tree_id: int, fields: Mapping[str, Input]) -> list[Node]:
    """Parse a TreeModel into nodes. A split's feature is an ``Input`` until ``build_ensemble``."""
    missing_strategy = model.get("missingValueStrategy", "none")
    require_supported(missing_strategy, "missingValueStrategy", "none", "defaultChild")
    use_last_prediction = model.get("noTrueChildStrategy") == "returnLastPrediction"
    elements = list(model.iter("Node"))
    require_supported(get_predicate(elements[0]).tag, "the predicate of a root", "True")
    ids = resolve_element_ids(elements)
    node_ids = dict(zip(elements, ids if ids[0] == 0 else count()))
    id_counter = count(max(node_ids.values()) + 1)
    nodes = {}

    def parse_split(child: Element) -> tuple[tuple[Input, str, float], bool]:
        require_supported(get_predicate(child).tag, "a predicate", "SimplePredicate")
        attributes = get_predicate(child).attrib
        op, is_yes_branch = OPERATORS[attributes["operator"]]
        return (
            fields[attributes["field"]],
            op,
            float(attributes["value"]),
        ), is_yes_branch

    def add_leaf(score: str) -> int:
        node_id = next(id_counter)
        nodes[node_id] = Node(tree_id, node_id, leaf=float(score))
        return node_id

    for element in reversed(elements):
        children = element.findall("Node")
        candidates = [
            child for child in children if get_predicate(child).tag != "False"
        ]
        catch_all = next(
            (child for child in candidates if get_predicate(child).tag == "True"), None
        )
        if catch_all is not None:
            candidates, head_id = (
                candidates[: candidates.index(catch_all)],
                node_ids[catch_all],
            )
        else:
            head_id = add_leaf(
                element.get("score", "nan")
                if use_last_prediction or not children
                else "nan"
            )
        children_by_id = {child.get("id"): child for child in children}
        next_split = None
        for child in reversed(candidates):
            split, is_yes_branch = parse_split(child)
            yes_id = no_id = missing_id = head_id
            if split == next_split:
                # The next child uses the same comparison, so merge both into one split.
                *_, yes_id, no_id, missing_id, _ = nodes[head_id]
            if missing_strategy == "defaultChild":
                missing_id = node_ids[children_by_id[element.attrib["defaultChild"]]]
            branch_ids = (
                (node_ids[child], no_id) if is_yes_branch else (yes_id, node_ids[child])
            )
            head_id, next_split = next(id_counter), split
            nodes[head_id] = Node(tree_id, head_id, *split, *branch_ids, missing_id)
        nodes[node_ids[element]] = nodes[head_id]._replace(node=node_ids[element])
    return _get_reachable_nodes(nodes)


def _get_reachable_nodes(nodes: Mapping[int, Node]) -> list[Node]:
    visited, stack = {}, [0]
    while stack:
        node = nodes[stack.pop()]
        if node.node not in visited and node.leaf is None:
            stack += [node.missing_node, node.no_node, node.yes_node]
        visited[node.node] = node
    return list(visited.values())


def _ordinal_to_double(ordinal: int) -> float:
    """Return the double at this ordinal in the ordering of all doubles, where 0 maps to 0.0."""
    return math.copysign(
        struct.unpack("<d", struct.pack("<q", abs(ordinal)))[0], ordinal
    )


def _unscale_split(node: Node) -> Node:
    """Rewrite a split to use the raw input, at the exact double where the scaled test flips."""
    name, mean, scale = node.feature

    def is_past_threshold(ordinal: int) -> bool:
        return COMPARISONS[node.op](
            (_ordinal_to_double(ordinal) - mean) / scale, node.threshold
        ) != (scale > 0)

    start = -_INFINITY_BITS if is_past_threshold(0) else 0
    raw_threshold = _ordinal_to_double(
        start
        + bisect_left(range(start, start + _INFINITY_BITS), True, key=is_past_threshold)
    )
    below_id, above_id = (
        (node.yes_node, node.no_node) if scale > 0 else (node.no_node, node.yes_node)
    )
    return node._replace(
        feature=name,
        op="<",
        threshold=raw_threshold,
        yes_node=below_id,
        no_node=above_id,
    )


def build_ensemble(
    base_margin: float,
    input_names: Sequence[str],
    fields: Mapping[str, Input],
    nodes: Sequence[Node],
) -> TreeEnsemble:
    """Build a model with one scaling per input. Inputs used with several scalings stay unscaled."""
    used_scalings = defaultdict(set)
    for node in nodes:
        if node.leaf is None:
            used_scalings[node.feature.field_name].add(node.feature)
    declared_scalings = {field.field_name: field for field in fields.values()}
    inputs = {}
    for name in input_names:
        scaling, *other_scalings = used_scalings[name] or [declared_scalings[name]]
        inputs[name] = Input(name) if other_scalings or scaling.scale < 0 else scaling

    def resolve_feature(node: Node) -> Node:
        if node.leaf is not None:
            return node
        name = node.feature.field_name
        return (
            node._replace(feature=name)
            if node.feature == inputs[name]
            else _unscale_split(node)
        )

    return TreeEnsemble(
        base_margin, tuple(inputs.values()), tuple(map(resolve_feature, nodes))
    )
