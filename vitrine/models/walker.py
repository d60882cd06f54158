"""Sending a whole batch of rows down a model's trees inside a task."""

import operator
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np

from vitrine.models.ensemble import Node, TreeEnsemble

COMPARISONS = {"<": operator.lt, "<=": operator.le, ">=": operator.ge, ">": operator.gt}
_NEGATED_OPERATORS = {"<": ">=", "<=": ">"}

# Either the number of a leaf within its tree, or (test number, if it holds, otherwise).
Branch = int | tuple


def _find_leaves(
    branch: Branch, holds: Callable[[int], np.ndarray]
) -> np.ndarray | int:
    """The leaf that each row reaches below ``branch``.

    As a nested function this would refer to itself, and that cycle would keep every batch's arrays
    alive until the garbage collector happens to run.
    """
    if isinstance(branch, int):
        return branch
    chosen = _find_leaves(branch[1], holds)
    otherwise = _find_leaves(branch[2], holds)
    # np.where without its branch per element, which is ten times slower.
    return otherwise ^ (holds(branch[0]) * (chosen ^ otherwise))


class TreeEvaluator:
    """A model as nested two-way branches over a list of distinct ``tests``.

    A test is (input number, comparison, threshold), and a missing value fails every test. Trees
    share most of their tests, so a batch evaluates each one once and then only combines bytes.
    Values come as a matrix with one row per name in ``input_names``.
    """

    def __init__(self, model: TreeEnsemble):
        self.base_margin = float(model.base_margin)
        self.input_names = [field.field_name for field in model.tested_inputs]
        self.means = np.array([field.mean for field in model.tested_inputs]).reshape(
            -1, 1
        )
        self.scales = np.array([field.scale for field in model.tested_inputs]).reshape(
            -1, 1
        )
        self.roots = []
        self.leaf_nodes = []
        self.leaf_values = []
        test_numbers = {}
        for nodes in model.nodes_by_tree().values():
            leaves = {}
            self.roots.append(self._nest(nodes, 0, test_numbers, leaves))
            self.leaf_nodes.append(list(leaves))
            self.leaf_values.append(
                np.array([nodes[leaf].leaf for leaf in leaves], float)
            )
        self.tests = list(test_numbers)

    def _nest(
        self, nodes: dict[int, Node], at: int, tests: dict, leaves: dict
    ) -> Branch:
        """The subtree below a node. ``tests`` and ``leaves`` are numbered as they are met."""
        node = nodes[at]
        if node.leaf is not None:
            return leaves.setdefault(at, len(leaves))

        def branch(op: str, target: int, otherwise: Branch) -> Branch:
            if target == node.missing_node:
                return otherwise
            test = (self.input_names.index(node.feature), op, node.threshold)
            number = tests.setdefault(test, len(tests))
            return number, self._nest(nodes, target, tests, leaves), otherwise

        missing = self._nest(nodes, node.missing_node, tests, leaves)
        return branch(
            node.op,
            node.yes_node,
            branch(_NEGATED_OPERATORS[node.op], node.no_node, missing),
        )

    def scale(self, raw: np.ndarray) -> np.ndarray:
        """Apply the model's scaler."""
        return (raw - self.means) / self.scales

    def leaves(
        self, scaled: np.ndarray, trees: Iterable[int] | None = None
    ) -> Iterator[np.ndarray]:
        """For each tree, or each listed one, the number of the leaf that every row reaches."""
        dtype = np.min_scalar_type(max(map(len, self.leaf_values), default=0))

        @cache
        def holds(test: int) -> np.ndarray:
            input_no, op, threshold = self.tests[test]
            return COMPARISONS[op](scaled[input_no], threshold).astype(dtype)

        for tree in range(len(self.roots)) if trees is None else trees:
            yield np.broadcast_to(
                _find_leaves(self.roots[tree], holds), scaled.shape[1]
            )

    def staged_margins(self, raw: np.ndarray) -> Iterator[np.ndarray]:
        """Every row's margin after each tree."""
        margin = self.base_margin
        for values, reached in zip(self.leaf_values, self.leaves(self.scale(raw))):
            margin = margin + values.take(reached)
            yield margin

    def margins(self, raw: np.ndarray) -> np.ndarray:
        """Every row's margin under the whole model."""
        margin = np.full(raw.shape[1], self.base_margin)
        for values, reached in zip(self.leaf_values, self.leaves(self.scale(raw))):
            margin += values.take(reached)
        return margin
