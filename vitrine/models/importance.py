"""Permutation importance, computed as an exact expectation in one pass without permuting rows.

Under a uniform random permutation, each example draws a feature's value from that feature's
distribution. Predictions depend only on which interval between split thresholds a value falls in,
or on whether it is missing. Two counts per interval are therefore enough: the examples in it, and
the examples that would be classified correctly if all values fell in it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.models.ensemble import TreeEnsemble
from vitrine.models.layouts import CUSTOMER_FEATURES, FeatureLayout
from vitrine.models.walker import TreeEvaluator

_COUNT_COLUMNS = ("interval", "inside", "correct", "examples", "baseline")


def _collect_split_thresholds(model: TreeEnsemble) -> dict[str, dict[float, set[int]]]:
    """For each input, map the scaled values at which a split turns false to the affected trees."""
    thresholds = {name: {} for name in model.input_names}
    for tree_index, nodes in enumerate(model.nodes_by_tree().values()):
        for node in nodes.values():
            if node.leaf is None:
                threshold = (
                    node.threshold
                    if node.op == "<"
                    else np.nextafter(node.threshold, np.inf)
                )
                thresholds[node.feature].setdefault(threshold, set()).add(tree_index)
    return {name: dict(sorted(trees.items())) for name, trees in thresholds.items()}


def _count_intervals(
    walker: TreeEvaluator, thresholds: dict, labels: np.ndarray, scaled: np.ndarray
) -> Iterator[tuple]:
    """Yield the feature name and ``_COUNT_COLUMNS`` values per interval for one batch.

    Each feature's last interval represents missing values.
    """

    def count_correct(leaves: list[np.ndarray]) -> int:
        margins = sum(leaves, np.full(len(labels), walker.base_margin))
        return np.count_nonzero((margins > 0) == labels)

    baseline_leaves = list(map(np.take, walker.leaf_values, walker.leaves(scaled)))
    batch_totals = (len(labels), count_correct(baseline_leaves))
    for name in thresholds.keys() - walker.input_names:
        yield name, 0, *batch_totals, *batch_totals
    for name, values in zip(walker.input_names, scaled):
        original, leaves = values.copy(), list(baseline_leaves)
        interval_ids = np.searchsorted(
            list(thresholds[name]), original, "right"
        ) + np.isnan(original)
        interval_counts = np.bincount(interval_ids, minlength=len(thresholds[name]) + 2)
        feature_trees = set().union(*thresholds[name].values())
        # Crossing a threshold only affects the trees that split on it.
        steps = [
            (-np.inf, feature_trees),
            *thresholds[name].items(),
            (np.nan, feature_trees),
        ]
        for interval_id, (fill_value, affected_trees) in enumerate(steps):
            values[:] = fill_value
            for tree, leaf_indices in zip(
                affected_trees, walker.leaves(scaled, affected_trees)
            ):
                leaves[tree] = walker.leaf_values[tree].take(leaf_indices)
            yield name, interval_id, interval_counts[interval_id], count_correct(
                leaves
            ), *batch_totals
        values[:] = original


def compute_permutation_importance(
    examples: DataFrame, model: TreeEnsemble, layout: FeatureLayout = CUSTOMER_FEATURES
) -> DataFrame:
    """Return the ``baseline`` accuracy and its expected drop when each model input is permuted."""
    walker = TreeEvaluator(model)
    thresholds = _collect_split_thresholds(model)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, *arrays = batch.columns
            scaled = walker.scale(layout.matrix(walker.input_names, arrays))
            if rows := list(
                _count_intervals(walker, thresholds, labels.to_numpy(), scaled)
            ):
                yield pa.record_batch(list(zip(*rows)), ["feature", *_COUNT_COLUMNS])

    intervals = (
        examples.select("label", *layout.columns)
        .mapInArrow(
            count_partition,
            "feature string, " + ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS),
        )
        .groupBy("feature", "interval")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS[1:]))
    )
    return intervals.groupBy("feature").agg(
        F.col("feature").isin(*walker.input_names).alias("used"),
        F.expr("max(baseline / examples) AS baseline"),
        F.expr(
            "sum(inside / examples * (baseline - correct) / examples) AS accuracy_drop"
        ),
    )
