"""Refit a model's leaf values on new labels while keeping its splits."""

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitrine.models.ensemble import TreeEnsemble
from vitrine.models.layouts import CUSTOMER_FEATURES, FeatureLayout
from vitrine.models.walker import TreeEvaluator
from vitrine.training.blocks import Block, Blocks
from vitrine.training.boosting import newton_step
from vitrine.training.histograms import gradients


def _build_block(
    batch: pa.RecordBatch, walker: TreeEvaluator, layout: FeatureLayout
) -> Block:
    raw_features = layout.matrix(
        walker.input_names, batch.select(layout.columns).columns
    )
    return {
        "reached": np.array(list(walker.leaves(walker.scale(raw_features)))),
        "labels": batch["label"].to_numpy().astype(np.int8),
        "margins": np.full(batch.num_rows, walker.base_margin),
    }


def _compute_leaf_sums(
    block: Block, renewed: list[np.ndarray], leaves: int
) -> np.ndarray:
    """Compute gradient sums and row counts per leaf for the next tree to refit."""
    margins = sum(map(np.take, renewed, block["reached"]), block["margins"])
    weights = [*gradients(margins, block["labels"]), None]
    return np.array(
        [np.bincount(block["reached"][len(renewed)], w, leaves) for w in weights]
    )


def refit_leaves(
    examples: DataFrame,
    model: TreeEnsemble,
    layout: FeatureLayout = CUSTOMER_FEATURES,
    learning_rate: float = 0.1,
    l2: float = 1.0,
) -> tuple[TreeEnsemble, dict[tuple[int, int], int]]:
    """Refit each leaf with one Newton step; return the model and example counts per (tree, node).

    Leaf assignments are computed once. Each tree then needs its own pass, because its leaf values
    depend on the margins from the previously refitted trees.
    """
    evaluator = TreeEvaluator(model)
    refitted_values = []
    leaf_values = {}
    leaf_counts = {}
    df = examples.select("idx", "label", *layout.columns)
    with Blocks(df, partial(_build_block, walker=evaluator, layout=layout)) as blocks:
        for tree_id, leaf_ids in zip(model.trees, evaluator.leaf_nodes):
            compute_sums = partial(
                _compute_leaf_sums, renewed=list(refitted_values), leaves=len(leaf_ids)
            )
            sums = blocks.total(compute_sums, (3, len(leaf_ids)))
            refitted_values.append(newton_step(sums, learning_rate, l2))
            for leaf_id, value, count in zip(leaf_ids, refitted_values[-1], sums[2]):
                leaf_values[tree_id, leaf_id], leaf_counts[tree_id, leaf_id] = float(
                    value
                ), int(count)
    nodes = (
        node._replace(leaf=leaf_values.get((node.tree, node.node)))
        for node in model.nodes
    )
    return replace(model, nodes=tuple(nodes)), leaf_counts
