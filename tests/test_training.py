"""Test boosting against a reference implementation and evaluate models on held-out customers."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest

from tests.support import (
    HUGE_KEY,
    connect_duckdb,
    reference_leaves,
    collect_sorted_rows,
)
from vitrine import cli
from vitrine.models.scoring import score
from vitrine.plans.inputs import load_customer_vectors, examples
from vitrine.schemas import FEATURES

FEATURE_NAMES = FEATURES[:5]
EXAMPLE_SCHEMA = "idx long, features array<int>, label int"


def make_noisy_examples(count: int = 240) -> list[tuple]:
    """Generate noisy examples with nulls, outliers and a constant feature."""
    rng, rows = random.Random(3), []
    for i in range(count):
        age = rng.choice([None, -1, 999, *range(18, 70)])
        man = rng.randrange(2)
        purchases = rng.choice([None, 0, 0, 0, 1, 2, 300])
        label = (age or 0) % 999 / 40 + man * bool(purchases) + rng.gauss(0, 0.4) > 1.2
        rows.append((HUGE_KEY - i, [age, man, 1 - man, purchases, 4], int(label)))
    return rows


def to_wide_tables(rows: list[tuple]) -> dict[str, list]:
    """Convert examples to wide tables, adding duplicates and customers that yield no example."""
    features = [(idx, "train", *values) for idx, values, _ in rows]
    labels = [(idx, label) for idx, _, label in rows]
    return {
        "session_features": [*features, *features[:9], (1, "train", 5), (2, "test", 5)],
        "session_labels": [*labels, *labels[5:20], (1, -1), (2, 1), (3, 1)],
    }


def reference_tree_margins(
    values: np.ndarray, g: np.ndarray, h: np.ndarray, depth: int
) -> np.ndarray:
    """Compute one tree's contribution to each margin using an exhaustive split search."""

    def node_score(mask: np.ndarray) -> float:
        return g[mask].sum() ** 2 / (h[mask].sum() + 1)

    splits = [column <= value for column in values.T for value in np.unique(column)]
    splits = [
        left for left in splits if depth and min(h[left].sum(), h[~left].sum()) >= 1
    ]
    gains = [
        node_score(left) + node_score(~left) - node_score(left | ~left)
        for left in splits
    ]
    margins = np.full(len(g), -0.1 * g.sum() / (h.sum() + 1))
    if max(gains, default=0) > 1e-6:
        left = splits[np.argmax(np.array(gains) >= max(gains) * (1 - 1e-9))]
        for side in (left, ~left):
            margins[side] = reference_tree_margins(
                values[side], g[side], h[side], depth - 1
            )
    return margins


def accuracy_on_test_split(spark, predictions, data_dir: str) -> float:
    labelled = predictions.join(examples(spark, data_dir, "test"), "idx")
    return labelled.selectExpr("avg(int(prediction = label))").first()[0]


def reference_refit(model, rows: list[tuple]) -> list[tuple]:
    """Return the expected (tree, node, example count, refitted value) for each leaf."""
    row_leaves = [
        reference_leaves(model, dict(zip(FEATURE_NAMES, values)))
        for _, values, _ in rows
    ]
    margins = [model.base_margin] * len(rows)
    leaves = []
    for leaf in sorted(node for node in model.nodes if node.leaf is not None):
        indices = [n for n in range(len(rows)) if row_leaves[n][leaf.tree] == leaf]
        p = {n: 1 / (1 + math.exp(-margins[n])) for n in indices}
        value = (
            -0.1
            * sum(p[n] - rows[n][2] for n in p)
            / (sum(p[n] * (1 - p[n]) for n in p) + 1)
        )
        for n in indices:
            margins[n] += value
        leaves.append(
            (leaf.tree, leaf.node, len(indices), pytest.approx(value, abs=1e-12))
        )
    return leaves


def test_cli_trains_on_fractional_features_with_custom_grid(spark, tmp_path):
    for split in ("train", "test"):
        features = [f"{n},{n / 400}" for n in range(400)]
        (tmp_path / f"X_{split}.csv").write_text("\n".join(["idx,share", *features]))
        labels = [f"{n},{int(n % 200 > 100)}" for n in range(400)]
        (tmp_path / f"y_{split}.csv").write_text("\n".join(["idx,label", *labels]))
    options = (
        "--fractional --trees 3 2 --depths 3 --rates 0.5 --folds 2 --seed 7".split()
    )
    cli.main(["train", str(tmp_path), f"{tmp_path}/out", *options])
    candidates = spark.read.parquet(f"{tmp_path}/out/candidates")
    assert [row[:4] for row in collect_sorted_rows(candidates)] == [
        (0, 0.5, 3, 2),
        (1, 0.5, 3, 3),
    ]
    assert candidates.columns[4:-2] == ["accuracy_0", "accuracy_1"]
    misclassified = spark.read.parquet(f"{tmp_path}/out/predictions").filter(
        "prediction != label"
    )
    assert misclassified.count() < 10


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("trained"))
