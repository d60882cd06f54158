"""Tree ensemble model (a scaler plus additive binary decision trees) and its table serialization.

Each tree is rooted at node 0. A missing feature goes to ``missing_node``. Any other value goes to
``yes_node`` if ``(value - mean) / scale op threshold`` is true, otherwise to ``no_node``. The
margin is ``base_margin`` plus the values of the leaves reached, summed in tree order. Imported
trees may contain NaN leaves; a row that reaches one has no margin.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitrine.schemas import TABLE_SCHEMAS

# Models are sent to every scoring task, so limit the number of nodes loaded at once.
MAX_LOADED_NODES = 2_000_000


class Input(NamedTuple):
    """An input field and its scaling parameters."""

    field_name: str
    mean: float = 0.0
    scale: float = 1.0


class Node(NamedTuple):
    """A split node, or a leaf node if ``leaf`` is set."""

    tree: int
    node: int
    feature: str | None = None
    op: str | None = None
    threshold: float | None = None
    yes_node: int | None = None
    no_node: int | None = None
    missing_node: int | None = None
    leaf: float | None = None


@dataclass(frozen=True)
class TreeEnsemble:
    """A scaler and its trees. Takes raw feature values, matched to inputs by name."""

    base_margin: float
    inputs: tuple[Input, ...]
    nodes: tuple[Node, ...]

    @classmethod
    def from_record(cls, record: Mapping) -> "TreeEnsemble":
        """Deserialize a model from a model table row."""
        return cls(
            record["base_margin"],
            tuple(Input(**field) for field in record["inputs"]),
            tuple(Node(**node) for node in record["nodes"]),
        )

    def to_record(self) -> dict:
        """Serialize the model to a model table row, without the model name."""
        return {
            "base_margin": self.base_margin,
            "inputs": [field._asdict() for field in self.inputs],
            "nodes": [node._asdict() for node in self.nodes],
        }

    @property
    def input_names(self) -> list[str]:
        """The names of all inputs, in order."""
        return [field.field_name for field in self.inputs]

    @property
    def tested_inputs(self) -> list[Input]:
        """The inputs used in at least one split, in order. Only these can affect the margin."""
        split_features = {node.feature for node in self.nodes}
        return [field for field in self.inputs if field.field_name in split_features]

    @property
    def trees(self) -> list[int]:
        """The tree ids, in ascending order."""
        return sorted({node.tree for node in self.nodes})

    def nodes_by_tree(self) -> dict[int, dict[int, Node]]:
        """Return the nodes keyed by tree id and then node id, in tree order."""
        trees = {tree_id: {} for tree_id in self.trees}
        for node in self.nodes:
            trees[node.tree][node.node] = node
        return trees

    def first_trees(self, num_trees: int) -> "TreeEnsemble":
        """Return a copy of the model truncated to its first ``num_trees`` trees."""
        tree_ids = set(self.trees[:num_trees])
        return replace(
            self, nodes=tuple(node for node in self.nodes if node.tree in tree_ids)
        )


def load_models(table: DataFrame, *names: str) -> dict[str, TreeEnsemble]:
    """Load the named models (all by default) from a model table, sorted by name."""
    if names:
        table = table.where(F.col("model_name").isin(*names))
    table = table.select("model_name", "base_margin", "inputs", "nodes")
    node_count = table.select(F.sum(F.size("nodes"))).scalar()
    limit_check = F.assert_true(
        node_count <= MAX_LOADED_NODES,
        f"load models in groups of at most {MAX_LOADED_NODES} nodes",
    )
    records = table.where(limit_check.isNull()).toArrow().to_pylist()
    models = {
        record["model_name"]: TreeEnsemble.from_record(record) for record in records
    }
    if missing := sorted(set(names) - set(models)):
        raise LookupError(f"no stored model is named {', '.join(missing)}")
    return {name: models[name] for name in sorted(models)}


def model_table(spark: SparkSession, models: Mapping[str, TreeEnsemble]) -> DataFrame:
    """Convert models to a DataFrame with the ``tree_models`` schema."""
    schema = StructType.fromDDL(TABLE_SCHEMAS["tree_models"])
    records = [
        {"model_name": name, **model.to_record()} for name, model in models.items()
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
