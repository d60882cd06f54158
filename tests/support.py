"""Shared test helpers."""

import json
import math
import random
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitrine.models.ensemble import Input, Node, TreeEnsemble
from vitrine.plans import sql
from vitrine.schemas import RAW_MESSAGE_SCHEMA, TABLE_SCHEMAS

START = datetime(2025, 3, 3)
# The smallest positive integer that a double cannot represent exactly.
HUGE_KEY = 2**53 + 1


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
    return connection


def expected_table(job_name: str, data_dir: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB against the tables in ``data_dir``."""
    return connect_duckdb(data_dir).sql(sql.load_statement(job_name)).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields:
        for actual_value, expected_value in zip(
            actual[field.name].to_pylist(), expected[field.name].to_pylist()
        ):
            if isinstance(actual_value, float) and isinstance(expected_value, float):
                assert math.isclose(
                    actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-9
                ), (field, actual_value, expected_value)
            else:
                assert actual_value == expected_value, (
                    field,
                    actual_value,
                    expected_value,
                )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    rows = map(tuple, df.select(*(columns or ["*"])).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def make_raw_log_df(spark: SparkSession, messages: list[tuple]) -> DataFrame:
    """Build a raw log from (topic, seq, payload) tuples.

    Each timestamp is ``seq`` seconds after ``START``. Dict payloads are serialized as JSON.
    """
    rows = [
        (
            seq,
            START + timedelta(seconds=seq),
            json.dumps(p) if isinstance(p, dict) else p,
            topic,
        )
        for topic, seq, p in messages
    ]
    return spark.createDataFrame(rows, f"{RAW_MESSAGE_SCHEMA}, topic string")


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every source table as Parquet, empty unless rows are given, and return the directory."""
    data_dir.mkdir(exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    """Read all rows of a Parquet table as tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def random_model(
    feature_names: Sequence[str], num_trees: int, max_depth: int, seed: int = 0
) -> TreeEnsemble:
    """Build a random ensemble of unbalanced trees whose thresholds small integers hit exactly."""
    rng = random.Random(seed)
    inputs = tuple(
        Input(name, rng.uniform(-1, 1), rng.uniform(0.1, 3)) for name in feature_names
    )

    def build_subtree(tree_id: int, node_id: int, remaining_depth: int) -> list[Node]:
        if not remaining_depth or (node_id and rng.random() < 0.1):
            return [Node(tree_id, node_id, leaf=rng.uniform(-1, 1))]
        (name, mean, scale), op = rng.choice(inputs), rng.choice(["<", "<="])
        threshold = (rng.randrange(4) - mean) / scale
        children = (2 * node_id + 1, 2 * node_id + 2)
        split = Node(
            tree_id, node_id, name, op, threshold, *children, rng.choice(children)
        )
        return [
            split,
            *(
                descendant
                for child in children
                for descendant in build_subtree(tree_id, child, remaining_depth - 1)
            ),
        ]

    nodes = (
        node
        for tree_id in range(num_trees)
        for node in build_subtree(tree_id, 0, max_depth)
    )
    return TreeEnsemble(rng.uniform(-0.2, 0.2), inputs, tuple(nodes))


def reference_leaves(model: TreeEnsemble, values: dict) -> list:
    """Traverse each tree with the given feature values and return the leaves reached."""
    nodes = {(node.tree, node.node): node for node in model.nodes}
    scaler = {name: (mean, scale) for name, mean, scale in model.inputs}
    leaves = []
    for tree_id in model.trees:
        node = nodes[tree_id, 0]
        while node.leaf is None:
            next_node_id = node.missing_node
            if values.get(node.feature) is not None:
                mean, scale = scaler[node.feature]
                scaled = (values[node.feature] - mean) / scale
                condition_met = (
                    scaled < node.threshold
                    if node.op == "<"
                    else scaled <= node.threshold
                )
                next_node_id = node.yes_node if condition_met else node.no_node
            node = nodes[tree_id, next_node_id]
        leaves.append(node)
    return leaves


def reference_margin(model: TreeEnsemble, values: dict) -> float:
    """Return the base margin plus the leaf values, summed in tree order."""
    margin = model.base_margin
    for node in reference_leaves(model, values):
        margin += node.leaf
    return margin


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plans of the block's queries."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions_newest_first() -> Iterator:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().reverseIterator()
        while executions.hasNext():
            yield executions.next()

    plans = []
    baseline_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )
    yield plans
    new_executions = takewhile(
        lambda execution: execution.executionId() > baseline_id,
        iter_executions_newest_first(),
    )
    plans += [execution.physicalPlanDescription() for execution in new_executions]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Override Spark session config for the duration of a block."""
    original_conf = spark.conf.getAll
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)
            if key in original_conf:
                spark.conf.set(key, original_conf[key])
