"""Synthetic data and assertion helpers for the corpus tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_same_table, connect_duckdb, executed_plans

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "İSTANBUL ΣΟΦΟΣ 茶器 🙂\xa0x\u2003y",
    "\x00 \x1f",
]
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "key id row_key bucket band bands size digest words spans start end position score counts "
    "repeats found_spans contaminated lane count first_position rule host item_id label vector"
).split()


def random_words(n_words: int, seed: int) -> list[str]:
    """Generate random words, varied enough to avoid accidental n-gram overlap between texts."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiñö", k=rng.randint(3, 8))) for _ in range(n_words)
    ]


def make_documents_df(spark: SparkSession, texts: list) -> DataFrame:
    """Build a DataFrame from texts (IDs from 0) or (doc_id, text) pairs, joining any word lists."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in pairs
    ]
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns to test for name collisions, each holding its own name as a literal."""
    return df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "with.dot"]}
    )


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    assert_same_table(
        result_df.toArrow(), connect_duckdb(data_dir).sql(query).to_arrow_table()
    )


def runs_without_python_udfs(spark: SparkSession, build_df) -> bool:
    """Return True if no plan executed or returned by ``build_df`` contains a Python operator."""
    with executed_plans(spark) as plans:
        build_df().collect()
    assert len(plans) > 2
    return not any(
        keyword in plan for plan in plans for keyword in ("Python", "Pandas", "Arrow")
    )
