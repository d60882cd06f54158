"""Test that winnowing flags exactly the same words as a brute-force n-gram comparison."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents_df,
    random_words,
    runs_without_python_udfs,
    with_conflicting_columns,
)
from tests.support import get_final_plan, collect_sorted_rows, settings
from vitrine.llm import jobs, statements
from vitrine.llm.decontamination import drop_contaminated, find_contamination, winnow


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def brute_force(text: str | None, items: list[tuple], window: int) -> tuple:
    doc_words = words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = words(item)
        n = min(window, len(item_words))
        windows = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1) if n
        }
        for i in range(len(doc_words) - n + 1):
            if tuple(doc_words[i : i + n]) in windows:
                matched_positions.update(range(i, i + n))
                matched_ids.add(item_id)
    starts = sorted(
        pos for pos in matched_positions if pos - 1 not in matched_positions
    )
    ends = sorted(
        pos + 1 for pos in matched_positions if pos + 1 not in matched_positions
    )
    return (
        len(doc_words),
        len(matched_positions),
        list(zip(starts, ends)),
        sorted(matched_ids - {None}),
    )


def make_benchmark_df(spark, items: list):
    return make_documents_df(spark, items).toDF("item_id", "text")


def test_job_matches_reference_sql_without_python_udfs(spark, tiny_tables):
    result_df = jobs.benchmark_contamination(spark, tiny_tables)
    assert_matches_sql(result_df, statements.BENCHMARK_CONTAMINATION, tiny_tables)
    assert result_df.filter("contaminated").count()
    assert runs_without_python_udfs(
        spark, lambda: jobs.benchmark_contamination(spark, tiny_tables)
    )


@pytest.mark.parametrize("window, broadcast", [(10, True), (10, False), (7, True)])
def test_matches_brute_force_on_repetitive_texts_and_varied_item_lengths(
    spark, window, broadcast
):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("abC", [8, 4, 1], k=rng.randrange(60))) for _ in range(150)
    ]
    items = [(n, ", ".join(rng.choices("Abc", [4, 4, 1], k=n % 16))) for n in range(48)]
    docs = make_documents_df(spark, texts)
    broadcast_limit = (1 << 20) * broadcast
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        benchmark_df = make_benchmark_df(spark, items)
        result_df = find_contamination(
            docs, benchmark_df, window, max_broadcast_bytes=broadcast_limit
        )
        assert ("Broadcast" in get_final_plan(result_df)) == broadcast
        assert collect_sorted_rows(result_df) == [
            (n, *brute_force(t, items, window)) for n, t in enumerate(texts)
        ]


def test_handles_edge_case_rows(spark):
    item = random_words(30, 1)
    passage = " ".join(item)
    long_text = " ".join(random_words(50_000, 2) + item[20:])
    texts = [
        *EDGE_CASE_TEXTS,
        "--".join(item[3:13]),
        " ".join(item[:9]),
        long_text,
        "an orphan item",
    ]
    items = [
        (7, passage),
        (7, passage),
        (8, None),
        (9, "?!"),
        (10, "ONE"),
        (None, "orphan item"),
    ]
    items += [(11, "İstanbul ΣΟΦΟΣ"), (12, "σοφος")]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts), (3, "one"), (None, passage)])
    )
    expected = [
        (n, *brute_force(t, items, 10)) for n, t in [*enumerate(texts), (None, passage)]
    ]
    assert [row[2] for row in expected] == [0, 0, 0, 1, 2, 0, 10, 0, 10, 2, 30]
    items = with_conflicting_columns(make_documents_df(spark, items)).withColumn(
        "item_id", F.col("doc_id")
    )
    assert collect_sorted_rows(find_contamination(docs, items)) == expected

    clean_df = drop_contaminated(docs, items)
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        docs.filter("doc_id IN (0, 1, 2, 5, 7)")
    )


def test_detects_contamination_at_any_offset(spark):
    item = random_words(10, 4)
    filler = random_words(530, 5)
    docs = make_documents_df(
        spark, [filler[:i] + item + filler[i : i + i % 3] for i in range(530)]
    )
    actual = collect_sorted_rows(
        find_contamination(docs, make_benchmark_df(spark, [item])), "doc_id", "spans"
    )
    assert actual == [(i, [(i, i + 10)]) for i in range(530)]


def test_handles_empty_inputs(spark):
    docs = make_documents_df(spark, ["some words"])
    empty_df = make_documents_df(spark, [])
    assert collect_sorted_rows(
        find_contamination(docs, make_benchmark_df(spark, []))
    ) == [(0, 2, 0, [], [])]
    assert (
        collect_sorted_rows(
            find_contamination(empty_df, make_benchmark_df(spark, ["some"]))
        )
        == []
    )


def test_winnowing_selects_a_third_of_ngrams_with_bounded_gaps(spark):
    fingerprints = (
        make_documents_df(spark, [random_words(3000, 3)])
        .select(winnow(F.split("text", " "), 10))
        .first()[0]
    )
    positions = [fingerprint % 2**32 for fingerprint in fingerprints]
    assert 900 < len(positions) < 1100
    assert (
        max(curr - prev for prev, curr in zip([-1, *positions], [*positions, 2995]))
        <= 5
    )
