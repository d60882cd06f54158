"""Test super-k-mer substring deduplication against a brute-force sliding-window reference."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.support import get_final_plan, collect_sorted_rows, settings
from vitrine.llm import jobs, statements
from vitrine.llm.batches import window_ranks
from vitrine.llm.substring_dedup import remove_duplicate_substrings


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def brute_force(texts: list[list[str]], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_words in texts:
        windows = [
            tuple(doc_words[i : i + window]) for i in range(len(doc_words) - window + 1)
        ]
        removed_positions = {
            i + n
            for i, ngram in enumerate(windows)
            if ngram in seen
            for n in range(window)
        }
        seen.update(windows)
        results.append(
            (
                len(doc_words),
                len(removed_positions),
                [w for i, w in enumerate(doc_words) if i not in removed_positions],
            )
        )
    return results


def run_dedup(spark, texts: list, **options) -> list[tuple]:
    rows = (
        remove_duplicate_substrings(make_documents_df(spark, texts), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        (row.repeats.n_words, row.repeats.n_removed, words(row.text)) for row in rows
    ]


@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 9))
def test_window_ranks_match_lexicographic_order(codes, length):
    windows = [codes[i : i + length] for i in range(len(codes) - length + 1)]
    ranks = window_ranks(np.array(codes), length)
    assert [[a < b for a in ranks] for b in ranks] == [
        [a < b for a in windows] for b in windows
    ]


def test_job_matches_reference_sql_and_reuses_shuffle(spark, tiny_tables):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = jobs.substring_dedup(spark, tiny_tables)
        assert "ReusedExchange" in get_final_plan(result_df)
        assert_matches_sql(result_df, statements.SUBSTRING_DEDUP, tiny_tables)


@pytest.mark.parametrize("window, bucket_rows", [(12, 2048), (12, 5), (1, 50)])
def test_matches_brute_force_on_repetitive_texts(spark, window, bucket_rows):
    rng = random.Random(window)
    texts = [rng.choices(["a", "é"], [3, 1], k=rng.randrange(90)) for _ in range(60)]
    expected = brute_force(texts, window)
    assert run_dedup(spark, texts, window=window, bucket_rows=bucket_rows) == expected


def test_keeps_first_occurrence_of_frequent_passage(spark):
    passage = random_words(80, 0)
    texts = [
        random_words(n % 7, n) + passage[n % 35 :] + random_words(n % 60, -n)
        for n in range(120, 0, -1)
    ]
    texts += [texts[5]] * 40
    assert run_dedup(spark, texts, bucket_rows=8) == brute_force(texts, 50)


def test_handles_window_boundaries_and_long_texts(spark):
    passage = random_words(120, 1)
    long_text = random_words(100_000, 2)
    texts = [passage + passage, passage[:49], passage[:50], ["x"] * 5000, ["x"] * 50]
    texts += [long_text, long_text[-60:] + passage]
    actual = run_dedup(spark, texts)
    assert actual == brute_force(texts, 50)
    assert [n_removed for _, n_removed, _ in actual] == [0, 0, 50, 0, 50, 0, 180]


def test_handles_edge_case_rows_and_whitespace(spark):
    rows = [
        (10, "a b c"),
        (10, "a b c"),
        (10, "x a b c"),
        (None, "p q r"),
        (None, "a b c"),
    ]
    rows += [
        (11, " p\tq r\n\na\x0bb  c d\r\ne "),
        (12, "a b c d"),
        (13, "a b c"),
        (13, "a b c"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(EDGE_CASE_TEXTS), *rows])
    )
    deduped_df = remove_duplicate_substrings(docs, window=3, report_col="report")
    changed_rows = collect_sorted_rows(
        deduped_df.filter("report.n_removed > 0"), "doc_id", "text", "report.spans"
    )
    assert changed_rows == [
        (11, " p\tq r\n\nd\r\ne ", [(3, 6)]),
        (13, "", [(0, 3)]),
        (13, "", [(0, 3)]),
    ]
    unchanged_rows = collect_sorted_rows(
        docs.filter("doc_id IS NULL OR doc_id NOT IN (11, 13)")
    )
    assert (
        collect_sorted_rows(deduped_df.filter("report.n_removed = 0").drop("report"))
        == unchanged_rows
    )


def test_handles_empty_input_and_null_text(spark):
    assert run_dedup(spark, []) == []
    assert run_dedup(spark, [None]) == [(0, 0, [])]
