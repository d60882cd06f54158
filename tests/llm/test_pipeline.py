"""Test that each pipeline stage removes the injected data it targets and preserves the rest."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, read_table_rows
from vitrine.llm import jobs
from vitrine.sources.tables import save_table

STAGES = dict(corpus_pipeline.STAGES)


def test_injected_documents_are_dropped_at_expected_stage(
    spark, small_tables, tmp_path
):
    high_quality_ids = {
        row[0] for row in read_table_rows(small_tables, "labels") if row[1] == 1
    }
    source_rows = sorted(read_table_rows(small_tables, "documents"))
    # Reversing the words preserves quality and avoids sharing passages with existing documents.
    reversed_texts = [
        row[1].split()[::-1]
        for row in source_rows
        if row[0] in high_quality_ids and 2000 < row[4] < 4000
    ]
    benchmark_words = read_table_rows(small_tables, "benchmark")[0][1].split()
    injected_docs = {
        5000: reversed_texts[0],
        5001: [f"{word.upper()}!!" for word in reversed_texts[1][:30]] * 5,
        5002: reversed_texts[0],
        5003: reversed_texts[0][:-5],
        5004: reversed_texts[2] + reversed_texts[0][100:160],
        5005: reversed_texts[3] + benchmark_words,
    }
    injected_rows = [
        (doc_id, " ".join(words), "en", "web", len(" ".join(words)))
        for doc_id, words in injected_docs.items()
    ]
    schema = jobs.read_table(spark, small_tables, "documents").schema
    spark.createDataFrame(source_rows + injected_rows, schema).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for name in ("labels", "benchmark"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{small_tables}/{name}.parquet")

    tokens_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}") for name in list(STAGES)[:-1]
    ]
    assert all(df.schema == schema for df in stage_dfs)
    assert [
        [
            doc_id
            for (doc_id,) in collect_sorted_rows(df.filter("doc_id >= 5000"), "doc_id")
        ]
        for df in stage_dfs
    ] == [
        [5000, 5002, 5003, 5004, 5005],
        [5000, 5004, 5005],
        [5000, 5004, 5005],
        [5000, 5004],
    ]
    clean_rows = collect_sorted_rows(stage_dfs[-1], "doc_id", "text", "n_chars")
    assert [text.split() for _, text, _ in clean_rows[-2:]] == [
        reversed_texts[0],
        reversed_texts[2],
    ]
    assert len(clean_rows) > 0.6 * len(source_rows) and all(
        len(text) == n for _, text, n in clean_rows
    )
    reference_tokenizer = Tokenizer.from_file(
        jobs.resolve_tokenizer_path(jobs.BYTE_PAIR_FILE)
    )
    expected_tokens = [
        (doc_id, reference_tokenizer.encode(text).ids) for doc_id, text, _ in clean_rows
    ]
    assert collect_sorted_rows(tokens_df) == [
        (doc_id, ids, len(ids)) for doc_id, ids in expected_tokens
    ]


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, tiny_tables, tmp_path, name
):
    high_quality_ids = {
        row[0] for row in read_table_rows(tiny_tables, "labels") if row[1] == 1
    }
    texts = [
        row[1]
        for row in read_table_rows(tiny_tables, "documents")
        if row[0] in high_quality_ids
    ]
    long_text = " ".join(" ".join(texts).split()[::-1])
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (9, long_text),
        (9, long_text),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "bigint(NULL) AS n_chars"
    )
    result_df = save_table(STAGES[name](spark, docs, tiny_tables), str(tmp_path))

    ids = [doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")]
    if name == "quality_classifier":
        assert ids.count(9) == 2 and not {0, 1, 2} & set(ids)
    else:
        assert ids == [
            *range(len(EDGE_CASE_TEXTS)),
            *[9] * (1 if name == "near_duplicates" else 2),
            None,
        ]
    if name != "bpe_encoding":
        assert result_df.columns == docs.columns
        assert set(collect_sorted_rows(result_df, *CONFLICTING_COLUMNS)) == {
            tuple(CONFLICTING_COLUMNS)
        }
        assert set(collect_sorted_rows(result_df, "doc_id", "text")) <= set(rows)
    assert STAGES[name](spark, docs.filter("doc_id = -1"), tiny_tables).collect() == []
