"""Test the k-NN quality classifier for exact scores and accuracy on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, read_table_rows
from vitrine.llm import jobs, quality
from vitrine.llm.batches import split_words


def make_low_quality_text(seed: int) -> str:
    # Synthetic spam: uppercase words with excessive punctuation.
    return "!! ".join(random_words(60, seed)).upper()


def make_labels_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_classifies_held_out_documents_accurately(spark, small_tables):
    scored_df = jobs.quality_scores(spark, small_tables).filter("held_out")
    labelled_df = scored_df.join(
        jobs.read_table(spark, small_tables, "labels"), "doc_id"
    )
    positive_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg("predicted")).collect()
    )
    assert positive_rates[1] >= 0.97 and positive_rates[0] <= 0.1


def test_held_out_labels_do_not_leak_into_training(spark, tiny_tables, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{tiny_tables}/documents.parquet")
    flipped_label = F.expr(
        "if(crc32(binary(string(doc_id))) % 4 = 2, 1 - quality, quality)"
    )
    labels_df = jobs.read_table(spark, tiny_tables, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.repartition(3).write.parquet(str(tmp_path / "labels.parquet"))
    baseline_df, flipped_df = (
        jobs.quality_scores(spark, str(path)) for path in (tiny_tables, tmp_path)
    )
    assert collect_sorted_rows(flipped_df) == collect_sorted_rows(baseline_df)


def test_batched_knn_scores_match_brute_force(spark, small_tables):
    model = jobs.train_quality_model(spark, small_tables)
    texts = [row[1] for row in read_table_rows(small_tables, "documents")[:300]]
    for text, score in zip(
        texts, quality.predict_knn_scores(model, pa.array(texts), 7)
    ):
        vector = (
            quality.term_weights(split_words(pa.array([text])))[0] @ model.projection
        )
        similarities = model.examples @ vector / np.linalg.norm(vector)
        is_neighbour = similarities > sorted(similarities)[-7] - 1e-9
        assert score == pytest.approx(
            np.average(model.labels[is_neighbour], weights=similarities[is_neighbour])
        )


def test_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            make_low_quality_text(n) if n % 2 else random_words(60, n)
            for n in range(6, 40)
        ),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts), (6, texts[6]), (None, "no id")])
    )
    label_rows = [(n, 1 - n % 2) for n in range(6, 36)] * 2
    labels_df = make_labels_df(
        spark, [*label_rows, (0, 1), (1, 1), (36, None), (37, 7), (99, 1), (None, 0)]
    )
    model = quality.fit_quality(docs, with_conflicting_columns(labels_df))
    assert len(model.labels) == 30
    assert len(quality.fit_quality(docs, labels_df, max_examples=12).labels) <= 12

    # A mostly low-quality document must be rejected even if it has a clean prefix.
    long_docs = [
        (50, random_words(60_000, 0)),
        (51, random_words(3000, 1) + [make_low_quality_text(n) for n in range(900)]),
    ]
    docs = docs.union(with_conflicting_columns(make_documents_df(spark, long_docs)))
    scored_rows = collect_sorted_rows(
        quality.score_quality(docs, model, neighbours=5), "doc_id", "score"
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == 44 and all(0 <= score <= 1 for score in scores.values())
    assert [scores[n] for n in (0, 1, 2, 36, 37, 38, 39, 50, 51)] == [
        0,
        0,
        0,
        1,
        0,
        1,
        0,
        1,
        0,
    ]
    high_quality_rows = collect_sorted_rows(
        quality.drop_low_quality(docs, model, neighbours=5)
    )
    assert high_quality_rows == [
        row for row in collect_sorted_rows(docs) if scores[row[0]] >= 0.7
    ]


def test_score_includes_all_tied_neighbours(spark):
    docs = make_documents_df(spark, ["the same text"] * 4)
    model = quality.fit_quality(
        docs, make_labels_df(spark, [(0, 1), (1, 1), (2, 1), (3, 0)])
    )
    assert (
        collect_sorted_rows(quality.score_quality(docs, model, neighbours=1), "score")
        == [(0.75,)] * 4
    )


def test_handles_empty_inputs(spark):
    docs = make_documents_df(spark, [None, "some words"])
    model = quality.fit_quality(docs, make_labels_df(spark, []))
    assert collect_sorted_rows(
        quality.score_quality(docs, model), "doc_id", "score"
    ) == [(0, 0.0), (1, 1.0)]
    assert (
        collect_sorted_rows(quality.score_quality(make_documents_df(spark, []), model))
        == []
    )
