"""Test that LSH banding finds the same links and clusters as an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, settings, read_table_rows
from vitrine.llm import jaccard_join, jobs
from vitrine.llm.components import connected_components
from vitrine.llm.crowds import all_connected, all_linked
from vitrine.llm.jaccard_join import (
    JaccardParams,
    band_hashes,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from vitrine.llm.ngram_sets import NgramSets


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force(texts: dict[int, str]) -> list[tuple]:
    words_by_id = {
        doc_id: text.lower().encode().split() for doc_id, text in texts.items()
    }
    ngram_sets = {
        doc_id: {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for doc_id, words in words_by_id.items()
    }
    pairs = (
        (a, b, len(ngram_sets[a] & ngram_sets[b])) for a, b in combinations(texts, 2)
    )
    links = [
        (a, b)
        for a, b, n in pairs
        if 5 * n >= 4 * (len(ngram_sets[a]) + len(ngram_sets[b]) - n)
    ]
    roots = reference_components(texts, links)
    endpoints = [node for link in links for node in link]
    return [
        (doc_id, roots[doc_id], endpoints.count(doc_id)) for doc_id in sorted(texts)
    ]


def make_near_duplicates(
    base: list[str], count: int, changed: float, seed: int = 0
) -> list[list[str]]:
    """Generate distinct near duplicates, modifying each word with probability ``changed``."""
    rng = random.Random(seed)
    variants = (
        [w if rng.random() > changed else f"{w}{n}" for w in base] for n in range(count)
    )
    return [[*words, str(i)] for i, words in enumerate(variants)]


def test_job_matches_brute_force(spark, small_tables):
    expected = brute_force(
        {row[0]: row[1] for row in read_table_rows(small_tables, "documents")}
    )
    actual = collect_sorted_rows(jobs.near_duplicates(spark, small_tables))
    assert [row[:3] for row in actual] == expected
    assert any(class_id != copy_of for _, class_id, _, copy_of in actual)


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_finds_all_links_in_large_near_duplicate_cluster(spark, block_rows):
    rng = random.Random(0)
    base = random_words(90, 0)
    chain = random_words(400, 1)
    cluster = [
        [w if rng.random() > 0.015 else f"{w}{n}" for w in base] for n in range(120)
    ]
    texts = cluster + cluster[:3] * 20 + [chain[i : i + 100] for i in range(0, 300, 8)]
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts), JaccardParams(block_rows=block_rows)
    )
    assert collect_sorted_rows(clusters_df.drop("copy_of")) == brute_force(
        dict(enumerate(map(" ".join, texts)))
    )


@pytest.mark.parametrize("changed", [0.002, 0.01, 0.02])
def test_core_rules_select_clique_and_connected_subset(changed):
    texts = [
        " ".join(words)
        for words in make_near_duplicates(random_words(150, 5), 150, changed)
    ]
    ngram_sets = NgramSets.of(pa.array(texts[:20] + texts), 5)
    linked, connected = (
        brute_force(
            {
                doc_id: texts[doc_id]
                for doc_id in np.flatnonzero(rule(ngram_sets, 20, 0.8))
            }
        )
        for rule in (all_linked, all_connected)
    )
    assert 20 < len(linked) <= len(connected)
    assert {n_links for _, _, n_links in linked} == {len(linked) - 1}
    assert len({root for _, root, _ in connected}) == 1


def test_counts_dense_cluster_links_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_new_pairs", None)
    texts = make_near_duplicates(random_words(120, 6), 3000, changed=0)
    clusters_df = cluster_near_duplicates(make_documents_df(spark, texts + texts[:5]))
    assert collect_sorted_rows(clusters_df.drop("copy_of")) == [
        (doc_id, 0, 3004) for doc_id in range(3005)
    ]


def test_shared_boilerplate_yields_candidates_only_on_hash_collision(
    spark, monkeypatch
):
    original_new_pairs = jaccard_join._new_pairs

    def checked_new_pairs(blocks, *args):
        # Two texts do become a candidate pair, because of a 32-bit n-gram hash collision.
        assert len(blocks) == 2
        return original_new_pairs(blocks, *args)

    monkeypatch.setattr(jaccard_join, "_new_pairs", checked_new_pairs)
    boilerplate = random_words(100, 8)
    unique_suffixes = (
        [f"{doc_id}.{pos}" for pos in range(30)] for doc_id in range(3000)
    )
    docs = make_documents_df(
        spark, [boilerplate + suffix for suffix in unique_suffixes]
    )
    clusters_df = cluster_near_duplicates(
        docs.union(docs), JaccardParams(block_rows=16)
    )
    assert collect_sorted_rows(clusters_df) == [
        (doc_id, doc_id, 0, doc_id) for doc_id in range(3000)
    ]


def test_preserves_links_between_texts_with_boilerplate(spark):
    boilerplate = random_words(84, 9)
    # With 20 unique words, a text's similarity to the boilerplate alone equals the threshold.
    texts = [
        boilerplate + random_words(doc_id % 50, 100 + doc_id) for doc_id in range(300)
    ]
    texts += [words[:-1] for words in texts[40:50]] + [
        words[20:] for words in texts[90:100]
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}):
        clusters_df = cluster_near_duplicates(
            make_documents_df(spark, texts), JaccardParams(block_rows=32)
        )
    expected = brute_force(dict(enumerate(map(" ".join, texts))))
    assert collect_sorted_rows(clusters_df.drop("copy_of")) == expected
    assert [expected[doc_id][2] for doc_id in (20, 21, 49, 99)] == [6, 0, 1, 1]


def test_keeps_smallest_doc_id_per_cluster_with_overlapping_texts(spark):
    base = random_words(150, 7)
    texts = make_near_duplicates(base[:120], 90, 0.02) + make_near_duplicates(
        base[30:], 90, 0.005, seed=1
    )
    random.Random(0).shuffle(texts)
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, texts), JaccardParams(block_rows=16)
    )
    clusters = brute_force(dict(enumerate(map(" ".join, texts))))
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (doc_id,) for doc_id, root, _ in clusters if doc_id == root
    ]


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    at_threshold = random_words(104, 2)
    below_threshold = random_words(104, 3)
    long_text = random_words(80_000, 4)
    rows = [
        (10, at_threshold),
        (11, at_threshold[:84]),
        (12, below_threshold),
        (13, below_threshold[:83]),
        (14, long_text),
        (15, long_text[9:]),
    ]
    rows += [
        (16, " ONE\n"),
        (16, " ONE\n"),
        (17, "one two"),
        (18, ""),
        (19, None),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(EDGE_CASE_TEXTS), *rows])
    )
    linked_roots = {3: 3, 16: 3, 10: 10, 11: 10, 14: 14, 15: 14}
    ids = [*range(len(EDGE_CASE_TEXTS)), *range(10, 20), None]
    expected = [
        (doc_id, linked_roots.get(doc_id, doc_id), int(doc_id in linked_roots), doc_id)
        for doc_id in ids
    ]
    assert collect_sorted_rows(cluster_near_duplicates(docs)) == expected

    deduped_df = drop_near_duplicates(docs.union(docs))
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        docs.filter("doc_id IS NULL OR doc_id NOT IN (11, 15, 16)")
    )


def test_handles_empty_input_and_null_text(spark):
    assert (
        collect_sorted_rows(cluster_near_duplicates(make_documents_df(spark, []))) == []
    )
    assert collect_sorted_rows(
        cluster_near_duplicates(make_documents_df(spark, [None]))
    ) == [(0, 0, 0, 0)]


def test_banding_is_derived_from_target_recall():
    assert JaccardParams().banding() == (31, 6)
    assert JaccardParams(recall=0.9).banding() == (16, 9)
    with pytest.raises(ValueError, match="cannot reach"):
        JaccardParams(threshold=0.1, max_hashes=8).banding()


def test_band_collision_rate_matches_expected_probability():
    base_texts = [random_words(104, seed) for seed in range(400)]
    texts = pa.array(
        [" ".join(words[:length]) for length in (104, 84) for words in base_texts]
    )
    hashes = np.array(band_hashes(texts, JaccardParams()).to_pylist())
    assert (hashes[:400] == hashes[400:]).mean() == pytest.approx(0.8**6, abs=0.015)
    assert len(np.unique(hashes[:400])) == hashes[:400].size


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    rng = random.Random(0)
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(150, n) for n in range(100, 200)]
        + [(999, 999)]
    )
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(130)]
    roots = reference_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
