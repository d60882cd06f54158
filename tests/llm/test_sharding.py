"""Test shard balance, contiguous row positions, and limited data movement on rebalancing."""

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    runs_without_python_udfs,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, read_table_rows
from vitrine.llm import jobs, sharding


def get_shard_sizes(rows) -> list[int]:
    bytes_by_shard = Counter()
    for row in rows:
        bytes_by_shard[row.shard] += len((row.text or "").encode()) + 1
    return sorted(bytes_by_shard.values())


def assert_contiguous_positions(pairs) -> None:
    positions_by_shard = defaultdict(list)
    for shard, position in pairs:
        positions_by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_layout_is_balanced_contiguous_and_colocates_duplicates(spark, small_tables):
    texts = {
        row[0]: row[1].encode() for row in read_table_rows(small_tables, "documents")
    }
    layout_df = jobs.shard_layout(spark, small_tables)
    expected = sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert collect_sorted_rows(layout_df, "doc_id", "size", "text_crc32") == expected
    sizes = dict(layout_df.groupBy("shard").sum("size").collect())
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.01 * min(
        sizes.values()
    )
    assert_contiguous_positions(collect_sorted_rows(layout_df, "shard", "slot"))
    text_shard_pairs = {
        (texts[doc_id], shard)
        for doc_id, shard in collect_sorted_rows(layout_df, "doc_id", "shard")
    }
    assert len(text_shard_pairs) == len(set(texts.values()))
    assert runs_without_python_udfs(
        spark, lambda: jobs.shard_layout(spark, small_tables)
    )


def test_shard_map_versions_rebalance_incrementally(spark, small_tables, tmp_path):
    docs = jobs.read_table(spark, small_tables, "documents")
    map_dir = str(tmp_path)
    initial, rerun, scaled_up, scaled_down = (
        sharding.shard_corpus(docs, n, map_dir).orderBy("doc_id").collect()
        for n in (8, 8, 9, 7)
    )
    assert rerun == initial
    assert [row.virtual_slot for row in scaled_down] == [
        row.virtual_slot for row in initial
    ]
    moved_rows = [new for old, new in zip(initial, scaled_up) if old.shard != new.shard]
    assert sum(get_shard_sizes(moved_rows)) < 0.13 * sum(get_shard_sizes(scaled_up))
    assert all(
        get_shard_sizes(rows)[-1] < 1.02 * get_shard_sizes(rows)[0]
        for rows in (scaled_up, scaled_down)
    )

    initial_map = sharding.load_shard_map(spark, map_dir, version=1)
    assert sharding.load_shard_map(spark, map_dir).version == 4
    assert (
        sharding.assign_shards(docs, initial_map).orderBy("doc_id").collect() == initial
    )
    with pytest.raises(FileExistsError):
        sharding.save_shard_map(spark, initial_map, map_dir)


def test_duplicates_exceeding_shard_size_are_spread_across_shards(spark, tmp_path):
    docs = make_documents_df(
        spark, [random_words(20, n if n % 3 else 0) for n in range(1500)]
    )
    sizes = get_shard_sizes(sharding.shard_corpus(docs, 8, str(tmp_path)).collect())
    assert len(sizes) == 8 and sizes[-1] < 1.02 * sizes[0]


def test_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, None),
        (None, None),
        (9, random_words(90_000, 0)),
    ]
    sharded_df = sharding.shard_corpus(
        with_conflicting_columns(make_documents_df(spark, rows)), 3, f"{tmp_path}/odd"
    )
    actual = sharding.assign_positions(sharded_df, 3).collect()
    assert len(actual) == len(rows)
    assert_contiguous_positions((row.shard, row.position) for row in actual)
    assert all(
        row[name] == name
        for row in actual
        for name in CONFLICTING_COLUMNS
        if name != "position"
    )

    empty_df = sharding.shard_corpus(
        make_documents_df(spark, []), 4, f"{tmp_path}/empty"
    )
    assert sharding.assign_positions(empty_df, 4).collect() == []
    assert set(
        Counter(sharding.load_shard_map(spark, f"{tmp_path}/empty").shards).values()
    ) == {1024}


@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 7)), min_size=6),
    st.integers(1, 6),
)
def test_shard_skew_is_bounded_by_largest_slot(slots, n_shards):
    slot_sizes, previous_shards = zip(*slots)
    shards = sharding.balance_slots(slot_sizes, n_shards, previous_shards, tolerance=0)
    shard_sizes = [
        sum(size for size, shard in zip(slot_sizes, shards) if shard == n)
        for n in range(n_shards)
    ]
    assert sum(shard_sizes) == sum(slot_sizes) and max(shard_sizes) - min(
        shard_sizes
    ) <= max(slot_sizes)
