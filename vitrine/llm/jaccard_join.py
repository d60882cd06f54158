"""Self-join a corpus on the Jaccard similarity of word n-grams, using MinHash LSH banding.

Exact duplicates are collapsed into one text with a count. Texts are bucketed by band hash, and each
candidate pair in a bucket is verified on its full n-gram sets. Pairs are never materialized as a
table: a bucket returns one row per text, with its link count and one edge of a spanning forest.

Each pair is assigned to the first band in which it collides, so it is counted once and a text is
shuffled only to buckets where it has a new candidate. Large buckets are split into blocks, and each
pair of blocks forms a *tile* that one task compares as a matrix product. A comparison is skipped
only when its outcome is proven: ``loners`` finds texts with no links in their hot buckets, and
``crowds`` finds groups of texts that are all linked (*cores*).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import (
    lengths_to_offsets,
    mix64,
    split_words,
    configure_arrow_batch_size,
    window_hashes,
)
from vitrine.llm.columns import keyed_schema, row_key, unique_column_name
from vitrine.llm.components import connected_components
from vitrine.llm.crowds import (
    HOT_BUCKET_ROWS,
    CoreRule,
    all_connected,
    all_linked,
    block_count,
    core_links,
    find_hot_buckets,
    find_cores,
)
from vitrine.llm.loners import select_hot_bucket_texts, rebucket_isolated_texts
from vitrine.llm.ngram_sets import NgramSets, ngrams
from vitrine.workspace import materialize


@dataclass(frozen=True)
class JaccardParams:
    """Join parameters. Texts are linked if their word ``n``-gram similarity reaches ``threshold``.

    A pair exactly at the threshold is found with probability at least ``recall``, and more similar
    pairs with higher probability. ``block_rows`` limits tile size and does not affect results.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_rows: int = 1024

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band), maximizing rows subject to ``recall`` and ``max_hashes``."""
        if not (self.n >= 1 and 0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(f"out of range: {self}")
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def band_hashes(texts: pa.Array, params: JaccardParams) -> pa.Array:
    """Hash each band of each text's MinHash signature. Texts without words get an empty list."""
    bands, rows = params.banding()
    words = split_words(texts).lower()
    ngram_hashes, counts = ngrams(
        words.hashes(), words.offsets, params.n, window_hashes
    )
    ngram_hashes = ngram_hashes.astype(np.uint32)
    starts = lengths_to_offsets(counts)[:-1][counts > 0]
    # Multiplying by an odd number permutes the 32-bit values.
    multipliers = (
        mix64(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    hashes = np.zeros((bands, len(starts)), np.uint64)
    permuted = np.empty_like(ngram_hashes)
    for i, multiplier in enumerate(multipliers):
        min_hashes = np.minimum.reduceat(
            np.multiply(ngram_hashes, multiplier, out=permuted), starts
        )
        hashes[i // rows] = mix64(hashes[i // rows] + min_hashes + (i << 32))
    offsets = lengths_to_offsets(np.where(counts > 0, bands, 0))
    return pa.ListArray.from_arrays(offsets, hashes.T.ravel().view(np.int64))


def _new_pairs(blocks: np.ndarray, earlier: np.ndarray, low: int, high: int) -> tuple:
    """Return both blocks' row indices and a mask of pairs that share no core or earlier band."""
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    is_new = (earlier[left, None] != earlier[None, right]).all(axis=2)
    return left, right, is_new & (left[:, None] < right) if low == high else is_new


def _explode_bands(signatures: DataFrame, *columns: str) -> DataFrame:
    return signatures.select(*columns, F.posexplode("bands").alias("band", "bucket"))


def _aggregate_bucket_stats(signatures: DataFrame, *by: str) -> DataFrame:
    """Count ``texts`` and sum their ``size``, grouped by bucket and the ``by`` columns."""
    groups = _explode_bands(signatures, "size", *by).groupBy("bucket", *by)
    return groups.agg(F.count("*").alias("texts"), F.sum("size").alias("size"))


def _find_candidate_buckets(signatures: DataFrame) -> DataFrame:
    return materialize(_aggregate_bucket_stats(signatures).filter("texts > 1"))


def _plan_bucket_blocks(
    signatures: DataFrame,
    candidate_buckets: DataFrame,
    cores: DataFrame,
    block_rows: int,
) -> DataFrame:
    """Count the ``main_core`` blocks and remaining blocks of each bucket with pairs to compare."""
    core_stats = _aggregate_bucket_stats(
        signatures.join(cores.drop("copies"), "key"), "core"
    )
    largest_cores = core_stats.groupBy("bucket").agg(
        F.max(F.struct("texts", "size", "core")).alias("main")
    )
    core_rows = F.zeroifnull("main.texts")
    core_bytes = F.zeroifnull("main.size")
    layouts = candidate_buckets.join(largest_cores, "bucket", "left").select(
        "bucket",
        F.col("main.core").alias("main_core"),
        block_count(core_rows, core_bytes, block_rows).alias("core_blocks"),
        block_count(
            F.col("texts") - core_rows, F.col("size") - core_bytes, block_rows
        ).alias("loose_blocks"),
    )
    return layouts.filter("loose_blocks > 0")


def _assign_tiles(
    signatures: DataFrame, layouts: DataFrame, cores: DataFrame
) -> DataFrame:
    """Return a row per text and tile: key, tile, block and ``earlier`` (core and prior band hashes).

    Blocks outside a bucket's main core are numbered first. Main-core blocks are never paired with
    each other.
    """
    memberships = (
        _explode_bands(signatures, "key").join(layouts, "bucket").groupBy("key")
    )
    layout = F.struct("band", "main_core", "core_blocks", "loose_blocks")
    layouts_by_key = memberships.agg(F.collect_list(layout).alias("layouts"))

    in_core = F.col("core") == F.col("main_core")
    non_core_blocks = F.col("loose_blocks")
    core_block = non_core_blocks + F.pmod(F.hash("key"), "core_blocks")
    block = F.when(in_core, core_block).otherwise(
        F.pmod(F.hash("key"), non_core_blocks)
    )
    num_tiles = F.when(in_core, non_core_blocks).otherwise(
        non_core_blocks + F.col("core_blocks")
    )
    other_block = F.col("other")
    tile = F.struct(
        F.get("bands", "band").alias("bucket"),
        F.least(block, other_block).alias("low"),
        F.greatest(block, other_block).alias("high"),
    )
    earlier = F.array_prepend(
        F.slice("bands", 1, "band"), F.coalesce("core", F.xxhash64("key"))
    )
    return (
        layouts_by_key.join(signatures, "key")
        .join(cores, "key", "left")
        .select("key", "bands", "core", F.inline("layouts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .select("key", tile, block, earlier)
        .toDF("key", "tile", "block", "earlier")
    )


def _prune_redundant_assignments(assignments: DataFrame) -> DataFrame:
    """Keep tile assignments that yield a new candidate pair. Only ids and hashes are shuffled."""

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.RecordBatch.from_struct_array(batch["seats"].flatten())
            blocks = rows["block"].to_numpy()
            has_new_pair = np.zeros(len(rows), bool)
            hashes = rows["earlier"].values.to_numpy()
            offsets = rows["earlier"].offsets.to_numpy()
            bounds = pairwise(
                lengths_to_offsets(batch["seats"].value_lengths().to_numpy())
            )
            for tile, (start, end) in zip(batch["tile"].to_pylist(), bounds):
                earlier = hashes[offsets[start] : offsets[end]].reshape(end - start, -1)
                left, right, is_new = _new_pairs(
                    blocks[start:end], earlier, tile["low"], tile["high"]
                )
                has_new_pair[start + left[is_new.any(axis=1)]] = True
                has_new_pair[start + right[is_new.any(axis=0)]] = True
            yield rows.filter(has_new_pair)

    tiles = assignments.groupBy("tile").agg(
        F.collect_list(F.struct(*assignments.columns)).alias("seats")
    )
    return tiles.mapInArrow(prune, assignments.schema)


def _label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the representative of its connected component."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        endpoint_labels = labels[src], labels[dst]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _verify_tile(rows: pa.Table, params: JaccardParams) -> pa.Table:
    """Return the linked document count and a ``parent`` for each text with links in this tile."""
    rows = rows.sort_by("key").combine_chunks().to_batches()[0]
    tile = rows["tile"][0].as_py()
    copies = rows["copies"].to_numpy()
    earlier = rows["earlier"].flatten().to_numpy().reshape(len(rows), -1)
    left, right, is_new = _new_pairs(
        rows["block"].to_numpy(), earlier, tile["low"], tile["high"]
    )
    similarities = NgramSets.of(rows["text"], params.n).similarities(left, right)
    is_linked = is_new & (similarities >= params.threshold)

    link_counts = np.zeros(len(rows), np.int64)
    link_counts[left] += is_linked @ copies[right]
    link_counts[right] += copies[left] @ is_linked
    left_idx, right_idx = np.nonzero(is_linked)
    parents = rows["key"].take(
        _label_components(len(rows), left[left_idx], right[right_idx])
    )
    return pa.table(
        {"key": rows["key"], "links": link_counts, "parent": parents}
    ).filter(link_counts > 0)


def _verify_candidates(
    texts: DataFrame,
    signatures: DataFrame,
    assignments: DataFrame,
    params: JaccardParams,
) -> DataFrame:
    """Join texts to their tile assignments and verify the candidate pairs in each tile."""
    assignment = F.struct("tile", "block", "earlier")
    assignments_by_key = assignments.groupBy("key").agg(
        F.collect_list(assignment).alias("seats")
    )
    assigned_texts = texts.join(
        assignments_by_key.join(signatures.select("key", "copies"), "key"), "key"
    )
    tile_rows = assigned_texts.dropDuplicates(["key"]).select(
        "key", "copies", "text", F.inline("seats")
    )
    schema = keyed_schema(tile_rows, "links long").add(
        "parent", tile_rows.schema["key"].dataType
    )
    return tile_rows.groupBy("tile").applyInArrow(
        lambda tile: _verify_tile(tile, params), schema
    )


def _find_links(
    texts: DataFrame, signatures: DataFrame, params: JaccardParams, rule: CoreRule
) -> DataFrame:
    """Return a (key, links, parent) row for each core and each tile in which a text has links."""
    hot_bucket_rows = min(params.block_rows, HOT_BUCKET_ROWS)
    candidate_buckets = _find_candidate_buckets(signatures)
    core_candidates = texts
    if not (
        hot_buckets := find_hot_buckets(candidate_buckets, hot_bucket_rows)
    ).isEmpty():
        core_candidates = select_hot_bucket_texts(texts, signatures, hot_buckets)
        signatures = rebucket_isolated_texts(
            signatures, core_candidates, params.n, params.threshold
        )
        candidate_buckets = _find_candidate_buckets(signatures)
    cores = find_cores(
        core_candidates,
        signatures,
        candidate_buckets,
        rule,
        params.n,
        params.threshold,
        hot_bucket_rows,
    )
    # Materialize so both join inputs are plain shuffles, which lets Spark split skewed keys.
    layouts = materialize(
        _plan_bucket_blocks(signatures, candidate_buckets, cores, params.block_rows)
    )
    assignments = _prune_redundant_assignments(
        _assign_tiles(signatures, layouts, cores)
    )
    return _verify_candidates(texts, signatures, assignments, params).unionByName(
        core_links(cores)
    )


def _cluster_documents(
    docs: DataFrame, params: JaccardParams, rule: CoreRule, id_col: str, text_col: str
) -> DataFrame:
    """Return one row per distinct key, with its ``root`` and ``original`` keys and ``n_links``.

    Every pair in a core counts as a link, so ``n_links`` is exact only with the ``all_linked`` rule.
    """
    params.banding()
    configure_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("array<long>")
    def compute_bands(texts: pa.Array) -> pa.Array:
        return band_hashes(texts, params)

    texts = docs.select(
        row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")
    )
    digest = F.unhex(F.sha2("text", 256))
    size = F.octet_length("text")
    hashed_docs = texts.select("key", digest, size, compute_bands("text")).toDF(
        "key", "digest", "size", "bands"
    )
    hashed_docs = materialize(hashed_docs.distinct())
    duplicate_groups = hashed_docs.filter(F.size("bands") > 0).groupBy(
        "digest", "size", "bands"
    )
    signatures = materialize(
        duplicate_groups.agg(F.min("key").alias("key"), F.count("*").alias("copies"))
    )

    links = materialize(_find_links(texts, signatures, params, rule))
    roots = connected_components(links.select("key", "parent")).toDF("key", "root")
    link_counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    text_clusters = signatures.join(roots, "key", "left").join(
        link_counts, "key", "left"
    )
    return hashed_docs.join(
        text_clusters.withColumnRenamed("key", "original"), "digest", "left"
    ).select(
        "key",
        F.coalesce("root", "original", "key").alias("root"),
        F.coalesce("original", "key").alias("original"),
        (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("links")).alias("n_links"),
    )


def cluster_near_duplicates(
    docs: DataFrame,
    params: JaccardParams = JaccardParams(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Assign each document to a near-duplicate cluster and count its links.

    Texts are split on ASCII whitespace and lowercased. ``n_links`` counts the other documents that
    meet the similarity threshold, including exact duplicates. ``class_id`` is the smallest id in
    the connected component, and ``copy_of`` is the smallest id with identical text.

    A text with fewer than n words is a single n-gram. Null texts and texts without words have no
    links. Rows are deduplicated on id and text, and null ids sort first. Empty input yields no
    rows, and other columns are ignored.
    """
    return _cluster_documents(docs, params, all_linked, id_col, text_col).select(
        F.col("key.id").alias(id_col),
        F.col("root.id").alias("class_id"),
        "n_links",
        F.col("original.id").alias("copy_of"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    params: JaccardParams = JaccardParams(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_near_duplicates`` cluster, unchanged.

    Link counts are not needed, so hot-bucket texts already known to be connected are not compared.
    """
    key_col = unique_column_name(docs, "row_key")
    clusters = _cluster_documents(docs, params, all_connected, id_col, text_col)
    root_keys = clusters.filter("key = root").select("key").toDF(key_col)
    representatives = docs.withColumn(key_col, row_key(id_col, text_col)).join(
        root_keys, key_col, "left_semi"
    )
    return representatives.dropDuplicates([key_col]).drop(key_col)
