"""Approximate nearest-neighbour search by cosine similarity, with one HNSW graph per shard.

Vectors are hash-partitioned by id, so clusters of similar vectors cannot skew a shard. The index is
a table with one row of flat arrays per shard, which can be stored as Parquet. Queries are grouped
into blocks, each block is searched against every shard, and the per-shard results are merged.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm import hnsw
from vitrine.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    configure_arrow_batch_size,
)
from vitrine.workspace import materialize

# Identical vectors share a node. ``copies`` holds the number of ``ids`` per node, in node order.
# ``recall`` is the recall measured at a search beam width of ``beam``.
INDEX_SCHEMA = (
    "shard int, dimension int, ids array<long>, copies array<long>, vectors array<double>, "
    "levels array<long>, neighbours array<int>, beam long, recall double"
)
QUERY_BLOCK_ROWS = 4096
MAX_PARTITION_BYTES = 64 << 20

_FEW_PARTS = 16

NodeFinder = Callable[[hnsw.Graph, np.ndarray, int], np.ndarray]


@dataclass(frozen=True)
class IndexParams:
    """Build parameters for the sharded HNSW index.

    Each node has ``m`` links per level (2m on the base level), found with beam width ``beam``.
    Shards hold about ``shard_rows`` vectors in a small index and more in a large one; see
    ``compute_partition_count``. Each shard calibrates its search beam to the target ``recall``.
    """

    m: int = 16
    beam: int = 64
    recall: float = 0.97
    shard_rows: int = 4096
    min_shards: int = 4


def compute_partition_count(n_rows: int, size: int, partition_rows: int) -> int:
    """Return the number of shards or query blocks for ``n_rows`` vectors totalling ``size`` bytes.

    Larger shards cost more per vector to build, but every block must search every shard. Beyond a
    few partitions of ``partition_rows``, partition count and size therefore both grow with the
    square root of the row count, until a partition reaches the task limit ``MAX_PARTITION_BYTES``.
    """
    partitions = n_rows / partition_rows
    return math.ceil(
        max(
            min(partitions, math.sqrt(_FEW_PARTS * partitions)),
            size / MAX_PARTITION_BYTES,
            1,
        )
    )


def _estimate_partition_count(
    vectors: DataFrame, partition_rows: int, links: int = 0
) -> int:
    total_bytes = F.zeroifnull(F.sum(8 * F.col("dimension") + 4 * links))
    return compute_partition_count(
        *vectors.agg(F.count("*"), total_bytes).first(), partition_rows
    )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select id, vector and dimension for rows with a non-null id and a finite, non-zero vector."""
    vectors = df.select(
        F.col(id_col).cast("long"), F.col(vector_col).cast("array<double>")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return (
        vectors.toDF("id", "vector")
        .filter(is_valid)
        .withColumn("dimension", F.size("vector"))
    )


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two so squaring cannot overflow. Cosines are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / _norms(vectors)[:, None]


def _build_shard(shard: pa.Table, params: IndexParams) -> pa.Table:
    ids = shard["id"].to_numpy()
    raw_vectors = (
        shard["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    vectors, nodes = np.unique(_rescale(raw_vectors), axis=0, return_inverse=True)
    # Randomize insertion order: sorted vectors arrive region by region, giving poor long-range links.
    order = np.random.default_rng(0).permutation(len(vectors))
    vectors = vectors[order]
    nodes = np.argsort(order)[nodes]
    nodes, ids = np.unique(np.stack([nodes, ids]), axis=1)
    graph, beam, measured_recall = hnsw.build(
        _l2_normalize(vectors), params.m, params.beam, params.recall
    )
    arrays = {
        "ids": ids,
        "copies": np.bincount(nodes),
        "vectors": vectors.ravel(),
        "levels": graph.levels,
        "neighbours": graph.neighbours,
    }
    lists = {
        name: pa.ListArray.from_arrays([0, len(flat)], flat)
        for name, flat in arrays.items()
    }
    keys = {name: shard[name][:1] for name in ("shard", "dimension")}
    return pa.table(keys | lists | {"beam": [beam], "recall": [measured_recall]})


def build_index(
    df: DataFrame,
    params: IndexParams = IndexParams(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Build an index with schema ``INDEX_SCHEMA`` and materialize it in shared storage.

    Rows with a null id are skipped, as are vectors that are null, empty or zero, or that contain a
    null or non-finite component. Duplicate rows are indexed once. Vectors of different dimensions
    get separate graphs. Empty input gives an empty index, and other columns are ignored.
    """
    vectors = _select_valid_vectors(df, id_col, vector_col)
    n_shards = max(
        _estimate_partition_count(vectors, params.shard_rows, 2 * params.m),
        params.min_shards,
    )
    sharded = vectors.withColumn(
        "shard", F.pmod(F.xxhash64("id"), F.lit(n_shards)).cast("int")
    )
    groups = sharded.repartitionById(n_shards, "shard").groupBy("shard", "dimension")
    return materialize(
        groups.applyInArrow(lambda shard: _build_shard(shard, params), INDEX_SCHEMA)
    )


def _search_shard(
    task: pa.StructScalar, k: int, find_nodes: NodeFinder
) -> Iterator[pa.RecordBatch]:
    """Yield one shard's top-k matches for each query in a block, with exact cosine similarities."""
    fields = ("ids", "copies", "vectors", "levels", "neighbours")
    ids, id_counts, vectors, levels, neighbours = (
        task[name].values.to_numpy() for name in fields
    )
    block, vectors = task["queries"].values, vectors.reshape(len(levels), -1)
    graph = hnsw.Graph.of(_l2_normalize(vectors), levels, neighbours)
    norms = _norms(vectors)
    # The graph ranks in single precision, so fetch more than k nodes for exact reranking.
    n_candidates = 4 * (k + 1)
    beam = max(task["beam"].as_py(), n_candidates)

    for start in range(0, len(block), QUERY_BLOCK_ROWS):
        block_ids, raw_queries = block.slice(start, QUERY_BLOCK_ROWS).flatten()
        queries = _rescale(
            raw_queries.flatten().to_numpy().reshape(len(raw_queries), -1)
        )
        hits = find_nodes(graph, _l2_normalize(queries), beam)[:, :n_candidates]
        dot_products = np.column_stack(
            [(queries * vectors[nodes]).sum(axis=1) for nodes in hits.T]
        )
        cosines = dot_products / (_norms(queries)[:, None] * norms[hits])

        # Only a node's k smallest ids are needed, plus one in case the query's id is among them.
        counts = np.where(
            hits != hnsw.NO_NODE, np.minimum(id_counts[hits], k + 1), 0
        ).ravel()
        candidates = ids[
            concat_ranges(lengths_to_offsets(id_counts)[hits.ravel()], counts)
        ]
        query_ids = block_ids.to_numpy().repeat(hits.shape[1]).repeat(counts)
        scores = cosines.repeat(counts)
        order = np.lexsort([candidates, -scores, query_ids])
        order = order[candidates[order] != query_ids[order]]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
            < k
        ]
        yield pa.record_batch(
            {"query_id": query_ids, "id": candidates, "score": scores}
        ).take(top_k)


def _search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    find_nodes: NodeFinder,
    id_col: str,
    vector_col: str,
) -> DataFrame:
    configure_arrow_batch_size(index.sparkSession)
    valid_queries = materialize(
        _select_valid_vectors(queries, id_col, vector_col).distinct()
    )
    n_blocks = _estimate_partition_count(valid_queries, QUERY_BLOCK_ROWS)
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1

    def replicate(col_name: str, count: int, df: DataFrame) -> DataFrame:
        """Replicate each row ``count`` times and add a ``task`` join key per (block, shard)."""
        replicated = df.withColumn(
            col_name, F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
        )
        task_key = F.col("block").cast("long") * n_shards + F.col("shard")
        return replicated.withColumn("task", task_key).drop("block", "shard")

    query_blocks = valid_queries.groupBy(
        F.pmod(F.hash("id"), F.lit(n_blocks)).alias("block"), "dimension"
    ).agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
    tasks = (
        replicate("block", n_blocks, index)
        .hint("merge")
        .join(replicate("shard", n_shards, query_blocks), ["task", "dimension"])
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in (row for batch in batches for row in batch.to_struct_array()):
            yield from _search_shard(task, k, find_nodes)

    candidates = tasks.mapInArrow(
        search_partition, "query_id long, id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked = candidates.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_col), "score"
    )
    return ranked.filter(F.col("rank") <= k)


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output columns are query_id, rank (1-based), ``id_col`` and score. The score is the cosine
    similarity of the original vectors in double precision, with ties broken by ascending id. Rows
    with the query's own id are excluded.

    Queries are filtered as in ``build_index`` and compared only with vectors of the same dimension.
    If there are fewer than ``k`` candidates, all are returned.
    """
    return _search(index, queries, k, hnsw.search, id_col, vector_col)


def exact_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Compute the ground truth for ``nearest_neighbours`` by brute-force search."""

    def scan(graph: hnsw.Graph, block: np.ndarray, count: int) -> np.ndarray:
        return np.stack(
            [np.argsort(-(graph.vectors @ query))[:count].copy() for query in block]
        )

    return _search(index, queries, k, scan, id_col, vector_col)


def recall(retrieved: DataFrame, exact: DataFrame, id_col: str = "vec_id") -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if ``exact`` is empty."""
    flagged = retrieved.select("query_id", id_col, F.lit(1.0).alias("found"))
    joined = exact.join(flagged, ["query_id", id_col], "left")
    return joined.agg(F.coalesce(F.avg(F.zeroifnull("found")), F.lit(1.0))).first()[0]
