"""Hierarchical navigable small world (HNSW) graph for one index shard, stored in flat arrays.

Follows Malkov and Yashunin (2018) on unit vectors, with the dot product as the similarity. Searches
advance in lockstep and nodes are inserted in batches so that both can be vectorized.
"""

from typing import NamedTuple

import numpy as np

from vitrine.llm.batches import lengths_to_offsets

NO_NODE = -1

_MAX_BATCH = 256
_MAX_VISITED_CELLS = 1 << 24
_SEARCH_BEAM_WIDTHS = (32, 48, 64, 96, 128, 192, 256, 384, 512, 768, 1024)
_RECALL_K = 10


class Graph(NamedTuple):
    """HNSW graph. A node's links are contiguous in ``neighbours``: 2m at level 0, then m per level."""

    vectors: np.ndarray
    levels: np.ndarray
    starts: np.ndarray
    neighbours: np.ndarray
    m: int

    @classmethod
    def of(
        cls, vectors: np.ndarray, levels: np.ndarray, neighbours: np.ndarray
    ) -> "Graph":
        """Create a graph from its stored arrays."""
        offsets = lengths_to_offsets(levels + 2)
        m = len(neighbours) // offsets[-1]
        return cls(vectors.astype(np.float32), levels, m * offsets, neighbours, m)

    def slots(self, nodes: np.ndarray, level: int) -> np.ndarray:
        """Return the indices into ``neighbours`` of each node's links at ``level``."""
        offset, width = ((level + 1) * self.m, self.m) if level else (0, 2 * self.m)
        return self.starts[nodes][:, None] + np.arange(offset, offset + width)

    def batch_size(self) -> int:
        """Return the number of searches per batch, limited by the size of the visited mask."""
        return int(np.clip(_MAX_VISITED_CELLS // len(self.levels), 1, _MAX_BATCH))


def _top_k(
    nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-scores, axis=1)[:, :k]
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)


def _compute_similarity(
    graph: Graph, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    rows, columns = np.nonzero(nodes != NO_NODE)
    scores = np.full(nodes.shape, -np.inf, np.float32)
    scores[rows, columns] = np.vecdot(
        queries[rows], graph.vectors[nodes[rows, columns]]
    )
    return scores


def _search_level(
    graph: Graph, queries: np.ndarray, entry_points: np.ndarray, level: int, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Search best-first from each query's entry point for the top ``beam`` nodes, nearest first."""
    nodes = np.full((len(queries), beam), NO_NODE, np.int32)
    nodes[:, 0] = entry_points
    scores = _compute_similarity(graph, queries, nodes)
    unexplored = nodes != NO_NODE
    # The extra last column is a sentinel, indexed by NO_NODE (-1).
    visited = np.zeros((len(queries), len(graph.levels) + 1), bool)
    visited[np.arange(len(queries)), entry_points] = True
    while len(active := np.flatnonzero(unexplored.any(axis=1))):
        best_idx = unexplored[active].argmax(axis=1)
        unexplored[active, best_idx] = False
        candidates = graph.neighbours[graph.slots(nodes[active, best_idx], level)]
        candidates[visited[active[:, None], candidates]] = NO_NODE
        visited[active[:, None], candidates] = True

        merged_scores = np.hstack(
            [scores[active], _compute_similarity(graph, queries[active], candidates)]
        )
        top_idx = (
            np.arange(len(active))[:, None],
            np.argsort(-merged_scores, axis=1)[:, :beam],
        )
        scores[active] = merged_scores[top_idx]
        nodes[active] = np.hstack([nodes[active], candidates])[top_idx]
        unexplored[active] = np.hstack([unexplored[active], candidates != NO_NODE])[
            top_idx
        ]
    return nodes, scores


def _select_diverse_neighbours(
    graph: Graph, nodes: np.ndarray, scores: np.ndarray, max_neighbours: int
) -> np.ndarray:
    """Select from nearest-first candidates, skipping any closer to a selected node than the query."""
    vectors = graph.vectors[nodes]
    dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
    rows = np.arange(len(nodes))
    available = nodes != NO_NODE
    selected = np.full((len(nodes), max_neighbours), NO_NODE, np.int32)
    for rank in range(max_neighbours):
        nearest = available.argmax(axis=1)
        selected[:, rank] = np.where(
            available[rows, nearest], nodes[rows, nearest], NO_NODE
        )
        available &= ~dominates[rows, nearest]
        available[rows, nearest] = False
    return selected


def _add_reverse_links(graph: Graph, new_nodes: np.ndarray, level: int) -> None:
    """Link neighbours back to the new nodes and prune any adjacency lists that overflow."""
    links = graph.neighbours[graph.slots(new_nodes, level)]
    rows, columns = np.nonzero(links != NO_NODE)
    order = np.argsort(links[rows, columns], kind="stable")
    targets, counts = np.unique(links[rows, columns], return_counts=True)
    sources = np.append(new_nodes[rows[order]], NO_NODE)
    offsets = lengths_to_offsets(counts)[:-1]
    # Batch targets with similar numbers of new links to minimize padding.
    for batch in np.array_split(
        np.argsort(counts, kind="stable"), len(targets) // _MAX_BATCH + 1
    ):
        slots = graph.slots(targets[batch], level)
        positions = np.arange(counts[batch].max(initial=0))
        new_links = sources[
            np.where(
                positions < counts[batch, None], offsets[batch, None] + positions, -1
            )
        ]
        candidates = -np.sort(-np.hstack([graph.neighbours[slots], new_links]), axis=1)
        overflows = (candidates != NO_NODE).sum(axis=1) > slots.shape[1]
        scores = _compute_similarity(
            graph, graph.vectors[targets[batch][overflows]], candidates[overflows]
        )
        ranked = _top_k(candidates[overflows], scores, candidates.shape[1])
        graph.neighbours[slots[overflows]] = _select_diverse_neighbours(
            graph, *ranked, slots.shape[1]
        )
        graph.neighbours[slots[~overflows]] = candidates[~overflows, : slots.shape[1]]


def _insert(graph: Graph, batch: np.ndarray, beam: int) -> None:
    """Insert consecutive nodes, linking each to earlier nodes, including those in the same batch."""
    entry_point = graph.levels[: batch[0]].argmax()
    entry_points = np.full(len(batch), entry_point)
    top_level = graph.levels[entry_point]
    for level in range(max(top_level, graph.levels[batch].max()), -1, -1):
        in_level = graph.levels[batch] >= level
        new_nodes = batch[in_level]
        vectors = graph.vectors[batch[in_level]]
        nodes = np.where(new_nodes < new_nodes[:, None], new_nodes, NO_NODE)
        scores = np.where(nodes != NO_NODE, vectors @ vectors.T, -np.inf)
        if level <= top_level:
            lower_level_vectors = graph.vectors[batch[~in_level]]
            entry_points[~in_level] = _search_level(
                graph, lower_level_vectors, entry_points[~in_level], level, 1
            )[0][:, 0]
            candidates, candidate_scores = _search_level(
                graph, vectors, entry_points[in_level], level, beam
            )
            entry_points[in_level] = candidates[:, 0]
            nodes = np.hstack([nodes, candidates])
            scores = np.hstack([scores, candidate_scores])
        if len(new_nodes):
            slots = graph.slots(new_nodes, level)
            graph.neighbours[slots] = _select_diverse_neighbours(
                graph, *_top_k(nodes, scores, beam), slots.shape[1]
            )
            _add_reverse_links(graph, new_nodes, level)


def _insert_range(graph: Graph, start: int, end: int, beam: int) -> None:
    for batch_start in range(start, end, graph.batch_size()):
        _insert(
            graph,
            np.arange(batch_start, min(batch_start + graph.batch_size(), end)),
            beam,
        )


def _tune_beam_width(
    graph: Graph, queries: np.ndarray, target_recall: float
) -> tuple[int, float]:
    """Return the smallest beam width that reaches the target (else the largest) and its recall."""
    k = min(_RECALL_K, len(graph.levels))
    score_cutoff = np.partition(queries @ graph.vectors.T, -k, axis=1)[:, [-k]] - 1e-6
    for beam in _SEARCH_BEAM_WIDTHS:
        scores = _compute_similarity(
            graph, queries, search(graph, queries, beam)[:, :k]
        )
        if (recall := float((scores >= score_cutoff).mean())) >= target_recall:
            break
    return beam, recall


def build(
    vectors: np.ndarray, m: int, beam: int, recall: float
) -> tuple[Graph, int, float]:
    """Index one or more unit vectors and return the graph, search beam width and measured recall.

    The required beam width depends on the data and its size, so it is tuned against brute-force
    search, using the last vectors as queries before they are inserted. The build is deterministic.
    """
    levels = np.random.default_rng(0).geometric(1 - 1 / m, len(vectors)) - 1
    graph = Graph.of(
        vectors, levels, np.full(m * (levels + 2).sum(), NO_NODE, np.int32)
    )
    holdout_start = len(vectors) - min(graph.batch_size(), len(vectors) // 8 + 1) or 1
    _insert_range(graph, 1, holdout_start, beam)
    partial_graph = graph._replace(
        vectors=graph.vectors[:holdout_start], levels=levels[:holdout_start]
    )
    tuning_result = _tune_beam_width(
        partial_graph, graph.vectors[min(holdout_start, len(vectors) - 1) :], recall
    )
    _insert_range(graph, holdout_start, len(vectors), beam)
    return graph, *tuning_result


def search(graph: Graph, queries: np.ndarray, beam: int) -> np.ndarray:
    """Return ``beam`` nodes per unit query, nearest first, padded with NO_NODE if fewer are found."""
    results, entry_point = [], graph.levels.argmax()
    for start in range(0, len(queries), graph.batch_size()):
        batch = queries[start : start + graph.batch_size()].astype(np.float32)
        entry_points = np.full(len(batch), entry_point)
        for level in range(graph.levels[entry_point], 0, -1):
            entry_points = _search_level(graph, batch, entry_points, level, 1)[0][:, 0]
        results.append(_search_level(graph, batch, entry_points, 0, beam)[0])
    return np.vstack(results)
