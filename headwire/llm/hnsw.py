"""Hierarchical navigable small-world (HNSW) index for one shard (Malkov and Yashunin, 2018).

Vectors have unit length and are compared by dot product. Searches and insertions are batched so
they can be vectorized with NumPy.
"""

from typing import NamedTuple

import numpy as np

from headwire.llm.arrays import expand_run_lengths

# Each layer has 1/LAYER_RATIO of the nodes below it. A node has up to DEGREE links per layer.
LAYER_RATIO = 16
DEGREE = 32
_BUILD_BEAM_WIDTH = 40
_UPPER_LAYER_BEAM_WIDTH = 4
_INSERT_BATCH_SIZE = 256
_MAX_NEW_REVERSE_LINKS = 4
_NO_LINK = -1


class Graph(NamedTuple):
    """An HNSW graph. ``layers[0]`` covers all ``vectors``; higher layers cover shorter prefixes.

    Rows must be in random order, because row position determines each node's level and HNSW
    requires random levels.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``beam_width`` neighbours and similarities per query; unused slots score -inf."""
        entry_points = np.zeros((len(queries), 1), np.int32)
        for links in self.layers[:0:-1]:
            entry_points, _ = _search_layer(
                self.vectors, links, queries, entry_points, _UPPER_LAYER_BEAM_WIDTH
            )
        return _search_layer(
            self.vectors, self.layers[0], queries, entry_points, beam_width
        )


def build_graph(vectors: np.ndarray) -> Graph:
    """Insert all vectors in batches, searching the graph built so far for their neighbours."""
    layer_sizes = [len(vectors)]
    while layer_sizes[-1] >= 2 * LAYER_RATIO:
        layer_sizes.append(layer_sizes[-1] // LAYER_RATIO)
    layers = [np.full((size, DEGREE), _NO_LINK, np.int32) for size in layer_sizes]
    start = 1
    while start < len(vectors):
        end = min(
            2 * start,
            start + _INSERT_BATCH_SIZE,
            *(size for size in layer_sizes if size > start)
        )
        batch = np.arange(start, end)
        entry_points = np.zeros((end - start, 1), np.int32)
        for links in reversed(layers):
            beam_width = (
                _BUILD_BEAM_WIDTH if start < len(links) else _UPPER_LAYER_BEAM_WIDTH
            )
            entry_points, similarities = _search_layer(
                vectors, links, vectors[batch], entry_points, beam_width
            )
            if start < len(links):
                _insert_batch(vectors, links, batch, entry_points, similarities)
        start = end
    return Graph(vectors, layers)


def _similarities(
    vectors: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    dot_products = np.matmul(vectors.take(nodes, axis=0), queries[:, :, None])[:, :, 0]
    return np.where(nodes == _NO_LINK, -np.inf, dot_products)


def _select_top_k(
    nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-scores, axis=1)[:, :k]
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)


def _search_layer(
    vectors: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a best-first search, expanding each beam's nearest unexpanded node until none remain."""
    n_queries = len(queries)
    n_slots = beam_width + DEGREE
    nodes = np.full((n_queries, n_slots), _NO_LINK, np.int32)
    scores = np.full((n_queries, n_slots), -np.inf, np.float32)
    nodes[:, : entry_points.shape[1]] = entry_points
    scores[:, : entry_points.shape[1]] = _similarities(vectors, queries, entry_points)
    frontier_scores = scores.copy()
    # The extra last column is a placeholder indexed by _NO_LINK (-1).
    visited = np.zeros((n_queries, len(links) + 1), bool)
    active = np.arange(n_queries)
    visited[active[:, None], entry_points] = True
    while True:
        slots = frontier_scores[active, :beam_width].argmax(axis=1)
        has_unexpanded = frontier_scores[active, slots] > -np.inf
        active = active[has_unexpanded]
        slots = slots[has_unexpanded]
        if not len(active):
            return nodes[:, :beam_width], scores[:, :beam_width]
        frontier_scores[active, slots] = -np.inf
        neighbours = links[nodes[active, slots]]
        neighbours[visited[active[:, None], neighbours]] = _NO_LINK
        visited[active[:, None], neighbours] = True
        nodes[active, beam_width:] = neighbours
        neighbour_scores = _similarities(vectors, queries[active], neighbours)
        scores[active, beam_width:] = frontier_scores[active, beam_width:] = (
            neighbour_scores
        )
        top_idx = (
            np.argpartition(scores[active], DEGREE, axis=1)[:, DEGREE:]
            + active[:, None] * n_slots
        )
        for buffer in (nodes, scores, frontier_scores):
            buffer[active, :beam_width] = buffer.take(top_idx)


def _select_diverse_neighbours(
    vectors: np.ndarray, candidates: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Select ``k`` neighbours per row from candidates sorted by descending similarity.

    Candidates closer to the row's node than to any already selected neighbour take priority, so
    links point in diverse directions and lead out of dense clusters.
    """
    points = vectors.take(candidates, axis=0)
    is_closer = np.matmul(points, points.transpose(0, 2, 1)) > scores[:, None, :]
    is_pruned = candidates == _NO_LINK
    for rank in range(candidates.shape[1] - 1):
        is_pruned[:, rank + 1 :] |= (
            is_closer[:, rank, rank + 1 :] & ~is_pruned[:, [rank]]
        )
    return np.take_along_axis(
        candidates, np.argsort(is_pruned, axis=1, kind="stable")[:, :k], 1
    )


def _insert_batch(
    vectors: np.ndarray,
    links: np.ndarray,
    batch: np.ndarray,
    candidates: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Link the batch's nodes to their ``candidates`` and to each other, then add reverse links."""
    peers = np.where(batch[:, None] == batch, _NO_LINK, batch)
    peer_scores = np.where(
        peers == _NO_LINK, -np.inf, vectors[batch] @ vectors[batch].T
    )
    nearest = _select_top_k(
        np.hstack([candidates, peers]),
        np.hstack([scores, peer_scores]),
        _BUILD_BEAM_WIDTH,
    )
    neighbours = links[batch, : DEGREE // 2] = _select_diverse_neighbours(
        vectors, *nearest, DEGREE // 2
    )

    sources = np.repeat(batch, neighbours.shape[1])
    targets = neighbours.ravel()
    is_new = (targets != _NO_LINK) & (links[targets] != sources[:, None]).all(axis=1)
    order = np.flatnonzero(is_new)[np.argsort(targets[is_new], kind="stable")]
    targets, counts = np.unique(targets[order], return_counts=True)
    target_idx, link_idx = expand_run_lengths(counts)
    # Add reverse links in chunks so nodes with a high in-degree do not widen the arrays.
    for start in range(0, counts.max(initial=0), _MAX_NEW_REVERSE_LINKS):
        in_chunk = (link_idx >= start) & (link_idx < start + _MAX_NEW_REVERSE_LINKS)
        new_links = np.full((len(targets), _MAX_NEW_REVERSE_LINKS), _NO_LINK, np.int32)
        new_links[target_idx[in_chunk], link_idx[in_chunk] - start] = sources[
            order[in_chunk]
        ]
        _add_reverse_links(
            vectors, links, targets[counts > start], new_links[counts > start]
        )


def _add_reverse_links(
    vectors: np.ndarray, links: np.ndarray, targets: np.ndarray, new_links: np.ndarray
) -> None:
    candidates = -np.sort(-np.hstack([links[targets], new_links]), axis=1)
    links[targets] = candidates[:, :DEGREE]
    exceeds_degree = candidates[:, DEGREE] != _NO_LINK
    targets = targets[exceeds_degree]
    candidates = candidates[exceeds_degree]
    ranked = _select_top_k(
        candidates,
        _similarities(vectors, vectors[targets], candidates),
        candidates.shape[1],
    )
    links[targets] = _select_diverse_neighbours(vectors, *ranked, DEGREE)
