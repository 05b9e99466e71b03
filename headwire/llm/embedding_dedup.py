"""Near-duplicate detection for embeddings, using one HNSW index per shard.

Distinct vectors are hash-partitioned into shards, so dense clusters cannot cause skew. Each task
builds a shard's graph and doubles the beam width until it passes a recall audit against brute-force
search. Every vector then queries every shard, candidates are verified in double precision, and the
matching pairs are merged into connected components.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from headwire.llm.arrays import to_list_array, lengths_to_offsets
from headwire.llm.components import find_components, label_components, with_component
from headwire.llm.hnsw import DEGREE, Graph, build_graph
from headwire.operators.skew import dimension_join, salted_join
from headwire.sources.folders import append, read_folder
from headwire.workspace import materialize, materialize_with_count, new_scratch_path

MIN_COSINE = 0.95

_FIRST_BEAM, _WIDEST_BEAM = 16, 1_024
_MIN_SHARDS = 3
_AUDIT_QUERIES = 512
_QUERY_BLOCK = 512
_BLOCK_CELLS = 1 << 21
_FLOAT32_TOLERANCE = 1e-4


class _Shard(NamedTuple):
    """An in-memory shard. If no width passed the audit, ``beam`` is 0 and a full scan is used."""

    exact: np.ndarray
    graph: Graph
    beam: int


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = MIN_COSINE,
    min_recall: float = 0.97,
    shard_values: int = 1 << 22,
    wave_shards: int = 8,
) -> DataFrame:
    """Link rows with a cosine similarity of at least ``threshold`` and group them into components.

    Returns one row per input row, with ``vec_id``, ``n_links`` (the number of other rows it
    matches), ``component_id`` (the minimum id in its connected component) and ``kept`` (whether it
    has that id). ``beam`` and ``audit_recall`` are its shard's beam width and measured recall.

    Each shard stores about ``shard_values`` vector elements and graph links. A pair is missed only
    if the searches in both directions miss it. Identical vectors are indexed once and always match.
    An ``embedding`` that is null, empty or zero, or has a null or non-finite element, matches
    nothing, and vectors of different dimensions never match. Rows with the same id share a
    component; a row with a null id matches nothing, has no component and is kept. Duplicate rows
    match each other, empty input gives empty output, and other columns are ignored.

    ``wave_shards`` caps the number of index copies per shuffle and does not affect the result.
    """
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = isnotnull("vec_id") & is_finite & exists(vector, lambda x: x != 0)
    digest = concat_ws(":", *(F.hex(xxhash64(lit(seed), vector)) for seed in range(2)))
    hashed = embeddings.select(
        col("vec_id").cast("long"),
        vector.cast(ArrayType(embeddings.schema["embedding"].dataType.elementType)),
        when(is_valid, digest).alias("digest"),
    )
    distinct_vectors = materialize(
        hashed.where(isnotnull("digest"))
        .groupBy("digest", "embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("n_copies"))
    )
    index = _build_shards(distinct_vectors, threshold, min_recall, shard_values)
    matches = _search_all_shards(index, threshold, wave_shards)

    match_counts = matches.groupBy("digest").agg(F.sum("n_links").alias("n_near"))
    vector_stats = index.join(match_counts, "digest", "left").select(
        *("digest", "first_id", "beam", "audit_recall"),
        (zeroifnull("n_near") + col("n_copies") - 1).alias("n_links"),
    )
    row_stats = materialize(
        salted_join(hashed.drop("embedding"), vector_stats, ["digest"], "left")
    )
    edges = matches.select("first_id", "root").union(
        row_stats.select("vec_id", "first_id").dropna()
    )
    return with_component(row_stats, find_components(edges), "vec_id").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        "component_id",
        col("vec_id").eqNullSafe(col("component_id")).alias("kept"),
        "beam",
        "audit_recall",
    )


def _build_shards(
    distinct_vectors: DataFrame, threshold: float, min_recall: float, shard_values: int
) -> DataFrame:
    """Build the index: each vector's ``shard``, ``node`` id and ``links`` across all its layers."""
    with_dims = distinct_vectors.withColumn("n_dims", size("embedding"))
    n_values = F.sum(col("n_dims") + DEGREE)
    n_shards = greatest(ceil(n_values / shard_values), lit(_MIN_SHARDS))
    shard_counts, n_groups = materialize_with_count(
        with_dims.groupBy("n_dims").agg(n_shards.alias("n_shards"))
    )
    sharded = dimension_join(
        with_dims, shard_counts, ["n_dims"], "inner", n_groups
    ).withColumn("shard", pmod(xxhash64("digest"), "n_shards"))
    dtypes = {
        "node": "long",
        "links": "array<int>",
        "beam": "long",
        "audit_recall": "double",
    }
    schema = sharded.withColumns(
        {name: lit(None).cast(t) for name, t in dtypes.items()}
    ).schema

    def build_index(shard: pa.Table) -> pa.Table:
        return _build_shard(shard, threshold, min_recall)

    return materialize(
        sharded.groupBy("n_dims", "shard").applyInArrow(build_index, schema)
    )


def _search_all_shards(
    index: DataFrame, threshold: float, wave_shards: int
) -> DataFrame:
    """Return a match count and a component ``root`` for each vector and shard it has matches in.

    Each task receives a pair of shards and queries each with the other's vectors, so a match counts
    once for both vectors, whichever search found it. Pairs are scheduled round-robin: a pair's
    round is the sum of its shard ids modulo the shard count. Each batch of rounds is written out
    before the next starts, so Spark can release its shuffle data, and losing an executor only
    requires recomputing part of one batch.
    """

    def link_shard_pair(shard_pair: pa.Table) -> pa.Table:
        return _link_shards(shard_pair, threshold)

    schema = "digest string, first_id long, n_links long, root long"
    output_path = new_scratch_path(index.sparkSession, "vector-links")
    other_shard = pmod(col("turn") - col("shard"), "n_shards")
    pair_keys = {
        "low": least("shard", other_shard),
        "high": greatest("shard", other_shard),
    }
    for start in range(
        0, index.agg(zeroifnull(F.max("n_shards"))).first()[0], wave_shards
    ):
        rounds = explode(sequence(lit(start), lit(start + wave_shards - 1)))
        paired = (
            index.withColumn("turn", rounds)
            .where("turn < n_shards")
            .withColumns(pair_keys)
        )
        append(
            paired.groupBy("n_dims", *pair_keys).applyInArrow(link_shard_pair, schema),
            output_path,
        )
    return read_folder(index.sparkSession, output_path, schema)


def _unit_vectors(table: pa.Table) -> np.ndarray:
    vectors = (
        pc.list_flatten(table["embedding"])
        .to_numpy()
        .astype(float)
        .reshape(len(table), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_shard(table: pa.Table, threshold: float, min_recall: float) -> pa.Table:
    table = table.sort_by("digest")
    vectors = _unit_vectors(table)
    graph = build_graph(vectors.astype(np.float32))
    beam_width, recall = _tune_beam_width(vectors, graph, threshold, min_recall)

    nodes = np.concatenate([np.arange(len(layer)) for layer in graph.layers])
    links = np.vstack(graph.layers)[np.argsort(nodes, kind="stable")]
    index_columns = {
        "node": np.arange(len(table)),
        "links": to_list_array(
            lengths_to_offsets(np.bincount(nodes) * DEGREE), links.ravel()
        ),
        "beam": np.full(len(table), beam_width),
        "audit_recall": np.full(len(table), recall),
    }
    return pa.table(dict(zip(table.column_names, table.columns)) | index_columns)


def _load_shard(table: pa.Table) -> _Shard:
    vectors = _unit_vectors(table)
    links = pc.list_flatten(table["links"]).to_numpy().reshape(-1, DEGREE)
    n_layers = pc.list_value_length(table["links"]).to_numpy() // DEGREE
    offsets = lengths_to_offsets(n_layers)[:-1]
    layers = [links[offsets[n_layers > level] + level] for level in range(n_layers[0])]
    return _Shard(
        vectors, Graph(vectors.astype(np.float32), layers), table["beam"][0].as_py()
    )


def _tune_beam_width(
    vectors: np.ndarray, graph: Graph, threshold: float, min_recall: float
) -> tuple[int, float]:
    """Double the beam width until it reaches ``min_recall``; return the width and its recall.

    The audit uses the hardest relevant queries: the shard's own vectors, rotated in a random
    direction until their similarity to the original equals the threshold. A query succeeds if it
    finds its brute-force nearest neighbour. Returns ``(0, 1.0)``, a full scan, if no width passes.
    """
    rng = np.random.default_rng(0)
    samples = vectors[rng.integers(len(vectors), size=_AUDIT_QUERIES)]
    noise = rng.normal(size=samples.shape)
    noise -= (noise * samples).sum(axis=1, keepdims=True) * samples
    noise /= np.linalg.norm(noise, axis=1, keepdims=True) + np.finfo(float).tiny
    queries = (threshold * samples + math.sqrt(1 - threshold**2) * noise).astype(
        np.float32
    )
    best_scores = np.array([(graph.vectors @ query).max() for query in queries])

    # A beam wider than the shard costs more than a full scan without improving recall.
    beam_width = _FIRST_BEAM
    while beam_width <= np.clip(len(vectors), _FIRST_BEAM, _WIDEST_BEAM):
        _, scores = graph.search(queries, beam_width)
        recall = np.mean(scores.max(axis=1) >= best_scores - _FLOAT32_TOLERANCE)
        if recall >= min_recall:
            return beam_width, recall
        beam_width *= 2
    return 0, 1.0


def _find_candidate_pairs(
    shard: _Shard, queries: np.ndarray, threshold: float
) -> np.ndarray:
    """Search the graph for (query, node) pairs that meet the threshold within float32 tolerance."""
    pairs = []
    for start in range(0, len(queries), _QUERY_BLOCK):
        nodes, scores = shard.graph.search(
            queries[start : start + _QUERY_BLOCK], shard.beam
        )
        query_idx, slots = np.nonzero(scores >= threshold - _FLOAT32_TOLERANCE)
        pairs.append(
            np.column_stack([start + query_idx, nodes[query_idx, slots]]).astype(
                np.int32
            )
        )
    return np.vstack(pairs)


def _cluster_candidates(shards: list[_Shard], threshold: float) -> np.ndarray:
    """Label the nodes of one or two shards by connected component of their candidate pairs."""
    left, right = shards[0], shards[-1]
    n_nodes = sum(len(shard.exact) for shard in shards)
    if not (left.beam and right.beam):
        return np.zeros(n_nodes, np.int64)
    offset = n_nodes - len(right.exact)
    pairs = _find_candidate_pairs(right, left.graph.vectors, threshold) + (0, offset)
    if offset:
        pairs = np.vstack(
            [
                pairs,
                _find_candidate_pairs(left, right.graph.vectors, threshold)
                + (offset, 0),
            ]
        )
    return label_components(n_nodes, *pairs.T)


def _iter_verified_blocks(
    vectors: np.ndarray,
    labels: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (left nodes, right nodes, match mask) blocks that together cover every cluster.

    Verifying whole clusters recovers the matches missed when a cluster exceeds the beam width.
    """
    in_cluster = np.bincount(labels)[labels] > 1
    left = left[in_cluster[left]]
    right = right[in_cluster[right]]
    left = left[np.argsort(labels[left])]
    right = right[np.argsort(labels[right])]
    right_labels = labels[right]
    block_size = max(1, _BLOCK_CELLS // max(len(right), 1))
    for start in range(0, len(left), block_size):
        left_idx = left[start : start + block_size]
        lo, hi = np.searchsorted(
            right_labels, [labels[left_idx[0]], labels[left_idx[-1]] + 1]
        )
        right_idx = right[lo:hi]
        is_candidate = (labels[left_idx, None] == labels[right_idx]) & (
            left_idx[:, None] != right_idx
        )
        yield left_idx, right_idx, is_candidate & (
            vectors[left_idx] @ vectors[right_idx].T >= threshold
        )


def _link_shards(table: pa.Table, threshold: float) -> pa.Table:
    table = table.sort_by([("shard", "ascending"), ("node", "ascending")])
    n_links = np.zeros(len(table), np.int64)
    roots = np.arange(len(table))
    left, right = (
        np.flatnonzero(pc.equal(table["shard"], table[key])) for key in ("low", "high")
    )
    if len(left) and len(right):
        sides = [left] if left[0] == right[0] else [left, right]
        shards = [_load_shard(table.slice(side[0], len(side))) for side in sides]
        vectors = np.vstack([shard.exact for shard in shards])
        labels = _cluster_candidates(shards, threshold)
        n_copies = table["n_copies"].to_numpy()
        for left_idx, right_idx, is_match in _iter_verified_blocks(
            vectors, labels, left, right, threshold
        ):
            n_links[left_idx] += is_match @ n_copies[right_idx]
            if len(sides) == 2:
                n_links[right_idx] += n_copies[left_idx] @ is_match
            i, j = np.nonzero(is_match & (roots[left_idx, None] != roots[right_idx]))
            roots = label_components(
                len(table), roots[left_idx[i]], roots[right_idx[j]]
            )[roots]
    matches = table.select(["digest", "first_id"]).append_column(
        "n_links", pa.array(n_links)
    )
    return matches.append_column("root", table["first_id"].take(roots)).filter(
        n_links > 0
    )
