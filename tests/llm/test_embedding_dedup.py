"""Test HNSW search and embedding deduplication against brute-force results."""

import math

import numpy as np
import pyarrow as pa
import pytest

from headwire.llm.embedding_dedup import find_near_duplicate_vectors
from headwire.llm.hnsw import build_graph
from headwire.llm.plans import embedding_duplicates, read_corpus_table
from tests.llm.corpus import reference_component_roots, with_conflicting_columns
from tests.support import data_dir, collect_sorted_rows

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def table(spark, vectors: list, ids: list | None = None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    columns = {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    return with_conflicting_columns(spark.createDataFrame(pa.table(columns)))


def reference_groups(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = l2_normalize(vectors.astype(np.float32).astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = reference_component_roots(
        len(unit_vectors), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in enumerate(roots)
    ]


def make_clustered_vectors() -> np.ndarray:
    """Generate isolated vectors, near-threshold pairs, a dense cluster, a chain and duplicates."""
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(1_500, 32)))
    near_duplicates = base_vectors[:200] + 0.058 * rng.normal(size=(200, 32))
    cluster = base_vectors[200] + 0.04 * rng.normal(size=(500, 32))
    chain = [
        np.cos(n / 4) * np.eye(32)[0] + np.sin(n / 4) * np.eye(32)[1] for n in range(12)
    ]
    duplicates = [base_vectors[0]] * 40 + [7 * base_vectors[300]]
    return rng.permutation(
        np.vstack([base_vectors, near_duplicates, cluster, chain, duplicates])
    )


def test_wider_beam_improves_recall():
    rng = np.random.default_rng(1)
    vectors, queries = (
        l2_normalize(rng.normal(size=(n, 24))).astype(np.float32) for n in (3_000, 200)
    )
    graph = build_graph(vectors)
    assert [len(layer) for layer in graph.layers] == [3_000, 187, 11]
    true_neighbours = np.argsort(queries @ vectors.T)[:, -10:]
    narrow_recall, wide_recall = (
        np.mean(
            [
                np.isin(*pair)
                for pair in zip(true_neighbours, graph.search(queries, beam_width)[0])
            ]
        )
        for beam_width in (10, 64)
    )
    assert narrow_recall < wide_recall and wide_recall > 0.97


@pytest.mark.parametrize(
    "min_recall", [0.97, 1.01], ids=["audit passes", "audit cannot pass"]
)
def test_edges_and_components_match_brute_force(spark, min_recall):
    vectors = make_clustered_vectors()
    result = find_near_duplicate_vectors(
        table(spark, vectors.tolist()), min_recall=min_recall, shard_values=20_000
    ).toArrow()
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == reference_groups(vectors)
    assert all(
        (beam_width > 0) == (min_recall < 1)
        for (beam_width,) in collect_sorted_rows(result, "beam")
    )


def test_each_shard_pair_is_compared_exactly_once(spark):
    rng = np.random.default_rng(2)
    clusters = [1 + 0.01 * rng.normal(size=(60, n_dims)) for n_dims in (8, 40)]
    vectors_df = table(
        spark, [vector for cluster in clusters for vector in cluster.tolist()]
    )
    result_df = find_near_duplicate_vectors(vectors_df, shard_values=640, wave_shards=3)
    assert (
        collect_sorted_rows(result_df, "n_links", "component_id")
        == [(59, 0)] * 60 + [(59, 60)] * 60
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]] * 2
    valid_vectors = [[1, 0], [1e-30, 0], [1, 0], [1, 0], [1, 0, 0], [3], [-3]]
    ids = [*range(12), 20, 21, 21, None, 22, 23, 24]
    result_df = find_near_duplicate_vectors(
        table(spark, invalid_vectors + valid_vectors, ids)
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == [
        (None, 0, None, True),
        *((n, 0, n, True) for n in range(12)),
        *((20, 2, 20, True), (21, 2, 20, False), (21, 2, 20, False)),
        *((n, 0, n, True) for n in (22, 23, 24)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, [])).count() == 0


def test_embedding_duplicates_report_matches_brute_force(spark):
    input_dir = data_dir("sf0.01")
    rows = collect_sorted_rows(
        read_corpus_table(spark, input_dir, "embeddings"), "vec_id", "embedding"
    )
    expected = reference_groups(np.array([vector for _, vector in rows]))
    assert (
        collect_sorted_rows(embedding_duplicates(spark, input_dir), *RESULT_COLUMNS)
        == expected
    )
