"""Connected components of the duplicate graph, contracted per partition and then merged."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from headwire.operators.graphs import connected_components
from headwire.operators.skew import min_slice_rows
from headwire.workspace import materialize, materialize_with_count


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label nodes ``0..n_nodes - 1`` with the minimum node id in their component.

    Edge ``i`` connects ``left[i]`` and ``right[i]``.
    """
    labels = np.arange(n_nodes)
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def contract_to_stars(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to one from each non-root ``node`` to ``root``, its component's minimum id."""
    ids, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = ids[
        label_components(len(ids), endpoints[: len(left)], endpoints[len(left) :])
    ]
    return pa.record_batch({"node": ids[ids != roots], "root": roots[ids != roots]})


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered := list(batches):
        yield contract_to_stars(
            *(column.to_numpy() for column in pa.Table.from_batches(buffered).columns)
        )


def find_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, its component's minimum id. Root nodes are omitted.

    ``edges`` has two columns of non-null integer ids. Each task contracts a bounded partition of
    the edges into star graphs. If there are multiple partitions, iterative joins merge their stars.
    """
    edges, n_edges = materialize_with_count(edges.toDF("a", "b").where("a != b"))
    n_tasks = max(1, math.ceil(n_edges / min_slice_rows(edges.sparkSession)))
    contracted = edges.repartition(n_tasks).mapInArrow(
        _contract_partition, "node long, root long"
    )
    return materialize(contracted) if n_tasks == 1 else connected_components(contracted)


def with_component(df: DataFrame, components: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``, the root of the row's component, defaulting to the row's own id."""
    roots = components.select(col("node").alias(id_column), "root")
    joined = df.join(roots, id_column, "left")
    return joined.withColumn("component_id", coalesce("root", id_column)).drop("root")
