"""Exact matching for large MinHash buckets where some members did not match the representative.

These buckets mostly hold unrelated documents that share boilerplate. Counting the shingles that
each component shares with any other prunes those without pairwise comparisons. The remaining
candidates are compared block by block, and each task returns only edges that merge components.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from headwire.llm.components import find_components, contract_to_stars
from headwire.llm.shingles import JaccardSimilarity
from headwire.operators.skew import salted_join
from headwire.workspace import materialize, materialize_with_count

BLOCK_SHINGLES = 1 << 17

# Each document counts as at least this many shingles, which bounds the documents per block.
_MIN_DOCUMENT_WEIGHT = 256


def find_large_bucket_links(
    members: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame | None:
    """Find edges between components that have similar documents in the same bucket.

    ``members`` has ``crowd`` (the bucket id), ``doc_id``, ``n_shingles`` and ``component_id``.
    Returns None if there are no candidates to compare.
    """
    members, n_members = _get_unresolved_members(members)
    if not n_members:
        return None
    documents = texts.join(
        members.select("doc_id", "component_id").distinct(), "doc_id"
    )
    shared_counts = materialize(_count_shared_shingles(documents, similarity))
    with_counts = salted_join(
        members, shared_counts, ["component_id"], "inner", n_members
    )
    # Jaccard upper bound: assume all shared shingles match the smallest document that can hold them.
    overlap = least("n_exposed", "n_shingles")
    union = col("n_shingles") + greatest("fewest_shingles", overlap) - overlap
    candidates = with_counts.where(similarity.is_reached(overlap, union))
    members, n_members = _get_unresolved_members(candidates.drop("fewest_shingles"))
    if not n_members:
        return None

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, similarity)

    assignments = _assign_tiles(_assign_regions(members), block_shingles)
    tiled_docs = texts.join(assignments, "doc_id").select(
        "region", "component_id", "text", inline("tiles")
    )
    tiles = tiled_docs.groupBy("region", "left_block", "right_block")
    return tiles.applyInArrow(find_edges, "node long, root long")


def _get_unresolved_members(members: DataFrame) -> tuple[DataFrame, int]:
    """Return the members of buckets that span multiple components, and their row count."""
    members, n_members = materialize_with_count(members)
    bucket_stats = members.groupBy("crowd").agg(
        (F.min("component_id") < F.max("component_id")).alias("is_split"),
        F.min("n_shingles").alias("fewest_shingles"),
    )
    unresolved = materialize(bucket_stats.where("is_split").drop("is_split"))
    return materialize_with_count(
        salted_join(members, unresolved, ["crowd"], "inner", n_members)
    )


def _count_shared_shingles(
    documents: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Count the shingles that each component shares with any other, as ``n_exposed``.

    This is an upper bound on the overlap between documents in different components.
    """
    shingle = explode(similarity.shingles(col("text"))).alias("shingle")
    component_shingles = documents.select("component_id", shingle).distinct()
    frequencies = component_shingles.groupBy("shingle").agg(
        F.min("component_id").alias("component_id"), count("*").alias("n_holders")
    )
    unshared = frequencies.where("n_holders = 1").select(
        "component_id", lit(-1).alias("change")
    )
    deltas = component_shingles.select("component_id", lit(1).alias("change")).union(
        unshared
    )
    return deltas.groupBy("component_id").agg(F.sum("change").alias("n_exposed"))


def _assign_regions(members: DataFrame) -> DataFrame:
    """Assign each document one ``region`` of overlapping buckets, so no pair is compared twice."""
    regions = find_components(members.select("doc_id", "crowd")).toDF(
        "doc_id", "region"
    )
    documents = members.select("doc_id", "n_shingles", "component_id").distinct()
    joined = documents.join(regions, "doc_id", "left")
    return materialize(joined.withColumn("region", coalesce("region", "doc_id")))


def _assign_tiles(documents: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each document its ``tiles``, the block pairs in its region where it is compared.

    The region's largest component gets dedicated blocks that are never compared with each other, so
    a huge near-duplicate cluster costs its size times the number of documents outside it.
    """
    weight = F.sum(greatest("n_shingles", lit(_MIN_DOCUMENT_WEIGHT))).alias("weight")
    layout = materialize(
        documents.groupBy("region", "component_id")
        .agg(weight)
        .groupBy("region")
        .agg(
            F.max(struct("weight", "component_id"))["component_id"].alias("largest"),
            ceil(F.max("weight") / block_shingles).alias("n_inner"),
            ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias("n_outer"),
        )
    )
    n_inner = col("n_inner")
    n_outer = col("n_outer")
    block = col("block")
    in_largest = col("component_id") == col("largest")
    doc_hash = xxhash64("doc_id")
    block_id = when(in_largest, n_outer + pmod(doc_hash, n_inner)).otherwise(
        pmod(doc_hash, n_outer)
    )
    n_tiles = when(in_largest, n_outer).otherwise(n_outer + n_inner)
    tiles = transform(
        sequence(lit(0), n_tiles - 1),
        lambda other_block: struct(
            least(block, other_block).alias("left_block"),
            greatest(block, other_block).alias("right_block"),
            (block <= other_block).alias("on_left"),
            (block >= other_block).alias("on_right"),
        ),
    )
    with_blocks = salted_join(documents, layout, ["region"], "inner").withColumn(
        "block", block_id
    )
    return with_blocks.select("doc_id", "region", "component_id", tiles.alias("tiles"))


def _find_tile_links(tile: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    sides = [tile.filter(tile["on_left"]), tile.filter(tile["on_right"])]
    pairs = ([], [])
    if all(sides):
        pairs = similarity.pairs_between(
            *(side["text"].combine_chunks() for side in sides)
        )
    endpoints = (
        side["component_id"].to_numpy()[indices] for side, indices in zip(sides, pairs)
    )
    return pa.table(contract_to_stars(*endpoints))
