"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Each document's signature is split into half keys of a few MinHash values, and each pair of half
keys forms the key of one hash table. The default of 16 half keys with 2 values each gives 120
tables from 32 values instead of 480, with a false negative rate of about 4 in 100,000 at a
similarity of exactly 0.75. A table key can only collide if both halves do, so most documents never
need one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from headwire.llm.columns import limit_arrow_batch_bytes, unpack_row, pack_row
from headwire.llm.components import find_components, with_component
from headwire.llm.crowds import find_large_bucket_links
from headwire.llm.shingles import JaccardSimilarity
from headwire.operators.skew import salted_join, split_by_keys
from headwire.workspace import materialize, materialize_with_count

# Buckets up to this size are compared pairwise. Larger ones compare each member with a leader.
_MAX_SMALL_BUCKET_SIZE = 6


def find_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    n_half_keys: int = 16,
    hashes_per_half: int = 2,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Similar documents form connected components. Each is identified by its minimum ``doc_id``, and
    that document is kept. Every edge is verified on full shingle sets, and bucket sizes are not
    capped. Texts that are null or have no words match nothing. Rows with the same ID share a
    component; rows with a null ID have no component and are kept. Duplicate rows are preserved, and
    empty input gives empty output. Text is not truncated, the similarity threshold is inclusive,
    and other columns are not read.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    docs = docs.select(col("doc_id").cast("long"), "text")
    sketch = similarity.sketch(col("text"), n_half_keys * hashes_per_half)
    half_keys = [
        xxhash64(lit(i), F.slice("minima", i * hashes_per_half + 1, hashes_per_half))
        for i in range(n_half_keys)
    ]
    sketches, n_docs = materialize_with_count(
        docs.select("doc_id", sketch.alias("sketch"))
        .select("doc_id", "sketch.*")
        .select("doc_id", "n_shingles", "digest", array(*half_keys).alias("half_keys"))
    )

    # Deduplicate identical shingle sets, using the minimum doc_id as the representative.
    valid = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    deduped, n_sets = materialize_with_count(
        valid.groupBy("digest", "n_shingles", "half_keys").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    min_ids = deduped.select("digest", col("doc_id").alias("other_id"))
    edges = salted_join(
        valid.select("doc_id", "digest"), min_ids, ["digest"], "inner", n_docs
    )

    components = _cluster_similar_documents(
        docs,
        _assign_lsh_buckets(deduped, n_sets * n_half_keys),
        edges.drop("digest"),
        similarity,
    )
    clustered = with_component(
        sketches.select("doc_id", "n_shingles"), components, "doc_id"
    )
    return clustered.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the representative document of each near-duplicate cluster, with all its columns.

    Rows with the same ID and text are also deduplicated. Retained documents with a unique ID bypass
    the shuffle.
    """
    id_counts = find_near_duplicates(docs, similarity).groupBy("doc_id", "kept").count()
    duplicates, n_duplicates = materialize_with_count(
        id_counts.where("NOT kept OR count > 1")
    )
    packed = docs.select(col("doc_id").cast("long"), pack_row())
    affected, unaffected = split_by_keys(packed, duplicates, ["doc_id"], n_duplicates)
    retained = affected.join(duplicates.where("NOT kept"), "doc_id", "left_anti")
    deduped = retained.withColumn("digest", sha2("row.text", 256)).dropDuplicates(
        ["doc_id", "digest"]
    )
    return unpack_row(unaffected.unionByName(deduped.drop("digest")))


def _explode_pairs(items: Column) -> Column:
    """Explode a small array into one row per pair, with ``first`` preceding ``second``."""

    def build_pairs(first: Column, index: Column) -> Column:
        tail = F.slice(items, index + 2, size(items))
        return transform(
            tail, lambda item: struct(first.alias("first"), item.alias("second"))
        )

    return inline(flatten(transform(items, build_pairs)))


def _assign_lsh_buckets(sketches: DataFrame, n_half_key_rows: int) -> DataFrame:
    """Return a row per member of each non-singleton ``bucket``, with its ``size`` and ``leader``.

    The leader is the member with the most frequent half keys, so it is near the cluster centre.
    """
    key_cols = ["doc_id", "n_shingles", "variant"]
    half_keys = sketches.withColumn("variant", F.hash("digest")).select(
        *key_cols, explode("half_keys").alias("half")
    )
    shared_keys = materialize(half_keys.groupBy("half").count().where("count > 1"))
    colliding_docs = materialize(
        salted_join(half_keys, shared_keys, ["half"], "inner", n_half_key_rows)
        .groupBy(key_cols)
        .agg(
            sort_array(collect_set("half")).alias("halves"),
            F.sum("count").alias("company"),
        )
        .where(size("halves") > 1)
    )
    members = colliding_docs.select("*", _explode_pairs(col("halves"))).select(
        "company", "doc_id", "n_shingles", xxhash64("first", "second").alias("bucket")
    )
    leader = F.max(struct("company", "doc_id", "n_shingles")).dropFields("company")
    buckets = members.groupBy("bucket").agg(
        count("*").alias("size"), leader.alias("leader")
    )
    buckets = materialize(buckets.where("size > 1"))
    return materialize(
        salted_join(members.drop("company"), buckets, ["bucket"], "inner")
    )


def _cluster_similar_documents(
    docs: DataFrame,
    members: DataFrame,
    exact_edges: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Find connected components over ``exact_edges`` and all similar pairs within each bucket."""
    member = struct("doc_id", "n_shingles")
    is_small = col("size") <= _MAX_SMALL_BUCKET_SIZE
    buckets = (
        members.where(is_small)
        .groupBy("bucket")
        .agg(collect_list(member).alias("members"))
    )
    small_buckets = buckets.select(sort_array("members").alias("members")).distinct()
    large_members = materialize(
        members.where(~is_small).drop("bucket", "size").distinct()
    )

    sizes = col("first.n_shingles"), col("second.n_shingles")
    ids = col("first.doc_id"), col("second.doc_id")
    candidates, n_candidates = materialize_with_count(
        small_buckets.select(_explode_pairs(col("members")))
        .union(large_members.select(member, "leader"))
        .where(
            (ids[0] != ids[1]) & similarity.is_reached(least(*sizes), greatest(*sizes))
        )
        .select(ids[0], ids[1].alias("other_id"))
        .distinct()
    )
    member_ids, n_member_ids = materialize_with_count(
        members.select("doc_id").distinct()
    )
    prefiltered, _ = split_by_keys(docs, member_ids, ["doc_id"], n_member_ids)
    texts = materialize(prefiltered.join(member_ids, "doc_id", "left_semi").distinct())
    other_texts = texts.toDF("other_id", "other_text")
    pairs = salted_join(candidates, other_texts, ["other_id"], "inner", n_candidates)
    similar_pairs = pairs.join(texts, "doc_id").where(
        similarity.holds(col("text"), col("other_text"))
    )
    components = find_components(
        similar_pairs.select("doc_id", "other_id").union(exact_edges)
    )

    groups = large_members.select(
        "doc_id", "n_shingles", col("leader.doc_id").alias("crowd")
    )
    edges = find_large_bucket_links(
        with_component(groups, components, "doc_id"), texts, similarity
    )
    return components if edges is None else find_components(components.union(edges))
