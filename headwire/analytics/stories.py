"""Shared-headline analytics: first publishers, story clustering and publisher influence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, struct, xxhash64

from headwire.functions.text import has_words, headline
from headwire.functions.times import elapsed
from headwire.operators.graphs import connected_components, pagerank
from headwire.operators.ranking import top_k
from headwire.operators.skew import dimension_join, salted_join, split_by_keys
from headwire.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)


def _get_headline_publications(articles: DataFrame) -> DataFrame:
    """Return one row per headline and publisher, with the earliest publish time as ``since``."""
    return (
        articles.where("source != ''")
        .where(has_words("title"))
        .groupBy(headline("title").alias("headline"), "source")
        .agg(F.min("publishedat").alias("since"))
    )


def _filter_shared_headline_candidates(publications: DataFrame) -> DataFrame:
    """Keep the rows of headlines with multiple publishers, allowing a few false positives.

    Most headlines have one publisher. Counting hashes filters them out without shuffling their text.
    """
    hashed = publications.withColumn("digest", xxhash64("headline"))
    duplicate_hashes = (
        hashed.groupBy("digest").count().where("count > 1").select("digest")
    )
    # Hashes are so small that AQE's size-based coalescing would put too many in each task.
    # Repartitioning to match the aggregation's partitioning prevents this without an extra shuffle.
    n_partitions = int(
        publications.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    duplicate_hashes, n_duplicates = materialize_with_count(
        duplicate_hashes.repartition(n_partitions, "digest")
    )
    candidates, _ = split_by_keys(hashed, duplicate_hashes, ["digest"], n_duplicates)
    return candidates.drop("digest")


def _get_first_publishers(publications: DataFrame) -> DataFrame:
    """Return the first publisher of each headline that has multiple publishers."""
    earliest = F.min(struct("since", "source"))
    return (
        publications.groupBy("headline")
        .agg(
            count("*").alias("n_sources"),
            earliest["source"].alias("first_source"),
            earliest["since"].alias("first_published"),
        )
        .where("n_sources > 1")
    )


def first_to_publish(articles: DataFrame) -> DataFrame:
    """Return the first two publishers of each shared headline and the lead time between them."""
    publications = _filter_shared_headline_candidates(
        materialize(_get_headline_publications(articles))
    )
    first_publishers = _get_first_publishers(publications)
    second_publishers = top_k(publications, ["headline"], ["since", "source"], 2).where(
        "pos = 2"
    )
    return first_publishers.join(second_publishers, "headline").select(
        *first_publishers.columns,
        col("source").alias("second_source"),
        elapsed("first_published", "since").alias("lead_seconds"),
    )


def compute_source_pagerank(articles: DataFrame) -> DataFrame:
    """Compute publisher PageRank, with edges from each headline's later publishers to its first."""
    publications, n_publications = materialize_with_count(
        _get_headline_publications(articles)
    )
    first_publishers = _get_first_publishers(publications).select(
        "headline", "first_source"
    )
    edges = (
        salted_join(
            publications, first_publishers, ["headline"], "inner", n_publications
        )
        .where("source != first_source")
        .groupBy("source", "first_source")
        .count()
    )
    ranks = pagerank(edges.toDF("src", "dst", "weight"))
    return ranks.toDF("source", "n_led", "n_followed", "influence")


def cluster_stories(articles: DataFrame) -> DataFrame:
    """Cluster URLs into stories, the connected components formed by shared headlines.

    URLs that share a headline are linked to their minimum URL (the anchor) rather than pairwise.
    Only a URL with multiple anchors, i.e. an edited article, connects different headlines, so the
    iterative step runs on a graph far smaller than the table.
    """
    url_anchors = _get_headline_anchors(articles)
    urls, metrics = materialize_with_metrics(
        url_anchors.groupBy("url").agg(
            coalesce(F.min("anchor"), "url").alias("node"),
            (F.min("anchor") != F.max("anchor")).alias("is_bridge"),
            F.min("since").alias("since"),
        ),
        n_urls=count("*"),
        n_bridges=count_if("is_bridge"),
    )
    bridge_urls = urls.where("is_bridge").select("url", "node")
    edges = dimension_join(
        url_anchors, bridge_urls, ["url"], "inner", metrics["n_bridges"]
    )
    components = connected_components(edges.select("anchor", "node"))

    members = materialize(
        dimension_join(urls, components, ["node"]).select(
            "url", "since", coalesce("root", "node").alias("story_url")
        )
    )
    stories = members.groupBy("story_url").agg(
        count("*").alias("n_urls"), F.min("since").alias("story_started")
    )
    enriched = salted_join(
        members.drop("since"), stories, ["story_url"], "inner", metrics["n_urls"]
    )
    return enriched.select("url", *stories.columns)


def _get_headline_anchors(articles: DataFrame) -> DataFrame:
    """Return one row per URL and headline, with ``anchor`` set if other URLs share the headline."""
    titles, n_titles = materialize_with_count(
        articles.where("url != ''")
        .groupBy("url", headline("title").alias("headline"))
        .agg(F.min("publishedat").alias("since"))
    )
    anchors = (
        titles.where("headline != ''")
        .groupBy("headline")
        .agg(F.min("url").alias("anchor"), count("*").alias("n_urls"))
        .where("n_urls > 1")
    )
    joined = salted_join(titles, anchors, ["headline"], "left", n_titles)
    return materialize(joined.select("url", "since", "anchor"))
