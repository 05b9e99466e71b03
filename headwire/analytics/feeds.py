"""Feed analytics: first-page staleness and related-article recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, explode, struct

from headwire.functions.reuse import prevent_recomputation
from headwire.functions.text import keywords
from headwire.operators.feed import (
    FEED_SIZE,
    NEWEST_FIRST,
    deduplicate_feed,
    build_first_page_feed,
    build_latest_feed,
)
from headwire.operators.ranking import top_k
from headwire.operators.skew import dimension_join
from headwire.schemas import ARTICLE_KEY
from headwire.workspace import materialize_with_count


def feed_staleness(articles: DataFrame, size: int = FEED_SIZE) -> DataFrame:
    """Measure how far the first-page feed (oldest rows) lags the latest feed in each category."""
    article_urls = articles.select(*ARTICLE_KEY, "url")
    first_page = build_first_page_feed(article_urls, size).select(
        "category", "url", "publishedat"
    )
    latest = build_latest_feed(article_urls, size).select("category", "url", "pos")
    # Wrap the URL in a struct so that collect_set does not drop nulls.
    union_size = F.size(collect_set(struct("url")))
    feed_stats, n_feeds = materialize_with_count(
        first_page.unionByName(latest, allowMissingColumns=True)
        .groupBy("category")
        .agg(
            count("publishedat").alias("n_shown"),
            count("pos").alias("n_latest"),
            (count("*") - union_size).alias("n_shared"),
            F.max("publishedat").alias("newest_shown"),
        )
    )
    is_newer_than_page = col("publishedat") > col("newest_shown")
    return (
        dimension_join(
            articles.select(*ARTICLE_KEY), feed_stats, ["category"], n_entries=n_feeds
        )
        .groupBy(*feed_stats.columns)
        .agg(
            count("*").alias("n_rows"),
            count_if(is_newer_than_page).alias("n_hidden_newer"),
        )
        .select("category", "n_rows", *feed_stats.columns[1:], "n_hidden_newer")
    )


def _explode_title_keywords(articles: DataFrame) -> DataFrame:
    """Return one row per article and title keyword, with the title's keyword count."""
    return (
        articles.where("url IS NOT NULL")
        .withColumn("words", prevent_recomputation(keywords("title")))
        .select("category", "url", "words", F.size("words").alias("n_words"))
        .select("category", "url", "n_words", explode("words").alias("word"))
    )


def find_related_articles(
    articles: DataFrame, size: int = FEED_SIZE, n_related: int = 3
) -> DataFrame:
    """Find the most similar articles in the same category for each article in the latest feed.

    Similarity is the Jaccard index of the title keywords. Each article is compared only with those
    of its category's ``size`` feed articles that share a keyword, so cost is linear in table size.
    """
    titles = articles.select(*ARTICLE_KEY, "url", "title")
    feed_words, n_feed_words = materialize_with_count(
        _explode_title_keywords(build_latest_feed(titles, size))
    )
    candidate_words = _explode_title_keywords(
        deduplicate_feed(titles, NEWEST_FIRST)
    ).withColumnsRenamed({"url": "related_url", "n_words": "n_related_words"})
    intersection_size = count("*")
    union_size = F.max(col("n_words") + col("n_related_words")) - intersection_size
    similarities = (
        dimension_join(
            candidate_words, feed_words, ["category", "word"], "inner", n_feed_words
        )
        .where("url != related_url")
        .groupBy("category", "url", "related_url")
        .agg((intersection_size / union_size).alias("similarity"))
    )
    ranked = top_k(
        similarities, ["category", "url"], ["similarity DESC", "related_url"], n_related
    )
    return ranked.select("category", "url", "pos", "related_url", "similarity")
