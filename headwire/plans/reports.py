"""Editorial reports on the article table."""

from pyspark.sql import DataFrame, SparkSession

from headwire.analytics import inventory, stories, trends
from headwire.sources.dataset import read_table


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up article volume at four levels, from category, publisher and day to the grand total.

    The difference between ``n_rows`` and ``n_urls`` is the overhead from duplicates.
    """
    return inventory.volume_rollup(read_table(spark, data_dir, "stored_articles"))


def source_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data completeness per publisher.

    A card requires a title, a description and a URL; the counts show which publishers omit them.
    """
    return inventory.source_completeness(read_table(spark, data_dir, "stored_articles"))


def top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten publishers per category by distinct URL count.

    Their individual and cumulative shares show how concentrated each category is.
    """
    return inventory.top_sources(read_table(spark, data_dir, "stored_articles"))


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure URL overlap between categories.

    Returns one row per category pair with shared URLs; ``overlap`` is their Jaccard index.
    """
    return inventory.category_overlap(read_table(spark, data_dir, "stored_articles"))


def url_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find variants of the same normalized URL, which exact-match deduplication misses.

    URLs are equivalent if they differ only in scheme, host case, tracking parameters, trailing
    slashes or fragment.
    """
    return inventory.find_url_variants(read_table(spark, data_dir, "stored_articles"))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly volume spikes that indicate breaking news.

    An hour is flagged if a category has at least five new articles and more than three times its
    hourly average over the past day.
    """
    return trends.detect_volume_spikes(read_table(spark, data_dir, "stored_articles"))


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five trending title words per category and day.

    Words are ranked by their daily count relative to their count over the previous seven days.
    """
    return trends.trending_words(read_table(spark, data_dir, "stored_articles"))


def first_to_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first publisher of each shared headline and its lead time over the second.

    Headline matching ignores case, punctuation and spacing.
    """
    return stories.first_to_publish(read_table(spark, data_dir, "stored_articles"))


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reprints and edited versions into stories, so that a feed can show each story once.

    Returns one row per URL. Each story is identified by its lexicographically smallest URL.
    """
    return stories.cluster_stories(read_table(spark, data_dir, "stored_articles"))


def source_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score publishers as originators of news using PageRank.

    Each reprinted headline links the reprinting publisher to the first publisher, and ``influence``
    is the PageRank score on that graph.
    """
    return stories.compute_source_pagerank(
        read_table(spark, data_dir, "stored_articles")
    )
