"""Approximate queries and machine learning models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from headwire.analytics import sketches, text_models, trends
from headwire.sources.dataset import read_table
from headwire.workspace import new_scratch_path


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of message age per publisher in a single pass.

    The rank error is well under one percent.
    """
    return sketches.estimate_age_quantiles(read_table(spark, data_dir, "topic_records"))


def approx_most_resent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent URLs (heavy hitters) without counting every URL.

    Every URL that appears in at least 0.2 percent of the messages is reported.
    """
    return sketches.find_frequent_urls(read_table(spark, data_dir, "topic_records"))


def approx_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct URL counts from a persisted sketch per category and day.

    Totals are computed by merging the sketches, which avoids a second table scan.
    """
    sketch_path = new_scratch_path(spark, "url-sketches")
    sketches.write_url_sketches(
        read_table(spark, data_dir, "stored_articles"), sketch_path
    )
    return sketches.estimate_distinct_urls(spark, sketch_path)


def approx_known_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify imported URLs as definitely new or probably stored, using a persisted Bloom filter.

    Only the probable matches need a lookup in the article table.
    """
    filter_path = new_scratch_path(spark, "url-filter")
    sketches.write_url_bloom_filter(
        read_table(spark, data_dir, "stored_articles"), filter_path
    )
    return sketches.probe_url_bloom_filter(
        read_table(spark, data_dir, "article_imports"), filter_path
    )


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 3, 15, tzinfo=UTC),
) -> DataFrame:
    """Forecast one day of hourly volume per category, for capacity planning and alerting.

    The result includes ``actual`` and a flat ``baseline`` so that the ``forecast`` error can be
    evaluated.
    """
    return trends.forecast_volume(read_table(spark, data_dir, "stored_articles"), start)


def category_classifier(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2024, 3, 14, tzinfo=UTC),
) -> DataFrame:
    """Predict the category of each article from ``since`` onward, using its title and description.

    This suggests a specific category for articles listed only as general news. ``actual`` is the
    known label, if there is one.
    """
    return text_models.suggest_categories(
        read_table(spark, data_dir, "stored_articles"), since
    )


def headline_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster articles in subject-specific categories into at most 12 topics, using only text.

    Topics give users a finer-grained way to browse than the polled categories.
    """
    return text_models.discover_topics(read_table(spark, data_dir, "stored_articles"))
