"""Serving jobs that build dashboard cards."""

from datetime import datetime

from pyspark.sql import DataFrame

from headwire.jobs.consume import ArticleSink, Consumer
from headwire.jobs.produce import publish_messages
from headwire.operators.cards import CARD_COLUMNS, with_card_columns
from headwire.operators.feed import (
    FEED_SIZE,
    filter_source,
    build_first_page_feed,
    build_latest_feed,
    with_feed_count,
)
from headwire.schemas import ARTICLE_COLUMNS, ARTICLE_KEY
from headwire.sources.folders import write_by_category
from headwire.sources.topics import FolderTopic


def publish_cards(
    articles: DataFrame, location: str, as_of: datetime, styles: DataFrame | None = None
) -> DataFrame:
    """Write every article's card to a new serving table, partitioned by category, and return it."""
    cards = with_card_columns(articles, as_of, styles).select(
        *ARTICLE_KEY, *CARD_COLUMNS
    )
    return write_by_category(cards, location)


def get_latest_cards(
    articles: DataFrame,
    as_of: datetime,
    source: str | None = None,
    size: int = FEED_SIZE,
) -> DataFrame:
    """Return each category's latest feed as cards, optionally filtered by publisher."""
    feed = build_latest_feed(
        filter_source(articles.select(*ARTICLE_COLUMNS), source), size
    )
    return with_card_columns(feed, as_of).select(
        "category", "pos", "publishedat", *CARD_COLUMNS
    )


def get_first_page(
    table: ArticleSink, category: str, source: str | None = None, size: int = FEED_SIZE
) -> DataFrame:
    """Read only ``category`` and return its first page, optionally filtered by publisher."""
    articles = filter_source(table.current(category).select(*ARTICLE_COLUMNS), source)
    return with_feed_count(build_first_page_feed(articles, size))


def run_feed_pipeline(
    responses: DataFrame, topic_location: str, table_location: str, as_of: datetime
) -> DataFrame:
    """Run the producer, consumer and feed stages in sequence, with one batch per poll."""
    spark = responses.sparkSession
    topic = FolderTopic(spark, topic_location)
    publish_messages(responses, topic)
    consumer = Consumer(spark, table_location)
    consumer.consume(topic.read())
    return get_latest_cards(consumer.articles.current(), as_of)
