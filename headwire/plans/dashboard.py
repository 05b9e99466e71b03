"""Dashboard queries over the article table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from headwire.analytics import feeds
from headwire.jobs.serve import publish_cards
from headwire.operators import cards, feed, views
from headwire.schemas import ARTICLE_KEY
from headwire.sources.dataset import read_table
from headwire.workspace import new_scratch_path

DEFAULT_AS_OF = datetime(2024, 3, 17, 12, tzinfo=UTC)

_FEED_OUTPUT_COLUMNS = (
    "category",
    "pos",
    "publishedat",
    "title",
    "description",
    "source",
    "url",
)


def _read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_articles")


def _read_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_views")


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct categories that a user can select.

    Names are not normalized, so each spelling in the article table is a separate category.
    """
    return feed.distinct_categories(_read_articles(spark, data_dir))


def empty_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories that are viewed or polled but have no stored articles.

    ``n_views`` counts views of the empty page, and ``polled`` indicates whether the producer polls
    the category.
    """
    requests_df = read_table(spark, data_dir, "poll_requests")
    return views.empty_categories(
        requests_df, _read_views(spark, data_dir), _read_articles(spark, data_dir)
    )


def category_articles(
    spark: SparkSession, data_dir: str, category: str = "health"
) -> DataFrame:
    """Return all articles in a category, unordered and including duplicates."""
    return feed.filter_category(_read_articles(spark, data_dir), category).select(
        *feed.FEED_COLUMNS
    )


def latest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feed of the 20 latest distinct URLs per category, newest first.

    Deduplication keeps the latest row per URL, so an edited article shows its latest version.
    """
    return feed.build_latest_feed(_read_articles(spark, data_dir)).select(
        *_FEED_OUTPUT_COLUMNS
    )


def source_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest feed for each category and publisher.

    The publisher filter is applied before the limit, so a small publisher still gets a full feed
    if it has enough articles.
    """
    return feed.source_feed(_read_articles(spark, data_dir)).select(
        "category", "source", "pos", "publishedat", "title", "description", "url"
    )


def first_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows per category in key order, as a plain ``LIMIT 20`` would.

    These are the category's oldest rows.
    """
    return feed.get_first_page(_read_articles(spark, data_dir)).select(
        *_FEED_OUTPUT_COLUMNS
    )


def newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest rows per category, without deduplication."""
    return feed.get_latest_articles(_read_articles(spark, data_dir)).select(
        *_FEED_OUTPUT_COLUMNS
    )


def first_page_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each category's first page by URL and sort it newest first."""
    return feed.build_first_page_feed(_read_articles(spark, data_dir)).select(
        *_FEED_OUTPUT_COLUMNS
    )


def feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles on each category's first page after deduplication."""
    return feed.count_feed_articles(
        feed.build_first_page_feed(_read_articles(spark, data_dir))
    )


def dedup_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the whole table, keeping the first occurrence of each article."""
    return feed.deduplicate_feed(_read_articles(spark, data_dir)).select(
        *feed.FEED_COLUMNS
    )


def dashboard_page(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Render each category's first page as cards, with a count of the cards shown.

    The limit is applied before the sort, so the page always shows the oldest articles.
    :func:`feed_staleness` measures the effect, and :func:`latest_feed` avoids it.
    """
    page_df = feed.with_feed_count(
        feed.build_first_page_feed(_read_articles(spark, data_dir))
    )
    return cards.with_card_columns(page_df, as_of).select(
        "category", "pos", "n_shown", "publishedat", *cards.CARD_COLUMNS
    )


def feed_cards(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Precompute a display card for every stored article, so the front end only has to read it.

    Cards are written to a table partitioned by category, with ages relative to ``as_of``.
    """
    return publish_cards(
        _read_articles(spark, data_dir), new_scratch_path(spark, "cards"), as_of
    )


def styled_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Style all articles with a custom color palette instead of the built-in one.

    ``styled`` is false if the category has no palette entry, and ``shade`` is null if its color is
    not RGB.
    """
    styles_df = read_table(spark, data_dir, "category_styles")
    return cards.with_category_style(
        _read_articles(spark, data_dir).select(*ARTICLE_KEY), styles_df
    )


def feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each category's distinct articles newest first, assigning a page and position.

    Page 1 is the latest feed.
    """
    return feed.feed_pages(_read_articles(spark, data_dir))


def front_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest articles per day across all categories.

    A cross-listed article appears once, with all of its categories.
    """
    return feed.front_page(_read_articles(spark, data_dir))


def feed_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how stale the first page is compared with the latest feed.

    For each category, counts the URLs present in both and the rows newer than any article on the
    first page.
    """
    return feeds.feed_staleness(_read_articles(spark, data_dir))


def related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three articles with similar titles for each card in the latest feed.

    Candidates come from the card's category and may be of any age.
    """
    return feeds.find_related_articles(_read_articles(spark, data_dir))


def serve_feed_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the expected point-in-time feed for each logged view.

    Returns up to 20 rows per view, with each article's age at view time.
    """
    return views.serve_views(
        _read_views(spark, data_dir), _read_articles(spark, data_dir)
    )


def new_since_last_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles published between a session's consecutive views of a feed.

    This shows whether refreshing yields new content. The first view counts all articles published
    up to that point.
    """
    return views.new_since_last_view(
        _read_views(spark, data_dir), _read_articles(spark, data_dir)
    )
