"""Point-in-time query results for a log of feed views.

To avoid joining each view to every article in its feed, views and articles are unioned into one
timeline per feed. A running count then gives the number of articles visible to each view.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    zeroifnull,
)

from headwire.functions.times import MINUTE, elapsed, floor_div
from headwire.operators.feed import FEED_SIZE, deduplicate_feed, distinct_categories
from headwire.operators.ordered import (
    WindowMeasure,
    OrderedGroups,
    previous_non_null,
    running_sum,
)
from headwire.operators.skew import salted_join, split_by_keys
from headwire.schemas import ARTICLE_KEY
from headwire.workspace import materialize_with_count, materialize_with_metrics

_FEED_KEY = ("category", "feed")


def _feed_names() -> tuple[Column, Column]:
    """Return the unfiltered feed name and the publisher feed name (null if ``source`` is null)."""
    return lit("*"), concat(lit("="), "source")


def _get_feed_publications(articles: DataFrame) -> DataFrame:
    """Return each article's first row, once for every feed it appears in."""
    return (
        deduplicate_feed(articles.select(*ARTICLE_KEY, "url", "source"))
        .withColumn("feed", explode(array(*_feed_names())))
        .where("feed IS NOT NULL")
        .select(*_FEED_KEY, col("publishedat").alias("at"), "new_id", "url")
    )


def _get_feed_views(views: DataFrame) -> DataFrame:
    """Return views with a non-null category, each with its requested feed."""
    unfiltered, filtered = _feed_names()
    return (
        views.where("category IS NOT NULL")
        .withColumn("feed", coalesce(filtered, unfiltered))
        .select(*_FEED_KEY, col("viewed_at").alias("at"), "view_id", "session_id")
    )


def _filter_to_viewed_feeds(published: DataFrame, visits: DataFrame) -> DataFrame:
    """Filter articles to viewed feeds without shuffling them. A few false positives may remain."""
    feeds, n_feeds = materialize_with_count(visits.select(*_FEED_KEY).distinct())
    viewed, _ = split_by_keys(published, feeds, _FEED_KEY, n_feeds)
    return viewed


def _count_articles_ahead(n_rows: int) -> WindowMeasure:
    """Build a measure counting articles in the current and next ``n_rows`` rows of a slice."""
    return WindowMeasure(
        over=lambda window: count("count").over(window.rowsBetween(0, n_rows)),
        summary=lambda _position: lit(0),
        carried=lambda zeros, _slices: zeros,
        combined=lambda local_count, _carry: local_count,
    )


def _timeline(
    visits: DataFrame,
    published: DataFrame,
    *tie_breakers: str,
    **measures: WindowMeasure
) -> DataFrame:
    """Union views and articles, adding ``n_visible``, the running sum of ``count`` per feed."""
    events = published.unionByName(visits, allowMissingColumns=True)
    # Articles have a null ``view_id``, so they sort before views with the same timestamp.
    ordered_groups = OrderedGroups.of(
        events, _FEED_KEY, ["at", "view_id", *tie_breakers]
    )
    scanned = ordered_groups.scan(
        n_visible=running_sum(zeroifnull("count")), **measures
    )
    return scanned.rows.drop("count")


def serve_views(
    views: DataFrame, articles: DataFrame, size: int = FEED_SIZE
) -> DataFrame:
    """Return the latest distinct articles for each view's category and publisher as of view time.

    A feed's articles are grouped into blocks of ``size``, and each view needs at most two blocks.
    This avoids shuffling the result, which is many times larger than the view log. Articles that
    cannot appear in any view are pruned early.
    """
    visits = _get_feed_views(views).drop("session_id")
    published = _filter_to_viewed_feeds(
        _get_feed_publications(articles), visits
    ).withColumn("count", lit(1))
    events = _timeline(visits, published, "new_id", n_ahead=_count_articles_ahead(size))
    # An article directly followed by ``size`` others drops out of its feed before the next view.
    timeline, metrics = materialize_with_metrics(
        events.where(col("n_ahead") <= size).drop("new_id", "n_ahead"),
        n_views=count("view_id"),
    )
    newest_no = col("n_visible")
    oldest_no = greatest(newest_no - size + 1, lit(1))
    article = struct(
        newest_no.alias("article_no"), col("at").alias("publishedat"), "url"
    )
    blocks = (
        timeline.where("view_id IS NULL")
        .groupBy(floor_div(newest_no, size).alias("block"), *_FEED_KEY)
        .agg(collect_list(article).alias("articles"))
    )
    block_ids = sequence(floor_div(oldest_no, size), floor_div(newest_no, size))
    requests = timeline.where("view_id IS NOT NULL AND n_visible > 0").select(
        *_FEED_KEY, "view_id", "at", "n_visible", explode(block_ids).alias("block")
    )
    # Requests compress so well that coalescing partitions by shuffle size would overload each task.
    n_tasks = int(views.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        salted_join(
            requests,
            blocks,
            ["block", *_FEED_KEY],
            "inner",
            2 * metrics["n_views"],
            n_tasks,
        )
        .select("view_id", "at", "n_visible", inline("articles"))
        .withColumn("pos", newest_no - col("article_no") + 1)
        .where(col("pos").between(1, size))
        .withColumn("age_minutes", elapsed("publishedat", "at", MINUTE))
        .select("view_id", "pos", "publishedat", "url", "age_minutes")
    )


def new_since_last_view(views: DataFrame, articles: DataFrame) -> DataFrame:
    """For each view in a session, count new articles since the session last viewed that feed."""
    published = _get_feed_publications(articles).groupBy(*_FEED_KEY, "at").count()
    timeline = _timeline(
        _get_feed_views(views).where("session_id IS NOT NULL"), published
    )
    view_events = timeline.where("view_id IS NOT NULL")
    scanned = OrderedGroups.of(
        view_events, ["session_id", *_FEED_KEY], ["at", "view_id"]
    ).scan(previous_at=previous_non_null("at"), n_seen=previous_non_null("n_visible"))
    n_new = col("n_visible") - zeroifnull("n_seen")
    return scanned.rows.select("view_id", "previous_at", n_new.alias("n_new"))


def empty_categories(
    requests: DataFrame, views: DataFrame, articles: DataFrame
) -> DataFrame:
    """Return categories that are polled or viewed but have no articles to display."""
    polls = requests.select("category", lit(True).alias("is_poll"))
    requested_categories = (
        polls.unionByName(views.select("category", lit(False).alias("is_poll")))
        .where("category IS NOT NULL")
        .groupBy("category")
        .agg(
            bool_or("is_poll").alias("polled"),
            count_if(~col("is_poll")).alias("n_views"),
        )
    )
    return requested_categories.join(
        distinct_categories(articles), "category", "left_anti"
    )
