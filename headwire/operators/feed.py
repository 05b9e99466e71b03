"""Build feeds by filtering, deduplicating and ranking stored articles."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    expr,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from headwire.functions.times import timestamp_literal, utc_date
from headwire.operators.ordered import OrderedGroups, group_sum, running_sum
from headwire.operators.ranking import first_per_group, top_k
from headwire.operators.skew import max_broadcast_rows

FEED_SIZE = 20
FEED_COLUMNS = ("category", "publishedat", "title", "description", "source", "url")

PER_CATEGORY = ("category",)
STORED_ORDER = ("publishedat", "new_id")
NEWEST_FIRST = ("publishedat DESC", "new_id DESC")

# Computing a cutoff takes one aggregate per feed position, so it is only worthwhile for short feeds.
_MAX_SIZE_FOR_CUTOFF = 64

# Only the largest feeds get a cutoff, and only the largest of those get predicate pushdown.
_MAX_CUTOFFS = 50_000
_MAX_PUSHED_CUTOFFS = 24


def filter_category(articles: DataFrame, category: str | None) -> DataFrame:
    """Filter articles by exact category, or return all of them if ``category`` is None."""
    return articles if category is None else articles.where(col("category") == category)


def filter_source(articles: DataFrame, source: str | None) -> DataFrame:
    """Filter articles by exact publisher, or return all of them if ``source`` is None."""
    return articles if source is None else articles.where(col("source") == source)


def distinct_categories(articles: DataFrame) -> DataFrame:
    """Return the distinct categories in ``articles``."""
    return articles.select("category").distinct()


def deduplicate_feed(
    articles: DataFrame,
    order: Sequence[str] = STORED_ORDER,
    by: Sequence[str] = PER_CATEGORY,
) -> DataFrame:
    """Keep the first row in ``order`` for each feed and URL. Null URLs are treated as equal."""
    return first_per_group(articles, [*by, "url"], order)


def get_first_page(articles: DataFrame, size: int = FEED_SIZE) -> DataFrame:
    """Return the first ``size`` rows per category in stored order (oldest first)."""
    candidates = _prune_top_k_candidates(
        articles, size, PER_CATEGORY, STORED_ORDER, newest=False
    )
    return top_k(candidates, PER_CATEGORY, STORED_ORDER, size)


def get_latest_articles(articles: DataFrame, size: int = FEED_SIZE) -> DataFrame:
    """Return the latest ``size`` rows per category, including duplicates."""
    candidates = _prune_top_k_candidates(
        articles, size, PER_CATEGORY, STORED_ORDER, newest=True
    )
    return top_k(candidates, PER_CATEGORY, NEWEST_FIRST, size)


def build_first_page_feed(articles: DataFrame, size: int = FEED_SIZE) -> DataFrame:
    """Return each category's first page, deduplicated by URL and ranked newest first.

    The limit is applied before deduplication, so a page can have fewer than ``size`` rows even if
    more articles exist. Most callers should use :func:`build_latest_feed`.
    """
    deduplicated = deduplicate_feed(get_first_page(articles, size).drop("pos"))
    return top_k(deduplicated, PER_CATEGORY, NEWEST_FIRST, size)


def top_k_distinct(
    articles: DataFrame,
    size: int,
    order: Sequence[str],
    by: Sequence[str] = PER_CATEGORY,
) -> DataFrame:
    """Return the top ``size`` rows per feed in ``order``, keeping only the first row per URL."""
    return top_k(deduplicate_feed(articles, order, by), by, order, size)


def build_latest_feed(
    articles: DataFrame,
    size: int = FEED_SIZE,
    by: Sequence[str] = PER_CATEGORY,
    order: Sequence[str] = NEWEST_FIRST,
) -> DataFrame:
    """Return the latest row for each of a feed's ``size`` latest URLs, with its rank in ``pos``.

    ``order`` may use different tiebreakers, but must start with ``publishedat`` descending.
    """
    return top_k_distinct(
        _prune_top_k_candidates(articles, size, by, ["url"], newest=True),
        size,
        order,
        by,
    )


def _prune_top_k_candidates(
    articles: DataFrame,
    size: int,
    by: Sequence[str],
    key_columns: Sequence[str],
    newest: bool,
) -> DataFrame:
    """Drop rows that cannot be among their feed's ``size`` newest (or oldest) distinct keys.

    Keys are hashed into ``size`` buckets. If every bucket has a row within a cutoff time, at least
    ``size`` distinct keys do, so no row beyond it can appear in the feed. Cutoffs are computed from
    the narrow columns only and pushed down as literals to the scan of the text columns, where they
    skip files and row groups. A feed without a cutoff keeps all its rows.
    """
    if size > _MAX_SIZE_FOR_CUTOFF:
        return articles
    spark = articles.sparkSession
    published_at = col("publishedat")
    agg_func = "max" if newest else "min"
    bucketed = articles.select(
        *by, published_at, pmod(xxhash64(*key_columns), size).alias("class")
    )
    bucket_aggs = ", ".join(
        f"{agg_func}(publishedat) FILTER (WHERE class = {n})" for n in range(size)
    )
    cutoff = unix_micros((array_min if newest else array_max)("times"))
    cutoffs = (
        bucketed.groupBy(*by)
        .agg(
            expr(f"array_compact(array({bucket_aggs})) AS times"),
            count("*").alias("n_rows"),
        )
        .where(F.size("times") == size)
        .dropna(subset=list(by))
        .orderBy(desc("n_rows"))
        .limit(min(_MAX_CUTOFFS, max_broadcast_rows(spark)))
        .select(*by, cutoff.alias("_cutoff"))
        .toArrow()
    )

    def is_within_cutoff(bound: Column) -> Column:
        return published_at >= bound if newest else published_at <= bound

    def build_predicate(feed: dict) -> Column:
        mismatches = (~col(name).eqNullSafe(feed[name]) for name in by)
        return reduce(operator.or_, mismatches) | is_within_cutoff(
            timestamp_literal(feed["_cutoff"])
        )

    predicates = map(build_predicate, cutoffs.slice(0, _MAX_PUSHED_CUTOFFS).to_pylist())
    articles = articles.where(reduce(operator.and_, predicates, lit(True)))
    if len(cutoffs) <= _MAX_PUSHED_CUTOFFS:
        return articles
    return (
        articles.join(broadcast(spark.createDataFrame(cutoffs)), list(by), "left")
        .where(isnull("_cutoff") | is_within_cutoff(timestamp_micros("_cutoff")))
        .drop("_cutoff")
    )


def source_feed(articles: DataFrame, size: int = FEED_SIZE) -> DataFrame:
    """Build the latest feed for each category and publisher pair."""
    return build_latest_feed(
        articles.where("source IS NOT NULL"), size, by=("category", "source")
    )


def count_feed_articles(feed: DataFrame) -> DataFrame:
    """Count a feed's articles per category."""
    return feed.groupBy("category").agg(count("*").alias("n_shown"))


def with_feed_count(feed: DataFrame) -> DataFrame:
    """Add ``n_shown``, the row count per category, to a feed that is already limited."""
    return feed.withColumn("n_shown", count("*").over(Window.partitionBy("category")))


def feed_pages(articles: DataFrame, size: int = FEED_SIZE) -> DataFrame:
    """Deduplicate and paginate each category's full history, newest first."""
    deduplicated = deduplicate_feed(
        articles.select("category", *STORED_ORDER, "url"), NEWEST_FIRST
    )
    history = OrderedGroups.of(deduplicated, PER_CATEGORY, STORED_ORDER)
    return history.scan(n_so_far=running_sum(), n_articles=group_sum()).rows.selectExpr(
        "category",
        f"(n_articles - n_so_far) DIV {size} + 1 AS page_no",
        f"(n_articles - n_so_far) % {size} + 1 AS pos",
        f"(n_articles - 1) DIV {size} + 1 AS n_pages",
        *STORED_ORDER,
        "url",
    )


def front_page(articles: DataFrame, size: int = FEED_SIZE) -> DataFrame:
    """Return each day's latest distinct articles across categories, each with all its categories.

    Only the latest row per URL is kept, so a URL appears on one day only.
    """
    latest_per_url = (
        articles.where("url != ''")
        .groupBy("url")
        .agg(
            F.max(struct(*STORED_ORDER, "category", "title", "source")).alias("newest"),
            array_join(sort_array(collect_set("category")), ",").alias("categories"),
        )
        .select(
            "url", "newest.publishedat", "newest.title", "newest.source", "categories"
        )
    )
    dated = latest_per_url.withColumn("publish_date", utc_date("publishedat"))
    ranked = top_k(dated, ["publish_date"], ["publishedat DESC", "url"], size)
    return ranked.select("publish_date", "pos", *latest_per_url.columns)
