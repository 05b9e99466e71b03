"""Polling metrics for the headline service: request health, outages and headline turnover."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_position,
    array_size,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from headwire.functions.times import utc_date
from headwire.operators.ordered import (
    OrderedGroups,
    group_sum,
    previous_non_null,
    running_sum,
)
from headwire.operators.responses import (
    deduplicate_responses,
    parse_bodies,
    get_response_outcomes,
)
from headwire.operators.skew import dimension_join
from headwire.schemas import RESPONSE_LINK_SCHEMA

_FETCH_ORDER = ("fetched_at", "response_id")
_PAGE_SERIES = ("run_id", "category")


def _first_response_id() -> Column:
    return F.min(struct(*_FETCH_ORDER))["response_id"]


def get_expected_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the requests expected for each recorded poll: all requests for its countries."""
    polls = responses.select("poll_id", "country").distinct()
    return dimension_join(polls, requests, ["country"], "inner")


def empty_polls(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Find each poll's categories with no articles, marked ``missing``, ``failed`` or ``empty``."""
    join_keys = ["poll_id", "country", "category"]
    expected = get_expected_requests(
        requests.select("country", "category").distinct(), responses
    )
    outcomes = (
        parse_bodies(responses, RESPONSE_LINK_SCHEMA)
        .groupBy(*join_keys)
        .agg(
            bool_and("failed").alias("all_failed"),
            F.max("n_articles").alias("n_articles"),
        )
    )
    all_failed = col("all_failed")
    reason = (
        when(all_failed.isNull(), "missing")
        .when(all_failed, "failed")
        .otherwise("empty")
    )
    return (
        expected.join(outcomes, join_keys, "left")
        .where(zeroifnull("n_articles") == 0)
        .select(*join_keys, reason.alias("reason"))
    )


def poll_health(responses: DataFrame) -> DataFrame:
    """Aggregate request outcomes by day, country and category."""
    failed = col("failed")
    has_articles = col("n_articles") > 0
    return (
        get_response_outcomes(responses)
        .groupBy(utc_date("fetched_at").alias("fetch_date"), "country", "category")
        .agg(
            count("*").alias("n_requests"),
            count("error").alias("n_errors"),
            count_if(failed & isnull("error")).alias("n_unreadable"),
            count_if(~failed & ~has_articles).alias("n_empty"),
            count_if(has_articles).alias("n_ok"),
            F.sum("n_articles").alias("n_articles"),
            (count_if(failed) / count("*")).alias("failure_rate"),
        )
    )


def find_poll_outages(responses: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find streaks of consecutive failed requests in each run, with their recovery times."""
    failed = col("failed")
    fetched_at = col("fetched_at")
    succeeded = (~failed).cast("int")
    outcomes = get_response_outcomes(responses).select(
        "run_id", *_FETCH_ORDER, "category", "failed"
    )
    runs = OrderedGroups.of(outcomes, ["run_id"], _FETCH_ORDER).scan(
        n_successes=running_sum(succeeded), after_failure=previous_non_null(failed)
    )
    # Gaps and islands: a failure streak and the success that ends it share a prior success count.
    streak_id = col("n_successes") - succeeded
    return (
        runs.rows.where("failed OR after_failure")
        .groupBy("run_id", streak_id.alias("stretch"))
        .agg(
            _first_response_id().alias("first_response_id"),
            F.min(fetched_at).alias("started_at"),
            F.max(when(failed, fetched_at)).alias("ended_at"),
            count_if(failed).alias("n_failed"),
            count_distinct(when(failed, col("category"))).alias("n_categories"),
            F.max(when(~failed, fetched_at)).alias("recovered_at"),
        )
        .where(col("n_failed") >= min_failures)
        .drop("stretch")
    )


def _get_ordered_pages(responses: DataFrame) -> OrderedGroups:
    """Return non-empty responses with their ``urls``, in fetch order per run and category."""
    pages = parse_bodies(responses, RESPONSE_LINK_SCHEMA).where("n_articles > 0")
    page_urls = pages.select(
        *_PAGE_SERIES, *_FETCH_ORDER, col("articles.url").alias("urls")
    )
    return OrderedGroups.of(
        deduplicate_responses(page_urls), _PAGE_SERIES, _FETCH_ORDER
    )


def _url_set() -> Column:
    return array_except("urls", array(lit(None)))


def compute_poll_novelty(responses: DataFrame) -> DataFrame:
    """Count the URLs added, removed and first seen on each page, within its run and category."""
    pages = _get_ordered_pages(responses)
    first_seen_counts = (
        pages.rows.withColumn("url", explode(_url_set()))
        .groupBy(*_PAGE_SERIES, "url")
        .agg(_first_response_id().alias("response_id"))
        .groupBy("response_id")
        .count()
    )
    n_urls, n_previous, n_retained = (
        zeroifnull(array_size(urls)).cast("bigint")
        for urls in (_url_set(), col("before"), array_intersect("before", "urls"))
    )
    page_diffs = pages.scan(before=previous_non_null(_url_set())).rows.select(
        "response_id",
        *_PAGE_SERIES,
        n_urls.alias("n_urls"),
        (n_urls - n_retained).alias("n_entered"),
        (n_previous - n_retained).alias("n_left"),
    )
    return page_diffs.join(first_seen_counts, "response_id", "left").select(
        *page_diffs.columns, zeroifnull("count").alias("n_first_time")
    )


def compute_headline_intervals(responses: DataFrame) -> DataFrame:
    """Return the intervals in which a URL appears on consecutive pages of a run and category."""
    pages = (
        _get_ordered_pages(responses)
        .scan(page_no=running_sum(), last_page_no=group_sum())
        .rows
    )
    appearances = (
        pages.withColumn("url", explode(_url_set()))
        .withColumn("pos", array_position("urls", col("url")))
        .drop("urls")
    )
    group_keys = [*_PAGE_SERIES, "url"]
    numbered = OrderedGroups.of(appearances, group_keys, ["page_no"]).scan(
        n_appearances=running_sum()
    )
    # Gaps and islands: the number of pages a URL has missed so far is constant within an interval.
    n_missed = col("page_no") - col("n_appearances")
    return (
        numbered.rows.groupBy(*group_keys, n_missed.alias("n_missed"))
        .agg(
            min_by("response_id", "page_no").alias("first_response_id"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            count("*").alias("n_pages"),
            F.min("pos").alias("best_pos"),
            (F.max("page_no") == F.max("last_page_no")).alias("ongoing"),
        )
        .drop("n_missed")
    )
