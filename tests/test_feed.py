"""Tests for feeds and article cards."""

import pytest

from headwire.jobs.serve import get_latest_cards
from headwire.operators import cards, feed
from headwire.schemas import ARTICLE_SCHEMA, CATEGORY_STYLE_SCHEMA
from tests.support import article, timestamp_at, make_df, collect_sorted_rows


def get_ordered_urls(df):
    return [url for _, url in collect_sorted_rows(df, "pos", "url")]


@pytest.fixture
def history(spark):
    """Return 25 articles, of which the five oldest share a URL."""
    return make_df(
        spark,
        ARTICLE_SCHEMA,
        [article(minute, f"u{max(minute, 5)}") for minute in range(1, 26)],
    )


def test_first_page_returns_oldest_rows_without_backfill_after_dedup(history):
    page = feed.build_first_page_feed(history)
    assert get_ordered_urls(page) == [f"u{minute}" for minute in range(20, 4, -1)]
    assert collect_sorted_rows(feed.count_feed_articles(page)) == [("health", 16)]


def test_latest_feed_returns_most_recent_distinct_urls(history):
    assert get_ordered_urls(feed.build_latest_feed(history)) == [
        f"u{minute}" for minute in range(25, 5, -1)
    ]


def test_breaks_ties_by_lexicographic_id_and_deduplicates_null_urls(spark):
    url_by_id = {"10": "a", "2": "A", "3": None, "4": None, "1": ""}
    articles = make_df(
        spark,
        ARTICLE_SCHEMA,
        [article(0, url, new_id=id_) for id_, url in url_by_id.items()],
    )
    assert get_ordered_urls(feed.build_latest_feed(articles)) == [None, "A", "a", ""]


@pytest.mark.parametrize("size", [1, 3, 20, 100])
def test_heavily_duplicated_url_does_not_displace_other_articles(spark, any_size, size):
    duplicate_rows = [article(1_000 + minute, "live") for minute in range(300)]
    unique_rows = [
        article(minute // 2, f"u{minute}", new_id=f"{minute:03}")
        for minute in range(300)
    ]
    latest_df = feed.build_latest_feed(
        make_df(spark, ARTICLE_SCHEMA, duplicate_rows + unique_rows), size
    )
    assert get_ordered_urls(latest_df) == [
        "live",
        *(f"u{n}" for n in range(299, 300 - size, -1)),
    ]


def test_source_filter_applies_before_limit(spark):
    rows = [article(minute, f"u{minute}", source="big") for minute in range(1, 30)]
    articles = make_df(spark, ARTICLE_SCHEMA, [*rows, article(0, "u9", source="small")])
    assert get_ordered_urls(
        get_latest_cards(articles, timestamp_at(), source="small")
    ) == ["u9"]


def test_unknown_category_returns_empty_result_with_all_columns(history):
    result_df = get_latest_cards(
        feed.filter_category(history, "Health"), timestamp_at()
    )
    assert result_df.collect() == []
    assert result_df.columns == get_latest_cards(history, timestamp_at()).columns


def test_ages_are_floored_and_never_converted_to_days(spark):
    labels = {
        0: "0h 0m ago",
        59: "0h 0m ago",
        3_599: "0h 59m ago",
        3_600: "1h 0m ago",
        93_900: "26h 5m ago",
        -0.5: "-1h 59m ago",
        -3_600: "-1h 0m ago",
    }
    articles = make_df(
        spark, ARTICLE_SCHEMA, [article(-age / 60, str(age)) for age in labels]
    )
    actual = collect_sorted_rows(
        cards.with_time_ago(articles, timestamp_at()), "url", "time_ago"
    )
    assert dict(actual) == {str(age): label for age, label in labels.items()}


def test_cards_use_default_palette_and_fallback_text(spark):
    rows = [
        article(0, "a", category="HEALTH", description=None),
        article(0, "b", category="technology", description=""),
        article(0, "c", category="économie", description=" "),
    ]
    cards_df = cards.with_card_columns(
        make_df(spark, ARTICLE_SCHEMA, rows), timestamp_at()
    )
    assert collect_sorted_rows(cards_df, "label", "summary", "color", "shade") == [
        ("HEALTH", "No description available", "#1abc9c", "#009474"),
        ("TECHNOLOGY", "No description available", "#95a5a6", "#6d7d7e"),
        ("ÉCONOMIE", " ", "#95a5a6", "#6d7d7e"),
    ]


def test_custom_styles_are_not_normalized(spark, any_size):
    styles = [("a", "F4BE14"), ("b", "teal"), ("C", "#000000"), ("unused", "#ffffff")]
    articles = make_df(
        spark, ARTICLE_SCHEMA, [article(0, None, category=name) for name in "ABC"]
    )
    styled_df = cards.with_category_style(
        articles, make_df(spark, CATEGORY_STYLE_SCHEMA, styles)
    )
    assert collect_sorted_rows(styled_df, "category", "styled", "color", "shade") == [
        ("A", True, "F4BE14", "#cc9600"),
        ("B", True, "teal", None),
        ("C", False, "#95a5a6", "#6d7d7e"),
    ]
