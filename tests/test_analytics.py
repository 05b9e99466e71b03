"""Tests for audits and reports on small inputs with hand-computed expected results."""

from datetime import timedelta

from headwire.analytics import feeds, inventory, polling, topic, trends
from headwire.functions.times import timestamp_literal
from headwire.operators import sessions, views
from headwire.schemas import (
    ARTICLE_SCHEMA,
    FEED_VIEW_SCHEMA,
    RESPONSE_SCHEMA,
    TOPIC_RECORD_SCHEMA,
)
from tests.support import (
    article,
    timestamp_at,
    make_df,
    message,
    record,
    make_response,
    collect_sorted_rows,
)


def make_page_responses(spark, *pages):
    """Build consecutive responses. Each page is a string of one-letter URLs, or None if it failed."""
    bodies = [
        urls if urls is None else [{"url": url} for url in urls] for urls in pages
    ]
    return make_df(
        spark,
        RESPONSE_SCHEMA,
        [make_response(*indexed_body) for indexed_body in enumerate(bodies)],
    )


def test_outage_requires_two_failures_and_ends_on_empty_page(spark):
    outages = polling.find_poll_outages(
        make_page_responses(spark, None, "a", None, None, "", None, None, None)
    )
    assert collect_sorted_rows(
        outages, "first_response_id", "n_failed", "ended_at", "recovered_at"
    ) == [
        (2, 2, timestamp_at(3), timestamp_at(4)),
        (5, 3, timestamp_at(7), None),
    ]


def test_headline_interval_spans_failures_and_ends_when_url_is_absent(spark):
    intervals = polling.compute_headline_intervals(
        make_page_responses(spark, "ab", None, "", "bba", "b", "ab")
    )
    assert collect_sorted_rows(
        intervals, "url", "first_response_id", "n_pages", "best_pos", "ongoing"
    ) == [
        ("a", 0, 2, 1, False),
        ("a", 5, 1, 1, True),
        ("b", 0, 4, 1, True),
    ]


def test_reappearing_url_counts_as_entered_but_not_new(spark):
    novelty = polling.compute_poll_novelty(
        make_page_responses(spark, "aab", None, "bc", "a")
    )
    assert collect_sorted_rows(novelty.drop("run_id", "category")) == [
        (0, 2, 2, 0, 2),
        (2, 2, 1, 1, 1),
        (3, 1, 1, 2, 0),
    ]


def test_reverted_title_creates_new_revision(spark):
    titles = ["a", "a", None, "", "a"]
    records = [
        record(n, message(title=title), sent_at=timestamp_at(n))
        for n, title in enumerate(titles)
    ]
    revisions = topic.build_headline_history(
        make_df(spark, TOPIC_RECORD_SCHEMA, records)
    )
    assert collect_sorted_rows(
        revisions, "revision_no", "title", "valid_to", "n_messages"
    ) == [
        (1, "a", timestamp_at(2), 2),
        (2, None, timestamp_at(3), 1),
        (3, "", timestamp_at(4), 1),
        (4, "a", None, 1),
    ]


def test_schema_drift_handles_quoted_values_and_uses_last_duplicate_key(spark):
    value = b'{"title": "7", "url": "u", "url": 7, "Url": null, "a:": "[", "b": [], "c": 1e999}'
    drift = topic.detect_schema_drift(
        make_df(spark, TOPIC_RECORD_SCHEMA, [record(1, value)])
    )
    assert collect_sorted_rows(
        drift, "json_key", "json_type", "n_records", "expected"
    ) == [
        ("Url", "null", 1, False),
        ("a:", "string", 1, False),
        ("b", "array", 1, False),
        ("c", "number", 1, False),
        ("title", "string", 1, True),
        ("url", "number", 1, False),
    ]


def test_canonical_urls_preserve_path_and_parameter_order(spark):
    url_variants = [
        "HTTP://A.example/Story//?b=2&utm_source=x&&a=1#top",
        "https://a.example/Story?b=2&a=1",
        "https://a.example/Story?a=1&b=2",
        "https://a.example/story?b=2&a=1",
        "https://www.a.example/Story?b=2&a=1",
    ]
    articles = make_df(
        spark,
        ARTICLE_SCHEMA,
        [article(*indexed_url) for indexed_url in enumerate(url_variants)],
    )
    assert collect_sorted_rows(inventory.find_url_variants(articles)) == [
        (url_variants[1], 2, 2, url_variants[0])
    ]


def test_spike_lookback_window_is_exactly_one_day(spark):
    hourly_counts = {0: 40, 24: 5, 25: 5, 26: 4}
    rows = [
        article(60 * hour, f"{hour}/{n}")
        for hour in hourly_counts
        for n in range(hourly_counts[hour])
    ]
    spikes = trends.detect_volume_spikes(make_df(spark, ARTICLE_SCHEMA, rows))
    assert collect_sorted_rows(spikes, "hour_start", "n_before") == [
        (timestamp_at(), 0),
        (timestamp_at(hours=25), 5),
    ]


def test_related_articles_are_ranked_by_keyword_similarity(spark):
    titles = {
        "a": "storm",
        "b": "STORM closes port",
        "c": "the port",
        "d": "the end",
        "e": None,
    }
    rows = [article(0, url, new_id=url, title=title) for url, title in titles.items()]
    articles = make_df(
        spark, ARTICLE_SCHEMA, [*rows, article(1, "card", title="Storm at the port")]
    )
    related = feeds.find_related_articles(articles, size=1)
    assert collect_sorted_rows(related, "pos", "related_url", "similarity") == [
        (1, "b", 2 / 3),
        (2, "a", 1 / 2),
        (3, "c", 1 / 2),
    ]


def test_view_serves_first_row_per_url_at_or_before_view_time(spark):
    article_rows = [
        article(0, "a", source="s"),
        article(5, "b"),
        article(9, "a", source="t"),
    ]
    view_events = [
        (1, timestamp_at(-1), None),
        (2, timestamp_at(5), None),
        (3, timestamp_at(9), None),
        (4, timestamp_at(9), "t"),
    ]
    articles = make_df(spark, ARTICLE_SCHEMA, article_rows)
    view_log = make_df(
        spark,
        FEED_VIEW_SCHEMA,
        [(n, 7, time, "health", source) for n, time, source in view_events],
    )
    assert collect_sorted_rows(
        views.serve_views(view_log, articles), "view_id", "pos", "url", "age_minutes"
    ) == [
        (2, 1, "b", 0),
        (2, 2, "a", 5),
        (3, 1, "b", 4),
        (3, 2, "a", 9),
    ]
    assert collect_sorted_rows(views.new_since_last_view(view_log, articles)) == [
        (1, None, 0),
        (2, timestamp_at(-1), 2),
        (3, timestamp_at(5), 0),
        (4, None, 0),
    ]


def test_gap_at_threshold_does_not_split_session_or_count_as_inactivity(spark):
    gap = timedelta(minutes=15)
    times = [timestamp_at(0), timestamp_at(15), timestamp_at(30, microseconds=1)]
    schema = "url STRING, category STRING, sent_at TIMESTAMP"
    records = make_df(spark, schema, [("a", "health", time) for time in times])
    merged = sessions.merge_sessions(sessions.build_partial_sessions(records, gap), gap)
    assert collect_sorted_rows(merged, "first_sent_at", "n_messages") == [
        (times[0], 2),
        (times[2], 1),
    ]
    slots = sessions.aggregate_time_slots(records, "category", gap)
    periods = sessions.merge_active_periods(
        slots, gap, end=timestamp_literal(timestamp_at(46))
    )
    assert collect_sorted_rows(sessions.find_inactivity_gaps(periods)) == [
        ("health", times[1], times[2], 900),
        ("health", times[2], None, 959),
    ]
