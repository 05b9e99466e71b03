"""Test plans against small synthetic datasets with hand-computed expected results."""

import json
from datetime import date

import pytest

from headwire.plans import all_plans
from tests.support import (
    article,
    timestamp_at,
    message,
    record,
    make_response,
    collect_sorted_rows,
    write_tables,
)

TODAY = date(2024, 3, 12)
TOMORROW = date(2024, 3, 13)
MINUTES_PER_DAY = 1_440


@pytest.fixture
def run(spark, tmp_path):
    """Run a plan on the given tables and return its sorted rows, optionally selecting columns."""

    def run_plan(plan_name, *columns, **tables):
        return collect_sorted_rows(
            all_plans()[plan_name](spark, write_tables(tmp_path, **tables)), *columns
        )

    return run_plan


def write(write_id, version, minutes, url, **fields):
    return article(minutes, url, write_id=write_id, version=version, **fields)


def make_message_published_at(minutes=0, seconds=0, **fields):
    return message(
        publishedAt=timestamp_at(minutes, seconds=seconds).isoformat(), **fields
    )


def test_upserts_are_ordered_by_version_then_write_id(run):
    writes = [
        write(1, 2, 0, "c"),
        write(2, 1, 0, "b"),
        write(3, 2, 0, "c"),
        write(4, 1, 5, "d"),
    ]
    writes += [write(5, 1, 0, "e", category=""), writes[0]]
    assert run(
        "upsert_change_log", stored_articles=[article(0, "a")], article_writes=writes
    ) == [
        (1, 2, "update", None, "b"),
        (2, 1, "update", None, "a"),
        (3, 2, "same", None, "c"),
        (4, 1, "insert", None, None),
        (5, 1, "rejected", None, None),
    ]


def test_version_diff_excludes_reverted_rows(run):
    articles = [article(0, "a"), article(1, "b", title="t")]
    writes = [write(1, 13, 0, "x"), write(2, 14, 0, "a"), write(3, 13, 1, "y")]
    writes += [write(4, 12, 2, "early"), write(5, 13, 3, "late")]
    assert run(
        "table_version_diff", stored_articles=articles, article_writes=writes
    ) == [
        ("health", timestamp_at(1), "0", "changed", "title,url", 13),
        ("health", timestamp_at(3), "0", "added", None, 13),
    ]


def test_overwritten_articles_excludes_urls_stored_under_another_key(run):
    articles = [
        article(0, "lost"),
        article(1, "lost"),
        article(2, "saved"),
        article(3, "saved"),
    ]
    writes = [write(1, 1, 0, None), write(2, 1, 1, "x"), write(3, 1, 2, "x")]
    actual = run(
        "overwritten_articles", stored_articles=articles, article_writes=writes
    )
    assert actual == [("health", "lost", 2, timestamp_at(0))]


def test_source_feed_partitions_by_case_sensitive_source(run):
    rows = [article(minute, f"u{minute}", source="Big") for minute in range(10, 40)]
    rows += [
        article(n, "u39", source=source)
        for n, source in enumerate(["big", "big", "", None])
    ]
    assert run("source_feed", "source", "pos", "publishedat", stored_articles=rows) == [
        ("", 1, timestamp_at(2)),
        *(("Big", pos, timestamp_at(40 - pos)) for pos in range(1, 21)),
        ("big", 1, timestamp_at(1)),
    ]


def test_only_last_feed_page_is_partial(run):
    rows = [article(minute, f"u{minute}") for minute in range(21)] + [
        article(-5, "u20")
    ]
    pages = run("feed_pages", "page_no", "pos", "n_pages", "url", stored_articles=rows)
    assert pages == [
        *((1, pos, 2, f"u{21 - pos}") for pos in range(1, 21)),
        (2, 1, 2, "u0"),
    ]


def test_front_page_lists_url_only_on_latest_publish_date(run):
    rows = [
        article(0, "a", category="sports"),
        article(MINUTES_PER_DAY, "a"),
        article(5, "c"),
        article(6, ""),
    ]
    rows.append(article(5, "b", new_id="1"))
    assert run(
        "front_page", "publish_date", "pos", "url", "categories", stored_articles=rows
    ) == [
        (TODAY, 1, "b", "health"),
        (TODAY, 2, "c", "health"),
        (TOMORROW, 1, "a", "health,sports"),
    ]


def test_feed_staleness_counts_articles_missing_from_first_page(run):
    rows = [
        article(minute, f"u{minute if minute != 19 else 0}") for minute in range(30)
    ]
    assert run("feed_staleness", stored_articles=rows) == [
        ("health", 30, 19, 20, 10, timestamp_at(18), 11)
    ]


def test_empty_categories_includes_case_mismatches_and_empty_strings(run):
    requests = [(1, "health", "us", 5), (2, "travel", "us", 5), (3, "travel", "de", 5)]
    viewed_categories = ["health", "Health", "Health", "", None]
    views = [
        (view_id, 1, timestamp_at(), category, None)
        for view_id, category in enumerate(viewed_categories)
    ]
    tables = {
        "poll_requests": requests,
        "feed_views": views,
        "stored_articles": [article(0, "a")],
    }
    actual = run("empty_categories", **tables)
    assert actual == [("", False, 1), ("Health", False, 2), ("travel", True, 0)]


def test_batch_counts_deduplicates_null_urls_against_corrupt_records(run):
    payloads = [
        b"{bad",
        message(url=None),
        message(),
        message(category="sports"),
        b"[]",
    ]
    records = [*map(record, range(5), payloads), record(9, message(), batch_id=1)]
    assert run("batch_counts", topic_records=records) == [
        (0, 5, 2, 3, 1, 1),
        (1, 1, 0, 0, 0, 1),
    ]


def test_empty_polls_are_classified_as_missing_failed_or_empty(run):
    requests = [
        (request_id, category, "us", 5) for request_id, category in enumerate("abcd")
    ]
    category_bodies = [
        ("a", "<html>"),
        ("a", [{}]),
        ("b", None),
        ("b", []),
        ("c", "<html>"),
    ]
    responses = [
        make_response(n, body, poll_id=7, category=c)
        for n, (c, body) in enumerate(category_bodies)
    ]
    actual = run(
        "empty_polls",
        poll_requests=[*requests, (9, "a", "de", 5)],
        api_responses=responses,
    )
    assert actual == [
        (7, "us", "b", "empty"),
        (7, "us", "c", "failed"),
        (7, "us", "d", "missing"),
    ]


def test_poll_health_error_takes_precedence_over_valid_body(run):
    responses = [
        make_response(1, [{}], error="timeout"),
        make_response(2, "{"),
        make_response(3, []),
    ]
    responses += [make_response(4, [{}, {}])] * 2
    actual = run("poll_health", api_responses=responses)
    assert actual == [(TODAY, "us", "health", 4, 1, 1, 1, 1, 2, 0.5)]


def test_offset_gaps_are_detected_only_between_records_in_same_partition(run):
    record_specs = [(0, 5, 0), (0, 6, 9), (0, 10, 2), (1, 8, 0)]
    records = [
        (n, 0, partition, offset, timestamp_at(m), None)
        for n, (partition, offset, m) in enumerate(record_specs)
    ]
    assert run("offset_gaps", topic_records=records) == [
        (0, 7, 9, 3, timestamp_at(9), timestamp_at(2))
    ]


def test_consumer_lag_counts_later_batch_records_sent_at_or_before_read_time(run):
    record_specs = [(1, 0, 0), (1, 0, 1), (2, 0, 5), (2, 0, 6), (7, 0, 2), (7, 1, 0)]
    records = [
        (n, batch_id, partition, n, timestamp_at(m), None)
        for n, (batch_id, partition, m) in enumerate(record_specs)
    ]
    receipts = [
        (0, timestamp_at(3)),
        (0, timestamp_at(50)),
        (1, timestamp_at(5)),
        (2, None),
        (4, timestamp_at(2, seconds=-0.5)),
    ]
    receipts.append((99, timestamp_at()))
    assert run("consumer_lag", topic_records=records, topic_receipts=receipts) == [
        (1, 0, 0, 1, 2, timestamp_at(5), 240, 2),
        (2, 0, 2, 3, 2, None, None, None),
        (7, 0, 4, 4, 1, timestamp_at(2, seconds=-0.5), -1, 0),
        (7, 1, 5, 5, 1, None, None, None),
    ]


def test_ingestion_delay_uses_discrete_percentiles_of_first_record_per_url(run):
    url_delays = [("a", -0.5), ("b", 10), ("b", 500), ("c", 20.9), ("d", 100)]
    records = [
        record(n, make_message_published_at(url=u), 0, timestamp_at(seconds=s))
        for n, (u, s) in enumerate(url_delays)
    ]
    assert run("pickup_delay", topic_records=records) == [
        ("business", 4, 1, 10, 100, 100, 100)
    ]


def test_cross_category_dedup_loss_is_permanent_unless_stored_by_another_batch(run):
    record_specs = [(0, "a", "x"), (0, "a", "y"), (0, "a", "y"), (1, "a", "y")]
    record_specs += [(0, "b", "x"), (0, "b", "y"), (1, "b", "x"), (1, "b", "y")]
    record_specs += [(0, "c", ""), (0, "c", "y")]
    records = [
        record(n, message(url=u, category=c), b)
        for n, (b, u, c) in enumerate(record_specs)
    ]
    assert run("cross_listing_losses", topic_records=records) == [("y", "x", 3, 2, 1)]


def test_reconciliation_reports_first_stage_missing_an_article(run):
    actual = run(
        "delivery_reconciliation",
        api_responses=[make_response(1, [{"url": url} for url in "aabc"])] * 2,
        topic_records=[
            record(n, message(url=u, category="health")) for n, u in enumerate("abd")
        ],
        stored_articles=[article(minute, url) for minute, url in enumerate("ace")],
    )
    assert [row[1:] for row in actual] == [
        ("a", 2, 1, 1, "delivered"),
        ("b", 1, 1, 0, "not_stored"),
        ("c", 1, 0, 1, "not_sent"),
        ("d", 0, 1, 0, "not_fetched"),
        ("e", 0, 0, 1, "table_only"),
    ]


def test_rollup_row_counts_are_additive_but_distinct_url_counts_are_not(run):
    rows = [
        article(0, "a", source="s"),
        article(1, None),
        article(MINUTES_PER_DAY, "a", source="s"),
    ]
    assert run("volume_rollup", stored_articles=rows) == [
        ("all", None, None, None, 3, 1),
        ("category", "health", None, None, 3, 1),
        ("day", "health", TODAY, None, 2, 1),
        ("day", "health", TOMORROW, None, 1, 1),
        ("source", "health", TODAY, None, 1, 0),
        ("source", "health", TODAY, "s", 1, 1),
        ("source", "health", TOMORROW, "s", 1, 1),
    ]


def test_completeness_treats_whitespace_as_populated_and_measures_length_in_code_points(
    run,
):
    rows = [article(0, "a", title=" ", description="é😀"), article(1, "", title="")]
    assert run(
        "source_completeness", stored_articles=[*rows, article(2, "a", source="s")]
    ) == [
        (None, 2, 1, 1, 1, 1, 0.5, 2),
        ("s", 1, 1, 1, 1, 0, 0.0, 0),
    ]


def test_top_sources_share_denominator_includes_all_sources(run):
    rows = [
        article(n, f"u{min(n, 15)}", source=s)
        for n, s in enumerate("abcdefghijklzzzzzz")
    ]
    assert run(
        "top_sources", "pos", "source", "running_share", stored_articles=rows
    ) == [
        (pos, source, (3 + pos) / 16)
        for pos, source in enumerate("zabcdefghi", start=1)
    ]


def test_category_overlap_counts_distinct_urls(run):
    urls_by_category = {
        "Sports": ["a", "a", "b", ""],
        "sports": ["a", "c", "d"],
        "other": ["", "e"],
    }
    rows = [
        article(n, u, category=c)
        for c, urls in urls_by_category.items()
        for n, u in enumerate(urls)
    ]
    assert run("category_overlap", stored_articles=rows) == [
        ("Sports", "sports", 2, 3, 1, 0.25)
    ]


def test_trending_words_uses_seven_day_lookback(run):
    titles = [(-8 * MINUTES_PER_DAY, "storm"), (-7 * MINUTES_PER_DAY, "coast")]
    titles += [(0, "STORM on coast"), (1, "Coast: storm on")]
    rows = [article(minutes, f"u{minutes}", title=title) for minutes, title in titles]
    assert run(
        "trending_words", stored_articles=[*rows, article(2, "u1", title="storm")]
    ) == [
        ("health", TODAY, 1, "storm", 2, 0, 2.0),
        ("health", TODAY, 2, "coast", 2, 1, 1.0),
    ]


def test_first_publisher_lead_uses_earliest_article_per_source(run):
    article_specs = [
        (9, "Big news!", "a"),
        (1, "big  NEWS", "b"),
        (2.5, "Big, news", "a"),
    ]
    article_specs.append((0, "Big news", ""))
    rows = [
        article(minutes, None, title=title, source=source)
        for minutes, title, source in article_specs
    ]
    assert run("first_to_publish", stored_articles=rows) == [
        ("big news", 2, "b", timestamp_at(1), "a", 90)
    ]


def test_hourly_volume_counts_distinct_urls_across_batches(run):
    record_specs = [(0, 0, "a"), (0, 59, None), (1, 30, "a"), (1, 60, "a")]
    records = [
        record(n, make_message_published_at(m, url=u), b, timestamp_at(100 - n))
        for n, (b, m, u) in enumerate(record_specs)
    ]
    assert run("stream_hourly_volume", topic_records=records) == [
        ("business", timestamp_at(0), 3, 1, timestamp_at(100)),
        ("business", timestamp_at(60), 1, 1, timestamp_at(97)),
    ]


def test_sliding_window_is_start_inclusive_and_end_exclusive(run):
    records = [
        record(1, message(), 0, timestamp_at(15)),
        record(2, message(category=""), 1, timestamp_at(14)),
    ]
    columns = ("window_start", "n_messages", "n_invalid")
    actual = run("stream_source_activity", *columns, topic_records=records)
    assert actual == [
        (timestamp_at(-45), 1, 1),
        *((timestamp_at(m), 2, 1) for m in (-30, -15, 0)),
        (timestamp_at(15), 1, 0),
    ]


def test_event_exactly_at_one_day_lateness_threshold_is_not_late(run):
    payloads = [
        make_message_published_at(MINUTES_PER_DAY),
        make_message_published_at(0),
        make_message_published_at(seconds=-1),
        b"{bad",
    ]
    records = [
        record(seq, payload, min(seq, 1)) for seq, payload in enumerate(payloads)
    ]
    assert run("stream_late_arrivals", topic_records=records) == [
        (0, 1, None, 0, None),
        (1, 2, timestamp_at(MINUTES_PER_DAY), 1, timestamp_at(seconds=-1)),
    ]


def test_delivery_match_accepts_delays_from_zero_to_sixty_seconds_inclusive(run):
    fields = json.loads(message()) | {"source": {"name": "Coast Post"}}
    responses = [
        make_response(0, [fields, fields | {"title": None}], category="business")
    ]
    delays = [-0.000001, 0, 60, 60.000001]
    records = [
        record(n, message(), n, timestamp_at(seconds=delay))
        for n, delay in enumerate(delays)
    ]
    actual = run(
        "stream_delivery_match", api_responses=responses, topic_records=records
    )
    assert [(row[1], *row[4:]) for row in actual] == [
        (1, 2, timestamp_at(0)),
        (2, 0, None),
    ]


def test_oversized_message_does_not_block_others_in_same_response(run):
    overhead_bytes = len(
        '{"title":"","description":null,"url":null,"publishedAt":null,"source":null,'
    )
    overhead_bytes += len('"category":"health"}')
    articles = [
        {"title": "x" * (451 - overhead_bytes)},
        {"title": "é" + "x" * (448 - overhead_bytes)},
        {"title": ""},
    ]
    responses = [
        make_response(1, articles),
        make_response(2, articles[:1]),
        make_response(1, articles),
    ]
    columns = ("response_id", "pos", "outcome", "n_bytes")
    assert run("publish_past_failed_sends", *columns, api_responses=responses) == [
        (1, 1, "refused", 451),
        (1, 2, "sent", 450),
        (1, 3, "sent", overhead_bytes),
        (2, 1, "refused", 451),
    ]
