"""Test serving logged feed views against a reference join of each view to all its feed's articles."""

from random import Random

import pytest

from headwire.operators import views
from headwire.plans import dashboard
from headwire.plans.sql import load_query
from headwire.schemas import ARTICLE_SCHEMA, FEED_VIEW_SCHEMA
from tests.support import (
    article,
    timestamp_at,
    make_df,
    collect_sorted_rows,
    count_shuffled_rows,
    run_sql,
    write_tables,
)


def view(view_id, minutes, **fields):
    return {
        "view_id": view_id,
        "viewed_at": timestamp_at(minutes),
        "category": "health",
    } | fields


def run_serve_views(spark, view_log, articles, **options):
    return views.serve_views(
        make_df(spark, FEED_VIEW_SCHEMA, view_log),
        make_df(spark, ARTICLE_SCHEMA, articles),
        **options,
    )


def test_unviewed_feeds_are_excluded_from_timeline(spark, monkeypatch):
    published_counts = []
    original_timeline = views._timeline

    def timeline_spy(views_df, published_df, *args, **kwargs):
        published_counts.append(published_df.count())
        return original_timeline(views_df, published_df, *args, **kwargs)

    monkeypatch.setattr(views, "_timeline", timeline_spy)
    articles = [
        article(minute, f"u{minute}", source=f"s{minute}") for minute in range(500)
    ]
    assert (
        run_serve_views(
            spark, [view(1, 500), view(2, 500, source="s7")], articles
        ).count()
        == 21
    )
    assert 501 <= sum(published_counts) < 550


def test_unviewed_articles_are_filtered_before_join(spark):
    articles = [article(minute, f"u{minute}") for minute in range(2_000)]
    result = run_serve_views(spark, [view(1, 1_000)], articles)
    assert {row.url for row in result.collect()} == {f"u{n}" for n in range(981, 1_001)}
    assert count_shuffled_rows(result) < 10


@pytest.mark.parametrize("size", [1, 3, 20])
def test_feeds_are_complete_regardless_of_gaps_between_views(
    spark, tmp_path, any_size, size
):
    rng, sources = Random(size), [None, "", "a", "b"]
    articles = [
        article(
            n // 3, f"u{n}", new_id=str(n), source=rng.choice([*sources, "unviewed"])
        )
        for n in range(900)
    ]
    minutes = [rng.randrange(-5, 310) for _ in range(40)] + [150] * 60
    view_log = [
        view(n, minute, source=rng.choice(sources)) for n, minute in enumerate(minutes)
    ]
    dataset_dir = write_tables(tmp_path, stored_articles=articles, feed_views=view_log)
    expected = collect_sorted_rows(run_sql(load_query("serve_feed_views"), dataset_dir))
    result = run_serve_views(spark, view_log, articles, size=size)
    assert collect_sorted_rows(result) == [row for row in expected if row[1] <= size]


def test_article_is_attributed_to_first_publisher_even_if_unviewed(spark, any_size):
    articles = [article(0, "a", source="unviewed"), article(1, "a", source="viewed")]
    assert run_serve_views(spark, [view(1, 5, source="viewed")], articles).isEmpty()


def test_serve_views_handles_nulls_empty_strings_and_duplicates(spark, any_size):
    articles = [
        article(0, None),
        article(1, None, source=""),
        article(2, "", source=""),
    ] * 2
    articles.append(article(3, "no category", category=None))
    view_log = [
        view(1, 5),
        *[view(2, 5, source="")] * 2,
        view(3, 5, category=None),
        view(4, -1),
    ]
    assert collect_sorted_rows(
        run_serve_views(spark, view_log, articles),
        "view_id",
        "pos",
        "url",
        "age_minutes",
    ) == [
        (1, 1, "", 3),
        (1, 2, None, 5),
        *[(2, 1, "", 3)] * 2,
    ]


def test_empty_view_log_returns_no_rows(spark, tmp_path):
    dataset_dir = write_tables(tmp_path, stored_articles=[article(0, "a")])
    assert dashboard.serve_feed_views(spark, dataset_dir).isEmpty()
