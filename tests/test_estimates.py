"""Tests that estimates stay within error bounds and models beat baselines on held-out data."""

from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col

from headwire.analytics import text_models, trends
from headwire.analytics.text_models import SUBJECTS
from headwire.functions.times import timestamp_literal
from headwire.plans import estimates
from headwire.schemas import ARTICLE_SCHEMA
from headwire.sources.dataset import read_table
from tests.support import (
    article,
    timestamp_at,
    data_dir,
    make_df,
    collect_sorted_rows,
    run_sql,
)

FIRST_ROW_PER_URL = f"""
    SELECT url, if(category IN {SUBJECTS}, category, NULL) AS subject, publishedat,
           title, description
    FROM stored_articles WHERE url <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY url ORDER BY subject IS NULL, publishedat, new_id, category)"""


@pytest.fixture(params=["recorded", "awkward"])
def folder(request, awkward_dir):
    return data_dir("sf0.1") if request.param == "recorded" else awkward_dir


def exact(query, folder):
    return collect_sorted_rows(run_sql(query, folder))


def majority_class_ratio(labels):
    return max(Counter(labels).values()) / len(labels)


def test_age_quantiles_are_within_one_percent_rank_error(spark, folder):
    ages_by_source = exact(
        """SELECT source, list_sort(list(floor(epoch(sent_at - publishedat))))
           FROM {{decoded_records}} WHERE source IS NOT NULL AND publishedat IS NOT NULL
           GROUP BY source""",
        folder,
    )
    estimated = collect_sorted_rows(estimates.approx_age_quantiles(spark, folder))
    assert [row[:2] for row in estimated] == [
        (source, len(ages)) for source, ages in ages_by_source
    ]
    for (_, n, *quantiles), (_, ages) in zip(estimated, ages_by_source, strict=True):
        assert quantiles == sorted(quantiles)
        for percent, quantile in zip((50, 90, 99), quantiles, strict=True):
            min_rank = max((percent - 1) * n // 100, 1)
            max_rank = -(-(percent + 1) * n // 100)
            assert ages[min_rank - 1] <= quantile <= ages[max_rank - 1]


def test_most_resent_includes_heavy_hitters_and_excludes_rare_urls(spark, folder):
    count_query = "SELECT url, count(*) FROM {{decoded_records}} WHERE url IS NOT NULL GROUP BY url"
    counts = dict(exact(count_query, folder))
    total = sum(counts.values())
    reported = collect_sorted_rows(estimates.approx_most_resent(spark, folder))
    assert {url for url, n in counts.items() if n >= 0.002 * total} <= {
        row[0] for row in reported
    }
    for url, estimate, n_total in reported:
        assert n_total == total
        assert counts[url] >= 0.001 * total >= abs(estimate - counts[url])


def test_distinct_url_counts_are_within_five_percent_at_every_grain(spark, folder):
    expected = exact(
        """SELECT category, publishedat::DATE AS day, count(*), count(DISTINCT url)
           FROM stored_articles WHERE url IS NOT NULL GROUP BY ROLLUP (category, day)""",
        folder,
    )
    estimated = collect_sorted_rows(
        estimates.approx_distinct_urls(spark, folder).drop("grain")
    )
    assert [row[:3] for row in estimated] == [row[:3] for row in expected]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in expected], 0.05, 2
    )


def test_url_filter_has_no_false_negatives_and_few_false_positives(spark, folder):
    expected = exact(
        """SELECT url, count(*), url IN (SELECT url FROM stored_articles WHERE url IS NOT NULL)
           FROM article_imports WHERE url IS NOT NULL GROUP BY url""",
        folder,
    )
    estimated = collect_sorted_rows(estimates.approx_known_urls(spark, folder))
    assert [row[:2] for row in estimated] == [row[:2] for row in expected]
    confusion_matrix = Counter(
        (actual[2], predicted[2])
        for actual, predicted in zip(expected, estimated, strict=True)
    )
    assert set(confusion_matrix) <= {(True, True), (False, False), (False, True)}
    assert confusion_matrix[False, True] <= max(
        0.01 * confusion_matrix[False, False], 3
    )


def test_forecast_actuals_and_baselines_match_sql(spark, folder):
    expected = exact(
        """WITH firsts AS (
             SELECT category, min(publishedat) AS since FROM stored_articles
             WHERE url IS NOT NULL GROUP BY category, url)
           SELECT category, TIMESTAMPTZ '2024-03-15' + to_hours(clock) AS hour,
                  count(*) FILTER (date_trunc('hour', since) = hour),
                  count(*) FILTER (since >= '2024-03-08' AND since < '2024-03-15') / 168
           FROM (SELECT *, unnest(range(24)) AS clock FROM firsts)
           GROUP BY category, clock HAVING min(since) < '2024-03-15'""",
        folder,
    )
    forecast = collect_sorted_rows(estimates.volume_forecast(spark, folder))
    assert [row[:4] for row in forecast] == expected
    assert all(0 <= row[4] < float("inf") for row in forecast)


def test_forecast_beats_baseline_without_data_leakage(spark):
    start = datetime(2024, 3, 15, tzinfo=UTC)
    articles = read_table(spark, data_dir("sf0.1"), "stored_articles")
    rows = collect_sorted_rows(trends.forecast_volume(articles, start))
    forecast_error = sum(abs(forecast - actual) for *_, actual, _, forecast in rows)
    baseline_error = sum(abs(baseline - actual) for *_, actual, baseline, _ in rows)
    assert forecast_error <= 0.9 * baseline_error

    history_df = articles.where(col("publishedat") < timestamp_literal(start))
    history_only_rows = collect_sorted_rows(trends.forecast_volume(history_df, start))
    assert [row[4] for row in history_only_rows] == [row[4] for row in rows]


def test_forecast_learns_seasonality_from_full_history(spark):
    old_rows = [article(-60 * 1_440 + 180, f"u{i}", new_id=str(i)) for i in range(9)]
    articles = make_df(spark, ARTICLE_SCHEMA, [*old_rows, article(-1_440, "recent")])
    forecast = dict(
        collect_sorted_rows(
            trends.forecast_volume(articles, timestamp_at()), "hour_start", "forecast"
        )
    )
    assert (
        forecast[timestamp_at(180)]
        > forecast[timestamp_at(0)]
        > forecast[timestamp_at(60)]
        == 0
    )


def test_classifier_uses_short_words_as_features(spark):
    samples = [("technology", "AI"), ("health", "flu"), ("business", "tax")] * 3
    rows = [
        article(n - 6, f"u{n}", category=c, title=word)
        for n, (c, word) in enumerate(samples)
    ]
    predictions = text_models.suggest_categories(
        make_df(spark, ARTICLE_SCHEMA, rows), since=timestamp_at()
    )
    assert collect_sorted_rows(predictions, "actual", "predicted") == sorted(
        (c, c) for c, _ in samples[:3]
    )


def test_classifier_predicts_subject_for_every_holdout_url(spark, folder):
    holdout_query = f"SELECT url, subject FROM ({FIRST_ROW_PER_URL}) WHERE publishedat >= '2024-03-14'"
    predictions = collect_sorted_rows(estimates.category_classifier(spark, folder))
    assert [row[:2] for row in predictions] == exact(holdout_query, folder)
    assert all(
        subject in SUBJECTS and 0 <= confidence <= 1
        for *_, subject, confidence in predictions
    )


def test_classifier_beats_majority_class_baseline(spark):
    predictions = estimates.category_classifier(spark, data_dir("sf0.1"))
    labelled = collect_sorted_rows(
        predictions.where("actual IS NOT NULL"), "actual", "predicted"
    )
    accuracy = sum(actual == predicted for actual, predicted in labelled) / len(
        labelled
    )
    assert accuracy >= majority_class_ratio([actual for actual, _ in labelled]) + 0.3


def test_every_labelled_url_gets_topic_determined_by_its_text(spark, folder):
    expected = exact(f"FROM ({FIRST_ROW_PER_URL}) WHERE subject IS NOT NULL", folder)
    topics = collect_sorted_rows(estimates.headline_topics(spark, folder))
    assert [row[:2] for row in topics] == [row[:2] for row in expected]
    topic_by_text = {}
    for (*_, topic), (*_, title, description) in zip(topics, expected, strict=True):
        assert topic in range(12)
        assert topic_by_text.setdefault((title, description), topic) == topic


def test_topic_purity_beats_majority_class_baseline(spark):
    rows = collect_sorted_rows(
        estimates.headline_topics(spark, data_dir("sf0.1")), "topic", "category"
    )
    majority_counts = {
        topic: n for (topic, _), n in reversed(Counter(rows).most_common())
    }
    assert len(majority_counts) >= 8
    assert (
        sum(majority_counts.values()) / len(rows)
        >= majority_class_ratio([row[1] for row in rows]) + 0.15
    )


@pytest.mark.parametrize("titles", [[None], [None, ""], ["same words"] * 3])
def test_models_handle_null_empty_and_identical_titles(spark, titles):
    rows = [article(i, f"u{i}", title=title) for i, title in enumerate(titles)]
    articles = make_df(spark, ARTICLE_SCHEMA, rows)
    assert (
        len(set(collect_sorted_rows(text_models.discover_topics(articles), "topic")))
        == 1
    )
    assert text_models.suggest_categories(
        articles, since=timestamp_at(0)
    ).count() == len(titles)
    predictions = collect_sorted_rows(
        text_models.suggest_categories(articles, since=timestamp_at(1)), "predicted"
    )
    assert predictions == [("health",)] * (len(titles) - 1)
