"""Test story clustering against union-find and PageRank against a direct linear solve."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from headwire.analytics.stories import first_to_publish, cluster_stories
from headwire.operators.graphs import DAMPING, connected_components, pagerank
from headwire.plans import reports
from headwire.plans.sql import load_query
from headwire.schemas import ARTICLE_SCHEMA
from tests.support import (
    article,
    timestamp_at,
    data_dir,
    make_df,
    collect_sorted_rows,
    count_shuffled_rows,
    run_sql,
)


def compute_expected_stories(dataset_dir):
    query = "SELECT url, title, publishedat FROM stored_articles WHERE url <> ''"
    rows = collect_sorted_rows(run_sql(query, dataset_dir))
    parents = {url: url for url, _, _ in rows}
    first_url_by_headline = {}

    def find_root(url):
        while parents[url] != url:
            url = parents[url]
        return url

    for url, title, _ in rows:
        words = tuple(
            word.lower() for word in regex.findall(r"[\p{L}\p{N}]+", title or "")
        )
        if words:
            low, high = sorted(
                [
                    find_root(url),
                    find_root(first_url_by_headline.setdefault(words, url)),
                ]
            )
            parents[high] = low
    sizes = Counter(map(find_root, parents))
    times = defaultdict(list)
    for url, _, published_at in rows:
        times[find_root(url)].append(published_at)
    return sorted(
        (url, find_root(url), sizes[find_root(url)], min(times[find_root(url)]))
        for url in parents
    )


def assert_is_pagerank(result, edges):
    nodes = sorted({node for src, dst, _ in edges for node in (src, dst)})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(dst), nodes.index(src)] = weight
    transition_weights = np.where(weights.sum(axis=0) > 0, weights, 1.0)
    coefficients = np.eye(
        len(nodes)
    ) - DAMPING * transition_weights / transition_weights.sum(axis=0)
    ranks = np.linalg.solve(
        coefficients, np.full(len(nodes), (1 - DAMPING) / len(nodes))
    )

    rows = collect_sorted_rows(result)
    weighted_degrees = zip(nodes, weights.sum(axis=1), weights.sum(axis=0), strict=True)
    assert [row[:3] for row in rows] == list(weighted_degrees)
    assert [row[3] for row in rows] == pytest.approx(ranks, rel=1e-8)


def test_single_publisher_headlines_are_filtered_before_ranking(spark, any_size):
    rows = [article(n, None, title=f"Story {n}", source="a") for n in range(2_000)]
    rows += [article(n + 1, None, title=f"STORY {n}!", source="b") for n in range(20)]
    result = first_to_publish(make_df(spark, ARTICLE_SCHEMA, rows))
    leads = {
        row.headline: (row.first_source, row.lead_seconds) for row in result.collect()
    }
    assert leads == {f"story {n}": ("a", 60) for n in range(20)}
    assert count_shuffled_rows(result) < 200


def test_hash_collisions_do_not_merge_headlines(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", length)
    headlines = [("Rain", "a"), ("Snow", "b"), ("Hail", "c"), ("Hail", "a")]
    rows = [
        article(n, None, title=title, source=source)
        for n, (title, source) in enumerate(headlines)
    ]
    result = first_to_publish(make_df(spark, ARTICLE_SCHEMA, rows))
    assert collect_sorted_rows(result) == [("hail", 2, "c", timestamp_at(2), "a", 60)]


def test_first_publisher_lead_handles_nulls_ties_and_duplicates(spark, any_size):
    headlines = [
        (title, source)
        for title in (None, "", "?!", "Tie")
        for source in ("b", "a", "B")
    ]
    headlines += [("Alone", source) for source in (None, "", "a")] + [("Undated", "a")]
    rows = [
        article(0, None, title=title, source=source) for title, source in headlines
    ] * 2
    rows.append(article(0, None, title="Undated", source="b", publishedat=None))
    assert collect_sorted_rows(
        first_to_publish(make_df(spark, ARTICLE_SCHEMA, rows))
    ) == [
        ("tie", 3, "B", timestamp_at(0), "a", 0),
        ("undated", 2, "b", None, "a", None),
    ]


def test_first_publisher_lead_is_empty_without_shared_headlines(spark):
    rows = [article(0, None, title=title, source="a") for title in ("Rain", "Snow")]
    assert first_to_publish(make_df(spark, ARTICLE_SCHEMA, rows)).isEmpty()


def test_story_clusters_on_recorded_data(spark):
    dataset_dir = data_dir("sf0.01")
    assert collect_sorted_rows(
        reports.story_clusters(spark, dataset_dir)
    ) == compute_expected_stories(dataset_dir)


def test_story_clusters_on_edge_case_data(spark, awkward_dir, as_if_huge):
    assert collect_sorted_rows(
        reports.story_clusters(spark, awkward_dir)
    ) == compute_expected_stories(awkward_dir)


def test_clustering_links_reprints_through_edits_and_ignores_empty_headlines(spark):
    titles = [
        ("d", "Storm closes port"),
        ("c", "STORM closes  port!"),
        ("c", "Port reopens"),
        ("b", "port reopens"),
        ("b", "Ships return"),
        ("e", "Ships return"),
        ("x", "?!"),
        ("y", "?!"),
        ("z", None),
        ("", "Ships return"),
    ]
    rows = [
        article(minute, url, title=title) for minute, (url, title) in enumerate(titles)
    ]
    assert collect_sorted_rows(
        cluster_stories(make_df(spark, ARTICLE_SCHEMA, rows))
    ) == [
        *((url, "b", 4, timestamp_at(0)) for url in "bcde"),
        *(
            (url, url, 1, timestamp_at(minute))
            for minute, url in enumerate("xyz", start=6)
        ),
    ]


def test_connected_components_converges_on_long_chains(spark):
    shuffled = Random(0).sample(range(150), 150)
    ascending = range(200, 350)
    edges_df = make_df(
        spark,
        "a BIGINT, b BIGINT",
        [*pairwise(shuffled), *pairwise(ascending), (999, 999)],
    )
    expected = [(node, 0) for node in range(1, 150)] + [
        (node, 200) for node in ascending[1:]
    ]
    assert collect_sorted_rows(connected_components(edges_df)) == expected


def test_source_influence_on_recorded_data(spark):
    dataset_dir = data_dir("sf0.01")
    edges = collect_sorted_rows(run_sql(load_query("source_votes"), dataset_dir))
    assert_is_pagerank(reports.source_influence(spark, dataset_dir), edges)


def test_source_influence_on_edge_case_data(spark, awkward_dir, as_if_huge):
    edges = collect_sorted_rows(run_sql(load_query("source_votes"), awkward_dir))
    assert_is_pagerank(reports.source_influence(spark, awkward_dir), edges)


def test_pagerank_handles_hub_dangling_nodes_and_self_loops(spark):
    rng = Random(0)
    links = [
        (rng.randrange(30), rng.choice([0, rng.randrange(40)])) for _ in range(400)
    ]
    edges = [(src, dst, weight) for (src, dst), weight in Counter(links).items()]
    edges_df = make_df(spark, "src BIGINT, dst BIGINT, weight BIGINT", edges)
    assert_is_pagerank(pagerank(edges_df), edges)
