"""Tests for source mixing: target sizes, quota tree distribution, and output rows."""

import math
from collections import Counter, defaultdict
from statistics import stdev

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from headwire.llm.mixing import Recipe, mix_sources, compute_mix_usage, plan_mix
from headwire.llm.plans import source_mix
from headwire.llm.quota_tree import (
    SOURCES_PER_BUNDLE,
    sample_hypergeometric,
    split_quotas,
)
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import data_dir, make_df, physical_plan, collect_sorted_rows

RECIPE = Recipe(
    (3, 1, 2), total_share=1.5, max_epochs=2, block_words=50, shard_blocks=30
)


def reference_targets(sizes: dict, weights: tuple = (3, 1, 2)) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    remaining_weights = {
        source: weights[n % len(weights)] for n, source in enumerate(sorted_sources)
    }
    targets = {}
    while remaining_weights:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            remaining_weights.values()
        )
        capped_sources = [
            source
            for source, w in remaining_weights.items()
            if w * scale > 2 * sizes[source]
        ]
        for source in capped_sources or list(remaining_weights):
            targets[source] = min(
                remaining_weights.pop(source) * scale, 2 * sizes[source]
            )
    return targets


def assert_near_targets(usage: list) -> None:
    by_source = defaultdict(list)
    for row in usage:
        assert row.taken in (0, row.size, 2 * row.size)
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        rows = by_source[source]
        assert all(row.source_size == sizes[source] for row in rows)
        assert all(row.target == pytest.approx(target) for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


@pytest.fixture(scope="module")
def odd_documents(spark):
    sources = ["hot", "hot", "hot", "Z", "null", "", None, "é", "b"]
    rows = [
        {"doc_id": n, "text": generate_text(n, n % 40), "source": sources[n % 9]}
        for n in range(300)
    ]
    rows += [
        *rows[5:9],
        {"text": "no id", "source": "b"},
        {"doc_id": 400, "source": "wordless"},
    ]
    rows += [
        {"doc_id": 401, "text": generate_text(0, 3_000) + "\x0ba b", "source": "long"}
    ]
    return with_conflicting_columns(documents(spark, rows))


def test_source_usage_is_near_target_regardless_of_partitioning(odd_documents):
    usage = compute_mix_usage(plan_mix(odd_documents, RECIPE))
    assert "Python" not in physical_plan(usage)
    rows = usage.collect()
    assert len(rows) == odd_documents.count()
    assert [row.size for row in rows if row.doc_id == 401] == [3_001]
    assert_near_targets(rows)
    assert collect_sorted_rows(
        compute_mix_usage(plan_mix(odd_documents.repartition(7), RECIPE))
    ) == collect_sorted_rows(usage)


def test_mix_contains_planned_rows_in_shuffled_shards(odd_documents):
    usage = compute_mix_usage(plan_mix(odd_documents, RECIPE)).collect()
    mixed = mix_sources(odd_documents, RECIPE)
    assert mixed.columns == odd_documents.columns
    actual = [
        tuple(row) for row in mixed.select(spark_partition_id(), "doc_id").collect()
    ]
    assert Counter(actual) == Counter(
        (shard, row.doc_id) for row in usage for shard in row.shards
    )
    first_shard = [doc_id for shard, doc_id in actual if shard == 0 and doc_id]
    assert len(first_shard) < len(actual) / 3 and first_shard != sorted(first_shard)


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [
        {"doc_id": n, "text": "a b", "source": ["x", "y", None][n % 3]}
        for n in range(60)
    ]
    mixed = mix_sources(
        documents(spark, rows), Recipe({"x": 1, None: 2}, total_share=0.4)
    )
    assert Counter(row.source for row in mixed.collect()) == {"x": 8, None: 16}


def test_empty_input_produces_empty_mix(spark):
    assert mix_sources(documents(spark, []), RECIPE).count() == 0


def test_samples_follow_hypergeometric_distribution(spark):
    sizes = (lit(size).cast("long") for size in (30, 12, 20))
    histogram = (
        spark.range(20_000)
        .groupBy(sample_hypergeometric(*sizes, col("id")).alias("x"))
        .count()
    )
    observed_counts = dict(histogram.collect())
    for outcome in range(13):
        probability = (
            math.comb(12, outcome) * math.comb(18, 20 - outcome) / math.comb(30, 20)
        )
        assert abs(
            observed_counts.get(outcome, 0) - 20_000 * probability
        ) <= 4 * math.sqrt(20_000 * probability)


@pytest.mark.parametrize("bundle_sources", [SOURCES_PER_BUNDLE, 2])
def test_quota_tree_assigns_each_block_once_and_balances_shards(spark, bundle_sources):
    quotas = [(0, 100_000), (1, 1), (2, 0), (3, 20_345)]
    n_shards = 77
    sources = make_df(spark, "source_no INT, quota BIGINT", quotas)
    leaves = split_quotas(sources, 120_346, n_shards, 0, bundle_sources).collect()
    blocks_per_source = Counter()
    blocks_per_shard = Counter()
    for leaf in sorted(leaves, key=lambda leaf: leaf.first):
        assert leaf.first == blocks_per_source[leaf.source_no]
        blocks_per_source[leaf.source_no] += leaf["count"]
        blocks_per_shard[leaf.shard] += leaf["count"]
    assert blocks_per_source == Counter(dict(quotas))
    assert set(blocks_per_shard) == set(range(n_shards)) and set(
        blocks_per_shard.values()
    ) == {1_562, 1_563}
    actual_stdev = stdev(leaf["count"] for leaf in leaves if leaf.source_no == 3)
    assert actual_stdev == pytest.approx(14.7, rel=0.3)


def test_nested_bundles_preserve_hypergeometric_variance(spark):
    sources = spark.range(200).selectExpr("id AS source_no", "400L AS quota")
    leaves = split_quotas(
        sources, 80_000, n_shards=4, seed=0, bundle_sources=6
    ).collect()
    blocks_per_shard = Counter()
    for leaf in leaves:
        blocks_per_shard[leaf.shard] += leaf["count"]
    assert blocks_per_shard == dict.fromkeys(range(4), 20_000)
    expected_stdev = math.sqrt(400 * 1 / 4 * 3 / 4 * (1 - 400 / 80_000))
    assert stdev(leaf["count"] for leaf in leaves) == pytest.approx(
        expected_stdev, rel=0.1
    )


def test_mixes_more_sources_than_fit_in_one_task(spark, as_if_huge):
    rows = [
        {
            "doc_id": n,
            "text": generate_text(n, 1 + n % 7),
            "source": f"site{n % 700}" if n % 3 else None,
        }
        for n in range(1_500)
    ]
    recipe = Recipe(
        (3, 1, 2), total_share=1.5, max_epochs=2, block_words=50, shard_blocks=250
    )
    usage = compute_mix_usage(plan_mix(documents(spark, rows), recipe)).collect()
    assert (
        len(usage) == len(rows)
        and len({row.source for row in usage}) > 2 * SOURCES_PER_BUNDLE
    )
    assert_near_targets(usage)


def test_oversized_budget_caps_every_source_at_max_epochs(spark):
    rows = [{"doc_id": n, "text": "a b", "source": "xyy"[n % 3]} for n in range(6)]
    mixed = mix_sources(
        documents(spark, rows), Recipe((0.7, 0.1), total_share=9, max_epochs=3)
    )
    assert Counter(row.doc_id for row in mixed.collect()) == dict.fromkeys(range(6), 3)


@pytest.mark.parametrize("weights", [(), {}, (1, -1), {"x": math.nan}, (math.inf,)])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        Recipe(weights)


def test_source_usage_is_near_target_on_recorded_data(spark):
    assert_near_targets(source_mix(spark, data_dir("sf0.01")).collect())
