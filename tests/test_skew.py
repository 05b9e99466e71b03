"""Skew handling distributes large groups across tasks without changing results."""

from collections import Counter
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    last,
    repeat,
    row_number,
    spark_partition_id,
)

from headwire.operators import ordered, skew
from headwire.operators.ordered import OrderedGroups
from headwire.operators.skew import (
    HotKeys,
    dimension_join,
    salted_join,
    split_by_keys,
    deduplicate_hot_keys,
)
from headwire.operators.throttle import throttle
from tests.support import (
    timestamp_at,
    make_df,
    physical_plan,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: most keys are ``hot`` or null, with many ties on ``time``."""
    rng = Random(0)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randrange(80)}"]),
            rng.choice([0, None, rng.randrange(50)]),
            row_id,
            rng.choice([None] * 30 + [rng.randrange(1_000)]),
        )
        for row_id in range(1_500)
    ]
    return make_df(spark, "key STRING, time BIGINT, row_id BIGINT, x BIGINT", rows)


@pytest.fixture
def lookup(spark):
    return make_df(
        spark, "key STRING, y BIGINT", [("hot", 1), ("hot", 2), ("k1", 3), (None, 4)]
    )


@pytest.mark.parametrize("by", [["key"], []])
def test_scan_over_split_groups_matches_window_functions(lopsided, as_if_huge, by):
    groups = OrderedGroups.of(lopsided, by, ["time", "row_id"])
    assert groups.is_cut
    scanned = groups.scan(
        number=ordered.running_sum(),
        total=ordered.group_sum(col("row_id")),
        peak=ordered.max_before("x"),
        before=ordered.previous_non_null("x"),
        after=ordered.next_non_null("x"),
    )
    window = Window.partitionBy(*by).orderBy("time", "row_id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected = lopsided.withColumns(
        {
            "number": row_number().over(window),
            "total": F.sum("row_id").over(Window.partitionBy(*by)),
            "peak": F.max("x").over(preceding),
            "before": last("x", ignorenulls=True).over(preceding),
            "after": first("x", ignorenulls=True).over(following),
        }
    )
    assert collect_sorted_rows(scanned.rows) == collect_sorted_rows(expected)


def test_large_groups_are_split_across_tasks_with_bounded_plan_size(
    spark, lopsided, as_if_huge
):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        groups = OrderedGroups.of(lopsided, ["key"], ["time", "row_id"])
        numbered_df = groups.scan(number=ordered.running_sum()).rows
        task_rows = collect_sorted_rows(
            numbered_df.select(spark_partition_id().alias("task"), "number")
        )
    tasks = [task for task, _ in task_rows]
    assert max(map(tasks.count, tasks)) < len(tasks) / 8
    assert len(physical_plan(numbered_df)) < 50_000


def test_small_groups_are_not_split(lopsided):
    assert not OrderedGroups.of(lopsided, ["key"], ["time", "row_id"]).is_cut


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(lopsided, lookup, as_if_huge, how):
    assert HotKeys.find(lopsided, ["key"]).n_salts > 1
    salted_df = salted_join(lopsided, lookup, ["key"], how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        lopsided.join(lookup, "key", how)
    )


def test_salted_join_uses_requested_partition_count(spark, lopsided, lookup, any_size):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        salted_df = salted_join(lopsided, lookup, ["key"], n_tasks=4)
        assert salted_df.rdd.getNumPartitions() == 4
        assert collect_sorted_rows(salted_df) == collect_sorted_rows(
            lopsided.join(lookup, "key", "left")
        )


def test_dimension_join_respects_broadcast_row_limit(lopsided, lookup, as_if_huge):
    assert "Broadcast" not in physical_plan(dimension_join(lopsided, lookup, ["key"]))
    assert "Broadcast" in physical_plan(
        dimension_join(lopsided, lookup.where("y < 3"), ["key"])
    )


def test_dimension_join_respects_broadcast_byte_limit(
    lopsided, lookup, as_if_huge, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1_000)
    wide_df = lookup.where("y < 3").withColumn("text", repeat("key", 400))
    assert "Broadcast" not in physical_plan(dimension_join(lopsided, wide_df, ["key"]))


def test_split_by_keys_preserves_rows_and_matches_all_keys(lopsided, lookup, any_size):
    matched_df, unmatched_df = split_by_keys(lopsided, lookup, ["key"])
    assert collect_sorted_rows(matched_df.union(unmatched_df)) == collect_sorted_rows(
        lopsided
    )
    assert not {key for (key,) in collect_sorted_rows(unmatched_df, "key")} & {
        "hot",
        "k1",
        None,
    }


def test_only_hot_keys_are_deduplicated(lopsided, as_if_huge):
    keys_df = lopsided.select("key")
    expected = Counter(collect_sorted_rows(keys_df))
    expected[("hot",)] = expected[(None,)] = 1
    assert (
        Counter(collect_sorted_rows(deduplicate_hot_keys(keys_df, ["key"]))) == expected
    )


def test_throttle_matches_sequential_reference(spark, any_size):
    rng, interval = Random(1), timedelta(minutes=30)
    sends = [
        (
            seq,
            rng.choice(["hot", f"k{rng.randrange(40)}"]),
            timestamp_at(rng.randrange(6_000) / 6),
        )
        for seq in range(2_000)
    ]
    emitted_by_key = {}
    for seq, key, sent_at in sorted(sends, key=lambda send: (send[2], send[0])):
        emitted = emitted_by_key.setdefault(key, [])
        if emitted and sent_at < emitted[-1][2] + interval:
            emitted[-1][3] += 1
        else:
            emitted.append([seq, key, sent_at, 0])
    records_df = make_df(spark, "seq BIGINT, key STRING, sent_at TIMESTAMP", sends)
    expected = sorted(
        tuple(row) for emitted in emitted_by_key.values() for row in emitted
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert collect_sorted_rows(throttle(records_df, ["key"], interval)) == expected
