"""Tests that write jobs and iterative jobs return the same rows after executor loss."""

import pytest

from headwire.plans import consumer, reports, tables
from tests.outages import simulate_executor_loss, losing_executors
from tests.support import data_dir, collect_sorted_rows


def test_executor_loss_forces_recomputation_of_shuffle_output(spark):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    shuffled = spark.range(100).mapInArrow(count_rows, "id long").repartition(3, "id")
    assert len(shuffled.collect()) == len(shuffled.collect()) == n_computed.value == 100
    simulate_executor_loss(spark)
    assert len(shuffled.collect()) == 100 and n_computed.value == 200


@pytest.mark.parametrize(
    "plan",
    [
        consumer.stream_ingest,
        tables.upsert_articles,
        tables.merge_new_imports,
        reports.story_clusters,
    ],
)
def test_results_are_unchanged_after_executor_loss(spark, plan):
    expected = collect_sorted_rows(plan(spark, data_dir("sf0.001")))
    with losing_executors(spark, jobs_apart=2) as injected_failures:
        assert collect_sorted_rows(plan(spark, data_dir("sf0.001"))) == expected
    assert injected_failures
