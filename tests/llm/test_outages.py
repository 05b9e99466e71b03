"""Tests that corpus operators with shuffles return the same rows after executor loss."""

import pytest

from headwire.llm import plans
from tests.outages import losing_executors
from tests.support import data_dir, collect_sorted_rows


@pytest.mark.parametrize(
    ("plan", "jobs_apart"),
    [
        (plans.language_predictions, 1),
        (plans.quality_scores, 1),
        (plans.packed_documents, 3),
        (plans.repeated_passages, 4),
        (plans.source_mix, 8),
        (plans.embedding_duplicates, 5),
        (plans.document_duplicates, 12),
    ],
)
def test_results_are_unchanged_after_executor_loss(spark, plan, jobs_apart):
    expected = collect_sorted_rows(plan(spark, data_dir("sf0.001")))
    with losing_executors(spark, jobs_apart) as affected_job_ids:
        assert collect_sorted_rows(plan(spark, data_dir("sf0.001"))) == expected
    assert affected_job_ids
