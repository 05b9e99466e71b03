"""Tests for physical plan properties that matter on a large cluster."""

import re
from unittest.mock import Mock

import pytest

from headwire.plans import audits, consumer, dashboard, estimates, reports
from headwire.streaming.runtime import AVAILABLE_NOW_TRIGGER, start_stateful
from headwire.workspace import new_scratch_path, get_shared_folder
from tests.support import data_dir, physical_plan


@pytest.fixture
def plan_of(spark):
    return lambda plan: physical_plan(plan(spark, data_dir("sf0.001")))


def get_plan_operators(plan_text):
    """Return the lines of the operator tree, from the root down to the scans."""
    return plan_text.split("\n\n")[0].splitlines()


def test_category_filter_is_pushed_down(plan_of):
    plan_text = plan_of(dashboard.category_articles)
    assert "EqualTo(category,health)" in plan_text
    assert "Exchange" not in plan_text


@pytest.mark.parametrize(
    "plan",
    [dashboard.distinct_categories, reports.volume_spikes, reports.trending_words],
)
def test_unused_description_column_is_pruned(plan_of, plan):
    assert "description" not in plan_of(plan)


@pytest.mark.parametrize(
    "plan",
    [
        dashboard.latest_feed,
        dashboard.source_feed,
        dashboard.first_page,
        dashboard.newest_first,
        dashboard.first_page_feed,
        dashboard.dashboard_page,
    ],
)
def test_feed_scans_text_columns_once_with_time_filter_pushdown(spark, plan):
    plan_text = physical_plan(plan(spark, data_dir("sf0.1")))
    (pushed_filters,) = re.findall("PushedFilters: .*", plan_text)
    assert "ThanOrEqual(publishedat," in pushed_filters


def test_dashboard_page_shuffles_once_after_window_group_limit(plan_of):
    lines = get_plan_operators(plan_of(dashboard.dashboard_page))
    (shuffle_index,) = [i for i, line in enumerate(lines) if "- Exchange" in line]
    assert "WindowGroupLimit" in lines[shuffle_index + 1]


@pytest.mark.parametrize(
    "plan",
    [
        consumer.decode_messages,
        audits.cross_listing_losses,
        estimates.approx_age_quantiles,
    ],
)
def test_messages_are_parsed_once_without_python_udfs(plan_of, plan):
    plan_text = plan_of(plan)
    assert plan_text.count("from_json(") == 1
    assert "Python" not in plan_text


def test_styles_are_joined_without_shuffle(plan_of):
    assert not any(
        "- Exchange" in line
        for line in get_plan_operators(plan_of(dashboard.styled_articles))
    )


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def create_default_session(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_cluster_requires_shared_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(create_default_session("yarn"))


@pytest.mark.parametrize(("master", "on_disk"), [("yarn", True), ("local[8]", False)])
def test_stateful_query_uses_rocksdb_on_cluster_and_restores_session_config(
    master, on_disk
):
    session = create_default_session(master)
    start_stateful(
        Mock(sparkSession=session), Mock(), "checkpoint", AVAILABLE_NOW_TRIGGER
    )
    assert ("RocksDB" in str(session.conf.set.call_args)) == on_disk
    assert session.conf.unset.called == on_disk
