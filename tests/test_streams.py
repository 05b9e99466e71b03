"""Streaming results are independent of arrival order, micro-batch boundaries and crashes."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, pmod
from pyspark.sql.streaming import DataStreamWriter

from headwire.plans import consumer, monitors, producer, tables
from headwire.schemas import TOPIC_RECORD_SCHEMA
from headwire.sources import keyed_table
from headwire.sources.dataset import read_table
from headwire.sources.folders import append
from headwire.sources.topics import FolderTopic
from headwire.streaming import counters, novelty, throttle
from headwire.streaming.replay import in_deliveries, replay
from headwire.streaming.runtime import AVAILABLE_NOW_TRIGGER
from tests.support import (
    assert_matches_sql,
    make_df,
    message,
    record,
    collect_sorted_rows,
)

REPLAYED_PLANS = [
    "stream_publish",
    "stream_feed",
    "stream_upsert",
    "stream_first_seen",
    "stream_resend_throttle",
    "stream_hourly_volume",
    "stream_source_activity",
    "stream_url_sessions",
    "stream_category_silences",
    "stream_late_arrivals",
    "stream_delivery_match",
]


def scattered(rows, _arrival, _count):
    """Split rows into three micro-batches, ignoring time and batch ID; duplicates may separate."""
    bucketed_df = rows.withColumn(
        "lot", pmod(F.hash(monotonically_increasing_id()), 3)
    ).checkpoint()
    return [bucketed_df.where(col("lot") == bucket).drop("lot") for bucket in range(3)]


@pytest.fixture
def unruly_streams(monkeypatch):
    """Replay out of order and crash once between the second micro-batch's writes and its commit."""
    crashes = []
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_crash(writer, handler):
        def handle_and_crash(batch_df, batch_id):
            handler(batch_df, batch_id)
            if batch_id == 1 and not crashes:
                crashes.append(batch_id)
                raise ConnectionError("The power is out.")

        return original_foreach_batch(writer, handle_and_crash)

    def replay_with_restart(micro_batches, start_query):
        def run_with_restart():
            query = start_query()
            try:
                query.awaitTermination()
            except StreamingQueryException as exc:
                assert "The power is out." in str(exc)
                return start_query()
            return query

        replay(micro_batches, run_with_restart)

    monkeypatch.setattr(keyed_table, "DELIVERIES_PER_ERA", 2)
    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
    for module in (consumer, monitors, producer, tables):
        monkeypatch.setattr(module, "in_deliveries", scattered)
        monkeypatch.setattr(module, "replay", replay_with_restart)
    yield
    assert crashes


@pytest.mark.parametrize(
    ("name", "start_job", "open_table"),
    [
        ("stream_first_seen", novelty.start_first_seen, novelty.first_seen_table),
        (
            "stream_hourly_volume",
            counters.start_hourly_volume,
            counters.hourly_volume_table,
        ),
        (
            "stream_resend_throttle",
            throttle.start_resend_throttle,
            throttle.passed_table,
        ),
    ],
)
def test_processing_time_trigger_matches_sql(
    spark, awkward_dir, tmp_path, name, start_job, open_table
):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    table_path = f"{tmp_path}/table"
    *backlog, last_batch_df = scattered(
        read_table(spark, awkward_dir, "topic_records"), "seq", 3
    )
    for batch_df in backlog:
        append(batch_df, topic.location)
    trigger = {"processingTime": "1 second"}
    query = start_job(
        spark, topic, table_path, f"{tmp_path}/progress", trigger, delivery_bytes=1
    )
    try:
        query.processAllAvailable()
        append(last_batch_df, topic.location)
        query.processAllAvailable()
    finally:
        query.stop()
    assert (tmp_path / "progress/commits/2").exists()
    assert_matches_sql(open_table(spark, table_path).current(), name, awkward_dir)


def test_stream_resume_handles_batches_split_across_micro_batches(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(consumer, "in_deliveries", scattered)
    result = consumer.stream_resume(spark, awkward_dir)
    assert_matches_sql(result, "stream_resume", awkward_dir)


def test_micro_batches_contain_each_row_once_in_order(spark):
    micro_batches = [
        collect_sorted_rows(df)
        for df in in_deliveries(spark.range(2**40, 2**40 + 90), "id", 3)
    ]
    assert [row for rows in micro_batches for row in rows] == [
        (2**40 + n,) for n in range(90)
    ]
    assert all(25 <= len(rows) <= 35 for rows in micro_batches)


def test_skewed_input_produces_no_empty_micro_batches(spark):
    df = make_df(spark, "batch_id BIGINT", [(1,), *[(2,)] * 50, (3,)])
    assert [batch_df.count() for batch_df in in_deliveries(df, "batch_id", 3)] == [
        1,
        50,
        1,
    ]


def test_first_seen_deduplicates_across_restarts(spark, tmp_path):
    topic, table_path, checkpoint = (
        f"{tmp_path}/{name}" for name in ("topic", "table", "checkpoint")
    )
    replay(
        {
            topic: [
                make_df(spark, TOPIC_RECORD_SCHEMA, [record(n, message(), n)])
                for n in range(2)
            ]
        },
        lambda: novelty.start_first_seen(
            spark, topic, table_path, checkpoint, AVAILABLE_NOW_TRIGGER
        ),
    )
    assert collect_sorted_rows(
        novelty.first_seen_table(spark, table_path).log(), "seq"
    ) == [(0,)]


def test_existing_table_rejects_different_checkpoint(spark, tmp_path):
    topic = f"{tmp_path}/topic"
    table_path = f"{tmp_path}/table"
    append(make_df(spark, TOPIC_RECORD_SCHEMA, [record(1, message())]), topic)
    query = counters.start_hourly_volume(
        spark, topic, table_path, f"{tmp_path}/first", AVAILABLE_NOW_TRIGGER
    )
    query.awaitTermination()
    with pytest.raises(ValueError, match="another checkpoint"):
        counters.start_hourly_volume(
            spark, topic, table_path, f"{tmp_path}/second", AVAILABLE_NOW_TRIGGER
        )
