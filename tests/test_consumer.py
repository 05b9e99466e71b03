"""Tests for the consumer and quarantine jobs. The corrupt values are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from headwire.jobs.consume import Consumer, load_backlog
from headwire.jobs.quarantine import quarantine_invalid, recover_timestamps
from headwire.operators.ingest import InvalidRecordError
from headwire.schemas import TOPIC_RECORD_SCHEMA
from headwire.sources.folders import append
from headwire.streaming.consumer import open_feed_snapshots, start_feed, start_ingest
from headwire.streaming.drill import run_recovery_drill
from headwire.streaming.runtime import AVAILABLE_NOW_TRIGGER
from tests.support import make_df, message, physical_plan, record, collect_sorted_rows


@pytest.fixture
def consumer(spark, tmp_path):
    return Consumer(spark, f"{tmp_path}/articles")


@pytest.fixture
def records(spark):
    return lambda *rows: make_df(spark, TOPIC_RECORD_SCHEMA, list(rows))


def stored_seqs(consumer):
    return [seq for (seq,) in collect_sorted_rows(consumer.articles.current(), "seq")]


def test_deduplicates_urls_across_categories_per_batch(consumer, records):
    listings = [(1, "health", 0), (2, "sports", 0), (3, "sports", 1)]
    consumer.consume(
        records(*(record(s, message(category=c), b) for s, c, b in listings))
    )
    assert collect_sorted_rows(consumer.articles.current(), "seq", "category") == [
        (1, "health"),
        (3, "sports"),
    ]


def test_dedup_matches_urls_exactly_and_treats_nulls_as_equal(consumer, records):
    urls = [None, None, "a", "A", "a/", ""]
    consumer.consume(
        records(*(record(seq, message(url=url)) for seq, url in enumerate(urls)))
    )
    assert stored_seqs(consumer) == [0, 2, 3, 4, 5]


def test_rejected_record_keeps_raw_value_and_is_not_replaced_by_duplicate(
    consumer, records
):
    bad_time_message = message(publishedAt="soon")
    consumer.consume(
        records(record(1, bad_time_message), record(2, message()), record(3, b"{bad"))
    )
    assert stored_seqs(consumer) == []
    assert collect_sorted_rows(
        consumer.rejects.current(), "seq", "reason", "value"
    ) == [
        (1, "bad_time", bad_time_message),
        (3, "corrupt", b"{bad"),
    ]
    assert collect_sorted_rows(consumer.batch_log(), "batch_id", "n_records") == [
        (0, 3)
    ]


def test_strict_mode_fails_before_storing_anything(spark, tmp_path, records):
    consumer = Consumer(spark, f"{tmp_path}/articles", strict=True)
    with pytest.raises(InvalidRecordError, match="Record 2 .* corrupt"):
        consumer.consume(records(record(1, message()), record(2, b"{bad")))
    assert stored_seqs(consumer) == []


def test_empty_micro_batch_writes_nothing(consumer, records, tmp_path):
    assert consumer.consume(records()) is None
    assert not list(tmp_path.rglob("*.parquet"))


def test_late_records_can_supersede_stored_rows_from_same_batch(consumer, records):
    consumer.consume(records(record(5, message())))
    consumer.articles.consolidate()
    consumer.consume(records(record(3, message(category=None))))
    assert (
        stored_seqs(consumer),
        collect_sorted_rows(consumer.rejects.current(), "seq"),
    ) == ([], [(3,)])
    consumer.consume(records(record(1, message()), record(5, message())))
    assert (
        stored_seqs(consumer),
        collect_sorted_rows(consumer.rejects.current(), "seq"),
    ) == ([1], [])


def test_append_only_batches_are_read_without_shuffle(spark, consumer, records):
    for batch_id in range(3):
        restarted = Consumer(spark, consumer.articles.location)
        restarted.consume(records(record(batch_id, message(), batch_id)))
    assert stored_seqs(consumer) == [0, 1, 2]
    assert "Exchange" not in physical_plan(consumer.articles.current())


def test_record_redelivered_in_another_batch_is_stored_once(spark, consumer, records):
    consumer.consume(records(record(1, message(url="a"))), whole_batches=True)
    redelivered_df = records(
        record(1, message(url="a"), 5), record(2, message(url="b"), 5)
    )
    Consumer(spark, consumer.articles.location).consume(
        redelivered_df, whole_batches=True
    )
    assert stored_seqs(consumer) == [1, 2]


def test_reloading_backlog_writes_no_new_articles(consumer, records):
    backlog = records(
        record(1, message(), batch_id=4), record(2, message(), batch_id=5)
    )
    for _ in range(2):
        load_backlog(backlog, consumer)
    assert collect_sorted_rows(consumer.articles.log(), "seq") == [(1,)]


def test_recovery_drill_retries_failed_batch_then_replays_all(spark, tmp_path, records):
    batches = [records(record(batch_id, message(), batch_id)) for batch_id in range(3)]
    consumer = run_recovery_drill(spark, batches, str(tmp_path))
    received = [
        batch_id
        for (batch_id,) in collect_sorted_rows(consumer.batch_log(), "batch_id")
    ]
    assert received == [0, 0, 1, 1, 1, 2, 2]
    assert collect_sorted_rows(consumer.articles.log(), "seq") == [(0,), (1,), (2,)]


def test_stream_resumes_after_retention_deletes_unread_records(
    spark, tmp_path, records
):
    topic, table, checkpoint = (
        f"{tmp_path}/{name}" for name in ("topic", "table", "checkpoint")
    )
    append(records(record(1, b"{bad")), topic)
    with pytest.raises(StreamingQueryException):
        strict_consumer = Consumer(spark, table, strict=True)
        start_ingest(
            spark, topic, strict_consumer, checkpoint, AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
    for expired_file in tmp_path.glob("topic/*.parquet"):
        expired_file.unlink()

    append(records(record(2, message(publishedAt="2001-01-01"), batch_id=1)), topic)
    start_ingest(
        spark, topic, table, checkpoint, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    assert stored_seqs(Consumer(spark, table)) == [2]


def test_live_feed_initializes_and_backfills_from_table(
    spark, tmp_path, consumer, records
):
    def run_micro_batch(seq, url, day):
        value = message(url=url, publishedAt=f"2024-03-{day}")
        append(records(record(seq, value, batch_id=1)), f"{tmp_path}/topic")
        locations = (
            f"{tmp_path}/topic",
            consumer,
            f"{tmp_path}/feed",
            f"{tmp_path}/checkpoint",
        )
        start_feed(spark, *locations, AVAILABLE_NOW_TRIGGER, size=1).awaitTermination()
        return collect_sorted_rows(
            open_feed_snapshots(spark, f"{tmp_path}/feed").current(), "seq"
        )

    consumer.consume(records(record(1, message(url="a", publishedAt="2024-03-15"))))
    assert run_micro_batch(8, "b", day=10) == [(1,)]
    assert run_micro_batch(9, "c", day=20) == [(9,)]
    assert run_micro_batch(7, "c", day=11) == [(1,)]


def test_quarantine_writes_each_record_to_exactly_one_partition(
    spark, tmp_path, records
):
    mixed_df = records(record(1, message()), record(2, message()), record(3, b"{bad"))
    with pytest.raises(InvalidRecordError):
        quarantine_invalid(mixed_df, f"{tmp_path}/sorted", strict=True)
    quarantined_df = quarantine_invalid(mixed_df, f"{tmp_path}/sorted")
    assert collect_sorted_rows(quarantined_df, "seq", "reason", "value") == [
        (3, "corrupt", b"{bad")
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/sorted/verdict=valid"), "seq"
    ) == [(1,), (2,)]


def test_recovered_articles_keep_all_their_fields(spark, tmp_path, records):
    timestamps = ["1710000000", "soon", "2024-03-11", None]
    recover_timestamps(
        records(
            *(record(seq, message(publishedAt=ts)) for seq, ts in enumerate(timestamps))
        ),
        f"{tmp_path}/retried",
    )
    recovered_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/retried/verdict={name}")
        for name in ("recovered", "quarantine")
    )
    assert collect_sorted_rows(recovered_df, "seq", "title", "source") == [
        (0, "Harbour reopens", "Coast Post")
    ]
    assert collect_sorted_rows(quarantined_df, "seq", "value") == [
        (1, message(publishedAt="soon"))
    ]
