"""Streaming consumer for article ingestion and live feed updates."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from headwire.jobs.consume import Consumer, Receipt
from headwire.operators.feed import (
    FEED_COLUMNS,
    FEED_SIZE,
    build_latest_feed,
    top_k_distinct,
)
from headwire.sources.cassandra import CassandraArticles
from headwire.sources.folders import MAX_MICRO_BATCH_BYTES
from headwire.sources.snapshots import SnapshotStore
from headwire.sources.topics import KafkaTopic, Topic, open_topic
from headwire.streaming.runtime import TEN_SECOND_TRIGGER, Trigger, start, with_batch_id

_FEED_SCHEMA = (
    "category STRING, pos BIGINT, seq BIGINT, publishedat TIMESTAMP, title STRING, "
    "description STRING, source STRING, url STRING"
)
_LATEST_RECORD_FIRST = ("publishedat DESC", "seq DESC")


def _resolve_consumer(spark: SparkSession, table: str | Consumer) -> Consumer:
    return Consumer(spark, table) if isinstance(table, str) else table


def start_ingest(
    spark: SparkSession,
    topic: str | Topic,
    table: str | Consumer,
    checkpoint: str,
    trigger: Trigger = TEN_SECOND_TRIGGER,
    after_write: Callable[[Receipt], None] | None = None,
    delivery_bytes: int = MAX_MICRO_BATCH_BYTES,
) -> StreamingQuery:
    """Ingest the topic from the beginning into the article table, creating the table if needed.

    ``after_write`` is called after a micro-batch is written and before its offsets are committed.
    Writes are idempotent: neither a crash at any point nor a lost checkpoint creates duplicates.
    """
    topic, consumer = open_topic(spark, topic), _resolve_consumer(spark, table)

    def ingest_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        # A Kafka micro-batch is a complete batch by definition.
        is_whole_batch = isinstance(topic, KafkaTopic)
        result = consumer.consume(
            with_batch_id(batch_df, micro_batch_id), whole_batches=is_whole_batch
        )
        if after_write and result:
            after_write(result)

    return start(topic.read_stream(delivery_bytes), ingest_batch, checkpoint, trigger)


def start_kafka_to_cassandra(
    topic: KafkaTopic,
    table: CassandraArticles,
    folder: str,
    trigger: Trigger = TEN_SECOND_TRIGGER,
    delivery_bytes: int = MAX_MICRO_BATCH_BYTES,
) -> StreamingQuery:
    """Ingest a Kafka topic into Cassandra from the earliest offset, skipping lost offsets.

    The keyspace and table are created if absent. ``folder`` holds the checkpoint, the rejected
    records and the batch size log.
    """
    consumer = Consumer(topic.spark, table, audit=f"{folder}/audit")
    return start_ingest(
        topic.spark,
        topic,
        consumer,
        f"{folder}/checkpoint",
        trigger,
        delivery_bytes=delivery_bytes,
    )


def open_feed_snapshots(spark: SparkSession, location: str) -> SnapshotStore:
    """Open the snapshot store for the live feed."""
    return SnapshotStore(spark, location, _FEED_SCHEMA)


def start_feed(
    spark: SparkSession,
    topic: str | Topic,
    table: str | Consumer,
    feed_location: str,
    checkpoint: str,
    trigger: Trigger = TEN_SECOND_TRIGGER,
    size: int = FEED_SIZE,
    delivery_bytes: int = MAX_MICRO_BATCH_BYTES,
) -> StreamingQuery:
    """Ingest into a Parquet table and publish the latest feed after each micro-batch.

    The feed is computed incrementally from the previous snapshot and the micro-batch. The table
    is only read to build the first snapshot from existing articles, or when a micro-batch
    overwrites an article in the current feed.
    """
    consumer = _resolve_consumer(spark, table)
    if isinstance(consumer.articles, CassandraArticles):
        raise ValueError(
            "The live feed needs topic positions, which a database table lacks."
        )
    snapshots = open_feed_snapshots(spark, feed_location)
    needs_bootstrap = (
        snapshots.newest() is None and not consumer.articles.log().isEmpty()
    )
    columns = ["seq", *FEED_COLUMNS]

    def needs_full_refresh(
        feed_df: DataFrame, overwritten_df: DataFrame | None
    ) -> bool:
        if needs_bootstrap and snapshots.newest() is None:
            return True
        return (
            overwritten_df is not None
            and not overwritten_df.join(feed_df, "seq", "left_semi").isEmpty()
        )

    def refresh_feed(result: Receipt) -> None:
        feed_df = snapshots.current()
        if needs_full_refresh(feed_df, result.displaced):
            articles_df = consumer.articles.current().select(*columns)
            snapshots.publish(
                build_latest_feed(articles_df, size, order=_LATEST_RECORD_FIRST)
            )
        else:
            candidates_df = feed_df.select(*columns).unionByName(
                result.stored.select(*columns)
            )
            snapshots.publish(top_k_distinct(candidates_df, size, _LATEST_RECORD_FIRST))

    return start_ingest(
        spark, topic, consumer, checkpoint, trigger, refresh_feed, delivery_bytes
    )
