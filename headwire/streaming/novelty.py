"""Streaming deduplication, either within the stream or against the article table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from headwire.functions.text import fingerprint
from headwire.operators.ingest import is_storable
from headwire.operators.skew import HotKeys
from headwire.sources.folders import MAX_MICRO_BATCH_BYTES
from headwire.sources.keyed_table import KeyedTable
from headwire.sources.topics import Topic
from headwire.streaming.runtime import (
    TEN_SECOND_TRIGGER,
    MicroBatch,
    Trigger,
    current_micro_batch_id,
    read_message_stream,
    start_micro_batches,
    start_stateful,
)
from headwire.workspace import materialize_bucketed_keys

_ARTICLE_URL_KEY = ("category", "url")
_VERSION_KEY = ("publishedat", "wording", *_ARTICLE_URL_KEY)


def _read_article_stream(
    spark: SparkSession, topic: str | Topic, delivery_bytes: int
) -> DataFrame:
    return read_message_stream(spark, topic, delivery_bytes).where(
        is_storable() & isnotnull("url")
    )


def first_seen_table(spark: SparkSession, location: str) -> KeyedTable:
    """Open the table of each article's first record per category."""
    schema = (
        "category STRING, url STRING, seq BIGINT, batch_id BIGINT, publishedat TIMESTAMP, "
        "title STRING, source STRING"
    )
    return KeyedTable(
        spark, location, schema, key=_ARTICLE_URL_KEY, precedence=("batch_id", "seq")
    )


def start_first_seen(
    spark: SparkSession,
    topic: str | Topic,
    location: str,
    checkpoint: str,
    trigger: Trigger = TEN_SECOND_TRIGGER,
    delivery_bytes: int = MAX_MICRO_BATCH_BYTES,
) -> StreamingQuery:
    """Store each article once per category, deduplicating across all batches.

    The state holds each article's earliest record and the ID of the micro-batch it arrived in.
    Only that micro-batch writes the row, so duplicates cause no writes.
    """
    table = first_seen_table(spark, location)

    def upsert_first_seen(batch_df: DataFrame, micro_batch_id: int) -> None:
        table.upsert(batch_df.where(col("delivery") == micro_batch_id))

    record = struct("batch_id", "seq", "delivery", "publishedat", "title", "source")
    first_seen_df = (
        _read_article_stream(spark, topic, delivery_bytes)
        .withColumn("delivery", current_micro_batch_id("seq"))
        .groupBy(*_ARTICLE_URL_KEY)
        .agg(F.min(record).alias("earliest"))
        .select(*_ARTICLE_URL_KEY, "earliest.*")
    )
    return start_stateful(first_seen_df, upsert_first_seen, checkpoint, trigger)


def unstored_table(spark: SparkSession, location: str) -> KeyedTable:
    """Open the table of records that contain a ``new`` or ``changed`` article."""
    schema = (
        "seq BIGINT, category STRING, url STRING, publishedat TIMESTAMP, title STRING, "
        "status STRING"
    )
    return KeyedTable(spark, location, schema, key=["seq"])


def start_unstored(
    spark: SparkSession,
    topic: str | Topic,
    stored: DataFrame,
    location: str,
    checkpoint: str,
    trigger: Trigger = TEN_SECOND_TRIGGER,
    delivery_bytes: int = MAX_MICRO_BATCH_BYTES,
) -> StreamingQuery:
    """Write the records whose article is missing from ``stored`` or matches no stored version.

    The text in ``stored`` is fingerprinted once at startup. The fingerprints are bucketed to
    avoid shuffling them in every micro-batch.
    """
    text_hash = fingerprint("title", "description")
    known_versions_df = materialize_bucketed_keys(
        stored.withColumn("wording", text_hash).select(*_VERSION_KEY)
    )
    known_articles_df = materialize_bucketed_keys(
        known_versions_df.select(*_ARTICLE_URL_KEY)
    )
    table = unstored_table(spark, location)

    def upsert_changes(batch: MicroBatch) -> None:
        def filter_to_batch_keys(known_df: DataFrame) -> DataFrame:
            keys_df = batch.rows.select(known_df.columns).distinct()
            return known_df.join(keys_df.hint("shuffle_hash"), known_df.columns)

        versions_df = filter_to_batch_keys(known_versions_df)
        articles_df = filter_to_batch_keys(known_articles_df).withColumn(
            "status", lit("changed")
        )
        version_hot_keys = HotKeys.find(batch.rows, _VERSION_KEY, batch.n_rows)
        article_hot_keys = HotKeys.find(batch.rows, _ARTICLE_URL_KEY, batch.n_rows)
        unmatched_df = version_hot_keys.join(batch.rows, versions_df, "left_anti")
        table.upsert(
            article_hot_keys.join(unmatched_df, articles_df).fillna({"status": "new"})
        )

    messages_df = _read_article_stream(spark, topic, delivery_bytes).withColumn(
        "wording", text_hash
    )
    records_df = messages_df.select("seq", "title", *_VERSION_KEY)
    return start_micro_batches(
        records_df, upsert_changes, checkpoint, trigger, span="seq"
    )
