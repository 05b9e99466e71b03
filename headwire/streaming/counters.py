"""Streaming counts over the topic, backed by Spark's state store."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from headwire.functions.times import HOUR, period_start
from headwire.operators.ingest import is_storable
from headwire.operators.skew import split_by_keys
from headwire.sources.folders import MAX_MICRO_BATCH_BYTES
from headwire.sources.keyed_table import StreamTable
from headwire.sources.topics import Topic
from headwire.streaming.runtime import (
    TEN_SECOND_TRIGGER,
    Trigger,
    current_micro_batch_id,
    read_message_stream,
    require_matching_checkpoint,
    start_stateful,
)
from headwire.workspace import materialize_with_count


def hourly_volume_table(spark: SparkSession, location: str) -> StreamTable:
    """Open the table of message and distinct article counts per category and publish hour."""
    schema = (
        "category STRING, hour_start TIMESTAMP, n_messages BIGINT, n_urls BIGINT, "
        "last_sent_at TIMESTAMP"
    )
    return StreamTable(spark, location, schema, key=["hour_start", "category"])


def start_hourly_volume(
    spark: SparkSession,
    topic: str | Topic,
    location: str,
    checkpoint: str,
    trigger: Trigger = TEN_SECOND_TRIGGER,
    delivery_bytes: int = MAX_MICRO_BATCH_BYTES,
) -> StreamingQuery:
    """Incrementally update :func:`hourly_volume_table` with exact distinct counts.

    To avoid collecting an hour's URLs into a single state value, the state has one row per URL
    plus a null-URL row for the hourly totals. Each URL row stores the ID of the first micro-batch
    that contained it, and increments the distinct count only in that micro-batch.
    """
    table = hourly_volume_table(spark, location)
    require_matching_checkpoint(table, checkpoint)

    def aggregate_by_hour(df: DataFrame, *extra_aggs: Column) -> DataFrame:
        max_aggs = (F.max(name).alias(name) for name in ("n_messages", "last_sent_at"))
        return df.groupBy(*table.key).agg(
            *max_aggs, F.sum("n_urls").alias("n_urls"), *extra_aggs
        )

    def merge_counts(batch_df: DataFrame, micro_batch_id: int) -> None:
        is_new_url = isnotnull("url") & (col("first_delivery") == micro_batch_id)
        updates_df, n_hours = materialize_with_count(
            aggregate_by_hour(batch_df.withColumn("n_urls", is_new_url.cast("bigint")))
        )
        affected_df, _ = split_by_keys(
            table.log_before(micro_batch_id), updates_df, table.key, n_hours
        )
        combined_df = updates_df.withColumn("is_changed", lit(True)).unionByName(
            table.resolve(affected_df), allowMissingColumns=True
        )
        table.write(
            aggregate_by_hour(combined_df, F.max("is_changed").alias("due")).where(
                "due"
            ),
            micro_batch_id,
        )

    counts_df = (
        read_message_stream(spark, topic, delivery_bytes)
        .where(is_storable())
        .select("*", period_start("publishedat", HOUR).alias("hour_start"))
        .withColumn("delivery", current_micro_batch_id("seq"))
        .withColumn("url", explode(array_distinct(array(lit(None), col("url")))))
        .groupBy(*table.key, "url")
        .agg(
            count("*").alias("n_messages"),
            F.max("sent_at").alias("last_sent_at"),
            F.min("delivery").alias("first_delivery"),
        )
    )
    return start_stateful(counts_df, merge_counts, checkpoint, trigger)


def source_activity_table(spark: SparkSession, location: str) -> StreamTable:
    """Open the table of total and invalid message counts per publisher and sliding window."""
    schema = (
        "source STRING, window_start TIMESTAMP, window_end TIMESTAMP, n_messages BIGINT, "
        "n_invalid BIGINT"
    )
    return StreamTable(spark, location, schema, key=["window_start", "source"])


def start_source_activity(
    spark: SparkSession,
    topic: str | Topic,
    location: str,
    checkpoint: str,
    trigger: Trigger = TEN_SECOND_TRIGGER,
    length: str = "60 minutes",
    every: str = "15 minutes",
    delivery_bytes: int = MAX_MICRO_BATCH_BYTES,
) -> StreamingQuery:
    """Incrementally update :func:`source_activity_table`, writing only changed windows."""
    table = source_activity_table(spark, location)
    require_matching_checkpoint(table, checkpoint)
    activity_df = (
        read_message_stream(spark, topic, delivery_bytes)
        .where("source IS NOT NULL")
        .groupBy("source", window("sent_at", length, every))
        .agg(
            count("*").alias("n_messages"), count_if(~is_storable()).alias("n_invalid")
        )
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
    )
    return start_stateful(activity_df, table.write, checkpoint, trigger)
