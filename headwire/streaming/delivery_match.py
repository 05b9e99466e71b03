"""Reconcile fetched articles with the topic to detect dropped or duplicated sends."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from headwire.functions.text import fingerprint
from headwire.functions.times import MINUTE, to_micros
from headwire.operators.ordered import OrderedGroups, next_non_null, running_sum
from headwire.operators.responses import flatten_articles, explode_articles
from headwire.operators.skew import deduplicate_hot_keys
from headwire.schemas import MESSAGE_COLUMNS, RESPONSE_SCHEMA
from headwire.sources.folders import MAX_MICRO_BATCH_BYTES, stream_folder
from headwire.sources.keyed_table import StreamTable
from headwire.sources.topics import Topic
from headwire.streaming.runtime import (
    TEN_SECOND_TRIGGER,
    MicroBatch,
    Trigger,
    read_message_stream,
    require_matching_checkpoint,
    start_micro_batches,
)

_FETCH_COLUMNS = ("response_id", "pos", "category", "url")
_FETCH_SCHEMA = "response_id BIGINT, pos BIGINT, category STRING, url STRING"

# Send events populate ``seq``; fetch events populate the ``_FETCH_SCHEMA`` columns instead.
_EVENT_SCHEMA = f"content BINARY, at BIGINT, seq BIGINT, {_FETCH_SCHEMA}"
_EVENT_KEY = ("seq", "response_id", "pos")

# Timeline marker types, in tie-break order for equal timestamps.
_OPENS, _SEND, _CLOSES = range(3)


def match_table(spark: SparkSession, location: str) -> StreamTable:
    """Open the table of fetched articles with their send count and first send time."""
    schema = f"{_FETCH_SCHEMA}, n_matches BIGINT, first_sent_at TIMESTAMP"
    return StreamTable(spark, location, schema, key=["response_id", "pos"])


def start_delivery_match(
    spark: SparkSession,
    topic: str | Topic,
    responses_location: str,
    location: str,
    checkpoint: str,
    trigger: Trigger = TEN_SECOND_TRIGGER,
    within: timedelta = MINUTE,
    delivery_bytes: int = MAX_MICRO_BATCH_BYTES,
) -> StreamingQuery:
    """Incrementally update :func:`match_table`. Either stream may lag the other by any amount.

    A record matches an article if all six fields are equal and it was sent ``within`` the given
    time after the fetch. Both sides are stored as fingerprints in the checkpoint folder. Each
    fingerprint in a micro-batch is matched against only the time range it can affect.
    """
    table = match_table(spark, location)
    require_matching_checkpoint(table, checkpoint)
    history_table = StreamTable(
        spark, f"{checkpoint}/events", _EVENT_SCHEMA, _EVENT_KEY
    )
    window_micros = to_micros(within)
    is_affected = expr(
        f"at BETWEEN low - {window_micros} AND IF(seq IS NULL, high, high + {window_micros})"
    )

    def match_batch(batch: MicroBatch) -> None:
        history_df = history_table.log_before(batch.number)
        in_range_df = history_df.where(
            col("at").between(batch.low - window_micros, batch.high + window_micros)
        )
        affected_df = batch.reach(["content"])(in_range_df).where(is_affected)
        incoming_df = deduplicate_hot_keys(batch.rows, _EVENT_KEY, batch.n_rows)
        events_df = incoming_df.unionByName(
            history_table.resolve(affected_df.drop("low", "high"))
        )
        table.write(_count_sends(events_df, window_micros), batch.number)
        history_table.write(batch.rows, batch.number)

    content_hash = fingerprint(*MESSAGE_COLUMNS).alias("content")
    responses_df = stream_folder(
        spark, responses_location, RESPONSE_SCHEMA, delivery_bytes
    )
    articles_df = flatten_articles(explode_articles(responses_df))
    fetches_df = articles_df.select(
        content_hash, unix_micros("fetched_at").alias("at"), *_FETCH_COLUMNS
    )
    messages_df = read_message_stream(spark, topic, delivery_bytes)
    sends_df = messages_df.select(
        content_hash, unix_micros("sent_at").alias("at"), "seq"
    )
    combined_df = fetches_df.unionByName(sends_df, allowMissingColumns=True)
    return start_micro_batches(
        combined_df, match_batch, checkpoint, trigger, span="at", needs_all_files=True
    )


def _count_sends(events_df: DataFrame, window_micros: int) -> DataFrame:
    """Count each article's sends without a range join, which would be quadratic for hot keys.

    Each article adds markers for the start and end of its match window to a per-fingerprint
    timeline. Its match count is the difference between the running send counts at those markers.
    A duplicate response only repeats the same markers, so it does not affect the result.
    """
    event_time, marker = col("at"), col("mark")
    marker_types = when(isnull("seq"), lit([_OPENS, _CLOSES])).otherwise(lit([_SEND]))
    markers_df = events_df.withColumn("mark", explode(marker_types)).withColumn(
        "at", when(marker == _CLOSES, event_time + window_micros).otherwise(event_time)
    )
    timeline = OrderedGroups.of(
        markers_df, ["content"], ["at", "mark", *_EVENT_KEY]
    ).scan(
        n_sent=running_sum((marker == _SEND).cast("int")),
        next_send=next_non_null(when(marker == _SEND, event_time)),
    )
    first_match_time = when(
        (marker == _OPENS) & (col("next_send") <= event_time + window_micros),
        col("next_send"),
    )
    return (
        timeline.rows.where(marker != _SEND)
        .groupBy(*_FETCH_COLUMNS)
        .agg(
            (F.max("n_sent") - F.min("n_sent")).alias("n_matches"),
            timestamp_micros(F.min(first_match_time)).alias("first_sent_at"),
        )
    )
