"""Rate-limit headlines that the producer sends repeatedly."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from headwire.functions.times import to_micros
from headwire.operators.throttle import throttle
from headwire.sources.folders import MAX_MICRO_BATCH_BYTES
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

RESEND_INTERVAL = timedelta(minutes=30)

_THROTTLE_KEY = ("category", "url")
_SEND_SCHEMA = "seq BIGINT, category STRING, url STRING, sent_at TIMESTAMP"


def passed_table(spark: SparkSession, location: str) -> StreamTable:
    """Open the table of emitted records, each with the number of resends suppressed after it."""
    return StreamTable(spark, location, f"{_SEND_SCHEMA}, n_held BIGINT", key=["seq"])


def start_resend_throttle(
    spark: SparkSession,
    topic: str | Topic,
    location: str,
    checkpoint: str,
    trigger: Trigger = TEN_SECOND_TRIGGER,
    interval: timedelta = RESEND_INTERVAL,
    delivery_bytes: int = MAX_MICRO_BATCH_BYTES,
) -> StreamingQuery:
    """Emit each article at most once per ``interval``, based on send time.

    A late record can invalidate every later throttling decision for its article, so the send
    history is stored in the checkpoint folder. Each article in a micro-batch is recomputed from
    one interval before its earliest record in that micro-batch, seeded with the emitted record
    whose interval was active at that time.
    """
    output_table = passed_table(spark, location)
    require_matching_checkpoint(output_table, checkpoint)
    history_table = StreamTable(spark, f"{checkpoint}/sends", _SEND_SCHEMA, key=["seq"])

    def throttle_batch(batch: MicroBatch) -> None:
        join_key_bounds = batch.reach(_THROTTLE_KEY)

        def is_within_lookback(n_intervals: int, low: Column) -> Column:
            return col("sent_at") > timestamp_micros(
                low - n_intervals * to_micros(interval)
            )

        def read_recent(table: StreamTable, n_intervals: int) -> DataFrame:
            is_in_range = is_within_lookback(n_intervals, lit(batch.low))
            log_df = table.log_before(batch.number).where(is_in_range)
            return table.resolve(
                join_key_bounds(log_df).where(
                    is_within_lookback(n_intervals, col("low"))
                )
            )

        is_affected = is_within_lookback(1, col("low"))
        existing_df = read_recent(output_table, 2)
        seed_df = existing_df.where(~is_affected).drop("n_held")
        candidates_df = (
            join_key_bounds(batch.rows)
            .unionByName(read_recent(history_table, 1))
            .unionByName(seed_df)
        )
        updated_df = throttle(candidates_df, (*_THROTTLE_KEY, "low"), interval)
        output_table.replace(
            existing_df.where(is_affected).drop("high"),
            updated_df.where(is_affected),
            batch.number,
        )
        history_table.write(batch.rows, batch.number)

    messages_df = read_message_stream(spark, topic, delivery_bytes).select(
        "seq", *_THROTTLE_KEY, "sent_at"
    )
    records_df = messages_df.where("category != '' AND url IS NOT NULL")
    return start_micro_batches(
        records_df, throttle_batch, checkpoint, trigger, unix_micros("sent_at")
    )
