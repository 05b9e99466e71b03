"""Streaming URL sessionization and per-category inactivity detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from headwire.functions.times import timestamp_literal, to_micros
from headwire.operators.sessions import (
    merge_active_periods,
    aggregate_time_slots,
    merge_sessions,
    build_partial_sessions,
    find_inactivity_gaps,
)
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
from headwire.workspace import materialize_with_metrics

SESSION_GAP = timedelta(minutes=30)
INACTIVITY_GAP = timedelta(minutes=15)


def url_session_table(spark: SparkSession, location: str) -> StreamTable:
    """Open the table of sessions per URL, including ongoing sessions."""
    schema = (
        "url STRING, first_sent_at TIMESTAMP, last_sent_at TIMESTAMP, n_messages BIGINT, "
        "categories ARRAY<STRING>"
    )
    return StreamTable(spark, location, schema, key=["first_sent_at", "url"])


def start_url_sessions(
    spark: SparkSession,
    topic: str | Topic,
    location: str,
    checkpoint: str,
    trigger: Trigger = TEN_SECOND_TRIGGER,
    gap: timedelta = SESSION_GAP,
    delivery_bytes: int = MAX_MICRO_BATCH_BYTES,
) -> StreamingQuery:
    """Incrementally update :func:`url_session_table`. A late record may extend or merge sessions.

    Spark's ``session_window`` either drops late records or emits every session on each trigger.
    Instead, each micro-batch is merged with only the stored sessions it can affect.
    """
    table = url_session_table(spark, location)
    require_matching_checkpoint(table, checkpoint)

    def update_sessions(batch: MicroBatch) -> None:
        # A session's end time never decreases, so these filters cannot expose a stale version.
        is_in_range = col("last_sent_at") >= timestamp_literal(
            batch.low - to_micros(gap)
        )
        recent_df = batch.reach(["url"])(
            table.log_before(batch.number).where(is_in_range)
        )
        affected_df = recent_df.where(
            unix_micros("last_sent_at") >= col("low") - to_micros(gap)
        )
        existing_df = table.resolve(affected_df.drop("low", "high"))
        updated_df = merge_sessions(
            build_partial_sessions(batch.rows, gap).unionByName(existing_df), gap
        )
        table.replace(existing_df, updated_df, batch.number)

    messages_df = read_message_stream(spark, topic, delivery_bytes)
    records_df = messages_df.where("url != ''").select("url", "category", "sent_at")
    return start_micro_batches(
        records_df, update_sessions, checkpoint, trigger, unix_micros("sent_at")
    )


class _InactivityTable(StreamTable):
    """Stores each active period with the gap that follows it, and exposes only the long gaps."""

    def current(self) -> DataFrame:
        return find_inactivity_gaps(super().current())


def silence_table(spark: SparkSession, location: str) -> StreamTable:
    """Open the table of inactivity alerts. An alert with a null ``resumed_at`` is ongoing."""
    schema = (
        "category STRING, first_sent_at TIMESTAMP, last_sent_at TIMESTAMP, resumed_at TIMESTAMP, "
        "silent_seconds BIGINT"
    )
    return _InactivityTable(spark, location, schema, key=["resumed_at", "category"])


def start_category_silences(
    spark: SparkSession,
    topic: str | Topic,
    location: str,
    checkpoint: str,
    trigger: Trigger = TEN_SECOND_TRIGGER,
    gap: timedelta = INACTIVITY_GAP,
    delivery_bytes: int = MAX_MICRO_BATCH_BYTES,
) -> StreamingQuery:
    """Incrementally update :func:`silence_table`.

    A late record splits or cancels the alert it falls in. Each micro-batch recomputes every
    category's last gap, plus any gaps that ended after its earliest record for that category.
    Records without a category raise no alert, but still advance the stream's maximum event time.
    """
    table = silence_table(spark, location)
    require_matching_checkpoint(table, checkpoint)

    def update_active_periods(batch: MicroBatch) -> None:
        log_df = table.log_before(batch.number)
        resumed_at = col("resumed_at")
        recent_df = batch.reach(["category"])(
            log_df.where(resumed_at >= timestamp_literal(batch.low))
        )
        affected_df = recent_df.where(unix_micros(resumed_at) >= col("low")).drop(
            "low", "high"
        )
        existing_df, metrics = materialize_with_metrics(
            table.resolve(affected_df.unionByName(log_df.where(resumed_at.isNull()))),
            end=greatest(F.max(unix_micros("last_sent_at")), lit(batch.high)),
        )
        slots_df = aggregate_time_slots(batch.rows, "category", gap).drop("slot")
        updated_df = merge_active_periods(
            slots_df.union(existing_df.select(slots_df.columns)),
            gap,
            timestamp_literal(metrics["end"]),
        )
        table.replace(existing_df, updated_df, batch.number)

    messages_df = read_message_stream(spark, topic, delivery_bytes)
    records_df = messages_df.select("category", "sent_at").fillna({"category": ""})
    return start_micro_batches(
        records_df, update_active_periods, checkpoint, trigger, unix_micros("sent_at")
    )
