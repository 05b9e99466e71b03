"""Streaming monitors run over the recorded topic. Stateful queries are restarted mid-replay."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size
from pyspark.sql.streaming import StreamingQuery

from headwire.sources.dataset import read_table, table_glob
from headwire.streaming import (
    counters,
    delivery_match,
    lateness,
    novelty,
    sessions,
    throttle,
)
from headwire.streaming.replay import in_deliveries, replay
from headwire.streaming.runtime import AVAILABLE_NOW_TRIGGER
from headwire.workspace import new_scratch_path

N_MICRO_BATCHES = 2


def _read_topic_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return in_deliveries(
        read_table(spark, data_dir, "topic_records"), "batch_id", N_MICRO_BATCHES
    )


def _backfill(
    spark: SparkSession, data_dir: str, start_job: Callable[..., StreamingQuery]
) -> str:
    """Replay the topic through a streaming job and return the path of its output table."""
    scratch_dir = new_scratch_path(spark, "monitor")
    topic_path = f"{scratch_dir}/topic"
    table_path = f"{scratch_dir}/table"
    replay(
        {topic_path: _read_topic_batches(spark, data_dir)},
        lambda: start_job(
            spark,
            topic_path,
            table_path,
            f"{scratch_dir}/checkpoint",
            AVAILABLE_NOW_TRIGGER,
        ),
    )
    return table_path


def stream_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit only the first record of each article per category, using state that never expires.

    Unlike the consumer's deduplication, this works across batches and preserves cross-listings.
    """
    table_path = _backfill(spark, data_dir, novelty.start_first_seen)
    return novelty.first_seen_table(spark, table_path).current()


def stream_unstored_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the topic to records that are not yet in the article table.

    ``status`` is ``new`` for an unknown URL, and ``changed`` if the publish time, title or
    description differs.
    """
    scratch_dir = new_scratch_path(spark, "monitor")
    topic_glob = table_glob(data_dir, "topic_records")
    table_path = f"{scratch_dir}/table"
    stored_df = read_table(spark, data_dir, "stored_articles")
    novelty.start_unstored(
        spark,
        topic_glob,
        stored_df,
        table_path,
        f"{scratch_dir}/checkpoint",
        AVAILABLE_NOW_TRIGGER,
    ).awaitTermination()
    return novelty.unstored_table(spark, table_path).current()


def stream_resend_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle resends by suppressing an article for 30 minutes after it is emitted.

    Returns one row per emitted record, with the number of subsequent resends suppressed.
    """
    table_path = _backfill(spark, data_dir, throttle.start_resend_throttle)
    return throttle.passed_table(spark, table_path).current()


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and distinct URLs per category and hour.

    Articles are bucketed by publish time, regardless of how late they arrive.
    """
    table_path = _backfill(spark, data_dir, counters.start_hourly_volume)
    return counters.hourly_volume_table(spark, table_path).current()


def stream_source_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor publishers for volume spikes and invalid messages.

    Counts use one-hour sliding windows with a 15-minute slide.
    """
    table_path = _backfill(spark, data_dir, counters.start_source_activity)
    return counters.source_activity_table(spark, table_path).current()


def stream_url_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize records by URL to measure how long articles keep being resent.

    A session stays open as long as the URL is resent within 30 minutes, by any producer in any
    category.
    """
    table_path = _backfill(spark, data_dir, sessions.start_url_sessions)
    sessions_df = sessions.url_session_table(spark, table_path).current()
    return sessions_df.withColumn(
        "n_categories", size("categories").cast("bigint")
    ).drop("categories")


def stream_category_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect inactivity gaps per category, an early sign of a stalled producer.

    Returns one row per gap longer than 15 minutes; ``resumed_at`` is null while the gap is ongoing.
    """
    table_path = _backfill(spark, data_dir, sessions.start_category_silences)
    return sessions.silence_table(spark, table_path).current()


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per batch, the late records that a one-day watermark on publish time would drop.

    A record is late if it is more than a day older than the latest record in any earlier batch.
    """
    table_path = _backfill(spark, data_dir, lateness.start_late_arrivals)
    return lateness.late_arrival_table(spark, table_path).current().drop("newest")


def stream_delivery_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every fetched article reached the topic within a minute.

    ``n_matches`` is 0 for a dropped send and greater than 1 for a retried send.
    """
    scratch_dir = new_scratch_path(spark, "monitor")
    responses_path = f"{scratch_dir}/responses"
    topic_path = f"{scratch_dir}/topic"
    table_path = f"{scratch_dir}/table"
    responses_df = read_table(spark, data_dir, "api_responses")
    response_batches = in_deliveries(responses_df, "response_id", N_MICRO_BATCHES)
    replay(
        {
            responses_path: response_batches,
            topic_path: _read_topic_batches(spark, data_dir),
        },
        lambda: delivery_match.start_delivery_match(
            spark,
            topic_path,
            responses_path,
            table_path,
            f"{scratch_dir}/checkpoint",
            AVAILABLE_NOW_TRIGGER,
        ),
    )
    return delivery_match.match_table(spark, table_path).current()
