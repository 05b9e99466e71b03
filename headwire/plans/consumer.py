"""Plans for ingesting topic records into the article table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from headwire.jobs import serve
from headwire.jobs.consume import Consumer, load_backlog
from headwire.jobs.quarantine import quarantine_invalid, recover_timestamps
from headwire.operators import ingest, messages
from headwire.schemas import MESSAGE_COLUMNS
from headwire.sources.article_table import ArticleTable
from headwire.sources.dataset import read_table, table_glob
from headwire.streaming.consumer import open_feed_snapshots, start_feed, start_ingest
from headwire.streaming.drill import run_recovery_drill
from headwire.streaming.replay import in_deliveries, replay
from headwire.streaming.runtime import AVAILABLE_NOW_TRIGGER
from headwire.workspace import new_scratch_path


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw topic messages into columns for inspection.

    Returns one row per record. Malformed records are kept, with null fields and ``corrupt`` set.
    """
    decoded = messages.decode_messages(_records(spark, data_dir))
    return decoded.select("seq", *MESSAGE_COLUMNS, "publishedat", "corrupt")


def dedup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the consumer's deduplicated records without writing them.

    Returns one row per batch and URL, with the ID it would be stored under and any rejection
    ``reason``.
    """
    deduped = ingest.prepare_records(_records(spark, data_dir))
    return deduped.select(
        "seq", "batch_id", "new_id", "category", "publishedat", "url", "reason"
    )


def invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return records that lack a category or a valid timestamp.

    Either problem would fail a write to the article table. Records are not deduplicated first, so
    the result reflects how much traffic is affected. ``reason`` gives the cause.
    """
    invalid = quarantine_invalid(
        _records(spark, data_dir), new_scratch_path(spark, "validation")
    )
    return invalid.select(
        "seq", "batch_id", "reason", "category", "published_raw", "url"
    )


def repair_rejected_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse records that were rejected only for their timestamp format.

    ``time_form`` indicates whether the value was an email date, epoch seconds or still unparseable.
    """
    retried = recover_timestamps(
        _records(spark, data_dir), new_scratch_path(spark, "repair")
    )
    return retried.select(
        "seq", "category", "url", "published_raw", "time_form", "publishedat"
    )


def backlog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic's entire retained backlog in a single batch.

    Deduplication covers the whole batch, so the new table contains each URL at most once.
    """
    consumer = Consumer(spark, f"{new_scratch_path(spark, 'backlog')}/articles")
    load_backlog(_records(spark, data_dir), consumer)
    return ingest.select_stored_columns(consumer.articles.current())


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming consumer over the recorded topic and return the article table.

    Deduplication is per batch, so a URL is stored once for each batch that contains it.
    """
    work_dir = new_scratch_path(spark, "ingest")
    topic = table_glob(data_dir, "topic_records")
    table = f"{work_dir}/articles"
    start_ingest(
        spark, topic, table, f"{work_dir}/checkpoint", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return ingest.select_stored_columns(ArticleTable(spark, table).current())


def stream_resume(
    spark: SparkSession, data_dir: str, n_deliveries: int = 3
) -> DataFrame:
    """Exercise consumer recovery from a simulated crash and checkpoint loss.

    Returns one row per deduplicated record, marked ``stored`` or ``rejected``. The result is
    identical to that of an uninterrupted run.
    """
    deliveries = in_deliveries(_records(spark, data_dir), "batch_id", n_deliveries)
    consumer = run_recovery_drill(spark, deliveries, new_scratch_path(spark, "drill"))
    stored = consumer.articles.current().withColumn("outcome", lit("stored"))
    rejected = consumer.rejects.current().withColumn("outcome", lit("rejected"))
    columns = ["seq", "batch_id", "outcome", "category", "publishedat", "url"]
    return stored.select(*columns).unionByName(rejected.select(*columns))


def stream_feed(spark: SparkSession, data_dir: str, n_deliveries: int = 3) -> DataFrame:
    """Refresh the latest feed after every delivery, and return the final snapshot.

    A dashboard can then read a few hundred rows instead of the article table.
    """
    work_dir = new_scratch_path(spark, "feed")
    topic = f"{work_dir}/topic"
    feed = f"{work_dir}/feed"
    consumer = Consumer(spark, f"{work_dir}/articles")
    replay(
        {topic: in_deliveries(_records(spark, data_dir), "batch_id", n_deliveries)},
        lambda: start_feed(
            spark,
            topic,
            consumer,
            feed,
            f"{work_dir}/checkpoint",
            AVAILABLE_NOW_TRIGGER,
        ),
    )
    return open_feed_snapshots(spark, feed).current()


def responses_to_cards(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 3, 18, tzinfo=UTC),
) -> DataFrame:
    """Build feed cards from recorded responses via the producer, topic, consumer and article table.

    This exercises the pipeline end to end. Returns each category's latest feed, with article ages
    computed relative to ``as_of``.
    """
    work_dir = new_scratch_path(spark, "end-to-end")
    responses = read_table(spark, data_dir, "api_responses")
    return serve.run_feed_pipeline(
        responses, f"{work_dir}/topic", f"{work_dir}/articles", as_of
    )
