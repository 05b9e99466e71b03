"""Audit plans for API polling and topic records."""

from pyspark.sql import DataFrame, SparkSession

from headwire.analytics import lag, polling, topic
from headwire.sources.dataset import read_table


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count error, malformed, empty and successful responses per day and request.

    A rising ``failure_rate`` suggests an API problem or an exhausted quota.
    """
    return polling.poll_health(read_table(spark, data_dir, "api_responses"))


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which all of a producer's requests failed.

    An outage is at least two consecutive failures. ``recovered_at`` is null if the run never
    recovered.
    """
    return polling.find_poll_outages(read_table(spark, data_dir, "api_responses"))


def poll_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much new content each request returned, to help tune the polling interval.

    For each page, reports the URLs added and removed since the previous page and those seen for the
    first time in the run.
    """
    return polling.compute_poll_novelty(read_table(spark, data_dir, "api_responses"))


def headline_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when articles entered, peaked in and left the API's top headlines.

    Returns one row per continuous interval. Failed and empty responses do not end an interval.
    """
    return polling.compute_headline_intervals(
        read_table(spark, data_dir, "api_responses")
    )


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each consumer batch by outcome.

    The duplicate, rejected and stored counts sum to the number of records received.
    """
    return topic.batch_counts(read_table(spark, data_dir, "topic_records"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset gaps in each partition.

    The consumer is configured to continue on data loss, so missing records are only visible here.
    """
    return topic.offset_gaps(read_table(spark, data_dir, "topic_records"))


def cross_listing_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the category listings lost to per-batch URL deduplication.

    Returns one row per pair of dropped and retained categories. ``n_never_stored`` counts the URLs
    that no other batch stored under the dropped category.
    """
    return topic.cross_listing_losses(read_table(spark, data_dir, "topic_records"))


def message_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect message schema drift that decoding would silently ignore.

    Returns one row per day, top-level key and JSON type, marked ``expected`` if in the schema.
    """
    return topic.detect_schema_drift(read_table(spark, data_dir, "topic_records"))


def pickup_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay between an article's publication and its first message on the topic.

    Returns exact percentiles per category, in seconds. ``n_future`` counts articles dated after
    their first message.
    """
    return topic.pickup_delay(read_table(spark, data_dir, "topic_records"))


def headline_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the revision history of titles and descriptions from repeated polls.

    Returns one row per URL and consecutive run of identical text, valid until the next revision.
    """
    return topic.build_headline_history(read_table(spark, data_dir, "topic_records"))


def empty_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the categories for which a poll returned no articles.

    ``reason`` distinguishes between missing, failed and empty responses.
    """
    requests = read_table(spark, data_dir, "poll_requests")
    return polling.empty_polls(requests, read_table(spark, data_dir, "api_responses"))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each article's fetched, sent and stored counts to locate data loss.

    ``status`` identifies the first stage where the article is missing.
    """
    return topic.delivery_reconciliation(
        read_table(spark, data_dir, "api_responses"),
        read_table(spark, data_dir, "topic_records"),
        read_table(spark, data_dir, "stored_articles"),
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag per partition after each batch.

    ``max_lag_seconds`` is the longest wait of any record in the batch, and ``lag_records`` is the
    number of records still pending when the batch finished.
    """
    records = read_table(spark, data_dir, "topic_records")
    return lag.consumer_lag(records, read_table(spark, data_dir, "topic_receipts"))
