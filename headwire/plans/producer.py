"""Producer plans that fetch API responses and publish their articles to the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from headwire.analytics.polling import get_expected_requests
from headwire.jobs import produce
from headwire.operators import messages, responses
from headwire.schemas import MESSAGE_COLUMNS, RESPONSE_LINK_SCHEMA
from headwire.sources.dataset import read_table
from headwire.sources.service import make_replay_service
from headwire.sources.topics import FolderTopic
from headwire.streaming.producer import start_publishing
from headwire.streaming.replay import in_deliveries, replay
from headwire.streaming.runtime import AVAILABLE_NOW_TRIGGER
from headwire.workspace import new_scratch_path

_MESSAGE_OUTPUT_COLUMNS = ("response_id", "pos", *MESSAGE_COLUMNS)


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def fetch_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the poller against recorded responses, without network access.

    Each poll issues all requests for its countries. Returns one row per request with its failure
    status and article count; a request with no response counts as failed.
    """
    responses_df = _read_responses(spark, data_dir)
    requests_df = get_expected_requests(
        read_table(spark, data_dir, "poll_requests"), responses_df
    )
    response_table = produce.open_response_table(
        spark, new_scratch_path(spark, "responses")
    )
    produce.fetch_responses(
        requests_df, make_replay_service(responses_df), response_table
    )
    return responses.parse_bodies(response_table.read(), RESPONSE_LINK_SCHEMA).select(
        "poll_id", "request_no", "category", "country", "failed", "n_articles"
    )


def flatten_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the articles that the producer would send, without publishing them.

    Returns one row per response and article position.
    """
    return responses.extract_articles(_read_responses(spark, data_dir)).select(
        *_MESSAGE_OUTPUT_COLUMNS
    )


def produce_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the articles from all landed responses to a new topic.

    The topic is read back and decoded, so the result matches what a consumer would receive.
    """
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    produce.publish_messages(_read_responses(spark, data_dir), topic)
    return messages.decode_messages(topic.read()).select(*_MESSAGE_OUTPUT_COLUMNS)


def stream_publish(
    spark: SparkSession, data_dir: str, n_deliveries: int = 3
) -> DataFrame:
    """Run the streaming producer, restarting it between input batches.

    The resulting topic matches :func:`produce_messages`, with no lost or duplicated messages.
    """
    topic = _publish_in_batches(_read_responses(spark, data_dir), n_deliveries)
    return messages.decode_messages(topic.read()).select(*_MESSAGE_OUTPUT_COLUMNS)


def publish_past_failed_sends(
    spark: SparkSession, data_dir: str, max_bytes: int = 450, n_deliveries: int = 3
) -> DataFrame:
    """Run the streaming producer against a topic that rejects messages over ``max_bytes``.

    Returns one row per message, marked ``sent`` or ``refused``. Rejected messages are stored in
    full in a dead-letter table and do not block other messages.
    """
    size_limit = produce.SizeLimit(new_scratch_path(spark, "failed-sends"), max_bytes)
    topic = _publish_in_batches(
        _read_responses(spark, data_dir), n_deliveries, size_limit
    )
    failed_sends_table = produce.open_failed_sends(spark, size_limit.failed_location)
    dfs_by_outcome = {"sent": topic.read(), "refused": failed_sends_table.current()}
    sent_df, refused_df = (
        df.select("response_id", "pos", lit(outcome).alias("outcome"), "value")
        for outcome, df in dfs_by_outcome.items()
    )
    n_bytes = length("value").cast("bigint").alias("n_bytes")
    decoded_df = messages.decode_messages(sent_df.unionByName(refused_df))
    return decoded_df.select("response_id", "pos", "outcome", n_bytes, *MESSAGE_COLUMNS)


def _publish_in_batches(
    responses_df: DataFrame,
    n_deliveries: int,
    size_limit: produce.SizeLimit | None = None,
) -> FolderTopic:
    spark = responses_df.sparkSession
    scratch_dir = new_scratch_path(spark, "publish")
    responses_path = f"{scratch_dir}/responses"
    topic = FolderTopic(spark, f"{scratch_dir}/topic")
    replay(
        {responses_path: in_deliveries(responses_df, "response_id", n_deliveries)},
        lambda: start_publishing(
            spark,
            responses_path,
            topic,
            f"{scratch_dir}/checkpoint",
            AVAILABLE_NOW_TRIGGER,
            size_limit,
        ),
    )
    return topic
