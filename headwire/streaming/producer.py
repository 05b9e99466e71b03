"""Streaming producer: one query lands the service's responses and another publishes them."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from headwire.jobs.produce import (
    SizeLimit,
    fetch_responses,
    publish_messages,
    open_response_table,
)
from headwire.schemas import RESPONSE_SCHEMA
from headwire.sources import paths
from headwire.sources.folders import (
    MAX_MICRO_BATCH_BYTES,
    require_batch_files_exist,
    stream_folder,
)
from headwire.sources.service import Service
from headwire.sources.topics import KafkaTopic, Topic, open_topic
from headwire.streaming.runtime import (
    TEN_SECOND_TRIGGER,
    Trigger,
    start,
    start_stateful,
)
from headwire.workspace import materialize

POLL_TRIGGER: Trigger = {"processingTime": "8 minutes"}


def start_polling(
    requests_df: DataFrame,
    service: Service,
    responses_location: str,
    checkpoint: str,
    trigger: Trigger = POLL_TRIGGER,
) -> StreamingQuery:
    """Poll the service indefinitely, sending all requests per trigger and landing the responses."""
    spark = requests_df.sparkSession
    paths.make_folder(spark, responses_location)
    response_table = open_response_table(spark, responses_location)
    run_id = time.time_ns() // 1_000_000

    def poll(_tick_df: DataFrame, poll_id: int) -> None:
        fetch_responses(
            requests_df.withColumn("poll_id", lit(poll_id)),
            service,
            response_table,
            run_id,
        )

    ticks_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return start(ticks_df, poll, checkpoint, trigger)


def start_publishing(
    spark: SparkSession,
    responses_location: str,
    topic: str | Topic,
    checkpoint: str,
    trigger: Trigger = TEN_SECOND_TRIGGER,
    limit: SizeLimit | None = None,
    delivery_bytes: int = MAX_MICRO_BATCH_BYTES,
) -> StreamingQuery:
    """Publish articles from responses as they land, deduplicating by response.

    A folder topic tracks the responses it contains, so neither a duplicate response nor a retried
    micro-batch duplicates a message. Kafka does not, so responses are deduplicated in streaming
    state and only a micro-batch that fails mid-send is resent. With a ``limit``, oversized
    messages are dead-lettered instead of failing the stream.
    """
    topic = open_topic(spark, topic)
    responses_df = stream_folder(
        spark, responses_location, RESPONSE_SCHEMA, delivery_bytes
    )
    is_kafka = isinstance(topic, KafkaTopic)

    def publish_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        require_batch_files_exist(spark, checkpoint, micro_batch_id)
        publish_messages(materialize(batch_df) if is_kafka else batch_df, topic, limit)

    if is_kafka:
        return start_stateful(
            responses_df.dropDuplicates(["response_id"]),
            publish_batch,
            checkpoint,
            trigger,
        )
    return start(responses_df, publish_batch, checkpoint, trigger)


def start_live_producer(
    requests_df: DataFrame,
    service: Service,
    topic: str | Topic,
    folder: str,
    poll_trigger: Trigger = POLL_TRIGGER,
    publish_trigger: Trigger = TEN_SECOND_TRIGGER,
    delivery_bytes: int = MAX_MICRO_BATCH_BYTES,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Poll the service indefinitely and publish each article to the topic.

    ``folder`` holds the responses, the failed sends and both checkpoints. Responses are stored
    before they are published, so a broker outage causes no data loss or repeated requests.
    """
    responses_location = f"{folder}/responses"
    polling_query = start_polling(
        requests_df, service, responses_location, f"{folder}/polling", poll_trigger
    )
    checkpoint = f"{folder}/publishing"
    limit = SizeLimit(f"{folder}/failed_sends")
    publishing_query = start_publishing(
        requests_df.sparkSession,
        responses_location,
        topic,
        checkpoint,
        publish_trigger,
        limit,
        delivery_bytes,
    )
    return polling_query, publishing_query
