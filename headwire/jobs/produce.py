"""Producer job: ingest raw API responses, then publish their articles to the topic."""

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count_if,
    current_timestamp,
    expr,
    get,
    lag,
    length,
    lit,
    percentile_approx,
    when,
)

from headwire.operators.messages import encode_messages
from headwire.operators.responses import flatten_articles, explode_articles
from headwire.operators.skew import deduplicate_hot_keys
from headwire.schemas import RESPONSE_SCHEMA
from headwire.sources.folders import SequencedFolder
from headwire.sources.keyed_table import KeyedTable
from headwire.sources.service import Service
from headwire.sources.topics import Topic
from headwire.workspace import materialize_with_metrics, observe_metrics

log = logging.getLogger(__name__)

# Just under the default message size limit of Kafka brokers and clients.
MAX_MESSAGE_BYTES = 1_000_000
_MIN_RESPONSES_PER_TASK = 2_000


class SizeLimit(NamedTuple):
    """Topic size limit. Messages over ``max_bytes`` are quarantined at ``failed_location``."""

    failed_location: str
    max_bytes: int = MAX_MESSAGE_BYTES


def open_failed_sends(spark: SparkSession, location: str) -> KeyedTable:
    """Open the dead-letter table, which holds each unsent message in full with its ``reason``."""
    schema = "response_id BIGINT, pos BIGINT, value BINARY, reason STRING"
    return KeyedTable(spark, location, schema, key=["response_id", "pos"])


def open_response_table(spark: SparkSession, location: str) -> SequencedFolder:
    """Open the raw response table at ``location``."""
    return SequencedFolder(spark, location, RESPONSE_SCHEMA, number="response_id")


def fetch_responses(
    requests: DataFrame,
    service: Service,
    response_table: SequencedFolder,
    run_id: int = 0,
) -> None:
    """Send each request once and append its response body or error to ``response_table``.

    ``requests`` must have ``poll_id`` in addition to the ``POLL_REQUEST_SCHEMA`` columns.
    """
    responses = service(requests).select(
        lit(run_id).cast("bigint").alias("run_id"),
        col("poll_id").cast("bigint"),
        "request_no",
        "category",
        "country",
        current_timestamp().alias("fetched_at"),
        "body",
        "error",
    )
    responses, metrics = observe_metrics(
        responses, n_answers=F.count("*"), n_errors=F.count("error")
    )
    response_table.append(responses)
    log.info("Landed %(n_answers)d answers, %(n_errors)d of them errors.", metrics.get)


def publish_messages(
    responses: DataFrame, topic: Topic, limit: SizeLimit | None = None
) -> None:
    """Publish one message per article, ordered by response and position within the page.

    There is no cursor, so a headline returned again by a later poll is republished. If ``limit`` is
    set, oversized messages are quarantined without blocking the rest. Bodies are read only once.
    """
    n_tasks = int(responses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_col = col("response_id")
    fractions = [n / n_tasks for n in range(1, n_tasks + 1)]
    n_rows, min_id, max_id, quantiles = responses.agg(
        F.count("*"),
        F.min(id_col),
        F.max(id_col),
        percentile_approx(id_col, fractions, 10 * n_tasks),
    ).first()
    if not n_rows:
        return
    id_range = range(min_id, max_id + 1)
    step = math.ceil(n_tasks * _MIN_RESPONSES_PER_TASK / n_rows)
    boundaries = sorted(set(quantiles[step - 1 : -1 : step]))

    projected = responses.select("response_id", "poll_id", "category", "body", "error")
    successful = deduplicate_hot_keys(projected, ["response_id"], n_rows).where(
        "error IS NULL"
    )
    # A single range shuffle both orders the responses and co-locates their duplicates.
    is_duplicate = (
        lag(id_col).over(Window.partitionBy("part").orderBy(id_col)).eqNullSafe(id_col)
    )
    ordered = (
        topic.unpublished(successful, id_range)
        .withColumn("part", _bisect_left(boundaries, id_col))
        .repartitionById(len(boundaries) + 1, "part")
        .withColumn("is_copy", is_duplicate)
        .where("NOT is_copy")
    )
    messages = encode_messages(flatten_articles(explode_articles(ordered)))
    topic.publish(
        _quarantine_oversized_messages(messages, limit) if limit else messages, id_range
    )


def _bisect_left(boundaries: Sequence[int], value: Column) -> Column:
    """Count the ascending ``boundaries`` that are less than ``value``, using binary search."""
    boundary_array = expr(
        f"array({', '.join(f'{boundary}L' for boundary in boundaries)})"
    )
    steps = lit([1 << bit for bit in reversed(range(len(boundaries).bit_length() + 1))])

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(boundary_array, count + step - 1) < value, count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)


def _quarantine_oversized_messages(messages: DataFrame, limit: SizeLimit) -> DataFrame:
    """Return messages within the limit. Oversized ones are saved first, so a crash loses none."""
    is_oversized = length("value") > limit.max_bytes
    messages, metrics = materialize_with_metrics(
        messages, n_refused=count_if(is_oversized)
    )
    if metrics["n_refused"]:
        oversized = messages.where(is_oversized).withColumn("reason", lit("too_large"))
        open_failed_sends(messages.sparkSession, limit.failed_location).upsert(
            oversized
        )
        log.warning(
            "Set aside %d messages over %d bytes.",
            metrics["n_refused"],
            limit.max_bytes,
        )
    return messages.where(~is_oversized)
