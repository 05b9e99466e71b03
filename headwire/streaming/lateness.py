"""Measure how many articles a publish-time watermark would drop, without dropping any."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from headwire.functions.times import DAY, to_micros, micros_between
from headwire.operators.ordered import OrderedGroups, max_before
from headwire.operators.skew import dimension_join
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
    with_batch_id,
)
from headwire.workspace import materialize_with_count


def late_arrival_table(spark: SparkSession, location: str) -> StreamTable:
    """Open the table of late arrivals per batch, relative to earlier batches' max publish time."""
    schema = (
        "batch_id BIGINT, n_timed BIGINT, newest_before TIMESTAMP, n_late BIGINT, "
        "oldest_late TIMESTAMP, newest TIMESTAMP"
    )
    return StreamTable(spark, location, schema, key=["batch_id"])


def start_late_arrivals(
    spark: SparkSession,
    topic: str | Topic,
    location: str,
    checkpoint: str,
    trigger: Trigger = TEN_SECOND_TRIGGER,
    allowance: timedelta = DAY,
    delivery_bytes: int = MAX_MICRO_BATCH_BYTES,
) -> StreamingQuery:
    """Incrementally update :func:`late_arrival_table`.

    New records for an earlier batch can advance the watermark of all later batches, so counts per
    batch and publish time are stored in the checkpoint folder. Each micro-batch recomputes the
    report from its lowest ``batch_id`` onward. If the topic is in batch order, this covers only
    the batches in that micro-batch.
    """
    report_table = late_arrival_table(spark, location)
    require_matching_checkpoint(report_table, checkpoint)
    counts_table = StreamTable(
        spark,
        f"{checkpoint}/publish_times",
        "batch_id BIGINT, publishedat TIMESTAMP, count BIGINT",
        key=["batch_id", "publishedat", "delivery"],
    )

    def update_report(batch: MicroBatch) -> None:
        min_batch_id = batch.number if batch.low is None else batch.low
        batch_df = with_batch_id(batch.rows, batch.number)
        counts_table.write(
            batch_df.groupBy("batch_id", "publishedat").count(), batch.number
        )
        counts_df = counts_table.resolve(
            counts_table.log().where(col("batch_id") >= min_batch_id)
        )
        prior_report_df = report_table.log_before(batch.number).where(
            col("batch_id") < min_batch_id
        )
        report_table.write(
            _build_lateness_report(counts_df, prior_report_df, allowance), batch.number
        )

    records_df = read_message_stream(spark, topic, delivery_bytes).select(
        "batch_id", "publishedat"
    )
    return start_micro_batches(
        records_df, update_report, checkpoint, trigger, span="batch_id"
    )


def _build_lateness_report(
    counts_df: DataFrame, prior_report_df: DataFrame, allowance: timedelta
) -> DataFrame:
    """Build report rows for the batches in ``counts_df``, given the report for all earlier ones."""
    max_times_df = counts_df.groupBy("batch_id").agg(
        F.max("publishedat").alias("newest")
    )
    prior_max_df = prior_report_df.agg(
        F.max("batch_id").alias("batch_id"), F.max("newest").alias("newest")
    )
    batches_df, n_batches = materialize_with_count(
        max_times_df.unionByName(prior_max_df)
    )
    ordered_batches = OrderedGroups.of_stored(batches_df, [], ["batch_id"], n_batches)
    running_max_df = ordered_batches.scan(newest_before=max_before("newest")).rows

    n_records = col("count")
    published_at = col("publishedat")
    is_late = micros_between(published_at, "newest_before") > to_micros(allowance)
    return (
        dimension_join(counts_df, running_max_df, ["batch_id"], n_entries=n_batches)
        .groupBy("batch_id", "newest", "newest_before")
        .agg(
            F.sum(when(published_at.isNotNull(), n_records).otherwise(0)).alias(
                "n_timed"
            ),
            F.sum(when(is_late, n_records).otherwise(0)).alias("n_late"),
            F.min(when(is_late, published_at)).alias("oldest_late"),
        )
    )
