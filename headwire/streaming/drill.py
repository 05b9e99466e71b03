"""Recovery drill that tests the consumer on real records against a crash and checkpoint loss."""

from collections.abc import Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from headwire.jobs.consume import Consumer, Receipt
from headwire.sources.folders import append
from headwire.streaming.consumer import start_ingest
from headwire.streaming.runtime import AVAILABLE_NOW_TRIGGER


class PlannedCrash(RuntimeError):
    """Raised by the recovery drill to simulate a crash."""


def _crash(_receipt: Receipt) -> None:
    raise PlannedCrash(
        "The recovery drill stops the consumer between a write and its commit."
    )


def _ingest_until_crash(
    spark: SparkSession, topic: str, table: str, checkpoint: str
) -> bool:
    """Inject a failure right after the next write. Return False if there was nothing to write."""
    try:
        start_ingest(
            spark, topic, table, checkpoint, AVAILABLE_NOW_TRIGGER, _crash
        ).awaitTermination()
    except StreamingQueryException as exc:
        if PlannedCrash.__name__ not in str(exc):
            raise
        return True
    return False


def run_recovery_drill(
    spark: SparkSession, batches: Sequence[DataFrame], folder: str
) -> Consumer:
    """Ingest ``batches`` into a new table under ``folder``, simulating two failures.

    The second batch fails after it is written but before its offsets are committed, and is
    reprocessed on restart. Finally, the whole topic is replayed from an empty checkpoint.
    Return the last consumer, whose tables should equal those of an uninterrupted run.
    """
    topic, table, checkpoint = (
        f"{folder}/{name}" for name in ("topic", "articles", "checkpoint")
    )
    has_crashed = False
    for index, batch_df in enumerate(batches):
        append(batch_df, topic)
        if index > 0 and not has_crashed:
            has_crashed = _ingest_until_crash(spark, topic, table, checkpoint)
        start_ingest(
            spark, topic, table, checkpoint, AVAILABLE_NOW_TRIGGER
        ).awaitTermination()

    consumer = Consumer(spark, table)
    empty_checkpoint = f"{folder}/empty_checkpoint"
    start_ingest(
        spark, topic, consumer, empty_checkpoint, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return consumer
