"""Consumer lag metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    when,
    zeroifnull,
)

from headwire.functions.times import elapsed
from headwire.operators.ordered import OrderedGroups, next_non_null, running_sum
from headwire.workspace import materialize_with_metrics

_BATCH_PARTITION_KEYS = ["batch_id", "partition_no"]
_EVENT_ORDER = ["at", "is_end", "batch_id"]


def consumer_lag(records: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute the offset range and the lag in seconds and records for each batch and partition.

    A record's receive time is its earliest receipt. ``lag_records`` counts the partition's records
    that had been sent when the batch finished but were consumed in a later batch. Both lags are null
    when there are no receipts.
    """
    first_receipts = receipts.groupBy("seq").agg(
        F.min("received_at").alias("received_at")
    )
    reads, batch_id_range = materialize_with_metrics(
        records.join(first_receipts, "seq", "left")
        .groupBy(_BATCH_PARTITION_KEYS)
        .agg(
            F.min("offset_no").alias("first_offset"),
            F.max("offset_no").alias("last_offset"),
            count("*").alias("n_records"),
            F.max("received_at").alias("consumed_at"),
            F.max(elapsed("sent_at", "received_at")).alias("max_lag_seconds"),
        ),
        first=zeroifnull(F.min("batch_id")),
        last=zeroifnull(F.max("batch_id")),
    )
    read_ends = reads.selectExpr(
        *_BATCH_PARTITION_KEYS, "consumed_at AS at", "true AS is_end", "0L AS n"
    ).dropna()
    backlog = _count_pending_records(
        _count_sends_by_next_read_end(records, read_ends).unionByName(read_ends),
        **batch_id_range,
    )
    return reads.join(backlog, _BATCH_PARTITION_KEYS, "left")


def _count_sends_by_next_read_end(
    records: DataFrame, read_ends: DataFrame
) -> DataFrame:
    """Count records by batch, partition and the first read-end event at or after their send time."""
    sends = records.selectExpr(
        *_BATCH_PARTITION_KEYS, "sent_at AS at", "false AS is_end"
    )
    events = (
        sends.groupBy(sends.columns).agg(count("*").alias("n")).unionByName(read_ends)
    )
    timeline = OrderedGroups.of(events, ["partition_no"], _EVENT_ORDER)
    with_next_end = timeline.scan(
        due=next_non_null(when(col("is_end"), col("at")))
    ).rows
    return (
        with_next_end.where("NOT is_end AND due IS NOT NULL")
        .groupBy(*_BATCH_PARTITION_KEYS, col("due").alias("at"), "is_end")
        .agg(F.sum("n").alias("n"))
    )


def _count_pending_records(events: DataFrame, first: int, last: int) -> DataFrame:
    """For each read-end event, count earlier sends from later batches, without a range join.

    A higher batch id has a 1 at the most significant bit where it differs from a lower one. So for
    each bit and common prefix, one running sum counts the sends with a 1 for the read ends with a 0,
    and each pair is counted exactly once.
    """
    n_bits = (last - first + 1).bit_length()
    shifted = f"shiftright(batch_id - ({first}), bit)"
    events_by_bit = (
        events.withColumn("bit", explode(sequence(lit(0), lit(n_bits - 1))))
        .where(f"({shifted} & 1) = IF(is_end, 0, 1)")
        .withColumn("prefix", expr(f"shiftright({shifted}, 1)"))
    )
    groups = OrderedGroups.of(
        events_by_bit, ["partition_no", "bit", "prefix"], _EVENT_ORDER
    )
    partial_sums = groups.scan(n_sent=running_sum(col("n"))).rows.where("is_end")
    return partial_sums.groupBy(_BATCH_PARTITION_KEYS).agg(
        F.sum("n_sent").alias("lag_records")
    )
