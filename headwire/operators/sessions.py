"""Sessionization and inactivity gap detection for topic records.

Records are first pre-aggregated to one row per key and time slot, with slots as wide as the gap
threshold. A longer gap cannot fall within one slot, and the number of slots per key is bounded by
the time range regardless of record volume.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    collect_set,
    count,
    flatten,
    lead,
    lit,
    nullif,
    sort_array,
    when,
)

from headwire.functions.times import elapsed, to_micros, micros_between, period_number


def aggregate_time_slots(
    records: DataFrame, key: str, gap: timedelta, *aggs: Column
) -> DataFrame:
    """Compute the first and last ``sent_at``, plus any extra ``aggs``, per key and time slot."""
    return records.groupBy(period_number("sent_at", gap).alias("slot"), key).agg(
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
        *aggs
    )


def build_partial_sessions(records: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate each URL's records into partial sessions for :func:`merge_sessions`."""
    n_messages = count("*").alias("n_messages")
    categories = collect_set(nullif("category", lit(""))).alias("categories")
    return aggregate_time_slots(records, "url", gap, n_messages, categories).drop(
        "slot"
    )


def _merge_intervals(
    intervals: DataFrame, key: str, gap: timedelta, *aggs: Column
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(key).orderBy("first_sent_at")
    prev_end = F.max("last_sent_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start_flag = when(
        micros_between(prev_end, "first_sent_at") <= to_micros(gap), 0
    ).otherwise(1)
    first = F.min("first_sent_at")
    last = F.max("last_sent_at")
    return (
        intervals.withColumn("starts", start_flag)
        .withColumn("session_no", F.sum("starts").over(window))
        .groupBy(key, "session_no")
        .agg(first.alias("first_sent_at"), last.alias("last_sent_at"), *aggs)
        .drop("session_no")
    )


def merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each URL's sessions that overlap or are at most ``gap`` apart."""
    categories = sort_array(array_distinct(flatten(collect_set("categories"))))
    n_messages = F.sum("n_messages").alias("n_messages")
    return _merge_intervals(
        sessions, "url", gap, n_messages, categories.alias("categories")
    )


def merge_active_periods(
    intervals: DataFrame, gap: timedelta, end: Column
) -> DataFrame:
    """Merge each category's time slots or existing periods and measure the gap after each period.

    A gap lasts until ``resumed_at``, or until ``end`` if that is null. ``silent_seconds`` is set
    only when its duration exceeds ``gap``.
    """
    resumed = lead("first_sent_at").over(
        Window.partitionBy("category").orderBy("first_sent_at")
    )
    gap_end = coalesce("resumed_at", end)
    is_idle = micros_between("last_sent_at", gap_end) > to_micros(gap)
    periods = _merge_intervals(intervals, "category", gap).withColumn(
        "resumed_at", resumed
    )
    return periods.withColumn(
        "silent_seconds", when(is_idle, elapsed("last_sent_at", gap_end))
    )


def find_inactivity_gaps(periods: DataFrame) -> DataFrame:
    """Return the inactivity gaps from :func:`merge_active_periods` for non-empty category names."""
    return periods.where("category != '' AND silent_seconds IS NOT NULL").selectExpr(
        "category", "last_sent_at AS silent_from", "resumed_at", "silent_seconds"
    )
