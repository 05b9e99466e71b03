"""Validation and deduplication rules that the consumer applies to each batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lpad,
    min_by,
    struct,
    when,
)

from headwire.functions.times import epoch_time, mail_time
from headwire.operators.messages import decode_messages
from headwire.schemas import ARTICLE_COLUMNS

# Duplicates are dropped within each batch, regardless of category.
BATCH_DEDUP_KEYS = ("batch_id", "url")

_ID_LENGTH = 20


class InvalidRecordError(ValueError):
    """Raised in strict mode when a record cannot be stored in the article table."""


def is_storable() -> Column:
    """Return whether a decoded record has a valid primary key for the article table; never null."""
    return expr("publishedat IS NOT NULL AND category IS NOT NULL AND category != ''")


def with_reject_reason(messages: DataFrame) -> DataFrame:
    """Add ``reason``: why a decoded record cannot be stored, or null if it is valid."""
    reason = (
        when(col("corrupt"), "corrupt")
        .when(isnull("category") | (col("category") == ""), "no_category")
        .when(isnull("published_raw"), "no_time")
        .when(isnull("publishedat"), "bad_time")
    )
    return messages.withColumn("reason", reason)


def validate_records(records: DataFrame) -> DataFrame:
    """Decode topic records and add their ``reason``. Only invalid ones keep their raw ``value``."""
    validated = with_reject_reason(decode_messages(records)).drop("corrupt")
    return validated.withColumn("value", when(isnotnull("reason"), col("value")))


def split_invalid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(valid, invalid)`` by whether they have a reject ``reason``."""
    return validated.where("reason IS NULL").drop("reason"), validated.where(
        "reason IS NOT NULL"
    )


def raise_if_invalid(invalid: DataFrame) -> None:
    """Raise :class:`InvalidRecordError` if there is an invalid record."""
    record = invalid.select("seq", "reason").first()
    if record:
        raise InvalidRecordError(
            f"Record {record.seq} cannot be stored: {record.reason}."
        )


def assign_ids(records: DataFrame) -> DataFrame:
    """Add ``new_id``, the record's topic position as a string zero-padded to sort numerically.

    The id is unique per record, so articles never overwrite each other, and stable across replays,
    so batch writes are idempotent.
    """
    return records.withColumn(
        "new_id", lpad(col("seq").cast("string"), _ID_LENGTH, "0")
    )


def deduplicate_batch(
    messages: DataFrame, keys: Sequence[str] = BATCH_DEDUP_KEYS
) -> DataFrame:
    """Keep the earliest record per key, and add the key's record count as ``n_copies``.

    Null URLs are treated as equal. With map-side partial aggregation, even a heavily skewed URL
    shuffles only one row per task and batch.
    """
    record = struct(*(column for column in messages.columns if column not in keys))
    return (
        messages.groupBy(*keys)
        .agg(min_by(record, "seq").alias("earliest"), count("*").alias("n_copies"))
        .select(*keys, "earliest.*", "n_copies")
    )


def select_stored_columns(messages: DataFrame) -> DataFrame:
    """Select the topic position ``seq``, followed by the seven article table columns."""
    return messages.select("seq", *ARTICLE_COLUMNS)


def prepare_records(
    records: DataFrame, keys: Sequence[str] = BATCH_DEDUP_KEYS
) -> DataFrame:
    """Decode, validate and deduplicate topic records, then assign their ids.

    Deduplication runs before invalid records are rejected, so a later duplicate never replaces a
    rejected record.
    """
    projected = records.select("seq", "batch_id", "partition_no", "value")
    return assign_ids(deduplicate_batch(validate_records(projected), keys))


def repair_timestamps(messages: DataFrame) -> DataFrame:
    """Return records rejected only for a bad timestamp, reparsed with fallback formats.

    ``time_form`` is ``mail`` or ``epoch`` if ``publishedat`` was parsed, and ``unknown`` otherwise.
    """
    mail_ts = mail_time("published_raw")
    epoch_ts = epoch_time("published_raw")
    time_format = (
        when(mail_ts.isNotNull(), "mail")
        .when(epoch_ts.isNotNull(), "epoch")
        .otherwise("unknown")
    )
    return messages.where(
        "category != '' AND published_raw IS NOT NULL AND publishedat IS NULL"
    ).withColumns(
        {"time_form": time_format, "publishedat": coalesce(mail_ts, epoch_ts)}
    )
