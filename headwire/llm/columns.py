"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MIN_LONG = -(2**63)
_SLICES_PER_RANGE = 128
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Composite key that identifies a document even if ids are null or duplicated. Neither part is null.
ROW_KEY = ["id_key", "content_key"]


def row_key(*content_cols: str) -> list[Column]:
    """Build the ``ROW_KEY`` columns from ``doc_id`` and a hash of ``content_cols``."""
    return [
        coalesce(col("doc_id").cast("long"), lit(MIN_LONG)).alias("id_key"),
        xxhash64(*content_cols).alias("content_key"),
    ]


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, **new_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``new_cols``, replacing columns of the same name."""
    names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in new_cols
    ]
    computed = df.select(
        "row", *(value.alias(name) for name, value in new_cols.items())
    )
    return computed.select(*(col("row")[name].alias(name) for name in names), *new_cols)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def deterministic_uniform(*seeds: Column) -> Column:
    """Hash ``seeds`` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(2**53)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 8 MB, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")


def with_prefix_sum(
    df: DataFrame, group_col: str, order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` within each group.

    Rows are ordered by ``slice``, then ``order_by``. Each slice is summed independently and the
    slice totals are aggregated by range, so this scales to groups of any size.
    """
    slices = df.groupBy(group_col, "slice").agg(F.sum(value).alias("in_slice"))
    slices = slices.withColumn("slice_range", floor(col("slice") / _SLICES_PER_RANGE))
    ranges = slices.groupBy(group_col, "slice_range").agg(
        F.sum("in_slice").alias("in_range")
    )
    ranges = ranges.withColumn(
        "before", _exclusive_prefix_sum(col("in_range"), [group_col], ["slice_range"])
    )
    slice_offset = _exclusive_prefix_sum(
        col("in_slice"), [group_col, "slice_range"], ["slice"]
    )
    offsets = slices.join(ranges, [group_col, "slice_range"]).select(
        group_col, "slice", (col("before") + slice_offset).alias("before")
    )
    row_offset = _exclusive_prefix_sum(value, [group_col, "slice"], order_by)
    return df.join(offsets, [group_col, "slice"]).withColumn(
        "before", col("before") + row_offset
    )


def _exclusive_prefix_sum(
    value: Column, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value).over(window) - value
