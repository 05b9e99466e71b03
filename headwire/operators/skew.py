"""Skew-aware joins for tables dominated by a hot key, such as a placeholder URL."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

# A group is only split when it exceeds this per-task row threshold.
MIN_SLICE_ROWS_SETTING = "spark.headwire.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 250_000

# A table is only broadcast when it is known to have at most this many rows.
MAX_BROADCAST_ROWS_SETTING = "spark.headwire.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 500_000

# With variable-width rows, the table's measured size must also be within this byte limit.
MAX_BROADCAST_BYTES = 64 << 20

# A Bloom filter is a table of 64-bit words. Its rows are tiny, so it may exceed the row limit.
_BLOOM_WORDS_PER_ROW = 8
_BLOOM_BITS_PER_KEY = 16
_BLOOM_NUM_HASHES = 5

# A slice is the portion of one group that a single task should process.
MAX_SLICES = 4_096
SAMPLES_PER_SLICE = 20
_SLICES_PER_PARTITION = 4
_MAX_SALTS = 2_048


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the configured row limit for broadcasting a table."""
    return int(
        spark.conf.get(MAX_BROADCAST_ROWS_SETTING, str(DEFAULT_MAX_BROADCAST_ROWS))
    )


def min_slice_rows(spark: SparkSession) -> int:
    """Return the configured number of rows per group that a task can process without splitting."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))


def target_slice_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the target number of rows per slice for an input of ``n_rows`` rows."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_slices = min(partitions * _SLICES_PER_PARTITION, MAX_SLICES)
    return max(min_slice_rows(spark), math.ceil(n_rows / n_slices))


def sample_for_skew(df: DataFrame, n_rows: int | None = None) -> DataFrame | None:
    """Sample about ``SAMPLES_PER_SLICE`` rows per slice, or return None if too small to split.

    The sample only affects how work is distributed, never the results.
    """
    n_rows = df.count() if n_rows is None else n_rows
    slice_rows = target_slice_rows(df.sparkSession, n_rows)
    if n_rows <= 2 * slice_rows:
        return None
    return df.sample(fraction=min(1.0, SAMPLES_PER_SLICE / slice_rows), seed=0)


@dataclass(frozen=True)
class HotKeys:
    """Values of ``keys`` with too many rows for one task, identified by their hashes."""

    keys: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    n_salts: int = 1

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], n_rows: int | None = None
    ) -> "HotKeys":
        """Detect hot keys by sampling ``df``. Pass ``n_rows``, if known, to avoid a count."""
        sample = sample_for_skew(df.select(*keys), n_rows)
        if sample is None:
            return cls(tuple(keys))
        counts = (
            sample.groupBy(xxhash64(*keys))
            .count()
            .where(col("count") > SAMPLES_PER_SLICE)
        )
        counts_by_hash = dict(counts.orderBy(desc("count")).limit(MAX_SLICES).collect())
        n_salts = math.ceil(max(counts_by_hash.values(), default=1) / SAMPLES_PER_SLICE)
        return cls(tuple(keys), tuple(counts_by_hash), min(n_salts, _MAX_SALTS))

    @property
    def condition(self) -> Column:
        """A predicate that matches rows with a hot key."""
        hashes = ", ".join(f"{value}L" for value in self.hashes)
        return expr(
            f"xxhash64({', '.join(self.keys)}) IN ({hashes})" if hashes else "false"
        )

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "left",
        n_tasks: int | None = None,
    ) -> DataFrame:
        """Join on the keys, salting hot keys in ``df`` and replicating their ``lookup`` rows.

        ``how`` must be an inner join or any kind of left join. The salt is a hash of the row, so
        partitioning is deterministic across task retries. Without ``n_tasks``, Spark may coalesce
        partitions based on their compressed size.
        """
        keys = list(self.keys)
        if self.hashes:
            n_salts = when(self.condition, self.n_salts).otherwise(1)
            df = df.withColumn("_salt", pmod(F.hash(*df.columns), n_salts))
            lookup = lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
            keys.append("_salt")
        if n_tasks is not None:
            df = df.repartition(n_tasks, *keys)
        return df.join(lookup, keys, how).drop("_salt")


def deduplicate_hot_keys(
    df: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Keep one row per hot key. Rows with other keys are neither shuffled nor deduplicated."""
    hot_keys = HotKeys.find(df, keys, n_rows)
    if not hot_keys.hashes:
        return df
    deduplicated = df.where(hot_keys.condition).dropDuplicates(list(keys))
    return df.where(~hot_keys.condition).unionByName(deduplicated)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    n_rows: int | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` of any size with few rows per key."""
    return HotKeys.find(df, keys, n_rows).join(df, lookup, how, n_tasks)


def dimension_join(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    n_entries: int | None = None,
) -> DataFrame:
    """Broadcast join a dimension table, falling back to a salted join if it is too large.

    Pass ``n_entries``, the row count of ``dimension``, if known.
    """
    n_entries = dimension.count() if n_entries is None else n_entries
    if fits_broadcast(dimension, n_entries):
        return df.join(broadcast(dimension), list(keys), how)
    return salted_join(df, dimension, keys, how)


def fits_broadcast(df: DataFrame, n_rows: int) -> bool:
    """Return whether a table of ``n_rows`` rows is within the broadcast row and byte limits."""
    if n_rows > max_broadcast_rows(df.sparkSession):
        return False
    fixed_width = (BooleanType, DatetimeType, NumericType)
    varlen_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, fixed_width)
    ]
    n_bytes = 8 * len(df.columns) * n_rows
    if varlen_cols and n_rows:
        as_text = struct(*varlen_cols).cast("string")
        n_bytes += df.agg(zeroifnull(F.sum(octet_length(as_text)))).first()[0]
    return n_bytes <= MAX_BROADCAST_BYTES


def split_by_keys(
    df: DataFrame, changes: DataFrame, keys: Sequence[str], n_changes: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``changes`` and the rest.

    The changed keys are broadcast as a size-capped Bloom filter. Its false positive rate is about
    1 in 200 and rises only gradually once the changes exceed its capacity.
    """
    n_changes = changes.count() if n_changes is None else n_changes
    max_words = _BLOOM_WORDS_PER_ROW * max_broadcast_rows(df.sparkSession)
    n_words = min(n_changes * _BLOOM_BITS_PER_KEY // 64, max_words) + 1
    key_hash = f"xxhash64({', '.join(keys)})"
    word = expr(f"shiftrightunsigned({key_hash}, {6 * _BLOOM_NUM_HASHES}) % {n_words}")
    bits = (
        f"int(shiftright({key_hash}, {6 * n}) & 63)" for n in range(_BLOOM_NUM_HASHES)
    )
    mask = expr(" | ".join(f"shiftleft(1L, {bit})" for bit in bits))
    bloom = broadcast(
        changes.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return df.join(bloom, might_contain, "left_semi"), df.join(
        bloom, might_contain, "left_anti"
    )
