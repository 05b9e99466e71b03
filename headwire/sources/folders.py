"""Helpers for reading and writing Parquet directories. Files are never overwritten or deleted."""

import json
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    when,
)

from headwire.sources import paths
from headwire.workspace import observe_metrics

# Tables partitioned by category store the original, unencoded value in this data column.
EXACT_CATEGORY_COLUMN = "category_text"

_SAFE_FOLDER_NAME_PATTERN = r"^[a-z0-9][a-z0-9_-]{0,63}\z"
_MAX_ENCODED_CATEGORY_LENGTH = 100
_SPELLED, _DIGESTED = "~", "~~"

# Default limit on how much of a backlog one micro-batch reads.
MAX_MICRO_BATCH_BYTES = 32 << 30

# By default Spark skips files over a week older than the newest, which can include restored files.
_UNLIMITED_FILE_AGE = "36500d"


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(
        f"SELECT r.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS r) WHERE false"
    )


def read_folder(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read Parquet from ``location``, or return an empty DataFrame if it does not exist."""
    if paths.exists(spark, location):
        return spark.read.schema(schema).parquet(location)
    return empty_dataframe(spark, schema)


def stream_folder(
    spark: SparkSession,
    location: str,
    schema: str,
    max_batch_bytes: int = MAX_MICRO_BATCH_BYTES,
    may_expire: bool = False,
) -> DataFrame:
    """Stream the Parquet files under a directory or glob pattern, oldest file first.

    Each micro-batch reads whole files up to ``max_batch_bytes``, and always at least one. A file
    deleted during its micro-batch fails the query unless ``may_expire`` is set.
    """
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=max_batch_bytes,
        maxFileAge=_UNLIMITED_FILE_AGE,
        ignoreMissingFiles=may_expire,
        recursiveFileLookup=True,
    )
    return reader.parquet(location)


def require_batch_files_exist(
    spark: SparkSession, checkpoint_dir: str, batch_id: int
) -> None:
    """Raise if any file that the query's first source assigned to this micro-batch is missing.

    Spark skips files deleted before the micro-batch starts, such as between a crash and a restart.
    """

    def read_log_offset(batch: int) -> int:
        line = paths.read_text(spark, f"{checkpoint_dir}/offsets/{batch}").splitlines()[
            2
        ]
        return -1 if line == "-" else json.loads(line)["logOffset"]

    offset = read_log_offset(batch_id)
    if offset == (read_log_offset(batch_id - 1) if batch_id else -1):
        return
    source_log = spark.read.schema("path STRING, batchId BIGINT").json(
        f"{checkpoint_dir}/sources/0/{{{offset},{offset}.compact}}"
    )
    for path, _ in source_log.where(col("batchId") == offset).collect():
        if not paths.exists(spark, unquote(path)):
            raise FileNotFoundError(f"{path} vanished before it was read.")


def append(df: DataFrame, location: str) -> None:
    """Append ``df`` to the directory, creating it if needed."""
    df.write.parquet(location, mode="append")


def write_new_folder(df: DataFrame, location: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to a directory that must not exist yet, and read it back."""
    df.write.partitionBy(*partition_by).parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def encode_category_partition(category: Column) -> Column:
    """Encode a category as a partition value: unchanged if safe, otherwise hex-encoded or hashed.

    Categories come from messages, so they can be too long for a file name, differ only in case or
    match the default partition name that Spark reads back as null.
    """
    is_short = octet_length(category) <= _MAX_ENCODED_CATEGORY_LENGTH
    return (
        when(category.rlike(_SAFE_FOLDER_NAME_PATTERN), category)
        .when(is_short, concat(lit(_SPELLED), F.hex(category)))
        .otherwise(concat(lit(_DIGESTED), md5(category)))
    )


def decode_category_partition(value: str) -> str | None:
    """Decode a partition value to its category, or return None if the value is a hash."""
    if value.startswith(_DIGESTED):
        return None
    return (
        bytes.fromhex(value[1:]).decode(errors="replace")
        if value[0] == _SPELLED
        else value
    )


def to_category_partitions(df: DataFrame) -> DataFrame:
    """Encode ``category`` for a partitioned write, keeping the original in a separate column.

    There is no shuffle. Each task writes its own file for each of the few categories, so a large
    category is spread across all tasks.
    """
    category = col("category")
    return df.withColumns(
        {
            EXACT_CATEGORY_COLUMN: category,
            "category": encode_category_partition(category),
        }
    )


def from_category_partitions(df: DataFrame, category: str | None = None) -> DataFrame:
    """Restore the original categories. If ``category`` is given, read only its partition."""
    if category is not None:
        in_partition = col("category") == encode_category_partition(lit(category))
        df = df.where(in_partition & (col(EXACT_CATEGORY_COLUMN) == category))
    other_columns = [
        c for c in df.columns if c not in ("category", EXACT_CATEGORY_COLUMN)
    ]
    return df.select(col(EXACT_CATEGORY_COLUMN).alias("category"), *other_columns)


def write_by_category(df: DataFrame, location: str) -> DataFrame:
    """Write a new table partitioned by category, and read it back."""
    written = write_new_folder(to_category_partitions(df), location, "category")
    return from_category_partitions(written).select(*df.columns)


class SequencedFolder:
    """An append-only, single-writer directory with unique, increasing row sequence numbers."""

    def __init__(
        self, spark: SparkSession, location: str, schema: str, number: str
    ) -> None:
        self.spark = spark
        self.location = location
        self.schema = schema
        self._number = number
        self._next: int | None = None

    def read(self, *subdirs: str) -> DataFrame:
        """Read all rows written so far, or only those in ``subdirs``."""
        if not paths.exists(self.spark, self.location):
            return empty_dataframe(self.spark, self.schema)
        locations = [f"{self.location}/{subdir}" for subdir in subdirs] or [
            self.location
        ]
        return self.spark.read.schema(self.schema).parquet(
            *locations, recursiveFileLookup=True
        )

    def append(self, df: DataFrame, subdir: str = "") -> None:
        """Append ``df`` with sequence numbers in row order. The numbers have gaps between tasks."""
        first_seq = self._first_unused() if self._next is None else self._next
        # Invalidate the cached number first, as a failed write may still commit some files.
        self._next = None
        seq_column = (monotonically_increasing_id() + first_seq).alias(self._number)
        sequenced, metrics = observe_metrics(
            df.select(seq_column, "*"), last=F.max(self._number)
        )
        append(sequenced, f"{self.location}/{subdir}")
        last_seq = metrics.get["last"]
        self._next = first_seq if last_seq is None else last_seq + 1

    def _first_unused(self) -> int:
        if not paths.exists(self.spark, self.location):
            return 0
        last_seq = self.read().agg(F.max(self._number)).first()[0]
        return 0 if last_seq is None else last_seq + 1
