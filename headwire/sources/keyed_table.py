"""Merge-on-read upserts and deletes on plain Parquet.

Parquet files are immutable, and rewriting them in place is not crash-safe. Changes are therefore
appended to a log, and readers deduplicate by key. A write costs only its own rows and is
idempotent, which makes retries and replays safe.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from headwire.operators.ranking import first_per_group
from headwire.sources import paths
from headwire.sources.folders import append, read_folder

DELIVERIES_PER_ERA = 256


class KeyedTable:
    """A table with a primary key. Each key resolves to its first change in ``precedence`` order.

    ``partition_by`` lists the leading key columns to partition by. Each write task creates a file
    in every partition it has rows for, so callers should repartition before writing.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: Sequence[str],
        precedence: Sequence[str] = ("deleted DESC",),
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.key = tuple(key)
        self._precedence = tuple(precedence)
        self._partition_by = list(partition_by)
        self._log_schema = f"{schema}, deleted BOOLEAN"

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key."""
        self.apply(df.withColumn("deleted", lit(False)))

    def add_absent(self, df: DataFrame) -> None:
        """Insert only rows whose keys have never been written. Key comparison is null-safe."""
        existing_keys = self.log().select(struct(*self.key).alias("_written"))
        self.upsert(
            df.join(existing_keys, struct(*self.key) == col("_written"), "left_anti")
        )

    def apply(self, changes: DataFrame) -> None:
        """Write upserts and deletes, distinguished by the ``deleted`` flag."""
        changes = self._conformed(changes)
        changes.write.partitionBy(self._partition_by).parquet(
            self.location, mode="append"
        )

    def log(self) -> DataFrame:
        """Return the full change log."""
        return read_folder(self.spark, self.location, self._log_schema)

    def resolve(self, changes: DataFrame) -> DataFrame:
        """Deduplicate by key and drop tombstones. ``changes`` must hold each key's full history."""
        return self._winners(changes).where("NOT deleted").drop("deleted")

    def current(self) -> DataFrame:
        """Return the current row per key. Filters on key columns are pushed down to the scan."""
        return self.resolve(self.log())

    def _winners(self, changes: DataFrame) -> DataFrame:
        return first_per_group(changes, self.key, self._precedence)

    def _conformed(self, changes: DataFrame) -> DataFrame:
        """Conform ``changes`` to the log schema, filling missing columns with nulls."""
        return changes.to(StructType.fromDDL(self._log_schema))


class StreamTable(KeyedTable):
    """A keyed table maintained by one streaming query; the latest micro-batch takes precedence.

    Micro-batches produce many small files, so they are grouped into log segments (``era-*``
    directories). On rollover, the active segment is compacted into ``folded``, keeping the latest
    change per key, and is never read again.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key: Sequence[str]
    ) -> None:
        precedence = ("delivery DESC", "deleted")
        super().__init__(
            spark, f"{folder}/folded", f"{schema}, delivery BIGINT", key, precedence
        )
        self.folder = folder

    def write(self, df: DataFrame, delivery: int) -> None:
        """Upsert ``df`` as part of micro-batch ``delivery``."""
        self._deliver(df.withColumn("deleted", lit(False)), delivery)

    def replace(self, old: DataFrame, new: DataFrame, delivery: int) -> None:
        """Replace the ``old`` rows with ``new``, writing only the difference."""
        signed = old.withColumn("sign", lit(-1)).unionByName(
            new.withColumn("sign", lit(1))
        )
        diff = (
            signed.groupBy(*old.columns)
            .agg(F.sum("sign").alias("sign"))
            .where("sign != 0")
        )
        self._deliver(diff.withColumn("deleted", col("sign") < 0), delivery)

    def log(self) -> DataFrame:
        """Return the active segment's changes plus the compacted changes of closed segments."""
        path = self._open_era()
        closed = super().log()
        return (
            closed.unionByName(read_folder(self.spark, path, self._log_schema))
            if path
            else closed
        )

    def log_before(self, delivery: int) -> DataFrame:
        """Return changes from earlier micro-batches, so that a retry starts from the same state."""
        return self.log().where(col("delivery") < delivery)

    def resolve(self, changes: DataFrame) -> DataFrame:
        """Resolve ``changes`` to current rows and drop the ``delivery`` column."""
        return super().resolve(changes).drop("delivery")

    def _open_era(self) -> str | None:
        return next(paths.glob_descending(self.spark, f"{self.folder}/era-*"), None)

    def _deliver(self, changes: DataFrame, delivery: int) -> None:
        segment_name = f"era-{delivery // DELIVERIES_PER_ERA:010d}"
        active_path = self._open_era()
        if active_path and not active_path.endswith(segment_name):
            self.apply(
                self._winners(read_folder(self.spark, active_path, self._log_schema))
            )
        batch_changes = changes.withColumn("delivery", lit(delivery))
        append(self._conformed(batch_changes), f"{self.folder}/{segment_name}")
