"""Versioned snapshots for small results that are republished in full on each update."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from headwire.sources import paths
from headwire.sources.folders import empty_dataframe, read_folder

_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class SnapshotStore:
    """A directory of versioned snapshots. Readers get the latest complete one, never a partial one.

    Older snapshots stay in place for in-flight readers.
    """

    def __init__(self, spark: SparkSession, location: str, schema: str) -> None:
        self.spark = spark
        self.location = location
        self.schema = schema

    def newest(self) -> str | None:
        """Return the name of the latest complete snapshot, or None if there is none."""
        for snapshot_dir in paths.glob_descending(
            self.spark, f"{self.location}/[0-9]*-*"
        ):
            if paths.exists(self.spark, f"{snapshot_dir}/_SUCCESS"):
                return snapshot_dir.rpartition("/")[2]
        return None

    def current(self) -> DataFrame:
        """Read the latest complete snapshot, or return an empty DataFrame if there is none."""
        latest = self.newest()
        if latest is None:
            return empty_dataframe(self.spark, self.schema)
        return read_folder(self.spark, f"{self.location}/{latest}", self.schema)

    def publish(self, df: DataFrame) -> None:
        """Write ``df`` as the next snapshot. Each attempt writes to a unique directory."""
        latest = self.newest()
        version = int(latest.partition("-")[0]) + 1 if latest else 0
        snapshot_dir = f"{self.location}/{version:012d}-{uuid.uuid4().hex}"
        df.write.option(_SUCCESS_MARKER_SETTING, "true").parquet(snapshot_dir)
