"""Shared streaming utilities: triggers, micro-batch handlers and topic decoding.

No job sets a watermark. Records reach the topic hours late and articles can be years old, but
none of them may be dropped.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, count
from pyspark.sql.streaming import StreamingQuery

from headwire.operators.messages import decode_messages
from headwire.operators.skew import fits_broadcast, salted_join, split_by_keys
from headwire.sources import paths
from headwire.sources.folders import require_batch_files_exist
from headwire.sources.keyed_table import StreamTable
from headwire.sources.topics import Topic, open_topic
from headwire.workspace import (
    is_cluster,
    materialize_with_count,
    materialize_with_metrics,
)

# Keyword arguments of ``DataStreamWriter.trigger``.
Trigger = Mapping[str, Any]
TEN_SECOND_TRIGGER: Trigger = {"processingTime": "10 seconds"}
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_message_stream(
    spark: SparkSession, topic: str | Topic, delivery_bytes: int
) -> DataFrame:
    """Stream decoded messages from the beginning of the topic."""
    return decode_messages(open_topic(spark, topic).read_stream(delivery_bytes))


def current_micro_batch_id(input_column: str) -> Column:
    """Return each row's micro-batch ID, which increases monotonically regardless of clock skew."""

    @arrow_udf("long")
    def get_micro_batch_id(values: pa.Array) -> pa.Array:
        micro_batch_id = TaskContext.get().getLocalProperty("streaming.sql.batchId")
        return pa.repeat(int(micro_batch_id), len(values))

    return get_micro_batch_id(input_column)


def with_batch_id(df: DataFrame, micro_batch_id: int) -> DataFrame:
    """Fill null ``batch_id`` values with the micro-batch ID."""
    return df.fillna({"batch_id": micro_batch_id})


def start(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` for each micro-batch. After a crash, the last one is reprocessed."""
    writer = (
        stream_df.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint).start()


def start_stateful(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Like :func:`start`, but in update output mode, for streams with large state.

    Spark's default state store is on-heap and cannot hold one row per article at scale. On a
    cluster with no state store provider configured, RocksDB is enabled for this query only.
    """
    conf = stream_df.sparkSession.conf
    if conf.get(_STATE_STORE_SETTING, None) or not is_cluster(stream_df.sparkSession):
        return start(stream_df, handler, checkpoint, trigger, "update")
    conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        return start(stream_df, handler, checkpoint, trigger, "update")
    finally:
        conf.unset(_STATE_STORE_SETTING)


def require_matching_checkpoint(table: StreamTable, checkpoint: str) -> None:
    """Raise if the table exists but the checkpoint has no offsets.

    Micro-batch IDs would restart from zero, so old rows would take precedence over new ones.
    """
    spark = table.spark
    if paths.exists(spark, table.folder) and not paths.exists(
        spark, f"{checkpoint}/offsets"
    ):
        raise ValueError(
            f"{table.folder} was written under another checkpoint. "
            "Restore that checkpoint, or rebuild the table in a new location."
        )


@dataclass(frozen=True)
class MicroBatch:
    """A non-empty micro-batch, with the minimum and maximum of the job's ``span`` column."""

    number: int
    rows: DataFrame
    n_rows: int
    low: int
    high: int
    span: Column | str

    def reach(self, keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
        """Return a function that filters a DataFrame to this micro-batch's keys.

        It also adds each key's ``span`` bounds as ``low`` and ``high``, so a late record only
        causes the history of its own key to be reprocessed.
        """
        low = F.min(self.span).alias("low")
        high = F.max(self.span).alias("high")
        bounds_df, n_keys = materialize_with_count(
            self.rows.groupBy(*keys).agg(low, high)
        )
        if fits_broadcast(bounds_df, n_keys):
            return lambda df: df.join(broadcast(bounds_df), list(keys))

        def filter_and_join(df: DataFrame) -> DataFrame:
            affected_df, _ = split_by_keys(df, bounds_df, keys, n_keys)
            return salted_join(affected_df, bounds_df, keys, "inner")

        return filter_and_join


def start_micro_batches(
    stream_df: DataFrame,
    handler: Callable[[MicroBatch], None],
    checkpoint: str,
    trigger: Trigger,
    span: Column | str,
    needs_all_files: bool = False,
) -> StreamingQuery:
    """Like :func:`start`, but materialize each micro-batch so the handler can reuse it.

    ``span`` is an integer column, usually a time. Its range in a micro-batch tells the handler how
    much history can be affected. With ``needs_all_files``, a missing file in the first source
    raises an error.
    """

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        if needs_all_files:
            require_batch_files_exist(batch_df.sparkSession, checkpoint, micro_batch_id)
        materialized_df, metrics = materialize_with_metrics(
            batch_df, n_rows=count("*"), low=F.min(span), high=F.max(span)
        )
        if metrics["n_rows"]:
            handler(MicroBatch(micro_batch_id, materialized_df, span=span, **metrics))

    return start(stream_df, process_batch, checkpoint, trigger)
