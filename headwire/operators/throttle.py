"""Per-key rate limiting that enforces a minimum interval between emitted records.

Each decision depends on the previous one, so a key's records must be scanned sequentially. To keep
that scan short for hot keys, their records are first pruned in parallel. Pruning does not change
the result.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    pmod,
    row_number,
    timestamp_micros,
    unix_micros,
)

from headwire.functions.times import floor_div, to_micros
from headwire.operators.skew import dimension_join, min_slice_rows
from headwire.workspace import materialize_with_count, materialize_with_metrics

# Number of bands from one pruning round that merge into a single band in the next.
_FAN_IN = 32


def throttle(records: DataFrame, keys: Sequence[str], interval: timedelta) -> DataFrame:
    """Rate-limit records per key in ``sent_at`` and ``seq`` order.

    ``n_held`` is the number of records suppressed after each emitted record.
    """
    interval_us = to_micros(interval)
    instants, n_instants = materialize_with_count(
        records.groupBy(*keys, unix_micros("sent_at").alias("at")).agg(
            F.min("seq").alias("seq"), count("*").alias("n")
        )
    )
    max_scan_rows = min_slice_rows(records.sparkSession)
    if n_instants > max_scan_rows:
        instants = _prune_hot_keys(instants, keys, interval_us, max_scan_rows)
    is_first = row_number().over(Window.partitionBy(*keys).orderBy("at")) == 1
    sorted_df = instants.withColumn("is_first", is_first).sortWithinPartitions(
        *keys, "at"
    )
    return (
        sorted_df.mapInArrow(
            _make_throttle_fn(interval_us), sorted_df.schema.toNullable()
        )
        .withColumns({"sent_at": timestamp_micros("at"), "n_held": col("n") - 1})
        .select("seq", *keys, "sent_at", "n_held")
    )


def _make_throttle_fn(interval_us: int) -> Callable:
    """Build a ``mapInArrow`` function that throttles rows sorted by key and timestamp.

    Each emitted row's ``n`` includes the records suppressed after it. Only the last emitted row is
    carried between batches, so a key's history can be arbitrarily long.
    """

    def throttle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            indices = []
            next_allowed_at = -math.inf
            rows = zip(
                np.asarray(batch["is_first"]).tolist(), batch["at"].to_numpy().tolist()
            )
            for index, (is_first, timestamp) in enumerate(rows):
                if is_first or timestamp >= next_allowed_at:
                    indices.append(index)
                    next_allowed_at = timestamp + interval_us
            counts = pa.array(np.add.reduceat(batch["n"].to_numpy(), indices))
            count_index = batch.schema.get_field_index("n")
            emitted = batch.take(indices).set_column(
                count_index, batch.field(count_index), counts
            )
            yield emitted[:-1]
            pending = [emitted[-1:]]
        yield from pending

    return throttle_batches


def _prune_hot_keys(
    df: DataFrame, keys: Sequence[str], interval_us: int, limit: int
) -> DataFrame:
    """Prune rows of keys with more than ``limit`` timestamps, using fewer bands each round."""
    hot_keys, metrics = materialize_with_metrics(
        df.groupBy(*keys).count().where(col("count") > limit),
        n_keys=count("*"),
        most=F.max("count"),
    )
    if not metrics["n_keys"]:
        return df
    hot_rows, other_rows = (
        dimension_join(df, hot_keys, keys, how, metrics["n_keys"])
        for how in ("left_semi", "left_anti")
    )
    n_bands = max(math.ceil(metrics["most"] / limit), _FAN_IN)
    while n_bands > 1:
        hot_rows = _reduce_to_candidates(hot_rows, keys, interval_us, n_bands)
        n_bands = math.ceil(n_bands / _FAN_IN)
    return other_rows.unionByName(hot_rows)


def _reduce_to_candidates(
    df: DataFrame, keys: Sequence[str], interval_us: int, n_bands: int
) -> DataFrame:
    """Drop rows that cannot be emitted, adding their ``n`` to the nearest earlier candidate.

    Time is divided into periods of ``interval_us``, and rows are grouped into bands by their offset
    within the period. A throttle interval starts and ends at the same offset, so an emitted row is
    either its band's first row in a period or the next row allowed after an emitted row in the same
    band. Each band can follow these chains independently, and the output size depends on the number
    of periods rather than on record volume.
    """

    def prune_band(band: pa.Table) -> pa.Table:
        band = band.drop_columns("band").sort_by("at")
        timestamps = band["at"].to_numpy()
        periods = timestamps // interval_us
        is_candidate = np.concatenate(([True], periods[1:] != periods[:-1]))
        frontier = np.flatnonzero(is_candidate)
        while frontier.size:
            successors = np.unique(
                np.searchsorted(timestamps, timestamps[frontier] + interval_us)
            )
            successors = successors[successors < timestamps.size]
            frontier = successors[~is_candidate[successors]]
            is_candidate[frontier] = True
        candidate_indices = np.flatnonzero(is_candidate)
        counts = pa.array(np.add.reduceat(band["n"].to_numpy(), candidate_indices))
        return band.take(candidate_indices).drop_columns("n").append_column("n", counts)

    banded = df.withColumn(
        "band", floor_div(pmod("at", interval_us) * n_bands, interval_us)
    )
    return banded.groupBy(*keys, "band").applyInArrow(
        prune_band, df.schema.toNullable()
    )
