"""Replay recorded rows through a streaming job to backfill its table or test restarts."""

from collections.abc import Callable, Mapping, Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from headwire.sources.folders import append


def _approx_quantiles(df: DataFrame, column: str, n_quantiles: int) -> list[int]:
    probabilities = [i / n_quantiles for i in range(1, n_quantiles + 1)]
    return (
        df.agg(percentile_approx(column, probabilities, accuracy=100)).first()[0] or []
    )


def in_deliveries(df: DataFrame, order_column: str, n_batches: int) -> list[DataFrame]:
    """Split ``df`` into ``n_batches`` similarly sized ranges of a non-null integer column."""
    upper_bounds = _approx_quantiles(df, order_column, n_batches)
    if len(set(upper_bounds)) < n_batches:
        # A skewed value would leave a batch empty, so use quantiles of the distinct values.
        upper_bounds = _approx_quantiles(
            df.select(order_column).distinct(), order_column, n_batches
        )
    batches = []
    for upper_bound in upper_bounds[:-1]:
        batches.append(df.where(col(order_column) <= upper_bound))
        df = df.where(col(order_column) > upper_bound)
    return [*batches, df]


def replay(
    batches_by_folder: Mapping[str, Sequence[DataFrame]],
    start_query: Callable[[], StreamingQuery],
) -> None:
    """Append one batch at a time to each input folder, running the job after each round.

    ``start_query`` starts the job with ``AVAILABLE_NOW_TRIGGER``, so every round after the first
    restarts the job from its checkpoint.
    """
    for round_batches in zip_longest(*batches_by_folder.values()):
        for folder, batch_df in zip(batches_by_folder, round_batches, strict=True):
            if batch_df is not None:
                append(batch_df, folder)
        start_query().awaitTermination()
