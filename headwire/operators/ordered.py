"""Running sums and lag/lead values over groups that may be too large for one task.

A plain window sorts each group in a single task, and articles are heavily skewed toward a few
categories. This module range-partitions large groups at sampled boundaries. The window runs on each
range, and one summary row per range propagates sums and lag/lead values across the boundaries.
Results are exact for any choice of boundaries. If no group is large, the plan is a plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    get,
    greatest,
    isnotnull,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from headwire.functions.reuse import prevent_recomputation
from headwire.operators.skew import MAX_SLICES, SAMPLES_PER_SLICE, sample_for_skew
from headwire.workspace import materialize_with_count, materialize_with_metrics

# Each range is a quarter of a slice, so that hash partitioning balances the load across tasks. The
# limit on boundaries is twice their expected number.
_SAMPLES_PER_RANGE = SAMPLES_PER_SLICE // 4
_MAX_RANGE_BOUNDARIES = 8 * MAX_SLICES


class WindowMeasure(NamedTuple):
    """A window function that can be computed per range and then merged."""

    # Evaluates the measure over a window of rows.
    over: Callable[[WindowSpec], Column]
    # Aggregates a range into a summary, given the sort key of its rows.
    summary: Callable[[Column], Column]
    # Computes the carry-over from other ranges, given the summaries and a window over the ranges.
    carried: Callable[[Column, WindowSpec], Column]
    # Merges the range-local value and the carry-over into the final value.
    combined: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _sum_measure(
    value: Column, frame: Callable[[WindowSpec], WindowSpec]
) -> WindowMeasure:
    return WindowMeasure(
        over=lambda window: F.sum(value).over(frame(window)),
        summary=lambda _sort_key: F.sum(value),
        carried=lambda sums, summary_window: F.sum(sums).over(frame(summary_window))
        - sums,
        combined=lambda local_sum, carry_over: local_sum + coalesce(carry_over, lit(0)),
    )


def running_sum(value: Column | int = 1) -> WindowMeasure:
    """Sum a non-null value up to and including the current row. Defaults to the row number."""
    return _sum_measure(lit(value), _cumulative_frame)


def group_sum(value: Column | int = 1) -> WindowMeasure:
    """Sum a non-null value over the whole group. Defaults to the group's row count."""
    return _sum_measure(lit(value), _unbounded_frame)


def max_before(value: Column | str) -> WindowMeasure:
    """Find the maximum value among the preceding rows."""
    return WindowMeasure(
        over=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=lambda _sort_key: F.max(value),
        carried=lambda maxima, summary_window: F.max(maxima).over(
            _preceding_frame(summary_window)
        ),
        combined=greatest,
    )


def _nearest_non_null(
    value: Column | str, shift_name: str, agg_func: Callable[..., Column]
) -> WindowMeasure:
    def apply_shift(column: Column | str, window: WindowSpec) -> Column:
        # The last argument makes ``lag`` and ``lead`` skip nulls.
        return call_function(shift_name, column, lit(1), lit(None), lit(True)).over(
            window
        )

    return WindowMeasure(
        over=lambda window: apply_shift(value, window),
        summary=lambda sort_key: agg_func(value, when(isnotnull(value), sort_key)),
        carried=apply_shift,
        combined=coalesce,
    )


def previous_non_null(value: Column | str) -> WindowMeasure:
    """Find the last non-null value among the preceding rows."""
    return _nearest_non_null(value, "lag", max_by)


def next_non_null(value: Column | str) -> WindowMeasure:
    """Find the first non-null value among the following rows."""
    return _nearest_non_null(value, "lead", min_by)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``by`` and sorted ascending by ``order``, with large groups split into ranges.

    ``order`` must be unique within a group. An empty ``by`` treats all rows as one group.
    """

    _rows: DataFrame
    by: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, by: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Build ordered groups from a DataFrame that is costly to compute, materializing it first."""
        df, n_rows = materialize_with_count(df)
        return cls.of_stored(df, by, order, n_rows)

    @classmethod
    def of_stored(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        n_rows: int | None = None,
    ) -> "OrderedGroups":
        """Build ordered groups from a DataFrame that is cheap to read more than once."""
        groups = cls(df, tuple(by), tuple(order))
        sample = sample_for_skew(df.select(*by, *order), n_rows)
        return groups if sample is None else groups._cut_at(sample)

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame, including every column added so far."""
        return self._rows.drop("_piece")

    def where(self, condition: Column | str) -> "OrderedGroups":
        """Filter rows by ``condition``. A subsequent scan needs no additional shuffle."""
        return replace(self, _rows=self._rows.where(condition))

    def scan(self, **measures: WindowMeasure) -> "OrderedGroups":
        """Add a column for each measure."""
        if not self.is_cut:
            window = Window.partitionBy(*self.by).orderBy(*self.order)
            columns = {name: measure.over(window) for name, measure in measures.items()}
            return replace(self, _rows=self._rows.withColumns(columns))

        window = Window.partitionBy("_piece", *self.by).orderBy(*self.order)
        local_columns = {
            name: measure.over(window) for name, measure in measures.items()
        }
        merged_columns = {
            name: measure.combined(col(name), col("_carried")[name])
            for name, measure in measures.items()
        }
        join_condition = (col("_piece") == col("_to_piece")) & (
            self._group() == col("_to_group")
        )
        result = (
            self._rows.withColumns(local_columns)
            .join(broadcast(self._carried(measures)), join_condition, "left")
            .withColumns(merged_columns)
        )
        return replace(self, _rows=result.select(*self._rows.columns, *measures))

    def _group(self) -> Column:
        return struct(*self.by) if self.by else lit(0)

    def _carried(self, measures: Mapping[str, WindowMeasure]) -> DataFrame:
        """Compute each range's carry-over from the rest of its group; at most two rows per boundary."""
        sort_key = struct(*self.order)
        summary_window = Window.partitionBy(*self.by).orderBy("_piece")
        summaries = (
            measure.summary(sort_key).alias(name) for name, measure in measures.items()
        )
        carry_overs = (
            measure.carried(col(name), summary_window).alias(name)
            for name, measure in measures.items()
        )
        return (
            self._rows.where("_piece IS NOT NULL")
            .groupBy("_piece", *self.by)
            .agg(*summaries)
            .select("_piece", self._group(), struct(*carry_overs))
            .toDF("_to_piece", "_to_group", "_carried")
        )

    def _cut_at(self, sample: DataFrame) -> "OrderedGroups":
        """Assign each row an ascending range id in ``_piece``; rows of unsplit groups get null."""
        # A hash collision only makes two groups share boundaries, never their aggregates.
        range_key = struct(xxhash64(self._group()).alias("owner"), *self.order)
        group_window = Window.partitionBy(*self.by)
        is_large = count("*").over(group_window) > SAMPLES_PER_SLICE
        is_boundary = (
            row_number().over(group_window.orderBy(*self.order)) % _SAMPLES_PER_RANGE
            == 0
        )
        boundary_rows = sample.withColumn("_is_cut", is_large & is_boundary).where(
            "_is_cut"
        )
        boundaries_df, metrics = materialize_with_metrics(
            boundary_rows.limit(_MAX_RANGE_BOUNDARIES).agg(
                sort_array(collect_list(range_key)).alias("cuts")
            ),
            n_cuts=F.max(size("cuts")),
        )
        if not metrics["n_cuts"]:
            return self

        # Binary search, one projection per step, for the number of boundaries at or before the row.
        df = self._rows.withColumns({"_point": range_key, "_passed": lit(0)})
        boundaries = boundaries_df.scalar()
        range_key = col("_point")
        index = col("_passed")
        for bit in reversed(range(metrics["n_cuts"].bit_length())):
            can_advance = try_element_at(boundaries, index + 2**bit) <= range_key
            df = df.withColumn(
                "_passed", index + when(can_advance, 2**bit).otherwise(0)
            )
        has_lower_bound = get(boundaries, index - 1)["owner"] == range_key["owner"]
        has_upper_bound = get(boundaries, index)["owner"] == range_key["owner"]
        range_id = when(has_lower_bound, 2 * index).when(has_upper_bound, 2 * index + 1)
        # A filter pushed down through the range id would double in size with every search step.
        df = df.withColumn("_piece", prevent_recomputation(range_id)).drop(
            "_point", "_passed"
        )
        return replace(self, _rows=df, is_cut=True)
