"""Top-k and first-row selection per group.

Spark optimizes a rank filter into a per-task limit before the shuffle, so even a heavily skewed
group shuffles only ``k`` rows from each task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def _with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    return df.selectExpr("*", f"row_number() OVER ({window}) AS _rank")


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``pos``.

    ``order_by`` contains SQL sort expressions.
    """
    top_rows = _with_row_number(df, keys, order_by).where(f"_rank <= {k}")
    return top_rows.selectExpr("* EXCEPT (_rank)", "CAST(_rank AS BIGINT) AS pos")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group. Nulls in ``keys`` are treated as equal."""
    return _with_row_number(df, keys, order_by).where("_rank = 1").drop("_rank")
