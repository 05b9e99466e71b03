"""Avoid evaluating expensive expressions more than once per row."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def prevent_recomputation(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that downstream operators reuse its result.

    Catalyst pushes a filter below a projection by inlining the projected expression, once per
    referenced field. It never pushes a filter below the generator that produces the column.
    """
    return explode(array(expr))
