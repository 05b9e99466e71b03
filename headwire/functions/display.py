"""Display columns for article cards: colours, age and summary."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    when,
)

from headwire.functions.times import HOUR, MINUTE, elapsed, timestamp_literal

# Built-in palette keyed by lower-case category, and the fallback colour for other categories.
CATEGORY_COLORS = {
    "health": "#1abc9c",
    "sports": "#e74c3c",
    "politics": "#3498db",
    "tech": "#9b59b6",
    "entertainment": "#f39c12",
    "business": "#2ecc71",
    "science": "#e67e22",
    "world": "#34495e",
    "finance": "#16a085",
    "education": "#8e44ad",
}
DEFAULT_COLOR = "#95a5a6"

# Amount subtracted from each RGB channel when darkening, and the missing-description placeholder.
DARKEN_STEP = 40
NO_DESCRIPTION = "No description available"


def darken_color(color: Column) -> Column:
    """Return a darker ``color`` as ``#rrggbb``, or null unless it is six hex digits (# optional)."""
    channels = (
        conv(color.substr(start, 2), 16, 10).cast("int") for start in (-6, -4, -2)
    )
    darkened = (greatest(value - DARKEN_STEP, lit(0)) for value in channels)
    hex_pairs = (lpad(F.hex(value), 2, "0") for value in darkened)
    return when(
        color.rlike(r"^#?[0-9a-fA-F]{6}\z"), lower(concat(lit("#"), *hex_pairs))
    )


def time_ago(time_col: str, as_of: datetime) -> Column:
    """Format the age at ``as_of``, such as ``26h 5m ago``.

    A timestamp one second in the future is formatted as ``-1h 59m ago``.
    """
    hours, minutes = (
        elapsed(time_col, timestamp_literal(as_of), unit) for unit in (HOUR, MINUTE)
    )
    return concat(hours, lit("h "), pmod(minutes, 60), lit("m ago"))


def summary(description_col: str) -> Column:
    """Return the description, or a placeholder if it is null or empty."""
    return when(col(description_col) != "", col(description_col)).otherwise(
        NO_DESCRIPTION
    )
