"""Enrich articles with the columns needed to display them as cards."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    lower,
    upper,
    when,
)

from headwire.functions.display import (
    CATEGORY_COLORS,
    DEFAULT_COLOR,
    darken_color,
    summary,
    time_ago,
)
from headwire.operators.skew import dimension_join

CARD_COLUMNS = (
    "label",
    "title",
    "summary",
    "source",
    "url",
    "time_ago",
    "color",
    "shade",
)


def get_default_styles(spark: SparkSession) -> DataFrame:
    """Return the built-in palette as a DataFrame of ``category`` and ``color``."""
    rows = ", ".join(
        f"('{category}', '{color}')" for category, color in CATEGORY_COLORS.items()
    )
    return spark.sql(f"VALUES {rows} AS styles (category, color)")


def with_time_ago(articles: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``time_ago``. All rows use the same ``as_of`` time, so their ages are consistent."""
    return articles.withColumn("time_ago", time_ago("publishedat", as_of))


def with_category_style(
    articles: DataFrame, styles: DataFrame | None = None
) -> DataFrame:
    """Add ``color`` and ``shade`` by lowercased category, and a ``styled`` flag for matched rows.

    ``styles`` replaces the built-in palette. Its categories are not lowercased before the join.
    """
    palette = get_default_styles(articles.sparkSession) if styles is None else styles
    style_lookup = palette.select(
        col("category").alias("_style"),
        "color",
        darken_color(col("color")).alias("shade"),
    )
    keyed_articles = articles.withColumn("_style", lower("category"))
    if styles is None:
        joined = keyed_articles.join(broadcast(style_lookup), "_style", "left")
    else:
        joined = dimension_join(keyed_articles, style_lookup, ["_style"])
    has_style = isnotnull("color")
    default_color = lit(DEFAULT_COLOR)
    return joined.select(
        *articles.columns,
        has_style.alias("styled"),
        coalesce("color", default_color).alias("color"),
        when(has_style, col("shade"))
        .otherwise(darken_color(default_color))
        .alias("shade"),
    )


def with_card_columns(
    articles: DataFrame, as_of: datetime, styles: DataFrame | None = None
) -> DataFrame:
    """Add the derived columns of ``CARD_COLUMNS`` to ``articles``."""
    styled = with_category_style(with_time_ago(articles, as_of), styles).drop("styled")
    return styled.withColumns(
        {"label": upper("category"), "summary": summary("description")}
    )
