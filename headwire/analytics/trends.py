"""Time-series analytics on new articles: volume spikes, trending words and next-day forecasts.

Window functions run over hourly or daily counts, so partition sizes are bounded by the time range.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_date,
    when,
    zeroifnull,
)

from headwire.functions.text import keywords
from headwire.functions.times import HOUR, to_micros, period_number, utc_date
from headwire.operators.feed import deduplicate_feed
from headwire.operators.ranking import top_k
from headwire.workspace import materialize_with_metrics

_HOURS_PER_DAY = 24
_HOURS_PER_WEEK = 168


def _hour_start(hour: Column) -> Column:
    return timestamp_micros(hour * to_micros(HOUR)).alias("hour_start")


def count_hourly_articles(articles: DataFrame) -> DataFrame:
    """Count new articles per category and epoch ``hour``, using their earliest publish time."""
    return (
        articles.where("url IS NOT NULL")
        .groupBy("category", "url")
        .agg(F.min("publishedat").alias("since"))
        .groupBy("category", period_number("since", HOUR).alias("hour"))
        .agg(count("*").alias("n_articles"))
    )


def detect_volume_spikes(
    articles: DataFrame, min_articles: int = 5, factor: int = 3
) -> DataFrame:
    """Return the hours whose volume exceeds ``factor`` times the trailing 24-hour average."""
    trailing_window = (
        Window.partitionBy("category").orderBy("hour").rangeBetween(-_HOURS_PER_DAY, -1)
    )
    n_articles = col("n_articles")
    n_before = col("n_before")
    return (
        count_hourly_articles(articles)
        .withColumn("n_before", zeroifnull(F.sum(n_articles).over(trailing_window)))
        .where(
            (n_articles >= min_articles)
            & (n_articles * _HOURS_PER_DAY > n_before * factor)
        )
        .select("category", _hour_start(col("hour")), n_articles, n_before)
        .withColumn("baseline", n_before / _HOURS_PER_DAY)
    )


def trending_words(
    articles: DataFrame, top_n: int = 5, lookback_days: int = 7, min_articles: int = 2
) -> DataFrame:
    """Return the top title words per category and day, by growth over the lookback period."""
    daily_counts = (
        deduplicate_feed(articles.where("url IS NOT NULL"))
        .withColumn("word", explode(keywords("title")))
        .groupBy("category", "word", utc_date("publishedat").alias("publish_date"))
        .agg(count("*").alias("n_today"))
    )
    word_window = Window.partitionBy("word", "category").orderBy(
        unix_date("publish_date")
    )
    n_before = zeroifnull(
        F.sum("n_today").over(word_window.rangeBetween(-lookback_days, -1))
    )
    scored = (
        daily_counts.withColumn("n_before", n_before)
        .where(col("n_today") >= min_articles)
        .withColumn("score", col("n_today") / (col("n_before") + 1))
    )
    group_keys = ["category", "publish_date"]
    trending = top_k(scored, group_keys, ["score DESC", "n_today DESC", "word"], top_n)
    return trending.select(*group_keys, "pos", "word", "n_today", "n_before", "score")


def forecast_volume(
    articles: DataFrame,
    start: datetime,
    half_life_weeks: int = 4,
    prior_articles: int = 2_000,
) -> DataFrame:
    """Return forecast and actual hourly volume per category for the 24 hours from ``start``.

    The forecast is the previous week's hourly average, ``baseline``, times an hour-of-day
    seasonality factor. Seasonality is estimated from all history, with weights that halve every
    ``half_life_weeks``. To avoid overfitting small categories, each category's seasonality is
    smoothed toward the global one, which is weighted as ``prior_articles`` articles. Data from
    ``start`` onward does not affect the forecast.
    """
    first_hour = to_micros(start) // to_micros(HOUR)
    offset = col("hour") - first_hour

    def count_in_range(start_offset: int, end_offset: int) -> Column:
        return F.sum(
            when(
                offset.between(start_offset, end_offset - 1), col("n_articles")
            ).otherwise(0)
        )

    decay = F.pow(
        2,
        floor(offset / _HOURS_PER_DAY)
        * _HOURS_PER_DAY
        / (half_life_weeks * _HOURS_PER_WEEK),
    )
    by_hour_of_day, metrics = materialize_with_metrics(
        count_hourly_articles(articles)
        .groupBy("category", pmod(offset, _HOURS_PER_DAY).alias("clock"))
        .agg(
            bool_or(offset < 0).alias("has_past"),
            F.sum(when(offset < 0, col("n_articles") * decay).otherwise(0)).alias(
                "n_history"
            ),
            count_in_range(-_HOURS_PER_WEEK, 0).alias("n_week"),
            count_in_range(0, _HOURS_PER_DAY).alias("actual"),
        ),
        n_history=F.sum("n_history"),
    )
    global_share = F.sum("n_history") / (metrics["n_history"] or 1)
    priors = by_hour_of_day.groupBy("clock").agg(
        (prior_articles * global_share).alias("n_prior")
    )
    grid = (
        by_hour_of_day.where("has_past")
        .groupBy("category")
        .agg(
            F.sum("n_history").alias("n_own"),
            (F.sum("n_week") / _HOURS_PER_WEEK).alias("baseline"),
        )
        .withColumn(
            "clock", explode(sequence(lit(0).cast("bigint"), lit(_HOURS_PER_DAY - 1)))
        )
    )
    smoothed_share = (col("n_history") + col("n_prior")) / (
        col("n_own") + prior_articles
    )
    return (
        grid.join(by_hour_of_day, ["category", "clock"], "left")
        # Broadcast the priors, which have only one row per hour of the day.
        .join(broadcast(priors), "clock", "left")
        .fillna(0)
        .select(
            "category",
            _hour_start(first_hour + col("clock")),
            "actual",
            "baseline",
            (col("baseline") * _HOURS_PER_DAY * smoothed_share).alias("forecast"),
        )
    )
