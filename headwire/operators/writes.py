"""Derive changes to the article table from a write log.

Each write is an upsert that replaces the entire row for its key, including nulls. Writes are
applied in ``version`` and then ``write_id`` order, regardless of arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    equal_null,
    isnull,
    lit,
    struct,
    when,
)

from headwire.operators.ingest import split_invalid
from headwire.operators.ordered import OrderedGroups, previous_non_null
from headwire.operators.ranking import first_per_group
from headwire.operators.skew import split_by_keys
from headwire.schemas import ARTICLE_KEY, ARTICLE_VALUES

_WRITE_ORDER = ("version", "write_id")


def _content_struct() -> Column:
    return struct(*ARTICLE_VALUES).alias("content")


def validate_primary_keys(df: DataFrame) -> DataFrame:
    """Add ``reason``, identifying the first missing primary key field, or null for a valid key."""
    reason = (
        when(isnull("category") | (col("category") == ""), "no_category")
        .when(isnull("publishedat"), "no_time")
        .when(isnull("new_id"), "no_id")
    )
    return df.withColumn("reason", reason)


def _lookup_stored_content(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the stored ``content`` for the keys in ``writes``, possibly with false positives."""
    candidates, _ = split_by_keys(stored, writes, ARTICLE_KEY)
    return candidates.select(*ARTICLE_KEY, _content_struct())


def build_change_log(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Return each write's ``effect`` (insert, update, same or rejected) and old title and URL."""
    valid, invalid = split_invalid(validate_primary_keys(writes))
    applied = valid.dropDuplicates(["write_id"]).select(
        *ARTICLE_KEY, *_WRITE_ORDER, _content_struct()
    )
    written_keys = valid.select(*ARTICLE_KEY).distinct()
    existing = _lookup_stored_content(stored, writes).join(
        written_keys, list(ARTICLE_KEY), "left_semi"
    )

    # A stored row has a null version, so it sorts before every write to its key.
    states = applied.unionByName(existing, allowMissingColumns=True)
    history = OrderedGroups.of(states, ARTICLE_KEY, _WRITE_ORDER).scan(
        old=previous_non_null("content")
    )
    effect = (
        when(isnull("old"), "insert")
        .when(equal_null("old", "content"), "same")
        .otherwise("update")
    )
    effects = history.rows.where("write_id IS NOT NULL").select(
        "write_id",
        "version",
        effect.alias("effect"),
        col("old.title").alias("old_title"),
        col("old.url").alias("old_url"),
    )
    rejections = invalid.select(
        "write_id", "version", lit("rejected").alias("effect")
    ).distinct()
    return effects.unionByName(rejections, allowMissingColumns=True)


def diff_since_version(
    stored: DataFrame, writes: DataFrame, since_version: int
) -> DataFrame:
    """Return the keys added or changed after ``since_version``, with their changed columns."""
    valid, _ = split_invalid(validate_primary_keys(writes))
    state = struct(*_WRITE_ORDER, _content_struct())
    upserted = (
        valid.groupBy(*ARTICLE_KEY)
        .agg(
            F.max(state).alias("latest"),
            F.max(when(col("version") <= since_version, state)).alias("earlier"),
        )
        .where(col("latest.version") > since_version)
    )
    old = coalesce("earlier.content", "content")
    new = col("latest.content")
    changed_columns = (
        when(~old[name].eqNullSafe(new[name]), name) for name in ARTICLE_VALUES
    )
    return (
        upserted.join(_lookup_stored_content(stored, writes), list(ARTICLE_KEY), "left")
        .where(~old.eqNullSafe(new))
        .select(
            *ARTICLE_KEY,
            when(old.isNull(), "added").otherwise("changed").alias("change"),
            when(old.isNotNull(), concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            "latest.version",
        )
    )


def overwritten_articles(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Return URLs lost from a category because later writes overwrote all of their keys."""
    valid, _ = split_invalid(validate_primary_keys(writes))
    cols = [*ARTICLE_KEY, "url"]
    candidates, unaffected = split_by_keys(stored.select(*cols), writes, ARTICLE_KEY)
    history = valid.select(*cols, *_WRITE_ORDER).unionByName(
        candidates, allowMissingColumns=True
    )
    latest = first_per_group(
        history, ARTICLE_KEY, ["version DESC", "write_id DESC"]
    ).select(*cols)

    historical = history.select(*cols).distinct().withColumn("is_final", lit(False))
    final = latest.unionByName(unaffected).withColumn("is_final", lit(True))
    return (
        historical.unionByName(final)
        .where("url IS NOT NULL")
        .groupBy("category", "url")
        .agg(
            count("*").alias("n_keys"),
            F.min("publishedat").alias("first_published"),
            bool_or("is_final").alias("survives"),
        )
        .where("NOT survives")
        .drop("survives")
    )
