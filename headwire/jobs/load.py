"""Bulk loads into the article table: upserts, inserts, merges and redeliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    uuid,
    when,
)

from headwire.operators.imports import (
    filter_newer_imports,
    with_random_ids,
    with_url_ids,
)
from headwire.operators.ingest import split_invalid, with_reject_reason
from headwire.operators.messages import parse_published
from headwire.operators.ranking import first_per_group
from headwire.operators.responses import flatten_articles, explode_articles
from headwire.operators.skew import dimension_join, salted_join, split_by_keys
from headwire.operators.writes import validate_primary_keys
from headwire.schemas import (
    ARTICLE_SCHEMA,
    ARTICLE_COLUMNS,
    ARTICLE_WRITE_SCHEMA,
    MESSAGE_COLUMNS,
)
from headwire.sources.article_table import WRITE_KEY, ArticleTable
from headwire.sources.cassandra import CassandraArticles
from headwire.sources.folders import append
from headwire.sources.keyed_table import KeyedTable
from headwire.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)


def open_rejected_writes(spark: SparkSession, location: str) -> KeyedTable:
    """Open the table of writes rejected for an incomplete key, each with its ``reason``."""
    return KeyedTable(
        spark, location, f"{ARTICLE_WRITE_SCHEMA}, reason STRING", key=["write_id"]
    )


def open_rejected_imports(spark: SparkSession, location: str) -> KeyedTable:
    """Open the table of imports rejected by a merge, each with its ``reason`` and ``n_copies``."""
    schema = f"{ARTICLE_SCHEMA}, reason STRING, n_copies BIGINT"
    return KeyedTable(
        spark, location, schema, key=ARTICLE_COLUMNS, precedence=["n_copies DESC"]
    )


def open_rejected_articles(spark: SparkSession, location: str) -> KeyedTable:
    """Open the table of articles rejected during redelivery, with their raw publish times."""
    fields = ", ".join(f"{column} STRING" for column in (*MESSAGE_COLUMNS, "reason"))
    schema = f"response_id BIGINT, pos BIGINT, {fields}"
    return KeyedTable(spark, location, schema, key=["response_id", "pos"])


def upsert_articles(
    writes: DataFrame, table: ArticleTable, rejects_location: str
) -> None:
    """Upsert by key. The highest ``version``, then ``write_id``, wins regardless of arrival order.

    ``write_id`` is stored in the table's ``seq`` column.
    """
    valid, invalid = split_invalid(validate_primary_keys(writes))
    open_rejected_writes(table.spark, rejects_location).upsert(invalid)
    table.upsert(valid.withColumnRenamed("write_id", "seq"))


def insert_articles(
    imports: DataFrame, table: ArticleTable | CassandraArticles, rejects_location: str
) -> None:
    """Insert every valid import with a new id, including duplicates. This is not idempotent."""
    valid, invalid = split_invalid(with_random_ids(imports))
    append(invalid.drop("new_id"), rejects_location)
    table.ensure().add(valid)


def merge_imports(
    imports: DataFrame, table: ArticleTable, rejects_location: str
) -> None:
    """Merge by category and URL: insert new articles, replace outdated ones and skip the rest.

    Only the table's keys and URLs are read. Inserts and deletes of outdated rows are applied in
    a single write. Merging the same imports again adds no articles or rejects.
    """
    valid, invalid = split_invalid(with_url_ids(imports))
    reject_counts = invalid.groupBy(invalid.columns).agg(count("*").alias("n_copies"))
    open_rejected_imports(table.spark, rejects_location).add_absent(reject_counts)

    is_replacement = col("origin") == "replaced"
    join_keys = ["category", "url"]
    # Resolve the table once. Both steps below only need the rows that may match an import.
    matched, _ = split_by_keys(
        table.current().select(*WRITE_KEY, "url"), valid, join_keys
    )
    existing = materialize(matched)
    accepted, metrics = materialize_with_metrics(
        filter_newer_imports(valid, existing), n_replacing=count_if(is_replacement)
    )
    replacement_keys = accepted.where(is_replacement).select(*join_keys)
    outdated = dimension_join(
        existing, replacement_keys, join_keys, "left_semi", metrics["n_replacing"]
    )
    deletes = outdated.select(*WRITE_KEY, lit(True).alias("deleted"))
    inserts = accepted.withColumn("deleted", lit(False))
    table.apply(inserts.unionByName(deletes, allowMissingColumns=True))


def redeliver_missing(
    responses: DataFrame, table: ArticleTable, rejects_location: str
) -> None:
    """Backfill the latest fetched article for each category and URL missing from the table.

    Their ``origin`` is set to ``redelivered``. A rerun adds no articles or rejects.
    """
    join_keys = ["category", "url"]
    latest_first = ["fetched_at DESC", "response_id DESC", "pos DESC"]
    fetched = flatten_articles(explode_articles(responses)).where("url IS NOT NULL")
    validated = with_reject_reason(
        parse_published(fetched).withColumn("corrupt", lit(False))
    )
    # A unique group key preserves every reject, while valid rows are deduplicated map-side.
    reject_key = when(isnotnull("reason"), struct("response_id", "pos"))
    candidates, n_candidates = materialize_with_count(
        first_per_group(
            validated.withColumn("place", reject_key),
            [*join_keys, "place"],
            latest_first,
        )
    )
    existing_keys = table.current().select(*join_keys).distinct()
    missing = materialize(
        salted_join(candidates, existing_keys, join_keys, "left_anti", n_candidates)
    )
    valid, invalid = split_invalid(missing)
    open_rejected_articles(table.spark, rejects_location).add_absent(invalid)
    table.add(valid.withColumns({"new_id": uuid(), "origin": lit("redelivered")}))
