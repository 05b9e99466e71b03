"""Article table maintenance: removing duplicates and archiving old articles."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, struct

from headwire.functions.times import utc_month
from headwire.schemas import ARTICLE_SCHEMA, ARTICLE_COLUMNS
from headwire.sources.article_table import ArticleTable
from headwire.sources.folders import write_by_category
from headwire.sources.keyed_table import KeyedTable
from headwire.workspace import observe_metrics


def compact_articles(articles: DataFrame, location: str) -> DataFrame:
    """Write a new table with the earliest row per category and URL, and return it.

    ``n_copies`` is the number of rows in each group before deduplication.
    """
    deduplicated = articles.groupBy("category", "url").agg(
        F.min(struct("publishedat", "new_id", "title", "description", "source")).alias(
            "kept"
        ),
        count("*").alias("n_copies"),
    )
    compacted = deduplicated.select("*", "kept.*").select(*ARTICLE_COLUMNS, "n_copies")
    return write_by_category(compacted, location)


def open_archive_table(spark: SparkSession, location: str) -> KeyedTable:
    """Open the article archive, partitioned by publish month."""
    return KeyedTable(
        spark,
        location,
        f"{ARTICLE_SCHEMA}, version BIGINT, seq BIGINT, publish_month DATE",
        key=("publish_month", "publishedat", "new_id", "category"),
        precedence=("version DESC", "seq DESC"),
        partition_by=["publish_month"],
    )


def archive_articles(
    live_table: ArticleTable, archive_table: KeyedTable, before: datetime
) -> int:
    """Move articles published before the cutoff to the archive, and return the number moved.

    Their weekly partitions are rewritten only after the archive write succeeds, and later
    partitions are untouched. A failure between the two steps loses no data, and the next run
    completes the move without creating duplicates.
    """
    expired = live_table.published_before(before).withColumn(
        "publish_month", utc_month("publishedat")
    )
    # Rebalancing splits a large month across tasks and writes a small one as a single file, with no
    # sampling pass. Rows are counted after the shuffle, where a retried task counts only once.
    rebalanced, observation = observe_metrics(
        expired.hint("rebalance", "publish_month"), n_rows=count("*")
    )
    archive_table.upsert(rebalanced)
    if n_archived := observation.get["n_rows"]:
        live_table.remove_before(before)
    return n_archived


def _inventory_aggregates() -> list[Column]:
    return [
        count("*").alias("n_rows"),
        count_distinct("url").alias("n_urls"),
        F.min("publishedat").alias("first_published"),
        F.max("publishedat").alias("last_published"),
    ]


def summarize_category_inventory(spark: SparkSession, table_name: str) -> DataFrame:
    """Return row counts, URL counts and publish time ranges per category of a catalog table."""
    return spark.table(table_name).groupBy("category").agg(*_inventory_aggregates())


def build_manifest(live_table: ArticleTable, archive_table: KeyedTable) -> DataFrame:
    """Summarize the live and archive tiers by category and publish month."""
    live_rows, archived_rows = (
        table.current().select(
            lit(tier).alias("tier"), "category", "publishedat", "url"
        )
        for tier, table in (("live", live_table), ("archive", archive_table))
    )
    return (
        live_rows.unionByName(archived_rows)
        .groupBy("tier", "category", utc_month("publishedat").alias("publish_month"))
        .agg(*_inventory_aggregates())
    )
