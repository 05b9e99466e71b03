"""Write and maintenance operations on the article table."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from headwire.jobs import load, maintain, serve
from headwire.operators import writes
from headwire.schemas import ARTICLE_COLUMNS
from headwire.sources.article_table import ArticleTable
from headwire.sources.dataset import read_table
from headwire.streaming.replay import in_deliveries, replay
from headwire.streaming.runtime import AVAILABLE_NOW_TRIGGER
from headwire.streaming.upsert import start_upserts
from headwire.workspace import new_scratch_path

ARCHIVE_BEFORE = datetime(2024, 3, 10, tzinfo=UTC)

# (category, optional publisher) pairs.
EXAMPLE_REQUESTS = (
    ("health", None),
    ("entertainment", None),
    ("health", "Sewuv Wire"),
    ("Sports", None),
    ("travel", None),
)


def _read_stored_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_articles")


def _read_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "article_writes")


def _create_loaded_table(
    spark: SparkSession, data_dir: str, folder: str
) -> ArticleTable:
    table = ArticleTable(spark, f"{folder}/articles")
    table.add(_read_stored_articles(spark, data_dir))
    return table


def _create_upserted_table(
    spark: SparkSession, data_dir: str, folder: str
) -> ArticleTable:
    table = _create_loaded_table(spark, data_dir, folder)
    load.upsert_articles(
        _read_writes(spark, data_dir), table, f"{folder}/rejected_writes"
    )
    return table


def upsert_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending writes into a copy of the article table.

    Returns one row per key. ``version`` comes from the latest write, or is null if there was none.
    """
    table = _create_upserted_table(spark, data_dir, new_scratch_path(spark, "upsert"))
    return table.current().select(*ARTICLE_COLUMNS, "version")


def stream_upsert(
    spark: SparkSession, data_dir: str, n_deliveries: int = 3
) -> DataFrame:
    """Upsert a stream of writes into an empty article table, restarting between input batches.

    Each key keeps its latest write, even if writes are duplicated or arrive out of order.
    """
    folder = new_scratch_path(spark, "stream-upsert")
    writes_path = f"{folder}/writes"
    table_path = f"{folder}/articles"
    replay(
        {
            writes_path: in_deliveries(
                _read_writes(spark, data_dir), "write_id", n_deliveries
            )
        },
        lambda: start_upserts(
            spark,
            writes_path,
            table_path,
            f"{folder}/checkpoint",
            AVAILABLE_NOW_TRIGGER,
        ),
    )
    articles_df = (
        ArticleTable(spark, table_path).current().withColumnRenamed("seq", "write_id")
    )
    return articles_df.select(*ARTICLE_COLUMNS, "version", "write_id")


def insert_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the imports into a new article table without deduplication.

    Each row gets a random ID, so no row overwrites another.
    """
    folder = new_scratch_path(spark, "insert")
    table = ArticleTable(spark, f"{folder}/articles")
    load.insert_articles(
        read_table(spark, data_dir, "article_imports"), table, f"{folder}/rejects"
    )
    return table.current().select(*ARTICLE_COLUMNS)


def merge_new_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the imports into a copy of the article table.

    An import is applied only if its URL is new to the category or it is newer than every stored
    copy. ``origin`` marks each row as ``added``, ``replaced`` or ``kept``.
    """
    folder = new_scratch_path(spark, "merge")
    table = _create_loaded_table(spark, data_dir, folder)
    load.merge_imports(
        read_table(spark, data_dir, "article_imports"), table, f"{folder}/rejects"
    )
    return table.current().selectExpr(
        *ARTICLE_COLUMNS, "coalesce(origin, 'kept') AS origin"
    )


def compact_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the article table to one row per category and URL, writing to a new directory.

    Repeated polling stores duplicates; ``n_copies`` is each article's row count before compaction.
    """
    return maintain.compact_articles(
        _read_stored_articles(spark, data_dir), new_scratch_path(spark, "compacted")
    )


def archive_old_articles(
    spark: SparkSession, data_dir: str, before: datetime = ARCHIVE_BEFORE
) -> DataFrame:
    """Split a copy of the article table into a live table and a monthly archive.

    Returns row counts for both by category and month, to verify that no rows were lost.
    """
    folder = new_scratch_path(spark, "archive")
    live_table = _create_loaded_table(spark, data_dir, folder)
    archive_table = maintain.open_archive_table(spark, f"{folder}/archive")
    maintain.archive_articles(live_table, archive_table, before)
    return maintain.build_manifest(live_table, archive_table)


def redeliver_missing_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the article table from the landed responses and return the added rows.

    These are the articles that were fetched but lost in the topic or the consumer.
    """
    folder = new_scratch_path(spark, "redeliver")
    table = _create_loaded_table(spark, data_dir, folder)
    load.redeliver_missing(
        read_table(spark, data_dir, "api_responses"), table, f"{folder}/rejects"
    )
    return table.current().where("origin = 'redelivered'").select(*ARTICLE_COLUMNS)


def serve_dashboard_request(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[tuple[str, str | None]] = EXAMPLE_REQUESTS,
) -> DataFrame:
    """Serve single-category requests from a persisted table with pending changes.

    Each page reads only its category's partitions, and ``selector`` lists all categories based on
    the partition directory names.
    """
    table = _create_upserted_table(spark, data_dir, new_scratch_path(spark, "serve"))
    selector = lit(",".join(table.categories())).alias("selector")
    page_columns = (
        "category",
        "pos",
        "n_shown",
        "publishedat",
        "title",
        "description",
        "source",
        "url",
    )
    page_dfs = (
        serve.get_first_page(table, *request).select(
            lit(request_no).cast("bigint").alias("request_no"), *page_columns, selector
        )
        for request_no, request in enumerate(requests, start=1)
    )
    return reduce(DataFrame.unionByName, page_dfs)


def verify_article_table(
    spark: SparkSession, data_dir: str, before: datetime = ARCHIVE_BEFORE
) -> DataFrame:
    """Run an upsert, merge and archive on one table, then query it by its registered name.

    Returns one row of counts per category, as a SQL client would see them.
    """
    folder = new_scratch_path(spark, "verify")
    table = _create_upserted_table(spark, data_dir, folder)
    imports_df = read_table(spark, data_dir, "article_imports")
    load.merge_imports(imports_df, table, f"{folder}/rejected_imports")
    maintain.archive_articles(
        table, maintain.open_archive_table(spark, f"{folder}/archive"), before
    )
    return maintain.summarize_category_inventory(spark, table.name)


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change log with one row per pending write, without applying the writes.

    ``effect`` is ``insert``, ``update``, ``same`` or ``rejected``. Each row also includes the key's
    previous title and URL.
    """
    return writes.build_change_log(
        _read_stored_articles(spark, data_dir), _read_writes(spark, data_dir)
    )


def table_version_diff(
    spark: SparkSession, data_dir: str, since_version: int = 12
) -> DataFrame:
    """Return the net changes after ``since_version``, for consumers that maintain a replica.

    Rows that were updated and then reverted are excluded.
    """
    return writes.diff_since_version(
        _read_stored_articles(spark, data_dir),
        _read_writes(spark, data_dir),
        since_version,
    )


def overwritten_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the articles that the pending writes would overwrite.

    Duplicate IDs can cause key collisions between unrelated articles. A URL is lost from a category
    once all of its rows are overwritten by other articles.
    """
    return writes.overwritten_articles(
        _read_stored_articles(spark, data_dir), _read_writes(spark, data_dir)
    )
