"""Streaming upserts into the article table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from headwire.jobs.load import upsert_articles
from headwire.schemas import ARTICLE_WRITE_SCHEMA
from headwire.sources.article_table import ArticleTable
from headwire.sources.folders import (
    MAX_MICRO_BATCH_BYTES,
    require_batch_files_exist,
    stream_folder,
)
from headwire.streaming.runtime import TEN_SECOND_TRIGGER, Trigger, start


def start_upserts(
    spark: SparkSession,
    writes_location: str,
    table_location: str,
    checkpoint: str,
    trigger: Trigger = TEN_SECOND_TRIGGER,
    rejects_location: str | None = None,
    delivery_bytes: int = MAX_MICRO_BATCH_BYTES,
) -> StreamingQuery:
    """Upsert writes into the table as they land, tolerating duplicate and out-of-order writes.

    Each write carries its own precedence, so the stream is stateless.
    """
    table = ArticleTable(spark, table_location).ensure()
    rejects_path = rejects_location or f"{table.location}_audit/rejected_writes"

    def upsert_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        require_batch_files_exist(spark, checkpoint, micro_batch_id)
        upsert_articles(batch_df, table, rejects_path)

    writes_df = stream_folder(
        spark, writes_location, ARTICLE_WRITE_SCHEMA, delivery_bytes
    )
    return start(writes_df, upsert_batch, checkpoint, trigger)
