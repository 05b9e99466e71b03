"""Consume topic records into the article table, with an audit trail."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, current_timestamp, expr, lit, when

from headwire.operators.ingest import (
    BATCH_DEDUP_KEYS,
    raise_if_invalid,
    split_invalid,
    prepare_records,
)
from headwire.schemas import ARTICLE_KEY
from headwire.sources import paths
from headwire.sources.article_table import ArticleTable
from headwire.sources.cassandra import CassandraArticles
from headwire.sources.folders import append, read_folder
from headwire.sources.keyed_table import KeyedTable
from headwire.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

BACKLOG_BATCH_ID = -1

_REJECT_SCHEMA = (
    "seq BIGINT, batch_id BIGINT, reason STRING, category STRING, published_raw STRING, "
    "publishedat TIMESTAMP, url STRING, value BINARY"
)
_BATCH_LOG_SCHEMA = "batch_id BIGINT, partition_no BIGINT, n_records BIGINT, last_seq BIGINT, received_at TIMESTAMP"

ArticleSink = ArticleTable | CassandraArticles


class Receipt(NamedTuple):
    """A micro-batch's article changes, whether written by this attempt or an earlier one."""

    stored: DataFrame
    # Articles deleted because a lower-seq duplicate from the same batch arrived, if any.
    displaced: DataFrame | None


class Consumer:
    """Deduplicates each batch, storing valid records as articles and invalid ones as rejects.

    ``table`` is a table object or the path of a Parquet table. The ``audit`` folder, by default
    next to that path, holds the reject table and the batch log. With ``strict``, a micro-batch
    containing an invalid record raises before any of its articles are written.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: str | ArticleSink,
        audit: str | None = None,
        strict: bool = False,
    ) -> None:
        articles = ArticleTable(spark, table) if isinstance(table, str) else table
        if audit is None and not isinstance(articles, ArticleTable):
            raise ValueError("A table in a database needs an audit folder.")
        audit = audit or f"{articles.location}_audit"
        self.spark = spark
        self.strict = strict
        self.articles = articles.ensure()
        self.rejects = KeyedTable(
            spark, f"{audit}/rejects", _REJECT_SCHEMA, key=["seq"]
        )
        self._batch_log = f"{audit}/batches"
        self._newest_batch: int | None = None
        # High-water mark per broker partition: the highest seq that may have been stored.
        self._positions: dict[int | None, int] = {}
        if paths.exists(spark, self._batch_log):
            self._advance(
                read_folder(spark, self._batch_log, _BATCH_LOG_SCHEMA), "last_seq"
            )

    def batch_log(self) -> DataFrame:
        """Return the record count for each batch in each micro-batch, including replays."""
        log_entries = read_folder(self.spark, self._batch_log, _BATCH_LOG_SCHEMA)
        return log_entries.groupBy("batch_id", "received_at").agg(
            F.sum("n_records").alias("n_records")
        )

    def consume(
        self, records: DataFrame, whole_batches: bool = False
    ) -> Receipt | None:
        """Process one micro-batch, which may contain several batches, a partial batch or a replay.

        The records are read once. Unless ``whole_batches`` is set, a batch that may have been seen
        before is deduplicated against its stored rows. The database sink does not support deletes,
        so it treats each partial batch as a separate batch. An empty micro-batch writes nothing.

        A micro-batch entirely above the logged high-water marks has only new keys, so it can be
        appended without key resolution. Any other micro-batch is upserted.
        """
        changes, metrics = materialize_with_metrics(
            prepare_records(records).withColumns(
                {"deleted": lit(False), "pending": lit(True)}
            ),
            n_records=F.sum("n_copies"),
            first=F.min("batch_id"),
            last=F.max("batch_id"),
            **_change_counts(),
        )
        if not metrics["n_records"]:
            log.info("The delivery is empty; nothing to write.")
            return None
        log.info(
            "Received %(n_records)d records in batches %(first)d to %(last)d.", metrics
        )

        may_overlap = (
            self._newest_batch is not None and metrics["first"] <= self._newest_batch
        )
        is_parquet = isinstance(self.articles, ArticleTable)
        is_new = self._advance(changes, "seq")
        self._log_batches(changes)
        if may_overlap and not whole_batches and is_parquet:
            existing = self._earlier_survivors(metrics["first"], metrics["last"])
            changes, metrics = materialize_with_metrics(
                _deduplicate_against_existing(changes, existing), **_change_counts()
            )

        valid, invalid = split_invalid(changes)
        if metrics["n_rejects"]:
            if self.strict:
                raise_if_invalid(invalid.where("pending AND NOT deleted"))
            self.rejects.apply(invalid.where("pending"))
        if metrics["n_displaced"] or (
            metrics["n_articles"] and is_parquet and not is_new
        ):
            self.articles.apply(valid.where("pending"))
        elif metrics["n_articles"]:
            self.articles.add(valid.where("pending"))
        log.info(
            "Wrote %(n_articles)d changes to articles and %(n_rejects)d to rejects.",
            metrics,
        )
        superseded = valid.where("deleted") if metrics["n_displaced"] else None
        return Receipt(valid.where("NOT deleted"), superseded)

    def _advance(self, df: DataFrame, seq_col: str) -> bool:
        """Advance the high-water marks and return whether all rows are above the previous marks."""
        seq_ranges = df.groupBy("partition_no").agg(
            F.min(seq_col), F.max(seq_col), F.max("batch_id")
        )
        is_new = True
        for partition, min_seq, max_seq, max_batch_id in seq_ranges.collect():
            high_water_mark = self._positions.get(partition, min_seq - 1)
            is_new &= min_seq > high_water_mark
            self._positions[partition] = max(high_water_mark, max_seq)
            if self._newest_batch is None or max_batch_id > self._newest_batch:
                self._newest_batch = max_batch_id
        return is_new

    def _log_batches(self, deduplicated: DataFrame) -> None:
        """Log each batch before writing its articles, so the log covers every stored article."""
        log_entries = deduplicated.groupBy("batch_id", "partition_no").agg(
            F.sum("n_copies").alias("n_records"), F.max("seq").alias("last_seq")
        )
        append(
            log_entries.withColumn("received_at", current_timestamp()), self._batch_log
        )

    def _earlier_survivors(self, first_batch: int, last_batch: int) -> DataFrame:
        in_range = col("batch_id").between(first_batch, last_batch) & ~col("deleted")
        stored = (
            self.articles.log()
            .where(in_range)
            .select("seq", *BATCH_DEDUP_KEYS, *ARTICLE_KEY)
        )
        rejected = (
            self.rejects.log()
            .where(in_range)
            .select("seq", *BATCH_DEDUP_KEYS, "reason")
        )
        return stored.unionByName(rejected, allowMissingColumns=True)


def _change_counts() -> dict[str, Column]:
    return {
        "n_articles": count_if(expr("pending AND reason IS NULL")),
        "n_rejects": count_if(expr("pending AND reason IS NOT NULL")),
        "n_displaced": count_if(expr("deleted AND reason IS NULL")),
    }


def _deduplicate_against_existing(
    incoming: DataFrame, existing: DataFrame
) -> DataFrame:
    """Deduplicate incoming records against existing ones with the same batch and URL.

    The lowest ``seq`` is kept, and a superseded existing row is marked ``deleted``. A kept row that
    is already written is not ``pending``. Each micro-batch adds at most one row per window partition.
    """
    seq = col("seq")
    is_existing = col("deleted")
    window = Window.partitionBy(*BATCH_DEDUP_KEYS)
    min_seq = F.min(seq).over(window)
    min_existing_seq = F.min(when(is_existing, seq)).over(window)
    return (
        incoming.unionByName(
            existing.withColumn("deleted", lit(True)), allowMissingColumns=True
        )
        .withColumns(
            {
                "winner": min_seq,
                "pending": is_existing | ~seq.eqNullSafe(min_existing_seq),
            }
        )
        .where("IF(deleted, seq > winner, seq = winner)")
        .drop("winner")
    )


def load_backlog(records: DataFrame, consumer: Consumer) -> None:
    """Consume all of a topic's retained records as one batch. This is idempotent."""
    consumer.consume(
        records.withColumn("batch_id", lit(BACKLOG_BATCH_ID).cast("bigint"))
    )
