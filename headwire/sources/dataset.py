"""Input tables in a data directory, with one ``<table>.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from headwire import schemas

TABLE_SCHEMAS = {
    "poll_requests": schemas.POLL_REQUEST_SCHEMA,
    "api_responses": schemas.RESPONSE_SCHEMA,
    "topic_records": schemas.TOPIC_RECORD_SCHEMA,
    "topic_receipts": schemas.TOPIC_RECEIPT_SCHEMA,
    "stored_articles": schemas.ARTICLE_SCHEMA,
    "article_writes": schemas.ARTICLE_WRITE_SCHEMA,
    "article_imports": schemas.ARTICLE_IMPORT_SCHEMA,
    "category_styles": schemas.CATEGORY_STYLE_SCHEMA,
    "feed_views": schemas.FEED_VIEW_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def table_glob(data_dir: str, table_name: str) -> str:
    """Return a glob that lets a stream read a table in place, even if it is a single file."""
    return f"{data_dir}/{{{table_name}.parquet}}"
