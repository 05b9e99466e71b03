"""Prepare typed articles imported from outside the topic for the article table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnull, lit, sha2, uuid, when

from headwire.functions.times import truncate_to_millis
from headwire.operators.ranking import first_per_group
from headwire.operators.writes import validate_primary_keys

_IMPORT_PRECEDENCE = (
    "publishedat DESC",
    "title DESC",
    "description DESC",
    "source DESC",
)


def _to_article_rows(imports: DataFrame, new_id: Column) -> DataFrame:
    columns = {"publishedat": truncate_to_millis("published_at"), "new_id": new_id}
    return validate_primary_keys(imports.withColumns(columns).drop("published_at"))


def with_random_ids(imports: DataFrame) -> DataFrame:
    """Convert imports to article rows with a random UUID and a reject ``reason`` column."""
    return _to_article_rows(imports, uuid())


def with_url_ids(imports: DataFrame) -> DataFrame:
    """Convert imports to article rows with an id derived from the URL, which is required."""
    new_id = when(col("url") != "", concat(lit("import-"), sha2("url", 256)))
    return _to_article_rows(imports, new_id).replace(
        "no_id", "no_url", subset=["reason"]
    )


def filter_newer_imports(imports: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep the latest import per category and URL, unless a stored row is at least as recent.

    ``origin`` is ``added`` for a new article and ``replaced`` for one that is newer than every
    stored version.
    """
    keys = ["category", "url"]
    latest_stored = stored.groupBy(*keys).agg(
        F.max("publishedat").alias("newest_stored")
    )
    origin = when(isnull("newest_stored"), "added").otherwise("replaced")
    return (
        first_per_group(imports, keys, _IMPORT_PRECEDENCE)
        .join(latest_stored, keys, "left")
        .where("newest_stored IS NULL OR publishedat > newest_stored")
        .select(*imports.columns, origin.alias("origin"))
    )
