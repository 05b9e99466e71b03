"""Parse nested headline API responses into flat article rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, isnull, posexplode, when, zeroifnull

from headwire.functions.json_text import parse_array_lenient, with_json_object
from headwire.schemas import RESPONSE_ARTICLE_SCHEMA, RESPONSE_LINK_SCHEMA


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by ``response_id``."""
    return responses.dropDuplicates(["response_id"])


def parse_bodies(
    responses: DataFrame, element_schema: str = RESPONSE_ARTICLE_SCHEMA
) -> DataFrame:
    """Replace ``body`` with ``failed``, ``n_articles`` and an ``articles`` array.

    Articles are parsed with ``element_schema``. A response is marked failed if it has an error or
    its body is not a complete JSON object. Nearly every body matches the schema and is parsed once.
    On a schema mismatch, the body is reparsed element by element, so an element or source of the
    wrong type loses only its own values.
    """
    body = when(isnull("error"), col("body"))
    pages = with_json_object(
        responses, "_page", body, f"STRUCT<articles: ARRAY<{element_schema}>>"
    )
    unparsed_body = when(isnull("_page"), body)
    pages = with_json_object(
        pages, "_misfit", unparsed_body, "STRUCT<articles: STRING>"
    )

    fallback_articles = parse_array_lenient(col("body"), "articles", element_schema)
    articles = when(isnull("_misfit"), col("_page.articles")).otherwise(
        fallback_articles
    )
    return (
        pages.withColumns(
            {"failed": isnull("_page") & isnull("_misfit"), "articles": articles}
        )
        .withColumn("n_articles", zeroifnull(array_size("articles")).cast("bigint"))
        .drop("body", "_page", "_misfit")
    )


def get_response_outcomes(responses: DataFrame) -> DataFrame:
    """Return one row per response with ``failed`` and ``n_articles``, without shuffling bodies."""
    return deduplicate_responses(
        parse_bodies(responses, RESPONSE_LINK_SCHEMA).drop("articles")
    )


def explode_articles(responses: DataFrame) -> DataFrame:
    """Explode each response into one row per ``article``, with a 1-based ``pos``."""
    return (
        parse_bodies(responses)
        .select("*", posexplode("articles").alias("pos", "article"))
        .withColumn("pos", col("pos").cast("bigint") + 1)
        .drop("error", "failed", "articles", "n_articles")
    )


def flatten_articles(df: DataFrame) -> DataFrame:
    """Flatten the ``article`` struct into message columns, keeping the requested category."""
    return df.withColumns(
        {
            "title": col("article.title"),
            "description": col("article.description"),
            "url": col("article.url"),
            "published_raw": col("article.publishedAt"),
            "source": col("article.source.name"),
        }
    ).drop("article")


def extract_articles(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and return their articles as flat rows."""
    return flatten_articles(explode_articles(deduplicate_responses(responses)))
