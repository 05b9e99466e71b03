"""The topic's wire format: one UTF-8 JSON object of six nullable strings per article."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, to_json, try_validate_utf8

from headwire.functions.json_text import with_json_object
from headwire.functions.times import iso_time
from headwire.schemas import MESSAGE_SCHEMA, MESSAGE_COLUMNS, MESSAGE_FIELDS


def value_text() -> Column:
    """Return a record's ``value`` as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(col("value").cast("string"))


def encode_messages(articles: DataFrame) -> DataFrame:
    """Replace the six message columns with a JSON-serialized ``value``, including null fields."""
    message = struct(
        *(col(column).alias(key) for key, column in MESSAGE_FIELDS.items())
    )
    payload = to_json(message, {"ignoreNullFields": "false"})
    return articles.withColumn("value", payload.cast("binary")).drop(*MESSAGE_COLUMNS)


def parse_published(messages: DataFrame) -> DataFrame:
    """Parse ``published_raw`` as an ISO timestamp into ``publishedat``; null if parsing fails."""
    return messages.withColumn("publishedat", iso_time("published_raw"))


def decode_messages(records: DataFrame) -> DataFrame:
    """Add the six message columns, ``publishedat`` and ``corrupt``. Bad records never fail the job.

    Keys are case-sensitive, unknown keys are ignored, and non-string values are returned as JSON
    text. A null or blank record yields six nulls. Any other record that is not a complete JSON
    object also yields six nulls and is flagged as ``corrupt``.
    """
    parsed = with_json_object(records, "_message", value_text(), MESSAGE_SCHEMA)
    messages = parsed.selectExpr(
        "* EXCEPT (_message)",
        *(f"_message.{key} AS {column}" for key, column in MESSAGE_FIELDS.items()),
        r"_message IS NULL AND value IS NOT NULL AND CAST(value AS STRING) RLIKE r'\S' AS corrupt",
    )
    return parse_published(messages)
