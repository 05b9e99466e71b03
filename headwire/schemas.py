"""Explicit schemas. Types are never inferred, so a category such as ``007`` stays a string."""

POLL_REQUEST_SCHEMA = (
    "request_no BIGINT, category STRING, country STRING, page_size INT"
)

RESPONSE_SCHEMA = (
    "response_id BIGINT, run_id BIGINT, poll_id BIGINT, request_no BIGINT, category STRING, "
    "country STRING, fetched_at TIMESTAMP, body STRING, error STRING"
)

# Full and URL-only schemas for an element of a response body's ``articles`` array.
RESPONSE_ARTICLE_SCHEMA = (
    "STRUCT<title: STRING, description: STRING, url: STRING, publishedAt: STRING, "
    "source: STRUCT<name: STRING>>"
)
RESPONSE_LINK_SCHEMA = "STRUCT<url: STRING>"

# Maps each field of a serialized message to its decoded column name.
MESSAGE_FIELDS = {
    "title": "title",
    "description": "description",
    "url": "url",
    "publishedAt": "published_raw",
    "source": "source",
    "category": "category",
}
MESSAGE_COLUMNS = tuple(MESSAGE_FIELDS.values())
MESSAGE_SCHEMA = "STRUCT<" + ", ".join(f"{key}: STRING" for key in MESSAGE_FIELDS) + ">"

TOPIC_RECORD_SCHEMA = (
    "seq BIGINT, batch_id BIGINT, partition_no BIGINT, offset_no BIGINT, sent_at TIMESTAMP, "
    "value BINARY"
)

TOPIC_RECEIPT_SCHEMA = "seq BIGINT, received_at TIMESTAMP"

ARTICLE_SCHEMA = (
    "category STRING, publishedat TIMESTAMP, new_id STRING, title STRING, description STRING, "
    "url STRING, source STRING"
)
ARTICLE_KEY = ("category", "publishedat", "new_id")
ARTICLE_VALUES = ("title", "description", "url", "source")
ARTICLE_COLUMNS = ARTICLE_KEY + ARTICLE_VALUES

ARTICLE_WRITE_SCHEMA = f"write_id BIGINT, version BIGINT, {ARTICLE_SCHEMA}"

ARTICLE_IMPORT_SCHEMA = (
    "title STRING, description STRING, url STRING, published_at TIMESTAMP, source STRING, "
    "category STRING"
)

CATEGORY_STYLE_SCHEMA = "category STRING, color STRING"

FEED_VIEW_SCHEMA = "view_id BIGINT, session_id BIGINT, viewed_at TIMESTAMP, category STRING, source STRING"
