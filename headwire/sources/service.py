"""Live and replay clients for the headline API.

A service is a function that takes a DataFrame of requests, each with ``category``, ``country`` and
``page_size``, and returns the same rows with ``body`` and ``error`` columns added.
"""

import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.types import StringType, StructField, StructType

from headwire.operators.ranking import first_per_group
from headwire.schemas import POLL_REQUEST_SCHEMA

Service = Callable[[DataFrame], DataFrame]
Fetch = Callable[[str, str, int], str]

# Default request parameters for each poll.
DEFAULT_CATEGORIES = (
    "sports",
    "business",
    "entertainment",
    "health",
    "science",
    "technology",
    "general",
)
DEFAULT_COUNTRIES = ("us",)
DEFAULT_PAGE_SIZE = 5


def build_poll_requests(
    spark: SparkSession,
    categories: Sequence[str] = DEFAULT_CATEGORIES,
    countries: Sequence[str] = DEFAULT_COUNTRIES,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Build the requests for a poll, one per combination of country and category."""
    pairs = enumerate(product(countries, categories), start=1)
    rows = [
        (request_no, category, country, page_size)
        for request_no, (country, category) in pairs
    ]
    return spark.createDataFrame(rows, POLL_REQUEST_SCHEMA)


def make_replay_service(responses: DataFrame) -> Service:
    """Create a service that replays the first response per ``poll_id`` and ``request_no``."""
    join_keys = ["poll_id", "request_no"]
    recorded = responses.select(*join_keys, "response_id", "body", "error")
    deduped = first_per_group(recorded, join_keys, ["response_id"])
    error = (
        when(isnull("response_id"), "no answer").otherwise(col("error")).alias("error")
    )

    def replay_responses(requests: DataFrame) -> DataFrame:
        return requests.join(deduped, join_keys, "left").select(
            *requests.columns, "body", error
        )

    return replay_responses


def make_live_service(fetch: Fetch, concurrency: int = 1) -> Service:
    """Create a service that calls ``fetch(category, country, page_size)`` on the executors.

    At most ``concurrency`` calls run at once. An exception is recorded in that request's ``error``
    column and does not affect other requests.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies, errors = [], []
            for request in batch.to_pylist():
                body = error = None
                try:
                    body = fetch(
                        request["category"], request["country"], request["page_size"]
                    )
                except Exception as exc:
                    error = f"{type(exc).__name__}: {exc}"
                bodies.append(body)
                errors.append(error)
            with_bodies = batch.append_column("body", pa.array(bodies, pa.string()))
            yield with_bodies.append_column("error", pa.array(errors, pa.string()))

    def fetch_responses(requests: DataFrame) -> DataFrame:
        response_fields = [
            StructField(name, StringType()) for name in ("body", "error")
        ]
        return requests.repartition(concurrency).mapInArrow(
            fetch_partition, StructType(requests.schema.fields + response_fields)
        )

    return fetch_responses


def make_http_fetcher(
    endpoint: str, api_key: str, timeout_seconds: float = 30
) -> Fetch:
    """Create a fetcher that sends one GET per request, without pagination or retries.

    The fetcher raises on an HTTP status of 400 or above.
    """
    parsed_url = urllib.parse.urlsplit(endpoint)
    if parsed_url.scheme not in ("http", "https") or any(c.isspace() for c in endpoint):
        raise ValueError(f"{endpoint!r} is not a web address.")

    def fetch(category: str, country: str, page_size: int) -> str:
        # The query parameter names are defined by the API.
        params = {
            "apiKey": api_key,
            "category": category,
            "country": country,
            "pageSize": page_size,
        }
        query = urllib.parse.urlencode(
            [*urllib.parse.parse_qsl(parsed_url.query), *params.items()]
        )
        url = parsed_url._replace(query=query).geturl()
        with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
            return response.read().decode("utf-8")

    return fetch
