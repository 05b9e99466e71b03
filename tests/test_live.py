"""Tests for the live producer and consumer, using fakes for the service, broker and database.

All addresses, keys and passwords here are dummy test values.
"""

import io
import json
import urllib.request
from urllib.parse import parse_qs, urlsplit

import pytest

from headwire.jobs.produce import fetch_responses, publish_messages, open_response_table
from headwire.schemas import RESPONSE_SCHEMA
from headwire.sources.cassandra import (
    CONNECTOR_CATALOG,
    CassandraArticles,
    catalog_settings,
)
from headwire.sources.service import (
    make_live_service,
    make_http_fetcher,
    build_poll_requests,
)
from headwire.sources.topics import FolderTopic, KafkaTopic, open_topic
from headwire.streaming.consumer import start_kafka_to_cassandra
from headwire.streaming.producer import start_live_producer
from headwire.streaming.runtime import AVAILABLE_NOW_TRIGGER
from tests.stand_in_broker import FakeBroker
from tests.support import make_df, make_response, collect_sorted_rows

IMMEDIATE_TRIGGER = {"processingTime": "0 seconds"}


def patchy_fetch(category, country, page_size):
    if category == "science":
        raise TimeoutError("no answer in time")
    page = [{"url": f"{country}/{category}/{i}"} for i in range(page_size)]
    return json.dumps({"articles": page})


@pytest.fixture
def broker(spark, tmp_path):
    spark.dataSource.register(FakeBroker)
    return KafkaTopic(spark, str(tmp_path), "headlines", connector=FakeBroker.name())


def test_failed_request_does_not_affect_other_requests(spark, tmp_path):
    response_table = open_response_table(spark, f"{tmp_path}/responses")
    requests = build_poll_requests(spark).selectExpr("*", "1 AS poll_id")
    fetch_responses(
        requests, make_live_service(patchy_fetch, concurrency=2), response_table
    )
    assert (
        response_table.read().where("body IS NOT NULL AND error IS NULL").count() == 6
    )
    assert collect_sorted_rows(
        response_table.read().where("body IS NULL"), "category", "error"
    ) == [("science", "TimeoutError: no answer in time")]


def test_request_url_includes_category_country_and_page_size(monkeypatch):
    monkeypatch.setattr(
        urllib.request, "urlopen", lambda url, timeout: io.BytesIO(url.encode())
    )
    request_url = make_http_fetcher(
        "https://service.example/top?lang=en", "made-up-key"
    )("a&b", "us", 5)
    assert parse_qs(urlsplit(request_url).query) == {
        "lang": ["en"],
        "apiKey": ["made-up-key"],
        "category": ["a&b"],
        "country": ["us"],
        "pageSize": ["5"],
    }
    with pytest.raises(ValueError, match="web address"):
        make_http_fetcher("file:///secrets", "made-up-key")


def test_each_poll_republishes_articles_to_broker(spark, tmp_path, broker):
    requests = build_poll_requests(spark, ["health", "science"], ["us"], page_size=2)
    service = make_live_service(patchy_fetch)
    producer_dir = f"{tmp_path}/producer"
    for _ in range(2):
        poll_query, publish_query = start_live_producer(
            requests,
            service,
            broker,
            producer_dir,
            AVAILABLE_NOW_TRIGGER,
            IMMEDIATE_TRIGGER,
        )
        poll_query.awaitTermination()
        publish_query.processAllAvailable()
        publish_query.stop()
    lines = (tmp_path / "headlines").read_text().splitlines()
    urls = [json.loads(bytes.fromhex(line))["url"] for line in lines]
    assert urls == ["us/health/0", "us/health/1"] * 2


def test_each_kafka_micro_batch_is_ingested_as_separate_batch(spark, tmp_path, broker):
    database = CassandraArticles(spark, "spark_catalog.wire.articles")
    page = [{"url": url, "publishedAt": "2024-03-11"} for url in "aab"] + [
        {"url": "untimed"}
    ]
    for response_id in range(2):
        publish_messages(
            make_df(spark, RESPONSE_SCHEMA, [make_response(response_id, page)]), broker
        )
        start_kafka_to_cassandra(
            broker, database, str(tmp_path), AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
    assert collect_sorted_rows(database.current("health"), "url") == [
        ("a",),
        ("a",),
        ("b",),
        ("b",),
    ]
    assert database.current().select("new_id").distinct().count() == 4
    rejects = spark.read.parquet(f"{tmp_path}/audit/rejects")
    assert collect_sorted_rows(rejects, "batch_id", "reason") == [
        (0, "no_time"),
        (1, "no_time"),
    ]


def test_uri_scheme_selects_topic_type(spark):
    assert isinstance(open_topic(spark, "s3a://bucket/topic"), FolderTopic)
    topic = open_topic(spark, "kafka://a.example:9092,b.example:9092/headlines")
    assert isinstance(topic, KafkaTopic) and topic.name == "headlines"


def test_catalog_settings_omit_missing_credentials():
    assert catalog_settings("db", "db.example") == {
        "spark.sql.catalog.db": CONNECTOR_CATALOG,
        "spark.sql.catalog.db.spark.cassandra.connection.host": "db.example",
    }
