"""Collect, store and serve news headlines with Apache Spark.

A TOPIC is a folder or kafka://host:port/name. An article TABLE is a folder or, for reading,
consuming and inserting, cassandra://host/keyspace.table. Secrets come from the environment:
HEADWIRE_API_KEY, HEADWIRE_DATABASE_USER and HEADWIRE_DATABASE_PASSWORD.
"""

import inspect
import json
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from headwire import schemas
from headwire.jobs import load, maintain, serve
from headwire.jobs.consume import ArticleSink, Consumer
from headwire.plans import all_plans
from headwire.session import build_session
from headwire.sources import paths, service
from headwire.sources.article_table import ArticleTable
from headwire.sources.cassandra import CassandraArticles, catalog_settings
from headwire.sources.folders import MAX_MICRO_BATCH_BYTES
from headwire.streaming import (
    counters,
    delivery_match,
    lateness,
    novelty,
    sessions,
    throttle,
)
from headwire.streaming.consumer import start_feed, start_ingest
from headwire.streaming.producer import start_live_producer
from headwire.streaming.runtime import TEN_SECOND_TRIGGER, AVAILABLE_NOW_TRIGGER

DATABASE_CATALOG = "headwire_database"

# Maps each monitor to the functions that start its query and open its output table.
_MONITORS = {
    "first-seen": (novelty.start_first_seen, novelty.first_seen_table),
    "unstored": (novelty.start_unstored, novelty.unstored_table),
    "resend-throttle": (throttle.start_resend_throttle, throttle.passed_table),
    "hourly-volume": (counters.start_hourly_volume, counters.hourly_volume_table),
    "source-activity": (counters.start_source_activity, counters.source_activity_table),
    "url-sessions": (sessions.start_url_sessions, sessions.url_session_table),
    "category-silences": (sessions.start_category_silences, sessions.silence_table),
    "late-arrivals": (lateness.start_late_arrivals, lateness.late_arrival_table),
    "delivery-match": (delivery_match.start_delivery_match, delivery_match.match_table),
}

# Maps each load mode to its job and input schema.
_LOAD_MODES = {
    "upsert": (load.upsert_articles, schemas.ARTICLE_WRITE_SCHEMA),
    "insert": (load.insert_articles, schemas.ARTICLE_IMPORT_SCHEMA),
    "merge": (load.merge_imports, schemas.ARTICLE_IMPORT_SCHEMA),
    "redeliver": (load.redeliver_missing, schemas.RESPONSE_SCHEMA),
}


def open_articles(spark: SparkSession, table: str) -> ArticleSink:
    """Open the article table in a folder or at ``cassandra://host/keyspace.table``."""
    uri = urlsplit(table)
    if uri.scheme != "cassandra":
        return ArticleTable(spark, table)
    user = os.getenv("HEADWIRE_DATABASE_USER")
    password = os.getenv("HEADWIRE_DATABASE_PASSWORD")
    for name, value in catalog_settings(
        DATABASE_CATALOG, uri.netloc, user, password
    ).items():
        spark.conf.set(name, value)
    return CassandraArticles(spark, f"{DATABASE_CATALOG}.{uri.path.strip('/')}")


def _open_parquet_table(spark: SparkSession, table: str) -> ArticleTable:
    articles = open_articles(spark, table)
    if not isinstance(articles, ArticleTable):
        raise SystemExit("This command needs a table in a folder.")
    return articles


def _require_existing_table(table: str) -> str:
    """Return ``table``, or exit if it is a missing folder, which would silently read as empty."""
    if urlsplit(table).scheme != "cassandra" and not paths.exists(
        build_session(), table
    ):
        raise SystemExit(f"There is no table at {table}.")
    return table


def _get_stream_options(args: Namespace) -> dict:
    return {"trigger": args.trigger, "delivery_bytes": args.delivery_bytes}


def _list(_args: Namespace) -> None:
    """List the built-in plans."""
    for name, plan in all_plans().items():
        print(f"{name:27} {inspect.getdoc(plan).splitlines()[0]}")


def _run(args: Namespace) -> None:
    """Run a plan over a data folder."""
    result = all_plans()[args.plan](build_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _produce(args: Namespace) -> None:
    """Poll the live headline service continuously and publish each article to the topic."""
    api_key = os.getenv("HEADWIRE_API_KEY")
    if not api_key:
        raise SystemExit("Set HEADWIRE_API_KEY to the key of the headline service.")
    spark = build_session()
    requests = service.build_poll_requests(
        spark, args.categories, args.countries, args.page_size
    )
    live_service = service.make_live_service(
        service.make_http_fetcher(args.endpoint, api_key), args.concurrency
    )
    trigger = {"processingTime": args.every}
    start_live_producer(
        requests,
        live_service,
        args.topic,
        args.folder,
        trigger,
        delivery_bytes=args.delivery_bytes,
    )
    spark.streams.awaitAnyTermination()


def _consume(args: Namespace) -> None:
    """Consume the topic into the article table, in a folder or in a database."""
    spark = build_session()
    consumer = Consumer(
        spark, open_articles(spark, args.table), args.audit, args.strict
    )
    if args.feed:
        query = start_feed(
            spark,
            args.topic,
            consumer,
            args.feed,
            args.checkpoint,
            **_get_stream_options(args),
        )
    else:
        query = start_ingest(
            spark, args.topic, consumer, args.checkpoint, **_get_stream_options(args)
        )
    query.awaitTermination()


def _monitor(args: Namespace) -> None:
    """Run a streaming query that updates one of the topic's monitoring tables."""
    spark, (start_query, _) = build_session(), _MONITORS[args.monitor]
    if bool(args.against) != (args.monitor in ("unstored", "delivery-match")):
        raise SystemExit(
            "The monitors unstored and delivery-match need --against; no others do."
        )
    inputs = [args.topic]
    if args.monitor == "unstored":
        inputs.append(
            open_articles(spark, _require_existing_table(args.against)).current()
        )
    elif args.against:
        inputs.append(args.against)
    start_query(
        spark, *inputs, args.table, args.checkpoint, **_get_stream_options(args)
    ).awaitTermination()


def _export(args: Namespace) -> None:
    """Export the current rows of the article table or a monitoring table as plain Parquet."""
    open_table = _MONITORS[args.monitor][1] if args.monitor else open_articles
    open_table(
        build_session(), _require_existing_table(args.table)
    ).current().write.parquet(args.output)


def _feed(args: Namespace) -> None:
    """Print a category's latest cards as JSON lines, from a folder or a database."""
    articles = open_articles(
        build_session(), _require_existing_table(args.table)
    ).current(args.category)
    cards = serve.get_latest_cards(articles, args.as_of, args.source)
    for card in cards.orderBy("pos").toJSON().collect():
        print(card)


def _categories(args: Namespace) -> None:
    """Print the categories that have articles, as a JSON list."""
    print(
        json.dumps(
            open_articles(
                build_session(), _require_existing_table(args.table)
            ).categories()
        )
    )


def _load(args: Namespace) -> None:
    """Load Parquet files into the article table: keyed writes, imports or landed responses."""
    spark = build_session()
    job, schema = _LOAD_MODES[args.mode]
    input_df = spark.read.schema(schema).parquet(args.input)
    open_table = open_articles if args.mode == "insert" else _open_parquet_table
    job(input_df, open_table(spark, args.table), args.rejects)


def _archive(args: Namespace) -> None:
    """Move old articles from the article table to a monthly archive."""
    spark = build_session()
    live_table = _open_parquet_table(spark, _require_existing_table(args.table))
    archive_table = maintain.open_archive_table(spark, args.archive)
    n_archived = maintain.archive_articles(live_table, archive_table, args.before)
    print(f"Archived {n_archived} articles.")


def _compact(args: Namespace) -> None:
    """Copy the article table to a new folder, keeping the first row per category and URL."""
    articles = open_articles(
        build_session(), _require_existing_table(args.table)
    ).current()
    maintain.compact_articles(articles, args.output)


def _consolidate(args: Namespace) -> None:
    """Rewrite the article table's changed weekly partitions so that reads are plain scans."""
    _open_parquet_table(
        build_session(), _require_existing_table(args.table)
    ).consolidate()


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="headwire", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[[Namespace], None], *required: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in required:
            subparser.add_argument(option, required=True)
        return subparser

    def add_batch_size_option(subparser: ArgumentParser) -> ArgumentParser:
        subparser.add_argument(
            "--delivery-bytes",
            type=int,
            default=MAX_MICRO_BATCH_BYTES,
            help="the size of a micro-batch",
        )
        return subparser

    def add_stream_command(
        name: str, action: Callable[[Namespace], None]
    ) -> ArgumentParser:
        subparser = add_batch_size_option(
            add_command(name, action, "--topic", "--table", "--checkpoint")
        )
        subparser.add_argument(
            "--once",
            dest="trigger",
            action="store_const",
            const=AVAILABLE_NOW_TRIGGER,
            default=TEN_SECOND_TRIGGER,
            help="stop when the topic is drained",
        )
        return subparser

    add_command("list", _list)

    run = add_command("run", _run)
    run.add_argument("plan", choices=all_plans(), metavar="plan")
    run.add_argument("data_dir")
    run.add_argument(
        "--output", help="a new folder for the result; without it, rows are shown"
    )

    produce = add_batch_size_option(
        add_command("produce", _produce, "--endpoint", "--topic")
    )
    produce.add_argument(
        "--folder", required=True, help="for landed answers and checkpoints"
    )
    produce.add_argument("--categories", nargs="+", default=service.DEFAULT_CATEGORIES)
    produce.add_argument("--countries", nargs="+", default=service.DEFAULT_COUNTRIES)
    produce.add_argument("--page-size", type=int, default=service.DEFAULT_PAGE_SIZE)
    produce.add_argument(
        "--concurrency", type=int, default=1, help="requests at a time"
    )
    produce.add_argument("--every", default="8 minutes", help="the time between polls")

    consume = add_stream_command("consume", _consume)
    consume.add_argument(
        "--audit", help="for rejects and batch sizes; needed with a database"
    )
    consume.add_argument(
        "--feed", help="also publish snapshots of the latest feed here"
    )
    consume.add_argument(
        "--strict", action="store_true", help="fail instead of rejecting"
    )

    monitor = add_stream_command("monitor", _monitor)
    monitor.add_argument("monitor", choices=_MONITORS)
    monitor.add_argument(
        "--against", help="the article table or the landed answers to compare to"
    )

    export = add_command("export", _export, "--table", "--output")
    export.add_argument(
        "--monitor", choices=_MONITORS, help="the monitor that keeps the table"
    )

    feed = add_command("feed", _feed, "--table", "--category")
    feed.add_argument("--source", help="show this publisher only")
    feed.add_argument("--as-of", type=_parse_utc_time, default=datetime.now(UTC))

    add_command("categories", _categories, "--table")
    add_command("load", _load, "--input", "--table", "--rejects").add_argument(
        "mode", choices=_LOAD_MODES
    )

    archive = add_command("archive", _archive, "--table", "--archive")
    archive.add_argument("--before", type=_parse_utc_time, required=True)

    add_command("compact", _compact, "--table", "--output")
    add_command("consolidate", _consolidate, "--table")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("headwire").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.action(args)
