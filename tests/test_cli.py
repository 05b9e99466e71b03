"""End-to-end CLI tests, from consuming the topic to printing feed cards."""

import json

import pytest

from headwire.cli import main
from headwire.plans import all_plans
from headwire.schemas import ARTICLE_SCHEMA, ARTICLE_IMPORT_SCHEMA, TOPIC_RECORD_SCHEMA
from headwire.sources.article_table import ArticleTable
from headwire.sources.folders import append
from tests.support import (
    article,
    timestamp_at,
    data_dir,
    make_df,
    message,
    record,
    collect_sorted_rows,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to the temp directory and returns stdout lines."""

    def run_command(command):
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out.splitlines()

    records = [
        record(1, message(url="a")),
        record(2, message(url="b", publishedAt="2020-01-01")),
    ]
    append(make_df(spark, TOPIC_RECORD_SCHEMA, records), f"{tmp_path}/topic")
    return run_command


def test_table_lifecycle(spark, tmp_path, run):
    def read_feed():
        lines = run("feed --table @articles --category business --as-of 2024-03-12")
        return [(card["url"], card["time_ago"]) for card in map(json.loads, lines)]

    run(
        "consume --topic @topic --table @articles --checkpoint @progress --feed @feed --once"
    )
    assert [url for url, _ in read_feed()] == ["a", "b"]

    imports = [{"category": "business", "url": "c", "published_at": timestamp_at(-5)}]
    append(make_df(spark, ARTICLE_IMPORT_SCHEMA, imports), f"{tmp_path}/imports")
    run("load merge --input @imports --table @articles --rejects @rejects")
    run("consolidate --table @articles")
    archive_output = run(
        "archive --table @articles --archive @archive --before 2024-01-01"
    )
    assert archive_output == ["Archived 1 articles."]
    assert read_feed() == [("c", "0h 5m ago"), ("a", "14h 30m ago")]
    for command in ("export", "compact"):
        run(f"{command} --table @articles --output @{command}")
        assert collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/{command}"), "url"
        ) == [("a",), ("c",)]


def test_monitor_populates_output_table(spark, tmp_path, run):
    run(
        "monitor hourly-volume --topic @topic --table @volume --checkpoint @progress --once"
    )
    run("export --monitor hourly-volume --table @volume --output @rows")
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/rows"), "n_messages", "n_urls"
        )
        == [(1, 1)] * 2
    )


def test_comparison_monitor_requires_reference_table(spark, tmp_path, run):
    monitor_command = "monitor unstored --topic @topic --table @unstored --checkpoint @progress --once"
    with pytest.raises(SystemExit, match="--against"):
        run(monitor_command)
    with pytest.raises(SystemExit, match="no table"):
        run(f"{monitor_command} --against @articles")

    articles = make_df(spark, ARTICLE_SCHEMA, [article(0, "a", category="business")])
    ArticleTable(spark, f"{tmp_path}/articles").add(articles)
    run(f"{monitor_command} --against @articles")
    run("export --monitor unstored --table @unstored --output @rows")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/rows"), "status") == [
        ("changed",),
        ("new",),
    ]


def test_plans_are_listed_and_run(spark, tmp_path, run):
    assert [line.split()[0] for line in run("list")] == list(all_plans())
    run(f"run latest_feed {data_dir('sf0.001')} --output @result")
    assert spark.read.parquet(f"{tmp_path}/result").count() > 0


def test_archive_rejects_database_table(run):
    with pytest.raises(SystemExit, match="in a folder"):
        run(
            "archive --table cassandra://db.example/wire.articles --archive @a --before 2024-01-01"
        )


def test_producer_requires_api_key(run, monkeypatch):
    monkeypatch.delenv("HEADWIRE_API_KEY", raising=False)
    with pytest.raises(SystemExit, match="HEADWIRE_API_KEY"):
        run(
            "produce --endpoint https://service.example/top --topic @topic --folder @producer"
        )
