"""Test the article table and its load and maintenance jobs."""

import re
from collections import Counter

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import input_file_name, lit, raise_error

from headwire.jobs import load, maintain
from headwire.jobs.serve import get_first_page
from headwire.plans import tables
from headwire.schemas import (
    ARTICLE_SCHEMA,
    ARTICLE_COLUMNS,
    ARTICLE_IMPORT_SCHEMA,
    ARTICLE_WRITE_SCHEMA,
    RESPONSE_SCHEMA,
)
from headwire.sources import paths
from headwire.sources.article_table import ArticleTable
from headwire.sources.folders import SequencedFolder
from headwire.sources.keyed_table import DELIVERIES_PER_ERA, StreamTable
from headwire.sources.snapshots import SnapshotStore
from tests.awkward_data import CATEGORIES
from tests.support import (
    article,
    timestamp_at,
    data_dir,
    make_df,
    physical_plan,
    make_response,
    collect_sorted_rows,
    count_scanned_rows,
    count_shuffled_rows,
    run_sql,
)


@pytest.fixture
def table(spark, tmp_path):
    return ArticleTable(spark, f"{tmp_path}/articles")


@pytest.fixture
def rejects(tmp_path):
    return f"{tmp_path}/rejects"


def make_imported_row(minutes, url, **fields):
    return {
        "category": "health",
        "published_at": timestamp_at(minutes),
        "url": url,
    } | fields


def inject_failure(df):
    return df.withColumn("title", raise_error("The disk is full.").cast("string"))


def track_computed_rows(monkeypatch, table, method_name):
    """Patch a table method and return an accumulator counting its rows on every evaluation."""
    n_computed = table.spark.sparkContext.accumulator(0)
    original_method = getattr(table, method_name)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    def wrapper(*args):
        df = original_method(*args)
        return df.mapInArrow(count_rows, df.schema)

    monkeypatch.setattr(table, method_name, wrapper)
    return n_computed


def test_category_values_round_trip(spark, table):
    table.upsert(
        make_df(
            spark,
            ARTICLE_SCHEMA,
            [article(0, "a", category=name) for name in CATEGORIES],
        )
    )
    assert collect_sorted_rows(table.current(), "category") == [
        (name,) for name in sorted(CATEGORIES)
    ]
    for name in ("sports", "Sports", "007"):
        assert collect_sorted_rows(table.current(name), "category") == [(name,)]


def test_ensure_preserves_existing_rows(spark, table):
    assert table.ensure().current().collect() == []
    table.upsert(make_df(spark, ARTICLE_SCHEMA, [article(0, "a")]))
    reopened = ArticleTable(spark, table.location, name="newsroom.articles").ensure()
    assert reopened.current().count() == spark.table("newsroom.articles").count() == 1
    columns = spark.catalog.listColumns(reopened.files_name)
    assert "category" in [column.name for column in columns if column.isPartition]


def test_upsert_keeps_latest_version_regardless_of_arrival_order(
    spark, table, rejects, any_size
):
    table.add(
        make_df(
            spark, ARTICLE_SCHEMA, [article(0, "a", title="stored"), article(1, "b")]
        )
    )
    newer = article(0, "a", title=None, version=2, write_id=1)
    older = article(0, "a", title="older", version=1, write_id=9)
    missing_id = article(0, "c", new_id=None, version=3, write_id=3)
    for batch in ([newer, missing_id], [older], [newer, missing_id]):
        load.upsert_articles(
            make_df(spark, ARTICLE_WRITE_SCHEMA, batch), table, rejects
        )
    current_rows = collect_sorted_rows(table.current(), "url", "title", "version")
    assert current_rows == [("a", None, 2), ("b", None, None)]
    rejected_df = load.open_rejected_writes(spark, rejects).current()
    assert collect_sorted_rows(rejected_df, "write_id", "reason") == [(3, "no_id")]


def test_consolidated_table_prunes_partitions_and_ignores_stale_writes(spark, table):
    table.upsert(make_df(spark, ARTICLE_WRITE_SCHEMA, [article(0, "new", version=2)]))
    table.consolidate()
    plan = physical_plan(table.current("health"))
    assert "Exchange" not in plan
    assert re.search(r"PartitionFilters: .*category#\d+ = health", plan)

    table.upsert(make_df(spark, ARTICLE_WRITE_SCHEMA, [article(0, "old", version=1)]))
    assert collect_sorted_rows(table.current(), "url") == [("new",)]


def test_failed_rewrite_leaves_table_unchanged(spark, table, monkeypatch):
    table.upsert(make_df(spark, ARTICLE_SCHEMA, [article(0, "a")]))
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(
            paths, "publish_text", lambda *_: inject_failure(table.current()).collect()
        )
        table.consolidate()
    for _ in range(2):
        assert collect_sorted_rows(table.current(), "url") == [("a",)]
        assert collect_sorted_rows(spark.table(table.name), "url") == [("a",)]
        table.consolidate()


def test_unchanged_rows_skip_shuffle_after_large_upsert(spark, table, as_if_huge):
    table.add(
        make_df(
            spark,
            ARTICLE_SCHEMA,
            [article(minute, "stored") for minute in range(3_000)],
        )
    )
    table.upsert(
        make_df(
            spark,
            ARTICLE_WRITE_SCHEMA,
            [article(n, "new", version=1) for n in range(40)],
        )
    )
    current_df = table.current()
    assert Counter(row.url for row in current_df.collect()) == {
        "stored": 2_960,
        "new": 40,
    }
    assert count_shuffled_rows(current_df) < 200


def test_archive_and_consolidate_rewrite_only_affected_weeks(spark, table, tmp_path):
    def list_week_files(week):
        active_files = table.log().select(input_file_name()).collect()
        return {path for (path,) in active_files if week in path}

    days = (-14, -13, -7, 0)
    table.add(
        make_df(
            spark, ARTICLE_SCHEMA, [article(day * 1_440, f"day {day}") for day in days]
        )
    )
    table.upsert(
        make_df(spark, ARTICLE_WRITE_SCHEMA, [article(0, "edited", version=1)])
    )
    middle_files = list_week_files("2024-03-04")
    latest_files = list_week_files("2024-03-11")
    archive = maintain.open_archive_table(spark, f"{tmp_path}/archive")
    assert maintain.archive_articles(table, archive, before=timestamp_at(days=-13)) == 1
    assert (list_week_files("2024-03-04"), list_week_files("2024-03-11")) == (
        middle_files,
        latest_files,
    )
    table.consolidate()
    assert (
        list_week_files("2024-03-04") == middle_files
        and not list_week_files("2024-03-11") & latest_files
    )
    assert collect_sorted_rows(table.log(), "url") == [
        ("day -13",),
        ("day -7",),
        ("edited",),
    ]


def test_catalog_view_matches_current_rows_after_each_operation(
    spark, tmp_path, rejects
):
    table = ArticleTable(
        spark, f"{tmp_path}/articles", name="newsroom.current_articles"
    )
    stored = [
        article(-20_000, "old"),
        article(0, "a", category="Sports"),
        article(1, "b"),
    ]
    update = article(0, "edited", category="Sports", version=1, write_id=1)
    imports_df = make_df(spark, ARTICLE_IMPORT_SCHEMA, [make_imported_row(2, "b")])
    archive = maintain.open_archive_table(spark, f"{tmp_path}/archive")
    for step in (
        table.ensure,
        lambda: table.add(make_df(spark, ARTICLE_SCHEMA, stored)),
        lambda: load.upsert_articles(
            make_df(spark, ARTICLE_WRITE_SCHEMA, [update]), table, rejects
        ),
        lambda: load.merge_imports(imports_df, table, f"{tmp_path}/rejected_imports"),
        lambda: maintain.archive_articles(
            ArticleTable(spark, table.location), archive, timestamp_at()
        ),
        table.consolidate,
    ):
        step()
        assert collect_sorted_rows(spark.table(table.name)) == collect_sorted_rows(
            table.current(), *ARTICLE_COLUMNS
        )
    view_df = spark.table(table.name)
    assert collect_sorted_rows(view_df, "url", "publishedat") == [
        ("b", timestamp_at(2)),
        ("edited", timestamp_at()),
    ]
    assert (
        spark.sql(f"FROM {table.name} SELECT url WHERE category = 'Sports'").count()
        == 1
    )


def test_catalog_view_scans_each_file_once_and_shuffles_only_changed_weeks(
    spark, table, any_size
):
    stored = [article(day * 1_440 + n, "stored") for day in (-7, 0) for n in range(50)]
    table.add(make_df(spark, ARTICLE_SCHEMA, stored))
    table.upsert(
        make_df(spark, ARTICLE_WRITE_SCHEMA, [article(0, "edited", version=1)])
    )
    view_df = spark.table(table.name)
    assert Counter(row.url for row in view_df.collect()) == {"stored": 99, "edited": 1}
    assert count_scanned_rows(view_df) == 101
    assert count_shuffled_rows(view_df) <= 51


def test_catalog_view_preserves_null_keys_and_duplicates_in_unchanged_weeks(
    spark, table
):
    stored = [
        article(0, "no category", category=None),
        article(0, "twice", category="world"),
    ] * 2
    table.add(
        make_df(
            spark, ARTICLE_SCHEMA, [*stored, article(0, "no time", publishedat=None)]
        )
    )
    table.upsert(make_df(spark, ARTICLE_WRITE_SCHEMA, [article(0, None, version=1)]))
    url_counts = Counter(row.url for row in spark.table(table.name).collect())
    assert url_counts == {"no category": 2, "twice": 2, "no time": 1, None: 1}


def test_categories_use_partition_paths_and_exclude_fully_deleted_ones(
    spark, table, tmp_path
):
    df = make_df(
        spark,
        ARTICLE_SCHEMA,
        [article(0, "a", category=name) for name in (*CATEGORIES, "gone")],
    )
    table.add(df)
    table.apply(df.where("category = 'gone'").withColumn("deleted", lit(True)))
    for file in tmp_path.glob("articles/*/*/category=[hs]*/*/*.parquet"):
        file.write_text("Spoiled on purpose: listing categories must not read this.")
    assert table.categories() == sorted(CATEGORIES)
    assert collect_sorted_rows(
        get_first_page(table, "Sports"), "category", "n_shown"
    ) == [("Sports", 1)]


def test_redelivery_adds_exactly_the_missing_articles(spark, awkward_dir, any_size):
    for dataset_dir in (awkward_dir, data_dir("sf0.001")):
        added_df = tables.redeliver_missing_articles(spark, dataset_dir)
        expected = run_sql("FROM {{missing_articles}}", dataset_dir)
        assert collect_sorted_rows(added_df.drop("new_id")) == collect_sorted_rows(
            expected
        )
        assert (
            0
            < added_df.count()
            == added_df.select("new_id").dropna().distinct().count()
        )


def test_redelivery_is_idempotent(spark, table, rejects):
    table.add(make_df(spark, ARTICLE_SCHEMA, [article(0, "stored")]))
    page = [
        {"url": url, "publishedAt": "2024-03-11"}
        for url in ("stored", "lost", "lost", None)
    ]
    page += [{"url": url, "publishedAt": "soon"} for url in ("stored", "lost")]
    for _ in range(2):
        load.redeliver_missing(
            make_df(spark, RESPONSE_SCHEMA, [make_response(1, page)] * 2),
            table,
            rejects,
        )
        assert collect_sorted_rows(table.log(), "url", "origin") == [
            ("lost", "redelivered"),
            ("stored", None),
        ]
        assert collect_sorted_rows(
            spark.read.parquet(rejects), "pos", "published_raw"
        ) == [(6, "soon")]


def test_insert_preserves_values_and_assigns_unique_stable_ids(spark, awkward_dir):
    expected = run_sql(
        """SELECT category, date_trunc('millisecond', published_at), title, description, url, source
           FROM article_imports WHERE published_at IS NOT NULL AND category <> ''""",
        awkward_dir,
    )
    inserted_df = tables.insert_articles(spark, awkward_dir)
    assert collect_sorted_rows(inserted_df.drop("new_id")) == collect_sorted_rows(
        expected
    )
    ids = collect_sorted_rows(inserted_df, "new_id")
    assert ids == collect_sorted_rows(inserted_df, "new_id") == sorted(set(ids))
    assert all(
        re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", id_)
        for (id_,) in ids
    )


def test_repeated_insert_appends_duplicates(spark, table, rejects):
    imports_df = make_df(
        spark,
        ARTICLE_IMPORT_SCHEMA,
        [make_imported_row(0, "a"), make_imported_row(0, "b", category="")],
    )
    for _ in range(2):
        load.insert_articles(imports_df, table, rejects)
    assert collect_sorted_rows(table.current(), "url") == [("a",)] * 2
    assert (
        collect_sorted_rows(spark.read.parquet(rejects), "url", "reason")
        == [("b", "no_category")] * 2
    )


def test_merge_is_idempotent(spark, table, rejects):
    stored = [article(0, "outdated"), article(1, "outdated"), article(2, "current")]
    table.add(make_df(spark, ARTICLE_SCHEMA, stored))
    imports = [
        make_imported_row(2, url) for url in ("outdated", "current", "unknown", "", "")
    ]
    for _ in range(2):
        load.merge_imports(
            make_df(spark, ARTICLE_IMPORT_SCHEMA, imports), table, rejects
        )
        assert collect_sorted_rows(table.current(), "url", "publishedat", "origin") == [
            ("current", timestamp_at(2), None),
            ("outdated", timestamp_at(2), "replaced"),
            ("unknown", timestamp_at(2), "added"),
        ]
    assert collect_sorted_rows(spark.read.parquet(rejects), "reason", "n_copies") == [
        ("no_url", 2)
    ]


def test_merge_computes_current_rows_once(spark, table, rejects, monkeypatch, any_size):
    table.add(
        make_df(
            spark,
            ARTICLE_SCHEMA,
            [article(minute, f"u{minute}") for minute in range(30)],
        )
    )
    n_computed = track_computed_rows(monkeypatch, table, "current")
    load.merge_imports(
        make_df(spark, ARTICLE_IMPORT_SCHEMA, [make_imported_row(40, "u1")]),
        table,
        rejects,
    )
    assert n_computed.value == 30
    assert collect_sorted_rows(
        spark.table(table.name).where("url = 'u1'"), "publishedat"
    ) == [(timestamp_at(40),)]


def test_merge_matches_on_current_url_and_preserves_rows_without_url(
    spark, table, rejects, any_size
):
    urls = [None, "", "overwritten", "outdated", "outdated"]
    table.add(
        make_df(
            spark,
            ARTICLE_SCHEMA,
            [article(minute, url) for minute, url in enumerate(urls)],
        )
    )
    table.upsert(
        make_df(spark, ARTICLE_WRITE_SCHEMA, [article(2, "other", version=1)] * 2)
    )
    for imports in ([], [make_imported_row(9, url) for url in urls]):
        load.merge_imports(
            make_df(spark, ARTICLE_IMPORT_SCHEMA, imports), table, rejects
        )
    assert collect_sorted_rows(table.current(), "url", "origin") == [
        (None, None),
        ("", None),
        ("other", None),
        ("outdated", "replaced"),
        ("overwritten", "added"),
    ]


def test_archive_computes_old_rows_once(spark, table, tmp_path, monkeypatch):
    table.add(
        make_df(
            spark, ARTICLE_SCHEMA, [article(minute, "a") for minute in range(-30, 5)]
        )
    )
    n_computed = track_computed_rows(monkeypatch, table, "published_before")
    archive = maintain.open_archive_table(spark, f"{tmp_path}/archive")
    assert (
        maintain.archive_articles(table, archive, before=timestamp_at())
        == n_computed.value
        == 30
    )


def test_archive_writes_one_file_for_small_month_partition(spark, table, tmp_path):
    table.add(
        make_df(
            spark,
            ARTICLE_SCHEMA,
            [article(-1, None, category=name) for name in CATEGORIES],
        )
    )
    archive = maintain.open_archive_table(spark, f"{tmp_path}/archive")
    assert maintain.archive_articles(table, archive, before=timestamp_at()) == len(
        CATEGORIES
    )
    assert len(archive.log().inputFiles()) == 1


@pytest.mark.parametrize(
    "times", [[], [timestamp_at(0), timestamp_at(1), timestamp_at(2), None]]
)
def test_archive_is_noop_without_old_rows(spark, table, tmp_path, times):
    table.add(
        make_df(
            spark, ARTICLE_SCHEMA, [article(0, "a", publishedat=time) for time in times]
        )
    )
    files = set(table.log().inputFiles())
    archive = maintain.open_archive_table(spark, f"{tmp_path}/archive")
    assert maintain.archive_articles(table, archive, before=timestamp_at()) == 0
    assert archive.current().isEmpty() and set(table.log().inputFiles()) == files


def test_interrupted_archive_completes_on_retry(spark, table, tmp_path, monkeypatch):
    rows = [article(-100_000, "winter"), article(-1, "spring"), article(0, "live")]
    table.upsert(make_df(spark, ARTICLE_SCHEMA, rows))
    archive = maintain.open_archive_table(spark, f"{tmp_path}/archive")
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(
            table, "remove_before", lambda _: inject_failure(table.current()).collect()
        )
        maintain.archive_articles(table, archive, before=timestamp_at())
    assert table.current().count() == 3

    assert [
        maintain.archive_articles(table, archive, before=timestamp_at())
        for _ in range(2)
    ] == [2, 0]
    assert collect_sorted_rows(table.log(), "url") == [("live",)]
    assert collect_sorted_rows(
        archive.current(), *ARTICLE_COLUMNS
    ) == collect_sorted_rows(make_df(spark, ARTICLE_SCHEMA, rows[:2]))
    months = sorted(path.name for path in tmp_path.glob("archive/publish_month=*"))
    assert months == ["publish_month=2024-01-01", "publish_month=2024-03-01"]


def test_compaction_deduplicates_in_one_pass_and_never_overwrites(spark, tmp_path):
    articles_df = make_df(
        spark,
        ARTICLE_SCHEMA,
        [article(0, "a", new_id="2"), article(0, "a", new_id="10")],
    )
    compacted_df = maintain.compact_articles(articles_df, f"{tmp_path}/once")
    recompacted_df = maintain.compact_articles(compacted_df, f"{tmp_path}/twice")
    assert collect_sorted_rows(compacted_df, "new_id", "n_copies") == [("10", 2)]
    assert collect_sorted_rows(recompacted_df, "new_id", "n_copies") == [("10", 1)]
    with pytest.raises(AnalysisException, match="already exists"):
        maintain.compact_articles(articles_df, f"{tmp_path}/once")


def test_stream_table_compacts_periodically_and_allows_retry_of_last_batch(
    spark, tmp_path
):
    def make_counts_df(*rows):
        return make_df(spark, "key STRING, n BIGINT", list(rows))

    table = StreamTable(
        spark, f"{tmp_path}/counts", "key STRING, n BIGINT", key=["key"]
    )
    table.write(make_counts_df(("a", 1), ("b", 1)), delivery=0)
    table.write(make_counts_df(("a", 2)), delivery=1)
    for _attempt in range(2):
        previous_df = table.resolve(table.log_before(DELIVERIES_PER_ERA))
        assert collect_sorted_rows(previous_df) == [("a", 2), ("b", 1)]
        table.replace(
            previous_df, make_counts_df(("a", 2), ("c", 1)), DELIVERIES_PER_ERA
        )
    table.write(make_counts_df(("c", 2)), delivery=9 * DELIVERIES_PER_ERA)
    assert collect_sorted_rows(table.current()) == [("a", 2), ("c", 2)]
    assert collect_sorted_rows(table.log().where("key = 'a'"), "n") == [(2,)]


def test_readers_ignore_uncommitted_snapshots(spark, tmp_path):
    snapshots = SnapshotStore(spark, str(tmp_path), "id BIGINT")
    assert snapshots.current().collect() == []
    snapshots.publish(spark.range(1))
    (tmp_path / "000000000001-crashed").mkdir()
    assert snapshots.current().count() == 1
    snapshots.publish(spark.range(2))
    assert snapshots.current().count() == 2


def test_sequence_numbers_increase_across_writes_and_writers(spark, tmp_path):
    def open_folder():
        return SequencedFolder(
            spark, f"{tmp_path}/rows", "number BIGINT, id BIGINT", "number"
        )

    first = open_folder()
    for folder, id_range in (
        (first, (0, 9)),
        (first, (9, 9)),
        (first, (9, 20)),
        (open_folder(), (20, 30)),
    ):
        folder.append(spark.range(*id_range, numPartitions=3))
    rows = collect_sorted_rows(first.read())
    assert [row_id for _, row_id in rows] == list(range(30))
    assert max(Counter(seq for seq, _ in rows).values()) == 1
