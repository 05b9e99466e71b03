"""Tests for streaming input discovery, micro-batch sizing and incremental reprocessing."""

import json
import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from headwire.jobs.produce import publish_messages
from headwire.schemas import ARTICLE_WRITE_SCHEMA, RESPONSE_SCHEMA, TOPIC_RECORD_SCHEMA
from headwire.sources.article_table import ArticleTable
from headwire.sources.folders import append, stream_folder
from headwire.sources.topics import FolderTopic
from headwire.streaming import counters, novelty, sessions, throttle
from headwire.streaming.consumer import start_ingest
from headwire.streaming.producer import start_publishing
from headwire.streaming.runtime import AVAILABLE_NOW_TRIGGER, start
from headwire.streaming.upsert import start_upserts
from headwire.workspace import materialize_bucketed_keys
from tests.support import (
    article,
    timestamp_at,
    make_df,
    message,
    record,
    make_response,
    collect_sorted_rows,
    count_shuffled_rows,
    settings,
)

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Job name -> (start function, input schema, factory for the nth input row, output reader).
STREAMING_JOBS = {
    "ingest": (
        start_ingest,
        TOPIC_RECORD_SCHEMA,
        lambda n: record(n, message(url=str(n)), n),
        lambda spark, location: ArticleTable(spark, location).current(),
    ),
    "publishing": (
        start_publishing,
        RESPONSE_SCHEMA,
        lambda n: make_response(n, [{}]),
        lambda spark, location: FolderTopic(spark, location).read(),
    ),
    "upserts": (
        start_upserts,
        ARTICLE_WRITE_SCHEMA,
        lambda n: article(n, "a", version=1, write_id=n),
        lambda spark, location: ArticleTable(spark, location).current(),
    ),
    "first seen": (
        novelty.start_first_seen,
        TOPIC_RECORD_SCHEMA,
        lambda n: record(n, message(url=str(n)), n),
        lambda spark, location: novelty.first_seen_table(spark, location).current(),
    ),
}


def write_input_file(
    spark, input_dir: Path, schema: str, rows: list, days_old: int = 0
) -> Path:
    existing_files = set(input_dir.glob("*.parquet"))
    append(make_df(spark, schema, rows).coalesce(1), str(input_dir))
    (file,) = set(input_dir.glob("*.parquet")) - existing_files
    os.utime(file, (time.time(), time.time() - days_old * 86_400))
    return file


def run_job_to_completion(spark, start_job, base_dir: Path, **options) -> None:
    locations = (str(base_dir / name) for name in ("input", "output", "progress"))
    start_job(spark, *locations, AVAILABLE_NOW_TRIGGER, **options).awaitTermination()


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_splits_backlog_into_micro_batches_and_reads_restored_old_file(
    spark, tmp_path, name
):
    start_job, schema, make_row, read_output = STREAMING_JOBS[name]
    for n in (1, 3):
        write_input_file(spark, tmp_path / "input", schema, [make_row(n)])
    run_job_to_completion(spark, start_job, tmp_path, delivery_bytes=1)
    assert len(list(tmp_path.glob("progress/commits/[0-9]"))) == 2

    write_input_file(spark, tmp_path / "input", schema, [make_row(2)], days_old=30)
    run_job_to_completion(spark, start_job, tmp_path)
    assert read_output(spark, str(tmp_path / "output")).count() == 3


@pytest.mark.parametrize("name", ["publishing", "upserts"])
def test_missing_input_file_fails_stream(spark, tmp_path, name):
    start_job, schema, make_row, _ = STREAMING_JOBS[name]
    file = write_input_file(spark, tmp_path / "input", schema, [make_row(1)])

    def delete_file_and_fail(*_):
        file.unlink()
        raise ConnectionError("The power is out.")

    stream = stream_folder(spark, str(file.parent), schema)
    with pytest.raises(StreamingQueryException, match="power"):
        start(
            stream, delete_file_and_fail, f"{tmp_path}/progress", AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
    with pytest.raises(StreamingQueryException, match=file.name):
        run_job_to_completion(spark, start_job, tmp_path)


def test_clock_rollback_does_not_affect_counts_in_rocksdb_state(spark, tmp_path):
    with settings(spark, {"spark.sql.streaming.stateStore.providerClass": ROCKSDB}):
        write_input_file(
            spark, tmp_path / "input", TOPIC_RECORD_SCHEMA, [record(1, message())]
        )
        run_job_to_completion(spark, counters.start_hourly_volume, tmp_path)

        # Force a replay of the first micro-batch as if the clock had been an hour ahead.
        offset_file = tmp_path / "progress/offsets/0"
        version, metadata, *source_offsets = offset_file.read_text().splitlines()
        future_metadata = json.loads(metadata) | {
            "batchTimestampMs": int(time.time() + 3_600) * 1_000
        }
        offset_file.write_text(
            "\n".join([version, json.dumps(future_metadata), *source_offsets])
        )
        for stale_file in ("offsets/.0.crc", "commits/0", "commits/.0.crc"):
            (tmp_path / "progress" / stale_file).unlink()

        write_input_file(
            spark, tmp_path / "input", TOPIC_RECORD_SCHEMA, [record(2, message())]
        )
        run_job_to_completion(spark, counters.start_hourly_volume, tmp_path)
    assert list(tmp_path.glob("progress/state/0/0/*.changelog"))
    volume = counters.hourly_volume_table(spark, f"{tmp_path}/output").current()
    assert collect_sorted_rows(volume, "n_messages", "n_urls") == [(2, 1)]


def test_very_late_record_reprocesses_history_for_its_key_only(
    spark, tmp_path, monkeypatch, any_size
):
    def make_record(seq, url, minutes):
        return record(seq, message(url=url), 0, timestamp_at(minutes))

    history = [
        make_record(2 * n + k, url, 60 * n)
        for n in range(10)
        for k, url in enumerate("ab")
    ]
    write_input_file(spark, tmp_path / "input", TOPIC_RECORD_SCHEMA, history)
    run_job_to_completion(spark, throttle.start_resend_throttle, tmp_path)

    processed_counts = []
    original_throttle = throttle.throttle

    def throttle_spy(records, *args):
        processed_counts.extend(collect_sorted_rows(records.groupBy("url").count()))
        return original_throttle(records, *args)

    monkeypatch.setattr(throttle, "throttle", throttle_spy)
    new_records = [
        make_record(50, "a", -1),
        make_record(51, "b", 545),
        make_record(52, "c", 545),
    ]
    write_input_file(spark, tmp_path / "input", TOPIC_RECORD_SCHEMA, new_records)
    run_job_to_completion(spark, throttle.start_resend_throttle, tmp_path)
    assert processed_counts == [("a", 11), ("b", 2), ("c", 1)]


def test_micro_batch_rewrites_only_changed_inactivity_gaps(spark, tmp_path, any_size):
    def run_micro_batch(*events):
        records = [
            record(0, message(category=name), 0, timestamp_at(minutes))
            for name, minutes in events
        ]
        write_input_file(spark, tmp_path / "input", TOPIC_RECORD_SCHEMA, records)
        run_job_to_completion(spark, sessions.start_category_silences, tmp_path)
        return set(collect_sorted_rows(table.current()))

    table = sessions.silence_table(spark, f"{tmp_path}/output")
    before = run_micro_batch(
        *((name, 30 * n) for name in "ab" for n in range(21)), (None, 620)
    )
    assert len(before) == 42 and ("b", timestamp_at(600), None, 1_200) in before

    after = run_micro_batch(("a", 45), ("a", 91), ("b", 603))
    assert after - before == {
        ("a", timestamp_at(91), timestamp_at(120), 1_740),
        ("b", timestamp_at(603), None, 1_020),
    }
    assert {row[:2] for row in before - after} == {
        ("a", timestamp_at(30)),
        ("a", timestamp_at(90)),
        ("b", timestamp_at(600)),
    }
    assert table.log().where("delivery = 1").count() == 7


def test_publishing_prunes_files_by_response_id_range(spark, tmp_path):
    responses = make_df(
        spark, RESPONSE_SCHEMA, [make_response(i, [{}]) for i in range(30)]
    )
    for start_id in (0, 10):
        batch_df = responses.where(col("response_id").between(start_id, start_id + 9))
        publish_messages(batch_df, FolderTopic(spark, str(tmp_path)))
    reopened_topic = FolderTopic(spark, str(tmp_path))
    unpublished_df = reopened_topic.unpublished(
        responses.where("response_id > 14"), range(15, 30)
    )
    assert {Path(file).parent.name for file in unpublished_df.inputFiles()} == {
        "responses_10_20"
    }
    assert unpublished_df.count() == 10


def test_parallel_publishing_preserves_response_order(spark, tmp_path):
    responses = [make_response(i * 7_919 % 9_000, [{}, {}]) for i in range(9_500)]
    topic = FolderTopic(spark, str(tmp_path))
    publish_messages(make_df(spark, RESPONSE_SCHEMA, responses), topic)
    positions = [
        row[1:]
        for row in collect_sorted_rows(topic.read(), "seq", "response_id", "pos")
    ]
    assert positions == [
        (response_id, pos) for response_id in range(9_000) for pos in (1, 2)
    ]
    assert len(topic.read().inputFiles()) == 4


def test_join_does_not_shuffle_bucketed_keys(spark, as_if_huge):
    bucketed_df = materialize_bucketed_keys(spark.range(5_000))
    joined_df = bucketed_df.join(
        spark.range(0, 40, 2).distinct().hint("shuffle_hash"), "id"
    )
    assert len(joined_df.collect()) == 20 and count_shuffled_rows(joined_df) <= 40
