"""Helpers for comparing Spark's results with DuckDB's and for building small inputs."""

import json
import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from headwire.plans.sql import load_query, expand_includes
from headwire.sources.dataset import TABLE_SCHEMAS

START = datetime(2024, 3, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def data_dir(scale_factor: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def timestamp_at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    return START + timedelta(minutes=minutes, **timedelta_kwargs)


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    columns = (column.split() for column in schema.split(","))
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns]
    )
    records = [
        r if isinstance(r, dict) else dict(zip(arrow_schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder: Path, **tables: list) -> str:
    """Write every dataset table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the number of rows shuffled for a DataFrame that has just been collected."""
    return _sum_metric(df, "Exchange", "shuffleRecordsWritten")


def count_scanned_rows(df: DataFrame) -> int:
    """Return the Parquet scan row count, excluding subqueries, for a just-collected DataFrame."""
    return _sum_metric(df, "Scan parquet", "numOutputRows")


def _sum_metric(df: DataFrame, operator: str, metric: str) -> int:
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName().startswith(operator):
            total += node.metrics().apply(metric).value()
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    return total


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples with nulls first. Timestamps are timezone-aware."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(
        zip(*values, strict=True), key=lambda row: [(v is not None, v) for v in row]
    )


def run_sql(statement: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(expand_includes(statement)).to_arrow_table()


def assert_matches_sql(df: DataFrame, query_name: str, folder: str) -> None:
    actual = df.toArrow()
    expected = run_sql(load_query(query_name), folder)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        approx_row = tuple(
            pytest.approx(v, rel=1e-12) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == approx_row
    assert len(actual_rows) == len(expected_rows)


def message(**overrides: object) -> bytes:
    """Build a valid JSON-encoded message with optional field overrides."""
    defaults = {
        "title": "Harbour reopens",
        "description": "Ships are back.",
        "url": "https://a.example/harbour",
        "publishedAt": "2024-03-11T09:30:00Z",
        "source": "Coast Post",
        "category": "business",
    }
    return json.dumps(defaults | overrides).encode()


def record(
    seq: int, value: bytes | None, batch_id: int = 0, sent_at: datetime = START
) -> tuple:
    return (seq, batch_id, 0, seq, sent_at, value)


def article(minutes: float, url: str | None, **overrides: object) -> dict:
    defaults = {
        "category": "health",
        "publishedat": timestamp_at(minutes),
        "new_id": "0",
        "url": url,
    }
    return defaults | overrides


def make_response(response_id: int, body: object, **overrides: object) -> dict:
    """Build a raw response row. A list ``body`` is serialised as a JSON payload of articles."""
    defaults = {
        "response_id": response_id,
        "run_id": 1,
        "poll_id": response_id,
        "request_no": 1,
        "category": "health",
        "country": "us",
        "fetched_at": timestamp_at(response_id % 10_000),
        "body": json.dumps({"articles": body}) if isinstance(body, list) else body,
    }
    return defaults | overrides
