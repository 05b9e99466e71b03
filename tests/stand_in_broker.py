"""A fake Kafka data source backed by a local directory."""

from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

SENT_AT = datetime(2024, 3, 12, tzinfo=UTC)


class FakeBroker(DataSource):
    """Store each topic as a single-partition log file with one hex-encoded message per line."""

    def schema(self):
        return "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY"

    def writer(self, schema, overwrite):
        return _FakeBrokerWriter(
            Path(self.options["kafka.bootstrap.servers"], self.options["topic"])
        )

    def simpleStreamReader(self, schema):
        assert self.options["startingOffsets"] == "earliest"
        assert self.options["failOnDataLoss"] == "false"
        return _FakeBrokerStreamReader(
            Path(self.options["kafka.bootstrap.servers"], self.options["subscribe"])
        )


class _FakeBrokerWriter(DataSourceWriter):
    def __init__(self, log_path):
        self.log = log_path

    def write(self, iterator):
        with self.log.open("a", buffering=1) as log_file:
            for row in iterator:
                log_file.write(f"{row.value.hex()}\n")
        return WriterCommitMessage()


class _FakeBrokerStreamReader(SimpleDataSourceStreamReader):
    def __init__(self, log_path):
        self.log = log_path

    def initialOffset(self):
        return {"next": 0}

    def read(self, start):
        lines = self.log.read_text().splitlines()
        rows = [
            (0, offset, SENT_AT, bytes.fromhex(line))
            for offset, line in enumerate(lines)
        ]
        return iter(rows[start["next"] :]), {"next": len(rows)}

    def readBetweenOffsets(self, start, end):
        rows, _ = self.read(start)
        return (row for row in rows if row[1] < end["next"])
