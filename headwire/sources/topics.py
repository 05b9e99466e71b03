"""The topic between producer and consumer, backed by a Parquet directory or by Kafka.

Both yield ``TOPIC_RECORD_SCHEMA`` rows, in which ``seq`` is the record's unique sequence number.
"""

from collections.abc import Mapping
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from headwire.schemas import TOPIC_RECORD_SCHEMA
from headwire.sources import paths
from headwire.sources.folders import (
    MAX_MICRO_BATCH_BYTES,
    SequencedFolder,
    stream_folder,
)

# ``seq`` interleaves Kafka partitions as ``offset * PARTITION_STRIDE + partition``.
PARTITION_STRIDE = 65_536

# Kafka limits micro-batches by record count, so byte limits are converted using this record size.
_RECORD_BYTES = 512


class FolderTopic:
    """A file-backed topic. Each record also stores its source response id and position.

    Messages are written to subdirectories named after their response id range, so a range lookup
    reads only the files that could match.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location
        schema = f"{TOPIC_RECORD_SCHEMA}, response_id BIGINT, pos BIGINT"
        self._records = SequencedFolder(spark, location, schema, number="seq")
        self._ranges: set[range] | None = None

    def publish(self, messages: DataFrame, response_ids: range) -> None:
        """Append messages in row order, using ``poll_id`` as the batch id."""
        batch_id = col("poll_id").alias("batch_id")
        now = current_timestamp().alias("sent_at")
        paths.make_folder(
            self.spark, f"{self.location}/{_subfolder_name(response_ids)}"
        )
        self._known_ranges().add(response_ids)
        records = messages.select(batch_id, now, "value", "response_id", "pos")
        self._records.append(records, _subfolder_name(response_ids))

    def unpublished(self, responses: DataFrame, response_ids: range) -> DataFrame:
        """Return responses with no published messages. Their ids must be in ``response_ids``."""
        overlapping_dirs = [
            _subfolder_name(id_range)
            for id_range in self._known_ranges()
            if id_range.start < response_ids.stop and response_ids.start < id_range.stop
            if paths.exists(self.spark, f"{self.location}/{_subfolder_name(id_range)}")
        ]
        if not overlapping_dirs:
            return responses
        in_range = col("response_id").between(response_ids.start, response_ids[-1])
        published_ids = (
            self._records.read(*overlapping_dirs).where(in_range).select("response_id")
        )
        return responses.join(published_ids.distinct(), "response_id", "left_anti")

    def read(self) -> DataFrame:
        """Read all retained records."""
        return self._records.read()

    def read_stream(self, max_batch_bytes: int = MAX_MICRO_BATCH_BYTES) -> DataFrame:
        """Stream records from the beginning, ignoring files deleted by retention."""
        return stream_folder(
            self.spark,
            self.location,
            TOPIC_RECORD_SCHEMA,
            max_batch_bytes,
            may_expire=True,
        )

    def _known_ranges(self) -> set[range]:
        """Return the response id ranges. The listing is cached, as there is only one writer."""
        if self._ranges is None:
            subdirs = paths.glob_descending(
                self.spark, f"{self.location}/responses_*_*"
            )
            self._ranges = {range(*map(int, path.split("_")[-2:])) for path in subdirs}
        return self._ranges


def _subfolder_name(response_ids: range) -> str:
    return f"responses_{response_ids.start}_{response_ids.stop}"


class KafkaTopic:
    """A topic on a Kafka cluster. Requires the ``spark-sql-kafka`` package.

    ``options`` are passed to the connector, e.g. ``maxOffsetsPerTrigger`` or security settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
        connector: str = "kafka",
    ) -> None:
        self.spark = spark
        self.name = name
        self._connector = connector
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }

    def publish(self, messages: DataFrame, response_ids: range) -> None:
        """Send messages without a key, so that they are spread evenly across partitions."""
        writer = messages.select("value").write.format(self._connector).mode("append")
        writer.options(topic=self.name, **self._options).save()

    def unpublished(self, responses: DataFrame, response_ids: range) -> DataFrame:
        """Return all ``responses``. Kafka has no lookup by id, so delivery is at-least-once."""
        return responses

    def read(self) -> DataFrame:
        """Read all retained records."""
        return _to_topic_records(
            self.spark.read.load(format=self._connector, **self._read_options())
        )

    def read_stream(self, max_batch_bytes: int = MAX_MICRO_BATCH_BYTES) -> DataFrame:
        """Stream records from the earliest offset, without failing on data loss."""
        rate_limit = {"maxOffsetsPerTrigger": max(1, max_batch_bytes // _RECORD_BYTES)}
        options = rate_limit | self._read_options()
        return _to_topic_records(
            self.spark.readStream.load(format=self._connector, **options)
        )

    def _read_options(self) -> dict[str, str]:
        defaults = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }
        return {**defaults, **self._options}


def _to_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka rows to topic records. ``batch_id`` is set later by the micro-batch."""
    return kafka_df.selectExpr(
        f"offset * {PARTITION_STRIDE} + partition AS seq",
        "CAST(NULL AS BIGINT) AS batch_id",
        "CAST(partition AS BIGINT) AS partition_no",
        "offset AS offset_no",
        "timestamp AS sent_at",
        "value",
    )


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, topic: str | Topic) -> Topic:
    """Open a topic from a directory path or a ``kafka://host:port/name?option=value`` URL.

    An existing topic instance is returned unchanged.
    """
    if not isinstance(topic, str):
        return topic
    parsed_url = urlsplit(topic)
    if parsed_url.scheme == "kafka":
        options = dict(parse_qsl(parsed_url.query))
        return KafkaTopic(spark, parsed_url.netloc, parsed_url.path.strip("/"), options)
    return FolderTopic(spark, topic)
