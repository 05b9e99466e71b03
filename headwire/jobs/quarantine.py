"""Jobs that quarantine and repair topic records that cannot be loaded into the article table.

Each job writes both of its output partitions in a single pass, so every record is decoded once and
ends up in exactly one of them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from headwire.operators.ingest import (
    validate_records,
    repair_timestamps,
    raise_if_invalid,
    split_invalid,
)
from headwire.operators.messages import decode_messages
from headwire.sources.folders import write_new_folder


def quarantine_invalid(
    records: DataFrame, location: str, strict: bool = False
) -> DataFrame:
    """Partition records into ``verdict=valid`` and ``verdict=quarantine`` under a new ``location``.

    Returns the quarantined records with their raw value and a ``reason``. If ``strict`` is set, a
    validation pass raises on the first invalid record before anything is written.
    """
    validated = validate_records(records)
    if strict:
        raise_if_invalid(split_invalid(validated)[1])
    verdict = when(isnull("reason"), "valid").otherwise("quarantine")
    written = write_new_folder(
        validated.withColumn("verdict", verdict), location, "verdict"
    )
    return written.where("verdict = 'quarantine'").drop("verdict")


def recover_timestamps(records: DataFrame, location: str) -> DataFrame:
    """Reparse records whose only error is an invalid timestamp, and return all rows written.

    Under a new ``location``, records with an email-style or epoch timestamp go to
    ``verdict=recovered``, ready to load. The rest go to ``verdict=quarantine`` with their raw value.
    """
    is_unparsed = isnull("publishedat")
    reparsed = repair_timestamps(decode_messages(records)).withColumns(
        {
            "value": when(is_unparsed, col("value")),
            "verdict": when(is_unparsed, "quarantine").otherwise("recovered"),
        }
    )
    # Few records need repair, so rebalance to avoid writing many small files.
    return write_new_folder(
        reparsed.drop("corrupt").hint("rebalance", "verdict"), location, "verdict"
    )
