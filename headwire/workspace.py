"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_cluster(spark: SparkSession) -> bool:
    """Return whether the session uses a non-local master."""
    return not spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where that is unset, a session on one machine gets a temporary folder. A cluster has no safe
    default, so there it is an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if is_cluster(spark):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="headwire-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to be computed during the next action on the returned DataFrame."""
    observation = Observation()
    metric_exprs = (aggregate.alias(name) for name, aggregate in metrics.items())
    return df.observe(observation, *metric_exprs), observation


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, also returning aggregates computed in the same pass."""
    df, observation = observe_metrics(df, **metrics)
    return materialize(df), observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, also returning the row count."""
    df, metrics = materialize_with_metrics(df, n_rows=count("*"))
    return df, metrics["n_rows"]


def materialize_bucketed_keys(keys_df: DataFrame) -> DataFrame:
    """Save the distinct rows as a bucketed table and return it.

    A join on all of its columns shuffles only the other side.
    """
    spark = keys_df.sparkSession
    table_name = f"headwire_keys_{uuid.uuid4().hex}"
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = keys_df.distinct().write.bucketBy(n_buckets, *keys_df.columns)
    writer.saveAsTable(table_name, "parquet", path=new_scratch_path(spark, "keys"))
    return spark.table(table_name)
