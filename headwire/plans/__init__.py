"""Predefined pipelines that run against a data directory.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. Plans
that write output use a new directory under ``spark.checkpoint.dir`` and return the data read back
from it. ``sql/`` contains plain SQL equivalents of most plans.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from headwire.plans import (
    audits,
    consumer,
    dashboard,
    estimates,
    monitors,
    producer,
    reports,
    tables,
)

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: member
        for module in (
            producer,
            consumer,
            dashboard,
            tables,
            audits,
            reports,
            monitors,
            estimates,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
