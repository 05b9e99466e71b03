"""Parquet article table, keyed by category, time and id, and partitioned by category and week::

    generation=<id>/layer=<base|upserts|deletions>/category=.../publish_week=.../
    _layout/<number>

Rows with new keys go to ``base`` and are read with a plain scan. Only keys that also appear in the
other two layers need a shuffle to merge on read. Rewriting a set of weeks creates a generation,
which becomes visible once a new layout file references it. Files for other weeks remain in use.
"""

import hashlib
import json
import uuid
from collections.abc import Collection
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, greatest, lit, when

from headwire.functions.times import timestamp_literal, utc_week, week_of
from headwire.operators.skew import min_slice_rows, split_by_keys
from headwire.schemas import ARTICLE_SCHEMA, ARTICLE_COLUMNS, ARTICLE_KEY
from headwire.sources import paths
from headwire.sources.folders import (
    EXACT_CATEGORY_COLUMN,
    decode_category_partition,
    from_category_partitions,
    empty_dataframe,
    to_category_partitions,
)
from headwire.sources.keyed_table import KeyedTable

DEFAULT_NAMESPACE = "headwire"

# Writes to a key are ordered by ``version``, then ``seq``; rows without them rank lowest.
# ``batch_id`` is set by the consumer, and ``origin`` by a merge or a redelivery.
_METADATA_SCHEMA = "version BIGINT, seq BIGINT, batch_id BIGINT, origin STRING"
_PRECEDENCE = ("version DESC", "seq DESC", "deleted DESC")

# The columns a tombstone needs to identify the write it deletes.
WRITE_KEY = (*ARTICLE_KEY, "version", "seq")

# Unlike a join, the changed-partition predicate allows partition pruning, so no file is read by
# both sides of the union.
_CURRENT_ROWS_SQL = """
    WITH live AS (SELECT *, category || '/' || publish_week AS folder FROM {files} WHERE {is_live}),
    changed AS (SELECT collect_set(folder) AS folders FROM live WHERE layer != 'base'),
    marked AS (
        SELECT *, array_contains((SELECT folders FROM changed), folder) AS is_near_change FROM live
    ),
    contested AS (
        SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {precedence}) AS age
        FROM marked WHERE is_near_change
    )
    SELECT {columns} FROM marked WHERE is_near_change IS NOT TRUE
    UNION ALL
    SELECT {columns} FROM contested WHERE age = 1 AND NOT deleted
"""


class _PartitionFolder(NamedTuple):
    generation: str
    layer: str
    category: str
    publish_week: str

    @property
    def layer_path(self) -> str:
        return f"generation={self.generation}/layer={self.layer}"

    @property
    def category_path(self) -> str:
        return f"{self.layer_path}/category={self.category}"

    def may_hold(self, category: str | None, weeks: Collection[str] | None) -> bool:
        may_match = category is None or decode_category_partition(self.category) in (
            category,
            None,
        )
        return may_match and (weeks is None or self.publish_week in weeks)


class _TableLayout(NamedTuple):
    """The live partitions: those in ``generations``, unless their week was ``rewritten`` later.

    Articles published before ``first_week`` go in that week's partition. It is the earliest
    well-populated week of the table's first write, so old outlier dates do not create small files.
    """

    first_week: str | None
    generations: list[str]
    rewritten: dict[str, str]

    def counts(self, partition: _PartitionFolder) -> bool:
        min_generation = self.rewritten.get(partition.publish_week, "")
        return (
            partition.generation in self.generations
            and partition.generation >= min_generation
        )

    @property
    def condition(self) -> str:
        """The SQL predicate for live partitions, equivalent to :meth:`counts`."""
        generations = ", ".join(map(repr, self.generations))
        map_entries = ", ".join(
            f"{week!r}, {gen!r}" for week, gen in self.rewritten.items()
        )
        min_generation = (
            f"coalesce(map({map_entries})[publish_week], '')" if map_entries else "''"
        )
        return f"generation IN ({generations}) AND generation >= {min_generation}"


class ArticleTable(KeyedTable):
    """The article table at a location. Supports concurrent readers and a single writer.

    The first write creates the table if it does not exist. ``name`` is a catalog view of the
    current articles; by default it is derived from the location.
    """

    def __init__(
        self, spark: SparkSession, location: str, name: str | None = None
    ) -> None:
        super().__init__(
            spark,
            location,
            f"{ARTICLE_SCHEMA}, {_METADATA_SCHEMA}",
            ARTICLE_KEY,
            _PRECEDENCE,
        )
        digest = hashlib.sha256(
            paths.qualify_path(spark, location).encode()
        ).hexdigest()[:16]
        self.name = name or f"{DEFAULT_NAMESPACE}.articles_{digest}"
        self.files_name = f"{DEFAULT_NAMESPACE}.article_files_{digest}"
        self._current_name = f"{DEFAULT_NAMESPACE}.articles_{digest}"
        extra_columns = (EXACT_CATEGORY_COLUMN, "generation", "layer", "publish_week")
        self._file_schema = ", ".join(
            [self._log_schema, *(f"{c} STRING" for c in extra_columns)]
        )
        self._ensured = False

    def ensure(self) -> "ArticleTable":
        """Create the namespace and table if they do not exist. Existing rows are kept."""
        if not self._ensured:
            self._register()
        self._ensured = True
        return self

    def apply(self, changes: DataFrame) -> None:
        """Write upserts and deletes, distinguished by the ``deleted`` flag."""
        layer = when(col("deleted"), "deletions").otherwise("upserts")
        self._write(changes, layer, self._layout_for(changes))

    def add(self, articles: DataFrame) -> None:
        """Append articles. Their keys must be unique and not already in the table."""
        df = articles.withColumn("deleted", lit(False))
        self._write(df, lit("base"), self._layout_for(df))

    def consolidate(self) -> None:
        """Compact the weeks with pending changes, so that reading the table is a plain scan."""
        partitions = self._folders(self._layout())
        self._rewrite(
            {p.publish_week for p in partitions if p.layer != "base"}, lit(True)
        )

    def published_before(self, cutoff: datetime) -> DataFrame:
        """Return the current articles published before ``cutoff``. Later weeks are pruned."""
        return self.current(weeks=self._weeks_before(cutoff)).where(_is_before(cutoff))

    def remove_before(self, cutoff: datetime) -> None:
        """Delete articles published before ``cutoff``. Later weeks are neither read nor written."""
        self._rewrite(self._weeks_before(cutoff), ~_is_before(cutoff))

    def log(self) -> DataFrame:
        """Return the base rows and all subsequent changes."""
        layout = self._layout()
        return self._read(
            self._files(layout, {p.layer_path for p in self._folders(layout)})
        )

    def current(
        self, category: str | None = None, weeks: Collection[str] | None = None
    ) -> DataFrame:
        """Return the current articles, pruning partitions by ``category`` or ``weeks`` if given."""
        layout = self._layout()
        partitions = [p for p in self._folders(layout) if p.may_hold(category, weeks)]
        changed_dirs = {
            f"{p.category}/{p.publish_week}" for p in partitions if p.layer != "base"
        }
        parent_dirs = {
            p.layer_path if category is None else p.category_path for p in partitions
        }
        df = self._files(layout, parent_dirs)
        if weeks is not None:
            df = df.where(col("publish_week").isin(*weeks))
        base = df.where("layer = 'base'")
        changes = df.where("layer != 'base'")
        if not changed_dirs:
            return self._read(base, category).drop("deleted")

        in_changed_partition = concat_ws("/", "category", "publish_week").isin(
            *changed_dirs
        )
        changes = self._read(changes, category)
        merge_candidates = self._read(base.where(in_changed_partition), category)
        changed, unchanged = split_by_keys(merge_candidates, changes, self.key)
        unaffected = self._read(
            base.where(~in_changed_partition), category
        ).unionByName(unchanged)
        return unaffected.drop("deleted").unionByName(
            self.resolve(changed.unionByName(changes))
        )

    def categories(self) -> list[str]:
        """Return the sorted categories that have articles, based on partition directory names.

        Data is only scanned for a category that is too long for a directory name, or that has
        pending deletes in every one of its weeks.
        """
        layout = self._layout()
        partitions = self._folders(layout)
        tombstoned = {
            (p.category, p.publish_week) for p in partitions if p.layer == "deletions"
        }
        nonempty = {
            p.category
            for p in partitions
            if (p.category, p.publish_week) not in tombstoned
        }
        categories = []
        for partition_value in {p.category for p in partitions}:
            if (category := decode_category_partition(partition_value)) is None:
                parent_dirs = {
                    p.category_path for p in partitions if p.category == partition_value
                }
                category = (
                    self._files(layout, parent_dirs)
                    .select(EXACT_CATEGORY_COLUMN)
                    .first()[0]
                )
            if partition_value in nonempty or not self.current(category).isEmpty():
                categories.append(category)
        return sorted(categories)

    def _register(self) -> None:
        """Sync the catalog, which also recovers from a rewrite that crashed right after commit."""
        for namespace in {DEFAULT_NAMESPACE, self.name.rpartition(".")[0]} - {""}:
            self.spark.sql(
                "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name)", {"name": namespace}
            )
        layout = self._layout()
        if not self.spark.catalog.tableExists(self.files_name):
            paths.make_folder(self.spark, self.location)
            self.spark.sql(
                f"CREATE TABLE {self.files_name} ({self._file_schema}) "
                f"USING parquet PARTITIONED BY ({', '.join(_PartitionFolder._fields)}) LOCATION :location",
                {"location": paths.qualify_path(self.spark, self.location)},
            )
            if layout.first_week:
                self.spark.catalog.recoverPartitions(self.files_name)
        self._publish_view(layout)
        if self.name != self._current_name:
            quoted_name = ".".join(
                f"`{part}`" for part in self.name.replace("`", "").split(".")
            )
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {quoted_name} AS TABLE {self._current_name}"
            )

    def _publish_view(self, layout: _TableLayout) -> None:
        def format_columns(columns: tuple[str, ...]) -> str:
            return ", ".join(
                EXACT_CATEGORY_COLUMN if name == "category" else name
                for name in columns
            )

        query = _CURRENT_ROWS_SQL.format(
            files=self.files_name,
            is_live=layout.condition,
            key=format_columns(self.key),
            precedence=", ".join(_PRECEDENCE),
            columns=format_columns(ARTICLE_COLUMNS),
        )
        view_columns = ", ".join(ARTICLE_COLUMNS)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._current_name} ({view_columns}) AS {query}"
        )

    def _layout(self) -> _TableLayout:
        latest = next(
            paths.glob_descending(self.spark, f"{self.location}/_layout/[0-9]*"), None
        )
        if latest is None:
            return _TableLayout(None, ["00000000"], {})
        return _TableLayout(**json.loads(paths.read_text(self.spark, latest)))

    def _commit(self, layout: _TableLayout) -> None:
        layout_path = f"{self.location}/_layout/{len(layout.generations):08d}"
        paths.publish_text(self.spark, layout_path, json.dumps(layout._asdict()))

    def _layout_for(self, df: DataFrame) -> _TableLayout:
        layout = self.ensure()._layout()
        if layout.first_week is None:
            counts = dict(
                df.groupBy(utc_week("publishedat").cast("string")).count().collect()
            )
            if counts:
                min_rows = min(max(counts.values()) / 2, min_slice_rows(self.spark))
                layout = layout._replace(
                    first_week=min(w for w in counts if counts[w] >= min_rows)
                )
                self._commit(layout)
        return layout

    def _folders(
        self, layout: _TableLayout, layer: str = "*"
    ) -> list[_PartitionFolder]:
        pattern = (
            f"{self.location}/generation=*/layer={layer}/category=*/publish_week=*"
        )
        partitions = (
            _PartitionFolder(*(part.partition("=")[2] for part in path.split("/")[-4:]))
            for path in paths.glob_descending(self.spark, pattern)
        )
        return list(filter(layout.counts, partitions))

    def _weeks_before(self, cutoff: datetime) -> set[str]:
        layout = self._layout()
        last_week = max(
            week_of(cutoff - timedelta.resolution).isoformat(), layout.first_week or ""
        )
        return {
            p.publish_week for p in self._folders(layout) if p.publish_week <= last_week
        }

    def _rewrite(self, weeks: set[str], predicate: Column) -> None:
        """Atomically rewrite whole weeks, keeping the current rows that match ``predicate``.

        Superseded partitions stay in place for in-flight readers and are ignored by later reads.
        """
        if not weeks:
            return
        old_layout = self._layout()
        generation = f"{len(old_layout.generations):08d}-{uuid.uuid4().hex}"
        new_layout = old_layout._replace(
            generations=[*old_layout.generations, generation],
            rewritten=old_layout.rewritten | dict.fromkeys(weeks, generation),
        )
        retained = (
            self.current(weeks=weeks).where(predicate).withColumn("deleted", lit(False))
        )
        self._write(retained, lit("base"), new_layout)
        self._commit(new_layout)
        self._publish_view(new_layout)

    def _files(self, layout: _TableLayout, parent_dirs: set[str]) -> DataFrame:
        """Read the live partitions under ``parent_dirs`` without listing any other directories."""
        if not parent_dirs:
            return empty_dataframe(self.spark, self._file_schema)
        reader = self.spark.read.schema(self._file_schema).option(
            "basePath", self.location
        )
        locations = (
            f"{self.location}/{parent_dir}" for parent_dir in sorted(parent_dirs)
        )
        return reader.parquet(*locations).where(layout.condition)

    def _read(self, df: DataFrame, category: str | None = None) -> DataFrame:
        return from_category_partitions(df, category).drop(
            "generation", "layer", "publish_week"
        )

    def _write(self, df: DataFrame, layer: Column, layout: _TableLayout) -> None:
        week = greatest(utc_week("publishedat"), lit(layout.first_week).cast("date"))
        encoded = to_category_partitions(self._conformed(df))
        # insertInto matches columns by position, and the catalog puts the partition columns last.
        data_columns = [column for column in encoded.columns if column != "category"]
        partition_columns = (
            lit(layout.generations[-1]),
            layer,
            "category",
            week.cast("string"),
        )
        encoded.select(*data_columns, *partition_columns).write.insertInto(
            self.ensure().files_name
        )
        self.spark.catalog.refreshTable(self.files_name)


def _is_before(cutoff: datetime) -> Column:
    return col("publishedat") < timestamp_literal(cutoff)
