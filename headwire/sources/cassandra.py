"""The article table in Apache Cassandra, accessed through the Spark Cassandra Connector catalog."""

from pyspark.sql import DataFrame, SparkSession

from headwire.operators.feed import distinct_categories, filter_category
from headwire.schemas import ARTICLE_SCHEMA, ARTICLE_COLUMNS

CONNECTOR_CATALOG = "com.datastax.spark.connector.datasource.CassandraCatalog"


def catalog_settings(
    catalog: str, host: str, username: str | None = None, password: str | None = None
) -> dict[str, str]:
    """Return the Spark config that exposes a cluster's keyspaces as namespaces of ``catalog``."""
    prefix = f"spark.sql.catalog.{catalog}"
    options = {
        "connection.host": host,
        "auth.username": username,
        "auth.password": password,
    }
    conf = {
        f"{prefix}.spark.cassandra.{name}": value
        for name, value in options.items()
        if value
    }
    return {prefix: CONNECTOR_CATALOG, **conf}


class CassandraArticles:
    """The article table named ``catalog.keyspace.table``. Cassandra upserts by primary key."""

    def __init__(
        self, spark: SparkSession, name: str, replication_factor: int = 1
    ) -> None:
        self.spark = spark
        self.name = name
        self.replication_factor = replication_factor

    def ensure(self) -> "CassandraArticles":
        """Create the keyspace and table if they do not exist. Existing rows are kept."""
        self.spark.sql(
            "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) "
            "WITH DBPROPERTIES (class = 'SimpleStrategy', replication_factor = :copies)",
            {
                "name": self.name.rpartition(".")[0],
                "copies": str(self.replication_factor),
            },
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({ARTICLE_SCHEMA}) PARTITIONED BY (category) "
            "TBLPROPERTIES (clustering_key = 'publishedat.asc, new_id.asc')",
            {"name": self.name},
        )
        return self

    def add(self, articles: DataFrame) -> None:
        """Upsert articles by primary key."""
        articles.select(*self.spark.table(self.name).columns).write.insertInto(
            self.name
        )

    def categories(self) -> list[str]:
        """Return the sorted categories that have articles."""
        return sorted(
            row.category for row in distinct_categories(self.current()).collect()
        )

    def current(self, category: str | None = None) -> DataFrame:
        """Return the current articles, pushing a ``category`` filter down to the partition key."""
        return filter_category(self.spark.table(self.name), category).select(
            *ARTICLE_COLUMNS
        )
