"""Summary statistics for the article table by category, publisher and URL."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    grouping_id,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from headwire.functions.times import utc_date
from headwire.functions.urls import canonical_url, is_web_url
from headwire.operators.ranking import top_k
from headwire.workspace import materialize


def volume_rollup(articles: DataFrame) -> DataFrame:
    """Roll up row counts and exact distinct URL counts by category, day and publisher."""
    dimensions = ["category", "publish_date", "source"]
    grain = lit(["source", "day", "category", "all"])[bit_count(grouping_id())]
    return (
        articles.withColumn("publish_date", utc_date("publishedat"))
        .rollup(*dimensions)
        .agg(
            grain.alias("grain"),
            count("*").alias("n_rows"),
            count_distinct("url").alias("n_urls"),
        )
        .select("grain", *dimensions, "n_rows", "n_urls")
    )


def source_completeness(articles: DataFrame) -> DataFrame:
    """Count the rows missing a title, description or URL for each publisher."""
    has_value = {
        column: col(column) != "" for column in ("title", "description", "url")
    }
    n_rows = count("*")
    n_complete = count_if(
        has_value["title"] & has_value["description"] & has_value["url"]
    )
    return articles.groupBy("source").agg(
        n_rows.alias("n_rows"),
        count_distinct(when(has_value["url"], col("url"))).alias("n_urls"),
        *(
            (n_rows - count_if(has_value[column])).alias(f"n_no_{column}")
            for column in has_value
        ),
        (n_complete / n_rows).alias("complete_share"),
        zeroifnull(F.max(length("description")))
        .cast("bigint")
        .alias("longest_description"),
    )


def top_sources(articles: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each category's top publishers by distinct URL count, with their shares."""
    source_counts = (
        articles.where("source != '' AND url != ''")
        .groupBy("category", "source")
        .agg(count_distinct("url").alias("n_urls"))
    )
    totals = source_counts.groupBy("category").agg(F.sum("n_urls").alias("n_all"))
    running_total = F.sum("n_urls").over(Window.partitionBy("category").orderBy("pos"))
    return (
        top_k(source_counts, ["category"], ["n_urls DESC", "source"], top_n)
        .join(totals, "category")
        .select(
            "category",
            "pos",
            "source",
            "n_urls",
            (col("n_urls") / col("n_all")).alias("share"),
            (running_total / col("n_all")).alias("running_share"),
        )
    )


def category_overlap(articles: DataFrame) -> DataFrame:
    """Compute the shared URL count and Jaccard index for each pair of overlapping categories.

    URLs are first counted by their set of categories. Pairs are generated from those few distinct
    sets rather than from each URL's rows.
    """
    category_sets = materialize(
        articles.where("url != ''")
        .groupBy("url")
        .agg(sort_array(collect_set("category")).alias("categories"))
        .groupBy("categories")
        .count()
    )
    exploded = category_sets.select(
        "*", posexplode("categories").alias("place", "category_a")
    )
    category_counts = exploded.groupBy("category_a").agg(F.sum("count").alias("n_a"))
    remaining_categories = F.slice("categories", col("place") + 2, size("categories"))
    pair_counts = (
        exploded.withColumn("category_b", explode(remaining_categories))
        .groupBy("category_a", "category_b")
        .agg(F.sum("count").alias("n_shared"))
    )
    return (
        pair_counts.join(category_counts, "category_a")
        .join(category_counts.toDF("category_b", "n_b"), "category_b")
        .select("category_a", "category_b", "n_a", "n_b", "n_shared")
        .withColumn("overlap", expr("n_shared / (n_a + n_b - n_shared)"))
    )


def find_url_variants(articles: DataFrame) -> DataFrame:
    """Find canonical URLs with multiple stored variants that exact matching treats as distinct."""
    variants = (
        articles.where(is_web_url("url"))
        .groupBy("url")
        .agg(count("*").alias("n_rows"), F.min("publishedat").alias("since"))
    )
    return (
        variants.groupBy(canonical_url("url").alias("canonical_url"))
        .agg(
            count("*").alias("n_spellings"),
            F.sum("n_rows").alias("n_rows"),
            F.min(struct("since", "url"))["url"].alias("first_url"),
        )
        .where("n_spellings > 1")
    )
