"""Approximate aggregates from mergeable sketches, for queries that are costly to answer exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_count,
    bit_or,
    col,
    count,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
)

from headwire.analytics.topic import PERCENTILES
from headwire.functions.times import elapsed, utc_date
from headwire.operators.messages import decode_messages

# 2 ** 14 registers take 8 KB and have a standard error of 0.8 percent.
_HLL_LOG_REGISTERS = 14
_URL_SKETCH_SCHEMA = "category STRING, publish_date DATE, n_rows BIGINT, sketch BINARY"

# Two URLs per 64-bit word and eight bits per URL give a false positive rate of about 0.05 percent.
_URLS_PER_WORD = 2
_BITS_PER_URL = 8
_BLOOM_FILTER_SCHEMA = "word BIGINT, bits BIGINT, n_words BIGINT"

# Pre-merge sketches into this many groups so that no task merges one sketch per input partition.
_MERGE_GROUPS = 256


def write_url_sketches(articles: DataFrame, path: str) -> None:
    """Write one HyperLogLog sketch of URLs per category and day to a new directory."""
    # Hash first: the sketch skips empty strings, but an empty URL must still be counted.
    sketch = hll_sketch_agg(xxhash64("url"), _HLL_LOG_REGISTERS)
    sketches = (
        articles.where("url IS NOT NULL")
        .groupBy("category", utc_date("publishedat").alias("publish_date"))
        .agg(count("*").alias("n_rows"), sketch.alias("sketch"))
    )
    sketches.write.parquet(path)


def estimate_distinct_urls(spark: SparkSession, path: str) -> DataFrame:
    """Estimate distinct URL counts per day, per category and overall from the stored sketches."""
    grain = lit(["day", "category", "all"])[bit_count(grouping_id())]
    return (
        spark.read.schema(_URL_SKETCH_SCHEMA)
        .parquet(path)
        .rollup("category", "publish_date")
        .agg(
            grain.alias("grain"),
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_urls"),
        )
        .select("grain", "category", "publish_date", "n_rows", "approx_urls")
    )


def estimate_age_quantiles(records: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate quantiles of article age at send time per publisher (rank error ``1 / accuracy``)."""
    age = elapsed("publishedat", "sent_at")
    quantiles = percentile_approx(age, [p / 100 for p in PERCENTILES], accuracy)
    return (
        decode_messages(records)
        .where("source IS NOT NULL AND publishedat IS NOT NULL")
        .groupBy("source")
        .agg(
            count("*").alias("n_messages"),
            *(quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(PERCENTILES)),
        )
    )


def find_frequent_urls(records: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all URLs in at least ``min_share`` of messages, excluding any below half that share.

    Frequent-item sketches are built in a single pass, which avoids shuffling the URLs. They are
    sized for an error well below ``0.25 * min_share``; the reporting threshold is ``0.75 * min_share``.
    """
    n_reported = int(2 / min_share)
    n_tracked = int(20 / min_share)
    sketch = expr(f"approx_top_k_accumulate(url, {n_tracked})")
    top_urls = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_tracked}), {n_reported})"
    )
    return (
        decode_messages(records)
        .where("url IS NOT NULL")
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("n_messages"))
        # Group by a constant: unlike a global aggregate, empty input gives no row and no merge.
        .groupBy(lit(True))
        .agg(top_urls.alias("top"), F.sum("n_messages").alias("n_total"))
        .select(inline("top").alias("url", "approx_messages"), "n_total")
        .where(col("approx_messages") >= col("n_total") * (0.75 * min_share))
    )


def _with_bloom_word_and_mask(urls: DataFrame, n_words: int) -> DataFrame:
    """Add each URL's Bloom filter ``word`` index and its bit ``mask`` within that word."""
    bit_positions = (
        f"CAST(shiftright(hash, {6 * i}) & 63 AS INT)" for i in range(_BITS_PER_URL)
    )
    mask = expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))
    return urls.withColumn("hash", xxhash64("url")).withColumns(
        {"word": pmod(xxhash64("hash"), n_words), "mask": mask}
    )


def write_url_bloom_filter(articles: DataFrame, path: str) -> None:
    """Write a blocked Bloom filter of the stored URLs to a new directory.

    The filter is a table of 64-bit words. It is built by an aggregate and probed by a join, so it
    does not need to fit in a single machine's memory.
    """
    urls = articles.select("url").where("url IS NOT NULL")
    n_words = urls.agg(approx_count_distinct("url")).first()[0] // _URLS_PER_WORD + 1
    bloom_filter = (
        _with_bloom_word_and_mask(urls, n_words)
        .groupBy("word")
        .agg(bit_or("mask").alias("bits"))
    )
    bloom_filter.withColumn("n_words", lit(n_words).cast("bigint")).write.parquet(path)


def probe_url_bloom_filter(imports: DataFrame, path: str) -> DataFrame:
    """Check each imported URL against the stored Bloom filter. There are no false negatives."""
    bloom_filter = imports.sparkSession.read.schema(_BLOOM_FILTER_SCHEMA).parquet(path)
    first_row = bloom_filter.select("n_words").first()
    urls = (
        imports.where("url IS NOT NULL")
        .groupBy("url")
        .agg(count("*").alias("n_imports"))
    )
    return (
        _with_bloom_word_and_mask(urls, first_row.n_words if first_row else 1)
        .join(bloom_filter, "word", "left")
        .selectExpr("url", "n_imports", "(bits & mask) <=> mask AS maybe_known")
    )
