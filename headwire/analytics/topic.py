"""Topic audits: message volume, data loss, schema drift and latency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    bool_or,
    col,
    collect_set,
    count_if,
    element_at,
    explode,
    inline,
    isnotnull,
    lit,
    map_keys,
    map_values,
    min_by,
    regexp_replace,
    reverse,
    transform,
    when,
)

from headwire.functions.json_text import with_json_object
from headwire.functions.text import fingerprint
from headwire.functions.times import elapsed, utc_date
from headwire.operators.ingest import BATCH_DEDUP_KEYS, is_storable
from headwire.operators.messages import decode_messages, value_text
from headwire.operators.ordered import (
    OrderedGroups,
    next_non_null,
    group_sum,
    previous_non_null,
    running_sum,
)
from headwire.operators.ranking import first_per_group
from headwire.operators.responses import deduplicate_responses, parse_bodies
from headwire.schemas import MESSAGE_FIELDS, RESPONSE_LINK_SCHEMA

PERCENTILES = (50, 90, 99)


def batch_counts(records: DataFrame) -> DataFrame:
    """Count the received, corrupt, duplicate, rejected and stored records in each batch."""
    url_stats = (
        decode_messages(records)
        .groupBy(*BATCH_DEDUP_KEYS)
        .agg(
            F.count("*").alias("n_copies"),
            count_if("corrupt").alias("n_corrupt"),
            min_by(is_storable(), "seq").alias("stored"),
        )
    )
    return url_stats.groupBy("batch_id").agg(
        F.sum("n_copies").alias("n_records"),
        F.sum("n_corrupt").alias("n_corrupt"),
        F.sum(col("n_copies") - 1).alias("n_repeats"),
        count_if(~col("stored")).alias("n_rejected"),
        count_if("stored").alias("n_stored"),
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    """Find the missing offset ranges between consecutive records in each partition."""
    offsets = records.select("partition_no", "offset_no", "seq", "sent_at")
    with_previous = OrderedGroups.of_stored(
        offsets, ["partition_no"], ["offset_no", "seq"]
    ).scan(
        before=previous_non_null("offset_no"),
        before_sent_at=previous_non_null("sent_at"),
    )
    return with_previous.rows.where("offset_no - before > 1").selectExpr(
        "partition_no",
        "before + 1 AS first_missing",
        "offset_no - 1 AS last_missing",
        "offset_no - before - 1 AS n_missing",
        "before_sent_at",
        "sent_at AS after_sent_at",
    )


def delivery_reconciliation(
    responses: DataFrame, records: DataFrame, articles: DataFrame
) -> DataFrame:
    """Count how often each article was fetched, sent and stored, and flag where it went missing."""
    pages = deduplicate_responses(parse_bodies(responses, RESPONSE_LINK_SCHEMA))
    stages = {
        "fetched": pages.select("category", inline("articles")),
        "sent": decode_messages(records),
        "stored": articles,
    }
    fetched, sent, stored = (
        df.select("category", "url", lit(name).alias("stage"))
        for name, df in stages.items()
    )
    is_missing = {name: col(f"n_{name}") == 0 for name in stages}
    status = (
        when(is_missing["fetched"] & is_missing["sent"], "table_only")
        .when(is_missing["fetched"], "not_fetched")
        .when(is_missing["sent"], "not_sent")
        .when(is_missing["stored"], "not_stored")
        .otherwise("delivered")
    )
    return (
        fetched.unionByName(sent)
        .unionByName(stored)
        .where("category IS NOT NULL AND url IS NOT NULL")
        .groupBy("category", "url")
        .agg(*(count_if(col("stage") == name).alias(f"n_{name}") for name in stages))
        .withColumn("status", status)
    )


def cross_listing_losses(records: DataFrame) -> DataFrame:
    """Count how often batch deduplication drops a URL from one category and keeps it in another."""
    dedup_groups = (
        decode_messages(records)
        .where("url IS NOT NULL")
        .withColumn("listing", when(is_storable(), col("category")))
        .groupBy(*BATCH_DEDUP_KEYS)
        .agg(
            min_by("listing", "seq").alias("kept_category"),
            collect_set("listing").alias("listed"),
        )
        .where("kept_category IS NOT NULL")
    )
    outcomes = (
        dedup_groups.withColumn("lost_category", explode("listed"))
        .groupBy("url", "lost_category", "kept_category")
        .count()
    )
    is_retained = col("lost_category") == col("kept_category")
    ever_retained = bool_or(is_retained).over(
        Window.partitionBy("url", "lost_category")
    )
    return (
        outcomes.withColumn("never_stored", ~ever_retained)
        .where(~is_retained)
        .groupBy("lost_category", "kept_category")
        .agg(
            F.sum("count").alias("n_losses"),
            F.count("*").alias("n_urls"),
            count_if("never_stored").alias("n_never_stored"),
        )
    )


def _infer_json_type(first_char: Column) -> Column:
    """Infer a JSON value's type from its first character, where a space marks a string."""
    return (
        when(first_char.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Report the top-level JSON keys and value types seen each day, and whether they are expected.

    Records are pre-aggregated by JSON shape, so only the few distinct shapes are exploded.
    """
    # Parsed as strings, "7" and 7 are identical. A quote after a colon opens a value or closes a
    # string, so adding a space after it leaves keys intact and prefixes string values with a space.
    marked_json = regexp_replace(value_text(), r':\s*"', "$0 ")
    first_chars = transform(map_values("entries"), lambda value: value.substr(1, 1))
    shapes = (
        with_json_object(records, "entries", marked_json, "MAP<STRING, STRING>")
        .groupBy(
            utc_date("sent_at").alias("sent_date"),
            reverse(map_keys("entries")).alias("keys"),
            reverse(first_chars).alias("initials"),
        )
        .agg(F.count("*").alias("n_records"), F.min("seq").alias("seq"))
    )
    # The entries are reversed, so a duplicate key resolves to its last value.
    first_char = element_at(
        "initials", array_position("keys", col("json_key")).cast("int")
    )
    is_expected = col("json_key").isin(*MESSAGE_FIELDS) & col("json_type").isin(
        "string", "null"
    )
    return (
        shapes.withColumn("json_key", explode(array_distinct("keys")))
        .groupBy(
            "sent_date", "json_key", _infer_json_type(first_char).alias("json_type")
        )
        .agg(F.sum("n_records").alias("n_records"), F.min("seq").alias("first_seq"))
        .withColumn("expected", is_expected)
    )


def pickup_delay(records: DataFrame) -> DataFrame:
    """Compute exact percentiles of the delay from publication to first message, per category."""
    messages = decode_messages(records).where(is_storable() & isnotnull("url"))
    delay_counts = (
        first_per_group(messages, ["category", "url"], ["sent_at", "seq"])
        .groupBy("category", elapsed("publishedat", "sent_at").alias("delay"))
        .count()
    )
    count, delay = col("count"), col("delay")
    cumulative = OrderedGroups.of(delay_counts, ["category"], ["delay"]).scan(
        n_so_far=running_sum(count), n_all=group_sum(count)
    )
    reaches_percentile = {
        p: col("n_so_far") * 100 >= col("n_all") * p for p in PERCENTILES
    }
    return cumulative.rows.groupBy("category").agg(
        F.sum(count).alias("n_articles"),
        F.sum(when(delay < 0, count).otherwise(0)).alias("n_future"),
        *(
            F.min(when(reaches_percentile[p], delay)).alias(f"p{p}_seconds")
            for p in PERCENTILES
        ),
        F.max(delay).alias("max_seconds"),
    )


def build_headline_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each URL's title and description, with validity intervals."""
    text_columns = ("title", "description")
    messages = (
        decode_messages(records)
        .where("url != ''")
        .select(
            "url",
            "sent_at",
            "seq",
            *text_columns,
            fingerprint(*text_columns).alias("wording"),
        )
    )
    revisions = (
        OrderedGroups.of(messages, ["url"], ["sent_at", "seq"])
        .scan(
            message_no=running_sum(),
            n_all=group_sum(),
            before=previous_non_null("wording"),
        )
        .where("NOT (wording <=> before)")
        .scan(
            revision_no=running_sum(),
            valid_to=next_non_null("sent_at"),
            next_no=next_non_null("message_no"),
        )
    )
    return revisions.rows.selectExpr(
        "url",
        "revision_no",
        *text_columns,
        "sent_at AS valid_from",
        "valid_to",
        "coalesce(next_no, n_all + 1) - message_no AS n_messages",
    )
