"""Predefined corpus pipelines over a data directory, each called with ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, length, lit, sha2, size

from headwire.llm.columns import let
from headwire.llm.embedding_dedup import find_near_duplicate_vectors
from headwire.llm.html_examples import generate_example_pages
from headwire.llm.html_text import fit_block_tree, with_main_text
from headwire.llm.language import fit_languages, identify_languages
from headwire.llm.minhash import find_near_duplicates
from headwire.llm.mixing import Recipe, compute_mix_usage, plan_mix
from headwire.llm.packing import pack_sequences, explode_pieces
from headwire.llm.quality import fit_quality, score_quality
from headwire.llm.repeats import remove_spans, with_repeated_spans

TRAINING_MIX = Recipe(weights=(3, 1, 2), total_share=1.5, max_epochs=2)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% ``held_out`` split from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_languages(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "entropy"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 2,048 tokens and return each piece's position."""
    sequences = pack_sequences(read_corpus_table(spark, data_dir, "documents"))
    return explode_pieces(sequences).drop("token_ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeats of at least 400 bytes and hash the remaining bytes."""
    with_spans = with_repeated_spans(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    data = coalesce("text", lit("")).cast("binary")
    spans = col("spans")
    return with_spans.select(
        "doc_id",
        length(data).cast("long").alias("n_bytes"),
        expr("aggregate(spans, 0L, (n, span) -> n + span.end - span.start)").alias(
            "n_removed"
        ),
        size(spans).cast("long").alias("n_spans"),
        sha2(let(data, lambda text_bytes: remove_spans(text_bytes, spans)), 256).alias(
            "kept_sha256"
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the 25% ``held_out`` split from training."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(2, 4)
    model = fit_quality(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = with_main_text(pages, fit_block_tree(generate_example_pages(spark)))
    return extracted.drop("html").withColumn("n_chars", length("text").cast("long"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    return compute_mix_usage(
        plan_mix(read_corpus_table(spark, data_dir, "documents"), TRAINING_MIX)
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's near-duplicate links and group at a cosine similarity threshold of 0.95."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
