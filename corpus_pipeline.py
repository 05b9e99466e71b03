"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the columns of ``docs``,
including extra columns with any name. Texts are never truncated, and empty input gives empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from headwire.llm.language import fit_languages, filter_by_language
from headwire.llm.minhash import drop_near_duplicates
from headwire.llm.mixing import mix_sources
from headwire.llm.packing import pack_sequences, explode_pieces
from headwire.llm.plans import TRAINING_MIX, read_corpus_table
from headwire.llm.repeats import remove_repeats
from headwire.session import build_session
from headwire.sources.folders import write_new_folder
from headwire.workspace import new_scratch_path

# About 40 words of prose, low enough to catch any duplicated 50-word passage.
MIN_PASSAGE_BYTES = 240


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labels in ``docs`` and keep confidently classified rows.

    Texts that are null, empty or contain no letters are dropped. Rows without ``lang`` are excluded
    from training but still classified, and duplicate rows are preserved. If no row is labelled, the
    result is empty.
    """
    return filter_by_language(docs, fit_languages(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the document with the lowest id in each cluster.

    Identical rows are collapsed to one. Rows without an id or without words are not clustered and
    pass through unchanged.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove the remaining duplicate passages and recompute ``n_chars``.

    Documents with no text remaining are dropped, including long documents whose row is duplicated.
    Null and empty texts pass through unchanged, and ids may be null.
    """
    n_chars = coalesce(length("text").cast("long"), "n_chars")
    return remove_repeats(docs, MIN_PASSAGE_BYTES).withColumn("n_chars", n_chars)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight and shuffle the result into shards.

    Null is treated as a separate source, texts without words are dropped, and duplicate rows count
    separately.
    """
    return mix_sources(docs, TRAINING_MIX)


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents into one row per piece, with its token ids, sequence and step.

    Every row is packed, including duplicates. A null or empty text yields only the end-of-document
    token id.
    """
    return explode_pieces(pack_sequences(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each result to shared scratch space."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_new_folder(
            stage(spark, docs, sf_dir), new_scratch_path(spark, name)
        )
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
