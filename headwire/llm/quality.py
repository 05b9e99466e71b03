"""Document quality classifier using attention-based multiple-instance learning.

Each document is represented as a bag of passages. From document-level labels, the model learns to
encode passages from their lexical and structural features and to weight them with attention, so a
single low-quality passage can determine the score of a long document.
"""

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from headwire.llm.arrays import chunks
from headwire.llm.attention import Weights, concatenate_bags, forward, train
from headwire.llm.columns import limit_arrow_batch_bytes, unpack_row, pack_row
from headwire.llm.passages import extract_passage_features

QUALITY_THRESHOLD = 0.7


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_documents: int = 8_000,
    sample_passages: int = 200_000,
) -> Weights | None:
    """Train a classifier on each document's full ``text`` and its 0/1 label, joined on ``doc_id``.

    Training runs in a single task on a hash-based sample, capped at ``sample_documents`` documents
    and roughly ``sample_passages`` passages. Null and non-binary labels are ignored, duplicate rows
    count once, and conflicting labels are both kept. If several texts share an id, only the
    lexicographically smallest is used, so no id can dominate the sample. Returns None if there are
    no labelled documents.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    valid_labels = labels.select("doc_id", col(label_col).cast("double").alias("label"))
    valid_labels = valid_labels.where(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    ).distinct()
    sort_keys = [xxhash64("doc_id"), "label"]
    sampled_labels = broadcast(valid_labels.orderBy(*sort_keys).limit(sample_documents))
    labelled = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    examples = labelled.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    sample = examples.repartition(1).sortWithinPartitions(*sort_keys)

    def train_model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bag_chunks, label_batches = [], []
        for batch in batches:
            label_batches.append(batch["label"].to_numpy())
            for texts in chunks(batch["text"]):
                if sum(len(chunk.features) for chunk in bag_chunks) < sample_passages:
                    bag_chunks.append(extract_passage_features(texts))
        if bag_chunks:
            bags = concatenate_bags(bag_chunks)
            np.savez(
                buffer := io.BytesIO(),
                **train(bags, np.concatenate(label_batches)[: len(bags.sizes)]),
            )
            yield pa.record_batch({"weights": [buffer.getvalue()]})

    model_rows = sample.mapInArrow(train_model, "weights binary").collect()
    return dict(np.load(io.BytesIO(model_rows[0]["weights"]))) if model_rows else None


def score_quality(
    docs: DataFrame, model: Weights | None, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Only ``text`` is read. It is scored in full, without truncation or a shuffle. Null and empty
    texts are treated as one empty passage. If ``model`` is None, every score is 0.5. Duplicate rows
    are preserved, and empty input gives empty output. Existing ``score`` and ``predicted`` columns
    are replaced; other columns pass through unchanged.
    """
    limit_arrow_batch_bytes(docs.sparkSession)

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        scores = [
            forward(model, extract_passage_features(chunk)).scores
            for chunk in chunks(texts)
        ]
        return pa.array(np.concatenate(scores).round(9))

    scored = docs.select(
        pack_row(), (score_texts("text") if model else lit(0.5)).alias("score")
    )
    return unpack_row(
        scored, score=col("score"), predicted=(col("score") >= threshold).cast("int")
    )
