"""Tests for the quality classifier: gradients, learned attention, and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from headwire.llm.arrays import chunks
from headwire.llm.attention import Bags, forward, compute_gradients, init_weights
from headwire.llm.passages import extract_passage_features
from headwire.llm.plans import quality_scores, read_corpus_table
from headwire.llm.quality import fit_quality, score_quality
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import data_dir, make_df, collect_sorted_rows

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def make_noisy_text(seed: int, n_before: int, n_after: int) -> str:
    # Insert a synthetic noisy passage into synthetic prose.
    noise = generate_text(-seed, 64).upper().replace(" ", "$$$ ")
    return (
        f"{generate_text(seed, n_before)} {noise} {generate_text(seed + 0.5, n_after)}"
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_text(n, 640) if n % 2 else make_noisy_text(n, n * 4, 576 - n * 4)
        for n in range(120)
    ]
    labels = [(n, n % 2) for n in range(120)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 0),
        (2, 7),
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    return fit_quality(docs.union(docs.limit(3)), make_df(spark, LABEL_SCHEMA, labels))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    n_words = np.array([3, 0, 1, 5, 2, 4, 0])
    labels = np.array([1.0, 0.0, 1.0])
    bags = Bags(
        np.array([1, 4, 2]), rng.normal(size=(7, 5)), n_words, rng.choice(6, 15)
    )
    weights = init_weights(bags.features, rng)
    weights["words"] = rng.normal(size=weights["words"].shape)

    def compute_loss(name, delta):
        scores = forward(weights | {name: weights[name] + delta}, bags).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in compute_gradients(weights, bags, labels).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        assert compute_loss(name, delta) - compute_loss(name, -delta) == pytest.approx(
            2 * (gradient * delta).sum(), 1e-4
        )


def test_attention_peaks_on_trailing_noisy_passage(model):
    (texts,) = chunks(pa.array([make_noisy_text(1000, 64 * 19, 0)]))
    result = forward(model, extract_passage_features(texts))
    assert result.attention.argmax() == 19 and result.scores[0] < 0.3


def test_classifies_by_vocabulary_when_surface_features_match(spark):
    # A synthetic spam phrase and a synthetic neutral sentence with matching word lengths.
    phrases = [
        "buy cheap pills online now best price",
        "the quiet river passed old mill walls",
    ]
    texts = [
        f"{generate_text(n, n % 150)} {phrases[n % 2]} {generate_text(-n, 150)}"
        for n in range(1_000)
    ]
    docs = documents(spark, texts)
    model = fit_quality(
        docs, make_df(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(800)])
    )
    held_out = score_quality(docs.where("doc_id >= 800"), model)
    assert held_out.where("predicted = doc_id % 2").count() >= 190


def test_scores_edge_case_texts(spark, model):
    texts = [
        None,
        "",
        " \n",
        "word",
        generate_text(1, 200_000),
        *[generate_text(2000, 500)] * 2,
    ]
    scored = score_quality(with_conflicting_columns(documents(spark, texts)), model)
    _, scores, predicted, passthrough_values = zip(
        *collect_sorted_rows(scored, "doc_id", "score", "predicted", "label")
    )
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[5] == scores[6] > 0.7
    assert predicted == tuple(int(score >= 0.7) for score in scores)
    assert set(passthrough_values) == {"my label"}


def test_scores_are_neutral_without_labels(spark, model):
    docs = documents(spark, ["some text"])
    assert fit_quality(docs, make_df(spark, LABEL_SCHEMA, [])) is None
    assert collect_sorted_rows(score_quality(docs, None), "score", "predicted") == [
        (0.5, 0)
    ]
    assert score_quality(documents(spark, []), model).count() == 0


def test_duplicate_ids_do_not_skew_training_sample(spark):
    docs = documents(
        spark,
        [
            generate_text(n, 100) if n % 2 else make_noisy_text(n, 20, 20)
            for n in range(10)
        ],
    )
    duplicate_id_docs = documents(
        spark, [{"doc_id": 1, "text": f"~{generate_text(n, 30)}"} for n in range(200)]
    )
    labels = make_df(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(10)])
    expected_weights = fit_quality(docs, labels, sample_documents=10)
    actual_weights = fit_quality(
        duplicate_id_docs.union(docs).repartition(7), labels, sample_documents=10
    )
    assert all(
        np.array_equal(expected_weights[name], actual_weights[name])
        for name in expected_weights
    )


def test_held_out_labels_are_predicted(spark):
    folder = data_dir("sf0.01")
    held_out = quality_scores(spark, folder).where("held_out")
    labelled_rows = held_out.join(
        read_corpus_table(spark, folder, "labels"), "doc_id"
    ).collect()
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for row in labelled_rows
                    if row.quality == quality
                ]
            )
            > 0.85
        )
