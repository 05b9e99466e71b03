"""Test language identification: phrase counts against brute force, and held-out accuracy."""

import time
import zlib
from random import Random

import pytest
from pyspark.sql.functions import col, upper, when

from headwire.llm.language import (
    LANE_BYTES,
    build_automaton,
    count_phrases,
    fit_languages,
    identify_languages,
    filter_by_language,
    letters_of,
)
from headwire.llm.plans import language_predictions, read_corpus_table
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import data_dir, collect_sorted_rows


def reference_phrase_count(text: bytes, training_text: bytes) -> int:
    count = 0
    for offset in range(0, len(text), LANE_BYTES):
        remaining = text[offset : offset + LANE_BYTES]
        while remaining:
            match_length = max(
                n for n in range(len(remaining) + 1) if remaining[:n] in training_text
            )
            remaining, count = remaining[max(match_length, 1) :], count + 1
    return count


@pytest.fixture(scope="module")
def automata(spark):
    rows = [
        {"text": generate_text(n, 60, lang), "lang": lang}
        for lang in SYLLABLES
        for n in range(30)
    ]
    invalid_rows = [
        {"text": generate_text(0, 60)},
        {"lang": "xx"},
        {"text": "12 34", "lang": "yy"},
    ]
    return fit_languages(
        with_conflicting_columns(documents(spark, rows + invalid_rows + rows[:1] * 200))
    )


def test_phrase_counts_use_greedy_longest_match():
    rng = Random(1)
    training_texts = [bytes(rng.choices(b"abc", k=size)) for size in (1, 7, 400)]
    texts = [
        bytes(rng.choices(b"aabbccz", k=size)) for size in (0, 1, 50, 256, 700)
    ] + training_texts
    counts = count_phrases(
        texts, [build_automaton("", sample) for sample in training_texts]
    )
    assert counts.tolist() == [
        [reference_phrase_count(text, sample) for sample in training_texts]
        for text in texts
    ]


def test_preserves_combining_marks_attached_to_letters():
    assert letters_of("हिन्दी, भाषा!") == "हिन्दी भाषा".encode()
    assert letters_of("Cafe\u0301 24 e\u0301te\u0301") == "café été".encode()
    assert letters_of("\u0301 ☀\ufe0f ²") == b""


def test_normalizes_long_combining_sequence_quickly_without_truncation():
    # Synthetic input: one letter with alternating marks above and below, which normalization must sort.
    start_time = time.process_time()
    letters = letters_of("a" + "\u0301\u0316" * 200_000).decode()
    assert letters.count("\u0316") == 200_000 and time.process_time() - start_time < 5


def test_identify_languages_handles_edge_case_texts(spark, automata):
    mostly_finnish = generate_text(1, 500) + " " + generate_text(2, 200_000, "fi")
    russian = generate_text(3, 12, "ru").upper()
    texts = [None, "", " 12 ² … \n", mostly_finnish, russian, russian]
    result_df = identify_languages(
        with_conflicting_columns(documents(spark, texts)), automata
    )
    _, langs, scores, passthrough_values = zip(
        *collect_sorted_rows(result_df, "doc_id", "lang_pred", "score", "row")
    )
    assert [automaton.lang for automaton in automata] == sorted(SYLLABLES)
    assert langs == ("und", "und", "und", "fi", "ru", "ru")
    assert scores[:3] == (0, 0, 0) and all(0.9 < score <= 1 for score in scores[3:])
    assert set(passthrough_values) == {"my row"}


def test_ties_resolve_to_first_language(spark):
    tied_automata = [build_automaton(lang, b"same text") for lang in ("aa", "bb")]
    result_df = identify_languages(documents(spark, ["same"]), tied_automata)
    assert collect_sorted_rows(result_df, "lang_pred", "score") == [("aa", 0.5)]


def test_language_is_undetermined_without_labels(spark, automata):
    assert fit_languages(documents(spark, [])) == []
    assert collect_sorted_rows(
        identify_languages(documents(spark, ["words"]), []), "lang_pred"
    ) == [("und",)]
    assert identify_languages(documents(spark, []), automata).count() == 0


def test_filter_drops_unknown_and_unselected_languages(spark, automata):
    texts = [
        generate_text(1, 40),
        generate_text(2, 40, "fi"),
        "καλημέρα κόσμε " * 9,
        "404",
        None,
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    assert (
        collect_sorted_rows(filter_by_language(docs_df, automata))
        == collect_sorted_rows(docs_df)[:2]
    )
    assert collect_sorted_rows(
        filter_by_language(docs_df, automata, ["fi"]), "doc_id"
    ) == [(1,)]


def test_predictions_are_accurate_on_held_out_documents(spark):
    input_dir = data_dir("sf0.01")
    predictions_df = language_predictions(spark, input_dir)
    labelled_rows = predictions_df.join(
        read_corpus_table(spark, input_dir, "documents"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in labelled_rows
    )
    is_correct = [row.lang == row.lang_pred for row in labelled_rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.98


def test_predictions_are_robust_to_label_noise(spark):
    docs_df = read_corpus_table(spark, data_dir("sf0.01"), "documents")
    noisy_label = when(col("doc_id") % 97 == 1, upper("lang")).otherwise(col("lang"))
    automata = fit_languages(
        docs_df.where("doc_id % 5 != 0").withColumn("lang", noisy_label)
    )
    predictions = collect_sorted_rows(
        identify_languages(docs_df.where("doc_id % 5 = 0"), automata),
        "lang",
        "lang_pred",
    )
    assert (
        sum(lang == predicted for lang, predicted in predictions) / len(predictions)
        > 0.96
    )
