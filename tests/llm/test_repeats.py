"""Tests for suffix sorting and repeated passage removal against a brute-force reference."""

import hashlib
from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pytest

from headwire.llm.plans import read_corpus_table, repeated_passages
from headwire.llm.repeats import remove_repeats, with_repeated_spans
from headwire.llm.suffix_array import (
    DIFFERENCE_COVER,
    PERIOD,
    SuffixSorter,
    mark_repeated_positions,
)
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import data_dir, collect_sorted_rows


def reference_spans(
    texts: list[str | None], length: int
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        d[i : i + length] for d in encoded for i in range(len(d) - length + 1)
    )
    spans_per_text = []
    for data in encoded:
        covered = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if window_counts[data[start : start + length]] > 1:
                covered[start : start + length] = True
        runs = (
            list(run)
            for is_covered, run in groupby(range(len(data)), covered.__getitem__)
            if is_covered
        )
        spans_per_text.append([(run[0], run[-1] + 1) for run in runs])
    return spans_per_text


def collect_spans(docs, **options) -> list[list[tuple[int, int]]]:
    rows = sorted(
        with_repeated_spans(docs, **options).select("doc_id", "spans").collect()
    )
    return [[tuple(span) for span in spans] for _, spans in rows]


def repetitive_bytes(seed: int) -> bytes:
    rng = Random(seed)
    parts = [bytes(rng.choices(b"\0ab\xff", k=rng.randint(1, 500))) for _ in range(4)]
    return b"".join(rng.choices([*parts, b"ab" * 150, b"\0" * 90], k=9))


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@pytest.mark.parametrize("seed", range(6))
def test_sorted_buckets_form_suffix_array(seed):
    text = repetitive_bytes(seed)
    sorter = SuffixSorter(np.frombuffer(text, np.uint8), len(text))
    buckets = list(sorter.sorted_buckets(np.arange(len(text)), bucket_size=100))
    assert len(buckets) > 3
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@pytest.mark.parametrize("length", [16, 31, 64, 95, 96, 97, 159, 160, 287, 288, 400])
def test_detects_duplicate_windows_at_any_length(length):
    for text in map(repetitive_bytes, range(6)):
        starts = np.arange(len(text) - length + 1)
        window_counts = Counter(text[i : i + length] for i in starts)
        repeated_mask = mark_repeated_positions(
            np.frombuffer(text, np.uint8), starts, length
        )
        assert list(np.flatnonzero(repeated_mask)) == [
            i for i in starts if window_counts[text[i : i + length]] > 1
        ]


def test_spans_match_brute_force_on_edge_case_texts(spark):
    passage = generate_text("passage", 200)
    original = generate_text("original", 400, "ru")
    texts = [
        *(None, "", "short", "short", "a" * 400, "b" * 401, "tick tock " * 900),
        *(original, original, replace_random_words(original, 1, 4)),
        *(
            f"<{passage[:400]}>",
            f"[{passage[:400]}]",
            f"<{passage[-399:]}>",
            f"[{passage[-399:]}]",
        ),
        *(passage[450:650], passage[650:900], f"({passage[450:900]})"),
        f"{generate_text(5, 90)} | {generate_text(6, 50)} | {generate_text(5, 90)}",
        f"{generate_text(7, 60_000)} {original[100:700]} {generate_text(8, 60_000)}",
    ]
    assert collect_spans(
        with_conflicting_columns(documents(spark, texts))
    ) == reference_spans(texts, 400)


def test_splitting_skewed_anchors_preserves_results(spark):
    passage = generate_text("passage", 20)
    line = generate_text("line", 6)
    duplicate_text = generate_text("copy", 30)
    texts = [
        f"{generate_text(n % 70, 9)} {passage} {generate_text(-n, 12)} {line} {n}"
        for n in range(90)
    ]
    texts += [duplicate_text] * 60 + ["z" * 3000]
    actual = collect_spans(
        documents(spark, texts), min_length=64, max_anchor_stretches=10
    )
    assert actual == reference_spans(texts, 64)


def test_removal_preserves_multibyte_characters_and_other_columns(spark):
    shared_text = generate_text("shared", 30)
    clean_text = generate_text("clean", 40)
    duplicate_text = generate_text("twice", 40)
    rows = [
        {"doc_id": 1, "text": f"é{shared_text}é", "source": "a"},
        {"doc_id": 1, "text": f"ĩ{shared_text}è"},
        {"doc_id": None, "text": clean_text},
        {"doc_id": 2, "text": None},
        {"doc_id": 3, "text": ""},
        *[{"doc_id": 4, "text": duplicate_text}] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    cleaned = remove_repeats(docs, min_length=50)
    assert cleaned.columns == docs.columns
    assert collect_sorted_rows(cleaned, "doc_id", "text", "source", "spans") == [
        (None, clean_text, None, "my spans"),
        (1, "éé", "a", "my spans"),
        (1, "ĩè", None, "my spans"),
        (2, None, None, "my spans"),
        (3, "", None, "my spans"),
    ]


def test_empty_input_has_no_repeats(spark):
    assert collect_spans(documents(spark, [])) == []


def test_report_matches_brute_force(spark):
    folder = data_dir("sf0.001")
    ids, texts = zip(
        *collect_sorted_rows(
            read_corpus_table(spark, folder, "documents"), "doc_id", "text"
        )
    )
    expected = []
    for doc_id, text, spans in zip(ids, texts, reference_spans(texts, 400)):
        cleaned_bytes = bytearray(data := text.encode())
        for start, end in reversed(spans):
            del cleaned_bytes[start:end]
        digest = hashlib.sha256(cleaned_bytes).hexdigest()
        expected.append(
            (doc_id, len(data), len(data) - len(cleaned_bytes), len(spans), digest)
        )
    assert collect_sorted_rows(repeated_passages(spark, folder)) == expected
