"""Test that fingerprints are deterministic and give unbiased Jaccard similarity estimates."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from headwire.llm.fingerprints import Fingerprinter, with_fingerprint
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import make_df, physical_plan, collect_sorted_rows


def estimate_similarities(
    spark, fingerprinter: Fingerprinter, pairs: list[tuple[str, str]]
) -> np.ndarray:
    pairs_df = make_df(spark, "a STRING, b STRING", pairs)
    fingerprints_df = pairs_df.select(
        *(fingerprinter.fingerprint(col(name)).alias(name) for name in "ab")
    )
    return np.ravel(
        fingerprints_df.select(fingerprinter.likeness(col("a"), col("b"))).collect()
    )


def make_half_similar_pair(seed: int, n_shingles: int) -> tuple[str, str]:
    """Return two texts with Jaccard similarity 0.5 and ``n_shingles`` (a multiple of 3) shingles each."""
    words = [f"w{seed}x{n}" for n in range(n_shingles * 4 // 3 + 4)]
    shift = n_shingles // 3
    return " ".join(words[:-shift]), " ".join(words[shift:])


@pytest.mark.parametrize(
    ("n_shingles", "bits"), [(3, 4), (60, 4), (1_500, 4), (60, 1), (60, 16)]
)
def test_estimates_are_unbiased_for_sparse_and_full_bins(spark, n_shingles, bits):
    pairs = [make_half_similar_pair(seed, n_shingles) for seed in range(80)]
    estimates = estimate_similarities(spark, Fingerprinter(bits=bits), pairs)
    assert estimates.mean() == pytest.approx(0.5, abs=0.02) and estimates.std() < 0.07


def test_unrelated_texts_score_low_and_long_texts_are_not_truncated(spark):
    prefix = generate_text("start", 100_000)
    pairs = [
        (
            f"{prefix} {generate_text(1, 50_000)}",
            f"{prefix} {generate_text(2, 50_000)}",
        ),
        ("same", "same"),
    ]
    pairs += [(generate_text(n, n), generate_text(-n, 90)) for n in range(40)]
    estimates = estimate_similarities(spark, Fingerprinter(), pairs)
    assert estimates[0] == pytest.approx(0.5, abs=0.1) and estimates[1] == 1
    assert estimates[2:].min() == 0 and estimates[2:].max() < 0.2


def test_with_fingerprint_handles_edge_case_texts(spark):
    texts = [None, "", " \n", "One two", "one\tTWO ", "two one"]
    docs_df = with_conflicting_columns(documents(spark, texts)).withColumn(
        "fingerprint", lit(1)
    )
    result_df = with_fingerprint(docs_df)
    fingerprints = [
        fingerprint
        for _, fingerprint in collect_sorted_rows(result_df, "doc_id", "fingerprint")
    ]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        0,
        3,
        3,
        5,
    ]
    assert {len(bytes.fromhex(fingerprint)) for fingerprint in fingerprints} == {128}
    assert result_df.columns == docs_df.columns
    assert not any(
        operator in physical_plan(result_df) for operator in ("Python", "Exchange")
    )
    assert with_fingerprint(documents(spark, [])).count() == 0
