"""Tests that each corpus pipeline stage is applied and clean documents pass through unchanged."""

from collections import Counter

import corpus_pipeline
from headwire.sources.folders import write_new_folder
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = [generate_text(n, 150) for n in range(40)]
    passage = generate_text("passage", 90)
    overlapping_texts = [
        f"{generate_text(50, 120)}<{passage}>",
        f"[{passage}]{generate_text(51, 120)}",
    ]
    texts = [
        *clean_texts,
        *overlapping_texts,
        clean_texts[0],
        replace_random_words(clean_texts[1], 0, 2),
        "1234 5678",
        "",
        None,
    ]
    rows = [
        {
            "doc_id": n,
            "text": t,
            "lang": "en",
            "source": f"s{n % 3}",
            "n_chars": len(t or ""),
        }
        for n, t in enumerate(texts)
    ]
    results = [with_conflicting_columns(documents(spark, [*rows, rows[5], {}]))]
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            write_new_folder(stage(spark, results[-1], ""), str(tmp_path / name))
        )
    docs, filtered, deduplicated, repeats_removed, mixed, packed = results

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert {row.doc_id for row in filtered.collect()} == set(range(44))
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == list(
        enumerate(clean_texts + overlapping_texts)
    )
    expected_texts = [
        text.replace(passage, "") for text in clean_texts + overlapping_texts
    ]
    assert collect_sorted_rows(repeats_removed, "doc_id", "text", "n_chars") == [
        (n, text, len(text)) for n, text in enumerate(expected_texts)
    ]
    source_counts = Counter(row.source for row in mixed.collect())
    assert source_counts["s0"] == 28 > source_counts["s2"] > 14 > source_counts["s1"]
    assert collect_sorted_rows(
        packed.where("start = 0"), "doc_id"
    ) == collect_sorted_rows(mixed, "doc_id")


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
