"""Test MinHash near-duplicate detection against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
from pyspark.sql.functions import col, lit

from headwire.llm.components import find_components, label_components, with_component
from headwire.llm.crowds import find_large_bucket_links
from headwire.llm.minhash import drop_near_duplicates, find_near_duplicates
from headwire.llm.plans import document_duplicates, read_corpus_table
from headwire.llm.shingles import JaccardSimilarity
from tests.llm.corpus import (
    documents,
    replace_random_words,
    reference_component_roots,
    generate_text,
    with_conflicting_columns,
)
from tests.support import data_dir, make_df, collect_sorted_rows


def shingle_set(text: str | None) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_groups(texts: list[str | None]) -> list[tuple]:
    shingle_sets = list(map(shingle_set, texts))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 4 * len(a & b) >= 3 * len(a | b)
    ]
    roots = reference_component_roots(len(texts), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(roots)
    ]


def make_skewed_texts() -> list[str]:
    """Generate a loose near-duplicate cluster, plus unrelated texts and pairs sharing a long footer."""
    base = generate_text("base", 120)
    footer = generate_text("footer", 90)
    near_duplicates = [replace_random_words(base, n, 1 + n % 4) for n in range(60)]
    texts_with_footer = [f"{generate_text(n, 8 + n)} {footer}" for n in range(60)]
    return (
        near_duplicates
        + texts_with_footer
        + [replace_random_words(text, "twin", 1) for text in texts_with_footer[40::3]]
    )


def test_components_match_brute_force_on_edge_case_texts(spark):
    numbered_words = [f"w{n}" for n in range(104)]
    long_text = generate_text("long", 150_000)
    texts = [
        *(None, "", " \t\n", "one two", "ONE\x0b two ", "one two three", "two one"),
        *("É a b c d", "é a b c d", "a b", "a b", "la " * 50, "la " * 5),
        *(
            " ".join(numbered_words),
            " ".join(numbered_words[:79]),
            " ".join(numbered_words[26:]),
        ),
        *(
            long_text,
            replace_random_words(long_text, 1, 500),
            "y" * 30 + "a",
            "y" * 30 + "b",
        ),
    ]
    chain = [generate_text("chain", 200)]
    for step in range(8):
        chain.append(replace_random_words(chain[-1], step, 4))
    texts += reversed(chain)
    result_df = find_near_duplicates(with_conflicting_columns(documents(spark, texts)))
    assert collect_sorted_rows(result_df) == reference_groups(texts)


def test_finds_all_duplicates_in_large_buckets(spark):
    texts = make_skewed_texts() + [generate_text("copy", 40)] * 80
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, texts))
    ) == reference_groups(texts)


def test_large_bucket_split_into_blocks_matches_brute_force(spark):
    texts = make_skewed_texts()
    expected = reference_groups(texts)
    shingle_counts_df = make_df(
        spark, "doc_id BIGINT, n_shingles BIGINT", [row[:2] for row in expected]
    )
    members_df = shingle_counts_df.withColumns(
        {"crowd": lit(0).cast("long"), "component_id": col("doc_id")}
    )
    docs_df = documents(spark, texts).select("doc_id", "text")
    edges_df = find_large_bucket_links(
        members_df, docs_df, JaccardSimilarity(), block_shingles=4_000
    )
    assert collect_sorted_rows(
        with_component(shingle_counts_df, find_components(edges_df), "doc_id")
    ) == [row[:3] for row in expected]


def test_keeps_one_document_per_duplicate_group(spark):
    text = generate_text(1, 80)
    unrelated_text = generate_text(2, 80)
    rows = [
        (7, text),
        (7, text),
        (9, replace_random_words(text, 0, 1)),
        (None, text),
        (3, None),
        (4, unrelated_text),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, [{"doc_id": doc_id, "text": doc_text} for doc_id, doc_text in rows]
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "digest") == [
        (doc_id, "my digest") for doc_id in (None, 3, 4, 7)
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_document_duplicates_report_matches_brute_force(spark):
    input_dir = data_dir("sf0.001")
    _, texts = zip(
        *collect_sorted_rows(
            read_corpus_table(spark, input_dir, "documents"), "doc_id", "text"
        )
    )
    assert collect_sorted_rows(
        document_duplicates(spark, input_dir)
    ) == reference_groups(texts)


def test_local_and_distributed_connected_components_match(spark, any_size):
    rng = Random(3)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)]
    roots = reference_component_roots(60, edges)
    assert label_components(60, *np.array(edges).T).tolist() == roots
    components_df = find_components(make_df(spark, "a BIGINT, b BIGINT", edges))
    assert collect_sorted_rows(components_df) == [
        (node, root) for node, root in enumerate(roots) if node != root
    ]
