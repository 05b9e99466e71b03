"""Test that each CLI command reads a table, passes options to its operator and writes the result."""

import pytest
from pyspark.errors import AnalysisException

from headwire.llm.cli import main
from tests.llm.corpus import documents, replace_random_words, generate_text
from tests.support import make_df, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, input_df, *options):
        input_df.write.parquet(f"{tmp_path}/input", mode="append")
        main([command, f"{tmp_path}/input", f"{tmp_path}/output", *options])
        return spark.read.parquet(f"{tmp_path}/output")

    return run_command


def test_extract(spark, run):
    pages_df = make_df(
        spark, "html STRING", [("<nav>Menu</nav><article><p>The story</article>",)]
    )
    assert collect_sorted_rows(run("extract", pages_df)) == [("The story",)]


def test_languages(spark, run):
    docs_df = documents(
        spark,
        [{"text": generate_text(0, 300, lang), "lang": lang} for lang in ("en", "fi")],
    )
    assert collect_sorted_rows(run("languages", docs_df, "--keep", "fi"), "lang") == [
        ("fi",)
    ]


def test_quality_requires_labelled_documents(spark, run, tmp_path):
    schema = "doc_id BIGINT, text STRING, quality INT"
    options = ("--labels", f"{tmp_path}/input")
    with pytest.raises(SystemExit, match="No document"):
        run("quality", make_df(spark, schema, [(0, "$$$ 1", None)]), *options)
    scored_df = run(
        "quality",
        make_df(spark, schema, [(1, generate_text(1, 50), 1), (2, "$$$ 2", 0)]),
        *options,
    )
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]


def test_licences(spark, run):
    rows = [(1, "a/LICENSE", "MIT License"), (2, "a/b.py", "pass")]
    result_df = run(
        "licences", make_df(spark, "doc_id BIGINT, path STRING, text STRING", rows)
    )
    assert collect_sorted_rows(result_df, "licence", "origin") == [
        ("MIT", "inherited"),
        ("MIT", "own"),
    ]


def test_near_dedup(spark, run):
    text = generate_text(0, 400)
    docs_df = documents(
        spark,
        [text, replace_random_words(text, 1, 1), replace_random_words(text, 2, 7)],
    )
    assert collect_sorted_rows(
        run("near-dedup", docs_df, "--similarity", "0.95"), "doc_id"
    ) == [(0,), (2,)]


def test_cut_repeats(spark, run):
    docs_df = documents(
        spark, [f"<{generate_text(0, 20)}>", f"[{generate_text(0, 20)}]"]
    )
    assert collect_sorted_rows(
        run("cut-repeats", docs_df, "--min-bytes", "50"), "text"
    ) == [("<>",), ("[]",)]


def test_group_vectors(spark, run):
    vectors_df = spark.range(3).selectExpr(
        "id AS vec_id", "array(1D, id * id * 0.7D) AS embedding"
    )
    result_df = run("group-vectors", vectors_df, "--cosine", "0.817")
    assert collect_sorted_rows(result_df, "vec_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]


def test_mix(spark, run):
    docs_df = documents(
        spark, [{"doc_id": n, "text": "a", "source": "xy"[n % 2]} for n in range(4)]
    )
    assert collect_sorted_rows(
        run("mix", docs_df, "x=1", "--epochs", "2"), "doc_id"
    ) == [(0,), (0,), (2,), (2,)]


def test_pack(spark, run):
    packed_df = run(
        "pack", documents(spark, [""] * 8), "--context-sizes", "4", "--end-id", "7"
    )
    assert set(
        b"".join(ids for (ids,) in collect_sorted_rows(packed_df, "token_ids"))
    ) == {0, 7}


def test_does_not_overwrite_existing_output(spark, run):
    output_df = run("fingerprint", documents(spark, ["one"]))
    with pytest.raises(AnalysisException, match="already exists"):
        run("fingerprint", documents(spark, ["two"]))
    assert (
        collect_sorted_rows(output_df, "text") == [("one",)]
        and "fingerprint" in output_df.columns
    )
