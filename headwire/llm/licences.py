"""Licence detection in native Spark using TF-IDF cosine similarity and directory inheritance.

Notices are sentences and paragraphs, anywhere in a file, that contain licence keywords. Each
distinct notice is encoded as a sparse vector of unigrams and bigrams and compared with the
templates by joining on terms. IDF is based on the number of licences that use a term, so a file's
match does not depend on the text of other files. A file with no licence declaration inherits from
the nearest ancestor directory that contains a licence file.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    from_json,
    get,
    inline,
    isnotnull,
    length,
    lit,
    log,
    lower,
    max_by,
    md5,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from headwire.llm.columns import ROW_KEY, let, row_key, get_shuffle_partitions
from headwire.llm.licence_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from headwire.operators.skew import dimension_join
from headwire.workspace import materialize, materialize_with_count

UNRECOGNISED = "NOASSERTION"

_LICENCE_KEYWORD_PATTERN = (
    "licen[cs]|rights reserved|permission|redistribut|public domain|(released|distributed) under"
    "|cc0 1|cc by[ -]"
)
_LICENCE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying)([-._][^/]*)?$"
_TERM_PATTERN = r"\p{N}++(?:\.\p{N}++)++|[\p{L}\p{N}]+"
# An asterisk can be a bullet or a comment prefix, so match BSD clauses by their opening words.
_LIST_ITEM_PATTERN = r"[ \t#/*]*+(?:\d[.)]|-|Redistributions|Neither the) "
# Paragraphs split on a line with no letters or digits, unless a list item follows. Sentences split
# on a newline or sentence-ending punctuation.
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n" + f"(?!{_LIST_ITEM_PATTERN})"
_SENTENCE_BREAK_PATTERN = r"\n|(?<=[.!?])\s+(?=\p{Lu})"


def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.6,
) -> DataFrame:
    """Detect the licence of each file.

    Returns one row per input row with ``doc_id``, ``path``, ``licence``, ``cosine`` (the match
    similarity), ``declared_in`` (the declaring file's path), ``other_licences`` (others named in
    that file) and ``origin`` (``own``, ``inherited`` or ``none``).

    ``templates`` contains (licence, notice text) pairs. The first matching paragraph takes
    precedence, because licences of bundled works follow the file's own. Within it, the highest
    similarity is chosen, and ties resolve to the licence name that sorts last. Any named licence
    takes precedence over "All rights reserved". An unmatched licence file is ``NOASSERTION``, so
    its directory does not inherit a licence that the file may override.

    A null or empty ``text`` declares no licence, and a null ``path`` inherits none. Duplicate rows
    are preserved, and empty input gives empty output. Text is not truncated, IDs may be null or
    non-unique, and other columns are not read.
    """
    extracted = materialize(
        files.select(
            *row_key("path", "text"),
            "doc_id",
            "path",
            _extract_notices(col("text")).alias("notices"),
        )
    )
    paragraphs = extracted.select(
        *ROW_KEY, posexplode("notices").alias("paragraph", "notices")
    )
    notices = paragraphs.select(
        *ROW_KEY, "paragraph", explode("notices").alias("notice")
    )
    matches, n_matches = materialize_with_count(
        _find_best_matches(notices.select("notice").distinct(), templates, min_cosine)
    )
    hashed_notices = notices.select(
        *ROW_KEY, "paragraph", md5("notice").alias("notice_id")
    )
    precedence = struct("match.is_named", -col("paragraph"), "match")
    licences = collect_set(when(col("match.is_named"), col("match.licence")))
    declared, n_declared = materialize_with_count(
        dimension_join(hashed_notices, matches, ["notice_id"], "inner", n_matches)
        .groupBy(ROW_KEY)
        .agg(
            max_by("match", precedence).alias("match"),
            sort_array(licences).alias("named"),
        )
    )

    is_licence_file = col("path").rlike(_LICENCE_FILE_PATTERN)
    unrecognised = _match_struct(lit(UNRECOGNISED), lit(None).cast("double"))
    match = coalesce("match", when(is_licence_file, unrecognised))
    others = array_except(coalesce("named", array()), array(match["licence"]))
    scanned = materialize(
        dimension_join(extracted, declared, ROW_KEY, "left", n_declared).select(
            "doc_id",
            "path",
            regexp_extract("path", "(?s)^(.*/)", 1).alias("directory"),
            match.withField("declared_in", col("path"))
            .withField("others", others)
            .alias("own"),
        )
    )
    inherited, n_directories = materialize_with_count(
        _resolve_inherited_licences(
            scanned.select("directory"), scanned.where(is_licence_file)
        )
    )
    origin = when(isnotnull("own"), "own").when(isnotnull("inherited"), "inherited")
    resolved = coalesce("own", "inherited")
    return dimension_join(
        scanned, inherited, ["directory"], "left", n_directories
    ).select(
        "doc_id",
        "path",
        *(resolved[name].alias(name) for name in ("licence", "cosine", "declared_in")),
        coalesce(resolved["others"], array()).alias("other_licences"),
        origin.otherwise("none").alias("origin"),
    )


def _extract_notices(text: Column) -> Column:
    """Extract paragraphs with licence keywords in order, each with its matching sentences."""

    def has_keyword(segment: Column) -> Column:
        return segment.rlike(f"(?i){_LICENCE_KEYWORD_PATTERN}")

    def with_sentences(paragraph: Column) -> Column:
        sentences = F.filter(split(paragraph, _SENTENCE_BREAK_PATTERN), has_keyword)
        return array_distinct(array_append(sentences, paragraph))

    paragraphs = array_distinct(
        F.filter(split(text, _PARAGRAPH_BREAK_PATTERN), has_keyword)
    )
    return when(has_keyword(text), transform(paragraphs, with_sentences))


def _term_frequencies(text: Column) -> Column:
    """Explode text into one row per distinct unigram or bigram ``term`` with sublinear ``tf``."""

    def with_bigrams(words: Column) -> Column:
        bigrams = transform(words, lambda w, i: concat(w, lit(" "), get(words, i + 1)))
        return sort_array(
            concat(words, F.filter(bigrams, lambda bigram: bigram.isNotNull()))
        )

    def count_terms(terms: Column) -> Column:
        def count_runs(starts: Column) -> Column:
            def to_tf_struct(start: Column, i: Column) -> Column:
                count = coalesce(get(starts, i + 1), size(terms)) - start
                return struct(terms[start].alias("term"), (1 + log(count)).alias("tf"))

            return transform(starts, to_tf_struct)

        idxs = transform(terms, lambda _, i: i)
        return let(
            F.filter(idxs, lambda i: ~terms[i].eqNullSafe(get(terms, i - 1))),
            count_runs,
        )

    words = regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)
    return inline(let(let(words, with_bigrams), count_terms))


def _idf(n_licences: int, doc_freq: Column) -> Column:
    return 1 + log((1 + n_licences) / (1 + doc_freq))


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index from each ``term`` to its licence count and template ``postings``."""
    payload = json.dumps(
        [{"licence": licence, "wording": text} for licence, text in templates]
    )
    parsed = from_json(lit(payload), "array<struct<licence: string, wording: string>>")
    templates_df = spark.range(1).select(posexplode(parsed).alias("template", "entry"))
    n_licences = len({licence for licence, _ in templates})
    doc_freq = size(collect_set("licence").over(Window.partitionBy("term")))
    norm = sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy("template")))
    return (
        templates_df.coalesce(1)
        .select("template", "entry.licence", _term_frequencies(col("entry.wording")))
        .withColumn("n_using", doc_freq)
        .withColumn("weight", col("tf") * _idf(n_licences, col("n_using")))
        .withColumn("weight", col("weight") / norm)
        .groupBy("term", "n_using")
        .agg(collect_list(struct("template", "licence", "weight")).alias("postings"))
    )


def _match_struct(licence: Column, cosine: Column) -> Column:
    """Build a match struct whose field order makes better matches compare greater."""
    is_named = ~licence.isin(ALL_RIGHTS_RESERVED, UNRECOGNISED)
    return struct(
        is_named.alias("is_named"), cosine.alias("cosine"), licence.alias("licence")
    )


def _find_best_matches(
    notices: DataFrame, templates: Sequence[tuple[str, str]], min_cosine: float
) -> DataFrame:
    """Return the best ``match`` for each ``notice_id`` that meets ``min_cosine``.

    The index is broadcast because its size depends only on the templates.
    """
    index = broadcast(_build_template_index(notices.sparkSession, templates))
    n_licences = len({licence for licence, _ in templates})
    terms = (
        notices.select(md5("notice").alias("notice_id"), "notice")
        .repartition(get_shuffle_partitions(notices.sparkSession), "notice_id")
        .select("notice_id", _term_frequencies(col("notice")))
        .join(index, "term", "left")
        .withColumn("own_weight", col("tf") * _idf(n_licences, zeroifnull("n_using")))
    )
    matched_term = when(isnotnull("postings"), struct("own_weight", "postings"))
    vectors = terms.groupBy("notice_id").agg(
        sqrt(F.sum(col("own_weight") ** 2)).alias("norm"),
        collect_list(matched_term).alias("known"),
    )
    weight_pairs = vectors.select("notice_id", "norm", inline("known")).select(
        "notice_id",
        (col("own_weight") / col("norm")).alias("own_weight"),
        inline("postings"),
    )
    return (
        weight_pairs.groupBy("notice_id", "template", "licence")
        .agg(F.round(F.sum(col("own_weight") * col("weight")), 9).alias("cosine"))
        .where(col("cosine") >= min_cosine)
        .groupBy("notice_id")
        .agg(F.max(_match_struct(col("licence"), col("cosine"))).alias("match"))
    )


def _resolve_inherited_licences(
    directories: DataFrame, licence_files: DataFrame
) -> DataFrame:
    """Resolve ``inherited`` for each ``directory`` from the nearest licence file in or above it."""

    def path_prefixes(parts: Column) -> Column:
        return transform(
            parts, lambda _, n: array_join(array_append(F.slice(parts, 1, n), ""), "/")
        )

    ancestors = explode(let(split("directory", "/"), path_prefixes)).alias("ancestor")
    licensed_dirs, n_licensed_dirs = materialize_with_count(
        licence_files.groupBy(col("directory").alias("ancestor")).agg(
            F.max("own").alias("terms")
        )
    )
    dir_ancestors = directories.distinct().select("directory", ancestors)
    return (
        dimension_join(
            dir_ancestors, licensed_dirs, ["ancestor"], "inner", n_licensed_dirs
        )
        .groupBy("directory")
        .agg(max_by("terms", length("ancestor")).alias("inherited"))
    )
