"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each language is modelled by a suffix automaton built from a sample of its labelled text. Input text
is greedily parsed into the longest phrases that the automaton accepts. A phrase's cost is the
number of bits needed to encode its offset in the training text and its length. The cost per byte
estimates the cross entropy, and the language with the lowest value is predicted. Encoding only the
offset would bias predictions towards languages with little training text.
"""

import unicodedata
import zlib
from collections.abc import Collection, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    create_map,
    isnotnull,
    lit,
    row_number,
)

from headwire.llm.arrays import chunks
from headwire.llm.columns import (
    limit_arrow_batch_bytes,
    unpack_row,
    deterministic_uniform,
    pack_row,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# Texts are split into lanes of this many bytes for vectorised parsing. Each starts a new phrase.
LANE_BYTES = 256
_CHUNK_BYTES = 4 << 20
_WORD_PATTERN = regex.compile(r"\p{L}[\p{L}\p{M}]*+")
_PADDING, _UNKNOWN = 0, 1

# Normalising a run of combining marks takes quadratic time. As in Unicode's stream-safe format,
# insert a grapheme joiner after every 30 marks to bound the run length.
_THIRTY_MARKS = regex.compile(r"\p{M}{30}")
_JOINER = "\u034f"


class Automaton(NamedTuple):
    """Suffix automaton for one language. Each row of ``edges`` is (state, byte, next state)."""

    lang: str
    n_bytes: int
    edges: np.ndarray


def letters_of(text: str) -> bytes:
    """Return the lower-cased alphabetic words of ``text`` as space-separated UTF-8 bytes.

    Combining marks such as accents and vowel signs are preserved and NFC-normalised. The result is
    empty if the text contains no letters.
    """
    text = text.lower()
    if not unicodedata.is_normalized("NFC", text):
        text = unicodedata.normalize("NFC", _THIRTY_MARKS.sub(rf"\g<0>{_JOINER}", text))
    return " ".join(_WORD_PATTERN.findall(text)).encode()


def build_automaton(lang: str, text: bytes) -> Automaton:
    """Build the minimal automaton that accepts the suffixes of ``text`` (Blumer et al., 1985)."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, max_length, last = [-1], [0], 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = transitions[state][byte]
        if max_length[target] > max_length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            max_length.append(max_length[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_link[state]
    edges = [
        (state, *edge) for state, out in enumerate(transitions) for edge in out.items()
    ]
    return Automaton(lang, len(text), np.array(edges, np.int32).reshape(-1, 3))


def _build_transition_table(automaton: Automaton) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the byte-to-column mapping, the flattened transition table and the initial entry.

    Each entry is twice the offset of the next state's row, plus one if the byte starts a phrase.
    """
    states, symbols, targets = automaton.edges.T
    alphabet = np.unique(symbols)
    columns = np.full(256, _UNKNOWN, np.int32)
    columns[0] = _PADDING
    columns[alphabet] = np.arange(2, len(alphabet) + 2)
    width = len(alphabet) + 2
    fail_state = int(targets.max()) + 1

    restart_row = np.full(width, 2 * width * fail_state + 1, np.int32)
    restart_row[columns[symbols[states == 0]]] = 2 * width * targets[states == 0] + 1
    restart_row[_PADDING] -= 1
    table = np.tile(restart_row, fail_state + 1)
    table[states * width + columns[symbols]] = 2 * width * targets
    return columns, table, 2 * width * fail_state


def count_phrases(texts: Sequence[bytes], automata: Sequence[Automaton]) -> np.ndarray:
    """Count the phrases in the greedy longest-match parse of each text by each automaton."""
    n_lanes = [-(-len(text) // LANE_BYTES) for text in texts]
    padded = b"".join(
        text.ljust(n * LANE_BYTES, b"\0") for text, n in zip(texts, n_lanes)
    )
    steps = np.frombuffer(padded, np.uint8).reshape(-1, LANE_BYTES).T.copy()
    text_ids = np.repeat(np.arange(len(texts)), n_lanes)
    counts = np.zeros((len(texts), len(automata)))
    for i, automaton in enumerate(automata):
        columns, table, start = _build_transition_table(automaton)
        entry = np.full(len(text_ids), start, np.int32)
        phrases = np.zeros(len(text_ids), np.int32)
        for step in steps:
            entry = table.take((entry >> 1) + columns.take(step))
            phrases += entry & 1
        counts[:, i] = np.bincount(text_ids, phrases, len(texts))
    return counts


def _predict(texts: Sequence[bytes], automata: Sequence[Automaton]) -> pa.StructArray:
    langs = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    min_entropy = np.full(len(texts), np.nan)
    non_empty = np.flatnonzero([len(text) for text in texts])
    if automata and len(non_empty):
        n_bytes = np.array([[len(texts[i])] for i in non_empty])
        phrase_bits = np.log2(
            [max(model.n_bytes, LANE_BYTES) * LANE_BYTES for model in automata]
        )
        entropy = (
            count_phrases([texts[i] for i in non_empty], automata)
            * phrase_bits
            / n_bytes
        )
        langs[non_empty] = [automata[best].lang for best in entropy.argmin(axis=1)]
        min_entropy[non_empty] = entropy.min(axis=1)
        # The error of the entropy estimate decreases with the square root of the text length.
        margins = (entropy - min_entropy[non_empty, None]) * np.sqrt(n_bytes) / 6
        scores[non_empty] = 1 / np.exp(-margins).sum(axis=1)
    fields = [
        pa.array(langs, pa.string()),
        pa.array(scores),
        pa.array(min_entropy, from_pandas=True),
    ]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "entropy"])


def _sample_per_language(labelled: DataFrame, n_documents: int) -> DataFrame:
    """Sample up to ``n_documents`` distinct texts per language, downsampling before the shuffle."""
    valid = labelled.where(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    hashed = valid.select(
        "lang", "text", deterministic_uniform(col("text")).alias("draw")
    )
    counts = (
        hashed.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} language labels.")
    if not counts:
        return hashed.limit(0)
    fractions = create_map(
        *(lit(x) for lang, n in counts for x in (lang, 2 * n_documents / n))
    )
    sampled = hashed.where(col("draw") < fractions[col("lang")]).distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return sampled.withColumn("place", rank).where(col("place") <= n_documents)


def fit_languages(
    labelled: DataFrame, sample_documents: int = 300, sample_bytes: int = 50_000
) -> list[Automaton]:
    """Fit one automaton per ``lang`` on the executors, using a sample of its ``text`` values.

    Each language uses at most ``sample_documents`` distinct texts, selected by hash, and at most
    ``sample_bytes`` of passages sampled across them. Rows with no label or no letters are ignored.
    """

    def fit_language(sample: pa.Table) -> pa.Table:
        lang = sample["lang"][0].as_py()
        passages = {
            text[start : start + LANE_BYTES]
            for chunk in chunks(sample["text"].combine_chunks())
            for text in map(letters_of, chunk.strings())
            for start in range(0, len(text), LANE_BYTES)
        }
        shuffled = sorted(passages, key=lambda passage: (zlib.crc32(passage), passage))
        _, n_bytes, edges = build_automaton(lang, b" ".join(shuffled)[:sample_bytes])
        return pa.table(
            {"lang": [lang], "n_bytes": [n_bytes], "edges": [edges.tobytes()]}
        )

    by_language = _sample_per_language(labelled, sample_documents).groupBy("lang")
    fitted = by_language.applyInArrow(
        fit_language, "lang string, n_bytes long, edges binary"
    )
    return [
        Automaton(lang, n_bytes, np.frombuffer(edges, np.int32).reshape(-1, 3))
        for lang, n_bytes, edges in sorted(fitted.where("n_bytes > 0").collect())
    ]


def _with_prediction(docs: DataFrame, automata: Sequence[Automaton]) -> DataFrame:
    limit_arrow_batch_bytes(docs.sparkSession)
    automata_bc = docs.sparkSession.sparkContext.broadcast(
        [tuple(model) for model in automata]
    )

    @arrow_udf("lang_pred string, score double, entropy double")
    def predict(texts: pa.Array) -> pa.Array:
        models = [Automaton(*fields) for fields in automata_bc.value]
        batches = (
            list(map(letters_of, chunk.strings()))
            for chunk in chunks(texts, _CHUNK_BYTES)
        )
        return pa.concat_arrays([_predict(batch, models) for batch in batches])

    return docs.select(pack_row(), predict("text").alias("found")).select(
        "row", "found.*"
    )


def identify_languages(docs: DataFrame, automata: Sequence[Automaton]) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1 and its ``entropy`` in bits per byte.

    Reads only ``text``, without truncation, and requires no shuffle. Text that is null or has no
    letters is labelled ``und`` with score 0, as is all text when ``automata`` is empty. Ties
    resolve to the first automaton. Duplicate rows are preserved, and empty input gives empty
    output. Existing columns with the same names are overwritten; all others are unchanged.
    """
    prediction_cols = {name: col(name) for name in ("lang_pred", "score", "entropy")}
    return unpack_row(_with_prediction(docs, automata), **prediction_cols)


def filter_by_language(
    docs: DataFrame,
    automata: Sequence[Automaton],
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    max_entropy: float = 11.35,
) -> DataFrame:
    """Keep documents confidently identified as one of ``languages`` (default: all fitted).

    Drops texts that have no letters, are ambiguous between languages (``min_score``) or fit no
    language (``max_entropy``). The default entropy threshold rejects texts whose phrases are only
    two bytes long, such as random letters or an unseen script. Retained rows are unchanged.
    """
    allowed_langs = (
        [model.lang for model in automata] if languages is None else list(languages)
    )
    is_confident = (col("score") >= min_score) & (col("entropy") <= max_entropy)
    predictions = _with_prediction(docs, automata)
    return unpack_row(
        predictions.where(col("lang_pred").isin(allowed_langs) & is_confident)
    )
