"""Split texts into passages and extract lexical and structural features for each passage."""

import string

import numpy as np

from headwire.llm.arrays import TextBatch, expand_run_lengths, splitmix64, split_words
from headwire.llm.attention import VOCABULARY_SIZE, Bags

PASSAGE_WORDS = 64

# Each group is counted as one byte class. All remaining bytes share one additional class.
_BYTE_GROUPS = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    bytes(range(0x80, 0x100)),
    *(char.encode() for char in string.punctuation),
)
_BYTE_CLASS = np.array(
    [
        next((n for n, group in enumerate(_BYTE_GROUPS, 1) if b in group), 0)
        for b in range(256)
    ],
    np.uint8,
)
_N_BYTE_CLASSES = len(_BYTE_GROUPS) + 1
_LENGTH_LIMITS = np.array([1, 2, 3, 4, 6, 8, 12, 20])


def _is_duplicate(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that already occurred earlier in ``keys``."""
    index_bits = np.uint64(len(keys).bit_length())
    sorted_keys = np.sort(keys << index_bits | np.arange(len(keys), dtype=np.uint64))
    duplicates = sorted_keys[1:][
        sorted_keys[1:] >> index_bits == sorted_keys[:-1] >> index_bits
    ]
    mask = np.zeros(len(keys), bool)
    mask[duplicates & ((np.uint64(1) << index_bits) - np.uint64(1))] = True
    return mask


def extract_passage_features(texts: TextBatch) -> Bags:
    """Convert each text to a bag of passages with feature vectors and hashed word ids.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words; a text with no words
    yields one passage. The features are the byte class and word length frequencies, the repetition
    rates within the passage and within the text, and the word counts of both.
    """
    words = split_words(texts)
    words_per_text = np.diff(words.bounds)
    n_passages = np.maximum(1, -(-words_per_text // PASSAGE_WORDS))
    text_index, passage_index = expand_run_lengths(n_passages)
    first_word = (
        words.bounds[text_index]
        + passage_index * words_per_text[text_index] // n_passages[text_index]
    )
    first_byte = texts.bounds[text_index]
    first_byte[passage_index > 0] = words.starts[first_word[passage_index > 0]]
    n_words = np.diff(first_word, append=len(words.starts))
    n_bytes = np.diff(first_byte, append=len(texts.data))

    def sqrt_frequencies(
        classes: np.ndarray, n_classes: int, sizes: np.ndarray
    ) -> np.ndarray:
        bins = np.repeat(np.arange(len(sizes)) * n_classes, sizes) + classes
        counts = np.bincount(bins, minlength=len(sizes) * n_classes).reshape(
            -1, n_classes
        )
        return np.sqrt(counts / np.maximum(sizes, 1)[:, None])

    def score_repetition(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        keys = hashes + np.repeat(splitmix64(group_ids.astype(np.uint64)), n_words)
        return sqrt_frequencies(_is_duplicate(keys), 2, n_words)[:, 1]

    def hash_with_lag(hashes: np.ndarray, lag: int) -> np.ndarray:
        lagged = np.where(
            expand_run_lengths(words_per_text)[1] >= lag, np.roll(hashes, lag), 0
        )
        return splitmix64(splitmix64(lagged) + hashes)

    bigrams = hash_with_lag(words.hashes, 1)
    features = [
        sqrt_frequencies(_BYTE_CLASS[texts.data], _N_BYTE_CLASSES, n_bytes),
        sqrt_frequencies(
            np.searchsorted(_LENGTH_LIMITS, words.lengths),
            len(_LENGTH_LIMITS) + 1,
            n_words,
        ),
        score_repetition(words.hashes, np.arange(len(text_index))),
        score_repetition(bigrams, np.arange(len(text_index))),
        score_repetition(hash_with_lag(bigrams, 2), text_index),
        np.log1p(n_words) / 4,
        np.log1p(words_per_text[text_index]) / 8,
    ]
    word_ids = (words.hashes % np.uint64(VOCABULARY_SIZE)).astype(np.uint16)
    return Bags(
        n_passages, np.column_stack(features).astype(np.float32), n_words, word_ids
    )
