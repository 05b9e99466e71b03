"""Tokenize whole texts with a ``tokenizers`` definition, caching the ids of each distinct word."""

import json
import os
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from headwire.llm.arrays import TextBatch, to_list_array, lengths_to_offsets, chunks

TOKEN_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_MAX_CACHE_BYTES = 16 << 20
_WORDS_PER_STRING = 64
_OTHER, _LETTER, _SPACE, _MARK = range(4)


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, by default the byte-level one in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return file.read_text(encoding="utf-8")


class Encoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)`` for valid UTF-8."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text's ids."""
        encode = self.tokenizer.encode_batch_fast
        ids = [
            encode([text], add_special_tokens=False)[0].ids for text in texts.strings()
        ]
        return np.fromiter(chain.from_iterable(ids), TOKEN_TYPE), lengths_to_offsets(
            list(map(len, ids))
        )


class WordEncoder(Encoder):
    """Caching encoder for byte-level tokenizers with the standard pre-tokenizer pattern.

    These tokenizers always split where whitespace follows non-whitespace and where punctuation
    follows a letter. Texts are split at those boundaries and only uncached words are encoded,
    which produces the same ids as :class:`Encoder` several times faster.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        added_tokens = {
            i: token.content
            for i, token in self.tokenizer.get_added_tokens_decoder().items()
        }
        lengths = {i: len(token) for token, i in self.tokenizer.get_vocab().items()}
        lengths |= {i: len(content.encode()) for i, content in added_tokens.items()}
        self.token_bytes = np.bincount(list(lengths), list(lengths.values())).astype(
            np.int64
        )

        char_classes = dict.fromkeys(" \n", _SPACE) | dict.fromkeys(
            string.punctuation, _MARK
        )
        char_classes |= dict.fromkeys("".join(added_tokens.values()), _OTHER)
        char_classes |= dict.fromkeys(string.ascii_letters, _LETTER)
        self.byte_kinds = bytes(
            char_classes.get(chr(byte), _OTHER) for byte in range(256)
        )
        self._forget()

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        if self.words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        is_boundary = self._fresh_starts(texts.data)
        is_boundary[texts.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(texts.data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        encoded = self._look_up(words.dictionary).take(words.indices)
        offsets = encoded.offsets.to_numpy()[np.searchsorted(boundaries, texts.bounds)]
        return encoded.values.to_numpy(), offsets

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct ``words``, encoding and caching any cache misses.

        The hash table is built from ``words`` and probed with the much larger cache.
        """
        word_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(uncached))
        self.words = pa.chunked_array([*self.words.chunks, uncached])
        for batch in chunks(uncached):
            self._learn(batch)
        return to_list_array(self.bounds, self.ids).take(cache_indices)

    def _forget(self) -> None:
        self.words = pa.chunked_array([], pa.large_binary())
        self.ids, self.bounds = np.zeros(0, TOKEN_TYPE), np.zeros(1, np.int32)

    def _fresh_starts(self, data: np.ndarray) -> np.ndarray:
        char_classes = np.frombuffer(
            data.tobytes().translate(self.byte_kinds), np.uint8
        )
        lead, prev = data[:-2], data[1:-1]
        # Visible ASCII and two-byte characters from U+00C0 upward are never whitespace.
        is_visible = ((prev > 0x20) & (prev < 0x7F)) | ((lead >= 0xC3) & (lead <= 0xDF))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[2:-1] = is_visible & (char_classes[2:] == _SPACE)
        is_boundary[2:-1] |= (char_classes[1:-1] == _LETTER) & (
            char_classes[2:] == _MARK
        )
        return is_boundary

    def _learn(self, words: TextBatch) -> None:
        """Encode ``words`` and append their token ids to the cache.

        Words are encoded as concatenated strings, and token byte lengths give the per-word offsets.
        """
        is_break = ~self._fresh_starts(words.data)[words.bounds]
        is_break[::_WORDS_PER_STRING] = True
        ids, _ = super().encode(TextBatch(words.data, words.bounds[is_break]))
        ends = np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids]), words.bounds[1:]
        )
        self.bounds = np.concatenate(
            [self.bounds, len(self.ids) + ends], dtype=np.int32
        )
        self.ids = np.concatenate([self.ids, ids])


def select_encoder_class(definition: str) -> type[Encoder]:
    """Return the fastest encoder class that exactly reproduces this tokenizer's output."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "unk_token",
        "dropout",
    )
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(model.get(name) for name in unsupported_options)
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["rstrip"] or token["single_word"] for token in config["added_tokens"]
        )
    )
    return WordEncoder if is_plain_byte_level else Encoder
