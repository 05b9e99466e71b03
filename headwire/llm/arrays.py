"""NumPy views of Arrow text columns, and shared array utilities for executor tasks."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19


class TextBatch(NamedTuple):
    """Texts in a contiguous UTF-8 buffer: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def strings(self) -> Iterator[str]:
        """Yield each decoded text, substituting the replacement character for invalid UTF-8."""
        for start, end in pairwise(self.bounds.tolist()):
            yield self.data[start:end].tobytes().decode(errors="replace")


class WordBatch(NamedTuple):
    """Word spans and hashes for a text batch. Words of text ``i`` start at index ``bounds[i]``."""

    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def chunks(column: pa.Array, n_bytes: int = CHUNK_BYTES) -> Iterator[TextBatch]:
    """Split a string or binary column into batches of about ``n_bytes``.

    A text never spans batches. Nulls are treated as empty strings.
    """
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, values = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    data = np.frombuffer(values or b"", np.uint8)
    start = 0
    while start < len(column):
        end = max(
            start + 1, np.searchsorted(bounds, bounds[start] + n_bytes, "right") - 1
        )
        yield TextBatch(
            data[bounds[start] : bounds[end]], bounds[start : end + 1] - bounds[start]
        )
        start = end


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64_view(data: np.ndarray, n_extra: int = 0) -> np.ndarray:
    """Return a zero-padded big-endian uint64 view at each byte offset and ``n_extra`` more."""
    padded = np.concatenate([data, np.zeros(n_extra + 8, np.uint8)])
    return np.ndarray(len(data) + n_extra, ">u8", padded, strides=1)


def split_words(texts: TextBatch) -> WordBatch:
    """Split texts on ASCII whitespace and hash each word, ignoring ASCII case."""
    data = texts.data
    in_word = (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    lowercased = data | ((data - ord("A") < 26).view(np.uint8) << 5)
    n_blocks = (lengths + 7) // 8
    word_idx, block_idx = expand_run_lengths(n_blocks)
    remaining = (lengths[word_idx] - 8 * block_idx).astype(np.uint64)
    blocks = sliding_uint64_view(lowercased)[starts[word_idx] + 8 * block_idx] >> (
        64 - 8 * np.minimum(remaining, 8)
    )
    hashes = np.add.reduceat(
        splitmix64(splitmix64(blocks) + remaining), lengths_to_offsets(n_blocks)[:-1]
    )
    return WordBatch(starts, lengths, hashes, np.searchsorted(starts, texts.bounds))
