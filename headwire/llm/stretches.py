"""Partition a corpus's suffixes so that those with equal windows land in the same shard.

A suffix's window is its first ``length`` bytes, and the window's anchor (its minimizer) is the
minimum hash of its ``anchor_bytes``-byte substrings. Equal windows have equal anchors. Adjacent
windows usually do too, so they are shuffled as one text segment instead of one row each.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from headwire.llm.arrays import TextBatch, to_list_array, chunks, expand_run_lengths

_BLOCK_WINDOWS = 1 << 15


def _substring_hashes(data: np.ndarray, n_bytes: int) -> np.ndarray:
    hashes, span = data.astype(np.uint64), 1
    while step := min(span, n_bytes - span):
        hashes = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:]
        hashes ^= hashes >> 29
        span += step
    return hashes * np.uint64(0xBF58476D1CE4E5B9)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while step := min(span, width - span):
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def _anchor_events(
    data: np.ndarray, length: int, anchor_bytes: int
) -> list[np.ndarray]:
    """Return the offsets where the anchor changes, the new anchors, and the offsets of repeats."""
    width = length - anchor_bytes + 1
    events = [(np.zeros(0, np.int64),) * 3]
    for offset in range(0, len(data) - length + 1, _BLOCK_WINDOWS):
        hashes = _substring_hashes(
            data[offset : offset + _BLOCK_WINDOWS + length], anchor_bytes
        )
        anchors = _sliding_minima(hashes, width)
        is_unchanged = anchors[1:] == anchors[:-1]
        changes = np.flatnonzero(np.concatenate([[offset == 0], ~is_unchanged]))
        repeats = np.flatnonzero(is_unchanged & (hashes[width:] == anchors[1:])) + 1
        events.append(
            (offset + changes, anchors[changes].view(np.int64), offset + repeats)
        )
    return [np.concatenate(arrays) for arrays in zip(*events)]


def _segment_texts(texts: TextBatch, length: int, anchor_bytes: int) -> pa.ListArray:
    changes, anchors, repeats = _anchor_events(texts.data, length, anchor_bytes)
    window_ends = np.maximum(texts.bounds[1:] - length + 1, texts.bounds[:-1])
    boundaries = np.unique(np.concatenate([changes, texts.bounds, window_ends]))
    text_index = np.searchsorted(texts.bounds, boundaries[:-1], "right") - 1
    n_windows = np.where(
        boundaries[:-1] < window_ends[text_index], np.diff(boundaries), 0
    )

    # Periodic text can keep the same anchor indefinitely, so split long runs to cap the row size.
    run_index, part_index = expand_run_lengths(-(-n_windows // length))
    starts = boundaries[run_index] + part_index * length
    ends = np.minimum(starts + length, boundaries[run_index + 1])
    fields = {
        "start": (starts - texts.bounds[text_index[run_index]]).astype(np.int32),
        "n_bytes": (ends - starts + length - 1).astype(np.int32),
        "anchor": anchors[np.searchsorted(changes, starts, "right") - 1],
        "recurs": np.searchsorted(repeats, ends)
        > np.searchsorted(repeats, starts, "right"),
    }
    offsets = np.searchsorted(text_index[run_index], np.arange(len(texts.bounds)))
    return to_list_array(offsets, pa.record_batch(fields).to_struct_array())


def split_into_segments(text: Column, length: int, anchor_bytes: int) -> Column:
    """Split a text into segments that together contain each of its windows exactly once.

    A segment spans ``n_bytes`` from ``start`` and has a single ``anchor``. Its windows are all
    distinct unless ``recurs`` is set, which means the anchor repeats within the segment.
    """

    @arrow_udf("array<struct<start: int, n_bytes: int, anchor: long, recurs: boolean>>")
    def segment_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_segment_texts(chunk, length, anchor_bytes) for chunk in chunks(texts)]
        )

    return segment_udf(text)
