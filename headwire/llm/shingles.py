"""Word shingle sets as sorted 64-bit hashes, with MinHash sketches and exact Jaccard similarity."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from headwire.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    chunks,
    splitmix64,
    split_words,
)

_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class JaccardSimilarity:
    """Texts are similar if the Jaccard index of their shingle sets is at least ``threshold``.

    A shingle is ``n_words`` consecutive words, with ASCII letters lowercased. A text with fewer
    words has a single shingle, and a text with no words has none.
    """

    threshold: float = 0.75
    n_words: int = 5

    def is_reached(self, numerator, denominator):
        """Return whether ``numerator / denominator >= threshold``, for integers, arrays or columns."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return numerator * ratio.denominator >= denominator * ratio.numerator

    def _sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for chunk in chunks(texts):
            words = split_words(chunk)
            # Zero-pad each text so that a short text's shingle does not run into the next text.
            pad_positions = np.repeat(words.bounds[1:], self.n_words)
            padded = np.insert(words.hashes, pad_positions, 0)
            hashes = np.zeros(len(padded) - self.n_words, np.uint64)
            for offset in range(self.n_words):
                hashes = splitmix64(hashes + padded[offset : offset + len(hashes)])
            for text_index, (first, end) in enumerate(pairwise(words.bounds.tolist())):
                start = first + text_index * self.n_words
                count = max(end - first - self.n_words + 1, min(end - first, 1))
                shingles = np.sort(hashes[start : start + count])
                yield np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )

    def shingles(self, text: Column) -> Column:
        """Return the text's distinct shingle hashes as an array column."""

        @arrow_udf("array<long>")
        def compute_shingles(texts: pa.Array) -> pa.Array:
            sets = list(self._sets(texts))
            return to_list_array(
                lengths_to_offsets([len(s) for s in sets]),
                np.concatenate(sets).view(np.int64),
            )

        return compute_shingles(text)

    def sketch(self, text: Column, n_hashes: int) -> Column:
        """Return the shingle set's ``n_shingles``, 128-bit ``digest`` and MinHash signature ``minima``."""
        multipliers = splitmix64(np.arange(1, n_hashes + 1, dtype=np.uint64))[
            :, None
        ] | np.uint64(1)

        def compute_signature(shingles: np.ndarray) -> np.ndarray:
            signature = np.full(n_hashes, np.iinfo(np.uint64).max)
            for start in range(0, len(shingles), 4096):
                permuted = multipliers * shingles[start : start + 4096]
                np.minimum(signature, permuted.min(axis=1), out=signature)
            return signature.view(np.int64)

        @arrow_udf("n_shingles long, digest binary, minima array<long>")
        def compute_sketches(texts: pa.Array) -> pa.Array:
            sizes, digests, signatures = [], [], []
            for shingles in self._sets(texts):
                sizes.append(len(shingles))
                digests.append(hashlib.sha256(shingles).digest()[:16])
                signatures.append(compute_signature(shingles))
            signature_array = to_list_array(
                np.arange(len(sizes) + 1) * n_hashes, np.concatenate(signatures)
            )
            fields = {
                "n_shingles": pa.array(sizes),
                "digest": pa.array(digests),
                "minima": signature_array,
            }
            return pa.record_batch(fields).to_struct_array()

        return compute_sketches(text)

    def holds(self, left: Column, right: Column) -> Column:
        """Return whether the exact Jaccard similarity of two texts meets the threshold."""

        def is_similar(a: np.ndarray, b: np.ndarray) -> bool:
            overlap = len(np.intersect1d(a, b, assume_unique=True))
            return overlap > 0 and self.is_reached(overlap, len(a) + len(b) - overlap)

        @arrow_udf("boolean")
        def are_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            return pa.array(
                map(is_similar, self._sets(left_texts), self._sets(right_texts)),
                pa.bool_(),
            )

        return are_similar(left, right)

    def pairs_between(
        self, left_texts: pa.Array, right_texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices of similar pairs across two blocks, using an incidence matrix product."""
        sides = [list(self._sets(left_texts)), list(self._sets(right_texts))]
        sizes = [np.array([len(shingle_set) for shingle_set in side]) for side in sides]
        shingles = [np.concatenate(side) for side in sides]
        shared = np.intersect1d(*shingles)
        coordinates = []
        for values, counts in zip(shingles, sizes):
            is_shared = np.isin(values, shared)
            row_index = np.repeat(np.arange(len(counts)), counts)
            coordinates.append(
                (
                    row_index[is_shared],
                    np.searchsorted(shared, values[is_shared]),
                    len(counts),
                )
            )

        overlap = np.zeros((len(left_texts), len(right_texts)), np.int64)
        width = max(1, min(len(shared), _MATRIX_CELLS // max(overlap.shape)))
        for tile in range(-(-len(shared) // width)):
            matrices = []
            for row_index, col_index, n_rows in coordinates:
                matrices.append(np.zeros((n_rows, width), np.float32))
                in_tile = col_index // width == tile
                matrices[-1][row_index[in_tile], col_index[in_tile] % width] = 1
            overlap += (matrices[0] @ matrices[1].T).astype(np.int64)
        return np.nonzero(
            (overlap > 0) & self.is_reached(overlap, np.add.outer(*sizes) - overlap)
        )
