"""Compact document fingerprints using one-permutation MinHash, as native column expressions.

Each shingle is hashed once. The high bits select a bin, and each bin keeps its minimum hash
(Li, Owen and Zhang, 2012). Densification fills each empty bin from the first non-empty bin in its
own probe sequence (Shrivastava, 2017). Only a few low bits per bin are stored, and the similarity
estimate is corrected for random collisions (Li and König, 2010).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    bit_count,
    coalesce,
    col,
    conv,
    get,
    greatest,
    lit,
    lower,
    lpad,
    map_from_arrays,
    regexp_extract_all,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

from headwire.llm.columns import WORD_PATTERN, let

_PACK_BITS = 32
_PACK_DIGITS = _PACK_BITS // 4
_DIRECT_PROBES = 24


@dataclass(frozen=True)
class Fingerprinter:
    """Computes fingerprints of ``n_bins * bits`` bits from lowercased ``n_words``-word shingles."""

    n_bins: int = 256
    bits: int = 4
    n_words: int = 5

    def __post_init__(self):
        if self.n_bins < _PACK_BITS or self.n_bins.bit_count() != 1:
            raise ValueError(
                f"The number of bins must be a power of two from {_PACK_BITS} up."
            )
        if self.bits not in (1, 2, 4, 8, 16):
            raise ValueError("A bin keeps 1, 2, 4, 8 or 16 bits.")

    def fingerprint(self, text: Column) -> Column:
        """Return a deterministic fingerprint of the full text as a hex string.

        A text with fewer than ``n_words`` words forms a single shingle, so null, empty and blank
        texts share one fingerprint, which is dissimilar to that of any other text.
        """
        min_hashes = let(sort_array(self._shingle_hashes(text)), self._bin_minima)
        return let(let(min_hashes, self._densified), self._packed)

    def likeness(self, fingerprint: Column, other: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts from their fingerprints."""
        low_bit_mask = sum(1 << shift for shift in range(0, _PACK_BITS, self.bits))

        def count_nonzero_bins(xor_bits: Column) -> Column:
            folded = xor_bits
            for shift in range(1, self.bits):
                folded = folded.bitwiseOR(shiftright(xor_bits, shift))
            return bit_count(folded.bitwiseAND(low_bit_mask))

        def count_mismatches(pair: Column) -> Column:
            def add_pack_mismatches(acc: Column, pack_idx: Column) -> Column:
                start = pack_idx * _PACK_DIGITS + 1
                hex_packs = (
                    substring(pair[side], start, _PACK_DIGITS) for side in (0, 1)
                )
                left, right = (
                    conv(hex_pack, 16, 10).cast("long") for hex_pack in hex_packs
                )
                return acc + let(left.bitwiseXOR(right), count_nonzero_bins)

            return aggregate(self._pack_numbers(), lit(0), add_pack_mismatches)

        match_rate = 1 - let(array(fingerprint, other), count_mismatches) / self.n_bins
        collision_prob = 2.0**-self.bits
        corrected = (match_rate - collision_prob) / (1 - collision_prob)
        return let(
            corrected, lambda estimate: when(estimate < 0, 0.0).otherwise(estimate)
        )

    def _shingle_hashes(self, text: Column) -> Column:
        def hash_shingles(word_hashes: Column) -> Column:
            def hash_shingle_at(start: Column) -> Column:
                return xxhash64(
                    *(get(word_hashes, start + i) for i in range(self.n_words))
                )

            last_start = greatest(size(word_hashes) - self.n_words, lit(0))
            return transform(sequence(lit(0), last_start), hash_shingle_at)

        words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)
        return let(transform(words, lambda word: xxhash64(word)), hash_shingles)

    def _bin_of(self, hash_value: Column) -> Column:
        return shiftrightunsigned(hash_value, 65 - self.n_bins.bit_length()).cast("int")

    def _bin_minima(self, sorted_hashes: Column) -> Column:
        def is_first_in_bin(hash_value: Column, idx: Column) -> Column:
            return ~self._bin_of(get(sorted_hashes, idx - 1)).eqNullSafe(
                self._bin_of(hash_value)
            )

        return F.filter(sorted_hashes, is_first_in_bin)

    def _densified(self, min_hashes: Column) -> Column:
        """Return a value for every bin, filling empty bins from non-empty ones.

        After the direct probes, each probe sequence visits all bins in its own hash order. The
        first non-empty bin can therefore be found by ranking the few non-empty bins instead of
        walking the sequence. A copied value is rehashed with its destination bin; otherwise a
        random collision would affect all of its copies at once.
        """

        def get_bin_value(bins: Column, bin_min: Column, bin_idx: Column) -> Column:
            probes = (
                self._bin_of(xxhash64(bin_idx, lit(i))) for i in range(_DIRECT_PROBES)
            )
            ranks = transform(
                min_hashes, lambda h: xxhash64(self._bin_of(h), -1 - bin_idx)
            )
            fallback_idx = let(
                ranks, lambda r: array_position(r, array_min(r)).cast("int") - 1
            )
            source_hash = coalesce(
                *(bins[probe] for probe in probes), min_hashes[fallback_idx]
            )
            return coalesce(bin_min, xxhash64(source_hash, bin_idx))

        def fill_empty_bins(bins: Column) -> Column:
            return transform(
                bins, lambda bin_min, bin_idx: get_bin_value(bins, bin_min, bin_idx)
            )

        bin_indices = sequence(lit(0), lit(self.n_bins - 1))
        by_bin = map_from_arrays(
            transform(min_hashes, lambda h: self._bin_of(h)), min_hashes
        )
        return let(
            let(by_bin, lambda m: transform(bin_indices, lambda i: m[i])),
            fill_empty_bins,
        )

    def _pack_numbers(self) -> Column:
        return sequence(lit(0), lit(self.n_bins * self.bits // _PACK_BITS - 1))

    def _packed(self, bin_values: Column) -> Column:
        bins_per_pack = _PACK_BITS // self.bits
        base = 1 << self.bits

        def encode_pack(pack_idx: Column) -> Column:
            values = F.slice(bin_values, pack_idx * bins_per_pack + 1, bins_per_pack)
            zero = lit(0).cast("long")
            packed = aggregate(
                values, zero, lambda acc, x: acc * base + x.bitwiseAND(base - 1)
            )
            return lpad(F.hex(packed), _PACK_DIGITS, "0")

        return lower(array_join(transform(self._pack_numbers(), encode_pack), ""))


def with_fingerprint(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from ``text`` of any length.

    Null text is treated as empty. Duplicate rows are preserved, other columns of any type pass
    through unchanged, and empty input gives empty output. No shuffle is required.
    """
    return docs.withColumn("fingerprint", fingerprinter.fingerprint(col("text")))
