"""Hierarchical multi-length packing of documents into training sequences (Yao et al., 2025).

Each document is assigned to the tier with the smallest context size that fits it. Tiers are packed
from longest to shortest, and unused space in their windows is filled from the shorter tiers.
Sequences from the same tier with similar attention cost are then grouped into training steps to
balance the load across devices.
"""

from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    crc32,
    floor,
    inline,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    pmod,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from headwire.llm.arrays import chunks
from headwire.llm.columns import (
    limit_arrow_batch_bytes,
    let,
    get_shuffle_partitions,
    with_prefix_sum,
)
from headwire.llm.tokens import (
    TOKEN_TYPE,
    Encoder,
    select_encoder_class,
    read_tokenizer,
)
from headwire.workspace import materialize

CONTEXT_SIZES = (512, 1024, 2048)
END_OF_DOCUMENT = 1

_PIECE_FIELDS = ("doc_id", "row_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "context_size": pa.int64(),
        "attention_cost": pa.int64(),
        "slot": pa.int64(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
        "token_ids": pa.binary(),
    }
)
_CHUNK_BYTES = 3 << 19
_SEQUENCES_PER_BATCH = 256
_POOL_DOCUMENTS = 50_000
_COST_BANDS = 64


class Piece(NamedTuple):
    """A slice of ``length`` tokens at offset ``start``; ``document`` is an index into the pool."""

    document: int
    start: int
    length: int


class _Document(NamedTuple):
    doc_id: int | None
    row_id: int
    ids: np.ndarray


class _PendingPieces:
    """Pieces not yet assigned to a window, indexed by length."""

    def __init__(self):
        self.lengths: list[int] = []
        self.pieces: dict[int, list[Piece]] = {}

    def add(self, piece: Piece) -> None:
        if piece.length not in self.pieces:
            insort(self.lengths, piece.length)
        self.pieces.setdefault(piece.length, []).append(piece)

    def take(self, capacity: int) -> Piece:
        """Pop the longest piece that fits. If none fits, split the shortest and requeue the rest."""
        index = max(bisect_right(self.lengths, capacity) - 1, 0)
        piece = self.pieces[self.lengths[index]].pop()
        if not self.pieces[piece.length]:
            del self.pieces[piece.length], self.lengths[index]
        if piece.length <= capacity:
            return piece
        self.add(Piece(piece.document, piece.start + capacity, piece.length - capacity))
        return piece._replace(length=capacity)


def pack_tiers(
    lengths: Iterable[int], context_sizes: Sequence[int]
) -> Iterator[tuple[int, list[Piece]]]:
    """Pack documents of the given lengths into windows, yielding ``(context_size, pieces)``.

    Every window except the last is full. A document is split only if it exceeds the largest context
    size or if no whole piece fits the space left in a window.
    """
    tiers = sorted(context_sizes, reverse=True)
    pending = _PendingPieces()
    for doc_index, length in enumerate(lengths):
        for start in range(0, length, tiers[0]):
            pending.add(Piece(doc_index, start, min(tiers[0], length - start)))
    for size, next_size in zip(tiers, [*tiers[1:], 0]):
        while pending.lengths and pending.lengths[-1] > next_size:
            window, capacity = [], size
            while capacity and pending.lengths:
                window.append(pending.take(capacity))
                capacity -= window[-1].length
            yield size, window


def _attention_cost(window: list[Piece]) -> int:
    return sum(piece.length**2 for piece in window)


def _assign_step_slots(
    windows: Iterable[tuple[int, list[Piece]]], step_tokens: int
) -> Iterator[tuple[int, list[Piece], int | None]]:
    """Assign slots to each tier's windows by descending cost. Windows in a partial step get None."""
    for size, tier in groupby(windows, key=lambda item: item[0]):
        sorted_windows = sorted(
            (window for _, window in tier), key=_attention_cost, reverse=True
        )
        n_slots = step_tokens // size
        for index, window in enumerate(sorted_windows):
            is_in_full_step = (
                index < len(sorted_windows) - len(sorted_windows) % n_slots
            )
            yield size, window, index % n_slots if is_in_full_step else None


def _iter_document_pools(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, pool_tokens: int
) -> Iterator[list[_Document]]:
    pool, n_tokens = [], 0
    for batch in batches:
        doc_keys = zip(batch["doc_id"].to_pylist(), batch["row_id"].to_pylist())
        for texts in chunks(batch["text"], _CHUNK_BYTES):
            token_ids, offsets = encoder.encode(texts)
            ends = offsets[1:] + np.arange(1, len(offsets))
            for doc_token_ids in np.split(
                np.insert(token_ids, offsets[1:], end_id), ends[:-1]
            ):
                pool.append(_Document(*next(doc_keys), doc_token_ids))
                n_tokens += len(doc_token_ids)
                if n_tokens >= pool_tokens or len(pool) == _POOL_DOCUMENTS:
                    yield pool
                    pool, n_tokens = [], 0
    yield pool


def _build_sequence(
    pool: list[_Document], size: int, window: list[Piece], slot: int | None
) -> dict:
    pieces, token_slices, offset = [], [], 0
    for doc_index, start, length in window:
        doc_id, row_id, token_ids = pool[doc_index]
        pieces.append((doc_id, row_id, start, length, len(token_ids), offset))
        token_slices.append(token_ids[start : start + length])
        offset += length
    values = size, _attention_cost(window), slot, pieces, b"".join(token_slices)
    return dict(zip(_SEQUENCE_SCHEMA.names, values))


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    context_sizes: Sequence[int] = CONTEXT_SIZES,
    end_id: int = END_OF_DOCUMENT,
    step_tokens: int = 65_536,
    pool_tokens: int = 4_000_000,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Returns one row per sequence with ``sequence_id``, ``context_size``, ``attention_cost``,
    ``pieces``, ``token_ids`` (little-endian uint32, unpadded), ``step_id`` and the sequence's
    ``slot`` within that step.

    Each document is encoded as its full ``text`` followed by ``end_id``, so null or empty text
    produces only ``end_id``. Each token belongs to exactly one piece. Every row is packed, including
    duplicates and rows with a null ``doc_id``; a piece's ``row_id`` distinguishes them. Long texts
    span as many sequences as needed, and pieces of equal length are packed last in, first out.
    Empty input produces no sequences, and other columns are not read.

    A step contains ``step_tokens`` tokens in sequences from a single tier, with at most one partial
    step per tier. Each task packs its own partition in pools of ``pool_tokens`` tokens, so only a
    pool's last sequence needs padding, and only the few sequences outside a full step are shuffled.
    The result is materialized so that its ids are stable across reads.
    """
    if not 0 < min(context_sizes) <= max(context_sizes) <= step_tokens:
        raise ValueError("A context holds at least one token and at most a whole step.")
    limit_arrow_batch_bytes(docs.sparkSession)
    definition = read_tokenizer(tokenizer_path)
    encoder_class = select_encoder_class(definition)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers keep broadcast values between tasks, so the encoder and its word cache are reused.
        if "encoder" not in (worker_cache := tokenizer_broadcast.value):
            worker_cache["encoder"] = encoder_class(worker_cache["definition"])
        for pool in _iter_document_pools(
            batches, worker_cache["encoder"], end_id, pool_tokens
        ):
            lengths = (len(document.ids) for document in pool)
            windows = list(
                _assign_step_slots(pack_tiers(lengths, context_sizes), step_tokens)
            )
            for start in range(0, len(windows), _SEQUENCES_PER_BATCH):
                batch = windows[start : start + _SEQUENCES_PER_BATCH]
                yield pa.RecordBatch.from_pylist(
                    [_build_sequence(pool, *w) for w in batch], _SEQUENCE_SCHEMA
                )

    text = make_valid_utf8("text").alias("text")
    rows = docs.select("doc_id", text, monotonically_increasing_id().alias("row_id"))
    packed = rows.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))
    sequences = materialize(
        packed.withColumn("sequence_id", monotonically_increasing_id())
    )
    assigned = sequences.where("slot IS NOT NULL").selectExpr(
        "*", "sequence_id - slot AS step_id"
    )
    unassigned = materialize(sequences.where("slot IS NULL").drop("slot"))
    return assigned.unionByName(_regroup_into_steps(unassigned, step_tokens))


def _regroup_into_steps(sequences: DataFrame, step_tokens: int) -> DataFrame:
    """Group sequences from all pools into steps, ordering each tier by attention cost band."""
    size = col("context_size")
    n_salts = get_shuffle_partitions(sequences.sparkSession)
    cost_band = floor(col("attention_cost") * _COST_BANDS / (size * size))
    salted_band = cost_band * n_salts + pmod(xxhash64("sequence_id"), lit(n_salts))
    banded = sequences.select("sequence_id", size, salted_band.alias("slice"))
    n_slots = floor(step_tokens / size)
    step_window = Window.partitionBy(size, floor(col("before") / n_slots))
    assignments = with_prefix_sum(
        banded, "context_size", ["sequence_id"], lit(1)
    ).select(
        "sequence_id",
        (col("before") % n_slots).alias("slot"),
        min_by("sequence_id", "before").over(step_window).alias("step_id"),
    )
    return sequences.join(assignments, "sequence_id")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece with its position, step, ``token_ids`` and their CRC-32."""

    def with_token_ids(ids: Column, piece: Column) -> Column:
        bytes_per_token = TOKEN_TYPE.itemsize
        piece_tokens = ids.substr(
            piece["offset"] * bytes_per_token + 1, piece["length"] * bytes_per_token
        )
        return piece.withField("token_ids", piece_tokens)

    piece_array = let(
        col("token_ids"),
        lambda ids: transform("pieces", lambda p: with_token_ids(ids, p)),
    )
    pieces = sequences.select(
        "sequence_id", "context_size", "step_id", "slot", inline(piece_array)
    )
    return pieces.withColumn("ids_crc32", crc32("token_ids")).select(
        *(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
        ),
        *("context_size", "step_id", "slot", "row_id", "token_ids"),
    )
