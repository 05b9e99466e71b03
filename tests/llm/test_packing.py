"""Tests for tokenising and packing: exact round trips, full context windows and balanced steps."""

import json
import os
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from headwire.llm.arrays import chunks
from headwire.llm.packing import Piece, pack_sequences, pack_tiers, explode_pieces
from headwire.llm.plans import packed_documents
from headwire.llm.tokens import (
    TOKEN_TYPE,
    Encoder,
    WordEncoder,
    select_encoder_class,
    read_tokenizer,
)
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import data_dir

FRAGMENTS = [
    *"  \n\t\r.,!'<|>-7aZéß×… \u0085 　\x1c\0中😀",
    *("the", "'s", "'ll", "\n\n", "<|endoftext|>", "é", "3.14"),
]


@pytest.mark.parametrize(
    ("file", "kind"),
    [("byte_bpe_50k.json", WordEncoder), ("word_bpe_49k.json", Encoder)],
)
def test_token_ids_match_reference_tokenizer(file, kind):
    tokenizer_json = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], file))
    assert select_encoder_class(tokenizer_json) is kind
    rng = Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(4_000)]
    encoder, actual = kind(tokenizer_json), []
    for chunk in chunks(pa.array(texts), 5_000):
        ids, offsets = encoder.encode(chunk)
        actual += [part.tolist() for part in np.split(ids, offsets[1:-1])]
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_add_prefix_space_selects_full_text_encoder():
    config = json.loads(read_tokenizer())
    config["pre_tokenizer"]["add_prefix_space"] = True
    assert select_encoder_class(json.dumps(config)) is Encoder


def test_long_windows_are_filled_from_shorter_tiers():
    assert list(pack_tiers([21, 11, 7, 3, 3], (4, 8, 16))) == [
        (16, [Piece(0, 0, 16)]),
        (16, [Piece(1, 0, 11), Piece(0, 16, 5)]),
        (8, [Piece(2, 0, 7), Piece(4, 0, 1)]),
        (4, [Piece(3, 0, 3), Piece(4, 1, 1)]),
        (4, [Piece(4, 2, 1)]),
    ]


def test_documents_round_trip_through_packing(spark):
    rows = [{"doc_id": n, "text": generate_text(n, n * n % 700)} for n in range(120)]
    rows += [
        {"doc_id": 500},
        {"doc_id": 501, "text": generate_text(0, 40_000, "ru")},
        {"text": "no id"},
    ]
    rows += rows[7:9]
    docs = with_conflicting_columns(documents(spark, rows)).repartition(3)
    pieces = explode_pieces(pack_sequences(docs, pool_tokens=30_000)).collect()

    restored = defaultdict(list)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = restored[piece.doc_id, piece.doc_tokens, piece.row_id]
        assert piece.start == len(ids) and piece.ids_crc32 == zlib.crc32(
            piece.token_ids
        )
        ids += np.frombuffer(piece.token_ids, TOKEN_TYPE).tolist()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset
            == sequence_lengths[piece.sequence_id]
            <= piece.context_size - piece.length
        )
        sequence_lengths[piece.sequence_id] += piece.length

    reference_tokenizer = Tokenizer.from_str(read_tokenizer())
    encoded = [
        (
            *reference_tokenizer.encode(
                r.get("text", ""), add_special_tokens=False
            ).ids,
            1,
        )
        for r in rows
    ]
    assert Counter((*key[:2], tuple(ids)) for key, ids in restored.items()) == Counter(
        (row.get("doc_id"), len(ids), ids) for row, ids in zip(rows, encoded)
    )


def test_steps_are_full_with_balanced_attention_cost(spark):
    docs = documents(
        spark, [generate_text(n, 20 + n * 37 % 900) for n in range(300)]
    ).repartition(3)
    steps = defaultdict(list)
    for row in pack_sequences(docs, step_tokens=8_192).collect():
        steps[row.step_id].append(row)
    idle_cost = 0
    compute_cost = 0
    partial_step_counts = Counter()
    for sequences in steps.values():
        (size,) = {row.context_size for row in sequences}
        assert sorted(row.slot for row in sequences) == list(range(len(sequences)))
        partial_step_counts[size] += len(sequences) * size != 8_192
        costs = [row.attention_cost for row in sequences]
        idle_cost = idle_cost + max(costs) * len(costs) - sum(costs)
        compute_cost = compute_cost + sum(costs)
    assert idle_cost < 0.05 * compute_cost and max(partial_step_counts.values()) <= 1


def test_empty_input_produces_no_pieces(spark):
    assert explode_pieces(pack_sequences(documents(spark, []))).count() == 0


def test_recorded_data_leaves_at_most_one_partial_sequence(spark):
    pieces = packed_documents(spark, data_dir("sf0.01"))
    sizes = pieces.groupBy("sequence_id", "context_size").sum("length").collect()
    assert {size for _, size, _ in sizes} == {512, 1024, 2048}
    assert sum(size != n_tokens for _, size, n_tokens in sizes) <= 1
