"""Tests for tokenization and sequence packing."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loadloom.llm import queries, tokens
from loadloom.llm.packing import (
    PackingConfig,
    Piece,
    balance_steps,
    pack_documents,
    pack_tiers,
)
from tests.compare import to_sorted_tuples
from tests.llm.corpora import generate_text, table, with_conflicting_columns


def get_tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def encode_without_special_tokens(
    texts: list[str], name: str = queries.TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_wordwise_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 50_000)
    rng = random.Random(13)
    fragments = [*" \n\t.,'!sA1<", "  ", "the", "'ll", "É", "é", "̸", " ", " ", "\x85"]
    fragments += ["\x1c", "\0", "Σ", "İ", "漢字", "😀", ":", "?"]
    encoder = tokens.WordwiseEncoder(Path(get_tokenizer_path(name)).read_text())
    latin_texts = [f"a {chr(code)} b{chr(code)}c" for code in range(0x80, 0x180)]
    random_batches = [
        ["".join(rng.choices(fragments, k=n % 30)) for n in range(900)]
        for _ in range(3)
    ]
    for texts in [
        [""],
        ["a<|endoftext|>b, <|endoftext|>"],
        ["A <|ENDOFTEXT|>"],
        latin_texts,
        *random_batches,
    ]:
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == encode_without_special_tokens(texts, name)


@pytest.mark.parametrize("memory_bytes", [500, tokens.MEMORY_BYTES])
def test_token_ids_are_independent_of_cache_size(memory_bytes, monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", memory_bytes)
    encoder = tokens.WordwiseEncoder(Path(get_tokenizer_path()).read_text())
    texts = [generate_text(seed % 100, seed % 20) for seed in range(200)]
    assert [
        encoder.encode(pa.array([text]))[0].tolist() for text in texts
    ] == encode_without_special_tokens(texts)


def test_pack_tiers_assigns_by_length_and_fills_gaps_from_shorter_tiers():
    assert pack_tiers([21, 4, 3, 3, 2], tiers=(4, 8)) == {
        8: [[Piece(8, 0, 0)], [Piece(8, 0, 8)], [Piece(5, 0, 16), Piece(3, 3, 0)]],
        4: [[Piece(4, 1, 0)], [Piece(3, 2, 0), Piece(1, 4, 0)], [Piece(1, 4, 1)]],
    }


def test_steps_have_equal_size_and_nearly_equal_cost():
    rng = random.Random(14)
    sequences = pack_tiers(
        [int(rng.lognormvariate(6, 1)) + 1 for _ in range(3000)], (2048,)
    )[2048]
    steps = balance_steps(sequences, 16)
    assert sorted(sequence for step in steps for sequence in step) == sorted(sequences)
    assert all(len(step) == 16 for step in steps[:-1])
    costs = [
        sum(piece.length**2 for pieces in step for piece in pieces)
        for step in steps[:-1]
    ]
    assert max(costs) < 1.02 * min(costs)


def test_packed_pieces_covers_each_token_once_and_fills_sequences(spark, data_dir):
    doc_ids, texts = zip(
        *to_sorted_tuples(queries.read(spark, data_dir, "documents"), "doc_id", "text")
    )
    expected = {
        doc_id: [*ids, 1]
        for doc_id, ids in zip(doc_ids, encode_without_special_tokens(texts))
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    tokens_per_doc = Counter()
    tokens_per_sequence = Counter()
    for piece in sorted(pieces):
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            tokens_per_doc[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.start :][: piece.length], "<u4")
        )
        tokens_per_doc[piece.doc_id] += piece.length
    assert tokens_per_doc == {doc_id: len(ids) for doc_id, ids in expected.items()}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == tokens_per_sequence[piece.sequence_id, piece.context_size]
        )
        tokens_per_sequence[piece.sequence_id, piece.context_size] += piece.length
    assert sum(length != size for (_, size), length in tokens_per_sequence.items()) <= 1
    assert len({size for _, size in tokens_per_sequence}) > 1


def test_packing_preserves_edge_case_rows_and_is_independent_of_partitioning(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(15, 60_000)),
    ]
    rows += [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(5, 200)]
    docs = with_conflicting_columns(table(spark, rows))
    config = PackingConfig(
        end_id=1, tiers=(16, 64), tokens_per_step=256, pool_bytes=50_000
    )
    sequences = sorted(pack_documents(docs, get_tokenizer_path(), config).collect())
    assert sequences == sorted(
        pack_documents(docs.repartition(3), get_tokenizer_path(), config).collect()
    )

    actual = defaultdict(Counter)
    expected = defaultdict(Counter)
    for sequence in sequences:
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        for piece in sequence.pieces:
            actual[piece.doc_id].update(
                enumerate(ids[piece.offset :][: piece.length], piece.start)
            )
    for (doc_id, _), ids in zip(
        rows, encode_without_special_tokens([text or "" for _, text in rows])
    ):
        expected[doc_id].update(enumerate([*ids, 1]))
    assert actual == expected
    assert (
        pack_documents(table(spark, []), get_tokenizer_path(), config).collect() == []
    )


def test_duplicate_documents_are_packed_into_separate_sequences_and_steps(spark):
    copies = [
        (doc_id, epoch) for doc_id in range(90) for epoch in range(1 + doc_id % 3)
    ]
    docs = table(
        spark, [(doc_id, generate_text(doc_id, 20)) for doc_id, _ in copies]
    ).repartition(3)
    pieces = queries.pack_into_pieces(docs).collect()
    assert (
        sorted((piece.doc_id, piece.epoch) for piece in pieces if piece.start == 0)
        == copies
    )
    step_epochs = {(piece.step_id, piece.epoch) for piece in pieces}
    assert len(step_epochs) == len(dict(step_epochs))


def test_hot_key_duplicates_are_distributed_across_pools(spark):
    docs = spark.range(0, 6000, 1, 12).selectExpr(
        "7L AS doc_id", "'again and again' AS text"
    )
    packed = pack_documents(
        docs, get_tokenizer_path(), PackingConfig(end_id=1, pool_bytes=10_000)
    )
    assert (
        packed.selectExpr("count(DISTINCT shiftright(sequence_id, 32))").first()[0] > 5
    )
