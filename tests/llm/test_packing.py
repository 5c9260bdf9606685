"""Tests for encoding against the reference tokenizer and packing against best-fit decreasing."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from coverline.llm import queries
from coverline.llm.packing import assemble_sequences, pack, plan_slots
from coverline.llm.sequences import pack_in_order
from coverline.llm.tokens import Encoder, tokenize_into_pieces
from coverline.runtime import create_small_dataframe
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents,
    measure_peak_memory_mb,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import sort_rows, collect_sorted_rows


def get_tokenizer_path(filename=queries.TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def encode_token_ids(tokenizer, text, *suffix_ids):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, *suffix_ids], "<u4").tobytes()


def compute_best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=None
        )
        if best_load is not None:
            loads.remove(best_load)
        loads.append((best_load or 0) + length)
    return sorted(loads)


def compute_contiguous_loads(placements):
    """Return sorted sequence loads from ``(sequence_id, offset, length)``, asserting no gaps."""
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_cached_encoding_matches_tokenizer(name, by_word):
    rng = random.Random(6)
    fragments = [
        *"aWÉßΣİ'sd7.,!| \t\n\x0b\x1c\x85\xa0̊́\0東🏈",
        "<|endoftext|>",
        "Word",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=i % 25)) for i in range(6000)]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = Encoder(tokenizer, max_known_words=2000)
    batches = [
        pa.array(texts)[start : start + 500] for start in range(0, len(texts), 500)
    ]
    assert encoder.by_word == by_word
    encoded = [ids for batch in batches for ids in encoder.encode(batch)]
    assert encoded == [encode_token_ids(tokenizer, text) for text in texts]


@pytest.mark.parametrize("longest", [3, 20, 50])
def test_plan_matches_best_fit_decreasing(longest):
    rng = random.Random(longest)
    for count in range(0, 400, 7):
        lengths = [rng.randint(1, longest) for _ in range(count)]
        placements = [
            (
                first_sequence + i // per_sequence,
                offset + i % per_sequence * length,
                length,
            )
            for length, start, end, first_sequence, per_sequence, offset in plan_slots(
                Counter(lengths), 50
            )
            for i in range(end - start)
        ]
        assert compute_contiguous_loads(placements) == compute_best_fit_loads(
            lengths, 50
        )


def test_plan_size_is_bounded_for_large_piece_counts():
    assert (
        len(plan_slots({length: 10**12 // length for length in range(1, 4097)}, 4096))
        < 30_000
    )


def test_sequences_preserve_document_token_ids(spark):
    rows = [(i, generate_text(i, i), None) for i in range(30)] + [
        (None, None, None),
        (7, "", None),
    ]
    docs = with_clashing_columns(make_documents(spark, rows + rows[:5]))
    packed_df = pack(
        tokenize_into_pieces(docs, get_tokenizer_path(), end_id=1, max_tokens=32),
        capacity=32,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    pieces = packed_df.collect()
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        stored_ids = sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
        assert (
            stored_ids
            == encode_token_ids(tokenizer, piece.text, 1)[4 * piece.start :][: 4 * 32]
        )
        assert piece.offset in sequence.offsets
    encoded_docs = [
        encode_token_ids(tokenizer, text, 1) for _, text, _ in rows + rows[:5]
    ]
    assert sum(len(row.ids) for row in sequences.values()) == sum(
        map(len, encoded_docs)
    )
    assert_clashing_columns_preserved(packed_df)


def test_pieces_with_invalid_lengths_are_unassigned(spark):
    pieces_df = create_small_dataframe(spark, [(None,), (0,), (9,), (8,)], "length int")
    assert collect_sorted_rows(pack(pieces_df, 8)) == [
        (0, None, None),
        (8, 0, 0),
        (9, None, None),
        (None,) * 3,
    ]
    assert queries.packing_manifest(make_documents(spark, [])).isEmpty()


def test_manifest_covers_every_token(spark, data_root, tmp_path):
    texts = [
        row["text"] for row in read_sample_rows(data_root / "sf0.001", "documents")
    ]
    texts += ["a " * 4095, "a " * 4096, generate_text(0, 50_000)]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    manifest = queries.packed_sequences(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc_id, ids in enumerate(
        encode_token_ids(tokenizer, text, 1) for text in texts
    ):
        for piece_index, byte_offset in enumerate(range(0, len(ids), 4 * 4096)):
            piece = ids[byte_offset : byte_offset + 4 * 4096]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    byte_offset // 4,
                    len(piece) // 4,
                    zlib.crc32(piece),
                )
            )
    assert sort_rows(row[:5] for row in manifest) == expected
    loads = compute_contiguous_loads(
        (row.sequence_id, row.offset, row.length) for row in manifest
    )
    assert loads == compute_best_fit_loads([row.length for row in manifest], 4096)


def test_encoding_24mb_text_uses_bounded_memory():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    line = generate_text(1, 1000)
    num_copies = 24_000_000 // len(line)
    encoder = Encoder(tokenizer)
    batch = pa.array([f"{line} " * num_copies])
    (pieces,), peak_mb = measure_peak_memory_mb(
        lambda: encoder.pieces(batch, end_id=1, max_tokens=4096)
    )
    assert b"".join(pieces.as_py()) == encode_token_ids(
        tokenizer, line
    ) * num_copies + encode_token_ids(tokenizer, "", 1)
    assert peak_mb < 100


def test_windows_preserve_stream_order_and_use_best_fit(spark):
    rows = [(i, "a " * (i * 7 % 31), None) for i in range(200)]
    docs = with_clashing_columns(make_documents(spark, rows).coalesce(1))
    sequences = sorted(
        pack_in_order(docs, get_tokenizer_path(), 1, capacity=32, window=50).collect()
    )
    windows = [
        list(group) for _, group in groupby(sequences, lambda row: row.doc_ids[0] // 50)
    ]
    for start, window in zip(range(0, 200, 50), windows, strict=True):
        lengths = [i * 7 % 31 + 1 for i in range(start, start + 50)]
        assert sorted(doc_id for row in window for doc_id in row.doc_ids) == [
            *range(start, start + 50)
        ]
        assert sorted(row.length for row in window) == compute_best_fit_loads(
            lengths, 32
        )
    assert [row.doc_ids[0] for row in sequences] == sorted(
        row.doc_ids[0] for row in sequences
    )


def test_single_plan_packs_sequences_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(
        "coverline.llm.sequences.SEQUENCES_PER_BUNDLE", 7, raising=False
    )
    rows = [(i, generate_text(i, i % 13), None) for i in range(200)] + [
        (None, None, None)
    ] * 3
    docs = with_clashing_columns(make_documents(spark, rows))
    sequences = sorted(
        pack_in_order(docs, get_tokenizer_path(), 1, capacity=32).collect()
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    stream = [
        (doc_id, byte_offset // 4, ids[byte_offset : byte_offset + 4 * 32])
        for doc_id, ids in (
            (doc_id, encode_token_ids(tokenizer, text, 1)) for doc_id, text, _ in rows
        )
        for byte_offset in range(0, len(ids), 4 * 32)
    ]

    def unpack_pieces(row):
        parts = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        return list(
            zip(
                row.doc_ids, row.starts, (part.tobytes() for part in parts), strict=True
            )
        )

    loads = compute_best_fit_loads([len(ids) // 4 for *_, ids in stream], 32)
    assert sorted(row.length for row in sequences) == loads
    assert Counter(
        piece for row in sequences for piece in unpack_pieces(row)
    ) == Counter(stream)
    assert [row.sequence_id for row in sequences] == list(range(len(loads)))
    first_piece_positions = [stream.index(unpack_pieces(row)[0]) for row in sequences]
    assert first_piece_positions == sorted(first_piece_positions)
