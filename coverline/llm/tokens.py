"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import chain
from pathlib import Path
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, posexplode_outer

from coverline.llm.batches import TextBuffer, split_chunk, map_texts, release_memory
from coverline.llm.columns import named, unwrap_rows, wrap_rows

if TYPE_CHECKING:
    from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")

# Concatenated token ids, and the token count of each text or word.
Runs = tuple[np.ndarray, np.ndarray]

# Each entry takes about 33 bytes in every Python worker.
MAX_CACHED_WORDS = 2_000_000
# Encoding a chunk uses about 50 times its size in memory.
TEXT_BYTES_PER_BATCH = 2**17
_WORDS_PER_CALL = 256

# Latin-1 letters followed by ASCII punctuation.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
# Detects tokenizers that fold case, drop whitespace and split off punctuation.
_PROBE_TEXT = (
    " The  ÉTÉ\tStraße,\x0bwe'll\x0csee...\r\nDogs' 42nd co-op? Yes!! 東京。 end.\n"
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    max_tokens: int,
    text_col: str = "text",
    id_bytes: int = ID_TYPE.itemsize,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and return one row per piece, without a shuffle.

    Only documents longer than ``max_tokens`` are split, into pieces of that size and a remainder.
    Adds ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids`` (little-endian
    unsigned integers of ``id_bytes`` bytes; an id that overflows is an error). Null or empty text
    yields only the end id, and duplicate rows each get their own pieces. The tokenizer file is read
    on the driver and broadcast to the executors, which need the ``tokenizers`` package.
    """
    splitter = make_piece_splitter(
        docs.sparkSession, tokenizer_file, end_id, max_tokens, id_bytes
    )
    schema = "pieces array<binary>"
    pieces = map_texts(
        named(text_col),
        lambda chunk: {"pieces": splitter(chunk)},
        schema,
        TEXT_BYTES_PER_BATCH,
    )
    encoded_df = wrap_rows(docs, cut=pieces)
    return unwrap_rows(
        encoded_df.select("row", posexplode_outer("cut.pieces").alias("piece", "ids")),
        piece=col("piece"),
        start=col("piece").cast("bigint") * max_tokens,
        length=(length("ids") / id_bytes).cast("bigint"),
        ids=col("ids"),
    )


def make_piece_splitter(
    spark: SparkSession,
    tokenizer_file: str | Path,
    end_id: int,
    max_tokens: int,
    id_bytes: int,
) -> Callable[[pa.StringArray], pa.ListArray]:
    """Return an executor-side function that tokenizes each text in a chunk into pieces."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_state = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def split_into_pieces(chunk: pa.StringArray) -> pa.ListArray:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        state = broadcast_state.value
        if "encoder" not in state:
            from tokenizers import Tokenizer

            state["encoder"] = Encoder(
                Tokenizer.from_str(state["definition"]), id_bytes=id_bytes
            )
            release_memory()
        return state["encoder"].pieces(chunk, end_id, max_tokens)

    return split_into_pieces


class Encoder:
    """Encodes text as token ids without special tokens, truncation or padding.

    Most words in a corpus are repeats. If a probe text shows that the tokenizer encodes words
    independently, it is called only on cache misses, and long texts are encoded in parts.
    Other tokenizers are called on the full texts.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        max_known_words: int = MAX_CACHED_WORDS,
        id_bytes: int = ID_TYPE.itemsize,
    ) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._max_known_words = max_known_words
        self._id_type = np.min_scalar_type(
            max(tokenizer.get_vocab().values(), default=0)
        )
        self._written_type = np.dtype(f"<u{id_bytes}")
        if id_bytes < self._id_type.itemsize:
            raise ValueError(f"The tokenizer's ids need {self._id_type.itemsize} bytes")
        self._known = _WordTokenCache(max_known_words, self._id_type)
        probe = pa.array([_PROBE_TEXT])
        self.by_word = self._word_by_word(probe) == self._whole(probe)

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        """Return the packed token ids of each text."""
        return self._word_by_word(texts) if self.by_word else self._whole(texts)

    def pieces(
        self, texts: pa.StringArray, end_id: int, max_tokens: int
    ) -> pa.ListArray:
        """Encode each text, append ``end_id`` and split into pieces that share a single buffer."""
        if self.by_word and len(texts) == 1:
            documents = [chain.from_iterable(map(self.encode, split_chunk(texts)))]
        else:
            documents = zip(self.encode(texts))
        end_bytes = np.array(end_id, self._written_type).tobytes()
        ids = bytearray()
        piece_offsets = []
        document_offsets = [0]
        for parts in documents:
            start = len(ids)
            for part in chain(parts, [end_bytes]):
                ids += part
            piece_offsets += range(start, len(ids), max_tokens * len(end_bytes))
            document_offsets.append(len(piece_offsets))
        buffers = map(
            pa.py_buffer, (np.array([*piece_offsets, len(ids)], np.int32), ids)
        )
        pieces = pa.Array.from_buffers(
            pa.binary(), len(piece_offsets), [None, *buffers]
        )
        return pa.ListArray.from_arrays(document_offsets, pieces)

    def _whole(self, texts: pa.StringArray) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return [
            np.array(encoding.ids, self._written_type).tobytes()
            for encoding in encodings
        ]

    def _word_by_word(self, chunk: pa.StringArray) -> list[bytes]:
        texts = TextBuffer(chunk)
        # Each new word can add three cache entries: itself, its stem and its trailing punctuation.
        required_capacity = 3 * len(texts.words.starts)
        if required_capacity > self._known.room:
            del self._known
            self._known = _WordTokenCache(
                max(required_capacity, self._max_known_words), self._id_type
            )
        ids, counts = self._known.encode(texts, self._by_stem_and_tail)
        ids_by_text = np.split(
            ids.astype(self._written_type, copy=False), np.cumsum(counts)[:-1]
        )
        return [text_ids.tobytes() for text_ids in ids_by_text]

    def _by_stem_and_tail(self, words: list[str]) -> Runs:
        def normalize_word(word: str) -> str:
            match = _PLAIN_WORD.fullmatch(word)
            return f"{match[1].lower()} {match[2]}" if match else word

        return self._known.encode(
            TextBuffer(pa.array(map(normalize_word, words), pa.string())), self._asked
        )

    def _asked(self, words: list[str]) -> Runs:
        ids, counts = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
            )
        return np.array(ids, ID_TYPE), np.concatenate(counts)


class _WordTokenCache:
    """An array-backed map from word hash to token ids. ``room`` is the remaining capacity."""

    def __init__(self, capacity: int, id_type: np.dtype) -> None:
        self.room, self._id_type = capacity, id_type
        num_slots = capacity * 4 // 3 + 1
        self._hashes = np.zeros(num_slots, np.uint64)
        self._runs = np.full((num_slots, 2), -1, np.int32)
        self._ids = bytearray()

    def encode(
        self, texts: TextBuffer, encode_misses: Callable[[list[str]], Runs]
    ) -> Runs:
        """Return the texts' token ids and counts, calling ``encode_misses`` for uncached words."""
        words = texts.words
        slots = self._claim(texts.hashes(words) | np.uint64(1))
        misses = np.flatnonzero(self._runs[slots, 0] < 0)
        if len(misses):
            unique_misses = misses[np.unique(slots[misses], return_index=True)[1]]
            data = texts.bytes.tobytes()
            spans = np.c_[
                words.starts[unique_misses], words.ends[unique_misses]
            ].tolist()
            ids, counts = encode_misses(
                [data[start:end].decode() for start, end in spans]
            )
            starts = (
                len(self._ids) // self._id_type.itemsize + np.cumsum(counts) - counts
            )
            self._runs[slots[unique_misses]] = np.c_[starts, counts]
            self._ids += ids.astype(self._id_type).tobytes()
            self.room -= len(unique_misses)
        starts, counts = self._runs.take(slots, axis=0).T
        indices = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
            counts.sum()
        )
        return np.frombuffer(self._ids, self._id_type)[indices].astype(
            ID_TYPE
        ), words.totals(counts)

    def _claim(self, hashes: np.ndarray) -> np.ndarray:
        """Find each hash's slot by linear probing, inserting new hashes in the first free slot."""
        slots = (hashes >> np.uint64(1)).view(np.int64) % len(self._hashes)
        pending = np.flatnonzero(self._hashes[slots] != hashes)
        while len(pending):
            at_free_slot = pending[self._hashes[slots[pending]] == 0]
            self._hashes[slots[at_free_slot]] = hashes[at_free_slot]
            pending = pending[self._hashes[slots[pending]] != hashes[pending]]
            slots[pending] = (slots[pending] + 1) % len(self._hashes)
        return slots
