"""Text features for the quality classifier: character, repetition and word frequencies."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from coverline.llm.batches import GOLDEN_RATIO_64, Spans, TextBuffer, split_chunk, mix64

# Character classes whose relative frequencies are used as features.
CHARACTER_KINDS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    *" \t\n",
    *string.punctuation,
)
LONGEST_WORD = 16
WORD_BUCKETS = 256
REPEAT_LENGTHS = (2, 8)

SPANS_PER_BATCH = 2**18


def features(chunk: pa.StringArray) -> np.ndarray:
    """Compute a feature matrix with one row per text.

    A row holds the log word count, then the square roots of the character, repetition, word length
    and hashed word frequencies. Long texts are processed in parts, keeping only a hash and a length
    per word and line in memory. A line that is longer than a part counts as several lines.
    """
    words = _HashedSpans(len(chunk))
    lines = _HashedSpans(len(chunk))
    byte_counts = length_counts = bucket_counts = 0
    for texts in map(TextBuffer, split_chunk(chunk)):
        lines.extend(texts, texts.lines())
        hashes, lengths = words.extend(texts, texts.words)
        byte_counts += texts.byte_counts()
        length_counts += _count_by_kind(
            texts.words, np.minimum(lengths, LONGEST_WORD) - 1, LONGEST_WORD
        )
        bucket_counts += _count_by_kind(
            texts.words, hashes.view(np.int64) % WORD_BUCKETS, WORD_BUCKETS
        )
    n_words = np.diff(words.bounds)
    n_bytes = np.maximum(byte_counts.sum(1), 1)
    frequencies = [
        *[
            byte_counts[:, list(chars.encode())].sum(1) / n_bytes
            for chars in CHARACTER_KINDS
        ],
        *map(words.repeated_share, REPEAT_LENGTHS),
        lines.repeated_share(1),
        np.column_stack([words.stutters(), length_counts, bucket_counts])
        / np.maximum(n_words, 1)[:, None],
    ]
    return np.column_stack([np.log1p(n_words), *map(np.sqrt, frequencies)]).astype(
        np.float32
    )


def _count_by_kind(words: Spans, kinds: np.ndarray, n_kinds: int) -> np.ndarray:
    n_bins = (len(words.bounds) - 1) * n_kinds
    return np.bincount(words.owners() * n_kinds + kinds, minlength=n_bins).reshape(
        -1, n_kinds
    )


class _HashedSpans:
    """Hashed words or lines for a batch of texts. Text i covers ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, n_texts: int) -> None:
        self.bounds = np.zeros(n_texts + 1, int)
        self._hashes = bytearray()
        self._sizes = bytearray()

    def extend(self, texts: TextBuffer, spans: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Append the spans of one part, and return their hashes and lengths."""
        hashes = texts.hashes(spans)
        lengths = texts.code_points(spans)
        self._hashes += hashes.tobytes()
        self._sizes += lengths.astype(np.int32).tobytes()
        self.bounds += spans.bounds
        return hashes, lengths

    def stutters(self) -> np.ndarray:
        """Count the spans in each text that duplicate the immediately preceding span."""
        hashes = np.frombuffer(self._hashes, np.uint64)
        is_duplicate = np.zeros(len(hashes) + 1, bool)
        is_duplicate[1:-1] = hashes[1:] == hashes[:-1]
        is_duplicate[self.bounds] = False
        return np.array(
            [np.count_nonzero(mask) for mask in self._by_text(is_duplicate)]
        )

    def repeated_share(self, n: int) -> np.ndarray:
        """Return each text's fraction of characters in n-grams seen earlier in that text."""
        lengths = np.frombuffer(self._sizes, np.int32)
        starts_duplicate = self._occurred_earlier(n)
        in_duplicate = starts_duplicate.copy()
        for offset in range(1, n):
            in_duplicate[offset:] |= starts_duplicate[:-offset]
        per_text = zip(self._by_text(lengths), self._by_text(in_duplicate))
        return np.array(
            [
                n_chars.sum(where=mask) / max(n_chars.sum(), 1)
                for n_chars, mask in per_text
            ]
        )

    def _by_text(self, values: np.ndarray) -> list[np.ndarray]:
        return np.split(values, self.bounds[1:-1])

    def _occurred_earlier(self, n: int) -> np.ndarray:
        """Flag n-grams seen earlier in their text. Hash partitioning keeps each sort small."""
        ngrams = self._runs(n)
        is_duplicate = np.zeros(len(ngrams), bool)
        partition_ids = ngrams.astype(np.uint8)
        n_partitions = min(len(ngrams) // SPANS_PER_BATCH + 1, 255)
        partition_ids %= n_partitions
        for partition_id in range(n_partitions):
            indices = np.flatnonzero(partition_ids == partition_id)
            indices = indices[np.argsort(ngrams[indices])]
            is_duplicate[indices] = True
            group_starts = np.flatnonzero(
                np.diff(ngrams[indices], prepend=~ngrams[indices[:1]])
            )
            is_duplicate[np.minimum.reduceat(indices, group_starts)] = False
        return is_duplicate

    def _runs(self, n: int) -> np.ndarray:
        """Hash each text's n-grams. An n-gram that runs past its text's end gets a unique hash."""
        hashes = np.frombuffer(self._hashes, np.uint64)
        text_salts = mix64(np.arange(1, len(self.bounds), dtype=np.uint64))
        ngrams = np.repeat(text_salts, np.diff(self.bounds))
        for offset in range(n):
            ngrams *= GOLDEN_RATIO_64
            ngrams[: max(len(ngrams) - offset, 0)] += hashes[offset:]
        invalid_starts = (self.bounds[1:, None] - np.arange(1, n)).ravel()
        ngrams[invalid_starts[invalid_starts >= 0]] = invalid_starts[
            invalid_starts >= 0
        ]
        return ngrams
