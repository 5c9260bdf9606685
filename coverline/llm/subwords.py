"""Hashed character n-grams, computed in bounded memory regardless of text length."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from coverline.llm.batches import split_chunk

LONGEST_SUBWORD = 4
BUCKET_BITS = 17
BUCKETS = 2**BUCKET_BITS
POINTS_AT_ONCE = 2**18

# The 32-bit multiplier of Fibonacci hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)
_IS_LETTER = np.strings.isalpha(
    np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
)
_BOUNDARY = np.uint32(1)


class Subwords(NamedTuple):
    """A text's n-gram hash ``buckets`` and their ``counts``. A bucket may appear more than once."""

    buckets: np.ndarray
    counts: np.ndarray


def subwords(chunk: pa.StringArray) -> Iterator[Subwords]:
    """Yield each text's hashed character n-grams, for n from 2 to ``LONGEST_SUBWORD``.

    Letters are lowercased, and consecutive non-letters collapse into a single word boundary.
    """
    parts = (part[0].as_py() for part in split_chunk(chunk))
    for text_parts in [parts] if len(chunk) == 1 else zip(chunk.to_pylist()):
        batches = _iter_ngram_buckets(text_parts)
        first, second = next(batches), next(batches, None)
        if second is None:
            yield Subwords(first, np.ones(len(first), np.float32))
        else:
            all_batches = chain([first, second], batches)
            counts = sum(np.bincount(batch, minlength=BUCKETS) for batch in all_batches)
            yield Subwords(
                np.flatnonzero(counts), counts[counts > 0].astype(np.float32)
            )


def _iter_ngram_buckets(parts: Iterable[str]) -> Iterator[np.ndarray]:
    """Yield buckets for the n-grams ending in each text slice. ``parts`` must end between words."""
    carry = np.array([_BOUNDARY])
    for part in (f"{part.lower()} " for part in parts):
        for start in range(0, len(part), POINTS_AT_ONCE):
            new_codes = np.frombuffer(
                part[start : start + POINTS_AT_ONCE].encode("utf-32-le"), np.uint32
            )
            codes = np.concatenate(
                [carry, new_codes * _IS_LETTER.take(new_codes) + _BOUNDARY]
            )
            is_letter = codes != _BOUNDARY
            codes = codes[is_letter | np.concatenate([[True], is_letter[:-1]])]
            rolling_hash, buckets = codes * _MULTIPLIER, []
            for offset in range(1, LONGEST_SUBWORD):
                rolling_hash = (
                    (rolling_hash ^ (rolling_hash >> 15))[:-1] + codes[offset:]
                ) * _MULTIPLIER
                buckets.append(
                    rolling_hash[max(len(carry) - offset, 0) :] >> (32 - BUCKET_BITS)
                )
            carry = codes[1 - LONGEST_SUBWORD :]
            yield np.concatenate(buckets).view(np.int32)
