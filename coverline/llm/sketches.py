"""Sets of hashed word shingles, and their bottom-k sketches (Broder, 1997)."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    array_size,
    array_union,
    sort_array,
)

from coverline.functions.binding import bind_once
from coverline.llm.batches import GOLDEN_RATIO_64, TextBuffer, map_texts, mix64


def compute_sketch(text: Column, shingle_words: int, sketch_size: int) -> Column:
    """Return a struct of the shingle set's ``fingerprint``, ``size`` and bottom-k ``sketch``."""

    def compute(chunk: pa.StringArray) -> dict[str, list]:
        shingle_sets = list(iter_shingle_sets(chunk, shingle_words))
        return {
            "fingerprint": [
                hashlib.sha256(hashes).digest()[:16] for hashes in shingle_sets
            ],
            "size": [len(hashes) for hashes in shingle_sets],
            "sketch": [hashes[:sketch_size] for hashes in shingle_sets],
        }

    return map_texts(
        text, compute, "fingerprint binary, size bigint, sketch array<bigint>"
    )


def compute_shingles(text: Column, shingle_words: int) -> Column:
    """Return the full set of shingle hashes in ascending order."""

    def compute(chunk: pa.StringArray) -> dict[str, list]:
        return {"shingles": list(iter_shingle_sets(chunk, shingle_words))}

    return map_texts(text, compute, "shingles array<bigint>")["shingles"]


def iter_shingle_sets(
    chunk: pa.StringArray, shingle_words: int
) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words is one shingle, and one without words has none.
    """
    texts = TextBuffer(pc.ascii_lower(chunk))
    word_hashes = texts.hashes(texts.words)
    ngram_hashes = {1: word_hashes}
    for n in range(2, shingle_words + 1):
        ngram_hashes[n] = mix64(
            ngram_hashes[n - 1][:-1] * GOLDEN_RATIO_64 + word_hashes[n - 1 :]
        )
    for start, stop in pairwise(texts.words.bounds.tolist()):
        n = max(1, min(shingle_words, stop - start))
        hashes = np.sort(ngram_hashes[n][start : stop - n + 1].view(np.int64))
        duplicate_indices = np.flatnonzero(hashes[1:] == hashes[:-1])
        yield np.delete(hashes, duplicate_indices) if len(duplicate_indices) else hashes


def count_shared_in_union(left: Column, right: Column, sketch_size: int) -> Column:
    """Count the union sketch's values found in both inputs. Their fraction estimates Jaccard."""
    union_sketch = F.slice(sort_array(array_union(left, right)), 1, sketch_size)
    intersection = array_intersect(left, right)
    return bind_once(
        array_max(union_sketch),
        lambda cutoff: array_size(F.filter(intersection, lambda v: v <= cutoff)),
    )


def min_sketch_overlap(
    sketch_size: int, similarity: float, false_negative_rate: float
) -> int:
    """Return the highest overlap threshold within ``false_negative_rate`` at ``similarity``."""
    cumulative_prob = 0.0
    for overlap in range(sketch_size):
        n_combinations = math.comb(sketch_size, overlap)
        cumulative_prob += (
            n_combinations
            * similarity**overlap
            * (1 - similarity) ** (sketch_size - overlap)
        )
        if cumulative_prob > false_negative_rate:
            if not overlap:
                raise ValueError(
                    f"{sketch_size} sketch values are too few for similarity {similarity}"
                )
            return overlap
    return sketch_size
