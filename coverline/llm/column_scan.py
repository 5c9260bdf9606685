"""Top-k inner product search within one tile: a block of queries against columnar candidates.

Each query scans its dimensions in blocks, in descending order of magnitude, so its residual norm
is small after the first few blocks. The remaining dimensions can add at most the product of the
two residual norms to a candidate's score (Cauchy-Schwarz). After each block, candidates that can no
longer reach the score threshold are pruned, and the rest are compacted.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

# Fraction of the dimensions in the first block and in each later block.
FIRST_BLOCK, LATER_BLOCK = 3 / 8, 1 / 8
# After the first block, this many times k top candidates are fully scored to set the threshold.
NUM_TOP_CANDIDATES = 3
# Per-dimension tolerance for float32 rounding error, so that a true neighbour is never pruned.
BOUND_TOLERANCE = 2.0**-21


def search_tile(
    queries: pa.Table, corpus: pa.Table, k: int, whole: bool
) -> tuple[pa.Table, int]:
    """Find the top ``k`` matches in ``corpus(id, vector)`` for ``queries(id, key, vector, to_beat)``.

    Also returns the number of scalar multiplications performed.
    """
    lengths = [
        table["vector"].combine_chunks().value_lengths() for table in (queries, corpus)
    ]
    width = np.concatenate(lengths).max(initial=1)
    scan = ColumnScan(corpus["id"].to_numpy(), _pad_rows(corpus, width), whole)
    query_ids = queries["id"].to_numpy()
    thresholds = queries["to_beat"].to_numpy()
    matches = []
    for i, query in enumerate(_pad_rows(queries, width)):
        matches += [
            (i, *pair) for pair in scan.best(query_ids[i], query, k, thresholds[i])
        ]
    query_indices, ids, scores = zip(*matches) if matches else ((), (), ())
    in_range = range(-(2**63), 2**63).__contains__ if whole else math.isfinite
    nullable_scores = [score if in_range(score) else None for score in scores]
    columns = [
        *queries.select(["id", "key"])
        .take(pa.array(query_indices, pa.int64()))
        .columns,
        pa.array(ids, pa.int64()),
        pa.array(map(_to_nearest_float, scores), pa.float64()),
        pa.array(nullable_scores, pa.int64() if whole else pa.float64()),
    ]
    return pa.table(columns, ["id", "key", "vec_id", "rounded", "score"]), scan.products


class ColumnScan:
    """Scans candidates stored as one row per dimension. ``products`` counts the multiplications.

    Bounds are computed on unit vectors, so they cannot overflow at any input magnitude.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, whole: bool) -> None:
        self._ids = ids
        self._vectors = vectors
        self._whole = whole
        unit_vectors, self._norms = _normalize_vectors(vectors)
        self._columns = np.ascontiguousarray(unit_vectors.T)
        self.products = 0

    def best(
        self, query_id: int, query: np.ndarray, k: int, threshold: float
    ) -> list[tuple]:
        """Return the top ``k`` ``(id, score)`` pairs. Those below ``threshold`` may be omitted."""
        with np.errstate(all="ignore"):
            candidates = self._survivors(self._ids == query_id, query, k, threshold)
            ids = self._ids[candidates]
            scores = self._scores(query, candidates)
        id_order = np.argsort(ids)
        top_k = id_order[np.argsort(-scores[id_order], kind="stable")[:k]]
        return list(zip(ids[top_k].tolist(), scores[top_k].tolist()))

    def _survivors(
        self, is_self: np.ndarray, query: np.ndarray, k: int, threshold: float
    ) -> np.ndarray:
        weights, norm = _normalize_vectors(query)
        order = np.argsort(-np.abs(weights), kind="stable")
        tolerance = BOUND_TOLERANCE * len(query)
        query_residuals = np.sqrt(
            np.cumulative_sum(weights[order[::-1]] ** 2, include_initial=True)
        )[::-1]
        first_size, step = (
            math.ceil(frac * len(order)) for frac in (FIRST_BLOCK, LATER_BLOCK)
        )

        block = self._columns[order[:first_size]]
        partial_scores = weights[order[:first_size]] @ block + tolerance
        sq_residuals = 1 + tolerance - np.einsum("dc,dc->c", block, block)
        self.products += block.size
        if np.count_nonzero(~is_self) > NUM_TOP_CANDIDATES * k:
            neg_scores = np.where(
                is_self, np.nan, np.nan_to_num(-partial_scores * self._norms)
            )
            top_idx = np.argpartition(neg_scores, NUM_TOP_CANDIDATES * k)[
                : NUM_TOP_CANDIDATES * k
            ]
            threshold = max(
                threshold, _to_nearest_float(np.sort(self._scores(query, top_idx))[-k])
            )
        # The margin can be NaN for a zero vector. A NaN margin never prunes a candidate.
        margins = partial_scores - (threshold / norm / self._norms).astype(np.float32)
        active = np.arange(len(is_self))
        for offset in [*range(first_size, len(order), step), len(order)]:
            keep = np.flatnonzero(
                ~(margins + query_residuals[offset] * np.sqrt(sq_residuals) < 0)
            )
            active = active[keep]
            dimensions = order[offset : offset + step]
            block = self._columns.take(dimensions[:, None] * len(is_self) + active)
            margins = margins[keep] + weights[dimensions] @ block
            sq_residuals = sq_residuals[keep] - np.einsum("dc,dc->c", block, block)
            self.products += block.size
        return active[~is_self[active]]

    def _scores(self, query: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Compute dot products: exact for integers, summed in order for doubles so tiles agree."""
        vectors = self._vectors[candidates]
        self.products += vectors.size
        if not self._whole:
            return np.cumsum(vectors * query, axis=1)[:, -1]
        if np.linalg.norm(query) * self._norms[candidates].max(initial=0) < 2**62:
            return vectors.astype(np.int64) @ query.astype(np.int64)
        to_python_int = np.frompyfunc(int, 1, 1)
        return to_python_int(vectors) @ to_python_int(query)


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the float32 unit vectors and the original L2 norms."""
    max_abs = np.abs(vectors, dtype=float).max(axis=-1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    scaled_norms = np.sqrt(np.vecdot(scaled, scaled))[..., None]
    scaled /= np.maximum(scaled_norms, 1)
    return scaled.astype(np.float32), (scaled_norms * max_abs)[..., 0]


def _to_nearest_float(score: float) -> float:
    """Convert a score to the nearest double, or to signed infinity on overflow."""
    try:
        return float(score)
    except OverflowError:
        return math.inf if score > 0 else -math.inf


def _pad_rows(table: pa.Table, width: int) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    padded = np.zeros((len(table), width), values.dtype)
    padded[np.arange(width) < lengths[:, None]] = values
    return padded
