"""Helpers for running NumPy over text columns in size-bounded chunks."""

from __future__ import annotations

import ctypes
import re
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

CHUNK_BYTES = 2**20
# A text longer than this gets its own chunk, which an operator can then split into parts.
PART_BYTES = 2**18
# Per-row overhead added to the text size, so that a chunk of empty texts is bounded too.
ROW_BYTES = 256
RECORDS_PER_CHUNK = 256
RECORD_CACHE_SIZE = 1024
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_PREFIX_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)

_LINES = re.compile(rb"(?s).*\n")
_WORDS = re.compile(rb"(?s).*\s")
_REST_OF_WORD = re.compile(rb"\S*")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``CHUNK_BYTES``, unless the session already sets a limit.

    The default batch size is 64 MB, and several copies of each batch are held off-heap.
    """
    if BATCH_BYTES_SETTING not in spark.conf.getAll:
        spark.conf.set(BATCH_BYTES_SETTING, CHUNK_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS so that a reused worker does not stay at its peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def map_texts(
    text: Column,
    func: Callable[[pa.StringArray], Mapping[str, Sequence]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of whole texts and return a struct column matching ``schema``.

    Nulls are passed as empty strings. Task memory scales with the longest text, not the batch size.
    """
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_chunks(texts, chunk_bytes):
                values = func(chunk)
                arrays = [pa.array(values[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        release_memory()

    return arrow_udf(process_batches, struct_type)(text)


def map_records(
    record: Column, func: Callable[..., object], schema: str, remember: bool = False
) -> Column:
    """Call ``func`` with each struct's fields as keyword arguments, for non-vectorisable work.

    Rows are transferred as Arrow batches and converted to Python objects in small chunks. With
    ``remember``, each task keeps results in an LRU cache to avoid recomputing repeated records.
    """
    return_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_record = lru_cache(RECORD_CACHE_SIZE)(func) if remember else func
        for chunk in _iter_record_chunks(batches):
            yield pa.array([process_record(**fields) for fields in chunk], arrow_type)

    return arrow_udf(process_batches, return_type)(record)


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over rows as dicts, converting only a small chunk to Python objects at a time."""
    return chain.from_iterable(_iter_record_chunks(batches))


def _iter_record_chunks(
    batches: Iterable[pa.RecordBatch | pa.StructArray],
) -> Iterator[list[dict]]:
    for batch in batches:
        for start in range(0, len(batch), RECORDS_PER_CHUNK):
            yield batch[start : start + RECORDS_PER_CHUNK].to_pylist()


def split_chunk(
    chunk: pa.StringArray, part_bytes: int = PART_BYTES
) -> Iterator[pa.StringArray]:
    """Split a chunk holding one long text into consecutive parts; yield other chunks unchanged.

    Splits after a newline where possible, otherwise after other whitespace. Words are never split.
    """
    if len(chunk) > 1:
        yield chunk
        return
    data, start = memoryview(chunk[0].as_buffer()), 0
    while True:
        end = start + part_bytes
        if end < len(data):
            matches = (pattern.match(data, start, end) for pattern in (_LINES, _WORDS))
            end = (
                next(filter(None, matches), None) or _REST_OF_WORD.match(data, end)
            ).end()
        yield pa.array([bytes(data[start:end])], pa.string())
        if (start := end) >= len(data):
            return


def iter_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.StringArray]:
    """Yield consecutive whole texts in chunks of about ``chunk_bytes``, treating null as empty."""
    texts = texts.cast(pa.string())
    texts = texts.fill_null("") if texts.null_count else texts
    sizes = pc.binary_length(texts).to_numpy()
    is_boundary = np.diff(np.cumsum(sizes + ROW_BYTES) // chunk_bytes, prepend=-1) > 0
    is_long = sizes > PART_BYTES
    chunk_starts = np.flatnonzero(is_boundary | is_long | np.roll(is_long, 1))
    for start, stop in pairwise([*chunk_starts, len(texts)]):
        yield texts[start:stop]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to uint64 values, so each input bit affects all output bits."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Spans:
    """Byte ranges of words or lines. The spans of text i are ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of spans in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each span."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-span integer ``values`` for each text."""
        prefix_sums = np.cumulative_sum(values, dtype=np.int64, include_initial=True)
        return np.diff(prefix_sums[self.bounds])


class TextBuffer:
    """A chunk of texts in one contiguous UTF-8 buffer, each terminated by a newline."""

    def __init__(self, texts: pa.StringArray) -> None:
        terminated = pc.binary_join_element_wise(texts, "", "\n")
        self.offsets = np.frombuffer(terminated.buffers()[1], np.int32, len(texts) + 1)
        size = int(self.offsets[-1])
        padded = np.pad(np.frombuffer(terminated.buffers()[2], np.uint8, size), (0, 8))
        self.bytes = padded[:size]
        self._eight_bytes_from = np.ndarray(size, "<u8", padded, strides=1)

        is_whitespace = (self.bytes == 0x20) | (
            (self.bytes >= 0x09) & (self.bytes <= 0x0D)
        )
        boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        self.words = self._spans(boundaries[0::2].copy(), boundaries[1::2].copy())

    def lines(self) -> Spans:
        """Return the spans of all non-blank lines."""
        ends = np.flatnonzero(self.bytes == 0x0A)
        starts = np.concatenate([[0], ends[:-1] + 1])
        has_word = np.diff(np.searchsorted(self.words.starts, ends), prepend=0) > 0
        return self._spans(starts[has_word], ends[has_word])

    def code_points(self, spans: Spans) -> np.ndarray:
        """Return the length of each word or line in code points."""
        continuations = np.flatnonzero(self.bytes & 0xC0 == 0x80)
        span_indices = np.searchsorted(spans.ends, continuations, side="right")
        return (
            spans.ends
            - spans.starts
            - np.bincount(span_indices, minlength=len(spans.ends))
        )

    def byte_counts(self) -> np.ndarray:
        """Return byte histograms, with one row per text and one column per byte value."""
        texts = (self.bytes[start : end - 1] for start, end in pairwise(self.offsets))
        return np.stack([np.bincount(text, minlength=256) for text in texts])

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span's full contents, reading eight bytes at a time."""
        n_reads = (spans.ends - spans.starts + 7) >> 3
        first_read = np.cumsum(n_reads) - n_reads
        offsets = np.repeat(spans.starts - 8 * first_read, n_reads) + 8 * np.arange(
            n_reads.sum()
        )
        remaining = np.repeat(spans.ends, n_reads) - offsets
        values = (
            self._eight_bytes_from[offsets]
            & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]
        )
        mixed = mix64(mix64(values) + remaining.view(np.uint64) * GOLDEN_RATIO_64)
        return np.add.reduceat(mixed, first_read)

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))
