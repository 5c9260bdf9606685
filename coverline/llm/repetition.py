"""Quality rules based on repetition within a text, measured with rolling hashes."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays

from coverline.llm.batches import GOLDEN_RATIO_64, Spans, TextBuffer, map_texts, mix64
from coverline.llm.columns import named, with_struct_fields

SYMBOLS = b"#*$%&|<>"

# Maximum fraction of characters in repeated n-grams, keyed by n (Rae et al., 2021, table A1).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter. The first three fields define the base rule."""

    min_words: int = 50
    window_words: int = 3
    max_repeat_percent: int = 50
    max_line_coverage: float = 0.2
    max_ngram_coverage: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text"
) -> DataFrame:
    """Compute repetition metrics over each full text and apply ``rules``. No shuffle is required.

    Words are delimited by ASCII whitespace, and lengths are in code points. Adds:

    - ``n_words``, ``word_chars`` and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in repeated windows, including the first occurrence;
    - ``line_coverage``: the fraction of line characters in duplicate lines;
    - ``ngram_coverage``: for each n, the fraction of word characters in previously seen n-grams;
    - ``base_failed``: the text has too few words, or too many in repeated windows;
    - ``kept``: the base rule passes and no coverage exceeds its threshold.

    Null or empty texts get zero for every metric and fail the minimum word count. Duplicate rows
    get identical results, and empty input gives empty output.
    """
    ngram_sizes = sorted(rules.max_ngram_coverage)

    def compute_metrics(batch: pa.StringArray) -> dict[str, np.ndarray]:
        texts = TextBuffer(batch)
        words = texts.words
        word_lengths = texts.code_points(texts.words)
        word_chars = words.totals(word_lengths)
        repeats = find_repeated_ngrams(texts, {rules.window_words, *ngram_sizes})
        coverage = np.zeros((len(batch), len(ngram_sizes)))
        for column, n in enumerate(ngram_sizes):
            coverage[:, column] = repeats[n].later.total(
                words, word_lengths
            ) / np.maximum(word_chars, 1)
        n_dup_lines, line_coverage = measure_repeated_lines(texts)
        return {
            "n_words": words.counts(),
            "word_chars": word_chars,
            "n_symbols": texts.byte_counts()[:, list(SYMBOLS)].sum(axis=1),
            "n_dup_lines": n_dup_lines,
            "n_repeat_words": repeats[rules.window_words].every.total(
                words, np.ones_like(word_lengths)
            ),
            "line_coverage": line_coverage,
            "ngram_coverage": coverage.tolist(),
        }

    schema = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
        n_repeat_words bigint, line_coverage double, ngram_coverage array<double>"""
    coverage_map = map_from_arrays(
        lit(ngram_sizes).cast("array<int>"), "ngram_coverage"
    )
    too_short = col("n_words") < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    passes_rules = ~col("base_failed") & (
        col("line_coverage") <= rules.max_line_coverage
    )
    for n, limit in rules.max_ngram_coverage.items():
        passes_rules &= col("ngram_coverage")[n] <= limit
    return (
        with_struct_fields(docs, map_texts(named(text), compute_metrics, schema))
        .withColumns(
            {"ngram_coverage": coverage_map, "base_failed": too_short | too_repetitive}
        )
        .withColumn("kept", passes_rules)
    )


@dataclass(frozen=True)
class Ngrams:
    """Word n-grams, each identified by the index of its first word, in ascending order."""

    n: int
    firsts: np.ndarray

    def total(self, words: Spans, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the covered words of each text, counting each word once."""
        non_overlapping_lengths = np.minimum(
            np.diff(self.firsts, append=len(values)), self.n
        )
        offsets = np.arange(self.n)
        covered_indices = (self.firsts[:, None] + offsets)[
            offsets < non_overlapping_lengths[:, None]
        ]
        prefix_sums = np.cumulative_sum(values[covered_indices], include_initial=True)
        return np.diff(prefix_sums[np.searchsorted(covered_indices, words.bounds)])


@dataclass(frozen=True)
class RepeatedNgrams:
    """N-grams repeated within a text: ``every`` holds all occurrences, ``later`` omits the first."""

    every: Ngrams
    later: Ngrams


def find_repeated_ngrams(
    texts: TextBuffer, ngram_sizes: Collection[int]
) -> dict[int, RepeatedNgrams]:
    """Find the repeated n-grams of each requested size.

    An n-gram's rolling hash extends the hash of its first n - 1 words. Only a repeated n-gram can
    be the prefix of a longer repeat, so each size checks only the candidates left by smaller sizes.
    """
    word_hashes = texts.hashes(texts.words)
    text_indices = texts.words.owners()
    starts = np.arange(len(word_hashes))
    remaining_words = texts.words.bounds[1:][text_indices] - starts
    rolling_hashes = mix64(text_indices.view(np.uint64))
    repeats = {}
    for n in range(1, max(ngram_sizes) + 1):
        rolling_hashes = rolling_hashes * GOLDEN_RATIO_64 + word_hashes.take(
            starts + (n - 1), mode="clip"
        )
        if n in ngram_sizes:
            in_bounds = remaining_words[starts] >= n
            starts = starts[in_bounds]
            rolling_hashes = rolling_hashes[in_bounds]
            is_duplicate = _is_duplicated(rolling_hashes)
            starts = starts[is_duplicate]
            rolling_hashes = rolling_hashes[is_duplicate]
            repeats[n] = RepeatedNgrams(
                Ngrams(n, starts), Ngrams(n, starts[_occurred_earlier(rolling_hashes)])
            )
    return repeats


def measure_repeated_lines(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the count and character fraction of lines that duplicate an earlier line."""
    lines = texts.lines()
    seen_before = _occurred_earlier(
        texts.hashes(lines) + mix64(lines.owners().view(np.uint64))
    )
    line_lengths = texts.code_points(lines)
    return lines.totals(seen_before), lines.totals(
        line_lengths * seen_before
    ) / np.maximum(lines.totals(line_lengths), 1)


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    match_indices = np.flatnonzero(np.diff(values[order]) == 0)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[match_indices]] = is_duplicate[order[match_indices + 1]] = True
    return is_duplicate


def _occurred_earlier(values: np.ndarray) -> np.ndarray:
    seen_before = np.ones(len(values), bool)
    seen_before[np.unique(values, return_index=True)[1]] = False
    return seen_before
