"""Tests for repetition metrics against a brute-force reference."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from coverline.llm import queries
from coverline.llm.repetition import NGRAM_LIMITS, evaluate_repetition
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def brute_force_repetition_stats(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    duplicate_lines = list((Counter(lines) - Counter(set(lines))).elements())
    word_chars = sum(map(len, words))

    def find_repeated_positions(n, num_skipped):
        ngram_starts = {}
        for i in range(len(words) - n + 1):
            ngram_starts.setdefault(tuple(words[i : i + n]), []).append(i)
        repeats = (
            i
            for starts in ngram_starts.values()
            if len(starts) > 1
            for i in starts[num_skipped:]
        )
        return {i + offset for i in repeats for offset in range(n)}

    repeated_chars = {
        n: sum(len(words[i]) for i in find_repeated_positions(n, 1))
        for n in NGRAM_LIMITS
    }
    ngram_coverage = {
        n: count / max(word_chars, 1) for n, count in repeated_chars.items()
    }
    line_coverage = sum(map(len, duplicate_lines)) / max(sum(map(len, lines)), 1)
    base_failed = len(words) < 50 or 100 * len(
        find_repeated_positions(3, 0)
    ) > 50 * len(words)
    within_limits = line_coverage <= 0.2 and all(
        ngram_coverage[n] <= limit for n, limit in NGRAM_LIMITS.items()
    )
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(find_repeated_positions(3, 0)),
        "line_coverage": line_coverage,
        "ngram_coverage": ngram_coverage,
        "base_failed": base_failed,
        "kept": within_limits and not base_failed,
    }


def test_all_metrics_match_brute_force(spark):
    rng = random.Random(5)
    fragments = [
        "a ",
        "b ",
        "a\n",
        "é🏈 ",
        "over-eight ",
        "\x0b",
        "\r\n",
        "\xa0",
        "#|",
        "\0",
    ]
    texts = [
        "".join(rng.choices(fragments[: 2 + i % 9], k=i % 150)) for i in range(600)
    ]
    texts += [
        None,
        "",
        "\n\n",
        "a b c",
        "a b c",
        generate_text(1, 150_000),
        generate_text(2, 100),
    ]
    for row in (
        evaluate_repetition(make_documents(spark, texts))
        .drop("text", "source")
        .collect()
    ):
        assert row.asDict() == {
            "doc_id": row.doc_id,
            **brute_force_repetition_stats(texts[row.doc_id]),
        }


def test_rejects_repeated_passage_missed_by_base_rule(spark):
    texts = [generate_text(1, 200), f"{generate_text(1, 200)} {generate_text(1, 40)}"]
    evaluated_df = evaluate_repetition(
        with_clashing_columns(make_documents(spark, texts))
    )
    actual = collect_sorted_rows(
        evaluate_repetition(evaluated_df), "doc_id", "base_failed", "kept"
    )
    assert actual == [(0, False, True), (1, False, False)]
    assert_clashing_columns_preserved(evaluated_df)


@pytest.mark.parametrize("texts", [[], [None], ["", " "]])
def test_handles_empty_null_and_blank_input(spark, texts):
    evaluated_df = evaluate_repetition(make_documents(spark, texts))
    assert collect_sorted_rows(evaluated_df, "n_words", "kept") == [(0, False)] * len(
        texts
    )


def test_report_matches_brute_force_on_sample_data(spark, data_root):
    folder = data_root / "sf0.001"
    report = {
        row.doc_id: row
        for row in queries.repetition_report(spark, str(folder)).collect()
    }
    for document in read_sample_rows(folder, "documents"):
        expected = brute_force_repetition_stats(document["text"]) | {
            "doc_id": document["doc_id"]
        }
        expected["ngram_coverage"] = max(expected["ngram_coverage"].values())
        assert report[document["doc_id"]].asDict() == expected
