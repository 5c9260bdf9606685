"""Tests for source mixing by weighted fair queueing: targets, budget cutoff and stream order."""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import lit, sqrt

from coverline.llm import queries
from coverline.llm.columns import row_hash
from coverline.llm.mixing import Budget, allocate_budget, mix_sources, weights_by_name
from coverline.runtime import create_small_dataframe
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents,
    with_clashing_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def compute_redistributed_targets(sizes, weights, budget):
    capped = {}
    while True:
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        remaining = budget - sum(capped.values())
        targets = {
            s: remaining * weights[s] / uncapped_weight
            for s in sizes
            if s not in capped
        }
        newly_capped = {
            s: 2 * sizes[s] for s, target in targets.items() if target > 2 * sizes[s]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_mix_is_deterministic_and_close_to_redistributed_targets(spark, tmp_path):
    counts = {"Z": 900, "a": 30, "b": 300, "blank": 0, "c": 500, "é": 120, None: 400}
    rows = [
        (i, "w " * (i % 19), s) for s, count in counts.items() for i in range(count)
    ]
    rows += [(None, None, "blank"), (None, "one\ttwo", "Z"), *rows[:40]]
    for folder, partitions in (("first", 1), ("second", 5)):
        docs = make_documents(spark, rows).repartition(partitions)
        docs.write.parquet(f"{tmp_path}/{folder}/documents.parquet")
    mix = queries.source_mix(spark, f"{tmp_path}/first").collect()
    assert Counter(mix) == Counter(
        queries.source_mix(spark, f"{tmp_path}/second").collect()
    )

    sizes, allocated = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    budget = 1.5 * sizes.total()
    targets = compute_redistributed_targets(
        sizes, dict(zip(counts, cycle([3, 1, 2]))), budget
    )
    for row in mix:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        allocated[row.source] += row.taken
    assert len(mix) == len(rows) and budget - 19 < allocated.total() <= budget
    assert all(
        abs(allocated[source] - target) < 2 * 19 for source, target in targets.items()
    )


def test_every_stream_prefix_preserves_source_proportions(spark):
    rows = [
        (i, "w " * (1 + i % 5), ["books", "web", "spam"][i % 3]) for i in range(900)
    ]
    docs = with_clashing_columns(make_documents(spark, rows + rows[:30]))
    mixed_df = mix_sources(
        docs, weights_by_name({"books": 3, "web": 1}), Budget(0.8, max_epochs=2)
    )
    stream = sorted(mixed_df.collect(), key=lambda row: row.position)
    sizes = [len(split_words(row.text)) for row in stream]
    assert [row.position for row in stream] == list(accumulate(sizes[:-1], initial=0))
    book_totals = accumulate(
        size * (row.source == "books") for row, size in zip(stream, sizes)
    )
    assert all(
        abs(books - 0.75 * total) <= 5
        for books, total in zip(book_totals, accumulate(sizes))
    )
    doc_counts = Counter(row.doc_id for row in stream)
    assert {doc_counts[i] for i in range(30, 900, 3)} == {1, 2}
    assert {doc_counts[i] for i in range(31, 900, 3)} == {0, 1}
    assert all(2 <= doc_counts[i] <= 4 for i in range(0, 30, 3))
    assert_clashing_columns_preserved(mixed_df)


def test_oversized_budget_is_capped_at_max_epochs(spark):
    rows = [(10**12, "a"), (None, "a"), (-4, "b"), (7, "b")]
    df = create_small_dataframe(spark, rows, "size bigint, source string")
    allocated_df = allocate_budget(
        df, sqrt("source_size"), Budget(share=9, max_epochs=3)
    )
    expected = [(21.0, 0), (21.0, 21), (3e12, 0), (3e12, 3 * 10**12)]
    assert collect_sorted_rows(allocated_df, "target", "taken") == expected
    assert (
        collect_sorted_rows(allocate_budget(df, lit(None), Budget()), "target", "taken")
        == [(0.0, 0)] * 4
    )


def test_handles_long_text_and_empty_input(spark):
    mixed_df = mix_sources(
        make_documents(spark, ["w " * 500_000]), lit(1), Budget(2, max_epochs=2)
    )
    assert collect_sorted_rows(mixed_df, "position") == [(0,), (500_000,)]
    assert mix_sources(make_documents(spark, []), lit(1), Budget()).isEmpty()


def test_positions_match_sequential_weighted_fair_queueing(spark):
    rows = [(i, 1 + i * 7 % 23, "abbccc"[i % 6]) for i in range(600)]
    df = create_small_dataframe(
        spark, rows, "doc_id bigint, size bigint, source string"
    )
    allocated_df = allocate_budget(
        df, weights_by_name({"a": 3, "b": 1, "c": 2}), Budget(1.5, max_epochs=2)
    )
    actual = sorted(
        allocated_df.withColumn("draw", row_hash(df, 0)).collect(), key=lambda r: r.draw
    )

    queues = {
        source: deque([row for row in actual if row.source == source] * 2)
        for source in "abc"
    }
    served = Counter()
    expected_positions = defaultdict(list)

    def get_virtual_finish_key(row):
        served_size = served[row.source]
        return (
            (served_size + row.size) / row.target,
            served_size // row.source_size,
            row.draw,
        )

    while True:
        heads = [queue[0] for queue in queues.values() if queue]
        head = min(heads, key=get_virtual_finish_key)
        if served.total() + head.size > 1.5 * sum(row.size for row in actual):
            break
        expected_positions[head.doc_id].append(served.total())
        served[head.source] += queues[head.source].popleft().size
    assert {
        row.doc_id: row.positions for row in actual if row.positions
    } == expected_positions
