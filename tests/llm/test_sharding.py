"""Tests for hierarchical weighted rendezvous hashing: balance, key movement and slot assignment."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from coverline.llm import queries
from coverline.llm.sharding import (
    Shard,
    assign_shards,
    even_layout,
    locate_shard,
    write_shards,
)
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def collect_shard_assignments(spark, *layouts):
    return (
        spark.range(24_000)
        .select(*[locate_shard(col("id"), layout) for layout in layouts])
        .collect()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    layout = [replace(leaf, weight=leaf.shard % 5) for leaf in even_layout(15)]
    counts = Counter(
        assignment.shard for (assignment,) in collect_shard_assignments(spark, layout)
    )
    for leaf in layout:
        assert counts[leaf.shard] == pytest.approx(24_000 * leaf.weight / 30, rel=0.12)


def test_keys_move_only_to_nodes_with_increased_weight(spark):
    layout = even_layout(24)
    reweighted_layout = [replace(layout[0], weight=3), *layout[1:]]
    rows = collect_shard_assignments(
        spark, layout, reweighted_layout, even_layout(25), layout[::-1]
    )
    for original, reweighted, expanded, reordered in rows:
        first_change = [new for old, new in zip(original, reweighted) if old != new][:1]
        assert first_change in ([], [0]) and expanded.shard in (original.shard, 24)
        assert reordered == original
    assert sum(row[2].shard == 24 for row in rows) == pytest.approx(
        24_000 / 25, rel=0.1
    )


def test_slots_are_contiguous_and_independent_of_partitioning(spark, tmp_path):
    rows = [(None if i % 3 == 0 else i, f"text {i % 500}", None) for i in range(900)]
    docs = with_clashing_columns(make_documents(spark, rows + rows[:50]))
    layout = even_layout(5, 2, 2)
    assigned_df = assign_shards(docs, layout)
    slots = collect_sorted_rows(assigned_df, "shard", "slot")
    sizes = Counter(shard for shard, _ in slots)
    assert slots == [
        (shard, slot) for shard in range(5) for slot in range(sizes[shard])
    ]
    assert len(slots) == 950
    assert_clashing_columns_preserved(assigned_df)
    columns = ("doc_id", "text", "shard", "slot")
    assert collect_sorted_rows(
        assign_shards(docs.repartition(7), layout), *columns
    ) == collect_sorted_rows(assigned_df, *columns)

    write_shards(
        assigned_df.select("region", "rack", *columns),
        f"{tmp_path}/shards",
        rows_per_file=100,
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/shards"), *columns
    ) == collect_sorted_rows(assigned_df, *columns)
    for file in tmp_path.rglob("*.parquet"):
        written_slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert written_slots == sorted(written_slots) and len(written_slots) <= 100


def test_placement_reports_size_and_checksum_per_document(spark, tmp_path):
    long_text = "é" * 2_000_000
    make_documents(spark, [None, "", long_text]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    placement_df = queries.shard_placement(spark, str(tmp_path))
    assert collect_sorted_rows(placement_df, "doc_id", "size", "text_crc32", "law") == [
        (0, 8, 0, "key"),
        (1, 8, 0, "key"),
        (2, 4_000_008, zlib.crc32(long_text.encode()), "key"),
    ]
    assert placement_df.where("grown_shard NOT IN (shard, 24)").isEmpty()
    assert assign_shards(make_documents(spark, []), even_layout(1)).isEmpty()


@pytest.mark.parametrize(
    "layout", [[], [Shard(0, 0, 0, -1)], [Shard(0, 0, 1), Shard(1, 0, 1)]]
)
def test_rejects_invalid_layout(spark, layout):
    with pytest.raises(ValueError):
        locate_shard(lit(1), layout)


def test_assignments_match_python_reference(spark):
    def traverse_tree(key, leaves):
        def hash_int(value, num_bytes, seed):
            return xxhash.xxh64_intdigest(value.to_bytes(num_bytes, "little"), seed)

        path, seed = [], hash_int(hash_int(key, 8, 42), 8, 42)
        for level in ("region", "rack", "shard"):
            weights = Counter()
            for leaf in leaves:
                weights[getattr(leaf, level)] += leaf.weight
            uniform = {
                node: ((hash_int(node, 4, seed) >> 12) + 0.5) / 2**52
                for node in +weights
            }
            path.append(
                min(uniform, key=lambda node: -math.log(uniform[node]) / weights[node])
            )
            leaves = [leaf for leaf in leaves if getattr(leaf, level) == path[-1]]
            seed = hash_int(path[-1], 4, seed)
        return (tuple(path),)

    layout = [replace(leaf, weight=leaf.shard % 4) for leaf in even_layout(29)]
    assert collect_shard_assignments(spark, layout) == [
        traverse_tree(key, layout) for key in range(24_000)
    ]
