"""Test operators against brute-force references on random data with ties, duplicates and skew."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate, groupby, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, floor, lit

from coverline.operators import hot_keys, sequences, temporal
from coverline.operators.components import connected_components
from coverline.operators.latest import latest_per_key
from coverline.operators.sieve import key_range_predicate, sieved, with_keys_in
from coverline.operators.similarity import generate_candidate_pairs, edit_distance_join
from coverline.runtime import create_small_dataframe
from tests.support import assert_same_rows, parse_datetime, collect_sorted_rows

START = parse_datetime("2024-03-09 00:00")


def make_random_timestamps(seed, count, span, unit):
    rng = random.Random(seed)
    return [
        (rng.choice("hhhab"), START + unit * rng.randrange(span)) for _ in range(count)
    ]


def make_random_history(spark):
    rng = random.Random(3)
    records = [
        (key, tick, rng.choice([0, 0, 0, 1, 1, 1, None]))
        for key, count in (("hot", 350), ("sparse", 12), ("single", 1))
        for tick in sorted(rng.sample(range(400), count))
    ]
    return records, create_small_dataframe(
        spark, records, "key string, tick int, value int"
    ).repartition(3)


def test_latest_per_key_treats_null_as_earliest(spark):
    records = [
        ("a", None, 9, "x"),
        ("a", 1, 1, "y"),
        ("a", 1, 2, "z"),
        ("b", None, 1, "w"),
    ]
    df = create_small_dataframe(
        spark, records, "key string, major int, minor int, value string"
    )
    latest_df = latest_per_key(df, ["key"], ["major", "minor"], seen=F.count("*"))
    assert collect_sorted_rows(latest_df) == [
        ("a", 1, 2, "z", 3),
        ("b", None, 1, "w", 1),
    ]


@pytest.mark.parametrize(
    "back, ahead, block_size", [(7, 0, 40), (1, 1, 5), (2, 3, 1), (0, 2, 9)]
)
def test_bounded_window_matches_native_window(spark, back, ahead, block_size):
    _, df = make_random_history(spark)
    df = df.union(df.where("tick % 3 = 0"))

    def build_window_columns(window):
        return {"near": collect_list("tick").over(window.rowsBetween(-back, ahead))}

    block = floor(col("tick") / block_size)
    actual_df = sequences.with_bounded_window(
        df, ["key"], ["tick"], block, build_window_columns, back, ahead
    )
    expected_df = df.withColumns(
        build_window_columns(Window.partitionBy("key").orderBy("tick"))
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("block_size", [1, 4, 1000])
def test_runs_are_numbered_across_blocks(spark, block_size):
    records, df = make_random_history(spark)
    expected, run_counts = [], Counter()
    for (key, value), run in groupby(
        records, key=lambda record: (record[0], record[2])
    ):
        run_counts[key] += value is not None
        expected += [
            (*row, run_counts[key], n == 0 and value is not None)
            for n, row in enumerate(run)
        ]
    block = floor(col("tick") / block_size)
    numbered_df = sequences.with_run_numbers(df, ["key"], ["tick"], block, "value")
    assert_same_rows(collect_sorted_rows(numbered_df), expected)


def test_running_totals_accumulate_across_blocks(spark):
    amounts = random.Random(5).choices(range(9), k=200)
    df = create_small_dataframe(
        spark, enumerate(amounts), "tick int, amount int"
    ).repartition(3)
    totals_df = sequences.with_running_totals(
        df, col("tick"), floor(col("tick") / 7), {"total": col("amount")}
    )
    expected = [
        (tick, total, sum(amounts)) for tick, total in enumerate(accumulate(amounts))
    ]
    assert collect_sorted_rows(totals_df, "tick", "total", "total_overall") == expected


@pytest.mark.parametrize("band", [0, 10, 100])
def test_band_join_bounds_are_inclusive(spark, band):
    left, right = (
        make_random_timestamps(seed, 80, 300, timedelta(minutes=5)) for seed in (1, 2)
    )
    right.append((left[0][0], left[0][1] + timedelta(minutes=band, microseconds=1)))
    joined_df = temporal.band_join(
        create_small_dataframe(spark, left, "key string, probe timestamp_ntz"),
        create_small_dataframe(spark, right, "key string, target timestamp_ntz"),
        ["key"],
        "probe",
        "target",
        band,
    )
    expected = [
        (left_key, probe, target)
        for (left_key, probe), (right_key, target) in product(left, right)
        if left_key == right_key and abs(probe - target) <= timedelta(minutes=band)
    ]
    assert_same_rows(collect_sorted_rows(joined_df), expected)


def test_widening_search_matches_brute_force(spark):
    probes, targets = (
        make_random_timestamps(seed, 500, 4000, timedelta(minutes=5)) for seed in (1, 2)
    )

    def find_in_band(records, key, time, band):
        return [
            t
            for k, t in records
            if k == key and abs(t - time) <= timedelta(minutes=band)
        ]

    def select_band(key, time):
        return 10 if find_in_band(targets, key, time, 10) else 100

    def find_latest_probe(key, time):
        candidates = (
            (probe, select_band(key, probe))
            for probe in find_in_band(probes, key, time, 100)
        )
        matches = [
            (p, band)
            for p, band in candidates
            if abs(p - time) <= timedelta(minutes=band)
        ]
        return max(matches, default=None)

    expected = [
        (
            key,
            time,
            (key, time) in probes,
            targets.count((key, time)),
            len(find_in_band(targets, key, time, 10)),
            len(find_in_band(targets, key, time, 100)),
            select_band(key, time),
            find_latest_probe(key, time),
            sum(
                find_latest_probe(key, target) is None
                for target in find_in_band(targets, key, time, 100)
            ),
        )
        for key, time in {*probes, *targets}
    ]
    schema = "key string, time timestamp_ntz"
    dfs = [
        create_small_dataframe(spark, records, schema) for records in (probes, targets)
    ]
    assert collect_sorted_rows(
        temporal.widening_search(*dfs, ["key"], 10, 100)
    ) == sorted(expected)
    assert any(row[-1] for row in expected)


def test_as_of_join_returns_effective_previous_and_next_rows(spark):
    polls = sorted(set(make_random_timestamps(1, 900, 600, timedelta(seconds=1))))
    requests = make_random_timestamps(2, 60, 700, timedelta(seconds=1))
    requests += [("h", START - timedelta(days=1)), ("never polled", START), requests[0]]
    expected = []
    for key, request_ts in requests:
        *_, prev_ts, matched_ts = (
            None,
            None,
            *(t for k, t in polls if k == key and t <= request_ts),
        )
        next_ts = min(
            (t for k, t in polls if k == key and t > request_ts), default=None
        )
        expected.append((key, request_ts, matched_ts, prev_ts, next_ts))
    joined_df = temporal.as_of_join(
        create_small_dataframe(spark, requests, "key string, asked timestamp_ntz"),
        create_small_dataframe(spark, polls, "key string, polled timestamp_ntz"),
        ["key"],
        "asked",
        "polled",
    )
    assert_same_rows(collect_sorted_rows(joined_df), expected)


def test_connected_components_handle_long_chains_and_are_scoped_by_key(spark):
    chain = [("a", f"c{n:03d}", f"c{n + 1:03d}") for n in range(150)]
    star = [("a", f"s{n}", "hub") for n in range(100)]
    other_key_edges = [
        ("b", "c000", "hub"),
        ("b", "hub", "c000"),
        ("b", "loop", "loop"),
    ]
    edges_df = create_small_dataframe(
        spark,
        chain + star + other_key_edges,
        "key string, node string, neighbour string",
    )
    members = {}
    for key, node, component in connected_components(edges_df, ["key"]).collect():
        members.setdefault((key, component), []).append(node)
    assert sorted((key, len(nodes)) for (key, _), nodes in members.items()) == [
        ("a", 101),
        ("a", 151),
        ("b", 2),
    ]
    assert all(component in nodes for (_, component), nodes in members.items())
    assert connected_components(edges_df.limit(0), ["key"]).isEmpty()


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            substitution_cost = prev_costs[column] + (left_char != right_char)
            costs.append(
                min(costs[-1] + 1, prev_costs[column + 1] + 1, substitution_cost)
            )
    return costs[-1]


@pytest.mark.parametrize(
    ("max_distance", "crowd"), [(1, 256), (3, 256), (1, 0), (3, 4)]
)
def test_edit_distance_join_finds_all_pairs(spark, max_distance, crowd):
    rng = random.Random(4)
    alphabet = "abcdefgé🏈 "
    names = {"".join(rng.choices(alphabet, k=length % 24)) for length in range(96)}
    names |= {"".join(rng.choices("ab", k=5)) + " state university" for _ in range(12)}

    def add_typos(name):
        position = rng.randrange(len(name) + 1)
        for _ in range(rng.randrange(5)):
            position = rng.choice([position, rng.randrange(len(name) + 1)])
            inserted, num_deleted = rng.choice([("", 1), ("x", 0), ("x", 1)])
            name = name[:position] + inserted + name[position + num_deleted :]
        return name

    probes = {add_typos(name) for name in sorted(names) for _ in range(8)}
    joined_df = edit_distance_join(
        create_small_dataframe(
            spark, [("k", probe) for probe in probes], "key string, probe string"
        ),
        create_small_dataframe(spark, product("kz", names), "key string, name string"),
        ["key"],
        max_distance,
        crowd,
    )
    candidate_pairs = (
        (p, n) for p, n in product(probes, names) if abs(len(p) - len(n)) <= 3
    )
    distances = [("k", *pair, edit_distance(*pair)) for pair in candidate_pairs]
    assert_same_rows(
        collect_sorted_rows(joined_df),
        [row for row in distances if row[-1] <= max_distance],
    )


def test_candidate_pairs_grow_at_most_linearly_for_names_with_long_common_suffix(spark):
    def count_pairs(size):
        prefix_sql = "translate(right(conv(xxhash64(id), 10, 26), 7), '0123456789', 'QRSTUVWXYZ')"
        names_df = spark.range(2 * size).selectExpr(
            "id", f"{prefix_sql} || ' state university' AS name"
        )
        probes_df = names_df.where(f"id < {size}").withColumnRenamed("name", "probe")
        return generate_candidate_pairs(
            probes_df, names_df.where(f"id >= {size}"), [], 3
        ).count()

    assert count_pairs(2000) < 2 * count_pairs(1000) < 1000**2 / 3


@pytest.mark.parametrize("words", [8, 2**20])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr("coverline.operators.sieve.FILTER_WORDS", words)
    df = spark.range(20_000).selectExpr("nullif(id % 10000, 0) AS key", "id")
    keys_df = df.where("id < 300").select("key")
    expected = collect_sorted_rows(df.where("id % 10000 < 300"))
    candidates = collect_sorted_rows(sieved(df, keys_df, ["key"]))
    assert set(expected) <= set(candidates) and (len(candidates) < 650) == (words > 8)
    assert collect_sorted_rows(with_keys_in(df, keys_df, ["key"])) == expected


@pytest.mark.parametrize(
    "key",
    [
        "id",
        "lpad(id, 2, '0')",
        "timestampadd(MINUTE, id, TIMESTAMP_NTZ '2025-03-09 02:00')",
    ],
)
def test_key_range_predicate_includes_bounds_and_nulls_even_in_dst_gap(spark, key):
    df = spark.range(50).selectExpr("id", f"IF(id = 0, NULL, {key}) AS key")
    for condition, expected in [("id IN (7, 12)", [0, *range(7, 13)]), ("false", [0])]:
        in_range_df = df.where(key_range_predicate(df.where(condition), ["key"]))
        assert collect_sorted_rows(in_range_df, "id") == [
            (row_id,) for row_id in expected
        ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_splittable_join_matches_native_join(spark, how):
    _, df = make_random_history(spark)
    counts_df = df.where("key != 'sparse'").groupBy("key").count()
    joined_df = hot_keys.splittable_join(df, counts_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(counts_df, "key", how)
    )


def test_key_summary_matches_unordered_window(spark):
    _, df = make_random_history(spark)
    actual_df = hot_keys.with_key_summary(df, ["key"], "tick", total=F.sum("value"))
    expected_df = df.withColumn("total", F.sum("value").over(Window.partitionBy("key")))
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_only_groups_within_size_limit_run_in_single_task(spark):
    _, df = make_random_history(spark)

    def make_count_handler(method):
        return (
            lambda groups_df: groups_df.groupBy("key")
            .count()
            .withColumn("method", lit(method))
        )

    routed_df = hot_keys.dispatch_by_group_size(
        df, ["key"], make_count_handler("task"), make_count_handler("cluster"), 12
    )
    expected = [("hot", 350, "cluster"), ("single", 1, "task"), ("sparse", 12, "task")]
    assert collect_sorted_rows(routed_df) == expected


def test_repeat_rows_emits_requested_number_of_copies(spark):
    chunk_size = hot_keys.COPIES_PER_CHUNK
    counts = [0, 1, chunk_size, 2 * chunk_size + 1]
    df = create_small_dataframe(spark, [(count,) for count in counts], "times bigint")
    counts_df = hot_keys.repeat_rows(df, col("times")).groupBy("times").count()
    assert collect_sorted_rows(counts_df) == [(count, count) for count in counts[1:]]
