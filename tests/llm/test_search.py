"""Tests for top-k inner product search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from coverline.llm import queries
from coverline.llm.column_scan import ColumnScan
from coverline.llm.search import quantize, top_inner_products
from coverline.runtime import create_small_dataframe
from tests.llm.support import assert_matches_sql, with_clashing_columns
from tests.support import collect_sorted_rows


def make_embeddings_df(spark, rows, kind="bigint"):
    return create_small_dataframe(
        spark, rows, f"vec_id bigint, embedding array<{kind}>"
    ).coalesce(2)


def brute_force_top_k(query_rows, corpus_rows, k):
    for query_id, query in query_rows:
        candidates = (row for row in corpus_rows if row[0] != query_id)
        scored = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        yield from (
            (query_id, i + 1, vec_id, -neg_score)
            for i, (neg_score, vec_id) in enumerate(scored[:k])
        )


@pytest.mark.parametrize(
    ("kind", "scale"), [("bigint", 1), ("bigint", 100_000_007), ("double", 0.25)]
)
def test_results_match_brute_force_with_ties_and_uneven_lengths(spark, kind, scale):
    rng = np.random.default_rng(0)
    rows = [(i, (rng.integers(-3, 4, i % 70) * scale).tolist()) for i in range(600)]
    rows += [(i, rows[69][1]) for i in range(600, 900)] + rows[:100]
    corpus_df = with_clashing_columns(make_embeddings_df(spark, rows, kind))
    result_df = top_inner_products(
        corpus_df.where("vec_id % 23 = 0"), corpus_df, 4, rows_per_block=400
    )
    assert collect_sorted_rows(result_df) == list(
        brute_force_top_k(rows[:900:23], rows, 4)
    )
    assert dict(result_df.dtypes)["score"] == kind


def quantize_embeddings(df):
    return df.withColumn("embedding", quantize(col("embedding"), 256))


def test_excludes_invalid_vectors(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 1.0]),
        (2, None),
        (3, [None, 1.0]),
        (4, [math.nan, 1.0]),
    ]
    rows += [(5, [1.0, -math.inf]), (None, [1.0, 1.0]), (7, [])]
    corpus_df = quantize_embeddings(make_embeddings_df(spark, rows, "float"))
    result_df = top_inner_products(
        corpus_df.where("vec_id < 7"), corpus_df, 5, whole=True, rows_per_block=2
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 1, 32512),
        (0, 2, 7, 0),
        (1, 1, 0, 32512),
        (1, 2, 7, 0),
    ]
    empty_df = make_embeddings_df(spark, [])
    assert top_inner_products(empty_df, corpus_df, 5).isEmpty()
    assert top_inner_products(corpus_df, empty_df, 5).isEmpty()


def test_large_vectors_raise_only_when_returned_score_overflows(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [0.5, 0.0]),
        (2, [1.2e7, 0.0]),
        (3, [0.75, 1e30]),
        (4, [-1e30, 1]),
    ]
    corpus_df = quantize_embeddings(make_embeddings_df(spark, rows, "double"))
    result_df = top_inner_products(
        corpus_df.where("vec_id = 0"), corpus_df, 3, whole=True
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 2, 786_432_000_000),
        (0, 2, 3, 49_152),
        (0, 3, 1, 32_768),
    ]
    with pytest.raises(Exception, match="query 0 and vector 4 is too large"):
        top_inner_products(
            corpus_df.where("vec_id = 0"), corpus_df, 4, whole=True
        ).collect()

    cancelling_rows = [
        (0, [2**62, 2**62, 1]),
        (1, [2**62, -(2**62), 2**60]),
        (2, [0, 0, 2**60 + 1]),
    ]
    result_df = top_inner_products(
        make_embeddings_df(spark, cancelling_rows[:1]),
        make_embeddings_df(spark, cancelling_rows),
        2,
    )
    assert collect_sorted_rows(result_df) == [(0, 1, 2, 2**60 + 1), (0, 2, 1, 2**60)]


def test_shared_threshold_prunes_products_without_dropping_higher_scores():
    vectors = np.random.default_rng(1).integers(-50, 50, (300, 64))
    scores = vectors @ vectors.T - 10**9 * np.eye(300, dtype=int)
    baseline_scan, threshold_scan = (
        ColumnScan(np.arange(300), vectors, whole=True) for _ in range(2)
    )
    for query_id, (query, query_scores) in enumerate(zip(vectors, scores)):
        expected = [
            (vec_id, query_scores[vec_id])
            for vec_id in np.argsort(-query_scores, kind="stable")[:5]
        ]
        assert baseline_scan.best(query_id, query, 5, -math.inf) == expected
        assert (
            threshold_scan.best(query_id, query, 5, expected[1][1])[:2] == expected[:2]
        )
    assert threshold_scan.products < 0.95 * baseline_scan.products


@pytest.mark.parametrize("width", [1, 2, 9, 700])
def test_pruning_is_exact_for_extreme_scales_and_near_ties(width):
    rng = np.random.default_rng(width)
    near_ties = rng.normal(size=width) * (1 + 1e-9 * rng.normal(size=(60, width)))
    scaled = rng.normal(size=(60, width)) * 10.0 ** rng.integers(-140, 140, (60, 1))
    for vectors in (
        near_ties,
        near_ties * 1e-140,
        scaled,
        np.vstack([-abs(near_ties), np.zeros((9, width))]),
    ):
        scan = ColumnScan(np.arange(len(vectors)), vectors, whole=False)
        for query in [*vectors[::7], *-vectors[::7]]:
            scores = np.cumsum(vectors * query, axis=1)[:, -1]
            expected = [
                (vec_id, scores[vec_id])
                for vec_id in np.argsort(-scores, kind="stable")[:3]
            ]
            assert scan.best(-1, query, 3, -math.inf) == expected


def test_pruning_skips_about_half_of_products_on_sample_data(spark, data_root):
    corpus_df = quantize_embeddings(
        spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    )
    query_df = corpus_df.where("vec_id % 50 = 0")
    product_count = spark.sparkContext.accumulator(0)
    top_inner_products(
        query_df, corpus_df, 5, whole=True, products=product_count
    ).collect()
    assert 0 < product_count.value < 0.55 * query_df.count() * corpus_df.count() * 64


def test_nearest_embeddings_match_sql_on_sample_data(spark, data_root):
    folder = data_root / "sf0.1"
    assert_matches_sql(
        queries.nearest_embeddings(spark, str(folder)), "nearest_embeddings", folder
    )
