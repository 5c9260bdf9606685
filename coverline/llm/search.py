"""Exact top-k by inner product, with branch and bound over columns (de Vries et al., 2002)."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    format_string,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    signum,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from coverline.llm.column_scan import search_tile
from coverline.llm.columns import named
from coverline.runtime import materialize, shuffle_partitions

# Size of a block's vectors as doubles. A task needs about four times this much memory.
BLOCK_BYTES = 2**25
# Smaller blocks are not worth the task overhead, even if that leaves part of the cluster idle.
MIN_BLOCK_ROWS = 4096
# One in this many candidate blocks is searched first, to seed the pruning thresholds for the rest.
SEED_SHARE = 4

_QUERY_KEY = ["id", "key"]


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x), stored as a double to avoid overflow."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**53, floor(scaled)).otherwise(scaled)

    return transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    whole: bool = False,
    rows_per_block: int | None = None,
    products: Accumulator | None = None,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id, rank, vec_id, score``.

    Ranks start at 1, and ties go to the smaller id. Integer vectors, and doubles declared
    integer-valued with ``whole``, get exact integer scores; others get double scores. Finite
    vectors of any magnitude are accepted. An error is raised only if a returned score overflows.

    Both sides are hash-partitioned into blocks of ``BLOCK_BYTES``, or of about ``rows_per_block``
    rows. A task searches one block from each side and emits at most ``k`` rows per query. A seed
    pass searches the first candidate blocks, and its k-th best scores are used to prune all later
    tiles. Nothing is broadcast or collected. ``products`` counts the scalar multiplications.

    Rows with a null id or vector, or a null or non-finite component, are dropped. Shorter vectors
    are treated as zero-padded. Duplicate candidates are each ranked. Queries are deduplicated, but
    different vectors with the same id are searched separately. Other columns are ignored, and the
    result is empty if either side is.
    """
    element_types = [
        df.schema[vector_col].dataType.elementType for df in (queries, candidates)
    ]
    is_integral = all(isinstance(dtype, IntegralType) for dtype in element_types)
    whole = whole or is_integral
    valid_queries, valid_candidates = (
        _filter_valid_vectors(df, id_col, vector_col, is_integral)
        for df in (queries, candidates)
    )
    valid_queries = materialize(valid_queries.distinct())
    n_query_blocks = _choose_block_count(valid_queries, rows_per_block, idle_tasks=1)
    idle_tasks = shuffle_partitions(queries) // n_query_blocks
    n_candidate_blocks = _choose_block_count(
        valid_candidates, rows_per_block, idle_tasks
    )

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        other_col: str,
        other_blocks: range,
    ) -> GroupedData:
        return (
            df.withColumn(block_col, pmod("key", lit(n_blocks)).cast("int"))
            .withColumn(
                other_col,
                explode(sequence(lit(other_blocks[0]), lit(other_blocks[-1]))),
            )
            .groupBy("query_block", "candidate_block")
        )

    def search_cogroup(left: pa.Table, right: pa.Table) -> pa.Table:
        top_k, n_products = search_tile(left, right, k, whole)
        if products is not None:
            products.add(n_products)
        return top_k

    def search_blocks(seeded_queries: DataFrame, blocks: range) -> DataFrame:
        subset_df = valid_candidates.where(
            pmod("key", lit(n_candidate_blocks)).between(blocks[0], blocks[-1])
        )
        left = group_by_tile(
            seeded_queries, "query_block", n_query_blocks, "candidate_block", blocks
        )
        right = group_by_tile(
            subset_df,
            "candidate_block",
            n_candidate_blocks,
            "query_block",
            range(n_query_blocks),
        )
        score_type = "bigint" if whole else "double"
        schema = (
            f"id bigint, key bigint, vec_id bigint, rounded double, score {score_type}"
        )
        return left.cogroup(right).applyInArrow(search_cogroup, schema)

    n_seed_blocks = math.ceil(n_candidate_blocks / SEED_SHARE)
    scored_df = search_blocks(
        valid_queries.withColumn("to_beat", lit(-math.inf)), range(n_seed_blocks)
    )
    if remaining_blocks := range(n_seed_blocks, n_candidate_blocks):
        scored_df = materialize(_rank_top_k(scored_df, k))
        thresholds_df = scored_df.where(col("rank") == k).select(
            *_QUERY_KEY, col("rounded").alias("to_beat")
        )
        seeded_queries = valid_queries.join(thresholds_df, _QUERY_KEY, "left").fillna(
            -math.inf, "to_beat"
        )
        scored_df = scored_df.drop("rank").union(
            search_blocks(seeded_queries, remaining_blocks)
        )
    error_message = format_string(
        "The score of query %d and vector %d is too large", "id", "vec_id"
    )
    score = coalesce("score", raise_error(error_message)).alias("score")
    return _rank_top_k(scored_df, k).select(
        col("id").alias("query_id"), "rank", "vec_id", score
    )


def _filter_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, is_integral: bool
) -> DataFrame:
    vector_type = "array<bigint>" if is_integral else "array<double>"
    typed_df = df.select(
        named(id_col).cast("bigint"), named(vector_col).cast(vector_type)
    ).toDF("id", "vector")
    is_finite = forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    return typed_df.where(col("id").isNotNull() & is_finite).withColumn(
        "key", xxhash64("*")
    )


def _choose_block_count(
    df: DataFrame, rows_per_block: int | None, idle_tasks: int
) -> int:
    n_rows, max_dim = df.agg(count("*"), F.max(array_size("vector"))).first()
    rows_per_block = rows_per_block or math.ceil(
        BLOCK_BYTES / 8 / max(max_dim or 0, 16)
    )
    return max(
        1, math.ceil(n_rows / rows_per_block), min(idle_tasks, n_rows // MIN_BLOCK_ROWS)
    )


def _rank_top_k(scored_df: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` per query. An overflowed ``score`` is null and ranks by ``rounded``."""
    overflow_sign = when(col("score").isNull(), signum("rounded")).otherwise(0)
    order_by = desc("rounded"), overflow_sign.desc(), desc("score"), "vec_id"
    rank = row_number().over(Window.partitionBy(_QUERY_KEY).orderBy(*order_by))
    return scored_df.withColumn("rank", rank).where(col("rank") <= k)
