"""Skew-resistant joins and per-key operations for data with hot keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from coverline.runtime import materialize

NUM_SALTS = 4096

# Maximum rows per key to process in a single task; a few hundred megabytes in pandas.
MAX_ROWS_PER_TASK = 1_000_000

COPIES_PER_CHUNK = 100_000


def splittable_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: str = "true",
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can always split a skewed key in ``rows``.

    AQE will not split a join that shares its shuffle with an upstream or downstream aggregation.
    Null-safe join keys are hashed differently, which gives this join its own shuffle.
    ``also`` is an additional SQL join condition, with the sides aliased ``this`` and ``other``.
    """
    condition = " AND ".join(
        [*(f"this.`{key}` <=> other.`{key}`" for key in keys), f"({also})"]
    )
    joined = rows.alias("this").join(other.alias("other"), F.expr(condition), how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.select(
        "this.*", *[f"other.`{c}`" for c in other.columns if c not in keys]
    )


def with_key_summary(
    rows: DataFrame, keys: Sequence[str], spread_by: str, **aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to each row, equivalent to an unordered window.

    Uses a salted join: the aggregates are replicated for each salt present in the key and joined
    back on key and salt. ``spread_by`` should vary within a key. Keys must not be null.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64(spread_by), lit(NUM_SALTS)))
    summaries = salted.groupBy(*keys).agg(
        collect_set("_salt").alias("_salt"),
        *[expr.alias(name) for name, expr in aggregates.items()],
    )
    replicated = summaries.withColumn("_salt", explode("_salt"))
    return salted.join(replicated, [*keys, "_salt"]).select(*rows.columns, *aggregates)


def dispatch_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    single_task_fn: Callable[[DataFrame], DataFrame],
    distributed_fn: Callable[[DataFrame], DataFrame],
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Route each group to one of two equivalent implementations based on its row count.

    Sequential processing is fastest with each group in a single task, so that path is used for
    groups within ``max_rows_per_task``. ``rows`` is read more than once and should be materialized.
    """
    group_sizes = rows.groupBy(*keys).count()
    hot_keys = group_sizes.where(col("count") > max_rows_per_task).select(*keys)
    if hot_keys.isEmpty():
        return single_task_fn(rows)
    hot_keys = materialize(hot_keys)
    small_groups = single_task_fn(splittable_join(rows, hot_keys, keys, "left_anti"))
    return small_groups.unionByName(
        distributed_fn(splittable_join(rows, hot_keys, keys, "left_semi"))
    )


def repeat_rows(rows: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times, distributing large counts across tasks."""
    chunk_starts = sequence(
        lit(0).cast("bigint"), num_copies - 1, lit(COPIES_PER_CHUNK)
    )
    chunk_size = least(num_copies - col("_made"), lit(COPIES_PER_CHUNK)).cast("int")
    return (
        rows.where(num_copies > 0)
        .withColumn("_made", explode(chunk_starts))
        .repartition(*rows.columns, "_made")
        .withColumn("_copy", explode(sequence(lit(1), chunk_size)))
        .select(rows.columns)
    )
