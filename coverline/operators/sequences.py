"""Ordered window operations on histories that are too large for a single task.

A regular window sends all rows of a key to one task. These operators split each key's history
into blocks, process the blocks in parallel, and pass only a few rows per block through a
second, per-key step. ``block`` may be any expression that is non-decreasing in ``order``, such as
the day or minute of a timestamp.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    floor,
    lag,
    lead,
    lit,
    row_number,
    when,
    zeroifnull,
)

RUNS_PER_BLOCK = 100_000


def partition_by_block(
    rows: DataFrame, keys: Sequence[str], block: Column
) -> DataFrame:
    """Add ``_block`` and repartition by key and block.

    The shuffle is explicit because input already partitioned by key alone would satisfy a window
    over key and block, leaving a hot key in a single task.
    """
    return rows.withColumn("_block", block).repartition(*keys, "_block")


def with_bounded_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    columns_fn: Callable[[WindowSpec], Mapping[str, Column]],
    back: int = 0,
    ahead: int = 0,
) -> DataFrame:
    """Add window columns that read at most ``back`` preceding and ``ahead`` following rows.

    Interior rows are computed within their block. Only rows near a block boundary go through the
    cross-block window. Both branches reuse the same shuffle.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    key_window = Window.partitionBy(*keys).orderBy("_block", "_position")
    position = row_number().over(block_window)

    def is_near_boundary(head_rows: int, tail_rows: int) -> Column:
        return (position <= head_rows) | lead(lit(True), tail_rows).over(
            block_window
        ).isNull()

    flagged = partition_by_block(rows, keys, block).withColumns(
        {
            "_position": position,
            "_open": is_near_boundary(back, ahead),
            "_on_seam": is_near_boundary(back + ahead, back + ahead),
        }
    )
    interior = flagged.withColumns(dict(columns_fn(block_window))).where("NOT _open")
    boundary = (
        flagged.where("_on_seam")
        .withColumns(dict(columns_fn(key_window)))
        .where("_open")
    )
    return interior.unionByName(boundary).drop(
        "_block", "_position", "_open", "_on_seam"
    )


def with_run_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    value_col: str,
) -> DataFrame:
    """Number each key's runs of consecutive equal values, adding ``run_no`` and ``starts_run``.

    A null in ``value_col`` ends the current run without starting a new one; its row gets the
    previous run's number, or 0 if there is none. Keys must not be null.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    current = col(value_col)
    is_block_start = row_number().over(block_window) == 1
    value_changed = current.isNotNull() & ~current.eqNullSafe(
        lag(current).over(block_window)
    )
    numbered = (
        partition_by_block(rows, keys, block)
        .withColumns(
            {
                "_opens": is_block_start,
                "_closes": lead(lit(True)).over(block_window).isNull(),
                "_changes": value_changed & ~is_block_start,
                "_position": row_number().over(block_window),
            }
        )
        .withColumn(
            "_inner_runs",
            count_if("_changes").over(
                Window.partitionBy(*keys, "_block").orderBy("_position")
            ),
        )
    )

    key_window = Window.partitionBy(*keys).orderBy("_block")
    first_value = col("_first")
    starts_new_run = first_value.isNotNull() & ~first_value.eqNullSafe(
        lag("_last").over(key_window)
    )
    cumulative_runs = F.sum(col("_runs") + col("_starts_anew").cast("int")).over(
        key_window
    )
    block_offsets = (
        numbered.groupBy(*keys, "_block")
        .agg(
            F.max(when(col("_opens"), current)).alias("_first"),
            F.max(when(col("_closes"), current)).alias("_last"),
            count_if("_changes").alias("_runs"),
        )
        .withColumn("_starts_anew", starts_new_run)
        .select(
            *keys,
            "_block",
            "_starts_anew",
            (cumulative_runs - col("_runs")).alias("_offset"),
        )
    )
    return numbered.join(block_offsets, [*keys, "_block"]).select(
        *rows.columns,
        expr("_offset + _inner_runs AS run_no"),
        expr("_changes OR (_opens AND _starts_anew) AS starts_run"),
    )


def with_adjacent_runs(
    runs: DataFrame,
    keys: Sequence[str],
    columns_fn: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that read the previous and next rows, ordered by ``run_no``."""
    block = floor(col("run_no") / RUNS_PER_BLOCK)
    return with_bounded_window(
        runs, keys, ["run_no"], block, columns_fn, back=1, ahead=1
    )


def with_running_totals(
    rows: DataFrame, order: Column, block: Column, totals: Mapping[str, Column]
) -> DataFrame:
    """Add cumulative sums, including the current row. ``order`` must be ascending and unique.

    Each ``name`` in ``totals`` also gets a grand total, ``name_overall``. ``block`` must have
    bounded cardinality, because one row per block passes through a single task.
    """
    bucketed = rows.withColumn("_block", block)
    preceding = Window.partitionBy(lit(0)).orderBy("_block")
    preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)
    unbounded = preceding.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = (
        bucketed.groupBy("_block")
        .agg(*[F.sum(amount).alias(name) for name, amount in totals.items()])
        .select(
            "_block",
            *[
                zeroifnull(F.sum(name).over(preceding)).alias(f"_before_{name}")
                for name in totals
            ],
            *[F.sum(name).over(unbounded).alias(f"{name}_overall") for name in totals],
        )
    )
    cumulative = Window.partitionBy("_block").orderBy(order)
    cumulative = cumulative.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return bucketed.join(block_offsets, "_block").select(
        *rows.columns,
        *[
            (col(f"_before_{n}") + F.sum(a).over(cumulative)).alias(n)
            for n, a in totals.items()
        ],
        *[f"{name}_overall" for name in totals],
    )
