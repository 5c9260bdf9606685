"""Skew-safe prefix sums and row numbers that never need all of a key's rows in one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    zeroifnull,
)

from coverline.operators.hot_keys import splittable_join
from coverline.runtime import materialize, shuffle_partitions


def with_exclusive_prefix_sum(
    df: DataFrame,
    key_col: str,
    amount: Column,
    tiebreakers: Sequence[str] = (),
    per_key_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``before``: the exclusive prefix sum of ``amount`` per key, ordered by the hash ``draw``.

    The leading bits of ``draw`` split each key into more blocks than there are partitions. Sums are
    computed within each block, and only the block totals are combined per key. The result does not
    depend on the number of blocks. The columns of ``per_key_df`` are joined in along with these
    totals. ``df`` is read twice, and rows with a null key are dropped.
    """
    block_bits = shuffle_partitions(df).bit_length() + 2
    blocked_df = df.withColumn("block", shiftright("draw", 64 - block_bits))

    def sum_preceding(
        amounts: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return zeroifnull(
            F.sum(amounts).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    offsets_df = (
        blocked_df.groupBy(key_col, "block")
        .agg(F.sum(amount).alias("total"))
        .select(
            key_col,
            "block",
            sum_preceding(col("total"), [key_col], ["block"]).alias("block_offset"),
        )
    )
    if per_key_df is not None:
        offsets_df = offsets_df.join(per_key_df, key_col)
    sum_in_block = sum_preceding(amount, [key_col, "block"], ["draw", *tiebreakers])
    return (
        blocked_df.join(offsets_df, [key_col, "block"])
        .withColumn("before", col("block_offset") + sum_in_block)
        .drop("block", "block_offset")
    )


def with_positions(df: DataFrame, key_col: str, order_by: Sequence[str]) -> DataFrame:
    """Add a 0-based ``position`` per key by ascending ``order_by``, and its row count as ``width``.

    Range partitioning splits each key into sorted runs, and only the run counts are combined per
    key. The sorted rows are materialized, so a task retry cannot renumber them. Nulls sort first,
    and null is treated as a regular key. ``df`` is read twice.
    """
    sorted_df = df.repartitionByRange(key_col, *order_by).sortWithinPartitions(
        key_col, *order_by
    )
    id_cols = {"run": spark_partition_id(), "serial": monotonically_increasing_id()}
    numbered_df = materialize(sorted_df.withColumns(id_cols))
    key_window = Window.partitionBy(key_col)
    cumulative_rows = F.sum("rows").over(key_window.orderBy("run"))
    offsets_df = (
        numbered_df.groupBy(key_col, "run")
        .agg(count("*").alias("rows"), F.max("serial").alias("last"))
        .select(
            key_col,
            "run",
            (cumulative_rows - 1 - col("last")).alias("shift"),
            F.sum("rows").over(key_window).alias("width"),
        )
    )
    joined_df = splittable_join(numbered_df, offsets_df, [key_col, "run"])
    return joined_df.select(*df.columns, expr("serial + shift AS position"), "width")
