"""Deduplication that keeps the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order`` (nulls sort first), plus any ``aggregates``.

    Uses an aggregation instead of a window: partial aggregation emits one candidate per key from
    each task, which avoids skew on hot keys. It also works on streaming DataFrames.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    latest_row = max_by(struct(*value_columns), struct(*order)).alias("_winner")
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    columns = [name if name in keys else f"_winner.{name}" for name in rows.columns]
    return rows.groupBy(*keys).agg(latest_row, *agg_exprs).select(*columns, *aggregates)
