"""Incremental processing helpers that keep batch cost proportional to batch size, not history."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, to_date, unix_date

# Beyond this limit, ranges are merged across the smallest gaps, which only reads extra data.
MAX_DAY_RANGES = 8


def aggregate_with_new_flag(
    stream: DataFrame, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Compute running aggregates for the keys in each micro-batch. Use with update mode.

    ``is_new`` is true only in the batch where a key first appears. Unlike ``dropDuplicates``,
    partial aggregation collapses duplicates before the shuffle, so they cannot cause task skew.
    The batch timestamp is checkpointed, so it stays the same when a batch is replayed.
    """
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("is_new")
    timestamped_df = stream.withColumn("_batch_time", current_timestamp())
    return timestamped_df.groupBy(*keys).agg(*aggs, is_new)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Use with update mode."""
    return (
        aggregate_with_new_flag(stream, stream.columns).where("is_new").drop("is_new")
    )


def to_epoch_day(time_col: Column | str) -> Column:
    """Convert a timestamp to the number of days since 1970-01-01."""
    return unix_date(to_date(time_col))


@dataclass(frozen=True)
class DayRanges:
    """The epoch days covered by a batch, as half-open ``[start, end)`` ranges.

    Each batch writes its own files and compacted files are sorted by day, so range filters can
    skip data using Parquet statistics, and a late row triggers reads of only its own days.
    Days are stored as integers because Spark cannot skip data on ``TIMESTAMP_NTZ`` columns.
    """

    stretches: list[tuple[int, int]]

    @classmethod
    def of(cls, df: DataFrame, day_col: Column) -> DayRanges:
        """Build ranges from the distinct days in ``df``. The calendar bounds the collected size."""
        days = sorted(
            day for (day,) in df.select(day_col).distinct().dropna().collect()
        )
        gaps = sorted(pairwise(days), key=lambda gap: gap[0] - gap[1])[
            : MAX_DAY_RANGES - 1
        ]
        bounds = sorted([*days[:1], *(day for gap in gaps for day in gap), *days[-1:]])
        return cls(
            [(first, last + 1) for first, last in zip(bounds[::2], bounds[1::2])]
        )

    def meets(self, first_col: str = "day", last_col: str = "day") -> Column:
        """Return a predicate for rows whose inclusive day span overlaps any of the ranges."""
        predicates = [
            (col(last_col) >= a) & (col(first_col) < b) for a, b in self.stretches
        ]
        return reduce(operator.or_, predicates, lit(False))
