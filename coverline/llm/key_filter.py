"""Filter documents by a key set of any size without shuffling the non-matching documents.

A Bloom filter sized to the key set prefilters the documents map-side, and only those that pass go
through the exact join. If there are too many keys for one filter, they are split into id ranges
that are processed sequentially, so only one filter is in memory at a time. Each range is a plain
predicate, so a table stored in id order is still read only once.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    substr,
    xxhash64,
)

from coverline.operators.hot_keys import splittable_join
from coverline.runtime import materialize

# These give a false positive rate of 1 in 400 and a maximum filter size of 128 MiB.
BITS_PER_KEY, PROBES = 16, 4
KEYS_PER_FILTER = 2**26

# The size of the bitmaps that Spark aggregates.
_PAGE_BITS = 2**15
_SAMPLED_IDS_PER_RANGE = 256


def inner_join_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Null-safe inner join ``rows`` with the materialized ``keys_df``. The first key is the id."""

    def inner_join(
        rows: DataFrame, keys_df: DataFrame, pages: DataFrame, may_match: Column
    ) -> DataFrame:
        return splittable_join(rows.join(pages, may_match, "left_semi"), keys_df, keys)

    return _join_by_id_range(rows, keys_df, keys, inner_join)


def anti_join_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join with the same conventions as ``inner_join_keys``. ``rows`` is read twice."""

    def anti_join(
        rows: DataFrame, keys_df: DataFrame, pages: DataFrame, may_match: Column
    ) -> DataFrame:
        false_positives = splittable_join(
            rows.join(pages, may_match, "left_semi"), keys_df, keys, "left_anti"
        )
        return rows.join(pages, may_match, "left_anti").union(false_positives)

    return _join_by_id_range(rows, keys_df, keys, anti_join)


def _join_by_id_range(
    rows: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    join_fn: Callable[..., DataFrame],
) -> DataFrame:
    n_keys = keys_df.count()
    ranges = _split_id_ranges(keys_df, keys, n_keys)
    n_pages = math.ceil(min(n_keys + 1, KEYS_PER_FILTER) * BITS_PER_KEY / _PAGE_BITS)

    def join_range(in_range: Column) -> DataFrame:
        range_keys = keys_df.where(in_range)
        return join_fn(
            rows.where(in_range),
            range_keys,
            *_build_bloom_filter(range_keys, keys, n_pages),
        )

    partial_results = [materialize(join_range(in_range)) for in_range in ranges[:-1]]
    return reduce(DataFrame.union, [*partial_results, join_range(ranges[-1])])


def _split_id_ranges(
    keys_df: DataFrame, keys: Sequence[str], n_keys: int
) -> list[Column]:
    """Return range predicates over all ids, including null, of about ``KEYS_PER_FILTER`` keys each."""
    row_id = col(keys[0])
    n_ranges = math.ceil(n_keys / KEYS_PER_FILTER)
    if n_ranges <= 1:
        return [lit(True)]
    sample = keys_df.orderBy(xxhash64(*keys)).limit(n_ranges * _SAMPLED_IDS_PER_RANGE)
    ids = [
        value for (value,) in sample.select(row_id).dropna().orderBy(row_id).collect()
    ]
    bounds = dict.fromkeys(
        ids[n * len(ids) // n_ranges] for n in range(1, n_ranges) if ids
    )
    at_or_above = [
        lit(True),
        *(row_id.isNotNull() & (row_id >= b) for b in bounds),
        lit(False),
    ]
    return [lower & ~upper for lower, upper in pairwise(at_or_above)]


def _build_bloom_filter(
    keys_df: DataFrame, keys: Sequence[str], n_pages: int
) -> tuple[DataFrame, Column]:
    """Return the Bloom filter's bitmap pages and the join condition that tests membership."""
    page = pmod(xxhash64(*keys), lit(n_pages))
    bits = [
        pmod(xxhash64(lit(probe), *keys), lit(_PAGE_BITS)) for probe in range(PROBES)
    ]
    pages = (
        keys_df.select(page.alias("_page"), explode(array(*bits)).alias("bit"))
        .groupBy("_page")
        .agg(bitmap_construct_agg("bit").alias("_bits"))
    )

    def is_set(bit: Column) -> Column:
        byte = substr("_bits", shiftright(bit, 3).cast("int") + 1, lit(1))
        return getbit(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1

    return broadcast(pages), reduce(
        operator.and_, map(is_set, bits), page == col("_page")
    )
