"""Bloom and range filters that shrink a large table before a selective join, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from coverline.operators.hot_keys import splittable_join

# 64-bit words. The false positive rate is about 6% at ten million keys and rises with more keys.
FILTER_WORDS = 2**20
BITS_PER_KEY = 3


def sieved(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows whose ``keys`` occur in ``wanted``, plus some false positives.

    Uses a Bloom filter stored as a table of at most ``FILTER_WORDS`` rows, regardless of key count.
    The filter is broadcast, so ``rows`` is not shuffled. Key types must match on both sides.
    """
    return _bloom_join(rows, wanted, keys, "left_semi")


def bloom_anti_join(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the rows that ``sieved`` drops; none of their ``keys`` occur in ``wanted``."""
    return _bloom_join(rows, wanted, keys, "left_anti")


def _bloom_join(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, lit(FILTER_WORDS))
    mask = lit(0)
    for n in range(1, BITS_PER_KEY + 1):
        bit_index = shiftright(key_hash, 64 - 6 * n).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        )
    bloom_filter = wanted.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, how)


def key_range_predicate(wanted: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate checking that each key is null or within its min/max range in ``wanted``.

    Unlike the Bloom filter, this is pushed down to the scan, which skips row groups using their
    statistics. ``wanted`` is evaluated eagerly; only two values per key column are collected.
    """
    # Collect the bounds as strings to avoid time zone conversion in Python.
    bound_exprs = [array(F.min(key), F.max(key)).cast("array<string>") for key in keys]
    in_range = lit(True)
    for key, bounds in zip(keys, wanted.select(bound_exprs).first(), strict=True):
        lower, upper = (
            lit(bound).cast(wanted.schema[key].dataType) for bound in bounds
        )
        in_range &= col(key).between(lower, upper) | col(key).isNull()
    return in_range


def build_key_prefilter(
    wanted: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that filters to the key range of ``wanted``, then applies a Bloom filter.

    ``wanted`` is read twice, so it should be materialized.
    """
    in_range = key_range_predicate(wanted, keys)
    return lambda rows: sieved(rows.where(in_range), wanted, keys)


def with_keys_in(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return exactly the rows whose ``keys`` occur in ``wanted``. Reads ``wanted`` twice."""
    return splittable_join(
        sieved(rows, wanted, keys), wanted.select(*keys), keys, "left_semi"
    )
