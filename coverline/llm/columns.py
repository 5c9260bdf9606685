"""Column expressions, and helpers to avoid name collisions between internal and input columns."""

from __future__ import annotations

import codecs
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    concat,
    decode,
    encode,
    get,
    lit,
    log2,
    regexp_count,
    sequence,
    struct,
    transform,
    xxhash64,
)

from coverline.functions.binding import bind_once

WORD = r"[^\x20\x09-\x0D]+"


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def make_struct(**fields: Column) -> Column:
    """Build a struct column with one field per keyword argument."""
    return struct(*[value.alias(name) for name, value in fields.items()])


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD)).cast("bigint")


def row_hash(rows: DataFrame, seed: int) -> Column:
    """Hash all columns to give a deterministic, pseudo-random sort key."""
    hash_inputs = []
    for name, dtype in rows.dtypes:
        hashable = "map<" not in dtype and "variant" not in dtype
        hash_inputs += [
            named(name).isNull(),
            named(name) if hashable else named(name).cast("string"),
        ]
    return xxhash64(lit(seed), *hash_inputs)


def stretches(text: Column, spans: Column) -> Column:
    """Extract the substring for each span, given as zero-based ``[start, end)`` code point offsets.

    The text is sliced as UTF-32, so each substring's cost depends on its length and not its offset.
    """

    def extract(utf32: Column, span: Column) -> Column:
        span_bytes = utf32.substr(
            4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        return decode(concat(lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")

    encoded = encode(text, "UTF-32")
    return bind_once(
        encoded, lambda utf32: transform(spans, lambda span: extract(utf32, span))
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in O(log n) doubling steps."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc, lambda x, i: coalesce(combine(get(acc, i - stride), x), x)
        )

    def scan_array(array: Column) -> Column:
        exponents = sequence(lit(0), log2(array_size(array) + 1).cast("int"))
        return aggregate(exponents, array, scan_step)

    return bind_once(values, scan_array)


def with_struct_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = _make_unused_name(rows.columns)
    return _flatten_struct(rows.withColumn(temp_col, fields), temp_col)


def wrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    return rows.select(
        struct("*").alias("row"), *[c.alias(name) for name, c in columns.items()]
    )


def unwrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Restore the original columns from the ``row`` struct, and add ``columns``."""
    temp_col = _make_unused_name(rows.schema["row"].dataType.names)
    return _flatten_struct(
        rows.select("row.*", make_struct(**columns).alias(temp_col)), temp_col
    )


def _flatten_struct(rows: DataFrame, struct_col: str) -> DataFrame:
    field_names = rows.schema[struct_col].dataType.names
    return rows.drop(*field_names).select("*", f"{struct_col}.*").drop(struct_col)


def _make_unused_name(existing_names: Iterable[str]) -> str:
    return "_" * (max(map(len, existing_names), default=0) + 1)
