"""Numeric column expressions for scores and odds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    isnan,
    lit,
    nanvl,
    try_divide,
    when,
)

from coverline.functions.binding import bind_once

_NUMBER = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def parse_score(text: Column) -> Column:
    """Parse scraped text as an integer: ``24`` and `` 24.0`` give 24, ``Forfeit`` gives null."""
    return when(text.rlike(_NUMBER), text.try_cast("double").try_cast("int"))


def to_indicator(condition: Column) -> Column:
    """Cast a boolean to 1 or 0 for averaging, preserving nulls."""
    return condition.cast("int")


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above all numbers and propagates it in sums."""
    return nanvl(number, lit(None).cast("double"))


def array_mean(numbers: Column) -> Column:
    """Return the mean of an array, ignoring nulls and NaNs, or null if no values remain."""

    def mean(values: Column) -> Column:
        return try_divide(
            aggregate(values, lit(0.0), lambda acc, x: acc + x), array_size(values)
        )

    return bind_once(
        F.filter(numbers, lambda number: nan_to_null(number).isNotNull()), mean
    )


def is_valid_price(price: Column) -> Column:
    """Check that decimal odds exceed 1. Feeds also send invalid prices such as 0, 1 and -110."""
    return (price > 1) & ~isnan(price)


def implied_probability(price: Column) -> Column:
    """Return the break-even probability for decimal odds, or null for a price of 0."""
    return try_divide(lit(1.0), price)


def american_odds(price: Column) -> Column:
    """Convert decimal to American odds (2.5 to 150, 1.91 to -110); invalid prices give null."""
    profit = when(is_valid_price(price), price - 1)
    return F.round(when(profit >= 1, profit * 100).otherwise(-100 / profit)).try_cast(
        "int"
    )
