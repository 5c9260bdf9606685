"""Pivot the main bookmaker's odds into one wide row per event."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, lit, when

from coverline.functions.numbers import nan_to_null
from coverline.plans.odds import EVENT_KEY
from coverline.settings import DEFAULTS, Settings


class Market(NamedTuple):
    """A betting market's feed key, column name label, sides and quoted measures."""

    key: str
    word: str
    sides: tuple[str, str]
    measures: tuple[str, ...]


SPREAD = Market("spreads", "spread", ("home", "away"), ("price", "point"))
MONEYLINE = Market("h2h", "h2h", ("home", "away"), ("price",))
TOTAL = Market("totals", "total", ("over", "under"), ("price", "point"))
MARKETS = (SPREAD, MONEYLINE, TOTAL)

CLOSING_COLUMNS = {
    "home_spread": (SPREAD, "home", "point"),
    "home_spread_price": (SPREAD, "home", "price"),
    "away_spread": (SPREAD, "away", "point"),
    "away_spread_price": (SPREAD, "away", "price"),
    "over_points": (TOTAL, "over", "point"),
    "over_price": (TOTAL, "over", "price"),
    "under_points": (TOTAL, "under", "point"),
    "under_price": (TOTAL, "under", "price"),
}


def column_name(
    market: Market, side: str, measure: str, days_back: int, settings: Settings
) -> str:
    """Build a wide column name, such as ``home_spread_point_draftkings_db0``."""
    parts = (
        [side, market.word, measure]
        if len(market.measures) > 1
        else [side, market.word]
    )
    return "_".join([*parts, settings.main_bookmaker_key, f"db{days_back}"])


def event_odds(
    odds: DataFrame, settings: Settings = DEFAULTS, *extra_aggs: Column
) -> DataFrame:
    """Average each event's prices and points by market, side and lookback.

    Supports streaming input. Rows are not pre-filtered, so an event with only errors or other
    bookmakers still gets a row of nulls. Each quote is classified once, so the conditional means
    compare only numbers and share one partial aggregation and one shuffle.
    """
    means = [
        F.expr(f"avg({expr}) AS `{name}`")
        for name, expr in _wide_column_expressions(settings).items()
    ]
    return _classify_quotes(odds, settings).groupBy(*EVENT_KEY).agg(*means, *extra_aggs)


def _classify_quotes(odds: DataFrame, settings: Settings) -> DataFrame:
    market_no = array_position(
        lit([market.key for market in MARKETS]), col("market_key")
    )
    is_main = col("bookmaker_title") == settings.main_bookmaker_title
    return odds.select(
        *EVENT_KEY,
        "days_back",
        when(is_main, market_no).alias("market_no"),
        F.expr("outcome_name = home_team AS is_home"),
        F.expr("outcome_name = away_team AS is_away"),
        F.expr("outcome_name = 'Over' AS is_over"),
        F.expr("outcome_name = 'Under' AS is_under"),
        nan_to_null(col("outcome_price")).alias("price"),
        nan_to_null(col("outcome_point")).alias("point"),
    )


def _wide_column_specs(settings: Settings) -> Iterator[tuple[Market, str, str, int]]:
    """Yield the market, side, measure and lookback of every wide column, in order."""
    for market in MARKETS:
        for side, day, measure in product(
            market.sides, settings.lookback_days, market.measures
        ):
            yield market, side, measure, day


def _wide_column_expressions(settings: Settings) -> dict[str, str]:
    """Map each wide column to SQL returning a classified quote's value if it matches, else null."""
    exprs = {}
    for market, side, measure, day in _wide_column_specs(settings):
        condition = f"market_no = {MARKETS.index(market) + 1} AND days_back = {day} AND is_{side}"
        exprs[column_name(market, side, measure, day, settings)] = (
            f"IF({condition}, {measure}, NULL)"
        )
    return exprs


def running_odds(
    odds: DataFrame,
    previous_totals: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute ``event_odds`` plus running ``sums`` and ``counts`` for the events in ``odds``.

    ``previous_totals`` are merged in, so all quotes are weighted equally and none is reprocessed.
    """
    exprs = _wide_column_expressions(settings)
    totals = (
        _classify_quotes(odds, settings)
        .groupBy(*EVENT_KEY)
        .agg(
            F.expr(
                f"array({', '.join(f'zeroifnull(sum({v}))' for v in exprs.values())}) AS sums"
            ),
            F.expr(
                f"array({', '.join(f'count({v})' for v in exprs.values())}) AS counts"
            ),
        )
    )
    if previous_totals is not None:
        merge_exprs = [
            f"zip_with(fresh.{name}, coalesce(stored.{name}, array()), (a, b) -> a + zeroifnull(b))"
            for name in ("sums", "counts")
        ]
        joined = totals.alias("fresh").join(
            previous_totals.alias("stored"), list(EVENT_KEY), "left"
        )
        totals = joined.selectExpr(*EVENT_KEY, *merge_exprs).toDF(*totals.columns)
    means = [
        f"try_divide(sums[{i}], counts[{i}]) AS `{name}`"
        for i, name in enumerate(exprs)
    ]
    return totals.selectExpr(*EVENT_KEY, *means, "sums", "counts")


def apply_replacement_quotes(
    wide_odds: DataFrame, replacements: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the wide rows to upsert when ``replacements`` overwrite their requests' quotes.

    A wide column depends on a single request, so the other quotes need not be read again.
    """
    replaced_flags = [
        F.expr(f"bool_or(days_back = {d}) AS renewed_{d}")
        for d in settings.lookback_days
    ]
    updates = event_odds(replacements, settings, *replaced_flags)
    merge_exprs = []
    for *spec, day in _wide_column_specs(settings):
        name = column_name(*spec, day, settings)
        merge_exprs.append(
            f"IF(renewed_{day}, fresh.`{name}`, stored.`{name}`) AS `{name}`"
        )
    joined = updates.alias("fresh").join(
        wide_odds.alias("stored"), list(EVENT_KEY), "left"
    )
    return joined.selectExpr(*EVENT_KEY, *merge_exprs)


def closing_lines(wide_odds: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each event's closing spread and total, coalescing each column across closing days."""
    closing_columns = []
    for name, spec in CLOSING_COLUMNS.items():
        lookback_columns = (
            column_name(*spec, day, settings) for day in settings.closing_days
        )
        closing_columns.append(coalesce(*lookback_columns).alias(name))
    return wide_odds.select(*EVENT_KEY, *closing_columns)
