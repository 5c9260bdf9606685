"""Market analytics across all bookmakers: lines, line movement, margins and forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    get,
    lag,
    lit,
    max_by,
    median,
    min_by,
    percentile_approx,
    posexplode,
    sqrt,
    when,
    zeroifnull,
)

from coverline.functions.numbers import implied_probability, is_valid_price, nan_to_null
from coverline.operators.hot_keys import splittable_join
from coverline.plans.odds import EVENT_KEY, REQUEST_KEY
from coverline.settings import DEFAULTS, Settings

OFFER_KEY = (*REQUEST_KEY, "bookmaker_key", "market_key")
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def _filter_quotes_with_points(odds: DataFrame) -> DataFrame:
    has_point = nan_to_null(col("outcome_point")).isNotNull()
    return odds.where("bookmaker_key IS NOT NULL").where(has_point)


def _filter_payable_prices(odds: DataFrame) -> DataFrame:
    return odds.where(is_valid_price(col("outcome_price")))


def lines(odds: DataFrame) -> DataFrame:
    """Compute each bookmaker's mean home spread and mean total per event and lookback."""
    is_home_spread = "market_key = 'spreads' AND outcome_name = home_team"
    is_total = "market_key = 'totals' AND outcome_name = 'Over'"
    quotes = _filter_quotes_with_points(odds).where(
        f"({is_home_spread}) OR ({is_total})"
    )
    return quotes.groupBy(*OFFER_KEY).agg(avg("outcome_point").alias("line"))


def line_movement(odds: DataFrame) -> DataFrame:
    """Compute each line's net and total absolute movement from open to close."""
    series_key = (*EVENT_KEY, "bookmaker_key", "market_key")
    line_change = col("line") - lag("line").over(
        Window.partitionBy(*series_key).orderBy("days_back")
    )
    open_line = max_by("line", "days_back")
    close_line = min_by("line", "days_back")
    return (
        lines(odds)
        .withColumn("step", line_change)
        .groupBy(*series_key)
        .agg(
            F.max("days_back").alias("open_days_back"),
            F.min("days_back").alias("close_days_back"),
            open_line.alias("open_line"),
            close_line.alias("close_line"),
            (close_line - open_line).alias("net_move"),
            zeroifnull(F.sum(F.abs("step"))).alias("total_move"),
        )
    )


def consensus_lines(odds: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the median line across bookmakers and the main bookmaker's deviation from it."""
    main_line = F.max(
        when(col("bookmaker_key") == settings.main_bookmaker_key, col("line"))
    )
    return (
        lines(odds)
        .groupBy(*REQUEST_KEY, "market_key")
        .agg(
            count("*").alias("bookmakers"),
            F.min("line").alias("min_line"),
            median("line").alias("median_line"),
            F.max("line").alias("max_line"),
            (main_line - median("line")).alias("main_gap"),
        )
    )


def line_accuracy(games: DataFrame, odds: DataFrame) -> DataFrame:
    """Compute home spread error against final margins per season, bookmaker and lookback."""
    spreads = (
        _filter_quotes_with_points(odds)
        .where("market_key = 'spreads'")
        .groupBy(*REQUEST_KEY, "bookmaker_key", col("outcome_name").alias("team_name"))
        .agg(avg("outcome_point").alias("line"))
    )
    error = col("team_margin") + col("line")
    return (
        games.where("is_home = 1 AND team_margin IS NOT NULL")
        .join(spreads, [*EVENT_KEY, "team_name"])
        .groupBy("season", "bookmaker_key", "days_back")
        .agg(
            count("*").alias("games"),
            count_if(error > 0).alias("home_covers"),
            avg(error).alias("mean_error"),
            avg(F.abs(error)).alias("mean_abs_error"),
            sqrt(avg(error * error)).alias("rms_error"),
        )
    )


def bookmaker_margins(odds: DataFrame) -> DataFrame:
    """Summarize overround (summed implied probabilities; 1 is fair) per bookmaker and market."""
    return (
        _filter_payable_prices(odds)
        .where(
            "bookmaker_key IS NOT NULL AND market_key IS NOT NULL AND outcome_name IS NOT NULL"
        )
        .groupBy(*OFFER_KEY, "outcome_name")
        .agg(implied_probability(avg("outcome_price")).alias("chance"))
        .groupBy(*OFFER_KEY)
        .agg(F.sum("chance").alias("overround"), count("*").alias("outcomes"))
        .where("outcomes >= 2")
        .groupBy("sport", "bookmaker_key", "market_key")
        .agg(
            count("*").alias("offers"),
            avg("overround").alias("mean_overround"),
            F.min("overround").alias("min_overround"),
            F.max("overround").alias("max_overround"),
        )
    )


def price_quantiles(
    odds: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate price percentiles per bookmaker, market and lookback using mergeable sketches."""
    quantiles = [percent / 100 for percent in percentiles]
    group_keys = ("bookmaker_key", "market_key", "days_back")
    return (
        _filter_payable_prices(odds)
        .where("bookmaker_key IS NOT NULL AND market_key IS NOT NULL")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("quotes"),
            percentile_approx("outcome_price", quantiles, PERCENTILE_ACCURACY).alias(
                "prices"
            ),
        )
        .select("*", posexplode("prices").alias("position", "price"))
        .select(
            *group_keys,
            get(lit(list(percentiles)), "position").alias("pct"),
            "quotes",
            "price",
        )
    )


def _filter_moneyline_quotes(odds: DataFrame) -> DataFrame:
    return _filter_payable_prices(odds).where(
        "market_key = 'h2h' AND outcome_name IS NOT NULL"
    )


def market_forecasts(home_results: DataFrame, odds: DataFrame) -> DataFrame:
    """Compute the no-vig implied home win probability across all bookmakers."""
    implied_probs = (
        _filter_moneyline_quotes(odds)
        .groupBy(*EVENT_KEY, "outcome_name")
        .agg(avg(implied_probability(col("outcome_price"))))
    )
    return (
        home_results.where("team_win IS NOT NULL")
        .join(
            implied_probs.toDF(*EVENT_KEY, "team_name", "home_chance"),
            [*EVENT_KEY, "team_name"],
        )
        .join(
            implied_probs.toDF(*EVENT_KEY, "opponent", "away_chance"),
            [*EVENT_KEY, "opponent"],
        )
        .selectExpr(
            *EVENT_KEY,
            "season",
            "home_chance",
            "away_chance",
            "team_win AS trues",
            "round(try_divide(home_chance, home_chance + away_chance), 9) AS preds",
        )
    )


def priced_results(games: DataFrame, odds: DataFrame) -> DataFrame:
    """Join each moneyline quote to its team's counts of winning and non-winning graded rows."""
    results = (
        games.where("team_win IS NOT NULL")
        .groupBy(*EVENT_KEY, col("team_name").alias("outcome_name"))
        .agg(
            F.sum("team_win").alias("positives"),
            F.sum(1 - col("team_win")).alias("negatives"),
        )
    )
    prices = _filter_moneyline_quotes(odds).where("bookmaker_key IS NOT NULL")
    return splittable_join(prices, results, [*EVENT_KEY, "outcome_name"])
