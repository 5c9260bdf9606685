"""The main dataset: each team's games with moneyline, spread and over/under outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, row_number, when

from coverline.functions.numbers import parse_score
from coverline.plans.odds import EVENT_KEY
from coverline.plans.wide_odds import closing_lines
from coverline.settings import DEFAULTS, Settings

TEAM_KEY = ("sport", "team")
GAME_ORDER = ("event_start", "event_id", "team_name")

TEAM_GAME_COLUMNS = (
    *EVENT_KEY,
    "team",
    "season",
    "team_name",
    "opponent",
    "is_home",
    "week_no",
    "event_start",
    "overtime",
    "team_score",
    "opponent_score",
    "team_win",
    "team_margin",
    "team_margin_abs",
    "team_win_ats",
    "team_margin_ats",
    "team_margin_ats_abs",
    "opponent_win_ats",
    "total_score",
    "over_win",
    "team_spread",
    "team_spread_abs",
    "team_spread_price",
    "team_spread_prob",
    "opponent_spread",
    "opponent_spread_price",
    "over_points",
    "over_price",
    "under_points",
    "under_price",
    "over_margin",
    "over_margin_abs",
)

# Dirty source data can give a team several rows per game, so every column is a tie-breaker.
TOTAL_ORDER = (
    *GAME_ORDER,
    *(c for c in TEAM_GAME_COLUMNS if c not in ("sport", *GAME_ORDER)),
)
TEAM_ORDER = tuple(name for name in TOTAL_ORDER if name not in TEAM_KEY)


def team_games(
    lookup: DataFrame,
    results: DataFrame,
    wide_odds: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one graded row per team and played regular-season game with an odds request."""
    games = _filter_played_games(results, settings).join(
        closing_lines(wide_odds, settings), list(EVENT_KEY)
    )
    return grade_games(to_team_perspective(lookup.join(games, list(EVENT_KEY)))).select(
        *TEAM_GAME_COLUMNS
    )


def home_results(
    lookup: DataFrame, results: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the teams and ``team_win`` for home rows of ``team_games``, without joining odds."""
    games = lookup.join(_filter_played_games(results, settings), list(EVENT_KEY))
    return games.where("team_name = home_team").selectExpr(
        *EVENT_KEY,
        "season",
        "team_name",
        "away_team AS opponent",
        "int(try_subtract(home_score, away_score) > 0) AS team_win",
    )


def _filter_played_games(results: DataFrame, settings: Settings) -> DataFrame:
    return (
        filter_regular_season(results, settings)
        .where("home_score != 'Canceled'")
        .select(
            *EVENT_KEY,
            "home_team",
            "away_team",
            "week_no",
            "overtime",
            parse_score(col("home_score")).alias("home_score"),
            parse_score(col("away_score")).alias("away_score"),
        )
    )


def filter_regular_season(games: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter out playoff games and games with a null week."""
    week = col("week_no")
    return games.where(week.isNotNull() & ~week.isin(*settings.playoff_weeks))


def to_team_perspective(games: DataFrame) -> DataFrame:
    """Derive team and opponent columns from the home and away columns."""
    side_exprs = []
    for suffix in ("score", "spread", "spread_price"):
        side_exprs.append(
            f"IF(is_home = 1, home_{suffix}, away_{suffix}) AS team_{suffix}"
        )
        side_exprs.append(
            f"IF(is_home = 1, away_{suffix}, home_{suffix}) AS opponent_{suffix}"
        )
    return games.selectExpr(
        "*", "IF(team_name = home_team, 1, 0) AS is_home"
    ).selectExpr("*", "IF(is_home = 1, away_team, home_team) AS opponent", *side_exprs)


def grade_games(games: DataFrame) -> DataFrame:
    """Add margins and 0/1 outcomes. A push is 0 for both sides, and a missing line gives null.

    ``over_margin`` is negative when the over wins, and ``team_spread_prob`` is the complement of
    the price's implied probability.
    """
    with_margins = games.selectExpr(
        "*",
        "try_subtract(team_score, opponent_score) AS team_margin",
        "try_add(team_score, opponent_score) AS total_score",
    ).selectExpr(
        "*",
        "team_margin + team_spread AS team_margin_ats",
        "over_points - total_score AS over_margin",
    )
    signed_columns = ("team_margin", "team_margin_ats", "team_spread", "over_margin")
    return with_margins.selectExpr(
        "*",
        "int(team_margin > 0) AS team_win",
        "int(team_margin_ats > 0) AS team_win_ats",
        "int(opponent_spread > team_margin) AS opponent_win_ats",
        "int(over_margin < 0) AS over_win",
        "1 - try_divide(1, team_spread_price) AS team_spread_prob",
        *[f"abs({name}) AS {name}_abs" for name in signed_columns],
    )


def limit_games_per_sport(games: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows per sport. Tasks apply a local limit before the shuffle."""
    row_no = row_number().over(Window.partitionBy("sport").orderBy(*TOTAL_ORDER))
    ranked = games.select("sport", row_no.alias("row_no"), *TEAM_GAME_COLUMNS[1:])
    return ranked.where(col("row_no") <= limit)


def head_to_head(games: DataFrame) -> DataFrame:
    """Return scored games with exactly one home row and one away row, from different teams."""
    is_home = col("is_home") == 1
    home_columns = {
        "season": "season",
        "event_start": "event_start",
        "margin": "team_margin",
    }
    return (
        games.groupBy(*EVENT_KEY)
        .agg(
            ((count("*") == 2) & (count_if(is_home) == 1)).alias("is_clear"),
            F.max(when(is_home, col("team"))).alias("home_code"),
            F.max(when(~is_home, col("team"))).alias("away_code"),
            *[
                F.max(when(is_home, col(c))).alias(name)
                for name, c in home_columns.items()
            ],
        )
        .where("is_clear AND home_code != away_code AND margin IS NOT NULL")
        .drop("is_clear")
    )
