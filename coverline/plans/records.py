"""Reports on graded games: records, cover rates, streaks, form and a flat-stake backtest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lead,
    lit,
    pmod,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
)

from coverline.functions.numbers import to_indicator, is_valid_price, parse_score
from coverline.functions.times import YEAR, time_bucket
from coverline.operators.latest import latest_per_key
from coverline.operators.sequences import with_adjacent_runs, with_run_numbers
from coverline.plans.games import TEAM_KEY, TEAM_ORDER, filter_regular_season
from coverline.settings import DEFAULTS, Settings

# Minimum absolute spread (one touchdown) for the big favourite and big underdog bands.
BIG_SPREAD = 7


def season_records(games: DataFrame) -> DataFrame:
    """Compute each team's win/loss, spread and over/under season records, ranked by cover rate.

    Ranking uses each season's distinct rates, so the window does not scale with the team count.
    """
    outcome_conditions = {
        "wins": "team_margin > 0",
        "losses": "team_margin < 0",
        "ties": "team_margin = 0",
        "covers": "team_margin_ats > 0",
        "misses": "team_margin_ats < 0",
        "pushes": "team_margin_ats = 0",
        "overs": "over_margin < 0",
        "unders": "over_margin > 0",
    }
    counts = [
        expr(f"count_if({cond}) AS {name}") for name, cond in outcome_conditions.items()
    ]
    records = (
        games.groupBy("sport", "season", "team")
        .agg(count("*").alias("games"), *counts)
        .withColumn("cover_rate", expr("try_divide(covers, covers + misses)"))
    )
    join_key = ["sport", "season", "cover_rate"]
    rank_window = Window.partitionBy("sport", "season").orderBy(desc("cover_rate"))
    rank = F.sum("count").over(rank_window) - col("count") + 1
    ranks = (
        records.groupBy(join_key)
        .count()
        .select(*join_key, rank.cast("int").alias("cover_rank"))
    )
    return records.join(ranks, join_key, "left").select(*records.columns, "cover_rank")


def cover_rate_breakdown(games: DataFrame) -> DataFrame:
    """Compute cover rates by season, venue and spread band, labelling subtotals ``all``."""
    spread = col("team_spread")
    dimensions = {
        "season_label": col("season").cast("string"),
        "venue": when(col("is_home") == 1, "home").otherwise("away"),
        "spread_band": when(spread <= -BIG_SPREAD, "big_favourite")
        .when(spread < 0, "favourite")
        .when(spread == 0, "even")
        .when(spread >= BIG_SPREAD, "big_underdog")
        .otherwise("underdog"),
    }
    # Pre-aggregate at the finest grain, because the cube expands each input row into eight.
    base_totals = (
        games.where("team_margin_ats IS NOT NULL")
        .withColumns(dimensions)
        .groupBy(*dimensions)
        .agg(
            count("*").alias("team_rows"),
            expr("count_if(team_margin_ats > 0) AS covers"),
            expr("count_if(team_margin_ats = 0) AS pushes"),
            F.sum("team_margin_ats_abs").alias("missed_by"),
        )
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("team_rows", "covers", "pushes", "missed_by")
    ]
    return (
        base_totals.cube(*dimensions)
        .agg(*sums)
        .selectExpr(
            *[f"coalesce({name}, 'all') AS {name}" for name in dimensions],
            "team_rows",
            "covers",
            "pushes",
            "covers / team_rows AS cover_rate",
            "missed_by / team_rows AS mean_miss",
        )
    )


def cover_streaks(games: DataFrame) -> DataFrame:
    """Return each team's cover and non-cover streaks, with the next game's spread-adjusted margin.

    A game without a line ends the current streak and is not counted in any streak.
    """
    year_bucket = time_bucket(col("event_start"), YEAR)
    graded_start = when(col("team_win_ats").isNotNull(), col("event_start"))
    streaks = (
        with_run_numbers(games, TEAM_KEY, TEAM_ORDER, year_bucket, "team_win_ats")
        .where("run_no > 0")
        .groupBy(*TEAM_KEY, "run_no")
        .agg(
            F.max("team_win_ats").alias("covered"),
            count("team_win_ats").alias("games"),
            F.min(graded_start).alias("first_start"),
            F.max(graded_start).alias("last_start"),
            F.max(when(col("starts_run"), col("team_margin_ats"))).alias(
                "first_margin"
            ),
            bool_or(col("team_win_ats").isNull()).alias("ends_without_line"),
        )
    )

    def build_lead_columns(window: WindowSpec) -> dict[str, Column]:
        ends_with_line = ~col("ends_without_line")
        return {
            "next_margin_ats": when(ends_with_line, lead("first_margin").over(window)),
            "ongoing": ends_with_line & lead("run_no").over(window).isNull(),
        }

    return with_adjacent_runs(streaks, TEAM_KEY, build_lead_columns).select(
        *TEAM_KEY,
        col("run_no").cast("int").alias("streak_no"),
        "covered",
        "games",
        "first_start",
        "last_start",
        "next_margin_ats",
        "ongoing",
    )


def decided_games(scores: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the regular-season rows where both scores are numeric."""
    parsed = [
        parse_score(col(name)).alias(name) for name in ("team_score", "opponent_score")
    ]
    return (
        filter_regular_season(scores, settings)
        .select(*TEAM_KEY, "kickoff_datetime", *parsed)
        .dropna()
    )


def best_report_win_flag() -> Column:
    """Return an aggregate that derives ``won`` from a game's highest-scoring report."""
    # Pack both scores into one bigint so that Spark can aggregate without sorting.
    packed = F.max(
        col("team_score").cast("bigint") * 2**32 + (col("opponent_score") + 2**31)
    )
    return to_indicator(
        shiftright(packed, 32) > pmod(packed, lit(2**32)) - 2**31
    ).alias("won")


def current_form(
    results: DataFrame,
    previous_form: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the form of each team in ``results(sport, team, kickoff_datetime, won, is_new)``.

    Form consists of the game count, the win rates over the latest games, and the ``recent`` array
    of those games. Games are never deleted, so ``previous_form`` is the only state needed for an
    incremental update.
    """
    games = results.selectExpr(
        *TEAM_KEY, "kickoff_datetime", "won", "bigint(is_new) AS games"
    )
    games = games.withColumn("is_fresh", lit(True))
    if previous_form is not None:
        previous_games = (
            previous_form.join(results.select(*TEAM_KEY).distinct(), list(TEAM_KEY))
            .select(*TEAM_KEY, "games", posexplode("recent").alias("age", "game"))
            .selectExpr(*TEAM_KEY, "game.*", "IF(age = 0, games, 0)", "false")
        )
        games = games.union(previous_games)
    recency_rank = row_number().over(
        Window.partitionBy(*TEAM_KEY).orderBy(desc("kickoff_datetime"))
    )
    latest_first = sort_array(
        collect_list(struct("kickoff_datetime", "won")), asc=False
    )
    recent_games = (
        latest_per_key(games, [*TEAM_KEY, "kickoff_datetime"], ["is_fresh"])
        .withColumn("age", recency_rank)
        .where(col("age") <= max(settings.form_windows))
        .groupBy(*TEAM_KEY)
        .agg(latest_first.alias("recent"))
    )

    def build_win_rate_sql(window_size: int) -> str:
        wins = " + ".join(f"get(recent, {i}).won" for i in range(window_size))
        return f"({wins}) / {window_size} AS team_win_window_{window_size}"

    totals = games.groupBy(*TEAM_KEY).agg(F.sum("games").alias("games"))
    return totals.join(recent_games, list(TEAM_KEY)).selectExpr(
        *TEAM_KEY,
        "games",
        "recent[0].kickoff_datetime AS last_kickoff",
        *map(build_win_rate_sql, settings.form_windows),
        "recent",
    )


def fade_home_backtest(matchups: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Backtest a one-unit bet on each away team whose recent cover rate beats the home team's.

    Bets are aggregated by day first, so the cumulative window has one row per sport and date.
    """
    form_col = f"team_win_ats_window_{max(settings.form_windows)}"
    price = col("opponent_spread_price")
    won = col("opponent_win_ats") == 1
    pushed = col("opponent_spread") == col("team_margin")
    cumulative_window = Window.partitionBy("sport").orderBy("game_day")
    peak_profit = greatest(F.max("running_profit").over(cumulative_window), lit(0.0))
    return (
        matchups.where(
            f"{form_col} < opponent_{form_col} AND opponent_win_ats IS NOT NULL"
        )
        .where(is_valid_price(price))
        .groupBy("sport", col("event_start").cast("date").alias("game_day"))
        .agg(
            count("*").alias("bets"),
            count_if(won).alias("wins"),
            count_if(pushed).alias("pushes"),
            F.sum(when(won, price - 1).when(pushed, 0.0).otherwise(-1.0)).alias(
                "profit"
            ),
        )
        .withColumn("running_profit", F.sum("profit").over(cumulative_window))
        .withColumn("drawdown", peak_profit - col("running_profit"))
        .withColumns(
            {
                name: F.round(name, 6)
                for name in ("profit", "running_profit", "drawdown")
            }
        )
    )
