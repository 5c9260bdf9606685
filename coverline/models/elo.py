"""Elo ratings: opponent-adjusted team strength computed from earlier results only."""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, signum, zeroifnull

from coverline.operators.hot_keys import MAX_ROWS_PER_TASK, dispatch_by_group_size
from coverline.runtime import LoopCheckpointer, materialize, temporary_folder

START_RATING = 1500.0
# A rating advantage of this many points makes a win ten times as likely as a loss.
ELO_SCALE = 400.0
# Maximum rating change per game.
K_FACTOR = 20.0

_SCHEMA = """
    sport string, event_id string, season int, event_start timestamp_ntz, home_code string,
    away_code string, home_rating double, away_rating double, home_expected double,
    rating_change double"""
_GAME_COLUMNS = ["sport", "event_id", "season", "event_start", "home_code", "away_code"]
_RATING_COLUMNS = ["home_rating", "away_rating", "home_expected", "rating_change"]


def elo_ratings(
    games: DataFrame, max_rows_per_task: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Compute pre-game ratings and the rating change for materialized ``head_to_head`` games.

    Games with the same start time all use the ratings from before that time. A sport that fits in
    one task is processed in pandas; larger ones run distributed, in steps of about a week.
    """
    results = games.withColumn("result", (signum("margin") + 1) / 2)

    def replay_in_pandas(df: DataFrame) -> DataFrame:
        return df.groupBy("sport").applyInPandas(_replay_sport, _SCHEMA)

    return dispatch_by_group_size(
        results, ["sport"], replay_in_pandas, _replay_in_steps, max_rows_per_task
    )


def _compute_elo_update(home_rating, away_rating, result):
    """Return the home team's expected score and rating change. Accepts scalars or Columns."""
    expected = 1 / (1 + 10 ** ((away_rating - home_rating) / ELO_SCALE))
    return expected, (result - expected) * K_FACTOR


def _replay_sport(games: pd.DataFrame) -> pd.DataFrame:
    games = games.sort_values(["event_start", "event_id"], ignore_index=True)
    starts = games["event_start"].astype("int64")
    ratings = defaultdict(lambda: START_RATING)
    records = []
    schedule = zip(starts, games["home_code"], games["away_code"], games["result"])
    for _, concurrent_games in groupby(schedule, key=itemgetter(0)):
        pregame = [
            (h, a, ratings[h], ratings[a], result)
            for _, h, a, result in concurrent_games
        ]
        for home, away, home_rating, away_rating, result in pregame:
            expected, change = _compute_elo_update(home_rating, away_rating, result)
            ratings[home] += change
            ratings[away] -= change
            records.append((home_rating, away_rating, expected, change))
    return games[_GAME_COLUMNS].join(pd.DataFrame(records, columns=_RATING_COLUMNS))


def _replay_in_steps(games: DataFrame) -> DataFrame:
    """Rate each step's games by joining to the current ratings, writing it before the next step."""
    spark = games.sparkSession
    steps = materialize(_steps(games))
    scheduled = materialize(
        games.join(steps, ["sport", "event_start"]), partition_by="step"
    )
    output_dir = temporary_folder(spark)
    checkpointer = LoopCheckpointer()
    ratings = games.selectExpr("sport", "home_code AS team", "0D AS gained").limit(0)
    for step in range(steps.select(F.max("step")).first()[0] + 1):
        step_games = scheduled.where(col("step") == step)
        for side in ("home", "away"):
            side_ratings = ratings.toDF("sport", f"{side}_code", f"{side}_gained")
            step_games = step_games.join(
                side_ratings, ["sport", f"{side}_code"], "left"
            )
        pregame = [
            zeroifnull(f"{side}_gained") + START_RATING for side in ("home", "away")
        ]
        rated = step_games.select(
            *_GAME_COLUMNS, *pregame, *_compute_elo_update(*pregame, col("result"))
        )
        rated.toDF(*_GAME_COLUMNS, *_RATING_COLUMNS).write.parquet(
            f"{output_dir}/{step}"
        )

        changes = spark.read.schema(_SCHEMA).parquet(f"{output_dir}/{step}")
        changes = changes.selectExpr(
            "sport", "stack(2, home_code, rating_change, away_code, -rating_change)"
        )
        changes_by_team = ratings.union(changes).groupBy("sport", "team")
        ratings = checkpointer.advance(
            changes_by_team.agg(F.sum("gained").alias("gained"))
        )
    return spark.read.schema(_SCHEMA).parquet(output_dir, recursiveFileLookup=True)


def _steps(games: DataFrame) -> DataFrame:
    """Group each sport's start times into steps of mutually independent games.

    Each sport's task receives only distinct start times, so its input size does not grow with the
    number of teams.
    """
    team_window = Window.partitionBy("sport", "team").orderBy("event_start")
    return (
        games.selectExpr(
            "sport", "event_start", "explode(array(home_code, away_code)) AS team"
        )
        .distinct()
        .withColumn("depends_on", lag("event_start").over(team_window))
        .groupBy("sport", "event_start")
        .agg(F.max("depends_on").alias("depends_on"))
        .groupBy("sport")
        .applyInPandas(
            _assign_steps, "sport string, event_start timestamp_ntz, step int"
        )
    )


def _assign_steps(starts: pd.DataFrame) -> pd.DataFrame:
    starts = starts.sort_values("event_start")
    step = 0
    step_start = starts["event_start"].iloc[0]
    steps = []
    for start, depends_on in zip(starts["event_start"], starts["depends_on"]):
        if depends_on >= step_start:
            step, step_start = step + 1, start
        steps.append(step)
    return starts[["sport", "event_start"]].assign(step=steps)
