"""Power ratings: per-season team strength in points, adjusted for strength of schedule.

The ratings are the ridge regression solution of ``margin = home rating - away rating``. For every
team this gives ``(games + 1) * rating - sum(opponents' ratings) = sum(margins)``, a sparse system
solved by the preconditioned conjugate gradient method. Each row is diagonally dominant by 1, so
the maximum absolute residual bounds the error of every rating.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from coverline.operators.hot_keys import MAX_ROWS_PER_TASK, dispatch_by_group_size
from coverline.runtime import LoopCheckpointer, materialize

MAX_ERROR = 1e-6
MAX_ITERATIONS = 2000

_SEASON_KEY = ["sport", "season"]
_TEAM_KEY = [*_SEASON_KEY, "team"]
_SCHEMA = "sport string, season int, team string, games bigint, mean_margin double, rating double"


def power_ratings(
    games: DataFrame, max_rows_per_task: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Compute a rating per sport, season and team from ``head_to_head`` games.

    A season whose pairings fit in one task is solved in pandas; larger ones use distributed joins.
    """
    both_sides = "stack(2, home_code, away_code, margin, away_code, home_code, -margin)"
    pairings = materialize(
        games.selectExpr(*_SEASON_KEY, f"{both_sides} AS (team, opponent, margin)")
        .groupBy(*_TEAM_KEY, "opponent")
        .agg(count("*").alias("games"), F.sum("margin").cast("double").alias("margins"))
    )

    def solve_in_pandas(df: DataFrame) -> DataFrame:
        return df.groupBy(_SEASON_KEY).applyInPandas(_solve_season, _SCHEMA)

    return dispatch_by_group_size(
        pairings, _SEASON_KEY, solve_in_pandas, _solve_by_joins, max_rows_per_task
    )


def _solve_season(pairings: pd.DataFrame) -> pd.DataFrame:
    team_idx, codes = pd.factorize(pairings["team"], sort=True)
    opponent_idx = codes.get_indexer(pairings["opponent"])
    pair_games = pairings["games"].to_numpy()
    games = np.bincount(team_idx, pair_games)
    margins = np.bincount(team_idx, pairings["margins"])

    ratings = np.zeros(len(codes))
    residual = margins
    direction = 0.0
    prev_norm_sq = np.inf
    for _ in range(MAX_ITERATIONS):
        if np.abs(residual).max() <= MAX_ERROR:
            columns = {
                "games": games.astype(int),
                "mean_margin": margins / games,
                "rating": ratings,
            }
            return pd.DataFrame(
                {**pairings[_SEASON_KEY].iloc[0], "team": codes, **columns}
            )
        norm_sq = residual @ (residual / (games + 1))
        direction = residual / (games + 1) + direction * (norm_sq / prev_norm_sq)
        matvec = (games + 1) * direction - np.bincount(
            team_idx, pair_games * direction[opponent_idx]
        )
        step_size = norm_sq / (direction @ matvec)
        ratings = ratings + step_size * direction
        residual = residual - step_size * matvec
        prev_norm_sq = norm_sq
    raise RuntimeError(f"Power ratings did not converge in {MAX_ITERATIONS} iterations")


def _solve_by_joins(pairings: DataFrame) -> DataFrame:
    """Run the conjugate gradient iteration on a DataFrame with one row per team.

    Seasons are independent, so they are solved together as one block-diagonal system.
    """
    checkpointer = LoopCheckpointer()
    teams = checkpointer.advance(
        pairings.groupBy(_TEAM_KEY)
        .agg(F.sum("games").alias("games"), F.sum("margins").alias("residual"))
        .selectExpr(
            "*", "residual / games AS mean_margin", "0D AS rating", "0D AS direction"
        )
    )
    residual = col("residual")
    direction = col("direction")
    diagonal = col("games") + 1
    prev_norm_sq = float("inf")
    for _ in range(MAX_ITERATIONS):
        error, norm_sq = teams.select(
            F.max(F.abs(residual)), F.sum(residual**2 / diagonal)
        ).first()
        if error <= MAX_ERROR:
            return teams.select(*_TEAM_KEY, "games", "mean_margin", "rating")
        scaled_direction = direction * (norm_sq / prev_norm_sq)
        teams = teams.withColumn("direction", residual / diagonal + scaled_direction)
        opponent_directions = teams.selectExpr(
            *_SEASON_KEY, "team AS opponent", "direction"
        )
        opponent_sums = (
            pairings.join(opponent_directions, [*_SEASON_KEY, "opponent"])
            .groupBy(_TEAM_KEY)
            .agg(F.sum(col("games") * direction).alias("pull"))
        )
        matvec = diagonal * direction - col("pull")
        teams = checkpointer.advance(
            teams.join(opponent_sums, _TEAM_KEY)
            .withColumn("effect", matvec)
            .drop("pull")
        )
        step_size = norm_sq / teams.select(F.sum(direction * col("effect"))).first()[0]
        teams = teams.withColumns(
            {
                "rating": col("rating") + direction * step_size,
                "residual": residual - col("effect") * step_size,
            }
        )
        prev_norm_sq = norm_sq
    raise RuntimeError(f"Power ratings did not converge in {MAX_ITERATIONS} iterations")
