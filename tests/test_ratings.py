"""Test single-task and distributed team ratings against reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from operator import itemgetter

import numpy as np
import pytest

from coverline.jobs import sql, teams
from coverline.models import elo, power
from coverline.runtime import materialize, create_small_dataframe
from tests.support import assert_same_rows, parse_datetime, collect_sorted_rows, run_sql

SCHEMA = """
    sport string, event_id string, season int, event_start timestamp_ntz, home_code string,
    away_code string, margin int"""


def make_random_games():
    """Generate games where teams play twice at the same time and both sports share team codes."""
    rng = random.Random(8)
    games = []
    for sport, count in (("big", 24), ("small", 5)):
        for game_index in range(count):
            week = rng.randrange(5)
            start = parse_datetime("2023-09-03 17:00") + timedelta(
                weeks=week, hours=rng.choice([0, 0, 3])
            )
            matchup = rng.sample("abcde", 2)
            margin = rng.randint(-3, 9)
            games.append(
                (sport, f"e{game_index}", 2023 + week // 4, start, *matchup, margin)
            )
    return games


def expected_elo(games):
    rated_games = []
    for sport, event_id, season, start, home, away, margin in sorted(
        games, key=itemgetter(3)
    ):
        team_deltas = Counter()
        for prior_game in rated_games:
            if prior_game[0] == sport and prior_game[3] < start:
                team_deltas.update(
                    {prior_game[4]: prior_game[-1], prior_game[5]: -prior_game[-1]}
                )
        expected_score = 1 / (1 + 10 ** ((team_deltas[away] - team_deltas[home]) / 400))
        delta = 20 * ((margin > 0) + (margin == 0) / 2 - expected_score)
        pregame_ratings = (1500.0 + team_deltas[home], 1500.0 + team_deltas[away])
        rated_games.append(
            (
                sport,
                event_id,
                season,
                start,
                home,
                away,
                *pregame_ratings,
                expected_score,
                delta,
            )
        )
    return rated_games


def expected_power(games):
    ratings = []
    for sport_season in {(game[0], game[2]) for game in games}:
        season_games = [
            game[4:] for game in games if (game[0], game[2]) == sport_season
        ]
        codes = sorted({code for game in season_games for code in game[:2]})
        design_matrix = np.array(
            [
                [(c == home) - (c == away) for c in codes]
                for home, away, _ in season_games
            ]
        )
        total_margins = design_matrix.T @ [margin for *_, margin in season_games]
        team_ratings = np.linalg.solve(
            design_matrix.T @ design_matrix + np.eye(len(codes)), total_margins
        )
        counts = np.abs(design_matrix).sum(axis=0)
        rows = zip(
            codes, counts.tolist(), total_margins / counts, team_ratings, strict=True
        )
        ratings += [(*sport_season, *row) for row in rows]
    return ratings


@pytest.mark.parametrize("max_rows_per_task", [1000, 10])
def test_elo_ratings_match_reference(spark, max_rows_per_task):
    games_df = materialize(create_small_dataframe(spark, make_random_games(), SCHEMA))
    ratings_df = elo.elo_ratings(games_df, max_rows_per_task)
    assert_same_rows(collect_sorted_rows(ratings_df), expected_elo(make_random_games()))


@pytest.mark.parametrize("max_rows_per_task", [1000, 12])
def test_power_ratings_match_reference(spark, max_rows_per_task):
    ratings_df = power.power_ratings(
        create_small_dataframe(spark, make_random_games(), SCHEMA), max_rows_per_task
    )
    assert_same_rows(
        collect_sorted_rows(ratings_df),
        expected_power(make_random_games()),
        within=power.MAX_ERROR,
    )


def test_rating_jobs_include_all_valid_sample_games(spark, data_root):
    sample_dir = str(data_root / "sf0.01")
    _, games = run_sql(
        sample_dir,
        f"""WITH pairs AS (
            FROM ({sql.build_statement("team_games")})
            QUALIFY count(*) OVER (PARTITION BY sport, event_id) = 2)
        SELECT sport, event_id, h.season, h.event_start, h.team, a.team, h.team_margin
        FROM pairs h JOIN pairs a USING (sport, event_id)
        WHERE h.is_home > a.is_home AND h.team <> a.team AND h.team_margin IS NOT NULL""",
    )
    assert_same_rows(
        collect_sorted_rows(teams.elo_ratings(spark, sample_dir)), expected_elo(games)
    )
    assert_same_rows(
        collect_sorted_rows(teams.power_ratings(spark, sample_dir)),
        expected_power(games),
        1e-6,
    )
