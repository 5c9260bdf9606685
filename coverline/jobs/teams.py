"""Team reports: records, streaks and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverline.models import elo, power
from coverline.plans import games, records
from coverline.plans.history import History
from coverline.runtime import materialize
from coverline.settings import DEFAULTS, Settings
from coverline.sources.inputs import Inputs


def team_season_records(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each team's straight-up, against-the-spread and over/under records by season."""
    return records.season_records(
        History(Inputs(spark, input_dir), settings).team_games
    )


def cover_rate_breakdown(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute cover rates by season, venue and spread size, with all subtotals."""
    return records.cover_rate_breakdown(
        History(Inputs(spark, input_dir), settings).team_games
    )


def cover_streaks(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each team's cover and non-cover streaks, and the outcome that followed each."""
    history = History(Inputs(spark, input_dir), settings)
    return records.cover_streaks(materialize(history.team_games))


def elo_ratings(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute both teams' Elo ratings before each game, using only earlier results."""
    history = History(Inputs(spark, input_dir), settings)
    return elo.elo_ratings(materialize(games.head_to_head(history.team_games)))


def power_ratings(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each team's season power rating in points, adjusted for strength of schedule."""
    history = History(Inputs(spark, input_dir), settings)
    return power.power_ratings(games.head_to_head(history.team_games))
