"""Jobs that build the silver tables, reconciling the results site with the odds feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverline.plans import box_scores, catalog, wide_odds
from coverline.plans.history import History
from coverline.settings import DEFAULTS, Settings
from coverline.sources.inputs import Inputs
from coverline.sources.store import Store


def load_team_lookup(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store the team crosswalk, flagging the entries that make matching ambiguous."""
    teams = catalog.teams(Inputs(spark, input_dir).read("team_crosswalk"))
    return Store(spark, store_dir).save("silver_teams", teams)


def silver_events_lookup(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store each team game's event, matched on kickoff and any team alias or by manual override."""
    history = History(Inputs(spark, input_dir), settings)
    return Store(spark, store_dir).save("silver_events_lookup", history.lookup)


def silver_event_scores(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store the result of each matched event from the home team's perspective."""
    history = History(Inputs(spark, input_dir), settings)
    return Store(spark, store_dir).save("silver_event_scores", history.event_scores)


def silver_box_scores(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store downs, yards, turnovers and expected points per team and event as numeric columns.

    Conflicting records for the same team and event are quarantined.
    """
    history = History(Inputs(spark, input_dir), settings)
    team_stats = box_scores.box_scores(history["team_scores"], history.lookup)
    return Store(spark, store_dir).save("silver_box_scores", team_stats)


def silver_event_odds(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store the main bookmaker's spreads, moneyline prices and totals as one row per event."""
    history = History(Inputs(spark, input_dir), settings)
    return Store(spark, store_dir).save("silver_event_odds", history.event_odds)


def closing_lines(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each event's closing spread and total, falling back to the previous day's lines."""
    return wide_odds.closing_lines(
        History(Inputs(spark, input_dir), settings).event_odds, settings
    )
