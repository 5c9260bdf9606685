"""Match games from the results site to events from the odds feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, desc, explode, rank

from coverline.functions.times import format_iso
from coverline.plans.catalog import team_names
from coverline.plans.odds import EVENT_KEY
from coverline.plans.scores import filter_since_odds_start
from coverline.settings import DEFAULTS, Settings

LOOKUP_COLUMNS = (
    *EVENT_KEY,
    "event_start",
    "query_date",
    "team",
    "team_name",
    "season",
)
TEAM_GAME_KEY = ("sport", "season", "team", "kickoff_datetime")
MATCH_KEY = ("sport", "query_date", "team_name")


def explode_event_teams(events: DataFrame) -> DataFrame:
    """Explode each event into one row per non-null team, as ``team_name``."""
    event_teams = events.withColumn(
        "team_name", explode(array("home_team", "away_team"))
    )
    return event_teams.where("team_name IS NOT NULL").withColumnRenamed(
        "id", "event_id"
    )


def games_by_team_name(
    scores: DataFrame, team_aliases: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per distinct team game and team alias, with the kickoff as an ISO string."""
    games = filter_since_odds_start(scores, settings).select(*TEAM_GAME_KEY).distinct()
    return games.join(team_aliases, ["sport", "team"]).select(
        "sport",
        "season",
        "team",
        "team_name",
        col("kickoff_datetime").alias("event_start"),
        format_iso(col("kickoff_datetime")).alias("query_date"),
    )


def events_by_team_name(events: DataFrame) -> DataFrame:
    """Return event IDs keyed by sport, query date and team name."""
    return explode_event_teams(events).select(*MATCH_KEY, "event_id")


def match_games_to_events(games: DataFrame, events: DataFrame) -> DataFrame:
    """Equi-join the outputs of ``games_by_team_name`` and ``events_by_team_name``."""
    return games.join(events, list(MATCH_KEY)).select(*LOOKUP_COLUMNS)


def events_lookup(
    scores: DataFrame,
    crosswalk: DataFrame,
    events: DataFrame,
    overrides: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Map each team's game to its feed event. Overrides are appended and never replace a match."""
    matched = match_games_to_events(
        games_by_team_name(scores, team_names(crosswalk), settings),
        events_by_team_name(events),
    )
    # Each downstream join would push down null filters for its own join keys. Applying them all
    # here keeps the subplans identical, so Spark computes the lookup only once.
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in LOOKUP_COLUMNS)
    return (
        matched.union(overrides.select(*LOOKUP_COLUMNS))
        .where(not_null_filter)
        .distinct()
    )


def matched_scores(scores: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join score rows to the lookup to add the feed's ``event_id`` and ``team_name``."""
    games = lookup.withColumnRenamed("event_start", "kickoff_datetime")
    return scores.join(
        games.select(*TEAM_GAME_KEY, "event_id", "team_name"), list(TEAM_GAME_KEY)
    )


def event_scores(
    scores: DataFrame, lookup: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each event's result from its home team's row, leaving the scores as strings.

    A neutral-site final has no home team, so the team whose code sorts last is treated as home.
    """
    reports = matched_scores(scores, lookup)
    event_window = Window.partitionBy(*EVENT_KEY).orderBy(desc("team"))
    neutral_finals = (
        reports.where(col("week_no").isin(*settings.neutral_final_weeks))
        .withColumn("place", rank().over(event_window))
        .where("place = 1")
        .drop("place")
    )
    return (
        reports.where("is_home_team")
        .union(neutral_finals)
        .select(
            *EVENT_KEY,
            "team",
            "season",
            "kickoff_datetime",
            col("team_name").alias("home_team"),
            col("opponent").alias("away_team"),
            col("team_score").alias("home_score"),
            col("opponent_score").alias("away_score"),
            "overtime",
            "week_no",
        )
        .distinct()
    )
