"""Data quality checks that diagnose mismatches between the two sources and suggest fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lag,
    lower,
    max_by,
    min_by,
    struct,
    when,
)

from coverline.functions.numbers import parse_score
from coverline.functions.times import days, exact_seconds, format_iso, whole_seconds
from coverline.operators.components import connected_components
from coverline.operators.hot_keys import splittable_join, with_key_summary
from coverline.operators.similarity import edit_distance_join
from coverline.operators.temporal import band_join
from coverline.plans.catalog import team_names
from coverline.plans.matching import TEAM_GAME_KEY, explode_event_teams, matched_scores
from coverline.plans.odds import EVENT_KEY
from coverline.plans.scores import filter_since_odds_start
from coverline.runtime import materialize
from coverline.settings import DEFAULTS, Settings

KEY_PROBLEMS = {
    "not_in_lookup": "lookup_rows = 0",
    "not_two_teams": "lookup_teams NOT IN (0, 2)",
    "team_repeated": "lookup_rows > lookup_teams",
    "no_result": "score_rows = 0",
    "several_results": "score_rows > 1",
    "no_odds": "odds_rows = 0",
}


def unmatched_games(
    scores: DataFrame,
    crosswalk: DataFrame,
    events: DataFrame,
    lookup: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return team games with no matching event, each with the first matching step that failed."""
    matched = lookup.withColumnRenamed("event_start", "kickoff_datetime")
    known_teams = crosswalk.selectExpr(
        "sport", "sports_ref_name AS team", "true AS is_known"
    )
    query_dates = events.selectExpr("sport", "query_date", "true AS has_events")
    reason = (
        when(col("is_known").isNull(), "unknown_team")
        .when(col("has_events").isNull(), "no_event")
        .otherwise("no_name_match")
    )
    games = filter_since_odds_start(scores, settings).select(*TEAM_GAME_KEY).distinct()
    unmatched = (
        games.join(matched, list(TEAM_GAME_KEY), "left_anti")
        .join(known_teams.distinct(), ["sport", "team"], "left")
        .withColumn("query_date", format_iso(col("kickoff_datetime")))
    )
    with_flags = splittable_join(
        unmatched, query_dates.distinct(), ["sport", "query_date"], "left"
    )
    return with_flags.select(*TEAM_GAME_KEY, reason.alias("reason"))


def override_candidates(
    unmatched: DataFrame,
    crosswalk: DataFrame,
    events: DataFrame,
    within_hours: int = 72,
) -> DataFrame:
    """Suggest an override row for each unmatched game, using the team's nearest event in time."""
    games = unmatched.join(team_names(crosswalk), ["sport", "team"])
    event_teams = explode_event_teams(events).select(
        *EVENT_KEY, "team_name", "commence_time", "query_date"
    )
    time_columns = ("kickoff_datetime", "commence_time")
    candidates = band_join(
        games,
        event_teams.distinct(),
        ["sport", "team_name"],
        *time_columns,
        within_hours * 60,
    )
    kickoff = col("kickoff_datetime")
    gap_seconds = F.abs(exact_seconds(kickoff, col("commence_time")))
    nearest = F.min(
        struct(gap_seconds, "commence_time", "event_id", "query_date", "team_name")
    )
    return (
        candidates.groupBy(*TEAM_GAME_KEY)
        .agg(nearest.alias("nearest"), count_distinct("event_id").alias("candidates"))
        .select(
            "sport",
            "season",
            "team",
            kickoff.alias("event_start"),
            "nearest.event_id",
            "nearest.query_date",
            "nearest.team_name",
            whole_seconds(kickoff, col("nearest.commence_time")).alias("seconds_off"),
            "candidates",
        )
    )


def crosswalk_gaps(
    events: DataFrame, crosswalk: DataFrame, max_distance: int = 3
) -> DataFrame:
    """Return feed team names missing from the crosswalk, with the closest fuzzy match, if any."""
    known_names = team_names(crosswalk)
    unmapped_names = materialize(
        explode_event_teams(events)
        .groupBy("sport", "team_name")
        .agg(count_distinct("event_id").alias("events"))
        .join(known_names, ["sport", "team_name"], "left_anti")
        .selectExpr(
            "sport", "team_name AS feed_name", "events", "lower(team_name) AS probe"
        )
    )
    normalized_names = known_names.withColumn("name", lower("team_name"))
    closest_matches = (
        edit_distance_join(unmapped_names, normalized_names, ["sport"], max_distance)
        .join(normalized_names, ["sport", "name"])
        .groupBy("sport", "probe")
        .agg(F.min(struct("distance", "team_name", "team")).alias("closest"))
    )
    return unmapped_names.join(closest_matches, ["sport", "probe"], "left").selectExpr(
        "sport",
        "feed_name",
        "events",
        "closest.team_name AS suggested_name",
        "closest.team AS suggested_team",
        "closest.distance",
    )


def check_score_consistency(scores: DataFrame, lookup: DataFrame) -> DataFrame:
    """Check that each event's two teams report the same result and exactly one is the home team."""
    reports = matched_scores(scores, lookup).select(
        *EVENT_KEY,
        "team",
        "is_home_team",
        parse_score(col("team_score")).alias("scored"),
        parse_score(col("opponent_score")).alias("allowed"),
    )
    scores_match = (min_by("scored", "team") == max_by("allowed", "team")) & (
        max_by("scored", "team") == min_by("allowed", "team")
    )
    status = (
        when(count_distinct("team") == 1, "one_sided")
        .when(count("*") > 2, "conflicting")
        .when(bool_or(col("scored").isNull() | col("allowed").isNull()), "no_score")
        .when(~scores_match, "mismatch")
        .when(count_if("is_home_team") != 1, "no_single_home")
        .otherwise("ok")
    )
    return (
        reports.distinct()
        .groupBy(*EVENT_KEY)
        .agg(
            count_distinct("team").alias("teams"),
            count("*").alias("reports"),
            status.alias("status"),
        )
    )


def audit_keys(
    lookup: DataFrame, results: DataFrame, wide_odds: DataFrame
) -> DataFrame:
    """Return a row per event and failed cardinality check (two teams, one result, one odds row)."""
    source_keys = (
        lookup.selectExpr(*EVENT_KEY, "'lookup' AS source", "team")
        .union(results.selectExpr(*EVENT_KEY, "'scores'", "NULL"))
        .union(wide_odds.selectExpr(*EVENT_KEY, "'odds'", "NULL"))
    )
    source = col("source")
    counts = source_keys.groupBy(*EVENT_KEY).agg(
        count_if(source == "lookup").alias("lookup_rows"),
        count_distinct("team").alias("lookup_teams"),
        count_if(source == "scores").alias("score_rows"),
        count_if(source == "odds").alias("odds_rows"),
    )
    problems = array(
        *[when(expr(condition), name) for name, condition in KEY_PROBLEMS.items()]
    )
    audited = counts.select(
        *EVENT_KEY, explode(problems).alias("problem"), *counts.columns[2:]
    )
    return audited.where("problem IS NOT NULL")


def group_duplicate_events(events: DataFrame) -> DataFrame:
    """Group event IDs into connected components, linking events sharing a team within 24 hours."""
    components = connected_components(_build_same_game_edges(events), ["sport"])
    members = with_key_summary(
        components,
        ["sport", "component"],
        "node",
        group_id=F.min("node"),
        group_size=count("*"),
    )
    return (
        events.selectExpr("sport", "id AS node")
        .distinct()
        .join(members, ["sport", "node"], "left")
        .selectExpr(
            "sport",
            "node AS event_id",
            "coalesce(group_id, node) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def _build_same_game_edges(events: DataFrame) -> DataFrame:
    """Build a sparse edge list with the same connected components as an all-pairs comparison.

    Each row produces at most two edges per team. A team's events on one date are all within 24
    hours, so each links to that date's minimum event ID. An event also links to the previous date's
    minimum ID if that date's last event started at most 24 hours earlier.
    """
    team_day_key = ["sport", "team_name", "day"]
    event_teams = explode_event_teams(events).withColumn(
        "day", col("commence_time").cast("date")
    )
    team_window = Window.partitionBy("sport", "team_name").orderBy("day")
    daily_summary = (
        event_teams.groupBy(team_day_key)
        .agg(
            F.min("event_id").alias("least_id"),
            F.max("commence_time").alias("last_start"),
        )
        .withColumn("before", lag(struct("least_id", "last_start")).over(team_window))
    )
    within_day_of_previous = col("commence_time") <= col("before.last_start") + days(1)
    neighbours = array("least_id", when(within_day_of_previous, col("before.least_id")))
    return (
        splittable_join(event_teams, daily_summary, team_day_key)
        .select(
            "sport",
            col("event_id").alias("node"),
            explode(neighbours).alias("neighbour"),
        )
        .where("node != neighbour")
    )
