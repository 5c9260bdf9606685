"""Streaming versions of the bronze and silver tables, built from the same plans as the batch jobs.

Rows can arrive days late and must still be processed, so these queries use no watermark. State
grows with the number of keys, which is why the RocksDB state store is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from coverline.functions.times import parse_iso
from coverline.plans import catalog, events, matching, odds, records, wide_odds
from coverline.plans.games import TEAM_KEY
from coverline.plans.scores import filter_since_odds_start
from coverline.runtime import materialize
from coverline.settings import DEFAULTS, Settings
from coverline.sources.store import Store
from coverline.sources.tables import Delivery
from coverline.streaming.increments import (
    DayRanges,
    deduplicate_stream,
    aggregate_with_new_flag,
)
from coverline.streaming.sink import LiveTable, append_batch, create_upsert_sink


def bronze_odds(
    responses: DataFrame, store: Store, settings: Settings = DEFAULTS
) -> LiveTable:
    """Append the quotes from each response and quarantine bodies that cannot be parsed."""
    name = "live_bronze_odds"

    def write_batch(batch: DataFrame, delivery: Delivery) -> None:
        accepted, rejected = store.stage_apart(
            name, odds.quotes(odds.parse_odds_responses(batch, settings))
        )
        store.quarantine(name).append(rejected, delivery)
        store.table(name).append(accepted, delivery)

    return LiveTable(responses, store.table(name), write_batch)


def current_events(responses: DataFrame, store: Store) -> LiveTable:
    """Maintain each event's latest listing, first listing time and listing count."""
    latest_df = events.current_listings(
        events.parse_listings(responses),
        first_listed=F.min("input_date"),
        listings=count("*"),
    ).select(
        *events.FEED_EVENT_KEY,
        "commence_time",
        "home_team",
        "away_team",
        "input_date",
        "response_id",
        "first_listed",
        "listings",
    )
    return create_upsert_sink(
        latest_df, store.table("live_events"), events.FEED_EVENT_KEY
    )


def event_odds(
    quotes: DataFrame, store: Store, settings: Settings = DEFAULTS
) -> LiveTable:
    """Maintain a wide odds row per event. State holds sums and counts to weight quotes equally."""
    wide_df = wide_odds.event_odds(quotes, settings)
    return create_upsert_sink(wide_df, store.table("live_event_odds"), odds.EVENT_KEY)


def events_lookup(
    scores: DataFrame,
    feed_events: DataFrame,
    crosswalk: DataFrame,
    overrides: DataFrame,
    store: Store,
    settings: Settings = DEFAULTS,
) -> LiveTable:
    """Match a stream of game results to a stream of events, regardless of arrival order.

    Distinct rows from both streams are stored on arrival. Each micro-batch is joined to the stored
    rows for the same days, so each match is found once. This is a batch join, which lets Spark
    split skewed keys. Missing overrides are appended at startup; matches equal to one are skipped.
    """
    table = store.table("live_events_lookup")
    join_state = store.table("live_match_sides", ["day"])
    columns = list(matching.LOOKUP_COLUMNS)
    overrides = overrides.select(columns).distinct()
    names = materialize(catalog.team_names(crosswalk))
    # Key the delivery by checksum, so a restart reads the table only if the overrides changed.
    checksum = overrides.select(bit_xor(xxhash64(*columns))).first()[0]
    missing_overrides = (
        overrides.subtract(table.read()) if table.exists() else overrides
    )
    table.append(missing_overrides, Delivery(f"overrides {checksum}"))

    def find_matches(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        games_df = left_df.where("event_id IS NULL").withColumnRenamed(
            "time", "kickoff_datetime"
        )
        events_df = right_df.where("event_id IS NOT NULL").select(
            *matching.MATCH_KEY, "event_id"
        )
        return matching.match_games_to_events(
            matching.games_by_team_name(games_df, names, settings), events_df
        )

    def write_batch(batch: DataFrame, delivery: Delivery) -> None:
        new_df = append_batch(batch, join_state, "time", delivery)
        state_df = join_state.read().where(DayRanges.of(new_df, col("day")).meets())
        previous_df = state_df.where(col("batch_no") < delivery.number)
        matches_df = find_matches(new_df, state_df).union(
            find_matches(previous_df, new_df)
        )
        table.append(matches_df.join(overrides, columns, "left_anti"), delivery)

    games = filter_since_odds_start(scores, settings).select(*matching.TEAM_GAME_KEY)
    event_stream = matching.events_by_team_name(feed_events).withColumn(
        "time", parse_iso(col("query_date"))
    )
    game_stream = games.withColumnRenamed("kickoff_datetime", "time")
    combined_stream = game_stream.unionByName(event_stream, allowMissingColumns=True)
    return LiveTable(deduplicate_stream(combined_stream), table, write_batch, "update")


def team_form(
    scores: DataFrame, store: Store, settings: Settings = DEFAULTS
) -> LiveTable:
    """Maintain each team's current winning form, updating only the teams in each micro-batch.

    State holds the best report for every game, and the table holds each team's ``recent`` games,
    so late or corrected results are applied without rereading history.
    """
    table = store.table("live_team_form")
    games = records.decided_games(scores, settings)
    results = aggregate_with_new_flag(
        games, [*TEAM_KEY, "kickoff_datetime"], records.best_report_win_flag()
    )

    def write_batch(batch: DataFrame, delivery: Delivery) -> None:
        existing_df = table.read() if table.exists() else None
        table.upsert(
            records.current_form(batch, existing_df, settings), TEAM_KEY, delivery
        )

    return LiveTable(results, table, write_batch, "update", ["recent"])
