"""Streaming jobs. Each processes the data landed since its last run and returns its live table.

Given the same ``store_dir``, a job resumes from its checkpoint. To run one continuously, start the
``writer()`` of its ``LiveTable`` with a trigger of your choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverline.settings import DEFAULTS, Settings
from coverline.sources.inputs import Inputs
from coverline.sources.store import Store
from coverline.streaming import ingest, monitors
from coverline.streaming.source import read_stream


def stream_odds_ingest(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Flatten incoming odds responses exactly once, quarantining malformed ones."""
    store = Store(spark, store_dir)
    responses = read_stream(Inputs(spark, input_dir), "odds_responses", store)
    return ingest.bronze_odds(responses, store, settings).catch_up()


def stream_event_upsert(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the latest listing for each event, handling late-arriving listings."""
    store = Store(spark, store_dir)
    responses = read_stream(Inputs(spark, input_dir), "event_responses", store)
    return ingest.current_events(responses, store).catch_up()


def stream_event_odds(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update each event's wide odds row as quotes arrive."""
    store = Store(spark, store_dir)
    quotes = read_stream(Inputs(spark, input_dir), "odds_quotes", store)
    return ingest.event_odds(quotes, store, settings).catch_up()


def stream_result_matching(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Match the results stream to the events stream, regardless of arrival order."""
    inputs = Inputs(spark, input_dir)
    store = Store(spark, store_dir)
    return ingest.events_lookup(
        read_stream(inputs, "team_scores", store),
        read_stream(inputs, "feed_events", store),
        inputs.read("team_crosswalk"),
        inputs.read("event_overrides"),
        store,
        settings,
    ).catch_up()


def stream_team_form(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update each team's win-form features for its next game as results arrive."""
    store = Store(spark, store_dir)
    scores = read_stream(Inputs(spark, input_dir), "team_scores", store)
    return ingest.team_form(scores, store, settings).catch_up()


def stream_latest_board(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain an odds board with the latest price and line per outcome and bookmaker."""
    store = Store(spark, store_dir)
    snapshots = read_stream(Inputs(spark, input_dir), "odds_snapshots", store)
    return monitors.latest_board(snapshots, store).catch_up()


def stream_lookback_snapshots(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Track the latest snapshot as of each lookback time for each known event."""
    inputs = Inputs(spark, input_dir)
    store = Store(spark, store_dir)
    snapshots = read_stream(inputs, "odds_snapshots", store)
    events = inputs.read("feed_events")
    return monitors.lookback_snapshots(snapshots, events, store, settings).catch_up()


def stream_line_moves(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever a bookmaker's home spread moves by at least one point."""
    store = Store(spark, store_dir)
    snapshots = read_stream(Inputs(spark, input_dir), "odds_snapshots", store)
    return monitors.line_moves(snapshots, store).catch_up()


def stream_feed_health(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Monitor the feed per sport and hour: volume, empty snapshots and late arrivals."""
    store = Store(spark, store_dir)
    snapshots = read_stream(Inputs(spark, input_dir), "odds_snapshots", store)
    return monitors.feed_health(snapshots, store).catch_up()


def stream_poll_sessions(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Sessionize each event's snapshots into periods of uninterrupted polling."""
    store = Store(spark, store_dir)
    snapshots = read_stream(Inputs(spark, input_dir), "odds_snapshots", store)
    return monitors.poll_sessions(snapshots, store).catch_up()
