"""Parse the odds feed's event listings and find the events near each kickoff."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, posexplode

from coverline.functions.json import parse_body
from coverline.functions.times import (
    HOUR,
    format_iso,
    minutes,
    parse_iso,
    time_bucket,
    whole_seconds,
)
from coverline.operators.latest import latest_per_key
from coverline.operators.sequences import with_adjacent_runs, with_run_numbers
from coverline.operators.temporal import widening_search
from coverline.plans.scores import filter_since_odds_start
from coverline.settings import DEFAULTS, Settings
from coverline.sources.schemas import LISTING_BODY_SCHEMA

FEED_EVENT_KEY = ("sport", "id")
LISTING_ORDER = ("input_date", "response_id", "entry_no")


def parse_listings(responses: DataFrame) -> DataFrame:
    """Return one row per listed event with an id and valid start time, plus listing timestamps."""
    return (
        responses.select(
            "response_id", "sport", parse_body(col("body"), LISTING_BODY_SCHEMA)
        )
        .select(
            "response_id",
            "sport",
            "document.data",
            parse_iso(col("document.timestamp")).alias("input_date"),
            parse_iso(col("document.previous_timestamp")).alias("previous_timestamp"),
            parse_iso(col("document.next_timestamp")).alias("next_timestamp"),
        )
        .select("*", posexplode("data").alias("position", "event"))
        .select(
            "response_id",
            (col("position") + 1).alias("entry_no"),
            "sport",
            "event.id",
            parse_iso(col("event.commence_time")).alias("commence_time"),
            "event.home_team",
            "event.away_team",
            "input_date",
            "previous_timestamp",
            "next_timestamp",
        )
        .where("id IS NOT NULL AND commence_time IS NOT NULL")
    )


def current_listings(listed_events: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest listing for each event, regardless of arrival order."""
    return latest_per_key(listed_events, FEED_EVENT_KEY, LISTING_ORDER, **aggregates)


def build_probes(
    scores: DataFrame, extra_probes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distinct times to search for events: kickoffs and manually entered times."""
    columns = ["sport", "kickoff_datetime"]
    kickoffs = filter_since_odds_start(scores, settings).select(columns)
    return kickoffs.union(extra_probes.select(columns)).distinct()


def with_search_bands(
    probe_times: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add each probe's query date in the feed's format and the bounds of both search bands."""
    kickoff = col("kickoff_datetime")
    narrow = minutes(settings.narrow_band_minutes)
    wide = minutes(settings.wide_band_minutes)
    return probe_times.withColumns(
        {
            "query_date": format_iso(kickoff),
            "narrow_from": kickoff - narrow,
            "narrow_to": kickoff + narrow,
            "wide_from": kickoff - wide,
            "wide_to": kickoff + wide,
        }
    )


def _search_events(
    probe_times: DataFrame, events: DataFrame, settings: Settings
) -> DataFrame:
    return widening_search(
        probe_times.withColumnRenamed("kickoff_datetime", "time"),
        events.withColumnRenamed("commence_time", "time"),
        ["sport"],
        settings.narrow_band_minutes,
        settings.wide_band_minutes,
    )


def find_events(
    probe_times: DataFrame, events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return events matched by a probe, each with its latest matching probe and the band used.

    A probe uses the wide band only if the narrow band is empty, so an on-time game can mask a
    delayed one. ``probe_coverage`` reports these cases; fix them with an extra probe and an override.
    """
    probe_matches = (
        _search_events(probe_times, events, settings)
        .where("targets > 0 AND finder IS NOT NULL")
        .select("sport", col("time").alias("commence_time"), "finder")
    )
    probe_time = col("finder.time")
    band = minutes(col("finder.band_minutes"))
    return events.join(probe_matches, ["sport", "commence_time"]).select(
        *FEED_EVENT_KEY,
        "commence_time",
        "home_team",
        "away_team",
        "input_date",
        "previous_timestamp",
        "next_timestamp",
        probe_time.alias("event_start"),
        format_iso(probe_time).alias("query_date"),
        (probe_time - band).alias("query_commencetimefrom"),
        (probe_time + band).alias("query_commencetimeto"),
    )


def probe_coverage(
    probe_times: DataFrame, events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each probe, count the events in each band and the wide-band events no probe matches."""
    return (
        _search_events(probe_times, events, settings)
        .where("is_probe")
        .select(
            "sport",
            col("time").alias("kickoff_datetime"),
            col("narrow_targets").alias("narrow_events"),
            col("wide_targets").alias("wide_events"),
            "band_minutes",
            col("hidden_targets").alias("hidden_events"),
        )
    )


def schedule_history(listed_events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which an event's start was unchanged."""
    snapshots = latest_per_key(
        listed_events.where("input_date IS NOT NULL").select(
            *FEED_EVENT_KEY, *LISTING_ORDER, "commence_time"
        ),
        [*FEED_EVENT_KEY, "input_date"],
        LISTING_ORDER[1:],
    )
    hour = time_bucket(col("input_date"), HOUR)
    versions = (
        with_run_numbers(
            snapshots, FEED_EVENT_KEY, ["input_date"], hour, "commence_time"
        )
        .groupBy(*FEED_EVENT_KEY, "run_no", "commence_time")
        .agg(F.min("input_date").alias("valid_from"), count("*").alias("listings"))
    )

    def build_change_columns(window: WindowSpec) -> dict[str, Column]:
        start = col("commence_time")
        return {
            "valid_to": lead("valid_from").over(window),
            "moved_seconds": whole_seconds(lag(start).over(window), start),
        }

    return with_adjacent_runs(versions, FEED_EVENT_KEY, build_change_columns).select(
        *FEED_EVENT_KEY,
        col("run_no").cast("int").alias("version_no"),
        "commence_time",
        "valid_from",
        "valid_to",
        "listings",
        "moved_seconds",
    )
