"""Bronze jobs: ingest landed pages and responses into source-aligned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverline import warehouse
from coverline.plans import catalog, events, odds, scores
from coverline.settings import DEFAULTS, Settings
from coverline.sources.inputs import Inputs
from coverline.sources.store import Store


def ingest_sports(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest the feed's sports catalog and quarantine invalid responses."""
    sports = catalog.sports(Inputs(spark, input_dir).read("catalog_responses"))
    return Store(spark, store_dir).save("bronze_sports", sports)


def ingest_participants(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest the feed's teams for every sport and quarantine invalid responses."""
    participants = catalog.participants(
        Inputs(spark, input_dir).read("catalog_responses")
    )
    return Store(spark, store_dir).save("bronze_participants", participants)


def page_manifest(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every team-season page and whether it still has to be fetched."""
    tables = map(
        Inputs(spark, input_dir).read, ("team_crosswalk", "team_scores", "score_pages")
    )
    return scores.page_manifest(*tables, settings)


def scan_score_tables(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the schedule cells from each landed page and quarantine rows too large to expand."""
    schedule_rows = scores.schedule_rows(Inputs(spark, input_dir).landed("score_pages"))
    return Store(spark, store_dir).save("bronze_schedule_cells", schedule_rows)


def bronze_scores(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write one row per team and game from the landed pages and quarantine unparseable records."""
    team_scores = scores.team_scores(
        Inputs(spark, input_dir).landed("score_pages"), settings
    )
    return Store(spark, store_dir).save("bronze_scores", team_scores)


def event_starts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the sorted timestamps at which to query the event feed, with their search windows."""
    inputs = Inputs(spark, input_dir)
    probes = events.build_probes(
        inputs.read("team_scores"), inputs.read("extra_probes"), settings
    )
    return events.with_search_bands(probes, settings).orderBy(
        "sport", "kickoff_datetime"
    )


def scan_event_listings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten the landed listings to one row per listed event."""
    return events.parse_listings(Inputs(spark, input_dir).landed("event_responses"))


def bronze_events(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the listed events near each kickoff, widening the search window if none match."""
    inputs = Inputs(spark, input_dir)
    games = scores.team_scores(inputs.landed("score_pages"), settings).accepted()
    matched_events = warehouse.landed_events(inputs, games, settings)
    return Store(spark, store_dir).save("bronze_events", matched_events)


def lookback_requests(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each event's planned odds requests with their status: answered, failed or open."""
    inputs = Inputs(spark, input_dir)
    return odds.request_status(
        inputs.read("feed_events"), inputs.read("odds_quotes"), settings
    )


def bronze_odds(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write one row per quoted outcome or failed request and quarantine malformed responses."""
    responses = odds.parse_odds_responses(
        Inputs(spark, input_dir).landed("odds_responses"), settings
    )
    return Store(spark, store_dir).save("bronze_odds", odds.quotes(responses))


def bronze_odds_from_history(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each event's odds at every lookback, reconstructed from the polled snapshots."""
    inputs = Inputs(spark, input_dir)
    quotes = odds.quotes_from_snapshots(
        inputs.read("feed_events"), inputs.read("odds_snapshots"), settings
    )
    return Store(spark, store_dir).save("bronze_odds_from_history", quotes)
