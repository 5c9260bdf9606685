"""Odds in long format: one row per request, bookmaker, market and outcome."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    inline_outer,
    lit,
    nullif,
    size,
    struct,
    transform,
    when,
)

from coverline.functions.json import parse_body
from coverline.functions.numbers import nan_to_null
from coverline.functions.times import days, format_iso, parse_iso
from coverline.operators.latest import latest_per_key
from coverline.operators.sieve import sieved
from coverline.operators.temporal import as_of_join
from coverline.runtime import materialize
from coverline.settings import DEFAULTS, Settings
from coverline.sources.schemas import ODDS_BODY_SCHEMA
from coverline.sources.store import ValidatedRows

EVENT_KEY = ("sport", "event_id")
REQUEST_KEY = (*EVENT_KEY, "days_back")

_RESPONSE_COLUMNS = ("response_id", *REQUEST_KEY, "commence_time_0")
_SNAPSHOT_TIME_COLUMNS = ("snapshot_time", "previous_timestamp", "next_timestamp")
_GAME_COLUMNS = ("commence_time", "home_team", "away_team")
_OUTCOME_COLUMNS = (
    "bookmaker_key",
    "bookmaker_title",
    "bookmaker_last_update",
    "market_key",
    "market_last_update",
    "outcome_name",
    "outcome_price",
    "outcome_point",
)


def parse_odds_responses(
    responses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse responses into nested odds, filtered to the configured bookmakers and markets.

    Each row has an ``error_code``, a ``reject_reason`` with the raw body, or a ``bookmakers`` array.
    The array includes only bookmakers with at least one outcome in a configured market.
    """
    error_code = nullif(col("document.error_code"), lit(""))

    def drop_null_outcomes(market: Column) -> Column:
        return market.withField("outcomes", array_compact(market["outcomes"]))

    def filter_markets(bookmaker: Column) -> Column:
        markets = F.filter(
            bookmaker["markets"], lambda m: m["key"].isin(*settings.markets)
        )
        nonempty_markets = F.filter(
            transform(markets, drop_null_outcomes), lambda m: size(m["outcomes"]) > 0
        )
        return bookmaker.withField("markets", nonempty_markets)

    bookmakers = F.filter(
        "document.data.bookmakers", lambda b: b["key"].isin(*settings.bookmakers)
    )
    nonempty_bookmakers = F.filter(
        transform(bookmakers, filter_markets), lambda b: size(b["markets"]) > 0
    )
    return responses.select("*", parse_body(col("body"), ODDS_BODY_SCHEMA)).select(
        *_RESPONSE_COLUMNS,
        "fetched_at",
        "reject_reason",
        when(col("reject_reason").isNotNull(), col("body")).alias("body"),
        error_code.alias("error_code"),
        when(
            error_code.isNull(),
            struct(
                parse_iso(col("document.timestamp")).alias("snapshot_time"),
                parse_iso(col("document.previous_timestamp")).alias(
                    "previous_timestamp"
                ),
                parse_iso(col("document.next_timestamp")).alias("next_timestamp"),
                "document.data.sport_key",
                parse_iso(col("document.data.commence_time")).alias("commence_time"),
                "document.data.home_team",
                "document.data.away_team",
                nonempty_bookmakers.alias("bookmakers"),
            ),
        ).alias("odds"),
    )


def quotes(parsed_responses: DataFrame) -> ValidatedRows:
    """Flatten ``parse_odds_responses`` output to one row per outcome or failed request."""
    outcomes = (
        parsed_responses.select(
            *_RESPONSE_COLUMNS,
            "fetched_at",
            "reject_reason",
            "body",
            "error_code",
            "odds.*",
        )
        .withColumn("bookmaker", explode_outer("bookmakers"))
        .where(
            "bookmaker IS NOT NULL OR error_code IS NOT NULL OR reject_reason IS NOT NULL"
        )
        .withColumns(
            {
                "bookmaker_key": col("bookmaker.key"),
                "bookmaker_title": col("bookmaker.title"),
                "bookmaker_last_update": parse_iso(col("bookmaker.last_update")),
            }
        )
        .withColumn("market", explode_outer("bookmaker.markets"))
        .withColumns(
            {
                "market_key": col("market.key"),
                "market_last_update": parse_iso(col("market.last_update")),
            }
        )
        .select("*", inline_outer("market.outcomes").alias(*_OUTCOME_COLUMNS[-3:]))
    )
    columns = [
        *_RESPONSE_COLUMNS,
        *_SNAPSHOT_TIME_COLUMNS,
        "sport_key",
        *_GAME_COLUMNS,
        *_OUTCOME_COLUMNS,
        "error_code",
    ]
    return ValidatedRows(outcomes, columns, [*_RESPONSE_COLUMNS, "fetched_at", "body"])


def select_replacement_quotes(
    parsed_responses: DataFrame, stored_quotes: DataFrame
) -> ValidatedRows:
    """Select the rows to upsert for each request.

    Keeps each request's latest successful attempt, falling back to its latest failure. A failure
    never overwrites stored odds, and a response with no outcomes after filtering overwrites nothing.
    ``stored_quotes`` is queried only for failed requests, and is not read if there are none.
    """
    attempts = parsed_responses.selectExpr(
        "*",
        "IF(error_code IS NOT NULL, false, nullif(size(odds.bookmakers) > 0, false)) AS succeeded",
        "IF(reject_reason IS NOT NULL, response_id, NULL) AS rejected_id",
    )
    order_columns = ["succeeded", "fetched_at", "response_id"]
    deduplicated = latest_per_key(
        attempts, [*REQUEST_KEY, "rejected_id"], order_columns
    )
    updates = materialize(deduplicated.sortWithinPartitions("sport"))
    failed = updates.where("NOT succeeded")
    if not failed.isEmpty():
        keys_with_odds = sieved(
            stored_quotes.where("error_code IS NULL").select(*REQUEST_KEY),
            failed,
            REQUEST_KEY,
        )
        failures_to_upsert = failed.join(
            keys_with_odds.distinct(), list(REQUEST_KEY), "left_anti"
        )
        updates = updates.where("succeeded IS NOT FALSE").unionByName(
            failures_to_upsert
        )
    return replace(quotes(updates), presorted=True)


def request_counts(odds: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the quote row count, error row count and maximum price per request."""
    return odds.groupBy(*REQUEST_KEY, *extra_keys).agg(
        count_if(col("error_code").isNull()).alias("quote_rows"),
        count("error_code").alias("error_rows"),
        F.max(nan_to_null(col("outcome_price"))).alias("max_price"),
    )


def with_lookbacks(
    events: DataFrame, start_column: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explode events by ``days_back``, setting ``lookback_time`` that many days before the start."""
    lookbacks = events.withColumn(
        "days_back", explode(lit(list(settings.lookback_days)))
    )
    return lookbacks.withColumn(
        "lookback_time", col(start_column) - days(col("days_back"))
    )


def _planned_requests(events: DataFrame, settings: Settings) -> DataFrame:
    event_starts = events.selectExpr(
        "sport", "id AS event_id", "commence_time AS commence_time_0"
    )
    return with_lookbacks(event_starts.distinct(), "commence_time_0", settings)


def request_status(
    events: DataFrame, odds: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each planned request with its status: ``answered``, ``failed`` or ``open``."""
    status = (
        when(col("quote_rows") > 0, "answered")
        .when(col("error_rows") > 0, "failed")
        .otherwise("open")
    )
    return (
        _planned_requests(events, settings)
        .join(request_counts(odds), list(REQUEST_KEY), "left")
        .fillna(0, ["quote_rows", "error_rows"])
        .select(
            *EVENT_KEY,
            "commence_time_0",
            "days_back",
            format_iso(col("lookback_time")).alias("request_date"),
            "quote_rows",
            "error_rows",
            status.alias("status"),
        )
    )


def quotes_from_snapshots(
    events: DataFrame, snapshots: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build quotes for each polled event from the latest snapshot as of each lookback time.

    A request that predates the first poll produces one row with the error ``NO_SNAPSHOT``. The
    as-of join uses only IDs and timestamps, and unmatched snapshots are filtered out before their
    nested odds are shuffled.
    """
    max_snapshot_id = F.max("snapshot_id").alias("snapshot_id")
    polls = snapshots.groupBy(*EVENT_KEY, "snapshot_time").agg(max_snapshot_id)
    requests = _planned_requests(events, settings)
    joined = as_of_join(requests, polls, EVENT_KEY, "lookback_time", "snapshot_time")
    # Drop events that were never polled: their requests have no earlier or later snapshot.
    polled_requests = joined.where(
        "snapshot_id IS NOT NULL OR next_time IS NOT NULL"
    ).selectExpr(
        "*",
        "previous_time AS previous_timestamp",
        "IF(snapshot_id IS NULL, NULL, next_time) AS next_timestamp",
        "IF(snapshot_id IS NULL, 'NO_SNAPSHOT', NULL) AS error_code",
    )
    polled_requests = materialize(polled_requests)
    snapshot_key = [*EVENT_KEY, "snapshot_id"]
    nested_odds = snapshots.select(*snapshot_key, *_GAME_COLUMNS, "bookmakers")
    payloads = sieved(nested_odds, polled_requests, ["snapshot_id"]).dropDuplicates(
        snapshot_key
    )
    is_configured = col("bookmaker_key").isin(*settings.bookmakers)
    is_configured &= col("market_key").isin(*settings.markets)
    return (
        # Use a sort-merge join to avoid a broadcast: nested odds are far larger in memory than on disk.
        polled_requests.join(payloads.hint("merge"), snapshot_key, "left")
        .select("*", inline_outer("bookmakers"))
        .select("*", inline_outer("markets"))
        .where(col("error_code").isNotNull() | (is_configured & (size("outcomes") > 0)))
        .select("*", inline_outer("outcomes"))
        .select(
            *REQUEST_KEY,
            "commence_time_0",
            "snapshot_id",
            *_SNAPSHOT_TIME_COLUMNS,
            *_GAME_COLUMNS,
            *_OUTCOME_COLUMNS,
            "error_code",
        )
    )
