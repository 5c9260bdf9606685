"""Transforms for polled snapshots. Nested odds are reduced within each row, before any shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    flatten,
    inline,
    inline_outer,
    lag,
    lit,
    max_by,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
    zeroifnull,
)

from coverline.functions.numbers import array_mean, is_valid_price, nan_to_null
from coverline.functions.times import (
    MINUTE,
    exact_seconds,
    truncate_to_hour,
    minutes,
    time_bucket,
    whole_seconds,
)
from coverline.operators.hot_keys import splittable_join, with_key_summary
from coverline.operators.latest import latest_per_key
from coverline.operators.sequences import with_bounded_window
from coverline.plans.odds import EVENT_KEY, REQUEST_KEY, with_lookbacks
from coverline.settings import DEFAULTS, Settings

SERIES_KEY = (*EVENT_KEY, "bookmaker_key")
BOARD_KEY = (*SERIES_KEY, "market_key", "outcome_name")
SNAPSHOT_ORDER = ("snapshot_time", "snapshot_id")

# Just under 1, so that rounding errors cannot flag a fair pair of prices as arbitrage.
ARBITRAGE_THRESHOLD = 0.999999
SESSION_GAP_MINUTES = 30

# Sketch counts are exact up to 2^14 events and have a standard error of 0.8% above that.
SKETCH_LOG_SIZE = 14


def _team_outcomes_sql(market_key: str, team_col: str) -> str:
    """Build SQL for the outcomes that ``bookmaker`` lists for the team in ``team_col``."""
    markets = f"filter(bookmaker.markets, market -> market.market_key = '{market_key}')"
    outcomes = f"flatten(array_compact({markets}.outcomes))"
    return f"filter({outcomes}, outcome -> outcome.outcome_name = {team_col})"


def _home_spreads() -> Column:
    """Return a ``(bookmaker_key, line)`` struct for each bookmaker entry with a home spread."""
    # NaN sorts above every number, so the minimum is NaN only if there is no numeric point.
    min_point = f"array_min({_team_outcomes_sql('spreads', 'home_team')}.outcome_point)"
    entry = f"struct(bookmaker.bookmaker_key, {min_point} AS line)"
    is_valid = "entry.bookmaker_key IS NOT NULL AND nanvl(entry.line, NULL) IS NOT NULL"
    return expr(
        f"filter(transform(bookmakers, bookmaker -> {entry}), entry -> {is_valid})"
    )


def _best_offer(team_col: str) -> Column:
    """Return a team's highest-priced moneyline offer, breaking ties by lowest bookmaker key."""
    prices = f"{_team_outcomes_sql('h2h', team_col)}.outcome_price"
    max_price = f"array_max(filter({prices}, price -> price > 1 AND NOT isnan(price)))"
    offers = f"transform(bookmakers, bookmaker -> struct(-{max_price} AS cost, bookmaker.bookmaker_key))"
    is_valid = "offer.cost IS NOT NULL AND offer.bookmaker_key IS NOT NULL"
    return expr(f"array_min(filter({offers}, offer -> {is_valid}))")


def best_prices(snapshots: DataFrame) -> DataFrame:
    """Find each side's best moneyline price per snapshot and flag arbitrage opportunities."""
    offers = struct(
        _best_offer("home_team").alias("home"), _best_offer("away_team").alias("away")
    )
    return (
        # A generator evaluates the offers once; a projection would be inlined into the filter.
        snapshots.select(
            "snapshot_id", *EVENT_KEY, "snapshot_time", inline(array(offers))
        )
        .where("home IS NOT NULL AND away IS NOT NULL")
        .selectExpr(
            "snapshot_id",
            *EVENT_KEY,
            "snapshot_time",
            "-home.cost AS home_price",
            "home.bookmaker_key AS home_bookmaker",
            "-away.cost AS away_price",
            "away.bookmaker_key AS away_bookmaker",
        )
        .distinct()
        .withColumn("implied_total", expr("1 / home_price + 1 / away_price"))
        .withColumn("arbitrage", col("implied_total") < ARBITRAGE_THRESHOLD)
    )


def open_games(
    snapshots: DataFrame, as_of: Column, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return events not yet started at ``as_of``, based on the latest snapshot received before it.

    ``spread`` and ``spread_price`` are the main bookmaker's means for the home team in that
    snapshot. The start time is filtered after deduplication, because events can be rescheduled.
    """
    title = settings.main_bookmaker_title
    main_entries = F.filter(
        "bookmakers", lambda bookmaker: bookmaker["bookmaker_title"] == title
    )
    outcomes = f"transform(bookmakers, bookmaker -> {_team_outcomes_sql('spreads', 'home_team')})"
    quotes = (
        snapshots.where(col("received_at") < as_of)
        .withColumn("bookmakers", main_entries)
        .withColumn("outcomes", flatten(array_compact(expr(outcomes))))
        .select(
            *EVENT_KEY,
            *SNAPSHOT_ORDER,
            "commence_time",
            "home_team",
            "away_team",
            array_mean(col("outcomes.outcome_point")).alias("spread"),
            array_mean(col("outcomes.outcome_price")).alias("spread_price"),
        )
    )
    latest = latest_per_key(quotes, EVENT_KEY, SNAPSHOT_ORDER)
    return latest.where(col("commence_time") >= as_of).drop("snapshot_time")


def home_spreads(snapshots: DataFrame, *extra_cols: str) -> DataFrame:
    """Extract the home ``spreads`` from each snapshot. Supports streaming input."""
    return snapshots.select(
        *EVENT_KEY, *SNAPSHOT_ORDER, *extra_cols, _home_spreads().alias("spreads")
    )


def spread_readings(polls: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the minimum non-null ``line`` per snapshot and bookmaker from ``home_spreads`` output.

    The aggregation deduplicates both repeated snapshots and repeated bookmakers within a snapshot.
    """
    columns = (*EVENT_KEY, *SNAPSHOT_ORDER, *extra_cols)
    entries = polls.select(*columns, inline_outer("spreads")).where("line IS NOT NULL")
    return entries.groupBy(*columns, "bookmaker_key").agg(F.min("line").alias("line"))


def with_previous_reading(readings: DataFrame) -> DataFrame:
    """Add the ``previous_time`` and ``previous_line`` of the same event and bookmaker."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_time": lag("snapshot_time").over(window),
            "previous_line": lag("line").over(window),
        }

    minute_bucket = time_bucket(col("snapshot_time"), MINUTE)
    return with_bounded_window(
        readings, SERIES_KEY, SNAPSHOT_ORDER, minute_bucket, build_lag_columns, back=1
    )


def time_weighted_lines(snapshots: DataFrame) -> DataFrame:
    """Compute each bookmaker's time-weighted average home spread before the event starts."""
    polls = home_spreads(snapshots, "commence_time")
    latest_start = max_by("commence_time", struct(*SNAPSHOT_ORDER))
    with_start = with_key_summary(polls, EVENT_KEY, "snapshot_time", start=latest_start)
    pregame_polls = with_start.where("snapshot_time < start")
    deduplicated = latest_per_key(
        pregame_polls, [*EVENT_KEY, "snapshot_time"], ["snapshot_id"]
    )

    def seconds_between(start: Column, end: Column) -> Column:
        return exact_seconds(start, end).cast("double")

    time = col("snapshot_time")
    last_line = max_by("line", time)
    weighted_sum = F.sum(
        col("previous_line") * seconds_between(col("previous_time"), time)
    )
    line_seconds = zeroifnull(weighted_sum) + last_line * seconds_between(
        F.max(time), F.max("start")
    )
    return (
        with_previous_reading(spread_readings(deduplicated, "start"))
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("readings"),
            F.min(time).alias("first_time"),
            last_line.alias("last_line"),
            (line_seconds / seconds_between(F.min(time), F.max("start"))).alias(
                "weighted_line"
            ),
        )
    )


def quoted_events(snapshots: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate how many distinct events each bookmaker quoted per day and over the trailing week.

    Theta sketches retain the smallest hashes, so duplicates and row order do not affect estimates.
    Weekly estimates union the daily sketches, so the snapshots are scanned only once.
    """
    daily_sketches = (
        snapshots.select(
            explode("bookmakers.bookmaker_key").alias("bookmaker_key"),
            col("snapshot_time").cast("date").alias("day"),
            xxhash64(*EVENT_KEY).alias("event"),
        )
        .where("bookmaker_key IS NOT NULL")
        .groupBy("bookmaker_key", "day")
        .agg(theta_sketch_agg("event", SKETCH_LOG_SIZE).alias("sketch"))
    )
    is_same_day = col("day") == col("quote_day")

    def estimate_distinct(sketch: Column) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketch, SKETCH_LOG_SIZE))

    return (
        daily_sketches.withColumn(
            "quote_day", expr(f"explode(sequence(0, {trailing_days - 1}))")
        )
        .withColumn("quote_day", date_add("day", "quote_day"))
        .groupBy("bookmaker_key", "quote_day")
        .agg(
            estimate_distinct(when(is_same_day, col("sketch"))).alias("day_events"),
            estimate_distinct(col("sketch")).alias("week_events"),
        )
        .where("day_events > 0")
    )


def latest_board(snapshots: DataFrame) -> DataFrame:
    """Return the latest valid quote for each outcome and bookmaker. Supports streaming input."""
    quotes = (
        snapshots.select(*EVENT_KEY, *SNAPSHOT_ORDER, inline("bookmakers"))
        .select("*", inline("markets"))
        .select("*", inline("outcomes"))
        .where(is_valid_price(col("outcome_price")))
        .dropna(subset=list(BOARD_KEY))
        .withColumn("outcome_point", nan_to_null(col("outcome_point")))
        .select(*BOARD_KEY, "outcome_price", "outcome_point", *SNAPSHOT_ORDER)
    )
    return latest_per_key(
        quotes, BOARD_KEY, [*SNAPSHOT_ORDER, "outcome_price", "outcome_point"]
    )


def poll_health(snapshots: DataFrame, late_after_seconds: int = 600) -> DataFrame:
    """Compute per-snapshot health metrics, keyed by sport and hour. Supports streaming input."""
    markets = "flatten(array_compact(bookmakers.markets))"
    outcome_count = expr(
        f"coalesce(array_size(flatten(array_compact({markets}.outcomes))), 0)"
    )
    delay = whole_seconds(col("snapshot_time"), col("received_at"))
    return snapshots.withColumn("outcomes", outcome_count).select(
        "snapshot_id",
        "sport",
        truncate_to_hour(col("snapshot_time")).alias("hour_start"),
        lit(1).alias("snapshots"),
        "outcomes",
        expr("IF(outcomes = 0, 1, 0) AS empty_snapshots"),
        when(delay > late_after_seconds, 1).otherwise(0).alias("late_snapshots"),
        delay.alias("max_delay_seconds"),
    )


def feed_health(polls: DataFrame) -> DataFrame:
    """Aggregate volume, empty snapshots and delays by sport and hour from polls or prior totals."""
    count_columns = ("snapshots", "outcomes", "empty_snapshots", "late_snapshots")
    return polls.groupBy("sport", "hour_start").agg(
        *[F.sum(name).alias(name) for name in count_columns],
        F.max("max_delay_seconds").alias("max_delay_seconds"),
    )


def event_starts(events: DataFrame) -> DataFrame:
    """Return each event's maximum reported ``commence_time`` as ``start``."""
    by_event = events.groupBy("sport", col("id").alias("event_id"))
    return by_event.agg(F.max("commence_time").alias("start"))


def lookback_candidates(
    snapshots: DataFrame, start_times: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the snapshots at or before each lookback, with the main bookmaker's home spread."""
    main_spreads = F.filter(
        _home_spreads(), lambda e: e["bookmaker_key"] == settings.main_bookmaker_key
    )
    home_spread = array_min(main_spreads["line"]).alias("home_spread")
    polls = snapshots.select(*EVENT_KEY, *SNAPSHOT_ORDER, home_spread)
    return (
        with_lookbacks(
            splittable_join(polls, start_times, EVENT_KEY), "start", settings
        )
        .where("snapshot_time <= lookback_time")
        .select(*REQUEST_KEY, "lookback_time", *SNAPSHOT_ORDER, "home_spread")
    )


def in_force(candidates: DataFrame) -> DataFrame:
    """Return the latest ``lookback_candidates`` row for each event and lookback."""
    return latest_per_key(candidates, REQUEST_KEY, SNAPSHOT_ORDER)


def poll_bursts(polls: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Pre-aggregate distinct polls into ``gap_minutes`` buckets, which cannot span sessions."""
    bucket = time_bucket(col("snapshot_time"), gap_minutes * MINUTE).alias("stretch")
    bursts = polls.groupBy(*EVENT_KEY, bucket).agg(
        F.min("snapshot_time").alias("first_time"),
        F.max("snapshot_time").alias("last_time"),
        count("*").alias("snapshots"),
    )
    return bursts.drop("stretch")


def poll_sessions(
    bursts: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Sessionize by merging bursts, or existing sessions, that are at most ``gap_minutes`` apart.

    Each event's window partition has only a row or two per half hour, regardless of polling rate.
    """
    window = Window.partitionBy(*EVENT_KEY).orderBy("first_time", "last_time")
    previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts.withColumn(
            "after_break", col("first_time") > previous_end + minutes(gap_minutes)
        )
        .withColumn("session_no", count_if("after_break").over(window))
        .groupBy(*EVENT_KEY, "session_no")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("snapshots").alias("snapshots"),
        )
        .drop("session_no")
    )
