"""Streaming tables over polled snapshots. Results do not depend on arrival order or duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    lit,
    zeroifnull,
)

from coverline.functions.times import minutes
from coverline.operators.hot_keys import splittable_join
from coverline.operators.latest import latest_per_key
from coverline.operators.sieve import sieved
from coverline.plans import snapshots
from coverline.plans.odds import EVENT_KEY, REQUEST_KEY
from coverline.plans.snapshots import SERIES_KEY, SESSION_GAP_MINUTES, SNAPSHOT_ORDER
from coverline.runtime import materialize
from coverline.settings import DEFAULTS, Settings
from coverline.sources.store import Store
from coverline.sources.tables import Delivery
from coverline.streaming.increments import DayRanges, to_epoch_day, deduplicate_stream
from coverline.streaming.sink import (
    LiveTable,
    computed_once,
    merge_batch,
    append_batch,
    create_upsert_sink,
)


def latest_board(polls: DataFrame, store: Store) -> LiveTable:
    """Maintain the latest price and line for each outcome and bookmaker."""
    return create_upsert_sink(
        snapshots.latest_board(polls), store.table("live_board"), snapshots.BOARD_KEY
    )


def feed_health(polls: DataFrame, store: Store) -> LiveTable:
    """Track volume, empty snapshots and late arrivals per sport and hour."""
    table = store.table("live_feed_health", ["day"])
    keys = ("sport", "hour_start")
    deduped_stream = deduplicate_stream(snapshots.poll_health(polls))

    def write_batch(batch: DataFrame, delivery: Delivery) -> None:
        metrics_df = snapshots.feed_health(batch)
        merge_batch(
            metrics_df, table, keys, "hour_start", snapshots.feed_health, delivery
        )

    return LiveTable(deduped_stream, table, write_batch, "update", ["day"])


def lookback_snapshots(
    polls: DataFrame, events: DataFrame, store: Store, settings: Settings = DEFAULTS
) -> LiveTable:
    """Maintain each known event's snapshot as of each lookback. Event start times must not change.

    The join runs inside the micro-batch so Spark can split skew from heavily polled events.
    """
    table = store.table("live_lookbacks", ["day"])
    starts = materialize(snapshots.event_starts(events))

    def write_batch(batch: DataFrame, delivery: Delivery) -> None:
        candidates = snapshots.lookback_candidates(
            batch, sieved(starts, batch, EVENT_KEY), settings
        )
        as_of_df = snapshots.in_force(candidates)
        merge_batch(
            as_of_df, table, REQUEST_KEY, "lookback_time", snapshots.in_force, delivery
        )

    return LiveTable(polls, table, write_batch, bookkeeping=["day"])


def poll_sessions(polls: DataFrame, store: Store) -> LiveTable:
    """Sessionize each event's snapshots into periods of continuous polling.

    ``session_window`` would drop late snapshots or rewrite every session after each batch. Instead,
    new snapshots are merged only with existing sessions for the same events and days.
    """
    days = {
        "last_day": to_epoch_day("last_time"),
        "first_day": to_epoch_day("first_time"),
    }
    table = store.table("live_poll_sessions", list(days))
    keys = (*days, *EVENT_KEY, "first_time")
    deduped_stream = deduplicate_stream(
        polls.select("snapshot_id", *EVENT_KEY, "snapshot_time")
    )
    gap = minutes(SESSION_GAP_MINUTES)
    day_bounds = array(
        to_epoch_day(col("first_time") - gap), to_epoch_day(col("last_time") + gap)
    )

    def sessionize(bursts: DataFrame) -> DataFrame:
        return snapshots.poll_sessions(bursts).withColumns(days)

    def write_batch(batch: DataFrame, delivery: Delivery) -> None:
        if not table.exists():
            table.upsert(sessionize(snapshots.poll_bursts(batch)), keys, delivery)
            return
        with computed_once(snapshots.poll_bursts(batch)) as bursts:
            overlaps = DayRanges.of(bursts, explode(day_bounds)).meets(
                "first_day", "last_day"
            )
            events = bursts.select(*EVENT_KEY).distinct()
            stored = splittable_join(
                table.read(keys_where=overlaps), events, EVENT_KEY, "left_semi"
            )
            sessions = sessionize(stored.select(bursts.columns).union(bursts))
            tombstones = stored.withColumn("_deleted", lit(True))
            table.upsert(
                sessions.unionByName(tombstones, allowMissingColumns=True),
                keys,
                delivery,
            )

    return LiveTable(deduped_stream, table, write_batch, "update", list(days))


def line_moves(polls: DataFrame, store: Store, min_move: float = 1.0) -> LiveTable:
    """Emit an alert when a home spread differs from the previous reading by at least ``min_move``.

    A late reading changes the next reading's predecessor, so it can add, update or retract an
    alert. Each series is therefore recomputed from its earliest new reading. State tracks the
    days on which each event was polled, and only stored readings for those days are scanned.
    """
    readings = store.table("live_spread_readings", ["day"])
    alerts = store.table("live_line_moves")
    poll_days = polls.groupBy(*EVENT_KEY).agg(
        collect_set(to_epoch_day("snapshot_time")).alias("days")
    )

    def write_batch(batch: DataFrame, delivery: Delivery) -> None:
        batch_id = lit(delivery.number)
        day_ranges = DayRanges.of(batch, explode("days"))
        new_df = append_batch(
            snapshots.spread_readings(batch), readings, "snapshot_time", delivery
        )
        affected_df = _readings_to_recompute(
            readings.read().where(day_ranges.meets()), new_df
        )
        changes_df = (
            snapshots.with_previous_reading(affected_df)
            .where("open_id IS NOT NULL")
            .withColumn("line_move", col("line") - col("previous_line"))
            .withColumn("_deleted", zeroifnull(F.abs("line_move")) < min_move)
            # Only readings from earlier batches can have an alert to retract.
            .where(~col("_deleted") | (col("first_batch_no") < batch_id))
            .selectExpr(
                "snapshot_id",
                "bookmaker_key",
                *EVENT_KEY,
                "previous_time",
                "snapshot_time",
                "previous_line",
                "line AS new_line",
                "line_move",
                "_deleted",
            )
        )
        alerts.upsert(changes_df, ["snapshot_id", "bookmaker_key"], delivery)

    combined_stream = snapshots.home_spreads(polls).unionByName(
        poll_days, allowMissingColumns=True
    )
    return LiveTable(combined_stream, alerts, write_batch, "update")


def _readings_to_recompute(readings: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each affected series from its earliest new reading, plus the preceding reading.

    ``open_id`` is null for the preceding reading, whose own alert is unchanged.
    """
    affected_series = new_df.groupBy(*SERIES_KEY).agg(
        F.min("snapshot_time").alias("since")
    )
    flagged_df = splittable_join(readings, affected_series, SERIES_KEY).withColumn(
        "open_id", expr("IF(snapshot_time >= since, snapshot_id, NULL)")
    )
    dedup_keys = [*SERIES_KEY, "open_id"]
    return latest_per_key(
        flagged_df, dedup_keys, SNAPSHOT_ORDER, first_batch_no=F.min("batch_no")
    )
