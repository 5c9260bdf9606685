"""Temporal joins that Spark would otherwise run as nested loops within each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    explode,
    expr,
    greatest,
    last,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from coverline.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    epoch_micros,
    minutes,
    time_bucket,
)
from coverline.operators.sequences import partition_by_block


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    band_minutes: int,
) -> DataFrame:
    """Inner join on ``keys`` where the two timestamps are at most ``band_minutes`` apart.

    Timestamps are bucketed into blocks as wide as the full band, so each left row spans only two
    and the join becomes an equi-join on key and block. Put the smaller side on the left.
    """
    block_seconds = max(2 * band_minutes * MINUTE, 1)
    earliest = col(left_time) - minutes(band_minutes)
    latest = col(left_time) + minutes(band_minutes)
    blocks = sequence(
        time_bucket(earliest, block_seconds), time_bucket(latest, block_seconds)
    )
    return (
        left.withColumn("_block", explode(blocks))
        .join(
            right.withColumn("_block", time_bucket(col(right_time), block_seconds)),
            [*keys, "_block"],
        )
        .where(col(right_time).between(earliest, latest))
        .drop("_block")
    )


def widening_search(
    probes: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    narrow_minutes: int,
    wide_minutes: int,
) -> DataFrame:
    """Search a narrow time band around each probe, falling back to a wide band if it is empty.

    Both inputs have ``keys`` and ``time``. Returns one row per key and distinct time:

    - ``is_probe``, ``targets``: whether there is a probe at this time, and the target count;
    - ``narrow_targets``, ``wide_targets``: the target count in each band, bounds inclusive;
    - ``band_minutes``: the band used by a probe at this time;
    - ``finder``: the ``time`` and ``band_minutes`` of the latest probe whose band covers this time;
    - ``hidden_targets``: the number of targets in the wide band that no probe covers.

    Probes are never joined to targets. Distinct times are partitioned by key and day, with enough
    overlap from adjacent days for exact results, and searched with range window frames.
    """
    timeline = (
        probes.select(*keys, "time", lit(True).alias("is_probe"))
        .union(targets.select(*keys, "time", lit(False)))
        .groupBy(*keys, "time")
        .agg(
            bool_or("is_probe").alias("is_probe"),
            expr("count_if(NOT is_probe) AS targets"),
        )
    )
    time = col("time")
    # A target's coverage depends on nearby probes, whose bands in turn depend on nearby targets.
    overlap = minutes(2 * wide_minutes + narrow_minutes)
    day_buckets = sequence(
        time_bucket(time - overlap, DAY), time_bucket(time + overlap, DAY)
    )

    def band_window(band: int) -> WindowSpec:
        micros = band * MINUTE * MICROS_PER_SECOND
        return (
            Window.partitionBy(*keys, "_day")
            .orderBy("_micros")
            .rangeBetween(-micros, micros)
        )

    latest_probes = [
        F.max(
            when(
                expr(f"is_probe AND band_minutes = {band}"),
                struct("time", "band_minutes"),
            )
        ).over(band_window(band))
        for band in (narrow_minutes, wide_minutes)
    ]
    band_used = when(col("narrow_targets") > 0, narrow_minutes).otherwise(wide_minutes)
    unmatched_count = when(col("finder").isNull(), col("targets")).otherwise(0)
    return (
        timeline.select(
            "*", explode(day_buckets).alias("_day"), epoch_micros(time).alias("_micros")
        )
        .withColumn(
            "narrow_targets", F.sum("targets").over(band_window(narrow_minutes))
        )
        .withColumn("wide_targets", F.sum("targets").over(band_window(wide_minutes)))
        .withColumn("band_minutes", band_used)
        .withColumn("finder", greatest(*latest_probes))
        .withColumn(
            "hidden_targets", F.sum(unmatched_count).over(band_window(wide_minutes))
        )
        .where(col("_day") == time_bucket(time, DAY))
        .drop("_day", "_micros")
    )


def as_of_join(
    requests: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    request_time: str,
    history_time: str,
    block_seconds: int = MINUTE,
) -> DataFrame:
    """Join each request to the latest history row at or before its timestamp.

    ``history`` must have one row per key and time. ``previous_time`` is the timestamp of the row
    before the match, and ``next_time`` that of the first row after the request. Requests that
    predate all history are kept, with nulls in the history columns.

    Both sides are sorted into one timeline. A first pass, per key and time block, prunes history
    rows that no request can need, so a key with a very long history reaches the per-key pass
    with about three rows for each block and request.
    """
    state_columns = [name for name in history.columns if name not in keys]
    request_columns = [name for name in requests.columns if name not in keys]
    timeline = history.select(
        *keys, col(history_time).alias("_time"), struct(*state_columns).alias("_state")
    ).unionByName(
        requests.select(
            *keys,
            col(request_time).alias("_time"),
            struct(*request_columns).alias("_request"),
        ),
        allowMissingColumns=True,
    )

    order = ("_time", "_is_request")
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    near_request_or_edge = [
        lead("_is_request", n, True).over(block_window) for n in (-1, 1, 2)
    ]
    pruned = (
        partition_by_block(timeline, keys, time_bucket(col("_time"), block_seconds))
        .withColumn("_is_request", col("_state").isNull())
        .withColumn("_needed", greatest("_is_request", *near_request_or_edge))
        .where("_needed")
    )

    asc_window = Window.partitionBy(*keys).orderBy(*order)
    desc_window = Window.partitionBy(*keys).orderBy(*map(desc, order))
    state_time = when(~col("_is_request"), col("_time"))
    state_row = when(~col("_is_request"), struct("_state.*", "previous_time"))
    preceding = (Window.unboundedPreceding, -1)
    return (
        pruned.withColumn(
            "next_time", F.min(state_time).over(desc_window.rowsBetween(*preceding))
        )
        .withColumn(
            "previous_time", F.max(state_time).over(asc_window.rowsBetween(*preceding))
        )
        .withColumn(
            "_in_force", last(state_row, True).over(asc_window.rowsBetween(*preceding))
        )
        .where("_is_request")
        .select(*keys, "_request.*", "_in_force.*", "next_time")
    )
