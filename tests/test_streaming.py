"""Tests that streams produce the same final table regardless of arrival order or crashes."""

from __future__ import annotations

import shutil
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from coverline.jobs import streams
from coverline.runtime import create_small_dataframe
from coverline.sources.store import Store
from coverline.streaming.increments import DayRanges
from coverline.streaming.sink import LiveTable
from tests.rough_data import write_dirty_copy
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    parse_datetime,
    collect_sorted_rows,
    run_sql,
)

STREAMED_TABLES = {
    "stream_odds_ingest": ["odds_responses"],
    "stream_event_upsert": ["event_responses"],
    "stream_event_odds": ["odds_quotes"],
    "stream_result_matching": ["team_scores", "feed_events"],
    "stream_team_form": ["team_scores"],
    "stream_latest_board": ["odds_snapshots"],
    "stream_lookback_snapshots": ["odds_snapshots"],
    "stream_line_moves": ["odds_snapshots"],
    "stream_feed_health": ["odds_snapshots"],
    "stream_poll_sessions": ["odds_snapshots"],
}


@pytest.fixture(scope="module")
def rough(data_root, tmp_path_factory):
    return Path(
        write_dirty_copy(
            data_root / "sf0.001", tmp_path_factory.mktemp("rough"), seed=11
        )
    )


def write_landing_file(input_dir, table_name, arrow_table):
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_resumes_after_crash_between_write_and_checkpoint(
    spark, rough, tmp_path, monkeypatch, name
):
    job = getattr(streams, name)
    source_tables = STREAMED_TABLES[name]
    input_dir = tmp_path / "in"
    store_dir = str(tmp_path / "store")
    shutil.copytree(
        rough,
        input_dir,
        ignore=lambda *_: [f"{table}.parquet" for table in source_tables],
    )
    arrow_tables = {
        table: pq.read_table(rough / f"{table}.parquet") for table in source_tables
    }
    process_batch = LiveTable._take

    def process_batch_and_crash(live_table, batch_df, batch_id):
        process_batch(live_table, batch_df, batch_id)
        raise InterruptedError

    for table, rows in arrow_tables.items():
        write_landing_file(input_dir, table, rows[: len(rows) // 2])
    expect_crash = pytest.raises(StreamingQueryException, match="InterruptedError")
    with monkeypatch.context() as patch, expect_crash:
        patch.setattr(LiveTable, "_take", process_batch_and_crash)
        job(spark, str(input_dir), store_dir)
    for table, rows in arrow_tables.items():
        write_landing_file(input_dir, table, rows[len(rows) // 2 :])
    assert_matches_sql(job(spark, str(input_dir), store_dir), name, rough)


def test_single_file_is_streamed_in_batches_and_malformed_bodies_are_quarantined(
    spark, rough, tmp_path
):
    for _ in range(2):
        streams.stream_odds_ingest(spark, str(rough), str(tmp_path))
    store = Store(spark, str(tmp_path))
    assert store.table("live_bronze_odds").revision == 3
    _, malformed = run_sql(
        rough,
        "SELECT response_id FROM odds_responses WHERE json_valid(body) IS NOT TRUE",
    )
    quarantined = collect_sorted_rows(
        store.quarantine("live_bronze_odds").read(), "response_id"
    )
    assert quarantined and quarantined == sorted(malformed)


def make_snapshots(*records):
    """Build an Arrow table of snapshots from ``(id, time, home spread[, event id])`` tuples."""

    def make_snapshot(snapshot_id, time, home_spread, event_id="e1"):
        outcome = {"outcome_name": "Owls", "outcome_point": home_spread}
        market = {"market_key": "spreads", "outcomes": [outcome]}
        return {
            "snapshot_id": snapshot_id,
            "sport": "pro",
            "event_id": event_id,
            "snapshot_time": parse_datetime(f"2024-09-01 {time}"),
            "home_team": "Owls",
            "bookmakers": [{"bookmaker_key": "book", "markets": [market]}],
        }

    return make_arrow_table(
        "odds_snapshots", [make_snapshot(*record) for record in records]
    )


def test_late_snapshot_retracts_and_emits_alerts(spark, tmp_path):
    def ingest_and_collect_alerts(*records):
        write_landing_file(tmp_path / "in", "odds_snapshots", make_snapshots(*records))
        alerts_df = streams.stream_line_moves(
            spark, str(tmp_path / "in"), str(tmp_path / "store")
        )
        return collect_sorted_rows(alerts_df, "snapshot_id", "line_move")

    assert ingest_and_collect_alerts(
        (1, "10:00", -3.0), (2, "12:00", -4.0), (3, "14:00", -4.0)
    ) == [(2, -1.0)]
    assert ingest_and_collect_alerts(
        (8, "15:00", 1.0, "e2"), (9, "16:00", 4.0, "e2")
    ) == [(2, -1.0), (9, 3.0)]
    assert ingest_and_collect_alerts((4, "11:00", -3.5), (5, "13:00", -6.0)) == [
        (3, 2.0),
        (5, -2.0),
        (9, 3.0),
    ]


def test_late_snapshot_merges_two_sessions(spark, tmp_path):
    def ingest_and_collect_sizes(*records):
        write_landing_file(tmp_path / "in", "odds_snapshots", make_snapshots(*records))
        sessions_df = streams.stream_poll_sessions(
            spark, f"{tmp_path}/in", f"{tmp_path}/store"
        )
        return collect_sorted_rows(sessions_df, "snapshots")

    assert (
        ingest_and_collect_sizes(
            (1, "10:00", 0.0), (2, "11:00", 0.0), (3, "11:30:01", 0.0)
        )
        == [(1,)] * 3
    )
    assert ingest_and_collect_sizes((4, "10:30", 0.0), (1, "10:00", 0.0)) == [
        (1,),
        (3,),
    ]


def test_session_window_spans_midnight(spark, tmp_path):
    for snapshot_id, time in enumerate(("2024-09-02 00:10", "2024-09-01 23:50")):
        (snapshot,) = make_snapshots((snapshot_id, "10:00", 0.0)).to_pylist()
        arrow_table = make_arrow_table(
            "odds_snapshots", [snapshot | {"snapshot_time": parse_datetime(time)}]
        )
        write_landing_file(tmp_path, "odds_snapshots", arrow_table)
    sessions_df = streams.stream_poll_sessions(
        spark, str(tmp_path), f"{tmp_path}/store"
    )
    assert collect_sorted_rows(sessions_df, "snapshots") == [(2,)]


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "odds_snapshots.parquet").mkdir()
    assert streams.stream_poll_sessions(
        spark, str(tmp_path), str(tmp_path / "store")
    ).isEmpty()
    write_landing_file(tmp_path, "odds_snapshots", make_snapshots((1, "10:00", 0.0)))
    assert (
        streams.stream_poll_sessions(
            spark, str(tmp_path), str(tmp_path / "store")
        ).count()
        == 1
    )


def test_stream_fails_when_existing_table_has_no_checkpoint(spark, rough, tmp_path):
    streams.stream_event_upsert(spark, str(rough), f"{tmp_path}/store")
    ignore_checkpoint = shutil.ignore_patterns("checkpoint")
    shutil.copytree(tmp_path / "store", tmp_path / "restored", ignore=ignore_checkpoint)
    with pytest.raises(StreamingQueryException, match="older than the table"):
        streams.stream_event_upsert(spark, str(rough), f"{tmp_path}/restored")


def count_file_rows_read(spark, action):
    """Run ``action`` and return the number of rows its tasks read from files."""
    jvm_context = spark.sparkContext._jsc.sc()

    def list_stages():
        jvm_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return jvm_context.statusStore().stageList(None, False, False, no_quantiles, [])

    baseline_stage_id = list_stages().head().stageId()
    action()
    stages_desc = list_stages().iterator()
    total_rows = 0
    while (
        stages_desc.hasNext()
        and (stage := stages_desc.next()).stageId() > baseline_stage_id
    ):
        total_rows += stage.inputRecords()
    return total_rows


def make_week_of_games(week, minute=0):
    """Build one week of scores, events and snapshots for 20 teams, with one event per team."""
    kickoff = parse_datetime("2021-01-03 18:00") + timedelta(weeks=week, minutes=minute)
    tables = {"team_scores": [], "feed_events": [], "odds_snapshots": []}
    for n in range(20):
        event_id = f"e{week}-{n}"
        query_date = kickoff.strftime("%Y-%m-%dT%H:%M:%SZ")
        game = {
            "sport": "pro",
            "team": f"t{n}",
            "season": 2020,
            "kickoff_datetime": kickoff,
        }
        event = {
            "sport": "pro",
            "id": event_id,
            "home_team": f"T{n}",
            "commence_time": kickoff,
        }
        (snapshot,) = make_snapshots(
            (1000 * week + 100 * minute + n, "10:00", 1.0, event_id)
        ).to_pylist()
        tables["team_scores"] += [
            game | {"week_no": "1", "team_score": "3", "opponent_score": "0"}
        ]
        tables["feed_events"] += [event | {"query_date": query_date}]
        tables["odds_snapshots"] += [
            snapshot | {"snapshot_time": kickoff - timedelta(hours=1)}
        ]
    return tables


@pytest.mark.parametrize(
    "name",
    [
        "stream_result_matching",
        "stream_team_form",
        "stream_lookback_snapshots",
        "stream_line_moves",
        "stream_poll_sessions",
        "stream_feed_health",
    ],
)
def test_rows_read_for_late_batch_do_not_scale_with_history_size(spark, tmp_path, name):
    def make_rows(table, weeks, minute=0):
        return [
            row for week in weeks for row in make_week_of_games(week, minute)[table]
        ]

    def ingest_and_count_rows_read(weeks, minute=0):
        for table in STREAMED_TABLES[name]:
            write_landing_file(
                tmp_path,
                table,
                make_arrow_table(table, make_rows(table, weeks, minute)),
            )
        job = partial(getattr(streams, name), spark, str(tmp_path), f"{tmp_path}/store")
        return count_file_rows_read(spark, job)

    team_names = [
        {"sports_ref_name": f"t{n}", "sports_odds_name": f"T{n}"} for n in range(20)
    ]
    static_tables = {
        "team_crosswalk": [team | {"sport": "pro"} for team in team_names],
        "event_overrides": [],
    }
    for table, records in (
        static_tables | {"feed_events": make_rows("feed_events", range(102))}
    ).items():
        if table not in STREAMED_TABLES[name]:
            write_landing_file(tmp_path, table, make_arrow_table(table, records))
    spark.range(1).collect()
    ingest_and_count_rows_read([0])
    baseline_rows_read = ingest_and_count_rows_read([0], minute=1)
    ingest_and_count_rows_read(range(2, 102))
    assert ingest_and_count_rows_read([0], minute=2) - baseline_rows_read < 300


def test_day_ranges_isolate_late_day_and_merge_only_smallest_gaps(spark):
    days_df = create_small_dataframe(
        spark, [(day,) for day in (3, 900, 901, *range(1000, 1014, 2))], "day int"
    )
    ranges = DayRanges.of(days_df, col("day")).stretches
    assert ranges[:2] == [(3, 4), (900, 902)] and len(ranges) == 8
    assert all(
        any(start <= day < stop for start, stop in ranges)
        for (day,) in days_df.collect()
    )


def test_default_spark_session_uses_rocksdb_state_store(spark, tmp_path):
    write_landing_file(tmp_path, "odds_snapshots", make_snapshots((1, "10:00", 0.0)))
    streams.stream_poll_sessions(
        spark.newSession(), str(tmp_path), str(tmp_path / "store")
    )
    assert list(tmp_path.rglob("*.changelog")) and not list(tmp_path.rglob("*.delta"))
