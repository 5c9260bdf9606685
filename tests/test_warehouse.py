"""Tests for building, refreshing and querying a store that persists across runs."""

from __future__ import annotations

import json
import os
import shutil

import pyarrow.parquet as pq
import pytest

from coverline import warehouse
from coverline.jobs import sql, upkeep
from coverline.plans.history import History
from coverline.sources.inputs import Inputs
from coverline.sources.schemas import INPUT_TABLES
from coverline.sources.store import Store
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    write_inputs,
)


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.001")


def test_single_sport_build_returns_its_rows_and_preserves_other_sports(
    spark, sample, tmp_path
):
    _, expected = run_sql(sample, sql.build_statement("build_dataset"))
    first, second = sorted({sport for _, sport, _ in expected})
    for sport in (first, second, first):
        built_df = upkeep.build_dataset(spark, sample, str(tmp_path), sports=[sport])
        assert_same_rows(
            collect_sorted_rows(built_df), [row for row in expected if row[1] == sport]
        )
    reference_by_query = {
        "SELECT * FROM bronze_odds": "bronze_odds",
        "training": "landed_team_games",
    }
    for query, name in reference_by_query.items():
        result_df = upkeep.run_sql_query(spark, sample, str(tmp_path), query=query)
        assert_matches_sql(result_df, name, sample)


def test_rejects_unknown_sport_before_writing(spark, sample, tmp_path):
    with pytest.raises(ValueError, match="curling"):
        upkeep.build_dataset(spark, sample, str(tmp_path), sports=["curling"])
    assert not list(tmp_path.iterdir())


def test_published_version_is_queryable_without_inputs(spark, sample, tmp_path):
    store_dir = str(tmp_path / "store")
    missing_dir = str(tmp_path / "gone")
    upkeep.publish_silver(spark, sample, store_dir)
    rerun_df = upkeep.publish_silver(spark, missing_dir, store_dir)
    assert collect_sorted_rows(rerun_df, "action") == [("reused",)] * 3

    def run_query(query):
        return upkeep.run_sql_query(spark, missing_dir, store_dir, query=query)

    assert_matches_sql(run_query("training"), "team_games", sample)
    assert_matches_sql(run_query("SELECT * FROM matchups"), "matchup_features", sample)
    assert_matches_sql(
        run_query("SELECT * FROM silver_event_scores"), "silver_event_scores", sample
    )
    with pytest.raises(ValueError, match="testing"):
        run_query("testing")


@pytest.mark.parametrize(
    "name", ["replace_one_sport", "upsert_scores", "upsert_odds", "refresh_event_odds"]
)
def test_batch_ingestion_is_idempotent(spark, sample, tmp_path, name):
    job = getattr(upkeep, name)
    job(spark, sample, str(tmp_path))
    assert_matches_sql(job(spark, sample, str(tmp_path)), name, sample)


@pytest.mark.parametrize("step", ["merge_events", "graded_games"])
def test_rerun_completes_interrupted_refresh(
    spark, sample, tmp_path, monkeypatch, step
):
    def interrupt(*_):
        raise InterruptedError

    store = Store(spark, str(tmp_path))
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(warehouse, step, interrupt)
        upkeep.weekly_refresh(spark, sample, store.root)
    assert store.versions() == []
    for _ in range(2):
        published_df = upkeep.weekly_refresh(spark, sample, store.root)
        assert_matches_sql(published_df, "weekly_refresh", sample)
    assert len(store.versions()) == 1
    assert_matches_sql(warehouse.run_query(store, "training"), "weekly_refresh", sample)
    assert store.table("bronze_odds").revision == 2


def read_sample_tables(sample):
    return {
        name: pq.read_table(f"{sample}/{name}.parquet").to_pylist()
        for name in INPUT_TABLES
    }


def assert_matches_full_rebuild(store, input_dir):
    bronze_dfs = {
        source: store.read(name) for source, name in warehouse.BRONZE_TABLES.items()
    }
    history = History(Inputs(store.spark, input_dir), instead=bronze_dfs)
    rebuilt_dfs = (
        history.lookup,
        history.event_scores,
        history.event_odds,
        history.team_games,
    )
    for name, expected_df in zip(
        (*warehouse.SILVER_TABLES, warehouse.GOLD_TABLE), rebuilt_dfs, strict=True
    ):
        assert_same_rows(
            collect_sorted_rows(store.version(store.versions()[-1]).read(name)),
            collect_sorted_rows(expected_df),
        )


def test_incremental_refresh_writes_only_changes_and_matches_full_rebuild(
    spark, sample, tmp_path
):
    tables = read_sample_tables(sample)
    store = Store(spark, str(tmp_path / "store"))
    landing_tables = ("score_pages", "event_responses", "odds_responses")
    for week in (0, 1):
        batch = {name: tables[name][week::2] for name in landing_tables}
        input_dir = write_inputs(tmp_path / f"week{week}", **tables | batch)
        upkeep.weekly_refresh(spark, input_dir, store.root)
    assert_matches_full_rebuild(store, input_dir)

    first, second, *others = tables["team_crosswalk"]
    manual_edits = {
        "team_crosswalk": [
            first | {"sports_odds_name": second["sports_odds_name"]},
            *others,
        ],
        "event_overrides": tables["event_overrides"][::2],
    }
    input_dir = write_inputs(tmp_path / "edited", **tables | batch | manual_edits)
    assert not upkeep.version_diff(spark, input_dir, store.root).isEmpty()
    assert_matches_full_rebuild(store, input_dir)
    before, after = (
        store.version(v).table(warehouse.GOLD_TABLE) for v in store.versions()[-2:]
    )
    (written_path,) = after.written_paths()
    assert set(before.read().inputFiles()) < set(after.read().inputFiles())
    assert (
        spark.read.parquet(written_path).where("_deleted IS NULL").count()
        < after.read().count()
    )

    def query_lookup_count(version=None):
        query = "SELECT count(*) FROM silver_events_lookup"
        return upkeep.run_sql_query(
            spark, input_dir, store.root, query=query, version=version
        ).first()

    row_counts = [
        store.version(v).read("silver_events_lookup").count() for v in store.versions()
    ]
    assert (query_lookup_count(store.versions()[1]), query_lookup_count()) == (
        (row_counts[1],),
        (row_counts[2],),
    )
    assert row_counts[1] != row_counts[2]


def test_touched_copied_or_extended_batch_is_merged_once(spark, sample, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    tables = read_sample_tables(sample)
    upkeep.weekly_refresh(spark, sample, store.root)
    quarantined_rows = collect_sorted_rows(store.quarantine("bronze_odds").read())
    copy_dir = shutil.copytree(sample, tmp_path / "copy")
    os.utime(copy_dir / "odds_responses.parquet", (0, 1))
    assert_matches_sql(
        upkeep.version_diff(spark, str(copy_dir), store.root), "version_diff", sample
    )
    assert len(store.versions()) == 1

    malformed_response = tables["odds_responses"][0] | {"response_id": -1, "body": "{"}
    extended_dir = write_inputs(
        tmp_path / "grown",
        odds_responses=[malformed_response, *tables["odds_responses"]],
    )
    upkeep.upsert_odds(spark, extended_dir, store.root)
    assert (
        quarantined_rows
        and collect_sorted_rows(store.quarantine("bronze_odds").read())[1:]
        == quarantined_rows
    )


def test_appended_responses_count_once_without_rereading_stored_quotes(
    spark, tmp_path, monkeypatch
):
    def make_response(response_id, event_id, price):
        market = {"key": "h2h", "outcomes": [{"name": "Owls", "price": price}]}
        bookmaker = {"key": "draftkings", "title": "DraftKings", "markets": [market]}
        body = json.dumps({"data": {"home_team": "Owls", "bookmakers": [bookmaker]}})
        return request | {
            "response_id": response_id,
            "event_id": event_id,
            "body": body,
        }

    def run_refresh(dir_name, *odds_responses, **tables):
        input_dir = write_inputs(
            tmp_path / dir_name, odds_responses=odds_responses, **tables
        )
        wide_df = upkeep.refresh_event_odds(spark, input_dir, f"{tmp_path}/store")
        return collect_sorted_rows(
            wide_df, "event_id", "home_h2h_draftkings_db0", "origin"
        )

    def interrupt(*_):
        raise InterruptedError

    request = {"sport": "pro", "event_id": "e1", "days_back": 0}
    stored_quote = request | {
        "bookmaker_title": "DraftKings",
        "market_key": "h2h",
        "outcome_price": 2.0,
    }
    stored_quote |= {"home_team": "Owls", "outcome_name": "Owls"}
    responses = [
        make_response(1, "e1", 4.0),
        make_response(2, "e2", 5.0),
        make_response(3, "e1", 6.0),
    ]
    assert run_refresh("first", responses[0], odds_quotes=[stored_quote]) == [
        ("e1", 3.0, "updated")
    ]
    assert run_refresh("copied", responses[0]) == [("e1", 3.0, "updated")]
    assert run_refresh("grown", *responses[:2]) == [
        ("e1", 3.0, "kept"),
        ("e2", 5.0, "inserted"),
    ]
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(warehouse.wide_odds, "running_odds", interrupt)
        run_refresh("stopped", *responses)
    resumed_rows = run_refresh("grown since", *responses, make_response(4, "e2", 7.0))
    assert resumed_rows == [("e1", 4.0, "updated"), ("e2", 6.0, "updated")]


def test_odds_upsert_is_correct_after_append_to_same_store(spark, sample, tmp_path):
    for name in ("refresh_event_odds", "upsert_odds", "refresh_event_odds"):
        assert_matches_sql(
            getattr(upkeep, name)(spark, sample, str(tmp_path)), name, sample
        )


def test_query_preserves_existing_temp_views(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.save("numbers", spark.range(3))
    spark.range(7).createOrReplaceTempView("numbers")
    query = "WITH n AS (SELECT id, '{}' FROM numbers) SELECT * FROM n ORDER BY id DESC -- last;"
    assert warehouse.run_query(store, query).collect() == [
        (2, "{}"),
        (1, "{}"),
        (0, "{}"),
    ]
    assert spark.table("numbers").count() == 7


def test_refresh_changes_latest_results_but_not_pinned_results(spark, sample, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    next_batch_dir = tmp_path / "later"
    first_df = upkeep.query_pinned_version(spark, sample, store.root)
    assert_matches_sql(first_df, "query_pinned_version", sample)

    # A batch that deletes all crosswalk rows and overrides leaves every game unmatched.
    second_df = upkeep.query_pinned_version(
        spark, write_inputs(next_batch_dir), store.root
    )
    assert len(store.versions()) == 3
    assert_same_rows(
        collect_sorted_rows(second_df),
        collect_sorted_rows(first_df.where("requested = 'v1'")),
    )


@pytest.mark.parametrize("version", ["unknown", "stopped", "latest"])
def test_rejects_incomplete_version_before_merging(spark, sample, tmp_path, version):
    def fail_after_partial_write(draft):
        draft.save("silver_events_lookup", spark.range(1))
        raise InterruptedError

    store = Store(spark, str(tmp_path))
    with pytest.raises(InterruptedError):
        store.publish("stopped", fail_after_partial_write)
    with pytest.raises(FileNotFoundError, match=version):
        upkeep.query_pinned_version(spark, sample, store.root, version=version)
    assert store.table_names() == store.versions() == []
