"""Tests that multi-step jobs compute shared intermediate results only once."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from coverline import Settings
from coverline.jobs import modelling, upkeep
from coverline.models import cover
from coverline.models.linear import LinearModel, Scaling
from coverline.models.registry import ModelRegistry
from coverline.sources.store import Store
from tests.league import CROSSWALK, event, make_game, make_quote
from tests.support import collect_sorted_rows, write_inputs


def write_league_inputs(input_dir, point=-2.5):
    """Write input tables for five games, each won by the home team by three points."""
    return write_inputs(
        input_dir,
        team_crosswalk=CROSSWALK,
        team_scores=[row for week in range(5) for row in make_game(week)],
        feed_events=map(event, range(5)),
        odds_quotes=[make_quote(week, "Owls", point) for week in range(5)],
    )


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of every Parquet write during the test."""
    captured_plans = []

    def capture_plan_and_write(
        writer, path, original_write=DataFrameWriter.parquet, **options
    ):
        captured_plans.append(writer._df._jdf.queryExecution().simpleString())
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return captured_plans


def test_scoring_new_games_computes_form_once_for_both_teams(store, tmp_path, plans):
    classifier = LinearModel(
        Scaling(["opponent_team_win_window_3"], [0.0], [1.0]), [1.0], 0.0
    )
    ModelRegistry(store).save(
        "v0", cover.CoverModel(classifier, cover.Calibration(1.0, 0.0), 1.0)
    )
    input_dir = write_league_inputs(tmp_path / "inputs")
    settings = Settings(current_season=2022)
    scores_df = modelling.score_new_games(store.spark, input_dir, store.root, settings)
    assert collect_sorted_rows(scores_df, "event_id", "spread", "preds") == [
        ("e3", -2.5, 0.5),
        ("e4", -2.5, 0.5),
    ]
    (form_plan,) = [plan for plan in plans if "lag(metrics" in plan]
    assert form_plan.count("FileScan") == 2 and "Join" not in form_plan


def count_history_aggregations(plans):
    """Count the plans that average historical quotes, excluding those over an incremental batch."""
    return sum("partial_avg" in plan and "renewed_0" not in plan for plan in plans)


@pytest.mark.parametrize(
    "job", [modelling.promote_cover_model, modelling.score_new_games]
)
def test_initial_training_reuses_wide_odds_from_refresh(store, tmp_path, plans, job):
    job(store.spark, write_league_inputs(tmp_path / "inputs"), store.root)
    assert count_history_aggregations(plans) == 1


def test_failed_refresh_does_not_hang_training(store, tmp_path):
    with pytest.raises(FileNotFoundError):
        modelling.promote_cover_model(store.spark, str(tmp_path / "absent"), store.root)


def test_refresh_reuses_odds_from_newly_pinned_version(store, tmp_path, plans):
    result_df = upkeep.query_pinned_version(
        store.spark, write_league_inputs(tmp_path / "inputs"), store.root
    )
    assert collect_sorted_rows(result_df, "requested", "home_covers") == [
        ("latest", 5),
        ("v1", 5),
    ]
    assert count_history_aggregations(plans) == 1


def test_refresh_does_not_reuse_odds_pinned_from_different_inputs(store, tmp_path):
    upkeep.publish_silver(
        store.spark, write_league_inputs(tmp_path / "earlier", point=-7.0), store.root
    )
    result_df = upkeep.query_pinned_version(
        store.spark, write_league_inputs(tmp_path / "inputs"), store.root
    )
    assert collect_sorted_rows(result_df, "requested", "home_covers") == [
        ("latest", 5),
        ("v1", 0),
    ]
