"""Tests for scoring upcoming games."""

from __future__ import annotations

import numpy as np
import pytest

from coverline import cli
from coverline.functions.times import timestamp
from coverline.jobs import modelling
from coverline.models import cover
from coverline.models.linear import LinearModel, Scaling
from coverline.plans import snapshots
from coverline.plans.features import cover_features
from coverline.sources.store import Store
from tests.league import CROSSWALK, event, make_game, make_quote
from tests.rough_data import write_dirty_copy
from tests.support import (
    assert_matches_sql,
    parse_datetime,
    make_input_df,
    collect_sorted_rows,
    write_inputs,
)

# Kickoff time of week 5 in the synthetic league.
NOW = "2022-10-16 17:00"


def make_bookmaker(*outcomes, title="DraftKings", market="spreads"):
    fields = ("outcome_name", "outcome_point", "outcome_price")
    records = [
        outcome and dict(zip(fields, outcome, strict=True)) for outcome in outcomes
    ]
    return {
        "bookmaker_title": title,
        "markets": [None, {"market_key": market, "outcomes": records}],
    }


def make_snapshot(
    snapshot_id, event_id, taken="2022-10-15", received=None, start=NOW, **overrides
):
    return {
        "snapshot_id": snapshot_id,
        "sport": "pro",
        "event_id": event_id,
        "snapshot_time": parse_datetime(taken),
        "received_at": parse_datetime(received or taken),
        "commence_time": parse_datetime(start),
        "home_team": "Owls",
        "away_team": "Foxes",
        "bookmakers": [make_bookmaker(("Owls", -3.0, 2.0))],
    } | overrides


def get_open_games(spark, *records):
    return snapshots.open_games(
        make_input_df(spark, "odds_snapshots", records), timestamp(NOW)
    )


def test_open_games_uses_latest_received_snapshot(spark):
    games_df = get_open_games(
        spark,
        make_snapshot(1, "tied"),
        make_snapshot(2, "tied"),
        make_snapshot(2, "tied"),
        make_snapshot(3, "tied", taken="2022-10-14", received="2022-10-16"),
        make_snapshot(4, "late"),
        make_snapshot(5, "late", taken="2022-10-16", received=NOW),
        make_snapshot(6, "advanced"),
        make_snapshot(7, "advanced", start="2022-10-16 12:00"),
        make_snapshot(8, "postponed", start="2022-10-16 12:00"),
        make_snapshot(9, "postponed"),
    )
    assert collect_sorted_rows(games_df, "event_id", "snapshot_id") == [
        ("late", 4),
        ("postponed", 9),
        ("tied", 2),
    ]


def test_spread_averages_primary_bookmaker_quotes_for_home_team(spark):
    bookmakers = [
        None,
        {"bookmaker_title": "DraftKings"},
        make_bookmaker(("Owls", -3.0, None), ("Foxes", 3.0, 9.0), None),
        make_bookmaker(("Owls", -4.0, 1.5), ("Owls", float("nan"), 2.5)),
        make_bookmaker(("Owls", -9.0, 9.0), title="FanDuel"),
        make_bookmaker(("Owls", None, 9.0), market="h2h"),
    ]
    games_df = get_open_games(
        spark,
        make_snapshot(1, "a", bookmakers=bookmakers),
        make_snapshot(2, "b", bookmakers=None),
        make_snapshot(3, "c", home_team=None),
    )
    expected = [("a", -3.5, 2.0), ("b", None, None), ("c", None, None)]
    assert (
        collect_sorted_rows(games_df, "event_id", "spread", "spread_price") == expected
    )


def test_named_model_scores_with_its_own_features_from_prior_games(
    spark, tmp_path, monkeypatch
):
    # The Owls lose in weeks 1, 2 and 5. Week 5 starts at the as-of time and must be excluded.
    scores = {1: "0", 2: "0", 3: "30", 4: "30", 5: "0"}
    ambiguous_mappings = [
        {"sport": "pro", "sports_ref_name": team, "sports_odds_name": "Kites"}
        for team in ("ash", "zed")
    ]
    input_dir = write_inputs(
        tmp_path / "in",
        team_crosswalk=[*CROSSWALK, *CROSSWALK, *ambiguous_mappings],
        team_scores=[
            row for week, score in scores.items() for row in make_game(week, score)
        ],
        feed_events=[event(week) for week in scores],
        odds_quotes=[make_quote(week, "Owls", -3.0) for week in scores],
        odds_snapshots=[
            make_snapshot(1, "former name", away_team="Cubs"),
            make_snapshot(2, "no name", away_team=None),
            make_snapshot(3, "shared name", away_team="Kites"),
        ],
    )
    feature_cols = [
        "team_spread_abs",
        "team_win_window_3",
        "opponent_team_win_window_3",
    ]
    classifier = LinearModel(
        Scaling(feature_cols, [0.0] * 3, [1.0] * 3), [1.0, -3.0, -3.0], 0.0
    )
    store = Store(spark, str(tmp_path / "store"))
    model = cover.CoverModel(classifier, cover.Calibration(1.0, 0.0), 1.0)
    store.save("cover_model_mine", model.to_frame(spark))
    monkeypatch.delattr(cover, "fit_cover_model")
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    options = ["--as-of", "2022-10-16T13:00-04:00", "--model-version", "mine"]
    cli.main(
        ["score_upcoming_games", "--input", input_dir, "--store", store.root, *options]
    )
    scores_df = store.read("gold_upcoming_scores")
    assert collect_sorted_rows(scores_df, "event_id", *feature_cols, "preds") == [
        ("former name", 3.0, 2 / 3, 1 / 3, 0.5),
        ("no name", 3.0, 2 / 3, None, None),
        ("shared name", 3.0, 2 / 3, None, None),
    ]
    assert set(collect_sorted_rows(scores_df, "as_of", "model_version")) == {
        (parse_datetime(NOW), "mine")
    }


def test_trains_model_for_empty_store_and_scores_games_with_all_features(
    spark, data_root, tmp_path
):
    sample = str(data_root / "sf0.01")
    result_df = modelling.score_upcoming_games(spark, sample, str(tmp_path))
    assert_matches_sql(result_df.drop("preds"), "upcoming_games", sample)

    scores_pdf = result_df.toPandas()
    model_row = Store(spark, str(tmp_path)).read("cover_model_v0").first()
    scaled = (
        scores_pdf[cover_features()].to_numpy() - model_row.means
    ) / model_row.deviations
    margins = scaled @ model_row.weights + model_row.intercept
    expected = 1 / (
        1 + np.exp(-model_row.sigmoid_slope * margins - model_row.sigmoid_intercept)
    )
    assert scores_pdf.preds.notna().any()
    assert list(scores_pdf.preds) == pytest.approx(
        list(expected), abs=1e-12, nan_ok=True
    )


def test_missing_model_returns_games_with_null_predictions(spark, data_root, tmp_path):
    dirty_dir = write_dirty_copy(data_root / "sf0.001", tmp_path)
    result_df = modelling.score_upcoming_games(
        spark, dirty_dir, model_version="unknown"
    )
    assert_matches_sql(result_df.drop("preds"), "upcoming_games", dirty_dir)
    assert set(collect_sorted_rows(result_df, "preds")) == {(None,)}
