"""Tests for model promotion and prediction settlement."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from coverline.jobs import modelling, sql
from coverline.models import cover
from coverline.models.linear import LinearModel, Scaling
from coverline.models.registry import ModelRegistry
from coverline.plans import settlement
from coverline.plans.features import cover_features
from coverline.runtime import create_small_dataframe
from coverline.sources.store import Store
from tests.league import CROSSWALK, event, make_game
from tests.support import (
    assert_matches_sql,
    parse_datetime,
    brute_force_auc,
    collect_sorted_rows,
    run_sql,
    write_inputs,
)
from tests.test_upcoming import make_snapshot


def make_cover_model(weight):
    classifier = LinearModel(Scaling(["form"], [0.0], [1.0]), [weight], 0.0)
    return cover.CoverModel(classifier, cover.Calibration(1.0, 0.0), 1.0)


def test_best_model_is_served_after_interrupted_promotion(
    spark, data_root, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    sample_dir = str(data_root / "sf0.01")
    store = Store(spark, str(tmp_path))
    registry = ModelRegistry(store)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ModelRegistry, "promote", raise_interrupted)
        modelling.promote_cover_model(spark, sample_dir, store.root)
    assert registry.load() is None
    monkeypatch.delattr(cover, "fit_cover_model")
    scored_pdf = modelling.promote_cover_model(spark, sample_dir, store.root).toPandas()

    columns, rows = run_sql(
        sample_dir,
        sql.build_statement("training_set", {"team_games": "weekly_refresh"}),
    )
    examples_pdf = pd.DataFrame(rows, columns=columns)
    test_pdf = examples_pdf[examples_pdf.season == 2025]
    auc_by_version = {}
    for version, version_pdf in scored_pdf.groupby("model_version"):
        saved_model = store.read(f"cover_model_{version}").first()
        scaled_features = (
            test_pdf[cover_features()].to_numpy() - saved_model.means
        ) / saved_model.deviations
        margins = scaled_features @ saved_model.weights + saved_model.intercept
        expected = 1 / (
            1
            + np.exp(
                -saved_model.sigmoid_slope * margins - saved_model.sigmoid_intercept
            )
        )
        auc_by_version[version] = brute_force_auc(version_pdf.trues, version_pdf.preds)
        assert sorted(version_pdf.preds) == pytest.approx(sorted(expected), abs=1e-12)
        assert list(version_pdf.auc.unique()) == pytest.approx(
            [auc_by_version[version]]
        )
    train_pdf = examples_pdf[examples_pdf.season < 2025]
    assert saved_model.means == pytest.approx(list(train_pdf[cover_features()].mean()))
    assert [saved_model.data_version] == store.versions()
    best_version = "v1" if auc_by_version["v1"] > auc_by_version["v0"] else "v0"
    assert (
        set(scored_pdf.model_version[scored_pdf.serving])
        == {best_version}
        == {registry.name_of()}
    )

    modelling.score_upcoming_games(
        spark, sample_dir, store.root, model_version="serving"
    )
    settled_df = modelling.settle_predictions(spark, sample_dir, store.root)
    assert_matches_sql(settled_df.drop("preds"), "settled_games", sample_dir)
    score_columns = ("event_id", "preds", "as_of", "model_version")
    track_record = collect_sorted_rows(store.read("gold_track_record"), *score_columns)
    assert (
        track_record
        == collect_sorted_rows(store.read("gold_upcoming_scores"), *score_columns)
        and track_record[0][-1] == best_version
    )


def test_challenger_requires_strictly_higher_auc(spark):
    games_df = create_small_dataframe(
        spark, [(1, -1.0, 0), (2, 1.0, 1)], "id int, form double, trues int"
    )

    def select_best_model(examples_df=games_df, **weights):
        models = {
            version: make_cover_model(weight) for version, weight in weights.items()
        }
        scored_df, best_version = cover.compare_models(models, examples_df, ["id"])
        return best_version, {auc for (auc,) in collect_sorted_rows(scored_df, "auc")}

    assert select_best_model(old=-1.0, new=1.0) == ("new", {0.0, 1.0})
    assert select_best_model(old=2.0, new=1.0) == ("old", {1.0})
    assert select_best_model(games_df.where("trues = 1"), old=-1.0, new=1.0) == (
        "old",
        {None},
    )
    assert select_best_model(games_df.limit(0), new=-1.0) == ("new", set())
    assert select_best_model() == (None, set())


def test_resaving_version_does_not_change_serving_model(spark, tmp_path):
    registry = ModelRegistry(Store(spark, str(tmp_path)))
    with pytest.raises(FileNotFoundError):
        registry.promote("mine")
    registry.save("mine", make_cover_model(1.0), data_version="a")
    registry.promote("mine")
    registry.save("mine", make_cover_model(2.0), data_version="b")
    assert [registry.load(name).classifier.weights for name in ("serving", "mine")] == [
        [1],
        [2],
    ]
    assert registry.load("mine", data_version="a") is None


def test_settlement_assigns_first_matching_status(spark):
    cases = {
        "void": (-3.0, [("Owls", "24", "20"), ("Foxes", None, "Canceled")], None, None),
        "open": (
            None,
            [("Owls", "24", None), ("Kites", "1", "0"), (None, "1", "0")],
            None,
            None,
        ),
        "disputed": (None, [("Owls", "24", "20"), ("Foxes", "24", "20")], None, None),
        "no_line": (None, [("Owls", "24", "20")], 4, None),
        "cover": (
            -3.5,
            [("Owls", "24.0", "20"), ("Foxes", "20", "24"), ("Owls", "?", "1")],
            4,
            1,
        ),
        "push": (3.0, [("Foxes", "10", "7")], -3, 0),
        "miss": (-0.5, [("Owls", "7", "7")], 0, 0),
    }
    base_schema = "sport string, event_id string, home_team string"
    predictions = [
        ("pro", status, "Owls", "Foxes", case[0]) for status, case in cases.items()
    ]
    score_reports = [
        ("pro", status, *report) for status, case in cases.items() for report in case[1]
    ]
    settled_df = settlement.settled(
        create_small_dataframe(
            spark, predictions, f"{base_schema}, away_team string, spread double"
        ),
        create_small_dataframe(
            spark, score_reports, f"{base_schema}, home_score string, away_score string"
        ),
    )
    expected = sorted((status, status, *case[2:]) for status, case in cases.items())
    assert (
        collect_sorted_rows(settled_df, "event_id", "status", "home_margin", "trues")
        == expected
    )


def test_later_runs_settle_open_games_without_duplicates(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    snapshots = [
        make_snapshot(1, "e5"),
        make_snapshot(2, "e6", taken="2022-10-22", start="2022-10-23 17:00"),
    ]
    static_tables = {"team_crosswalk": CROSSWALK, "feed_events": [event(5), event(6)]}

    def score_and_settle(run_date, scores):
        input_dir = write_inputs(
            tmp_path / run_date,
            team_scores=scores,
            odds_snapshots=snapshots,
            **static_tables,
        )
        modelling.score_upcoming_games(
            spark,
            input_dir,
            store.root,
            as_of=parse_datetime(run_date),
            model_version="m",
        )
        settled_df = modelling.settle_predictions(spark, input_dir, store.root)
        return collect_sorted_rows(settled_df, "event_id", "status")

    assert score_and_settle("2022-10-16", []) == [("e5", "open")]
    assert score_and_settle("2022-10-23", make_game(5, "30")) == [
        ("e5", "cover"),
        ("e6", "open"),
    ]
    assert score_and_settle("2022-10-30", make_game(6, "24")) == [
        ("e5", "cover"),
        ("e6", "push"),
    ]
    assert collect_sorted_rows(
        store.table("gold_track_record").read_since(2), "event_id", "as_of"
    ) == [("e6", parse_datetime("2022-10-23"))]
