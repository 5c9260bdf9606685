"""End-to-end tests of the modelling jobs on the sample tables."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from coverline import Settings
from coverline.jobs import modelling, sql
from coverline.models import cover
from coverline.plans.features import candidate_features, cover_features, feature_sets
from coverline.sources.store import Store
from tests.support import brute_force_auc, run_sql, write_inputs


def table(input_dir, name):
    columns, rows = run_sql(input_dir, sql.build_statement(name))
    return pd.DataFrame(rows, columns=columns)


@pytest.fixture(scope="module")
def large(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def evaluated(spark, large, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("store")))
    return store, sorted(
        modelling.cover_model_evaluation(spark, large, store.root).collect()
    )


def test_cover_model_holdout_auc_is_comparable_to_difference_baseline(evaluated, large):
    store, threshold_rows = evaluated
    examples = table(large, "training_set")
    train, test = (examples[examples.split == split] for split in ("train", "test"))
    scored = store.read("gold_predictions").toPandas()
    label_counts = Counter(zip(test.event_id, test.team_win_ats))
    assert Counter(zip(scored.event_id, scored.trues)) == label_counts

    auc = brute_force_auc(scored.trues, scored.preds)
    baseline_scores = test.team_win_ats_window_7 - test.opponent_team_win_ats_window_7
    assert auc >= brute_force_auc(test.team_win_ats, baseline_scores) - 0.02
    assert abs(scored.preds.mean() - train.team_win_ats.mean()) <= 0.05

    assert [row.threshold for row in threshold_rows[::9]] == [
        scored.preds.min(),
        scored.preds.max(),
    ]
    for row in threshold_rows:
        bets = scored.trues[scored.preds <= row.threshold]
        assert (row.wins, row.losses) == ((bets == 0).sum(), bets.sum())
        assert (row.auc, row.test_rows) == (pytest.approx(auc), len(test))
    assert store.read("gold_roc_curve").count() == scored.preds.nunique() + 1
    assert store.read("gold_histogram").toPandas().row_count.sum() == len(test)


def test_saved_model_scores_new_games_without_refitting(
    spark, evaluated, small, monkeypatch
):
    store, _ = evaluated
    monkeypatch.delattr(cover, "fit_cover_model")
    scored = modelling.score_new_games(spark, small, store.root).toPandas()

    refreshed_sql = sql.build_statement(
        "matchup_features", instead={"team_games": "weekly_refresh"}
    )
    select_list = ", ".join(cover_features())
    _, rows = run_sql(
        small, f"SELECT {select_list} FROM ({refreshed_sql}) WHERE season = 2025"
    )
    features = pd.DataFrame(rows).dropna().to_numpy()
    model = store.read("cover_model_v0").first()
    margins = (
        features - model.means
    ) / model.deviations @ model.weights + model.intercept
    expected = 1 / (
        1 + np.exp(-model.sigmoid_slope * margins - model.sigmoid_intercept)
    )
    assert len(expected) > 0 and set(scored.model_version) == {"v0"}
    assert sorted(scored.preds) == pytest.approx(sorted(expected), abs=1e-12)


def test_over_model_auc_is_comparable_to_sum_baseline(spark, large):
    games = (
        table(large, "matchup_features")
        .filter(regex="over_(win|margin_abs_)|^season")
        .dropna()
    )
    test = games[games.season == 2024]
    scored = modelling.over_model(spark, large).toPandas()
    baseline_auc = brute_force_auc(
        test.over_win, test.over_win_window_7 + test.opponent_over_win_window_7
    )
    assert len(scored) == len(test)
    assert brute_force_auc(scored.trues, scored.preds) >= baseline_auc - 0.02
    assert (
        abs(scored.preds.mean() - games.over_win[games.season != 2024].mean()) <= 0.05
    )


def test_bet_sheet_lists_correct_line_for_each_scored_game(spark, small):
    games = table(small, "matchup_features").dropna(
        subset=[*cover_features(), "team_win_ats"]
    )
    games = games[games.season == 2024]
    sheet = modelling.bet_sheet(spark, small).toPandas()
    actual = sheet[["league", "event_id", "home_team", "away_team", "spread"]]
    expected = games[["sport", "event_id", "team_name", "opponent", "team_spread"]]
    assert sorted(actual.to_numpy().tolist()) == sorted(expected.to_numpy().tolist())
    has_standard_price = sheet.event_id.isin(
        games.event_id[games.team_spread_price == 1.91]
    )
    assert set(sheet.odds[has_standard_price]) == {-110}
    assert sheet.output.between(0, 1, inclusive="neither").all()


def test_linear_svm_minimizes_and_reports_objective(spark, small):
    train = table(small, "standardize_features").query("split == 'train'")
    signs = 2 * train[["team_win_ats"]].to_numpy() - 1
    signed = train[cover_features()].assign(intercept=1.0) * signs
    terms = (
        modelling.linear_svm(spark, small)
        .toPandas()
        .set_index("term")
        .loc[signed.columns]
    )

    def objective(weights):
        return (
            weights[:-1] @ weights[:-1] / 2
            + np.maximum(0, 1 - signed.to_numpy() @ weights).sum()
        )

    weights = terms.weight.to_numpy()
    assert terms.objective.tolist() == pytest.approx([objective(weights)] * 9)
    perturbed_weights = weights + np.random.default_rng(0).normal(0, 0.02, (2000, 9))
    assert min(map(objective, perturbed_weights)) >= objective(weights) * (1 - 1e-5)


def test_mean_calibrated_probability_equals_cover_rate(spark, small):
    rows = modelling.calibrate_margins(spark, small).toPandas()
    assert len(rows) == (table(small, "training_set").split == "train").sum()
    assert np.allclose(
        rows.preds, 1 / (1 + np.exp(-rows.slope * rows.margin - rows.intercept))
    )
    assert rows.preds.mean() == pytest.approx(rows.trues.mean(), abs=1e-6)


def test_last_walk_forward_fold_matches_logistic_model(spark, small):
    last_fold = (
        modelling.walk_forward_backtest(spark, small).where("season = 2024").toPandas()
    )
    scored = modelling.logistic_cover_model(spark, small).toPandas()
    assert len(scored) > 0
    assert sorted(last_fold.preds) == pytest.approx(sorted(scored.preds), abs=1e-7)


def test_per_sport_models_are_saved(spark, small, tmp_path):
    examples = table(small, "training_set")
    scored_df = modelling.per_sport_models(spark, small, str(tmp_path))
    assert scored_df.count() == sum(examples.split == "test")
    models_df = (
        Store(spark, str(tmp_path))
        .read("sport_models_v0")
        .select("sport", "train_rows")
    )
    assert dict(models_df.collect()) == Counter(
        examples.sport[examples.split == "train"]
    )


@pytest.mark.parametrize(
    "name, last_column",
    [
        ("linear_svm", "train_rows"),
        ("calibrate_margins", "preds"),
        ("cover_model_evaluation", "test_covers"),
        ("walk_forward_backtest", "train_rows"),
        ("score_new_games", "preds"),
        ("score_upcoming_games", "preds"),
        ("compare_feature_sets", "test_auc"),
    ],
)
def test_empty_input_returns_empty_result_with_schema(
    spark, tmp_path, name, last_column
):
    result_df = getattr(modelling, name)(spark, write_inputs(tmp_path))
    assert result_df.isEmpty() and result_df.columns[-1] == last_column


def test_cover_model_uses_best_penalty_from_cross_validation(spark, small):
    feature_cols = ("team_spread_abs", "team_win_window_5")
    settings = Settings(penalties=(0.001, 0.1), cover_features=feature_cols)
    cv_results = modelling.cover_model_cv_results(spark, small, settings).toPandas()
    scored = modelling.cover_model(spark, small, settings=settings).toPandas()
    games = table(small, "matchup_features").dropna(
        subset=[*feature_cols, "team_win_ats"]
    )
    assert Counter(scored.event_id) == Counter(games[games.season == 2024].event_id)
    assert set(scored.best_c) == {cv_results[cv_results.c_rank == 1].c.min()}
    assert scored.preds.between(0, 1).all()


def test_model_features_are_configurable_from_candidates(spark, small):
    feature_cols = ("opponent_over_win_window_3", "team_spread_abs")
    weights_df = modelling.linear_svm(
        spark, small, Settings(cover_features=feature_cols)
    )
    assert [row.term for row in weights_df.collect()] == [*feature_cols, "intercept"]
    with pytest.raises(ValueError, match="team_score"):
        cover_features(Settings(cover_features=("team_score",)))


def test_each_feature_set_is_fitted_evaluated_and_saved_using_its_non_null_rows(
    spark, small, tmp_path
):
    comparison = modelling.compare_feature_sets(spark, small, str(tmp_path)).toPandas()
    matchups = table(small, "matchup_features")
    expected_sets = {
        "default": cover_features(),
        "all": candidate_features(),
        "wins": ["team_spread_abs", "team_win_window_5", "opponent_team_win_window_5"],
    }
    assert set(comparison.feature_set) == set(expected_sets)
    for name, feature_cols in expected_sets.items():
        terms = comparison[comparison.feature_set == name]
        assert list(terms.term) == [*feature_cols, "intercept"]
        (metrics,) = (
            terms.drop(columns=["term", "weight"]).drop_duplicates().itertuples()
        )
        games = matchups.dropna(subset=[*feature_cols, "team_win_ats"])
        train = games[games.season != 2024]
        test = games[games.season == 2024]
        assert (metrics.train_rows, metrics.test_rows) == (len(train), len(test))

        scaled = (games[feature_cols] - train[feature_cols].mean()) / train[
            feature_cols
        ].std(ddof=0)
        design = scaled.assign(intercept=1.0)
        weights = terms.weight.to_numpy()
        margins = (design.loc[test.index] * weights).sum(axis=1)
        assert metrics.test_auc == pytest.approx(
            brute_force_auc(test.team_win_ats, margins)
        )

        signed = (
            design.loc[train.index].mul(2 * train.team_win_ats - 1, axis=0).to_numpy()
        )
        candidates = np.vstack(
            [
                weights,
                np.random.default_rng(0).normal(weights, 0.01, (500, len(weights))),
            ]
        )
        hinge_losses = np.maximum(0, 1 - signed @ candidates.T).sum(axis=0)
        fitted_loss, *perturbed_losses = (candidates[:, :-1] ** 2).sum(
            axis=1
        ) / 2 + metrics.best_c * hinge_losses
        assert min(perturbed_losses) >= fitted_loss * (1 - 1e-5)

        model = Store(spark, str(tmp_path)).read(f"cover_model_v0-{name}").first()
        assert (model.features, model.c) == (feature_cols, metrics.best_c)
        assert model.means == pytest.approx(list(train[feature_cols].mean()))
        assert model.validation_auc == metrics.validation_auc


def test_feature_sets_include_default_and_configured_sets():
    settings = Settings.from_json('{"feature_sets": {"line": ["team_spread_abs"]}}')
    assert feature_sets(settings) == {
        "default": cover_features(),
        "line": ["team_spread_abs"],
    }


@pytest.mark.parametrize("chosen", [[], ["team_spread_abs", "team_score"]])
def test_invalid_feature_set_is_rejected_before_reading_inputs(spark, tmp_path, chosen):
    settings = Settings(feature_sets={"mine": chosen})
    with pytest.raises(ValueError, match="mine"):
        modelling.compare_feature_sets(spark, str(tmp_path / "gone"), settings=settings)
