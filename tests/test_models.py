"""Test the classifiers against reference solvers, optimality conditions and a synthetic signal."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, avg, col

from coverline.models import cover, fitting, logistic
from coverline.models.linear import TrainingData, sigmoid
from coverline.models.newton import HINGE, LOGISTIC, NewtonSolver, build_signed_matrix
from coverline.runtime import materialize, create_small_dataframe
from coverline.sources.store import Store
from tests.support import assert_same_rows, brute_force_auc, collect_sorted_rows

FEATURES = ["form", "noise", "constant"]
SCHEMA = (
    "sport string, season int, form double, noise double, constant double, label int"
)


def make_synthetic_examples(count=600):
    """Generate rows where ``form`` drives the label and drifts by season; duplicate 10% of them."""
    rng = np.random.default_rng(1)
    seasons = rng.integers(2020, 2024, count)
    form = rng.integers(0, 8, count) / 7 + (seasons - 2020) / 10
    labels = rng.random(count) < 1 / (1 + np.exp(-3 * (form - 0.7)))
    sports = rng.choice(["big", "big", "big", "small"], count)
    noise = rng.normal(1000, 50, count)
    columns = (sports, seasons, form, noise, np.full(count, 0.1), labels.astype(int))
    records = list(zip(*(column.tolist() for column in columns), strict=True))
    return records + records[: count // 10]


def training_data(spark, records):
    examples_df = materialize(
        create_small_dataframe(spark, records, SCHEMA).coalesce(2)
    )
    return TrainingData.summarize(examples_df, FEATURES, "label")


def split_features_and_labels(records):
    matrix = np.array([record[2:6] for record in records])
    return matrix[:, :-1], matrix[:, -1]


def standardize(values, reference):
    return (values - reference.mean(axis=0)) / np.where(
        np.ptp(reference, axis=0) > 0, reference.std(axis=0), 1
    )


def fit_predict_reference_logistic(records, test_records):
    """Fit L2-regularized logistic regression by gradient descent and score ``test_records``."""
    features, labels = split_features_and_labels(records)
    scaled = standardize(features, features)
    weights = np.zeros(3)
    intercept = 0.0
    for _ in range(3000):
        errors = 1 / (1 + np.exp(-scaled @ weights - intercept)) - labels
        weights -= (scaled.T @ errors + weights) / len(labels)
        intercept -= errors.mean()
    return 1 / (
        1
        + np.exp(
            -standardize(split_features_and_labels(test_records)[0], features) @ weights
            - intercept
        )
    )


@pytest.fixture(scope="module")
def records():
    return make_synthetic_examples()


@pytest.fixture(scope="module")
def data(spark, records):
    return training_data(spark, records)


def test_scaling_from_season_summaries_matches_numpy(data, records):
    features, _ = split_features_and_labels(
        [record for record in records if record[1] != 2021]
    )
    scaling = data.without(2021).scaling()
    assert scaling.means == pytest.approx(features.mean(axis=0), rel=1e-12)
    assert scaling.deviations == pytest.approx(
        [*features.std(axis=0)[:2], 1], rel=1e-12
    )


def test_svm_objective_is_no_worse_than_mllib(data, records):
    problem = fitting.FitProblem(data, HINGE, 0.1)
    (model,) = fitting.fit_all([problem])
    scaled_df = data.scaling().apply(data.rows()).coalesce(1)
    estimator = LinearSVC(regParam=1 / (0.1 * data.size), standardization=False)
    mllib_model = estimator.fit(
        scaled_df.withColumn("features", array_to_vector(array(*FEATURES)))
    )
    features, labels = split_features_and_labels(records)

    def compute_objective(weights, intercept):
        margins = (standardize(features, features) @ weights + intercept) * (
            2 * labels - 1
        )
        return np.dot(weights, weights) / 2 + 0.1 * np.maximum(0, 1 - margins).sum()

    objective = compute_objective(model.weights, model.intercept)
    assert fitting.hinge_objective(problem, model) == pytest.approx(objective, rel=1e-9)
    mllib_objective = compute_objective(
        mllib_model.coefficients.toArray(), mllib_model.intercept
    )
    assert objective <= mllib_objective * (1 + HINGE.tolerance)


def test_svm_reaches_known_minima_on_degenerate_data(spark):
    separable = [("a", 2020, form, 0.0, 0.0, int(form > 0)) for form in (-1.0, 1.0)]
    zero_variance = [("a", 2021, 0.0, 0.0, 0.0, label) for label in (0, 1, 1, 1)]
    data = training_data(spark, separable + zero_variance)
    seasons = (data.only([2020]), data.only([2021]))
    problems = [
        fitting.FitProblem(season, HINGE, c) for season in seasons for c in (0.001, 100)
    ]
    objectives = list(map(fitting.hinge_objective, problems, fitting.fit_all(problems)))
    assert objectives == pytest.approx([0.002 - 0.000002, 0.5, 0.002, 200], rel=1e-4)


@pytest.mark.parametrize("loss", [HINGE, LOGISTIC], ids=["hinge", "logistic"])
def test_newton_solver_converges_on_tiny_separable_imbalanced_and_collinear_data(loss):
    rng = np.random.default_rng(3)
    for _ in range(400):
        count = rng.choice([2, 3, 8, 30, 2000])
        features = (
            rng.integers(0, 3, (count, 8)) * rng.standard_cauchy((count, 1)).round()
        )
        features[:, 1] = features[:, 0]
        log_odds = rng.choice([0, 1, 100]) * features[:, 0] + rng.choice([0, -6])
        labels = np.append([0, 1], (rng.logistic(size=count) < log_odds)[2:])
        signed_matrix = build_signed_matrix(standardize(features, features), labels)
        sample_weight = rng.choice([1, 1000])
        solver = NewtonSolver(loss, rng.choice([0.001, 1]), 8)
        while not solver.finished:
            solver.advance(solver.probe.sums(signed_matrix) * sample_weight)
        assert np.isfinite(solver.probe.point).all()


def test_grid_search_reports_exact_auc_per_fold(spark, records):
    records = records + [("big", 2019, 0.5, 1000.0, 0.1, 1)]
    data = training_data(spark, records)
    penalties = (0.001, 1.0)
    trials = cover.fit_trials(data, penalties)
    results = cover.search_results(data, penalties, trials).collect()
    assert len(results) == 10
    for row in results:
        x_train, y_train = split_features_and_labels(
            [record for record in records if record[1] != row.season]
        )
        x_val, y_val = split_features_and_labels(
            [r for r in records if r[1] == row.season]
        )
        weights = trials[row.c, row.season].weights
        train_scores = (standardize(x_train, x_train) * weights).sum(axis=1)
        val_scores = (standardize(x_val, x_train) * weights).sum(axis=1)
        assert (row.train_rows, row.validation_rows) == (len(x_train), len(x_val))
        assert row.train_auc == pytest.approx(brute_force_auc(y_train, train_scores))
        assert row.validation_auc == pytest.approx(brute_force_auc(y_val, val_scores))
        aucs = [
            fold.validation_auc
            for fold in results
            if fold.c == row.c and fold.season > 2019
        ]
        assert row.mean_validation_auc == pytest.approx(np.mean(aucs))
        assert row.std_validation_auc == pytest.approx(np.std(aucs))
        better_penalties = {
            fold.c
            for fold in results
            if fold.mean_validation_auc > row.mean_validation_auc
        }
        assert row.c_rank == 1 + len(better_penalties)
    best_c, best_auc = min(
        (row.c, row.mean_validation_auc) for row in results if row.c_rank == 1
    )
    assert cover.select_best_penalty(data, trials) == (best_c, pytest.approx(best_auc))


@pytest.mark.parametrize("loss", [HINGE, LOGISTIC], ids=["hinge", "logistic"])
def test_cover_model_recovers_signal_and_round_trips_through_store(
    spark, data, tmp_path, loss
):
    model = cover.fit_cover_model(data.without(2023), (0.01, 1.0), loss)
    saved_df = Store(spark, str(tmp_path)).save("model", model.to_frame(spark))
    assert cover.CoverModel.from_frame(saved_df) == model
    holdout_rows = (
        data.only([2023]).rows().select("label", "form", model.probability()).collect()
    )
    labels, form, preds = np.array(holdout_rows).T
    assert brute_force_auc(labels, preds) > brute_force_auc(labels, form) - 0.02 > 0.65
    assert abs(preds.mean() - labels.mean()) < 0.08


def test_calibration_minimizes_log_loss(data):
    margins_df = data.rows().withColumn("margin", col("form") * 1e-3 + 1)
    calibration = cover.Calibration.fit(margins_df, "label")
    error = calibration.probability(col("margin")) - col("label")
    gradient = margins_df.select(avg(error), avg(error * col("form"))).first()
    assert tuple(gradient) == pytest.approx((0, 0), abs=1e-6)


def test_sigmoid_is_strictly_between_zero_and_one(spark):
    log_odds_df = create_small_dataframe(spark, [(-1e6,), (1e6,), (None,)], "z double")
    (low,), (high,), (null_result,) = collect_sorted_rows(
        log_odds_df.select(sigmoid(col("z")))
    )
    assert 0 < low < high < 1 and null_result is None


def test_fit_returns_none_without_two_seasons_containing_both_classes(spark):
    season_labels = [(2020, 0), (2020, 1), (2021, 1)]
    records = [("a", season, 0.5, 1.0, 1.0, label) for season, label in season_labels]
    data = training_data(spark, records)
    assert cover.fit_cover_model(data, (1.0,)) is None
    assert logistic.fit_logistic(data.only([2021])) is None
    results_df = cover.search_results(data, (1.0,), cover.fit_trials(data, (1.0,)))
    assert collect_sorted_rows(
        results_df, "season", "train_auc", "validation_auc", "c_rank"
    ) == [
        (2020, None, None, None),
        (2021, 0.5, None, None),
    ]


def test_walk_forward_trains_on_earlier_seasons_only(data, records):
    predictions = logistic.walk_forward(data).collect()
    assert len(predictions) == sum(record[1] > 2020 for record in records)
    for season in (2021, 2022, 2023):
        train_records = [record for record in records if record[1] < season]
        rows = [row for row in predictions if row.season == season]
        expected = fit_predict_reference_logistic(train_records, rows)
        assert [row.preds for row in rows] == pytest.approx(expected, abs=1e-10)
        assert {row.train_rows for row in rows} == {len(train_records)}


@pytest.mark.parametrize("max_rows_per_task", [10_000, 300, 0])
def test_fits_one_model_per_sport_in_single_task_or_distributed(
    spark, records, max_rows_per_task
):
    records = records + [("always covers", 2020, 0.5, 1.0, 0.1, 1)]
    examples_df = training_data(spark, records).examples
    models = logistic.fit_per_sport(examples_df, FEATURES, "label", max_rows_per_task)
    sports = ("always covers", "big", "new", "small")
    games = [(sport, 2024, 0.9, 990.0, 0.1, 1) for sport in sports]
    scored_df = logistic.score_per_sport(
        create_small_dataframe(spark, games, SCHEMA), models, FEATURES
    )
    expected = [("always covers", None, 1), ("new", None, 0)]
    for sport in ("big", "small"):
        sport_records = [record for record in records if record[0] == sport]
        expected.append(
            (
                sport,
                float(fit_predict_reference_logistic(sport_records, games[:1])[0]),
                len(sport_records),
            )
        )
    assert_same_rows(
        collect_sorted_rows(scored_df, "sport", "preds", "train_rows"),
        expected,
        within=1e-10,
    )
