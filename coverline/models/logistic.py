"""Logistic regression: one global model, walk-forward models per season, or one model per sport.

All minimize the summed log loss plus the L2 penalty ``||weights||^2 / 2`` on standardized features.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, zeroifnull

from coverline.models.fitting import FitProblem, fit_all
from coverline.models.linear import LinearModel, TrainingData, select_by_season, sigmoid
from coverline.models.newton import LOGISTIC, NewtonSolver, build_signed_matrix
from coverline.operators.hot_keys import MAX_ROWS_PER_TASK, dispatch_by_group_size
from coverline.runtime import materialize, run_concurrently, create_small_dataframe

SPORT_MODEL_SCHEMA = """
    sport string, train_rows bigint, features array<string>, means array<double>,
    deviations array<double>, weights array<double>, intercept double"""


def fit_logistic(data: TrainingData) -> LinearModel | None:
    """Fit a logistic regression model, or return None if either class is missing."""
    return fit_all([FitProblem(data, LOGISTIC)])[0] if data.has_both_labels else None


def walk_forward(data: TrainingData) -> DataFrame:
    """Score each season with a model fitted on earlier ones, adding ``preds`` and ``train_rows``.

    Seasons whose training set lacks either class are dropped.
    """
    train_sets = {season: data.before(season) for season in data.seasons}
    train_sets = {
        season: train for season, train in train_sets.items() if train.has_both_labels
    }
    models = fit_all([FitProblem(train, LOGISTIC) for train in train_sets.values()])
    margin = select_by_season(
        {season: model.margin() for season, model in zip(train_sets, models)}
    )
    train_rows = select_by_season(
        {season: lit(train.size) for season, train in train_sets.items()}
    )
    scores = {
        "preds": sigmoid(margin.cast("double")),
        "train_rows": train_rows.cast("bigint"),
    }
    return data.only(train_sets).rows().withColumns(scores)


def fit_per_sport(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Return one row of scaling and coefficients per sport, null if either class is missing.

    Sports small enough for one task are all fitted in a single stage. Each larger sport gets its
    own distributed fit.
    """
    features = list(features)

    def fit_in_pandas(rows: DataFrame) -> DataFrame:
        def fit(sport_rows: pd.DataFrame) -> pd.DataFrame:
            return _fit_small_sport(sport_rows, features, label)

        return rows.groupBy("sport").applyInPandas(fit, SPORT_MODEL_SCHEMA)

    fit_distributed = partial(_fit_large_sports, features=features, label=label)
    train_df = examples.select("sport", "season", *features, label)
    return dispatch_by_group_size(
        train_df, ["sport"], fit_in_pandas, fit_distributed, max_rows_per_task
    )


def score_per_sport(
    rows: DataFrame, models: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Score each row with its sport's model, adding ``preds`` and ``train_rows``."""
    terms = (
        f"(`{name}` - means[{n}]) / deviations[{n}] * weights[{n}]"
        for n, name in enumerate(features)
    )
    return rows.join(models, "sport", "left").select(
        *rows.columns,
        sigmoid(expr(" + ".join([*terms, "intercept"]))).alias("preds"),
        zeroifnull("train_rows").alias("train_rows"),
    )


def _fit_small_sport(
    rows: pd.DataFrame, features: list[str], label: str
) -> pd.DataFrame:
    model = dict.fromkeys(("means", "deviations", "weights", "intercept"))
    if rows[label].nunique() == 2:
        values = rows[features].to_numpy()
        is_constant = values.min(axis=0) == values.max(axis=0)
        means = np.where(is_constant, values[0], values.mean(axis=0))
        stddevs = np.where(is_constant, 1, values.std(axis=0))
        signed_matrix = build_signed_matrix(
            (values - means) / stddevs, rows[label].to_numpy()
        )
        solver = NewtonSolver(LOGISTIC, 1.0, len(features))
        while not solver.finished:
            solver.advance(solver.probe.sums(signed_matrix))
        *weights, intercept = solver.probe.point
        model.update(
            means=means, deviations=stddevs, weights=weights, intercept=intercept
        )
    sport = rows["sport"].iloc[0]
    return pd.DataFrame(
        [{"sport": sport, "train_rows": len(rows), "features": features, **model}]
    )


def _fit_large_sports(rows: DataFrame, features: list[str], label: str) -> DataFrame:
    """Run a distributed fit for each sport.

    Each sport exceeds the per-task row limit, so there are few enough to list on the driver.
    """
    # Sort by sport so that each fit can skip the other sports' files.
    sorted_df = materialize(rows.orderBy("sport", *features))

    def fit(sport: str) -> tuple:
        data = TrainingData.summarize(
            sorted_df.where(col("sport") == sport), features, label
        )
        model = fit_logistic(data)
        if model is None:
            return sport, data.size, features, None, None, None, None
        scaling = (model.scaling.means, model.scaling.deviations)
        return sport, data.size, features, *scaling, model.weights, model.intercept

    fit_jobs = [
        partial(fit, row.sport)
        for row in sorted_df.select("sport").distinct().collect()
    ]
    return create_small_dataframe(
        rows.sparkSession,
        run_concurrently(rows.sparkSession, fit_jobs),
        SPORT_MODEL_SCHEMA,
    )
