"""The cover model: a tuned linear classifier with sigmoid-calibrated probabilities."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    expr,
    floor,
    from_json,
    inline,
    lit,
    stddev_pop,
    struct,
    when,
)

from coverline.models.evaluation import area_under_roc, with_class_counts
from coverline.models.fitting import FitProblem, fit_all
from coverline.models.linear import (
    LinearModel,
    Scaling,
    TrainingData,
    select_by_season,
    sigmoid,
)
from coverline.models.newton import HINGE, Loss
from coverline.runtime import create_small_dataframe

MARGIN_BLOCKS_PER_UNIT = 4096

_SAVED_SCHEMA = """
    features array<string>, means array<double>, deviations array<double>, weights array<double>,
    intercept double, sigmoid_slope double, sigmoid_intercept double, c double,
    validation_auc double"""


class Calibration(NamedTuple):
    """Platt scaling: a linear mapping from margin to log odds (Platt, 1999)."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, rows: DataFrame, label: str) -> Calibration:
        """Fit the slope and intercept that minimize log loss on the ``margin`` column."""
        margins_df = rows.select(
            array_to_vector(array("margin")).alias("features"), label
        )
        model = LogisticRegression(labelCol=label).fit(margins_df)
        return cls(float(model.coefficients[0]), model.intercept)

    def probability(self, margin: Column) -> Column:
        """Return the probability of label 1 for the given margin."""
        return sigmoid(margin * self.slope + self.intercept)


@dataclass(frozen=True)
class CoverModel:
    """Scaling, classifier and calibration, with the selected penalty and its validation AUC."""

    classifier: LinearModel
    calibration: Calibration
    penalty: float
    validation_auc: float | None = None

    def probability(self) -> Column:
        """Return the probability that the home team covers the spread."""
        return self.calibration.probability(self.classifier.margin())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame at full precision."""
        scaling = self.classifier.scaling
        classifier = self.classifier
        record = (
            scaling.features,
            scaling.means,
            scaling.deviations,
            classifier.weights,
            classifier.intercept,
            *self.calibration,
            self.penalty,
            self.validation_auc,
        )
        return create_small_dataframe(spark, [record], _SAVED_SCHEMA)

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> CoverModel:
        """Deserialize a model from the output of ``to_frame``."""
        row = model_df.first()
        scaling = Scaling(row.features, row.means, row.deviations)
        calibration = Calibration(row.sigmoid_slope, row.sigmoid_intercept)
        classifier = LinearModel(scaling, row.weights, row.intercept)
        return cls(classifier, calibration, row.c, row.asDict().get("validation_auc"))


class Trial(NamedTuple):
    """A penalty and its held-out season, which is None for a fit on all seasons."""

    penalty: float
    left_out: int | None


def can_cross_validate(data: TrainingData) -> bool:
    """Return whether at least two seasons contain both labels, so every fold can be trained."""
    return sum(data.only([season]).has_both_labels for season in data.seasons) >= 2


def fit_trials(
    data: TrainingData,
    penalties: Sequence[float],
    loss: Loss = HINGE,
    with_refits: bool = False,
) -> dict[Trial, LinearModel]:
    """Fit a classifier per penalty and held-out season, if the training split has both labels."""
    held_out_seasons = [*data.seasons, None] if with_refits else data.seasons
    problems = {
        Trial(float(penalty), season): FitProblem(data.without(season), loss, penalty)
        for penalty in penalties
        for season in held_out_seasons
        if data.without(season).has_both_labels
    }
    return dict(zip(problems, fit_all(list(problems.values())), strict=True))


def search_results(
    data: TrainingData, penalties: Sequence[float], trials: Mapping[Trial, LinearModel]
) -> DataFrame:
    """Return training and validation AUC per fold, with each penalty's mean, stddev and rank.

    The window functions process only one row per penalty and season.
    """
    fold_sizes = [
        (float(penalty), season, data.without(season).size, data.only([season]).size)
        for penalty in dict.fromkeys(penalties)
        for season in data.seasons
    ]
    schema = "c double, season int, train_rows bigint, validation_rows bigint"
    folds_df = create_small_dataframe(data.examples.sparkSession, fold_sizes, schema)
    summary_cols = {
        f"{name}_{metric}": statistic(metric).over(_folds_window("season"))
        for metric in ("train_auc", "validation_auc")
        for name, statistic in (("mean", avg), ("std", stddev_pop))
    }
    mean_auc = col("mean_validation_auc")
    rank = F.rank().over(
        Window.partitionBy("season").orderBy(mean_auc.desc_nulls_last())
    )
    auc_df = (
        _compute_fold_aucs(data, trials)
        .groupBy("c", col("fold").alias("season"))
        .agg(
            expr("max(auc) FILTER (WHERE NOT is_left_out) AS train_auc"),
            expr("max(auc) FILTER (WHERE is_left_out) AS validation_auc"),
        )
    )
    return (
        folds_df.join(auc_df, ["c", "season"], "left")
        .withColumns(summary_cols)
        .withColumn("c_rank", when(mean_auc.isNotNull(), rank))
    )


def _compute_fold_aucs(
    data: TrainingData, trials: Mapping[Trial, LinearModel]
) -> DataFrame:
    """Compute ``auc`` per ``(c, fold, is_left_out)``, scoring with all classifiers in one pass.

    Only the order of margins matters, so each classifier's weights are normalized to unit length.
    Its scores then have a standard deviation near 1 regardless of the penalty, so n rows can be
    split into about sqrt(n) buckets.
    """
    scoring_params = []
    for (penalty, held_out_season), model in trials.items():
        if held_out_season is not None:
            unit_weights = np.divide(model.weights, np.linalg.norm(model.weights) or 1)
            params = {
                "means": model.scaling.means,
                "slopes": list(unit_weights / model.scaling.deviations),
            }
            scoring_params.append({"c": penalty, "fold": held_out_season, **params})
    schema = (
        "array<struct<c double, fold int, means array<double>, slopes array<double>>>"
    )
    terms = (
        f"(`{name}` - means[{n}]) * slopes[{n}]" for n, name in enumerate(data.features)
    )
    scored_df = (
        data.rows()
        .select("*", inline(from_json(lit(json.dumps(scoring_params)), schema)))
        .selectExpr(
            "c",
            "fold",
            "season = fold AS is_left_out",
            f"{' + '.join(terms)} AS score",
            f"`{data.label}` AS trues",
        )
    )
    bucket = floor(col("score") * math.sqrt(data.size) / 4)
    return area_under_roc(
        with_class_counts(scored_df), ["c", "fold", "is_left_out"], "score", bucket
    )


def select_best_penalty(
    data: TrainingData, trials: Mapping[Trial, LinearModel]
) -> tuple[float, float]:
    """Return the best penalty and its mean validation AUC. Ties go to the smallest penalty.

    Only validation rows are ranked; each fold's training rows are skipped.
    """
    validation_df = _compute_fold_aucs(data, trials).where(
        "is_left_out AND auc IS NOT NULL"
    )
    mean_auc_df = validation_df.select(
        "c", avg("auc").over(_folds_window("fold")).alias("quality")
    )
    return tuple(mean_auc_df.orderBy(desc("quality"), "c").first())


def _folds_window(season: str) -> WindowSpec:
    """Return a window over a penalty's folds, ordered so that equal AUCs give identical means."""
    window = Window.partitionBy("c").orderBy(season)
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_out_of_fold_margins(
    data: TrainingData, trials: Mapping[Trial, LinearModel], penalty: float
) -> DataFrame:
    """Add a ``margin`` to each example, using the classifier that held out its season."""
    margins = {
        season: trials[Trial(penalty, season)].margin() for season in data.seasons
    }
    return data.rows().withColumn("margin", select_by_season(margins))


def fit_cover_model(
    data: TrainingData, penalties: Sequence[float], loss: Loss = HINGE
) -> CoverModel | None:
    """Tune, refit and calibrate the model. Return None unless two seasons each have both labels.

    Ties go to the smallest penalty. Refits for all penalties share the grid search's data passes,
    which is cheaper than a second series of passes for the selected penalty.
    """
    if not can_cross_validate(data):
        return None
    trials = fit_trials(data, penalties, loss, with_refits=True)
    best_penalty, validation_auc = select_best_penalty(data, trials)
    calibration = Calibration.fit(
        with_out_of_fold_margins(data, trials, best_penalty), data.label
    )
    return CoverModel(
        trials[Trial(best_penalty, None)], calibration, best_penalty, validation_auc
    )


def compute_margin_auc(
    classifier: LinearModel, examples: DataFrame
) -> tuple[int, float | None]:
    """Return the number of ``examples`` and the exact AUC of their margins against ``trues``.

    Bucket width scales with the weight norm, so strong regularization does not skew all rows into
    a single bucket.
    """
    scored_df = examples.select(classifier.margin().alias("margin"), "trues")
    weight_norm = math.hypot(*classifier.weights) or 1
    bucket = floor(
        (col("margin") - classifier.intercept) / weight_norm * MARGIN_BLOCKS_PER_UNIT
    )
    auc_df = area_under_roc(with_class_counts(scored_df), [], "margin", bucket)
    return tuple(auc_df.selectExpr("zeroifnull(positives + negatives)", "auc").first())


def compare_models(
    models: Mapping[str, CoverModel], examples: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, str | None]:
    """Return each model's ``preds`` and exact ``auc`` on the examples, and the best version.

    The first model is selected on a tie, or if ``trues`` is missing a class. If ``models`` is
    empty, the result has no rows.
    """
    entries = [
        struct(lit(version), model.probability()) for version, model in models.items()
    ]
    scores = array(*entries).cast("array<struct<model_version string, preds double>>")
    scored_df = examples.select("*", inline(scores)).select(
        "model_version", *keys, "trues", "preds"
    )
    auc_df = area_under_roc(with_class_counts(scored_df), ["model_version"])
    aucs = dict(auc_df.select("model_version", "auc").collect())
    auc_cases = (
        when(col("model_version") == version, auc) for version, auc in aucs.items()
    )
    scored_df = scored_df.withColumn(
        "auc", coalesce(*auc_cases, lit(None).cast("double"))
    )
    return scored_df, max(
        models, key=lambda version: aucs.get(version) or 0, default=None
    )
