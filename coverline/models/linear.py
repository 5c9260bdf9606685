"""Shared components for linear models: training data, feature scaling and scoring expressions."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    expr,
    lit,
    var_pop,
    when,
)

# Probabilities are clipped to [epsilon, 1 - epsilon] to keep the log loss finite.
PROBABILITY_EPSILON = 1e-12


@dataclass(frozen=True)
class Scaling:
    """Per-feature mean and population standard deviation. Constant features use a deviation of 1."""

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    def terms(self) -> list[str]:
        """Return a SQL expression for each standardized feature."""
        statistics = zip(self.features, self.means, self.deviations, strict=True)
        return [
            f"(`{name}` - {mean!r}D) / {stddev!r}D" for name, mean, stddev in statistics
        ]

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns of ``df`` with their standardized values."""
        return df.withColumns(
            dict(zip(self.features, map(expr, self.terms()), strict=True))
        )


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per standardized feature."""

    scaling: Scaling
    weights: Sequence[float]
    intercept: float

    def coefficients(self) -> list[tuple[str, float]]:
        """Return ``(feature, weight)`` pairs, followed by the ``intercept``."""
        return [
            *zip(self.scaling.features, self.weights),
            ("intercept", self.intercept),
        ]

    def margin(self) -> Column:
        """Return the decision function. Identical features give identical margins in any task."""
        terms = zip(self.scaling.terms(), self.weights, strict=True)
        products = (f"{term} * {weight!r}D" for term, weight in terms)
        return expr(" + ".join([*products, f"{self.intercept!r}D"]))


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability strictly between 0 and 1, preserving nulls."""
    probability = 1 / (1 + exp(-log_odds))
    return (
        when(probability < PROBABILITY_EPSILON, PROBABILITY_EPSILON)
        .when(probability > 1 - PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON)
        .otherwise(probability)
    )


def select_by_season(exprs: Mapping[int, Column]) -> Column:
    """Select the expression for the row's season, or null if the season has none."""
    return coalesce(*[when(col("season") == s, c) for s, c in exprs.items()], lit(None))


@dataclass(frozen=True)
class TrainingData:
    """Labelled examples with per-season summary statistics.

    The row count and scaling of any subset of seasons are derived from the summaries, so one scan
    covers all folds of a grid search.
    """

    examples: DataFrame
    features: Sequence[str]
    label: str
    summaries: Sequence[Row]

    @classmethod
    def summarize(
        cls, examples: DataFrame, features: Sequence[str], label: str
    ) -> TrainingData:
        """Compute per-season statistics. Materialize ``examples`` first, as models reread it."""
        statistics = [
            array(*map(agg_func, features)).alias(agg_func.__name__)
            for agg_func in (F.mean, var_pop, F.min, F.max)
        ]
        summaries = examples.groupBy("season").agg(
            count("*").alias("size"), F.sum(label).alias("positives"), *statistics
        )
        return cls(examples, features, label, sorted(summaries.collect()))

    @property
    def seasons(self) -> list[int]:
        """The seasons that have examples, in ascending order."""
        return [summary.season for summary in self.summaries]

    @property
    def size(self) -> int:
        """The number of examples."""
        return sum(summary.size for summary in self.summaries)

    @property
    def has_both_labels(self) -> bool:
        """Whether the data contains both positive and negative examples."""
        return 0 < sum(summary.positives for summary in self.summaries) < self.size

    def rows(self) -> DataFrame:
        """Return the examples filtered to the selected seasons."""
        return self.examples.where(col("season").isin(self.seasons))

    def only(self, seasons: Collection[int]) -> TrainingData:
        """Return the subset for the given seasons."""
        selected = [summary for summary in self.summaries if summary.season in seasons]
        return TrainingData(self.examples, self.features, self.label, selected)

    def without(self, season: int) -> TrainingData:
        """Return the subset that excludes ``season``."""
        return self.only(set(self.seasons) - {season})

    def before(self, season: int) -> TrainingData:
        """Return the subset for seasons strictly before ``season``."""
        return self.only([s for s in self.seasons if s < season])

    def scaling(self) -> Scaling:
        """Compute the scaling across the selected seasons using the law of total variance."""
        sizes = [summary.size for summary in self.summaries]
        season_means, season_vars, mins, maxes = (
            np.array([summary[name] for summary in self.summaries])
            for name in ("mean", "var_pop", "min", "max")
        )
        means = np.average(season_means, axis=0, weights=sizes)
        stddevs = np.sqrt(
            np.average(season_vars + (season_means - means) ** 2, axis=0, weights=sizes)
        )
        is_constant = (mins.min(axis=0) == maxes.max(axis=0)) | (stddevs == 0)
        means = np.where(is_constant, mins[0], means)
        stddevs = np.where(is_constant, 1, stddevs)
        return Scaling(list(self.features), means.tolist(), stddevs.tolist())
