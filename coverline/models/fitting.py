"""Fit multiple linear classifiers using shared scans of the training data.

MLlib's ``LinearSVC`` scans its input a hundred times or more per fit, and a grid search over
penalties and seasons needs dozens of fits. With so few features, Newton's method needs ten or
twenty scans, each shared by all models: tasks compute partial gradients and Hessians, Spark
aggregates them, and only a few thousand values are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from coverline.models.linear import LinearModel, Scaling, TrainingData
from coverline.models.newton import (
    Loss,
    EvaluationPoint,
    NewtonSolver,
    build_signed_matrix,
)


class FitProblem(NamedTuple):
    """Minimize ``||weights||^2 / 2 + penalty * sum(loss)`` over ``data``."""

    data: TrainingData
    loss: Loss
    penalty: float = 1.0


class _Fold(NamedTuple):
    """The training seasons and feature scaling for one problem."""

    seasons: tuple[int, ...]
    scaling: Scaling

    def signed(self, matrix: np.ndarray) -> np.ndarray:
        rows = matrix[np.isin(matrix[:, 0], self.seasons)]
        return build_signed_matrix(
            (rows[:, 2:] - self.scaling.means) / self.scaling.deviations, rows[:, 1]
        )


def fit_all(problems: Sequence[FitProblem]) -> list[LinearModel]:
    """Fit one model per problem. All must share the same examples, and each needs both classes."""
    if not problems:
        return []
    shared = problems[0].data
    folds = [_Fold(tuple(data.seasons), data.scaling()) for data, _, _ in problems]
    solvers = [
        NewtonSolver(loss, penalty, len(shared.features))
        for _, loss, penalty in problems
    ]
    fits = list(zip(folds, solvers, strict=True))
    columns = [
        col(name).cast("double") for name in ("season", shared.label, *shared.features)
    ]
    examples = shared.examples.select(columns).persist()
    try:
        while active := [
            (fold, solver) for fold, solver in fits if not solver.finished
        ]:
            totals = _evaluate_losses(
                examples, [(fold, solver.probe) for fold, solver in active]
            )
            for (_, solver), sums in zip(active, totals, strict=True):
                solver.advance(sums)
    finally:
        examples.unpersist()
    solutions = ((fold, solver.probe.point.tolist()) for fold, solver in fits)
    return [
        LinearModel(fold.scaling, coefs[:-1], coefs[-1]) for fold, coefs in solutions
    ]


def hinge_objective(problem: FitProblem, model: LinearModel) -> float:
    """Compute the unsmoothed soft-margin objective for ``model``."""
    sign = col(problem.data.label) * 2 - 1
    hinge = greatest(1 - sign * model.margin(), lit(0.0))
    loss = problem.data.rows().select(F.sum(hinge)).first()[0]
    return sum(weight**2 for weight in model.weights) / 2 + problem.penalty * loss


def _evaluate_losses(
    examples: DataFrame, probes: Sequence[tuple[_Fold, EvaluationPoint]]
) -> np.ndarray:
    """Scan the examples once and return a row of summed loss terms per evaluation point."""
    partials = examples.mapInArrow(
        partial(_sum_partition, probes), "slot bigint, amount double"
    )
    totals = partials.groupBy("slot").agg(F.sum("amount").alias("amount")).toArrow()
    return totals.sort_by("slot")["amount"].to_numpy().reshape(len(probes), -1)


def _sum_partition(
    probes: Sequence[tuple[_Fold, EvaluationPoint]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folds = {fold.seasons: fold for fold, _ in probes}
    totals = None
    for batch in batches:
        matrix = np.column_stack(batch.columns)
        signed_matrices = {
            seasons: fold.signed(matrix) for seasons, fold in folds.items()
        }
        sums = np.concatenate(
            [point.sums(signed_matrices[fold.seasons]) for fold, point in probes]
        )
        totals = sums if totals is None else totals + sums
    if totals is not None:
        yield pa.record_batch({"slot": np.arange(len(totals)), "amount": totals})
