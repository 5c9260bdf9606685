"""Evaluation metrics for forecasts with 0/1 labels ``trues`` and probabilities ``preds``."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    posexplode,
    zeroifnull,
)

from coverline.operators.sequences import partition_by_block, with_running_totals
from coverline.runtime import materialize, create_small_dataframe

# Probabilities are ranked within this many equal-width blocks, and the results are then merged.
SCORE_BLOCKS = 65_536


def with_class_counts(forecasts: DataFrame) -> DataFrame:
    """Add the 0/1 class indicator columns ``positives`` and ``negatives``."""
    return forecasts.selectExpr(
        "*", "bigint(trues) AS positives", "bigint(1 - trues) AS negatives"
    )


def score_counts(forecasts: DataFrame) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct ``preds``, materialized for reuse.

    These counts are sufficient for the ROC curve, the histogram and the threshold sweep.
    """
    totals = [F.sum(name).alias(name) for name in ("positives", "negatives")]
    return materialize(with_class_counts(forecasts).groupBy("preds").agg(*totals))


def area_under_roc(
    counts: DataFrame,
    groups: Sequence[str],
    score: str = "preds",
    block: Column | None = None,
) -> DataFrame:
    """Compute exact AUC per group: the fraction of positive-negative pairs ranked correctly.

    ``counts`` must have ``positives`` and ``negatives``. Ties count as half, and ``auc`` is null
    unless both classes are present. Pairs are counted within score blocks and then across blocks,
    to avoid sorting a whole group in one task. ``block`` must be non-decreasing in ``score``; the
    default suits probabilities.
    """
    block = floor(col(score) * SCORE_BLOCKS) if block is None else block
    totals = [F.sum(name).alias(name) for name in ("positives", "negatives")]

    def merge_pair_counts(
        df: DataFrame, keys: Sequence[str], order_col: str
    ) -> DataFrame:
        window = (
            Window.partitionBy(*keys)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        negatives_below = zeroifnull(F.sum("negatives").over(window)).cast("double")
        return (
            df.withColumn("pairs", col("pairs") + col("positives") * negatives_below)
            .groupBy(*keys)
            .agg(*totals, F.sum("pairs").alias("pairs"))
        )

    per_score = counts.groupBy(*groups, score).agg(*totals)
    per_score = per_score.withColumn("pairs", expr("positives / 2 * negatives"))
    per_block = merge_pair_counts(
        partition_by_block(per_score, groups, block), [*groups, "_block"], score
    )
    return merge_pair_counts(per_block, groups, "_block").selectExpr(
        *groups,
        "positives",
        "negatives",
        "try_divide(pairs, double(positives) * negatives) AS auc",
    )


def auc_by_sport(forecasts: DataFrame) -> DataFrame:
    """Compute the area under the ROC curve per sport and overall."""
    scopes = expr("stack(2, 'sport', sport, 'all', '') AS (scope, sport)")
    scoped = with_class_counts(forecasts.select(scopes, "trues", "preds"))
    return area_under_roc(scoped, ["scope", "sport"])


def roc_curve(counts: DataFrame) -> DataFrame:
    """Compute the ROC curve from ``score_counts``. Point 0 is the origin, with a null threshold."""
    origin = create_small_dataframe(
        counts.sparkSession,
        [(None, 0, 0)],
        "preds double, positives bigint, negatives bigint",
    )
    preds = col("preds")
    totals = {
        "point_no": preds.isNotNull().cast("bigint"),
        "true_positives": col("positives"),
        "false_positives": col("negatives"),
    }
    block = coalesce(-floor(preds * SCORE_BLOCKS), lit(-SCORE_BLOCKS - 1))
    return with_running_totals(counts.union(origin), -preds, block, totals).selectExpr(
        "point_no",
        "preds AS threshold",
        "true_positives",
        "false_positives",
        "try_divide(true_positives, true_positives_overall) AS tpr",
        "try_divide(false_positives, false_positives_overall) AS fpr",
    )


def evenly_spaced_values(
    low: float, high: float, steps: int, widen_by: float = 0
) -> list[float]:
    """Return ``steps + 1`` evenly spaced values, treating the bounds as exact decimals.

    Each value is rounded only once, so a score exactly on a bin edge compares equal to it.
    """
    start = Fraction(repr(low)) - Fraction(widen_by)
    end = Fraction(repr(high)) + Fraction(widen_by)
    return [float(start + (end - start) * step / steps) for step in range(steps + 1)]


def histogram(counts: DataFrame, bins: int = 10) -> DataFrame:
    """Aggregate ``score_counts`` into equal-width bins spanning each class's own score range."""
    by_class = counts.selectExpr(
        "preds", "stack(2, 0, negatives, 1, positives) AS (trues, row_count)"
    ).where("row_count > 0")
    records = []
    for label, low, high in (
        by_class.groupBy("trues").agg(F.min("preds"), F.max("preds")).collect()
    ):
        edges = evenly_spaced_values(
            low, high, bins, widen_by=0.5 if low == high else 0
        )
        records += [(label, n, edges[n - 1], edges[n]) for n in range(1, bins + 1)]
    bin_ranges = create_small_dataframe(
        counts.sparkSession,
        records,
        "trues int, bin_no int, bin_from double, bin_to double",
    )
    # Safe to broadcast: at most ``bins`` rows for each of the two classes.
    binned = by_class.join(broadcast(bin_ranges), "trues").where(
        f"preds >= bin_from AND (preds < bin_to OR bin_no = {bins})"
    )
    return (
        binned.select(*bin_ranges.columns, "row_count")
        .union(bin_ranges.withColumn("row_count", lit(0)))
        .groupBy(bin_ranges.columns)
        .agg(F.sum("row_count").alias("row_count"))
    )


def threshold_sweep(counts: DataFrame, thresholds: int = 10) -> DataFrame:
    """Backtest betting against outcomes with ``preds <= threshold``, at evenly spaced thresholds.

    Takes ``score_counts``. An outcome of 0 wins the bet, so ties and pushes count as wins.
    """
    low, high = counts.agg(F.min("preds"), F.max("preds")).first()
    cutoffs = [] if low is None else evenly_spaced_values(low, high, thresholds - 1)
    steps = posexplode(lit(cutoffs).cast("array<double>")).alias("step", "threshold")
    return (
        counts.select("*", steps)
        .where("preds <= threshold")
        .groupBy("step", "threshold")
        .agg(F.sum("negatives").alias("wins"), F.sum("positives").alias("losses"))
        .withColumn("win_rate", expr("bround(wins / (wins + losses), 3)"))
    )


def bootstrap_win_rates(
    sweep: DataFrame, resamples: int = 10_000, seed: int = 0
) -> DataFrame:
    """Compute a 95% bootstrap percentile interval for each ``threshold_sweep`` step's win rate.

    Games are categorized by the first step that bets on them and whether the bet wins. Sampling
    games with replacement is equivalent to one multinomial draw over these few categories, whose
    counts come from the sweep, so the cost is independent of the number of games.
    """
    steps = sorted(sweep.collect(), key=lambda row: row.step)
    records = []
    if steps:
        counts = np.diff(
            [[step.wins, step.losses] for step in steps], axis=0, prepend=0
        )
        game_count = counts.sum()
        draws = np.random.default_rng(seed).multinomial(
            game_count, counts.ravel() / game_count, resamples
        )
        cumulative_counts = draws.reshape(resamples, *counts.shape).cumsum(axis=1)
        for step, (wins, losses) in zip(
            steps, cumulative_counts.transpose(1, 2, 0), strict=True
        ):
            bet_counts = wins + losses
            interval = np.percentile(
                wins[bet_counts > 0] / bet_counts[bet_counts > 0], [2.5, 97.5]
            )
            bets = step.wins + step.losses
            records.append(
                (step.step, step.threshold, bets, step.wins / bets, *interval)
            )
    schema = """
        step int, threshold double, bets bigint, win_rate double, rate_low double,
        rate_high double"""
    return create_small_dataframe(sweep.sparkSession, records, schema)


def calibration(forecasts: DataFrame) -> DataFrame:
    """Compute predicted rate, observed rate and Brier score per season and 0.1-wide score bin."""
    bin_no = expr("int(least(floor(CAST(preds AS decimal(21, 20)) * 10), 9)) AS bin_no")
    return forecasts.groupBy("season", bin_no).agg(
        count("*").alias("games"),
        avg("preds").alias("mean_preds"),
        avg("trues").alias("observed_rate"),
        avg(F.pow(col("preds") - col("trues"), 2)).alias("brier"),
    )
