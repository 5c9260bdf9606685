"""Forecast jobs: build and evaluate the market baseline, and backtest simple betting rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverline.models import evaluation
from coverline.plans import records
from coverline.plans.history import History
from coverline.settings import DEFAULTS, Settings
from coverline.sources.inputs import Inputs


def market_forecasts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the home-win probability implied by all bookmakers' moneylines, with the result."""
    return History(Inputs(spark, input_dir), settings).market_forecasts


def roc_auc(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the market forecast's exact ROC AUC, per sport and overall."""
    return evaluation.auc_by_sport(market_forecasts(spark, input_dir, settings))


def roc_curve(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the market forecast's true and false positive rates at every threshold."""
    return evaluation.roc_curve(_compute_score_counts(spark, input_dir, settings))


def score_histogram(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a ten-bin histogram of market forecasts for each true class."""
    return evaluation.histogram(_compute_score_counts(spark, input_dir, settings))


def threshold_sweep(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest betting against home teams with forecasts at or below each of ten thresholds."""
    return evaluation.threshold_sweep(_compute_score_counts(spark, input_dir, settings))


def bootstrap_win_rate(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each threshold's win rate by resampling games."""
    return evaluation.bootstrap_win_rates(threshold_sweep(spark, input_dir, settings))


def forecast_calibration(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure calibration per season by comparing market probabilities with observed win rates."""
    return evaluation.calibration(market_forecasts(spark, input_dir, settings))


def fade_home_backtest(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest betting against home teams in worse form, with cumulative profit and drawdown."""
    history = History(Inputs(spark, input_dir), settings)
    return records.fade_home_backtest(history.matchups, settings)


def _compute_score_counts(
    spark: SparkSession, input_dir: str, settings: Settings
) -> DataFrame:
    return evaluation.score_counts(market_forecasts(spark, input_dir, settings))
