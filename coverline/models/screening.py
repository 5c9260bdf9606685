"""Feature profiling and fold summaries for inspecting the data before training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from coverline.runtime import create_small_dataframe


def feature_profile(games: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Compute each feature's null count, statistics and label correlation over labelled rows."""
    unpivoted = games.dropna(subset=[label]).unpivot(
        label, list(features), "feature", "value"
    )
    feature_names = create_small_dataframe(
        games.sparkSession, [(name,) for name in features], "feature string"
    )
    value = col("value")
    outcome = when(value.isNotNull(), col(label))

    def has_variance(column: Column) -> Column:
        return F.min(column) < F.max(column)

    correlation = try_divide(
        covar_pop(value, outcome), stddev_pop(value) * stddev_pop(outcome)
    )
    return (
        # Union with the names so that every feature gets a row, even when there are no games.
        unpivoted.unionByName(feature_names, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            count(value).alias("filled_rows"),
            (count(label) - count(value)).alias("null_rows"),
            avg(value).alias("mean_value"),
            stddev_pop(value).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            when(has_variance(value) & has_variance(outcome), correlation).alias(
                "correlation"
            ),
        )
    )


def season_folds(examples: DataFrame, label: str) -> DataFrame:
    """Count rows per season and split, and assign a fold number to each training season.

    The windows are cheap because they run over one row per season.
    """
    is_train = col("split") == "train"
    split_window = Window.partitionBy("split")
    global_window = Window.partitionBy()
    training_rows = when(is_train, col("row_count")).otherwise(0)
    return (
        examples.groupBy("season", "split")
        .agg(count("*").alias("row_count"), F.sum(label).alias("covers"))
        .select(
            "season",
            "split",
            when(is_train, row_number().over(split_window.orderBy("season")) - 1).alias(
                "fold"
            ),
            count_if(is_train).over(global_window).cast("int").alias("fold_count"),
            "row_count",
            "covers",
            F.sum("row_count").over(split_window).alias("split_rows"),
            (F.sum(training_rows).over(global_window) - training_rows).alias(
                "fit_rows"
            ),
        )
    )
