"""Settle predictions published before kickoff against game results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, try_subtract, when

from coverline.functions.numbers import to_indicator, parse_score
from coverline.operators.hot_keys import splittable_join
from coverline.plans.odds import EVENT_KEY

PREDICTION_COLUMNS = (
    *EVENT_KEY,
    "commence_time",
    "home_team",
    "away_team",
    "spread",
    "spread_price",
    "preds",
)
PROVENANCE_COLUMNS = ("as_of", "model_version")


def settled(predictions: DataFrame, results: DataFrame) -> DataFrame:
    """Add ``status``, ``home_margin`` and ``trues`` to predictions (one row per event).

    A result matches if its home team is either of the prediction's teams. If it matches only the
    away team, the scores are swapped. The status is, in order of precedence, ``void`` (canceled),
    ``open`` (no margin yet), ``disputed`` (conflicting margins) or ``no_line``. Otherwise it is the
    home team's ``cover``, ``push`` or ``miss`` against the spread published with the prediction.
    """
    home_score, away_score = (
        parse_score(col(name)) for name in ("home_score", "away_score")
    )
    reports = results.select(
        *EVENT_KEY,
        col("home_team").alias("reporter"),
        expr("'Canceled' IN (home_score, away_score)").alias("canceled"),
        try_subtract(home_score, away_score).alias("margin"),
    )
    joined = splittable_join(
        predictions,
        reports,
        EVENT_KEY,
        "left",
        also="reporter IN (home_team, away_team)",
    )
    home_margin = expr("IF(reporter <=> home_team, margin, -margin)")
    margin_ats = col("least") + col("spread")
    status = (
        when(col("canceled"), "void")
        .when(col("least").isNull(), "open")
        .when(col("least") != col("greatest"), "disputed")
        .when(col("spread").isNull(), "no_line")
        .when(margin_ats > 0, "cover")
        .when(margin_ats == 0, "push")
        .otherwise("miss")
    )
    return (
        joined.groupBy(predictions.columns)
        .agg(
            bool_or("canceled").alias("canceled"),
            F.min(home_margin).alias("least"),
            F.max(home_margin).alias("greatest"),
        )
        .select(
            *predictions.columns,
            status.alias("status"),
            when(~status.isin("void", "disputed"), col("least")).alias("home_margin"),
            when(
                status.isin("cover", "push", "miss"), to_indicator(margin_ats > 0)
            ).alias("trues"),
        )
    )


def find_new_settlements(settlements: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the settlements that are new or changed compared with ``existing``.

    A corrected result counts as a change. A result that disappears from the feed does not reopen
    its settlement.
    """
    skip_condition = """this.status = 'open'
        OR (this.status = other.status AND this.home_margin <=> other.home_margin)"""
    return splittable_join(
        settlements,
        existing,
        [*PREDICTION_COLUMNS, *PROVENANCE_COLUMNS],
        "left_anti",
        also=skip_condition,
    )
