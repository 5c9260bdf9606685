"""Pre-game team form features and training examples for the models."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import median_low

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, struct, when

from coverline.functions.times import YEAR, time_bucket
from coverline.operators.sequences import with_bounded_window
from coverline.plans.games import TEAM_KEY, TEAM_ORDER
from coverline.plans.odds import EVENT_KEY
from coverline.settings import DEFAULTS, Settings

FORM_METRICS = (
    "team_win",
    "team_win_ats",
    "team_margin_ats_abs",
    "over_win",
    "over_margin_abs",
)
COVER_LABEL = "team_win_ats"
OVER_LABEL = "over_win"


def form_columns(settings: Settings = DEFAULTS) -> list[str]:
    """Return the column names of a team's rolling means."""
    return [
        f"{metric}_window_{n}" for n in settings.form_windows for metric in FORM_METRICS
    ]


def _with_opponent_columns(columns: Sequence[str]) -> list[str]:
    return [*columns, *(f"opponent_{name}" for name in columns)]


def cover_features(settings: Settings = DEFAULTS) -> list[str]:
    """Return the feature columns configured for the cover models.

    Defaults to both teams' rolling cover rate and mean absolute margin against the spread.
    """
    if settings.cover_features is not None:
        return _validate_features("cover_features", settings.cover_features, settings)
    metrics = ("team_win_ats", "team_margin_ats_abs")
    return _with_opponent_columns(
        [f"{m}_window_{n}" for m in metrics for n in settings.cover_windows]
    )


def over_features(settings: Settings = DEFAULTS) -> list[str]:
    """Return the totals model's features: both teams' over rate and mean absolute over margin."""
    metrics = ("over_win", "over_margin_abs")
    return _with_opponent_columns(
        [f"{m}_window_{n}" for m in metrics for n in settings.form_windows]
    )


def candidate_features(settings: Settings = DEFAULTS) -> list[str]:
    """Return all feature columns available to a model before kickoff."""
    return ["team_spread_abs", *_with_opponent_columns(form_columns(settings))]


def feature_sets(settings: Settings = DEFAULTS) -> dict[str, list[str]]:
    """Return the named feature sets to compare, including the cover features as ``default``."""
    named_sets = settings.feature_sets
    if named_sets is None:
        win_columns = _with_opponent_columns(
            [f"team_win_window_{median_low(settings.form_windows)}"]
        )
        named_sets = {
            "all": candidate_features(settings),
            "wins": ["team_spread_abs", *win_columns],
        }
    validated = {
        name: _validate_features(name, features, settings)
        for name, features in named_sets.items()
    }
    return {"default": cover_features(settings)} | validated


def _validate_features(
    set_name: str, features: Sequence[str], settings: Settings
) -> list[str]:
    if not features:
        raise ValueError(f"{set_name} must name one or more features")
    unknown = sorted(set(features) - set(candidate_features(settings)))
    if unknown:
        raise ValueError(f"{set_name} names no candidate feature {', '.join(unknown)}")
    return list(dict.fromkeys(features))


def with_form(
    games: DataFrame,
    settings: Settings = DEFAULTS,
    metrics: Sequence[str] = FORM_METRICS,
) -> DataFrame:
    """Add each metric's rolling mean over the team's prior games, across seasons and name changes.

    A mean is null if its window is incomplete or contains a null. The current game is excluded to
    prevent target leakage. Each team's history is partitioned by year, and only one window length
    of rows at each year boundary is shared across partitions.
    """
    max_window_size = max(settings.form_windows)

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            f"ago_{n}": lag("metrics", n).over(window)
            for n in range(1, max_window_size + 1)
        }

    def build_mean_expr(metric: str, window_size: int) -> str:
        sum_expr = " + ".join(f"ago_{n}.{metric}" for n in range(window_size, 0, -1))
        return f"({sum_expr}) / {window_size} AS {metric}_window_{window_size}"

    with_metrics = games.withColumn("metrics", struct(*metrics))
    year = time_bucket(col("event_start"), YEAR)
    with_lags = with_bounded_window(
        with_metrics,
        TEAM_KEY,
        TEAM_ORDER,
        year,
        build_lag_columns,
        back=max_window_size,
    )
    mean_exprs = [
        build_mean_expr(metric, n) for n in settings.form_windows for metric in metrics
    ]
    return with_lags.selectExpr(*games.columns, *mean_exprs)


def with_required_form(
    games: DataFrame, columns: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply ``with_form``, pruned to what is needed to build matchups with ``columns``."""
    required_columns = {*columns, *(name.removeprefix("opponent_") for name in columns)}
    metrics = {
        name.partition("_window_")[0]
        for name in required_columns & set(form_columns(settings))
    }
    form = with_form(games, settings, sorted(metrics)) if metrics else games
    required_columns |= {*EVENT_KEY, "season", "is_home", "team_name", "opponent"}
    return form.select([name for name in form.columns if name in required_columns])


def matchups(form: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Join each game's home row to the away team's form columns, prefixed with ``opponent_``.

    By default the join key includes the away team's name, so a game is dropped if the two sources
    name that team differently.
    """
    join_keys = (
        [*EVENT_KEY, "opponent"] if settings.find_visitor_by_name else list(EVENT_KEY)
    )
    opponent_aliases = {
        name: f"opponent_{name}"
        for name in form_columns(settings)
        if name in form.columns
    }
    away_form = (
        form.where("is_home = 0")
        .withColumn("opponent", col("team_name"))
        .select(*join_keys, *opponent_aliases)
        .withColumnsRenamed(opponent_aliases)
    )
    return (
        form.where("is_home = 1")
        .join(away_form, join_keys)
        .select(*form.columns, *opponent_aliases.values())
    )


def dropped_matchups(games: DataFrame) -> DataFrame:
    """Return home rows with no away row matching by name, with the feed's name for the away team.

    The reason is ``visitor_unmatched`` if the event has no away row, else ``names_differ``.
    """
    away_teams = games.where("is_home = 0").selectExpr(
        *EVENT_KEY, "team_name AS opponent"
    )
    feed_names = away_teams.groupBy(*EVENT_KEY).agg(
        F.min("opponent").alias("feed_name")
    )
    reason = when(col("feed_name").isNull(), "visitor_unmatched").otherwise(
        "names_differ"
    )
    return (
        games.where("is_home = 1")
        .join(away_teams, [*EVENT_KEY, "opponent"], "left_anti")
        .join(feed_names, list(EVENT_KEY), "left")
        .select(
            *EVENT_KEY,
            "season",
            "team",
            "opponent",
            "feed_name",
            reason.alias("reason"),
        )
        .distinct()
    )


def with_split(games: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Mark the holdout season as ``test`` and every other season as ``train``."""
    is_holdout = col("season") == settings.holdout_season
    return games.withColumn("split", when(is_holdout, "test").otherwise("train"))


def examples(
    games: DataFrame,
    features: Sequence[str],
    label: str,
    settings: Settings = DEFAULTS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return matchups with no missing ``features`` or ``label``, with their train/test split."""
    complete_rows = games.dropna(subset=[*EVENT_KEY, "season", *features, label])
    columns = (*EVENT_KEY, "season", "split", *features, label, *carry)
    return with_split(complete_rows, settings).select(*columns)
