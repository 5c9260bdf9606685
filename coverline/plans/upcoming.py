"""Build inference features for upcoming games, using the same definitions as in training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from coverline.operators.hot_keys import splittable_join
from coverline.plans import catalog, features
from coverline.plans.games import TEAM_KEY
from coverline.settings import DEFAULTS, Settings


def current_form(
    games: DataFrame, crosswalk: DataFrame, as_of: Column, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute point-in-time form features at ``as_of`` for each ``sport`` and ``team_name``.

    A placeholder game with no result is appended to each team's earlier ``games``, so form is
    computed exactly as in training. Former team names are included; names that map to multiple
    teams within a sport are excluded.
    """
    names = catalog.team_names(crosswalk)
    next_games = names.select(*TEAM_KEY).distinct().withColumn("event_start", as_of)
    history = games.where(col("event_start") < as_of)
    form = features.with_form(
        history.unionByName(next_games, allowMissingColumns=True), settings
    )
    team_lookup = names.groupBy("sport", "team_name").agg(
        F.min("team").alias("team"), count("*").alias("teams")
    )
    form_cols = features.form_columns(settings)
    current = form.where(col("event_start") == as_of).select(*TEAM_KEY, *form_cols)
    return (
        team_lookup.where("teams = 1")
        .join(current, list(TEAM_KEY))
        .select("sport", "team_name", *form_cols)
    )


def with_candidate_features(open_games: DataFrame, form: DataFrame) -> DataFrame:
    """Add the absolute spread and both teams' ``current_form`` (null for unknown team names).

    ``form`` is read twice, so it should be materialized.
    """
    games = open_games.withColumn("team_spread_abs", F.abs("spread"))
    for team_col, prefix in (("home_team", ""), ("away_team", "opponent_")):
        team_form = form.toDF(
            "sport", team_col, *(prefix + name for name in form.columns[2:])
        )
        games = splittable_join(games, team_form, ["sport", team_col], "left")
    return games
