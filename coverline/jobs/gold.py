"""Gold jobs: build graded games, team form features and model training sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverline import warehouse
from coverline.plans import features, games
from coverline.plans.history import History
from coverline.runtime import materialize
from coverline.settings import DEFAULTS, Settings
from coverline.sources.inputs import Inputs
from coverline.sources.store import Store


def team_games(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each team's games, graded outright and against the closing spread and total."""
    history = History(Inputs(spark, input_dir), settings)
    graded_games = Store(spark, store_dir).save(
        warehouse.GOLD_TABLE, history.team_games
    )
    return graded_games.orderBy(*games.GAME_ORDER)


def landed_team_games(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build graded games from landed pages and responses, without using the stored history."""
    store = Store(spark, store_dir)
    landed = warehouse.build_bronze(Inputs(spark, input_dir), store, settings)
    return store.save(warehouse.GOLD_TABLE, landed.team_games)


def preview_team_games(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first five graded games for each sport."""
    history = History(Inputs(spark, input_dir), settings)
    return games.limit_games_per_sport(history.team_games, 5).orderBy("sport", "row_no")


def rolling_form(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each team's rolling form before every game, using only its previous games."""
    game_columns = ("sport", "event_id", "team", "team_name", "event_start", "is_home")
    form = History(Inputs(spark, input_dir), settings).form
    return form.select(*game_columns, *features.form_columns(settings))


def matchup_features(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write one row per game from the home team's perspective, with both teams' form features."""
    history = History(Inputs(spark, input_dir), settings)
    return Store(spark, store_dir).save("gold_matchups", history.matchups)


def training_set(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the complete examples for the cover model, with one season held out as a test set."""
    history = History(Inputs(spark, input_dir), settings)
    feature_names = features.cover_features(settings)
    examples = materialize(history.examples(feature_names, features.COVER_LABEL))
    splits = {
        f"gold_{name}_set": examples.where(f"split = '{name}'")
        for name in ("train", "test")
    }
    train, test = Store(spark, store_dir).save_all(splits).values()
    return train.union(test)
