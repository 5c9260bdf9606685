"""Jobs that train, evaluate and score with the classifiers.

If there is too little training data, a job returns an empty DataFrame with its usual schema.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from coverline import warehouse
from coverline.functions.numbers import american_odds
from coverline.functions.times import utc_timestamp
from coverline.models import cover, evaluation, fitting, logistic, screening
from coverline.models.linear import TrainingData, sigmoid
from coverline.models.newton import HINGE, LOSSES
from coverline.models.registry import ModelRegistry
from coverline.plans import features, settlement, snapshots, upcoming
from coverline.plans.features import COVER_LABEL, OVER_LABEL
from coverline.plans.history import History
from coverline.plans.odds import EVENT_KEY
from coverline.refresh import refresh, refresh_concurrently
from coverline.runtime import materialize, run_concurrently, create_small_dataframe
from coverline.settings import DEFAULTS, Settings
from coverline.sources.inputs import Inputs
from coverline.sources.store import Store

log = logging.getLogger(__name__)

# Regularization parameter C for jobs that fit a single classifier without tuning.
UNTUNED_PENALTY = 1.0

# A Saturday in the default test season, unseen in training. Live runs pass their own as_of.
DEFAULT_AS_OF = datetime(2024, 12, 7, 12)

_COMPARISON_SCHEMA = """
    feature_set string, term string, weight double, best_c double, train_rows bigint,
    test_rows bigint, validation_auc double, test_auc double"""
_PUBLISHED_SCORES = "gold_published_scores"
_BET_COLUMNS = (
    "team_name AS home_team",
    "opponent AS away_team",
    "team_spread AS spread",
)


class _Examples(NamedTuple):
    """Materialized examples with their feature and label column names."""

    rows: DataFrame
    features: Sequence[str]
    label: str

    def train(self) -> DataFrame:
        return self.rows.where("split = 'train'")

    def test(self) -> DataFrame:
        return self.rows.where("split = 'test'").withColumnRenamed(self.label, "trues")

    def training_data(self) -> TrainingData:
        return TrainingData.summarize(self.train(), self.features, self.label)


def feature_screen(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile each candidate feature and its correlation with the cover label on training data."""
    games = features.with_split(
        History(Inputs(spark, input_dir), settings).matchups, settings
    )
    candidates = features.candidate_features(settings)
    return screening.feature_profile(
        games.where("split = 'train'"), candidates, COVER_LABEL
    )


def season_folds(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count training and test rows, and assign each training season to a validation fold."""
    history = History(Inputs(spark, input_dir), settings)
    examples = history.examples(features.cover_features(settings), COVER_LABEL)
    return screening.season_folds(examples, COVER_LABEL)


def standardize_features(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Standardize the features of all examples using statistics from the training split only."""
    examples = _load_cover_examples(spark, input_dir, settings)
    data = examples.training_data()
    if data.size == 0:
        return examples.rows.withColumns(
            dict.fromkeys(data.features, lit(None).cast("double"))
        )
    return data.scaling().apply(examples.rows)


def linear_svm(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a soft-margin linear SVM with a fixed penalty and return its coefficients."""
    data = _load_cover_examples(spark, input_dir, settings).training_data()
    records = []
    if data.has_both_labels:
        problem = fitting.FitProblem(data, HINGE, UNTUNED_PENALTY)
        (model,) = fitting.fit_all([problem])
        objective = fitting.hinge_objective(problem, model)
        records = [
            (term, weight, objective, data.size)
            for term, weight in model.coefficients()
        ]
    schema = "term string, weight double, objective double, train_rows bigint"
    return create_small_dataframe(spark, records, schema)


def cover_model_cv_results(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return grid search results: training and validation AUC per penalty and held-out season."""
    data = _load_cover_examples(spark, input_dir, settings).training_data()
    trials = cover.fit_trials(data, settings.penalties, LOSSES[settings.cover_loss])
    return cover.search_results(data, settings.penalties, trials)


def calibrate_margins(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a sigmoid calibration from margin to probability on out-of-fold margins."""
    data = _load_cover_examples(spark, input_dir, settings).training_data()
    game_cols = (*EVENT_KEY, "season", col(COVER_LABEL).alias("trues"))
    if not cover.can_cross_validate(data):
        return _create_empty_scores(
            data.examples.select(*game_cols), "margin", "slope", "intercept", "preds"
        )
    trials = cover.fit_trials(data, [UNTUNED_PENALTY], LOSSES[settings.cover_loss])
    margins = cover.with_out_of_fold_margins(data, trials, UNTUNED_PENALTY)
    calibration = cover.Calibration.fit(margins, COVER_LABEL)
    return margins.select(
        *game_cols,
        "margin",
        lit(calibration.slope).alias("slope"),
        lit(calibration.intercept).alias("intercept"),
        calibration.probability(col("margin")).alias("preds"),
    )


def cover_model(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Tune, fit, calibrate and save the cover model, and store its scores for the test season."""
    scored = _score_holdout_set(spark, input_dir, Store(spark, store_dir), settings)
    return scored.select(*EVENT_KEY, "trues", "preds", "best_c")


def compare_feature_sets(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Tune, fit and save a cover model for each named feature set, and compare their AUCs.

    Returns one row per feature set and term, with its weight. Each set uses all games in which its
    features are non-null; a set with too few games yields no rows. The model for set ``wins`` is
    saved as version ``<model_version>-wins``, so any of the models can be used for scoring.
    Matchups are built once and shared across sets.
    """
    store = Store(spark, store_dir)
    feature_sets = features.feature_sets(settings)
    feature_cols = dict.fromkeys(chain(*feature_sets.values()))
    graded = History(Inputs(spark, input_dir), settings).team_games
    form = materialize(
        features.with_required_form(graded, [*feature_cols, COVER_LABEL], settings)
    )
    matchups = features.matchups(form, settings)
    games = materialize(
        matchups.select(*EVENT_KEY, "season", COVER_LABEL, *feature_cols)
    )

    def evaluate_set(name: str) -> list[tuple]:
        df = features.examples(games, feature_sets[name], COVER_LABEL, settings)
        examples = _Examples(df, feature_sets[name], COVER_LABEL)
        data = examples.training_data()
        model_settings = replace(
            settings, model_version=f"{settings.model_version}-{name}"
        )
        model = _fit_and_save(data, store, model_settings)
        if model is None:
            return []
        test_rows, test_auc = cover.compute_margin_auc(
            model.classifier, examples.test()
        )
        metrics = (model.penalty, data.size, test_rows, model.validation_auc, test_auc)
        return [(name, *coef, *metrics) for coef in model.classifier.coefficients()]

    results = run_concurrently(
        spark, [partial(evaluate_set, name) for name in feature_sets]
    )
    return create_small_dataframe(spark, chain(*results), _COMPARISON_SCHEMA)


def cover_model_evaluation(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backtest the cover model on the test season, and store its ROC curve and histogram."""
    store = Store(spark, store_dir)
    counts = evaluation.score_counts(
        _score_holdout_set(spark, input_dir, store, settings)
    )
    curve = evaluation.roc_curve(counts)
    histogram = evaluation.histogram(counts)
    store.save_all({"gold_roc_curve": curve, "gold_histogram": histogram})
    summary = evaluation.area_under_roc(counts, []).selectExpr(
        "auc", "positives + negatives AS test_rows", "positives AS test_covers"
    )
    summary_row = summary.first()
    metric_cols = {
        c.name: lit(summary_row[c.name]).cast(c.dataType) for c in summary.schema
    }
    return evaluation.threshold_sweep(counts).withColumns(metric_cols)


def bet_sheet(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store each scored game's league, teams, spread and American odds with the model's output."""
    store = Store(spark, store_dir)
    sheet = (
        _score_holdout_set(spark, input_dir, store, settings)
        .withColumn("odds", american_odds(col("team_spread_price")))
        .selectExpr(
            "sport AS league", "event_id", *_BET_COLUMNS, "odds", "preds AS output"
        )
    )
    return store.save("gold_bet_sheet", sheet)


def score_new_games(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh the store and score the current season's games with the saved cover model.

    If the model is missing from the store, it is first trained on the stored history only.
    """
    store = Store(spark, store_dir)
    load_model = partial(_load_or_train_model, store)
    version, model = refresh_concurrently(
        load_model, Inputs(spark, input_dir), store, settings
    )
    feature_cols = model.classifier.scaling.features if model else []
    graded = store.version(version).read(warehouse.GOLD_TABLE)
    form = features.with_required_form(
        graded, [*feature_cols, "event_start", "team_spread"], settings
    )
    # Keep all away rows: a game's season comes from its home row, even if the away row differs.
    current_form = materialize(
        form.where(f"season = {settings.current_season} OR is_home = 0")
    )
    games = features.matchups(current_form, settings)
    if model is not None:
        scored = games.dropna(subset=feature_cols).withColumn(
            "preds", model.probability()
        )
    else:
        scored = _create_empty_scores(games, "preds")
    scores = scored.withColumn("model_version", lit(settings.model_version)).selectExpr(
        *EVENT_KEY, "event_start", *_BET_COLUMNS, "model_version", "preds"
    )
    return store.save("gold_new_game_scores", scores)


def score_upcoming_games(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
    as_of: datetime = DEFAULT_AS_OF,
    model_version: str | None = None,
) -> DataFrame:
    """Score games not yet started at ``as_of`` with a saved model, and include their spreads.

    Only snapshots received and games started before ``as_of`` are used; a naive datetime is treated
    as UTC. Returns one row per open game with the model's features. ``preds`` is the probability
    that the home team covers, or null if a feature or the model is missing.

    An explicit ``model_version`` (which may be ``serving``) is loaded, never trained. Otherwise the
    configured model is used, and trained first if it is missing from the store. The stored scores
    also include ``as_of`` and ``model_version``, and each game's latest published score is kept
    for ``settle_predictions``.
    """
    store = Store(spark, store_dir)
    history = History(Inputs(spark, input_dir), settings)
    as_of_ts = utc_timestamp(as_of)
    if model_version is None:
        load_model = partial(_load_or_train_model, store, history)
    else:
        settings = replace(
            settings, model_version=ModelRegistry(store).name_of(model_version)
        )
        load_model = partial(ModelRegistry(store).load, model_version)
    form = upcoming.current_form(
        history.team_games, history["team_crosswalk"], as_of_ts, settings
    )
    form, model = run_concurrently(spark, [partial(materialize, form), load_model])
    if model is None:
        log.warning(
            "There is no cover model %s, so no game is scored", settings.model_version
        )
        feature_cols = features.cover_features(settings)
        preds = lit(None).cast("double")
    else:
        feature_cols = model.classifier.scaling.features
        preds = model.probability()
    games = snapshots.open_games(history["odds_snapshots"], as_of_ts, settings)
    enriched = upcoming.with_candidate_features(games, form)
    metadata = {"as_of": as_of_ts, "model_version": lit(settings.model_version)}
    scores = enriched.select(
        *games.columns, *feature_cols, preds.alias("preds")
    ).withColumns(metadata)
    stored = store.save("gold_upcoming_scores", scores)
    store.table(_PUBLISHED_SCORES).upsert(
        stored.select(*settlement.PREDICTION_COLUMNS, *metadata), EVENT_KEY
    )
    return stored.drop(*metadata)


def settle_predictions(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Settle each published prediction against its published spread and update the track record.

    Reads the latest prediction that ``score_upcoming_games`` wrote for each game, running that job
    first only if the store has none. Later runs settle previously open games, pick up corrected
    results, and upsert only those rows. The stored table also includes each prediction's
    ``as_of`` and ``model_version``.
    """
    store = Store(spark, store_dir)
    if not store.table(_PUBLISHED_SCORES).exists():
        score_upcoming_games(spark, input_dir, store.root, settings)
    results = History(Inputs(spark, input_dir), settings).event_scores
    settled = settlement.settled(store.read(_PUBLISHED_SCORES), results)
    target = store.table("gold_track_record")
    target.upsert(
        (
            settlement.find_new_settlements(settled, target.read())
            if target.exists()
            else settled
        ),
        EVENT_KEY,
    )
    return target.read().drop(*settlement.PROVENANCE_COLUMNS)


def promote_cover_model(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_version: str | None = None,
    new_model_version: str = "v1",
    holdout_season: int | None = None,
) -> DataFrame:
    """Refresh the store, retrain the cover model as a new version, and promote the better model.

    The challenger is trained on the refreshed seasons before ``holdout_season`` (by default the
    current season) and saved with that data version. Champion and challenger then score the same
    holdout games. The challenger is promoted only if its AUC is higher or there is no saved
    champion. Returns each model's scores with its ``auc`` and a ``serving`` flag.

    An explicit ``model_version`` (which may be ``serving``) is loaded, never trained. Otherwise the
    configured model is used, and trained on the history first if it is missing from the store.
    Reruns, including after an interruption, load the saved models and select the same winner.
    """
    store = Store(spark, store_dir)
    registry = ModelRegistry(store)
    champion_version = registry.name_of(model_version or settings.model_version)
    if champion_version == new_model_version:
        raise ValueError(f"The new model needs a version other than {champion_version}")
    inputs = Inputs(spark, input_dir)
    load_model = partial(_load_or_train_model, store)
    if model_version is None:
        data_version, champion = refresh_concurrently(
            load_model, inputs, store, settings
        )
    else:
        data_version = refresh(inputs, store, settings)
        champion = registry.load(model_version)

    season = holdout_season or settings.current_season
    settings = replace(settings, model_version=new_model_version, holdout_season=season)
    feature_cols = [
        *features.cover_features(settings),
        *(champion.classifier.scaling.features if champion else ()),
    ]
    graded = store.version(data_version).read(warehouse.GOLD_TABLE)
    form = materialize(
        features.with_required_form(graded, [*feature_cols, COVER_LABEL], settings)
    )
    games = materialize(features.matchups(form, settings))
    challenger = _get_or_retrain_model(games, data_version, store, settings)

    holdout = games.where(col("season") == season).dropna(
        subset=[*feature_cols, COVER_LABEL]
    )
    candidates = {champion_version: champion, new_model_version: challenger}
    models = {
        version: model for version, model in candidates.items() if model is not None
    }
    scored, winner = cover.compare_models(
        models, holdout.withColumnRenamed(COVER_LABEL, "trues"), EVENT_KEY
    )
    if winner is not None:
        registry.promote(
            winner if winner == new_model_version else model_version or winner
        )
    return scored.withColumn("serving", col("model_version") == lit(winner))


def logistic_cover_model(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a logistic regression alternative to the cover model and score the test season."""
    return _score_with_logistic_model(_load_cover_examples(spark, input_dir, settings))


def over_model(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict whether each test game goes over its total, using both teams' recent totals."""
    feature_cols = features.over_features(settings)
    df = materialize(
        History(Inputs(spark, input_dir), settings).examples(feature_cols, OVER_LABEL)
    )
    return _score_with_logistic_model(_Examples(df, feature_cols, OVER_LABEL))


def per_sport_models(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit and save a logistic cover model for every sport, and score each sport's test season."""
    examples = _load_cover_examples(spark, input_dir, settings)
    fitted_models = logistic.fit_per_sport(
        examples.train(), examples.features, examples.label
    )
    models = Store(spark, store_dir).save(
        f"sport_models_{settings.model_version}", fitted_models
    )
    scored = logistic.score_per_sport(examples.test(), models, examples.features)
    return scored.select(*EVENT_KEY, "trues", "preds", "train_rows")


def walk_forward_backtest(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each season with a logistic cover model trained only on earlier seasons."""
    data = TrainingData.summarize(*_load_cover_examples(spark, input_dir, settings))
    scored = logistic.walk_forward(data)
    return scored.selectExpr(
        *EVENT_KEY, "season", f"{COVER_LABEL} AS trues", "preds", "train_rows"
    )


def _load_cover_examples(
    spark: SparkSession, input_dir: str, settings: Settings, carry: Sequence[str] = ()
) -> _Examples:
    return _build_cover_examples(History(Inputs(spark, input_dir), settings), carry)


def _build_cover_examples(history: History, carry: Sequence[str] = ()) -> _Examples:
    feature_cols = features.cover_features(history.settings)
    return _Examples(
        materialize(history.examples(feature_cols, COVER_LABEL, carry)),
        feature_cols,
        COVER_LABEL,
    )


def _load_or_train_model(store: Store, history: History) -> cover.CoverModel | None:
    registry = ModelRegistry(store)
    settings = history.settings
    if saved_model := registry.load(settings.model_version):
        return saved_model
    _fit_and_save(_build_cover_examples(history).training_data(), store, settings)
    return registry.load(settings.model_version)


def _fit_and_save(
    data: TrainingData, store: Store, settings: Settings, **metadata: str
) -> cover.CoverModel | None:
    model = cover.fit_cover_model(data, settings.penalties, LOSSES[settings.cover_loss])
    if model is not None:
        ModelRegistry(store).save(settings.model_version, model, **metadata)
    return model


def _get_or_retrain_model(
    games: DataFrame, data_version: str, store: Store, settings: Settings
) -> cover.CoverModel | None:
    """Load the model saved by an earlier run, or train it on the seasons before the holdout."""
    metadata = {"data_version": data_version, "fitted_with": repr(settings)}
    if saved_model := ModelRegistry(store).load(settings.model_version, **metadata):
        return saved_model
    feature_cols = features.cover_features(settings)
    train_games = games.where(col("season") < settings.holdout_season)
    examples = features.examples(train_games, feature_cols, COVER_LABEL, settings)
    data = TrainingData.summarize(examples, feature_cols, COVER_LABEL)
    return _fit_and_save(data, store, settings, **metadata)


def _score_holdout_set(
    spark: SparkSession, input_dir: str, store: Store, settings: Settings
) -> DataFrame:
    bet_sheet_cols = ("team_name", "opponent", "team_spread", "team_spread_price")
    examples = _load_cover_examples(spark, input_dir, settings, carry=bet_sheet_cols)
    model = _fit_and_save(examples.training_data(), store, settings)
    if model is None:
        scored = _create_empty_scores(examples.test(), "preds", "best_c")
    else:
        score_cols = {"preds": model.probability(), "best_c": lit(model.penalty)}
        scored = examples.test().withColumns(score_cols)
    return store.save("gold_predictions", scored)


def _score_with_logistic_model(examples: _Examples) -> DataFrame:
    model = logistic.fit_logistic(examples.training_data())
    if model is None:
        return _create_empty_scores(
            examples.test().select(*EVENT_KEY, "trues"), "preds"
        )
    return examples.test().select(
        *EVENT_KEY, "trues", sigmoid(model.margin()).alias("preds")
    )


def _create_empty_scores(games: DataFrame, *score_cols: str) -> DataFrame:
    null_score = lit(None).cast("double")
    return games.limit(0).withColumns(dict.fromkeys(score_cols, null_score))
