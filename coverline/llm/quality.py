"""A quality classifier trained on trusted and unlabelled texts, with no negative examples.

Training minimises the non-negative positive-unlabelled (PU) risk (Kiryo et al., 2017). The
required class prior comes from best-bin estimation (Garg et al., 2021).
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, floor, lit

from coverline.llm.batches import map_texts
from coverline.llm.columns import named
from coverline.llm.sampling import sampling_hash, draw_sample
from coverline.llm.text_features import WORD_BUCKETS, features
from coverline.operators.hot_keys import splittable_join
from coverline.runtime import materialize

log = logging.getLogger(__name__)

SCORE_BINS = 1000

GradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training on at most ``max_examples`` texts, half trusted and half unlabelled.

    ``prior`` is the fraction of unlabelled texts that are high quality. If None, it is estimated.
    """

    max_examples: int = 16_000
    prior: float | None = None
    steps: int = 400
    batch_examples: int = 1024
    rate: float = 0.05
    penalty: float = 1e-4
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over ``features``. Without weights, it predicts the prior for every text."""

    prior: float
    weights: np.ndarray | None = None
    intercept: float = 0.0

    def classify(
        self, docs: DataFrame, threshold: float = 0.5, text: str = "text"
    ) -> DataFrame:
        """Add ``score``, the probability that the full text is high quality, and 0/1 ``predicted``.

        Null texts are scored as empty, and a score at the threshold predicts 1. Identical texts of
        any length get the same score. Empty input gives empty output. No shuffle is required.
        """
        scored_df = docs.withColumn("score", self.score(named(text)))
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def score(self, text: Column) -> Column:
        """Return a quality score between 0 and 1 for each text."""
        weights, intercept = self.weights, self.intercept
        if weights is None:
            return lit(self.prior)

        def score_batch(batch: pa.StringArray) -> dict[str, np.ndarray]:
            return {
                "score": _sigmoid((features(batch) * weights).sum(axis=1) + intercept)
            }

        return map_texts(text, score_batch, "score double")["score"]


def fit_quality_model(
    trusted_df: DataFrame,
    unlabelled_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text: str = "text",
) -> QualityModel:
    """Fit a quality model on trusted and unlabelled documents. The two inputs may overlap.

    The weights are fitted on a sample bounded by ``config``, and the prior is estimated from all
    remaining documents. If either input is empty, the model predicts the configured prior, or 0.5
    if there is none. Both inputs are scanned three times.
    """
    labelled_dfs = [
        df.select(lit(label).alias("label"), *_build_sampling_columns(text, config))
        for label, df in ((True, trusted_df), (False, unlabelled_df))
    ]
    texts_df = DataFrame.union(*labelled_dfs)
    return _fit(texts_df, texts_df.drop("text"), config)


def fit_quality_model_by_id(
    docs: DataFrame,
    trusted_ids: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Fit a quality model with all ``docs`` as unlabelled and those in ``trusted_ids`` as trusted too.

    The IDs are joined to text hashes, so texts outside the sample are never shuffled, regardless
    of the number of IDs. Null IDs are never trusted, and duplicate IDs count once.
    """
    texts_df = docs.select(
        named(doc_id).alias("id"), *_build_sampling_columns(text, config)
    )
    ids_df = trusted_ids.select(named(doc_id).alias("id"), lit(True).alias("trusted"))
    flagged_df = splittable_join(
        texts_df.drop("text"), ids_df.dropna().distinct(), ["id"], "left"
    )
    labels = explode(array_compact(array(lit(False), "trusted")))
    return _fit(texts_df, flagged_df.select(labels.alias("label"), "draw"), config)


def _build_sampling_columns(text: str, config: TrainingConfig) -> tuple[Column, Column]:
    return sampling_hash(named(text), config.seed), named(text).alias("text")


def _fit(
    texts_df: DataFrame, labels_df: DataFrame, config: TrainingConfig
) -> QualityModel:
    """Fit on ``texts_df(draw, text)`` and ``labels_df(label, draw)``, where true means trusted."""
    labels_df = materialize(labels_df)
    sample = draw_sample(labels_df, config.max_examples)
    prior = config.prior
    labels, feature_matrix = sample.collect(
        texts_df, lambda batch: list(features(batch)), "float"
    )
    if len(set(labels)) < 2:
        return QualityModel(0.5 if prior is None else prior)
    trusted_features = feature_matrix[labels]
    unlabelled_features = feature_matrix[~labels]
    if prior is None:
        ranking_model = _minimise(
            _compute_logistic_gradients, trusted_features, unlabelled_features, config
        )
        prior = _estimate_prior(ranking_model, texts_df, sample.rest(labels_df))
    return replace(
        _minimise(
            make_non_negative_risk_gradient(prior),
            trusted_features,
            unlabelled_features,
            config,
        ),
        prior=prior,
    )


def make_non_negative_risk_gradient(prior: float) -> GradientFn:
    """Build the risk gradient with respect to trusted (``good``) and unlabelled (``mixed``) margins.

    With logistic loss, the negative-class risk is the risk of classifying every unlabelled text as
    negative, minus the contribution of the positives. Only overfitting can push it below zero, in
    which case the step switches to gradient ascent.
    """

    def compute_gradients(
        good: np.ndarray, mixed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        negative_class_risk = (
            np.logaddexp(0, mixed).mean() - prior * np.logaddexp(0, good).mean()
        )
        if negative_class_risk < 0:
            return prior * _sigmoid(good), -_sigmoid(mixed)
        return np.full_like(good, -prior), _sigmoid(mixed)

    return compute_gradients


def _compute_logistic_gradients(
    good: np.ndarray, mixed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the standard logistic loss gradients for trusted versus unlabelled examples."""
    return -_sigmoid(-good) / 2, _sigmoid(mixed) / 2


def _minimise(
    gradient_fn: GradientFn, good: np.ndarray, mixed: np.ndarray, config: TrainingConfig
) -> QualityModel:
    """Run Adam on standardised features, scaling the word buckets to jointly count as one feature."""
    mean = mixed.mean(axis=0)
    scale = mixed.std(axis=0) + 0.02
    scale[-WORD_BUCKETS:] *= WORD_BUCKETS**0.5
    design_matrices = [
        np.insert((x - mean) / scale, 0, 1, axis=1) for x in (good, mixed)
    ]
    rng = np.random.default_rng(config.seed)
    weights, first_moment, second_moment = np.zeros(
        (3, design_matrices[0].shape[1]), np.float32
    )
    for step in range(1, config.steps + 1):
        batches = [
            x[rng.permutation(len(x))[: config.batch_examples]] for x in design_matrices
        ]
        margin_gradients = gradient_fn(*[batch @ weights for batch in batches])
        gradient = sum(
            grad @ batch / len(batch) for grad, batch in zip(margin_gradients, batches)
        )
        gradient[1:] += config.penalty * weights[1:]
        first_moment += (gradient - first_moment) * max(0.1, 1 / step)
        second_moment += (gradient**2 - second_moment) * max(0.01, 1 / step)
        weights -= (
            config.rate
            * (1 - step / config.steps)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
    unscaled_weights = weights[1:].astype(float) / scale
    return QualityModel(
        0.5, unscaled_weights, float(weights[0] - unscaled_weights @ mean)
    )


def _estimate_prior(
    model: QualityModel, texts_df: DataFrame, labels_df: DataFrame
) -> float:
    """Estimate the class prior from the top score bins, where nearly all texts are positive.

    Above the cutoff, the fraction of unlabelled texts is the prior times the fraction of trusted
    texts. The cutoff minimises the upper confidence bound on this ratio. It is chosen by two-fold
    cross-fitting, so that a chance minimum does not bias the estimate.
    """
    score_bin = floor((1 - model.score(col("text"))) * SCORE_BINS)
    bins_df = (
        texts_df.select("draw", score_bin.alias("place"))
        .groupBy("draw")
        .agg(F.min("place"))
    )
    binned_labels_df = splittable_join(
        labels_df, bins_df.toDF("draw", "place"), ["draw"]
    )
    binned_labels_df = binned_labels_df.selectExpr(
        "pmod(draw, 2) AS half", "int(label) AS label", "place"
    )
    counts = np.zeros((2, 2, SCORE_BINS + 1))
    for *index, count in (
        binned_labels_df.groupBy(binned_labels_df.columns).count().collect()
    ):
        counts[*index] = count
    totals = counts.sum(axis=2, keepdims=True)
    if not totals.all():
        log.warning(
            "Too few texts are left to estimate the share of good ones; taking one half"
        )
        return 0.5
    unlabelled_cdf, trusted_cdf = (counts.cumsum(axis=2) / totals).swapaxes(0, 1)
    error_bound = np.sqrt(np.log(40) / (2 * totals)).sum(axis=1)
    cross_fit_index = [1, 0], np.argmax(
        trusted_cdf / (unlabelled_cdf + error_bound), axis=1
    )
    return float(
        np.clip(
            unlabelled_cdf[cross_fit_index].sum()
            / max(trusted_cdf[cross_fit_index].sum(), 1e-9),
            0.01,
            0.99,
        )
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
