"""Language identification using averaged subword embeddings (Joulin et al., 2017).

A softmax only compares the languages it was trained on, and is often overconfident on text in any
other language. Rejection is therefore based on a text's familiarity: the fraction of its subwords
that are typical of either of its top two languages. The threshold is calibrated on labelled texts,
each scored once normally and once as if its own language had been held out.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    exp,
    floor,
    get,
    lit,
    posexplode,
    transform,
    zeroifnull,
)

from coverline.functions.binding import bind_once
from coverline.llm.batches import map_texts
from coverline.llm.columns import named, make_struct, with_struct_fields
from coverline.llm.sampling import sampling_hash, draw_sample
from coverline.llm.subwords import BUCKETS, Subwords, subwords
from coverline.runtime import materialize

log = logging.getLogger(__name__)

UNDETERMINED = "und"

DIMENSIONS = 16
TEMPERATURES = np.geomspace(1 / 16, 16, 17).tolist()
# A language's typical subwords are the most frequent ones that cover this fraction of its text.
TYPICAL_SHARE = 0.9
# Pseudocount of typical subwords added to every text, since very short texts are weak evidence.
PRIOR_SUBWORDS = 16
FAMILIARITY_STEPS = 200

_SUBWORDS_PER_SUM = 2**14


@dataclass(frozen=True)
class TrainingConfig:
    """Training and calibration hyperparameters.

    Gradient descent uses at most ``max_examples`` labelled texts. Each time a step uses a text,
    ``batch_subwords`` subwords are resampled from the full text. The rejection threshold is
    calibrated on the remaining labelled texts, with a false rejection rate of at most
    ``false_rejections``.
    """

    max_examples: int = 8000
    steps: int = 1500
    batch_examples: int = 32
    batch_subwords: int = 64
    embedding_rate: float = 8.0
    output_rate: float = 0.1
    false_rejections: float = 0.01
    seed: int = 0


class Weights(NamedTuple):
    """Per-bucket embeddings, the linear layer, and a bitmap of typical buckets per language."""

    embeddings: np.ndarray
    output: np.ndarray
    typical: np.ndarray

    def evidence(self, text: Subwords) -> tuple[np.ndarray | None, list[float] | None]:
        """Return the centred logits, and the familiarity with and without the top language."""
        buckets, counts = text
        if not buckets.size or not self.output.size:
            return None, None
        total = np.zeros(DIMENSIONS)
        size = counts.sum(dtype=float)
        for start in range(0, len(buckets), _SUBWORDS_PER_SUM):
            chunk = slice(start, start + _SUBWORDS_PER_SUM)
            total += counts[chunk] @ self.embeddings.take(buckets[chunk], axis=0)
        logits = total / size @ self.output
        byte_idx = (buckets >> 3).astype(np.intp)
        bit_idx = (buckets & 7).astype(np.uint8)
        masks = [
            self.typical[n].take(byte_idx)
            for n in np.argsort(-logits, kind="stable")[:3]
        ]
        pair_masks = (masks[n] | masks[: n + 2][-1] for n in range(len(masks[:2])))
        hits = (counts @ (mask >> bit_idx & 1) for mask in pair_masks)
        familiarity = [
            (float(count) + PRIOR_SUBWORDS) / (size + PRIOR_SUBWORDS) for count in hits
        ]
        return logits - logits.mean(), familiarity


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier with its weights and calibration parameters."""

    languages: tuple[str, ...]
    weights: Weights
    temperature: float = 1.0
    min_familiarity: float = 0.0

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred``, its probability ``score``, and ``rejected``, based on the full text.

        ``lang_pred`` is the most likely trained language, even if the text is rejected as
        unfamiliar. Text that is null or has no letters is labelled ``und``, scores 0 and is
        rejected, as is every text if the model has no languages. Ties are broken by language name.
        Duplicate rows get the same result, and empty input gives empty output. Does not shuffle.
        """

        def predict(evidence: Column) -> Column:
            logits = evidence["logits"]
            names = lit(list(self.languages)).cast("array<string>")
            is_familiar = get(evidence["familiarity"], 0) >= self.min_familiarity
            return make_struct(
                lang_pred=coalesce(get(names, _argmax(logits)), lit(UNDETERMINED)),
                score=zeroifnull(
                    1 / _inverse_max_softmax(logits, lit(self.temperature))
                ),
                rejected=~coalesce(is_familiar, lit(False)),
            )

        return with_struct_fields(docs, bind_once(self.evidence(named(text)), predict))

    def evidence(self, text: Column) -> Column:
        """Return a struct of ``logits`` and ``familiarity``, both null for text without letters."""
        weights = self.weights

        def score_chunk(chunk: pa.StringArray) -> dict[str, tuple]:
            logits, familiarity = zip(*map(weights.evidence, subwords(chunk)))
            return {"logits": logits, "familiarity": familiarity}

        return map_texts(
            text, score_chunk, "logits array<double>, familiarity array<double>"
        )


def fit_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Train a language classifier, ignoring documents with a null text or language.

    The weights are trained on a sample whose size is limited by ``config``. The temperature and
    rejection threshold are then calibrated on all remaining labelled documents. If there are none,
    a warning is logged and the model rejects no text that contains a letter.
    """
    labelled = docs.select(
        named(lang).alias("label"), named(text).alias("text")
    ).dropna()
    labelled = labelled.select("*", sampling_hash(col("text"), config.seed))
    sample = draw_sample(materialize(labelled.drop("text")), config.max_examples)
    n_epochs = math.ceil(config.steps * config.batch_examples / max(sample.size, 1))

    def sample_subwords(text: Subwords) -> np.ndarray | None:
        """Sample the subwords for all training steps that will use this text."""
        if not text.buckets.size:
            return None
        rng = np.random.default_rng([config.seed, int(text.buckets.sum())])
        cumulative_counts = np.cumsum(text.counts, dtype=float)
        offsets = rng.random(n_epochs * config.batch_subwords) * cumulative_counts[-1]
        return text.buckets[np.searchsorted(cumulative_counts, offsets)].astype(
            np.int32
        )

    labels, draws = sample.collect(
        labelled, lambda chunk: list(map(sample_subwords, subwords(chunk))), "int"
    )
    languages, targets = np.unique(labels, return_inverse=True)
    examples = draws.reshape(-1, config.batch_subwords)
    layers = _run_gradient_descent(
        examples, targets.repeat(n_epochs), len(languages), config
    )
    typical = np.array(
        [
            _build_typical_subword_bitmap(draws[targets == n])
            for n in range(len(languages))
        ]
    )
    model = LanguageModel(tuple(languages.tolist()), Weights(*layers, typical))
    return (
        _calibrate_model(model, sample.rest(labelled), config)
        if len(languages)
        else model
    )


def compute_gradients(
    embeddings: np.ndarray,
    output: np.ndarray,
    examples: np.ndarray,
    targets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return summed cross-entropy gradients for any one subword per example and for ``output``."""
    hidden = embeddings[examples].mean(axis=1)
    logits = hidden @ output
    error = np.exp(logits - logits.max(axis=1, keepdims=True))
    error /= error.sum(axis=1, keepdims=True)
    error[np.arange(len(examples)), targets] -= 1
    return error @ output.T / examples.shape[1], hidden.T @ error


def compute_rejection_threshold(
    known: np.ndarray, unknown: np.ndarray, max_reject_rate: float
) -> int:
    """Return the bin below which to reject, given familiarity histograms (one row per language).

    The threshold is the midpoint between the median of the known-language texts and the highest
    median of any held-out language, lowered as needed to reject at most ``max_reject_rate`` of the
    known-language texts. Medians are robust to mixed-language and mislabelled texts.
    """

    def quantile(counts: np.ndarray, q: float) -> int:
        return int(np.argmax(counts.cumsum() > q * counts.sum()))

    all_known = known.sum(axis=0)
    max_unknown_median = max(quantile(counts, 0.5) for counts in unknown)
    return min(
        (quantile(all_known, 0.5) + max_unknown_median) // 2,
        quantile(all_known, max_reject_rate),
    )


def _run_gradient_descent(
    examples: np.ndarray, targets: np.ndarray, n_languages: int, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Run one pass of SGD. Embeddings are zero-initialized, so unseen subwords add no signal."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    output = rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, n_languages)).astype(
        np.float32
    )
    order = rng.permutation(len(examples))
    for start in range(0, len(order), config.batch_examples):
        batch = order[start : start + config.batch_examples]
        decay = 1 - start / len(order)
        subword_grad, output_grad = compute_gradients(
            embeddings, output, examples[batch], targets[batch]
        )
        flat_indices = examples[batch][:, :, None] * DIMENSIONS + np.arange(DIMENSIONS)
        updates = (subword_grad * (decay * config.embedding_rate)).repeat(
            examples.shape[1], axis=0
        )
        np.subtract.at(embeddings.ravel(), flat_indices.ravel(), updates.ravel())
        output -= output_grad * (decay * config.output_rate / len(batch))
    return embeddings, output


def _build_typical_subword_bitmap(draws: np.ndarray) -> np.ndarray:
    counts = np.bincount(draws.ravel(), minlength=BUCKETS)
    counts_desc = np.sort(counts)[::-1]
    min_count = counts_desc[
        np.searchsorted(counts_desc.cumsum(), TYPICAL_SHARE * draws.size)
    ]
    return np.packbits(counts >= min_count, bitorder="little")


def _calibrate_model(
    model: LanguageModel, labelled: DataFrame, config: TrainingConfig
) -> LanguageModel:
    label_idx = array_position(lit(list(model.languages)), col("label")).cast("int") - 1
    scored = labelled.select(
        label_idx.alias("own"), model.evidence(col("text")).alias("evidence")
    )
    scored = materialize(scored.select("own", "evidence.*")).where("own >= 0").dropna()

    bins = transform(
        "familiarity", lambda fraction: floor(fraction * FAMILIARITY_STEPS)
    )
    binned = scored.select("*", posexplode(bins).alias("left_out", "step"))
    binned = binned.where(
        (col("left_out") == 0) | (_argmax(col("logits")) == col("own"))
    )
    counts = np.zeros((2, len(model.languages), FAMILIARITY_STEPS + 1))
    for *index, count in binned.groupBy("left_out", "own", "step").count().collect():
        counts[*index] = count
    if not counts.any():
        log.warning(
            "No labelled text is left for calibration, so no language will be rejected"
        )
        return model
    threshold = (
        compute_rejection_threshold(*counts, config.false_rejections)
        / FAMILIARITY_STEPS
    )
    return replace(
        model, temperature=_fit_temperature(scored), min_familiarity=threshold
    )


def _fit_temperature(scored: DataFrame) -> float:
    """Return the temperature in ``TEMPERATURES`` that minimizes log loss."""
    logits = col("logits")
    surprisal = transform(
        lit(TEMPERATURES), lambda t: F.log(_inverse_max_softmax(logits, t))
    )
    count, mean_max_logit, mean_true_logit, *surprisals = (
        scored.withColumn("surprise", surprisal)
        .agg(
            F.count("*"),
            avg(array_max(logits)),
            avg(get(logits, col("own"))),
            *[avg(col("surprise")[i]) for i in range(len(TEMPERATURES))],
        )
        .first()
    )
    # Smooth the labels as in Platt scaling, or a model with no errors would be fully confident.
    logit_gap = mean_max_logit - mean_true_logit * (count + 1) / (count + 2)
    return TEMPERATURES[
        np.argmin(np.array(surprisals) + logit_gap / np.array(TEMPERATURES))
    ]


def _argmax(logits: Column) -> Column:
    return (array_position(logits, array_max(logits)) - 1).cast("int")


def _inverse_max_softmax(logits: Column, temperature: Column) -> Column:
    """Return the reciprocal of the maximum softmax probability."""
    return bind_once(
        array_max(logits),
        lambda max_logit: aggregate(
            logits,
            lit(0.0),
            lambda acc, logit: acc + exp((logit - max_logit) / temperature),
        ),
    )
