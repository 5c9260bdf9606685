"""Tests for the positive-unlabelled classifier on held-out texts. Low-quality text is synthetic."""

from __future__ import annotations

import random
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from coverline.llm import queries
from coverline.llm.quality import (
    QualityModel,
    TrainingConfig,
    fit_quality_model,
    fit_quality_model_by_id,
    make_non_negative_risk_gradient,
)
from coverline.llm.text_features import CHARACTER_KINDS, features
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents,
    measure_peak_memory_mb,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import brute_force_auc, collect_sorted_rows


def make_low_quality_text(seed):
    return generate_text(seed, 80).upper().replace(" ", ["!! ", " | "][seed % 2])


@pytest.fixture(scope="module")
def model(spark):
    trusted_df = make_documents(
        spark, [generate_text(seed, 80) for seed in range(1000)]
    )
    web_texts = [
        generate_text(seed, 80) if seed % 5 < 3 else make_low_quality_text(seed)
        for seed in range(1000, 4000)
    ]
    unlabelled_df = make_documents(spark, [*web_texts, None, ""])
    return fit_quality_model(
        trusted_df, unlabelled_df, TrainingConfig(max_examples=800)
    )


def test_estimates_class_prior(model):
    assert model.prior == pytest.approx(0.6, abs=0.04)


def test_classifies_unseen_texts_and_scores_edge_cases(spark, model):
    texts = [
        generate_text(5000, 80),
        generate_text(5000, 80),
        make_low_quality_text(5001),
        make_low_quality_text(5002),
        None,
        "",
        generate_text(0, 200_000),
    ]
    scored_df = model.classify(with_clashing_columns(make_documents(spark, texts)))
    _, scores, predicted = zip(
        *collect_sorted_rows(scored_df, "doc_id", "score", "predicted")
    )
    assert predicted[:4] == (1, 1, 0, 0) and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[4] == scores[5]
    assert_clashing_columns_preserved(scored_df.drop("text"))
    assert model.classify(make_documents(spark, [])).isEmpty()


def test_gradient_reverses_when_risk_is_negative():
    gradient_fn = make_non_negative_risk_gradient(prior=0.5)
    positive_grad, unlabelled_grad = gradient_fn(np.zeros(3), np.zeros(3))
    assert (positive_grad < 0).all() and (unlabelled_grad > 0).all()
    positive_grad, unlabelled_grad = gradient_fn(np.full(3, 9.0), np.full(3, -9.0))
    assert (positive_grad > 0).all() and (unlabelled_grad < 0).all()


def test_scores_default_to_prior_without_trusted_texts(spark):
    docs = make_documents(spark, ["a", None])
    empty_df = make_documents(spark, [])
    for unlabelled_df, prior, expected_score in (
        (docs, 0.2, 0.2),
        (empty_df, None, 0.5),
    ):
        untrained_model = fit_quality_model(
            empty_df, unlabelled_df, TrainingConfig(prior=prior)
        )
        assert (
            collect_sorted_rows(untrained_model.classify(docs), "score")
            == [(expected_score,)] * 2
        )


def test_predicts_held_out_labels(spark, data_root):
    folder = data_root / "sf0.1"
    ground_truth = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(folder, "labels")
    }
    result = queries.quality_scores(spark, str(folder)).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in result
    )
    assert all(row.predicted == (row.score >= 0.3) for row in result)
    held_out_rows = [
        row for row in result if row.held_out and row.doc_id in ground_truth
    ]
    labels = [ground_truth[row.doc_id] for row in held_out_rows]
    assert brute_force_auc(labels, [row.score for row in held_out_rows]) > 0.98
    assert (
        np.mean([row.predicted == label for row, label in zip(held_out_rows, labels)])
        > 0.98
    )


@pytest.mark.parametrize("lead", [0.0, 6.0])
def test_risk_gradient_matches_finite_differences(lead):
    def compute_objective(positive, unlabelled):
        negative_risk = (
            np.logaddexp(0, unlabelled).mean() - 0.4 * np.logaddexp(0, positive).mean()
        )
        assert (negative_risk < 0) == (lead > 0)
        return (
            -negative_risk
            if negative_risk < 0
            else negative_risk + 0.4 * np.logaddexp(0, -positive).mean()
        )

    margins = np.random.default_rng(0).normal([[lead], [-lead]], size=(2, 5))
    gradients = np.array(make_non_negative_risk_gradient(0.4)(*margins)) / 5
    for index in np.ndindex(margins.shape):
        perturbed = margins.copy()
        perturbed[index] += 1e-6
        numerical_grad = (
            compute_objective(*perturbed) - compute_objective(*margins)
        ) / 1e-6
        assert numerical_grad == pytest.approx(gradients[index], abs=1e-6)


def test_score_at_threshold_is_classified_positive(spark):
    assert collect_sorted_rows(
        QualityModel(0.3).classify(make_documents(spark, ["a"]), 0.3), "predicted"
    ) == [(1,)]


def test_fit_by_id_matches_fit_by_text(spark):
    rows = [
        (i, make_low_quality_text(i) if i % 3 else generate_text(i, 80), None)
        for i in range(300)
    ]
    docs = make_documents(spark, [*rows, (None, make_low_quality_text(0), None)])
    config = TrainingConfig(steps=20)
    trusted_ids_df = make_documents(
        spark, [(doc_id, None, None) for doc_id in (None, 0, *range(0, 900, 6))]
    )
    by_id = fit_quality_model_by_id(with_clashing_columns(docs), trusted_ids_df, config)
    by_text = fit_quality_model(docs.where("doc_id % 6 = 0"), docs, config)
    assert by_id.prior == by_text.prior != 0.5 and np.array_equal(
        by_id.weights, by_text.weights
    )


def test_repetition_features_match_brute_force():
    def compute_repeat_ratio(items, n):
        ngrams = [tuple(items[i : i + n]) for i in range(len(items) - n + 1)]
        covered = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in ngrams[:i]
            for offset in range(n)
        }
        return sum(len(items[i]) for i in covered) / max(sum(map(len, items)), 1)

    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "bé ", "a\n"], [9, 1, 1], k=i)) for i in range(60)
    ] * 2
    for text, row in zip(texts, features(pa.array(texts))):
        words, lines = split_words(text), list(filter(None, text.split("\n")))
        adjacent_repeat_ratio = sum(a == b for a, b in pairwise(words)) / max(
            len(words), 1
        )
        ratios = [
            compute_repeat_ratio(words, 2),
            compute_repeat_ratio(words, 8),
            compute_repeat_ratio(lines, 1),
        ]
        assert row[len(CHARACTER_KINDS) + 1 :][:4] ** 2 == pytest.approx(
            [*ratios, adjacent_repeat_ratio]
        )


def test_chunked_features_of_24mb_text_use_bounded_memory_and_match_unchunked():
    lines = [generate_text(seed, 60) for seed in range(500)]
    text = "\n".join(f"{i % 40_000} {lines[i % 500]}" for i in range(43_000))
    batch = pa.array([text])
    (chunked_features,), peak_mb = measure_peak_memory_mb(lambda: features(batch))
    assert batch.nbytes > 24_000_000 and peak_mb < 150
    assert np.array_equal(chunked_features, features(pa.array([text, ""]))[0])
