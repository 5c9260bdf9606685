"""Tests for language identification on held-out texts."""

from __future__ import annotations

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, expr, when

from coverline.llm import queries
from coverline.llm.language import (
    TrainingConfig,
    fit_language_model,
    compute_gradients,
    compute_rejection_threshold,
)
from coverline.llm.sampling import sampling_hash, draw_sample
from coverline.llm.subwords import subwords
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents,
    measure_peak_memory_mb,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 40, lang), lang)
        for i in range(100)
        for lang in ("north", "south")
    ]
    rows += [
        (None, None, "north"),
        (1, "1234", "digits"),
        (2, generate_text(2, 40, "east"), None),
    ]
    return fit_language_model(make_documents(spark, rows), lang="source")


def test_identifies_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = data_root / "sf0.01"
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(data_dir, "documents")
    }
    predictions = queries.document_languages(spark, str(data_dir)).collect()
    held_out = [row for row in predictions if row.held_out]
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    accuracy = np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out])
    assert accuracy > 0.98 and np.mean([row.rejected for row in held_out]) < 0.01
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.02)

    wrong_label = when(col("doc_id").isin([row.doc_id for row in held_out]), "xx")
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    relabelled_df = docs_df.withColumn("lang", wrong_label.otherwise(col("lang")))
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(queries.document_languages(spark, str(tmp_path)).collect()) == sorted(
        predictions
    )


def test_rejects_text_without_letters_or_in_unknown_language(spark, model):
    texts = [
        None,
        "",
        "12 + 3!",
        generate_text(500, 60, "east"),
        generate_text(501, 60, "south").upper(),
    ]
    rows = sorted(
        model.identify(make_documents(spark, texts)).collect(),
        key=lambda row: row.doc_id,
    )
    assert model.languages == ("north", "south")
    assert [(row.lang_pred, row.score) for row in rows[:3]] == [("und", 0.0)] * 3
    assert rows[3].lang_pred in model.languages and rows[4].lang_pred == "south"
    assert [row.rejected for row in rows] == [True, True, True, True, False]


def test_accepts_text_mixing_two_known_languages(spark, model):
    result_df = model.identify(
        make_documents(
            spark, [f"{generate_text(600, 40)} {generate_text(601, 55, 'south')}"]
        )
    )
    assert collect_sorted_rows(result_df, "rejected") == [(False,)]


def test_scores_long_text_in_full_and_preserves_other_columns(spark, model):
    text = f"{generate_text(1, 20_000)} {generate_text(2, 200_000, 'south')}"
    result_df = model.identify(
        with_clashing_columns(make_documents(spark, [(1, text, None)] * 2))
    )
    assert collect_sorted_rows(result_df, "lang_pred") == [("south",)] * 2
    assert_clashing_columns_preserved(result_df.drop("text"))


def test_fits_model_with_zero_or_one_label(spark, model):
    docs_df = make_documents(spark, [generate_text(0, 10)])
    empty_model = fit_language_model(make_documents(spark, []), lang="source")
    assert collect_sorted_rows(
        empty_model.identify(docs_df), "lang_pred", "score", "rejected"
    ) == [("und", 0, True)]
    one_label_model = fit_language_model(
        docs_df, TrainingConfig(steps=1), lang="source"
    )
    assert collect_sorted_rows(
        one_label_model.identify(docs_df), "lang_pred", "score", "rejected"
    ) == [("web", 1, False)]
    assert model.identify(make_documents(spark, [])).isEmpty()


def test_sample_is_bounded_deduplicated_and_keeps_rare_labels(spark):
    label = expr(
        "CASE WHEN id < 3 THEN 'rare' WHEN id < 2000 THEN 'copied' ELSE 'common' END"
    )
    text = when(label == "copied", "same").otherwise(col("id").cast("string"))
    df = spark.range(6000).select(
        label.alias("label"), text.alias("text"), sampling_hash(text, seed=0)
    )
    sample = draw_sample(df.drop("text"), 90)
    labels, _ = sample.collect(df, lambda chunk: [[0]] * len(chunk), "int")
    counts = dict(zip(*np.unique(labels, return_counts=True)))
    assert (counts["rare"], counts["copied"]) == (3, 1) and 15 < counts["common"] < 50
    assert sample.rest(df).count() == 4000 - counts["common"]
    with pytest.raises(ValueError, match="max_examples"):
        draw_sample(df.drop("text"), 2)


@pytest.mark.parametrize("left_out", ["de", "en", "es", "fr"])
def test_rejects_only_the_language_excluded_from_training(spark, data_root, left_out):
    docs_df = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    is_unknown = col("lang") == left_out
    is_held_out = is_unknown | (col("doc_id") % 4 == 2)
    result_df = fit_language_model(docs_df.where(~is_held_out)).identify(
        docs_df.where(is_held_out)
    )
    rejection_rates = dict(
        result_df.groupBy(is_unknown).agg(avg(col("rejected").cast("int"))).collect()
    )
    assert rejection_rates[True] > 0.98 and rejection_rates[False] <= 0.01


def test_threshold_respects_max_rejection_rate():
    known = np.array([[0, 1, 4, 0, 0, 0, 95]])
    unknown = np.array([[5, 10, 85, 0, 0, 0, 0]])
    assert [
        compute_rejection_threshold(known, unknown, max_rate)
        for max_rate in (0, 0.01, 0.05)
    ] == [1, 2, 4]


def reference_subword_hashes(text):
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    char_codes = [1 if c == " " else ord(c) + 1 for c in " ".join(["", *words, ""])]
    for start in range(len(char_codes)):
        rolling_hash = char_codes[start] * 0x9E3779B1 % 2**32
        for char_code in char_codes[start + 1 : start + 4]:
            rolling_hash = (
                ((rolling_hash ^ rolling_hash >> 15) + char_code) * 0x9E3779B1 % 2**32
            )
            yield rolling_hash >> 15


@pytest.mark.parametrize("points_at_once", [1, 7, 2**18])
def test_evidence_matches_reference_implementation(model, monkeypatch, points_at_once):
    monkeypatch.setattr("coverline.llm.subwords.POINTS_AT_ONCE", points_at_once)
    texts = [
        "a",
        f"{generate_text(7, 30)}, 12 🏈 É!",
        generate_text(8, 50, "south").title(),
    ]
    embeddings, output, typical_bitsets = model.weights
    for text, text_subwords in zip(texts, subwords(pa.array(texts)), strict=True):
        buckets = list(reference_subword_hashes(text))
        logits = sum(embeddings[bucket] for bucket in buckets) / len(buckets) @ output
        n_known = np.unpackbits(
            typical_bitsets[0] | typical_bitsets[1], bitorder="little"
        )[buckets].sum()
        actual_logits, (known_ratio, _) = model.weights.evidence(text_subwords)
        assert actual_logits == pytest.approx(logits - logits.mean(), rel=1e-4)
        assert known_ratio == pytest.approx((n_known + 16) / (len(buckets) + 16))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    layers = [rng.normal(size=shape) for shape in ((12, 16), (16, 3))]
    targets = [0, 2, 1]
    examples = np.arange(12).reshape(3, 4)

    def compute_loss(embeddings, output):
        logits = embeddings[examples].mean(axis=1) @ output
        return (np.logaddexp.reduce(logits, axis=1) - logits[range(3), targets]).sum()

    subword_grad, output_grad = compute_gradients(*layers, examples, targets)
    for layer, grad in enumerate([subword_grad.repeat(4, axis=0), output_grad]):
        for index in np.ndindex(grad.shape):
            perturbed = [weights.copy() for weights in layers]
            perturbed[layer][index] += 1e-6
            assert (
                compute_loss(*perturbed) - compute_loss(*layers)
            ) / 1e-6 == pytest.approx(grad[index], abs=1e-4)


def test_tied_logits_predict_first_language(spark, model):
    tied_model = replace(
        model, weights=model.weights._replace(output=0 * model.weights.output)
    )
    result_df = tied_model.identify(
        make_documents(spark, [generate_text(1, 9, "south")])
    )
    assert collect_sorted_rows(result_df, "lang_pred", "score") == [("north", 0.5)]


def test_peak_memory_is_bounded_for_24_mb_text(model):
    line = generate_text(3, 10_000)
    large_text = pa.array([f"{line} " * (24_000_000 // len(line))])
    (logits, _), peak_mb = measure_peak_memory_mb(
        lambda: model.weights.evidence(*subwords(large_text))
    )
    expected, _ = model.weights.evidence(*subwords(pa.array([line])))
    assert logits == pytest.approx(expected, rel=1e-3) and peak_mb < 50
