"""End-to-end tests for the chained corpus pipeline stages. The credential used here is fake."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import col, length, lit
from tokenizers import Tokenizer, decoders

import corpus_pipeline
from coverline.llm import mixing, queries
from coverline.runtime import materialize
from tests.llm.support import make_documents, generate_text, with_clashing_columns
from tests.llm.test_packing import compute_best_fit_loads


def make_corpus_df(spark, rows):
    docs = make_documents(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    return docs.withColumn("lang", col("source"))


def test_each_stage_output_propagates_downstream(spark):
    rows = [
        (i, generate_text(i, 80, lang), lang)
        for i, lang in enumerate(["north", "south"] * 40)
    ]
    rows += [(99, "", "north"), (100, None, "north")]
    rows += [(101, "123", None), (102, generate_text(0, 80, "east"), None)]
    rows += [(103, rows[0][1] + " tor", "north"), rows[1]]
    rows += [(104, generate_text(104, 80) + " token=made0up1for2test", "north")]
    user_columns = dict.fromkeys(
        ["score", "rejected", "secrets", "position", "kept"], lit("own")
    )
    docs = with_clashing_columns(make_corpus_df(spark, rows)).withColumns(user_columns)
    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], "unused")))
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])

    filtered, deduplicated, redacted, mixed, packed = (
        output.collect() for output in outputs[1:]
    )
    assert sorted(row.doc_id for row in filtered) == sorted([*range(80), 1, 103, 104])
    assert sorted(row.doc_id for row in deduplicated) == [*range(80), 104]
    (changed,) = [row for row in redacted if row not in deduplicated]
    assert changed.text.endswith(" token=[REDACTED]") and changed.n_chars == len(
        changed.text
    )
    doc_counts = Counter(row.doc_id for row in mixed)
    assert {doc_counts[i] for i in range(0, 80, 2)} == {2} and all(
        row in redacted for row in mixed
    )
    assert Counter(doc_id for row in packed for doc_id in row.doc_ids) == doc_counts


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    make_corpus_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns


def test_written_token_ids_decode_to_redacted_texts_in_mix_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(mixing, "LEAST_WORDS_PER_RANGE", 20_000)
    languages = enumerate(["north", "south"] * 50)
    rows = [(i, generate_text(i, 9 * i + 20, lang), lang) for i, lang in languages]
    rows += [(100, generate_text(100, 40_000) + " token=made0up1for2test", "north")]
    make_corpus_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/sequences")

    sort_keys = [("stretch", "ascending"), ("sequence_id", "ascending")]
    written = pq.read_table(tmp_path / "sequences").sort_by(sort_keys).to_pylist()
    pieces = {}
    for row in written:
        ids = np.frombuffer(row["ids"], "<u2")
        assert len(ids) == row["length"] <= 4096
        for doc_id, start, piece in zip(
            row["doc_ids"], row["starts"], np.split(ids, row["offsets"][1:])
        ):
            pieces.setdefault(doc_id, {})[start] = piece
    redacted = [
        (doc_id, text.replace("made0up1for2test", "[REDACTED]"), s)
        for doc_id, text, s in rows
    ]
    tokenizer = Tokenizer.from_file(str(queries.tokenizer_file()))
    tokenizer.decoder = decoders.ByteLevel()
    for doc_id, by_start in pieces.items():
        *ids, end_id = np.concatenate(
            [by_start[start] for start in sorted(by_start)]
        ).tolist()
        decoded = "".join(tokenizer.decode(ids).replace("</w>", "").split())
        assert (decoded, end_id) == (
            "".join(redacted[doc_id][1].lower().split()),
            queries.END_ID,
        )

    weights = mixing.round_robin_weights(queries.SOURCE_WEIGHTS)
    mixed_df = mixing.mix_sources(
        make_corpus_df(spark, redacted), weights, queries.MIX_BUDGET
    )
    mixed_rows = mixed_df.orderBy("position").select("doc_id").collect()
    stream = [
        (doc_id, start) for (doc_id,) in mixed_rows for start in sorted(pieces[doc_id])
    ]
    keys_by_sequence = [list(zip(row["doc_ids"], row["starts"])) for row in written]
    assert 100 in pieces and len({row["stretch"] for row in written}) > 4
    stream_iter = iter(stream)
    assert all(piece_keys[0] in stream_iter for piece_keys in keys_by_sequence)
    assert sorted(
        key for piece_keys in keys_by_sequence for key in piece_keys
    ) == sorted(stream)
    lengths = [len(pieces[doc_id][start]) for doc_id, start in stream]
    assert sorted(row["length"] for row in written) == compute_best_fit_loads(
        lengths, 4096
    )


def test_corpus_without_language_labels_keeps_all_documents_including_empty(
    spark, tmp_path
):
    texts = [None, "", *[generate_text(i, 30) for i in range(20)]]
    unlabelled_df = make_documents(spark, texts).withColumn(
        "lang", lit(None).cast("string")
    )
    unlabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    sequences = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == set(range(22))
