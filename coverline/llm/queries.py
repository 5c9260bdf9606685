"""Queries that run each operator on a full table in a data directory, with production settings."""

from __future__ import annotations

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_size,
    col,
    concat,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    map_values,
    sha2,
    sort_array,
    transform,
)

from coverline.llm import mixing, packing, search, secret_scan, sharding
from coverline.llm.chat import audit_conversations, format_conversations
from coverline.llm.columns import null_to_empty, make_struct, word_count
from coverline.llm.language import fit_language_model
from coverline.llm.merkle import build_manifest
from coverline.llm.near_duplicates import SimilarityConfig, near_duplicate_classes
from coverline.llm.quality import fit_quality_model_by_id
from coverline.llm.repetition import evaluate_repetition
from coverline.llm.tables import read_table
from coverline.llm.tokens import tokenize_into_pieces
from coverline.llm.wrappers import extract_main_text
from coverline.runtime import materialize

NUM_SHARDS = 24
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = mixing.Budget(share=1.5, max_epochs=2)
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in each document, treating sources as owners and documents as repositories.

    ``spans`` lists ``kind:start:end`` for each match of the three base rules, plus a ``live``
    span for each value to be redacted. ``base_sha256`` is the digest of the base rule spans only.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    kinds = [rule.kind for rule in secret_scan.RULES if not rule.weak]
    kind_order = lit([*kinds, secret_scan.LIVE])

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def build_span(kind: Column, start: Column, end: Column) -> Column:
        label = concat_ws(":", kind, start, end)
        return make_struct(
            start=start, order=array_position(kind_order, kind), end=end, label=label
        )

    def get_value_spans(verdict: str) -> Column:
        matches = filter_secrets("verdict", verdict)
        spans = transform(
            matches, lambda s: build_span(lit(verdict), s["value_start"], s["end"])
        )
        return array_distinct(spans)

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(spans)["label"], ",")

    def count_matches(matches: Column, name: str) -> Column:
        return array_size(matches).cast("bigint").alias(f"n_{name}")

    base_spans = transform(
        filter_secrets("kind", *kinds),
        lambda s: build_span(s["kind"], s["start"], s["end"]),
    )
    return secret_scan.find_secrets(docs).select(
        "doc_id",
        *[count_matches(filter_secrets("kind", kind), kind) for kind in kinds],
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(concat(base_spans, get_value_spans(secret_scan.LIVE))).alias(
            "spans"
        ),
        *[
            count_matches(get_value_spans(verdict), verdict)
            for verdict in (secret_scan.LIVE, secret_scan.EXAMPLE)
        ],
    )


def conversation_digests(
    spark: SparkSession, data_dir: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Format all conversations, including ``extra_turns``, and return their counts and digests."""
    turns = read_table(spark, data_dir, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    if extra_turns is not None:
        turns = turns.unionByName(extra_turns)
    return audit_conversations(format_conversations(turns))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_in_fold(2, of=4)
    )
    model = fit_language_model(docs.where("NOT held_out"))
    return model.identify(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity on 5-word shingles."""
    return near_duplicate_classes(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard after scaling out by one.

    The shards fill two regions, so the new shard starts a third and rows move only to that shard.
    ``size`` is the byte size of the text plus its ID; ``law`` records that sharding is key-based.
    """
    text_bytes = null_to_empty(col("text")).cast("binary")
    records_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_df = sharding.assign_shards(
        materialize(records_df), sharding.even_layout(NUM_SHARDS)
    )
    scaled_out_shard = sharding.locate_shard(
        col("doc_id"), sharding.even_layout(NUM_SHARDS + 1)
    )["shard"]
    return sharded_df.select(
        *records_df.columns,
        "shard",
        "slot",
        scaled_out_shard.alias("grown_shard"),
        "region",
        "rack",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner products for every 50th vector, after quantizing to steps of 1/256."""
    quantized = search.quantize(col("embedding"), 256)
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    return search.top_inner_products(
        vectors_df.where("vec_id % 50 = 0"), vectors_df, k=5, whole=True
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on positive labels outside the ``held_out`` 20%."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_in_fold(0, of=5)
    )
    trusted_ids = (
        read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    )
    model = fit_quality_model_by_id(docs.where("NOT held_out"), trusted_ids)
    return model.classify(docs, threshold=0.3).select(
        "doc_id", "held_out", "score", "predicted"
    )


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    metrics_df = evaluate_repetition(read_table(spark, data_dir, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    max_coverage = array_max(map_values("ngram_coverage")).alias("ngram_coverage")
    return metrics_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "line_coverage", max_coverage
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token IDs with a checksum."""
    texts_df = docs.select("doc_id", "text")
    pieces = tokenize_into_pieces(
        texts_df, tokenizer_file(tokenizer_dir), END_ID, SEQUENCE_TOKENS
    )
    checksums_df = pieces.select(
        "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32")
    )
    return packing.pack(checksums_df, SEQUENCE_TOKENS)


def tokenizer_file(tokenizer_dir: str | None = None) -> Path:
    """Return the tokenizer path under ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    sized_df = docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    allocated_df = mixing.allocate_budget(
        sized_df, mixing.round_robin_weights(SOURCE_WEIGHTS), MIX_BUDGET
    )
    first_position = get("positions", 0).alias("first_position")
    return allocated_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", first_position
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using wrapper induction over all pages from the same host."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extract_main_text(pages).select("page_id", "url", "text", n_chars)


def manifest_digests(
    docs: DataFrame, presented: Mapping[str, str] | None = None
) -> DataFrame:
    """Build the Merkle manifest of ``docs``, replacing each proof with its digest."""
    proof_digest = sha2("siblings", 256).alias("proof_sha256")
    manifest_df = build_manifest(docs, presented=presented)
    return manifest_df.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of the ID string modulo ``of`` equals ``fold``; false for null IDs."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
