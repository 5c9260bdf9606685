"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns, regardless of name. Texts are never truncated, and empty
input produces no sequences. Each stage's operator defines how it handles nulls, ties and duplicates.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from coverline.llm import mixing, queries
from coverline.llm.batches import limit_arrow_batch_size
from coverline.llm.columns import wrap_rows
from coverline.llm.language import fit_language_model
from coverline.llm.near_duplicates import drop_near_duplicates
from coverline.llm.secret_scan import find_secrets, redact_secrets
from coverline.llm.sequences import pack_in_order
from coverline.llm.tables import read_table
from coverline.runtime import LoopCheckpointer, scratch_folder

log = logging.getLogger(__name__)

ID_BYTES = 2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop the documents it rejects.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` alone does not
    cause rejection. If no documents are labelled, log a warning and return the input unchanged.
    """
    limit_arrow_batch_size(spark)
    model = fit_language_model(docs)
    if not model.languages:
        log.warning("No document has both a language and a text, so none is rejected")
        return docs
    return (
        model.identify(wrap_rows(docs, text=col("text")))
        .where("NOT rejected")
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates (80% similarity on 5-word shingles), keeping the lowest ID per group.

    Duplicate rows are reduced to one. Texts with no words are not duplicates of each other.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def redact_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials that appear in few sources, leaving example credentials intact.

    No documents are dropped. Null text stays null, and ``n_chars`` is recomputed for changed text.
    """
    scanned = find_secrets(
        wrap_rows(docs, **{c: col(c) for c in ("doc_id", "source", "text")})
    )
    redacted = scanned.withColumn("text", redact_secrets(col("text"), col("secrets")))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_length = when(col("text") != col("row.text"), length("text"))
        row = row.withField("n_chars", updated_length.otherwise(col("row.n_chars")))
    return redacted.select(row.alias("row")).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to its source's weight.

    Rows are ordered by fair queuing, so any contiguous range preserves the source proportions.
    Documents with a null source form a separate source, and null text counts as zero words.
    """
    weights = mixing.round_robin_weights(queries.SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, queries.MIX_BUDGET, position=None)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack two-byte token IDs into sequences using best-fit bin packing across all documents.

    Sequences follow the input order of their first documents. A document sampled twice is
    packed twice, and null or empty text produces only the end token.
    """
    limit_arrow_batch_size(spark)
    tokenizer = queries.tokenizer_file()
    return pack_in_order(
        docs, tokenizer, queries.END_ID, queries.SEQUENCE_TOKENS, ID_BYTES
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_live_secrets),
    ("source_mix", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, write the sequences and read them back.

    Output goes to ``output_dir``, which must not exist, or to a new folder in the shared scratch
    directory, and persists after the application exits. Trainers read it by ``stretch`` and
    ``sequence_id``. Each intermediate result is checkpointed as Parquet and deleted once the next
    checkpoint is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = LoopCheckpointer()
    *document_stages, (_, packing_stage) = STAGES
    for _, stage in document_stages:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    sequences = packing_stage(spark, docs, sf_dir)
    path = output_dir or scratch_folder(spark, "sequences")
    sequences.write.parquet(path)
    log.info("Wrote the sequences to %s", path)
    return spark.read.schema(sequences.schema).parquet(path)
