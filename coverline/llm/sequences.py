"""Pack a stream of documents, such as a mix of sources, into training sequences in stream order.

The whole stream is packed with a single best-fit plan, and sequences are ordered by the stream
position of their first piece. Planning uses lengths only. The texts are tokenized a second time
once the placements are known, so token ids are never materialized and are shuffled only once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, groupby, islice
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    first,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coverline.llm.batches import RECORDS_PER_CHUNK, iter_chunks, release_memory
from coverline.llm.columns import named, null_to_empty, row_hash
from coverline.llm.packing import assemble_sequences, pack, plan_slots
from coverline.llm.spreading import with_positions
from coverline.llm.tokens import (
    TEXT_BYTES_PER_BATCH,
    make_piece_splitter,
    tokenize_into_pieces,
)
from coverline.runtime import materialize

# Number of consecutive sequences in the plan that are assembled in the same task.
SEQUENCES_PER_BUNDLE = 512
_SEED = 0

_SEQUENCE_SCHEMA = """stretch bigint, length bigint, ids binary, doc_ids array<bigint>,
    starts array<bigint>, offsets array<bigint>"""


class _Piece(NamedTuple):
    stretch: int
    doc_id: int | None
    start: int
    length: int
    ids: bytes


def pack_in_order(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    capacity: int,
    id_bytes: int = 4,
    window: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` token ids, one row per sequence.

    Read the result in ``stretch, sequence_id`` order. All pieces are packed globally by ``pack``,
    so the number of sequences does not depend on the input partitioning. Stream order is the
    physical order of ``docs``: by file if Spark wrote them, otherwise by partition. Sequences are
    ordered by their first piece, which is their longest; the remaining pieces can come from
    anywhere in the stream. ``ids`` holds ``length`` little-endian integers of ``id_bytes`` bytes.
    For each piece, ``doc_ids`` gives its document, ``starts`` its token offset in that document,
    and ``offsets`` its offset in the sequence, which is also an attention boundary.

    If pieces must stay near their stream position, as in a curriculum, set ``window`` to pack that
    many consecutive pieces at a time. This wastes about half a sequence per window.

    Documents are split as in ``tokenize_into_pieces``: nothing is truncated, and a null or empty
    text yields only ``end_id``. Duplicate rows are each packed, and a null id stays null. Other
    columns are ignored, and empty input gives no sequences.
    """
    columns = named(id_col).cast("bigint").alias("doc_id"), null_to_empty(
        named(text_col)
    ).alias("text")
    if window is not None:
        stream_df = docs.select(_stream_split_id(docs).alias("stretch"), *columns)
        return _pack_windows(
            stream_df, tokenizer_file, end_id, capacity, id_bytes, window
        )
    stream_df = _with_stream_position(docs, columns)
    pieces_df = tokenize_into_pieces(
        stream_df, tokenizer_file, end_id, capacity, id_bytes=id_bytes
    )
    metadata_df = pieces_df.select(
        "stretch", "row_no", "doc_id", "start", "length", "text_hash"
    )
    placements_df = materialize(pack(metadata_df, capacity, seed=_SEED, slots="slots"))
    sequences_df = assemble_sequences(
        _with_ids(_with_sequence_order(placements_df), pieces_df, metadata_df),
        ["bundle"],
        stretch=min_by("stretch", "offset"),
        turn=F.max("turn"),
        length=F.sum("length"),
        held=sort_array(collect_list(struct("offset", "doc_id", "start"))),
    )
    return sequences_df.selectExpr(
        "stretch",
        "turn AS sequence_id",
        "length",
        "ids",
        "held.doc_id AS doc_ids",
        "held.start AS starts",
        "offsets",
    )


def _with_stream_position(docs: DataFrame, columns: Sequence[Column]) -> DataFrame:
    """Select ``columns`` with a ``stretch`` and ``row_no`` that are stable across reads."""

    def with_file_position(df: DataFrame, *cols: Column | str) -> DataFrame:
        metadata = df.metadataColumn("_metadata")
        return df.select(
            _parse_part_number(metadata).alias("stretch"),
            metadata["row_index"].alias("row_no"),
            *cols,
        )

    try:
        positioned_df = with_file_position(docs, *columns)
    except AnalysisException:
        positioned_df = with_file_position(materialize(docs.select(*columns)), "*")
    return positioned_df.withColumn("text_hash", xxhash64("text"))


def _with_sequence_order(placements_df: DataFrame) -> DataFrame:
    """Add ``turn``, each sequence's 0-based rank in stream order, to its first piece."""
    first_pieces_df = placements_df.where("offset = 0")
    numbered_df = with_positions(
        first_pieces_df, "offset", ["stretch", "row_no", "start", "sequence_id"]
    )
    ranked_df = numbered_df.select(
        *placements_df.columns, col("position").alias("turn")
    )
    return ranked_df.unionByName(
        placements_df.where("offset > 0"), allowMissingColumns=True
    )


def _with_ids(
    placements_df: DataFrame, pieces_df: DataFrame, metadata_df: DataFrame
) -> DataFrame:
    """Add token ``ids`` to the placements planned from ``metadata_df``, partitioned by ``bundle``.

    A plain join would shuffle the ids twice: to their placements, then to their sequences. However,
    the pieces assigned to one bundle within a slot group form a contiguous hash range. These ranges
    (one per slot group, plus a few per bundle) are broadcast to route ids directly to their bundle.
    """
    piece_hash = row_hash(metadata_df, _SEED)
    bundled_df = placements_df.withColumn(
        "bundle", expr(f"sequence_id div {SEQUENCES_PER_BUNDLE}")
    )
    hash_ranges_df = bundled_df.groupBy("length", "slots", "bundle").agg(
        F.min(piece_hash).alias("least"), F.max(piece_hash).alias("greatest")
    )
    routed_df = (
        pieces_df.withColumn("draw", piece_hash)
        .join(broadcast(hash_ranges_df), "length")
        .where("draw BETWEEN least AND greatest")
        .select("bundle", *metadata_df.columns, "ids")
    )
    token_ids = first("ids", ignorenulls=True).over(
        Window.partitionBy("bundle", *metadata_df.columns)
    )
    input_changed_error = raise_error(
        lit("The documents changed while they were being packed")
    )
    return (
        bundled_df.unionByName(routed_df, allowMissingColumns=True)
        .repartition("bundle")
        .withColumn("ids", coalesce(token_ids, input_changed_error))
    )


def _pack_windows(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    capacity: int,
    id_bytes: int,
    window: int,
) -> DataFrame:
    """Pack each window of an input split using its own length histogram, without a shuffle."""
    splitter = make_piece_splitter(
        docs.sparkSession, tokenizer_file, end_id, capacity, id_bytes
    )
    schema = to_arrow_schema(StructType.fromDDL(_SEQUENCE_SCHEMA))

    def iter_pieces(batch: pa.RecordBatch) -> Iterator[_Piece]:
        documents = chain.from_iterable(
            map(splitter, iter_chunks(batch["text"], TEXT_BYTES_PER_BATCH))
        )
        for *doc_key, doc_pieces in zip(
            batch["stretch"].to_pylist(), batch["id"].to_pylist(), documents
        ):
            for i, ids in enumerate(piece.as_py() for piece in doc_pieces.values):
                yield _Piece(*doc_key, i * capacity, len(ids) // id_bytes, ids)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (piece for batch in batches for piece in iter_pieces(batch))
        for _, split_pieces in groupby(stream, attrgetter("stretch")):
            while window_pieces := list(islice(split_pieces, window)):
                sequences = _build_sequences(window_pieces, capacity)
                while chunk := list(islice(sequences, RECORDS_PER_CHUNK)):
                    yield pa.RecordBatch.from_pylist(chunk, schema)
        release_memory()

    sequences_df = docs.toDF("stretch", "id", "text").mapInArrow(
        pack_partition, _SEQUENCE_SCHEMA
    )
    sequence_id = monotonically_increasing_id().alias("sequence_id")
    return sequences_df.select("stretch", sequence_id, *sequences_df.columns[1:])


def _stream_split_id(docs: DataFrame) -> Column:
    """Return an id that increases in stream order: by file and split, or else by partition."""
    try:
        metadata = docs.metadataColumn("_metadata")
        split_id = (
            shiftleft(_parse_part_number(metadata), 39) + metadata["file_block_start"]
        )
        docs.select(split_id)
    except AnalysisException:
        return spark_partition_id().cast("bigint")
    return split_id


def _parse_part_number(metadata: Column) -> Column:
    """Parse the part number from a Spark output file name, or return 0 for any other file."""
    part_number = regexp_extract(metadata["file_name"], r"\Apart-(\d{1,7})-", 1)
    return zeroifnull(part_number.try_cast("bigint"))


def _build_sequences(pieces: Sequence[_Piece], capacity: int) -> Iterator[dict]:
    indices_by_length = defaultdict(list)
    for index, piece in enumerate(pieces):
        indices_by_length[piece.length].append(index)
    placements_by_sequence = defaultdict(list)
    for slots in plan_slots(
        {length: len(group) for length, group in indices_by_length.items()}, capacity
    ):
        for rank, index in enumerate(
            indices_by_length[slots.length][slots.first_rank : slots.end_rank]
        ):
            sequence, slot = divmod(rank, slots.per_sequence)
            offset = slots.first_offset + slot * slots.length
            placements_by_sequence[slots.first_sequence + sequence].append(
                (offset, index)
            )
    for placements in sorted(map(sorted, placements_by_sequence.values())):
        offsets, indices = zip(*placements)
        split_ids, doc_ids, starts, lengths, ids = zip(
            *(pieces[index] for index in indices)
        )
        yield {
            "stretch": split_ids[0],
            "length": sum(lengths),
            "ids": b"".join(ids),
            "doc_ids": doc_ids,
            "starts": starts,
            "offsets": offsets,
        }
