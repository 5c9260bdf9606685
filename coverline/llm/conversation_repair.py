"""Detect faults in conversations and repair their structure with minimum-cost edits.

Conversations are split into parts by turn number, and by rank where many rows share turn numbers,
so that a very large conversation is repaired in parallel across tasks:

1. Classify each row's fault in the JVM and encode each part as two letters per row.
2. Solve each part for every pair of entry and exit states in the grammar.
3. Group these small summaries by conversation to resolve the states at part boundaries.
4. Apply each part's optimal edits between those states. The texts stay in the JVM throughout.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    expr,
    floor,
    format_string,
    get,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coverline.functions.binding import bind_once
from coverline.llm import turn_edits
from coverline.llm.audits import Transition
from coverline.llm.batches import RECORDS_PER_CHUNK, map_records, iter_records
from coverline.llm.columns import WORD, null_to_empty, make_struct
from coverline.llm.spreading import with_positions
from coverline.llm.turn_edits import BLANK, DUPLICATE, SOUND, TRUNCATED, EditCosts
from coverline.operators.hot_keys import dispatch_by_group_size
from coverline.runtime import materialize

_PART_KEY = ["conversation", "part"]
_NULL_TURN_SPAN = -(2**63)
_TERMINAL_PUNCTUATION = r"[.!?][\x20\x09-\x0D]*+\z"
_VALID_ROLE_PAIR = re.compile("(?=su|ua|au)")

_ROUTE_SCHEMA = "array<struct<entry int, exit int>>"
_EDITS_SCHEMA = "cost bigint, audit string, turns array<struct<row int, role string>>"
_REPORT_SCHEMA = """gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint,
    cost bigint, audit string, repaired_sha256 string"""


def repair_conversations(
    turns_df: DataFrame, costs: EditCosts = EditCosts(), turns_per_part: int = 512
) -> DataFrame:
    """Repair ``turns_df(conv_id, turn, role, text)`` so the role initials match ``(s?(ua)+)?``.

    Returns one row per ``conv_id`` and ``part``. A part is a ``span`` of ``turns_per_part`` turn
    numbers, or a ``slice`` of a span with over twice that many rows, so no part has more than
    ``2 * turns_per_part`` rows. The output columns are:

    - ``turn_numbers``, and one letter per row in ``initials`` (s, u, a or ?) and in ``faults``.
      The first matching fault is recorded: b for blank text, d for a duplicate of an earlier role
      and text, t for text that does not end in ``.``, ``!`` or ``?``, and - for none;
    - ``audit``: the edits in order, as K(eep), R(erole), D(elete) and I(nsert an empty turn), and
      their ``cost``. Blank and duplicate rows are always deleted;
    - ``repaired``: the resulting ``(role, text)`` turns.

    Concatenating a conversation's parts in order gives its minimum-cost repair, with ties broken by
    the audit that sorts first. The result does not depend on ``turns_per_part``.

    Null roles and texts are treated as empty, and null ids form one conversation. Null turn numbers
    sort first, ties are broken by role and text, and repeated rows count as duplicates. Text is
    never truncated. Other columns are ignored, and empty input produces no rows. ``turns_df`` is
    scanned several times, so it should be persisted.
    """
    if turns_per_part < 1:
        raise ValueError("A part needs at least one turn")
    rows_df = _split_into_parts(turns_df, turns_per_part)
    parts_df = (
        rows_df.groupBy(_PART_KEY)
        .agg(sort_array(collect_list("row")).alias("rows"))
        .join(_find_cross_part_duplicates(rows_df), _PART_KEY, "left")
        .select(
            *_PART_KEY,
            "rows",
            inline(array(_build_part_signature(col("rows"), col("said_before")))),
        )
    )
    args = struct("initials", "faults", "entry", "exit")
    edits = map_records(
        args, partial(turn_edits.edits, costs=costs), _EDITS_SCHEMA, remember=True
    )

    def build_repaired_turn(turn: Column) -> Column:
        source = get("rows", turn["row"])
        return make_struct(
            role=coalesce(turn["role"], source["role"]),
            text=null_to_empty(source["text"]),
        )

    return (
        parts_df.join(_resolve_part_states(parts_df, costs), _PART_KEY)
        .withColumn("edits", edits)
        .select(
            "conversation.conv_id",
            "part",
            transform("rows", lambda row: row["turn"]).alias("turn_numbers"),
            "initials",
            "faults",
            "edits.audit",
            "edits.cost",
            transform("edits.turns", build_repaired_turn).alias("repaired"),
        )
    )


def build_repair_report(
    repaired_df: DataFrame, expected_df: DataFrame | None = None
) -> DataFrame:
    """Summarise the faults and edits from ``repair_conversations``, one row per conversation.

    ``gaps`` counts the missing turn numbers between the first and the last; ``blank``,
    ``duplicate`` and ``truncated`` count the rows with that fault; and ``illegal`` counts invalid
    role transitions between adjacent rows. ``repaired_sha256`` is the digest of the repaired turns
    as ``role:text``, joined by newlines. An id in ``expected_df(conv_id)`` with no rows gets zero
    counts, an empty audit and the digest of the empty string.

    Hashing is sequential, so each conversation is streamed through one task, part by part. Only its
    letter codes, a few bytes per row, are held in memory in full.
    """
    lines = transform(
        "repaired", lambda turn: concat_ws(":", turn["role"], turn["text"])
    )
    turn_numbers = array_distinct(array_compact("turn_numbers"))
    df = repaired_df.withColumns({"repaired": lines, "turn_numbers": turn_numbers})
    if expected_df is not None:
        df = df.unionByName(
            expected_df.select("conv_id").distinct(), allowMissingColumns=True
        )
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(_REPORT_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(iter_records(batches), itemgetter("conv_id"))
        reports = (
            {"conv_id": conv_id, **_summarize_parts(parts)} for conv_id, parts in groups
        )
        while chunk := list(islice(reports, RECORDS_PER_CHUNK)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    sorted_df = df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.drop("part").mapInArrow(summarize_partition, schema)


def _split_into_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each row to a part, in row order, and return ``(conversation, part, row)``."""

    def assign_parts(df: DataFrame, slice_expr: str = "0L") -> DataFrame:
        part = make_struct(span=col("key.span"), slice=expr(slice_expr))
        return df.select("key.conversation", part.alias("part"), "row")

    def split_hot_keys(skewed_df: DataFrame) -> DataFrame:
        # The row ids only serve to let the sort distribute identical rows across tasks.
        numbered_df = materialize(
            skewed_df.withColumn("row_no", monotonically_increasing_id())
        )
        ranked_df = with_positions(numbered_df, "key", ["row", "row_no"])
        return assign_parts(ranked_df, f"position div {turns_per_part}")

    span = coalesce(floor(col("turn") / turns_per_part), lit(_NULL_TURN_SPAN))
    key = make_struct(conversation=struct("conv_id"), span=span)
    row = make_struct(
        turn=col("turn"),
        role=null_to_empty(col("role")),
        text=null_to_empty(col("text")),
    )
    df = turns_df.select(key.alias("key"), row.alias("row"))
    return dispatch_by_group_size(
        df, ["key"], assign_parts, split_hot_keys, 2 * turns_per_part
    )


def _hash_turn(row: Column) -> Column:
    """Return the SHA-256 hex digest of the role and text, truncated to 128 bits."""
    length_prefixed = concat_ws(":", length(row["role"]), row["role"], row["text"])
    return sha2(length_prefixed, 256).substr(1, 32)


def _find_cross_part_duplicates(rows_df: DataFrame) -> DataFrame:
    """Collect the hashes of turns seen in an earlier part as ``said_before``, per affected part."""
    later_parts = F.filter(sort_array(collect_set("part")), lambda _, i: i > 0)
    return (
        rows_df.groupBy("conversation", _hash_turn(col("row")).alias("said"))
        .agg(later_parts.alias("parts"))
        .select("conversation", "said", explode("parts").alias("part"))
        .groupBy(_PART_KEY)
        .agg(collect_list("said").alias("said_before"))
    )


def _build_part_signature(rows: Column, seen_hashes: Column) -> Column:
    def encode_role(row: Column) -> Column:
        initial = row["role"].substr(1, 1)
        return when(initial.isin("s", "u", "a"), initial).otherwise("?")

    def encode_faults(hashes: Column) -> Column:
        def classify_row(row: Column, i: Column) -> Column:
            is_duplicate = (array_position(hashes, hashes[i]) <= i) | array_contains(
                seen_hashes, hashes[i]
            )
            return (
                when(~row["text"].rlike(WORD), BLANK)
                .when(is_duplicate, DUPLICATE)
                .when(~row["text"].rlike(_TERMINAL_PUNCTUATION), TRUNCATED)
                .otherwise(SOUND)
            )

        return array_join(transform(rows, classify_row), "")

    initials = array_join(transform(rows, encode_role), "")
    return make_struct(
        initials=initials, faults=bind_once(transform(rows, _hash_turn), encode_faults)
    )


def _resolve_part_states(parts_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Resolve the ``entry`` and ``exit`` state of every part.

    Transitions are serialised as JSON, so conversations with the same structure share a cache key
    and are solved once per task.
    """

    def compute_transitions(initials: str, faults: str) -> str:
        return json.dumps(
            turn_edits.compute_segment_transitions(initials, faults, costs),
            separators=(",", ":"),
        )

    def find_path(ways: str) -> list[tuple[int, int]]:
        return turn_edits.find_best_path(
            [list(map(Transition._make, part)) for part in json.loads(ways)], costs
        )

    transitions = map_records(
        struct("initials", "faults"), compute_transitions, "string", remember=True
    )
    all_transitions = make_struct(
        ways=format_string("[%s]", array_join("parts.ways", ","))
    )
    return (
        parts_df.select(*_PART_KEY, transitions.alias("ways"))
        .groupBy("conversation")
        .agg(sort_array(collect_list(struct("part", "ways"))).alias("parts"))
        .withColumn(
            "states",
            map_records(all_transitions, find_path, _ROUTE_SCHEMA, remember=True),
        )
        .select("conversation", inline(arrays_zip("parts.part", "states")))
        .select(*_PART_KEY, "states.*")
    )


def _summarize_parts(parts: Iterable[dict]) -> dict:
    codes_by_field: dict[str, list[str]] = {"initials": [], "faults": [], "audit": []}
    digest = hashlib.sha256()
    separator = b""
    cost = 0
    gaps = 0
    prev_turn = None
    for part in parts:
        if part["audit"] is None:
            continue
        cost += part["cost"]
        for field, codes in codes_by_field.items():
            codes.append(part[field])
        for turn in part["turn_numbers"]:
            gaps += 0 if prev_turn in (None, turn) else turn - prev_turn - 1
            prev_turn = turn
        for line in part["repaired"]:
            digest.update(separator + line.encode())
            separator = b"\n"
    initials, faults, audit = map("".join, codes_by_field.values())
    return {
        "gaps": gaps,
        "blank": faults.count(BLANK),
        "duplicate": faults.count(DUPLICATE),
        "truncated": faults.count(TRUNCATED),
        "illegal": max(len(initials) - 1, 0) - len(_VALID_ROLE_PAIR.findall(initials)),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": digest.hexdigest(),
    }
