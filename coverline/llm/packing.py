"""Best-fit sequence packing based on a length histogram (Krell et al., 2021; Ding et al., 2024)."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    when,
)

from coverline.llm.columns import named, row_hash, unwrap_rows, wrap_rows
from coverline.llm.spreading import with_exclusive_prefix_sum
from coverline.runtime import materialize, create_small_dataframe


class SlotRange(NamedTuple):
    """Slots reserved for the pieces of one length with ranks in ``[first_rank, end_rank)``.

    Consecutive sequences each hold ``per_sequence`` pieces, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Build a best-fit decreasing packing plan from the piece count for each length.

    Sequences with identical layouts are handled as one range. Each length adds at most three
    ranges, and a sequence holds fewer than sqrt(2 * capacity) distinct lengths, so the bound on
    the plan size depends only on the capacity, not on the number of pieces.
    """
    plan: list[SlotRange] = []
    free_ranges: list[tuple[int, int, int]] = []
    next_sequence = 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            best_fit_index = bisect_left(free_ranges, (length,))
            if best_fit_index == len(free_ranges):
                n_needed = -((rank - count) // (capacity // length))
                free_ranges.append((capacity, next_sequence, n_needed))
                next_sequence += n_needed
            free_space, first_sequence, n_sequences = free_ranges.pop(best_fit_index)
            per_sequence = min(free_space // length, count - rank)
            n_used = min(n_sequences, (count - rank) // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + n_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_used * per_sequence
            insort(
                free_ranges,
                (free_space - per_sequence * length, first_sequence, n_used),
            )
            if n_used < n_sequences:
                insort(
                    free_ranges,
                    (free_space, first_sequence + n_used, n_sequences - n_used),
                )
    return plan


def pack(
    pieces: DataFrame,
    capacity: int,
    length: str = "length",
    seed: int = 0,
    slots: str | None = None,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both zero-based and contiguous. Pieces are never split.

    Only the histogram (at most ``capacity`` counts) is collected, and only the plan is broadcast.
    Pieces of the same length fill their slots in a deterministic pseudorandom order, and duplicate
    rows get separate slots. Pieces whose length is null, below 1 or above ``capacity`` get nulls.
    Empty input gives empty output.

    ``slots`` names an optional output column holding the ``first_rank`` of the piece's ``SlotRange``.
    Pieces with the same length and ``first_rank`` are consecutive by ``row_hash(pieces, seed)``.
    """
    piece_length = named(length).cast("bigint")
    packable_length = when(piece_length.between(1, capacity), piece_length).otherwise(0)
    wrapped_df = materialize(
        wrap_rows(pieces, length=packable_length, draw=row_hash(pieces, seed))
    )
    histogram = dict(wrapped_df.where("length > 0").groupBy("length").count().collect())
    schema = ", ".join(f"{name} bigint" for name in SlotRange._fields)
    plan_df = create_small_dataframe(
        pieces.sparkSession, plan_slots(histogram, capacity), schema
    )

    ranked_df = with_exclusive_prefix_sum(wrapped_df, "length", lit(1)).alias("piece")
    join_condition = expr(
        "piece.length = slots.length AND before >= first_rank AND before < end_rank"
    )
    return unwrap_rows(
        ranked_df.join(broadcast(plan_df.alias("slots")), join_condition, "left"),
        sequence_id=expr("first_sequence + (before - first_rank) div per_sequence"),
        offset=expr(
            "first_offset + (before - first_rank) % per_sequence * piece.length"
        ),
        **({slots: col("first_rank")} if slots else {}),
    )


def assemble_sequences(
    packed_df: DataFrame, partition_cols: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, concatenated ``ids`` and piece ``offsets``.

    The offsets mark attention boundaries for training. Unassigned pieces are dropped. Input that
    is already partitioned by ``partition_cols``, which must be constant within a sequence, is not
    shuffled again. ``aggregates`` are additional aggregations over each sequence's pieces.
    """
    return (
        packed_df.where(col("sequence_id").isNotNull())
        .groupBy(*partition_cols, "sequence_id")
        .agg(
            expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
            sort_array(collect_list("offset")).alias("offsets"),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
    )
