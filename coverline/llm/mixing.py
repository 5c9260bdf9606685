"""Mix sources to target weights using weighted fair queueing. Everything runs in the JVM.

Each source is a queue of shuffled documents, repeated once per epoch. A document's virtual finish
time is the inclusive running total of sizes in its queue, divided by the source's target. Sorting
by finish time keeps the sources in proportion throughout the stream, which is truncated once the
budget is exhausted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from coverline.llm.columns import (
    named,
    make_struct,
    row_hash,
    unwrap_rows,
    word_count,
    wrap_rows,
)
from coverline.llm.spreading import with_exclusive_prefix_sum
from coverline.operators.sequences import with_running_totals
from coverline.runtime import materialize, shuffle_partitions

RANGES_PER_PARTITION = 32
LEAST_WORDS_PER_RANGE = 2**19


@dataclass(frozen=True)
class Budget:
    """Limits the mix to ``share`` times the corpus size and ``max_epochs`` uses per document."""

    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "A budget needs a share of 0 or more and at least one epoch"
            )


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Look up each source's weight by name. Unlisted sources are excluded from the mix."""
    cases = [
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    ]
    return coalesce(*cases, lit(0.0))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources, sorted by name with nulls last."""
    name_window = Window.partitionBy(lit(0)).orderBy(asc_nulls_last("source"))
    return get(lit(list(weights)), (row_number().over(name_window) - 1) % len(weights))


def allocate_budget(
    rows: DataFrame,
    weight: Column,
    budget: Budget,
    size: str = "size",
    source: str = "source",
) -> DataFrame:
    """Add per-source ``source_size`` and ``target``, and per-row ``taken`` and ``positions``.

    ``weight`` is an expression over ``source`` and ``source_size``. The budget is split between
    sources by weight. Each target is capped at ``max_epochs`` times the source size, and the
    excess is redistributed. ``positions`` holds the stream offset of each occurrence of the row,
    and ``taken`` is the row's size times its number of occurrences.

    A null source is treated as a regular source. Null or negative sizes and weights count as 0,
    and sources with a zero target are not sampled. Duplicate rows are queued separately, and empty
    input gives empty output. Ties in finish time are broken by epoch and then by hash, so the
    result is deterministic. No source has to fit in a single task: only one row per source and
    one per time range are gathered into one partition.
    """
    sized_df = wrap_rows(
        rows,
        queue=make_struct(source=named(source)),
        size=greatest(named(size).cast("bigint"), lit(0)),
        draw=row_hash(rows, budget.seed),
    )
    # The IDs only distinguish duplicate rows. Materialize them before anything depends on them.
    sized_df = materialize(sized_df.withColumn("row_no", monotonically_increasing_id()))
    targets_df = _compute_source_targets(sized_df, weight, budget)
    queued_df = materialize(
        with_exclusive_prefix_sum(
            sized_df, "queue", col("size"), ["row_no"], targets_df
        )
    )
    positions_df = (
        _assign_stream_positions(queued_df, budget)
        .groupBy("row_no")
        .agg(collect_list("position").alias("uses"))
    )
    positions = sort_array(coalesce("uses", array()))
    return unwrap_rows(
        queued_df.join(positions_df, "row_no", "left"),
        source_size=col("source_size"),
        target=col("target"),
        taken=col("size") * array_size(positions),
        positions=positions,
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget: Budget,
    text: str = "text",
    source: str = "source",
    position: str | None = "position",
) -> DataFrame:
    """Return the mixed dataset, with one row per occurrence of a document.

    Applies ``allocate_budget`` with word count as the size. Queueing and sorting shuffle only
    hashes; the texts are shuffled once, to join them to their positions. ``position`` names an
    added column that gives the stream order. If it is None, the rows are instead range-partitioned
    and sorted in that order, which costs a second shuffle.
    """
    join_keys = {"first": row_hash(docs, seed=1), "second": row_hash(docs, seed=2)}
    keyed_df = wrap_rows(
        docs, **join_keys, source=named(source), size=word_count(named(text))
    )
    allocated_df = allocate_budget(keyed_df.drop("row"), weight, budget)
    positions_df = materialize(
        allocated_df.select(*join_keys, explode("positions").alias("position"))
    )
    deduped_df = keyed_df.select(*join_keys, "row").dropDuplicates(list(join_keys))
    mixed_df = deduped_df.join(positions_df, list(join_keys))
    if position:
        return unwrap_rows(mixed_df, **{position: col("position")})
    # Positions are evenly distributed, so equal-width ranges need no sampling and are deterministic.
    stream_length = positions_df.agg(zeroifnull(F.max("position"))).first()[0] + 1
    n_ranges = min(
        -(-stream_length // LEAST_WORDS_PER_RANGE), 4 * shuffle_partitions(docs)
    )
    partitioned_df = mixed_df.repartitionById(
        n_ranges, floor(col("position") / stream_length * n_ranges).cast("int")
    )
    return partitioned_df.sortWithinPartitions("position", *join_keys).select("row.*")


def _compute_source_targets(
    sized_df: DataFrame, weight: Column, budget: Budget
) -> DataFrame:
    """Compute ``(queue, source_size, target, total_budget)`` using water-filling.

    Sources reach their caps in ascending order of cap-to-weight ratio. Assuming that the first k
    are capped gives a candidate water level for the rest; the true level is the maximum over k.
    """
    global_window = Window.partitionBy(lit(0))
    cap_order_window = global_window.orderBy(try_divide("most", "weight"), "source")
    capped_window = cap_order_window.rowsBetween(Window.unboundedPreceding, -1)
    uncapped_window = global_window.orderBy(
        try_divide("most", "weight").desc(), desc("source")
    )
    uncapped_window = uncapped_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remaining_budget = col("total_budget") - zeroifnull(
        F.sum("most").over(capped_window)
    )
    weighted_target = zeroifnull(col("weight") * F.max("level").over(global_window))
    return (
        sized_df.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source", col("queue.source"))
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn(
            "most", expr(f"if(weight > 0, source_size * {budget.max_epochs}, 0)")
        )
        .withColumn(
            "total_budget",
            F.sum("source_size").over(global_window) * float(budget.share),
        )
        .withColumn(
            "level", try_divide(remaining_budget, F.sum("weight").over(uncapped_window))
        )
        .select(
            "queue",
            "source_size",
            least("most", weighted_target).alias("target"),
            "total_budget",
        )
    )


def _assign_stream_positions(queued_df: DataFrame, budget: Budget) -> DataFrame:
    """Return ``(row_no, position)`` for each occurrence within budget, positioned by finish time.

    Data is evenly distributed in virtual time and the budget runs out near t = 1, so fixed ranges
    of t / (1 + t) balance the sort without sampling and are stable across task retries.
    """
    occurrences_df = (
        queued_df.where("target > 0")
        .withColumn("epoch", explode(sequence(lit(0), lit(budget.max_epochs - 1))))
        .withColumn("finish", expr("(epoch * source_size + before + size) / target"))
        .select("finish", "epoch", "draw", "row_no", "size", "total_budget")
    )
    n_ranges = RANGES_PER_PARTITION * shuffle_partitions(queued_df)
    running_totals_df = with_running_totals(
        occurrences_df,
        order=struct("finish", "epoch", "draw", "row_no"),
        block=floor(n_ranges - n_ranges / (1 + col("finish"))),
        totals={"served": col("size")},
    )
    return running_totals_df.where("served <= total_budget").selectExpr(
        "row_no", "served - size AS position"
    )
