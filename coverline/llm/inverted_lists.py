"""Generate candidate pairs from inverted lists without an all-pairs join within each list.

A ``node`` represents a set of ``size`` shingles. Its ``reach`` in a list is the size of the
largest set it could match through that list.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from coverline.llm.columns import make_struct
from coverline.llm.linking import with_component
from coverline.operators.hot_keys import splittable_join
from coverline.runtime import materialize

# 4 MB of shingle sets per block.
SHINGLES_PER_BLOCK = 2**19
MEMBERS_PER_BLOCK = 512


def select_prefix_postings(
    sets: DataFrame, values: Column, min_overlap: Column
) -> DataFrame:
    """Return the prefix-filtered postings of each set as ``(node, size, value, holders, rest)``.

    Sets that share ``min_overlap`` values still share one after each drops its ``min_overlap - 1``
    most frequent values, so boilerplate adds no cost and no pair is lost (Chaudhuri et al., 2006).
    ``rest`` is a value's rank within its set, most frequent first. Values that occur in only one
    set are dropped, since they cannot produce a pair.
    """
    postings = sets.select("node", "size", explode(values).alias("value"))
    shared = (
        postings.groupBy("value").agg(count("*").alias("holders")).where("holders > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "value")
    return (
        splittable_join(postings, shared, ["value"])
        .withColumn("rest", row_number().over(frequency_window).cast("bigint"))
        .where(col("rest") >= min_overlap)
    )


def with_hubs(postings: DataFrame, percent: int) -> DataFrame:
    """Build lists from ``postings(node, size, value, rest)`` and pick a ``hub`` member for each.

    ``rest`` bounds the overlap with a set whose first shared value is this one (Xiao et al., 2008).
    Lists are partitioned into size bands, and a set is replicated to the next band as a ``guest``
    if its reach extends into it. The hub has its list's most common size and the highest ``rest``.
    Among edited copies, that is the one closest to the original.
    """

    def size_band(size_col: str) -> Column:
        return floor(log(size_col) / math.log(101 / percent))

    members = (
        postings.withColumn(
            "reach", expr(f"rest * {100 + percent} div {percent} - size")
        )
        .withColumn("home", size_band("size"))
        .withColumn(
            "band", explode(sequence("home", greatest("home", size_band("reach"))))
        )
        .withColumns({"list": xxhash64("value", "band"), "guest": expr("band > home")})
    )
    hub_priority = make_struct(
        rest=col("rest"), hub=col("node"), hub_reach=col("reach")
    )
    hubs = (
        members.where(~col("guest"))
        .groupBy("list", col("size").alias("hub_size"))
        .agg(count("*").alias("members"), F.max(hub_priority).alias("best"))
        .groupBy("list")
        .agg(F.max(struct("members", "best.*", "hub_size")).alias("best"))
        .select("list", "best.hub", "best.hub_size", "best.hub_reach")
    )
    return splittable_join(
        members.select("list", "node", "size", "reach", "guest"), hubs, ["list"]
    )


def build_hub_pairs(lists: DataFrame) -> DataFrame:
    """Return deduplicated member-hub pairs as ``(node, neighbour)``, at most one per posting."""
    candidates = lists.where("node != hub AND size <= hub_reach AND hub_size <= reach")
    pair = make_struct(node=col("node"), neighbour=col("hub"))
    by_unordered_pair = candidates.groupBy(
        least("node", "hub"), greatest("node", "hub")
    )
    return by_unordered_pair.agg(F.min(pair).alias("pair")).select("pair.*")


def filter_unresolved_lists(lists: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the lists that still span more than one component of ``components(node, component)``.

    ``outsider`` flags members outside their list's largest component. ``members`` and
    ``outsiders`` are per-list counts, taken before dropping members whose size rules out any match.
    """
    postings = lists.select("list", "node", "size", "reach")
    members = with_component(postings, components, "node", "component")
    list_stats = (
        members.groupBy("list", "component")
        .agg(
            count("*").alias("n"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
        )
        .groupBy("list")
        .agg(
            F.max(struct("n", "component"))["component"].alias("largest"),
            F.sum("n").alias("members"),
            (F.sum("n") - F.max("n")).alias("outsiders"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("greatest_reach"),
        )
    )
    return (
        splittable_join(members, list_stats.where("outsiders > 0"), ["list"])
        .where("size <= greatest_reach AND least_size <= reach")
        .selectExpr(
            *members.columns, "members", "outsiders", "component != largest AS outsider"
        )
    )


def plan_tiles(
    lists: DataFrame, n_targets: int, probes_per_member: int
) -> tuple[DataFrame, DataFrame]:
    """Plan comparison tiles for the output of ``filter_unresolved_lists``.

    Each node is assigned to one block. The blocks that contain a list's members are its target
    blocks (``venue``), and the members probe the ``n_targets`` highest-ranked ones. A list with few
    ``outsiders`` may probe more, within a budget of ``probes_per_member``. A node never probes a
    block ranked below its own, so a pair is compared in at most one tile, however many lists it
    shares. A list is complete once all its target blocks have been probed.

    Returns the materialized tile assignments, as ``(tile, visiting, node, component)``, and the
    lists that are still pending.
    """
    assignments = materialize(_assign_blocks(lists))
    members = lists.join(assignments.drop("component"), "node")
    rank_window = Window.partitionBy("list").orderBy(desc("venue"))
    max_targets = greatest(
        lit(n_targets), expr("members / outsiders") * probes_per_member
    )
    is_probed = row_number().over(rank_window) <= max_targets
    targets = materialize(
        members.groupBy("list", "members", "outsiders", col("block").alias("venue"))
        .agg(
            when(F.min("component") == F.max("component"), F.min("component")).alias(
                "sole"
            ),
            F.min("size").alias("least_size"),
            F.max("reach").alias("greatest_reach"),
        )
        .withColumn("visited", is_probed)
        .drop("members", "outsiders")
    )
    probe_condition = """venue >= block AND NOT component <=> sole
        AND size <= greatest_reach AND least_size <= reach"""
    probe_side = materialize(
        splittable_join(
            members, targets.where("visited"), ["list"], also=probe_condition
        )
        .select("venue", "party", "node", "component")
        .distinct()
    )
    # Replicate a target block per probing salt (``party``) to spread a long list over many tasks.
    block_nodes = assignments.select(col("block").alias("venue"), "node", "component")
    build_side = (
        probe_side.select("venue", "party").distinct().join(block_nodes, "venue")
    )

    def to_tiles(df: DataFrame, is_probe_side: bool) -> DataFrame:
        tile = xxhash64("venue", "party").alias("tile")
        return df.select(
            tile, lit(is_probe_side).alias("visiting"), "node", "component"
        )

    pending_lists = splittable_join(
        lists, targets.where("NOT visited"), ["list"], "left_semi"
    )
    return (
        materialize(to_tiles(build_side, False).union(to_tiles(probe_side, True))),
        pending_lists,
    )


def _assign_blocks(lists: DataFrame) -> DataFrame:
    """Assign each node to a block and return ``(node, component, party, block)``.

    Nodes are grouped by their longest list and their ``outsider`` flag in it. Each group
    (``table``) is salted into enough buckets (``party``) to keep a block near
    ``SHINGLES_PER_BLOCK``. Blocks of small groups rank lowest, so small groups probe large ones.
    """
    weight = greatest(F.max("size"), lit(SHINGLES_PER_BLOCK // MEMBERS_PER_BLOCK))
    nodes = lists.groupBy("node", "component").agg(
        F.max(struct("members", "list", "outsider")).alias("table"),
        weight.alias("weight"),
    )
    group_loads = nodes.groupBy("table").agg(F.sum("weight").alias("load"))
    salt = pmod(xxhash64("node"), ceil(col("load") / SHINGLES_PER_BLOCK))
    block = make_struct(load=col("load"), id=xxhash64("table", salt))
    nodes_with_load = splittable_join(nodes, group_loads, ["table"])
    return nodes_with_load.select(
        "node", "component", salt.alias("party"), block.alias("block")
    )
