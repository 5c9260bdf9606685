"""Assign rows to shards by CRUSH-style hashing over a weighted tree (Weil et al., 2006)."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    floor,
    from_json,
    get,
    lit,
    log,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from coverline.functions.binding import bind_once
from coverline.llm.columns import named, make_struct, row_hash, unwrap_rows, wrap_rows
from coverline.llm.spreading import with_exclusive_prefix_sum

LEVELS = ("region", "rack", "shard")


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. Shard numbers are globally unique; rack numbers are unique per region."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_layout(
    n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 3
) -> list[Shard]:
    """Build equally weighted shards, numbered from 0, filling racks and regions in order."""
    racks = (shard // shards_per_rack for shard in range(n_shards))
    return [
        Shard(*divmod(rack, racks_per_region), shard)
        for shard, rack in enumerate(racks)
    ]


def locate_shard(key: Column, layout: Sequence[Shard]) -> Column:
    """Return the ``(region, rack, shard)`` struct for a key. Null is treated as a regular key.

    Each level uses weighted rendezvous hashing: every child gets an exponential variate from the
    key and its own name, divided by its subtree's weight, and the lowest score wins. Shards thus
    fill in proportion to their weights, and a key is remapped only at a node where a child's weight
    changed: into that child if it grew, out of it if it shrank. Adding a region moves keys only
    into that region. Adding a shard to an existing region also moves keys into its other shards.
    """
    if len({leaf.shard for leaf in layout}) < len(layout):
        raise ValueError("Shard numbers must be unique")
    weights = [leaf.weight for leaf in layout]
    if not any(weights) or min(weights) < 0:
        raise ValueError("Weights must not be negative, and some shard must have one")

    def descend(seed: Column, children: Column, path: list[Column]) -> Column:
        def score_child(child: Column, i: Column) -> Column:
            bits = shiftrightunsigned(xxhash64(seed, *path, child["name"]), 12)
            return make_struct(
                time=-log((bits + 0.5) / 2**52) / child["weight"], place=i
            )

        def visit_child(child: Column) -> Column:
            child_path = [*path, child["name"]]
            if len(child_path) == len(LEVELS):
                return make_struct(**dict(zip(LEVELS, child_path)))
            return descend(seed, child["children"], child_path)

        return bind_once(
            get(children, array_min(transform(children, score_child))["place"]),
            visit_child,
        )

    schema = "string"
    for _ in LEVELS:
        schema = f"array<struct<name int, weight double, children {schema}>>"
    tree = _build_subtrees([leaf for leaf in layout if leaf.weight], LEVELS)
    regions = from_json(lit(json.dumps(tree)), schema)
    return bind_once(
        xxhash64(key),
        lambda seed: bind_once(regions, lambda roots: descend(seed, roots, [])),
    )


def assign_shards(
    df: DataFrame, layout: Sequence[Shard], key_col: str = "doc_id"
) -> DataFrame:
    """Add ``region``, ``rack`` and ``shard``, which depend only on the key, and ``slot``.

    Slots number a shard's rows consecutively from 0, in a deterministic pseudorandom order. Rows
    with equal keys, including null, share a shard. Duplicate rows each get a slot, and empty input
    gives empty output. A shard does not need to fit in one task. ``df`` is read twice.
    """
    assigned_df = wrap_rows(
        df, place=locate_shard(named(key_col), layout), draw=row_hash(df, seed=0)
    )
    ranked_df = with_exclusive_prefix_sum(assigned_df, "place", lit(1))
    level_cols = {level: col("place")[level] for level in LEVELS}
    return unwrap_rows(ranked_df, **level_cols, slot=col("before"))


def write_shards(
    assigned_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write a new Parquet folder per shard. Each file holds complete slot ranges, in order."""
    slot_bucket = floor(col("slot") / rows_per_file)
    sorted_df = assigned_df.repartition("shard", slot_bucket).sortWithinPartitions(
        *LEVELS, "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        *LEVELS
    ).parquet(path)


def _build_subtrees(
    leaves: Sequence[Shard], levels: Sequence[str]
) -> list[dict] | None:
    if not levels:
        return None
    groups = defaultdict(list)
    for leaf in leaves:
        groups[getattr(leaf, levels[0])].append(leaf)
    return [
        {
            "name": name,
            "weight": sum(leaf.weight for leaf in group),
            "children": _build_subtrees(group, levels[1:]),
        }
        for name, group in sorted(groups.items())
    ]
