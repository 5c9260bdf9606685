"""Build a Merkle manifest: a root hash for a dataset and an inclusion proof for each row.

The rows of a group are the leaves of one tree, and the groups' subroots are the leaves of another.
Until one node remains, each pair of consecutive nodes is replaced by the SHA-256 of their
concatenated hex digests. An unpaired node is hashed alone.

Each tree is partitioned into superblocks, aligned subtrees of bounded height. The bottom-up pass
reduces each superblock to its root, and recursively partitions those roots into superblocks. The
top-down pass cogroups each superblock with its outer proof, the siblings on the path from its root
to the overall root. A single task then rebuilds the superblock, prepends each leaf's inner siblings
to the outer proof, and recomputes the root from the leaf and that proof.

A proof consists of ``siblings``, the concatenated digests from the leaf upwards, and ``sides``, one
character per level: the sibling is on the left (L), on the right (R), or absent (-).
"""

from __future__ import annotations

import hashlib
import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    sha2,
    shiftright,
    when,
    zeroifnull,
)

from coverline.functions.binding import bind_once
from coverline.llm.columns import named, make_struct
from coverline.llm.spreading import with_positions
from coverline.runtime import materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DIGEST_LENGTH = 64

_NODE_SCHEMA = "tree string, position bigint, width bigint, hash string"
_PROOF_COLUMNS = ("siblings", "sides", "subroot", "root")


def leaf_hash(*values: Column) -> Column:
    """Hash the values as strings, each encoded as ``<byte length>:<value>``, or ``-`` if null."""

    def encode(value: Column) -> Column:
        text = value.cast("string")
        return coalesce(concat(octet_length(text), lit(":"), text), lit("-"))

    return sha2(concat(*map(encode, values)), 256)


def build_manifest(
    df: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    key: str = "doc_id",
    group: str = "lang",
    presented: Mapping[str, str] | None = None,
    superblock_height: int = 12,
) -> DataFrame:
    """Build a Merkle tree over the ``fields`` of all rows and verify each row against the root.

    Returns, for each row, ``key`` and ``group`` (integers or strings), its ``position`` in the
    group, ``leaf``, ``subroot``, ``root``, the proof as ``siblings`` and ``sides``, and
    ``folded_root``, the root recomputed from that proof. ``presented`` optionally maps fields to
    columns holding the values from a copy of the row. The root is then recomputed from that copy,
    and ``verified`` is false where it differs. A task holds at most ``2 ** superblock_height``
    nodes; this setting does not affect the result. Only digests are shuffled.

    Leaves are sorted by key, and groups by name as a string. Nulls sort first, and null group
    values form their own group. Ties on key are broken by leaf hash, and duplicate rows each get
    a leaf. Texts are hashed in full, and an empty string is distinct from null. Other columns are
    ignored, and empty input gives empty output.
    """
    if superblock_height < 1:
        raise ValueError("A superblock needs a height of at least 1")
    leaves = materialize(_build_leaves(df, fields, key, group, presented or {}))
    group_sizes = leaves.groupBy("tree").count()
    n_groups, max_width = group_sizes.agg(
        count("*"), zeroifnull(F.max("count"))
    ).first()

    def prove_root(root: DataFrame) -> DataFrame:
        return root.selectExpr(
            "*", "'' siblings", "'' sides", "hash subroot", "hash root"
        )

    def prove_subroots(subroots: DataFrame) -> DataFrame:
        nodes = with_positions(
            subroots.selectExpr("'' tree", "tree key", "hash"), "tree", ["key"]
        )
        return _with_proofs(nodes, n_groups, superblock_height, prove_root).selectExpr(
            "key tree", "0L position", "siblings", "sides", "hash subroot", "root"
        )

    ordered = with_positions(leaves, "tree", ["key", "hash", "presented", "row_no"])
    # Cast the key to string so pandas does not round bigints to floats when the column has nulls.
    nodes = ordered.withColumn("key", col("key").cast("string")).drop("row_no")
    return _with_proofs(nodes, max_width, superblock_height, prove_subroots).select(
        col("key").cast(df.schema[key].dataType).alias(key),
        col("tree").cast(df.schema[group].dataType).alias(group),
        "position",
        col("hash").alias("leaf"),
        *_PROOF_COLUMNS,
        "folded_root",
        (col("folded_root") == col("root")).alias("verified"),
    )


def folded_root(leaf: Column, siblings: Column, sides: Column) -> Column:
    """Recompute the root from ``leaf`` and a stored proof, to verify a single row in isolation."""

    def hash_level(acc: Column, side: Column) -> Column:
        sibling_length = when(side == "-", 0).otherwise(DIGEST_LENGTH)
        node = acc["node"]
        sibling = siblings.substr(acc["used"] + 1, sibling_length)
        pair = when(side == "L", concat(sibling, node)).otherwise(concat(node, sibling))
        return make_struct(node=sha2(pair, 256), used=acc["used"] + sibling_length)

    levels = regexp_extract_all(sides, lit("."), 0)
    return aggregate(levels, make_struct(node=leaf, used=lit(0)), hash_level)["node"]


def _build_leaves(
    df: DataFrame,
    fields: Sequence[str],
    key: str,
    group: str,
    presented: Mapping[str, str],
) -> DataFrame:
    if unknown := presented.keys() - set(fields):
        raise ValueError(f"The leaves do not hold {', '.join(sorted(unknown))}")
    matches = (
        named(field).eqNullSafe(named(column)) for field, column in presented.items()
    )
    unchanged = reduce(operator.and_, matches, lit(True))
    presented_hash = leaf_hash(
        *[named(presented.get(field, field)) for field in fields]
    )

    def build_digests(leaf: Column) -> Column:
        return array(
            make_struct(
                hash=leaf, presented=when(unchanged, leaf).otherwise(presented_hash)
            )
        )

    hashed = df.select(
        named(group).cast("string").alias("tree"),
        named(key).alias("key"),
        inline(bind_once(leaf_hash(*map(named, fields)), build_digests)),
    )
    # ``row_no`` only exists so the sort can spread duplicate rows over several tasks.
    return hashed.withColumn("row_no", monotonically_increasing_id())


def _with_proofs(
    nodes: DataFrame,
    max_width: int,
    height: int,
    prove_roots: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add inclusion proofs to the nodes of trees that are at most ``max_width`` nodes wide.

    ``prove_roots`` returns the proof of each tree's root. Nodes with a ``presented`` digest also
    get ``folded_root``, the root recomputed from that digest.
    """
    superblock_key = ["tree", shiftright("position", height).alias("superblock")]
    grouped = nodes.select("tree", "position", "width", "hash").groupBy(superblock_key)
    subroots = materialize(
        grouped.applyInPandas(
            lambda inner: _compute_subroot(inner, height), _NODE_SCHEMA
        )
    )
    n_subroots = _count_subroots(max_width, height)
    outer = (
        _with_proofs(subroots, n_subroots, height, prove_roots)
        if n_subroots > 1
        else prove_roots(subroots)
    )

    proof_cols = (
        [*_PROOF_COLUMNS, "folded_root"]
        if "presented" in nodes.columns
        else _PROOF_COLUMNS
    )
    schema = ", ".join(
        [nodes.schema.toDDL(), *(f"{name} string" for name in proof_cols)]
    )
    cogrouped = nodes.groupBy(superblock_key).cogroup(outer.groupBy("tree", "position"))
    return cogrouped.applyInPandas(
        lambda inner, outer: _build_superblock_proofs(inner, outer, height), schema
    )


def _count_subroots(width: int, height: int) -> int:
    return -(-width >> height)


def _build_levels(superblock: pd.DataFrame, height: int) -> list[list[str]]:
    """Build hash levels bottom-up. A partial last superblock gets as many levels as the others."""
    levels = [superblock["hash"].tolist()]
    tree_height = (int(superblock["width"].iat[0]) - 1).bit_length()
    for _ in range(min(height, tree_height)):
        children = levels[-1]
        levels.append(
            [
                _sha256_hex("".join(children[i : i + 2]))
                for i in range(0, len(children), 2)
            ]
        )
    return levels


def _compute_subroot(superblock: pd.DataFrame, height: int) -> pd.DataFrame:
    superblock = superblock.sort_values("position")
    first, (subroot,) = superblock.iloc[0], _build_levels(superblock, height)[-1]
    position_and_width = int(first["position"]) >> height, _count_subroots(
        int(first["width"]), height
    )
    return pd.DataFrame(
        [(first["tree"], *position_and_width, subroot)], columns=superblock.columns
    )


def _build_superblock_proofs(
    superblock: pd.DataFrame, outer: pd.DataFrame, height: int
) -> pd.DataFrame:
    superblock = superblock.sort_values("position")
    outer_proof = outer.iloc[0]
    proofs = [(outer_proof["siblings"], outer_proof["sides"])]
    for level in reversed(_build_levels(superblock, height)[:-1]):
        proofs = [_extend_proof(*proofs[i // 2], level, i) for i in range(len(level))]
    siblings, sides = zip(*proofs)
    result = superblock.assign(
        siblings=siblings,
        sides=sides,
        subroot=outer_proof["subroot"],
        root=outer_proof["root"],
    )
    if "presented" in result:
        result["folded_root"] = list(
            map(_fold_proof, result["presented"], siblings, sides)
        )
    return result


def _extend_proof(
    siblings: str, sides: str, level: Sequence[str], index: int
) -> tuple[str, str]:
    """Build a node's proof from its parent's proof."""
    if index ^ 1 == len(level):
        return siblings, "-" + sides
    return level[index ^ 1] + siblings, "RL"[index % 2] + sides


def _fold_proof(node: str, siblings: str, sides: str) -> str:
    offset = 0
    for side in sides:
        sibling = "" if side == "-" else siblings[offset : offset + DIGEST_LENGTH]
        node = _sha256_hex(sibling + node if side == "L" else node + sibling)
        offset += len(sibling)
    return node


def _sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
