"""Tests for the manifest against reference Merkle trees built in full, level by level."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql.functions import col, expr

from coverline.llm import queries
from coverline.llm.merkle import DOCUMENT_FIELDS, build_manifest, folded_root, leaf_hash
from coverline.runtime import materialize, create_small_dataframe
from tests.llm.support import read_sample_rows, with_clashing_columns
from tests.support import sort_rows, collect_sorted_rows

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_merkle_tree(nodes):
    """Return the root and each leaf's proof path of (left, right) sibling digests per level."""
    paths, level = [[] for _ in nodes], 0
    while len(nodes) > 1:
        for leaf_index, path in enumerate(paths):
            node_index = leaf_index >> level
            path.append(
                (
                    nodes[node_index & ~1 : node_index],
                    nodes[node_index + 1 : (node_index | 1) + 1],
                )
            )
        nodes, level = [
            digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)
        ], level + 1
    return nodes[0], paths


def brute_force_merkle_proofs(rows, transform_row=lambda row: row):
    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0],
            hash_leaf(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    trees = [build_merkle_tree([hash_leaf(row) for row in group]) for group in groups]
    root, upper_paths = build_merkle_tree([subroot for subroot, _ in trees])
    for group, (subroot, paths), upper_path in zip(groups, trees, upper_paths):
        for row, path in zip(group, paths):
            computed_root = hash_leaf(transform_row(row))
            for left, right in path + upper_path:
                computed_root = digest(*left, computed_root, *right)
            proof_digest = digest(
                *(node for left, right in path + upper_path for node in left + right)
            )
            yield row[0], hash_leaf(
                row
            ), subroot, root, proof_digest, computed_root, computed_root == root


def make_edge_case_rows():
    sizes = {None: 5, "": 1, "en": 37, "de": 16, "\U0001f3c8": 2, "ｚ": 17, "Z": 3}
    rows = [
        (i * 7 - 40, "web", lang, i, f"é{i}")
        for lang in sizes
        for i in range(sizes[lang])
    ]
    rows += [
        (None, None, "en", None, None),
        (2**62 + 1, "-", "en", 0, ""),
        rows[9],
        rows[9],
    ]
    return [*rows, (2, "web", "en", 5, "long " * 500_000)]


@pytest.mark.parametrize("height", [2, 12])
def test_proofs_match_reference_at_any_superblock_height(spark, height):
    def tamper(row):
        return (*row[:3], row[3] + 1, row[4]) if row[3] in (0, 4, 16) else row

    docs_df = with_clashing_columns(
        create_small_dataframe(spark, make_edge_case_rows(), SCHEMA)
    )
    docs_df = docs_df.withColumn("hash", expr("n_chars + int(n_chars IN (0, 4, 16))"))
    manifest_df = build_manifest(
        docs_df, presented={"n_chars": "hash"}, superblock_height=height
    )
    exprs = (
        "doc_id",
        "leaf",
        "subroot",
        "root",
        "sha2(siblings, 256)",
        "folded_root",
        "verified",
    )
    assert collect_sorted_rows(manifest_df.selectExpr(*exprs)) == sort_rows(
        brute_force_merkle_proofs(make_edge_case_rows(), tamper)
    )


def test_stored_proof_verifies_each_row_independently(spark):
    files_df = spark.range(21).selectExpr(
        "string(id) name", "int(id % 3) shard", "id * id bytes"
    )
    manifest_df = materialize(
        build_manifest(files_df, ["name", "bytes"], key="name", group="shard")
    )
    tampered_df = files_df.withColumn("bytes", expr("IF(name = '20', 0, bytes)")).join(
        manifest_df, "name"
    )
    computed_root = folded_root(
        leaf_hash(col("name"), col("bytes")), tampered_df.siblings, tampered_df.sides
    )
    assert collect_sorted_rows(
        tampered_df.where(computed_root != tampered_df.root), "name"
    ) == [("20",)]
    assert collect_sorted_rows(manifest_df, "shard", "position") == [
        divmod(i, 7) for i in range(21)
    ]


def test_single_leaf_is_root_and_empty_input_gives_empty_manifest(spark):
    row = (1, "web", "en", 1, "a")
    manifest_df = queries.manifest_digests(create_small_dataframe(spark, [row], SCHEMA))
    assert collect_sorted_rows(manifest_df) == [
        (1, *[hash_leaf(row)] * 3, digest(), hash_leaf(row), True)
    ]
    assert build_manifest(create_small_dataframe(spark, [], SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="title"):
        build_manifest(
            create_small_dataframe(spark, [], SCHEMA), presented={"title": "text"}
        )


def test_sample_manifest_matches_reference(spark, data_root):
    data_dir = data_root / "sf0.1"
    rows = [
        tuple(map(row.get, DOCUMENT_FIELDS))
        for row in read_sample_rows(data_dir, "documents")
    ]
    manifest_df = queries.manifest_digests(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    assert collect_sorted_rows(manifest_df) == sort_rows(
        brute_force_merkle_proofs(rows)
    )
