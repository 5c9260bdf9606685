"""An exact edit-distance join that uses signature blocking to avoid comparing all pairs."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from itertools import combinations, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    inline,
    least,
    length,
    levenshtein,
    lit,
)

from coverline.operators.hot_keys import splittable_join
from coverline.runtime import materialize, shuffle_partitions

# More intact segments make signatures more selective but produce more signatures per name.
INTACT_SEGMENTS = 4

# Comparing a probe with this many names costs about as much as another round of signatures.
MAX_BUCKET_SIZE = 64


def edit_distance_join(
    probes: DataFrame,
    names: DataFrame,
    keys: Sequence[str],
    max_distance: int,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Join ``probes(keys, probe)`` to ``names(keys, name)`` within ``max_distance`` edits.

    Returns one ``(keys, probe, name, distance)`` row per distinct pair.
    """
    distance = levenshtein("probe", "name", max_distance)
    pairs = generate_candidate_pairs(probes, names, keys, max_distance, max_bucket_size)
    return pairs.withColumn("distance", distance).where("distance >= 0").distinct()


def generate_candidate_pairs(
    probes: DataFrame,
    names: DataFrame,
    keys: Sequence[str],
    max_distance: int,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``(keys, probe, name)`` for every matching pair, with few false positives.

    Each name is split into ``max_distance + INTACT_SEGMENTS`` segments. An edit affects at most
    one, so every matching probe contains ``INTACT_SEGMENTS`` of them unchanged, at most slightly
    shifted. Each such combination is a signature, and only strings that share one are paired.

    More than ``max_bucket_size`` names may share a signature, such as a long common suffix. Their
    edits lie in the remaining text, ``rest``, so these names and their probes are re-bucketed on
    it for as long as it has at least one character per segment. No signature is dropped.
    """
    num_segments = max_distance + INTACT_SEGMENTS
    bucket_key = [*keys, "signature"]

    def init_signatures(rows: DataFrame, text_col: str) -> DataFrame:
        return rows.selectExpr(
            *keys, text_col, "0L AS signature", f"{text_col} AS rest"
        )

    probes = init_signatures(probes, "probe")
    names = init_signatures(names, "name")
    candidates = []
    while True:
        # Materialize because Catalyst cannot estimate how many signatures each name produces.
        name_sigs = materialize(
            _extend_signatures(
                names, num_segments, _segment_layouts(num_segments, (0,))
            )
        )
        probe_sigs = _extend_signatures(
            probes, num_segments, _segment_layouts(num_segments, (-1, 0, 1))
        )
        oversized = materialize(
            _find_oversized_buckets(
                name_sigs, bucket_key, num_segments, max_bucket_size
            )
        )
        final_buckets = splittable_join(
            name_sigs.drop("rest"), oversized, bucket_key, "left_anti"
        )
        candidates.append(
            probe_sigs.join(final_buckets.hint("merge"), bucket_key).select(
                *keys, "probe", "name"
            )
        )
        if oversized.isEmpty():
            return reduce(DataFrame.union, candidates)
        probes = materialize(
            _trim_common_affixes(splittable_join(probe_sigs, oversized, bucket_key))
        )
        names = _trim_common_affixes(splittable_join(name_sigs, oversized, bucket_key))


def _find_oversized_buckets(
    name_sigs: DataFrame,
    bucket_key: Sequence[str],
    num_segments: int,
    max_bucket_size: int,
) -> DataFrame:
    """Return buckets to split, with common prefix (``head``) and suffix (``tail``) lengths to trim."""

    def common_prefix_length(expr: str) -> str:
        prefix_matches = f"n -> left(min({expr}), n) = left(max({expr}), n)"
        return f"size(filter(sequence(0, min(length(rest))), {prefix_matches})) - 1"

    agg_exprs = [
        f"min(length(rest)) - {num_segments} AS spare",
        f"{common_prefix_length('rest')} AS head",
        f"{common_prefix_length('reverse(rest)')} AS tail",
    ]
    oversized = (
        name_sigs.groupBy(*bucket_key).count().where(col("count") > max_bucket_size)
    )
    return (
        splittable_join(name_sigs, oversized, bucket_key, "left_semi")
        .groupBy(*bucket_key)
        .agg(*map(F.expr, agg_exprs))
        .where("spare >= 0")
        .withColumn("head", least("head", "spare"))
        .selectExpr(*bucket_key, "head", "least(tail, spare - head) AS tail")
    )


def _trim_common_affixes(rows: DataFrame) -> DataFrame:
    """Trim both ends of ``rest``. Trimming two strings equally never increases their distance."""
    trimmed = F.expr("substring(rest, head + 1, length(rest) - head - tail)")
    return rows.withColumn("rest", trimmed).drop("head", "tail")


def _segment_layouts(num_segments: int, length_deltas: Sequence[int]) -> Column:
    """Enumerate all combinations of intact segments and the shifts that edits elsewhere can cause.

    A length change of at most one character per edited segment covers all cases: if one segment
    takes several edits, that many fewer others are edited, so its neighbours can count as edited.
    """
    layouts = set()
    for intact in combinations(range(num_segments), INTACT_SEGMENTS):
        edited = [segment for segment in range(num_segments) if segment not in intact]
        for deltas in product(length_deltas, repeat=len(edited)):
            shifts = [
                sum(d for s, d in zip(edited, deltas) if s < segment)
                for segment in intact
            ]
            layouts.add((sum(deltas), intact, tuple(shifts)))
    records = [
        dict(zip(("growth", "intact", "shifts"), layout)) for layout in sorted(layouts)
    ]
    schema = "array<struct<growth int, intact array<int>, shifts array<int>>>"
    return from_json(lit(json.dumps(records)), schema)


def _extend_signatures(
    rows: DataFrame, num_segments: int, layouts: Column
) -> DataFrame:
    """For each layout, hash the intact segments into ``signature`` and remove them from ``rest``.

    ``rest`` is treated as a name whose length has changed by ``growth`` characters.
    """

    def substring_expr(start: str, end: str) -> str:
        return f"substring(rest, {start} + 1, {end} - {start})"

    segment_bounds = (
        f"int((intact[{n}] + {offset}) * name_length DIV {num_segments} + shifts[{n}])"
        for n in range(INTACT_SEGMENTS)
        for offset in (0, 1)
    )
    parts = [
        substring_expr(*span)
        for span in pairwise(["0", *segment_bounds, "length(rest)"])
    ]
    updated_columns = {
        "signature": F.expr(
            f"xxhash64(signature, name_length, intact, {', '.join(parts[1::2])})"
        ),
        "rest": F.expr(f"concat({', '.join(parts[::2])})"),
    }
    return (
        rows.distinct()
        # Fix the partition count so Spark does not coalesce partitions just before the explode.
        .repartition(shuffle_partitions(rows), "signature", "rest")
        .select("*", inline(layouts))
        .withColumn("name_length", length("rest") - col("growth"))
        .where("name_length >= 0")
        .withColumns(updated_columns)
        .select(rows.columns)
    )
