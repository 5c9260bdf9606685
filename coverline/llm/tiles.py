"""Tiled set similarity verification, which shuffles each set once per tile, not once per pair.

A tile is a block of build-side sets held in memory by a task, plus a stream of probe-side sets.

A set's values are hashed into many buckets, and its bitmap signature stores the parity of each
bucket's count. Values that two sets share cancel out under XOR, however many there are. By the
pigeonhole principle, sets whose signatures differ in d bits differ in at least d values (Sandes et
al., 2020). The signatures thus prune near misses that no sketch could distinguish from a match.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coverline.runtime import shuffle_partitions

PARTS_PER_VALUE = 8
# The first filter pass uses signatures shortened by this factor.
FOLDS = 8

_PAIRS_PER_BATCH = 10_000


class Member(NamedTuple):
    """A set in a tile. ``visiting`` marks the probe side; ``refuted`` lists known non-matches."""

    tile: int
    visiting: bool
    node: int
    component: int
    refuted: list[int] | None
    shingles: np.ndarray


def verify_in_tiles(members: DataFrame, percent: int) -> DataFrame:
    """Return ``(node, neighbour, linked)`` for each verified pair of a probe and a build set.

    ``members`` has the fields of a ``Member``. A pair is verified only if it passes the signature
    filter, is not a known non-match, and is not already connected as far as the tile knows.
    """

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = groupby(_iter_members(batches), attrgetter("tile"))
        pairs = (pair for _, tile in tiles for pair in verify_tile_pairs(tile, percent))
        while pair_batch := list(islice(pairs, _PAIRS_PER_BATCH)):
            yield pa.record_batch(
                list(zip(*pair_batch)), ["node", "neighbour", "linked"]
            )

    # Tiles are small but CPU-heavy, so data size must not determine the partition count.
    partitioned_df = members.select(*Member._fields).repartition(
        shuffle_partitions(members), "tile"
    )
    sorted_df = partitioned_df.sortWithinPartitions("tile", "visiting", "node")
    return sorted_df.mapInArrow(
        verify_partition, "node bigint, neighbour bigint, linked boolean"
    )


def verify_tile_pairs(
    tile: Iterable[Member], percent: int
) -> Iterator[tuple[int, int, bool]]:
    """Verify the candidate pairs in one tile. Build-side members must come first."""
    for is_probe, members in groupby(tile, attrgetter("visiting")):
        if not is_probe:
            block = _Block(list(members), percent)
            continue
        for probe in members:
            yield from block.receive(probe)


class _Block:
    """A tile's build-side sets and their connected components, merged as matches are found."""

    def __init__(self, members: Sequence[Member], percent: int) -> None:
        self._hosts, self._percent = members, percent
        self._places = {member.node: index for index, member in enumerate(members)}
        self._components = np.array([member.component for member in members])
        self._host_of_component = {
            member.component: index for index, member in enumerate(members)
        }
        self._refuted_by = defaultdict(list)
        for member in members:
            for node in member.refuted or ():
                self._refuted_by[node].append(member.node)
        self._sizes = np.array([len(member.shingles) for member in members])
        self._parts = max(
            64 * FOLDS, 1 << int(PARTS_PER_VALUE * self._sizes.max()).bit_length()
        )
        signatures = zip(*(self._signatures(member.shingles) for member in members))
        self._short_and_long = list(map(np.stack, signatures))

    def receive(self, probe: Member) -> Iterator[tuple[int, int, bool]]:
        """Check a probe set's candidates by Jaccard similarity and merge matching components."""
        non_matches = {*(probe.refuted or ()), *self._refuted_by.get(probe.node, ())}
        pending = self._candidates(probe)
        while len(pending):
            index = pending[0]
            candidate = self._hosts[pending[0]]
            pending = pending[1:]
            if candidate.node in non_matches:
                continue
            overlap = len(
                np.intersect1d(probe.shingles, candidate.shingles, assume_unique=True)
            )
            union_size = len(probe.shingles) + len(candidate.shingles) - overlap
            is_match = 100 * overlap >= self._percent * union_size
            yield probe.node, candidate.node, is_match
            if is_match:
                merged_component = self._components[index]
                self._components[self._components == self._component(probe)] = (
                    merged_component
                )
                self._host_of_component[probe.component] = index
                pending = pending[self._components[pending] != merged_component]

    def _component(self, probe: Member) -> int:
        index = self._host_of_component.get(probe.component)
        return probe.component if index is None else self._components[index]

    def _candidates(self, probe: Member) -> np.ndarray:
        """Return the indices of build sets that may match, by ascending Hamming distance.

        A set probing its own block is compared only with later sets, so each pair is checked once.
        """
        start = self._places.get(probe.node, -1) + 1
        indices = start + np.flatnonzero(
            self._components[start:] != self._component(probe)
        )
        for probe_sig, build_sigs in zip(
            self._signatures(probe.shingles), self._short_and_long
        ):
            distances = np.bitwise_count(build_sigs[indices] ^ probe_sig).sum(
                axis=1, dtype=np.int64
            )
            sizes = self._sizes[indices] + len(probe.shingles)
            within_bound = distances * (100 + self._percent) <= sizes * (
                100 - self._percent
            )
            indices = indices[within_bound]
            distances = distances[within_bound]
        return indices[np.argsort(distances, kind="stable")]

    def _signatures(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parity = (
            np.bincount(shingles & (self._parts - 1), minlength=self._parts).astype(
                np.uint8
            )
            & 1
        )
        words = np.packbits(parity).view(np.uint64)
        return np.bitwise_xor.reduce(words.reshape(FOLDS, -1)), words


def _iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[Member]:
    for batch in batches:
        *fields, shingle_sets = batch.columns
        values, offsets = (
            shingle_sets.values.to_numpy(),
            shingle_sets.offsets.to_pylist(),
        )
        shingles = (values[start:end] for start, end in zip(offsets, offsets[1:]))
        yield from map(Member, *(field.to_pylist() for field in fields), shingles)
