"""Parquet tables with atomic commits.

Overwriting a folder in place loses rows if the job fails midway, and a merge would have to
rewrite the full history to add one week. Instead, each write goes to a new folder, followed by a
small commit marker listing the folders that make up the table. Files are never deleted.
"""

from __future__ import annotations

import logging
import posixpath
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from coverline.operators.hot_keys import splittable_join
from coverline.operators.sieve import sieved, bloom_anti_join
from coverline.sources.files import Folder

log = logging.getLogger(__name__)

# Each folder adds read overhead, so small folders are compacted once this count is exceeded.
MAX_PARTS = 32

_ABSOLUTE_PATH_PATTERN = re.compile(r"([\w+.-]+:)?/")


@dataclass(frozen=True)
class ParquetFolder:
    """The path and schema of an existing Parquet dataset."""

    path: str
    schema: StructType

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the dataset with its explicit schema."""
        return spark.read.schema(self.schema).parquet(self.path)


class Delivery(NamedTuple):
    """Batch identifier for idempotent writes. ``number`` increases monotonically per source."""

    source: str
    number: int = 0


@dataclass
class _Part:
    """Data folders whose rows supersede earlier rows with the same ``keys`` or in ``sports``."""

    revision: int
    paths: list[str]
    keys: list[str] = field(default_factory=list)
    sports: list[str] = field(default_factory=list)


@dataclass
class _CommitMarker:
    """Table state at a commit. ``deliveries`` maps each source to its last number and revision."""

    revision: int = 0
    schema: dict | None = None
    parts: list[_Part] = field(default_factory=list)
    deliveries: dict[str, dict[str, int]] = field(default_factory=dict)


class Table:
    """A table that supports a single writer and any number of concurrent readers.

    Writes accept a DataFrame or a ``ParquetFolder``, which is referenced without copying. Compacted
    folders are sorted by ``order`` to preserve data skipping on the first sort column.
    """

    def __init__(
        self, spark: SparkSession, path: str, order: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.path = path
        self.order = order
        self._markers = Folder(spark, f"{path}/markers")
        # Markers record paths within the store relative to this folder, so the store is portable.
        self._parent = f"{path.rpartition('/')[0]}/"

    @property
    def revision(self) -> int:
        """The current revision, equal to the number of commits."""
        return self._markers.last_number(".json")

    @property
    def settled(self) -> int:
        """The revision of the latest write that was not an upsert."""
        return max(
            (part.revision for part in self._marker().parts if not part.keys), default=0
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._markers.has("1.json")

    def live_paths(self) -> list[str]:
        """List the active data folders. ``compact`` leaves a single plain Parquet folder."""
        return [path for part in self._marker().parts for path in self._paths(part)]

    def written_paths(self) -> list[str]:
        """List every data folder written for this table, committed or not."""
        data_dir = f"{self.path}/data"
        return [f"{data_dir}/{name}" for name in Folder(self.spark, data_dir).names()]

    def read(
        self,
        revision: int | None = None,
        keys_where: Column | None = None,
        thinned: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the table as of ``revision``, which defaults to the latest commit.

        ``keys_where`` is a predicate on the upsert keys that is pushed down to every scan.
        ``thinned`` prefilters rows to reduce the shuffle in the join that removes superseded rows.
        """
        return self._rows(self._marker(revision), keys_where, thinned).drop("_revision")

    def read_since(self, revision: int) -> DataFrame:
        """Read the rows upserted after ``revision``, which must be ``settled`` or later.

        Older rows are also returned if they were compacted into the same folder.
        """
        marker = self._marker()
        marker.parts = [part for part in marker.parts if part.revision > revision]
        return (
            self._rows(marker).drop("_revision")
            if marker.parts
            else self.read().limit(0)
        )

    def read_with_superseded(self) -> DataFrame:
        """Read the table including rows superseded by upserts, which avoids a join."""
        return self._unmerged(self._marker()).drop("_revision", "_deleted")

    def replace(
        self, rows: DataFrame | ParquetFolder, sports: Sequence[str] | None = None
    ) -> None:
        """Overwrite the whole table, or only the given sports, with ``rows``."""
        marker = _CommitMarker(self.revision) if sports is None else self._marker()
        self._commit(marker, rows, sports=list(sports or ()))

    def start_as(self, other: Table, revision: int | None = None) -> None:
        """Shallow-clone another table in the same store, optionally at an earlier revision."""

        def rebase_path(path: str) -> str:
            return posixpath.relpath(other._parent + path, self._parent)

        marker = replace(
            other._marker(revision), revision=self.revision + 1, deliveries={}
        )
        for offset, part in enumerate(reversed(marker.parts)):
            part.revision = marker.revision - offset
            part.paths = [
                path if _ABSOLUTE_PATH_PATTERN.match(path) else rebase_path(path)
                for path in part.paths
            ]
        self._publish(marker)

    def append(
        self, rows: DataFrame | ParquetFolder, delivery: Delivery | None = None
    ) -> None:
        """Append rows, matching columns by name. Columns missing on either side read as null."""
        if delivery is None or not self.has_taken(delivery):
            self._commit(self._marker(), rows, delivery)

    def upsert(
        self,
        rows: DataFrame | ParquetFolder,
        keys: Sequence[str],
        delivery: Delivery | None = None,
    ) -> None:
        """Upsert ``rows``, superseding all rows with the same ``keys``. Only ``rows`` are written.

        A row with ``_deleted`` set to true is a tombstone that deletes its key.
        """
        if delivery is None or not self.has_taken(delivery):
            self._commit(self._marker(), rows, delivery, keys=list(keys))

    def compact(self) -> None:
        """Rewrite the table into a single folder, preserving the record of committed deliveries."""
        marker = self._marker()
        rows = self._clustered(self.read())
        self._commit(_CommitMarker(marker.revision, deliveries=marker.deliveries), rows)

    def has_taken(self, delivery: Delivery) -> bool:
        """Return whether this delivery, or a later one from the same source, is committed."""
        return self.last_taken(delivery.source) >= delivery.number

    def last_taken(self, source: str) -> int:
        """Return the last committed delivery number for ``source``, or -1 if there is none."""
        return self._marker().deliveries.get(source, {"number": -1})["number"]

    def delivered(self, delivery: Delivery) -> DataFrame:
        """Read the rows written by the latest delivery from ``delivery.source``."""
        marker = self._marker_after(delivery)
        path = self._paths(marker.parts[-1])[-1]
        return ParquetFolder(path, StructType.fromJson(marker.schema)).read(self.spark)

    def with_origin(self, delivery: Delivery) -> DataFrame:
        """Read the table as of an upsert, with an ``origin`` column: kept, replaced or inserted.

        Existing rows unaffected by any upsert are neither shuffled nor sorted.
        """
        marker = self._marker_after(delivery)
        keys = marker.parts[-1].keys
        if not keys:
            raise ValueError(
                f"Delivery {delivery.source} was not merged into {self.path} by key"
            )
        rows = self._rows(marker, bypass=True)
        upserts = self.delivered(delivery)
        unchanged = rows.where(f"_revision < {marker.revision}").drop("_revision")
        before = self.read(
            marker.revision - 1, thinned=partial(sieved, wanted=upserts, keys=keys)
        )
        existing_keys = before.select(*keys, lit("replaced").alias("origin"))
        labeled = splittable_join(upserts, existing_keys.distinct(), keys, "left")
        return labeled.fillna("inserted", "origin").union(
            unchanged.select("*", lit("kept"))
        )

    def new_path(self) -> str:
        """Generate a unique path for a new data folder."""
        return f"{self.path}/data/{uuid.uuid4().hex}"

    def stage(self, rows: DataFrame) -> ParquetFolder:
        """Write rows to a new folder that is invisible to readers until committed."""
        staged = ParquetFolder(self.new_path(), rows.schema)
        rows.write.parquet(staged.path)
        return staged

    def _commit(
        self,
        marker: _CommitMarker,
        rows: DataFrame | ParquetFolder,
        delivery: Delivery | None = None,
        **supersedes: list[str],
    ) -> None:
        staged = self.stage(rows) if isinstance(rows, DataFrame) else rows
        marker.revision += 1
        marker.schema = _merge_schemas(marker.schema, staged.schema).jsonValue()
        part = _Part(
            marker.revision, [staged.path.removeprefix(self._parent)], **supersedes
        )
        if marker.parts and not any(
            p.keys or p.sports for p in (part, marker.parts[-1])
        ):
            # Combine consecutive appends so they are read in a single scan.
            part.paths[:0] = marker.parts.pop().paths
        marker.parts.append(part)
        if delivery is not None:
            commit_info = {"number": delivery.number, "revision": marker.revision}
            marker.deliveries[delivery.source] = commit_info
        self._publish(marker)
        if sum(len(part.paths) for part in marker.parts) > MAX_PARTS:
            self._fold(marker)

    def _publish(self, marker: _CommitMarker) -> None:
        self._markers.create_json(f"{marker.revision}.json", asdict(marker))
        log.info("Wrote revision %d of %s", marker.revision, self.path)

    def _fold(self, marker: _CommitMarker) -> None:
        """Compact the newest folders, skipping older ones larger than all later folders combined.

        This limits write amplification: a row is rewritten only when its folder at least doubles.
        """
        folders = [
            replace(part, paths=[path]) for part in marker.parts for path in part.paths
        ]
        sizes = [Folder(self.spark, *self._paths(folder)).size() for folder in folders]
        candidate_starts = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        start = next(candidate_starts, len(folders) - 2)
        tail = replace(marker, parts=folders[start:])
        keys = folders[-1].keys
        if (
            any(folder.keys != keys or folder.sports for folder in tail.parts)
            or not start
        ):
            self.compact()
            return
        rows = self._rows(tail).drop("_revision")
        if keys:
            tombstones = (
                self._scan(tail, tail.parts).where("_deleted").select(*keys, "_deleted")
            )
            rows = rows.unionByName(tombstones.distinct(), allowMissingColumns=True)
        self._commit(
            replace(marker, parts=folders[:start]), self._clustered(rows), keys=keys
        )

    def _clustered(self, rows: DataFrame) -> DataFrame:
        return rows.orderBy(*self.order) if self.order else rows

    def _marker(self, revision: int | None = None) -> _CommitMarker:
        revision = self.revision if revision is None else revision
        if revision == 0:
            return _CommitMarker()
        payload = self._markers.read_json(f"{revision}.json")
        return _CommitMarker(
            **{**payload, "parts": [_Part(**part) for part in payload["parts"]]}
        )

    def _marker_after(self, delivery: Delivery) -> _CommitMarker:
        return self._marker(self._marker().deliveries[delivery.source]["revision"])

    def _rows(
        self,
        marker: _CommitMarker,
        keys_where: Column | None = None,
        thinned: Callable | None = None,
        bypass: bool = False,
    ) -> DataFrame:
        """Merge parts on read, returning the rows not superseded, each with its ``_revision``.

        With ``bypass``, a second scan lets rows that cannot match any upsert skip the join.
        """
        key_filter = lit(True) if keys_where is None else keys_where
        rows = self._unmerged(marker).where(key_filter)
        rows = thinned(rows) if thinned else rows
        upsert_parts = [part for part in marker.parts[1:] if part.keys]
        for keys in sorted({tuple(part.keys) for part in upsert_parts}):
            delta = self._scan(
                marker, [part for part in upsert_parts if tuple(part.keys) == keys]
            )
            latest = (
                delta.where(key_filter)
                .groupBy(*keys)
                .agg(F.max("_revision").alias("_newest"))
            )
            candidates = sieved(rows, latest, keys) if bypass else rows
            df = splittable_join(
                candidates, latest, keys, "left_anti", also="_revision < _newest"
            )
            rows = df.union(bloom_anti_join(rows, latest, keys)) if bypass else df
        return rows.drop("_deleted")

    def _unmerged(self, marker: _CommitMarker) -> DataFrame:
        if not marker.parts:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        rows = self._scan(marker, marker.parts)
        for part in marker.parts:
            if part.sports:
                is_stale = col("sport").isin(part.sports) & (
                    col("_revision") < part.revision
                )
                rows = rows.where(~is_stale | col("sport").isNull())
        return (
            rows.where("_deleted IS NOT TRUE")
            if any(p.keys for p in marker.parts)
            else rows
        )

    def _scan(self, marker: _CommitMarker, parts: Sequence[_Part]) -> DataFrame:
        schema = StructType.fromJson(marker.schema).add("_deleted", "boolean")
        reader = self.spark.read.schema(schema)
        scans = (
            reader.parquet(*self._paths(part)).withColumn(
                "_revision", lit(part.revision)
            )
            for part in parts
        )
        return reduce(DataFrame.union, scans)

    def _paths(self, part: _Part) -> list[str]:
        return [
            path if _ABSOLUTE_PATH_PATTERN.match(path) else self._parent + path
            for path in part.paths
        ]


def _merge_schemas(existing: dict | None, incoming: StructType) -> StructType:
    """Append new columns to the existing schema. Raise TypeError if a column's type changes."""
    schema = StructType.fromJson(existing) if existing else StructType()
    for column in incoming.toNullable():
        if column.name not in (*schema.names, "_deleted"):
            schema.add(column.name, column.dataType)
        elif (
            column.name in schema.names
            and schema[column.name].dataType != column.dataType
        ):
            raise TypeError(
                f"Column {column.name} is stored as {schema[column.name].dataType}"
            )
    return schema
