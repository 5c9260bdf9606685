"""A directory of named tables, with quarantine tables and published versions."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from coverline.operators.hot_keys import splittable_join
from coverline.operators.sieve import sieved
from coverline.runtime import run_concurrently, scratch_folder
from coverline.sources.files import Folder
from coverline.sources.tables import Delivery, ParquetFolder, Table

log = logging.getLogger(__name__)

_NAME_PATTERN = re.compile(r"[A-Za-z0-9][\w.-]*")
_PUBLISHED_MARKER = "published.json"


@dataclass(frozen=True)
class ValidatedRows:
    """Accepted and rejected rows in one DataFrame, so both can be written in a single pass.

    ``reason`` names the rejection reason column, which is null for accepted rows. It is written to
    the quarantine table along with the ``evidence`` columns. ``presorted`` means the rows come from
    files that are each sorted by sport, so a second scan is cheap and no sort is needed.
    """

    rows: DataFrame
    columns: Sequence[str]
    evidence: Sequence[str]
    reason: str = "reject_reason"
    presorted: bool = False

    def where(self, condition: Column) -> ValidatedRows:
        """Filter both accepted and rejected rows by ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def with_column(self, name: str, value: Column) -> ValidatedRows:
        """Return a copy with a column added to the accepted rows."""
        return replace(
            self, rows=self.rows.withColumn(name, value), columns=[*self.columns, name]
        )

    def accepted(self) -> DataFrame:
        """Return the rows that passed validation."""
        return self.rows.where(col(self.reason).isNull()).select(*self.columns)

    def rejected(self) -> DataFrame:
        """Return the rows that failed validation, with their rejection reasons."""
        return self.rows.where(col(self.reason).isNotNull()).select(
            *self.evidence, self.reason
        )


class Store:
    """Tables stored under ``root``, which defaults to a new folder in the shared scratch space.

    The sport column is too high-cardinality and skewed to partition by. Files are sorted by sport
    instead, so queries for one sport can skip data using Parquet statistics.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = Folder(
            spark, root or scratch_folder(spark, "store")
        ).absolute_path()

    def table(self, name: str, order: Sequence[str] = ()) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, f"{self.root}/tables/{_validate_name(name)}", order)

    def quarantine(self, name: str) -> Table:
        """Return the quarantine table for rows rejected from table ``name``."""
        return self.table(f"{name}_quarantine")

    def table_names(self) -> list[str]:
        """List the tables that have at least one commit."""
        names = Folder(self.spark, f"{self.root}/tables").names()
        return [name for name in names if self.table(name).exists()]

    def unused_folders(self) -> list[str]:
        """List the data folders that no table currently references, for cleanup.

        Call only while no job is writing: uncommitted writes also appear unreferenced.
        """
        names = Folder(self.spark, f"{self.root}/tables").names()
        active = [
            f"{path}/" for name in names for path in self.table(name).live_paths()
        ]
        written = (path for name in names for path in self.table(name).written_paths())
        return [
            path
            for path in written
            if not any(ref.startswith(f"{path}/") for ref in active)
        ]

    def read(self, name: str) -> DataFrame:
        """Read the named table."""
        return self.table(name).read()

    def save(
        self,
        name: str,
        rows: DataFrame | ValidatedRows,
        sports: Sequence[str] | None = None,
    ) -> DataFrame:
        """Overwrite a table, or only the given sports, and return the written rows."""
        if sports is not None:
            rows = rows.where(col("sport").isin(*sports))
        if isinstance(rows, ValidatedRows):
            rows, rejected = self.stage_apart(name, rows)
            self.quarantine(name).replace(rejected, sports)
        elif "sport" in rows.columns:
            rows = rows.sortWithinPartitions("sport")
        self.table(name).replace(rows, sports)
        saved_df = self.read(name)
        return (
            saved_df if sports is None else saved_df.where(col("sport").isin(*sports))
        )

    def save_all(
        self,
        tables: Mapping[str, DataFrame | ValidatedRows],
        sports: Sequence[str] | None = None,
    ) -> dict[str, DataFrame]:
        """Run ``save`` concurrently for several independent tables."""
        writes = [
            partial(self.save, name, rows, sports) for name, rows in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, writes), strict=True))

    def admit(
        self, name: str, validated: ValidatedRows, delivery: Delivery
    ) -> ParquetFolder:
        """Quarantine a delivery's rejected rows and stage its accepted rows for the table.

        Rejected rows are deduplicated against the existing quarantine, ignoring ``fetched_at``.
        """
        accepted, rejected = self.stage_apart(name, validated)
        quarantine = self.quarantine(name)
        if quarantine.exists():
            dedup_keys = [
                column for column in rejected.schema.names if column != "fetched_at"
            ]
            rows = rejected.read(self.spark)
            existing_df = sieved(quarantine.read(), rows, dedup_keys)
            rejected = splittable_join(rows, existing_df, dedup_keys, "left_anti")
        quarantine.append(rejected, delivery)
        return accepted

    def stage_apart(self, name: str, validated: ValidatedRows) -> list[ParquetFolder]:
        """Stage accepted and rejected rows in separate folders.

        Runs one job that sorts within partitions, or two jobs without a sort for presorted rows.
        """
        if validated.presorted:
            dfs = (validated.accepted(), validated.rejected())
            return run_concurrently(
                self.spark, [partial(self.table(name).stage, df) for df in dfs]
            )
        path = self.table(name).new_path()
        columns = dict.fromkeys(
            [*validated.columns, *validated.evidence, validated.reason]
        )
        is_rejected = col(validated.reason).isNotNull().alias("rejected")
        df = validated.rows.select(*columns, is_rejected).sortWithinPartitions(
            "rejected", "sport"
        )
        df.write.partitionBy("rejected").parquet(path)
        folders = [
            ParquetFolder(f"{path}/rejected=false", validated.accepted().schema),
            ParquetFolder(f"{path}/rejected=true", validated.rejected().schema),
        ]
        for folder in folders:
            Folder(self.spark, folder.path).create()
        return folders

    def publish(
        self,
        version: str,
        build: Callable[[Store], Mapping | None],
        parent: str | None = None,
    ) -> bool:
        """Build and publish a version unless already published. Return True if it was built.

        The version becomes visible only after ``build`` returns; the return value is stored as the
        version's notes. ``parent`` is the preceding version. After an interrupted build, every
        table is rebuilt because the inputs may have changed in the meantime.
        """
        if self.is_published(version):
            log.info("Reusing version %s", version)
            return False
        version_store = Store(self.spark, self._version_path(version))
        notes = dict(build(version_store) or {})
        max_number = max(
            (self._publication(name)["number"] for name in self.versions()), default=0
        )
        marker = {"number": max_number + 1, "parent": parent, "notes": notes}
        Folder(self.spark, version_store.root).create_json(_PUBLISHED_MARKER, marker)
        log.info("Published version %s", version)
        return True

    def is_published(self, version: str) -> bool:
        """Return whether a version has been published."""
        return Folder(self.spark, self._version_path(version)).has(_PUBLISHED_MARKER)

    def version(self, version: str) -> Store:
        """Return the store containing a published version's tables."""
        if not self.is_published(version):
            raise FileNotFoundError(
                f"Version {version} has not been published in {self.root}"
            )
        return Store(self.spark, self._version_path(version))

    def versions(self) -> list[str]:
        """List the published versions, oldest first."""
        names = filter(
            self.is_published, Folder(self.spark, f"{self.root}/versions").names()
        )
        return sorted(names, key=lambda name: self._publication(name)["number"])

    def notes(self, version: str) -> dict:
        """Return the metadata recorded when a version was built."""
        return self._publication(version)["notes"]

    def parent(self, version: str) -> str | None:
        """Return the parent version, if any."""
        return self._publication(version).get("parent")

    def lineage(self, version: str | None) -> list[str]:
        """List a version and its ancestors, newest first."""
        history = []
        while version is not None:
            history.append(version)
            version = self.parent(version)
        return history

    def _publication(self, version: str) -> dict:
        return Folder(self.spark, self.version(version).root).read_json(
            _PUBLISHED_MARKER
        )

    def _version_path(self, version: str) -> str:
        return f"{self.root}/versions/{_validate_name(version)}"


def _validate_name(name: str) -> str:
    if not _NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} cannot name a table or version")
    return name
