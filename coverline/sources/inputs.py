"""Access to the tables in a job's input folder."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, xxhash64
from pyspark.sql.types import StructType

from coverline.sources.files import Folder
from coverline.sources.formats import READERS
from coverline.sources.schemas import INPUT_TABLES
from coverline.sources.tables import Delivery, ParquetFolder

# Typical Parquet row group size. A row group cannot be split across tasks.
SPLIT_BYTES = 128 * 2**20
# Once parsed and flattened, landed files take about 30x their on-disk size in memory.
LANDED_BYTES_PER_TASK = 8 * 2**20


@dataclass(frozen=True)
class Inputs:
    """The input tables under ``folder``, optionally filtered by sport.

    A table is ``<name>.parquet``, ``<name>.csv`` or ``<name>.jsonl``, each a file or a folder of
    files. Pages and responses may also be stored as raw fetched files in a folder ``<name>``.
    """

    spark: SparkSession
    folder: str
    sports: Sequence[str] | None = None

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, avoiding a file scan for schema inference."""
        df = READERS[self._suffix(name)](
            self.spark, self._path(name), INPUT_TABLES[name]
        )
        return df if self.sports is None else df.where(col("sport").isin(*self.sports))

    def landed(self, name: str) -> DataFrame:
        """Read raw pages or responses, partitioned so that parsing uses every core.

        Markup compresses so well that a batch of a few files would otherwise run as a few
        memory-heavy tasks. A batch with at least one input split per core is read as is, without
        a shuffle.
        """
        df = self.read(name)
        cores = self.spark.sparkContext.defaultParallelism
        size_bytes = Folder(self.spark, self._path(name)).size()
        num_tasks = cores * (size_bytes // (cores * LANDED_BYTES_PER_TASK) + 1)
        return (
            df.repartition(num_tasks, df.columns[0])
            if size_bytes < cores * SPLIT_BYTES
            else df
        )

    def location(self, name: str) -> ParquetFolder:
        """Return a Parquet table's location, for callers that use its files in place."""
        if self._suffix(name) != ".parquet":
            raise ValueError(
                f"This job needs {name} as Parquet, not as {self._path(name)}"
            )
        return ParquetFolder(self._path(name), StructType.fromDDL(INPUT_TABLES[name]))

    def fingerprints(self, *names: str) -> dict[str, str]:
        """Return a content hash for each table, independent of row order and file layout.

        ``fetched_at`` is excluded because it may only reflect a file's modification time.
        """

        def hash_rows(name: str) -> DataFrame:
            df = self.read(name).drop("fetched_at")
            row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
            return df.select(
                lit(name).alias("name"), row_hash.cast("decimal(28)").alias("hash")
            )

        totals_df = (
            reduce(DataFrame.union, map(hash_rows, names)).groupBy("name").sum("hash")
        )
        hash_sums = dict.fromkeys(names, 0) | dict(totals_df.collect())
        return {name: f"{int(total) % 2**64:016x}" for name, total in hash_sums.items()}

    def delivery(self, name: str) -> Delivery:
        """Return a ``Delivery`` keyed by the table's content hash, for idempotent ingestion."""
        return Delivery(self.fingerprints(name)[name])

    @cached_property
    def _root(self) -> Folder:
        return Folder(self.spark, self.folder)

    def _suffix(self, name: str) -> str:
        for suffix in READERS:
            if self._root.has(name + suffix):
                return suffix
        raise FileNotFoundError(f"{self.folder} holds no table {name}")

    def _path(self, name: str) -> str:
        return f"{self._root.absolute_path()}/{name}{self._suffix(name)}"
