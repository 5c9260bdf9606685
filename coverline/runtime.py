"""Helpers for Spark session setup, shared scratch storage and concurrent actions."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coverline.sources.files import Folder

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

# Grouping and sorting this many full quote rows takes a few hundred megabytes.
ROWS_PER_TASK = 400_000

# Query plans here are wide and have many stages, so reduce planning and codegen overhead.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults for keys that neither the cluster nor the caller has set. They never affect results.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Odds compress about 30x, so split even small files across several tasks, and base
    # broadcast decisions on runtime statistics rather than file size.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
}

# Streaming state has no watermark to bound it, so keep it on disk in RocksDB.
STREAM_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``conf``, using the recommended defaults for unset keys."""
    builder = SparkSession.builder.appName("coverline")
    spark = builder.config(map={**STARTUP_CONF, **(conf or {})}).getOrCreate()
    _apply_default_conf(spark, RECOMMENDED_CONF | _machine_conf(spark))
    return spark


def configure_streaming(spark: SparkSession) -> None:
    """Apply the streaming defaults to a session without overriding existing settings."""
    _apply_default_conf(spark, STREAM_CONF)


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def sized_to_machine(spark: SparkSession) -> Iterator[None]:
    """Temporarily use one shuffle partition per core in local mode, unless already configured."""
    applied_keys = _apply_default_conf(spark, _machine_conf(spark))
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def sized_to_rows(rows: DataFrame) -> Iterator[None]:
    """Temporarily raise scan and shuffle parallelism to one task per ``ROWS_PER_TASK`` rows.

    Spark sizes tasks by compressed bytes. An aggregation on nearly unique keys holds its task's
    entire input in memory, so tasks on both sides of the shuffle must be sized by row count.
    Repartitioning first would also do that, but would send all rows of a hot key to one task.
    """
    spark = rows.sparkSession
    num_tasks = math.ceil(rows.count() / ROWS_PER_TASK)
    partition_conf = {
        "spark.sql.files.minPartitionNum": str(num_tasks),
        "spark.sql.shuffle.partitions": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    current_parallelism = min(
        spark.sparkContext.defaultParallelism, shuffle_partitions(rows)
    )
    with _temporary_conf(
        spark, partition_conf if num_tasks > current_parallelism else {}
    ):
        yield


@contextmanager
def _temporary_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    original_conf = spark.conf.getAll
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in conf:
            if key in original_conf:
                spark.conf.set(key, original_conf[key])
            else:
                spark.conf.unset(key)


def _machine_conf(spark: SparkSession) -> dict[str, str]:
    cores = str(spark.sparkContext.defaultParallelism)
    return {"spark.sql.shuffle.partitions": cores} if _is_local(spark) else {}


def _apply_default_conf(spark: SparkSession, defaults: Mapping[str, str]) -> set[str]:
    unset_keys = defaults.keys() - spark.conf.getAll.keys()
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="coverline-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{shared_folder(spark)}/coverline-{purpose}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession) -> str:
    """Create a folder under the shared folder that is deleted when the application exits."""
    path = scratch_folder(spark, "temporary")
    Folder(spark, path).create_until_exit()
    return path


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, so they survive executor loss.

    Unlike a checkpoint, Parquet allows column pruning and gives Catalyst accurate size statistics.
    """
    return _materialize(rows, temporary_folder(rows.sparkSession), partition_by)


class LoopCheckpointer:
    """Materializes the state of each loop iteration, keeping only the latest on disk."""

    def __init__(self) -> None:
        self._latest: Folder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then delete the previous checkpoint, which they may depend on."""
        path = scratch_folder(rows.sparkSession, "temporary")
        folder = Folder(rows.sparkSession, path)
        folder.create_until_exit()
        materialized_df = _materialize(rows, path)
        if self._latest is not None:
            self._latest.remove_before_exit()
        self._latest = folder
        return materialized_df


def _materialize(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    path = f"{folder}/rows"
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory records, such as model coefficients."""
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )
