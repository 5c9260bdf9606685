"""Read input tables as file streams."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from coverline.sources.files import Folder
from coverline.sources.inputs import Inputs
from coverline.sources.store import Store
from coverline.sources.tables import Delivery, ParquetFolder

# Split a backlog into roughly this many batches or more, to limit the work lost on interruption.
MIN_BATCHES = 3
MAX_FILES_PER_CORE = 4
MIN_CHUNK_BYTES = 256 * 2**10


def read_stream(inputs: Inputs, name: str, store: Store) -> DataFrame:
    """Stream a table's existing and newly arriving files using its declared schema.

    The file source requires a directory, so a single-file table is first split, once, into
    smaller files in ``store``, and those are streamed instead.
    """
    spark = inputs.spark
    source = inputs.location(name)
    if not Folder(spark, source.path).exists():
        source = _split_into_files(source, store, f"landing_{name}")
    num_files = len(source.read(spark).inputFiles())
    max_files = MAX_FILES_PER_CORE * spark.sparkContext.defaultParallelism
    files_per_batch = min(math.ceil(num_files / MIN_BATCHES), max_files) or max_files
    reader = spark.readStream.schema(source.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(source.path)


def _split_into_files(source: ParquetFolder, store: Store, name: str) -> ParquetFolder:
    """Copy the source into a few files per micro-batch, preserving row order."""
    spark, table = store.spark, store.table(name)
    size_bytes = Folder(spark, source.path).size()
    delivery = Delivery(f"{size_bytes} bytes")
    if not table.exists():
        num_cores = spark.sparkContext.defaultParallelism
        files_per_batch = min(
            math.ceil(size_bytes / MIN_BATCHES / MIN_CHUNK_BYTES), num_cores
        )
        df = source.read(spark)
        staged = ParquetFolder(table.new_path(), source.schema)
        rows_per_file = math.ceil(df.count() / (MIN_BATCHES * files_per_batch))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(staged.path)
        table.append(staged, delivery)
    if not table.has_taken(delivery):
        raise ValueError(
            f"{source.path} has changed; to stream new rows, land files in a folder"
        )
    return ParquetFolder(table.live_paths()[0], source.schema)
