"""Read corpus tables from an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverline.sources.files import Folder
from coverline.sources.inputs import SPLIT_BYTES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet``, which may be a file or a folder of files.

    A single small file would be processed by one task, so it is repartitioned across all cores.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    location = Folder(spark, path)
    if location.exists() or location.size() > SPLIT_BYTES:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)
