"""Readers for the supported input formats, each using an explicit schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    replace,
    unix_seconds,
    url_decode,
)
from pyspark.sql.types import StructType

from coverline.functions.times import timestamp


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet, the preferred format for large tables."""
    return spark.read.schema(schema).parquet(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV, used for manually maintained tables. Fail on a header mismatch or malformed row."""
    reader = spark.read.options(
        header=True, enforceSchema=False, escape='"', mode="FAILFAST"
    )
    return reader.csv(path, schema)


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON Lines, a format that fetchers can append to. Fail on a malformed record."""
    return spark.read.json(path, schema, mode="FAILFAST")


def read_fetched_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read raw files, one per fetch, such as ``sport=pro/team=abc/season=2025/17.html``.

    The first column is the numeric ID in the file name, the last is the file's text, and
    ``fetched_at`` is its modification time. Request parameters are parsed from the Hive-style
    partition folders, and are null if absent.
    """
    id_field, *param_fields, content_field = StructType.fromDDL(schema)
    # Decode twice: colons in folder names are percent-encoded, and Spark encodes the path again.
    uri = col("_metadata.file_path")
    mtime_seconds = unix_seconds("_metadata.file_modification_time")

    def extract_param(name: str) -> Column:
        if name == "fetched_at":
            return timestamp("1970-01-01") + expr("INTERVAL 1 SECOND") * mtime_seconds
        encoded = regexp_extract(uri, f".*/{name}=([^/]+)/", 1)
        return nullif(_percent_decode(_percent_decode(encoded)), lit(""))

    file_id = regexp_extract("_metadata.file_name", r"^\d+", 0)
    invalid_name_error = raise_error(concat(uri, lit(" is not named by a number")))
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        coalesce(file_id.try_cast("bigint"), invalid_name_error).alias(id_field.name),
        *[extract_param(f.name).cast(f.dataType).alias(f.name) for f in param_fields],
        col("value").alias(content_field.name),
    )


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


# Readers keyed by file extension, in lookup order.
READERS = {
    ".parquet": read_parquet,
    ".csv": read_csv,
    ".jsonl": read_json_lines,
    "": read_fetched_files,
}
