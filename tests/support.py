"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coverline.jobs import sql
from coverline.sources.schemas import INPUT_TABLES


def parse_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing fields are null."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES[name]))
    return pa.Table.from_pylist(list(records), schema)


def make_input_df(
    spark: SparkSession, name: str, records: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, records), StructType.fromDDL(INPUT_TABLES[name])
    )


def write_inputs(input_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to ``input_dir`` as Parquet. Omitted tables are written empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.select(*(columns or ["*"])).collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        parts = [(v is None, repr(v) if isinstance(v, list) else v) for v in row]
        return [
            (is_null, round(v, 7) if isinstance(v, float) else v)
            for is_null, v in parts
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], within: float = 1e-9
) -> None:
    """Assert rows match in any order, counting duplicates; floats may differ by up to ``within``."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=0, abs_tol=within) or repr(
                left
            ) == repr(right)
        return left == right and type(left) is type(right)

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(input_dir: Path | str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``input_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(input_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def assert_matches_sql(result_df: DataFrame, name: str, input_dir: Path | str) -> None:
    columns, expected = run_sql(input_dir, sql.build_statement(name))
    assert result_df.columns == columns
    assert_same_rows(collect_sorted_rows(result_df), expected)


def brute_force_auc(labels: Iterable[int], scores: Iterable[float]) -> float | None:
    """Compute ROC AUC by comparing every positive-negative pair."""
    labels = np.array(list(labels))
    scores = np.array(list(scores))
    score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((np.sign(score_diffs).mean() + 1) / 2) if score_diffs.size else None
