"""Helpers for building small test corpora. All text is generated from syllables."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from coverline.llm import sql
from coverline.runtime import create_small_dataframe
from tests.support import assert_same_rows, collect_sorted_rows

SYLLABLES = {
    "north": "ska tor vik brä lun sjö kvi dag hem rök".split(),
    "south": "ma ri lo pe ña cu to sé zi ba".split(),
    "east": "да не ко мы жи ту ря сло ве щи".split(),
}

# Column names the operators use internally, plus some that need special quoting.
CLASHING_NAMES = (
    "row",
    "row_no",
    "draw",
    "block",
    "before",
    "place",
    "node",
    "size",
    "label",
    "found",
    "key",
    "queue",
    "identity",
    "count",
    "total",
    "logits",
    "cut",
    "_",
    "a.b",
    "c`d",
)


def generate_text(seed: int, n_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(
    spark: SparkSession, rows: Iterable[tuple | str | None]
) -> DataFrame:
    """Create documents from ``(doc_id, text, source)`` or plain texts, in up to 3 partitions."""
    records = [
        row if isinstance(row, tuple) else (doc_id, row, "web")
        for doc_id, row in enumerate(rows)
    ]
    return create_small_dataframe(
        spark, records, "doc_id bigint, text string, source string"
    ).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [lit(f"own {name}").alias(name) for name in CLASHING_NAMES]
    return df.select("*", *extra_columns, create_map(lit("k"), lit(1)).alias("notes"))


def assert_clashing_columns_preserved(result_df: DataFrame) -> None:
    rows = result_df.collect()
    assert rows and all(
        row[name] == f"own {name}" for row in rows for name in CLASHING_NAMES
    )


def measure_peak_memory_mb(func: Callable[[], object]) -> tuple[object, float]:
    """Call ``func`` and return its result and the peak Python and NumPy memory usage in MB."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def read_sample_rows(data_dir: Path, table_name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: Path) -> None:
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        expected = connection.sql(sql.get_statement(query_name))
        assert result_df.columns == list(expected.columns)
        assert_same_rows(collect_sorted_rows(result_df), expected.fetchall())
