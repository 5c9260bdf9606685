"""Tests for distributed execution of the operators: serialization, shuffles and broadcasts."""

from __future__ import annotations

import re
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, spark_partition_id

from coverline.llm import key_filter, spreading
from coverline.llm.language import LanguageModel, Weights
from coverline.llm.quality import QualityModel
from coverline.llm.repetition import evaluate_repetition
from coverline.llm.sketches import compute_sketch
from tests.llm.support import make_documents
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with automatic broadcast joins and partition coalescing disabled."""
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    isolated_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    isolated_session.conf.set("spark.sql.shuffle.partitions", "12")
    return isolated_session


def test_text_filters_avoid_shuffles_and_do_not_need_coverline_on_executors(
    spark, monkeypatch, capsys
):
    udf_functions = []
    original_arrow_udf = arrow_udf

    def arrow_udf_spy(function, schema):
        udf_functions.append(function)
        return original_arrow_udf(function, schema)

    monkeypatch.setattr(F, "arrow_udf", arrow_udf_spy)
    docs_df = make_documents(spark, ["text"]).withColumn(
        "sketch", compute_sketch(col("text"), 5, 8)
    )
    docs_df = QualityModel(0.5, np.zeros(1)).classify(evaluate_repetition(docs_df))
    LanguageModel(("north",), Weights(*np.zeros((3, 1)))).identify(docs_df).explain()
    assert not re.search("Exchange|BatchEvalPython", capsys.readouterr().out)

    script = "import pickle, sys; sys.modules['coverline'] = None; pickle.load(sys.stdin.buffer)"
    assert len(udf_functions) == 4
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(udf_functions),
        check=True,
    )


def test_prefix_sum_distributes_skewed_key_across_partitions(session):
    skewed_df = session.range(60_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 50) key", "xxhash64(id) draw"
    )
    ranked_df = spreading.with_exclusive_prefix_sum(skewed_df, "key", lit(1))
    pdf = ranked_df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    assert pdf.task.value_counts().max() < 60_000 / 6
    assert (
        pdf.sort_values("draw")
        .groupby("key")
        .cumcount()
        .sort_index()
        .equals(pdf.before)
    )


def test_ordered_row_numbering_distributes_skewed_key_across_partitions(session):
    skewed_df = session.range(30_000).selectExpr(
        "IF(id % 3 = 0, NULL, id % 50) key", "-id value"
    )
    numbered_df = spreading.with_positions(skewed_df, "key", ["value"])
    pdf = (
        numbered_df.withColumn("task", spark_partition_id())
        .toPandas()
        .sort_values("value")
    )
    by_key = pdf.groupby("key", dropna=False)
    assert pdf.task.value_counts().max() < 30_000 / 3
    assert by_key.cumcount().equals(pdf.position)
    assert by_key.value.transform("size").equals(pdf.width)


@pytest.mark.parametrize("keys_per_filter", [10**6, 700])
def test_applies_key_filter_before_any_shuffle(session, monkeypatch, keys_per_filter):
    join_input_counts = []
    original_join = key_filter.splittable_join

    def join_spy(df, *args):
        join_input_counts.append(df.count())
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Exchange", plan[: plan.index("Range (0, 50000")])
        return original_join(df, *args)

    monkeypatch.setattr(key_filter, "KEYS_PER_FILTER", keys_per_filter)
    monkeypatch.setattr(key_filter, "splittable_join", join_spy)
    docs_df = session.range(50_000).selectExpr(
        "nullif(id, 25) doc_id", "string(id) text"
    )
    keys_df = session.range(2000).selectExpr("nullif(id * 25, 25) doc_id")
    matched_df = key_filter.inner_join_keys(docs_df, keys_df, ["doc_id"])
    assert collect_sorted_rows(matched_df, "text") == sorted(
        (str(i),) for i in range(0, 50_000, 25)
    )
    assert (
        len(join_input_counts) == -(-2000 // keys_per_filter)
        and sum(join_input_counts) < 2000 + 50_000 / 200
    )
    unmatched_df = key_filter.anti_join_keys(docs_df, keys_df, ["doc_id"])
    assert collect_sorted_rows(unmatched_df, "doc_id") == [
        (i,) for i in range(50_000) if i % 25
    ]


def test_pipeline_imports_without_tokenizers_package():
    script = "import sys; sys.modules['tokenizers'] = None; import corpus_pipeline"
    subprocess.run(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[2], check=True
    )
