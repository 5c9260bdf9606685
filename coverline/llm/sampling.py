"""Bounded training samples for a classifier. The remaining rows are held out for evaluation.

Each text is identified by its hash, the ``draw`` column. This makes sampling deterministic, counts
duplicates once, and allows labels to be joined on the hash without shuffling the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, broadcast, col, lit, xxhash64

from coverline.llm.batches import map_texts
from coverline.llm.columns import null_to_empty
from coverline.runtime import create_small_dataframe

# Fraction of each label's texts, beyond the first few, that is held out for evaluation.
KEPT_BACK_SHARE, FIRST_TEXTS = 0.2, 10


def sampling_hash(text: Column, seed: int) -> Column:
    """Return a seeded hash of the text as ``draw``. Null is hashed as an empty string."""
    return xxhash64(lit(seed), null_to_empty(text)).alias("draw")


@dataclass(frozen=True)
class Sample:
    """A sample of ``size`` rows of ``(label, draw)``, small enough to broadcast."""

    chosen: DataFrame
    size: int

    def rest(self, df: DataFrame) -> DataFrame:
        """Return the holdout rows: those whose ``(label, draw)`` is not in the sample."""
        return df.join(broadcast(self.chosen), ["label", "draw"], "left_anti")

    def collect(
        self,
        texts_df: DataFrame,
        featurize: Callable[[pa.StringArray], Sequence[np.ndarray | None]],
        feature_type: str,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collect the labels and feature matrix for the sampled rows of ``texts_df(draw, text)``.

        ``featurize`` runs on the executors and returns a fixed-length array for each text, or None
        to skip it. The feature arrays are collected to the driver, but the texts are not.
        """
        schema = f"values array<{feature_type}>"
        features = map_texts(
            col("text"), lambda chunk: {"values": featurize(chunk)}, schema
        )
        sampled_df = texts_df.select("draw", "text").join(
            broadcast(self.chosen), "draw"
        )
        deduped_df = sampled_df.dropDuplicates(["label", "draw"])
        table = deduped_df.select(
            "label", "draw", features["values"].alias("features")
        ).toArrow()
        table = table.drop_null().sort_by(
            [("draw", "ascending"), ("label", "ascending")]
        )
        values = table["features"].combine_chunks().flatten().to_numpy()
        shape = len(table), len(values) // max(len(table), 1)
        return np.array(table["label"].to_pylist()), values.reshape(shape)


def draw_sample(labeled_df: DataFrame, max_examples: int) -> Sample:
    """Sample up to ``max_examples`` distinct rows of ``labeled_df(label, draw)``, reading it twice.

    The sample is stratified, with an equal quota per label. At any size, each label contributes at
    least one text and holds out at least about 20% of those beyond its first ten. Raises
    ``ValueError`` if there are more labels than ``max_examples``.
    """
    unit_hash = col("draw") / 2.0**64 + 0.5
    stats_df = labeled_df.groupBy("label").agg(
        approx_count_distinct("draw"), F.min(unit_hash)
    )
    label_stats = stats_df.orderBy("label").take(max_examples + 1)
    if len(label_stats) > max_examples:
        raise ValueError(
            f"{max_examples} examples cannot cover all labels; raise max_examples"
        )
    spark = labeled_df.sparkSession
    label_ddl = f"label {dict(labeled_df.dtypes)['label']}"

    def sampling_rate(n_texts: int) -> float:
        n_holdout = KEPT_BACK_SHARE * (n_texts - FIRST_TEXTS)
        return min(n_texts - n_holdout, max_examples / len(label_stats)) / n_texts

    rates = [
        (label, min_hash, max(min_hash, sampling_rate(n)))
        for label, n, min_hash in label_stats
    ]
    rates = create_small_dataframe(
        spark, rates, f"{label_ddl}, least double, rate double"
    )
    sampled_rows = (
        labeled_df.join(broadcast(rates), "label")
        .where(unit_hash <= col("rate"))
        .distinct()
        .orderBy((unit_hash - col("least")) / col("rate"), "label")
        .select("label", "draw")
        .take(max_examples)
    )
    return Sample(
        create_small_dataframe(spark, sampled_rows, f"{label_ddl}, draw bigint"),
        len(sampled_rows),
    )
