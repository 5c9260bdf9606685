"""Streaming sinks that write each micro-batch to a table exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from coverline.operators.hot_keys import splittable_join
from coverline.runtime import configure_streaming, sized_to_machine
from coverline.sources.tables import Delivery, Table
from coverline.streaming.increments import DayRanges, to_epoch_day


@dataclass(frozen=True)
class LiveTable:
    """A streaming DataFrame and the target table it maintains.

    Spark may replay a micro-batch after a restart. The table commits the batch ID atomically with
    the rows, so replays are idempotent.
    """

    stream: DataFrame
    table: Table
    write_batch: Callable[[DataFrame, Delivery], None]
    output_mode: str = "append"
    # Internal columns needed only to process later batches.
    bookkeeping: Sequence[str] = ()

    def writer(self) -> DataStreamWriter:
        """Return a writer ready for a trigger and ``start``, checkpointed under the table path."""
        configure_streaming(self.stream.sparkSession)
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.table.path}/checkpoint")
            .foreachBatch(self._take)
        )

    def catch_up(self) -> DataFrame:
        """Process all data that arrived since the last run, stop, and return the table's rows."""
        # State partitions are never coalesced, and Spark's default of 200 overloads one machine.
        with sized_to_machine(self.stream.sparkSession):
            query = self.writer().trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not self.table.exists():
            empty_df = self.table.spark.createDataFrame([], self.stream.schema)
            self.write_batch(empty_df, Delivery("empty start"))
        return self.table.read().drop(*self.bookkeeping)

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        delivery = Delivery("stream", batch_id)
        if self.table.has_taken(delivery._replace(number=batch_id + 1)):
            raise RuntimeError(
                f"The checkpoint of {self.table.path} is older than the table"
            )
        if self.table.has_taken(delivery):
            # Force evaluation: streaming state advances only when the batch is computed.
            batch.write.format("noop").mode("append").save()
        else:
            self.write_batch(batch, delivery)


def create_upsert_sink(
    aggregated_df: DataFrame, table: Table, keys: Sequence[str]
) -> LiveTable:
    """Maintain a streaming aggregate in a table by upserting only the rows each batch changed."""

    def write_batch(changes_df: DataFrame, delivery: Delivery) -> None:
        table.upsert(changes_df, keys, delivery)

    return LiveTable(aggregated_df, table, write_batch, "update")


def append_batch(
    rows: DataFrame, table: Table, time_col: str, delivery: Delivery
) -> DataFrame:
    """Idempotently append a batch with ``day`` and ``batch_no`` columns, and return its rows."""
    metadata = {
        "day": to_epoch_day(time_col),
        "batch_no": lit(delivery.number).cast("bigint"),
    }
    staged = table.stage(rows.withColumns(metadata))
    table.append(staged, delivery)
    return staged.read(table.spark)


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def merge_batch(
    new_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    time_col: str,
    merge: Callable[[DataFrame], DataFrame],
    delivery: Delivery,
) -> None:
    """Apply ``merge`` to the existing and new rows for each key in ``new_df``; upsert the result.

    Rows with the same key must have the same ``time_col`` value. It determines their stored
    ``day``, so only the days present in the batch are read.
    """
    with computed_once(new_df) as rows:
        if table.exists():
            pruned = table.read(
                keys_where=DayRanges.of(rows, to_epoch_day(time_col)).meets()
            ).drop("day")
            existing_df = splittable_join(
                pruned, rows.select(*keys).distinct(), keys, "left_semi"
            )
            rows = existing_df.unionByName(rows)
        table.upsert(
            merge(rows).withColumn("day", to_epoch_day(time_col)),
            ["day", *keys],
            delivery,
        )
