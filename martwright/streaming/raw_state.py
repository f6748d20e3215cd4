"""Streaming maintenance of the raw layer: current rows and distinct deliveries.

`stream_current_state` keeps the latest delivered row per key in Spark's
state store (one row per key, however many versions arrive) and writes each
micro-batch's changed keys to a change-log table, one folder per batch. A
replayed batch overwrites its own folder, so a restart from the checkpoint
neither loses nor repeats a delivery. The current-state table is the change
log reduced to the greatest sequence per key.

`stream_distinct_deliveries` passes each (key, sequence) delivery once,
however far apart its repeats arrive, into an exactly-once Parquet sink.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.dedup import latest_delivery
from martwright.schemas import SEQUENCE


def current_rows(deliveries: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Streaming aggregate: per key, the `columns` of the row with the greatest sequence."""
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(SEQUENCE)).alias("_latest")
    return deliveries.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def _write_changes(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def stream_current_state(
    deliveries: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    table_path: str,
    checkpoint: str,
) -> StreamingQuery:
    """Start the query that maintains the current-state change log at `table_path`."""
    cols = [c for c in columns if c not in keys]
    if SEQUENCE not in cols:
        cols.append(SEQUENCE)
    return (
        current_rows(deliveries, keys, cols)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_changes(table_path))
        .start()
    )


def read_current_state(spark: SparkSession, table_path: str, keys: Sequence[str]) -> DataFrame:
    """The current-state table: the change log reduced to the latest row per key."""
    log = spark.read.parquet(table_path)
    return latest_delivery(log.drop("batch_id"), keys)


def stream_distinct_deliveries(
    deliveries: DataFrame,
    delivery_key: Sequence[str],
    columns: Sequence[str],
    table_path: str,
    checkpoint: str,
) -> StreamingQuery:
    """Append each distinct delivery once to a Parquet table (exactly-once sink).

    Without a watermark the de-duplication state keeps every delivery key, so
    a repeat is caught however late it arrives.
    """
    return (
        deliveries.dropDuplicates(list(delivery_key))
        .select(*columns)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .start()
    )
