"""Continuously maintained net sales per order date and channel.

Order lines arrive as a stream and are priced against the static current
order headers (left join: a line whose order is missing or undated still
arrives, so it can take back what an earlier version of it contributed).

Each micro-batch is handled with plain DataFrame joins:

1. the batch is reduced to the newest version of each line;
2. the line's previous contribution is looked up in the contribution log of
   the earlier batches (one Parquet folder per batch, read only for the
   batch's keys);
3. a newer version emits a retraction of the previous contribution and its
   own contribution; an older or repeated one emits nothing;
4. the batch's contributions are summed per (date, channel) into a delta
   folder of its own, and its priced lines are appended to the log.

Everything a batch writes is a function of the immutable earlier folders and
the batch itself, so a batch replayed after a restart overwrites its folders
with the same content and nothing is counted twice. The result is the sum of
the deltas, a few rows per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.columns import line_total, order_channel
from martwright.operators.dedup import latest_per_key
from martwright.schemas import SEQUENCE
from martwright.session import path_exists

LINE = "salesorderdetailid"


def priced_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Delivered lines with their exact line total and, when the order is
    dated, its order date and channel."""
    o = orders.where(F.col("orderdate").isNotNull()).select(
        F.col("salesorderid").alias("_order_id"),
        F.to_date("orderdate").alias("order_date"),
        order_channel("onlineorderflag").alias("order_channel"),
    )
    return lines.join(o, lines["salesorderid"] == o["_order_id"], "left").select(
        LINE,
        F.col(SEQUENCE).alias("seq"),
        "order_date",
        "order_channel",
        line_total("unitprice", "unitpricediscount", "orderqty").alias("line_total"),
    )


def _contribution(prefix: str, sign: int) -> list:
    return [
        F.col(f"{prefix}order_date").alias("order_date"),
        F.col(f"{prefix}order_channel").alias("order_channel"),
        (F.col(f"{prefix}line_total") * F.lit(sign)).alias("net_delta"),
        F.lit(sign).cast("bigint").alias("line_delta"),
    ]


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, log_path: str, deltas_path: str) -> None:
    """Turn one micro-batch of priced lines into its sales deltas."""
    newest = latest_per_key(batch, [LINE], [F.col("seq").desc()])
    if path_exists(spark, log_path):
        earlier = spark.read.parquet(log_path).where(F.col("batch_id") < batch_id).drop("batch_id")
        keys = newest.select(LINE)
        previous = latest_per_key(
            earlier.join(keys, LINE, "left_semi"), [LINE], [F.col("seq").desc()]
        ).select(
            LINE,
            *[F.col(c).alias(f"old_{c}") for c in ("seq", "order_date", "order_channel", "line_total")],
        )
    else:
        previous = spark.createDataFrame(
            [], f"{LINE} bigint, old_seq bigint, old_order_date date, old_order_channel string, "
            "old_line_total decimal(38,8)"
        )
    changed = newest.join(previous, LINE, "left").where(
        F.col("old_seq").isNull() | (F.col("seq") > F.col("old_seq"))
    )
    taken_back = changed.where(F.col("old_seq").isNotNull() & F.col("old_order_date").isNotNull()).select(
        *_contribution("old_", -1)
    )
    added = changed.where(F.col("order_date").isNotNull()).select(*_contribution("", 1))
    (
        taken_back.unionByName(added)
        .groupBy("order_date", "order_channel")
        .agg(F.sum("net_delta").alias("net_delta"), F.sum("line_delta").alias("line_delta"))
        .write.mode("overwrite")
        .parquet(f"{deltas_path}/batch_id={batch_id}")
    )
    newest.write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")


def stream_daily_sales(
    lines: DataFrame, orders: DataFrame, deltas_path: str, checkpoint: str, log_path: str | None = None
) -> StreamingQuery:
    """Start the query that keeps per-batch sales deltas at `deltas_path`."""
    spark = lines.sparkSession
    log_path = log_path or f"{deltas_path}_log"

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, batch_id, log_path, deltas_path)

    return (
        priced_lines(lines, orders)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .start()
    )


def read_daily_sales(spark: SparkSession, deltas_path: str) -> DataFrame:
    """Net sales and line count per (order date, channel) from the summed deltas."""
    return (
        spark.read.parquet(deltas_path)
        .groupBy("order_date", "order_channel")
        .agg(
            F.sum("net_delta").cast("decimal(38,8)").alias("net_sales"),
            F.sum("line_delta").cast("bigint").alias("lines"),
        )
        .where(F.col("lines") > 0)
    )
