"""The streaming jobs run over a landed folder until every file is processed.

Each call starts the query with a fresh table and checkpoint folder under the
cluster's shared folder, processes everything available, stops, and returns
the table it maintained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.session import new_run_dir
from martwright.sources.raw import RawLayer
from martwright.streaming.daily_sales import read_daily_sales
from martwright.streaming.daily_sales import stream_daily_sales as start_daily_sales
from martwright.streaming.raw_state import (
    read_current_state,
    stream_current_state,
    stream_distinct_deliveries,
)
from martwright.streaming.sources import landed_stream


def _drain(query) -> None:
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def stream_order_changes(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Current row per order kept from the header deliveries arriving on a stream."""
    run = new_run_dir(spark, "stream-order-changes")
    deliveries = landed_stream(spark, landed_dir, "salesorderheader")
    _drain(
        stream_current_state(
            deliveries,
            ["salesorderid"],
            ["status", "revisionnumber", "shipdate", "_sdc_deleted_at"],
            f"{run}/current",
            f"{run}/checkpoint",
        )
    )
    current = read_current_state(spark, f"{run}/current", ["salesorderid"])
    return current.select(
        "salesorderid",
        "status",
        "revisionnumber",
        "shipdate",
        "_sdc_sequence",
        F.col("_sdc_deleted_at").isNotNull().alias("is_deleted"),
    )


def stream_line_dedup(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Each distinct (line, sequence) delivery once, from the line stream."""
    run = new_run_dir(spark, "stream-line-dedup")
    deliveries = landed_stream(spark, landed_dir, "salesorderdetail")
    _drain(
        stream_distinct_deliveries(
            deliveries,
            ["salesorderdetailid", "_sdc_sequence"],
            ["salesorderdetailid", "_sdc_sequence", "orderqty", "_sdc_received_at"],
            f"{run}/deliveries",
            f"{run}/checkpoint",
        )
    )
    return spark.read.parquet(f"{run}/deliveries")


def stream_daily_sales(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Net sales per order date and channel from order lines arriving on a stream."""
    run = new_run_dir(spark, "stream-daily-sales")
    lines = landed_stream(spark, landed_dir, "salesorderdetail")
    orders = RawLayer.from_landed(spark, landed_dir).table("salesorderheader")
    _drain(start_daily_sales(lines, orders, f"{run}/deltas", f"{run}/checkpoint"))
    return read_daily_sales(spark, f"{run}/deltas")
