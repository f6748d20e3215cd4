"""Streaming jobs over deliveries split into several files: the result equals
the batch answer whatever the split, and a restart from the checkpoint neither
loses nor repeats a delivery."""

import tempfile

from pyspark.sql import functions as F

from martwright.plans import expected_sql as X
from martwright.schemas import LANDED_SCHEMAS
from martwright.sources.landed import read_landed
from martwright.sources.raw import RawLayer
from martwright.streaming import reports
from martwright.streaming.daily_sales import read_daily_sales, stream_daily_sales
from martwright.streaming.raw_state import (
    read_current_state,
    stream_current_state,
    stream_distinct_deliveries,
)
from martwright.streaming.sources import landed_stream
from tests.compare import assert_same, duck_rows


def _split(spark, folder, table, parts):
    """Write the landed table as `parts` files, ordered by delivery sequence,
    into a fresh folder: one file per delivery batch."""
    out = tempfile.mkdtemp(prefix=f"stream-{table}-")
    df = read_landed(spark, folder, table)
    (
        df.repartitionByRange(parts, "_sdc_sequence")
        .write.mode("overwrite")
        .parquet(f"{out}/in")
    )
    return out


def _files(spark, split, table):
    return landed_stream(spark, f"{split}/in", table, files_per_trigger=1, file_glob="*.parquet")


def test_order_changes_survive_a_restart(spark, odd):
    split = _split(spark, odd, "salesorderheader", 6)
    cols = ["status", "revisionnumber", "shipdate", "_sdc_deleted_at"]
    run = tempfile.mkdtemp(prefix="run-")
    first = stream_current_state(
        _files(spark, split, "salesorderheader"), ["salesorderid"], cols, f"{run}/t", f"{run}/c"
    )
    # Stop after a couple of batches, then restart from the same checkpoint.
    while first.lastProgress is None or first.lastProgress["batchId"] < 1:
        first.awaitTermination(0.5)
    first.stop()
    second = stream_current_state(
        _files(spark, split, "salesorderheader"), ["salesorderid"], cols, f"{run}/t", f"{run}/c"
    )
    second.processAllAvailable()
    second.stop()
    got = read_current_state(spark, f"{run}/t", ["salesorderid"]).select(
        "salesorderid",
        "status",
        "revisionnumber",
        "shipdate",
        "_sdc_sequence",
        F.col("_sdc_deleted_at").isNotNull().alias("is_deleted"),
    )
    assert_same(got, X.STREAM_ORDER_CHANGES_SQL, odd)


def test_line_dedup_passes_each_delivery_once(spark, odd):
    split = _split(spark, odd, "salesorderdetail", 5)
    run = tempfile.mkdtemp(prefix="run-")
    cols = ["salesorderdetailid", "_sdc_sequence", "orderqty", "_sdc_received_at"]
    key = ["salesorderdetailid", "_sdc_sequence"]
    q = stream_distinct_deliveries(_files(spark, split, "salesorderdetail"), key, cols, f"{run}/t", f"{run}/c")
    q.processAllAvailable()
    q.stop()
    # Restarting on the same input adds nothing.
    q = stream_distinct_deliveries(_files(spark, split, "salesorderdetail"), key, cols, f"{run}/t", f"{run}/c")
    q.processAllAvailable()
    q.stop()
    assert_same(spark.read.parquet(f"{run}/t"), X.STREAM_LINE_DEDUP_SQL, odd)


def test_daily_sales_take_back_replaced_lines(spark, odd):
    split = _split(spark, odd, "salesorderdetail", 4)
    run = tempfile.mkdtemp(prefix="run-")
    orders = RawLayer.from_landed(spark, odd).table("salesorderheader")
    q = stream_daily_sales(_files(spark, split, "salesorderdetail"), orders, f"{run}/d", f"{run}/c")
    while q.lastProgress is None or q.lastProgress["batchId"] < 1:
        q.awaitTermination(0.5)
    q.stop()
    q = stream_daily_sales(_files(spark, split, "salesorderdetail"), orders, f"{run}/d", f"{run}/c")
    q.processAllAvailable()
    q.stop()
    assert_same(read_daily_sales(spark, f"{run}/d"), X.STREAM_DAILY_SALES_SQL, odd)


def test_split_input_has_repeats_across_files(spark, odd):
    split = _split(spark, odd, "salesorderdetail", 4)
    df = spark.read.schema(LANDED_SCHEMAS["salesorderdetail"]).parquet(f"{split}/in")
    per_file = df.select(F.input_file_name().alias("f"), "salesorderdetailid")
    spread = per_file.groupBy("salesorderdetailid").agg(F.count_distinct("f").alias("files"))
    assert spread.where("files > 1").count() > 0
    cols, rows = duck_rows("select count(*) from salesorderdetail", odd)
    assert df.count() == rows[0][0]


def _landed_folder(spark, tmp_path, table, columns, rows):
    """A landed table as a folder of three part files, with the columns given and no others."""
    df = spark.createDataFrame(rows, columns)
    types = LANDED_SCHEMAS[table]
    df.select(*[F.col(c).cast(types[c].dataType) for c in df.columns]).repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")


def test_daily_sales_of_tables_in_part_files(spark, tmp_path):
    order = "salesorderid long, orderdate string, onlineorderflag boolean, _sdc_sequence long"
    line = "salesorderdetailid long, salesorderid long, unitprice int, unitpricediscount int, orderqty int, _sdc_sequence long"
    _landed_folder(spark, tmp_path, "salesorderheader", order, [(1, "2024-05-01", True, 1), (2, None, True, 1)])
    _landed_folder(spark, tmp_path, "salesorderdetail", line, [(1, 1, 5, 0, 1, 1), (1, 1, 5, 0, 3, 2), (2, 1, 7, 0, 1, 1), (3, 2, 9, 0, 1, 1)])
    assert [(r["net_sales"], r["lines"]) for r in reports.stream_daily_sales(spark, str(tmp_path)).collect()] == [(22, 2)]


def test_distinct_lines_of_tables_in_part_files(spark, tmp_path):
    line = "salesorderdetailid long, orderqty int, _sdc_sequence long"
    _landed_folder(spark, tmp_path, "salesorderdetail", line, [(1, 1, 1), (1, 1, 1), (1, 3, 2), (2, 1, 1)])
    got = reports.stream_line_dedup(spark, str(tmp_path)).collect()
    assert sorted((r["salesorderdetailid"], r["_sdc_sequence"], r["orderqty"]) for r in got) == [(1, 1, 1), (1, 2, 3), (2, 1, 1)]


def test_order_changes_of_tables_in_part_files(spark, tmp_path):
    order = "salesorderid long, status int, _sdc_sequence long, _sdc_deleted_at string"
    _landed_folder(spark, tmp_path, "salesorderheader", order, [(1, 1, 1, None), (1, 5, 2, "2024-05-01"), (2, 1, 1, None)])
    got = reports.stream_order_changes(spark, str(tmp_path)).collect()
    assert sorted((r["salesorderid"], r["status"], r["is_deleted"]) for r in got) == [(1, 5, True), (2, 1, False)]
