"""End-to-end jobs: load, transform, publish, refresh and incremental refresh."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from martwright.plans import jobs
from martwright.plans.job_reports import fresh_warehouse
from martwright.schemas import LANDED_TABLES
from martwright.sources.ingest import load_audit, load_raw_layer, upsert
from martwright.sources.landed import read_landed
from martwright.sources.warehouse import Warehouse

AS_OF = dt.date(2025, 2, 1)


def _passing_copy(spark, folder):
    """A landed folder like `folder` but without headers that lack an order
    date, so that every standing check passes."""
    out = tempfile.mkdtemp(prefix="landed-")
    for t in LANDED_TABLES:
        df = read_landed(spark, folder, t)
        if t == "salesorderheader":
            df = df.where(F.col("orderdate").isNotNull())
        df.coalesce(1).write.parquet(f"{out}/{t}.parquet")
    return out


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_load_is_idempotent_and_audited(spark, sf001):
    wh = fresh_warehouse(spark)
    first = _rows(load_raw_layer(spark, sf001, wh))
    header = _rows(wh.read("raw_sales", "salesorderheader"))
    second = _rows(load_raw_layer(spark, sf001, wh))
    assert first == second
    assert header == _rows(wh.read("raw_sales", "salesorderheader"))
    audit = {r["schema_name"]: (r["table_count"], r["row_count"]) for r in load_audit(wh).collect()}
    assert audit["raw_sales"][0] == 5 and audit["raw_production"][0] == 3
    assert audit["raw_person"][0] == 1 and audit["raw_humanresources"] == (0, 0)
    other = fresh_warehouse(spark)
    other.replace(spark.range(3), "raw_sales", "of_another_warehouse")
    assert [tuple(r) for r in load_audit(other, ["raw_sales"]).collect()] == [("raw_sales", 1, 3)]
    assert load_audit(wh, ["raw_sales"]).first()["table_count"] == 5
    missing = load_audit(wh, ["raw_nowhere"]).collect()
    assert [tuple(r) for r in missing] == [("raw_nowhere", 0, 0)]


def test_stopped_write_keeps_earlier_loads(spark):
    wh = fresh_warehouse(spark)
    rows = lambda ids: spark.createDataFrame([(i, i) for i in ids], "id long, _sdc_sequence long")
    wh.replace(rows(range(10)), "raw_sales", "stopped")
    merged = lambda batch: upsert(wh.read("raw_sales", "stopped"), batch, ["id"])
    broken = merged(rows([10])).withColumn("id", F.when(F.col("id") < 10, F.col("id")).otherwise(F.raise_error(F.lit("stop"))))
    with pytest.raises(Exception, match="stop"):
        wh.replace(broken, "raw_sales", "stopped")
    assert wh.read("raw_sales", "stopped").count() == 10
    assert wh.replace(merged(rows([10])), "raw_sales", "stopped") == 11
    assert spark.table("raw_sales.stopped").count() == wh.read("raw_sales", "stopped").count() == 11


def test_corrected_day_can_be_rerun(spark, sf01):
    wh = fresh_warehouse(spark)
    assert jobs.daily_refresh(spark, sf01, wh, AS_OF).count() == 1
    corrected = _passing_copy(spark, sf01)
    header = read_landed(spark, sf01, "salesorderheader")
    filled = header.withColumn("orderdate", F.coalesce("orderdate", "duedate", "modifieddate"))
    later = filled.withColumn("_sdc_sequence", F.col("_sdc_sequence") + 10**12)
    later.coalesce(1).write.mode("overwrite").parquet(f"{corrected}/salesorderheader.parquet")
    assert jobs.daily_refresh(spark, corrected, wh, AS_OF).count() == 0
    assert wh.exists("gold", "fct_sales")


def test_failed_check_blocks_publishing_and_leaves_gold_alone(spark, sf01):
    wh = fresh_warehouse(spark)
    passing = _passing_copy(spark, sf01)
    assert jobs.daily_refresh(spark, passing, wh, AS_OF, run_id="day1").count() == 0
    gold_before = _rows(wh.read("gold", "fct_sales"))
    assert gold_before == _rows(wh.read("marts", "fct_sales"))
    failed = jobs.daily_refresh(spark, sf01, wh, AS_OF, run_id="day2").collect()
    assert [(r["table_name"], r["column_name"], r["check_name"]) for r in failed] == [
        ("salesorderheader", "orderdate", "not_null")
    ]
    assert _rows(wh.read("gold", "fct_sales")) == gold_before


def test_refresh_resumes_after_a_stop(spark, sf001):
    passing = _passing_copy(spark, sf001)
    stopped = fresh_warehouse(spark)
    jobs.daily_refresh(spark, passing, stopped, AS_OF, steps=("load", "transform"))
    jobs.daily_refresh(spark, passing, stopped, AS_OF)
    straight = fresh_warehouse(spark)
    jobs.daily_refresh(spark, passing, straight, AS_OF)
    for name in jobs.PUBLISHED_TABLES:
        assert _rows(stopped.read("gold", name)) == _rows(straight.read("gold", name))
    fact = stopped.read("gold", "fct_sales")
    assert fact.count() == fact.select("order_detail_id").distinct().count()


def test_publish_replaces_data_and_schema(spark, sf001):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.replace(spark.createDataFrame([(1, "a")], "k long, v string"), "marts", "dim_territory")
    jobs.publish(spark, wh, ["dim_territory"])
    wh.replace(spark.createDataFrame([(1, 2.5, True)], "k long, w double, f boolean"), "marts", "dim_territory")
    published = jobs.publish(spark, wh, ["dim_territory"])
    gold = wh.read("gold", "dim_territory")
    assert gold.columns == ["k", "w", "f"] and _rows(gold) == [(1, 2.5, True)]
    assert published[0].row_count == 1 and published[0].column_count == 3
    assert jobs.verify_publish(wh, "dim_territory").first()["ok"] is True


def test_transform_runs_forty_checks(spark, sf01, odd):
    from martwright.sources.raw import RawLayer

    report = jobs.transform_build_marts(
        spark, RawLayer.from_landed(spark, sf01), fresh_warehouse(spark), AS_OF
    )
    rows = report.collect()
    assert len(rows) == 40
    assert {(r["table_name"], r["column_name"], r["check_name"]) for r in rows if r["status"] == "fail"} == {
        ("salesorderheader", "orderdate", "not_null")
    }
    # The odd tables also hold a product without a name.
    odd_report = jobs.transform_build_marts(
        spark, RawLayer.from_landed(spark, odd), fresh_warehouse(spark), AS_OF
    )
    assert {(r["table_name"], r["column_name"]) for r in odd_report.collect() if r["status"] == "fail"} == {
        ("salesorderheader", "orderdate"),
        ("stg_production_product", "product_name"),
        ("dim_product", "product_name"),
    }


def test_partitioned_gold_fact_prunes_by_date(spark, sf001):
    import datetime as dt

    from martwright.sources.raw import RawLayer

    wh = fresh_warehouse(spark)
    jobs.build_marts(spark, RawLayer.from_landed(spark, sf001), wh, AS_OF)
    published = jobs.publish(spark, wh, ["fct_sales"], partition_by={"fct_sales": ["order_date"]})
    assert published[0].row_count == wh.read("marts", "fct_sales").count()
    assert jobs.verify_publish(wh, "fct_sales").first()["ok"] is True
    gold = wh.read("gold", "fct_sales")
    window = gold.where(F.col("order_date").between(dt.date(2024, 1, 1), dt.date(2024, 1, 31)))
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_date" in plan
