"""The load, transform and publish jobs as functions of (spark, landed folder).

Each call works in a fresh warehouse under the cluster's shared folder, runs
the job end to end and returns its report, so calls never see each other's
tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.functions import surveys
from martwright.operators.lookup import DEFAULT_BROADCAST_ROWS
from martwright.operators.quality import compare_tables
from martwright.plans import analytics, incremental, jobs, sales_summary
from martwright.plans.checks import Models, standing_checks, standing_relationships
from martwright.plans.erasure import erase_deleted_persons as erase
from martwright.plans.marts import Marts, run_date
from martwright.session import new_run_dir
from martwright.sources.ingest import load_audit as audit_namespaces
from martwright.sources.ingest import load_raw_layer
from martwright.sources.landed import read_landed, read_later
from martwright.sources.raw import BothDays, RawLayer
from martwright.sources.warehouse import Warehouse

TRANSFORM_AS_OF = dt.date(2025, 2, 1)


def fresh_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, "warehouse"))


def _models(spark: SparkSession, landed_dir: str) -> Models:
    return Models(spark, RawLayer.from_landed(spark, landed_dir))


def run_checks(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The forty standing checks over the raw layer, staging models and marts."""
    return standing_checks(_models(spark, landed_dir))


def model_checks(spark: SparkSession, landed_dir: str, model: str = "dim_customer") -> DataFrame:
    """The standing checks of one model; only what it is built from is read."""
    return standing_checks(_models(spark, landed_dir), model)


def customer_checks(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The standing checks of the customer dimension alone."""
    return model_checks(spark, landed_dir, "dim_customer")


def relationships_check(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Orphan counts of the seven standing relationships."""
    return standing_relationships(_models(spark, landed_dir))


def transform_build_marts(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Build and store every mart (calendar as of 2025-02-01), then run the checks."""
    raw = RawLayer.from_landed(spark, landed_dir)
    return jobs.transform_build_marts(spark, raw, fresh_warehouse(spark), TRANSFORM_AS_OF)


def _built(spark: SparkSession, landed_dir: str) -> Warehouse:
    warehouse = fresh_warehouse(spark)
    raw = RawLayer.from_landed(spark, landed_dir)
    jobs.build_marts(spark, raw, warehouse, run_date(raw.landed("salesorderheader")))
    return warehouse


def publish_gold(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Build the marts, publish the four gold tables and verify each copy."""
    return jobs.publish_and_verify(spark, _built(spark, landed_dir))


def publish_gold_catalog(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Build the marts, publish them to the session's catalog and compare what it returns."""
    return jobs.publish_to_catalog(spark, _built(spark, landed_dir))


def verify_publish(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Publish the fact and compare the gold copy with its mart."""
    warehouse = _built(spark, landed_dir)
    jobs.publish(spark, warehouse, ["fct_sales"])
    return jobs.verify_publish(warehouse, "fct_sales")


def table_stats(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Width and row count of each published table, counted while it is written."""
    warehouse = _built(spark, landed_dir)
    return jobs.table_stats(spark, jobs.publish(spark, warehouse))


SALES_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("territory_name", T.StringType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("order_year", T.IntegerType()),
        T.StructField("net_sales", T.DecimalType(38, 8)),
        T.StructField("line_count", T.LongType()),
    ]
)


def export_csv(df: DataFrame, path: str) -> None:
    """Write a result as CSV files with a header line (NULL as an empty field)."""
    df.write.mode("errorifexists").option("header", True).csv(path)


def export_sales_csv(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Export the territory, category and year summary as CSV and read it back."""
    from martwright.plans.landed_reports import fct_sales

    path = new_run_dir(spark, "export") + "/sales_by_territory_category_year"
    export_csv(analytics.sales_by_territory_category_year(fct_sales(spark, landed_dir)), path)
    return spark.read.schema(SALES_SUMMARY_SCHEMA).option("header", True).csv(path)


def ingest_raw_layer(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Load every landed table into its raw namespace; one row per table written."""
    return load_raw_layer(spark, landed_dir, fresh_warehouse(spark))


def load_audit(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Load the raw layer, then count tables and rows per raw namespace."""
    warehouse = fresh_warehouse(spark)
    load_raw_layer(spark, landed_dir, warehouse)
    return audit_namespaces(warehouse)


def daily_refresh(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Load, transform and (only when every check passes) publish; the failed checks."""
    return jobs.daily_refresh(spark, landed_dir, fresh_warehouse(spark), TRANSFORM_AS_OF)


def gold_summary(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Row and distinct-key counts of every mart and gold table that exists."""
    keys = {
        "dim_customer": "customer_id",
        "dim_product": "product_id",
        "dim_territory": "territory_id",
        "dim_date": "date_day",
        "fct_sales": "order_detail_id",
    }
    parts = []
    for ns in (jobs.MARTS, jobs.GOLD):
        for name, key in keys.items():
            if warehouse.exists(ns, name):
                parts.append(
                    warehouse.read(ns, name).agg(
                        F.lit(f"{ns}.{name}").alias("table_name"),
                        F.count(F.lit(1)).alias("rows"),
                        F.count_distinct(key).alias("keys"),
                    )
                )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


INCREMENTAL_FIRST_BATCH_END = dt.datetime(2025, 1, 16)


def incremental_fact_refresh(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Build the fact from deliveries before 2025-01-16, then merge in the rest."""
    warehouse = fresh_warehouse(spark)
    incremental.initial_build(spark, landed_dir, warehouse, INCREMENTAL_FIRST_BATCH_END)
    fact = incremental.refresh_from_landed(spark, landed_dir, warehouse)
    return fact.select(
        "order_detail_id", "order_id", "quantity", "line_total", "customer_name", "product_name"
    )


#: The tables that the sales fact is built from.
FACT_SOURCES = (
    "salesorderheader",
    "salesorderdetail",
    "salescustomer",
    "person",
    "product",
    "productsubcategory",
    "productcategory",
    "salesterritory",
)


def _first_day(spark: SparkSession, landed_dir: str) -> Warehouse:
    """A fresh warehouse with the fact of a landed folder, without the day after."""
    warehouse = fresh_warehouse(spark)
    incremental.build(warehouse, {t: read_landed(spark, landed_dir, t) for t in FACT_SOURCES})
    return warehouse


def fact_change_feed(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Order lines added to, removed from or changed in the stored fact by the day after."""
    warehouse = _first_day(spark, landed_dir)
    incremental.refresh(warehouse, read_later(spark, landed_dir))
    return incremental.stored_feed(warehouse).drop(incremental.BATCH)


def refresh_sales_summary(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The stored monthly summary after the day after, and which rows that day changed."""
    warehouse = _first_day(spark, landed_dir)
    first = sales_summary.build_summary(warehouse)
    sales_summary.refresh_summary(warehouse, incremental.refresh(warehouse, read_later(spark, landed_dir)))
    return sales_summary.changed_since(warehouse, first)


def restore_gold(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Publish a landed folder, then the day after, then go back to the first version.

    The restored tables are compared with the marts that the first version was
    published from, which are files of their own.
    """
    warehouse, kept = fresh_warehouse(spark), []
    for raw in (RawLayer.from_landed(spark, landed_dir), BothDays(spark, landed_dir)):
        jobs.build_marts(spark, raw, warehouse, run_date(raw.landed("salesorderheader")))
        published = jobs.publish(spark, warehouse)
        kept.append({ns: {p.table_name: warehouse.versions(ns, p.table_name)[-1] for p in published} for ns in (jobs.MARTS, jobs.GOLD)})
    jobs.restore_gold(warehouse, kept[0][jobs.GOLD])
    rows = [(p.table_name, p.row_count) for p in published]
    compared = [
        compare_tables(name, warehouse.read(jobs.MARTS, name, version), warehouse.read(jobs.GOLD, name))
        for name, version in kept[0][jobs.MARTS].items()
    ]
    return (
        spark.createDataFrame(rows, "table_name string, replaced_rows bigint")
        .join(reduce(DataFrame.union, compared), "table_name")
        .select("table_name", "replaced_rows", F.col("gold_rows").alias("restored_rows"), F.col("ok").alias("matches"))
    )


def erase_deleted_persons(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Load, transform and publish, erase the persons whom the source deleted, and
    return the customer dimension without them."""
    warehouse = fresh_warehouse(spark)
    load_raw_layer(spark, landed_dir, warehouse, FACT_SOURCES)
    raw = jobs.stored_raw(warehouse)
    jobs.build_marts(spark, raw, warehouse, run_date(raw.table("salesorderheader")))
    jobs.publish(spark, warehouse)
    erase(warehouse)
    return warehouse.read(jobs.GOLD, "dim_customer").drop("valid_from")


# Marts written to a fresh warehouse ----------------------------------------


def _replace_mart(spark: SparkSession, df: DataFrame, name: str, warehouse: Warehouse | None = None) -> DataFrame:
    warehouse = warehouse or fresh_warehouse(spark)
    warehouse.replace(df, jobs.MARTS, name)
    return warehouse.read(jobs.MARTS, name)


def dim_customer_mart(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Build the customer dimension and replace the stored mart table."""
    return _replace_mart(spark, Marts(RawLayer.from_landed(spark, landed_dir)).dim_customer(), "dim_customer")


def dim_product_mart(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Build the product dimension and replace the stored mart table."""
    return _replace_mart(spark, Marts(RawLayer.from_landed(spark, landed_dir)).dim_product(), "dim_product")


def dim_territory_mart(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Build the territory dimension and replace the stored mart table."""
    return _replace_mart(
        spark, Marts(RawLayer.from_landed(spark, landed_dir)).dim_territory(), "dim_territory"
    )


def fct_sales_mart(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Write the three dimensions, build the fact against the stored ones and
    replace the stored fact table."""
    from martwright.plans.marts import fct_sales

    warehouse = fresh_warehouse(spark)
    m = Marts(RawLayer.from_landed(spark, landed_dir))
    dims = {
        "dim_customer": _replace_mart(spark, m.dim_customer(), "dim_customer", warehouse),
        "dim_product": _replace_mart(spark, m.dim_product(), "dim_product", warehouse),
        "dim_territory": _replace_mart(spark, m.dim_territory(), "dim_territory", warehouse),
    }
    fact = fct_sales(
        m.staging.orders(),
        m.staging.order_detail(),
        dims["dim_customer"],
        dims["dim_product"],
        dims["dim_territory"],
        max_broadcast_rows=DEFAULT_BROADCAST_ROWS,
        hot=m.hot_keys(),
    )
    return _replace_mart(spark, fact, "fct_sales", warehouse)


def validate_demographics(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Quarantine persons whose demographics is not valid JSON into a table of its own."""
    from martwright.plans.staging import invalid_demographics

    warehouse = fresh_warehouse(spark)
    bad = invalid_demographics(RawLayer.from_landed(spark, landed_dir).table("person"))
    warehouse.replace(bad, jobs.AUDIT, "invalid_demographics")
    return warehouse.read(jobs.AUDIT, "invalid_demographics")


def stg_person_customer(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The customer staging model; customers whose demographics text is not
    valid JSON are reported to a table of their own."""
    from martwright.plans.staging import customers_with_invalid_demographics

    raw = RawLayer.from_landed(spark, landed_dir)
    warehouse = fresh_warehouse(spark)
    report = customers_with_invalid_demographics(raw.table("salescustomer"), raw.table("person"))
    warehouse.replace(report, jobs.AUDIT, "customers_invalid_demographics")
    return Marts(raw).staging.person_customer()


QUARTER_START = dt.date(2024, 10, 1)
QUARTER_END = dt.date(2024, 12, 31)


def gold_quarter_sales(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Net sales and orders per territory and month of 2024's fourth quarter,
    read from a gold fact published in folders by order month, so the query
    scans only that quarter's folders."""
    warehouse = _built(spark, landed_dir)
    jobs.publish(
        spark,
        warehouse,
        ["fct_sales"],
        partition_by={"fct_sales": ["order_month"]},
        layout_columns={"fct_sales": {"order_month": F.trunc("order_date", "month")}},
    )
    gold = warehouse.read(jobs.GOLD, "fct_sales")
    return (
        gold.where(
            F.col("order_month").between(F.lit(QUARTER_START), F.lit(QUARTER_END))
            & F.col("order_date").between(F.lit(QUARTER_START), F.lit(QUARTER_END))
        )
        .groupBy("territory_name", F.trunc("order_date", "month").alias("month_start"))
        .agg(
            F.sum("line_total").cast("decimal(38,8)").alias("net_sales"),
            F.count_distinct("order_id").alias("orders"),
        )
    )


def survey_answers(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The survey answers of all persons as typed columns, stored in the warehouse.

    Texts that can't be read are kept in a table of their own, `surveys.unreadable`.
    """
    return store_surveys(RawLayer.from_landed(spark, landed_dir).table("person"), fresh_warehouse(spark))


def store_surveys(persons: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Read each text once and store `surveys.answers` and `surveys.unreadable`; returns the answers."""
    read = persons.where("demographics is not null").select(
        "businessentityid", surveys.survey_answers(F.col("demographics")).alias("answers"), "demographics"
    )
    unreadable = F.col("answers.format") == "unreadable"
    kept = F.when(unreadable, F.col("demographics")).alias("unread_text")
    warehouse.replace(read.select("businessentityid", "answers.*", kept), "surveys", "answers")
    answers = warehouse.read("surveys", "answers")
    rest = answers.where("format = 'unreadable'").select("businessentityid", F.col("unread_text").alias("demographics"))
    warehouse.replace(rest, "surveys", "unreadable")
    return answers.drop("unread_text")
