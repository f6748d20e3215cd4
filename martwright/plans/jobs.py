"""The daily jobs: load, transform, publish, and the refresh that chains them.

Each job replaces whole tables, so running it again on the same input gives
the same tables. The refresh records every finished step under the warehouse
so that a rerun after a stop resumes at the step that did not finish, and it
publishes only when every standing check passes.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import calendar
from martwright.operators.lookup import DEFAULT_BROADCAST_ROWS
from martwright.operators.quality import compare_tables
from martwright.plans.checks import STANDING_CHECKS, standing_checks
from martwright.plans.marts import dim_customer, dim_product, dim_territory, fact_hot_keys, fct_sales
from martwright.plans.staging import Staging, invalid_demographics
from martwright.schemas import RAW_LOCATIONS
from martwright.session import path_exists
from martwright.sources.ingest import load_raw_layer
from martwright.sources.raw import RawLayer
from martwright.sources.warehouse import Warehouse

MARTS = "marts"
GOLD = "gold"
AUDIT = "audit"
PUBLISHED_TABLES = ("dim_customer", "dim_product", "dim_territory", "fct_sales")


def _checked_raw_tables(raw: RawLayer) -> dict[str, DataFrame]:
    checked = {check.table_name for check in STANDING_CHECKS}
    return {name: raw.table(landed) for landed, (_, name) in RAW_LOCATIONS.items() if name in checked}


def build_marts(
    spark: SparkSession, raw: RawLayer, warehouse: Warehouse, as_of: dt.date
) -> dict[str, DataFrame]:
    """Build and store the marts; returns every checked table by name.

    Staging models are exposed as temporary views and never stored. The
    dimensions are written first and read back, so the fact's lookups see
    stored tables whose size is known and each mart is replaced in full.
    """
    staging = Staging(raw)
    stg = {
        "stg_sales_orders": staging.orders(),
        "stg_sales_order_detail": staging.order_detail(),
        "stg_person_customer": staging.person_customer(),
        "stg_production_product": staging.product(),
    }
    for name, df in stg.items():
        df.createOrReplaceTempView(name)
    dims = {
        "dim_customer": dim_customer(stg["stg_person_customer"]),
        "dim_product": dim_product(stg["stg_production_product"]),
        "dim_territory": dim_territory(raw.table("salesterritory")),
        "dim_date": calendar.dim_date(spark, as_of),
    }
    for name, df in dims.items():
        warehouse.replace(df, MARTS, name)
    stored = {name: warehouse.read(MARTS, name) for name in dims}
    fact = fct_sales(
        stg["stg_sales_orders"],
        stg["stg_sales_order_detail"],
        stored["dim_customer"],
        stored["dim_product"],
        stored["dim_territory"],
        max_broadcast_rows=DEFAULT_BROADCAST_ROWS,
        hot=_hot_keys(raw),
    )
    warehouse.replace(fact, MARTS, "fct_sales")
    stored["fct_sales"] = warehouse.read(MARTS, "fct_sales")
    quarantine = invalid_demographics(raw.table("person"))
    warehouse.replace(quarantine, AUDIT, "invalid_demographics")
    return {**_checked_raw_tables(raw), **stg, **stored}


def _hot_keys(raw: RawLayer) -> dict[str, DataFrame]:
    """Hot fact keys, from the landed tables when the raw layer has them."""
    if raw.landed_dir is not None:
        return fact_hot_keys(raw.landed("salesorderheader"), raw.landed("salesorderdetail"))
    return fact_hot_keys(raw.table("salesorderheader"), raw.table("salesorderdetail"))


def transform_build_marts(
    spark: SparkSession, raw: RawLayer, warehouse: Warehouse, as_of: dt.date
) -> DataFrame:
    """Build the marts, then run the forty standing checks over them."""
    tables = build_marts(spark, raw, warehouse, as_of)
    return standing_checks(tables)


@dataclass(frozen=True)
class Published:
    table_name: str
    column_count: int
    row_count: int


def publish(
    spark: SparkSession,
    warehouse: Warehouse,
    tables: Sequence[str] = PUBLISHED_TABLES,
    v2_catalog: str | None = None,
    partition_by: dict[str, Sequence[str]] | None = None,
    layout_columns: dict[str, dict[str, Column]] | None = None,
) -> list[Published]:
    """Copy each mart to the gold namespace, replacing its data and schema.

    Tables are replaced one at a time (no transaction spans tables). With a
    V2 catalog (for example an Iceberg catalog) the copy is an atomic
    create-or-replace; otherwise the gold folder is overwritten with Snappy
    Parquet. Row counts are observed during the write. `partition_by` maps a
    table to columns to lay its files out by (for example the fact by
    `order_date`), so queries filtering on them read only matching folders;
    `layout_columns` adds derived columns for that purpose (for example
    `order_month`), which readers filter on next to the original column.
    """
    partition_by = partition_by or {}
    layout_columns = layout_columns or {}
    out = []
    if v2_catalog is None:
        warehouse.ensure_namespace(GOLD, {"layer": "gold", "data_owner": "analytics"})
    for name in tables:
        mart = warehouse.read(MARTS, name)
        width = len(mart.columns)
        if layout_columns.get(name):
            mart = mart.withColumns(layout_columns[name])
        if v2_catalog is not None:
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {v2_catalog}.{GOLD}")
            (
                mart.writeTo(f"{v2_catalog}.{GOLD}.{name}")
                .tableProperty("write.format.default", "parquet")
                .tableProperty("write.parquet.compression-codec", "snappy")
                .createOrReplace()
            )
            rows = spark.table(f"{v2_catalog}.{GOLD}.{name}").count()
        else:
            parts = list(partition_by.get(name, ()))
            if parts:
                # Range-partitioned on the partition columns plus a row hash: each
                # folder gets a few files, and a large value spans several tasks.
                row_hash = F.xxhash64(*[F.col(c) for c in mart.columns])
                mart = mart.repartitionByRange(*[F.col(c) for c in parts], row_hash)
            rows = warehouse.replace(mart, GOLD, name, partition_by=parts)
        out.append(Published(name, width, rows))
    return out


def verify_publish(warehouse: Warehouse, table: str) -> DataFrame:
    """Schema, counts and multiset differences of a gold table against its mart.

    Partition columns come back last when a partitioned table is read, and a
    published layout column is not part of the mart, so the gold columns are
    taken by the mart's names in the mart's order when gold has them all.
    """
    mart, gold = warehouse.read(MARTS, table), warehouse.read(GOLD, table)
    if set(mart.columns) <= set(gold.columns):
        gold = gold.select(*mart.columns)
    return compare_tables(table, mart, gold)


def publish_and_verify(
    spark: SparkSession, warehouse: Warehouse, tables: Sequence[str] = PUBLISHED_TABLES
) -> DataFrame:
    """Publish, then one row per table: gold row count and whether gold equals the mart."""
    published = publish(spark, warehouse, tables)
    checks = [verify_publish(warehouse, p.table_name) for p in published]
    verified = checks[0]
    for c in checks[1:]:
        verified = verified.unionByName(c)
    counts = spark.createDataFrame(
        [(p.table_name, p.row_count) for p in published], "table_name string, row_count bigint"
    )
    return counts.join(verified.select("table_name", F.col("ok").alias("matches")), "table_name")


def publish_to_catalog(
    spark: SparkSession, warehouse: Warehouse, catalog: str = "spark_catalog", tables: Sequence[str] = PUBLISHED_TABLES
) -> DataFrame:
    """Create or replace the gold tables of a catalog and compare them, read back through it, with the marts.

    The session's own catalog gets Snappy Parquet tables in folders of their own under
    the warehouse; the data of a replaced table stays where it is. Other catalogs
    replace a table in one step.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {catalog}.{GOLD}")
    reports = []
    for name in tables:
        mart, target = warehouse.read(MARTS, name), f"{catalog}.{GOLD}.{name}"
        if catalog == "spark_catalog":
            folder = f"{warehouse.root}/catalog/{name}-{uuid.uuid4().hex[:12]}"
            writer = mart.write.format("parquet").option("compression", "snappy").option("path", folder)
            writer.mode("overwrite").saveAsTable(f"{GOLD}.{name}")
        else:
            writer = mart.writeTo(target).tableProperty("write.format.default", "parquet")
            writer.tableProperty("write.parquet.compression-codec", "snappy").createOrReplace()
        reports.append(compare_tables(name, mart, spark.table(target)).withColumnRenamed("gold_rows", "catalog_rows"))
    return reduce(DataFrame.union, reports)


def restore_gold(warehouse: Warehouse, versions: dict[str, int]) -> None:
    """Put gold tables back to earlier versions (by table name), using the files kept from then."""
    for name, version in versions.items():
        warehouse.restore(GOLD, name, version)


def table_stats(spark: SparkSession, published: Sequence[Published]) -> DataFrame:
    """Column count and observed row count of each published table."""
    return spark.createDataFrame(
        [(p.table_name, p.column_count, p.row_count) for p in published],
        "table_name string, column_count int, row_count bigint",
    )


# Daily refresh --------------------------------------------------------------

STEPS = ("load", "transform", "publish")


class RunLog:
    """Finished steps of one refresh run, kept as marker files under the warehouse."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse, run_id: str):
        self.spark = spark
        self.folder = f"{warehouse.root}/_runs/{run_id}"

    def done(self, step: str) -> bool:
        return path_exists(self.spark, f"{self.folder}/{step}/_SUCCESS")

    def mark(self, step: str, detail: dict) -> None:
        (
            self.spark.createDataFrame([(json.dumps(detail),)], "detail string")
            .coalesce(1)
            .write.mode("overwrite")
            .json(f"{self.folder}/{step}")
        )


FAILED_COLUMNS = ("table_name", "column_name", "check_name", "failures")


def daily_refresh(
    spark: SparkSession,
    landed_dir: str,
    warehouse: Warehouse,
    as_of: dt.date,
    run_id: str | None = None,
    steps: Sequence[str] = STEPS,
) -> DataFrame:
    """Load, transform and publish; publish only when all forty checks pass.

    Returns the failed checks (empty when the run published). A failed check
    leaves the gold tables exactly as they were. Steps already recorded for
    `run_id` are skipped, so rerunning after a stop completes the run without
    repeating or losing rows (every step replaces whole tables anyway).
    """
    run_id = run_id or as_of.isoformat()
    log = RunLog(spark, warehouse, run_id)
    report_name = f"checks_{run_id.replace('-', '_')}"
    # After failed checks the day is open: its source may have been corrected since.
    reopened = (
        not log.done("publish")
        and warehouse.exists(AUDIT, report_name)
        and warehouse.read(AUDIT, report_name).where(F.col("status") == "fail").limit(1).count() > 0
    )
    if "load" in steps and (reopened or not log.done("load")):
        loaded = load_raw_layer(spark, landed_dir, warehouse)
        log.mark("load", {"tables": [r.asDict() for r in loaded.collect()]})
    raw = stored_raw(warehouse)
    if "transform" in steps and (reopened or not log.done("transform")):
        report = transform_build_marts(spark, raw, warehouse, as_of)
        warehouse.replace(report, AUDIT, report_name)
        log.mark("transform", {})
    if not warehouse.exists(AUDIT, report_name):
        return spark.createDataFrame(
            [], "table_name string, column_name string, check_name string, failures bigint"
        )
    report = warehouse.read(AUDIT, report_name)
    failed = report.where(F.col("status") == "fail").select(*FAILED_COLUMNS)
    if "publish" in steps and not log.done("publish") and failed.limit(1).count() == 0:
        verified = publish_and_verify(spark, warehouse)
        log.mark("publish", {"tables": [r.asDict() for r in verified.collect()]})
    return failed


class _StoredRaw(RawLayer):
    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, catalog=True)
        self.warehouse = warehouse

    def table(self, table: str) -> DataFrame:
        namespace, name = RAW_LOCATIONS[table]
        return self.warehouse.read(namespace, name)


def stored_raw(warehouse: Warehouse) -> RawLayer:
    """The raw layer as the load stored it in the warehouse."""
    return _StoredRaw(warehouse)
