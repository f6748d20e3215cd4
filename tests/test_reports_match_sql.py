"""Each model and report equals its independent SQL statement, run by DuckDB
over the same Parquet files, on the smallest scale and on the odd tables."""

import pytest

from martwright.plans import expected_sql as X
from martwright.plans import landed_reports as L
from martwright.streaming import reports as S
from tests.compare import assert_same

REPORTS = [
    "stg_sales_orders",
    "stg_sales_order_detail",
    "stg_person_customer",
    "stg_production_product",
    "dim_customer",
    "dim_product",
    "dim_territory",
    "fct_sales",
    "date_spine",
    "surrogate_keys",
    "validate_demographics",
    "sales_by_territory_category_year",
    "order_level_totals",
    "monthly_sales_by_channel",
    "top_products_by_revenue",
    "category_rollup",
    "running_sales_by_territory",
    "weekday_sales",
    "customer_order_summary",
    "rfm_segments",
    "hot_key_share",
    "gold_sales_for_territory",
    "territory_mismatch",
    "header_line_reconciliation",
    "discount_by_offer",
    "late_shipments",
    "cohort_retention",
    "salesperson_performance",
    "raw_current_state",
    "raw_hard_delete",
    "customer_latest_version",
    "customer_territory_moves",
    "product_price_history",
    "delivery_anomalies",
    "labelled_counts",
    "unique_check",
    "not_null_check",
    "freshness_check",
    "dim_date",
    "yoy_sales_by_territory",
    "product_pairs",
    "customer_history",
]

STREAMS = ["stream_order_changes", "stream_line_dedup", "stream_daily_sales"]


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_matches_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    assert_same(getattr(L, name)(spark, folder), getattr(X, f"{name.upper()}_SQL"), folder)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql(spark, odd, name):
    assert_same(getattr(S, name)(spark, odd), getattr(X, f"{name.upper()}_SQL"), odd)


def test_fact_counts_and_labels(spark, sf01):
    from pyspark.sql import functions as F

    fact = L.fct_sales(spark, sf01)
    stats = fact.agg(
        F.count("*").alias("rows"),
        F.count_distinct("order_detail_id").alias("lines"),
        F.count_if(F.col("customer_name") == " ").alias("blank_names"),
    ).first()
    assert stats["rows"] == stats["lines"]
    # Customers without a person row are named with a single space.
    assert stats["blank_names"] > 0


JOBS = [
    "run_checks",
    "relationships_check",
    "ingest_raw_layer",
    "load_audit",
    "table_stats",
    "publish_gold",
    "verify_publish",
    "export_sales_csv",
    "gold_quarter_sales",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_report_matches_sql(spark, sf001, name):
    from martwright.plans import job_reports as J

    assert_same(getattr(J, name)(spark, sf001), getattr(X, f"{name.upper()}_SQL"), sf001)
