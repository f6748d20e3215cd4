"""Restated monthly sales against the state at every load date, and against the fact."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martwright.plans import landed_reports as L
from martwright.plans.restatements import SALES_RESTATEMENTS_SQL
from tests.compare import assert_same


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_restatements_match_daily_states(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_same(L.sales_restatements(spark, folder), SALES_RESTATEMENTS_SQL, folder)


def test_differences_add_up_to_the_fact(spark, sf001):
    changes = L.sales_restatements(spark, sf001).groupBy("order_month").agg(F.sum("difference").alias("net"))
    fact = L.fct_sales(spark, sf001).groupBy(F.trunc("order_date", "month").alias("order_month"))
    fact = {r["order_month"]: r["net"] for r in fact.agg(F.sum("line_total").alias("net")).collect()}
    assert fact and {r["order_month"]: r["net"] for r in changes.collect() if r["net"] != Decimal(0)} == fact
