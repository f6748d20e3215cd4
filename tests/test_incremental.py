"""The incrementally refreshed fact, its change feed and summary against full builds."""

import datetime as dt
from functools import reduce

import pytest
from martwright.plans import landed_reports as L
from martwright.plans.job_reports import fact_change_feed, refresh_sales_summary
from martwright.plans.marts import Marts
from martwright.sources.raw import BothDays


def _same(left, right):
    right = right.select(*left.columns)
    return left.exceptAll(right).count() == 0 == right.exceptAll(left).count()


@pytest.fixture(scope="module")
def days(spark, odd):
    """The fact of the first day, and of both days, built from all rows at once."""
    old, new = L.fct_sales(spark, odd), Marts(BothDays(spark, odd)).fct_sales()
    return old.checkpoint(), new.checkpoint()


def test_feed_reports_every_difference(spark, odd, days):
    old, new = ({r["order_detail_id"]: r for r in fact.collect()} for fact in days)
    want = {}
    for line in old.keys() | new.keys():
        before, after = old.get(line), new.get(line)
        if before != after:
            change = "insert" if before is None else "delete" if after is None else "update"
            values = [r and r[c] for c in ("order_id", "line_total", "customer_name", "product_name") for r in (before, after)]
            want[line] = (change, *values)
    got = fact_change_feed(spark, odd)
    assert got.columns == ["order_detail_id", "change"] + [
        f"{side}_{c}" for c in ("order_id", "line_total", "customer_name", "product_name") for side in ("old", "new")
    ]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(want) > 0 and {r[0]: r[1:] for r in rows} == want
