"""Physical plans: pruning, pushdown, map-side reduction and join choices."""

import tempfile

from martwright.plans import jobs
from martwright.plans import landed_reports as L
from martwright.sources.raw import RawLayer
from martwright.sources.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_fact_scans_read_only_needed_columns(spark, sf001):
    text = _formatted(L.fct_sales(spark, sf001))
    header_scans = [
        line for line in text.splitlines() if "ReadSchema" in line and "salesorderid" in line and "orderdate" in line
    ]
    assert header_scans, text
    assert all("comment" not in line for line in header_scans)


def test_order_totals_look_up_no_dimension(spark, sf001):
    text = _formatted(L.order_level_totals(spark, sf001))
    assert "salesorderdetail" in text
    assert "salescustomer" not in text and "product.parquet" not in text and "salesterritory" not in text


def test_deduplication_limits_rows_before_the_shuffle(spark, sf001):
    text = _formatted(L.raw_current_state(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_filters_reach_the_scan(spark, sf001):
    text = _formatted(L.labelled_counts(spark, sf001))
    assert "PushedFilters: [IsNotNull(orderdate)]" in text
    assert "PushedFilters: [IsNotNull(salesorderid)]" in text


def test_no_cartesian_products(spark, sf001):
    for name in (
        "fct_sales",
        "yoy_sales_by_territory",
        "hot_key_share",
        "category_rollup",
        "stratified_order_sample",
        "product_pairs",
    ):
        plan = _plan(getattr(L, name)(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


FACT_INPUTS = ("stg_sales_orders", "stg_sales_order_detail", "dim_customer", "dim_product", "dim_territory")


def test_fact_over_stored_dimensions_runs_without_python(spark, sf001):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    raw = RawLayer.from_landed(spark, sf001)
    tables = jobs.build_marts(spark, raw, wh, jobs.dt.date(2025, 2, 1))
    plan = _formatted(tables["fct_sales"])
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    from martwright.operators.lookup import DEFAULT_BROADCAST_ROWS
    from martwright.plans.marts import fct_sales

    fact = fct_sales(
        tables["stg_sales_orders"],
        tables["stg_sales_order_detail"],
        tables["dim_customer"],
        tables["dim_product"],
        tables["dim_territory"],
        max_broadcast_rows=DEFAULT_BROADCAST_ROWS,
    )
    text = _formatted(fact)
    assert text.count("BroadcastHashJoin LeftOuter") == 3
    assert "ArrowEvalPython" not in text

    # Dimensions that are too large to broadcast label narrow rows: the join of orders and lines comes last.
    large = fct_sales(*[tables[t] for t in FACT_INPUTS], max_broadcast_rows=0)
    joins = [line for line in large._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert "Join Inner" in joins[0]
    assert large.exceptAll(fact).isEmpty() and fact.exceptAll(large).isEmpty()


def test_reports_aggregate_map_side(spark, sf001):
    text = _formatted(L.sales_by_territory_category_year(spark, sf001))
    assert "partial_sum" in text and "partial_count" in text
