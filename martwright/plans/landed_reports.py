"""Every model and report as a function of (spark, folder of landed tables).

These are the entry points a scheduler or notebook calls: each reads the
landed tables it needs, derives the raw layer, staging models and marts on the
fly, and returns the report as a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import calendar
from martwright.functions.columns import surrogate_key
from martwright.operators.allocation import allocate
from martwright.operators.profile import profile
from martwright.plans import analytics, recommendations, restatements
from martwright.plans.marts import Marts, run_date
from martwright.plans.staging import Staging, invalid_demographics
from martwright.schemas import LANDED_TABLES
from martwright.sources.ingest import union_all
from martwright.sources.landed import read_landed
from martwright.sources.raw import RawLayer


def _marts(spark: SparkSession, landed_dir: str) -> Marts:
    return Marts(RawLayer.from_landed(spark, landed_dir))


def _staging(spark: SparkSession, landed_dir: str) -> Staging:
    return Staging(RawLayer.from_landed(spark, landed_dir))


# Staging models and marts -------------------------------------------------


def stg_sales_orders(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Dated order headers of the raw layer, renamed and typed."""
    return _staging(spark, landed_dir).orders()


def stg_sales_order_detail(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Order lines of the raw layer with exact per-unit discount and line total."""
    return _staging(spark, landed_dir).order_detail()


def stg_person_customer(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Customers with their person names and validated demographics text."""
    return _staging(spark, landed_dir).person_customer()


def stg_production_product(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Products with their subcategory and category flattened in."""
    return _staging(spark, landed_dir).product()


def dim_customer(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Current row per customer, stamped with its load time."""
    return _marts(spark, landed_dir).dim_customer()


def dim_product(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Current row per product, stamped with its load time."""
    return _marts(spark, landed_dir).dim_product()


def dim_territory(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Territories of the raw layer, renamed."""
    return _marts(spark, landed_dir).dim_territory()


def dim_date(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Calendar up to five years after the data's run date."""
    raw = RawLayer.from_landed(spark, landed_dir)
    return calendar.dim_date(spark, run_date(raw.landed("salesorderheader")))


def fct_sales(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Order lines of dated orders with customer, product and order-territory labels."""
    return _marts(spark, landed_dir).fct_sales()


def _sales(spark: SparkSession, landed_dir: str, *labels: str) -> DataFrame:
    """The fact with only the labels that a report uses."""
    return _marts(spark, landed_dir).fct_sales(labels)


def date_spine(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Days from 2011-01-01 through the latest order date."""
    header = RawLayer.from_landed(spark, landed_dir).landed("salesorderheader")
    last = header.agg(F.max(F.to_date("orderdate")).alias("d")).first()["d"]
    end = None if last is None else last + dt.timedelta(days=1)
    return calendar.date_spine(spark, calendar.CALENDAR_START, end)


def surrogate_keys(spark: SparkSession, landed_dir: str) -> DataFrame:
    """MD5 surrogate key of each staged line from its order and line ids."""
    lines = _staging(spark, landed_dir).order_detail()
    return lines.select(
        "order_detail_id", surrogate_key(["order_id", "order_detail_id"]).alias("sales_key")
    )


def validate_demographics(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Persons whose demographics text is not one valid JSON value."""
    return invalid_demographics(RawLayer.from_landed(spark, landed_dir).table("person"))


# Reports over the fact ----------------------------------------------------


def sales_by_territory_category_year(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Net sales and line count per order territory, category and order year."""
    return analytics.sales_by_territory_category_year(_sales(spark, landed_dir, "territory", "product"))


def order_level_totals(spark: SparkSession, landed_dir: str) -> DataFrame:
    """One row per fact order: header amounts once, line count and line sum."""
    return analytics.order_level_totals(_sales(spark, landed_dir))


def monthly_sales_by_channel(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Net sales, orders and average order value per month and channel."""
    return analytics.monthly_sales_by_channel(_sales(spark, landed_dir))


def top_products_by_revenue(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The ten products with the highest net sales in each order year."""
    return analytics.top_products_by_revenue(_sales(spark, landed_dir, "product"))


def category_rollup(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Net sales and quantity rolled up over category, subcategory and product."""
    return analytics.category_rollup(_sales(spark, landed_dir, "product"))


def running_sales_by_territory(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Daily net sales per territory with a running total within the year."""
    return analytics.running_sales_by_territory(_sales(spark, landed_dir, "territory"))


def yoy_sales_by_territory(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Monthly net sales per territory against the same month a year earlier."""
    return analytics.yoy_sales_by_territory(
        _sales(spark, landed_dir, "territory"), dim_date(spark, landed_dir)
    )


def weekday_sales(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Net sales and orders per ISO weekday and channel."""
    return analytics.weekday_sales(_sales(spark, landed_dir), dim_date(spark, landed_dir))


def customer_order_summary(spark: SparkSession, landed_dir: str) -> DataFrame:
    """First and last order date, orders, net sales and recency per customer."""
    return analytics.customer_order_summary(_sales(spark, landed_dir, "customer"))


def rfm_segments(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer."""
    return analytics.rfm_segments(customer_order_summary(spark, landed_dir))


def hot_key_share(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Share of fact rows held by the largest product and the largest customer."""
    return analytics.hot_key_share(_sales(spark, landed_dir))


def gold_sales_for_territory(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Monthly sales of the 'Southbrook' territory in 2023-2024, as parameterised SQL."""
    from martwright.sources.warehouse import query_gold

    return query_gold(
        spark,
        analytics.TERRITORY_MONTHLY_SALES_SQL,
        {"territory": "Southbrook", "start": dt.date(2023, 1, 1), "end": dt.date(2024, 12, 31)},
        fct_sales=fct_sales(spark, landed_dir),
    )


def territory_mismatch(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Lines sold outside the home territory of their customer, per pair of territories."""
    m = _marts(spark, landed_dir)
    return analytics.territory_mismatch(m.staging.orders(), m.fct_sales(["customer"]))


# Reports over the staging models ------------------------------------------


def header_line_reconciliation(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Orders whose header subtotal and line totals differ by more than a cent."""
    s = _staging(spark, landed_dir)
    return analytics.header_line_reconciliation(s.orders(), s.order_detail())


def discount_by_offer(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Lines, discount, net sales and unlisted uses per special offer."""
    raw = RawLayer.from_landed(spark, landed_dir)
    offers = raw.table("specialofferproduct").where(F.col("_sdc_deleted_at").isNull())
    return analytics.discount_by_offer(Staging(raw).order_detail(), offers)


def late_shipments(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Shipped and late orders per territory and order year."""
    return analytics.late_shipments(_staging(spark, landed_dir).orders())


def cohort_retention(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Customers active per month since their first-order month, by cohort."""
    return analytics.cohort_retention(_staging(spark, landed_dir).orders())


def salesperson_performance(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Reseller orders and subtotal per salesperson and year, ranked in the year."""
    return analytics.salesperson_performance(_staging(spark, landed_dir).orders())


# Landed tables and the raw layer ------------------------------------------


def raw_current_state(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Current state of the order headers: latest delivery per order, markers kept."""
    return RawLayer.from_landed(spark, landed_dir).table("salesorderheader")


def raw_hard_delete(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Current order lines with source deletions applied."""
    from martwright.sources.raw import hard_deleted_state

    lines = RawLayer.from_landed(spark, landed_dir).landed("salesorderdetail")
    return hard_deleted_state(lines, "salesorderdetail").select(
        "salesorderdetailid",
        "salesorderid",
        "orderqty",
        "productid",
        "unitprice",
        "unitpricediscount",
        "_sdc_sequence",
    )


def customer_latest_version(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Newest loaded version per customer (a NULL load time counts as newest)."""
    from martwright.operators.dedup import latest_per_key

    landed = RawLayer.from_landed(spark, landed_dir).landed("salescustomer")
    newest = latest_per_key(
        landed,
        ["customerid"],
        [F.col("_sdc_received_at").desc_nulls_first(), F.col("_sdc_sequence").desc()],
    )
    return newest.select(
        "customerid",
        "personid",
        "storeid",
        "territoryid",
        "accountnumber",
        F.col("_sdc_received_at").alias("valid_from"),
    )


def customer_territory_moves(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Customers whose delivered versions changed home territory."""
    from martwright.operators.history import attribute_moves

    landed = RawLayer.from_landed(spark, landed_dir).landed("salescustomer")
    return attribute_moves(landed, "customerid", "territoryid").select(
        "customerid",
        "moves",
        F.col("first_value").alias("first_territory"),
        F.col("last_value").alias("last_territory"),
    )


def product_price_history(spark: SparkSession, landed_dir: str) -> DataFrame:
    """One validity interval per delivered list-price version of each product."""
    from martwright.operators.history import value_intervals

    landed = RawLayer.from_landed(spark, landed_dir).landed("product")
    return value_intervals(landed, "productid", "listprice").select(
        "productid",
        F.col("listprice").alias("list_price"),
        "valid_from",
        "valid_to",
        "is_current",
    )


CUSTOMER_HISTORY_COLUMNS = ("personid", "storeid", "territoryid", "accountnumber")


def customer_history(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Type-2 history of customers: one validity interval (in delivery
    sequence) per run of unchanged person, store, territory and account number."""
    from martwright.operators.history import value_intervals

    landed = RawLayer.from_landed(spark, landed_dir).landed("salescustomer")
    return value_intervals(landed, "customerid", list(CUSTOMER_HISTORY_COLUMNS))


ANOMALY_TABLES = (
    "salesorderheader",
    "salesorderdetail",
    "salescustomer",
    "person",
    "product",
    "specialofferproduct",
)


def delivery_anomalies(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Repeats, late stale versions, deleted keys and unstamped rows per landed table."""
    from functools import reduce

    from martwright.operators.history import delivery_anomalies as anomalies
    from martwright.schemas import PRIMARY_KEYS

    raw = RawLayer.from_landed(spark, landed_dir)
    parts = [anomalies(t, raw.landed(t), PRIMARY_KEYS[t]) for t in ANOMALY_TABLES]
    return reduce(DataFrame.unionByName, parts)


def labelled_counts(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Dated orders, lines naming an order, and customers, as landed (repeats counted)."""
    from martwright.sources.ingest import labelled_count, union_all

    raw = RawLayer.from_landed(spark, landed_dir)
    return union_all(
        [
            labelled_count(raw.landed("salesorderheader"), "orders", F.col("orderdate").isNotNull()),
            labelled_count(
                raw.landed("salesorderdetail"), "order_lines", F.col("salesorderid").isNotNull()
            ),
            labelled_count(raw.landed("salescustomer"), "customers"),
        ]
    )


def flatten_person_contact(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Person rows as landed with the contact record flattened to four levels."""
    from martwright.sources.ingest import flatten

    person = RawLayer.from_landed(spark, landed_dir).landed("person")
    flat = flatten(person.select("businessentityid", "_sdc_sequence", "contact"))
    return flat


def unique_check(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Order ids delivered in more than one row of the landed header table."""
    from martwright.operators.quality import unique

    return unique(RawLayer.from_landed(spark, landed_dir).landed("salesorderheader"), "salesorderid")


def not_null_check(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Raw order headers without an order date."""
    from martwright.operators.quality import not_null

    header = RawLayer.from_landed(spark, landed_dir).table("salesorderheader")
    return not_null(header, "orderdate").select("salesorderid", "customerid")


FRESHNESS_TABLES = ("salesorderheader", "salesorderdetail", "salescustomer", "person", "product")


def freshness_check(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Age of each raw table's newest load on 2025-02-01, warn after 12 h, error after 24 h."""
    from martwright.operators.quality import freshness

    raw = RawLayer.from_landed(spark, landed_dir)
    return freshness(
        {t: raw.table(t) for t in FRESHNESS_TABLES},
        dt.datetime(2025, 2, 1),
        dt.timedelta(hours=12),
        dt.timedelta(hours=24),
    )


# Approximate, sampled and graph reports -----------------------------------


def approx_distinct_customers_by_month(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Estimated distinct buying customers per order month (HyperLogLog++)."""
    from martwright.operators.approx import approx_distinct

    orders = _staging(spark, landed_dir).orders()
    return approx_distinct(
        orders, [F.trunc("order_date", "month").alias("month_start")], "customer_id"
    ).withColumnRenamed("estimate", "customers")


def approx_order_value_quantiles(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order subtotal per channel."""
    from martwright.operators.approx import approx_quantiles

    orders = _staging(spark, landed_dir).orders()
    return approx_quantiles(
        orders, ["order_channel"], "subtotal", [0.5, 0.9, 0.99], ["p50", "p90", "p99"]
    )


def approx_top_products(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Products on at least one percent of order lines, with estimated line counts."""
    from martwright.operators.approx import heavy_hitters

    lines = _staging(spark, landed_dir).order_detail()
    return heavy_hitters(lines, "product_id", 0.01).withColumnRenamed("est_count", "est_lines")


ORDER_SAMPLE_SEED = 7
ORDER_SAMPLE_FRACTION = 0.01


def stratified_order_sample(spark: SparkSession, landed_dir: str) -> DataFrame:
    """About one percent of orders in every territory, each drawn independently."""
    from martwright.operators.sampling import stratified_sample

    orders = _staging(spark, landed_dir).orders().select("order_id", "territory_id", "subtotal")
    return stratified_sample(
        orders, "territory_id", "order_id", ORDER_SAMPLE_FRACTION, ORDER_SAMPLE_SEED
    )


PAIR_MIN_ORDERS = 20


def product_pairs(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Products bought together in at least 20 orders, with support and confidence."""
    from martwright.operators.basket import product_pairs as pairs

    return pairs(_sales(spark, landed_dir), "order_id", "product_id", PAIR_MIN_ORDERS)


def customer_address_clusters(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Households: customers connected through shared bill-to or ship-to addresses.

    cluster_id is the smallest customer id of the connected component and
    cluster_size its number of customers. Each customer is linked to the
    smallest one at the same address, which connects all of an address.
    """
    from martwright.operators.graph import connected_components

    header = RawLayer.from_landed(spark, landed_dir).table("salesorderheader")
    at = header.select(
        "customerid", F.explode(F.array("billtoaddressid", "shiptoaddressid")).alias("address")
    ).where(F.col("address").isNotNull() & F.col("customerid").isNotNull()).distinct()
    first = at.groupBy("address").agg(F.min("customerid").alias("dst"))
    edges = at.join(first, "address").select(F.col("customerid").alias("src"), "dst").where("src != dst").distinct()
    linked = connected_components(edges).select(F.col("node").alias("customerid"), F.col("component").alias("cluster_id"))
    loose = header.select("customerid").distinct().join(linked, "customerid", "left_anti")
    customers = linked.unionByName(loose.withColumn("cluster_id", F.col("customerid")))
    sizes = customers.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return customers.join(sizes, "cluster_id").select("customerid", "cluster_id", "cluster_size")


# Customer and territory models ----------------------------------------------


def customer_value_segments(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Customers grouped by total spend and order frequency tiers."""
    from martwright.plans.customer_models import customer_value, value_segments

    raw = RawLayer.from_landed(spark, landed_dir)
    return value_segments(customer_value(Staging(raw).orders(), raw.table("salescustomer")))


def reseller_churn_score(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Churn score of every reseller account as of the data's run date."""
    from martwright.plans.customer_models import reseller_churn

    raw = RawLayer.from_landed(spark, landed_dir)
    as_of = run_date(raw.landed("salesorderheader"))
    return reseller_churn(Staging(raw).orders(), raw.table("salescustomer"), as_of)


def monthly_sales_forecast(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Six months of forecast net sales per order territory."""
    from martwright.plans.customer_models import monthly_territory_sales, sales_forecast

    m = _marts(spark, landed_dir)
    monthly = monthly_territory_sales(m.staging.orders(), m.staging.order_detail())
    return sales_forecast(monthly, m.dim_territory())


def allocate_header_amounts(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Each order line's exact part of its order's tax and freight."""
    fact = Marts(RawLayer.from_landed(spark, landed_dir)).fct_sales(labels=())
    lines = fact.select("order_detail_id", "order_id", "line_total", "tax_amount", "freight")
    shares = {"tax_amount": "tax_share", "freight": "freight_share"}
    return allocate(lines, "order_id", "order_detail_id", "line_total", shares).drop(*shares)


def profile_landed_tables(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Rows, missing and distinct values and range of every column of the landed tables."""
    return union_all([profile(read_landed(spark, landed_dir, table), table) for table in LANDED_TABLES])


def product_recommendations(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The ten products each customer is most likely to buy of those it hasn't bought yet."""
    raw = RawLayer.from_landed(spark, landed_dir)
    s = Staging(raw)
    bought = recommendations.purchases(s.orders(), s.order_detail(), raw.table("salescustomer"), raw.table("product"))
    return recommendations.recommend(bought)


def sales_restatements(spark: SparkSession, landed_dir: str) -> DataFrame:
    """How each daily load changed the net sales already reported for a month."""
    headers, lines = (read_landed(spark, landed_dir, t) for t in ("salesorderheader", "salesorderdetail"))
    return restatements.sales_restatements(headers, lines)
