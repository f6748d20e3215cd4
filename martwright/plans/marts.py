"""Marts: the customer, product, territory and calendar dimensions and the
order-line sales fact.

The fact is one row per order line of a dated order. Its grain is set by an
inner join of lines to orders (both grow with the data, so that is a shuffle
join on `order_id`). Customers and territories are looked up before it, for each
order instead of each line, and products after it, with left joins that
broadcast a dimension only after checking its size. A report that needs no label
of a dimension leaves its lookup out.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import calendar
from martwright.functions.columns import discount_amount, line_total
from martwright.operators.dedup import newest_load
from martwright.operators.lookup import fits_broadcast, lookup_join
from martwright.operators.skew import DEFAULT_ROWS_PER_TASK, hot_keys, salted_join
from martwright.plans.staging import Staging
from martwright.sources.raw import RawLayer


def _current_row(stg: DataFrame, key: str) -> DataFrame:
    others = [c for c in stg.columns if c not in (key, "loaded_at")]
    return newest_load(stg, [key], "loaded_at", others).withColumnRenamed("loaded_at", "valid_from")


def dim_customer(stg_person_customer: DataFrame) -> DataFrame:
    """Current row per customer; `valid_from` is the load time of that row."""
    return _current_row(stg_person_customer, "customer_id")


def customer_lookup(stg_person_customer: DataFrame) -> DataFrame:
    """The customer dimension's columns the fact needs, without demographics.

    The staging model has one row per customer (the raw layer keeps one row
    per key on both sides of its join), so the dimension's tie-break never
    decides and dropping demographics first cannot change which row is kept.
    It spares the fact the JSON validation of every person's survey text.
    """
    return _current_row(stg_person_customer.drop("demographics"), "customer_id")


def dim_product(stg_production_product: DataFrame) -> DataFrame:
    """Current row per product; `valid_from` is the load time of that row."""
    return _current_row(stg_production_product, "product_id")


def dim_territory(territory: DataFrame) -> DataFrame:
    """Raw territories renamed, one row per raw row (not deduplicated)."""
    return territory.select(
        F.col("territoryid").alias("territory_id"),
        F.col("name").alias("territory_name"),
        F.col("countryregioncode").alias("country_region_code"),
        F.col("group").alias("sales_group"),
        F.col("salesytd").alias("sales_ytd"),
        F.col("saleslastyear").alias("sales_last_year"),
        F.col("costytd").alias("cost_ytd"),
        F.col("costlastyear").alias("cost_last_year"),
        F.col("rowguid"),
        F.col("modifieddate").alias("modified_at"),
        F.col("_sdc_received_at").alias("loaded_at"),
    )


#: The dimensions whose labels the fact carries.
LABELS = ("customer", "product", "territory")

FACT_COLUMNS = (
    "order_id",
    "revision_number",
    "order_date",
    "due_date",
    "ship_date",
    "order_status",
    "order_channel",
    "customer_id",
    "customer_name",
    "customer_territory_id",
    "territory_name",
    "sales_group",
    "order_detail_id",
    "product_id",
    "product_name",
    "category_name",
    "subcategory_name",
    "quantity",
    "unit_price",
    "unit_price_discount",
    "discount_amount",
    "line_total",
    "subtotal",
    "tax_amount",
    "freight",
    "total_due",
)


def fct_sales(
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame | None,
    products: DataFrame | None,
    territories: DataFrame | None,
    max_broadcast_rows: int | None = None,
    hot: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Order lines of dated orders with customer, product and order-territory labels.

    Name and group follow the order's territory; the only territory id kept is
    the customer's, renamed before the join so the keys cannot be confused.
    With `max_broadcast_rows`, each dimension is counted and broadcast when it
    is within the bound (use it when the dimensions are stored tables);
    otherwise adaptive execution picks the join from measured sizes.

    Without a dimension (None), the columns it labels are left out. Each
    dimension has one row per key, so the rows are the same.

    `hot` maps `order_id`, `product_id` and `customer_id` to their hot keys
    (see `operators.skew.hot_keys`), where there are any; lines of a hot order,
    and lookups of a hot product or customer that are not broadcast, are then
    split over several tasks by salting.
    """
    o = orders.select(
        "order_id",
        "revision_number",
        "order_date",
        "due_date",
        "ship_date",
        "order_status",
        "order_channel",
        "customer_id",
        F.col("territory_id").alias("_order_territory_id"),
        "subtotal",
        "tax_amount",
        "freight",
        "total_due",
    )
    od = lines.select(
        "order_id",
        "order_detail_id",
        "product_id",
        "quantity",
        "unit_price",
        "unit_price_discount",
    )
    hot = hot or {}
    n = max_broadcast_rows

    def lookup(rows: DataFrame, dim: DataFrame, key: str, dim_key: str, row_id: str) -> DataFrame:
        if n is not None and fits_broadcast(dim, n):
            return rows.join(F.broadcast(dim), F.col(key) == F.col(dim_key), "left")
        if key in hot:
            return salted_join(rows, dim, key, hot[key], [row_id], "left", dim_key)
        return lookup_join(rows, dim, F.col(key) == F.col(dim_key))

    if customers is not None:
        c = customers.select(
            F.col("customer_id").alias("_c_customer_id"),
            F.col("full_name").alias("customer_name"),
            F.col("territory_id").alias("customer_territory_id"),
        )
        if n is not None and fits_broadcast(c, n):
            o = o.join(F.broadcast(c), F.col("customer_id") == F.col("_c_customer_id"), "left")
        else:
            # Only ids are shuffled by customer; the labels come back to orders that stay where
            # their lines will meet them.
            ids = lookup(o.select("order_id", "customer_id"), c, "customer_id", "_c_customer_id", "order_id")
            o = o.join(ids.select("order_id", "customer_name", "customer_territory_id"), "order_id", "left")
    if territories is not None:
        t = territories.select(F.col("territory_id").alias("_t_territory_id"), "territory_name", "sales_group")
        o = lookup_join(o, t, F.col("_order_territory_id") == F.col("_t_territory_id"), max_rows=n)
    labelled = False
    if products is not None:
        p = products.select(
            F.col("product_id").alias("_p_product_id"), "product_name", "category_name", "subcategory_name"
        )
        # Products too many to broadcast shuffle the lines, which are narrower before they meet their orders.
        labelled = n is not None and not fits_broadcast(p, n)
        if labelled:
            od = lookup(od, p, "product_id", "_p_product_id", "order_detail_id").drop("_p_product_id")
    if "order_id" in hot:
        fact = salted_join(od, o, "order_id", hot["order_id"], ["order_detail_id"], "inner")
    else:
        fact = o.join(od, "order_id", "inner")
    # The wide amounts follow from the price, so lines are shuffled without them.
    fact = fact.withColumns(
        {
            "discount_amount": discount_amount("unit_price", "unit_price_discount"),
            "line_total": line_total("unit_price", "unit_price_discount", "quantity"),
        }
    )
    if products is not None and not labelled:
        fact = lookup(fact, p, "product_id", "_p_product_id", "order_detail_id")
    return fact.select(*[column for column in FACT_COLUMNS if column in fact.columns])


def fact_hot_keys(
    header_landed: DataFrame,
    detail_landed: DataFrame,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> dict[str, DataFrame]:
    """Hot orders, products and customers of the fact, estimated from the
    landed tables (one sketch pass over each key column; counts of delivered
    rows bound the counts of current rows from above)."""
    keys = {
        "order_id": (detail_landed, "salesorderid"),
        "product_id": (detail_landed, "productid"),
        "customer_id": (header_landed, "customerid"),
    }
    found = {}
    for key, (df, c) in keys.items():
        hot = hot_keys(df.select(F.col(c).alias(key)), key, rows_per_task)
        # A salted join shuffles both sides again, so it is worth it only where a key is hot.
        rows = hot.collect() if hot is not None else []
        if rows:
            found[key] = df.sparkSession.createDataFrame(rows, hot.schema)
    return found


def run_date(header_landed: DataFrame) -> dt.date:
    """The data's run date: the date part of the newest order modification."""
    value = header_landed.agg(F.max("modifieddate").alias("m")).first()["m"]
    return value.date()


class Marts:
    """Dimensions and fact over one raw layer, built lazily.

    With a landed folder behind the raw layer, the fact splits hot orders,
    products and customers (more than `rows_per_task` delivered rows) over
    several tasks.
    """

    def __init__(self, raw: RawLayer, rows_per_task: int = DEFAULT_ROWS_PER_TASK):
        self.raw = raw
        self.staging = Staging(raw)
        self.rows_per_task = rows_per_task

    def hot_keys(self) -> dict[str, DataFrame] | None:
        if self.raw.landed_dir is None:
            return None
        return fact_hot_keys(
            self.raw.landed("salesorderheader"), self.raw.landed("salesorderdetail"), self.rows_per_task
        )

    def dim_customer(self) -> DataFrame:
        return dim_customer(self.staging.person_customer())

    def dim_product(self) -> DataFrame:
        return dim_product(self.staging.product())

    def dim_territory(self) -> DataFrame:
        return dim_territory(self.raw.table("salesterritory"))

    def dim_date(self, spark: SparkSession, as_of: dt.date) -> DataFrame:
        return calendar.dim_date(spark, as_of)

    def fct_sales(self, labels: Collection[str] = LABELS) -> DataFrame:
        """The fact, with the columns of the dimensions that `labels` names."""
        return fct_sales(
            self.staging.orders(),
            self.staging.order_detail(),
            customer_lookup(self.staging.person_customer()) if "customer" in labels else None,
            self.dim_product() if "product" in labels else None,
            self.dim_territory() if "territory" in labels else None,
            hot=self.hot_keys(),
        )
