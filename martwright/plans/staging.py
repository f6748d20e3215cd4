"""Staging models: renamed, typed and cleaned views over the raw layer.

Staging models are never stored; they are lazy DataFrames (or temporary
views) that the marts build on, so Catalyst inlines them, prunes their columns
and pushes their filters into the raw-table scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.columns import (
    as_date,
    is_json_text,
    discount_amount,
    full_name,
    json_or_null,
    line_total,
    order_channel,
)
from martwright.operators.lookup import lookup_join
from martwright.schemas import RECEIVED_AT
from martwright.sources.raw import RawLayer


def stg_sales_orders(header: DataFrame) -> DataFrame:
    """One row per dated order, columns renamed; dates are calendar dates."""
    return header.where(F.col("orderdate").isNotNull()).select(
        F.col("salesorderid").alias("order_id"),
        F.col("revisionnumber").alias("revision_number"),
        as_date("orderdate").alias("order_date"),
        as_date("duedate").alias("due_date"),
        as_date("shipdate").alias("ship_date"),
        F.col("status").alias("order_status"),
        order_channel("onlineorderflag").alias("order_channel"),
        F.col("customerid").alias("customer_id"),
        F.col("salespersonid").alias("salesperson_id"),
        F.col("territoryid").alias("territory_id"),
        F.col("billtoaddressid").alias("bill_to_address_id"),
        F.col("shiptoaddressid").alias("ship_to_address_id"),
        F.col("subtotal"),
        F.col("taxamt").alias("tax_amount"),
        F.col("freight"),
        F.col("totaldue").alias("total_due"),
        F.col(RECEIVED_AT).alias("loaded_at"),
    )


def stg_sales_order_detail(detail: DataFrame) -> DataFrame:
    """One priced row per order line that names an order (orphans kept)."""
    return detail.where(F.col("salesorderid").isNotNull()).select(
        F.col("salesorderdetailid").alias("order_detail_id"),
        F.col("salesorderid").alias("order_id"),
        F.col("carriertrackingnumber").alias("carrier_tracking_number"),
        F.col("orderqty").alias("quantity"),
        F.col("productid").alias("product_id"),
        F.col("specialofferid").alias("special_offer_id"),
        F.col("unitprice").alias("unit_price"),
        F.col("unitpricediscount").alias("unit_price_discount"),
        discount_amount("unitprice", "unitpricediscount").alias("discount_amount"),
        line_total("unitprice", "unitpricediscount", "orderqty").alias("line_total"),
        F.col(RECEIVED_AT).alias("loaded_at"),
    )


def stg_person_customer(customer: DataFrame, person: DataFrame) -> DataFrame:
    """Every customer once, with its person's names and validated demographics.

    Persons are keyed like customers and grow with them, so this is a plain
    equi-join; adaptive execution picks broadcast or shuffle from the measured
    size of the person side.
    """
    c = customer.alias("c")
    p = person.select(
        "businessentityid", "firstname", "lastname", "emailpromotion", "demographics"
    ).alias("p")
    return c.join(p, F.col("c.personid") == F.col("p.businessentityid"), "left").select(
        F.col("c.customerid").alias("customer_id"),
        F.col("c.personid").alias("person_id"),
        F.col("c.storeid").alias("store_id"),
        F.col("c.territoryid").alias("territory_id"),
        F.col("c.accountnumber").alias("account_number"),
        F.col("p.firstname").alias("first_name"),
        F.col("p.lastname").alias("last_name"),
        full_name("p.firstname", "p.lastname").alias("full_name"),
        F.col("p.emailpromotion").alias("email_promotion"),
        json_or_null("p.demographics").alias("demographics"),
        F.col(f"c.{RECEIVED_AT}").alias("loaded_at"),
    )


def invalid_demographics(person: DataFrame) -> DataFrame:
    """Persons whose non-NULL demographics text is not one valid JSON value."""
    return person.where(
        F.col("demographics").isNotNull() & ~is_json_text("demographics")
    ).select("businessentityid", "demographics", F.lit("not_json").alias("reason"))


def customers_with_invalid_demographics(customer: DataFrame, person: DataFrame) -> DataFrame:
    """Customers whose person's demographics text is present but not valid JSON."""
    bad = invalid_demographics(person)
    return customer.join(bad, F.col("personid") == F.col("businessentityid"), "inner").select(
        F.col("customerid").alias("customer_id"),
        F.col("personid").alias("person_id"),
        "demographics",
        "reason",
    )


def stg_production_product(
    product: DataFrame, subcategory: DataFrame, category: DataFrame
) -> DataFrame:
    """Products with their subcategory and category flattened in.

    The hierarchy ids come from the lookup rows, so a dangling id becomes NULL
    with the names that depend on it. The two lookup tables are small; adaptive
    execution broadcasts them once their measured size is known.
    """
    sub = subcategory.select(
        F.col("productsubcategoryid").alias("subcategory_id"),
        F.col("name").alias("subcategory_name"),
        F.col("productcategoryid").alias("_sub_category_id"),
    )
    cat = category.select(
        F.col("productcategoryid").alias("category_id"),
        F.col("name").alias("category_name"),
    )
    joined = lookup_join(
        product, sub, F.col("productsubcategoryid") == F.col("subcategory_id")
    )
    joined = lookup_join(joined, cat, F.col("_sub_category_id") == F.col("category_id"))
    return joined.select(
        F.col("productid").alias("product_id"),
        F.col("name").alias("product_name"),
        F.col("productnumber").alias("product_number"),
        F.col("makeflag").alias("make_flag"),
        F.col("finishedgoodsflag").alias("finished_goods_flag"),
        F.col("color"),
        F.col("standardcost").alias("standard_cost"),
        F.col("listprice").alias("list_price"),
        F.col("size"),
        F.col("weight"),
        F.col("productline").alias("product_line"),
        F.col("class").alias("product_class"),
        F.col("style").alias("product_style"),
        F.col("subcategory_id"),
        F.col("subcategory_name"),
        F.col("category_id"),
        F.col("category_name"),
        as_date("sellstartdate").alias("sell_start_date"),
        as_date("sellenddate").alias("sell_end_date"),
        as_date("discontinueddate").alias("discontinued_date"),
        F.col(RECEIVED_AT).alias("loaded_at"),
    )


class Staging:
    """The four staging models over one raw layer."""

    def __init__(self, raw: RawLayer):
        self.raw = raw

    def orders(self) -> DataFrame:
        return stg_sales_orders(self.raw.table("salesorderheader"))

    def order_detail(self) -> DataFrame:
        return stg_sales_order_detail(self.raw.table("salesorderdetail"))

    def person_customer(self) -> DataFrame:
        return stg_person_customer(self.raw.table("salescustomer"), self.raw.table("person"))

    def product(self) -> DataFrame:
        return stg_production_product(
            self.raw.table("product"),
            self.raw.table("productsubcategory"),
            self.raw.table("productcategory"),
        )
