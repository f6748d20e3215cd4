"""The warehouse's standing data checks.

Forty assertions guard the build: `unique` and `not_null` on the key of every
raw table, staging model and mart, plus `not_null` on the columns the reports
rely on. Seven relationships guard the joins between the fact, the staging
models and their parents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.functions import calendar
from martwright.operators.quality import (
    Check,
    Relationship,
    key_checks,
    relationships,
    run_checks,
)
from martwright.plans.marts import Marts, run_date
from martwright.schemas import RAW_LOCATIONS
from martwright.sources.raw import RawLayer

STANDING_CHECKS: tuple[Check, ...] = tuple(
    key_checks("salesorderheader", "salesorderid", ["orderdate"])
    + key_checks("salesorderdetail", "salesorderdetailid")
    + key_checks("product", "productid")
    + key_checks("person", "businessentityid")
    + key_checks("customer", "customerid")
    + key_checks("stg_sales_orders", "order_id", ["order_date", "customer_id"])
    + key_checks("stg_sales_order_detail", "order_detail_id", ["order_id", "product_id", "quantity"])
    + key_checks("stg_person_customer", "customer_id")
    + key_checks("stg_production_product", "product_id", ["product_name"])
    + key_checks("dim_customer", "customer_id")
    + key_checks("dim_product", "product_id", ["product_name"])
    + key_checks("dim_date", "date_day")
    + key_checks("dim_territory", "territory_id", ["territory_name"])
    + key_checks("fct_sales", "order_detail_id", ["order_date", "product_id", "quantity"])
)

RELATIONSHIPS: tuple[Relationship, ...] = (
    Relationship("fct_sales", "customer_id", "dim_customer", "customer_id"),
    Relationship("fct_sales", "product_id", "dim_product", "product_id"),
    Relationship("stg_sales_orders", "territory_id", "dim_territory", "territory_id"),
    Relationship("stg_sales_order_detail", "order_id", "stg_sales_orders", "order_id"),
    Relationship(
        "stg_production_product", "subcategory_id", "productsubcategory", "productsubcategoryid"
    ),
    Relationship("product", "productsubcategoryid", "productsubcategory", "productsubcategoryid"),
    Relationship("productsubcategory", "productcategoryid", "productcategory", "productcategoryid"),
)


class Models(Mapping):
    """The checked tables by name, over one raw layer.

    A table is built when it is looked up, from the raw tables that it needs and
    no others, so checking one model works although unrelated sources are missing.
    """

    def __init__(self, spark: SparkSession, raw: RawLayer):
        marts = Marts(raw)
        staging = marts.staging
        self.builders: dict[str, Callable[[], DataFrame]] = {
            name: partial(raw.table, landed) for landed, (_, name) in RAW_LOCATIONS.items()
        } | {
            "stg_sales_orders": staging.orders,
            "stg_sales_order_detail": staging.order_detail,
            "stg_person_customer": staging.person_customer,
            "stg_production_product": staging.product,
            "dim_customer": marts.dim_customer,
            "dim_product": marts.dim_product,
            "dim_territory": marts.dim_territory,
            "dim_date": lambda: calendar.dim_date(spark, run_date(raw.landed("salesorderheader"))),
            "fct_sales": marts.fct_sales,
        }

    def __getitem__(self, name: str) -> DataFrame:
        return self.builders[name]()

    def __iter__(self) -> Iterator[str]:
        return iter(self.builders)

    def __len__(self) -> int:
        return len(self.builders)


def standing_checks(tables: Mapping[str, DataFrame], model: str | None = None) -> DataFrame:
    """Run the forty assertions over the named tables, or only those of one model."""
    checks = [c for c in STANDING_CHECKS if model in (None, c.table_name)]
    if not checks:
        raise ValueError(f"no checks for {model!r}")
    return run_checks(tables, checks)


def standing_relationships(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Orphan counts of the seven relationships over the named tables."""
    return relationships(tables, RELATIONSHIPS)
