"""Reports over the sales fact and the staging models.

Every report is a grouped aggregation, window or join that Spark plans on its
own; partial (map-side) aggregation runs before each shuffle. Header amounts
repeat on every fact line, so reports that need them reduce to one row per
order first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.functions.columns import EXACT, line_discount
from martwright.session import ensure_checkpoint_dir

_MONEY_SUM = T.DecimalType(38, 8)


def _net(c: str = "line_total"):
    return F.sum(c).cast(_MONEY_SUM)


def sales_by_territory_category_year(fact: DataFrame) -> DataFrame:
    """Net sales and line count per order territory, category and order year."""
    return (
        fact.groupBy(
            "territory_name", "category_name", F.year("order_date").alias("order_year")
        )
        .agg(_net().alias("net_sales"), F.count(F.lit(1)).alias("line_count"))
    )


def order_level_totals(fact: DataFrame) -> DataFrame:
    """One row per order: header amounts once, line count and exact line sum.

    Header columns repeat unchanged on every line of an order, so they are
    grouping keys next to the order id; the aggregation then only counts and
    sums and stays a hash aggregation with a map-side partial step.
    """
    return fact.groupBy(
        "order_id",
        "order_date",
        "order_channel",
        "customer_id",
        "subtotal",
        "tax_amount",
        "freight",
        "total_due",
    ).agg(F.count(F.lit(1)).alias("line_count"), _net().alias("lines_total"))


def _exact_difference(a: str, b: str):
    """a - b to eight places; operands of full precision would lose the last one."""
    narrow = "decimal(30,8)"
    return (F.col(a).cast(narrow) - F.col(b).cast(narrow)).cast(EXACT)


def header_line_reconciliation(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose header subtotal differs from their line totals by more than a cent.

    Lines are summed per order before the join, so only one row per order
    crosses the join's shuffle.
    """
    per_order = lines.groupBy("order_id").agg(_net().alias("lines_total"))
    return (
        orders.select("order_id", "subtotal")
        .join(per_order, "order_id", "inner")
        .withColumn("difference", _exact_difference("subtotal", "lines_total"))
        .where(F.abs("difference") > F.lit(0.01).cast("decimal(3,2)"))
        .select("order_id", "subtotal", "lines_total", "difference")
    )


def monthly_sales_by_channel(fact: DataFrame) -> DataFrame:
    """Net sales, distinct orders and average order value per month and channel."""
    return (
        fact.groupBy(F.trunc("order_date", "month").alias("month_start"), "order_channel")
        .agg(_net().alias("net_sales"), F.count_distinct("order_id").alias("orders"))
        .withColumn("avg_order_value", F.col("net_sales").cast("double") / F.col("orders"))
    )


def top_products_by_revenue(fact: DataFrame, top: int = 10) -> DataFrame:
    """The `top` products by net sales in each order year (unknown products by id).

    Sales are aggregated per (year, product) first; only that small result is
    ranked, and Spark applies the rank limit before the window's shuffle.
    """
    # A product's name is the same on all its lines, so it is a grouping key.
    per_product = fact.groupBy(
        F.year("order_date").alias("order_year"), "product_id", "product_name"
    ).agg(_net().alias("net_sales"))
    w = Window.partitionBy("order_year").orderBy(F.desc("net_sales"), F.asc("product_id"))
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("order_year", "rank", "product_id", "product_name", "net_sales")
    )


def category_rollup(fact: DataFrame) -> DataFrame:
    """Net sales and quantity over category > subcategory > product with subtotals.

    `level` says how many of the three columns are grouped (3 = product,
    0 = grand total), so a NULL name that is grouped is told apart from a
    rolled-up one.
    """
    g = fact.rollup("category_name", "subcategory_name", "product_id").agg(
        _net().alias("net_sales"),
        F.sum(F.col("quantity").cast("bigint")).alias("quantity"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, 3)
        .when(F.col("_gid") == 1, 2)
        .when(F.col("_gid") == 3, 1)
        .otherwise(0)
    )
    return g.select(
        level.cast("int").alias("level"),
        "category_name",
        "subcategory_name",
        "product_id",
        "net_sales",
        "quantity",
    )


def running_sales_by_territory(fact: DataFrame) -> DataFrame:
    """Daily net sales per territory with a running total within each year.

    The fact is first reduced to one row per (territory, day); the running
    window then works on that small result, partitioned by territory and year.
    """
    daily = fact.groupBy("territory_name", "order_date").agg(_net().alias("day_sales"))
    w = (
        Window.partitionBy("territory_name", F.year("order_date"))
        .orderBy("order_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("ytd_sales", F.sum("day_sales").over(w).cast(_MONEY_SUM))


def yoy_sales_by_territory(
    fact: DataFrame,
    calendar: DataFrame,
    first_month: dt.date = dt.date(2019, 1, 1),
    last_month: dt.date = dt.date(2024, 12, 1),
) -> DataFrame:
    """Monthly net sales per territory with the same month a year earlier.

    Months without sales in the reporting window count as zero for every
    territory seen in the fact (a NULL territory name included). The months are
    generated per distinct territory and labelled by the calendar dimension.
    """
    # The monthly totals (territories x months, small at any scale) feed three
    # branches below; a reliable checkpoint computes the fact once.
    ensure_checkpoint_dir(fact.sparkSession)
    monthly = (
        fact.groupBy(
            "territory_name",
            F.year("order_date").alias("year"),
            F.month("order_date").alias("month_of_year"),
        )
        .agg(_net().alias("sales"))
        .checkpoint()
    )
    months = calendar.where(
        (F.col("date_day") >= F.lit(first_month))
        & (F.col("date_day") < F.add_months(F.lit(last_month), 1))
        & (F.col("day_of_month") == 1)
    ).select(F.col("date_day").alias("_month"), "year", "month_of_year")
    # Each territory seen in the fact gets every month of the window; the
    # months are generated per territory row, then labelled by the calendar.
    grid = (
        monthly.select("territory_name")
        .distinct()
        .withColumn(
            "_month",
            F.explode(F.sequence(F.lit(first_month), F.lit(last_month), F.expr("interval 1 month"))),
        )
        .join(F.broadcast(months), "_month", "inner")
        .drop("_month")
    )
    months = months.drop("_month")
    m = monthly.select(
        F.col("territory_name").alias("_mt"),
        F.col("year").alias("_my"),
        F.col("month_of_year").alias("_mm"),
        "sales",
    )
    # NULL-safe on the name: sales of unknown territories fill their own row.
    filled = (
        grid.join(
            m,
            F.col("territory_name").eqNullSafe(F.col("_mt"))
            & (F.col("year") == F.col("_my"))
            & (F.col("month_of_year") == F.col("_mm")),
            "left",
        )
        .select(
            "territory_name",
            "year",
            "month_of_year",
            F.coalesce("sales", F.lit(0).cast(_MONEY_SUM)).alias("sales"),
        )
        .unionByName(
            monthly.join(months, ["year", "month_of_year"], "left_anti").select(
                "territory_name", "year", "month_of_year", "sales"
            )
        )
    )
    # The prior year is the previous row of the same territory and calendar
    # month, taken only when it is exactly one year earlier. The window works
    # on the monthly result (territories x months), not on fact rows.
    w = Window.partitionBy("territory_name", "month_of_year").orderBy("year")
    prior = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("sales").over(w))
    out = filled.withColumn("prior_sales", prior)
    growth = F.when(
        F.col("prior_sales").isNotNull() & (F.col("prior_sales") != 0),
        (F.col("sales") - F.col("prior_sales")).cast("double") / F.col("prior_sales").cast("double"),
    )
    return out.select(
        "territory_name", "year", "month_of_year", "sales", "prior_sales", growth.alias("growth")
    )


def weekday_sales(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Net sales and distinct orders per ISO weekday and channel."""
    days = calendar.select(F.col("date_day").alias("order_date"), "day_of_week_iso")
    return (
        fact.join(days, "order_date", "inner")
        .groupBy("day_of_week_iso", "order_channel")
        .agg(_net().alias("net_sales"), F.count_distinct("order_id").alias("orders"))
    )


def discount_by_offer(lines: DataFrame, offers: DataFrame) -> DataFrame:
    """Lines, exact discount, net sales and unlisted-offer lines per special offer.

    `offers` is the current (offer, product) list without deleted rows. It is
    reduced to distinct pairs and semi-joined, so a line is never duplicated.
    """
    listed = offers.select(
        F.col("specialofferid").alias("special_offer_id"), F.col("productid").alias("product_id")
    ).distinct().withColumn("_listed", F.lit(True))
    flagged = lines.join(listed, ["special_offer_id", "product_id"], "left")
    return flagged.groupBy("special_offer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(line_discount("unit_price", "unit_price_discount", "quantity")).cast(_MONEY_SUM).alias(
            "discount_total"
        ),
        _net().alias("net_sales"),
        F.count_if(F.col("_listed").isNull()).alias("unlisted_lines"),
    )


def late_shipments(orders: DataFrame) -> DataFrame:
    """Shipped orders, late ones and the late share per territory and order year."""
    return (
        orders.where(F.col("ship_date").isNotNull())
        .groupBy("territory_id", F.year("order_date").alias("order_year"))
        .agg(
            F.count(F.lit(1)).alias("shipped"),
            F.count_if(F.col("ship_date") > F.col("due_date")).alias("late"),
        )
        .withColumn("late_share", F.col("late") / F.col("shipped"))
    )


def territory_mismatch(orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Lines and net sales per (order territory, customer home territory) that differ."""
    o = orders.select("order_id", F.col("territory_id").alias("order_territory_id"))
    return (
        fact.select("order_id", "customer_territory_id", "line_total")
        .join(o, "order_id", "inner")
        .where(
            F.col("order_territory_id").isNotNull()
            & F.col("customer_territory_id").isNotNull()
            & (F.col("order_territory_id") != F.col("customer_territory_id"))
        )
        .groupBy("order_territory_id", "customer_territory_id")
        .agg(F.count(F.lit(1)).alias("lines"), _net().alias("net_sales"))
    )


def customer_order_summary(fact: DataFrame, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Per customer: first and last order date, distinct orders, net sales, recency."""
    # The customer's name is the same on all its lines, so it is a grouping key.
    return (
        fact.groupBy("customer_id", "customer_name")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("order_id").alias("orders"),
            _net().alias("net_sales"),
        )
        .withColumn(
            "recency_days", F.datediff(F.lit(as_of), F.col("last_order_date")).cast("int")
        )
    )


def rfm_segments(summary: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintile scores (1 to 5) per customer.

    Each score is an exact NTILE(5) over all customers. Instead of a window
    without partitions (all customers in one task), each order is ranked with
    a range-partitioned sort and per-partition offsets.
    """
    from martwright.operators.ranking import global_ntile

    base = summary.select("customer_id", "recency_days", "orders", "net_sales")
    scored = global_ntile(base, [F.desc("recency_days"), F.asc("customer_id")], 5, "r_score")
    scored = global_ntile(scored, [F.asc("orders"), F.asc("customer_id")], 5, "f_score")
    scored = global_ntile(scored, [F.asc("net_sales"), F.asc("customer_id")], 5, "m_score")
    return scored.select(
        "customer_id",
        "r_score",
        "f_score",
        "m_score",
        (F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")).cast("int").alias("rfm"),
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers active per month since their first-order month, by cohort.

    Orders are reduced to distinct (customer, month) pairs before anything
    else, and the cohort is the minimum of those months per customer.
    """
    active = (
        orders.where(F.col("customer_id").isNotNull())
        .select("customer_id", F.trunc("order_date", "month").alias("month"))
        .distinct()
    )
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    joined = active.join(first, "customer_id")
    counts = joined.groupBy(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
    ).agg(F.count(F.lit(1)).alias("customers"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "customers",
        "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
    )


def salesperson_performance(orders: DataFrame) -> DataFrame:
    """Reseller orders and subtotal per salesperson and year, dense-ranked in the year."""
    per = (
        orders.where(F.col("salesperson_id").isNotNull())
        .groupBy("salesperson_id", F.year("order_date").alias("order_year"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("subtotal").cast(T.DecimalType(38, 4)).alias("subtotal_sum"),
        )
    )
    w = Window.partitionBy("order_year").orderBy(F.desc("subtotal_sum"))
    return per.withColumn("rank", F.dense_rank().over(w).cast("int"))


def hot_key_share(fact: DataFrame) -> DataFrame:
    """Line count and share of the single largest product and customer.

    Each side is one grouped count; the top key and the total both come from
    a second, global aggregate over that per-key result.
    """

    def top(col: str, name: str) -> DataFrame:
        per = fact.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
        return per.agg(
            F.max_by(F.col(col), F.struct(F.col("n"), -F.col(col))).alias("top_id"),
            F.max("n").alias("top_lines"),
            F.sum("n").alias("_total"),
        ).select(
            F.lit(name).alias("dimension"),
            F.col("top_id").cast("bigint").alias("top_id"),
            F.col("top_lines").cast("bigint").alias("top_lines"),
            (F.col("top_lines") / F.col("_total")).alias("share"),
        )

    return top("product_id", "product").unionByName(top("customer_id", "customer"))


# Monthly net sales and orders of one territory in an inclusive date range,
# over a gold sales fact; `:territory`, `:start` and `:end` are parameters.
TERRITORY_MONTHLY_SALES_SQL = """
select trunc(order_date, 'MM') as month_start,
       cast(sum(line_total) as decimal(38,8)) as net_sales,
       count(distinct order_id) as orders
from {fct_sales}
where territory_name = :territory and order_date between :start and :end
group by trunc(order_date, 'MM')
"""
