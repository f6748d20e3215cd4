"""Customer value segments, reseller churn scores and territory sales forecasts.

All three are built from grouped aggregates, so no per-customer or
per-territory group is ever collected into one task: a customer's history is
summarised by count, sum, first and last order date; a territory's trend by
the sums of least-squares regression.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def customer_value(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer: dated orders, total subtotal and last order date (0 / NULL without orders)."""
    per = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("subtotal").cast("decimal(38,4)").alias("total_spend"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    ids = customers.select(F.col("customerid").alias("customer_id")).distinct()
    return ids.join(per, "customer_id", "full_outer").select(
        "customer_id",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("total_spend", F.lit(0).cast("decimal(38,4)")).alias("total_spend"),
        "last_order_date",
    )


SEGMENTS = {
    (3, 3): "champion",
    (3, 2): "big_spender",
    (3, 1): "big_spender",
    (2, 3): "loyal",
    (1, 3): "loyal",
    (2, 2): "steady",
    (2, 1): "occasional",
    (1, 2): "occasional",
    (1, 1): "low_value",
}


def value_segments(value: DataFrame) -> DataFrame:
    """Spend and frequency tiers (1 low to 3 high, split at the approximate
    tertiles of buying customers) and a named segment; customers without
    orders are 'inactive'.

    The two pairs of tertile cut points come from one approximate-percentile
    aggregate and are applied to every customer as literals.
    """
    buying = value.where(F.col("orders") > 0)
    cuts = buying.agg(
        F.percentile_approx(F.col("total_spend").cast("double"), [1 / 3, 2 / 3], 10_000).alias("s"),
        F.percentile_approx(F.col("orders").cast("double"), [1 / 3, 2 / 3], 10_000).alias("f"),
    ).first()
    spend_cuts = cuts["s"] or [0.0, 0.0]
    order_cuts = cuts["f"] or [0.0, 0.0]

    def tier(col: str, cut: list[float]):
        v = F.col(col).cast("double")
        return F.when(v > F.lit(cut[1]), 3).when(v > F.lit(cut[0]), 2).otherwise(1)

    seg = F.lit(None).cast("string")
    for (s, f), name in SEGMENTS.items():
        seg = F.when((F.col("spend_tier") == s) & (F.col("frequency_tier") == f), name).otherwise(seg)
    return (
        value.withColumn("spend_tier", tier("total_spend", spend_cuts))
        .withColumn("frequency_tier", tier("orders", order_cuts))
        .withColumn("segment", F.when(F.col("orders") == 0, "inactive").otherwise(seg))
        .withColumn("spend_tier", F.when(F.col("orders") > 0, F.col("spend_tier")).cast("int"))
        .withColumn("frequency_tier", F.when(F.col("orders") > 0, F.col("frequency_tier")).cast("int"))
        .select("customer_id", "orders", "total_spend", "spend_tier", "frequency_tier", "segment")
    )


def reseller_churn(orders: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Churn score per reseller account (a customer with a store).

    With orders arriving at the account's own average rate, the chance of a
    gap at least as long as the current one is exp(-days_since_last /
    mean_gap); the score is one minus that chance, so an account that is
    long overdue scores near 1. Accounts with fewer than two orders have no
    rate and score by recency against a one-year horizon.
    """
    resellers = customers.where(F.col("storeid").isNotNull()).select(
        F.col("customerid").alias("customer_id")
    ).distinct()
    history = (
        orders.join(resellers, "customer_id", "left_semi")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    days_since = F.datediff(F.lit(as_of), F.col("last_order_date"))
    mean_gap = F.when(
        F.col("orders") > 1,
        F.datediff("last_order_date", "first_order_date") / (F.col("orders") - 1),
    )
    scored = resellers.join(history, "customer_id", "left").select(
        "customer_id",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        "last_order_date",
        days_since.cast("int").alias("days_since_last_order"),
        mean_gap.cast("double").alias("mean_gap_days"),
    )
    gap = F.greatest(F.col("mean_gap_days"), F.lit(1.0))
    score = (
        F.when(F.col("orders") == 0, F.lit(1.0))
        .when(F.col("mean_gap_days").isNull(), 1 - F.exp(-F.col("days_since_last_order") / 365.0))
        .otherwise(1 - F.exp(-F.col("days_since_last_order") / gap))
    )
    return scored.withColumn("churn_score", score).withColumn(
        "risk",
        F.when(F.col("churn_score") >= 0.9, "high")
        .when(F.col("churn_score") >= 0.6, "medium")
        .otherwise("low"),
    )


def monthly_territory_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Net sales per order territory and month of dated orders."""
    per_order = lines.groupBy("order_id").agg(F.sum("line_total").alias("_net"))
    return (
        orders.select("order_id", "territory_id", F.trunc("order_date", "month").alias("month_start"))
        .join(per_order, "order_id")
        .groupBy("territory_id", "month_start")
        .agg(F.sum("_net").cast("decimal(38,8)").alias("net_sales"))
    )


def sales_forecast(monthly: DataFrame, territories: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast `horizon` months of net sales per territory.

    Model: a least-squares linear trend over the month index, times a
    month-of-year seasonal factor (mean ratio of actual to trend in that
    calendar month). The trend is fitted from five sums per territory, so the
    fit is one grouped aggregate; the forecast months are generated per
    territory row. They follow the latest month of all territories, and a
    territory's months without sales since its first one count as zero.
    """
    latest = monthly.agg(F.max("month_start").alias("latest"))
    months = (
        monthly.groupBy(F.col("territory_id").alias("_tid"))
        .agg(F.min("month_start").alias("first"))
        .join(F.broadcast(latest))
        .select("_tid", F.explode(F.expr("sequence(first, latest, interval 1 month)")).alias("_month"))
    )
    sold = F.col("territory_id").eqNullSafe(F.col("_tid")) & (F.col("month_start") == F.col("_month"))
    m = months.join(monthly, sold, "left").select(
        F.col("_tid").alias("territory_id"),
        F.col("_month").alias("month_start"),
        F.coalesce(F.col("net_sales").cast("double"), F.lit(0.0)).alias("y"),
        ((F.year("_month") - 2000) * 12 + F.month("_month")).alias("x"),
    )
    fit = m.groupBy("territory_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.max("month_start").alias("last_month"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n")
    )
    trend = F.col("intercept") + F.col("slope") * F.col("x")
    # Orders without a territory form a group of their own, so the joins on
    # the territory id are NULL-safe.
    coef = fit.select(F.col("territory_id").alias("_tid"), "slope", "intercept")
    seasonal = (
        m.join(coef, m["territory_id"].eqNullSafe(coef["_tid"]))
        .drop("_tid")
        .where(trend > 0)
        .groupBy("territory_id", F.month("month_start").alias("month_of_year"))
        .agg(F.avg(F.col("y") / trend).alias("season"))
    )
    future = fit.select(
        "territory_id",
        "slope",
        "intercept",
        F.explode(
            F.sequence(
                F.add_months("last_month", 1),
                F.add_months("last_month", horizon),
                F.expr("interval 1 month"),
            )
        ).alias("month_start"),
    ).withColumn("x", (F.year("month_start") - 2000) * 12 + F.month("month_start"))
    names = territories.select(
        F.col("territory_id"), F.col("territory_name")
    ).groupBy("territory_id").agg(F.max("territory_name").alias("territory_name"))
    return (
        future.withColumn("month_of_year", F.month("month_start"))
        .join(
            seasonal.withColumnRenamed("territory_id", "_sid").withColumnRenamed("month_of_year", "_sm"),
            F.col("territory_id").eqNullSafe(F.col("_sid")) & (F.col("month_of_year") == F.col("_sm")),
            "left",
        )
        .join(names, "territory_id", "left")
        .select(
            "territory_id",
            "territory_name",
            "month_start",
            F.greatest(
                (F.col("intercept") + F.col("slope") * F.col("x")) * F.coalesce("season", F.lit(1.0)),
                F.lit(0.0),
            ).alias("forecast_net_sales"),
        )
    )
