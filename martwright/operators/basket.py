"""Market-basket pairs: products bought together, with support and confidence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_pairs(
    baskets: DataFrame, basket: str, item: str, min_support: int
) -> DataFrame:
    """Ordered pairs (a, b), a != b, found together in at least `min_support`
    baskets: pair count, baskets holding a, and confidence = pairs / baskets(a).

    A pair can only reach the support if both items do, so items below it are
    dropped before the self-join (the a-priori rule), and each basket is
    reduced to distinct items first. A basket therefore emits at most F x F
    pairs, F being the number of frequent items, however many lines it has;
    adaptive execution splits a skewed basket's partition across tasks, and
    the pair counts are aggregated map-side before their shuffle.
    """
    distinct = baskets.where(F.col(item).isNotNull()).select(basket, item).distinct()
    per_item = distinct.groupBy(item).agg(F.count(F.lit(1)).alias("orders_a"))
    frequent = per_item.where(F.col("orders_a") >= min_support)
    kept = distinct.join(frequent.select(item), item, "left_semi")
    a = kept.select(F.col(basket), F.col(item).alias("product_a"))
    b = kept.select(F.col(basket), F.col(item).alias("product_b"))
    pairs = (
        a.join(b, basket)
        .where(F.col("product_a") != F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("pair_orders"))
        .where(F.col("pair_orders") >= min_support)
    )
    return pairs.join(
        frequent.select(F.col(item).alias("product_a"), "orders_a"), "product_a"
    ).select(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        (F.col("pair_orders") / F.col("orders_a")).alias("confidence"),
    )
