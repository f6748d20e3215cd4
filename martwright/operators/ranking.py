"""Exact global ranks and tiles without a single-partition window.

A window with an ORDER BY but no PARTITION BY moves every row to one task.
Here the rows are range-partitioned and sorted on the ranking order instead;
each partition's rows are numbered locally, and a partition's offset is the
number of rows in the partitions before it. The offsets come from a table
with one row per partition, so the only data that meets in one place is one
count per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.session import ensure_checkpoint_dir

_PARTITION_BITS = 33


def global_rank(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """`df` with `_rank`: 1..n in the total order `order` (which must break all ties)."""
    n_parts = partitions or df.sparkSession.sparkContext.defaultParallelism
    ordered = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    # Numbered once and checkpointed: the counts and the rows must see the same
    # range bounds, which a second evaluation would sample again.
    ensure_checkpoint_dir(df.sparkSession)
    numbered = (
        ordered.withColumn("_pid", F.spark_partition_id())
        .withColumn(
            "_local",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("bigint"), _PARTITION_BITS),
        )
        .checkpoint()
    )
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(F.lit(1))).alias("_total"),
    )
    # One row per partition of `df`: a bounded, known-size table.
    return (
        numbered.join(F.broadcast(offsets), "_pid")
        .withColumn("_rank", F.col("_offset") + F.col("_local") + 1)
        .drop("_pid", "_local", "_offset")
    )


def tile(rank: Column, total: Column, tiles: int) -> Column:
    """The tile (1..tiles) of a 1-based rank among `total` rows, with the first
    `total % tiles` tiles one row larger, as SQL's NTILE assigns them."""
    q = F.floor(total / tiles)
    rem = total - q * tiles
    boundary = rem * (q + 1)
    small = F.when(q > 0, rem + F.floor((rank - boundary - 1) / q) + 1)
    return F.when(rank <= boundary, F.floor((rank - 1) / (q + 1)) + 1).otherwise(small).cast("int")


def global_ntile(
    df: DataFrame, order: Sequence[Column], tiles: int, name: str, partitions: int | None = None
) -> DataFrame:
    """`df` with column `name`: NTILE(`tiles`) over the total order `order`."""
    ranked = global_rank(df, order, partitions)
    return ranked.withColumn(name, tile(F.col("_rank"), F.col("_total"), tiles)).drop("_rank", "_total")


def with_previous(
    df: DataFrame, key: str, order: str, columns: Sequence[str], prefix: str = "prev_"
) -> DataFrame:
    """`df` with the `columns` of the previous row of the same key in `order`
    (NULL for a key's first row); (`key`, `order`) must be unique.

    Rows are ranked globally on (key, order), so a key's consecutive rows have
    consecutive ranks, and the previous row is found with an equi-join on the
    rank: an even join on a unique number, however many rows one key has.
    """
    ranked = global_rank(df, [F.col(key).asc(), F.col(order).asc()]).drop("_total")
    prev = ranked.select(
        (F.col("_rank") + 1).alias("_rank"),
        F.col(key).alias("_prev_key"),
        *[F.col(c).alias(f"{prefix}{c}") for c in columns],
    )
    joined = ranked.join(prev, "_rank", "left")
    same = F.col("_prev_key").eqNullSafe(F.col(key))
    return joined.select(
        *[F.col(c) for c in df.columns],
        same.alias(f"{prefix}exists"),
        *[F.when(same, F.col(f"{prefix}{c}")).alias(f"{prefix}{c}") for c in columns],
    )


def with_next(df: DataFrame, key: str, order: str, column: str, name: str) -> DataFrame:
    """`df` with `name`: the `column` of the next row of the same key in `order`."""
    ranked = global_rank(df, [F.col(key).asc(), F.col(order).asc()]).drop("_total")
    nxt = ranked.select(
        (F.col("_rank") - 1).alias("_rank"), F.col(key).alias("_next_key"), F.col(column).alias(name)
    )
    joined = ranked.join(nxt, "_rank", "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.when(F.col("_next_key").eqNullSafe(F.col(key)), F.col(name)).alias(name),
    )
