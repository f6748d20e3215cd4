"""Spread an amount over the rows of its group, so that the parts add up exactly.

Amounts are counted in whole units (for example 0.0001). Every row gets its share
by weight, cut down to whole units; the units left over go one each to the rows
with the largest cut-off fractions. Fractions of one group have the same divisor, so
comparing remainders compares them exactly.

Groups are ranked in windows, in tasks of a bounded number of rows. A group with more
rows than one task should take is ranked with a global sort instead, which spreads it
over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.ranking import global_rank
from martwright.operators.skew import DEFAULT_ROWS_PER_TASK, hot_keys

#: Rows that one task ranks at a time, if no group is larger.
ROWS_PER_WINDOW_TASK = 200_000


def _cut(amount: str) -> dict:
    """A row's share of an amount in whole units, and the remainder that was cut off."""
    return {
        f"_part_{amount}": F.expr(f"(abs(_units_{amount}) * _weight) div _divisor"),
        f"_rest_{amount}": F.expr(f"(abs(_units_{amount}) * _weight) % _divisor"),
    }


def _in_windows(rows: DataFrame, group: str, row_id: str, amounts: Sequence[str]) -> DataFrame:
    own = Window.partitionBy(group)
    total = F.sum("_weight").over(own)
    rows = rows.withColumn("_weight", F.when(total > 0, F.col("_weight")).otherwise(1)).withColumn("_divisor", F.sum("_weight").over(own))
    for amount in amounts:
        rows = rows.withColumns(_cut(amount)).withColumns(
            {
                f"_left_{amount}": F.abs(f"_units_{amount}") - F.sum(f"_part_{amount}").over(own),
                f"_rank_{amount}": F.row_number().over(own.orderBy(F.desc(f"_rest_{amount}"), row_id)),
            }
        )
    return rows


def _spread(rows: DataFrame, group: str, row_id: str, amounts: Sequence[str]) -> DataFrame:
    """The same for large groups. There are few of them, so their sums are broadcast."""
    sums = rows.groupBy(group).agg(F.sum("_weight").alias("_sum"), F.count("*").alias("_n"))
    rows = rows.join(F.broadcast(sums), group)
    rows = rows.withColumn("_weight", F.when(F.col("_sum") > 0, F.col("_weight")).otherwise(1))
    rows = rows.withColumn("_divisor", F.when(F.col("_sum") > 0, F.col("_sum")).otherwise(F.col("_n"))).drop("_sum", "_n")
    for amount in amounts:
        order = [F.col(group), F.desc(f"_rest_{amount}"), F.col(row_id)]
        ranked = global_rank(rows.withColumns(_cut(amount)), order).drop("_total")
        first = ranked.groupBy(group).agg(F.min("_rank").alias("_first"), F.sum(f"_part_{amount}").alias("_given"))
        rows = ranked.join(F.broadcast(first), group).withColumns(
            {
                f"_left_{amount}": F.abs(f"_units_{amount}") - F.col("_given"),
                f"_rank_{amount}": F.col("_rank") - F.col("_first") + 1,
            }
        ).drop("_rank", "_first", "_given")
    return rows


def allocate(
    rows: DataFrame,
    group: str,
    row_id: str,
    weight: str,
    amounts: dict[str, str],
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """`rows` with each row's part of some amounts that all rows of a `group` repeat.

    `amounts` maps an amount's column to the name of its parts, which have its type.
    A negative or missing weight counts as 0; if a group has no other weights, its rows
    count alike. Equal fractions are served by ascending `row_id`. A negative amount is
    spread like its absolute value, then negated.
    """
    scales = {c: rows.schema[c].dataType.scale for c in (weight, *amounts)}
    whole = lambda c: (F.col(c) * 10 ** scales[c]).cast("decimal(38,0)")
    counted = rows.withColumns(
        {"_weight": F.greatest(F.coalesce(whole(weight), F.lit(0)), F.lit(0)).cast("decimal(38,0)")}
        | {f"_units_{a}": whole(a) for a in amounts}
    )
    # A window's sorts hold all rows of a task, so the number of tasks follows the rows.
    count = rows.count()
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // ROWS_PER_WINDOW_TASK))
    counted = counted.repartition(tasks, group)
    hot = hot_keys(rows, group, rows_per_task, count)
    if hot is None:
        shared = _in_windows(counted, group, row_id, list(amounts))
    else:
        large = F.broadcast(hot.select(group))
        shared = _in_windows(counted.join(large, group, "left_anti"), group, row_id, list(amounts)).unionByName(
            _spread(counted.join(large, group, "left_semi"), group, row_id, list(amounts))
        )

    def part(amount: str) -> Column:
        one_more = F.when(F.col(f"_rank_{amount}") <= F.col(f"_left_{amount}"), 1).otherwise(0)
        units = (F.col(f"_part_{amount}") + one_more) * F.when(F.col(amount) < 0, -1).otherwise(1)
        dtype = rows.schema[amount].dataType
        return (units.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-dtype.scale))).cast(dtype)

    return shared.select(*rows.columns, *[part(amount).alias(name) for amount, name in amounts.items()])
