"""Column profiles: missing values, distinct values and range, in one pass per table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Registers of a distinct-count sketch, as a power of two: a standard error of 0.7 %,
#: and exact for small numbers.
SKETCH_BITS = 14


def profile(df: DataFrame, name: str) -> DataFrame:
    """One row per top-level column of `df`, all from a single aggregate over it.

    `distinct_values` is estimated with a sketch per column, so memory doesn't grow
    with the data. `lowest` and `highest` are written as text. Records, lists and maps
    are only counted. A column without values has 0 distinct values and no range.
    """
    counts, rows = [F.count(F.lit(1)).alias("n")], []
    nothing = F.lit(None).cast("string")
    for i, field in enumerate(df.schema.fields):
        column = F.col(f"`{field.name}`")
        counts.append(F.count(column).alias(f"n{i}"))
        distinct, lowest, highest = F.lit(None).cast("double"), nothing, nothing
        if not isinstance(field.dataType, (T.StructType, T.ArrayType, T.MapType)):
            # The sketch ignores empty text, hence the letter before each value.
            value = F.concat(F.lit("v"), column.cast("string"))
            counts.append(F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_BITS)).alias(f"d{i}"))
            counts += [F.min(column).cast("string").alias(f"l{i}"), F.max(column).cast("string").alias(f"h{i}")]
            distinct, lowest, highest = F.coalesce(f"d{i}", F.lit(0)).cast("double"), F.col(f"l{i}"), F.col(f"h{i}")
        rows.append(
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.col("n").alias("row_count"),
                (F.col("n") - F.col(f"n{i}")).alias("null_count"),
                distinct.alias("distinct_values"),
                lowest.alias("lowest"),
                highest.alias("highest"),
            )
        )
    return df.agg(*counts).select(F.inline(F.array(*rows)))
