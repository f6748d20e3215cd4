"""Gapless numbers within groups of any size, without a task per group.

A window over a whole group would put the group in one task. Here each stored
partition numbers its own members of a group, and the partitions' counts give
the offsets, so no task sees more than one partition of one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.session import ensure_checkpoint_dir


def number_within(df: DataFrame, groups: list[str], name: str) -> DataFrame:
    """Add `name`: 0, 1, 2, ... within each combination of `groups`, in no particular order."""
    ensure_checkpoint_dir(df.sparkSession)
    stored = df.withColumns(
        {"__part": F.spark_partition_id(), "__row": F.monotonically_increasing_id()}
    ).checkpoint()
    own = Window.partitionBy("__part", *groups)
    before = Window.partitionBy(*groups).orderBy("__part")
    counts = stored.groupBy("__part", *groups).agg(F.count("*").alias("__count"))
    offsets = counts.withColumn("__before", F.sum("__count").over(before) - F.col("__count"))
    keys = ["__part", *groups]
    return (
        stored.withColumn("__own", F.row_number().over(own.orderBy("__row")) - 1)
        .join(offsets.drop("__count"), keys)
        .withColumn(name, F.col("__before") + F.col("__own"))
        .select(*df.columns, name)
    )
