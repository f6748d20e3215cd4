"""Keep one row per key: the newest delivery or the newest load.

Both forms rank within the key and keep rank 1. Spark plans this as a partial
window-group limit before the shuffle, so a key delivered many times (or one
hot key holding a large share of rows) contributes at most one row per input
partition to the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.schemas import SEQUENCE


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Rows ranked first within each key by `order_by` (rank column dropped)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_delivery(df: DataFrame, keys: Sequence[str], sequence: str = SEQUENCE) -> DataFrame:
    """Per key, the delivered row with the greatest delivery sequence.

    Rows equal in key and sequence are identical copies, so the choice among
    them cannot change the result.
    """
    return latest_per_key(df, keys, [F.col(sequence).desc()])


def newest_load(
    df: DataFrame, keys: Sequence[str], loaded_at: str, tiebreak: Sequence[str] = ()
) -> DataFrame:
    """Per key, the row with the newest load time, a NULL load time counting as
    newest; further ties go to the row smallest on `tiebreak`, ascending, NULLs
    last, so the winner does not depend on row order or partitioning."""
    order = [F.col(loaded_at).desc_nulls_first()] + [F.col(c).asc_nulls_last() for c in tiebreak]
    return latest_per_key(df, keys, order)
