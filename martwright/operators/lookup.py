"""Lookup joins whose broadcast is decided by a size check.

A lookup side is broadcast only when its size is known to be small:

* `max_rows` given: the lookup side's rows are counted first (cheap for a
  stored table, whose count comes from Parquet metadata) and it is broadcast
  when there are at most `max_rows`; otherwise it takes a shuffle join.
* `max_rows` omitted: no hint is given and adaptive query execution decides
  at run time from the measured size of the lookup side's shuffle output
  (`spark.sql.adaptive.autoBroadcastJoinThreshold`), falling back to a
  sort-merge join whose skewed partitions (a hot product or customer) it
  splits across several tasks.

Either way nothing is broadcast without a measured bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Broadcast at most this many counted lookup rows (tens of MB for a dimension).
DEFAULT_BROADCAST_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when `df` has at most `max_rows` rows."""
    return df.count() <= max_rows


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    on: str | list[str] | Column,
    how: str = "left",
    max_rows: int | None = None,
) -> DataFrame:
    """`left` joined to the lookup `right`; see the module notes on broadcasting."""
    if max_rows is not None and fits_broadcast(right, max_rows):
        right = F.broadcast(right)
    return left.join(right, on, how)
