"""Joins that split hot keys across tasks.

A shuffle join sends every row of a key to one task, so a key holding a large
share of the rows (one huge order, one product on a tenth of all lines) makes
one task do that share of the work. Adaptive execution can split such a
partition only when both join inputs are fresh shuffles; after a
deduplication window the input is already partitioned by the key and the
split does not apply.

Here the hot keys are found first with a frequent-items sketch. A table of n
rows has at most n / `rows_per_task` of them, which sets the size of the sketch
and bounds the list, so it is safe to broadcast; a table with fewer rows than
that has none and is not searched. Rows of a hot key on the big side get a salt from a hash of
their own id, spreading them over several tasks; the small side's row of that
key is repeated once per salt value. Every big-side row meets exactly one copy,
so the join's result is unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_TASK = 2_000_000
#: The most values that Spark's sketch can track.
SKETCH_LIMIT = 1_000_000
#: Values tracked for each key that may be hot; keeps the counts' error under half of `rows_per_task`.
TRACKED_PER_KEY = 8


def hot_keys(
    df: DataFrame, key: str, rows_per_task: int = DEFAULT_ROWS_PER_TASK, rows: int | None = None
) -> DataFrame | None:
    """Keys with more than `rows_per_task` rows (estimated) and the number of
    salts to split each into; None if there are too few rows for any.

    The rows are counted first, unless their number is given; for stored tables that
    reads only metadata.
    Above 125,000 times `rows_per_task` rows, tasks grow with the table.
    """
    rows = df.count() if rows is None else rows
    rows_per_task = max(rows_per_task, -(-rows * TRACKED_PER_KEY // SKETCH_LIMIT))
    possible = rows // rows_per_task
    if not possible:
        return None
    tracked = max(TRACKED_PER_KEY * possible, 1_024)
    found = df.agg(F.expr(f"approx_top_k(`{key}`, {possible}, {tracked})").alias("_items"))
    return (
        found.select(F.explode("_items").alias("_it"))
        .select(F.col("_it.item").alias(key), F.col("_it.count").alias("_rows"))
        .where(F.col(key).isNotNull() & (F.col("_rows") > rows_per_task))
        .select(key, F.ceil(F.col("_rows") / rows_per_task).cast("int").alias("_salts"))
    )


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    hot: DataFrame,
    salt_by: Sequence[str],
    how: str = "inner",
    small_key: str | None = None,
) -> DataFrame:
    """`big` joined to `small` on `big.key == small.small_key`, with the hot
    keys in `hot` (from `hot_keys`) split over their salts.

    `salt_by` names big-side columns that tell its rows apart (for example a
    line id), so the salt of a row is the same in every retry.
    """
    small_key = small_key or key
    salts = F.broadcast(hot.select(F.col(key).alias("_hot_key"), "_salts"))
    b = big.join(salts, big[key] == F.col("_hot_key"), "left").withColumn(
        "_salt",
        F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.col("_salts"))
        ).cast("int"),
    ).drop("_hot_key", "_salts")
    s = small.join(salts, small[small_key] == F.col("_hot_key"), "left").withColumn(
        "_salt_s",
        F.explode(
            F.when(F.col("_salts").isNull(), F.array(F.lit(0))).otherwise(
                F.sequence(F.lit(0), F.col("_salts") - 1)
            )
        ),
    ).drop("_hot_key", "_salts")
    cond = (b[key] == s[small_key]) & (b["_salt"] == s["_salt_s"])
    joined = b.join(s, cond, how).drop("_salt", "_salt_s")
    if small_key == key and how in ("inner", "left"):
        joined = joined.drop(s[small_key])
    return joined
