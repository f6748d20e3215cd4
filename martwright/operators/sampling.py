"""Stratified Bernoulli sampling that is reproducible under any partitioning.

Each row draws its own uniform number from a hash of (seed, row key), so
whether a row is kept does not depend on partition layout, task retries or
row order. A stratum that would otherwise be empty keeps its row with the
smallest draw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DRAW_BITS = 52


def uniform_draw(seed: int, key: str):
    """A number in [0, 1) from a 64-bit hash of the seed and the key."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    return F.pmod(h, F.lit(2**_DRAW_BITS)).cast("double") / float(2**_DRAW_BITS)


def stratified_sample(
    df: DataFrame, strata: str, key: str, fraction: float, seed: int
) -> DataFrame:
    """Rows kept independently with probability `fraction`, plus one row for
    every stratum (NULL a stratum of its own) that would keep none.

    The per-stratum fallback is a grouped aggregate, one row per stratum, so a
    huge stratum is never gathered in one task.
    """
    drawn = df.withColumn("_u", uniform_draw(seed, key))
    kept = drawn.where(F.col("_u") < fraction)
    fallback = (
        drawn.groupBy(strata)
        .agg(
            F.count_if(F.col("_u") < fraction).alias("_kept"),
            F.min_by(F.col(key), F.col("_u")).alias("_fallback_key"),
        )
        .where(F.col("_kept") == 0)
        .select(F.col("_fallback_key").alias(key))
    )
    extra = drawn.join(fallback, key, "left_semi")
    return kept.unionByName(extra).drop("_u")
