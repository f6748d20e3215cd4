"""Version histories of landed tables: moves, validity intervals and delivery anomalies.

A landed key's versions are ordered by `_sdc_sequence`. Exact repeats are
removed by a grouped distinct first (partial aggregation collapses them before
the shuffle), so a key delivered many times costs one row per version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.ranking import with_next, with_previous
from martwright.schemas import DELETED_AT, RECEIVED_AT, SEQUENCE


def attribute_moves(
    landed: DataFrame, key: str, attribute: str, sequence: str = SEQUENCE
) -> DataFrame:
    """Keys whose consecutive versions change `attribute`, with the move count
    and the first and last values (NULL differs from a value, equals NULL).

    Each version is paired with the previous version of its key through a
    global rank (see `operators.ranking.with_previous`), so a key with a huge
    number of versions is not handled by one task; the per-key summary is a
    grouped aggregate with a map-side partial step.
    """
    versions = landed.select(key, sequence, attribute).distinct()
    paired = with_previous(versions, key, sequence, [attribute])
    flagged = paired.select(
        key,
        sequence,
        attribute,
        (F.col("prev_exists") & ~F.col(attribute).eqNullSafe(F.col(f"prev_{attribute}"))).alias("_moved"),
    )
    return (
        flagged.groupBy(key)
        .agg(
            F.count_if("_moved").cast("int").alias("moves"),
            F.min_by(attribute, sequence).alias("first_value"),
            F.max_by(attribute, sequence).alias("last_value"),
        )
        .where(F.col("moves") > 0)
    )


def value_intervals(
    landed: DataFrame, key: str, value: str | Sequence[str], sequence: str = SEQUENCE
) -> DataFrame:
    """One validity interval per run of equal consecutive values of a key.

    `value` is one column or several (compared together, NULL equal to NULL).
    valid_from is the sequence of the run's first version, valid_to that of the
    next run's first version (NULL for the current run). Previous and next
    versions are found through global ranks, never by gathering a key's
    versions in one task.
    """
    values = [value] if isinstance(value, str) else list(value)
    versions = landed.select(key, *values, sequence).distinct()
    paired = with_previous(versions, key, sequence, values)
    same = F.lit(True)
    for v in values:
        same = same & F.col(v).eqNullSafe(F.col(f"prev_{v}"))
    starts = paired.where(~F.col("prev_exists") | ~same).select(
        key, *values, F.col(sequence).alias("valid_from")
    )
    out = with_next(starts, key, "valid_from", "valid_from", "valid_to")
    return out.select(key, *values, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def delivery_anomalies(name: str, landed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows, keys, repeated deliveries, late stale versions, deleted keys and
    unstamped rows of one landed table, as one summary row."""
    per_delivery = landed.groupBy(*keys, SEQUENCE).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("modifieddate").alias("_modified"),
        F.first(F.col(DELETED_AT).isNotNull()).alias("_deleted"),
        F.count_if(F.col(RECEIVED_AT).isNull()).alias("_unstamped"),
    )
    per_key = per_delivery.groupBy(*keys).agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_deliveries"),
        F.max_by("_modified", SEQUENCE).alias("_latest_modified"),
        F.max("_modified").alias("_max_modified"),
        F.max_by("_deleted", SEQUENCE).alias("_latest_deleted"),
        F.sum("_unstamped").alias("_unstamped"),
    )
    return per_key.agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        (F.sum("_rows") - F.sum("_deliveries")).alias("repeats"),
        F.count_if(F.col("_latest_modified") < F.col("_max_modified")).alias("late_versions"),
        F.count_if("_latest_deleted").alias("deleted_keys"),
        F.sum("_unstamped").alias("unstamped"),
    ).select(
        F.lit(name).alias("table_name"),
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("rows", "keys", "repeats", "late_versions", "deleted_keys", "unstamped")
        ],
    )
