"""Daily load of landed source tables into the raw layer.

The load reads each landed table with its declared schema, flattens nested
records, reduces the deliveries to the latest row per primary key, merges
that into the raw table already stored (upsert by key), writes one raw table
per source table into its namespace and audits the namespaces.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.operators.dedup import latest_delivery, latest_per_key
from martwright.schemas import (
    DELETED_AT,
    LANDED_TABLES,
    PRIMARY_KEYS,
    RAW_LOCATIONS,
    RAW_NAMESPACES,
    RECEIVED_AT,
    SEQUENCE,
)
from martwright.sources.erasure import load_without_erased
from martwright.sources.landed import read_landed
from martwright.sources.warehouse import Warehouse

FLATTEN_SEPARATOR = "__"
FLATTEN_MAX_LEVEL = 4


def stamp(
    snapshot: DataFrame, received_at: dt.datetime, after_sequence: int = 0
) -> DataFrame:
    """Add load metadata to a source snapshot.

    Every row gets the batch's receive time and a distinct delivery sequence
    greater than `after_sequence`; `_sdc_deleted_at` is NULL. Sequences come
    from `monotonically_increasing_id`, which is unique across partitions and
    needs no shuffle or single-task numbering.
    """
    return snapshot.withColumns(
        {
            RECEIVED_AT: F.lit(received_at).cast("timestamp_ntz"),
            SEQUENCE: F.lit(after_sequence + 1).cast("bigint") + F.monotonically_increasing_id(),
            DELETED_AT: F.lit(None).cast("timestamp_ntz"),
        }
    )


def stamp_after(snapshot: DataFrame, received_at: dt.datetime, landed: DataFrame) -> DataFrame:
    """Stamp a snapshot so its sequences follow every sequence already in `landed`."""
    last = landed.agg(F.max(SEQUENCE).alias("m")).first()["m"]
    return stamp(snapshot, received_at, int(last or 0))


def _flat_columns(
    col: Column, name: str, dtype: T.DataType, level: int, max_level: int, sep: str
) -> list[Column]:
    if isinstance(dtype, T.StructType) and level < max_level:
        out: list[Column] = []
        for f in dtype.fields:
            out += _flat_columns(
                col.getField(f.name), f"{name}{sep}{f.name}", f.dataType, level + 1, max_level, sep
            )
        return out
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return [F.to_json(col, {"ignoreNullFields": "false"}).alias(name)]
    return [col.alias(name)]


def flatten(
    df: DataFrame, max_level: int = FLATTEN_MAX_LEVEL, sep: str = FLATTEN_SEPARATOR
) -> DataFrame:
    """Expand nested records into `parent__child` columns down to `max_level`
    name parts; deeper records and every list or map become JSON text with
    field names as keys. A NULL parent gives NULL children."""
    cols: list[Column] = []
    for f in df.schema.fields:
        cols += _flat_columns(F.col(f"`{f.name}`"), f.name, f.dataType, 1, max_level, sep)
    return df.select(*cols)


def upsert(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge a batch of deliveries into a current-state table by primary key.

    A key present in both keeps the row with the greater sequence, and the stored
    row if they are equal, so applying the same batch twice changes nothing and
    batches can be folded in delivery order. Deleted rows keep their marker.
    """
    if batch.where(F.col(keys[0]).isNull()).limit(1).count():
        raise ValueError(f"batch has rows with a NULL key {keys[0]!r}")
    if target is None:
        return latest_delivery(batch, keys)
    stored, delivered = target.withColumn("_new", F.lit(0)), batch.select(*target.columns, F.lit(1).alias("_new"))
    order = [F.col(SEQUENCE).desc(), F.col("_new").asc()]
    return latest_per_key(stored.unionByName(delivered), keys, order).drop("_new")


def load_raw_layer(
    spark: SparkSession,
    landed_dir: str,
    warehouse: Warehouse,
    tables: Sequence[str] = LANDED_TABLES,
) -> DataFrame:
    """Upsert every landed table into its raw namespace; one row per table
    written with the number of distinct keys it now holds.

    Writing is idempotent: a rerun on the same input (also after a stop
    half-way) rewrites the same tables.
    """
    for ns in RAW_NAMESPACES:
        warehouse.ensure_namespace(ns)
    report = []
    for table in tables:
        namespace, name = RAW_LOCATIONS[table]
        landed = read_landed(spark, landed_dir, table)
        batch = load_without_erased(warehouse, flatten(landed)) if table == "person" else landed
        existing = warehouse.read(namespace, name) if warehouse.exists(namespace, name) else None
        current = upsert(existing, batch, PRIMARY_KEYS[table])
        rows = warehouse.replace(current, namespace, name)
        report.append((namespace, name, rows))
    return spark.createDataFrame(report, "schema_name string, table_name string, row_count bigint")


def load_audit(warehouse: Warehouse, namespaces: Sequence[str] = RAW_NAMESPACES) -> DataFrame:
    """Tables and rows per raw namespace of a warehouse; a missing or empty namespace gives 0 and 0."""
    counts = [
        warehouse.read(ns, name).agg(F.lit(ns).alias("schema_name"), F.count(F.lit(1)).alias("row_count"))
        for ns in namespaces
        for name in warehouse.tables(ns)
    ]
    listed = warehouse.spark.createDataFrame([(ns, None) for ns in namespaces], "schema_name string, row_count bigint")
    return (
        reduce(DataFrame.unionByName, counts, listed)
        .groupBy("schema_name")
        .agg(F.count("row_count").alias("table_count"), F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"))
    )


def labelled_count(df: DataFrame, label: str, predicate: Column | None = None) -> DataFrame:
    """One row: a literal label and the number of rows matching `predicate` (0 if none)."""
    filtered = df if predicate is None else df.where(predicate)
    return filtered.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(label).alias("label"), "row_count"
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Stack DataFrames by position; column names come from the first."""
    return reduce(DataFrame.union, dfs)
