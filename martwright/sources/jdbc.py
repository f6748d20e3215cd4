"""Snapshots of operational tables over JDBC, read in parallel.

A snapshot is read as `num_partitions` range queries on a numeric key, so the
executors pull disjoint slices of the table at the same time instead of one
connection reading everything. The same reader serves the published-layer
copies of mart tables kept in a database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.schemas import LANDED_SCHEMAS


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict) -> tuple[int, int]:
    """Smallest and largest key, read with one aggregate query pushed to the database."""
    row = (
        spark.read.jdbc(url, f"(select min({key}) as lo, max({key}) as hi from {table}) b", properties=properties)
        .first()
    )
    return int(row["lo"] or 0), int(row["hi"] or 0)


def extract(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    num_partitions: int,
    properties: dict,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a whole source table as `num_partitions` parallel key ranges."""
    lo, hi = key_bounds(spark, url, table, key, properties)
    props = {**properties, "fetchsize": str(fetch_size)}
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=num_partitions,
        properties=props,
    )


def extract_landed(
    spark: SparkSession,
    url: str,
    schema: str,
    table: str,
    num_partitions: int,
    properties: dict,
) -> DataFrame:
    """A source table read with the declared column types of its landed form."""
    from martwright.schemas import PRIMARY_KEYS

    declared = LANDED_SCHEMAS[table]
    df = extract(spark, url, f"{schema}.{table}", PRIMARY_KEYS[table][0], num_partitions, properties)
    present = [f for f in declared.fields if f.name in df.columns]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in present])
