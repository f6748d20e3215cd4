"""Read landed source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.schemas import LANDED_SCHEMAS


def landed_path(landed_dir: str, table: str) -> str:
    return f"{landed_dir.rstrip('/')}/{table}.parquet"


LATER = "later_"
#: Tables with deliveries of the day after.
LATER_TABLES = ("salesorderheader", "salesorderdetail", "salescustomer", "person", "product")


def read_later(spark: SparkSession, landed_dir: str) -> dict[str, DataFrame]:
    """What was delivered on the day after, by landed table."""
    return {
        t: spark.read.schema(LANDED_SCHEMAS[t]).parquet(landed_path(landed_dir, LATER + t)) for t in LATER_TABLES
    }


def read_landed(spark: SparkSession, landed_dir: str, table: str) -> DataFrame:
    """All delivered rows of one landed table (every load, repeats included).

    The declared schema is applied by the Parquet reader, so a projection or
    filter downstream still prunes columns and pushes predicates into the scan.
    """
    return spark.read.schema(LANDED_SCHEMAS[table]).parquet(landed_path(landed_dir, table))
