"""The raw layer: the current state of every landed table.

A landed table holds every delivered version of every row. Its raw-layer form
keeps, per primary key, the delivered row with the greatest `_sdc_sequence`;
rows that the source deleted stay, with their `_sdc_deleted_at` marker.

`RawLayer` hands the staging models their inputs either straight from the
landed files (computed on the fly) or from the tables a load wrote to the
catalog, so the same model code runs in both places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.dedup import latest_delivery
from martwright.schemas import DELETED_AT, PRIMARY_KEYS, RAW_LOCATIONS
from martwright.sources.ingest import upsert
from martwright.sources.landed import read_landed, read_later


def current_state(landed: DataFrame, table: str) -> DataFrame:
    """Latest delivered row per primary key of `table`, markers kept, columns unchanged."""
    return latest_delivery(landed, PRIMARY_KEYS[table])


def hard_deleted_state(landed: DataFrame, table: str) -> DataFrame:
    """Current state with source deletions applied.

    A key is removed when its latest delivered row carries a deletion marker;
    a marker followed by a later unmarked delivery does not remove it.
    """
    return current_state(landed, table).where(F.col(DELETED_AT).isNull())


class RawLayer:
    """Current-state tables by landed name (for example `salesorderheader`)."""

    def __init__(self, spark: SparkSession, landed_dir: str | None = None, *, catalog: bool = False):
        if landed_dir is None and not catalog:
            raise ValueError("give a landed folder or read from the catalog")
        self.spark = spark
        self.landed_dir = landed_dir
        self.catalog = catalog

    @classmethod
    def from_landed(cls, spark: SparkSession, landed_dir: str) -> "RawLayer":
        return cls(spark, landed_dir)

    @classmethod
    def from_catalog(cls, spark: SparkSession) -> "RawLayer":
        return cls(spark, catalog=True)

    def landed(self, table: str) -> DataFrame:
        if self.landed_dir is None:
            raise ValueError("this raw layer has no landed folder")
        return read_landed(self.spark, self.landed_dir, table)

    def table(self, table: str) -> DataFrame:
        if self.catalog:
            namespace, name = RAW_LOCATIONS[table]
            return self.spark.table(f"{namespace}.{name}")
        return current_state(self.landed(table), table)


class BothDays(RawLayer):
    """The raw layer of a landed folder after the day that follows it."""

    def __init__(self, spark: SparkSession, landed_dir: str):
        super().__init__(spark, landed_dir)
        self.later = read_later(spark, landed_dir)

    def landed(self, table: str) -> DataFrame:
        first = super().landed(table)
        return first.unionByName(self.later[table]) if table in self.later else first

    def table(self, table: str) -> DataFrame:
        first = super().landed(table)
        if table not in self.later:
            return current_state(first, table)
        return upsert(first, self.later[table], PRIMARY_KEYS[table])
