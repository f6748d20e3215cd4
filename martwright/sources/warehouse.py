"""Namespaces and tables of the warehouse: raw layer, marts and gold.

A table is a folder of Snappy Parquet files under one warehouse root. Every
write adds a version beside the earlier ones and, last of all, a small list of
the folders that the version consists of. The newest list is the table, so a
write that stops half-way changes nothing, a query may read the table it
replaces, and each row is written once.

* `replace` writes a whole new version.
* `update_partitions` writes only some partitions; the new version shares the
  other partitions' files with the one before.
* `restore` lists an earlier version's files again, without copying them.
* `drop_old_versions` leaves only the current version's files.

A table that was last written by `replace` is also registered in the session catalog,
as an external table of its namespace (`raw_sales.customer`, `gold.dim_product`). The
catalog holds one warehouse at a time; `read` always takes this warehouse's own table.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.session import child_names, default_warehouse, delete_folder, read_text, write_text

# Table defaults of the published layer: format and file compression.
GOLD_FORMAT = "parquet"
GOLD_COMPRESSION = "snappy"

# Version folders are named like partitions, so that Spark reads the folders of
# several versions as one table.
VERSION = "_version"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _content(folders: list[str], df: DataFrame, partition_by: Sequence[str]) -> dict:
    return {"folders": folders, "schema": df.schema.jsonValue(), "partition_by": list(partition_by)}


class Warehouse:
    """Namespaces and tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    @classmethod
    def default(cls, spark: SparkSession) -> "Warehouse":
        """The warehouse under the cluster's shared folder."""
        return cls(spark, default_warehouse(spark))

    def path(self, namespace: str, name: str) -> str:
        return f"{self.root}/{namespace}.db/{name}"

    def ensure_namespace(self, namespace: str, properties: dict[str, str] | None = None) -> None:
        """Create the namespace in the session catalog if it is missing."""
        props = ""
        if properties:
            inner = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
            props = f" WITH DBPROPERTIES ({inner})"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{namespace}` "
            f"LOCATION '{self.root}/{namespace}.db'{props}"
        )

    def tables(self, namespace: str) -> list[str]:
        """Names of the namespace's tables; none if nothing was ever written to it."""
        names = child_names(self.spark, f"{self.root}/{namespace}.db")
        return sorted(name for name in names if self.exists(namespace, name))

    def versions(self, namespace: str, name: str) -> list[int]:
        """Numbers of the table's complete versions, oldest first."""
        lists = child_names(self.spark, f"{self.path(namespace, name)}/_versions")
        return sorted(int(f[:-5]) for f in lists if f.endswith(".json"))

    def exists(self, namespace: str, name: str) -> bool:
        """True when the table has been written completely at least once."""
        return bool(self.versions(namespace, name))

    def _list(self, namespace: str, name: str, version: int | None = None) -> dict:
        if version is None:
            versions = self.versions(namespace, name)
            if not versions:
                raise FileNotFoundError(f"no complete table {namespace}.{name} under {self.root}")
            version = versions[-1]
        return json.loads(read_text(self.spark, f"{self.path(namespace, name)}/_versions/{version:08d}.json"))

    def folders(self, namespace: str, name: str, version: int | None = None) -> list[str]:
        """The folders, relative to the table's own, that a version consists of."""
        return self._list(namespace, name, version)["folders"]

    def partitioning(self, namespace: str, name: str) -> list[str]:
        """The columns that the table's files are laid out by."""
        return self._list(namespace, name)["partition_by"]

    def read(self, namespace: str, name: str, version: int | None = None) -> DataFrame:
        """The stored table: its current version, or an earlier one by number."""
        listed, base = self._list(namespace, name, version), self.path(namespace, name)
        schema = T.StructType.fromJson(listed["schema"])
        if not listed["folders"]:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema)
        if listed["folders"][0].count("/"):
            reader = reader.option("basePath", base)
        return reader.parquet(*[f"{base}/{folder}" for folder in listed["folders"]]).select(*schema.names)

    def _next_version(self, namespace: str, name: str) -> int:
        """A number that no version has, complete or not."""
        started = [int(c.split("=")[1]) for c in child_names(self.spark, self.path(namespace, name)) if "=" in c]
        return max([0, *started, *self.versions(namespace, name)]) + 1

    def _commit(self, namespace: str, name: str, number: int, content: dict) -> None:
        listed = f"{self.path(namespace, name)}/_versions/{number:08d}.json"
        write_text(self.spark, listed, json.dumps(content))
        self._written.add(listed)

    def _write(self, df: DataFrame, folder: str, partition_by: Sequence[str]) -> int:
        obs = Observation()
        self._written.add(folder)
        writer = (
            df.observe(obs, F.count(F.lit(1)).alias("rows"))
            .write.format(GOLD_FORMAT)
            .option("compression", GOLD_COMPRESSION)
        )
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(folder)
        return int(obs.get["rows"])

    def replace(
        self, df: DataFrame, namespace: str, name: str, *, partition_by: Sequence[str] = ()
    ) -> int:
        """Replace a table's data and schema with `df`; returns the rows written."""
        self.ensure_namespace(namespace)
        number = self._next_version(namespace, name)
        folder = f"{self.path(namespace, name)}/{VERSION}={number}"
        rows = self._write(df, folder, partition_by)
        parts = [f"{VERSION}={number}"]
        if len(partition_by) == 1:
            parts = [f"{parts[0]}/{c}" for c in child_names(self.spark, folder) if "=" in c]
        self._commit(namespace, name, number, _content(parts, df, partition_by))
        self.spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{name}`")
        self.spark.catalog.createTable(f"{namespace}.{name}", path=folder, source=GOLD_FORMAT)
        if partition_by:
            self.spark.catalog.recoverPartitions(f"{namespace}.{name}")
        return rows

    def update_partitions(
        self, df: DataFrame, namespace: str, name: str, partition: str, changed: Collection[object]
    ) -> int:
        """Replace the partitions whose value of the column `partition` is in `changed`
        with the rows of `df`, which holds no others; returns the rows written.

        All other partitions keep their files. A partition without rows in `df` is gone
        afterwards. The table is created if it is missing.
        """
        if not changed and self.exists(namespace, name):
            return 0
        current = self.folders(namespace, name) if self.exists(namespace, name) else []
        number = self._next_version(namespace, name)
        folder = f"{self.path(namespace, name)}/{VERSION}={number}"
        rows = self._write(df, folder, [partition])
        gone = {f"{partition}={NULL_PARTITION if value is None else value}" for value in changed}
        kept = [f for f in current if f.split("/")[1] not in gone]
        new = [f"{VERSION}={number}/{c}" for c in child_names(self.spark, folder) if "=" in c]
        self._commit(namespace, name, number, _content(kept + new, df, [partition]))
        self.spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{name}`")
        return rows

    def restore(self, namespace: str, name: str, version: int) -> None:
        """Make an earlier version the table again; its files are used as they are."""
        listed = self._list(namespace, name, version)
        if listed == self._list(namespace, name):
            return
        self._commit(namespace, name, self._next_version(namespace, name), listed)

    def drop_old_versions(self, namespace: str, name: str) -> list[str]:
        """Delete all files of the table that its current version doesn't use.

        Only what this object wrote is deleted. The others' paths are
        returned, for whoever is in charge of the storage to remove.
        """
        base, left = self.path(namespace, name), []
        current, versions = set(self.folders(namespace, name)), self.versions(namespace, name)
        used = {folder.split("/")[0] for folder in current}
        for version in [c for c in child_names(self.spark, base) if c.startswith(f"{VERSION}=")]:
            unused = [version]
            if version in used:
                parts = [f"{version}/{c}" for c in child_names(self.spark, f"{base}/{version}") if "=" in c]
                unused = [] if version in current else [p for p in parts if p not in current]
            for folder in unused:
                if f"{base}/{version}" in self._written:
                    delete_folder(self.spark, f"{base}/{folder}")
                else:
                    left.append(f"{base}/{folder}")
        for listed in [f"{base}/_versions/{number:08d}.json" for number in versions[:-1]]:
            if listed in self._written:
                delete_folder(self.spark, listed)
        return left


def query_gold(spark: SparkSession, sql: str, args: dict | None = None, **tables: DataFrame) -> DataFrame:
    """Run parameterised SQL over published tables.

    Values are bound as named parameters (`:name`), never spliced into the
    text; DataFrames passed by keyword are referenced as `{name}` in the text.
    """
    return spark.sql(sql, args=args or {}, **tables)
