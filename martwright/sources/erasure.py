"""The register of erased persons, which every load obeys.

A person whom the source has deleted is erased: the raw layer keeps the row with
its key, metadata and deletion marker, but no personal data. The landed files
still hold earlier deliveries of the person, so the register records up to which
delivery it was erased, and a load blanks those deliveries again. A person whom
the source delivers anew, later and without a marker, is kept like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.schemas import DELETED_AT, SEQUENCE
from martwright.sources.warehouse import Warehouse

NAMESPACE, REGISTER = "audit", "erased_persons"
PERSON = ("raw_person", "person")
PERSONAL = ("title", "firstname", "middlename", "lastname", "emailpromotion", "demographics")


def blanks(df: DataFrame, columns: list[str], where: Column, value: object = None) -> dict[str, Column]:
    """Some columns of `df` with another value in the rows that match `where`."""
    return {c: F.when(where, F.lit(value)).otherwise(F.col(c)).cast(df.schema[c].dataType) for c in columns}


def erased_persons(person: DataFrame, register: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """The person table with what the register knows of each row, and its columns without erased data."""
    columns = [c for c in person.columns if c in PERSONAL or c.split("__")[0] == "contact"]
    known = register.select(F.col("businessentityid").alias("_id"), F.col("erased_through").alias("_through"))
    joined = person.join(known, F.col("businessentityid") == F.col("_id"), "left")
    erased = F.col("_through").isNotNull() & (F.col(DELETED_AT).isNotNull() | (F.col(SEQUENCE) <= F.col("_through")))
    return joined, blanks(joined, columns, erased)


def without_erased(person: DataFrame, register: DataFrame) -> DataFrame:
    """Rows of the person table, without personal data where the register says so."""
    joined, change = erased_persons(person, register)
    return joined.withColumns(change).select(*person.columns)


def load_without_erased(warehouse: Warehouse, person: DataFrame) -> DataFrame:
    """A batch of person deliveries as it may be stored in the warehouse."""
    if not warehouse.exists(NAMESPACE, REGISTER):
        return person
    return without_erased(person, warehouse.read(NAMESPACE, REGISTER))


def register_deleted(warehouse: Warehouse) -> DataFrame:
    """Enter the persons whose stored row has a deletion marker; returns the whole register."""
    deleted = warehouse.read(*PERSON).where(F.col(DELETED_AT).isNotNull())
    entries = deleted.select("businessentityid", F.col(SEQUENCE).alias("erased_through"))
    if warehouse.exists(NAMESPACE, REGISTER):
        known = warehouse.read(NAMESPACE, REGISTER)
        if not entries.subtract(known).limit(1).count():
            return known
        entries = known.union(entries).groupBy("businessentityid").agg(F.max("erased_through").alias("erased_through"))
    warehouse.replace(entries, NAMESPACE, REGISTER)
    return warehouse.read(NAMESPACE, REGISTER)
