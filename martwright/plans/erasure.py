"""Erasure of deleted persons from every stored layer.

Customer accounts, orders and amounts stay; only what tells who the person was
goes: names, e-mail preference, contact and survey answers. Tables without such
data of a deleted person are left as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.lookup import DEFAULT_BROADCAST_ROWS, lookup_join
from martwright.plans.jobs import AUDIT, GOLD, MARTS
from martwright.schemas import DELETED_AT
from martwright.sources.erasure import PERSON, blanks, erased_persons, register_deleted
from martwright.sources.warehouse import Warehouse

#: Full name of a customer without a person.
NO_NAME = " "
QUARANTINES = {"invalid_demographics": "businessentityid", "customers_invalid_demographics": "person_id"}


def _store(warehouse: Warehouse, namespace: str, name: str, erased: DataFrame, differing: DataFrame) -> list[str]:
    """Store the erased form of a table if there are `differing` rows, and drop all earlier versions."""
    if differing.limit(1).count():
        warehouse.replace(erased, namespace, name, partition_by=warehouse.partitioning(namespace, name))
    return warehouse.drop_old_versions(namespace, name)


def _rewrite(warehouse: Warehouse, namespace: str, name: str, marked: DataFrame, change: dict[str, Column]) -> list[str]:
    """Change columns of a stored table. `marked` has its rows, once each, with what `change` needs besides.

    Each row is compared with its own erased form, so rows need not be matched up.
    """
    columns = warehouse.read(namespace, name).columns
    differs = reduce(Column.__or__, [~F.col(c).eqNullSafe(new) for c, new in change.items()])
    return _store(warehouse, namespace, name, marked.withColumns(change).select(*columns), marked.where(differs))


def erase_deleted_persons(warehouse: Warehouse) -> list[str]:
    """Erase the persons whose current raw row carries a deletion marker.

    Works on the raw person table, the customer dimensions and sales facts of the
    marts and gold layers, and the quarantined survey answers. Returns the folders
    of older versions that another run wrote: the data is gone once whoever is in
    charge of the storage has removed them. Running it again changes nothing.
    """
    register = register_deleted(warehouse)
    left = _rewrite(warehouse, *PERSON, *erased_persons(warehouse.read(*PERSON), register))
    gone = warehouse.read(*PERSON).where(F.col(DELETED_AT).isNotNull()).select(F.col("businessentityid").alias("_person"))
    for name, key in QUARANTINES.items():
        if warehouse.exists(AUDIT, name):
            rows, of_gone = warehouse.read(AUDIT, name), F.col(key) == F.col("_person")
            left += _store(warehouse, AUDIT, name, rows.join(gone, of_gone, "left_anti"), rows.join(gone, of_gone, "left_semi"))
    for layer in (MARTS, GOLD):
        if not warehouse.exists(layer, "dim_customer"):
            continue
        customers, erased = warehouse.read(layer, "dim_customer"), F.col("_person").isNotNull()
        marked = lookup_join(customers, gone, F.col("person_id") == F.col("_person"), max_rows=DEFAULT_BROADCAST_ROWS)
        change = blanks(marked, ["first_name", "last_name", "email_promotion", "demographics"], erased)
        change |= blanks(marked, ["full_name"], erased, NO_NAME)
        left += _rewrite(warehouse, layer, "dim_customer", marked, change)
        if warehouse.exists(layer, "fct_sales"):
            buyers = warehouse.read(layer, "dim_customer").join(gone, F.col("person_id") == F.col("_person"))
            buyers = buyers.select(F.col("customer_id").alias("_customer"))
            # The customers of erased persons are few beside the order lines: counted, then sent to them.
            fact, bought = warehouse.read(layer, "fct_sales"), F.col("customer_id") == F.col("_customer")
            lines = lookup_join(fact, buyers, bought, max_rows=DEFAULT_BROADCAST_ROWS)
            left += _rewrite(warehouse, layer, "fct_sales", lines, blanks(lines, ["customer_name"], F.col("_customer").isNotNull(), NO_NAME))
    return left
