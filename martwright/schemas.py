"""Declared schemas, primary keys and raw namespaces of the landed source tables.

A landed table is the union of every daily load of one operational table: each
row carries the loader's metadata (`_sdc_received_at`, `_sdc_sequence`,
`_sdc_deleted_at`). Reading with a declared schema instead of inferring one
keeps a drifting source from silently changing the types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

RECEIVED_AT = "_sdc_received_at"
SEQUENCE = "_sdc_sequence"
DELETED_AT = "_sdc_deleted_at"

_LONG = T.LongType()
_SHORT = T.ShortType()
_INT = T.IntegerType()
_STR = T.StringType()
_BOOL = T.BooleanType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(19, 4)
_DOUBLE = T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_METADATA = (("modifieddate", _TS), (RECEIVED_AT, _TS), (SEQUENCE, _LONG), (DELETED_AT, _TS))

CONTACT = _struct(
    ("email", _struct(("address", _STR), ("verified", _BOOL))),
    ("phones", T.ArrayType(_struct(("number", _STR), ("kind", _STR)))),
    (
        "address",
        _struct(
            ("line1", _STR),
            ("city", _STR),
            ("postal_code", _STR),
            (
                "geo",
                _struct(
                    ("lat", _DOUBLE),
                    ("lon", _DOUBLE),
                    ("source", _struct(("provider", _STR), ("meta", _struct(("accuracy", _INT))))),
                ),
            ),
        ),
    ),
)

LANDED_SCHEMAS: dict[str, T.StructType] = {
    "salesorderheader": _struct(
        ("salesorderid", _LONG),
        ("revisionnumber", _SHORT),
        ("orderdate", _TS),
        ("duedate", _TS),
        ("shipdate", _TS),
        ("status", _SHORT),
        ("onlineorderflag", _BOOL),
        ("customerid", _LONG),
        ("salespersonid", _LONG),
        ("territoryid", _LONG),
        ("billtoaddressid", _LONG),
        ("shiptoaddressid", _LONG),
        ("subtotal", _MONEY),
        ("taxamt", _MONEY),
        ("freight", _MONEY),
        ("totaldue", _MONEY),
        ("comment", _STR),
        *_METADATA,
    ),
    "salesorderdetail": _struct(
        ("salesorderdetailid", _LONG),
        ("salesorderid", _LONG),
        ("carriertrackingnumber", _STR),
        ("orderqty", _SHORT),
        ("productid", _LONG),
        ("specialofferid", _LONG),
        ("unitprice", _MONEY),
        ("unitpricediscount", _MONEY),
        *_METADATA,
    ),
    "salescustomer": _struct(
        ("customerid", _LONG),
        ("personid", _LONG),
        ("storeid", _LONG),
        ("territoryid", _LONG),
        ("accountnumber", _STR),
        *_METADATA,
    ),
    "person": _struct(
        ("businessentityid", _LONG),
        ("persontype", _STR),
        ("title", _STR),
        ("firstname", _STR),
        ("middlename", _STR),
        ("lastname", _STR),
        ("emailpromotion", _INT),
        ("demographics", _STR),
        ("contact", CONTACT),
        *_METADATA,
    ),
    "product": _struct(
        ("productid", _LONG),
        ("name", _STR),
        ("productnumber", _STR),
        ("makeflag", _BOOL),
        ("finishedgoodsflag", _BOOL),
        ("color", _STR),
        ("safetystocklevel", _SHORT),
        ("reorderpoint", _SHORT),
        ("standardcost", _MONEY),
        ("listprice", _MONEY),
        ("size", _STR),
        ("sizeunitmeasurecode", _STR),
        ("weightunitmeasurecode", _STR),
        ("weight", T.DecimalType(8, 2)),
        ("daystomanufacture", _INT),
        ("productline", _STR),
        ("class", _STR),
        ("style", _STR),
        ("productsubcategoryid", _LONG),
        ("sellstartdate", _TS),
        ("sellenddate", _TS),
        ("discontinueddate", _TS),
        *_METADATA,
    ),
    "productsubcategory": _struct(
        ("productsubcategoryid", _LONG),
        ("productcategoryid", _LONG),
        ("name", _STR),
        *_METADATA,
    ),
    "productcategory": _struct(
        ("productcategoryid", _LONG),
        ("name", _STR),
        *_METADATA,
    ),
    "salesterritory": _struct(
        ("territoryid", _LONG),
        ("name", _STR),
        ("countryregioncode", _STR),
        ("group", _STR),
        ("salesytd", _MONEY),
        ("saleslastyear", _MONEY),
        ("costytd", _MONEY),
        ("costlastyear", _MONEY),
        ("rowguid", _STR),
        *_METADATA,
    ),
    "specialofferproduct": _struct(
        ("specialofferid", _LONG),
        ("productid", _LONG),
        *_METADATA,
    ),
}

# Primary key of each landed table; the raw layer keeps one row per key.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "salesorderheader": ("salesorderid",),
    "salesorderdetail": ("salesorderdetailid",),
    "salescustomer": ("customerid",),
    "person": ("businessentityid",),
    "product": ("productid",),
    "productsubcategory": ("productsubcategoryid",),
    "productcategory": ("productcategoryid",),
    "salesterritory": ("territoryid",),
    "specialofferproduct": ("specialofferid", "productid"),
}

# Where each landed table goes in the raw layer: (namespace, table name).
RAW_LOCATIONS: dict[str, tuple[str, str]] = {
    "salesorderheader": ("raw_sales", "salesorderheader"),
    "salesorderdetail": ("raw_sales", "salesorderdetail"),
    "salesterritory": ("raw_sales", "salesterritory"),
    "specialofferproduct": ("raw_sales", "specialofferproduct"),
    "salescustomer": ("raw_sales", "customer"),
    "product": ("raw_production", "product"),
    "productsubcategory": ("raw_production", "productsubcategory"),
    "productcategory": ("raw_production", "productcategory"),
    "person": ("raw_person", "person"),
}

# Every namespace the load maps to, including the human-resources one that
# currently receives no table.
RAW_NAMESPACES: tuple[str, ...] = ("raw_sales", "raw_production", "raw_person", "raw_humanresources")

LANDED_TABLES: tuple[str, ...] = tuple(LANDED_SCHEMAS)
