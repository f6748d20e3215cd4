"""Column expressions shared by the staging models and reports.

All are built-in Spark expressions, so no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
EXACT = T.DecimalType(38, 8)

# Stand-in for a NULL part of a surrogate key, so that NULL and '' differ.
NULL_KEY_PART = "_null_"


def as_date(c: str | Column) -> Column:
    """Calendar date of a timestamp without time zone (NULL stays NULL)."""
    return F.to_date(F.col(c) if isinstance(c, str) else c)


def order_channel(flag: str | Column) -> Column:
    """'Online' for a true online flag; 'Reseller' for false and for NULL."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return F.when(c, F.lit("Online")).otherwise(F.lit("Reseller"))


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, one space, last name; a NULL part counts as empty text."""
    f = F.col(first) if isinstance(first, str) else first
    la = F.col(last) if isinstance(last, str) else last
    return F.concat(F.coalesce(f, F.lit("")), F.lit(" "), F.coalesce(la, F.lit("")))


def discount_amount(price: str | Column, rate: str | Column) -> Column:
    """Per-unit discount: price times rate, exact to eight decimal places.

    A decimal(19,4) times a decimal(19,4) needs 39 digits, and Spark would
    drop a decimal place to fit 38; a rate narrowed to 18 digits keeps the
    product exact.
    """
    p = (F.col(price) if isinstance(price, str) else price).cast(MONEY)
    r = (F.col(rate) if isinstance(rate, str) else rate).cast(T.DecimalType(18, 4))
    return (p * r).cast(EXACT)


def line_total(price: str | Column, rate: str | Column, quantity: str | Column) -> Column:
    """Unrounded price x (1 - rate) x quantity, exact to eight places.

    Multiplying price by quantity first (25 digits) and the rate narrowed to
    11 digits keeps every intermediate within 38 digits, so no scale is lost.
    """
    p = (F.col(price) if isinstance(price, str) else price).cast(MONEY)
    r = (F.col(rate) if isinstance(rate, str) else rate).cast(T.DecimalType(11, 4))
    q = (F.col(quantity) if isinstance(quantity, str) else quantity).cast(T.ShortType())
    return ((p * q.cast(T.DecimalType(5, 0))) * (F.lit(1) - r)).cast(EXACT)


def line_discount(price: str | Column, rate: str | Column, quantity: str | Column) -> Column:
    """Exact discount of a whole line: price x rate x quantity."""
    p = (F.col(price) if isinstance(price, str) else price).cast(MONEY)
    r = (F.col(rate) if isinstance(rate, str) else rate).cast(T.DecimalType(11, 4))
    q = (F.col(quantity) if isinstance(quantity, str) else quantity).cast(T.DecimalType(5, 0))
    return ((p * q) * r).cast(EXACT)


def surrogate_key(parts: Sequence[str | Column], sep: str = "-") -> Column:
    """Lower-case hex MD5 of the parts' text joined by `sep`, NULL parts replaced
    by a sentinel; (NULL, a), ('', a) and (a, NULL) give three different keys."""
    texts = [
        F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit(NULL_KEY_PART))
        for p in parts
    ]
    return F.md5(F.concat_ws(sep, *texts))


def is_json_text(c: str | Column) -> Column:
    """True when the text is exactly one complete JSON value (surrounding white
    space allowed), False otherwise, NULL for NULL.

    Spark's JSON parser stops after the first value and accepts trailing text.
    As the only element of an array and as the only value of an object, the
    text has to end where its value ends.
    """
    col = F.col(c) if isinstance(c, str) else c
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    element = F.from_json(F.concat(F.lit("["), col, F.lit("]")), "array<string>", strict)
    value = F.from_json(F.concat(F.lit('{"a":'), col, F.lit("}")), "map<string,string>", strict)
    one = lambda parsed: F.coalesce(F.size(parsed) == 1, F.lit(False))
    return F.when(col.isNotNull(), one(element) & one(value))


def json_or_null(c: str | Column) -> Column:
    """The text unchanged when it is valid JSON, else NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(is_json_text(col), col)
