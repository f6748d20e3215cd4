"""Data-quality assertions: uniqueness, missing values, broken references, freshness.

An assertion returns the offending rows (an empty result is a pass) or, in
the suite form, one summary row with its failure count. A suite of many
assertions is one union of small aggregates, so Spark runs it as a single job
and each table is scanned by the assertions that need it.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of `column` seen more than once, with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose `column` is NULL."""
    return df.where(F.col(column).isNull())


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows with a non-NULL `fk` that matches no parent `pk` (NULLs are not orphans)."""
    keys = parent.select(F.col(pk).alias("_parent_key")).distinct()
    return child.where(F.col(fk).isNotNull()).join(
        keys, F.col(fk) == F.col("_parent_key"), "left_anti"
    )


@dataclass(frozen=True)
class Check:
    """One assertion on one column of one named table."""

    table_name: str
    column_name: str
    check_name: str  # 'unique' or 'not_null'


def _table_counts(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """The failures of some checks of one table, from one pass over it.

    Rows are counted per value of the unique column, which also tells how many
    rows lack it or another column. There is at most one unique column.
    """
    keys = [c.column_name for c in checks if c.check_name == "unique"]
    lacking = {c: F.count_if(F.col(c).isNull()) for c in {c.column_name for c in checks}}
    if keys:
        (key,) = keys
        grouped = df.groupBy(F.col(key).alias("_key")).agg(
            F.count(F.lit(1)).alias("_n"), *[n.alias(f"_no_{c}") for c, n in lacking.items()]
        )
        repeated = F.count_if(F.col("_key").isNotNull() & (F.col("_n") > 1))
        counts = grouped.agg(repeated.alias("_repeated"), *[F.sum(f"_no_{c}").alias(f"_no_{c}") for c in lacking])
    else:
        counts = df.agg(*[n.alias(f"_no_{c}") for c, n in lacking.items()])
    rows = [
        F.struct(
            F.lit(c.table_name).alias("table_name"),
            F.lit(c.column_name).alias("column_name"),
            F.lit(c.check_name).alias("check_name"),
            F.coalesce("_repeated" if c.check_name == "unique" else f"_no_{c.column_name}", F.lit(0)).alias("failures"),
        )
        for c in checks
    ]
    return counts.select(F.inline(F.array(*rows)))


def run_checks(tables: Mapping[str, DataFrame], checks: Iterable[Check]) -> DataFrame:
    """One row per check: table, column, check, failures and 'pass' or 'fail'.

    The checks of a table share one pass over it; a further unique column takes
    another pass. Only tables that have checks are looked up in `tables`.
    """
    passes: dict[tuple[str, int], list[Check]] = {}
    uniques = Counter()
    for c in checks:
        if c.check_name not in ("unique", "not_null"):
            raise ValueError(f"unknown check {c.check_name!r}")
        number = uniques[c.table_name] if c.check_name == "unique" else 0
        uniques[c.table_name] += c.check_name == "unique"
        passes.setdefault((c.table_name, number), []).append(c)
    parts = [_table_counts(tables[table], group) for (table, _), group in passes.items()]
    return reduce(DataFrame.unionByName, parts).withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    )


def key_checks(table: str, key: str, not_null_only: Sequence[str] = ()) -> list[Check]:
    """`unique` and `not_null` on a key, plus `not_null` on further columns."""
    return [Check(table, key, "unique"), Check(table, key, "not_null")] + [
        Check(table, c, "not_null") for c in not_null_only
    ]


@dataclass(frozen=True)
class Relationship:
    child: str
    fk: str
    parent: str
    pk: str


def relationships(tables: Mapping[str, DataFrame], rels: Iterable[Relationship]) -> DataFrame:
    """Orphan count and status per child -> parent relationship.

    A child is read once for all its relationships: its rows are counted per
    foreign key, and the keys that no parent has are summed up.
    """
    rels = list(rels)
    keys, parents = [], []
    for child in dict.fromkeys(r.child for r in rels):
        own = [(i, r) for i, r in enumerate(rels) if r.child == child]
        pairs = F.array(*[F.struct(F.lit(i).alias("_rel"), F.col(r.fk).cast("string").alias("_key")) for i, r in own])
        keys.append(tables[child].select(F.inline(pairs)).groupBy("_rel", "_key").agg(F.count(F.lit(1)).alias("_n")))
    for i, r in enumerate(rels):
        parents.append(tables[r.parent].select(F.lit(i).alias("_rel"), F.col(r.pk).cast("string").alias("_key")))
    orphaned = (
        reduce(DataFrame.union, keys)
        .where("_key is not null")
        .join(reduce(DataFrame.union, parents), ["_rel", "_key"], "left_anti")
        .groupBy("_rel")
        .agg(F.sum("_n").alias("_n"))
    )
    names = [(i, f"{r.child}.{r.fk}", f"{r.parent}.{r.pk}") for i, r in enumerate(rels)]
    listed = orphaned.sparkSession.createDataFrame(names, "_rel int, child string, parent string")
    return (
        listed.join(orphaned, "_rel", "left")
        .select("child", "parent", F.coalesce("_n", F.lit(0)).alias("orphans"))
        .withColumn("status", F.when(F.col("orphans") == 0, F.lit("pass")).otherwise(F.lit("fail")))
    )


def freshness(
    tables: dict[str, DataFrame],
    as_of: dt.datetime,
    warn_after: dt.timedelta,
    error_after: dt.timedelta,
    loaded_at: str = "_sdc_received_at",
) -> DataFrame:
    """Age of each table's newest load, graded 'pass', 'warn' or 'error'.

    A table with no stamped row has no newest load and is graded 'error'.
    """
    warn_h = warn_after.total_seconds() / 3600
    error_h = error_after.total_seconds() / 3600
    parts = [
        df.agg(F.max(loaded_at).alias("newest_load")).select(
            F.lit(name).alias("table_name"), "newest_load"
        )
        for name, df in tables.items()
    ]
    age = F.timestamp_diff("MICROSECOND", F.col("newest_load"), F.lit(as_of).cast("timestamp_ntz"))
    return (
        reduce(DataFrame.unionByName, parts)
        .withColumn("age_hours", age.cast("double") / 3.6e9)
        .withColumn(
            "status",
            F.when(F.col("age_hours").isNull(), "error")
            .when(F.col("age_hours") <= warn_h, "pass")
            .when(F.col("age_hours") <= error_h, "warn")
            .otherwise("error"),
        )
    )


#: Groups of rows whose sums of hashes tell where two tables differ.
ROW_GROUPS = 4096


def _differing_groups(rows: DataFrame) -> DataFrame:
    """Groups in which the rows of two sides, `_side` 1 and -1, don't cancel out.

    For each group and side the rows' hashes are added up, so that tasks pass on a few
    numbers a group instead of rows. Halves of a hash are added, which can't overflow.
    """
    halves = [half for c in ("_hash", "_hash2") for half in (F.col(c).bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(c, 32))]
    sums = [F.sum(F.col("_side") * part).alias(f"_sum{i}") for i, part in enumerate([F.lit(1), *halves])]
    differs = reduce(Column.__or__, [F.col(f"_sum{i}") != 0 for i in range(len(sums))])
    return rows.groupBy("_group").agg(*sums).where(differs).select("_group")


def compare_tables(name: str, left: DataFrame, right: DataFrame) -> DataFrame:
    """Schema equality, row counts and multiset differences of two tables.

    `missing` counts rows of `left` absent from `right` and `extra` the
    reverse, both with multiplicity; NULLs compare equal. Rows are dealt into
    groups by a hash, and only groups whose sums of hashes differ between the
    tables are compared row by row, so equal tables are read but not shuffled.
    """
    same_schema = [(f.name, f.dataType) for f in left.schema.fields] == [
        (f.name, f.dataType) for f in right.schema.fields
    ]
    counts = left.agg(F.count(F.lit(1)).alias("mart_rows")).crossJoin(right.agg(F.count(F.lit(1)).alias("gold_rows")))
    if not same_schema:
        return counts.select(
            F.lit(name).alias("table_name"),
            F.lit(False).alias("same_schema"),
            "mart_rows",
            "gold_rows",
            F.lit(None).cast("bigint").alias("missing"),
            F.lit(None).cast("bigint").alias("extra"),
            F.lit(False).alias("ok"),
        )
    cols = [F.col(c) for c in left.columns]
    rows = left.select(F.struct(*cols).alias("_row"), F.lit(1).alias("_side")).union(
        right.select(F.struct(*cols).alias("_row"), F.lit(-1).alias("_side"))
    )
    # A hash passes over NULLs, so it also takes which columns are NULL. Within nested
    # values it can't tell where a NULL stands; tables with such columns are compared in full.
    if not any(isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) for f in left.schema.fields):
        values = [F.col("_row")[c] for c in left.columns]
        values += [v.isNull() for v in values]
        hashed = rows.withColumns({"_hash": F.xxhash64(*values), "_hash2": F.xxhash64(F.lit(1), *values)})
        hashed = hashed.withColumn("_group", F.pmod("_hash", F.lit(ROW_GROUPS)))
        rows = hashed.join(F.broadcast(_differing_groups(hashed)), "_group", "left_semi")
    surplus = rows.groupBy("_row").agg(F.sum("_side").alias("_n"))
    diff = surplus.agg(
        F.coalesce(F.sum(F.greatest("_n", F.lit(0))), F.lit(0)).alias("missing"),
        F.coalesce(F.sum(F.greatest(-F.col("_n"), F.lit(0))), F.lit(0)).alias("extra"),
    )
    return counts.crossJoin(diff).select(
        F.lit(name).alias("table_name"),
        F.lit(True).alias("same_schema"),
        *[F.col(c).cast("bigint").alias(c) for c in ("mart_rows", "gold_rows", "missing", "extra")],
    ).withColumn("ok", (F.col("missing") == 0) & (F.col("extra") == 0))
