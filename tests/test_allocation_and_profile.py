"""Exact allocation, column profiles, catalog publishing and recommendations."""

import random
import re
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.operators import allocation
from martwright.operators.allocation import allocate
from martwright.operators.profile import profile
from martwright.plans import jobs
from martwright.plans import landed_reports as L
from martwright.plans.job_reports import fresh_warehouse
from martwright.schemas import LANDED_TABLES
from martwright.sources.landed import read_landed
from martwright.sources.raw import RawLayer


def _parts(lines, amount):
    """Largest remainders in units of 0.0001; `lines` maps row ids to weights."""
    weights = {i: max(Fraction(w or 0), Fraction(0)) for i, w in lines.items()}
    if not sum(weights.values()):
        weights = dict.fromkeys(weights, Fraction(1))
    units, total = int(abs(amount) * 10_000), sum(weights.values())
    exact = {i: units * w / total for i, w in weights.items()}
    parts = {i: int(e) for i, e in exact.items()}
    for i in sorted(exact, key=lambda i: (parts[i] - exact[i], i))[: units - sum(parts.values())]:
        parts[i] += 1
    return {i: Decimal(p * (-1 if amount < 0 else 1)).scaleb(-4) for i, p in parts.items()}


def _expected(rows):
    groups, want = defaultdict(list), {}
    for row in rows:
        groups[row["order_id"]].append(row)
    for lines in groups.values():
        weights = {r["order_detail_id"]: r["line_total"] for r in lines}
        shares = [_parts(weights, lines[0][a]) for a in ("tax_amount", "freight")]
        want |= {i: tuple(s[i] for s in shares) for i in weights}
    return want


def test_allocated_amounts_add_up(spark, odd):
    fact = L.fct_sales(spark, odd).select("order_id", "order_detail_id", "line_total", "tax_amount", "freight")
    got = L.allocate_header_amounts(spark, odd)
    assert [(f.name, f.dataType.simpleString()) for f in got.schema] == [
        ("order_detail_id", "bigint"),
        ("order_id", "bigint"),
        ("line_total", "decimal(38,8)"),
        ("tax_share", "decimal(19,4)"),
        ("freight_share", "decimal(19,4)"),
    ]
    assert {r["order_detail_id"]: tuple(r)[3:] for r in got.collect()} == _expected(fact.collect())


@pytest.mark.parametrize("rows_per_task", [50, 10**6])
def test_large_groups_are_allocated_alike(spark, rows_per_task):
    """Made-up orders: ties, no weights, negative weights and amounts, and one of 300 lines."""
    amounts = {1: ("10.0001", "-3.3333"), 2: ("0.0002", "5"), 3: ("1", "0"), 4: ("99999.9999", "0.0007")}
    lines = [(4, i, Decimal(i % 7)) for i in range(300)] + [(1, 900 + i, Decimal("1.5")) for i in range(3)]
    lines += [(2, 910 + i, Decimal(0)) for i in range(3)] + [(3, 920, Decimal(-2)), (3, 921, Decimal("0.00000001")), (3, 922, None)]
    rows = [(o, i, w, *map(Decimal, amounts[o])) for o, i, w in lines]
    schema = "order_id long, order_detail_id long, line_total decimal(38,8), tax_amount decimal(19,4), freight decimal(19,4)"
    df = spark.createDataFrame(rows, schema)
    shares = {"tax_amount": "tax", "freight": "ship"}
    got = allocate(df, "order_id", "order_detail_id", "line_total", shares, rows_per_task).collect()
    assert {r["order_detail_id"]: (r["tax"], r["ship"]) for r in got} == _expected(df.collect())


def test_profile_counts_every_column(spark, odd):
    got = {(r["table_name"], r["column_name"]): r for r in L.profile_landed_tables(spark, odd).collect()}
    for table in LANDED_TABLES:
        df = read_landed(spark, odd, table)
        rows = df.collect()
        for field in df.schema.fields:
            row, values = got.pop((table, field.name)), [r[field.name] for r in rows if r[field.name] is not None]
            assert (row["row_count"], row["null_count"]) == (len(rows), len(rows) - len(values))
            if field.name == "contact":
                assert row[4:] == (None, None, None)
                continue
            distinct = len(set(values))
            assert abs(row["distinct_values"] - distinct) <= 0.05 * distinct
            if values:
                written = lambda v: re.sub(r"(\.\d*?)0+$", r"\1", str(v)) if isinstance(v, datetime) else str(v)
                ends = [f(values, key=lambda v: v.encode() if isinstance(v, str) else v) for f in (min, max)]
                assert [row["lowest"], row["highest"]] == [str(e).lower() if isinstance(e, bool) else written(e) for e in ends]
            else:
                assert (row["lowest"], row["highest"]) == (None, None)
    assert not got
    text = profile(spark.createDataFrame([("",), (None,), ("b",)], "t string"), "made_up").first()
    assert text[2:] == (3, 1, 2.0, "", "b")


def test_catalog_tables_are_replaced_and_read_back(spark, odd):
    wh = fresh_warehouse(spark)
    jobs.build_marts(spark, RawLayer.from_landed(spark, odd), wh, jobs.dt.date(2025, 2, 1))
    spark.sql("create namespace if not exists gold")
    spark.range(3).write.mode("overwrite").option("path", f"{wh.root}/other").saveAsTable("gold.dim_product")
    for _ in range(2):
        rows = jobs.publish_to_catalog(spark, wh).collect()
        assert {r["table_name"] for r in rows} == set(jobs.PUBLISHED_TABLES) and all(r["ok"] for r in rows)
        assert all(r["mart_rows"] == r["catalog_rows"] == spark.table(f"gold.{r['table_name']}").count() for r in rows)


def test_tasks_of_an_allocation_follow_its_rows(spark, monkeypatch):
    monkeypatch.setattr(allocation, "ROWS_PER_WINDOW_TASK", 10)
    df = spark.range(1000).selectExpr("id", "id div 4 g", "cast(1 as decimal(19,4)) w", "cast(10 as decimal(19,4)) tax")
    got = allocate(df, "g", "id", "w", {"tax": "share"})
    assert "REPARTITION_BY_NUM" in got._jdf.queryExecution().toString()
    assert got.rdd.getNumPartitions() == 100 and got.where("share = 2.5").count() == 1000
