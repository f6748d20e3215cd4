import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from martwright.operators.basket import product_pairs
from martwright.operators.graph import connected_components
from martwright.operators.history import attribute_moves, value_intervals
from martwright.operators.quality import (
    Check,
    compare_tables,
    freshness,
    not_null,
    orphans,
    run_checks,
    unique,
)
from martwright.operators.sampling import stratified_sample
from martwright.plans import landed_reports as L


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in list(parent)}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_union_find(spark, seed):
    rnd = random.Random(seed)
    edges = [(rnd.randrange(60), rnd.randrange(60)) for _ in range(50)]
    # A long chain, so the result must not stop after a fixed number of rounds.
    edges += [(1000 + i, 1001 + i) for i in range(200)]
    # A hub joined to many nodes.
    edges += [(5000, 5001 + i) for i in range(300)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    want = _union_find(edges)
    assert got == want


def test_address_clusters_equal_union_find(spark, sf001):
    from martwright.sources.raw import RawLayer

    header = RawLayer.from_landed(spark, sf001).table("salesorderheader").collect()
    edges = []
    for r in header:
        edges.append((("c", r["customerid"]), ("a", r["billtoaddressid"])))
        if r["shiptoaddressid"] is not None:
            edges.append((("c", r["customerid"]), ("a", r["shiptoaddressid"])))
    comp = _union_find(edges)
    members = defaultdict(list)
    for node, root in comp.items():
        if node[0] == "c":
            members[root].append(node[1])
    want = {}
    for ids in members.values():
        for i in ids:
            want[i] = (min(ids), len(ids))
    got = {
        r["customerid"]: (r["cluster_id"], r["cluster_size"])
        for r in L.customer_address_clusters(spark, sf001).collect()
    }
    assert got == want


def test_address_clusters_take_any_bigint_id(spark, sf001, tmp_path):
    from martwright.sources.landed import read_landed

    big = 2**63 - 1
    header = read_landed(spark, sf001, "salesorderheader")
    one = header.orderBy("salesorderid", "_sdc_sequence").limit(1)
    orders = spark.createDataFrame([(1, big - 1, big), (2, big - 2, big), (3, big - 3, 7)], "o long, c long, a long")
    made = {"salesorderid": F.col("o"), "customerid": F.col("c"), "billtoaddressid": F.col("a"), "shiptoaddressid": F.lit(None)}
    rows = orders.join(F.broadcast(one)).withColumns({k: v.cast(header.schema[k].dataType) for k, v in made.items()})
    rows.select(*header.columns).write.parquet(f"{tmp_path}/salesorderheader.parquet")
    got = sorted(map(tuple, L.customer_address_clusters(spark, str(tmp_path)).collect()))
    assert got == [(big - 3, big - 3, 1), (big - 2, big - 2, 2), (big - 1, big - 2, 2)]


def test_product_pairs_equal_brute_force(spark):
    baskets = [(o, p) for o in range(40) for p in range(6) if (o + p) % 3 != 0] + [(1, 1), (2, 99)]
    df = spark.createDataFrame(baskets, "o long, p long")
    got = {
        (r["product_a"], r["product_b"]): (r["pair_orders"], r["orders_a"])
        for r in product_pairs(df, "o", "p", 5).collect()
    }
    sets = defaultdict(set)
    for o, p in baskets:
        sets[o].add(p)
    per = Counter(p for s in sets.values() for p in s)
    pairs = Counter((a, b) for s in sets.values() for a in s for b in s if a != b)
    want = {k: (n, per[k[0]]) for k, n in pairs.items() if n >= 5}
    assert got == want


def test_unique_and_not_null_on_repeats_and_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "v long")
    assert [tuple(r) for r in unique(df, "v").collect()] == [(1, 2)]
    assert not_null(df, "v").count() == 2
    report = run_checks({"t": df}, [Check("t", "v", "unique"), Check("t", "v", "not_null")])
    got = {r["check_name"]: (r["failures"], r["status"]) for r in report.collect()}
    assert got == {"unique": (1, "fail"), "not_null": (2, "fail")}


def test_orphans_ignore_nulls(spark):
    child = spark.createDataFrame([(1,), (2,), (None,), (3,)], "fk long")
    parent = spark.createDataFrame([(1,), (1,), (3,)], "pk long")
    assert [r[0] for r in orphans(child, "fk", parent, "pk").collect()] == [2]


def test_freshness_grades_and_empty_tables(spark):
    as_of = dt.datetime(2025, 2, 1)

    def t(hours):
        return as_of - dt.timedelta(hours=hours)

    tables = {
        "fresh": spark.createDataFrame([(t(3),), (t(30),)], "_sdc_received_at timestamp_ntz"),
        "stale": spark.createDataFrame([(t(20),)], "_sdc_received_at timestamp_ntz"),
        "old": spark.createDataFrame([(t(25),)], "_sdc_received_at timestamp_ntz"),
        "empty": spark.createDataFrame([], "_sdc_received_at timestamp_ntz"),
        "unstamped": spark.createDataFrame([(None,)], "_sdc_received_at timestamp_ntz"),
    }
    got = {
        r["table_name"]: (r["age_hours"], r["status"])
        for r in freshness(tables, as_of, dt.timedelta(hours=12), dt.timedelta(hours=24)).collect()
    }
    assert got == {
        "fresh": (3.0, "pass"),
        "stale": (20.0, "warn"),
        "old": (25.0, "error"),
        "empty": (None, "error"),
        "unstamped": (None, "error"),
    }


def test_compare_tables_counts_multiplicity_and_nulls(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k long, v string")
    b = spark.createDataFrame([(1, None), (2, "x"), (3, "y")], "k long, v string")
    row = compare_tables("t", a, b).first()
    assert (row["mart_rows"], row["gold_rows"], row["missing"], row["extra"], row["ok"]) == (
        3,
        3,
        1,
        1,
        False,
    )
    assert compare_tables("t", a, a).first()["ok"] is True
    other = spark.createDataFrame([(1, 2)], "k long, v long")
    assert compare_tables("t", a, other).first()["same_schema"] is False


def test_equal_tables_are_compared_without_dealing_out_their_rows(spark, tmp_path):
    spark.range(0, 50_000, 1, 4).selectExpr("id", "if(id % 3 = 0, null, id) v", "repeat('x', 50) text").write.parquet(f"{tmp_path}/t")
    table = spark.read.parquet(f"{tmp_path}/t")
    swapped = table.selectExpr("id", "if(id = 5, null, v) v", "if(id = 7, null, text) text")
    same = compare_tables("t", table, table)
    assert same.first()["ok"] is True
    row = compare_tables("t", table, swapped).first()
    assert (row["mart_rows"], row["gold_rows"], row["missing"], row["extra"], row["ok"]) == (50_000, 50_000, 2, 2, False)
    # Rows are grouped in full only behind the join that picks the groups that differ.
    plan = same._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan and plan.index("Aggregate [_row") < plan.index("LeftSemi")


def test_moves_and_intervals(spark):
    df = spark.createDataFrame(
        [(1, 1, 10), (1, 2, 10), (1, 3, None), (1, 4, None), (1, 5, 11), (1, 5, 11), (2, 1, 7)],
        "k long, _sdc_sequence long, t long",
    )
    moves = [tuple(r) for r in attribute_moves(df, "k", "t").collect()]
    assert moves == [(1, 2, 10, 11)]
    intervals = sorted(
        (tuple(r) for r in value_intervals(df, "k", "t").collect()), key=lambda r: (r[0], r[2])
    )
    assert intervals == [
        (1, 10, 1, 3, False),
        (1, None, 3, 5, False),
        (1, 11, 5, None, True),
        (2, 7, 1, None, True),
    ]


def test_stratified_sample_bounds_and_stability(spark, sf01):
    orders = L.stg_sales_orders(spark, sf01).select("order_id", "territory_id", "subtotal")
    sample = stratified_sample(orders, "territory_id", "order_id", 0.01, 7)
    again = stratified_sample(orders.repartition(5), "territory_id", "order_id", 0.01, 7)
    ids = [r[0] for r in sample.select("order_id").collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r[0] for r in again.select("order_id").collect()}
    sizes = {r[0]: r[1] for r in orders.groupBy("territory_id").count().collect()}
    kept = Counter(r[0] for r in sample.select("territory_id").collect())
    for group, n in sizes.items():
        assert kept[group] >= 1
        assert abs(kept[group] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_approximate_reports_within_tolerance(spark, sf01):
    orders = L.stg_sales_orders(spark, sf01)
    exact = {
        r[0]: r[1]
        for r in orders.groupBy(F.trunc("order_date", "month"))
        .agg(F.count_distinct("customer_id"))
        .collect()
    }
    approx = {r[0]: r[1] for r in L.approx_distinct_customers_by_month(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    q = {r["order_channel"]: r for r in L.approx_order_value_quantiles(spark, sf01).collect()}
    for channel, rows in orders.groupBy("order_channel").agg(F.collect_list("subtotal")).collect():
        values = sorted(float(v) for v in rows)
        n = len(values)
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            got = q[channel][col]
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n

    lines = L.stg_sales_order_detail(spark, sf01)
    n = lines.count()
    true = {r[0]: r[1] for r in lines.groupBy("product_id").count().collect()}
    hitters = {r[0]: r[1] for r in L.approx_top_products(spark, sf01).collect()}
    for pid, c in true.items():
        if c >= 0.01 * n:
            assert pid in hitters and abs(hitters[pid] - c) <= 0.005 * n
        if c < 0.005 * n:
            assert pid not in hitters


@pytest.mark.parametrize("n", [1, 4, 5, 7, 103])
def test_global_ntile_equals_window_ntile(spark, n):
    from pyspark.sql import Window

    from martwright.operators.ranking import global_ntile, global_rank

    rnd = random.Random(n)
    df = spark.createDataFrame([(i, rnd.randrange(5)) for i in range(n)], "id long, v long")
    order = [F.desc("v"), F.asc("id")]
    got = {r["id"]: r["t"] for r in global_ntile(df, order, 5, "t", partitions=3).collect()}
    want = {
        r["id"]: r["t"]
        for r in df.select("id", F.ntile(5).over(Window.orderBy(*order)).alias("t")).collect()
    }
    assert got == want
    ranks = {r["id"]: r["_rank"] for r in global_rank(df, order, partitions=4).collect()}
    expected = {
        r["id"]: r["rn"]
        for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("rn")).collect()
    }
    assert ranks == expected


def test_histories_of_a_key_with_thousands_of_versions(spark):
    rnd = random.Random(5)
    rows = [(1, s, rnd.choice([10, 11, None])) for s in range(4000)]
    rows += [(k, s, rnd.choice([1, 2])) for k in range(2, 40) for s in range(rnd.randrange(1, 6))]
    rows += rows[:500]  # made-up repeated deliveries of the same versions
    df = spark.createDataFrame(rows, "k long, _sdc_sequence long, t long")
    versions = sorted(set(rows))
    by_key = defaultdict(list)
    for k, s, t in versions:
        by_key[k].append((s, t))
    want_moves, want_intervals = {}, set()
    for k, vs in by_key.items():
        moves = sum(1 for (a, b) in zip(vs, vs[1:]) if a[1] != b[1])
        if moves:
            want_moves[k] = (moves, vs[0][1], vs[-1][1])
        starts = [vs[0]] + [b for a, b in zip(vs, vs[1:]) if a[1] != b[1]]
        for i, (s, t) in enumerate(starts):
            nxt = starts[i + 1][0] if i + 1 < len(starts) else None
            want_intervals.add((k, t, s, nxt, nxt is None))
    got_moves = {r[0]: (r[1], r[2], r[3]) for r in attribute_moves(df, "k", "t").collect()}
    assert got_moves == want_moves
    assert {tuple(r) for r in value_intervals(df, "k", "t").collect()} == want_intervals
