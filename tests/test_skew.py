"""A hot order holding a third of all lines and a header delivered thousands of
times: results stay exact and adaptive execution splits the skewed join."""

import contextlib
import tempfile

from pyspark.sql import functions as F

from martwright.plans import expected_sql as X
from martwright.plans import landed_reports as L
from martwright.schemas import LANDED_TABLES
from martwright.sources.landed import read_landed
from tests.compare import assert_same


@contextlib.contextmanager
def _conf(spark, **settings):
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _skewed_copy(spark, folder):
    """Landed tables where one dated order receives extra lines equal to half
    the existing ones (a third of all lines) and one header row is delivered
    again 3,000 times. The extra rows are made up for the test."""
    out = tempfile.mkdtemp(prefix="skewed-")
    header = read_landed(spark, folder, "salesorderheader")
    hot = (
        header.where(F.col("orderdate").isNotNull())
        .agg(F.min("salesorderid"))
        .first()[0]
    )
    for t in LANDED_TABLES:
        df = read_landed(spark, folder, t)
        if t == "salesorderdetail":
            extra = (
                df.where(F.col("salesorderdetailid") % 2 == 0)
                .withColumn("salesorderdetailid", F.col("salesorderdetailid") + 10**12)
                .withColumn("salesorderid", F.lit(hot).cast("bigint"))
            )
            df = df.unionByName(extra)
        if t == "salesorderheader":
            latest = df.where(F.col("salesorderid") == hot).orderBy(F.desc("_sdc_sequence")).limit(1)
            copies = latest.crossJoin(spark.range(3000).select(F.lit(1).alias("_c"))).drop("_c")
            df = df.unionByName(copies)
        df.coalesce(1).write.parquet(f"{out}/{t}.parquet")
    return out


def test_skewed_inputs_stay_exact(spark, sf001):
    from martwright.operators.skew import hot_keys
    from martwright.plans.marts import Marts
    from martwright.sources.raw import RawLayer

    skewed = _skewed_copy(spark, sf001)
    raw = RawLayer.from_landed(spark, skewed)
    lines = raw.landed("salesorderdetail")
    hot = hot_keys(lines.select(F.col("salesorderid").alias("order_id")), "order_id", rows_per_task=500).collect()
    # The order holding a third of the lines is found and split over several salts.
    assert len(hot) == 1 and hot[0]["_salts"] > 1
    with _conf(
        spark,
        **{
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        },
    ):
        fact = Marts(raw, rows_per_task=200).fct_sales()
        assert_same(fact, X.FCT_SALES_SQL, skewed)
        plan = fact._jdf.queryExecution().executedPlan().toString()
        assert "_salt" in plan and "SortMergeJoin" in plan
        assert_same(L.raw_current_state(spark, skewed), X.RAW_CURRENT_STATE_SQL, skewed)
        assert_same(L.order_level_totals(spark, skewed), X.ORDER_LEVEL_TOTALS_SQL, skewed)
        assert_same(L.sales_by_territory_category_year(spark, skewed), X.SALES_BY_TERRITORY_CATEGORY_YEAR_SQL, skewed)


def test_only_keys_that_are_hot_are_salted(spark):
    """Large tables without a hot key take plain joins, which shuffle less."""
    from martwright.plans.marts import fact_hot_keys

    header = spark.range(100).select(F.col("id").alias("customerid"))
    lines = spark.range(100).select(F.col("id").alias("salesorderid"), F.lit(1).cast("bigint").alias("productid"))
    hot = fact_hot_keys(header, lines, rows_per_task=40)
    assert {key: [tuple(r) for r in df.collect()] for key, df in hot.items()} == {"product_id": [(1, 3)]}
