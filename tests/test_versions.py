"""Earlier versions of tables: restoring them, and leaving nothing of erased persons in them."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from martwright.plans import jobs
from martwright.plans.erasure import _rewrite, erase_deleted_persons
from martwright.plans.job_reports import fresh_warehouse, model_checks, restore_gold, run_checks
from martwright.plans.marts import run_date
from martwright.sources.ingest import load_raw_layer
from martwright.sources.warehouse import Warehouse


def _rows(df):
    return sorted(map(str, df.collect()))


def test_restore_uses_the_kept_files(spark):
    wh = fresh_warehouse(spark)
    wh.replace(spark.range(5), "gold", "t")
    wh.replace(spark.range(9).selectExpr("id", "'x' as more"), "gold", "t")
    for _ in range(2):
        wh.restore("gold", "t", 1)
        assert _rows(wh.read("gold", "t")) == _rows(spark.range(5))
        assert wh.folders("gold", "t") == ["_version=1"] and len(wh.versions("gold", "t")) == 3
    assert wh.read("gold", "t", 2).columns == ["id", "more"]


def test_gold_returns_to_the_first_version(spark, sf001):
    rows = restore_gold(spark, sf001).collect()
    assert {r["table_name"] for r in rows} == set(jobs.PUBLISHED_TABLES)
    assert all(r["matches"] for r in rows) and any(r["replaced_rows"] != r["restored_rows"] for r in rows)


def test_only_own_versions_are_deleted(spark):
    wh = fresh_warehouse(spark)
    wh.replace(spark.range(5), "gold", "t")
    later = Warehouse(spark, wh.root)
    later.replace(spark.range(6), "gold", "t")
    later.replace(spark.range(7), "gold", "t")
    assert later.drop_old_versions("gold", "t") == [f"{wh.path('gold', 't')}/_version=1"]
    assert later.read("gold", "t").count() == 7 and os.path.exists(f"{wh.path('gold', 't')}/_version=1")
    assert not os.path.exists(f"{wh.path('gold', 't')}/_version=2")


def test_erased_persons_are_gone_from_all_files(spark, odd, tmp_path):
    """One person of the odd tables gets a name made up for this test and a deletion marker."""
    folder, name = f"{tmp_path}/landed", "Zyxwvut-Madeup"
    shutil.copytree(odd, folder, copy_function=shutil.copyfile)
    os.chmod(folder, 0o755)
    person = spark.read.parquet(f"{odd}/person.parquet")
    buyers = spark.read.parquet(f"{odd}/salescustomer.parquet").where("personid is not null").select("personid")
    chosen = person.join(buyers, F.col("businessentityid") == F.col("personid"), "left_semi").agg(F.max("businessentityid")).first()[0]
    named = person.withColumn("lastname", F.when(F.col("businessentityid") == chosen, name).otherwise(F.col("lastname")))
    named = named.withColumn("demographics", F.when(F.col("businessentityid") == chosen, name).otherwise(F.col("demographics")))
    last = named.where(F.col("businessentityid") == chosen).orderBy(F.desc("_sdc_sequence")).limit(1)
    marker = last.withColumn("_sdc_sequence", F.col("_sdc_sequence") + 10**9).withColumn(
        "_sdc_deleted_at", F.lit("2025-01-31").cast("timestamp_ntz")
    )
    os.remove(f"{folder}/person.parquet")
    named.unionByName(marker).write.parquet(f"{folder}/person.parquet")

    wh = fresh_warehouse(spark)

    def refreshed():
        load_raw_layer(spark, folder, wh)
        raw = jobs.stored_raw(wh)
        jobs.build_marts(spark, raw, wh, run_date(raw.table("salesorderheader")))
        jobs.publish(spark, wh)
        tables = [(ns, t) for ns in os.listdir(wh.root) for t in wh.tables(ns[:-3])]
        return {f"{ns}/{t}": spark.read.parquet(f"{wh.root}/{ns}/{t}") for ns, t in tables}

    def holders(tables):
        """Tables with the name in any file, of whatever version."""
        return {t for t, df in tables.items() if df.where(F.to_json(F.struct("*")).contains(name)).count()}

    before = refreshed()
    assert {"raw_person.db/person", "marts.db/fct_sales", "gold.db/dim_customer"} <= holders(before)
    customers, lines = (wh.read("gold", t) for t in ("dim_customer", "fct_sales"))
    stats = lines.agg(F.count("*"), F.sum("line_total")).first()
    others = _rows(customers.where(~F.col("person_id").eqNullSafe(chosen)).drop("valid_from").where("person_id is null"))
    assert erase_deleted_persons(wh) == []
    assert erase_deleted_persons(wh) == []
    for again in (False, True):  # a refresh from the same landed files doesn't bring the data back
        tables = refreshed() if again else {t: spark.read.parquet(f"{wh.root}/{t}") for t in before}
        assert holders(tables) == set()
        dim, fact = wh.read("gold", "dim_customer"), wh.read("gold", "fct_sales")
        row = dim.where(F.col("person_id") == chosen).first()
        assert (row["first_name"], row["last_name"], row["full_name"]) == (None, None, " ")
        assert row["email_promotion"] is None and row["demographics"] is None
        assert fact.agg(F.count("*"), F.sum("line_total")).first() == stats
        assert _rows(dim.where("person_id is null").drop("valid_from")) == others


def test_one_model_is_checked_without_unrelated_tables(spark, sf001, tmp_path):
    for name in ("salescustomer", "person"):
        os.symlink(f"{sf001}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    assert [tuple(r)[:3] for r in model_checks(spark, str(tmp_path)).collect()] == [
        ("dim_customer", "customer_id", "unique"),
        ("dim_customer", "customer_id", "not_null"),
    ]
    every = run_checks(spark, sf001)
    for model in ("salesorderheader", "stg_production_product", "fct_sales"):
        assert _rows(model_checks(spark, sf001, model)) == _rows(every.where(F.col("table_name") == model))
    with pytest.raises(ValueError, match="no checks"):
        model_checks(spark, sf001, "nothing")


def test_rows_are_compared_with_their_own_erased_form(spark):
    wh = fresh_warehouse(spark)
    wh.replace(spark.createDataFrame([(1, "a"), (2, None), (2, None)], "k long, v string"), "gold", "t")
    blank = lambda key: {"v": F.when(F.col("k") == key, None).otherwise(F.col("v"))}
    stored = wh.read("gold", "t")
    _rewrite(wh, "gold", "t", stored, blank(2))
    assert wh.versions("gold", "t") == [1]
    _rewrite(wh, "gold", "t", stored, blank(1))
    assert _rows(wh.read("gold", "t").select("v").distinct()) == ["Row(v=None)"] and wh.read("gold", "t").count() == 3
