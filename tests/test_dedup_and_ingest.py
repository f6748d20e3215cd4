import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.operators.dedup import latest_delivery, newest_load
from martwright.sources.ingest import flatten, stamp, stamp_after, upsert
from martwright.sources.landed import read_landed

D1 = dt.datetime(2025, 1, 1)
D2 = dt.datetime(2025, 1, 2)


def test_newest_load_prefers_null_then_newest(spark):
    df = spark.createDataFrame(
        [(1, D1, "a"), (1, D2, "b"), (2, D2, "c"), (2, None, "d")],
        "k long, loaded_at timestamp_ntz, v string",
    )
    got = {r["k"]: r["v"] for r in newest_load(df, ["k"], "loaded_at", ["v"]).collect()}
    assert got == {1: "b", 2: "d"}


rows = st.lists(
    st.tuples(st.integers(0, 5), st.integers(0, 3), st.sampled_from(["x", "y", None])),
    min_size=1,
    max_size=30,
)


@settings(max_examples=15, deadline=None)
@given(rows)
def test_newest_load_does_not_depend_on_partitioning(spark, data):
    df = spark.createDataFrame(
        [(k, D1 + dt.timedelta(days=t), v) for k, t, v in data],
        "k long, loaded_at timestamp_ntz, v string",
    )
    one = {tuple(r) for r in newest_load(df.coalesce(1), ["k"], "loaded_at", ["v"]).collect()}
    many = {
        tuple(r)
        for r in newest_load(df.repartition(7, "v"), ["k"], "loaded_at", ["v"]).collect()
    }
    assert one == many
    assert len(one) == len({k for k, _, _ in data})


def _batch(spark, rows):
    return spark.createDataFrame(rows, "id long, v string, _sdc_sequence long")


def test_upsert_replaces_adds_and_keeps(spark):
    first = upsert(None, _batch(spark, [(1, "a", 1), (2, "b", 2)]), ["id"])
    second = upsert(first, _batch(spark, [(2, "b2", 3), (3, "c", 4)]), ["id"])
    assert sorted(tuple(r) for r in second.collect()) == [(1, "a", 1), (2, "b2", 3), (3, "c", 4)]
    again = upsert(second, _batch(spark, [(2, "b2", 3), (3, "c", 4)]), ["id"])
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in second.collect())


def test_upsert_keeps_the_later_delivery_even_if_it_arrives_first(spark):
    state = upsert(None, _batch(spark, [(1, "new", 5)]), ["id"])
    late = upsert(state, _batch(spark, [(1, "old", 4)]), ["id"])
    assert [tuple(r) for r in late.collect()] == [(1, "new", 5)]


def test_upsert_rejects_null_keys(spark):
    import pytest

    with pytest.raises(ValueError):
        upsert(None, _batch(spark, [(None, "a", 1)]), ["id"])


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 50)), min_size=1, max_size=25))
def test_folding_batches_equals_one_pass(spark, data):
    deliveries = [(k, f"v{s}", s) for k, s in data]
    whole = latest_delivery(_batch(spark, deliveries), ["id"])
    half = len(deliveries) // 2
    state = None
    for part in (deliveries[:half], deliveries[half:]):
        if part:
            state = upsert(state, _batch(spark, part), ["id"])
    got = sorted((r["id"], r["_sdc_sequence"]) for r in state.collect())
    want = sorted((r["id"], r["_sdc_sequence"]) for r in whole.collect())
    assert got == want


def test_flatten_expands_four_levels_and_keeps_the_rest_as_json(spark):
    schema = (
        "id long, c struct<a: struct<b: struct<d: struct<e: struct<f: int>>, x: int>>,"
        " l: array<struct<n: string>>>"
    )
    df = spark.createDataFrame(
        [(1, {"a": {"b": {"d": {"e": {"f": 7}}, "x": 2}}, "l": [{"n": "p"}]}), (2, None)],
        schema,
    )
    flat = flatten(df)
    assert flat.columns == ["id", "c__a__b__d", "c__a__b__x", "c__l"]
    r1, r2 = sorted(flat.collect(), key=lambda r: r["id"])
    assert json.loads(r1["c__a__b__d"]) == {"e": {"f": 7}}
    assert r1["c__a__b__x"] == 2
    assert json.loads(r1["c__l"]) == [{"n": "p"}]
    assert r2["c__a__b__d"] is None and r2["c__l"] is None


def test_flattened_contact_parses_back_to_the_original(spark, sf001):
    person = read_landed(spark, sf001, "person").select("businessentityid", "_sdc_sequence", "contact")
    flat = flatten(person)
    geo_source = person.schema["contact"].dataType["address"].dataType["geo"].dataType["source"].dataType
    phones = person.schema["contact"].dataType["phones"].dataType
    back = flat.select(
        "businessentityid",
        "_sdc_sequence",
        F.from_json("contact__address__geo__source", geo_source).alias("src"),
        F.from_json("contact__phones", phones).alias("phones"),
    )
    orig = person.select(
        "businessentityid",
        "_sdc_sequence",
        F.col("contact.address.geo.source").alias("src"),
        F.col("contact.phones").alias("phones"),
    )
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_stamp_gives_distinct_sequences_after_existing(spark, sf001):
    landed = read_landed(spark, sf001, "product")
    snap = landed.drop("_sdc_received_at", "_sdc_sequence", "_sdc_deleted_at").repartition(4)
    stamped = stamp_after(snap, dt.datetime(2025, 2, 1, 3), landed)
    stats = stamped.agg(
        F.count("*").alias("n"),
        F.count_distinct("_sdc_sequence").alias("d"),
        F.min("_sdc_sequence").alias("lo"),
        F.count_distinct("_sdc_received_at").alias("times"),
        F.count_if(F.col("_sdc_deleted_at").isNotNull()).alias("deleted"),
    ).first()
    last = landed.agg(F.max("_sdc_sequence")).first()[0]
    assert stats["n"] == landed.count() == stats["d"]
    assert stats["lo"] > last
    assert stats["times"] == 1 and stats["deleted"] == 0


def test_stamp_without_history_starts_after_zero(spark):
    df = spark.range(5).withColumnRenamed("id", "k")
    seqs = [r[0] for r in stamp(df, D1).select("_sdc_sequence").collect()]
    assert len(set(seqs)) == 5 and min(seqs) >= 1
