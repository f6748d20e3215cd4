import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martwright.functions import calendar
from martwright.functions.columns import (
    as_date,
    discount_amount,
    full_name,
    is_json_text,
    json_or_null,
    line_discount,
    line_total,
    order_channel,
    surrogate_key,
)


def test_as_date_keeps_the_calendar_day(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 2, 29, 23, 59, 59, 999999),)], "ts timestamp_ntz"
    )
    assert df.select(as_date("ts")).first()[0] == dt.date(2024, 2, 29)


def test_order_channel_treats_null_as_reseller(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "f boolean")
    assert [r[0] for r in df.select(order_channel("f")).collect()] == [
        "Online",
        "Reseller",
        "Reseller",
    ]


def test_full_name_counts_null_parts_as_empty(spark):
    df = spark.createDataFrame(
        [("A", "B"), (None, "B"), ("A", None), (None, None)], "f string, l string"
    )
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["A B", " B", "A ", " "]


def test_money_is_exact_to_eight_places(spark):
    df = spark.createDataFrame(
        [(Decimal("1.2345"), Decimal("0.1234"), 3)],
        "p decimal(19,4), r decimal(19,4), q smallint",
    )
    row = df.select(
        discount_amount("p", "r").alias("d"),
        line_total("p", "r", "q").alias("t"),
        line_discount("p", "r", "q").alias("ld"),
    ).first()
    assert row["d"] == Decimal("0.15233730")
    assert row["t"] == Decimal("3.24648810")
    assert row["ld"] == Decimal("0.45701190")
    assert df.select(line_total("p", "r", "q")).schema[0].dataType.simpleString() == "decimal(38,8)"


def test_money_keeps_large_prices_exact(spark):
    df = spark.createDataFrame(
        [(Decimal("123456789012345.6789"), Decimal("0.9999"), 32767)],
        "p decimal(19,4), r decimal(19,4), q smallint",
    )
    row = df.select(line_total("p", "r", "q").alias("t")).first()
    expected = Decimal("123456789012345.6789") * 32767 * (1 - Decimal("0.9999"))
    assert row["t"] == expected.quantize(Decimal("0.00000001"))


def test_json_validity(spark):
    # Made-up demographics texts: valid, padded, XML, truncated, trailing text.
    texts = [
        '{"a": 1}',
        '  {"a": [1, 2]}  ',
        "<survey/>",
        '{"a": ',
        '{"a": 1} x',
        "",
        "NaN",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    # Made-up texts that would end the array or object they are tried in.
    tricky = ["1, 2", "1], [2", '1, "b": 2', '1}, {"a": 2', "'a'", "{} {}", "[1", "tru"]
    assert spark.createDataFrame([(t,) for t in tricky], "t string").where(is_json_text("t")).count() == 0
    assert "Python" not in df.select(is_json_text("t"))._jdf.queryExecution().toString()
    got = [tuple(r) for r in df.select(is_json_text("t"), json_or_null("t")).collect()]
    assert got == [
        (True, '{"a": 1}'),
        (True, '  {"a": [1, 2]}  '),
        (False, None),
        (False, None),
        (False, None),
        (False, None),
        (False, None),
        (None, None),
    ]


def test_surrogate_key_tells_null_from_empty(spark):
    df = spark.createDataFrame([(None, "a"), ("", "a"), ("a", None)], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key(["x", "y"])).collect()]
    assert len(set(keys)) == 3
    assert all(len(k) == 32 and k == k.lower() for k in keys)
    expected = spark.sql("select md5('_null_-a')").first()[0]
    assert keys[0] == expected


def test_calendar_attributes_of_a_week_53_sunday(spark):
    cal = calendar.dim_date(spark, dt.date(2020, 1, 1), start=dt.date(2021, 1, 3))
    row = cal.where(F.col("date_day") == dt.date(2021, 1, 3)).first()
    assert row["day_of_week"] == 1
    assert row["day_of_week_iso"] == 7
    assert row["iso_week_of_year"] == 53
    assert row["iso_week_start_date"] == dt.date(2020, 12, 28)
    assert row["week_start_date"] == dt.date(2021, 1, 3)
    assert row["month"] == "January"
    assert row["quarter_of_year"] == 1
    assert row["month_end_date"] == dt.date(2021, 1, 31)


def test_prior_year_of_a_leap_day_is_clamped(spark):
    cal = calendar.dim_date(spark, dt.date(2020, 1, 1), start=dt.date(2024, 2, 29))
    row = cal.where(F.col("date_day") == dt.date(2024, 2, 29)).first()
    assert row["prior_year_date_day"] == dt.date(2023, 2, 28)


def test_horizon_clamps_to_month_end():
    assert calendar.horizon(dt.date(2024, 2, 29)) == dt.date(2029, 2, 28)
    assert calendar.horizon(dt.date(2025, 2, 1)) == dt.date(2030, 2, 1)
    assert calendar.horizon(dt.date(2024, 1, 31), 1) == dt.date(2024, 2, 29)


def test_date_spine_is_empty_when_end_is_not_after_start(spark):
    start = dt.date(2011, 1, 1)
    assert calendar.date_spine(spark, start, start).count() == 0
    assert calendar.date_spine(spark, start, dt.date(2010, 1, 1)).count() == 0
    assert calendar.date_spine(spark, start, None).count() == 0
    days = calendar.date_spine(spark, start, dt.date(2011, 1, 4)).collect()
    assert [r[0] for r in days] == [dt.date(2011, 1, 1), dt.date(2011, 1, 2), dt.date(2011, 1, 3)]


def test_calendar_row_count_and_range(spark):
    cal = calendar.dim_date(spark, dt.date(2024, 1, 1))
    stats = cal.agg(F.count("*"), F.min("date_day"), F.max("date_day")).first()
    assert tuple(stats) == (6575, dt.date(2011, 1, 1), dt.date(2028, 12, 31))
