"""Calendar generation: date spines and calendar attributes.

Days are generated with `spark.range`, so a calendar of any length is split
across partitions instead of being built as one array in one row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CALENDAR_START = dt.date(2011, 1, 1)
HORIZON_MONTHS = 60


def date_spine(spark: SparkSession, start: dt.date, end: dt.date | None) -> DataFrame:
    """One row per day from `start` up to `end`, `end` excluded; no rows when
    `end` is missing or on or before `start`."""
    days = 0 if end is None else max((end - start).days, 0)
    return spark.range(0, days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day")
    )


def horizon(as_of: dt.date, months: int = HORIZON_MONTHS) -> dt.date:
    """`as_of` plus `months`, the same day clamped to the month's end."""
    month = as_of.month - 1 + months
    year = as_of.year + month // 12
    month = month % 12 + 1
    if month == 12:
        last = 31
    else:
        last = (dt.date(year, month + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(as_of.day, last))


def calendar_attributes(d: str | Column = "date_day") -> list[Column]:
    """Day, week, month, quarter and prior-year attributes of a date column.

    day_of_week counts Sunday as 1; the ISO fields count Monday as 1 and use
    ISO 8601 week numbers (2021-01-03 falls in week 53 of 2020).
    """
    c = F.col(d) if isinstance(d, str) else d
    return [
        c.alias("date_day"),
        F.date_format(c, "MMMM").alias("month"),
        F.year(c).alias("year"),
        F.dayofweek(c).alias("day_of_week"),
        (F.weekday(c) + 1).alias("day_of_week_iso"),
        F.dayofmonth(c).alias("day_of_month"),
        F.dayofyear(c).alias("day_of_year"),
        F.date_sub(c, F.dayofweek(c) - 1).alias("week_start_date"),
        F.weekofyear(c).alias("iso_week_of_year"),
        F.date_sub(c, F.weekday(c)).alias("iso_week_start_date"),
        F.month(c).alias("month_of_year"),
        F.quarter(c).alias("quarter_of_year"),
        F.trunc(c, "month").alias("month_start_date"),
        F.last_day(c).alias("month_end_date"),
        F.add_months(c, -12).alias("prior_year_date_day"),
    ]


def dim_date(spark: SparkSession, as_of: dt.date, start: dt.date = CALENDAR_START) -> DataFrame:
    """Calendar from `start` up to five years after `as_of` (that day excluded)."""
    return date_spine(spark, start, horizon(as_of)).select(*calendar_attributes("date_day"))
