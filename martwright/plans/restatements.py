"""How each daily load changed the net sales reported for earlier months.

Every version of an order or line was the current one from the load date that
brought it until the one that brought a newer version. A line counts for its
order's month while both versions are current, so each pair of versions adds an
amount at one load date and takes it back at another. Only these changes are
added up; no day's state is built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.columns import line_total


def _current_periods(landed: DataFrame, key: str, **kept: Column) -> DataFrame:
    """(key, kept columns, since, until): the load dates between which each version was current.

    A key has one row per load date at most, however often it was delivered. A version
    that came after a newer one was never current.
    """
    newest = F.max_by(F.struct(*(c.alias(n) for n, c in kept.items())), "_sdc_sequence")
    daily = (
        landed.where(F.col("_sdc_received_at").isNotNull())
        .groupBy(F.col(key).alias("key"), F.col("_sdc_received_at").cast("date").alias("since"))
        .agg(newest.alias("row"), F.max("_sdc_sequence").alias("sequence"))
    )
    by_date = Window.partitionBy("key").orderBy("since")
    before = F.max("sequence").over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    current = daily.withColumn("before", before).where("before is null or sequence > before")
    return current.select("key", "row.*", "since", F.lead("since").over(by_date).alias("until"))


def sales_restatements(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per load date and order month whose net sales that load changed.

    A month without priced lines has no net sales (null). The lines of an order are
    added up per pair of dates before they meet it, so a huge order stays small.
    """
    month = F.trunc(F.col("orderdate").cast("date"), "month")
    orders = _current_periods(headers, "salesorderid", order_month=month).where("order_month is not null")
    total = line_total("unitprice", "unitpricediscount", "orderqty")
    amounts = (
        _current_periods(lines, "salesorderdetailid", salesorderid=F.col("salesorderid"), total=total)
        .where("salesorderid is not null")
        .groupBy(F.col("salesorderid").alias("key"), F.col("since").alias("from"), F.col("until").alias("to"))
        .agg(F.sum("total").alias("amount"), F.count("total").alias("lines"))
        .where("lines > 0")
    )
    begin, end = F.greatest("since", "from"), F.least("until", "to")
    both = orders.join(amounts, "key").where(end.isNull() | (begin < end))
    steps = F.array(
        F.struct(begin.alias("load_date"), F.col("amount"), F.col("lines")),
        F.struct(end.alias("load_date"), (-F.col("amount")).alias("amount"), (-F.col("lines")).alias("lines")),
    )
    changes = (
        both.select("order_month", F.inline(steps))
        .where("load_date is not null")
        .groupBy("load_date", "order_month")
        .agg(F.sum("amount").alias("difference"), F.sum("lines").alias("lines"))
    )
    so_far = Window.partitionBy("order_month").orderBy("load_date")
    net = F.when(F.sum("lines").over(so_far) > 0, F.sum("difference").over(so_far))
    reported = changes.withColumn("net_sales", net).withColumn("prior_net_sales", F.lag("net_sales").over(so_far))
    return reported.where(~F.col("net_sales").eqNullSafe(F.col("prior_net_sales"))).select(
        "load_date", "order_month", "prior_net_sales", "net_sales", "difference"
    )


#: The same from the state at every load date, one by one.
SALES_RESTATEMENTS_SQL = """
with dates as (
  select cast(_sdc_received_at as date) as load_date from salesorderheader where _sdc_received_at is not null
  union select cast(_sdc_received_at as date) from salesorderdetail where _sdc_received_at is not null),
orders as (
  select load_date, salesorderid, orderdate from dates
  join salesorderheader on cast(_sdc_received_at as date) <= load_date
  qualify row_number() over (partition by load_date, salesorderid order by _sdc_sequence desc) = 1),
lines as (
  select load_date, salesorderid,
    cast(unitprice * orderqty * (1 - unitpricediscount) as decimal(38,8)) as line_total
  from dates join salesorderdetail on cast(_sdc_received_at as date) <= load_date
  qualify row_number() over (partition by load_date, salesorderdetailid order by _sdc_sequence desc) = 1),
monthly as (
  select load_date, cast(date_trunc('month', orderdate) as date) as order_month, sum(line_total) as net_sales
  from orders join lines using (load_date, salesorderid) where orderdate is not null group by all),
states as (
  select load_date, order_month, net_sales,
    lag(net_sales) over (partition by order_month order by load_date) as prior_net_sales
  from dates cross join (select distinct order_month from monthly) left join monthly using (load_date, order_month))
select load_date, order_month, prior_net_sales, net_sales,
  cast(coalesce(net_sales, 0) - coalesce(prior_net_sales, 0) as decimal(38,8)) as difference
from states where net_sales is distinct from prior_net_sales"""
