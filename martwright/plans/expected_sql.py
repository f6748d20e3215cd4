"""Independent SQL statements of what the models and reports return.

Each constant is one complete query over the landed tables (registered as
views under their own names) in a portable SQL dialect that DuckDB runs. The
tests run them next to the Spark jobs and compare results as unordered bags.
They state the semantics only; the Spark jobs do not use them.
"""

from __future__ import annotations


def _raw(table: str, keys: str) -> str:
    return (
        f"select * from {table} qualify row_number() over "
        f"(partition by {keys} order by _sdc_sequence desc) = 1"
    )


_STAGING_CTES = f"""
raw_header as ({_raw("salesorderheader", "salesorderid")}),
raw_detail as ({_raw("salesorderdetail", "salesorderdetailid")}),
raw_customer as ({_raw("salescustomer", "customerid")}),
raw_person as ({_raw("person", "businessentityid")}),
raw_product as ({_raw("product", "productid")}),
raw_subcategory as ({_raw("productsubcategory", "productsubcategoryid")}),
raw_category as ({_raw("productcategory", "productcategoryid")}),
raw_territory as ({_raw("salesterritory", "territoryid")}),
stg_sales_orders as (
  select salesorderid as order_id, revisionnumber as revision_number,
    cast(orderdate as date) as order_date, cast(duedate as date) as due_date,
    cast(shipdate as date) as ship_date, status as order_status,
    case when onlineorderflag then 'Online' else 'Reseller' end as order_channel,
    customerid as customer_id, salespersonid as salesperson_id, territoryid as territory_id,
    billtoaddressid as bill_to_address_id, shiptoaddressid as ship_to_address_id,
    subtotal, taxamt as tax_amount, freight, totaldue as total_due,
    _sdc_received_at as loaded_at
  from raw_header where orderdate is not null),
stg_sales_order_detail as (
  select salesorderdetailid as order_detail_id, salesorderid as order_id,
    carriertrackingnumber as carrier_tracking_number, orderqty as quantity,
    productid as product_id, specialofferid as special_offer_id,
    unitprice as unit_price, unitpricediscount as unit_price_discount,
    cast(unitprice * unitpricediscount as decimal(38,8)) as discount_amount,
    cast(unitprice * orderqty * (1 - unitpricediscount) as decimal(38,8)) as line_total,
    _sdc_received_at as loaded_at
  from raw_detail where salesorderid is not null),
stg_person_customer as (
  select c.customerid as customer_id, c.personid as person_id, c.storeid as store_id,
    c.territoryid as territory_id, c.accountnumber as account_number,
    p.firstname as first_name, p.lastname as last_name,
    coalesce(p.firstname, '') || ' ' || coalesce(p.lastname, '') as full_name,
    p.emailpromotion as email_promotion,
    case when json_valid(p.demographics) then p.demographics end as demographics,
    c._sdc_received_at as loaded_at
  from raw_customer c left join raw_person p on c.personid = p.businessentityid),
stg_production_product as (
  select p.productid as product_id, p.name as product_name, p.productnumber as product_number,
    p.makeflag as make_flag, p.finishedgoodsflag as finished_goods_flag, p.color,
    p.standardcost as standard_cost, p.listprice as list_price, p.size, p.weight,
    p.productline as product_line, p.class as product_class, p.style as product_style,
    s.productsubcategoryid as subcategory_id, s.name as subcategory_name,
    c.productcategoryid as category_id, c.name as category_name,
    cast(p.sellstartdate as date) as sell_start_date,
    cast(p.sellenddate as date) as sell_end_date,
    cast(p.discontinueddate as date) as discontinued_date,
    p._sdc_received_at as loaded_at
  from raw_product p
  left join raw_subcategory s on p.productsubcategoryid = s.productsubcategoryid
  left join raw_category c on s.productcategoryid = c.productcategoryid),
dim_customer as (
  select * exclude (rn) rename (loaded_at as valid_from) from (
    select *, row_number() over (partition by customer_id order by loaded_at desc nulls first,
      person_id nulls last, store_id nulls last, territory_id nulls last,
      account_number nulls last, first_name nulls last, last_name nulls last,
      full_name nulls last, email_promotion nulls last, demographics nulls last) as rn
    from stg_person_customer) where rn = 1),
dim_product as (
  select * exclude (rn) rename (loaded_at as valid_from) from (
    select *, row_number() over (partition by product_id order by loaded_at desc nulls first,
      product_name nulls last, product_number nulls last, make_flag nulls last,
      finished_goods_flag nulls last, color nulls last, standard_cost nulls last,
      list_price nulls last, size nulls last, weight nulls last, product_line nulls last,
      product_class nulls last, product_style nulls last, subcategory_id nulls last,
      subcategory_name nulls last, category_id nulls last, category_name nulls last,
      sell_start_date nulls last, sell_end_date nulls last, discontinued_date nulls last) as rn
    from stg_production_product) where rn = 1),
dim_territory as (
  select territoryid as territory_id, name as territory_name,
    countryregioncode as country_region_code, "group" as sales_group,
    salesytd as sales_ytd, saleslastyear as sales_last_year, costytd as cost_ytd,
    costlastyear as cost_last_year, rowguid, modifieddate as modified_at,
    _sdc_received_at as loaded_at
  from raw_territory),
fct_sales as (
  select o.order_id, o.revision_number, o.order_date, o.due_date, o.ship_date,
    o.order_status, o.order_channel, o.customer_id, c.full_name as customer_name,
    c.territory_id as customer_territory_id, t.territory_name, t.sales_group,
    od.order_detail_id, od.product_id, p.product_name, p.category_name, p.subcategory_name,
    od.quantity, od.unit_price, od.unit_price_discount, od.discount_amount, od.line_total,
    o.subtotal, o.tax_amount, o.freight, o.total_due
  from stg_sales_orders o
  join stg_sales_order_detail od on o.order_id = od.order_id
  left join dim_customer c on o.customer_id = c.customer_id
  left join dim_product p on od.product_id = p.product_id
  left join dim_territory t on o.territory_id = t.territory_id)
"""


def _with(body: str) -> str:
    return f"with {_STAGING_CTES}\n{body}"


STG_SALES_ORDERS_SQL = _with("select * from stg_sales_orders")
STG_SALES_ORDER_DETAIL_SQL = _with("select * from stg_sales_order_detail")
STG_PERSON_CUSTOMER_SQL = _with("select * from stg_person_customer")
STG_PRODUCTION_PRODUCT_SQL = _with("select * from stg_production_product")
DIM_CUSTOMER_SQL = _with("select * from dim_customer")
DIM_PRODUCT_SQL = _with("select * from dim_product")
DIM_TERRITORY_SQL = _with("select * from dim_territory")
FCT_SALES_SQL = _with("select * from fct_sales")

SALES_BY_TERRITORY_CATEGORY_YEAR_SQL = _with(
    """select territory_name, category_name, cast(year(order_date) as int) as order_year,
  cast(sum(line_total) as decimal(38,8)) as net_sales, count(*) as line_count
from fct_sales group by all"""
)

ORDER_LEVEL_TOTALS_SQL = _with(
    """select order_id, any_value(order_date) as order_date, any_value(order_channel) as order_channel,
  any_value(customer_id) as customer_id, any_value(subtotal) as subtotal,
  any_value(tax_amount) as tax_amount, any_value(freight) as freight,
  any_value(total_due) as total_due, count(*) as line_count,
  cast(sum(line_total) as decimal(38,8)) as lines_total
from fct_sales group by order_id"""
)

HEADER_LINE_RECONCILIATION_SQL = _with(
    """select o.order_id, o.subtotal, l.lines_total,
  cast(o.subtotal - l.lines_total as decimal(38,8)) as difference
from stg_sales_orders o
join (select order_id, cast(sum(line_total) as decimal(38,8)) as lines_total
      from stg_sales_order_detail group by order_id) l on o.order_id = l.order_id
where abs(o.subtotal - l.lines_total) > 0.01"""
)

MONTHLY_SALES_BY_CHANNEL_SQL = _with(
    """select cast(date_trunc('month', order_date) as date) as month_start, order_channel,
  cast(sum(line_total) as decimal(38,8)) as net_sales, count(distinct order_id) as orders,
  cast(sum(line_total) as double) / count(distinct order_id) as avg_order_value
from fct_sales group by all"""
)

TOP_PRODUCTS_BY_REVENUE_SQL = _with(
    """select order_year, cast(rank as int) as rank, product_id, product_name, net_sales from (
  select *, row_number() over (partition by order_year order by net_sales desc, product_id) as rank
  from (select cast(year(order_date) as int) as order_year, product_id,
          max(product_name) as product_name,
          cast(sum(line_total) as decimal(38,8)) as net_sales
        from fct_sales group by all))
where rank <= 10"""
)

CATEGORY_ROLLUP_SQL = _with(
    """select cast(case grouping(category_name, subcategory_name, product_id)
         when 0 then 3 when 1 then 2 when 3 then 1 else 0 end as int) as level,
  category_name, subcategory_name, product_id,
  cast(sum(line_total) as decimal(38,8)) as net_sales, cast(sum(quantity) as bigint) as quantity
from fct_sales group by rollup (category_name, subcategory_name, product_id)"""
)

RUNNING_SALES_BY_TERRITORY_SQL = _with(
    """select territory_name, order_date, day_sales,
  cast(sum(day_sales) over (partition by territory_name, year(order_date) order by order_date
       rows between unbounded preceding and current row) as decimal(38,8)) as ytd_sales
from (select territory_name, order_date, cast(sum(line_total) as decimal(38,8)) as day_sales
      from fct_sales group by all)"""
)

DISCOUNT_BY_OFFER_SQL = _with(
    f"""select d.special_offer_id, count(*) as lines,
  cast(sum(d.unit_price * d.quantity * d.unit_price_discount) as decimal(38,8)) as discount_total,
  cast(sum(d.line_total) as decimal(38,8)) as net_sales,
  count(*) filter (where o.specialofferid is null) as unlisted_lines
from stg_sales_order_detail d
left join (select distinct specialofferid, productid from
  ({_raw("specialofferproduct", "specialofferid, productid")}) where _sdc_deleted_at is null) o
  on d.special_offer_id = o.specialofferid and d.product_id = o.productid
group by d.special_offer_id"""
)

LATE_SHIPMENTS_SQL = _with(
    """select territory_id, cast(year(order_date) as int) as order_year, count(*) as shipped,
  count(*) filter (where ship_date > due_date) as late,
  count(*) filter (where ship_date > due_date) / count(*) as late_share
from stg_sales_orders where ship_date is not null group by all"""
)

TERRITORY_MISMATCH_SQL = _with(
    """select o.territory_id as order_territory_id, f.customer_territory_id, count(*) as lines,
  cast(sum(f.line_total) as decimal(38,8)) as net_sales
from fct_sales f join stg_sales_orders o on f.order_id = o.order_id
where o.territory_id is not null and f.customer_territory_id is not null
  and o.territory_id <> f.customer_territory_id
group by all"""
)

CUSTOMER_ORDER_SUMMARY_SQL = _with(
    """select customer_id, max(customer_name) as customer_name,
  min(order_date) as first_order_date, max(order_date) as last_order_date,
  count(distinct order_id) as orders, cast(sum(line_total) as decimal(38,8)) as net_sales,
  cast(date '2025-01-01' - max(order_date) as int) as recency_days
from fct_sales group by customer_id"""
)

RFM_SEGMENTS_SQL = _with(
    """, s as (select customer_id, count(distinct order_id) as orders,
  cast(sum(line_total) as decimal(38,8)) as net_sales,
  cast(date '2025-01-01' - max(order_date) as int) as recency_days
from fct_sales group by customer_id),
q as (select customer_id,
  cast(ntile(5) over (order by recency_days desc, customer_id) as int) as r_score,
  cast(ntile(5) over (order by orders, customer_id) as int) as f_score,
  cast(ntile(5) over (order by net_sales, customer_id) as int) as m_score
from s)
select customer_id, r_score, f_score, m_score,
  cast(r_score * 100 + f_score * 10 + m_score as int) as rfm
from q"""
)

COHORT_RETENTION_SQL = _with(
    """, a as (select distinct customer_id, cast(date_trunc('month', order_date) as date) as month
  from stg_sales_orders where customer_id is not null),
f as (select customer_id, min(month) as cohort_month from a group by customer_id),
sz as (select cohort_month, count(*) as cohort_size from f group by cohort_month)
select f.cohort_month,
  cast(datediff('month', f.cohort_month, a.month) as int) as months_since,
  count(*) as customers, any_value(sz.cohort_size) as cohort_size,
  count(*) / any_value(sz.cohort_size) as retention
from a join f using (customer_id) join sz using (cohort_month)
group by 1, 2"""
)

SALESPERSON_PERFORMANCE_SQL = _with(
    """select *, cast(dense_rank() over (partition by order_year order by subtotal_sum desc) as int) as rank
from (select salesperson_id, cast(year(order_date) as int) as order_year, count(*) as orders,
        cast(sum(subtotal) as decimal(38,4)) as subtotal_sum
      from stg_sales_orders where salesperson_id is not null group by all)"""
)

HOT_KEY_SHARE_SQL = _with(
    """, p as (select product_id as id, count(*) as n from fct_sales group by 1),
c as (select customer_id as id, count(*) as n from fct_sales group by 1)
select 'product' as dimension, (select id from p order by n desc, id limit 1) as top_id,
  (select max(n) from p) as top_lines, (select max(n) from p) / (select sum(n) from p) as share
union all
select 'customer', (select id from c order by n desc, id limit 1),
  (select max(n) from c), (select max(n) from c) / (select sum(n) from c)"""
)

GOLD_SALES_FOR_TERRITORY_SQL = _with(
    """select cast(date_trunc('month', order_date) as date) as month_start,
  cast(sum(line_total) as decimal(38,8)) as net_sales, count(distinct order_id) as orders
from fct_sales where territory_name = 'Southbrook'
  and order_date between date '2023-01-01' and date '2024-12-31'
group by 1"""
)

SURROGATE_KEYS_SQL = _with(
    """select order_detail_id,
  md5(coalesce(cast(order_id as varchar), '_null_') || '-' ||
      coalesce(cast(order_detail_id as varchar), '_null_')) as sales_key
from stg_sales_order_detail"""
)

UNIQUE_CHECK_SQL = """select salesorderid, count(*) as n_records from salesorderheader
where salesorderid is not null group by 1 having count(*) > 1"""

NOT_NULL_CHECK_SQL = _with(
    "select salesorderid, customerid from raw_header where orderdate is null"
)

LABELLED_COUNTS_SQL = """select 'orders' as label, count(*) as row_count from salesorderheader where orderdate is not null
union all select 'order_lines', count(*) from salesorderdetail where salesorderid is not null
union all select 'customers', count(*) from salescustomer"""

RAW_CURRENT_STATE_SQL = _raw("salesorderheader", "salesorderid")

RAW_HARD_DELETE_SQL = f"""select salesorderdetailid, salesorderid, orderqty, productid, unitprice,
  unitpricediscount, _sdc_sequence
from ({_raw("salesorderdetail", "salesorderdetailid")}) where _sdc_deleted_at is null"""

CUSTOMER_LATEST_VERSION_SQL = """select customerid, personid, storeid, territoryid, accountnumber,
  _sdc_received_at as valid_from
from salescustomer qualify row_number() over (partition by customerid
  order by _sdc_received_at desc nulls first, _sdc_sequence desc) = 1"""

VALIDATE_DEMOGRAPHICS_SQL = f"""select businessentityid, demographics, 'not_json' as reason
from ({_raw("person", "businessentityid")})
where demographics is not null and not json_valid(demographics)"""

DATE_SPINE_SQL = """select cast(d as date) as date_day
from (select max(cast(orderdate as date)) + 1 as e from salesorderheader) b,
  range(date '2011-01-01', b.e, interval 1 day) t(d)"""

WEEKDAY_SALES_SQL = _with(
    """select cast(isodow(order_date) as int) as day_of_week_iso, order_channel,
  cast(sum(line_total) as decimal(38,8)) as net_sales, count(distinct order_id) as orders
from fct_sales group by all"""
)

CUSTOMER_TERRITORY_MOVES_SQL = """with d as (select distinct * from salescustomer),
s as (select customerid, territoryid, _sdc_sequence,
  lag(territoryid) over (partition by customerid order by _sdc_sequence) as prev,
  row_number() over (partition by customerid order by _sdc_sequence) as rn
  from d)
select customerid,
  cast(count(*) filter (where rn > 1 and prev is distinct from territoryid) as int) as moves,
  arg_min_null(territoryid, _sdc_sequence) as first_territory,
  arg_max_null(territoryid, _sdc_sequence) as last_territory
from s group by customerid
having count(*) filter (where rn > 1 and prev is distinct from territoryid) > 0"""

PRODUCT_PRICE_HISTORY_SQL = """with d as (select distinct productid, listprice, _sdc_sequence from product),
s as (select *, lag(listprice) over (partition by productid order by _sdc_sequence) as prev from d),
v as (select productid, listprice as list_price, _sdc_sequence as valid_from from s
      where prev is null or prev <> listprice)
select productid, list_price, valid_from,
  lead(valid_from) over (partition by productid order by valid_from) as valid_to,
  lead(valid_from) over (partition by productid order by valid_from) is null as is_current
from v"""

DELIVERY_ANOMALIES_SQL = "\nunion all\n".join(
    f"""select '{t}' as table_name, count(*) as rows,
  (select count(*) from (select distinct {k} from {t})) as keys,
  count(*) - (select count(*) from (select distinct {k}, _sdc_sequence from {t})) as repeats,
  (select count(*) from (select {k}, arg_max(modifieddate, _sdc_sequence) as last_mod,
      max(modifieddate) as max_mod from {t} group by {k}) where last_mod < max_mod) as late_versions,
  (select count(*) from ({_raw(t, k)}) where _sdc_deleted_at is not null) as deleted_keys,
  count(*) filter (where _sdc_received_at is null) as unstamped
from {t}"""
    for t, k in [
        ("salesorderheader", "salesorderid"),
        ("salesorderdetail", "salesorderdetailid"),
        ("salescustomer", "customerid"),
        ("person", "businessentityid"),
        ("product", "productid"),
        ("specialofferproduct", "specialofferid, productid"),
    ]
)


FRESHNESS_CHECK_SQL = "\nunion all\n".join(
    f"""select '{t}' as table_name, max(_sdc_received_at) as newest_load,
  date_diff('microsecond', max(_sdc_received_at), timestamp '2025-02-01 00:00:00') / 3.6e9 as age_hours,
  case when max(_sdc_received_at) is null then 'error'
       when date_diff('microsecond', max(_sdc_received_at), timestamp '2025-02-01 00:00:00') <= 12 * 3.6e9 then 'pass'
       when date_diff('microsecond', max(_sdc_received_at), timestamp '2025-02-01 00:00:00') <= 24 * 3.6e9 then 'warn'
       else 'error' end as status
from ({_raw(t, k)})"""
    for t, k in [
        ("salesorderheader", "salesorderid"),
        ("salesorderdetail", "salesorderdetailid"),
        ("salescustomer", "customerid"),
        ("person", "businessentityid"),
        ("product", "productid"),
    ]
)

STREAM_ORDER_CHANGES_SQL = f"""select salesorderid, status, revisionnumber, shipdate, _sdc_sequence,
  _sdc_deleted_at is not null as is_deleted
from ({_raw("salesorderheader", "salesorderid")})"""

STREAM_LINE_DEDUP_SQL = """select distinct salesorderdetailid, _sdc_sequence, orderqty, _sdc_received_at
from salesorderdetail"""

STREAM_DAILY_SALES_SQL = _with(
    """select o.order_date, o.order_channel, cast(sum(d.line_total) as decimal(38,8)) as net_sales,
  count(*) as lines
from stg_sales_orders o join (
  select salesorderid as order_id,
    cast(unitprice * orderqty * (1 - unitpricediscount) as decimal(38,8)) as line_total
  from raw_detail) d on o.order_id = d.order_id
group by all"""
)


_CALENDAR = """calendar as (
  select cast(d as date) as date_day from (
    select cast(max(modifieddate) as date) as as_of from salesorderheader) a,
    range(date '2011-01-01', cast(a.as_of + interval 60 month as date), interval 1 day) t(d))"""

DIM_DATE_SQL = f"""with {_CALENDAR}
select date_day, monthname(date_day) as month, cast(year(date_day) as int) as year,
  cast(dayofweek(date_day) + 1 as int) as day_of_week,
  cast(isodow(date_day) as int) as day_of_week_iso,
  cast(day(date_day) as int) as day_of_month,
  cast(dayofyear(date_day) as int) as day_of_year,
  cast(date_day - cast(dayofweek(date_day) as int) as date) as week_start_date,
  cast(weekofyear(date_day) as int) as iso_week_of_year,
  cast(date_day - cast(isodow(date_day) - 1 as int) as date) as iso_week_start_date,
  cast(month(date_day) as int) as month_of_year,
  cast(quarter(date_day) as int) as quarter_of_year,
  cast(date_trunc('month', date_day) as date) as month_start_date,
  last_day(date_day) as month_end_date,
  cast(date_day - interval 12 month as date) as prior_year_date_day
from calendar"""

YOY_SALES_BY_TERRITORY_SQL = _with(
    """, m as (select territory_name, cast(year(order_date) as int) as year,
    cast(month(order_date) as int) as month_of_year,
    cast(sum(line_total) as decimal(38,8)) as sales
  from fct_sales group by all),
months as (select cast(year(d) as int) as year, cast(month(d) as int) as month_of_year
  from range(date '2019-01-01', date '2025-01-01', interval 1 month) r(d)),
grid as (select t.territory_name, months.year, months.month_of_year
  from (select distinct territory_name from fct_sales) t cross join months),
filled as (
  select g.territory_name, g.year, g.month_of_year,
    coalesce(m.sales, cast(0 as decimal(38,8))) as sales
  from grid g left join m on g.territory_name is not distinct from m.territory_name
    and g.year = m.year and g.month_of_year = m.month_of_year
  union all
  select * from m where m.year * 100 + m.month_of_year not between 201901 and 202412)
select f.territory_name, f.year, f.month_of_year, f.sales, p.sales as prior_sales,
  case when p.sales is null or p.sales = 0 then null
       else cast(f.sales - p.sales as double) / cast(p.sales as double) end as growth
from filled f left join filled p on f.territory_name is not distinct from p.territory_name
  and p.year = f.year - 1 and p.month_of_year = f.month_of_year"""
)

# The forty standing assertions: (table, column, check), in the order they are listed.
_KEY_CHECKS = [
    ("salesorderheader", "raw_header", "salesorderid", ["orderdate"]),
    ("salesorderdetail", "raw_detail", "salesorderdetailid", []),
    ("product", "raw_product", "productid", []),
    ("person", "raw_person", "businessentityid", []),
    ("customer", "raw_customer", "customerid", []),
    ("stg_sales_orders", "stg_sales_orders", "order_id", ["order_date", "customer_id"]),
    ("stg_sales_order_detail", "stg_sales_order_detail", "order_detail_id", ["order_id", "product_id", "quantity"]),
    ("stg_person_customer", "stg_person_customer", "customer_id", []),
    ("stg_production_product", "stg_production_product", "product_id", ["product_name"]),
    ("dim_customer", "dim_customer", "customer_id", []),
    ("dim_product", "dim_product", "product_id", ["product_name"]),
    ("dim_date", "calendar", "date_day", []),
    ("dim_territory", "dim_territory", "territory_id", ["territory_name"]),
    ("fct_sales", "fct_sales", "order_detail_id", ["order_date", "product_id", "quantity"]),
]


def _check_rows() -> str:
    parts = []
    for name, cte, key, extra in _KEY_CHECKS:
        parts.append(
            f"select '{name}' as table_name, '{key}' as column_name, 'unique' as check_name, "
            f"(select count(*) from (select {key} from {cte} where {key} is not null "
            f"group by {key} having count(*) > 1)) as failures"
        )
        for col in [key, *extra]:
            parts.append(
                f"select '{name}', '{col}', 'not_null', "
                f"(select count(*) from {cte} where {col} is null)"
            )
    return "\nunion all\n".join(parts)


RUN_CHECKS_SQL = _with(
    f""", {_CALENDAR},
checks as ({_check_rows()})
select table_name, column_name, check_name, cast(failures as bigint) as failures,
  case when failures = 0 then 'pass' else 'fail' end as status
from checks"""
)

TRANSFORM_BUILD_MARTS_SQL = RUN_CHECKS_SQL

DAILY_REFRESH_SQL = _with(
    f""", {_CALENDAR},
checks as ({_check_rows()})
select table_name, column_name, check_name, cast(failures as bigint) as failures
from checks where failures > 0"""
)

RELATIONSHIPS_CHECK_SQL = _with(
    """, rels as (
  select 'fct_sales.customer_id' as child, 'dim_customer.customer_id' as parent,
    (select count(*) from fct_sales c where c.customer_id is not null
       and not exists (select 1 from dim_customer p where p.customer_id = c.customer_id)) as orphans
  union all select 'fct_sales.product_id', 'dim_product.product_id',
    (select count(*) from fct_sales c where c.product_id is not null
       and not exists (select 1 from dim_product p where p.product_id = c.product_id))
  union all select 'stg_sales_orders.territory_id', 'dim_territory.territory_id',
    (select count(*) from stg_sales_orders c where c.territory_id is not null
       and not exists (select 1 from dim_territory p where p.territory_id = c.territory_id))
  union all select 'stg_sales_order_detail.order_id', 'stg_sales_orders.order_id',
    (select count(*) from stg_sales_order_detail c where c.order_id is not null
       and not exists (select 1 from stg_sales_orders p where p.order_id = c.order_id))
  union all select 'stg_production_product.subcategory_id', 'productsubcategory.productsubcategoryid',
    (select count(*) from stg_production_product c where c.subcategory_id is not null
       and not exists (select 1 from raw_subcategory p where p.productsubcategoryid = c.subcategory_id))
  union all select 'product.productsubcategoryid', 'productsubcategory.productsubcategoryid',
    (select count(*) from raw_product c where c.productsubcategoryid is not null
       and not exists (select 1 from raw_subcategory p where p.productsubcategoryid = c.productsubcategoryid))
  union all select 'productsubcategory.productcategoryid', 'productcategory.productcategoryid',
    (select count(*) from raw_subcategory c where c.productcategoryid is not null
       and not exists (select 1 from raw_category p where p.productcategoryid = c.productcategoryid)))
select child, parent, cast(orphans as bigint) as orphans,
  case when orphans = 0 then 'pass' else 'fail' end as status
from rels"""
)

_RAW_TABLES = [
    ("raw_sales", "salesorderheader", "salesorderheader", "salesorderid"),
    ("raw_sales", "salesorderdetail", "salesorderdetail", "salesorderdetailid"),
    ("raw_sales", "customer", "salescustomer", "customerid"),
    ("raw_person", "person", "person", "businessentityid"),
    ("raw_production", "product", "product", "productid"),
    ("raw_production", "productsubcategory", "productsubcategory", "productsubcategoryid"),
    ("raw_production", "productcategory", "productcategory", "productcategoryid"),
    ("raw_sales", "salesterritory", "salesterritory", "territoryid"),
    ("raw_sales", "specialofferproduct", "specialofferproduct", "specialofferid, productid"),
]

INGEST_RAW_LAYER_SQL = "\nunion all\n".join(
    f"select '{ns}' as schema_name, '{name}' as table_name, "
    f"(select count(*) from (select distinct {key} from {landed})) as row_count"
    for ns, name, landed, key in _RAW_TABLES
)

LOAD_AUDIT_SQL = f"""with t as ({INGEST_RAW_LAYER_SQL})
select ns.schema_name, cast(count(t.table_name) as bigint) as table_count,
  cast(coalesce(sum(t.row_count), 0) as bigint) as row_count
from (values ('raw_sales'), ('raw_production'), ('raw_person'), ('raw_humanresources')) ns(schema_name)
left join t on t.schema_name = ns.schema_name
group by ns.schema_name"""

TABLE_STATS_SQL = _with(
    """select 'dim_customer' as table_name, 11 as column_count, (select count(*) from dim_customer) as row_count
union all select 'dim_product', 21, (select count(*) from dim_product)
union all select 'dim_territory', 11, (select count(*) from dim_territory)
union all select 'fct_sales', 26, (select count(*) from fct_sales)"""
)

PUBLISH_GOLD_SQL = _with(
    """select 'dim_customer' as table_name, (select count(*) from dim_customer) as row_count, true as matches
union all select 'dim_product', (select count(*) from dim_product), true
union all select 'dim_territory', (select count(*) from dim_territory), true
union all select 'fct_sales', (select count(*) from fct_sales), true"""
)

VERIFY_PUBLISH_SQL = _with(
    """select 'fct_sales' as table_name, true as same_schema, count(*) as mart_rows,
  count(*) as gold_rows, cast(0 as bigint) as missing, cast(0 as bigint) as extra, true as ok
from fct_sales"""
)

EXPORT_SALES_CSV_SQL = SALES_BY_TERRITORY_CATEGORY_YEAR_SQL

INCREMENTAL_FACT_REFRESH_SQL = _with(
    """select order_detail_id, order_id, quantity, line_total, customer_name, product_name
from fct_sales"""
)

PRODUCT_PAIRS_SQL = _with(
    """, b as (select distinct order_id, product_id from fct_sales where product_id is not null),
pa as (select product_id, count(*) as n from b group by product_id),
pr as (select x.product_id as product_a, y.product_id as product_b, count(*) as pair_orders
  from b x join b y on x.order_id = y.order_id and x.product_id <> y.product_id
  group by 1, 2 having count(*) >= 20)
select pr.product_a, pr.product_b, pr.pair_orders, pa.n as orders_a,
  pr.pair_orders / pa.n as confidence
from pr join pa on pr.product_a = pa.product_id"""
)

CUSTOMER_HISTORY_SQL = """with d as (
  select distinct customerid, personid, storeid, territoryid, accountnumber, _sdc_sequence
  from salescustomer),
s as (select *, lag(struct_pack(personid, storeid, territoryid, accountnumber))
        over (partition by customerid order by _sdc_sequence) as prev,
      row_number() over (partition by customerid order by _sdc_sequence) as rn
  from d),
v as (select customerid, personid, storeid, territoryid, accountnumber, _sdc_sequence as valid_from
  from s where rn = 1
     or prev is distinct from struct_pack(personid, storeid, territoryid, accountnumber))
select *, lead(valid_from) over (partition by customerid order by valid_from) as valid_to,
  lead(valid_from) over (partition by customerid order by valid_from) is null as is_current
from v"""

GOLD_QUARTER_SALES_SQL = _with(
    """select territory_name, cast(date_trunc('month', order_date) as date) as month_start,
  cast(sum(line_total) as decimal(38,8)) as net_sales, count(distinct order_id) as orders
from fct_sales where order_date between date '2024-10-01' and date '2024-12-31'
group by all"""
)
