"""Customer and territory models checked against brute-force pandas versions."""

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from martwright.plans import landed_reports as L
from martwright.plans.customer_models import (
    SEGMENTS,
    monthly_territory_sales,
    reseller_churn,
    sales_forecast,
)
from martwright.sources.raw import RawLayer


def test_value_segments_follow_their_tiers(spark, sf01):
    seg = L.customer_value_segments(spark, sf01).toPandas()
    customers = RawLayer.from_landed(spark, sf01).table("salescustomer").select("customerid").distinct()
    assert len(seg) == seg["customer_id"].nunique() >= customers.count()
    inactive = seg[seg["orders"] == 0]
    assert (inactive["segment"] == "inactive").all() and inactive["spend_tier"].isna().all()
    active = seg[seg["orders"] > 0]
    for (s, f), name in SEGMENTS.items():
        rows = active[(active["spend_tier"] == s) & (active["frequency_tier"] == f)]
        assert (rows["segment"] == name).all()
    # Tiers are monotone in the measure they split.
    spend = active.astype({"total_spend": float}).groupby("spend_tier")["total_spend"].agg(["min", "max"])
    assert spend["max"].loc[1] <= spend["min"].loc[2] and spend["max"].loc[2] <= spend["min"].loc[3]
    freq = active.groupby("frequency_tier")["orders"].agg(["min", "max"])
    assert freq["max"].loc[1] <= freq["min"].loc[2] and freq["max"].loc[2] <= freq["min"].loc[3]
    # Roughly a third of buying customers per spend tier (the cuts are tertiles).
    shares = active["spend_tier"].value_counts(normalize=True)
    assert all(abs(shares[t] - 1 / 3) < 0.05 for t in (1, 2, 3))


def test_churn_scores_equal_a_direct_computation(spark, sf01):
    raw = RawLayer.from_landed(spark, sf01)
    orders = L.stg_sales_orders(spark, sf01)
    as_of = dt.date(2025, 1, 31)
    got = reseller_churn(orders, raw.table("salescustomer"), as_of).toPandas().set_index("customer_id")
    resellers = set(
        r[0] for r in raw.table("salescustomer").where(F.col("storeid").isNotNull()).select("customerid").collect()
    )
    o = orders.select("customer_id", "order_date").toPandas()
    o = o[o["customer_id"].isin(resellers)]
    assert set(got.index) == resellers
    for cid, grp in o.groupby("customer_id"):
        n = len(grp)
        first, last = grp["order_date"].min(), grp["order_date"].max()
        since = (as_of - last).days
        if n > 1:
            gap = max((last - first).days / (n - 1), 1.0)
            want = 1 - math.exp(-since / gap)
        else:
            want = 1 - math.exp(-since / 365.0)
        row = got.loc[cid]
        assert row["orders"] == n and row["days_since_last_order"] == since
        assert abs(row["churn_score"] - want) < 1e-9
    without = got[~got.index.isin(o["customer_id"])]
    assert (without["churn_score"] == 1.0).all()


def _brute_force_forecast(monthly: pd.DataFrame, horizon: int) -> dict:
    out = {}
    latest = max(monthly["month_start"])
    for tid, g in monthly.groupby("territory_id", dropna=False):
        tid = None if pd.isna(tid) else int(tid)
        sales = dict(zip(g["month_start"], g["net_sales"].astype(float)))
        span = [d.date() for d in pd.date_range(min(sales), latest, freq="MS")]
        g = pd.DataFrame({"month_start": span, "net_sales": [sales.get(d, 0.0) for d in span]})
        x = ((g["month_start"].map(lambda d: d.year) - 2000) * 12 + g["month_start"].map(lambda d: d.month)).to_numpy(float)
        y = g["net_sales"].astype(float).to_numpy()
        n = len(x)
        denom = n * (x * x).sum() - x.sum() ** 2
        slope = (n * (x * y).sum() - x.sum() * y.sum()) / denom if denom != 0 else 0.0
        intercept = (y.sum() - slope * x.sum()) / n
        trend = intercept + slope * x
        months = g["month_start"].map(lambda d: d.month).to_numpy()
        season = {}
        for m in set(months[trend > 0]):
            sel = (months == m) & (trend > 0)
            season[m] = float(np.mean(y[sel] / trend[sel]))
        last = max(g["month_start"])
        for h in range(1, horizon + 1):
            year, month = last.year + (last.month - 1 + h) // 12, (last.month - 1 + h) % 12 + 1
            xf = (year - 2000) * 12 + month
            value = (intercept + slope * xf) * season.get(month, 1.0)
            out[(tid, dt.date(year, month, 1))] = max(value, 0.0)
    return out


def test_forecast_equals_brute_force_and_beats_a_flat_guess(spark, sf01):
    orders, lines = L.stg_sales_orders(spark, sf01), L.stg_sales_order_detail(spark, sf01)
    territories = L.dim_territory(spark, sf01)
    monthly = monthly_territory_sales(orders, lines)
    history = monthly.where(F.col("month_start") < dt.date(2024, 7, 1))
    got = {
        (r["territory_id"], r["month_start"]): r["forecast_net_sales"]
        for r in sales_forecast(history, territories, 6).collect()
    }
    pdf = history.toPandas()
    want = _brute_force_forecast(pdf, 6)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 1e-6 * max(1.0, abs(want[k])) for k in want)
    # Held out: the last six months of 2024, against a flat guess of the mean month.
    actual = {
        (r["territory_id"], r["month_start"]): float(r["net_sales"])
        for r in monthly.where(F.col("month_start") >= dt.date(2024, 7, 1)).collect()
    }
    flat = pdf.assign(y=pdf["net_sales"].astype(float)).groupby("territory_id", dropna=False)["y"].mean()
    keys = [k for k in actual if k in got]
    model_err = sum(abs(got[k] - actual[k]) for k in keys)
    flat_by = {None if pd.isna(t) else int(t): v for t, v in flat.items()}
    flat_err = sum(abs(flat_by[k[0]] - actual[k]) for k in keys)
    assert keys and model_err < flat_err
