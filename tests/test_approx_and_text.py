"""Approximate aggregates within their error bounds, and place-name conflicts
against a plain pandas computation."""

from __future__ import annotations

import math
import unicodedata

import pandas as pd

from marketlake import jobs


def _rank_ok(values: list, got, q: float) -> bool:
    """``got`` is a value whose rank lies within 0.01 * n of ceil(q * n)."""
    vals = sorted(values)
    n = len(vals)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(vals) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_distinct_customer_estimates(spark, medium_dir):
    m = jobs._models(spark, medium_dir)
    exact = m.fact_orders_exact.toPandas()
    exact["month"] = pd.to_datetime(exact["order_purchase_date"]).dt.to_period("M").dt.start_time.dt.date
    truth = exact.groupby("month")["customer_unique_id"].nunique()
    orders = exact.groupby("month").size()
    got = jobs.approx_monthly_unique_customers(spark, medium_dir).toPandas().set_index("month")
    assert set(got.index) == set(truth.index)
    for month, row in got.iterrows():
        assert row["orders"] == orders[month]
        assert abs(row["est_customers"] - truth[month]) <= 0.05 * truth[month]


def test_seller_distinct_product_estimates(spark, medium_dir):
    items = jobs._models(spark, medium_dir).fact_order_items_sellers.toPandas()
    truth = items.groupby("seller_id")["product_id"].nunique()
    lines = items.groupby("seller_id").size()
    got = jobs.approx_seller_distinct_products(spark, medium_dir).toPandas().set_index("seller_id")
    assert set(got.index) == set(truth.index)
    for seller, row in got.iterrows():
        assert row["lines"] == lines[seller]
        assert abs(row["est_products"] - truth[seller]) <= 0.05 * truth[seller]


def test_delivery_day_quantiles(spark, medium_dir):
    m = jobs._models(spark, medium_dir)
    items = m.fact_order_items_sellers.toPandas()
    products = m.dim_products.toPandas().set_index("product_id")
    items = items[items["delivery_days"].notna()]
    cat = items["product_id"].map(
        lambda p: (products.loc[p, "product_category_name_english"] or products.loc[p, "product_category_name"]
                   or "unknown") if p in products.index else "unknown")
    items = items.assign(category=cat)
    got = jobs.approx_delivery_days_quantiles(spark, medium_dir).toPandas().set_index("category")
    for c, group in items.groupby("category"):
        vals = list(group["delivery_days"].astype(int))
        assert got.loc[c, "delivered_lines"] == len(vals)
        assert _rank_ok(vals, got.loc[c, "p50_days"], 0.5)
        assert _rank_ok(vals, got.loc[c, "p90_days"], 0.9)


def test_order_value_quartiles(spark, medium_dir):
    orders = jobs._models(spark, medium_dir).fact_orders_exact.toPandas()
    orders["month"] = pd.to_datetime(orders["order_purchase_date"]).dt.to_period("M").dt.start_time.dt.date
    got = jobs.approx_order_value_quantiles(spark, medium_dir).toPandas().set_index("month")
    for month, group in orders.groupby("month"):
        vals = list(group["total_payment_value"])
        assert got.loc[month, "orders"] == len(vals)
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _rank_ok(vals, got.loc[month, col], q)


def _normal(s):
    d = unicodedata.normalize("NFKD", s)
    d = "".join(ch for ch in d if not unicodedata.category(ch).startswith("M"))
    return " ".join(d.lower().split())


def _conflicts_by_pandas(geo: pd.DataFrame) -> list[tuple]:
    out = []
    for z, g in geo.groupby("geolocation_zip_code_prefix"):
        cities = {_normal(c) for c in g["geolocation_city"].dropna()}
        lat = g["geolocation_lat"].max() - g["geolocation_lat"].min()
        lng = g["geolocation_lng"].max() - g["geolocation_lng"].min()
        if len(cities) >= 2 or lat > 0.5 or lng > 0.5:
            out.append((int(z), len(g), g["geolocation_city"].nunique(), len(cities), round(lat, 6), round(lng, 6)))
    return sorted(out)


def test_geolocation_conflicts_match_pandas(spark, medium_dir, odd_dir):
    for d in (medium_dir, odd_dir):
        got = sorted(
            (r[0], r[1], r[2], r[3], round(r[4], 6), round(r[5], 6))
            for r in jobs.geolocation_conflicts(spark, d).collect()
        )
        assert got == _conflicts_by_pandas(pd.read_parquet(f"{d}/geolocation.parquet"))
