"""Hand-worked cases for the reports and scorecards on a small made-up shop.

Four persons buy in two months. Order o1 and o2 belong to the same person,
o4 to nobody known. Product p3 has no category.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from marketlake.plans import analytics as A
from marketlake.plans import reports as R

JAN, FEB = dt.date(2025, 1, 10), dt.date(2025, 2, 5)

ORDERS = [
    ("o1", "c1", "ann", JAN, "On-time", 4, 100, 5.0),
    ("o2", "c2", "ann", FEB, "Late", 20, 50, 1.0),
    ("o3", "c3", "bob", FEB, "On-time", 6, 150, None),
    ("o4", "c4", None, FEB, "Not Delivered", None, 10, 3.0),
]
LINES = [
    ("o1", 1, "p1", "s1", JAN, "On-time", 4, 60, 5.0),
    ("o1", 2, "p1", "s1", JAN, "On-time", 4, 40, 5.0),
    ("o2", 1, "p2", "s1", FEB, "Late", 20, 50, 1.0),
    ("o3", 1, "p3", "s2", FEB, "On-time", 6, 150, None),
]


@pytest.fixture(scope="module")
def shop(spark):
    orders = spark.createDataFrame(
        [(o, c, p, d, dt.datetime.combine(d, dt.time(12)), s, n, Decimal(v), r) for o, c, p, d, s, n, v, r in ORDERS],
        "order_id string, customer_id string, customer_unique_id string, order_purchase_date date, "
        "order_purchase_timestamp timestamp, delivery_status string, delivery_days long, "
        "total_payment_value decimal(38,9), average_review_score double",
    )
    lines = spark.createDataFrame(
        [(o, i, p, s, d, t, n, Decimal(v), r, 1) for o, i, p, s, d, t, n, v, r in LINES],
        "order_id string, order_item_id long, product_id string, seller_id string, order_purchase_date date, "
        "delivery_status string, delivery_days long, item_total_revenue decimal(38,9), average_review_score double, "
        "quantity_sold long",
    )
    customers = spark.createDataFrame([("c1", "SP"), ("c2", "RJ"), ("c3", "SP")], "customer_id string, customer_state string")
    products = spark.createDataFrame(
        [("p1", "brinquedos", "toys"), ("p2", "livros", None), ("p3", None, None)],
        "product_id string, product_category_name string, product_category_name_english string",
    )
    sellers = spark.createDataFrame([("s1", "SP")], "seller_id string, seller_state string")
    return {"orders": orders, "items": lines, "customers": customers, "products": products, "sellers": sellers}


CASES = [
    (R.report_top_customers, "orders", {(1, "ann", 150, 2), (2, "bob", 150, 1)}),
    (R.report_orders_per_customer, "orders", {(2, 3, 1.5)}),
    (R.report_segment_lifetime_value, "orders customers", {("SP", 2, 250, 125.0), ("RJ", 1, 50, 50.0)}),
    (R.report_top_products, "items", {(1, "p1", 2), (2, "p2", 1), (3, "p3", 1)}),
    (R.report_category_revenue, "items products", {("toys", 2, 100), ("livros", 1, 50), ("unknown", 1, 150)}),
    (R.report_category_delivery_time, "items products", {("toys", 2, 4.0), ("livros", 1, 20.0), ("unknown", 1, 6.0)}),
    (R.report_monthly_orders, "orders", {(dt.date(2025, 1, 1), 1), (dt.date(2025, 2, 1), 3)}),
    (R.report_on_time_share, "orders", {("On-time", 2, 200 / 3), ("Late", 1, 100 / 3)}),
    (R.report_orders_by_region, "orders customers", {("SP", 2), ("RJ", 1), ("unknown", 1)}),
    (R.report_monthly_revenue, "orders", {(dt.date(2025, 1, 1), 1, 100), (dt.date(2025, 2, 1), 3, 210)}),
    (R.report_top_sellers, "items", {(1, "s1", 2, 3), (2, "s2", 1, 1)}),
    (R.report_seller_rating, "items", {("s1", 2, 3.0), ("s2", 0, None)}),
    (R.report_category_review_score, "items products", {("toys", 1, 5.0), ("livros", 1, 1.0), ("unknown", 0, None)}),
    (A.seller_scorecard, "items sellers", {("s1", "SP", 3, 2, 150, 50.0, 3.0), ("s2", None, 1, 1, 150, 100.0, None)}),
    (A.category_scorecard, "items products",
     {("toys", 2, 1, 100, 4.0, 0.0, 5.0), ("livros", 1, 1, 50, 20.0, 100.0, 1.0), ("unknown", 1, 1, 150, 6.0, 0.0, None)}),
    (A.state_delivery_performance, "orders customers",
     {("SP", 2, 2, 5.0, 0.0), ("RJ", 1, 1, 20.0, 100.0), ("unknown", 1, 0, None, None)}),
    (A.late_delivery_review_impact, "orders",
     {("On-time", 2, 1, 5.0, 0.0), ("Late", 1, 1, 1.0, 100.0), ("Not Delivered", 1, 1, 3.0, 0.0)}),
    (A.customer_order_summary, "orders",
     {("ann", dt.datetime(2025, 1, 10, 12), dt.datetime(2025, 2, 5, 12), 2, 2, 150, True),
      ("bob", dt.datetime(2025, 2, 5, 12), dt.datetime(2025, 2, 5, 12), 1, 1, 150, False)}),
]


@pytest.mark.parametrize(("report", "inputs", "expected"), CASES, ids=lambda x: getattr(x, "__name__", ""))
def test_report(shop, report, inputs, expected):
    rows = report(*[shop[name] for name in inputs.split()]).collect()
    plain = {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows}
    assert plain == {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in expected}
    assert len(rows) == len(expected)


def test_payments_that_do_not_match(spark):
    """o1 matches, o2 is short by 5, o3 is unpaid, o4 has no items, o5 has neither."""
    rows = [("o1", 1, 10, 2, 12), ("o2", 1, 10, 2, 7), ("o3", 2, 10, 0, None), ("o4", 0, None, None, 3), ("o5", 0, None, None, None)]
    orders = spark.createDataFrame(
        [(o, "delivered", n, *[None if v is None else Decimal(v) for v in rest]) for o, n, *rest in rows],
        "order_id string, order_status string, total_items long, total_item_value decimal(38,9), "
        "total_freight_value decimal(38,9), total_payment_value decimal(38,9)",
    )
    assert {(r["order_id"], r["issue"], r["difference"]) for r in A.payment_reconciliation(orders).collect()} == {
        ("o2", "mismatch", -5), ("o3", "unpaid", None), ("o4", "no_items", None)
    }


def test_a_seller_with_two_leads_is_credited_once(spark, shop):
    leads = spark.createDataFrame(
        [("m1", "page", "paid", "s1", dt.datetime(2025, 1, 1)), ("m2", "page", None, "s1", dt.datetime(2025, 1, 5))],
        "mql_id string, landing_page_id string, origin string, seller_id string, won_date timestamp",
    )
    rows = {tuple(r) for r in A.seller_landing_page_revenue(leads, shop["items"]).collect()}
    assert rows == {("page", "paid", 1, 1, 3, 150), ("page", "unknown", 1, 0, 0, None)}
