"""Hand-worked cases for the models, merges and checks on tiny inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from marketlake.operators import quality as Q
from marketlake.operators.current import latest_per_key, latest_with_repeats
from marketlake.operators.merge import extract_daily_window, merge_only_if_newer, merge_upsert
from marketlake.plans import intermediate as I
from marketlake.plans import marts as M
from marketlake.plans import staging as S

TS = dt.datetime


def _orders(spark, rows):
    return S.stg_orders(spark.createDataFrame(rows, (
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp, "
        "order_approved_at timestamp, order_delivered_carrier_date timestamp, "
        "order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp, "
        "updated_at_timestamp timestamp")))


def _items(spark, rows):
    return S.stg_order_items(spark.createDataFrame(rows, (
        "order_id string, order_item_id long, product_id string, seller_id string, "
        "shipping_limit_date timestamp, price double, freight_value double, updated_at_timestamp timestamp")))


def _payments(spark, rows):
    return S.stg_order_payments(spark.createDataFrame(rows, (
        "order_id string, payment_sequential long, payment_type string, payment_installments long, "
        "payment_value double")))


def _reviews(spark, rows):
    return S.stg_order_reviews(spark.createDataFrame(rows, (
        "review_id string, order_id string, review_score long, review_comment_title string, "
        "review_comment_message string, review_creation_date timestamp, review_answer_timestamp timestamp, "
        "updated_at_timestamp timestamp")))


def _order(oid, delivered=None, estimated=None, bought=TS(2025, 1, 1, 23, 59)):
    return (oid, "c1", "delivered", bought, None, None, delivered, estimated, TS(2025, 2, 1))


@pytest.fixture
def one_order(spark):
    orders = _orders(spark, [_order("o1"), _order("o2")])
    items = _items(spark, [
        ("o1", 1, "p1", "s1", TS(2025, 1, 2), 10.0, 1.0, TS(2025, 2, 1)),
        ("o1", 2, "p2", "s1", TS(2025, 1, 2), 20.0, 2.0, TS(2025, 2, 1)),
        ("o9", 1, "p1", "s1", TS(2025, 1, 2), 99.0, 9.0, TS(2025, 2, 1)),  # orphan line
    ])
    payments = _payments(spark, [("o1", 1, "credit_card", 1, 30.0), ("o1", 2, "voucher", 1, 3.0)])
    reviews = _reviews(spark, [
        ("r1", "o1", 4, None, None, TS(2025, 1, 5), None, TS(2025, 2, 1)),
        ("r2", "o1", 5, None, None, TS(2025, 1, 5), None, TS(2025, 2, 1)),
    ])
    return orders, items, payments, reviews


def test_fanout_and_exact_totals(spark, one_order):
    fan = I.int_orders_consolidated(*one_order, fanout=True).where("order_id = 'o1'").first()
    exact = I.int_orders_consolidated(*one_order, fanout=False).where("order_id = 'o1'").first()
    assert (fan.total_item_value, fan.total_freight_value, fan.total_items) == (Decimal("120"), Decimal("12"), 8)
    assert (fan.total_payment_value, fan.total_payments) == (Decimal("132"), 8)
    assert (exact.total_item_value, exact.total_freight_value, exact.total_items) == (Decimal("30"), Decimal("3"), 2)
    assert (exact.total_payment_value, exact.total_payments) == (Decimal("33"), 2)
    for r in (fan, exact):
        assert (r.distinct_products, r.primary_payment_type, r.average_review_score) == (2, "voucher", 4.5)


def test_order_without_children(spark, one_order):
    r = I.int_orders_consolidated(*one_order, fanout=True).where("order_id = 'o2'").first()
    assert (r.total_items, r.distinct_products, r.total_payments) == (0, 0, 0)
    assert r.total_item_value is None and r.total_payment_value is None
    assert r.primary_payment_type is None and r.average_review_score is None
    cons = I.int_orders_consolidated(*one_order, fanout=True)
    customers = spark.createDataFrame([("c1", "u1")], "customer_id string, customer_unique_id string")
    assert M.fact_orders(cons, customers).where("order_id = 'o2'").count() == 0
    assert M.fact_order_items_sellers(cons, one_order[1], customers).where("order_id = 'o2'").count() == 0


def test_item_fact_drops_unpriced_and_keeps_unpaid(spark):
    orders = _orders(spark, [_order("o3")])
    items = _items(spark, [
        ("o3", 1, "p1", "s1", TS(2025, 1, 2), None, 1.0, TS(2025, 2, 1)),
        ("o3", 2, "p1", "s1", TS(2025, 1, 2), 10.0, None, TS(2025, 2, 1)),
    ])
    cons = I.int_orders_consolidated(orders, items, _payments(spark, []), _reviews(spark, []), fanout=True)
    customers = spark.createDataFrame([], "customer_id string, customer_unique_id string")
    fact = M.fact_order_items_sellers(cons, items, customers).collect()
    assert len(fact) == 1
    assert fact[0].order_item_id == 2 and fact[0].item_total_revenue is None and fact[0].quantity_sold == 1
    assert fact[0].customer_unique_id is None
    assert M.fact_orders(cons, customers).count() == 0


def test_delivery_days_and_status(spark):
    bought = TS(2025, 1, 1, 23, 59)
    orders = _orders(spark, [
        _order("a", TS(2025, 1, 5, 23, 0), TS(2025, 1, 5), bought),
        _order("b", TS(2025, 1, 6, 0, 1), TS(2025, 1, 5), bought),
        _order("c", None, TS(2025, 1, 5), bought),
        _order("d", TS(2025, 1, 3), None, TS(2025, 1, 1)),
    ])
    pays = _payments(spark, [(o, 1, "boleto", 1, 1.0) for o in "abcd"])
    cons = I.int_orders_consolidated(orders, _items(spark, []), pays, _reviews(spark, []), fanout=False)
    customers = spark.createDataFrame([], "customer_id string, customer_unique_id string")
    got = {r.order_id: (r.delivery_days, r.delivery_status) for r in M.fact_orders(cons, customers).collect()}
    assert got == {"a": (4, "On-time"), "b": (5, "Late"), "c": (None, "Not Delivered"), "d": (2, "Not Delivered")}


def test_geolocation_maxima_are_independent(spark):
    geo = spark.createDataFrame(
        [(1, -23.0, -47.0, "a", "SP"), (1, -24.0, -46.0, "b", "SP")],
        "geolocation_zip_code_prefix long, latitude double, longitude double, city string, state string",
    )
    r = I.int_geolocation_deduplicated(geo).first()
    assert (r.latitude, r.longitude, r.city) == (-23.0, -46.0, "b")


def test_daily_window_is_half_open(spark):
    df = spark.createDataFrame(
        [(1, TS(2025, 8, 21, 23, 59, 59)), (2, TS(2025, 8, 22)), (3, TS(2025, 8, 23)), (4, None)],
        "k long, updated_at_timestamp timestamp",
    )
    assert [r.k for r in extract_daily_window(df, dt.date(2025, 8, 23)).collect()] == [2]


SCHEMA = "k long, v string, updated_at_timestamp timestamp"


def test_merge_takes_batch_values_and_inserts(spark):
    target = spark.createDataFrame([(1, "a", TS(2025, 1, 1)), (2, "b", TS(2025, 1, 1))], SCHEMA)
    batch = spark.createDataFrame([(2, None, TS(2025, 1, 2)), (3, "c", TS(2025, 1, 2))], SCHEMA)
    got = sorted((r.k, r.v) for r in merge_upsert(target, batch, ["k"]).collect())
    assert got == [(1, "a"), (2, None), (3, "c")]


def test_older_batch_wins_plain_merge_but_not_only_if_newer(spark):
    target = spark.createDataFrame([(1, "new", TS(2025, 1, 2))], SCHEMA)
    batch = spark.createDataFrame([(1, "old", TS(2025, 1, 1))], SCHEMA)
    assert merge_upsert(target, batch, ["k"]).first().v == "old"
    assert merge_only_if_newer(target, batch, ["k"]).first().v == "new"
    assert merge_only_if_newer(batch, target, ["k"]).first().v == "new"


def test_null_keys_are_inserted_again(spark):
    target = spark.createDataFrame([(None, "x", TS(2025, 1, 1))], SCHEMA)
    batch = spark.createDataFrame([(None, "x", TS(2025, 1, 1))], SCHEMA)
    assert merge_upsert(target, batch, ["k"]).count() == 2


def test_merge_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a", TS(2025, 1, 1)), (2, "b", TS(2025, 1, 1))], SCHEMA)
    batch = spark.createDataFrame([(2, "z", TS(2025, 1, 2)), (3, "c", TS(2025, 1, 2))], SCHEMA)
    once = merge_upsert(target, batch, ["k"])
    twice = merge_upsert(once, batch, ["k"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_newest_per_key_and_repeats(spark):
    batch = spark.createDataFrame([
        (1, "nine", TS(2025, 1, 1, 9)), (1, "ten", TS(2025, 1, 1, 10)),
        (2, "same", TS(2025, 1, 1, 9)), (2, "same", TS(2025, 1, 1, 9)),  # an exact copy
        (3, "b", TS(2025, 1, 1, 9)), (3, "a", TS(2025, 1, 1, 9)),  # a tie on the stamp
        (4, None, TS(2025, 1, 1, 9)), (4, "x", TS(2025, 1, 1, 9)),  # NULL is lowest
    ], SCHEMA)
    got = {r.k: (r.v, r.rows, r.repeated) for r in latest_with_repeats(batch, ["k"]).collect()}
    assert got == {1: ("ten", 2, True), 2: ("same", 2, False), 3: ("b", 2, True), 4: ("x", 2, True)}


def test_text_ties_break_by_bytes(spark):
    batch = spark.createDataFrame([(1, "sao", TS(2025, 1, 1)), (1, "são", TS(2025, 1, 1))], SCHEMA)
    assert latest_per_key(batch, ["k"]).first().v == "são"


def test_leads_keep_every_qualified_lead(spark):
    q = S.stg_leads_qualified(spark.createDataFrame(
        [("1", dt.date(2025, 1, 1), "lp", "social", TS(2025, 1, 1)),
         ("2", dt.date(2025, 1, 1), "lp", None, TS(2025, 1, 1))],
        "mql_id string, first_contact_date date, landing_page_id string, origin string, updated_at_timestamp timestamp"))
    c = S.stg_leads_closed(spark.createDataFrame(
        [("2", "s1", "x", "y", TS(2025, 1, 9), "seg", "t", None, 5.0, TS(2025, 1, 9)),
         ("3", "s2", "x", "y", TS(2025, 1, 9), "seg", "t", None, 5.0, TS(2025, 1, 9))],
        "mql_id string, seller_id string, sdr_id string, sr_id string, won_date timestamp, business_segment string, "
        "lead_type string, lead_behaviour_profile string, declared_monthly_revenue double, "
        "updated_at_timestamp timestamp"))
    got = {r.mql_id: r.seller_id for r in M.dim_leads(q, c).collect()}
    assert got == {"1": None, "2": "s1"}


def test_unique_and_not_null_checks(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k long")
    assert [(r.k, r.occurrences) for r in Q.repeated_keys(df, ["k"]).collect()] == [(1, 2)]
    assert Q.null_counts(df, "t", ["k"]).first().null_rows == 2


def test_orphans_ignore_null_children(spark):
    child = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "v string")
    parent = spark.createDataFrame([("a",)], "v string")
    r = Q.orphans(child, "v", parent, "v").first()
    assert (r.orphan_rows, r.orphan_values) == (2, 1)


def test_line_categories_fall_back(spark):
    from marketlake.plans.reports import report_category_revenue

    items = spark.createDataFrame(
        [("p1", Decimal("1.5")), ("p2", Decimal("2")), ("p3", None), ("p9", Decimal("4"))],
        "product_id string, item_total_revenue decimal(29,9)",
    )
    products = spark.createDataFrame(
        [("p1", "cama", "bed"), ("p2", "mesa", None), ("p3", None, None)],
        "product_id string, product_category_name string, product_category_name_english string",
    )
    got = {r.category: (r.lines, r.revenue) for r in report_category_revenue(items, products).collect()}
    assert got == {"bed": (1, Decimal("1.5")), "mesa": (1, Decimal("2")), "unknown": (2, Decimal("4"))}
