"""Late deliveries, delivery promises, forecasts and complaint words against plain recounts."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from marketlake import jobs
from marketlake.plans import complaints, delivery, demand
from marketlake.plans.models import Models

DAY = dt.date(2025, 6, 2)  # a Monday


def at(days: int) -> dt.datetime:
    return dt.datetime.combine(DAY + dt.timedelta(days=days), dt.time(23, 59))


def test_causes_of_late_deliveries(spark):
    """Order a has two limits, of which the earlier counts; b was handed over on its
    limit's day; c at an unknown time; d was not late."""
    lines = [("a", 1, "s", 5), ("a", 2, "s", 2), ("a", 3, "t", 9), ("b", 1, "s", 4), ("c", 1, "s", 4), ("d", 1, "s", 0)]
    fact = spark.createDataFrame([(o, i, s, "On-time" if o == "d" else "Late") for o, i, s, _ in lines], "order_id string, order_item_id long, seller_id string, delivery_status string")
    items = spark.createDataFrame([(o, i, at(n)) for o, i, _, n in lines], "order_id string, order_item_id long, shipping_limit_date timestamp")
    orders = spark.createDataFrame([("a", at(5).date()), ("b", at(4).date()), ("c", None), ("d", at(9).date())], "order_id string, order_delivered_carrier_date date")
    found = {tuple(r) for r in delivery.late_delivery_causes(fact, items, orders).collect()}
    assert found == {("s", 3, 1, 1, 1, 3.0), ("t", 1, 0, 1, 0, None)}
    assert delivery.late_delivery_causes(fact.limit(0), items, orders).count() == 0


def test_promises_are_kept_on_each_route(spark):
    """Orders to RJ take ten times as long as those to SP; orders to AM are too few to tell."""
    early, late = -120, 3
    orders, to = [], {}
    for state, n, slow in (("SP", 1000, 1), ("RJ", 1000, 10), ("AM", 5, 90)):
        for i in range(n):
            orders.append((f"{state}{i}", f"c{state}", at(early), (DAY + dt.timedelta(days=early + slow * (1 + i % 10)))))
        orders.append((f"new {state}", f"c{state}", at(late), None))
        to[f"new {state}"] = state
    # Made after the day, so they must not count, however many there are.
    orders += [(f"x{i}", "cSP", at(-1), DAY + dt.timedelta(days=200)) for i in range(5000)]
    orders_df = spark.createDataFrame(orders, "order_id string, customer_id string, order_purchase_timestamp timestamp, order_delivered_customer_date date")
    items = spark.createDataFrame([(o[0], "s") for o in orders], "order_id string, seller_id string")
    customers = spark.createDataFrame([("cSP", " sp"), ("cRJ", "RJ"), ("cAM", None)], "customer_id string, customer_state string")
    sellers = spark.createDataFrame([("s", "SP")], "seller_id string, seller_state string")
    found = delivery.delivery_promise(orders_df, items, customers, sellers, DAY).collect()
    promised = {to[r["order_id"]]: r["promised_days"] for r in found}
    assert (promised["SP"], promised["RJ"]) == (9, 90)
    assert promised["SP"] < promised["AM"] <= 90  # as for all orders
    nothing = delivery.delivery_promise(orders_df.where("order_id like 'new%'"), items, customers, sellers, DAY)
    assert {r["promised_days"] for r in nothing.collect()} == {delivery.FIRST_PROMISE}


def test_promises_on_stored_orders(spark, medium_dir):
    rows = jobs.delivery_promise(spark, medium_dir).collect()
    assert len({r["order_id"] for r in rows}) == len(rows) > 0
    assert all(r["promised_days"] >= 0 and r["purchase_date"] >= dt.date(2025, 6, 1) for r in rows)
    arrived = [r for r in rows if r["delivery_days"] is not None and r["purchase_date"] <= dt.date(2025, 7, 15)]
    assert 0.8 <= sum(r["delivery_days"] <= r["promised_days"] for r in arrived) / len(arrived) <= 0.97


def test_forecast_by_share_and_level(spark):
    """The shop sold 30 lines a week, then 60; toys hold a third. Books were sold only long ago."""
    sold = [("toys" if i % 3 == 0 else "tools", 7 * w) for w in range(-12, 0) for i in range(30 if w < -4 else 60)]
    sold += [("books", -200), ("toys", 0), ("toys", 6), ("tools", 7), ("new", 8), ("toys", 28)]
    items = spark.createDataFrame([(c, DAY + dt.timedelta(days=n)) for c, n in sold], "product_id string, order_purchase_date date")
    products = spark.createDataFrame([(c, c, None) for c in ("toys", "tools", "books", "new")], "product_id string, product_category_name string, product_category_name_english string")
    found = {(r["category"], (r["week"] - DAY).days // 7): (r["units"], r["forecast"]) for r in demand.category_sales_forecast(items, products, DAY).collect()}
    assert set(found) == {(c, w) for c in ("toys", "tools", "books") for w in range(4)}
    assert {key for key, (units, _) in found.items() if units} == {("toys", 0), ("tools", 1)}
    assert found["toys", 0][0] == 2
    for (category, _), (_, forecast) in found.items():
        assert forecast == pytest.approx({"toys": 20, "tools": 40, "books": 0}[category])
    assert demand.category_sales_forecast(items.limit(0), products, DAY).count() == 0


def test_complaint_words_equal_a_plain_count(spark, odd_dir):
    m = Models.from_sources(spark, odd_dir)
    names = {r["product_id"]: r["product_category_name_english"] or r["product_category_name"] or "unknown" for r in m.dim_products.collect()}
    categories = defaultdict(set)
    for r in m.fact_order_items_sellers.select("order_id", "product_id").collect():
        categories[r["order_id"]].add(names.get(r["product_id"], "unknown"))
    bad, every, totals = Counter(), Counter(), Counter()
    for r in m.stg_order_reviews.collect():
        words = set()
        for text in (r["review_comment_title"], r["review_comment_message"]):
            plain = "".join(c for c in unicodedata.normalize("NFKD", text or "") if not unicodedata.category(c).startswith("M")).lower()
            words |= set(re.findall(r"[^\W\d_]+", plain))
        for category in categories.get(r["order_id"], {"unknown"}) if words else ():
            is_bad = r["review_score"] <= 2
            totals[category, is_bad] += 1
            for word in words:
                every[category, word] += 1
                bad[category, word] += is_bad
    found = jobs.complaint_words(spark, odd_dir).collect()
    assert {(r["category"], r["word"]): (r["bad_reviews"], r["reviews"]) for r in found} == {k: (n, every[k]) for k, n in bad.items() if n}
    assert len(found) == sum(n > 0 for n in bad.values())
    for r in found:
        c = r["category"]
        assert r["lift"] == pytest.approx(r["bad_reviews"] / totals[c, True] / (r["reviews"] / (totals[c, True] + totals[c, False])))


def test_letters_of_any_script_are_words(spark):
    """Made-up comments: accents, case and repeats do not matter, digits part words."""
    reviews = spark.createDataFrame([("o", 1, "RUIM ruím", "não2veio\r\nﬁm"), ("o", 5, None, "!? 12"), ("o", 4, "ruim", None)],
                                    "order_id string, review_score long, review_comment_title string, review_comment_message string")
    items = spark.createDataFrame([], "order_id string, product_id string")
    products = spark.createDataFrame([], "product_id string, product_category_name string, product_category_name_english string")
    found = {(r["category"], r["word"]): (r["bad_reviews"], r["reviews"], r["lift"]) for r in complaints.complaint_words(reviews, items, products).collect()}
    assert found == {("unknown", "ruim"): (1, 2, 1.0)} | {("unknown", w): (1, 1, 2.0) for w in ("nao", "veio", "fim")}
