"""Segments, baskets, city names and review risk against plain recounts."""

from __future__ import annotations

import datetime as dt
import itertools
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from marketlake import jobs
from marketlake.operators.ranking import rows_below
from marketlake.plans import customers as C
from marketlake.plans import history as H
from marketlake.plans.models import Models


def test_rows_below_equals_a_plain_count(spark):
    """One value holds a third of all rows; nulls are lowest."""
    values = [7] * 50 + [None] * 3 + [i % 41 for i in range(97)]
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(4)
    found = {r["v"]: r["below"] for r in rows_below(df, "v").collect()}
    low = lambda v: -1 if v is None else v
    assert found == {v: sum(low(w) < low(v) for w in values) for v in set(values)}
    assert rows_below(df.limit(0), "v").count() == 0


def test_segments_equal_a_plain_ranking(spark, odd_dir):
    facts = Models.from_sources(spark, odd_dir).fact_orders_exact.collect()
    persons = defaultdict(list)
    for r in facts:
        if r["customer_unique_id"] is not None:
            persons[r["customer_unique_id"]].append(r)
    values = {
        p: (max(r["order_purchase_date"] for r in rows), len(rows), sum(r["total_payment_value"] for r in rows)) for p, rows in persons.items()
    }
    score = lambda i, v: 1 + 5 * sum(w[i] < v for w in values.values()) // len(values)
    expected = {p: (*v, *[score(i, v[i]) for i in range(3)]) for p, v in values.items()}
    found = jobs.customer_rfm_segments(spark, odd_dir).collect()
    assert {r["customer_unique_id"]: tuple(r)[1:7] for r in found} == expected
    assert len(found) == len(expected)
    assert all(r["segment"] == f"{r['recency_score']}{r['frequency_score']}{r['monetary_score']}" for r in found)


@pytest.mark.parametrize("part", [3, 200])
def test_pairs_equal_a_plain_count(spark, part):
    """One made-up order holds 40 products, which are dealt to many parts."""
    lines = [("big", f"p{i:02}") for i in range(40)] * 2 + [(f"o{i}", f"p{j:02}") for i in range(30) for j in (i % 7, i % 5)] + [("none", None)]
    orders = defaultdict(set)
    for order, product in lines:
        orders[order] |= {product} - {None}
    single = Counter(p for products in orders.values() for p in products)
    together = Counter(pair for products in orders.values() for pair in itertools.combinations(sorted(products), 2))
    found = C.products_bought_together(spark.createDataFrame(lines, "order_id string, product_id string"), part=part).collect()
    assert {(r["product_a"], r["product_b"]): r["orders_together"] for r in found} == together
    assert len(found) == len(together)
    for r in found:
        assert (r["orders_a"], r["orders_b"]) == (single[r["product_a"]], single[r["product_b"]])
        assert r["lift"] == pytest.approx(r["orders_together"] * len(orders) / (r["orders_a"] * r["orders_b"]))


def test_one_name_for_each_city(spark, odd_dir):
    m = Models.from_sources(spark, odd_dir)
    stored = [tuple(r) for df, s, c in (
        (m.stg_customers, "customer_state", "customer_city"), (m.stg_sellers, "seller_state", "seller_city"), (m.stg_geolocation, "state", "city")
    ) for r in df.select(s, c).collect()]
    tidy = lambda c: unicodedata.normalize("NFC", " ".join(c.lower().split()))
    normal = lambda c: "".join(x for x in unicodedata.normalize("NFKD", tidy(c)) if not unicodedata.combining(x))
    votes = defaultdict(Counter)
    for state, city in stored:
        votes[state.strip().upper(), normal(city)][tidy(city)] += 1
    expected = {
        (state.strip().upper(), city): max(votes[state.strip().upper(), normal(city)].items(), key=lambda v: (v[1], v[0].encode()))[0] for state, city in stored
    }
    found = jobs.city_name_directory(spark, odd_dir).collect()
    assert {(r["state"], r["spelling"]): r["city"] for r in found} == expected
    assert sum(r["rows"] for r in found) == len(stored)
    assert len(found) == len(expected)


def test_review_risk_ranks_and_is_calibrated(spark, medium_dir):
    rows = jobs.low_review_risk(spark, medium_dir).collect()
    assert all(0 <= r["risk"] <= 1 and r["order_purchase_date"] >= dt.date(2025, 6, 1) for r in rows)
    assert len({r["order_id"] for r in rows}) == len(rows)
    bad = [r["risk"] for r in rows if r["bad_review"]]
    good = [r["risk"] for r in rows if r["bad_review"] is False]
    won = sum((b > g) + (b == g) / 2 for b in bad for g in good)
    assert won >= 0.6 * len(bad) * len(good)
    assert abs((sum(bad) + sum(good)) / len(bad + good) - len(bad) / len(bad + good)) <= 0.05


def test_versions_of_one_customer(spark):
    """The address changes and changes back; a row that only repeats it starts no version."""
    day = lambda d: dt.datetime(2025, 1, d)
    rows = [("c", "u", 1, "x", "SP", day(1)), ("c", "u", 1, "x", "SP", day(2)), ("c", "u", None, "x", "SP", day(3)),
            ("c", "u", None, "x", "SP", day(4)), ("c", "u", 1, "x", "SP", day(5)), ("c", "u", 1, "w", "SP", day(5)), ("c", "u", 1, "x", "SP", None)]
    df = spark.createDataFrame(rows, "customer_id string, customer_unique_id string, customer_zip_code_prefix long, "
                                     "customer_city string, customer_state string, updated_at_timestamp timestamp")
    found = H.dim_customers_history(df).orderBy("valid_from").collect()
    assert [(r["customer_zip_code_prefix"], r["valid_from"], r["valid_to"], r["is_current"]) for r in found] == [
        (1, day(1), day(3), False), (None, day(3), day(5), False), (1, day(5), None, True)
    ]


def test_backlog_without_orders(spark, odd_dir):
    orders = jobs.read_source(spark, odd_dir, "order_headers").limit(0)
    assert H.order_backlog_daily(orders).count() == 0


def test_spend_is_exact(spark):
    orders = spark.createDataFrame([("a", dt.date(2025, 1, 1), Decimal("0.1"))] * 3, "customer_unique_id string, order_purchase_date date, total_payment_value decimal(38,9)")
    assert C.customer_rfm_segments(orders).first()["total_spend"] == Decimal("0.3")
