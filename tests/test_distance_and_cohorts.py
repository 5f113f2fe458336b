"""Hand-built cases for seller cohort retention, freight by distance and state shipping flows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

from marketlake.plans import analytics as A

D = dt.date
TS = dt.datetime


def _haversine_km(lat1, lng1, lat2, lng2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        math.radians(lng2 - lng1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(a))


def test_great_circle_matches_haversine(spark):
    points = [(-23.55, -46.63, -22.91, -43.17), (-3.1, -60.0, -30.0, -51.2), (-15.8, -47.9, -15.8, -47.9)]
    df = spark.createDataFrame(points, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(A.great_circle_km(df.a, df.b, df.c, df.d)).collect()]
    for g, p in zip(got, points):
        assert g == pytest.approx(_haversine_km(*p), abs=1e-6)


def test_seller_cohort_retention(spark):
    items = spark.createDataFrame([
        ("s1", D(2025, 1, 3)), ("s1", D(2025, 1, 20)), ("s1", D(2025, 3, 31)),  # skips February
        ("s2", D(2025, 2, 1)), ("s2", D(2025, 2, 28)),
        ("s3", D(2025, 1, 31)),
        ("s4", D(2024, 12, 31)), ("s4", D(2025, 1, 1)),  # across the year end
        (None, D(2025, 1, 5)),  # a line without a seller counts for no one
        ("s5", None),  # nor does a line without a date
    ], "seller_id string, order_purchase_date date")
    got = sorted(tuple(r) for r in A.seller_cohort_retention(items).collect())
    assert got == [
        (D(2024, 12, 1), 0, 1, 1, 100.0),
        (D(2024, 12, 1), 1, 1, 1, 100.0),
        (D(2025, 1, 1), 0, 2, 2, 100.0),
        (D(2025, 1, 1), 2, 1, 2, 50.0),
        (D(2025, 2, 1), 0, 1, 1, 100.0),
    ]


def test_freight_by_distance_against_brute_force(spark):
    here, there = (-23.55, -46.63), (-22.91, -43.17)
    far = (-3.1, -60.0)
    customers = [
        ("c1", *far, TS(2025, 1, 1)),
        ("c1", *here, TS(2025, 2, 1)),  # newer row of a repeated key wins
        ("c2", *there, TS(2025, 1, 1)),
        ("c4", None, None, TS(2025, 1, 1)),  # no location
    ]
    sellers = [("s1", *here), ("s2", None, None), ("s3", *far)]
    products = [
        ("p1", Decimal("2000"), TS(2025, 1, 1)),
        ("p1", Decimal("500"), TS(2024, 1, 1)),  # older weight, ignored
        ("p2", Decimal("0"), TS(2025, 1, 1)),  # no positive weight
    ]
    items = [
        ("c1", "s1", "p1", Decimal("10")),
        ("c2", "s1", "p2", Decimal("30")),
        ("c2", "s1", "p1", Decimal("12")),
        ("c2", "s3", "p1", Decimal("40")),
        ("c3", "s1", "p9", Decimal("5")),  # customer without a dimension row
        ("c1", "s2", "p1", Decimal("7")),  # seller without a location
        ("c4", "s1", "p1", None),
    ]
    got = A.freight_by_distance(
        spark.createDataFrame(items, "customer_id string, seller_id string, product_id string, "
                                     "item_freight_value decimal(28,9)"),
        spark.createDataFrame(customers, "customer_id string, latitude double, longitude double, "
                                         "updated_at_timestamp timestamp"),
        spark.createDataFrame(sellers, "seller_id string, latitude double, longitude double"),
        spark.createDataFrame(products, "product_id string, product_weight_g decimal(28,9), "
                                        "updated_at_timestamp timestamp"),
    )

    # Brute force: newest row per key, then band each line by its distance.
    newest_c = {}
    for cid, lat, lng, ts in customers:
        if cid not in newest_c or ts > newest_c[cid][2]:
            newest_c[cid] = (lat, lng, ts)
    sell = {s: (lat, lng) for s, lat, lng in sellers}
    newest_p = {}
    for pid, w, ts in products:
        if pid not in newest_p or ts > newest_p[pid][1]:
            newest_p[pid] = (w, ts)
    bands = A.DISTANCE_BANDS_KM
    groups = {}
    for cid, sid, pid, freight in items:
        c, s = newest_c.get(cid, (None, None, None)), sell.get(sid, (None, None))
        if None in (c[0], c[1], s[0], s[1]):
            key = ("unknown", None)
        else:
            km = _haversine_km(s[0], s[1], c[0], c[1])
            lo = max(b for b in bands if km >= b)
            nxt = [b for b in bands if b > lo]
            key = (f"{lo}-{nxt[0]} km" if nxt else f"{lo}+ km", lo)
        g = groups.setdefault(key, {"lines": 0, "freight": [], "kg": 0.0, "wf": 0.0, "weighed": False})
        g["lines"] += 1
        if freight is not None:
            g["freight"].append(float(freight))
        w = newest_p.get(pid, (None,))[0]
        if w is not None and w > 0:
            g["weighed"] = True
            g["kg"] += float(w) / 1000.0
            g["wf"] += float(freight) if freight is not None else 0.0
    expected = {}
    for key, g in groups.items():
        f = g["freight"]
        expected[key] = (
            g["lines"],
            sum(f) if f else None,
            sum(f) / len(f) if f else None,
            g["kg"] if g["weighed"] else None,
            g["wf"] / g["kg"] if g["weighed"] else None,
        )

    rows = {(r.distance_band, r.band_start_km): r for r in got.collect()}
    assert set(rows) == set(expected)
    assert {k[0] for k in rows} >= {"0-100 km", "250-500 km", "2000+ km", "unknown"}
    for key, (lines, freight, avg, kg, per_kg) in expected.items():
        r = rows[key]
        assert r.lines == lines
        assert (None if r.freight_value is None else float(r.freight_value)) == pytest.approx(freight)
        assert r.avg_freight == pytest.approx(avg)
        assert r.weight_kg == pytest.approx(kg)
        assert r.freight_per_kg == pytest.approx(per_kg)


def test_state_shipping_flows_counts_each_order_once_per_pair(spark):
    items = spark.createDataFrame([
        ("o1", "c1", "s1", Decimal("10"), 5),
        ("o1", "c1", "s1", Decimal("6"), 5),  # second line of the same order and pair
        ("o1", "c1", "s2", Decimal("4"), 5),  # same order, other seller state
        ("o2", "c2", "s1", None, None),  # no freight, not delivered
        ("o3", "c9", "s9", Decimal("3"), 2),  # customer and seller without rows
    ], "order_id string, customer_id string, seller_id string, item_freight_value decimal(28,9), "
       "delivery_days long")
    customers = spark.createDataFrame([
        ("c1", "RJ", TS(2025, 1, 1)),
        ("c1", "SP", TS(2025, 2, 1)),  # newer row of a repeated key wins
        ("c2", "SP", TS(2025, 1, 1)),
    ], "customer_id string, customer_state string, updated_at_timestamp timestamp")
    sellers = spark.createDataFrame([("s1", "SP"), ("s2", "MG")], "seller_id string, seller_state string")
    got = {(r[0], r[1]): tuple(r)[2:] for r in A.state_shipping_flows(items, customers, sellers).collect()}
    assert got == {
        ("SP", "SP"): (3, 2, Decimal("16.000000000"), 16 / 3, 5.0),
        ("MG", "SP"): (1, 1, Decimal("4.000000000"), 4.0, 5.0),
        ("unknown", "unknown"): (1, 1, Decimal("3.000000000"), 3.0, 2.0),
    }
