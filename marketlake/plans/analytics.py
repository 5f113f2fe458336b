"""Analytics over the star schema: scorecards, delivery and lead performance,
order audits and geolocation conflicts.

Measures that must count an order once per seller or category are built in
two levels: first one row per (group, order), then one per group. Both levels
are grouped aggregates, combined map-side, so a seller or category holding a
large share of all lines never sends its raw lines to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.columns import LATE, MONEY, ON_TIME, TOTAL, month_start, or_unknown, pct
from marketlake.functions.text import normal_place
from marketlake.plans.intermediate import ORDER_COLUMNS, child_measures
from marketlake.plans.reports import _line_categories, _order_regions


def _per_order(lines: DataFrame, by: str) -> DataFrame:
    """One row per (group, order) with the order's line measures."""
    return lines.groupBy(by, "order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("item_total_revenue").alias("_revenue"),
        F.sum("delivery_days").alias("_dd_sum"),
        F.count("delivery_days").alias("_dd_n"),
        F.sum(F.when(F.col("delivery_status") == LATE, 1).otherwise(0)).alias("_late_lines"),
        F.sum(F.when(F.col("delivery_status") == ON_TIME, 1).otherwise(0)).alias("_on_time_lines"),
        F.max("delivery_status").alias("_status"),
        F.max("average_review_score").alias("_score"),
    )


def seller_scorecard(items: DataFrame, sellers: DataFrame) -> DataFrame:
    per_seller = _per_order(items, "seller_id").groupBy("seller_id").agg(
        F.sum("_lines").cast(T.LongType()).alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("_revenue").cast(TOTAL).alias("revenue"),
        F.count(F.when(F.col("_status") == ON_TIME, 1)).alias("_on_time"),
        F.count(F.when(F.col("_status").isin(ON_TIME, LATE), 1)).alias("_judged"),
        F.avg("_score").cast(T.DoubleType()).alias("avg_rating"),
    )
    states = sellers.groupBy("seller_id").agg(F.max("seller_state").alias("seller_state"))
    return per_seller.join(states, "seller_id", "left").select(
        "seller_id",
        "seller_state",
        "lines",
        "orders",
        "revenue",
        pct(F.col("_on_time"), F.col("_judged")).alias("on_time_pct"),
        "avg_rating",
    )


def category_scorecard(items: DataFrame, products: DataFrame) -> DataFrame:
    per_order = _per_order(_line_categories(items, products), "category")
    return per_order.groupBy("category").agg(
        F.sum("_lines").cast(T.LongType()).alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("_revenue").cast(TOTAL).alias("revenue"),
        (F.sum("_dd_sum") / F.sum("_dd_n")).cast(T.DoubleType()).alias("avg_delivery_days"),
        pct(F.sum("_late_lines"), F.sum("_late_lines") + F.sum("_on_time_lines")).alias("late_pct"),
        F.avg("_score").cast(T.DoubleType()).alias("avg_review_score"),
    )


def state_delivery_performance(orders: DataFrame, customers: DataFrame) -> DataFrame:
    late = F.count(F.when(F.col("delivery_status") == LATE, 1))
    judged = F.count(F.when(F.col("delivery_status").isin(ON_TIME, LATE), 1))
    return _order_regions(orders, customers).groupBy(F.col("_region").alias("state")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("delivery_days").alias("delivered_orders"),
        F.avg("delivery_days").cast(T.DoubleType()).alias("avg_delivery_days"),
        pct(late, judged).alias("late_pct"),
    )


def late_delivery_review_impact(orders: DataFrame) -> DataFrame:
    rated = F.count("average_review_score")
    low = F.count(F.when(F.col("average_review_score") <= 2, 1))
    return orders.groupBy("delivery_status").agg(
        F.count(F.lit(1)).alias("orders"),
        rated.alias("rated_orders"),
        F.avg("average_review_score").cast(T.DoubleType()).alias("avg_review_score"),
        pct(low, rated).alias("low_score_pct"),
    )


def lead_conversion_by_origin(leads: DataFrame) -> DataFrame:
    closed = F.col("won_date").isNotNull()
    return leads.groupBy(or_unknown("origin").alias("origin")).agg(
        F.count(F.lit(1)).alias("leads"),
        F.count(F.when(closed, 1)).alias("closed"),
        F.avg(F.when(closed, F.datediff("won_date", "first_contact_date"))).cast(T.DoubleType())
        .alias("avg_days_to_close"),
        F.sum(F.when(closed, F.col("declared_monthly_revenue"))).cast(T.DoubleType()).alias("declared_revenue"),
    ).select(
        "origin",
        "leads",
        "closed",
        pct(F.col("closed"), F.col("leads")).alias("conversion_pct"),
        "avg_days_to_close",
        "declared_revenue",
    )


def lead_first_sale(leads: DataFrame, items: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Each won lead's seller: first sale date and sales in the days after winning.

    Lines are first reduced to one row per (seller, purchase day), so the
    range join between a lead and its seller's sales touches at most one row
    per day of history, however many lines the seller has.
    """
    won = leads.where(F.col("seller_id").isNotNull()).select("mql_id", "seller_id", "won_date")
    daily = items.groupBy("seller_id", "order_purchase_date").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("item_total_revenue").alias("_revenue"),
    )
    first = daily.groupBy("seller_id").agg(F.min("order_purchase_date").alias("first_sale_date"))
    d = daily.alias("d")
    w = won.alias("w")
    in_window = (
        (F.col("d.seller_id") == F.col("w.seller_id"))
        & (F.col("d.order_purchase_date") >= F.col("w.won_date"))
        & (F.col("d.order_purchase_date") < F.date_add(F.col("w.won_date"), horizon_days))
    )
    windowed = w.join(d, in_window, "left").groupBy("w.mql_id").agg(
        F.coalesce(F.sum("d._lines"), F.lit(0)).cast(T.LongType()).alias("lines_90d"),
        F.sum("d._revenue").cast(TOTAL).alias("revenue_90d"),
    )
    return (
        won.join(windowed, "mql_id", "left")
        .join(first, "seller_id", "left")
        .select(
            "mql_id",
            "seller_id",
            "won_date",
            "first_sale_date",
            F.datediff("first_sale_date", "won_date").cast(T.LongType()).alias("days_to_first_sale"),
            F.coalesce("lines_90d", F.lit(0)).cast(T.LongType()).alias("lines_90d"),
            "revenue_90d",
        )
    )


def geolocation_conflicts(geolocation: DataFrame, max_span: float = 0.5) -> DataFrame:
    """Zip prefixes whose raw rows disagree on place name or position.

    Rows are first reduced to one per (zip, raw spelling); the Python
    normaliser then runs once per spelling, not once per row.
    """
    spellings = geolocation.groupBy("geolocation_zip_code_prefix", "geolocation_city").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("geolocation_lat").alias("_lat_min"),
        F.max("geolocation_lat").alias("_lat_max"),
        F.min("geolocation_lng").alias("_lng_min"),
        F.max("geolocation_lng").alias("_lng_max"),
    )
    per_zip = spellings.withColumn("_norm", normal_place("geolocation_city")).groupBy(
        "geolocation_zip_code_prefix"
    ).agg(
        F.sum("_rows").cast(T.LongType()).alias("rows"),
        F.count("geolocation_city").alias("spellings"),
        F.count_distinct("_norm").alias("cities"),
        (F.max("_lat_max") - F.min("_lat_min")).alias("lat_span"),
        (F.max("_lng_max") - F.min("_lng_min")).alias("lng_span"),
    )
    return per_zip.where(
        (F.col("cities") >= 2) | (F.col("lat_span") > max_span) | (F.col("lng_span") > max_span)
    )


def review_response_time(reviews: DataFrame) -> DataFrame:
    answered = F.col("review_answer_timestamp").isNotNull()
    hours = (F.unix_micros("review_answer_timestamp") - F.unix_micros("review_creation_date")) / F.lit(3.6e9)
    return reviews.groupBy(month_start("review_creation_date").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(answered, 1)).alias("answered"),
        F.avg(F.when(answered, hours)).cast(T.DoubleType()).alias("avg_answer_hours"),
        F.count(F.when(F.col("review_comment_message").rlike(r"(?U)\S"), 1)).alias("with_comment"),
    )


def customer_order_summary(orders: DataFrame) -> DataFrame:
    return (
        orders.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(
            F.min("order_purchase_timestamp").alias("first_purchase"),
            F.max("order_purchase_timestamp").alias("last_purchase"),
            F.count(F.lit(1)).alias("orders"),
            F.count_distinct("customer_id").alias("customer_ids"),
            F.sum("total_payment_value").cast(TOTAL).alias("total_spend"),
        )
        .withColumn("repeat_buyer", F.col("orders") >= 2)
    )


def order_total_fanout_audit(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Orders whose fan-out totals differ from the exact ones, side by side.

    Both versions come from one set of per-order child aggregates; the
    fan-out multipliers are applied arithmetically, never by a join.
    """
    both = child_measures(orders.select(*ORDER_COLUMNS), items, payments, reviews)
    measures = ["total_item_value", "total_freight_value", "total_items", "total_payment_value", "total_payments"]
    differs = None
    for m in measures:
        d = ~F.col(f"exact_{m}").eqNullSafe(F.col(f"fanout_{m}"))
        differs = d if differs is None else differs | d
    return both.where(differs).select(
        "order_id",
        F.coalesce("_item_rows", F.lit(0)).cast(T.LongType()).alias("item_rows"),
        F.coalesce("_pay_rows", F.lit(0)).cast(T.LongType()).alias("payment_rows"),
        F.coalesce("_review_rows", F.lit(0)).cast(T.LongType()).alias("review_rows"),
        F.col("exact_total_payment_value").alias("exact_payment_value"),
        F.col("fanout_total_payment_value").alias("reported_payment_value"),
        F.col("exact_total_item_value").alias("exact_item_value"),
        F.col("fanout_total_item_value").alias("reported_item_value"),
    )


def payment_reconciliation(consolidated: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Orders whose payments do not match their items plus freight."""
    goods = F.when(
        F.col("total_items") > 0,
        (
            F.coalesce("total_item_value", F.lit(0)).cast(MONEY)
            + F.coalesce("total_freight_value", F.lit(0)).cast(MONEY)
        ).cast(TOTAL),
    )
    c = consolidated.select("order_id", "order_status", goods.alias("goods"),
                            F.col("total_payment_value").alias("paid"))
    diff = (F.col("paid").cast(MONEY) - F.col("goods").cast(MONEY)).cast(TOTAL)
    issue = (
        F.when(F.col("paid").isNull(), F.lit("unpaid"))
        .when(F.col("goods").isNull(), F.lit("no_items"))
        .when(F.abs(diff) > F.lit(tolerance), F.lit("mismatch"))
    )
    return (
        c.where(F.col("goods").isNotNull() | F.col("paid").isNotNull())
        .select("order_id", "order_status", "goods", "paid", diff.alias("difference"), issue.alias("issue"))
        .where(F.col("issue").isNotNull())
    )


def category_freight_share(items: DataFrame, products: DataFrame) -> DataFrame:
    """Freight as a share of item value per product category.

    Shows where shipping cost is large next to the goods it carries, which
    is where freight pricing most affects sales.
    """
    return _line_categories(items, products).groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("item_price").cast(TOTAL).alias("item_value"),
        F.sum("item_freight_value").cast(TOTAL).alias("freight_value"),
    ).select(
        "category",
        "lines",
        "item_value",
        "freight_value",
        pct(F.col("freight_value").cast(T.DoubleType()), F.col("item_value").cast(T.DoubleType()))
        .alias("freight_share_pct"),
    )


def delivery_estimate_error(orders: DataFrame, customers: DataFrame, slack_days: int = 7) -> DataFrame:
    """How far deliveries land from the promised date, per customer state.

    Over orders with both a delivered and an estimated date: the mean of
    delivered minus estimated in days (negative is early), and how many
    orders arrived more than ``slack_days`` late or early.
    """
    states = customers.select("customer_id", F.col("customer_state").alias("_state"))
    error = F.datediff("order_delivered_customer_date", "order_estimated_delivery_date")
    judged = orders.where(
        F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull()
    ).withColumn("_error", error)
    return judged.join(states, "customer_id", "left").groupBy(or_unknown("_state").alias("state")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg("_error").cast(T.DoubleType()).alias("avg_error_days"),
        F.count(F.when(F.col("_error") > slack_days, 1)).alias("late_over_week"),
        F.count(F.when(F.col("_error") < -slack_days, 1)).alias("early_over_week"),
    )


def repeat_purchase_interval(orders: DataFrame) -> DataFrame:
    """Repeat buying per cohort of first-purchase month.

    Per person: first and last purchase and number of orders. Per cohort:
    persons, repeat buyers (two or more orders) and the mean days between a
    person's successive orders over all repeat buyers. The gaps between
    successive orders add up to last minus first purchase, so the mean is
    ``sum(last - first) / sum(orders - 1)`` and no per-person ordering
    (a window over each buyer's orders) is needed.
    """
    per_person = (
        orders.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(
            F.min("order_purchase_timestamp").alias("_first"),
            F.max("order_purchase_timestamp").alias("_last"),
            F.count(F.lit(1)).alias("_orders"),
        )
    )
    span_days = (F.unix_micros("_last") - F.unix_micros("_first")) / F.lit(86_400_000_000.0)
    return per_person.groupBy(month_start("_first").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("persons"),
        F.count(F.when(F.col("_orders") >= 2, 1)).alias("repeat_buyers"),
        F.sum(span_days).alias("_span"),
        F.sum(F.col("_orders") - 1).alias("_gaps"),
    ).select(
        "cohort_month",
        "persons",
        "repeat_buyers",
        F.when(F.col("_gaps") > 0, F.col("_span") / F.col("_gaps")).cast(T.DoubleType())
        .alias("avg_days_between_orders"),
    )


def seller_landing_page_revenue(leads: DataFrame, items: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Sales that won leads bring in their first days, per landing page and origin.

    Per (landing page, origin; NULL origin as 'unknown'): won leads (with a
    seller), those whose seller sold in the ``horizon_days`` after winning,
    and those sales' lines and revenue. Built on the per-lead windowed sales
    of ``lead_first_sale``, so each lead is one row before grouping. A seller
    with several won leads has its sales credited to the first one won (a tie
    goes to the smallest ``mql_id``); its other leads count as won only.
    """
    won = Window.partitionBy("seller_id").orderBy(F.col("won_date").asc_nulls_last(), "mql_id")
    credited = F.row_number().over(won) == 1
    per_lead = lead_first_sale(leads, items, horizon_days).select(
        "mql_id",
        F.when(credited, F.col("lines_90d")).otherwise(F.lit(0)).alias("lines_90d"),
        F.when(credited, F.col("revenue_90d")).alias("revenue_90d"),
    )
    pages = leads.select("mql_id", "landing_page_id", or_unknown("origin").alias("origin"))
    return per_lead.join(pages, "mql_id", "left").groupBy("landing_page_id", "origin").agg(
        F.count(F.lit(1)).alias("won_leads"),
        F.count(F.when(F.col("lines_90d") > 0, 1)).alias("selling_leads"),
        F.sum("lines_90d").cast(T.LongType()).alias("lines_90d"),
        F.sum("revenue_90d").cast(TOTAL).alias("revenue_90d"),
    )


def seller_cohort_retention(items: DataFrame) -> DataFrame:
    """Share of each first-sale cohort of sellers that sells again in later months.

    A seller is active in a calendar month when it has any line purchased
    that month; its cohort is its first active month. Per (cohort month,
    months since the first sale): the active sellers, the cohort's size and
    the share of the cohort that is active. Lines are first reduced to
    distinct (seller, month) pairs by a map-side combined aggregate, so even a
    seller holding a large share of all lines sends at most one row per month
    onwards; the cohort month is then a window over those few rows per seller.
    """
    months = (
        items.where(F.col("seller_id").isNotNull() & F.col("order_purchase_date").isNotNull())
        .groupBy("seller_id", month_start("order_purchase_date").alias("_month"))
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    with_cohort = months.withColumn("cohort_month", F.min("_month").over(Window.partitionBy("seller_id")))
    since = F.months_between("_month", "cohort_month").cast(T.LongType())
    counts = with_cohort.groupBy("cohort_month", since.alias("months_since_first")).agg(
        F.count(F.lit(1)).alias("active_sellers")
    )
    # One row per (cohort, month offset): a calendar-bounded table, so the
    # window over each cohort's rows is small.
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_sellers"))).over(
        Window.partitionBy("cohort_month")
    )
    return counts.withColumn("cohort_sellers", size).select(
        "cohort_month",
        "months_since_first",
        "active_sellers",
        "cohort_sellers",
        pct(F.col("active_sellers"), F.col("cohort_sellers")).alias("retention_pct"),
    )


#: Lower bounds, in kilometres, of the straight-line distance bands.
DISTANCE_BANDS_KM = (0, 100, 250, 500, 1000, 2000)
EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1, lng1, lat2, lng2):
    """Haversine distance in kilometres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlng = F.radians(lat2 - lat1), F.radians(lng2 - lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def _newest_per_key(df: DataFrame, key: str, *cols: str) -> DataFrame:
    """One row per key: the values of the row with the newest stamp (ties to
    the largest values), so a dimension with repeated keys cannot multiply
    the lines joined to it."""
    newest = F.max(F.struct("updated_at_timestamp", *cols)).alias("_newest")
    return df.groupBy(key).agg(newest).select(key, *[F.col(f"_newest.{c}").alias(c) for c in cols])


def freight_by_distance(
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    bands_km: tuple[int, ...] = DISTANCE_BANDS_KM,
) -> DataFrame:
    """Freight against the straight-line distance between seller and customer.

    Each line is placed in a distance band by the great-circle distance
    between its seller's and its customer's zip-prefix locations ('unknown'
    when either location is missing). Per band: lines, freight, mean freight
    per line, and freight per kilogram over the lines whose product has a
    positive weight. The joins are to one-row-per-key dimensions, so a hot
    seller or customer only skews the line side, which AQE's skew-join
    handling splits.
    """
    cust = _newest_per_key(customers, "customer_id", "latitude", "longitude").select(
        "customer_id", F.col("latitude").alias("_c_lat"), F.col("longitude").alias("_c_lng")
    )
    sell = sellers.groupBy("seller_id").agg(F.max(F.struct("latitude", "longitude")).alias("_s")).select(
        "seller_id", F.col("_s.latitude").alias("_s_lat"), F.col("_s.longitude").alias("_s_lng")
    )
    weights = _newest_per_key(products, "product_id", "product_weight_g")
    lines = (
        items.select("customer_id", "seller_id", "product_id", "item_freight_value")
        .join(cust, "customer_id", "left")
        .join(sell, "seller_id", "left")
        .join(weights, "product_id", "left")
    )
    km = great_circle_km(F.col("_s_lat"), F.col("_s_lng"), F.col("_c_lat"), F.col("_c_lng"))
    start = F.lit(None).cast(T.LongType())
    label = F.lit("unknown")
    ordered = sorted(bands_km)
    for i, lo in enumerate(ordered):
        name = f"{lo}-{ordered[i + 1]} km" if i + 1 < len(ordered) else f"{lo}+ km"
        start = F.when(km >= lo, F.lit(lo).cast(T.LongType())).otherwise(start)
        label = F.when(km >= lo, F.lit(name)).otherwise(label)
    weighed = F.col("product_weight_g") > 0
    return (
        lines.withColumn("band_start_km", start)
        .withColumn("distance_band", label)
        .groupBy("distance_band", "band_start_km")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("item_freight_value").cast(TOTAL).alias("freight_value"),
            F.avg(F.col("item_freight_value").cast(T.DoubleType())).alias("avg_freight"),
            F.sum(F.when(weighed, F.col("product_weight_g").cast(T.DoubleType()) / 1000.0)).alias("weight_kg"),
            F.sum(F.when(weighed, F.col("item_freight_value").cast(T.DoubleType()))).alias("_weighed_freight"),
        )
        .select(
            "distance_band",
            "band_start_km",
            "lines",
            "freight_value",
            "avg_freight",
            "weight_kg",
            (F.col("_weighed_freight") / F.col("weight_kg")).alias("freight_per_kg"),
        )
    )


def state_shipping_flows(items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Shipments between seller and customer states.

    Per (seller state, customer state; missing as 'unknown'): lines, orders,
    freight, mean freight per line and mean delivery days per order. An order
    counts once per pair: lines are first reduced to one row per (pair,
    order), a map-side combined aggregate, before the per-pair totals.
    """
    cust = _newest_per_key(customers, "customer_id", "customer_state")
    sell = sellers.groupBy("seller_id").agg(F.max("seller_state").alias("seller_state"))
    per_order = (
        items.select("order_id", "customer_id", "seller_id", "item_freight_value", "delivery_days")
        .join(cust, "customer_id", "left")
        .join(sell, "seller_id", "left")
        .groupBy(or_unknown("seller_state").alias("seller_state"),
                 or_unknown("customer_state").alias("customer_state"), "order_id")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.sum("item_freight_value").alias("_freight"),
            F.max("delivery_days").alias("_days"),
        )
    )
    return per_order.groupBy("seller_state", "customer_state").agg(
        F.sum("_lines").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("_freight").cast(TOTAL).alias("freight_value"),
        (F.sum("_freight").cast(T.DoubleType()) / F.sum("_lines")).alias("avg_freight_per_line"),
        F.avg("_days").cast(T.DoubleType()).alias("avg_delivery_days"),
    )
