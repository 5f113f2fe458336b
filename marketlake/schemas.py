"""Declared column types of the marketplace's source tables, and their load specs.

Nine sources are change logs of database tables: every exported version of a
row, stamped with ``updated_at_timestamp``. Two (``order_payments`` and
``sellers``) are whole snapshots of an HTTP feed. A ``TableSpec`` says how a
source lands: its key, whether a day's batch is first reduced to the newest
row per key, and whether it is a change log or a snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

STAMP = "updated_at_timestamp"


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, D, TS, DT = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType(), T.DateType()

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "order_headers": _struct(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS), (STAMP, TS),
    ),
    "order_items": _struct(
        ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", D), ("freight_value", D), (STAMP, TS),
    ),
    "order_payments": _struct(
        ("order_id", S), ("payment_sequential", L), ("payment_type", S),
        ("payment_installments", L), ("payment_value", D),
    ),
    "order_reviews": _struct(
        ("review_id", S), ("order_id", S), ("review_score", L), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", TS),
        ("review_answer_timestamp", TS), (STAMP, TS),
    ),
    "customers": _struct(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", L),
        ("customer_city", S), ("customer_state", S), (STAMP, TS),
    ),
    "geolocation": _struct(
        ("geolocation_zip_code_prefix", L), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S), (STAMP, TS),
    ),
    "products": _struct(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", L),
        ("product_description_lenght", L), ("product_photos_qty", L), ("product_weight_g", D),
        ("product_length_cm", D), ("product_height_cm", D), ("product_width_cm", D), (STAMP, TS),
    ),
    "product_category_name_translation": _struct(
        ("product_category_name", S), ("product_category_name_english", S), (STAMP, TS),
    ),
    "sellers": _struct(
        ("seller_id", S), ("seller_zip_code_prefix", L), ("seller_city", S), ("seller_state", S),
    ),
    "leads_qualified": _struct(
        ("mql_id", S), ("first_contact_date", DT), ("landing_page_id", S), ("origin", S), (STAMP, TS),
    ),
    "leads_closed": _struct(
        ("mql_id", S), ("seller_id", S), ("sdr_id", S), ("sr_id", S), ("won_date", TS),
        ("business_segment", S), ("lead_type", S), ("lead_behaviour_profile", S),
        ("declared_monthly_revenue", D), (STAMP, TS),
    ),
}


@dataclass(frozen=True)
class TableSpec:
    """How one source lands.

    ``keys`` is the merge key (empty for a snapshot). ``deduplicate`` reduces
    a batch to its newest row per key before merging; without it, keys that
    repeat within a batch are reported and their newest row merged.
    ``landing`` is the landing table's name, which may differ from the source.
    """

    source: str
    landing: str
    keys: tuple[str, ...] = ()
    deduplicate: bool = False
    snapshot: bool = False
    ts: str = STAMP

    @property
    def schema(self) -> T.StructType:
        return SOURCE_SCHEMAS[self.source]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


SPECS: dict[str, TableSpec] = {
    spec.source: spec
    for spec in (
        TableSpec("order_headers", "orders", ("order_id",)),
        TableSpec("order_items", "order_items", ("order_item_id", "order_id")),
        TableSpec("order_reviews", "order_reviews", ("review_id",), deduplicate=True),
        TableSpec("products", "products", ("product_id",)),
        TableSpec("product_category_name_translation", "product_category_name_translation",
                  ("product_category_name",)),
        TableSpec("customers", "customers", ("customer_id",)),
        TableSpec("geolocation", "geolocation", ("geolocation_zip_code_prefix",), deduplicate=True),
        TableSpec("leads_qualified", "leads_qualified", ("mql_id",)),
        TableSpec("leads_closed", "leads_closed", ("mql_id",)),
        TableSpec("order_payments", "order_payments", snapshot=True),
        TableSpec("sellers", "sellers", snapshot=True),
    )
}

CHANGE_LOGS = tuple(name for name, spec in SPECS.items() if not spec.snapshot)
SNAPSHOTS = tuple(name for name, spec in SPECS.items() if spec.snapshot)
