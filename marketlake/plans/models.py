"""The warehouse's model graph over a set of landing tables.

``Models`` builds each model from the models it reads, once per instance, so
that every report composed from it shares one logical plan per model.
Nothing runs until an action; Catalyst then prunes the columns and joins a
report does not need.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake import session
from marketlake.operators.current import current_rows
from marketlake.plans import intermediate as I
from marketlake.plans import marts as M
from marketlake.plans import staging as S
from marketlake.schemas import SPECS
from marketlake.sources.tables import read_source


class LandingFromSources(Mapping):
    """Landing tables derived from the raw sources, each when it is first asked for.

    A change log's landing table is its current row per key (what the daily
    loads converge to); a snapshot lands as it is. With ``as_of``, a change
    log only counts rows stamped before that run date, which is the landing
    state the daily loads leave on the morning of ``as_of``. Keys are by
    source name.
    """

    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.date | None = None):
        self._spark, self._source_dir, self._as_of = spark, source_dir, as_of
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            spec = SPECS[name]
            raw = read_source(self._spark, self._source_dir, name)
            if not spec.snapshot and self._as_of is not None:
                raw = raw.where(F.col(spec.ts) < F.lit(self._as_of).cast(T.TimestampType()))
            self._tables[name] = raw if spec.snapshot else current_rows(raw, spec.keys, spec.ts)
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SPECS)

    def __len__(self) -> int:
        return len(SPECS)


class Models:
    """Staging, intermediate and mart models over landing tables keyed by source name."""

    def __init__(self, landing: Mapping[str, DataFrame]):
        self.landing = landing

    @classmethod
    def from_sources(cls, spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> "Models":
        """Models over landing tables derived in-plan from the raw change logs."""
        return cls(LandingFromSources(spark, source_dir, as_of))

    @classmethod
    def from_landing(cls, spark: SparkSession, landing_root: str, snapshot_root: str) -> "Models":
        """Models over stored landing tables, as the daily loads leave them.

        This is the production path: the loads reduce each change log to its
        current rows once a day, and every model and report then reads those
        tables, with column pruning, instead of re-reducing the history.
        """
        from marketlake.sinks import landing as stored

        out = {}
        for name, spec in SPECS.items():
            root = snapshot_root if spec.snapshot else landing_root
            df = stored.read(spark, root, spec.landing, spec.schema)
            if df is None:
                raise ValueError(f"no committed landing table {spec.landing} under {root}")
            out[name] = df
        return cls(out)

    def stored(self) -> "Models":
        """The same models over change logs reduced and written once, for jobs
        that read most of them several times."""
        return Models({
            name: df if SPECS[name].snapshot else session.materialize(df, f"landing-{name}")
            for name, df in self.landing.items()
        })

    # staging
    @cached_property
    def stg_orders(self) -> DataFrame:
        return S.stg_orders(self.landing["order_headers"])

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return S.stg_order_items(self.landing["order_items"])

    @cached_property
    def stg_order_payments(self) -> DataFrame:
        return S.stg_order_payments(self.landing["order_payments"])

    @cached_property
    def stg_order_reviews(self) -> DataFrame:
        return S.stg_order_reviews(self.landing["order_reviews"])

    @cached_property
    def stg_customers(self) -> DataFrame:
        return S.stg_customers(self.landing["customers"])

    @cached_property
    def stg_geolocation(self) -> DataFrame:
        return S.stg_geolocation(self.landing["geolocation"])

    @cached_property
    def stg_products(self) -> DataFrame:
        return S.stg_products(self.landing["products"])

    @cached_property
    def stg_category_translation(self) -> DataFrame:
        return S.stg_category_translation(self.landing["product_category_name_translation"])

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return S.stg_sellers(self.landing["sellers"])

    @cached_property
    def stg_leads_qualified(self) -> DataFrame:
        return S.stg_leads_qualified(self.landing["leads_qualified"])

    @cached_property
    def stg_leads_closed(self) -> DataFrame:
        return S.stg_leads_closed(self.landing["leads_closed"])

    # intermediate
    @cached_property
    def int_geolocation_deduplicated(self) -> DataFrame:
        return I.int_geolocation_deduplicated(self.stg_geolocation)

    @cached_property
    def int_customer_geolocation(self) -> DataFrame:
        return I.int_customer_geolocation(self.stg_customers, self.int_geolocation_deduplicated)

    @cached_property
    def int_product_with_translation(self) -> DataFrame:
        return I.int_product_with_translation(self.stg_products, self.stg_category_translation)

    @cached_property
    def int_orders_consolidated(self) -> DataFrame:
        return I.int_orders_consolidated(
            self.stg_orders, self.stg_order_items, self.stg_order_payments, self.stg_order_reviews, fanout=True
        )

    @cached_property
    def int_orders_consolidated_exact(self) -> DataFrame:
        return I.int_orders_consolidated(
            self.stg_orders, self.stg_order_items, self.stg_order_payments, self.stg_order_reviews, fanout=False
        )

    # marts
    @cached_property
    def dim_customers(self) -> DataFrame:
        return M.dim_customers(self.int_customer_geolocation)

    @cached_property
    def dim_products(self) -> DataFrame:
        return M.dim_products(self.int_product_with_translation)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return M.dim_sellers(self.stg_sellers, self.int_geolocation_deduplicated)

    @cached_property
    def dim_leads(self) -> DataFrame:
        return M.dim_leads(self.stg_leads_qualified, self.stg_leads_closed)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return M.fact_orders(self.int_orders_consolidated, self.stg_customers)

    @cached_property
    def fact_orders_exact(self) -> DataFrame:
        return M.fact_orders(self.int_orders_consolidated_exact, self.stg_customers)

    @cached_property
    def fact_order_items_sellers(self) -> DataFrame:
        return M.fact_order_items_sellers(self.int_orders_consolidated, self.stg_order_items, self.stg_customers)


#: The 21 models of a warehouse build in dependency order, with how each is
#: published: a view, a table replaced in full, or a partitioned fact.
BUILD_ORDER: list[tuple[str, str, str]] = [
    ("stg_orders", "stg_orders", "view"),
    ("stg_order_items", "stg_order_items", "view"),
    ("stg_order_payments", "stg_order_payments", "view"),
    ("stg_order_reviews", "stg_order_reviews", "view"),
    ("stg_customers", "stg_customers", "view"),
    ("stg_geolocation", "stg_geolocation", "view"),
    ("stg_products", "stg_products", "view"),
    ("stg_product_category_name_translation", "stg_category_translation", "view"),
    ("stg_sellers", "stg_sellers", "view"),
    ("stg_leads_qualified", "stg_leads_qualified", "view"),
    ("stg_leads_closed", "stg_leads_closed", "view"),
    ("int_geolocation_deduplicated", "int_geolocation_deduplicated", "view"),
    ("int_customer_geolocation", "int_customer_geolocation", "view"),
    ("int_product_with_translation", "int_product_with_translation", "view"),
    ("int_orders_consolidated", "int_orders_consolidated", "view"),
    ("dim_customers", "dim_customers", "table"),
    ("dim_products", "dim_products", "table"),
    ("dim_sellers", "dim_sellers", "table"),
    ("dim_leads", "dim_leads", "table"),
    ("fact_orders", "fact_orders", "view"),
    ("fact_order_items_sellers", "fact_order_items_sellers", "partitioned"),
]
