"""Schemas and constraints for the warehouse tables and the landing zone inputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(10, 2)

_KEY = LongType()
_INT = IntegerType()
_TEXT = StringType()
_FLAG = BooleanType()
_DATE = DateType()
_INSTANT = TimestampType()


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. Columns are required unless listed as ``optional``."""

    name: str
    types: dict[str, DataType]
    optional: tuple[str, ...] = ()
    natural_key: tuple[str, ...] = ()
    parents: tuple[Table, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        """The primary key, always the first column. Foreign keys to it use the same name."""
        return self.columns[0]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.types.items()]
        )


BRANDS = Table(
    "dim_brand", {"brand_id": _KEY, "brand_name": _TEXT}, natural_key=("brand_name",)
)

CATEGORIES = Table(
    "dim_category",
    {"category_id": _KEY, "category": _TEXT, "subcategory": _TEXT},
    natural_key=("category", "subcategory"),
)

PRODUCTS = Table(
    "dim_product",
    {
        "product_id": _KEY,
        "sku": _TEXT,
        "product_name": _TEXT,
        "brand_id": _KEY,
        "category_id": _KEY,
        "list_price": MONEY,
        "first_seen": _DATE,
        "is_active": _FLAG,
    },
    optional=("list_price",),
    natural_key=("sku",),
    parents=(BRANDS, CATEGORIES),
)

DATES = Table(
    "dim_date",
    {
        "date_id": _DATE,
        "day": _INT,
        "month": _INT,
        "month_name": _TEXT,
        "quarter": _INT,
        "year": _INT,
        "day_of_week": _TEXT,
        "is_weekend": _FLAG,
    },
)

FACTS = Table(
    "fact_price_history",
    {
        "price_obs_id": _KEY,
        "product_id": _KEY,
        "date_id": _DATE,
        "price": MONEY,
        "in_stock": _FLAG,
        "on_sale": _FLAG,
    },
    natural_key=("product_id", "date_id"),
    parents=(PRODUCTS, DATES),
)

STAR_TABLES = (BRANDS, CATEGORIES, PRODUCTS, DATES, FACTS)

CATALOG = Table(
    "catalog",
    {
        "sku": _TEXT,
        "product_name": _TEXT,
        "brand": _TEXT,
        "category": _TEXT,
        "subcategory": _TEXT,
        "list_price": MONEY,
        "first_seen": _DATE,
    },
    optional=("list_price",),
)

# In landing tables, `seq` is the arrival sequence number. Rows with the same `seq` are duplicates.
CATALOG_ROWS = Table(
    "catalog_rows", {"seq": _KEY, **CATALOG.types}, optional=CATALOG.optional
)

SUPPLIER_LISTINGS = Table(
    "supplier_listings", CATALOG_ROWS.types, optional=CATALOG.optional
)

CATALOG_LINES = Table(
    "catalog_lines",
    {"seq": _KEY, "file_name": _TEXT, "line": _TEXT},
    optional=("line",),
)

RUNS = Table(
    "ingest_runs",
    {"run_id": _KEY, "run_date": _DATE, "source_mode": _TEXT, "started_at": _INSTANT},
)

OBSERVATIONS = Table(
    "observations",
    {
        "seq": _KEY,
        "run_id": _KEY,
        "sku": _TEXT,
        "date_id": _DATE,
        "price": MONEY,
        "in_stock": _FLAG,
        "on_sale": _FLAG,
        "landed_at": _INSTANT,
    },
    optional=("sku", "price", "in_stock", "on_sale"),
)

_RESPONSE_FIELDS = {"status": _INT, "body": _TEXT, "fetched_at": _INSTANT}
_SKU_RESPONSE_FIELDS = {
    "seq": _KEY,
    "run_id": _KEY,
    "sku": _TEXT,
    "date_id": _DATE,
    **_RESPONSE_FIELDS,
}

SEARCH_RESPONSES = Table(
    "search_responses",
    {"seq": _KEY, "term": _TEXT, **_RESPONSE_FIELDS},
    optional=("status", "body"),
)
PRICE_RESPONSES = Table(
    "price_responses", _SKU_RESPONSE_FIELDS, optional=("status", "body")
)
GENERIC_RESPONSES = Table(
    "generic_responses", _SKU_RESPONSE_FIELDS, optional=("status", "body")
)
