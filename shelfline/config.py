"""Table specifications of the retail source system and the lake layout."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

# Columns that the cleaning step requires wherever a table has them.  The
# match is exact and case-sensitive: ``Area`` or ``area_id`` do not qualify.
REQUIRED_IF_PRESENT = ("department", "area", "product_name", "aisle_id")

FEED_TABLE = "out_of_stock_api"


@dataclass(frozen=True)
class TableSpec:
    """A source table: its name, its schema and its identifying column."""

    name: str
    ddl: str
    id_column: str | None = None
    bronze_format: str = "csv"
    references: dict[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        """Column names, read from the DDL without a running session."""
        return [part.split()[0] for part in self.ddl.split(",")]


DEPARTMENTS = TableSpec("departments", "department_id bigint, department string", "department_id")
AISLES = TableSpec("aisles", "aisle_id bigint, aisle string", "aisle_id")
LOCATION_AREAS = TableSpec("location_areas", "area_id bigint, area string", "area_id")
STORE_TYPES = TableSpec("store_types", "store_type_id bigint, store_type string", "store_type_id")
STORES = TableSpec(
    "stores",
    "store_id bigint, area_id bigint, store_type_id bigint",
    "store_id",
    references={"area_id": ("location_areas", "area_id"),
                "store_type_id": ("store_types", "store_type_id")},
)
PRODUCTS = TableSpec(
    "products",
    "product_id bigint, product_name string, aisle_id bigint, department_id bigint",
    "product_id",
    references={"aisle_id": ("aisles", "aisle_id"),
                "department_id": ("departments", "department_id")},
)
SHOPPERS = TableSpec(
    "shoppers",
    "client_id bigint, client_name string, area_id bigint",
    "client_id",
    references={"area_id": ("location_areas", "area_id")},
)
PURCHASES = TableSpec(
    "purchases",
    "order_id bigint, product_id bigint, client_id bigint, store_id bigint, "
    "quantity int, order_date date, recorded_at timestamp",
    None,
    references={"product_id": ("products", "product_id"),
                "client_id": ("shoppers", "client_id"),
                "store_id": ("stores", "store_id")},
)
STOCK_RESPONSES = TableSpec(
    "stock_responses",
    "fetch_id bigint, request_date date, fetched_at timestamp, auth_status int, "
    "status int, body string",
    "fetch_id",
)
# Silver form of the feed: one record per product key and load date.
OUT_OF_STOCK = TableSpec(
    FEED_TABLE,
    "product_id string, date string, store_id bigint, reason string",
    "product_id",
    bronze_format="json",
)

# The eight operational database tables, in load order.
DATABASE_TABLES = (DEPARTMENTS, AISLES, LOCATION_AREAS, STORE_TYPES, STORES,
                   PRODUCTS, SHOPPERS, PURCHASES)
# Everything that is refined into silver and published: the database tables and the feed.
SILVER_TABLES = DATABASE_TABLES + (OUT_OF_STOCK,)

SPECS = {spec.name: spec for spec in DATABASE_TABLES + (STOCK_RESPONSES, OUT_OF_STOCK)}


def spec(name: str) -> TableSpec:
    try:
        return SPECS[name]
    except KeyError:
        raise KeyError(f"unknown table {name!r}; known: {sorted(SPECS)}") from None
