"""Schemas and constraints of the tables that jobs read and write."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NUMBER = "decimal(18,4)"
MONEY = "decimal(18,2)"
# Wide enough for the product of any two parseable numbers, so feed values can't cause an overflow during a load.
LINE_AMOUNT = "decimal(30,2)"


@dataclass(frozen=True)
class Table:
    """A table's name, schema and constraints.

    ``key`` is the natural key used in upserts, and ``surrogate`` is the generated surrogate key. Both are
    unique and non-null. ``required`` lists the other non-nullable columns.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    surrogate: str | None = None
    required: tuple[str, ...] = ()
    ids_generated: bool = False

    @classmethod
    def like(cls, name: str, df: DataFrame) -> Table:
        """Define a table with the schema of ``df`` and no constraints."""
        return cls(name, dict(df.dtypes))

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ddl(self.columns)

    @property
    def unique(self) -> list[tuple[str, ...]]:
        """The column sets with a uniqueness constraint."""
        candidates = (self.key, (self.surrogate,) if self.surrogate else ())
        return [columns for columns in dict.fromkeys(candidates) if columns]

    @property
    def identity(self) -> list[str]:
        """The natural and surrogate key columns, which are stable across all versions of a row."""
        return list(dict.fromkeys(name for columns in self.unique for name in columns))

    def with_generated_ids(self) -> Table:
        """Return a copy that marks surrogate keys as generated by ``assign_keys``, so writes need not validate them."""
        return replace(self, ids_generated=True)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, reorder and cast the columns of ``df`` to match this table's schema."""
        return df.selectExpr(
            *(
                f"cast(`{name}` AS {dtype}) `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema, built so the optimizer can eliminate joins against it."""
        null_columns = (
            F.lit(None).cast(dtype).alias(name) for name, dtype in self.columns.items()
        )
        return spark.range(0).select(*null_columns).limit(0)


def ddl(columns: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def text_columns(*names: str) -> dict[str, str]:
    """Map each column name to the string type."""
    return dict.fromkeys(names, "string")


# Feeds: raw strings, with row_no preserving the source file order.

CUSTOMER_FIELDS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "phone",
    "city",
    "registration_date",
)
PRODUCT_FIELDS = ("product_id", "product_name", "category", "price", "stock_quantity")
SALE_FIELDS = (
    "transaction_id",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "transaction_date",
    "status",
)

CUSTOMERS_RAW = Table(
    "customers_raw", {"row_no": "bigint", **text_columns(*CUSTOMER_FIELDS)}
)
PRODUCTS_RAW = Table(
    "products_raw", {"row_no": "bigint", **text_columns(*PRODUCT_FIELDS)}
)
SALES_RAW = Table("sales_raw", {"row_no": "bigint", **text_columns(*SALE_FIELDS)})
BRANCH_SALES_RAW = Table("branch_sales_raw", SALES_RAW.columns)

# Shop: the normalized tables.

SHOP_CUSTOMERS = Table(
    "shop_customers",
    {
        "customer_id": "bigint",
        **text_columns("first_name", "last_name", "email", "phone", "city"),
        "registration_date": "date",
    },
    key=("email",),
    surrogate="customer_id",
    required=("first_name", "last_name"),
)
SHOP_PRODUCTS = Table(
    "shop_products",
    {
        "product_id": "bigint",
        **text_columns("product_name", "category"),
        "price": NUMBER,
        "stock_quantity": "bigint",
    },
    key=("product_name", "category"),
    surrogate="product_id",
    required=("price",),
)
SHOP_ORDERS = Table(
    "shop_orders",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "date",
        "total_amount": LINE_AMOUNT,
        **text_columns("status", "transaction_id"),
    },
    surrogate="order_id",
    required=("customer_id", "order_date", "total_amount"),
)
SHOP_ORDER_ITEMS = Table(
    "shop_order_items",
    {
        "order_item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "bigint",
        "unit_price": NUMBER,
        "subtotal": LINE_AMOUNT,
    },
    surrogate="order_item_id",
    required=("order_id", "product_id", "quantity", "unit_price", "subtotal"),
)

# Staging: typed input for the star schema. Rows arrive in nightly batches and are applied in load_seq order.

_DELIVERY = {"load_seq": "bigint", "batch_date": "date"}

STAGED_CUSTOMERS = Table(
    "staged_customers",
    {
        **_DELIVERY,
        **text_columns(
            "customer_id", "first_name", "last_name", "email", "phone", "city"
        ),
    },
)
_PRODUCT_ATTRIBUTES = {
    **text_columns("product_id", "name", "category"),
    "price": MONEY,
    "currency": "string",
    "active": "boolean",
}
STAGED_PRODUCTS = Table("staged_products", {**_DELIVERY, **_PRODUCT_ATTRIBUTES})
STAGED_SALES = Table(
    "staged_sales",
    {
        **_DELIVERY,
        **text_columns("sale_id", "customer_id", "product_id"),
        "sale_ts": "timestamp_ntz",
        "quantity": MONEY,
        "amount": LINE_AMOUNT,
    },
)

# Warehouse: the star schema. Facts reference dimensions by natural key.

DIM_CUSTOMER = Table(
    "dim_customer",
    {
        "customer_sk": "bigint",
        **text_columns("customer_id", "full_name", "email", "phone", "city"),
    },
    key=("customer_id",),
    surrogate="customer_sk",
)
DIM_PRODUCT = Table(
    "dim_product",
    {"product_sk": "bigint", **_PRODUCT_ATTRIBUTES},
    key=("product_id",),
    surrogate="product_sk",
)
DIM_DATE = Table(
    "dim_date",
    {
        "date_sk": "bigint",
        "date_id": "date",
        **dict.fromkeys(("day", "month", "year", "quarter"), "int"),
        "month_name": "string",
    },
    key=("date_id",),
    surrogate="date_sk",
)
FACT_COLUMNS = {
    **text_columns("sale_id", "customer_id", "product_id"),
    "date_id": "date",
    "quantity": MONEY,
    "amount": LINE_AMOUNT,
}
FACT_SALES = Table(
    "fact_sales",
    {"sales_sk": "bigint", **FACT_COLUMNS},
    key=("sale_id",),
    surrogate="sales_sk",
    required=("customer_id", "product_id", "date_id"),
)
QUARANTINED_SALES = Table("quarantined_sales", STAGED_SALES.columns, key=("load_seq",))

# Catalog: nested product documents and their review events.

REVIEW_COLUMNS = {
    "reviewer": "string",
    "rating": "int",
    "comment_text": "string",
    "review_ts": "timestamp_ntz",
}

PRODUCT_CATALOG = Table(
    "product_catalog",
    {
        "doc_no": "bigint",
        **text_columns("product_id", "name", "category"),
        "price": NUMBER,
        "stock": "bigint",
        "specs": "map<string,string>",
        "reviews": f"array<struct<{ddl(REVIEW_COLUMNS)}>>",
    },
)
# Storage layout of the catalog; see ``catalog.collection``.
CATALOG_PAGES = Table(
    "catalog_pages",
    {**PRODUCT_CATALOG.columns, "review_offset": "bigint"},
    key=("doc_no", "review_offset"),
)
REVIEW_EVENTS = Table(
    "review_events", {"event_id": "bigint", "product_id": "string", **REVIEW_COLUMNS}
)
