"""Generate small versions of all twelve tables by randomly sampling edge-case values.

Keys have low cardinality, so duplicates are common, and one hot key accounts for about a third of each table. All
names, addresses, phone numbers and corrupted values are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAMES = [
    "Asha",
    "asha",
    " Asha\t",
    "Dev",
    "",
    " ",
    None,
    "NA",
    " NA",
    'O"Neil, jr',
    "a\\",
    "line\nbreak",
    "x\r\ny",
]
NAMES += ["ज़ोया", "🙂", "#1", "n" * 205]
CITIES = ["Pune", "pune", "Agra ", "\xa0", None, "null", "c" * 101]
PHONES = [
    "9000000001",
    "+91 90000-00001",
    "09000000002",
    "0900000002",
    "00919000000003",
    "910900000004",
    "-",
    None,
]
PHONES += ["00900000005", "9100000006", "९०००००००००", "N/A", " "]
DATES = [
    "2024-01-05",
    "2024-2-9",
    " 2024-02-29\xa0",
    "05/06/2024",
    "25/06/2024",
    "6-6-2024",
    "13-1-2024",
    "2023-12-31",
]
DATES += ["12/31/2024", "2025-01-01", "0001-01-01", "1582-10-10"]
BAD_DATES = [
    "2023-02-29",
    "02/30/2024",
    "0000-01-01",
    "5/6/24",
    "2024-01-05 10:30:00",
    "1/2-2024",
    "soon",
    "",
    None,
]
NUMBERS = [
    "1",
    "2",
    " 3 ",
    "2.9",
    "-2.9",
    ".5",
    "5.",
    "+1",
    "0",
    "0.125",
    "0.135",
    "1.2e3",
    "1E-2",
    "0.00005",
    "4999",
]
NUMBERS += ["2500.5", "12000"]
BAD_NUMBERS = [
    "1,250.00",
    "inf",
    "nan",
    "1d",
    "3 pcs",
    "1e14",
    "१२",
    "1_0",
    ".",
    "",
    None,
]
CATEGORIES = [
    "Electronics",
    "ELECTRONICS",
    " toys",
    "men's WEAR",
    "home-decor",
    "café  3d",
    "unknown",
    " ",
    "NA",
    None,
]
STATUSES = [
    "Completed",
    "completed ",
    "Pending",
    "Cancelled",
    "\tCANCELLED",
    "Returned",
    " ",
    "None",
    None,
]
COMMENTS = [
    "The lid was poor.",
    "Delivery is superb 🎉",
    'He said "fine"\nand left',
    "\\",
    "",
    " ",
    None,
]
PRICES = [
    Decimal(text)
    for text in "0 -1 0.01 999.99 1000 4999.99 5000 10000 49999.99 50000".split()
]
DAYS = [
    date(2023, 1, 31),
    date(2023, 9, 30),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 2, 29),
]
DAYS += [
    date(2024, 3, 10),
    date(2024, 6, 30),
    date(2024, 9, 30),
    date(2024, 10, 1),
    date(2024, 12, 28),
]

_ARROW_TYPES = {
    int: pa.int64(),
    str: pa.string(),
    date: pa.date32(),
    datetime: pa.timestamp("us"),
    bool: pa.bool_(),
}
_REVIEW_FIELDS = {
    "reviewer": str,
    "rating": pa.int32(),
    "comment_text": str,
    "review_ts": datetime,
}


class _RandomDataGenerator(random.Random):
    def number(self, cardinality):
        return 1 if self.random() < 1 / 3 else self.randint(1, cardinality)

    def maybe(self, value, null_rate=0.08):
        return None if self.random() < null_rate else value

    def mostly(self, common_values, rare_values):
        return self.choice(rare_values if self.random() < 0.12 else common_values)

    def code(self, prefix, cardinality):
        code = f"{prefix}{self.number(cardinality):08d}"
        return self.mostly(
            [code], [f" {code}", code.lower(), code * 6, "", " ", "NA", None]
        )

    def email(self):
        address = f"user{self.number(40)}@example.com"
        edge_cases = [
            address.upper(),
            f"{address} ",
            "unknown+row3@example.com",
            "unknown+C00000002@example.com",
        ]
        return self.choice([address] * 6 + edge_cases + [None, None, " ", "n/a"])

    def product_name(self):
        name = (
            f"{self.choice(['Steel Kettle', 'Cotton Scarf'])} deluxe {self.number(15)}"
        )
        return self.mostly(
            [name],
            [
                name.upper(),
                f" {name}",
                name.replace(" ", "\xa0 "),
                "aaa",
                "aaaa",
                "ab",
                None,
            ],
        )

    def moment(self):
        minutes = self.choice([0, 30, 60, 91, 150, 1439])
        offset = timedelta(
            days=self.choice([0, 0, 1, 60]),
            minutes=minutes,
            microseconds=self.choice([0, 0, 1]),
        )
        return datetime.combine(self.choice(DAYS), datetime.min.time()) + offset

    def batch_day(self):
        return self.choice(DAYS) + timedelta(self.randint(0, 2))

    def review(self):
        rating = self.choice([1, 2, 3, 4, 4, 5, 5, 0, 10, None])
        return (
            self.code("C", 6),
            rating,
            self.choice(COMMENTS),
            self.maybe(self.moment()),
        )


def write_edge_case_tables(folder: Path, seed: int, size: float = 1) -> str:
    """Write the tables to ``folder`` and return its path. A ``size`` of 0 writes empty tables."""
    rng = _RandomDataGenerator(seed)

    def write_table(name, n_rows, columns, make_row, n_duplicates=0):
        keys = rng.sample(range(1, 2 * n_rows), int(n_rows * size))
        rows = [dict(zip(columns, (key, *make_row(key)), strict=True)) for key in keys]
        schema = pa.schema(
            {
                column: _ARROW_TYPES.get(dtype, dtype)
                for column, dtype in columns.items()
            }
        )
        pq.write_table(
            pa.Table.from_pylist(rows + rows[:n_duplicates], schema),
            folder / f"{name}.parquet",
        )

    _write_feeds(write_table, rng)
    _write_shop(write_table, rng)
    _write_staging(write_table, rng)
    _write_catalog(write_table, rng)
    return str(folder)


def _make_string_fields(names):
    return dict.fromkeys(names.split(), str)


def _with_duplicates(rng, make_row):
    rows = []

    def make_or_duplicate_row(key):
        rows.append(rng.choice(rows) if rows and rng.random() < 0.15 else make_row(key))
        return rows[-1]

    return make_or_duplicate_row


def _write_feeds(write_table, rng):
    def make_customer(_):
        contact = rng.email(), rng.mostly(
            [f"90000001{rng.randint(10, 99)}"] * 20 + PHONES, PHONES
        )
        names = rng.choice(NAMES), rng.choice(NAMES)
        customer_id = rng.maybe(rng.code("C", 30), 0.15)
        return (
            customer_id,
            *names,
            *contact,
            rng.choice(CITIES),
            rng.mostly(DATES, BAD_DATES),
        )

    def make_product(_):
        category = rng.choice(CATEGORIES)
        price = None if category == "home-decor" else rng.mostly(NUMBERS, BAD_NUMBERS)
        return (
            rng.code("P", 20),
            rng.product_name(),
            category,
            price,
            rng.mostly(NUMBERS, BAD_NUMBERS),
        )

    def make_sale(_):
        ids = rng.code("T", 900), rng.code("C", 32), rng.code("P", 22)
        measures = rng.mostly(NUMBERS, BAD_NUMBERS), rng.mostly(NUMBERS, BAD_NUMBERS)
        return *ids, *measures, rng.mostly(DATES, BAD_DATES), rng.choice(STATUSES)

    for name, n_rows, fields, make_row in (
        (
            "customers_raw",
            150,
            "customer_id first_name last_name email phone city registration_date",
            make_customer,
        ),
        (
            "products_raw",
            120,
            "product_id product_name category price stock_quantity",
            make_product,
        ),
        (
            "sales_raw",
            700,
            "transaction_id customer_id product_id quantity unit_price transaction_date status",
            make_sale,
        ),
    ):
        write_table(
            name,
            n_rows,
            {"row_no": int, **_make_string_fields(fields)},
            _with_duplicates(rng, make_row),
        )


def _write_shop(write_table, rng):
    price_type = pa.decimal128(18, 4)
    money_type = pa.decimal128(18, 2)

    def make_customer(key):
        contact = (
            rng.maybe("+91-9000000001", 0.4),
            rng.choice(CITIES),
            rng.maybe(date(2024, 1, 5), 0.4),
        )
        return (
            rng.choice(NAMES) or "",
            rng.choice(NAMES) or "",
            f"user{key}@example.com",
            *contact,
        )

    def make_product(key):
        category = rng.choice(["Electronics", "electronics", "Toys", "Unknown"])
        return (
            f"Steel Kettle deluxe {key}",
            category,
            rng.choice(PRICES),
            rng.choice([None, -3, 0, 2_000_000_000]),
        )

    def make_order(_):
        return (
            rng.number(50),
            rng.batch_day(),
            rng.choice(PRICES),
            rng.choice(STATUSES),
            rng.code("T", 900),
        )

    def make_order_item(_):
        order_id = rng.choice([1, 1, 1, 2, 2, 3, 4] + [rng.randint(5, 90)] * 7)
        product_id = rng.number(60 if order_id < 5 else 9)
        return (
            order_id,
            product_id,
            rng.choice([-1, 0, 1, 1, 3]),
            rng.choice(PRICES),
            rng.choice(PRICES),
        )

    customer_columns = {
        "customer_id": int,
        **_make_string_fields("first_name last_name email phone city"),
    }
    product_columns = {
        "product_id": int,
        **_make_string_fields("product_name category"),
        "price": price_type,
    }
    order_columns = {
        "order_id": int,
        "customer_id": int,
        "order_date": date,
        "total_amount": money_type,
    }
    item_keys = dict.fromkeys(("order_item_id", "order_id", "product_id"), int)
    write_table(
        "shop_customers",
        25,
        {**customer_columns, "registration_date": date},
        make_customer,
    )
    write_table(
        "shop_products",
        25,
        {**product_columns, "stock_quantity": pa.int32()},
        make_product,
    )
    write_table(
        "shop_orders",
        60,
        {**order_columns, **_make_string_fields("status transaction_id")},
        make_order,
    )
    write_table(
        "shop_order_items",
        900,
        {
            **item_keys,
            "quantity": pa.int32(),
            "unit_price": price_type,
            "subtotal": money_type,
        },
        make_order_item,
    )


def _write_staging(write_table, rng):
    batch_columns = {"load_seq": int, "batch_date": date}
    money_type = pa.decimal128(12, 2)

    def make_customer(_):
        contact = rng.email(), rng.choice(PHONES), rng.choice(CITIES)
        return (
            rng.batch_day(),
            rng.code("C", 20),
            rng.choice(NAMES),
            rng.choice(NAMES),
            *contact,
        )

    def make_product(_):
        labels = rng.mostly(["Kettle"], NAMES), rng.mostly(
            ["Toys", "Electronics"], CATEGORIES
        )
        pricing = rng.maybe(rng.mostly(PRICES[:5:4], PRICES)), rng.mostly(
            ["INR", None], ["", "x" * 11]
        )
        return (
            rng.batch_day(),
            rng.code("P", 15),
            *labels,
            *pricing,
            rng.mostly([True, None], [False]),
        )

    def make_sale(_):
        ids = rng.code("S", 400), rng.code("C", 25), rng.code("P", 20)
        quantity = rng.maybe(Decimal(rng.choice(["1", "2.5", "-1", "0"])))
        return (
            rng.batch_day(),
            *ids,
            rng.maybe(rng.moment()),
            quantity,
            rng.maybe(rng.choice(PRICES)),
        )

    product_columns = {
        **_make_string_fields("product_id name category"),
        "price": money_type,
        "currency": str,
        "active": bool,
    }
    sale_columns = {
        **_make_string_fields("sale_id customer_id product_id"),
        "sale_ts": datetime,
        "quantity": money_type,
        "amount": money_type,
    }
    write_table(
        "staged_customers",
        60,
        {
            **batch_columns,
            **_make_string_fields("customer_id first_name last_name email phone city"),
        },
        make_customer,
    )
    write_table(
        "staged_products",
        120,
        {**batch_columns, **product_columns},
        _with_duplicates(rng, make_product),
    )
    write_table(
        "staged_sales",
        700,
        {**batch_columns, **sale_columns},
        _with_duplicates(rng, make_sale),
    )


def _write_catalog(write_table, rng):
    def make_document(_):
        keys = rng.sample(["a", "a b", "B", "", "é", "🙂", "￮"], rng.randint(0, 3))
        specs = [(key, rng.choice(["1", "", "x;y", None])) for key in keys]
        reviews = [
            rng.maybe(dict(zip(_REVIEW_FIELDS, rng.review())))
            for _ in range(rng.choice([0, 1, 2, 9]))
        ]
        labels = rng.product_name(), rng.mostly(["Electronics", "Toys"], CATEGORIES)
        stock = rng.choice([None, -1, 0, 7])
        product_id = rng.code("P", 25)
        price = rng.maybe(rng.choice(PRICES))
        return product_id, *labels, price, stock, rng.maybe(specs), rng.maybe(reviews)

    review_type = pa.struct(
        {name: _ARROW_TYPES.get(dtype, dtype) for name, dtype in _REVIEW_FIELDS.items()}
    )
    columns = {
        "doc_no": int,
        **_make_string_fields("product_id name category"),
        "price": pa.decimal128(18, 4),
        "stock": pa.int32(),
    }
    nested_columns = {
        "specs": pa.map_(pa.string(), pa.string()),
        "reviews": pa.list_(review_type),
    }
    write_table("product_catalog", 70, {**columns, **nested_columns}, make_document)
    event_columns = {"event_id": int, "product_id": str, **_REVIEW_FIELDS}
    write_table(
        "review_events",
        200,
        event_columns,
        lambda _: (rng.code("P", 28), *rng.review()),
        n_duplicates=20,
    )
