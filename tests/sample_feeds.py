"""Three small feeds with one example of each data quality issue. All personal details are synthetic test data."""

from tallyhouse.schemas import CUSTOMER_FIELDS, PRODUCT_FIELDS, SALE_FIELDS
from tallyhouse.sources.tables import RAW_TABLES, Feeds
from tests.helpers import feed, write_csv

CUSTOMERS = [
    ("C1", " Asha ", "Rao", "asha@example.com ", "09000000001", "Pune", "15/01/2023"),
    ("C1", "Asha", "Rao", "asha@example.com ", "+91 90000 00001", "Pune", "2023-01-15"),
    ("C2", "Dev", None, "NA", "12345", None, "soon"),
    ("C3", "Asha", "Again", "asha@example.com", None, "Agra", None),
    (" ", "No", "Code", " ", None, None, None),
    (" ", "No", "Code", " ", None, None, None),
    ("C1", "Asha", "Loud", "ASHA@example.com", None, None, None),
]
PRODUCTS = [
    ("P1", "Kettle", "HOME-decor", "10", "5"),
    ("P2", " Kettle", "home-decor", "20", "7"),
    ("P3", "Vase", "Home-Decor", "tbd", None),
    ("P4", "Atlas", None, None, "-2.9"),
    ("P1", "Kettle XL", "toys", "9000", "1"),
]
SALES = [
    ("T9", "C1", "P1", "2.9", "9000", "05/06/2024", None),
    ("T9", "C1", "P3", "1", "15", "05/06/2024", None),
    (" T10 ", " C2", "P3 ", "1", "0.125", "2024-01-31", " Cancelled"),
    ("T2", "C1", "P4", "x", "5", "2024-01-01", "Completed"),
    ("T2", "C1", "P4", "1", "5", "2024-01-01", "Completed"),
    ("T3", "C3", "P1", "1", "5", "2024-01-01", "Completed"),
    ("T4", "C1", "P2", "1", "5", "2024-01-01", "Completed"),
    ("T5", "c1", "P1", "1", "5", "2024-01-01", "Completed"),
    ("N/A", "C1", "P1", "1", "5", "2024-01-01", "Completed"),
    ("T6", "C1", "P4", "-1", "5", "25-01-2024", "Completed"),
]


def create_raw_feeds(spark):
    """Return the sample feeds as DataFrames."""
    return Feeds(
        *(
            feed(spark, table, rows)
            for table, rows in zip(RAW_TABLES, (CUSTOMERS, PRODUCTS, SALES))
        )
    )


def write_feeds(folder, customers=CUSTOMERS, products=PRODUCTS, sales=SALES):
    """Write the feeds as CSV files, defaulting to the sample rows."""
    write_csv(folder / "customers_raw.csv", CUSTOMER_FIELDS, customers)
    write_csv(folder / "products_raw.csv", PRODUCT_FIELDS, products)
    write_csv(folder / "sales_raw.csv", SALE_FIELDS, sales)
    return str(folder)
