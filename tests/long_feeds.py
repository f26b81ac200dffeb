"""A large sales feed with a few invalid rows. All rows are synthetic test data."""

from tallyhouse.schemas import SALES_RAW
from tallyhouse.sources.tables import Feeds
from tests.helpers import create_df

VALID_SALES_COUNT = 20_000
INVALID_SALES = [
    (VALID_SALES_COUNT, "T7", "C1", "P1", "9", "9", "2024-01-01", None),
    (VALID_SALES_COUNT + 1, "X1", "C2", "P1", "1", "1", "2024-01-01", None),
    (VALID_SALES_COUNT + 2, "X2", "C1", None, "1", "1", "2024-01-01", None),
    (VALID_SALES_COUNT + 3, "X3", "C1", "P1", "1", "1", "never", None),
    (VALID_SALES_COUNT + 4, None, "C1", "P1", "1", "1", "2024-01-01", None),
]


def create_large_feeds(spark):
    """Return the sales feed with customer and product master tables that each contain only a single id."""
    valid_sales = [
        (n, f"T{n}", "C1", " P1", "2", "1.5", "2024-01-01", None)
        for n in range(VALID_SALES_COUNT)
    ]
    master_dfs = create_df(spark, "customer_id string", [("C1",)]), create_df(
        spark, "product_id string", [("P1",)]
    )
    return Feeds(*master_dfs, create_df(spark, SALES_RAW, valid_sales + INVALID_SALES))
