"""Filter thresholds for the shop and catalog reports."""

from dataclasses import dataclass
from decimal import Decimal

from tallyhouse.catalog.reports import SEARCH_CATEGORY, SEARCH_PRICE_LIMIT, TOP_RATING
from tallyhouse.shop.reports import MIN_ORDERS, REPORT_YEAR, REVENUE_OVER, SPENT_OVER


@dataclass(frozen=True)
class ShopThresholds:
    """Reporting year for the monthly trend and inclusion thresholds for customers and categories."""

    year: int = REPORT_YEAR
    min_orders: int = MIN_ORDERS
    spent_over: Decimal | int = SPENT_OVER
    revenue_over: Decimal | int = REVENUE_OVER


@dataclass(frozen=True)
class CatalogThresholds:
    """Category and price filters for product search, and the minimum average rating for top-rated products."""

    search_category: str = SEARCH_CATEGORY
    price_below: Decimal | int = SEARCH_PRICE_LIMIT
    min_rating: float = TOP_RATING
