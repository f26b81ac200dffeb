"""Configuration for feed cleaning."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from tallyhouse.functions.contacts import COUNTRY_CODE, PLACEHOLDER_DOMAIN


@dataclass(frozen=True)
class CleaningRules:
    """Shop-specific cleaning settings.

    ``free_form_dates`` also accepts dates with month names, times of day or two-digit years, which are otherwise
    treated as unparseable. ``category_aliases`` sets the canonical name for categories that title casing would
    get wrong or that have synonyms, such as ``{"tv": "TV", "apparel": "Fashion"}``.
    """

    country_code: str = COUNTRY_CODE
    placeholder_domain: str = PLACEHOLDER_DOMAIN
    free_form_dates: bool = False
    category_aliases: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not (self.country_code.isascii() and self.country_code.isdigit()):
            raise ValueError(
                f"A country code has only digits, unlike {self.country_code!r}."
            )


DEFAULT_RULES = CleaningRules()
