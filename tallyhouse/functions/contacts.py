"""Column expressions for customer phone numbers, emails and names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName

# India's calling code, and the prefix and domain of the placeholder for a missing email.
COUNTRY_CODE = "91"
PLACEHOLDER_PREFIX = "unknown+"
PLACEHOLDER_DOMAIN = "example.com"


def standard_phone(text: ColumnOrName, country_code: str = COUNTRY_CODE) -> Column:
    """Normalize a phone number to ``+<country_code>-`` followed by ten digits, or null if it is invalid.

    Punctuation is ignored. The ten digits may be preceded by the country code or by the trunk
    prefix 0; they may only start with 0 when they follow a trunk prefix.
    """
    digits = F.regexp_replace(text, "[^0-9]+", "")
    is_valid = digits.rlike(f"^(?:(?:{country_code})?[1-9]|0[0-9])[0-9]{{9}}$")
    return F.when(
        is_valid, F.concat(F.lit(f"+{country_code}-"), F.substring(digits, -10, 10))
    )


def placeholder_email(
    identifier: ColumnOrName, domain: str = PLACEHOLDER_DOMAIN
) -> Column:
    """Build a placeholder address for a customer without an email. Return null if the identifier is null."""
    return F.concat(F.lit(PLACEHOLDER_PREFIX), identifier, F.lit(f"@{domain}"))


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Concatenate first and last name with a space and trim the result. Nulls are treated as empty strings."""
    return F.trim(F.concat_ws(" ", first_name, last_name))
