"""Numeric column expressions. Monetary values use exact decimals so that sums do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.functions.text import trimmed
from tallyhouse.schemas import LINE_AMOUNT, NUMBER

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"


def parse_number(text: ColumnOrName) -> Column:
    """Parse plain or scientific notation to four decimal places. Invalid input and magnitudes >= 10^14 become null."""
    text = as_column(text)
    trimmed_text = trimmed(text)
    magnitude = F.abs(trimmed_text.try_cast("double"))
    # Check for extreme exponents using doubles, because rescaling 1e-999999999 as a decimal stalls the task.
    bounded_text = F.when(magnitude < 1e-6, "0").when(magnitude < 1e15, trimmed_text)
    plain = rf"^{_DECIMAL_PATTERN}\z"
    padded_or_scientific = rf"(?U)^\s*{_DECIMAL_PATTERN}(?:[eE][+-]?[0-9]+)?\s*\z"
    return (
        F.when(text.rlike(plain), text)
        .when(text.rlike(padded_or_scientific), bounded_text)
        .try_cast(NUMBER)
    )


def line_subtotal(quantity: ColumnOrName, unit_price: ColumnOrName) -> Column:
    """Multiply quantity by unit price exactly, then round half to even to two decimal places."""
    return F.bround(as_column(quantity) * as_column(unit_price), 2).cast(LINE_AMOUNT)


def truncate_quantity(quantity: ColumnOrName) -> Column:
    """Truncate a quantity toward zero to an integer."""
    return as_column(quantity).cast("bigint")


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0, preserving the data type."""
    return F.coalesce(value, F.lit(0))


def total(value: ColumnOrName) -> Column:
    """Sum a group, returning 0 instead of null if it has no non-null values."""
    return zero_if_null(F.sum(value))


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide as doubles, since decimal division can reduce the scale to six. Division by zero returns null."""
    return F.try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def integer_divide(dividend: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, discarding the remainder."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def hash_to_bitmask(hash_value: Column) -> Column:
    """Return a 64-bit mask with one bit set, at the position given by the lowest six bits of the hash."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), hash_value.bitwiseAND(63)
    )


def clamp(value: ColumnOrName, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a value to the given inclusive bounds."""
    return F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))
