"""Monetary amounts with a decimal comma, parsed as decimals so that sums are exact to the cent."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, when

from pharmaloom.functions.columns import ColumnOrName, as_column, holds
from pharmaloom.functions.text import full_match

MONEY_TYPE = "decimal(18,2)"
MONEY_SUM_TYPE = "decimal(38,2)"

_AMOUNT_PATTERN = " *+[+-]?[0-9]{1,15}(?:[.,][0-9]++)? *+"
_NUMBER_PATTERN = (
    r"[\x00- ]*+[+-]?(?:[0-9]++[.,]?[0-9]*+|[.,][0-9]++)(?:[eE][+-]?[0-9]++)?[\x00- ]*+"
)


def parse_amount(
    text: ColumnOrName, missing: int | None = None, invalid: int | None = None
) -> Column:
    """Parse an amount to the nearest cent, rounding half away from zero.

    Returns ``missing`` for null and ``invalid`` for malformed input such as ``1,234,56`` or
    ``2,50 €``.
    """
    text = as_column(text)
    value = replace(text, lit(","), lit(".")).try_cast(MONEY_TYPE)
    amount = when(full_match(text, _AMOUNT_PATTERN), value)
    if missing is None and invalid is None:
        return amount
    return amount.when(text.isNull(), lit(missing).cast(MONEY_TYPE)).otherwise(
        lit(invalid).cast(MONEY_TYPE)
    )


def parse_double(text: ColumnOrName) -> Column:
    """Parse a number with a decimal comma or point and an optional exponent to the nearest double.

    Leading and trailing whitespace and control characters are ignored. Returns null for malformed
    input and for values that overflow to infinity.
    """
    value = replace(text, lit(","), lit(".")).try_cast("double")
    return when(
        full_match(text, _NUMBER_PATTERN) & (F.abs(value) < float("inf")), value
    )


def is_negative_amount(text: ColumnOrName) -> Column:
    """Return whether the amount is negative after rounding; false for null or malformed input."""
    return holds(as_column(text).contains("-") & (parse_amount(text) < 0))


def null_if_negative(amount: ColumnOrName) -> Column:
    amount = as_column(amount)
    return when(amount >= 0, amount)


def total_if_present(base: ColumnOrName, tax: ColumnOrName) -> Column:
    """Return ``base + tax``, or null if either is null."""
    return (as_column(base) + as_column(tax)).cast(MONEY_TYPE)


def total_if_positive(
    base: ColumnOrName, tax: ColumnOrName, fallback: ColumnOrName | None = None
) -> Column:
    """Return ``base + tax`` if both are positive, otherwise ``fallback``."""
    price = when(
        (as_column(base) > 0) & (as_column(tax) > 0), total_if_present(base, tax)
    )
    return price if fallback is None else price.otherwise(as_column(fallback))
