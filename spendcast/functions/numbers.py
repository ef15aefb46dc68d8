"""Numeric helpers for non-finite values, exact currency arithmetic and decimal parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendcast.functions.columns import ColumnOrName

_IS_FINITE = "`{0}` > double('-inf') AND `{0}` < double('inf')"
# ASCII sign, digits, fraction and exponent. Possessive quantifiers reject very long input in linear time.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def is_finite(col_name: str) -> Column:
    """Return false for NaN and infinities, and null for null. Uses a range check to allow Parquet filter pushdown."""
    return F.expr(_IS_FINITE.format(col_name))


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinities with null, preserving the column name."""
    return F.expr(
        f"if({_IS_FINITE.format(col_name)}, `{col_name}`, NULL) AS `{col_name}`"
    )


def to_cents(col_name: str) -> Column:
    """Convert an amount to integer cents, or 0 if not finite. Integer sums are exact regardless of partitioning."""
    return F.expr(
        f"if({_IS_FINITE.format(col_name)}, bigint(rint(`{col_name}` * 100)), 0)"
    )


def from_cents(cents: ColumnOrName) -> Column:
    """Convert cents to a currency amount, treating null (an empty sum) as 0."""
    return F.coalesce(cents, F.lit(0)) / 100


def ratio_or_zero(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient, or 0 if it is undefined."""
    return F.coalesce(F.try_divide(dividend, divisor), F.lit(0.0))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers using integer arithmetic, rounding down."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide non-negative integers using integer arithmetic, rounding up."""
    return floor_div(dividend + (divisor - 1), divisor)


def parse_decimal(col_name: str) -> Column:
    """Parse a decimal string as a double, or null if invalid. Stricter than a cast, which accepts 'NaN' and '1d'.

    Values outside the range of a double overflow to infinity.
    """
    return F.expr(
        f"if(`{col_name}` RLIKE r'{_DECIMAL_PATTERN}', try_cast(`{col_name}` AS double), NULL)"
    )
