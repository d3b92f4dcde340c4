"""Monetary arithmetic. Sums use decimals, so results do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from tillhouse.schemas import AMOUNT, TOTAL


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def line_revenue() -> Column:
    """Compute quantity times price, which is negative for returned items."""
    return (col("quantity") * col("price")).cast(AMOUNT)


def total(amount: Column | str) -> Column:
    """Return the exact sum of a monetary column, or 0 if it has no non-null values."""
    return sum_or_zero(amount).cast(TOTAL)


def sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0.

    Both operands are first scaled to whole cents so that equal fractions produce identical doubles.
    This preserves ties when ranking by an average.
    """
    return try_divide(
        (_to_column(numerator) * 100).cast("double"),
        (_to_column(denominator) * 100).cast("double"),
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    return 100 * ratio(numerator, denominator)


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio rounded to two decimals (half away from zero), or null if `denominator` is 0."""
    return F.round(
        try_divide(_to_column(numerator).cast(TOTAL), _to_column(denominator)), 2
    ).cast(TOTAL)


def rounded_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, from 0.00 to 100.00."""
    return rounded_ratio(_to_column(numerator) * 100, denominator).cast("decimal(5,2)")
