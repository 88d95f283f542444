"""Exact means, ratios and monetary totals.

Spark rounds a decimal quotient to a fixed scale, so rounding it again to cents can be off by one.
These helpers avoid double rounding by rounding once, based on the remainder.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    try_divide,
    try_mod,
    when,
)

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"
WIDE_INTEGER = "decimal(38,0)"


def divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide integers and round to the nearest integer, ties away from zero. Return null if the divisor is 0."""
    dividend = dividend.cast(WIDE_INTEGER)
    remainder = try_mod(dividend, divisor)
    carry = (
        when(remainder * 2 >= divisor, 1)
        .when(remainder * -2 >= divisor, -1)
        .otherwise(0)
    )
    return try_divide(dividend - remainder, divisor) + carry


def divide_truncating(dividend: Column, divisor: Column) -> Column:
    """Divide integers and truncate toward zero. Return null if the divisor is 0."""
    return call_function("div", dividend, when(divisor != 0, divisor))


def mean_money(total: Column, count: Column) -> Column:
    """Return the mean amount, ``total / count``, rounded half-up to cents."""
    return (divide_half_up(total * 100, count) / 100).cast(MONEY)


def share(count: Column, total: Column) -> Column:
    """Return the ratio of two counts, rounded half-up to two decimal places."""
    return (divide_half_up(count * 100, total) / 100).cast("double")


def sum_money(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def sum_counts(count: Column | str) -> Column:
    """Sum the partial counts in a group, returning 0 if there are none."""
    return coalesce(F.sum(count), lit(0))
