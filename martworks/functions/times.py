"""Date and time arithmetic that is independent of the session time zone.

All timestamps are ``timestamp_ntz``. ``date_trunc``, ``timestampdiff`` and ``unix_micros`` are avoided because
they convert through the session time zone, shifting timestamps that fall in a daylight-saving gap.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    coalesce,
    date_from_unix_date,
    expr,
    hour,
    lit,
    make_dt_interval,
    month,
    sequence,
    to_date,
    to_timestamp_ntz,
    transform,
    trunc,
    unix_date,
    when,
    year,
)

from martworks.functions.arithmetic import WIDE_INTEGER, divide_truncating

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
OPEN_END_MICROS = 2**63 - 1

# Ages assume 365.25 days per year. Using four years keeps the arithmetic in integers.
DAYS_PER_FOUR_YEARS = 1461

_ONE_MICROSECOND = "INTERVAL '0.000001' SECOND"


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a wall-clock time to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def epoch_micros(timestamp: Column | str) -> Column:
    """Return the number of microseconds since 1970-01-01 00:00."""
    elapsed = to_timestamp_ntz(timestamp) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return call_function("div", elapsed, expr(_ONE_MICROSECOND))


def end_micros(timestamp: Column | str) -> Column:
    """Return ``epoch_micros`` for the end of a period, treating null as open-ended."""
    return coalesce(epoch_micros(timestamp), lit(OPEN_END_MICROS))


def last_date_before(end: Column) -> Column:
    """Return the last date covered by a period with an exclusive ``end``."""
    return to_date(end - expr(_ONE_MICROSECOND))


def start_of_day(day: Column) -> Column:
    """Convert a date to a timestamp at midnight."""
    return day.cast("timestamp_ntz")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return start_of_day(to_date(timestamp)) + make_dt_interval(lit(0), hour(timestamp))


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(to_date(timestamp), "month")


def month_diff(end: Column | str, start: Column | str) -> Column:
    """Count the month boundaries between two dates."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def date_sequence(start: Column, end: Column) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, or null if ``end`` is earlier."""
    epoch_days = when(start <= end, sequence(unix_date(start), unix_date(end)))
    return transform(epoch_days, date_from_unix_date)


def month_sequence(start: Column, end: Column) -> Column:
    """Return an array of month starts covering ``start`` through ``end``, or null if ``end`` is in an earlier month."""
    num_months = month_diff(end, start)
    offsets = when(num_months >= 0, sequence(lit(0), num_months))
    return transform(offsets, lambda offset: add_months(month_start(start), offset))


def to_epoch_day(day: date) -> int:
    """Return the number of days since 1970-01-01."""
    return (day - date(1970, 1, 1)).days


def mean_age(birth_day_sum: Column, birth_cnt: Column, as_of: date) -> Column:
    """Return the mean age in years, truncated toward zero, from the sum and count of birth dates in epoch days."""
    total_age_days = birth_cnt.cast(WIDE_INTEGER) * to_epoch_day(as_of) - birth_day_sum
    return divide_truncating(total_age_days * 4, birth_cnt * DAYS_PER_FOUR_YEARS).cast(
        "int"
    )


def age_band(birth_epoch_day: Column, as_of: date, width: int) -> Column:
    """Return the age rounded down to a multiple of ``width`` years, or null for a birth date after ``as_of``."""
    age_days = to_epoch_day(as_of) - birth_epoch_day.cast("bigint")
    band_index = divide_truncating(age_days * 4, lit(DAYS_PER_FOUR_YEARS * width))
    return when(age_days >= 0, band_index * width).cast("int")
