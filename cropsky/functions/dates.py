"""Calendar and growing-season arithmetic, independent of the session time zone."""

import operator
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    date_sub,
    dayofmonth,
    dayofyear,
    extract,
    last_day,
    lit,
    make_date,
    make_dt_interval,
    when,
)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal, keeping its wall-clock time."""
    return lit(dt.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def truncate_to_seconds(ts: Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    return ts - make_dt_interval(secs=extract(lit("second"), ts) % 1)


def month_start(day: Column | str) -> Column:
    """Return the first day of a date's month."""
    return date_sub(day, dayofmonth(day) - 1)


def month_index(day: Column | str) -> Column:
    """Return the months since January of year 0, so that consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def month_key(day: Column | str) -> Column:
    """Return the year and month as an integer partition key, such as 202407."""
    return F.year(day) * 100 + F.month(day)


def day_of_month_bit(day: Column | str) -> Column:
    """Return a bitmask with only the bit for the day of the month set.

    ``bit_count(bit_or(day_of_month_bit(day)))`` counts a month's distinct days in one pass with
    partial aggregation, without first shuffling every row to deduplicate.
    """
    return call_function("shiftleft", lit(1), dayofmonth(day) - 1)


def in_years(day: Column, years: Iterable[int] | None, days_before: int = 0) -> Column:
    """Return whether a date falls in one of ``years`` or up to ``days_before`` days before one.

    Uses date ranges to allow predicate pushdown. ``None`` matches all years.
    """
    if years is None:
        return lit(True)
    ranges = (
        day.between(date(year, 1, 1) - timedelta(days_before), date(year, 12, 31))
        for year in years
    )
    return reduce(operator.or_, ranges, lit(False))


def noleap_day_of_year(day: Column) -> Column:
    """Return the day of year from 1 to 365, with 1 March always 60. Null for 29 February."""
    doy = dayofyear(day)
    is_leap = dayofyear(make_date(F.year(day), lit(12), lit(31))) == 366
    return when(~is_leap | (doy < 60), doy).when(doy > 60, doy - 1)


def to_northern_season_date(day: Column, lat: Column) -> Column:
    """Shift southern-hemisphere dates forward six months to align with northern seasons.

    The year of the result is the growing year, which runs from midwinter to midwinter.
    """
    return when(lat < 0, add_months(day, 6)).otherwise(day)


def harvest_year(day: Column, start_month: Column, end_month: Column) -> Column:
    """Return the year in which the season containing a date ends. Null outside the season."""
    month, year = F.month(day), F.year(day)
    return (
        when(
            start_month <= end_month, when(month.between(start_month, end_month), year)
        )
        .when(month >= start_month, year + 1)
        .when(month <= end_month, year)
    )


def season_start(end_year: Column, start_month: Column, end_month: Column) -> Column:
    """Return the first day of the season that ends in ``end_year``."""
    return make_date(
        end_year - (start_month > end_month).cast("int"), start_month, lit(1)
    )


def season_end(end_year: Column, end_month: Column) -> Column:
    """Return the last day of the season that ends in ``end_year``."""
    return last_day(make_date(end_year, end_month, lit(1)))
