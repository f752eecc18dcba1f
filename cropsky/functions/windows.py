"""Window expressions over daily time series.

Each series must have at most one row per ``date``, so the date range bounds the size of every
window partition. Callers deduplicate first, using partial aggregation to combine duplicates before
the shuffle. All expressions over the same keys share one shuffle and one sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, lag, row_number, unix_date, when

from cropsky.functions.facts import nan_to_null, null_to_nan


def date_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date."""
    return Window.partitionBy(*keys).orderBy(unix_date("date"))


def cumulative_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over the current row and all preceding rows."""
    return date_window(keys).rowsBetween(Window.unboundedPreceding, 0)


def trailing_days_window(keys: Sequence[str], days: int) -> WindowSpec:
    """Return a window over the ``days`` calendar days ending on the current row's date."""
    return date_window(keys).rangeBetween(1 - days, 0)


def trailing_rows_window(keys: Sequence[str], rows: int) -> WindowSpec:
    """Return a window over the current and ``rows - 1`` preceding rows, regardless of date gaps."""
    return date_window(keys).rowsBetween(1 - rows, 0)


def rolling_sum_by_days(
    value: Column, keys: Sequence[str], days: int, min_count: int | None = None
) -> Column:
    """Sum over trailing calendar days. Null with fewer than ``min_count`` values (default: all)."""
    if min_count not in (None, days):
        return _sum_with_min_count(
            value, trailing_days_window(keys, days), days, min_count
        )
    # Without date gaps the range frame equals a row frame, and one lag is cheaper than a count.
    is_contiguous = (
        datediff("date", lag("date", days - 1).over(date_window(keys))) == days - 1
    )
    total = F.sum(null_to_nan(value)).over(trailing_rows_window(keys, days))
    return when(is_contiguous, nan_to_null(total))


def rolling_sum_by_rows(
    value: Column, keys: Sequence[str], rows: int, min_count: int | None = None
) -> Column:
    """Sum over trailing rows. Null with fewer than ``min_count`` values (default: all)."""
    required_count = rows if min_count is None else min_count
    return _sum_with_min_count(
        value, trailing_rows_window(keys, rows), rows, required_count
    )


def _sum_with_min_count(
    value: Column, window: WindowSpec, size: int, min_count: int
) -> Column:
    if not 1 <= min_count <= size:
        raise ValueError(f"a window of {size} cannot require {min_count} values")
    return when(count(value).over(window) >= min_count, F.sum(value).over(window))


def previous_day_value(value: Column | str, keys: Sequence[str]) -> Column:
    """Return the value on the previous calendar day, or null if that day has no row."""
    window = date_window(keys)
    is_next_day = datediff("date", lag("date").over(window)) == 1
    return when(is_next_day, lag(value).over(window))


def consecutive_run_id(keys: Sequence[str]) -> Column:
    """Return an id for each run of consecutive dates within a series (gaps and islands)."""
    return unix_date("date") - row_number().over(date_window(keys))
