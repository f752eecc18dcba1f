"""Daily indicators per area: the mean of each variable and the share of cells under stress."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    stack,
    when,
)

from cropsky.functions.dates import in_years
from cropsky.functions.windows import date_window, rolling_sum_by_days
from cropsky.operators.grids import (
    clamp_precip,
    drop_missing,
    deduplicate_readings,
    filled_cell_days,
    observed_cell_days,
    require_variable,
    union_all,
)
from cropsky.operators.masks import Mask
from cropsky.operators.pieces import estimate_task_count
from cropsky.schemas import CELL_SERIES_KEY, VARIABLES
from cropsky.settings import RunSettings
from cropsky.workspace import materialize


@dataclass(frozen=True)
class ShareIndicator:
    """An indicator that measures the fraction of an area's cells meeting a condition.

    Attributes:
        code: The indicator's name.
        variable: The grid variable that it reads.
        condition: Maps a column of cell values to a boolean column.
        days: If greater than 1, the condition applies to a rolling sum over this many days. A
            cell that is missing any day in the window does not qualify.
    """

    code: str
    variable: str
    condition: Callable[[Column], Column]
    days: int = 1

    def __post_init__(self) -> None:
        require_variable(self.variable)
        if self.days < 1:
            raise ValueError(f"{self.code} must span at least one day")
        if self.code in MEAN_INDICATOR_CODES.values():
            raise ValueError(f"{self.code} is the code of a mean")

    def is_met(self, value: Column, *extra_keys: str) -> Column:
        """Return a non-null boolean column that is true for qualifying cell-days.

        ``extra_keys`` are additional window partition keys, for cells with several series.
        """
        if self.days > 1:
            value = rolling_sum_by_days(
                value, [*CELL_SERIES_KEY, *extra_keys], self.days
            )
        return coalesce(self.condition(value), lit(False))


# The nine published indicators. Thresholds are in degrees Celsius and millimetres.
MEAN_INDICATOR_CODES = {"tmax": "TMAX", "tmin": "TMIN", "precip": "PRCP"}
HI33 = ShareIndicator("HI33", "tmax", lambda tmax: tmax > 33)
HI35 = ShareIndicator("HI35", "tmax", lambda tmax: tmax > 35)
HI40 = ShareIndicator("HI40", "tmax", lambda tmax: tmax > 40)
FRI0 = ShareIndicator("FRI0", "tmin", lambda tmin: tmin < 0)
PL40 = ShareIndicator("PL40", "precip", lambda total: total < 40, days=40)
PG100 = ShareIndicator("PG100", "precip", lambda total: total > 100, days=10)

SHARE_INDICATORS = (HI33, HI35, HI40, FRI0, PL40, PG100)
INDICATOR_VARIABLES = {
    **{code: variable for variable, code in MEAN_INDICATOR_CODES.items()},
    **{share.code: share.variable for share in SHARE_INDICATORS},
}
INDICATOR_CODES = list(INDICATOR_VARIABLES)
# The share indicator that represents each type of crop stress in the summaries.
STRESS_CODES = {
    "heat": HI35.code,
    "frost": FRI0.code,
    "dry": PL40.code,
    "flood": PG100.code,
}


def get_shares_for_variables(
    variables: Sequence[str], shares: Sequence[ShareIndicator] = SHARE_INDICATORS
) -> list[ShareIndicator]:
    """Return the share indicators that read any of the given variables."""
    return [share for share in shares if share.variable in variables]


def get_lookback_days(shares: Sequence[ShareIndicator]) -> int:
    """Return the number of preceding days needed to compute the share indicators for a date."""
    return max((share.days for share in shares), default=1) - 1


def filter_qualifying_readings(readings: DataFrame, share: ShareIndicator) -> DataFrame:
    """Return the readings whose observed values meet a share indicator's condition."""
    observed = clamp_precip(
        drop_missing(readings.filter(col("variable") == share.variable))
    )
    if share.days > 1:
        observed = deduplicate_readings(observed, gather=True)
    return (
        observed.withColumn("met", share.is_met(col("value"))).filter("met").drop("met")
    )


def compute_daily_totals(
    readings: DataFrame,
    mask: Mask,
    variables: Sequence[str],
    shares: Sequence[ShareIndicator] = SHARE_INDICATORS,
    years: Sequence[int] | None = None,
    skip_missing: bool = False,
) -> DataFrame:
    """Clean and flag the readings of ``variables``, then total them with ``aggregate_by_area``.

    Cells outside the mask and dates outside the years are filtered at the scan. Rolling sums are
    computed before cells are joined to areas, so a cell in several areas is summed only once.
    Variables without rolling sums are never sorted.
    """
    for variable in variables:
        require_variable(variable)
    clean_readings = observed_cell_days if skip_missing else filled_cell_days
    date, value = col("date"), col("value")

    def aggregate_group(group: list[str]) -> DataFrame:
        group_shares = get_shares_for_variables(group, shares)
        scan_filter = col("variable").isin(group) & in_years(
            date, years, get_lookback_days(group_shares)
        )
        flags = {
            get_flag_column_name(share, group_shares): share.is_met(value, "variable")
            for share in group_shares
        }
        flagged = clean_readings(
            mask.clip(readings.filter(scan_filter)), gather=True
        ).withColumns(flags)
        return aggregate_by_area(
            flagged.filter(in_years(date, years)), mask, group, group_shares
        )

    rolling_variables = {
        share.variable
        for share in get_shares_for_variables(variables, shares)
        if share.days > 1
    }
    return union_all(
        aggregate_group(sorted(group))
        for group in (rolling_variables, set(variables) - rolling_variables)
        if group
    )


def get_flag_column_name(
    share: ShareIndicator, shares: Sequence[ShareIndicator]
) -> str:
    """Return the name of the boolean column that flags cell-days qualifying for ``share``."""
    return f"met_{shares.index(share)}"


def aggregate_by_area(
    flagged: DataFrame,
    mask: Mask,
    variables: Sequence[str],
    shares: Sequence[ShareIndicator],
) -> DataFrame:
    """Compute ``total``, ``cells`` and ``points`` per area, ``date`` and ``type``.

    ``total`` is the sum of values for a mean indicator, and the count of flagged cells for a
    share indicator.
    """
    flag_cols = [get_flag_column_name(share, shares) for share in shares]
    stack_rows = [
        (lit(name), lit(MEAN_INDICATOR_CODES[name]), "total")
        for name in dict.fromkeys(variables)
    ]
    for share, flag in zip(shares, flag_cols):
        stack_rows.append((lit(share.variable), lit(share.code), flag))
    unpivoted = stack(lit(len(stack_rows)), *chain(*stack_rows)).alias(
        "source", "type", "total"
    )
    return (
        mask.attach(flagged)
        .groupBy(*mask.keys, "variable", "date")
        .agg(
            F.max("points").alias("points"),
            count("value").alias("cells"),
            F.sum("value").alias("total"),
            *(count_if(flag).cast("double").alias(flag) for flag in flag_cols),
        )
        .select(*mask.keys, "variable", "date", unpivoted, "cells", "points")
        .filter(col("source") == col("variable"))
        .drop("source", "variable")
    )


def indicator_value(share_denominator: str = "points") -> Column:
    """Return ``total`` divided by ``cells`` for a mean, or by ``share_denominator`` for a share."""
    is_mean = col("type").isin(*MEAN_INDICATOR_CODES.values())
    return col("total") / when(is_mean, col("cells")).otherwise(col(share_denominator))


def compute_daily_indicators(
    readings: DataFrame,
    mask: Mask,
    variables: Sequence[str] = VARIABLES,
    years: Sequence[int] | None = None,
    shares: Sequence[ShareIndicator] = SHARE_INDICATORS,
    skip_missing: bool = False,
    share_of_observed: bool = False,
) -> DataFrame:
    """Compute one ``value`` per area, ``date`` and ``type``, with its ``cells`` and ``points``.

    Args:
        readings: Grid rows in the common schema. Duplicates are counted once.
        mask: The areas to aggregate over.
        variables: The grid variables to compute indicators for.
        years: The years to report, or ``None`` for all.
        shares: The share indicators to compute in addition to each variable's mean.
        skip_missing: Exclude missing values. Otherwise they count as 0.
        share_of_observed: Divide shares by the day's ``cells``. Otherwise they are divided by the
            area's lattice ``points``, whether or not those have data.
    """
    value = indicator_value("cells" if share_of_observed else "points")
    totals = compute_daily_totals(
        readings, mask, variables, shares, years, skip_missing
    )
    return totals.select(
        *mask.keys, "date", "type", value.alias("value"), "cells", "points"
    )


def compute_run_indicators(
    readings: DataFrame,
    mask: Mask,
    settings: RunSettings,
    variables: Sequence[str] = VARIABLES,
) -> DataFrame:
    """Call ``compute_daily_indicators`` with the target years and options in ``settings``."""
    return compute_daily_indicators(
        readings,
        mask,
        variables,
        settings.target_years,
        skip_missing=settings.skip_missing,
        share_of_observed=settings.share_of_observed,
    )


def count_exceedances(
    readings: DataFrame, mask: Mask, shares: Sequence[ShareIndicator]
) -> DataFrame:
    """Count qualifying ``cells`` per area, ``rule`` and date, alongside the area's ``points``.

    Dates without readings are omitted.
    """
    totals = compute_daily_totals(
        readings, mask, [share.variable for share in shares], shares
    )
    return totals.filter(~col("type").isin(*MEAN_INDICATOR_CODES.values())).select(
        *mask.keys,
        col("type").alias("rule"),
        "date",
        col("total").cast("bigint").alias("cells"),
        "points",
    )


def zero_fill_calendar(
    daily: DataFrame, series_keys: Sequence[str], count_col: str
) -> DataFrame:
    """Add the missing dates between each series' first and last row, with ``count_col`` as 0."""
    last_covered = coalesce(
        date_sub(lead("date").over(date_window(series_keys)), 1), "date"
    )
    filled_count = when(col("day") == col("date"), col(count_col)).otherwise(0)
    daily = materialize(daily)
    return (
        daily.repartition(
            estimate_task_count(daily.sparkSession, daily.count()), *series_keys
        )
        .withColumn("last_covered", last_covered)
        .withColumn("day", explode(sequence("date", "last_covered")))
        .withColumns({count_col: filled_count, "date": col("day")})
        .drop("day", "last_covered")
    )


def compute_exceedance_ratios(
    readings: DataFrame, mask: Mask, shares: Sequence[ShareIndicator]
) -> DataFrame:
    """Compute qualifying ``cells`` and their ``ratio`` to the area, zero-filling date gaps."""
    series_keys = [*mask.keys, "rule"]
    counts = zero_fill_calendar(
        count_exceedances(readings, mask, shares), series_keys, "cells"
    )
    return counts.withColumn("ratio", col("cells") / col("points")).drop("points")
