"""DuckDB reference queries for the ``grids`` jobs."""

from cropsky.plans.common_sql import REGION_KEY, WITH_INPUTS, build_trailing_sum_sql

GRID_STORE_BUILD = f"{WITH_INPUTS} SELECT *, year(date)::INT AS year FROM cell_days"

REGION_CELL_EXTRACT = f"""{WITH_INPUTS}
SELECT {REGION_KEY}, variable, lat, lon, date, value
FROM filled JOIN mask USING (lat, lon) SEMI JOIN ok_entries USING ({REGION_KEY})
WHERE year(date) = 2024 OR (year(date) = 2023 AND variable = 'precip')"""

ROLLING_PRECIP_SUMS = f"""{WITH_INPUTS}
SELECT lat, lon, date, value AS precip,
    {build_trailing_sum_sql(5)} AS sum_5, {build_trailing_sum_sql(10)} AS sum_10, {build_trailing_sum_sql(40)} AS sum_40
FROM filled WHERE variable = 'precip'"""

ROLLING_SUM_ROWS = f"""{WITH_INPUTS}
SELECT lat, lon, date, min(date) OVER ten AS window_start,
    CASE WHEN count(*) OVER ten = 10 THEN sum(value) OVER ten END AS rolling_sum
FROM filled WHERE variable = 'precip'
WINDOW ten AS (PARTITION BY lat, lon ORDER BY date ROWS 9 PRECEDING)"""
