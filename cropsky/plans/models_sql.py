"""DuckDB SQL equivalents of the ``models`` jobs that have a closed-form solution."""

from cropsky.plans.common_sql import FACT_KEY, WITH_INPUTS, build_trailing_sum_sql

FORECAST_BIAS_CORRECTION = f"""{WITH_INPUTS}, lines AS (
    SELECT type, lead_days, regr_intercept(observed.value, forecasts.value) AS intercept,
        regr_slope(observed.value, forecasts.value) AS slope
    FROM forecasts JOIN observed USING ({FACT_KEY}) WHERE year(date) < 2024
    GROUP BY ALL HAVING count(*) >= 30 AND count(DISTINCT forecasts.value) > 1
)
SELECT id, type, lead_days, value AS forecast,
    coalesce(intercept, 0) + coalesce(slope, 1) * value AS corrected
FROM forecasts LEFT JOIN lines USING (type, lead_days)
WHERE type IN ('TMAX', 'TMIN') AND year(date) >= 2024"""

FLOOD_RETURN_LEVELS = f"""{WITH_INPUTS}, maxima AS (
    SELECT lat, lon, year(date) AS year, max(total) AS maximum
    FROM (SELECT *, {build_trailing_sum_sql(10)} AS total FROM filled WHERE variable = 'precip')
    GROUP BY ALL HAVING count(total) >= 300
), moments AS (
    SELECT lat, lon, count(*)::INT AS years, avg(maximum) AS mean_maximum,
        stddev_samp(maximum) * sqrt(6) / pi() AS scale
    FROM maxima GROUP BY ALL HAVING count(*) >= 2
)
SELECT * EXCLUDE (scale),
    mean_maximum - scale * (0.5772156649 + ln(-ln(1 - 1 / 10))) AS level_10y,
    mean_maximum - scale * (0.5772156649 + ln(-ln(1 - 1 / 50))) AS level_50y
FROM moments"""
