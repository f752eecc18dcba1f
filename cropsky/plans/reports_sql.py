"""DuckDB SQL equivalents of the ``reports`` jobs."""

from cropsky.plans.common_sql import (
    ENTRY_KEY,
    FACT_KEY,
    HARVEST_YEAR,
    REGION_KEY,
    WITH_INPUTS,
)

_IS_STRESS = "type IN ('HI35', 'FRI0', 'PL40', 'PG100')"
_IN_SEASON = f"""
SELECT *, {HARVEST_YEAR} AS harvest_year FROM observed JOIN crop_seasons USING (crop)
WHERE harvest_year IS NOT NULL"""

SEASON_STRESS_SUMMARY = f"""{WITH_INPUTS}
SELECT {ENTRY_KEY}, harvest_year, count(DISTINCT date)::INT AS days,
    avg(value) FILTER (type = 'TMAX') AS mean_tmax,
    avg(value) FILTER (type = 'TMIN') AS mean_tmin,
    sum(value) FILTER (type = 'PRCP') AS precip_total,
    sum(value) FILTER (type = 'HI35') AS heat_days,
    sum(value) FILTER (type = 'FRI0') AS frost_days,
    sum(value) FILTER (type = 'PL40') AS dry_days,
    sum(value) FILTER (type = 'PG100') AS flood_days
FROM ({_IN_SEASON}) WHERE {_IS_STRESS} OR type IN ('TMAX', 'TMIN', 'PRCP') GROUP BY ALL"""

SEASON_TO_DATE_PRECIP = f"""{WITH_INPUTS}, running AS (
    SELECT {ENTRY_KEY}, date, harvest_year,
        (date - make_date(harvest_year - (start_month > end_month)::INT, start_month, 1) + 1)::INT
            AS season_day,
        count(*) OVER season::INT AS days_counted, sum(value) OVER season AS total
    FROM ({_IN_SEASON}) WHERE type = 'PRCP'
    WINDOW season AS (PARTITION BY {ENTRY_KEY}, harvest_year ORDER BY date)
)
SELECT * FROM running LEFT JOIN (
    SELECT {ENTRY_KEY}, harvest_year + 1 AS harvest_year, season_day, total AS previous_total
    FROM running
) USING ({ENTRY_KEY}, harvest_year, season_day)"""

STRESS_SPELLS = f"""{WITH_INPUTS}, stressed AS (
    SELECT *, date - row_number() OVER (PARTITION BY {ENTRY_KEY}, type ORDER BY date)::INT AS run
    FROM observed WHERE {_IS_STRESS} AND value >= 0.25
)
SELECT {ENTRY_KEY}, type, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days,
    max(value) AS peak_share, first(date ORDER BY value DESC, date) AS peak_date,
    sum(value) AS severity
FROM stressed GROUP BY {ENTRY_KEY}, type, run HAVING count(*) >= 3"""

INDICATOR_ANOMALIES = f"""{WITH_INPUTS}, baselines AS (
    SELECT {ENTRY_KEY}, type, month(date) AS month, count(*) AS days, avg(value) AS normal,
        stddev_samp(value) AS deviation
    FROM observed WHERE year(date) < 2024 GROUP BY ALL
)
SELECT {FACT_KEY}, value, coalesce(days, 0)::INT AS baseline_days, normal,
    value - normal AS anomaly,
    CASE WHEN deviation >= 1e-9 THEN anomaly / deviation END AS z_score
FROM (SELECT *, month(date) AS month FROM observed WHERE year(date) = 2024)
LEFT JOIN baselines USING ({ENTRY_KEY}, type, month)"""

YEAR_OVER_YEAR_CHANGE = f"""{WITH_INPUTS}, months AS (
    SELECT {ENTRY_KEY}, type, date_trunc('month', date)::DATE AS month, count(*)::INT AS days,
        avg(value) AS mean_value
    FROM observed GROUP BY ALL
)
SELECT *, mean_value - previous_mean AS change FROM months LEFT JOIN (
    SELECT {ENTRY_KEY}, type, (month + INTERVAL 1 YEAR)::DATE AS month, days AS previous_days,
        mean_value AS previous_mean
    FROM months
) USING ({ENTRY_KEY}, type, month)"""

DASHBOARD_ROLLUP = f"""{WITH_INPUTS}
SELECT CASE grouping({REGION_KEY}) WHEN 0 THEN 'region' WHEN 1 THEN 'country' ELSE 'world' END AS level,
    type, crop, date_trunc('month', date)::DATE AS month, {REGION_KEY}, count(*) AS facts,
    avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM observed GROUP BY type, crop, month, ROLLUP ({REGION_KEY})"""

_INDICATOR_CODES = (
    "TMAX",
    "TMIN",
    "PRCP",
    "HI33",
    "HI35",
    "HI40",
    "FRI0",
    "PL40",
    "PG100",
)

DAILY_WIDE_TABLE = f"""{WITH_INPUTS}, wide AS (
    SELECT {ENTRY_KEY}, date,
        {", ".join(f"max(value) FILTER (type = '{code}') AS {code.lower()}" for code in _INDICATOR_CODES)}
    FROM observed WHERE type IN {_INDICATOR_CODES} GROUP BY ALL
)
SELECT *,
    max(tmax) OVER (days RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
        AS tmax_day_before,
    avg(tmax) OVER (days RANGE INTERVAL 6 DAYS PRECEDING) AS tmax_mean_7d,
    sum(prcp) OVER (days RANGE INTERVAL 29 DAYS PRECEDING) AS prcp_sum_30d
FROM wide WINDOW days AS (PARTITION BY {ENTRY_KEY} ORDER BY date)"""

WORST_STRESS_DAYS = f"""{WITH_INPUTS}
SELECT location, crop, type, year(date)::INT AS year,
    row_number() OVER (PARTITION BY location, crop, type, year(date)
        ORDER BY value DESC, date, sub_location, sub_sub_location)::INT AS rank,
    sub_location, sub_sub_location, date, value
FROM observed WHERE {_IS_STRESS} AND value > 0 QUALIFY rank <= 10"""

REGION_CORRELATION = f"""{WITH_INPUTS}, anomalies AS (
    SELECT type, {REGION_KEY}, date,
        avg(value) - avg(avg(value)) OVER (PARTITION BY type, {REGION_KEY}, month(date)) AS anomaly
    FROM observed WHERE type IN ('TMAX', 'PRCP') GROUP BY type, {REGION_KEY}, date
)
SELECT type, location, a.sub_location AS sub_location_a, b.sub_location AS sub_location_b,
    count(*)::INT AS days,
    CASE WHEN least(stddev_pop(a.anomaly), stddev_pop(b.anomaly)) >= 1e-9
        THEN corr(a.anomaly, b.anomaly) END AS correlation
FROM anomalies AS a JOIN anomalies AS b USING (type, location, date)
WHERE a.sub_location < b.sub_location GROUP BY ALL HAVING count(*) >= 60"""
