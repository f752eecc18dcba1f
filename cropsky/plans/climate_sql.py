"""DuckDB reference queries for the ``climate`` jobs."""

from cropsky.plans.common_sql import (
    ENTRY_KEY,
    HARVEST_YEAR,
    REGION_KEY,
    WITH_INPUTS,
    build_trailing_sum_sql,
)

_TEMPERATURE_PAIRS = """
(SELECT lat, lon, date, value AS tmax FROM measured WHERE variable = 'tmax')
JOIN (SELECT lat, lon, date, value AS tmin FROM measured WHERE variable = 'tmin')
    USING (lat, lon, date)
JOIN mask USING (lat, lon)"""

GROWING_DEGREE_DAYS = f"""{WITH_INPUTS}, daily AS (
    SELECT {REGION_KEY}, date,
        avg((least(greatest(tmax, 10), 30) + least(greatest(tmin, 10), 30)) / 2 - 10) AS gdd
    FROM {_TEMPERATURE_PAIRS} GROUP BY ALL
)
SELECT {ENTRY_KEY}, date, {HARVEST_YEAR} AS harvest_year, gdd,
    sum(gdd) OVER (PARTITION BY {ENTRY_KEY}, harvest_year ORDER BY date) AS season_gdd
FROM daily JOIN ok_entries USING ({REGION_KEY}) WHERE harvest_year IS NOT NULL"""

HEATING_COOLING_DEGREE_DAYS = f"""{WITH_INPUTS}, daily AS (
    SELECT {REGION_KEY}, date,
        weighted_avg(greatest(18 - (tmax + tmin) / 2, 0), cos(radians(lat))) AS heating,
        weighted_avg(greatest((tmax + tmin) / 2 - 18, 0), cos(radians(lat))) AS cooling
    FROM {_TEMPERATURE_PAIRS} GROUP BY {REGION_KEY}, date
)
SELECT {REGION_KEY}, date_trunc('month', date)::DATE AS month, count(*)::INT AS days,
    sum(heating) AS hdd, sum(cooling) AS cdd
FROM daily GROUP BY ALL"""

COMPOUND_HOT_DRY_SHARE = f"""{WITH_INPUTS}
SELECT {REGION_KEY}, date, count(*) FILTER (hot) / max(points) AS hot_share,
    count(*) FILTER (dry) / max(points) AS dry_share,
    count(*) FILTER (hot AND dry) / max(points) AS hot_dry_share
FROM (SELECT lat, lon, date, value > 35 AS hot FROM filled WHERE variable = 'tmax')
FULL JOIN (
    SELECT lat, lon, date, {build_trailing_sum_sql(40)} < 40 AS dry FROM filled WHERE variable = 'precip'
) USING (lat, lon, date)
JOIN (SELECT *, count(*) OVER (PARTITION BY {REGION_KEY}) AS points FROM mask) USING (lat, lon)
GROUP BY ALL"""

PERCENTILE_HEAT_SHARE = f"""{WITH_INPUTS}, maxima AS (
    SELECT *, month(date) AS month FROM measured WHERE variable = 'tmax'
), thresholds AS (
    SELECT lat, lon, month, list(value ORDER BY value)[(9 * count(*) + 9) // 10] AS threshold
    FROM maxima WHERE year(date) < 2024 GROUP BY ALL HAVING count(*) >= 20
)
SELECT {REGION_KEY}, date, count(*) AS cells, count(*) FILTER (value > threshold) AS hot_cells,
    hot_cells / cells AS share
FROM maxima JOIN thresholds USING (lat, lon, month) JOIN mask USING (lat, lon)
WHERE year(date) = 2024 GROUP BY {REGION_KEY}, date"""

MONTHLY_COARSE_GRID = f"""{WITH_INPUTS}
SELECT variable, date_trunc('month', date)::DATE AS month,
    floor(lat)::INT AS box_lat, floor(lon)::INT AS box_lon,
    count(DISTINCT (lat, lon)) AS cells, count(*) AS cell_days,
    sum(value * cos(radians(lat))) / sum(cos(radians(lat))) AS mean_value,
    min(value) AS min_value, max(value) AS max_value
FROM measured GROUP BY ALL"""

CELL_ANNUAL_EXTREMES = f"""{WITH_INPUTS}, days AS (
    SELECT *, year(date)::INT AS year, date - row_number() OVER (
        PARTITION BY variable, lat, lon, value < 1 ORDER BY date)::INT AS run
    FROM measured
), runs AS (
    SELECT *,
        count(*) FILTER (value < 1) OVER (PARTITION BY variable, lat, lon, year, run) AS dry_run
    FROM days
)
SELECT lat, lon, year,
    max(value) FILTER (variable = 'tmax') AS max_tmax,
    first(date ORDER BY value DESC, date) FILTER (variable = 'tmax') AS hottest_date,
    min(value) FILTER (variable = 'tmin') AS min_tmin,
    first(date ORDER BY value, date) FILTER (variable = 'tmin') AS coldest_date,
    max(value) FILTER (variable = 'precip') AS max_precip,
    first(date ORDER BY value DESC, date) FILTER (variable = 'precip') AS wettest_date,
    max(dry_run::INT) FILTER (variable = 'precip') AS longest_dry_run
FROM runs GROUP BY ALL"""

FROST_FREE_PERIOD = f"""{WITH_INPUTS}, days AS (
    SELECT *, (year(date) + (lat < 0 AND month(date) >= 7)::INT)::INT AS year,
        make_date(year, CASE WHEN lat < 0 THEN 1 ELSE 7 END, 1) AS midsummer
    FROM measured WHERE variable = 'tmin'
)
SELECT lat, lon, year, count(*)::INT AS days,
    max(date) FILTER (value < 0 AND date < midsummer) AS last_frost,
    min(date) FILTER (value < 0 AND date >= midsummer) AS first_frost,
    (first_frost - last_frost - 1)::INT AS frost_free_days
FROM days GROUP BY lat, lon, year"""

CELL_DAILY_NORMALS = f"""{WITH_INPUTS}, spread AS (
    SELECT *,
        dayofyear(make_date(2002, month(date), day(date)) + unnest(range(-7, 8))::INT) AS number
    FROM measured WHERE NOT (month(date) = 2 AND day(date) = 29)
)
SELECT variable, lat, lon, number::INT AS day_of_year, count(*)::INT AS samples,
    avg(value) AS normal
FROM spread GROUP BY ALL"""

PLOT_SEASON_WEATHER = f"""{WITH_INPUTS}, plots AS (
    SELECT DISTINCT report_id, floor(lat * 4 + 0.5) / 4 AS cell_lat,
        CASE floor(lon * 4 + 0.5) WHEN 720 THEN -180 ELSE floor(lon * 4 + 0.5) / 4 END AS cell_lon,
        make_date(harvest_year - (start_month > end_month)::INT, start_month, 1) AS first_day,
        last_day(make_date(harvest_year, end_month, 1)) AS final_day
    FROM yield_reports LEFT JOIN crop_seasons USING (crop)
)
SELECT report_id, cell_lat, cell_lon,
    (sum((value > 35)::INT) FILTER (variable = 'tmax'))::INT AS heat_days,
    (sum((value < 0)::INT) FILTER (variable = 'tmin'))::INT AS frost_days,
    sum(value) FILTER (variable = 'precip') AS precip_total
FROM plots
LEFT JOIN measured ON lat = cell_lat AND lon = cell_lon AND date BETWEEN first_day AND final_day
GROUP BY ALL"""

STRESSED_AREA_ESTIMATE = f"""{WITH_INPUTS}
SELECT location, CASE variable WHEN 'tmax' THEN 'HI35' ELSE 'FRI0' END AS type,
    year(date)::INT AS year, month(date)::INT AS month, count(DISTINCT (lat, lon)) AS cells
FROM measured JOIN mask USING (lat, lon)
WHERE (variable = 'tmax' AND value > 35) OR (variable = 'tmin' AND value < 0)
GROUP BY location, type, year, ROLLUP (month)"""
