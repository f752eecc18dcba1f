"""DuckDB SQL equivalents of the ``quality`` jobs."""

from cropsky.plans.common_sql import REGION_KEY, WITH_INPUTS

DATE_GAP_CHECK = f"""{WITH_INPUTS}, expected AS (
    SELECT *, unnest([2022, 2023, 2024]) AS year
    FROM (SELECT DISTINCT {REGION_KEY}, unnest(['tmax', 'tmin', 'precip']) AS variable FROM ok_entries)
), present AS (
    SELECT DISTINCT {REGION_KEY}, variable, year(date)::INT AS year, date
    FROM cell_days JOIN mask USING (lat, lon)
)
SELECT {REGION_KEY}, variable, year, min(date) AS first_date, max(date) AS last_date,
    count(date)::INT AS days_present,
    coalesce(last_date - first_date + 1 - days_present, 0)::INT AS days_absent,
    CASE WHEN days_present = 0 THEN 'no_cells' WHEN days_absent > 0 THEN 'gaps' ELSE 'ok' END
        AS status
FROM expected LEFT JOIN present USING ({REGION_KEY}, variable, year)
GROUP BY {REGION_KEY}, variable, year"""

GRID_QUALITY_PROFILE = f"""{WITH_INPUTS}, once AS (
    SELECT *, date_trunc('month', time)::DATE AS month, count(*) AS copies FROM raw GROUP BY ALL
)
SELECT variable, month, sum(copies)::BIGINT AS row_count, sum(copies - 1)::BIGINT AS repeated_rows,
    count(DISTINCT (lat, lon)) AS cells,
    count(DISTINCT (lat, lon)) FILTER (lat * 4 <> floor(lat * 4) OR lon * 4 <> floor(lon * 4))
        AS off_lattice_cells,
    cells * day(last_day(month)) - count(*) AS absent_cell_days,
    count(*) - count(reading) AS null_values,
    count(*) FILTER (isnan(reading)) AS nan_values,
    count(*) FILTER (reading < 0) AS negative_values,
    min(reading::DOUBLE) FILTER (NOT isnan(reading)) AS min_value,
    max(reading::DOUBLE) FILTER (NOT isnan(reading)) AS max_value
FROM once GROUP BY variable, month"""

TEMPERATURE_CONSISTENCY_CHECK = f"""{WITH_INPUTS}
SELECT lat, lon, date, tmax, tmin, CASE
    WHEN tmax IS NULL THEN 'tmax_lacking' WHEN tmin IS NULL THEN 'tmin_lacking' ELSE 'inverted'
    END AS problem
FROM (SELECT lat, lon, date, value AS tmax FROM measured WHERE variable = 'tmax')
FULL JOIN (SELECT lat, lon, date, value AS tmin FROM measured WHERE variable = 'tmin')
    USING (lat, lon, date)
WHERE coalesce(tmin > tmax, true)"""

SPATIAL_OUTLIER_CHECK = f"""{WITH_INPUTS}, moved AS (
    SELECT variable, date, lat + (step // 3 - 1) / 4 AS lat, lon + (step % 3 - 1) / 4 AS lon,
        value AS nearby
    FROM (SELECT *, unnest([0, 1, 2, 3, 5, 6, 7, 8]) AS step FROM measured)
    WHERE variable <> 'precip'
)
SELECT variable, date, lat, lon, value, count(*)::INT AS neighbours,
    median(nearby) AS neighbour_median
FROM measured JOIN moved USING (variable, date, lat, lon)
GROUP BY ALL HAVING neighbours >= 3 AND abs(value - neighbour_median) > 10"""
