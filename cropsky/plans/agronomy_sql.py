"""DuckDB reference queries for the ``agronomy`` plans."""

from cropsky.plans.common_sql import (
    HARVEST_YEAR,
    IS_USABLE_RING,
    REGION_KEY,
    WITH_INPUTS,
)

_WITH_DAYS = f"""{WITH_INPUTS}, days AS (
    SELECT lat, lon, date, (year(date) + (lat < 0 AND month(date) >= 7)::INT)::INT AS year,
        max(value) FILTER (variable = 'tmax') AS tmax,
        max(value) FILTER (variable = 'tmin') AS tmin,
        max(value) FILTER (variable = 'precip') AS precip
    FROM measured GROUP BY ALL
)"""

SOIL_MOISTURE_DEFICIT = f"""{_WITH_DAYS}, demands AS MATERIALIZED (
    SELECT lat, lon, date, precip,
        row_number() OVER (PARTITION BY lat, lon ORDER BY date) AS step,
        2 * pi() * dayofyear(date) / 365 AS season, 0.409 * sin(season - 1.39) AS tilt,
        acos(least(greatest(-tan(radians(lat)) * tan(tilt), -1), 1)) AS sunset,
        24 * 60 / pi() * 0.082 * (1 + 0.033 * cos(season)) * (sunset * sin(radians(lat)) * sin(tilt)
            + sin(sunset) * cos(radians(lat)) * cos(tilt)) AS radiation,
        0.0023 * greatest((tmax + tmin) / 2 + 17.8, 0) * sqrt(greatest(tmax - tmin, 0))
            * 0.408 * radiation AS demand
    FROM days WHERE tmax + tmin + precip IS NOT NULL
), soil AS (
    SELECT lat, lon, 2::BIGINT AS step, date, demand,
        least(greatest(demand - precip, 0), 150) AS lack
    FROM demands WHERE demands.step = 1
    UNION ALL
    SELECT lat, lon, step + 1, d.date, d.demand,
        least(greatest(lack + least((150 - lack) / 75, 1) * d.demand - precip, 0), 150)
    FROM soil JOIN demands AS d USING (lat, lon, step)
)
SELECT {REGION_KEY}, date, count(*) AS cells, avg(demand) AS evapotranspiration, avg(lack) AS deficit,
    avg((lack > 75)::INT) AS stressed_share
FROM soil JOIN mask USING (lat, lon) GROUP BY ALL"""

FALSE_SPRING_SHARE = f"""{_WITH_DAYS}, springs AS (
    SELECT *, tmin < 0 AND 150 <= sum(greatest((tmax + tmin) / 2 - 5, 0)) OVER (
        PARTITION BY lat, lon, year ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS is_hit
    FROM days WHERE tmax + tmin IS NOT NULL AND (month(date) <= 6) = (lat >= 0)
)
SELECT {REGION_KEY}, year, count(DISTINCT (lat, lon)) AS cells,
    count(DISTINCT (lat, lon)) FILTER (is_hit) AS hit_cells, hit_cells / cells AS share,
    min(tmin) FILTER (is_hit) AS coldest_tmin
FROM springs JOIN mask USING (lat, lon) GROUP BY {REGION_KEY}, year"""

FIELD_WORK_DAYS = f"""{_WITH_DAYS}, verdicts AS (
    SELECT lat, lon, date, tmax > 0 AND precip < 5 AND sum(precip) OVER recent < 15 AS is_workable
    FROM days WHERE tmax + precip IS NOT NULL
    WINDOW recent AS (PARTITION BY lat, lon ORDER BY date RANGE INTERVAL 2 DAYS PRECEDING)
    QUALIFY count(*) OVER recent = 3
), shares AS (
    SELECT {REGION_KEY}, date, avg(is_workable::INT) AS share
    FROM verdicts JOIN mask USING (lat, lon) GROUP BY ALL
)
SELECT {REGION_KEY}, date_trunc('month', date)::DATE AS month, count(*)::INT AS days,
    sum(share) AS workable_days
FROM shares GROUP BY ALL"""

HEAT_THRESHOLD_CURVE = f"""{WITH_INPUTS}
SELECT {REGION_KEY}, year(date)::INT AS year, threshold,
    count(*) FILTER (value > threshold) AS cell_days, avg((value > threshold)::INT) AS share
FROM (SELECT *, unnest(range(25, 46))::INT AS threshold FROM measured WHERE variable = 'tmax')
JOIN mask USING (lat, lon) GROUP BY ALL"""

REGION_YIELD_PANEL = f"""{WITH_INPUTS}, plots AS (
    SELECT DISTINCT * FROM yield_reports SEMI JOIN crop_seasons USING (crop)
    WHERE harvest_year + lat + lon + yield_t_ha IS NOT NULL
), sides AS (
    SELECT {REGION_KEY}, ring[i][1] AS y1, ring[i][2] AS x1,
        ring[i % len(ring) + 1][1] AS y2, ring[i % len(ring) + 1][2] AS x2
    FROM (SELECT {REGION_KEY}, coordinates AS ring, unnest(range(1, len(coordinates) + 1)) AS i
        FROM rings WHERE {IS_USABLE_RING})
), pairs AS (
    SELECT *, least(greatest(((lon - x1) * (x2 - x1) + (lat - y1) * (y2 - y1))
        / nullif((x2 - x1) ** 2 + (y2 - y1) ** 2, 0), 0), 1) AS along
    FROM plots, sides
), placed AS (
    SELECT {REGION_KEY}, report_id, crop, harvest_year, yield_t_ha FROM pairs GROUP BY ALL
    HAVING count(*) FILTER (
            (y1 > lat) <> (y2 > lat) AND lon < x1 + (lat - y1) / (y2 - y1) * (x2 - x1)) % 2 = 1
        AND min((x1 + along * (x2 - x1) - lon) ** 2 + (y1 + along * (y2 - y1) - lat) ** 2) > 1e-18
), sums AS (
    SELECT {REGION_KEY}, crop, {HARVEST_YEAR} AS harvest_year,
        sum(value) FILTER (type = 'HI35') AS heat_days,
        sum(value) FILTER (type = 'FRI0') AS frost_days,
        sum(value) FILTER (type = 'PRCP') AS precip_total,
        sum(value) FILTER (type = 'PL40') AS dry_days,
        sum(value) FILTER (type = 'PG100') AS flood_days
    FROM indicators, crop_seasons GROUP BY ALL
)
SELECT * FROM (
    SELECT {REGION_KEY}, crop, harvest_year, count(*) AS reports, avg(yield_t_ha) AS mean_yield
    FROM placed GROUP BY ALL
) LEFT JOIN sums USING ({REGION_KEY}, crop, harvest_year)"""
