"""DuckDB reference queries for the ``indicators`` jobs."""

from cropsky.plans.common_sql import REGION_KEY, WITH_INPUTS, build_indicators_sql

REGION_MEASURES = f"{WITH_INPUTS} SELECT {REGION_KEY}, date, type, value, cells, points FROM indicators"
REGION_INDICATORS = (
    f"{WITH_INPUTS} SELECT {REGION_KEY}, date, type, value FROM indicators"
)

MAX_TEMP_INDICATORS = (
    f"{REGION_INDICATORS} WHERE type IN ('TMAX', 'HI33', 'HI35', 'HI40')"
)
MIN_TEMP_INDICATORS = f"{REGION_INDICATORS} WHERE type IN ('TMIN', 'FRI0')"
TEMPERATURE_INDICATORS = (
    f"{REGION_INDICATORS} WHERE type NOT IN ('PRCP', 'PL40', 'PG100')"
)
PRECIP_INDICATORS = f"{REGION_INDICATORS} WHERE type IN ('PRCP', 'PL40', 'PG100')"

TMAX_MEAN = f"{REGION_INDICATORS} WHERE type = 'TMAX'"
HEAT_HI33 = f"{REGION_INDICATORS} WHERE type = 'HI33'"
HEAT_HI35 = f"{REGION_INDICATORS} WHERE type = 'HI35'"
HEAT_HI40 = f"{REGION_INDICATORS} WHERE type = 'HI40'"
TMIN_MEAN = f"{REGION_INDICATORS} WHERE type = 'TMIN'"
FROST_FRI0 = f"{REGION_INDICATORS} WHERE type = 'FRI0'"
PRECIP_MEAN = f"{REGION_INDICATORS} WHERE type = 'PRCP'"
DRY_PL40 = f"{REGION_INDICATORS} WHERE type = 'PL40'"
FLOOD_PG100 = f"{REGION_INDICATORS} WHERE type = 'PG100'"

OBSERVED_CELL_INDICATORS = f"""{WITH_INPUTS}
SELECT {REGION_KEY}, date, type, value, cells FROM ({build_indicators_sql("measured", whole="cells")})"""

CUSTOM_EXCEEDANCE_RATIOS = f"""{WITH_INPUTS}, counts AS (
    SELECT {REGION_KEY}, date,
        CASE variable WHEN 'tmax' THEN 'ice_day' WHEN 'tmin' THEN 'warm_night' ELSE 'heavy_rain'
        END AS rule,
        count(*) FILTER (
            CASE variable WHEN 'tmax' THEN value < 0 WHEN 'tmin' THEN value > 20 ELSE value > 25 END
        ) AS hits
    FROM filled JOIN mask USING (lat, lon) GROUP BY {REGION_KEY}, date, variable
), calendar AS (
    SELECT {REGION_KEY}, rule,
        unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM counts GROUP BY {REGION_KEY}, rule
)
SELECT {REGION_KEY}, rule, date, coalesce(hits, 0) AS cells, cells / points AS ratio
FROM calendar LEFT JOIN counts USING ({REGION_KEY}, rule, date)
JOIN (SELECT {REGION_KEY}, count(*) AS points FROM mask GROUP BY ALL) USING ({REGION_KEY})"""

NATIONAL_CROP_INDEX = f"""{WITH_INPUTS}, areas AS (
    SELECT DISTINCT location, crop, lat, lon FROM mask JOIN ok_entries USING ({REGION_KEY})
)
SELECT location, crop, date, type, value, points
FROM ({build_indicators_sql("filled", "areas", "location, crop")})"""

LONGITUDE_RULE_AUDIT = f"""{WITH_INPUTS}, placed AS (
    SELECT true AS wrapped, date, lat, lon, value FROM filled WHERE variable = 'tmax'
    UNION ALL
    SELECT DISTINCT false, time::DATE, lat::DOUBLE, abs(lon::DOUBLE) - 180,
        CASE WHEN NOT isnan(tmax) THEN tmax::DOUBLE ELSE 0 END
    FROM grid_tmax
)
SELECT {REGION_KEY}, date,
    count(*) FILTER (wrapped) AS wrap_cells, count(*) FILTER (NOT wrapped) AS legacy_cells,
    avg(value) FILTER (wrapped) AS wrap_tmax, avg(value) FILTER (NOT wrapped) AS legacy_tmax
FROM placed JOIN mask USING (lat, lon) GROUP BY ALL"""
