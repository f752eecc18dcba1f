"""DuckDB SQL equivalents of the ``steps`` jobs."""

from cropsky.plans.common_sql import (
    FACT_KEY,
    FITS_COLUMN_LIMITS,
    IS_USABLE_RING,
    REGION_KEY,
    WITH_INPUTS,
    build_trailing_sum_sql,
)
from cropsky.plans.loads_sql import (
    HISTORY_RETENTION,
    WEATHER_TABLE_REBUILD,
    build_export_sql,
)
from cropsky.plans.regions_sql import RING_BOUNDING_BOXES

CANONICAL_COLUMNS = f"{WITH_INPUTS} SELECT * FROM readings"

YEAR_SLICE_SCAN = f"""{CANONICAL_COLUMNS}
WHERE year(date) = 2024 OR (year(date) = 2023 AND variable = 'precip')"""

UNION_YEARS = f"""{WITH_INPUTS}
SELECT * FROM readings WHERE variable = 'precip' AND year(date) = 2024
UNION SELECT * FROM readings WHERE variable = 'precip' AND year(date) = 2023"""

LON_NORMALIZE = f"""{WITH_INPUTS}
SELECT DISTINCT lat::DOUBLE AS lat, lon::DOUBLE AS lon, (lon::DOUBLE + 180) % 360 - 180 AS wrap_lon,
    abs(lon::DOUBLE) - 180 AS abs_shift_lon
FROM raw"""

FILL_MISSING = (
    f"{WITH_INPUTS} SELECT * REPLACE (coalesce(value, 0) AS value) FROM cell_days"
)

CLAMP_PRECIP = f"{WITH_INPUTS} SELECT * FROM filled WHERE variable = 'precip'"

SORT_CELL_SERIES = f"{CLAMP_PRECIP} ORDER BY lat, lon, date"

CROP_CATALOG = f"{WITH_INPUTS} SELECT * FROM entries"

COUNTRY_FILTER = f"{CROP_CATALOG} WHERE location IN ('Velmora', 'Nowhereland')"

CROP_SEASON_JOIN = f"{CROP_CATALOG} LEFT JOIN crop_seasons USING (crop)"

POLYGON_LOOKUP = f"""{WITH_INPUTS}
SELECT {REGION_KEY}, record_id, len(coordinates)::INT AS vertices, {IS_USABLE_RING} AS usable
FROM rings"""

POLYGON_BBOX = f"{WITH_INPUTS} {RING_BOUNDING_BOXES}"

POLYGON_LATTICE = f"""{WITH_INPUTS}, box_rows AS (
    SELECT *, unnest(generate_series(trunc(min_lat * 4)::INT, trunc(max_lat * 4)::INT)) / 4 AS lat
    FROM ({RING_BOUNDING_BOXES})
)
SELECT {REGION_KEY}, lat,
    unnest(generate_series(trunc(min_lon * 4)::INT, trunc(max_lon * 4)::INT)) / 4 AS lon
FROM box_rows"""

POINT_IN_POLYGON = f"{WITH_INPUTS} SELECT * FROM mask"

REGION_POINT_COUNT = (
    f"{WITH_INPUTS} SELECT {REGION_KEY}, count(*) AS points FROM mask GROUP BY ALL"
)

REGION_GRID_JOIN = f"""{WITH_INPUTS}
SELECT {REGION_KEY}, variable, date, lat, lon, value FROM cell_days JOIN mask USING (lat, lon)"""

ROLLING_SUM_DAYS = f"""{WITH_INPUTS}
SELECT lat, lon, date, {build_trailing_sum_sql(40)} AS rolling_sum FROM filled WHERE variable = 'precip'"""

ROLLING_ATTACH = f"""{WITH_INPUTS}, sums AS (
    SELECT lat, lon, date, value AS precip,
        {build_trailing_sum_sql(5)} AS sum_5, {build_trailing_sum_sql(10)} AS sum_10, {build_trailing_sum_sql(40)} AS sum_40
    FROM filled WHERE variable = 'precip'
)
SELECT {REGION_KEY}, sums.* FROM sums JOIN mask USING (lat, lon)"""

YEAR_FILTER = f"{ROLLING_ATTACH} WHERE year(date) = 2024"

THRESHOLD_FLAGS = f"""{WITH_INPUTS}
SELECT lat, lon, date,
    bool_or(variable = 'tmax' AND value > 33) AS hi33,
    bool_or(variable = 'tmax' AND value > 35) AS hi35,
    bool_or(variable = 'tmax' AND value > 40) AS hi40,
    bool_or(variable = 'tmin' AND value < 0) AS fri0,
    bool_or(variable = 'precip' AND coalesce(sum_40 < 40, false)) AS pl40,
    bool_or(variable = 'precip' AND coalesce(sum_10 > 100, false)) AS pg100
FROM (SELECT *, {build_trailing_sum_sql(10)} AS sum_10, {build_trailing_sum_sql(40)} AS sum_40 FROM filled)
GROUP BY ALL"""

DAILY_MEAN = f"""{WITH_INPUTS}
SELECT {REGION_KEY}, date, type, value, cells FROM indicators WHERE type IN ('TMAX', 'TMIN', 'PRCP')"""

_DATE_SPINE_EXPR = (
    "unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date"
)

DATE_SPINE = f"""{WITH_INPUTS}
SELECT {REGION_KEY}, variable, {_DATE_SPINE_EXPR}
FROM cell_days JOIN mask USING (lat, lon) GROUP BY {REGION_KEY}, variable"""

_WITH_COUNTS = f"""{WITH_INPUTS}, counts AS (
    SELECT {REGION_KEY}, type AS rule, date, hits AS cells, points FROM indicators
    WHERE type NOT IN ('TMAX', 'TMIN', 'PRCP')
), calendar AS (
    SELECT {REGION_KEY}, rule, points, {_DATE_SPINE_EXPR} FROM counts GROUP BY {REGION_KEY}, rule, points
), zero_filled AS (
    SELECT {REGION_KEY}, rule, date, coalesce(cells, 0) AS cells, points
    FROM calendar LEFT JOIN counts USING ({REGION_KEY}, rule, points, date)
)"""

EXCEEDANCE_COUNT = f"{_WITH_COUNTS} SELECT * FROM counts"

CALENDAR_ZERO_FILL = f"{_WITH_COUNTS} SELECT * FROM zero_filled"

EXCEEDANCE_RATIO = f"""{_WITH_COUNTS}
SELECT * EXCLUDE (points), cells / points AS ratio FROM zero_filled"""

CROP_FANOUT = f"{WITH_INPUTS} SELECT * EXCLUDE (ts) FROM computed"

STAMP_METADATA = f"{WITH_INPUTS} SELECT * FROM computed"

EXPORT_PROJECTION = "SELECT * REPLACE (date_trunc('second', ts) AS ts) FROM run_facts"

DUPLICATE_KEY_MEAN = build_export_sql("run_facts")

SORT_EXPORT = f"{DUPLICATE_KEY_MEAN} ORDER BY ALL"

CSV_SINK = f"""SELECT * EXCLUDE (id) FROM ({HISTORY_RETENTION})
WHERE type || location || sub_location || sub_sub_location || crop IS NOT NULL
    AND ts IS NOT DISTINCT FROM date_trunc('second', ts)"""

TABLE_RECREATE = f"SELECT * FROM ({DUPLICATE_KEY_MEAN}) WHERE {FITS_COLUMN_LIMITS}"

TABLE_APPEND = f"{TABLE_RECREATE} UNION ALL {WEATHER_TABLE_REBUILD}"

FORECAST_FILTER = "SELECT * FROM weather_history WHERE date > ts"

LATEST_ID_PER_KEY = (
    f"SELECT {FACT_KEY}, max(id) AS id FROM weather_history GROUP BY ALL"
)

UNION_KEEP_IDS = f"SELECT id FROM ({HISTORY_RETENTION})"
