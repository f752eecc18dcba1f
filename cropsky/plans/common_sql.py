"""DuckDB building blocks for the ``*_sql`` modules.

The statements say what each job returns in the plainest way, by methods other than the job's own
and with no regard for scale. They expect the input tables as views of the same names.
"""

REGION_KEY = "location, sub_location"
ENTRY_KEY = f"{REGION_KEY}, sub_sub_location, crop"
FACT_KEY = f"date, type, {ENTRY_KEY}"
FACT_COLUMNS = f"ts, {FACT_KEY}, value"
IS_FORECAST = "coalesce(date > ts, false)"
IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in FACT_COLUMNS.split(", "))
FITS_COLUMN_LIMITS = " AND ".join(
    f"coalesce(length({name}), 0) <= 50" for name in f"type, {ENTRY_KEY}".split(", ")
)
HARVEST_YEAR = """CASE
    WHEN start_month <= end_month AND month(date) BETWEEN start_month AND end_month THEN year(date)
    WHEN start_month > end_month AND month(date) >= start_month THEN year(date) + 1
    WHEN start_month > end_month AND month(date) <= end_month THEN year(date)
END::INT"""
IS_USABLE_RING = """coalesce(len(coordinates) >= 3 AND len(coordinates) = len(
    [v FOR v IN coordinates IF len(v) = 2 AND abs(v[1]) <= 90 AND abs(v[2]) <= 180]), false)"""


def inner_points(rings: str) -> str:
    """Every point of a ring's box, tested against every edge."""
    return f"""
    WITH vertices AS (
        SELECT {REGION_KEY}, coordinates AS ring, unnest(range(1, len(coordinates) + 1)) AS i
        FROM {rings} WHERE {IS_USABLE_RING}
    ), edges AS (
        SELECT {REGION_KEY}, ring[i][1] AS y1, ring[i][2] AS x1,
            ring[i % len(ring) + 1][1] AS y2, ring[i % len(ring) + 1][2] AS x2
        FROM vertices
    ), box_rows AS (
        SELECT {REGION_KEY}, unnest(range(floor(min(y1) * 4)::INT, ceil(max(y1) * 4)::INT)) / 4 AS lat,
            range(floor(min(x1) * 4)::INT, ceil(max(x1) * 4)::INT) AS steps
        FROM edges GROUP BY {REGION_KEY}
    ), sides AS (
        SELECT *, (x2 - x1) * (lat - y1) - (lon - x1) * (y2 - y1) AS side
        FROM (SELECT {REGION_KEY}, lat, unnest(steps) / 4 AS lon FROM box_rows)
        JOIN edges USING ({REGION_KEY})
    )
    SELECT {REGION_KEY}, lat, lon FROM sides GROUP BY ALL
    HAVING count(*) FILTER ((y1 > lat) <> (y2 > lat) AND (side > 0) = (y2 > y1)) % 2 = 1
        AND NOT bool_or(side = 0 AND lat BETWEEN least(y1, y2) AND greatest(y1, y2)
            AND lon BETWEEN least(x1, x2) AND greatest(x1, x2))"""


def build_trailing_sum_sql(days: int, series: str = "variable, lat, lon") -> str:
    """The sum of ``value`` over calendar days, null unless all of them are there."""
    frame = f"(PARTITION BY {series} ORDER BY date RANGE INTERVAL {days - 1} DAYS PRECEDING)"
    return (
        f"CASE WHEN count(value) OVER {frame} = {days} THEN sum(value) OVER {frame} END"
    )


def build_indicators_sql(
    cells: str, mask: str = "mask", area: str = REGION_KEY, whole: str = "points"
) -> str:
    """The indicators of each area and date, with the ``hits``, ``cells`` and ``points``."""
    return f"""
    SELECT {area}, date, type, count(*) AS cells, points,
        count(*) FILTER (CASE type
            WHEN 'HI33' THEN value > 33 WHEN 'HI35' THEN value > 35 WHEN 'HI40' THEN value > 40
            WHEN 'FRI0' THEN value < 0 WHEN 'PL40' THEN sum_40 < 40 WHEN 'PG100' THEN sum_10 > 100
        END) AS hits,
        CASE WHEN type IN ('TMAX', 'TMIN', 'PRCP') THEN avg(value) ELSE hits / {whole} END AS value
    FROM (SELECT *, {build_trailing_sum_sql(10)} AS sum_10, {build_trailing_sum_sql(40)} AS sum_40 FROM {cells})
    JOIN (SELECT *, count(*) OVER (PARTITION BY {area}) AS points FROM {mask}) USING (lat, lon)
    JOIN (VALUES ('tmax', 'TMAX'), ('tmax', 'HI33'), ('tmax', 'HI35'), ('tmax', 'HI40'),
        ('tmin', 'TMIN'), ('tmin', 'FRI0'), ('precip', 'PRCP'), ('precip', 'PL40'),
        ('precip', 'PG100')) AS types(variable, type) USING (variable)
    GROUP BY {area}, date, type, points"""


def retained(rows: str) -> str:
    """What cleaning leaves of a fact table."""
    return f"""
    SELECT * FROM {rows} QUALIFY id = max(id) OVER (PARTITION BY {FACT_KEY}) OR {IS_FORECAST}"""


WITH_INPUTS = f"""
WITH RECURSIVE raw AS (
    SELECT 'tmax' AS variable, lat, lon, time, tmax AS reading FROM grid_tmax
    UNION ALL SELECT 'tmin', lat, lon, time, tmin FROM grid_tmin
    UNION ALL SELECT 'precip', lat, lon, time, precip FROM grid_precip
), readings AS (
    SELECT variable, time::DATE AS date, lat::DOUBLE AS lat,
        lon::DOUBLE - CASE WHEN lon >= 180 THEN 360 ELSE 0 END AS lon,
        CASE WHEN NOT isnan(reading) THEN reading::DOUBLE END AS value
    FROM raw
), cell_days AS (
    SELECT DISTINCT * FROM readings
), filled AS (
    SELECT * REPLACE (
        CASE WHEN value IS NULL OR (variable = 'precip' AND value < 0) THEN 0 ELSE value END
        AS value)
    FROM cell_days
), measured AS (
    SELECT * REPLACE (CASE WHEN variable = 'precip' AND value < 0 THEN 0 ELSE value END AS value)
    FROM cell_days WHERE value IS NOT NULL
), rings AS (
    SELECT * FROM region_polygons WHERE location IS NOT NULL AND sub_location IS NOT NULL
    QUALIFY record_id = min(record_id) OVER (PARTITION BY {REGION_KEY})
), mask AS ({inner_points("rings")}
), entries AS (
    SELECT DISTINCT location, item.sub_location, item.sub_sub_location, crop
    FROM (SELECT location, crop, unnest(regions) AS item FROM crop_regions) WHERE item IS NOT NULL
), catalog AS (
    SELECT {ENTRY_KEY}, start_month, end_month, CASE
        WHEN NOT coalesce(length(location) <= 50 AND length(sub_location) <= 50
            AND length(sub_sub_location) <= 50 AND length(crop) <= 50, false) THEN 'bad_label'
        WHEN start_month IS NULL THEN 'unknown_crop'
        WHEN record_id IS NULL THEN 'no_polygon'
        WHEN NOT {IS_USABLE_RING} THEN 'bad_ring'
        ELSE 'ok' END AS status
    FROM entries LEFT JOIN crop_seasons USING (crop) LEFT JOIN rings USING ({REGION_KEY})
), ok_entries AS (
    SELECT * FROM catalog WHERE status = 'ok'
), indicators AS ({build_indicators_sql("filled")}
), computed AS (
    SELECT TIMESTAMP '2025-01-15 06:00:00' AS ts, {FACT_KEY}, value
    FROM indicators JOIN ok_entries USING ({REGION_KEY})
), observed AS (
    SELECT {FACT_KEY}, value FROM weather_history WHERE {IS_COMPLETE} AND date <= ts
    QUALIFY row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY id DESC) = 1
), forecasts AS (
    SELECT *, (date - ts::DATE)::INT AS lead_days FROM weather_history
    WHERE {IS_COMPLETE} AND date > ts
    QUALIFY row_number() OVER (PARTITION BY ts, {FACT_KEY} ORDER BY id DESC) = 1
)"""
