"""DuckDB SQL equivalents of the ``regions`` jobs."""

from cropsky.plans.common_sql import IS_USABLE_RING, REGION_KEY, WITH_INPUTS

REGION_MASK_BUILD = f"{WITH_INPUTS} SELECT * FROM mask"

CROP_CATALOG_BUILD = f"{WITH_INPUTS} SELECT * FROM catalog"

RING_BOUNDING_BOXES = f"""
SELECT {REGION_KEY}, min(v[1]) AS min_lat, max(v[1]) AS max_lat,
    min(v[2]) AS min_lon, max(v[2]) AS max_lon
FROM (SELECT {REGION_KEY}, unnest(coordinates) AS v FROM rings WHERE {IS_USABLE_RING}) GROUP BY ALL"""

REGION_COVERAGE = f"""{WITH_INPUTS}
SELECT boxes.*,
    ((trunc(max_lat * 4) - trunc(min_lat * 4) + 1)
        * (trunc(max_lon * 4) - trunc(min_lon * 4) + 1))::BIGINT AS box_points,
    count(lat) AS inner_points, count(has_data) AS data_points,
    count(has_data) / nullif(count(lat), 0) AS coverage
FROM ({RING_BOUNDING_BOXES}) AS boxes LEFT JOIN mask USING ({REGION_KEY})
LEFT JOIN (SELECT DISTINCT lat, lon, true AS has_data FROM measured) USING (lat, lon)
GROUP BY ALL"""

REGION_OVERLAPS = f"""{WITH_INPUTS}
SELECT a.location, a.sub_location, b.location AS other_location,
    b.sub_location AS other_sub_location, count(*) AS shared_points, count(*) / max(points) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY {REGION_KEY}) AS points FROM mask) AS a
JOIN mask AS b USING (lat, lon)
WHERE a.location <> b.location OR a.sub_location <> b.sub_location GROUP BY ALL"""

CROP_BELTS = f"""{WITH_INPUTS}, members AS (
    SELECT DISTINCT crop, [{REGION_KEY}] AS region FROM ok_entries
), points AS (
    SELECT crop, region, lat, lon FROM members JOIN mask ON region = [{REGION_KEY}]
), links AS (
    SELECT DISTINCT crop, a.region AS other, b.region AS next_region
    FROM points AS a JOIN points AS b USING (crop)
    WHERE abs(a.lat - b.lat) <= 0.5 AND abs(a.lon - b.lon) <= 0.5
), reach AS (
    SELECT crop, region, region AS other FROM members
    UNION SELECT crop, region, next_region FROM reach JOIN links USING (crop, other)
)
SELECT reach.crop, reach.region[1] AS location, reach.region[2] AS sub_location,
    min(other)[1] AS belt_location, min(other)[2] AS belt_sub_location,
    count(DISTINCT other) AS belt_regions,
    count(DISTINCT (lat, lon)) FILTER (lat IS NOT NULL) AS belt_points
FROM reach LEFT JOIN points ON points.crop = reach.crop AND points.region = other
GROUP BY reach.crop, reach.region"""
