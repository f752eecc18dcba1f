"""DuckDB SQL equivalents of the final ``streams`` tables. Most match a batch job's output."""

from cropsky.plans import indicators_sql, loads_sql
from cropsky.plans.common_sql import FACT_COLUMNS, FACT_KEY, WITH_INPUTS

STREAM_TEMPERATURE_INDICATORS = indicators_sql.TEMPERATURE_INDICATORS
STREAM_PRECIP_INDICATORS = indicators_sql.PRECIP_INDICATORS
STREAM_HISTORY_RETENTION = loads_sql.HISTORY_RETENTION

STREAM_CSV_UPSERT = f"""
SELECT {FACT_COLUMNS}, file_id
FROM (SELECT * FROM weather_history UNION ALL BY NAME ({loads_sql.FACTS_CSV_LOAD}))
QUALIFY 1 = row_number() OVER (
    PARTITION BY {FACT_KEY} ORDER BY file_id DESC NULLS LAST, line_no DESC, id DESC)"""

STREAM_HEAT_WAVE_ALERTS = f"""{WITH_INPUTS}, hot AS (
    SELECT *, date - row_number() OVER (PARTITION BY lat, lon ORDER BY date)::INT AS run
    FROM measured WHERE variable = 'tmax' AND value > 35
)
SELECT lat, lon, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days,
    max(value) AS peak_tmax
FROM hot GROUP BY lat, lon, run HAVING count(*) >= 3"""
