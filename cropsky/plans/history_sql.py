"""DuckDB reference queries for the ``history`` jobs."""

from cropsky.plans.common_sql import (
    ENTRY_KEY,
    FACT_COLUMNS,
    FACT_KEY,
    IS_COMPLETE,
    IS_FORECAST,
    WITH_INPUTS,
)

SUPERSEDED_ROWS = f"""
SELECT *, first(id) OVER latest AS superseded_by, first(value) OVER latest AS new_value
FROM weather_history WINDOW latest AS (PARTITION BY {FACT_KEY} ORDER BY id DESC)
QUALIFY id < superseded_by AND NOT {IS_FORECAST}"""

HISTORY_AS_OF = f"""
SELECT *, {IS_FORECAST} AS is_forecast FROM weather_history WHERE ts <= TIMESTAMP '2024-07-05'
QUALIFY id = max(id) OVER (PARTITION BY {FACT_KEY})"""

FACT_REVISION_LOG = f"""
WITH marked AS (
    SELECT *, lag(value) OVER by_id AS previous_value,
        row_number() OVER by_id = 1 OR value IS DISTINCT FROM previous_value AS opens
    FROM weather_history WINDOW by_id AS (PARTITION BY {FACT_KEY} ORDER BY id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY {FACT_KEY} ORDER BY id)::INT AS version FROM marked
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY {FACT_KEY}, version) AS loads FROM numbered
)
SELECT id, {FACT_COLUMNS}, version, previous_value, loads,
    lead(id) OVER (PARTITION BY {FACT_KEY} ORDER BY id) AS next_id
FROM counted WHERE opens"""

LOAD_RUN_AUDIT = f"""
SELECT ts, count(*) AS row_count, count(DISTINCT ({FACT_KEY})) AS fact_keys,
    count(*) FILTER (NOT ({IS_COMPLETE})) AS incomplete_rows,
    count(*) FILTER ({IS_FORECAST}) AS forecast_rows,
    count(*) FILTER (id < latest AND NOT {IS_FORECAST}) AS superseded_rows,
    min(date) AS first_date, max(date) AS last_date, min(id) AS first_id, max(id) AS last_id
FROM (SELECT *, max(id) OVER (PARTITION BY {FACT_KEY}) AS latest FROM weather_history)
GROUP BY ts"""

HISTORY_GAP_RANGES = f"""{WITH_INPUTS}
SELECT {ENTRY_KEY}, type, date + 1 AS gap_start,
    lead(date) OVER (PARTITION BY {ENTRY_KEY}, type ORDER BY date) - 1 AS gap_end,
    (gap_end - date)::INT AS days
FROM observed
WHERE type IN ('TMAX', 'TMIN', 'PRCP', 'HI33', 'HI35', 'HI40', 'FRI0', 'PL40', 'PG100')
QUALIFY days > 0"""

HISTORY_RECONCILE = f"""{WITH_INPUTS}
SELECT {ENTRY_KEY}, type,
    count(*) FILTER (abs(observed.value - computed.value) <= 1e-6) AS matching,
    count(*) FILTER (abs(observed.value - computed.value) > 1e-6) AS differing,
    count(*) FILTER (computed.value IS NULL) AS only_stored,
    count(*) FILTER (observed.value IS NULL) AS only_computed,
    max(abs(observed.value - computed.value)) AS max_difference
FROM observed FULL JOIN computed USING ({FACT_KEY}) WHERE year(date) = 2024 GROUP BY ALL"""

FORECAST_SKILL = f"""{WITH_INPUTS}, errors AS (
    SELECT location, type, lead_days, forecasts.value - observed.value AS miss
    FROM forecasts JOIN observed USING ({FACT_KEY})
)
SELECT location, type, lead_days, count(*) AS pairs, avg(miss) AS bias, avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse
FROM errors GROUP BY ALL"""
