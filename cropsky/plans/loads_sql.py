"""DuckDB reference queries for the ``loads`` jobs."""

from cropsky.plans.common_sql import (
    FACT_COLUMNS,
    FACT_KEY,
    FITS_COLUMN_LIMITS,
    retained,
)


def build_export_sql(facts_table: str) -> str:
    """Build a query for the rows exported from ``facts_table``."""
    key_not_null = " AND ".join(
        f"{name} IS NOT NULL" for name in f"ts, {FACT_KEY}".split(", ")
    )
    return f"""
    SELECT date_trunc('second', ts) AS ts, {FACT_KEY}, avg(value) FILTER (NOT isnan(value)) AS value
    FROM {facts_table} WHERE {key_not_null} GROUP BY ALL"""


FACTS_CSV_EXPORT = build_export_sql("run_facts")

_EXPORT_LINE_PATTERN = r"\|".join(['("(?:[^"]|"")*"|[^"|][^|]*|)'] * 8)
_FIELD_EXTRACT_EXPRS = ", ".join(
    f"regexp_extract(line, '^{_EXPORT_LINE_PATTERN}$', {n})" for n in range(1, 9)
)

FACTS_CSV_LOAD = rf"""
WITH files AS (
    SELECT file_id, regexp_split_to_array(content, '\r?\n') AS lines FROM export_files
), lines AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files
), texts AS (
    SELECT file_id, line_no, [
        CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN [{_FIELD_EXTRACT_EXPRS}]
    ] AS f
    FROM lines WHERE line_no > 1 AND regexp_full_match(line, '{_EXPORT_LINE_PATTERN}')
), typed AS (
    SELECT file_id, line_no, try_strptime(f[1], '%Y-%m-%d %H:%M:%S') AS ts,
        try_cast(f[2] AS DATE) AS date, f[3] AS type, f[4] AS location, f[5] AS sub_location,
        f[6] AS sub_sub_location, f[7] AS crop, try_cast(f[8] AS DOUBLE) AS value, f
    FROM texts
)
SELECT * EXCLUDE (f) FROM typed
WHERE ts::VARCHAR = f[1] AND date::VARCHAR = f[2] AND {FITS_COLUMN_LIMITS} AND (f[8] = ''
    OR (isfinite(value) AND regexp_full_match(f[8], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')))"""

HISTORY_RETENTION = retained("weather_history")

WEATHER_TABLE_REBUILD = (
    f"SELECT {FACT_COLUMNS} FROM weather_history WHERE {FITS_COLUMN_LIMITS}"
)

# The ids the job assigns to new rows are implementation-defined, so they are null here.
TABLE_AFTER_INCREMENTAL_LOAD = f"""
WITH appended AS (
    SELECT [0, id] AS id, id AS old_id, {FACT_COLUMNS} FROM weather_history
    UNION ALL SELECT [1, epoch_us(ts)], NULL, * FROM ({FACTS_CSV_EXPORT}) WHERE {FITS_COLUMN_LIMITS}
)
SELECT old_id AS id, {FACT_COLUMNS} FROM ({retained("appended")})"""

TABLE_AFTER_APPENDING_EXPORTS = f"""
WITH appended AS (
    SELECT [0, id] AS id, id AS old_id, {FACT_COLUMNS} FROM weather_history
    UNION ALL SELECT [1, file_id, line_no], NULL, {FACT_COLUMNS} FROM ({FACTS_CSV_LOAD})
)
SELECT old_id AS id, {FACT_COLUMNS} FROM ({retained("appended")})"""
