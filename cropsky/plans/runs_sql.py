"""DuckDB SQL equivalents of the ``runs`` jobs."""

from cropsky.plans.common_sql import FACT_COLUMNS, WITH_INPUTS, retained

CROP_WEATHER_FACTS = f"{WITH_INPUTS} SELECT * FROM computed WHERE year(date) = 2024"

SELECTED_COUNTRIES_RUN = (
    f"{CROP_WEATHER_FACTS} AND location IN ('Velmora', 'Nowhereland')"
)

MULTI_YEAR_BACKFILL = (
    f"{WITH_INPUTS} SELECT * FROM computed WHERE year(date) BETWEEN 2022 AND 2024"
)

# The job assigns arbitrary ids to new rows, so those ids are null here.
TABLE_AFTER_YEARLY_RUN = f"""{WITH_INPUTS}, appended AS (
    SELECT id, id AS old_id, {FACT_COLUMNS} FROM weather_history
    UNION ALL SELECT 9223372036854775807, NULL, * FROM computed WHERE year(date) = 2024
)
SELECT old_id AS id, {FACT_COLUMNS} FROM ({retained("appended")})"""
