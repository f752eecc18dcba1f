"""Keys and schemas of the tables that the library reads and writes."""

VARIABLES = ("tmax", "tmin", "precip")
TEMPERATURES = ("tmax", "tmin")

CELL_KEY = ["lat", "lon"]
CELL_DAY_KEY = ["variable", "date", *CELL_KEY]
# Window partition key that avoids another shuffle when cell-days are already co-partitioned.
CELL_SERIES_KEY = ["neighbourhood", *CELL_KEY]
REGION_KEY = ["location", "sub_location"]
CATALOG_ENTRY_KEY = [*REGION_KEY, "sub_sub_location", "crop"]
SERIES_KEY = [*CATALOG_ENTRY_KEY, "type"]

FACT_LABELS = ["type", *CATALOG_ENTRY_KEY]
FACT_KEY = ["date", *FACT_LABELS]
EXPORT_KEY = ["ts", *FACT_KEY]
FACT_COLUMNS = [*EXPORT_KEY, "value"]
HISTORY_COLUMNS = ["id", *FACT_COLUMNS]

# Maximum length of the fact table's text columns, in characters.
MAX_LABEL_LENGTH = 50

# Sentinel for rows without a source file. Sorts below every real ``file_id``.
NO_FILE_ID = -(1 << 63)

GRID_SCHEMA = "variable string, date date, lat double, lon double, value double"
GRID_BLOCK_SCHEMA = (
    "variable string, lat double, lon double, first_day int, value array<double>"
)
FACT_SCHEMA = (
    "ts timestamp_ntz, date date, type string, location string, sub_location string, "
    "sub_sub_location string, crop string, value double"
)
HISTORY_SCHEMA = f"id bigint, {FACT_SCHEMA}"

INPUT_SCHEMAS = {
    "grid_tmax": "lat float, lon float, time timestamp_ntz, tmax float",
    "grid_tmin": "lat float, lon float, time timestamp_ntz, tmin float",
    "grid_precip": "lat float, lon float, time timestamp_ntz, precip float",
    "grid_files": "file_id bigint, file_name string, fetched_at timestamp_ntz, content binary",
    "region_polygons": (
        "record_id bigint, location string, sub_location string, coordinates array<array<double>>"
    ),
    "region_files": "file_id bigint, file_name string, content string",
    "crop_regions": (
        "location string, crop string, "
        "regions array<struct<sub_location: string, sub_sub_location: string>>"
    ),
    "crop_seasons": "crop string, start_month int, end_month int",
    "weather_history": HISTORY_SCHEMA,
    "run_facts": FACT_SCHEMA,
    "export_files": "file_id bigint, file_name string, content string",
    "yield_reports": (
        "report_id bigint, crop string, harvest_year int, lat double, lon double, yield_t_ha double"
    ),
}
