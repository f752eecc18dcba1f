"""Built-in catalog of the US states that grow wheat and corn."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from cropsky.schemas import INPUT_SCHEMAS

# Season (start month, end month) for hard red winter, soft red winter and hard red spring
# wheat, and for corn.
US_SEASONS = {"HRW": (8, 7), "SRW": (8, 7), "HRS": (3, 10), "corn": (10, 9)}

# The states that grow each crop.
US_STATES = {
    "HRW": [
        "Colorado",
        "Kansas",
        "Montana",
        "Nebraska",
        "Oklahoma",
        "South Dakota",
        "Texas",
    ],
    "SRW": [
        "Alabama",
        "Arkansas",
        "Georgia",
        "Illinois",
        "Indiana",
        "Kentucky",
        "Michigan",
        "Mississippi",
        "Missouri",
        "North Carolina",
        "Ohio",
        "South Carolina",
        "Tennessee",
        "Virginia",
    ],
    "HRS": ["Minnesota", "Montana", "North Dakota", "South Dakota"],
    "corn": [
        "Illinois",
        "Indiana",
        "Iowa",
        "Minnesota",
        "Missouri",
        "Nebraska",
        "North Dakota",
        "Ohio",
        "South Dakota",
    ],
}


def build_catalog_tables(
    spark: SparkSession,
    country: str = "US",
    states: Mapping[str, Sequence[str]] = US_STATES,
    seasons: Mapping[str, tuple[int, int]] = US_SEASONS,
) -> dict[str, DataFrame]:
    """Build the ``crop_regions`` and ``crop_seasons`` input tables for one country."""
    rows_by_table = {
        "crop_regions": [
            (country, crop, [(state, "") for state in states[crop]]) for crop in states
        ],
        "crop_seasons": [(crop, *months) for crop, months in seasons.items()],
    }
    return {
        table: spark.createDataFrame(rows_by_table[table], INPUT_SCHEMAS[table])
        for table in rows_by_table
    }
