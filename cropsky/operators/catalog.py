"""The crop catalog: which regions grow which crop, and in which season."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
)

from cropsky.functions.dates import harvest_year
from cropsky.functions.facts import any_null, any_label_too_long
from cropsky.functions.rings import is_valid_ring
from cropsky.operators.joins import fits_broadcast, estimate_row_bytes, with_join_hint
from cropsky.schemas import CATALOG_ENTRY_KEY, REGION_KEY
from cropsky.workspace import materialize_with_metrics

logger = logging.getLogger(__name__)

SKIP_REASONS = ("bad_label", "unknown_crop", "no_polygon", "bad_ring")
FAN_OUT_SALTS = 64


def flatten_catalog(crop_regions: DataFrame) -> DataFrame:
    """Flatten the nested ``location, crop, regions`` catalog to one row per distinct entry."""
    return (
        crop_regions.select("location", "crop", explode("regions").alias("region"))
        .filter(col("region").isNotNull())
        .select("location", "region.sub_location", "region.sub_sub_location", "crop")
        .distinct()
    )


def filter_countries(df: DataFrame, countries: Sequence[str] | None) -> DataFrame:
    """Keep the listed countries, or all if ``None``. Unknown and duplicate names are ignored."""
    return df if countries is None else df.filter(col("location").isin(list(countries)))


def attach_seasons(entries: DataFrame, seasons: DataFrame) -> DataFrame:
    """Add the crop's ``start_month`` and ``end_month``, null for a crop without a season."""
    return entries.join(seasons, "crop", "left").select(
        *CATALOG_ENTRY_KEY, "start_month", "end_month"
    )


def filter_to_seasons(daily_df: DataFrame, seasons: DataFrame) -> DataFrame:
    """Keep rows dated within their crop's season, adding the season months and ``harvest_year``."""
    harvest_year_col = harvest_year(col("date"), col("start_month"), col("end_month"))
    return (
        daily_df.join(seasons, "crop")
        .withColumn("harvest_year", harvest_year_col)
        .filter(col("harvest_year").isNotNull())
    )


def validate_entries(
    entries: DataFrame, seasons: DataFrame, rings: DataFrame
) -> DataFrame:
    """Add each entry's season and a ``status`` that is either ``ok`` or a skip reason."""
    ring_validity = rings.select(
        *REGION_KEY, is_valid_ring(col("coordinates")).alias("usable")
    )
    status = (
        when(
            any_null(CATALOG_ENTRY_KEY) | any_label_too_long(CATALOG_ENTRY_KEY),
            "bad_label",
        )
        .when(isnull("start_month"), "unknown_crop")
        .when(isnull("usable"), "no_polygon")
        .when(~col("usable"), "bad_ring")
        .otherwise("ok")
    )
    return (
        attach_seasons(entries, seasons)
        .join(ring_validity, REGION_KEY, "left")
        .select(*CATALOG_ENTRY_KEY, "start_month", "end_month", status.alias("status"))
    )


class Catalog:
    """A run's validated catalog, materialized once with a size estimate for join planning.

    Attributes:
        entries: The valid entries.
        skipped: The invalid entries, each with its ``status``. Counts per reason are logged.
        rings: The polygon rings of the regions in ``entries``.
    """

    def __init__(self, entries: DataFrame, seasons: DataFrame, rings: DataFrame):
        is_ok = col("status") == "ok"
        validated, metrics = materialize_with_metrics(
            validate_entries(entries, seasons, rings),
            size=F.sum(when(is_ok, estimate_row_bytes(CATALOG_ENTRY_KEY))),
            **{reason: count_if(col("status") == reason) for reason in SKIP_REASONS},
        )
        self._size_bytes = metrics.pop("size") or 0
        if any(metrics.values()):
            logger.warning(
                "skipping catalog entries, which crop_catalog_build lists: %s", metrics
            )
        self.entries = validated.filter(is_ok).select(*CATALOG_ENTRY_KEY)
        self.skipped = validated.filter(~is_ok).select(*CATALOG_ENTRY_KEY, "status")
        self.rings = rings.join(
            with_join_hint(self.entries, self._size_bytes), REGION_KEY, "left_semi"
        )

    def region_crops(self) -> DataFrame:
        """Return the distinct region and crop pairs."""
        return self.entries.select(*REGION_KEY, "crop").distinct()

    def with_crops(self, regional_df: DataFrame) -> DataFrame:
        """Join each regional row to every ``crop`` that its region grows."""
        return regional_df.join(
            with_join_hint(self.region_crops(), self._size_bytes), REGION_KEY
        )

    def fan_out(
        self, daily_df: DataFrame, join_keys: Sequence[str] = REGION_KEY
    ) -> DataFrame:
        """Join each daily row to every catalog entry that matches on ``join_keys``.

        If the catalog is too large to broadcast, the join is salted by date so that a skewed
        region with many entries is still written by many tasks.
        """
        if fits_broadcast(self._size_bytes):
            return daily_df.join(broadcast(self.entries), list(join_keys))
        salts = explode(sequence(lit(0), lit(FAN_OUT_SALTS - 1)))
        return (
            daily_df.withColumn("salt", pmod(unix_date("date"), FAN_OUT_SALTS))
            .join(
                self.entries.withColumn("salt", salts).hint("merge"),
                [*join_keys, "salt"],
            )
            .drop("salt")
        )
