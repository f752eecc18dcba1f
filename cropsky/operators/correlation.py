"""Pairwise weather correlation between the regions of a country.

The output has one row per region pair, but pairs are never generated per day. Each region's time
series is packed into one row, and blocks of those rows are correlated using matrix products of
bounded size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    explode,
    lit,
    month,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from cropsky.operators.packing import pack_series, to_series_matrix
from cropsky.operators.series import MIN_DEVIATION
from cropsky.schemas import REGION_KEY
from cropsky.workspace import materialize, register_pickle_by_value

REGIONS_PER_BLOCK = 256

# A variance this small relative to the mean square is floating-point cancellation error.
_RELATIVE_TOLERANCE = 1e-13
_COUNTRY_KEYS = ["type", "location"]
_SCHEMA = (
    "type string, location string, sub_location_a string, sub_location_b string, days int, "
    "correlation double"
)


def region_anomalies(facts: DataFrame) -> DataFrame:
    """Compute each region's daily mean across entries, minus its mean for that calendar month."""
    series_key = ["type", *REGION_KEY]
    month_window = Window.partitionBy(*series_key, month("date"))
    return (
        facts.groupBy(*series_key, "date")
        .agg(avg("value").alias("value"))
        .repartition(*series_key)
        .withColumn("value", col("value") - avg("value").over(month_window))
    )


def region_correlations(anomalies: DataFrame, min_days: int = 60) -> DataFrame:
    """Compute the Pearson correlation of each region pair in a country over their shared dates."""
    register_pickle_by_value()
    packed_series = materialize(pack_series(anomalies, ["type", *REGION_KEY]))
    num_blocks = ceil(count("*") / REGIONS_PER_BLOCK).alias("blocks")
    block_pairs = (
        packed_series.join(
            packed_series.groupBy(*_COUNTRY_KEYS).agg(num_blocks), _COUNTRY_KEYS
        )
        .withColumn("block", pmod(xxhash64("sub_location"), col("blocks")))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn("meeting", sort_array(array("block", "partner")))
    )

    def correlate_block_pair(regions: pa.Table) -> pa.Table:
        regions = regions.sort_by("sub_location")
        shared_days, correlation = _pairwise_correlation(to_series_matrix(regions))
        pair_mask = (
            regions["block"].to_numpy()[:, None] == regions["partner"].to_numpy()
        )
        idx_a, idx_b = np.nonzero(np.triu(pair_mask & (shared_days >= min_days), k=1))
        return (
            regions.select(_COUNTRY_KEYS)
            .take(idx_a)
            .append_column("sub_location_a", regions["sub_location"].take(idx_a))
            .append_column("sub_location_b", regions["sub_location"].take(idx_b))
            .append_column("days", pa.array(shared_days[idx_a, idx_b].astype(np.int32)))
            .append_column(
                "correlation", pa.array(correlation[idx_a, idx_b], from_pandas=True)
            )
        )

    return block_pairs.groupBy(*_COUNTRY_KEYS, "meeting").applyInArrow(
        correlate_block_pair, _SCHEMA
    )


def _pairwise_correlation(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of shared non-NaN columns and the correlation for each pair of rows."""
    valid_mask = (~np.isnan(matrix)).astype(float)
    values = np.nan_to_num(matrix)
    shared_days = valid_mask @ valid_mask.T
    divisor = np.maximum(shared_days, 1)
    mean = values @ valid_mask.T / divisor
    mean_square = values**2 @ valid_mask.T / divisor
    variance = mean_square - mean**2
    variance[variance < MIN_DEVIATION**2 + _RELATIVE_TOLERANCE * mean_square] = np.nan
    covariance = values @ values.T / divisor - mean * mean.T
    return shared_days, np.clip(covariance / np.sqrt(variance * variance.T), -1, 1)
