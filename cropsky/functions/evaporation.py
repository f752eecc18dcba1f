"""Temperature-based estimation of potential evapotranspiration.

The formulas follow Allen et al. 1998, FAO Irrigation and Drainage Paper 56, equations 21 to 25
and 52.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    acos,
    cos,
    dayofyear,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    tan,
)

# Solar constant in MJ/m^2/min, and the factor converting MJ/m^2 to mm of equivalent evaporation.
SOLAR_CONSTANT = 0.0820
MM_PER_MEGAJOULE = 0.408


def extraterrestrial_radiation(lat: Column, day: Column) -> Column:
    """Compute daily extraterrestrial radiation in MJ/m^2, handling polar day and night."""
    lat_rad = radians(lat)
    day_angle = dayofyear(day) * math.tau / 365
    decl = 0.409 * sin(day_angle - 1.39)
    inverse_sun_distance = 1 + 0.033 * cos(day_angle)
    sunset_angle = acos(least(greatest(-tan(lat_rad) * tan(decl), lit(-1)), lit(1)))
    sin_term = sunset_angle * sin(lat_rad) * sin(decl)
    cos_term = sin(sunset_angle) * cos(lat_rad) * cos(decl)
    return (
        24
        * 60
        / math.pi
        * SOLAR_CONSTANT
        * inverse_sun_distance
        * (sin_term + cos_term)
    )


def potential_evapotranspiration(
    tmax: Column, tmin: Column, lat: Column, day: Column
) -> Column:
    """Compute the Hargreaves estimate in mm. Zero if the mean is below -17.8 C or tmin > tmax."""
    mean_term = greatest((tmax + tmin) / 2 + 17.8, lit(0))
    range_term = sqrt(greatest(tmax - tmin, lit(0)))
    return (
        0.0023
        * mean_term
        * range_term
        * MM_PER_MEGAJOULE
        * extraterrestrial_radiation(lat, day)
    )
