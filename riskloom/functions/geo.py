"""Distance between cardholder and merchant."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, lit, nanvl, radians, sin, sqrt

from riskloom.functions.numbers import as_double, flag

EARTH_RADIUS_KM = 6371.0
EARTH_RADIUS_MILES = 3958.8

# Distances above which a payment is flagged as a location mismatch and as a foreign transaction.
MISMATCH_KM = 80
FOREIGN_KM = 150


def central_angle(lat1_col: str, lon1_col: str, lat2_col: str, lon2_col: str) -> Column:
    """Return the central angle in radians between two points given in degrees, or null if a coordinate is missing."""
    lat1, lon1, lat2, lon2 = (
        radians(as_double(name)) for name in (lat1_col, lon1_col, lat2_col, lon2_col)
    )
    lat_term = sin((lat2 - lat1) / 2) ** 2
    lon_term = cos(lat1) * cos(lat2) * sin((lon2 - lon1) / 2) ** 2
    # For antipodal points, rounding error can push the sum above 1, where asin returns NaN.
    return nanvl(2 * asin(sqrt(F.abs(lat_term + lon_term))), lit(math.pi))


def haversine(
    lat1_col: str,
    lon1_col: str,
    lat2_col: str,
    lon2_col: str,
    radius: float = EARTH_RADIUS_KM,
) -> Column:
    """Return the great-circle distance, in the same unit as ``radius``."""
    return central_angle(lat1_col, lon1_col, lat2_col, lon2_col) * radius


def distance_flags(distance_km: Column) -> dict[str, Column]:
    return {
        "location_mismatch": flag(distance_km > MISMATCH_KM),
        "foreign_transaction": flag(distance_km > FOREIGN_KM),
    }
