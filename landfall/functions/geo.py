"""Coordinates and distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, regexp_extract, sin, sqrt, when

from landfall.functions.values import as_column

EARTH_RADIUS_M = 6_371_000.0


def _parse_degrees(
    column: Column | str, pos_suffix: str, neg_suffix: str, limit: int
) -> Column:
    text = as_column(column)
    pattern = rf"\A(\d+(?:\.\d+)?)[{pos_suffix}{neg_suffix}]\z"
    degrees = regexp_extract(text, pattern, 1).try_cast("double")
    return when(
        degrees <= limit, degrees * when(text.endswith(neg_suffix), -1).otherwise(1)
    )


def latitude_degrees(column: Column | str = "latitude") -> Column:
    """Parse a latitude such as `44.80N` into signed degrees, or null if invalid."""
    return _parse_degrees(column, "N", "S", 90)


def longitude_degrees(column: Column | str = "longitude") -> Column:
    """Parse a longitude such as `178.77W` into signed degrees, or null if invalid."""
    return _parse_degrees(column, "E", "W", 180)


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the haversine distance in metres between two points given in degrees."""
    lat_term = sin(radians(lat2 - lat1) / 2) ** 2
    lon_term = sin(radians(lon2 - lon1) / 2) ** 2
    haversine = lat_term + cos(radians(lat1)) * cos(radians(lat2)) * lon_term
    return (
        2 * EARTH_RADIUS_M * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def cartesian_m(lat: Column | str, lon: Column | str) -> dict[str, Column]:
    """Convert to Earth-centred `x`, `y` and `z` in metres, avoiding antimeridian wraparound."""
    xy_radius = EARTH_RADIUS_M * cos(radians(lat))
    return {
        "x": xy_radius * cos(radians(lon)),
        "y": xy_radius * sin(radians(lon)),
        "z": EARTH_RADIUS_M * sin(radians(lat)),
    }
