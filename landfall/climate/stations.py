"""Station coordinate parsing and nearest-neighbour search."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from landfall.functions.geo import latitude_degrees, longitude_degrees
from landfall.operators.neighbours import nearest_neighbours
from landfall.schemas import STATION_COLUMNS


def with_valid_coordinates(stations: DataFrame) -> DataFrame:
    """Add `lat` and `lon` in signed degrees and drop stations with invalid coordinates."""
    coordinates = {"lat": latitude_degrees(), "lon": longitude_degrees()}
    return stations.withColumns(coordinates).dropna(subset=list(coordinates))


def nearest_stations(readings: DataFrame, k: int = 3) -> DataFrame:
    """Find the `k` nearest neighbours of each station with valid coordinates.

    The search crosses country borders and the date line, and has no distance limit.
    """
    stations = with_valid_coordinates(
        readings.select(*STATION_COLUMNS).dropna().distinct()
    )
    neighbours = nearest_neighbours(
        stations.withColumn("id", struct(*STATION_COLUMNS)), k
    )
    return neighbours.select(
        "id.*",
        "position",
        *(col("neighbour")[name].alias(f"near_{name}") for name in STATION_COLUMNS),
        "distance_m",
    )
