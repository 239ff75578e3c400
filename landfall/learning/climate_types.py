"""Cluster stations into climate types by their monthly temperature profiles."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, count, lit

from landfall.functions.stats import settled
from landfall.learning.clustering import best_kmeans
from landfall.model.readings import station_years, yearly_mean
from landfall.periods import MONTH_NAMES
from landfall.schemas import DOUBLE, INT, LONG, STATION_COLUMNS, columns
from landfall.session import materialize
from landfall.sources.tables import TEMPERATURE
from landfall.sources.warehouse import Table, Warehouse

# The mean profile of each cluster of stations.
CLIMATE_TYPES = Table(
    TEMPERATURE,
    "climate_types",
    columns(cluster=INT, stations=LONG, **dict.fromkeys(MONTH_NAMES, DOUBLE)),
)


def station_profiles(readings: DataFrame) -> DataFrame:
    """Return monthly normals in columns `jan` to `dec` for stations that have all twelve."""
    return (
        station_years(readings)
        .groupBy(*STATION_COLUMNS)
        .agg(*_monthly_means())
        .dropna()
    )


def cluster_stations(
    warehouse: Warehouse, readings: DataFrame, num_clusters: int = 6
) -> DataFrame:
    """Return `mean_temp` and `cluster` per fully profiled station. Overwrites `CLIMATE_TYPES`."""
    profiles = materialize(station_profiles(readings)).withColumns(
        {
            "features": array_to_vector(array(*map(settled, MONTH_NAMES))),
            "weight": lit(1.0),
        }
    )
    if profiles.isEmpty():
        clustered = profiles.withColumn("cluster", lit(0))
    else:
        clustered = best_kmeans(profiles, num_clusters).transform(profiles)

    centroids = clustered.groupBy("cluster").agg(
        count("*").alias("stations"), *_monthly_means()
    )
    warehouse.overwrite(CLIMATE_TYPES, centroids)
    return clustered.select(
        *STATION_COLUMNS, yearly_mean().alias("mean_temp"), "cluster"
    )


def _monthly_means() -> list[Column]:
    return [avg(month).alias(month) for month in MONTH_NAMES]
