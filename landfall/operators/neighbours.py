"""Exact k-nearest neighbours on a sphere, with no distance limit or cross join.

Points with equal coordinates are grouped into one *site*. Each site gets a search radius that must
contain its neighbours, then queries a grid with cells about as wide as that radius. Dense regions
therefore use small cells and sparse regions use large cells, all in a single equi-join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    col,
    collect_list,
    collect_set,
    conv,
    explode,
    floor,
    get,
    ifnull,
    lag,
    lit,
    log2,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from landfall.functions.geo import EARTH_RADIUS_M, cartesian_m, great_circle_m
from landfall.operators.joins import join_lookup
from landfall.operators.ranking import range_partition, top_per_group
from landfall.session import materialize

_SITE_COLUMNS = ["lat", "lon"]
_AXES = ("x", "y", "z")
_CELL_COLUMNS = ["level", "cell_x", "cell_y", "cell_z"]
_Z_ORDER_BITS = 21

# Distances are rounded to whole metres, so a tied candidate can be this much farther away.
_TIE_MARGIN_M = 1.01


def nearest_neighbours(points: DataFrame, count: int) -> DataFrame:
    """Find the `count` nearest neighbours of each point (`id`, `lat`, `lon`), excluding itself.

    Returns `id`, a 1-based `position`, `neighbour` and the great-circle `distance_m` in whole
    metres. Ties are broken by the lower id.
    """
    points = materialize(
        points.select("id", "lat", _normalize_longitude().alias("lon"))
    )

    # Only a site's lowest ids can be neighbours. Keep one extra, as one may be the query point.
    top_points = top_per_group(points, _SITE_COLUMNS, ["id"], count + 1)
    sites = top_points.groupBy(*_SITE_COLUMNS).agg(collect_list("id").alias("ids"))
    sites = materialize(
        _with_search_radius(sites.withColumns(cartesian_m(*_SITE_COLUMNS)), count)
    )

    distance_m = great_circle_m(*map(col, ("asker.lat", "asker.lon", *_SITE_COLUMNS)))
    candidates = _find_sites_within_radius(sites).select(
        "asker.lat",
        "asker.lon",
        floor(distance_m + 0.5).alias("distance_m"),
        explode("ids").alias("neighbour"),
    )
    closest = (
        top_per_group(candidates, _SITE_COLUMNS, ["distance_m", "neighbour"], count + 1)
        .groupBy(*_SITE_COLUMNS)
        .agg(
            sort_array(collect_list(struct("distance_m", "neighbour"))).alias("closest")
        )
    )
    neighbours = F.slice(
        F.filter("closest", lambda x: x.neighbour != col("id")), 1, count
    )
    return (
        join_lookup(points, materialize(closest), _SITE_COLUMNS, "inner")
        .select("id", posexplode(neighbours).alias("place", "near"))
        .select(
            "id",
            (col("place") + 1).alias("position"),
            "near.neighbour",
            "near.distance_m",
        )
    )


def _normalize_longitude() -> Column:
    """Normalize equivalent longitudes: use 0 at the poles and map -180 to 180."""
    lon = col("lon")
    return when(F.abs("lat") == 90, 0.0).when(lon == -180, 180.0).otherwise(lon)


def _with_search_radius(sites: DataFrame, count: int) -> DataFrame:
    """Add `reach`, a Euclidean search radius that contains at least `count` other sites.

    Any other sites would give a valid upper bound. Adjacent sites on a Z-order curve give a tight
    one: it never exceeds the diagonal of the smallest octree cell that contains enough sites.
    """
    z_order_window = Window.partitionBy("slice").orderBy("curve", *_SITE_COLUMNS)
    coordinates = struct(*_AXES)
    offsets = [offset for offset in range(-count, count + 1) if offset]
    adjacent_sites = array(
        *(lag(coordinates, offset).over(z_order_window) for offset in offsets)
    )
    kth_distance = get(array_sort(transform("beside", _chord_distance_m)), count - 1)
    return (
        range_partition(
            sites.withColumn("curve", _z_order()), ["curve", *_SITE_COLUMNS]
        )
        .withColumn("beside", adjacent_sites)
        .withColumn(
            "reach", ifnull(kth_distance, lit(2 * EARTH_RADIUS_M)) + _TIE_MARGIN_M
        )
        .withColumn("level", ceil(log2(2 * col("reach"))).cast("int"))
        .drop("curve", "slice", "beside")
    )


def _find_sites_within_radius(sites: DataFrame) -> DataFrame:
    """Pair each query site (`asker`) with every site within its search radius.

    Cells at level n are 2^n metres wide, so a query probes at most eight. Each cell receives few
    queries, because densely packed sites have a small radius and query a finer level.
    """
    probes = sites.select(
        "level", struct(*_SITE_COLUMNS, *_AXES, "reach").alias("asker")
    )
    for axis in _AXES:
        centre = col("asker")[axis]
        radius = col("asker.reach")
        cells = sequence(_cell_index(centre - radius), _cell_index(centre + radius))
        probes = probes.withColumn(f"cell_{axis}", explode(cells))

    levels = sites.agg(collect_set("level")).first()[0]
    indexed_sites = sites.withColumn(
        "level", explode(lit(levels).cast("array<int>"))
    ).withColumns({f"cell_{axis}": _cell_index(col(axis)) for axis in _AXES})
    candidate_pairs = join_lookup(indexed_sites, probes, _CELL_COLUMNS, "inner")
    return candidate_pairs.filter(_chord_distance_m(col("asker")) <= col("asker.reach"))


def _cell_index(coordinate: Column) -> Column:
    return floor(coordinate / F.pow(2.0, "level"))


def _chord_distance_m(other: Column) -> Column:
    return sqrt(sum((other[axis] - col(axis)) ** 2 for axis in _AXES))


def _z_order() -> Column:
    """Interleave the bits of x, y and z. Parsing binary as octal spaces the bits three apart."""
    steps_per_metre = (2**_Z_ORDER_BITS - 1) / (2 * EARTH_RADIUS_M)
    quantized = [
        floor((col(axis) + EARTH_RADIUS_M) * steps_per_metre) for axis in _AXES
    ]
    return sum(
        conv(F.bin(coord), 8, 10).cast("bigint") * 2**bit
        for bit, coord in enumerate(quantized)
    )
