"""Spatial distance joins implemented as equi-joins on grid cells."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    collect_list,
    expr,
    get,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from citymart.functions.columns import expand_struct_once
from citymart.functions.geo import (
    EARTH_RADIUS_KM,
    distance_km,
    distance_sql,
    is_valid_position,
)
from citymart.scratch import materialize

# Tolerance added to search radii and distance bounds so that rounding errors never exclude a cell.
_MARGIN_KM = 1e-6

# Target average number of point-place pairs per task.
TASK_PAIRS = 2_000_000


def filter_valid_coordinates(df: DataFrame) -> DataFrame:
    """Keep rows with a valid ``lon`` and ``lat``, first flattening the ``coordinates`` struct if present."""
    flattened = (
        df.select("*", "coordinates.*").drop("coordinates")
        if "coordinates" in df.columns
        else df
    )
    return flattened.filter(is_valid_position())


@dataclass(frozen=True)
class Grid:
    """A global grid of latitude bands, each divided into roughly square cells of side ``cell_km``.

    A cell id stores the band in its upper 32 bits and the column in its lower 32 bits.
    """

    cell_km: float

    def cell(self) -> Column:
        """Return the id of the cell containing a row's ``lon`` and ``lat``."""
        band = self._band("lat")
        return expr(
            self._number(
                band, self._column("lon", self._columns(band)), self._columns(band)
            )
        )

    def cover(self, df: DataFrame, radius_km: float) -> DataFrame:
        """Replicate each row to every ``cell`` that may contain a point within ``radius_km`` of it."""
        angle = (radius_km + _MARGIN_KM) / EARTH_RADIUS_KM
        lat_delta = f"{math.degrees(angle)}D"
        south = self._band(f"greatest(lat - {lat_delta}, -90)")
        north = self._band(f"least(lat + {lat_delta}, 90)")
        lon_delta = f"if(abs(lat) + {lat_delta} >= 90, 180D, degrees(asin({math.sin(angle)}D / cos(radians(lat)))))"
        west, east = (
            self._column(f"lon {sign} _sideways", "_columns") for sign in "-+"
        )
        return (
            df.selectExpr("*", f"{lon_delta} AS _sideways")
            .selectExpr("*", f"explode(sequence({south}, {north})) AS _band")
            .selectExpr("*", f"{self._columns('_band')} AS _columns")
            .selectExpr(
                "*",
                f"explode(sequence({west}, least({east}, {west} + _columns - 1))) AS _column",
            )
            .selectExpr(
                *df.columns, f"{self._number('_band', '_column', '_columns')} AS cell"
            )
        )

    def with_distance_range(self, df: DataFrame) -> DataFrame:
        """Add ``closest_km`` and ``farthest_km``: bounds on the distance from a row to any point in its ``cell``."""
        band = "shiftright(cell, 32)"
        cell_bounds = df.selectExpr(
            "*",
            f"360D / {self._columns(band)} AS _width",
            f"{band} * {self._degrees} - 90 AS _south",
            f"least(_south + {self._degrees}, 90) AS _north",
        )
        center_lat = "(_south + _north) / 2"
        cell_radius = greatest(
            *(
                distance_km("0D", center_lat, "_width / 2", edge)
                for edge in ("_south", "_north")
            )
        )
        center_distance = distance_km(
            "lon", "lat", f"((cell & {2**32 - 1}) + 0.5D) * _width - 180", center_lat
        )
        return cell_bounds.withColumns(
            {"_to_middle": center_distance, "_to_corner": cell_radius}
        ).selectExpr(
            *df.columns,
            f"_to_middle - _to_corner - {_MARGIN_KM}D AS closest_km",
            f"_to_middle + _to_corner + {_MARGIN_KM}D AS farthest_km",
        )

    @property
    def _degrees(self) -> str:
        return f"{math.degrees(self.cell_km / EARTH_RADIUS_KM)}D"

    def _band(self, lat: str) -> str:
        return f"floor(({lat} + 90) / {self._degrees})"

    def _columns(self, band: str) -> str:
        return f"greatest(floor(360 / {self._degrees} * sin(radians(({band} + 0.5D) * {self._degrees}))), 1)"

    def _column(self, lon: str, n_columns: str) -> str:
        return f"floor(({lon} + 180) / 360 * {n_columns})"

    def _number(self, band: str, column: str, n_columns: str) -> str:
        return f"shiftleft({band}, 32) + pmod({column}, {n_columns})"


def join_within_radius(
    points: DataFrame,
    places: DataFrame,
    radius_km: float,
    nearest_only: bool = False,
    spread_by: str | None = None,
) -> DataFrame:
    """Left-join each point to the places within ``radius_km`` of it, adding their ``distance_km``.

    Both inputs must have a valid ``lon`` and ``lat``. Only ``places`` is replicated to neighbouring cells,
    so it should be the smaller side. It is broadcast if its materialized size allows; otherwise adaptive
    query execution splits the partitions of skewed cells.

    With ``nearest_only``, the result has one row per point, joined to its nearest place. Ties go to the
    place that sorts first by its other columns. Places that cannot be the nearest for any point in a cell
    are pruned from that cell, so each point is compared with only a few candidates.

    Otherwise the join fans out, which Spark does not account for when sizing tasks. If ``spread_by`` is set,
    the points are first repartitioned by that column, targeting :data:`TASK_PAIRS` pairs per partition.
    """
    grid = Grid(radius_km / 2.5)
    place_cells = grid.cover(places, radius_km)
    details = [name for name in places.columns if name not in ("lon", "lat")]
    if nearest_only:
        return _join_nearest(points, place_cells, details, grid, radius_km)
    index = materialize(
        place_cells.selectExpr(*details, "cell AS _cell", "lon AS _lon", "lat AS _lat")
    )
    if spread_by:
        cell_counts = points.groupBy(grid.cell().alias("_cell")).count()
        n_pairs = cell_counts.join(index, "_cell").agg(F.sum("count")).first()[0] or 0
        n_partitions = max(
            math.ceil(n_pairs / TASK_PAIRS),
            points.sparkSession.sparkContext.defaultParallelism,
        )
        points = points.repartition(n_partitions, spread_by)
    distance = distance_km("lon", "lat", "_lon", "_lat")
    joined = points.join(
        index, (grid.cell() == col("_cell")) & (distance <= radius_km), "left"
    )
    return joined.select(
        *points.columns,
        *details,
        when(col("_cell").isNotNull(), distance).alias("distance_km"),
    )


def _join_nearest(
    points: DataFrame,
    place_cells: DataFrame,
    details: list[str],
    grid: Grid,
    radius_km: float,
) -> DataFrame:
    """Join each point to its nearest place, using a candidate array per cell to avoid extra rows, sorts or shuffles."""
    upper_bound = least(
        F.min("farthest_km").over(Window.partitionBy("cell")), lit(radius_km)
    )
    pruned = (
        grid.with_distance_range(place_cells)
        .withColumn("bound_km", upper_bound)
        .filter("closest_km <= bound_km")
    )
    # Sort the candidates so that ties are broken deterministically.
    candidates = sort_array(collect_list(struct(*details, "lon", "lat"))).alias(
        "_places"
    )
    index = materialize(pruned.groupBy(col("cell").alias("_cell")).agg(candidates))
    distances = expr(
        f"transform(_places, _place -> {distance_sql('lon', 'lat', '_place.lon', '_place.lat')})"
    )
    with_distances = points.join(index, grid.cell() == col("_cell"), "left").select(
        "*", expand_struct_once(struct(distances.alias("_distances")))
    )
    min_distance = array_min("_distances")
    distance = when(min_distance <= radius_km, min_distance)
    nearest = get("_places", array_position("_distances", distance).cast("int") - 1)
    nearest_columns = (nearest[name].alias(name) for name in details)
    return with_distances.select(
        *points.columns, *nearest_columns, distance.alias("distance_km")
    )
