"""Listing hotspot detection on a 0.01-degree grid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, explode, lit

from citymart.operators.components import connected_components
from citymart.operators.skew import lookup_join
from citymart.operators.spatial import filter_valid_coordinates
from citymart.scratch import materialize
from citymart.sources.archive import read_table

CELLS_PER_DEGREE = 100
DENSE_CELL_MIN_LISTINGS = 3

# Cell (x, y) is encoded as the id x * _STRIDE + y + _Y_OFFSET, which preserves ordering by x and then y.
_STRIDE = 1 << 16
_Y_OFFSET = _STRIDE // 2
# Edge offsets: a self-loop, which keeps isolated cells, and the four of eight neighbours with a higher id.
_NEIGHBOUR_OFFSETS = [0, 1, _STRIDE - 1, _STRIDE, _STRIDE + 1]


def find_hotspots(
    listings: DataFrame, min_listings: int = DENSE_CELL_MIN_LISTINGS
) -> DataFrame:
    """Count listings and hosts per cluster of adjacent dense cells, identifying each by its lowest-id cell."""
    cell_id_sql = f"floor(lon * {CELLS_PER_DEGREE}) * {_STRIDE} + floor(lat * {CELLS_PER_DEGREE}) + {_Y_OFFSET}"
    points = filter_valid_coordinates(listings).selectExpr(
        f"{cell_id_sql} AS node", "id", "host_id"
    )
    cell_counts = points.groupBy("node").agg(count_distinct("id").alias("n"))
    dense_cells = materialize(
        cell_counts.filter(col("n") >= min_listings).select("node")
    )
    candidate_edges = dense_cells.withColumn(
        "step", explode(lit(_NEIGHBOUR_OFFSETS))
    ).selectExpr("node AS a", "node + step AS b")
    components = materialize(
        connected_components(candidate_edges.join(dense_cells.toDF("b"), "b", "semi"))
    )
    return (
        lookup_join(points, components, ["node"], "inner")
        .groupBy("component", "size")
        .agg(
            count_distinct("id").alias("nb_listings"),
            count_distinct("host_id").alias("nb_hosts"),
        )
        .selectExpr(
            f"floor(component / {_STRIDE}) AS cell_x",
            f"pmod(component, {_STRIDE}) - {_Y_OFFSET} AS cell_y",
            "size AS n_cells",
            "nb_listings",
            "nb_hosts",
        )
    )


def listing_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report contiguous areas of high listing density, regardless of city boundaries."""
    return find_hotspots(read_table(spark, data_dir, "listings"))
