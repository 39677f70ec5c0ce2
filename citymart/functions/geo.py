"""Geospatial helpers for coordinates in degrees on a spherical Earth. Arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371.0


def is_valid_position(lon: str = "lon", lat: str = "lat") -> Column:
    return expr(f"{lon} BETWEEN -180 AND 180 AND {lat} BETWEEN -90 AND 90")


def distance_km(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> Column:
    """Compute great-circle distance with the haversine formula, which stays accurate down to a few metres."""
    return expr(distance_sql(lon_a, lat_a, lon_b, lat_b))


def distance_sql(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> str:
    """Return :func:`distance_km` as a SQL string, for use inside a SQL lambda."""
    lat_term = f"pow(sin(radians(({lat_b}) - ({lat_a})) / 2), 2)"
    lon_term = f"cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians(({lon_b}) - ({lon_a})) / 2), 2)"
    return f"{2 * EARTH_RADIUS_KM}D * asin(sqrt(least({lat_term} + {lon_term}, 1D)))"
