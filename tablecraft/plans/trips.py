"""Delivery-trip jobs over `trips` (driver, date, origin and destination city, distance, fuel)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.columns import ratio_half_up
from tablecraft.operators.aggregates import half_year_improvement
from tablecraft.operators.graph import connected_components, shortest_paths
from tablecraft.operators.joins import round_trips
from tablecraft.sources.tables import read_table


def driver_fuel_efficiency_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers whose mean km per litre in July-December beats January-June (years pooled), with the gain."""
    t = read_table(spark, folder, "trips").where(F.col("fuel_liters").isNotNull() & (F.col("fuel_liters") != 0))
    return half_year_improvement(
        t, "driver_id", F.month("trip_date"), F.col("distance_km") / F.col("fuel_liters"), 2,
        ("first_half_avg", "second_half_avg", "efficiency_gain"),
    )


DRIVER_FUEL_EFFICIENCY_GAIN_SQL = """
WITH h AS (
  SELECT driver_id, avg(distance_km / fuel_liters) FILTER (WHERE month(trip_date) <= 6) AS a,
         avg(distance_km / fuel_liters) FILTER (WHERE month(trip_date) >= 7) AS b
  FROM trips WHERE fuel_liters IS NOT NULL AND fuel_liters <> 0 GROUP BY driver_id
),
g AS (SELECT *, CAST(round(CAST(b - a AS DECIMAL(38,12)), 2) AS DOUBLE) AS efficiency_gain FROM h)
SELECT driver_id, CAST(round(CAST(a AS DECIMAL(38,12)), 2) AS DOUBLE) AS first_half_avg,
       CAST(round(CAST(b AS DECIMAL(38,12)), 2) AS DOUBLE) AS second_half_avg, efficiency_gain
FROM g WHERE a > 0 AND b > 0 AND efficiency_gain > 0
"""


def round_trip_routes(spark: SparkSession, folder: str) -> DataFrame:
    """City pairs driven both ways, with the shortest distance each way and the round trip."""
    return round_trips(
        read_table(spark, folder, "trips"), "origin", "destination", "distance_km", "min",
        ("city_a", "city_b", "a_to_b_km", "b_to_a_km", "round_trip_km"),
    )


ROUND_TRIP_ROUTES_SQL = """
WITH r AS (SELECT origin, destination, min(distance_km) AS km FROM trips WHERE origin <> destination GROUP BY 1, 2)
SELECT a.origin AS city_a, a.destination AS city_b, a.km AS a_to_b_km, b.km AS b_to_a_km, a.km + b.km AS round_trip_km
FROM r a JOIN r b ON a.origin = b.destination AND a.destination = b.origin WHERE a.origin < a.destination
"""


def city_route_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each city with the smallest city name of its connected road network."""
    return connected_components(read_table(spark, folder, "trips"), "origin", "destination", "city", "component")


CITY_ROUTE_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT origin AS a, destination AS b FROM trips UNION SELECT destination, origin FROM trips
),
reach(city, other) AS (
  SELECT a, a FROM e UNION SELECT r.city, e.b FROM reach r JOIN e ON e.a = r.other
)
SELECT city, min(other) AS component FROM reach GROUP BY city
"""


def driver_route_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per driver and directed route: trips, their share of the driver's trips (4 places, half up) and
    whether it is one of the driver's most driven routes (ties kept).

    Trips are counted per (driver, route) map-side first; the per-driver totals and maxima then work
    on those counts, so a busy driver adds one row per route, not per trip.
    """
    t = read_table(spark, folder, "trips")
    routes = t.groupBy("driver_id", "origin", "destination").agg(F.count(F.lit(1)).alias("trips"))
    per_driver = routes.groupBy("driver_id").agg(F.sum("trips").alias("_total"), F.max("trips").alias("_best"))
    return routes.join(per_driver, "driver_id").select(
        "driver_id", "origin", "destination", "trips",
        ratio_half_up("trips", "_total", 4).alias("share"),
        (F.col("trips") == F.col("_best")).alias("is_top"),
    )


DRIVER_ROUTE_SHARE_SQL = """
WITH r AS (SELECT driver_id, origin, destination, count(*) AS trips FROM trips GROUP BY 1, 2, 3),
d AS (SELECT driver_id, sum(trips) AS total, max(trips) AS best FROM r GROUP BY 1)
SELECT r.driver_id, origin, destination, trips, ((2 * trips * 10000 + total) // (2 * total)) / 10000.0 AS share,
       trips = best AS is_top
FROM r JOIN d USING (driver_id)
"""


def city_shortest_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The shortest driving distance between every two cities over the roads driven, through any others, beside
    the direct road's length. Roads have a direction, and the shortest trip gives a road's length."""
    return shortest_paths(
        read_table(spark, folder, "trips"), "origin", "destination", "distance_km", ("from_city", "to_city", "distance_km", "direct_km")
    )
