"""Comparisons by place: airports, the city's core and the rest.

``zones`` is the zone lookup ``(zone_id, borough, zone_name, service_zone)``.
A zone without a row there, or with a null ``service_zone``, is neither an
airport nor core.  The lookup has one row per zone of the city, so Spark
broadcasts it by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.cleaning import with_silver_trips

AIRPORT, CORE, UNKNOWN_BOROUGH = "Airport", "Core", "Unknown"


def airport_route_demand(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Demand, fares and minutes per airport, direction, borough of the other end and provider.

    A trip between two airports counts once in each direction.  Trips are
    added up per provider and pair of zones; all else works on these sums.
    """
    pairs = silver.groupBy("provider", "pickup_location_id", "dropoff_location_id").agg(
        F.count("*").alias("n"), F.sum("fare_amount").alias("fares"), F.sum("trip_duration_minutes").alias("minutes")
    )
    totals = pairs.groupBy("provider").agg(F.sum("n").alias("_all"))
    airports = zones.where(F.col("service_zone") == AIRPORT).select(
        F.col("zone_id").alias("airport_zone_id"), F.col("zone_name").alias("airport_name")
    )
    boroughs = zones.select(F.col("zone_id").alias("_zone"), "borough")
    end = lambda name, here, there: F.struct(F.lit(name).alias("direction"), F.col(here).alias("here"), F.col(there).alias("there"))
    ends = F.array(
        end("from", "pickup_location_id", "dropoff_location_id"), end("to", "dropoff_location_id", "pickup_location_id")
    )
    routes = (
        pairs.select("provider", "n", "fares", "minutes", F.inline(ends))
        .join(airports, F.col("here") == F.col("airport_zone_id"))
        .join(boroughs, F.col("there") == F.col("_zone"), "left")
        .groupBy("airport_zone_id", "airport_name", "direction", F.coalesce("borough", F.lit(UNKNOWN_BOROUGH)).alias("borough"), "provider")
        .agg(
            F.sum("n").alias("rides"),
            (F.sum("fares") / F.sum("n")).alias("avg_fare"),
            (F.sum("minutes") / F.sum("n")).alias("avg_duration_min"),
        )
    )
    return routes.join(totals, "provider").select(
        F.col("airport_zone_id").cast("bigint").alias("airport_zone_id"),
        "airport_name",
        "direction",
        "borough",
        "provider",
        "rides",
        (F.col("rides") / F.col("_all") * 100).alias("share_pct"),
        "avg_fare",
        "avg_duration_min",
    )


def route_class_comparison(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Volume, fares, miles and minutes of airport trips, trips within the core and others, per provider."""
    kinds = zones.select("zone_id", "service_zone")
    start, end = kinds.toDF("pickup_location_id", "_from"), kinds.toDF("dropoff_location_id", "_to")
    trips = silver.join(start, "pickup_location_id", "left").join(end, "dropoff_location_id", "left")
    kind = (
        F.when((F.col("_from") == AIRPORT) | (F.col("_to") == AIRPORT), "airport")
        .when((F.col("_from") == CORE) & (F.col("_to") == CORE), "core")
        .otherwise("other")
    )
    classes = trips.groupBy("provider", kind.alias("route_class")).agg(
        F.count("*").alias("rides"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("trip_duration_minutes").alias("avg_duration_min"),
    )
    share = F.col("rides") / F.sum("rides").over(Window.partitionBy("provider")) * 100
    return classes.select(
        "provider", "route_class", "rides", share.alias("share_pct"), "avg_fare", "avg_distance", "avg_duration_min"
    )


AIRPORT_ROUTE_DEMAND_SQL = with_silver_trips("""
SELECT a.zone_id AS airport_zone_id, a.zone_name AS airport_name, e.direction,
       COALESCE(z.borough, 'Unknown') AS borough, e.provider, COUNT(*) AS rides,
       COUNT(*) * 100.0 / ANY_VALUE(p.n) AS share_pct, AVG(e.fare_amount) AS avg_fare,
       AVG(e.trip_duration_minutes) AS avg_duration_min
FROM (SELECT 'from' AS direction, pickup_location_id AS here, dropoff_location_id AS there, * FROM silver_trips
      UNION ALL SELECT 'to', dropoff_location_id, pickup_location_id, * FROM silver_trips) e
JOIN zones a ON a.zone_id = e.here AND a.service_zone = 'Airport'
LEFT JOIN zones z ON z.zone_id = e.there
JOIN (SELECT provider, COUNT(*) AS n FROM silver_trips GROUP BY provider) p ON p.provider = e.provider
GROUP BY ALL
""")

ROUTE_CLASS_COMPARISON_SQL = with_silver_trips("""
SELECT provider, route_class, COUNT(*) AS rides,
       COUNT(*) * 100.0 / SUM(COUNT(*)) OVER (PARTITION BY provider) AS share_pct, AVG(fare_amount) AS avg_fare,
       AVG(trip_distance) AS avg_distance, AVG(trip_duration_minutes) AS avg_duration_min
FROM (SELECT t.*, CASE WHEN a.service_zone = 'Airport' OR b.service_zone = 'Airport' THEN 'airport'
                       WHEN a.service_zone = 'Core' AND b.service_zone = 'Core' THEN 'core' ELSE 'other' END AS route_class
      FROM silver_trips t LEFT JOIN zones a ON a.zone_id = pickup_location_id
      LEFT JOIN zones b ON b.zone_id = dropoff_location_id)
GROUP BY provider, route_class
""")
