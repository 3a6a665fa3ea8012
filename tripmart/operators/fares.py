"""What trips cost: an estimate before the trip, and a fair comparison between providers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.cleaning import with_silver_trips

# Distance classes per doubling of the distance.
CLASSES = 3
# Miles added to a trip for what its fare has besides the distance.
BASE_MILES = 1.5


def known_trips(trips: DataFrame, first: str, start: str) -> DataFrame:
    """Trips from ``first`` until before ``start`` whose fare is a finite number."""
    at, fare = F.col("pickup_datetime"), F.col("fare_amount")
    inside = (at >= F.lit(first).cast("timestamp_ntz")) & (at < F.lit(start).cast("timestamp_ntz"))
    return trips.where(inside & ~F.isnan(fare) & (fare < float("inf")))


def upfront_fare_estimate(trips: DataFrame, first: str, start: str, end: str) -> DataFrame:
    """Estimated fares of the trips from ``start`` until before ``end``, learned from those since ``first``.

    The estimate is the median fare that the provider took for about the same
    distance, or its median fare per mile where there was no such trip.  Both
    are exact medians, so they depend on the known trips alone.  The table of
    medians has a few dozen distances per provider and goes to every task.
    """
    miles = F.col("trip_distance")
    distance = F.floor(F.log2(miles) * CLASSES).alias("distance_class")
    known = known_trips(trips, first, start).select("provider", "fare_amount", miles, distance)
    rates = known.groupBy("provider").agg(F.median(F.round(F.col("fare_amount") / (miles + BASE_MILES), 4)).alias("rate"))
    classes = known.groupBy("provider", "distance_class").agg(F.median("fare_amount").alias("usual"))
    at = F.col("pickup_datetime")
    asked = trips.where((at >= F.lit(start).cast("timestamp_ntz")) & (at < F.lit(end).cast("timestamp_ntz")))
    asked = asked.withColumn("distance_class", distance).join(F.broadcast(rates), "provider")
    asked = asked.join(F.broadcast(classes), ["provider", "distance_class"], "left")
    # A rate of cheap trips may round to nothing; a cent a mile is the least.
    by_mile = F.greatest("rate", F.lit(0.01)) * (miles + BASE_MILES)
    columns = ["provider", "pickup_datetime", "pickup_location_id", "dropoff_location_id", "trip_distance", "fare_amount"]
    return asked.select(*columns, F.coalesce("usual", by_mile).alias("estimated_fare"))


def estimate_quality(trips: DataFrame, first: str, start: str, end: str) -> DataFrame:
    """Median error of the estimates beside that of quoting each provider's median fare."""
    quotes = known_trips(trips, first, start).groupBy("provider").agg(F.median("fare_amount").alias("quote"))
    made = upfront_fare_estimate(trips, first, start, end).join(F.broadcast(quotes), "provider")
    error = lambda guess: F.percentile_approx(F.abs(F.col(guess) - F.col("fare_amount")), 0.5)
    finite = ~F.isnan("fare_amount") & (F.col("fare_amount") < float("inf"))
    return made.where(finite).agg(error("estimated_fare").alias("estimate_error"), error("quote").alias("median_fare_error"))


def like_for_like_fares(trips: DataFrame) -> DataFrame:
    """Mean fares of every two providers on the same routes at the same hours.

    Trips are added up per provider, route and hour first.  Of a route and hour
    only the few providers that serve it are compared.
    """
    cell = ["pickup_location_id", "dropoff_location_id", "pickup_hour"]
    sums = trips.groupBy(*cell, "provider").agg(F.count("*").alias("n"), F.sum("fare_amount").alias("fares"))
    served = sums.groupBy(*cell).agg(F.collect_list(F.struct("provider", "n", "fares")).alias("all")).where(F.size("all") > 1)
    pairs = served.select("all", F.explode("all").alias("own")).select("own", F.explode("all").alias("other"))
    pairs = pairs.where("own.provider <> other.provider")
    own, other = F.sum("own.fares"), F.sum(F.col("own.n") * F.col("other.fares") / F.col("other.n"))
    found = pairs.groupBy(F.col("own.provider").alias("provider"), F.col("other.provider").alias("other_provider")).agg(
        F.sum("own.n").alias("matched_rides"),
        (own / F.sum("own.n")).alias("own_avg_fare"),
        (other / F.sum("own.n")).alias("other_avg_fare"),
    )
    return found.withColumn("gap_pct", (F.col("other_avg_fare") / F.col("own_avg_fare") - 1) * 100)


# DuckDB statement of the same result.
LIKE_FOR_LIKE_FARES_SQL = with_silver_trips("""
, cells AS (
    SELECT provider, pickup_location_id AS a, dropoff_location_id AS b, pickup_hour AS h, AVG(fare_amount) AS fare
    FROM silver_trips GROUP BY ALL
),
matched AS (
    SELECT t.provider, c.provider AS other_provider, t.fare_amount, c.fare
    FROM silver_trips t JOIN cells c ON t.pickup_location_id = c.a AND t.dropoff_location_id = c.b
         AND t.pickup_hour = c.h AND t.provider <> c.provider
)
SELECT provider, other_provider, COUNT(*) AS matched_rides, AVG(fare_amount) AS own_avg_fare, AVG(fare) AS other_avg_fare,
       (AVG(fare) / AVG(fare_amount) - 1) * 100 AS gap_pct
FROM matched GROUP BY 1, 2
""")
