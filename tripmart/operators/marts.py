"""Gold aggregates over silver trips.

Each mart is one ``groupBy().agg()``: Spark runs a partial aggregate in the
scan stage and a final aggregate after a shuffle of at most one row per
group and map task, so a hot provider or zone (a third of all rows) is
absorbed before the exchange.  Group keys are bounded by the calendar,
providers and zones, never by the trip count.  Values are unrounded; a NaN
fare makes its group's fare mean and sum NaN.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import trip_date
from tripmart.operators.cleaning import with_silver_trips

# Routes kept in the stored route table, across all providers together.
TOP_ROUTES_LIMIT = 500

ROUTE_KEYS = ("pickup_location_id", "dropoff_location_id", "provider")


def _rides() -> F.Column:
    return F.count(F.lit(1))


def rides_per_hour(silver: DataFrame) -> DataFrame:
    """Trips and fares per provider, pickup date and pickup hour.

    A trip belongs to its pickup time; hours without trips have no row.
    """
    return silver.groupBy(
        "provider", trip_date("pickup_datetime").alias("trip_date"), "pickup_hour"
    ).agg(
        _rides().alias("ride_count"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("trip_duration_minutes").alias("avg_duration_min"),
        F.sum("fare_amount").alias("total_revenue"),
    )


def provider_summary(silver: DataFrame) -> DataFrame:
    """All-time totals and means per provider.

    ``avg_tip`` skips null tips; ``total_revenue`` is fares only;
    ``avg_speed_mph`` is the mean of per-trip speeds.
    """
    return silver.groupBy("provider").agg(
        _rides().alias("total_rides"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("tip_amount").alias("avg_tip"),
        F.avg("trip_distance").alias("avg_distance_miles"),
        F.avg("trip_duration_minutes").alias("avg_duration_min"),
        F.sum("fare_amount").alias("total_revenue"),
        F.avg("speed_mph").alias("avg_speed_mph"),
    )


def all_routes(silver: DataFrame) -> DataFrame:
    """Every directional route and provider with its trips, mean fare and duration."""
    return silver.groupBy(*ROUTE_KEYS).agg(
        _rides().alias("ride_count"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_duration_minutes").alias("avg_duration_min"),
    )


def top_routes(silver: DataFrame, limit: int = TOP_ROUTES_LIMIT) -> DataFrame:
    """The ``limit`` busiest route-provider groups overall.

    Ties at the cut go to the smaller keys.  Planned as a bounded top-k
    (``TakeOrderedAndProject``): each task keeps ``limit`` rows, so the
    single final merge reads at most ``limit`` rows per task.
    """
    return all_routes(silver).orderBy(F.desc("ride_count"), *ROUTE_KEYS).limit(limit)


def dow_demand(silver: DataFrame) -> DataFrame:
    """Trips (totals, not per-day means) and mean fare per pickup weekday and provider."""
    return silver.groupBy("pickup_day_of_week", "provider").agg(
        _rides().alias("ride_count"),
        F.avg("fare_amount").alias("avg_fare"),
    )


def gold_tables(silver: DataFrame) -> dict[str, DataFrame]:
    """The four gold tables by their stored names, each its own aggregate of silver."""
    return {
        "rides_per_hour": rides_per_hour(silver),
        "provider_summary": provider_summary(silver),
        "top_routes": top_routes(silver),
        "dow_demand": dow_demand(silver),
    }


HOURLY_GRAIN = ("provider", "trip_date", "pickup_hour")
_BASE_KEYS = ("provider", "trip_date", "pickup_hour", "pickup_location_id", "dropoff_location_id")
_MEASURES = (
    ("fare", "fare_amount"),
    ("tip", "tip_amount"),
    ("distance", "trip_distance"),
    ("duration", "trip_duration_minutes"),
    ("speed", "speed_mph"),
)


def gold_base(silver: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Silver aggregated once at two grains: per provider and hour, and per route.

    One ``GROUPING SETS`` aggregate, so silver is scanned and shuffled once
    for all four gold tables.  Rows carry counts and sums (with the count of
    non-null values of each measure), from which every gold mean is a ratio.
    ``hourly`` is 1 on provider-hour rows and 0 on route rows.  Columns in
    ``by`` (such as the source dataset) are added to both grains, so partial
    sums of separate sources can be stored apart and added up later
    (``regroup_base``).  The size is bounded by sources, providers, calendar
    hours and zone pairs.
    """
    keyed = silver.withColumn("trip_date", trip_date("pickup_datetime"))
    sums = []
    for name, column in _MEASURES:
        sums += [F.sum(column).alias(f"{name}_sum"), F.count(column).alias(f"{name}_n")]
    grains = [list(by) + list(HOURLY_GRAIN), list(by) + list(ROUTE_KEYS)]
    return keyed.groupingSets(grains, *by, *_BASE_KEYS).agg(
        _rides().alias("rides"), *sums, F.grouping("pickup_location_id").cast("int").alias("hourly")
    )


def regroup_base(base: DataFrame) -> DataFrame:
    """Add up partial sums of several sources into one ``gold_base`` without source keys."""
    cols = ["rides"] + [f"{m}_{part}" for m, _ in _MEASURES for part in ("sum", "n")]
    return base.groupBy("hourly", *_BASE_KEYS).agg(*[F.sum(c).alias(c) for c in cols])


def _mean(name: str) -> F.Column:
    """Mean of a measure from its sum and its count of non-null values."""
    return F.col(f"{name}_sum") / F.col(f"{name}_n")


def _regroup(rows: DataFrame, *keys) -> DataFrame:
    cols = ["rides"] + [f"{m}_{part}" for m, _ in _MEASURES for part in ("sum", "n")]
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in cols])


def gold_from_base(base: DataFrame) -> dict[str, DataFrame]:
    """The four gold tables derived from a ``gold_base`` without source keys (see ``regroup_base``)."""
    hourly = base.where(F.col("hourly") == 1)
    routes = base.where(F.col("hourly") == 0)
    per_hour = hourly.select(
        *HOURLY_GRAIN,
        F.col("rides").alias("ride_count"),
        _mean("fare").alias("avg_fare"),
        _mean("distance").alias("avg_distance"),
        _mean("duration").alias("avg_duration_min"),
        F.col("fare_sum").alias("total_revenue"),
    )
    per_provider = _regroup(hourly, "provider").select(
        "provider",
        F.col("rides").alias("total_rides"),
        _mean("fare").alias("avg_fare"),
        _mean("tip").alias("avg_tip"),
        _mean("distance").alias("avg_distance_miles"),
        _mean("duration").alias("avg_duration_min"),
        F.col("fare_sum").alias("total_revenue"),
        _mean("speed").alias("avg_speed_mph"),
    )
    per_weekday = _regroup(
        hourly.withColumn("pickup_day_of_week", F.dayofweek("trip_date")), "pickup_day_of_week", "provider"
    ).select(
        "pickup_day_of_week",
        "provider",
        F.col("rides").alias("ride_count"),
        _mean("fare").alias("avg_fare"),
    )
    busiest = (
        routes.select(
            *ROUTE_KEYS,
            F.col("rides").alias("ride_count"),
            _mean("fare").alias("avg_fare"),
            _mean("duration").alias("avg_duration_min"),
        )
        .orderBy(F.desc("ride_count"), *ROUTE_KEYS)
        .limit(TOP_ROUTES_LIMIT)
    )
    return {
        "rides_per_hour": per_hour,
        "provider_summary": per_provider,
        "top_routes": busiest,
        "dow_demand": per_weekday,
    }


# DuckDB statements of the gold tables over the raw monthly tables.
RIDES_PER_HOUR_SQL = with_silver_trips("""
SELECT provider, CAST(pickup_datetime AS DATE) AS trip_date, pickup_hour,
       COUNT(*) AS ride_count, AVG(fare_amount) AS avg_fare, AVG(trip_distance) AS avg_distance,
       AVG(trip_duration_minutes) AS avg_duration_min, SUM(fare_amount) AS total_revenue
FROM silver_trips GROUP BY 1, 2, 3
""")

PROVIDER_SUMMARY_SQL = with_silver_trips("""
SELECT provider, COUNT(*) AS total_rides, AVG(fare_amount) AS avg_fare, AVG(tip_amount) AS avg_tip,
       AVG(trip_distance) AS avg_distance_miles, AVG(trip_duration_minutes) AS avg_duration_min,
       SUM(fare_amount) AS total_revenue, AVG(speed_mph) AS avg_speed_mph
FROM silver_trips GROUP BY provider
""")

ALL_ROUTES_SQL = with_silver_trips("""
SELECT pickup_location_id, dropoff_location_id, provider, COUNT(*) AS ride_count,
       AVG(fare_amount) AS avg_fare, AVG(trip_duration_minutes) AS avg_duration_min
FROM silver_trips GROUP BY 1, 2, 3
""")

TOP_ROUTES_SQL = with_silver_trips("""
SELECT pickup_location_id, dropoff_location_id, provider, COUNT(*) AS ride_count,
       AVG(fare_amount) AS avg_fare, AVG(trip_duration_minutes) AS avg_duration_min
FROM silver_trips GROUP BY 1, 2, 3
ORDER BY ride_count DESC, pickup_location_id, dropoff_location_id, provider
LIMIT 500
""")

DOW_DEMAND_SQL = with_silver_trips("""
SELECT pickup_day_of_week, provider, COUNT(*) AS ride_count, AVG(fare_amount) AS avg_fare
FROM silver_trips GROUP BY 1, 2
""")
