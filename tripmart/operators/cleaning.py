"""Raw trips to silver trips.

A raw row is a valid trip only if every rule below holds; a null operand
fails its rule.  The rules, in the order used to name the first failure:

1. ``missing_field`` - both timestamps and both zone ids present
2. ``distance``      - distance > 0
3. ``fare``          - fare > 0 (NaN counts as larger than every number)
4. ``passengers``    - 1 to 6 riders, for feeds that key a passenger count
5. ``duration``      - 1 to 300 minutes, timestamps truncated to seconds
6. ``speed``         - below 100 mph, with 0.001 h added to the duration

Nothing else is cleaned: repeated rows, pickups outside the file's month,
negative tips and huge fares all stay.  Every step is a narrow projection
or filter, so cleaning runs in the scan stage with no shuffle, and the null
checks and comparisons on raw columns reach the Parquet reader as pushed
filters.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.feeds import Feed
from tripmart.functions import day_of_week, duration_minutes, pickup_hour, speed_mph
from tripmart.schema import SILVER_SCHEMA

KEPT = "kept"


@dataclass(frozen=True)
class Thresholds:
    """Limits of the cleaning rules; the defaults are the production values."""

    min_passengers: int = 1
    max_passengers: int = 6
    min_minutes: float = 1
    max_minutes: float = 300
    max_mph: float = 100


DEFAULT_THRESHOLDS = Thresholds()


def standardize(raw: DataFrame, feed: Feed) -> DataFrame:
    """Rename a feed's raw columns to silver names and derive the trip measures.

    Keeps ``riders`` (the unfiltered passenger count, double) for the
    passenger rule.  Columns of ``raw`` whose names start with an underscore
    (such as ``_dataset``, the file a row came from) are carried through.
    One projection, so the plan stays a single narrow step.
    """
    pickup, dropoff, miles = F.col(feed.pickup), F.col(feed.dropoff), F.col(feed.distance)
    riders = F.col(feed.passengers).cast("double") if feed.passengers else F.lit(None).cast("double")
    minutes = duration_minutes(pickup, dropoff)
    return raw.select(
        feed.provider().alias("provider"),
        pickup.alias("pickup_datetime"),
        dropoff.alias("dropoff_datetime"),
        F.col(feed.pickup_zone).alias("pickup_location_id"),
        F.col(feed.dropoff_zone).alias("dropoff_location_id"),
        miles.alias("trip_distance"),
        F.col(feed.fare).alias("fare_amount"),
        feed.tip().alias("tip_amount"),
        riders.alias("riders"),
        pickup_hour(pickup).alias("pickup_hour"),
        day_of_week(pickup).alias("pickup_day_of_week"),
        minutes.alias("trip_duration_minutes"),
        speed_mph(miles, minutes).alias("speed_mph"),
        *[c for c in raw.columns if c.startswith("_")],
    )


def rules(feed: Feed, limits: Thresholds = DEFAULT_THRESHOLDS) -> list[tuple[str, Column]]:
    """Ordered (rule name, predicate) pairs over ``standardize`` columns."""
    out = [
        (
            "missing_field",
            F.col("pickup_datetime").isNotNull()
            & F.col("dropoff_datetime").isNotNull()
            & F.col("pickup_location_id").isNotNull()
            & F.col("dropoff_location_id").isNotNull(),
        ),
        ("distance", F.col("trip_distance") > 0),
        ("fare", F.col("fare_amount") > 0),
    ]
    if feed.passengers:
        out.append(("passengers", F.col("riders").between(limits.min_passengers, limits.max_passengers)))
    out += [
        ("duration", F.col("trip_duration_minutes").between(limits.min_minutes, limits.max_minutes)),
        ("speed", F.col("speed_mph") < limits.max_mph),
    ]
    return out


def outcomes(feed: Feed) -> list[str]:
    """Every outcome a raw row of ``feed`` can have, in rule order, then 'kept'."""
    return [name for name, _ in rules(feed)] + [KEPT]


def to_silver(std: DataFrame) -> DataFrame:
    """Project standardized valid rows onto the silver schema.

    Underscore-prefixed columns carried from the raw rows (such as
    ``_dataset``) follow the silver columns.
    """
    cols = []
    for f in SILVER_SCHEMA.fields:
        src = F.col("riders") if f.name == "passenger_count" else F.col(f.name)
        cols.append(src.cast(f.dataType).alias(f.name))
    return std.select(*cols, *[c for c in std.columns if c.startswith("_")])


def clean(raw: DataFrame, feed: Feed, limits: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Valid trips of ``raw`` in the silver schema, one row per valid raw row."""
    std = standardize(raw, feed)
    valid = reduce(lambda a, b: a & b, [pred for _, pred in rules(feed, limits)])
    return to_silver(std.where(valid))


def first_failed_rule(feed: Feed, limits: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Name of the first rule a standardized row fails, or 'kept'."""
    expr = None
    for name, pred in rules(feed, limits):
        failed = ~F.coalesce(pred, F.lit(False))
        expr = F.when(failed, name) if expr is None else expr.when(failed, name)
    return expr.otherwise(KEPT)


def classify(raw: DataFrame, feed: Feed, limits: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Standardized rows of ``raw`` with an ``outcome`` column (rule name or 'kept')."""
    std = standardize(raw, feed)
    return std.withColumn("outcome", first_failed_rule(feed, limits))


def union_feeds(silvers: Iterable[DataFrame]) -> DataFrame:
    """Stack silver tables by column name, keeping every repeated row."""
    return reduce(lambda a, b: a.unionByName(b), list(silvers))


# DuckDB statement of the valid trips of both feeds, over the four raw
# monthly tables registered under their dataset names.  It states the same
# rules independently of Spark and is used to check ``clean``.
SILVER_TRIPS_SQL = """
WITH yellow_raw AS (
    SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
           PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
           trip_distance, fare_amount, tip_amount, CAST(passenger_count AS DOUBLE) AS riders
    FROM yellow_2024_01
    UNION ALL
    SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
           trip_distance, fare_amount, tip_amount, CAST(passenger_count AS DOUBLE)
    FROM yellow_2024_02
),
fhvhv_raw AS (
    SELECT hvfhs_license_num, pickup_datetime, dropoff_datetime,
           PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
           trip_miles AS trip_distance, base_passenger_fare AS fare_amount, tips
    FROM fhvhv_2024_01
    UNION ALL
    SELECT hvfhs_license_num, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID,
           trip_miles, base_passenger_fare, tips
    FROM fhvhv_2024_02
),
measured AS (
    SELECT 'yellow' AS provider, pickup_datetime, dropoff_datetime, pickup_location_id,
           dropoff_location_id, trip_distance, fare_amount, tip_amount, riders,
           date_diff('second', pickup_datetime, dropoff_datetime) / 60.0 AS minutes
    FROM yellow_raw
    WHERE riders BETWEEN 1 AND 6
    UNION ALL
    SELECT CASE hvfhs_license_num WHEN 'HV0002' THEN 'juno' WHEN 'HV0003' THEN 'uber'
                WHEN 'HV0004' THEN 'via' WHEN 'HV0005' THEN 'lyft' ELSE 'other' END,
           pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
           trip_distance, fare_amount, COALESCE(CAST(tips AS DOUBLE), 0.0), NULL,
           date_diff('second', pickup_datetime, dropoff_datetime) / 60.0
    FROM fhvhv_raw
)
SELECT provider, pickup_datetime, dropoff_datetime,
       CAST(pickup_location_id AS INTEGER) AS pickup_location_id,
       CAST(dropoff_location_id AS INTEGER) AS dropoff_location_id,
       trip_distance, fare_amount, tip_amount,
       CAST(trunc(riders) AS INTEGER) AS passenger_count,
       CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS pickup_day_of_week,
       minutes AS trip_duration_minutes,
       trip_distance / (minutes / 60 + 0.001) AS speed_mph
FROM measured
WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
  AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
  AND trip_distance > 0 AND fare_amount > 0
  AND minutes BETWEEN 1 AND 300
  AND trip_distance / (minutes / 60 + 0.001) < 100
"""


def with_silver_trips(select_sql: str) -> str:
    """Prefix a DuckDB statement over ``silver_trips`` with the silver definition."""
    return f"WITH silver_trips AS ({SILVER_TRIPS_SQL})\n{select_sql}"


CLEAN_YELLOW_SQL = with_silver_trips("SELECT * FROM silver_trips WHERE provider = 'yellow'")
CLEAN_FHVHV_SQL = with_silver_trips("SELECT * FROM silver_trips WHERE provider <> 'yellow'")
SILVER_TRIPS_UNION_SQL = with_silver_trips("SELECT * FROM silver_trips")
