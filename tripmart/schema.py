"""Declared schemas of every layer.

Raw files are read with the types their footers carry; the declared raw
schemas below are what cleaning needs from each feed, and every raw scan is
cast to them so that monthly files whose types drifted still stack.
"""

from pyspark.sql import types as T

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("provider", T.StringType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("pickup_location_id", T.IntegerType()),
        T.StructField("dropoff_location_id", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("pickup_hour", T.IntegerType()),
        T.StructField("pickup_day_of_week", T.IntegerType()),
        T.StructField("trip_duration_minutes", T.DoubleType()),
        T.StructField("speed_mph", T.DoubleType()),
    ]
)

SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)

# Columns of the yellow-taxi feed that cleaning reads.  passenger_count is
# declared double because the monthly files disagree (bigint, then double).
YELLOW_RAW_SCHEMA = T.StructType(
    [
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
    ]
)

# Columns of the ride-hail feed that cleaning reads.
FHVHV_RAW_SCHEMA = T.StructType(
    [
        T.StructField("hvfhs_license_num", T.StringType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("trip_miles", T.DoubleType()),
        T.StructField("base_passenger_fare", T.DoubleType()),
        T.StructField("tips", T.DoubleType()),
    ]
)

RIDES_PER_HOUR_SCHEMA = T.StructType(
    [
        T.StructField("provider", T.StringType()),
        T.StructField("trip_date", T.DateType()),
        T.StructField("pickup_hour", T.IntegerType()),
        T.StructField("ride_count", T.LongType()),
        T.StructField("avg_fare", T.DoubleType()),
        T.StructField("avg_distance", T.DoubleType()),
        T.StructField("avg_duration_min", T.DoubleType()),
        T.StructField("total_revenue", T.DoubleType()),
    ]
)

PROVIDER_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("provider", T.StringType()),
        T.StructField("total_rides", T.LongType()),
        T.StructField("avg_fare", T.DoubleType()),
        T.StructField("avg_tip", T.DoubleType()),
        T.StructField("avg_distance_miles", T.DoubleType()),
        T.StructField("avg_duration_min", T.DoubleType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("avg_speed_mph", T.DoubleType()),
    ]
)

TOP_ROUTES_SCHEMA = T.StructType(
    [
        T.StructField("pickup_location_id", T.IntegerType()),
        T.StructField("dropoff_location_id", T.IntegerType()),
        T.StructField("provider", T.StringType()),
        T.StructField("ride_count", T.LongType()),
        T.StructField("avg_fare", T.DoubleType()),
        T.StructField("avg_duration_min", T.DoubleType()),
    ]
)

DOW_DEMAND_SCHEMA = T.StructType(
    [
        T.StructField("pickup_day_of_week", T.IntegerType()),
        T.StructField("provider", T.StringType()),
        T.StructField("ride_count", T.LongType()),
        T.StructField("avg_fare", T.DoubleType()),
    ]
)

# Sums and counts per raw dataset: per provider and hour (hourly is 1) and per route (0).
PARTIAL_SUMS_SCHEMA = T.StructType(
    [
        T.StructField("provider", T.StringType()),
        T.StructField("trip_date", T.DateType()),
        T.StructField("pickup_hour", T.IntegerType()),
        T.StructField("pickup_location_id", T.IntegerType()),
        T.StructField("dropoff_location_id", T.IntegerType()),
        T.StructField("rides", T.LongType()),
        T.StructField("fare_sum", T.DoubleType()),
        T.StructField("fare_n", T.LongType()),
        T.StructField("tip_sum", T.DoubleType()),
        T.StructField("tip_n", T.LongType()),
        T.StructField("distance_sum", T.DoubleType()),
        T.StructField("distance_n", T.LongType()),
        T.StructField("duration_sum", T.DoubleType()),
        T.StructField("duration_n", T.LongType()),
        T.StructField("speed_sum", T.DoubleType()),
        T.StructField("speed_n", T.LongType()),
        T.StructField("hourly", T.IntegerType()),
        T.StructField("dataset", T.StringType()),
    ]
)

GOLD_SCHEMAS = {
    "rides_per_hour": RIDES_PER_HOUR_SCHEMA,
    "provider_summary": PROVIDER_SUMMARY_SCHEMA,
    "top_routes": TOP_ROUTES_SCHEMA,
    "dow_demand": DOW_DEMAND_SCHEMA,
}


def conform(df, schema: T.StructType):
    """Select ``schema``'s columns from ``df`` by name, cast to its types.

    A missing column raises, so a file that lacks a needed column fails
    loudly instead of producing silent nulls.
    """
    from pyspark.sql import functions as F

    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
