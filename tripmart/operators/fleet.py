"""How trips overlap in time: rides that could have been shared, and trips on the road at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import micros_between, share_pct
from tripmart.operators.cleaning import with_silver_trips

MINUTE = 60_000_000
HOUR = 60 * MINUTE

# The columns of a silver trip from which the others follow.
TRIP_COLUMNS = (
    "provider",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "passenger_count",
)

def epoch() -> Column:
    """The instant from which wall-clock times are counted here."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_micros(ts: str) -> Column:
    """Microseconds of a wall-clock time since ``epoch``."""
    return micros_between(epoch(), ts)


def poolable_trips(trips: DataFrame, minutes: int = 5) -> DataFrame:
    """Trips per provider and pickup hour for which another left on the same route within ``minutes``.

    Trips equal in every column count once.  The partner that matters is the
    next one before or after, so each route is read in the order of pickups and
    no trip is joined with others.  Routes are cut into hours to spread busy
    ones over many tasks; trips near a cut are also shown to the neighbouring
    hour, where they serve as partners but aren't counted.
    """
    reach = minutes * MINUTE
    at = F.col("at")
    shown = F.array_distinct(F.array(F.floor(at / HOUR), F.floor((at - reach) / HOUR), F.floor((at + reach) / HOUR)))
    sliced = trips.select(*TRIP_COLUMNS, "pickup_hour", wall_micros("pickup_datetime").alias("at"))
    sliced = sliced.select("*", F.explode(shown).alias("slice"))
    route = ["provider", "pickup_location_id", "dropoff_location_id", "slice"]
    # Copies of a trip meet where its neighbours are, so one shuffle serves both steps.
    once = sliced.repartition(*route).dropDuplicates([*TRIP_COLUMNS, "slice"])
    order = Window.partitionBy(*route).orderBy("at")
    near = (at - F.lag("at").over(order) <= reach) | (F.lead("at").over(order) - at <= reach)
    own = once.withColumn("poolable", F.coalesce(near, F.lit(False))).where(F.floor(at / HOUR) == F.col("slice"))
    counts = own.groupBy("provider", "pickup_hour").agg(F.count("*").alias("rides"), F.count_if("poolable").alias("poolable_rides"))
    return counts.withColumn("poolable_pct", share_pct("poolable_rides", "rides"))


def trips_under_way(trips: DataFrame) -> DataFrame:
    """Greatest and mean number of simultaneous trips per provider and calendar hour.

    A trip is under way from its pickup until just before its dropoff.  It is
    cut at full hours, so each hour is counted on its own, whatever happened
    before.  Starts and ends at the same instant are added up first: that
    leaves one row per instant, however many trips an hour has.
    """
    start, end = F.col("start"), F.col("end")
    hours = F.sequence(F.floor(start / HOUR), F.floor((end - 1) / HOUR))
    pieces = trips.select("provider", wall_micros("pickup_datetime").alias("start"), wall_micros("dropoff_datetime").alias("end"))
    pieces = pieces.where(start < end).select("provider", "start", "end", F.explode(hours).alias("hour"))
    begins = F.struct(F.greatest(start - F.col("hour") * HOUR, F.lit(0)).alias("at"), F.lit(1).alias("change"))
    ends = F.struct(F.least(end - F.col("hour") * HOUR, F.lit(HOUR)).alias("at"), F.lit(-1).alias("change"))
    changes = pieces.select("provider", "hour", F.inline(F.array(begins, ends)))
    changes = changes.groupBy("provider", "hour", "at").agg(F.sum("change").alias("change"))
    running = F.sum("change").over(Window.partitionBy("provider", "hour").orderBy("at"))
    found = changes.withColumn("trips", running).groupBy("provider", "hour")
    found = found.agg(F.max("trips").alias("peak_trips"), (-F.sum(F.col("change") * F.col("at")) / HOUR).alias("avg_trips"))
    hour_start = epoch() + F.make_dt_interval(hours=F.col("hour").cast("int"))
    return found.select("provider", hour_start.alias("hour_start"), "peak_trips", "avg_trips")


# DuckDB statements of the same results.
POOLABLE_TRIPS_SQL = with_silver_trips("""
, once AS (SELECT DISTINCT * FROM silver_trips),
near AS (
    SELECT provider, pickup_hour, COUNT(*) OVER (
        PARTITION BY provider, pickup_location_id, dropoff_location_id ORDER BY pickup_datetime
        RANGE BETWEEN INTERVAL 5 MINUTES PRECEDING AND INTERVAL 5 MINUTES FOLLOWING) AS n
    FROM once
)
SELECT provider, pickup_hour, COUNT(*) AS rides, COUNT(*) FILTER (n > 1) AS poolable_rides,
       COUNT(*) FILTER (n > 1) / COUNT(*) * 100 AS poolable_pct
FROM near GROUP BY 1, 2
""")

TRIPS_UNDER_WAY_SQL = with_silver_trips("""
, pieces AS (
    SELECT provider, hour_start, greatest(pickup_datetime, hour_start) AS a,
           least(dropoff_datetime, hour_start + INTERVAL 1 HOUR) AS b
    FROM (SELECT *, unnest(generate_series(date_trunc('hour', pickup_datetime),
                                           date_trunc('hour', dropoff_datetime - INTERVAL 1 MICROSECOND),
                                           INTERVAL 1 HOUR)) AS hour_start FROM silver_trips)
),
starts AS (SELECT DISTINCT provider, hour_start, a AS t FROM pieces),
busy AS (
    SELECT s.provider, s.hour_start, s.t, COUNT(*) AS n
    FROM starts s JOIN pieces p ON p.provider = s.provider AND p.hour_start = s.hour_start AND p.a <= s.t AND p.b > s.t
    GROUP BY 1, 2, 3
),
peaks AS (SELECT provider, hour_start, MAX(n) AS peak_trips FROM busy GROUP BY 1, 2)
SELECT provider, hour_start, peak_trips, SUM(date_diff('microsecond', a, b)) / 3.6e9 AS avg_trips
FROM pieces JOIN peaks USING (provider, hour_start) GROUP BY 1, 2, 3
""")
