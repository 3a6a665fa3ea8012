"""Analyses of silver trips beyond the four gold tables.

Every function maps the silver trip table to a small result.  All of them
aggregate first (partial aggregation in the scan stage, so hot zones and
providers shrink before any shuffle) and do their ranking, shares or gap
filling on the aggregated rows, whose number is bounded by providers,
zones and calendar hours rather than by trips.  Windows are only used on
such aggregated rows; no window ever sees raw trips.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmart.functions import ratio, share_pct, trip_date
from tripmart.operators import marts
from tripmart.operators.cleaning import with_silver_trips

YELLOW_PROVIDER = "yellow"

# Pickup hours that count as late night for the night-fare comparison.
NIGHT_HOURS = (22, 23, 0, 1)

# Trips of this many miles or more share the last one-mile bin.
MAX_DISTANCE_BIN = 30

# Calendar the dense and rolling reports cover, first and last day inclusive.
PERIOD_START = _dt.date(2024, 1, 1)
PERIOD_END = _dt.date(2024, 2, 29)

ROUTES_PER_PROVIDER = 10

# Relative standard deviation of the distinct-route sketch.
ROUTE_SKETCH_RSD = 0.01

# Rank accuracy of the quantile sketches: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _rides() -> Column:
    return F.count(F.lit(1))


def _ntz(value: _dt.date | _dt.datetime) -> Column:
    """A wall-clock timestamp literal, independent of the session time zone."""
    if not isinstance(value, _dt.datetime):
        value = _dt.datetime.combine(value, _dt.time())
    return F.to_timestamp_ntz(F.lit(value.strftime("%Y-%m-%d %H:%M:%S")))


def ride_hail_only(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("provider") != YELLOW_PROVIDER)


def provider_market_share(silver: DataFrame) -> DataFrame:
    """Share of ride-hail valid trips per ride-hail company."""
    per_provider = ride_hail_only(silver).groupBy("provider").agg(_rides().alias("rides"))
    # The window runs over one row per provider after aggregation.
    total = F.sum("rides").over(Window.partitionBy())
    return per_provider.select("provider", "rides", share_pct("rides", total).alias("share_pct"))


def daily_market_share(silver: DataFrame) -> DataFrame:
    """Daily share of each ride-hail company among that day's ride-hail trips."""
    daily = (
        ride_hail_only(silver)
        .groupBy(trip_date("pickup_datetime").alias("trip_date"), "provider")
        .agg(_rides().alias("rides"))
    )
    total = F.sum("rides").over(Window.partitionBy("trip_date"))
    return daily.select("trip_date", "provider", "rides", share_pct("rides", total).alias("share_pct"))


def top_routes_per_provider(silver: DataFrame, k: int = ROUTES_PER_PROVIDER) -> DataFrame:
    """Each provider's ``k`` busiest directional routes, ranked within the provider.

    Ties go to the smaller pickup zone, then the smaller dropoff zone.  The
    rank filter lets Spark keep only ``k`` rows per provider and task before
    the shuffle to the window (``WindowGroupLimit``).
    """
    routes = silver.groupBy("provider", "pickup_location_id", "dropoff_location_id").agg(
        _rides().alias("ride_count"), F.avg("fare_amount").alias("avg_fare")
    )
    order = Window.partitionBy("provider").orderBy(
        F.desc("ride_count"), "pickup_location_id", "dropoff_location_id"
    )
    return (
        routes.withColumn("route_rank", F.row_number().over(order))
        .where(F.col("route_rank") <= k)
        .select(
            "provider",
            "route_rank",
            "pickup_location_id",
            "dropoff_location_id",
            "ride_count",
            "avg_fare",
        )
    )


def weekday_hour_demand(silver: DataFrame) -> DataFrame:
    """Trips and fare revenue per provider, pickup weekday and pickup hour."""
    return silver.groupBy("provider", "pickup_day_of_week", "pickup_hour").agg(
        _rides().alias("ride_count"), F.sum("fare_amount").alias("total_revenue")
    )


def weekday_daily_average(silver: DataFrame) -> DataFrame:
    """Mean trips per calendar day for each weekday and provider.

    ``day_count`` is the number of distinct pickup dates with that weekday
    among all providers' valid trips.  Both sides are re-aggregations of
    one aggregate per date and provider, so the trips are scanned once and
    the second side reuses the first side's shuffle.
    """
    daily = silver.groupBy(
        trip_date("pickup_datetime").alias("trip_date"), "pickup_day_of_week", "provider"
    ).agg(_rides().alias("rides"))
    rides = daily.groupBy("pickup_day_of_week", "provider").agg(F.sum("rides").alias("ride_count"))
    # Dates with at least one trip; filtering on the re-aggregated count keeps
    # this side on the daily aggregate instead of a second scan of the trips.
    dates = (
        daily.groupBy("pickup_day_of_week", "trip_date")
        .agg(F.max("rides").alias("rides"))
        .where(F.col("rides") > 0)
    )
    days = dates.groupBy("pickup_day_of_week").agg(F.count(F.lit(1)).alias("day_count"))
    # At most seven rows, one per weekday: safe to broadcast at any scale.
    return rides.join(F.broadcast(days), "pickup_day_of_week").select(
        "pickup_day_of_week",
        "provider",
        "ride_count",
        "day_count",
        (F.col("ride_count") / F.col("day_count")).alias("rides_per_day"),
    )


def daily_fare_weighted(silver: DataFrame) -> DataFrame:
    """Trips, trip-weighted mean fare and revenue per pickup date and provider."""
    return silver.groupBy(trip_date("pickup_datetime").alias("trip_date"), "provider").agg(
        _rides().alias("rides"),
        F.avg("fare_amount").alias("avg_fare"),
        F.sum("fare_amount").alias("total_revenue"),
    )


def monthly_provider_summary(silver: DataFrame) -> DataFrame:
    """Totals and means per pickup month ('YYYY-MM') and provider."""
    return silver.groupBy(
        F.substring(F.col("pickup_datetime").cast("date").cast("string"), 1, 7).alias("month"), "provider"
    ).agg(
        _rides().alias("rides"),
        F.sum("fare_amount").alias("total_revenue"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("tip_amount").alias("avg_tip"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def tip_rate_by_provider_hour(silver: DataFrame) -> DataFrame:
    """Mean tip, mean fare and their ratio per provider and pickup hour."""
    return silver.groupBy("provider", "pickup_hour").agg(
        _rides().alias("rides"),
        F.avg("tip_amount").alias("avg_tip"),
        F.avg("fare_amount").alias("avg_fare"),
    ).withColumn("tip_rate_pct", ratio("avg_tip", "avg_fare") * 100)


def pickup_zone_demand(silver: DataFrame) -> DataFrame:
    """Trips, fare revenue and mean duration per pickup zone and provider."""
    return silver.groupBy("pickup_location_id", "provider").agg(
        _rides().alias("ride_count"),
        F.sum("fare_amount").alias("total_revenue"),
        F.avg("trip_duration_minutes").alias("avg_duration_min"),
    )


def speed_by_hour(silver: DataFrame) -> DataFrame:
    """Mean per-trip speed, duration and distance per provider and pickup hour."""
    return silver.groupBy("provider", "pickup_hour").agg(
        _rides().alias("rides"),
        F.avg("speed_mph").alias("avg_speed_mph"),
        F.avg("trip_duration_minutes").alias("avg_duration_min"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def zone_flow_balance(silver: DataFrame) -> DataFrame:
    """Pickups, dropoffs and their difference per zone and provider.

    Each trip becomes two (zone, pickup, dropoff) rows with ``inline``, so a
    single aggregation counts both roles; a same-zone trip counts in both.
    """
    roles = silver.select(
        "provider",
        F.inline(
            F.array(
                F.struct(
                    F.col("pickup_location_id").alias("zone_id"),
                    F.lit(1).alias("pickup"),
                    F.lit(0).alias("dropoff"),
                ),
                F.struct(
                    F.col("dropoff_location_id").alias("zone_id"),
                    F.lit(0).alias("pickup"),
                    F.lit(1).alias("dropoff"),
                ),
            )
        ),
    )
    return (
        roles.groupBy("zone_id", "provider")
        .agg(F.sum("pickup").cast("bigint").alias("pickups"), F.sum("dropoff").cast("bigint").alias("dropoffs"))
        .withColumn("net_outflow", F.col("pickups") - F.col("dropoffs"))
    )


def night_fare_premium(silver: DataFrame, night_hours=NIGHT_HOURS) -> DataFrame:
    """Late-night against daytime trips and mean fares per provider."""
    night = F.col("pickup_hour").isin(*night_hours)
    return (
        silver.groupBy("provider")
        .agg(
            F.count_if(night).alias("night_rides"),
            F.count_if(~night).alias("day_rides"),
            F.avg(F.when(night, F.col("fare_amount"))).alias("night_avg_fare"),
            F.avg(F.when(~night, F.col("fare_amount"))).alias("day_avg_fare"),
        )
        .withColumn("premium_pct", (ratio("night_avg_fare", "day_avg_fare") - 1) * 100)
    )


def distance_histogram(silver: DataFrame, max_bin: int = MAX_DISTANCE_BIN) -> DataFrame:
    """Trips per provider and one-mile distance bin, with each bin's share."""
    bin_mile = (
        F.when(F.col("trip_distance") >= max_bin, F.lit(max_bin))
        .otherwise(F.floor("trip_distance"))
        .cast("int")
    )
    bins = silver.groupBy("provider", bin_mile.alias("bin_mile")).agg(_rides().alias("rides"))
    total = F.sum("rides").over(Window.partitionBy("provider"))
    return bins.select("provider", "bin_mile", "rides", share_pct("rides", total).alias("share_pct"))


def hourly_surge_index(silver: DataFrame) -> DataFrame:
    """Fare per mile per provider and pickup hour against the provider's all-day figure.

    ``fare_per_mile`` is summed fares over summed miles of the hour's trips;
    ``surge_index`` divides it by the same ratio over all the provider's
    trips, so 1.2 means fares per mile 20 % above the provider's norm.  The
    window sees the 24 aggregated hours of each provider.
    """
    hours = silver.groupBy("provider", "pickup_hour").agg(
        _rides().alias("rides"),
        F.sum("fare_amount").alias("fare_sum"),
        F.sum("trip_distance").alias("miles"),
    )
    per_provider = Window.partitionBy("provider")
    all_day = ratio(F.sum("fare_sum").over(per_provider), F.sum("miles").over(per_provider))
    return hours.select(
        "provider",
        "pickup_hour",
        "rides",
        ratio("fare_sum", "miles").alias("fare_per_mile"),
        ratio(ratio("fare_sum", "miles"), all_day).alias("surge_index"),
    )


def provider_hourly_share(silver: DataFrame) -> DataFrame:
    """Share of each ride-hail company among ride-hail trips per pickup hour of day."""
    hours = ride_hail_only(silver).groupBy("pickup_hour", "provider").agg(_rides().alias("rides"))
    total = F.sum("rides").over(Window.partitionBy("pickup_hour"))
    return hours.select("pickup_hour", "provider", "rides", share_pct("rides", total).alias("share_pct"))


def route_duration_by_hour(silver: DataFrame, routes: int = marts.TOP_ROUTES_LIMIT) -> DataFrame:
    """Trip minutes per pickup hour on the busiest route-provider groups.

    The ``routes`` busiest groups (ties by keys, as in the stored route
    table) are found with a bounded top-k and joined back to the trips, which
    are then aggregated per route and hour: rides, mean minutes and
    approximate median and 90th-percentile minutes.  Spark broadcasts the
    routes if they are few enough.
    """
    if routes < 1:
        raise ValueError(f"routes must be positive, got {routes}")
    keys = list(marts.ROUTE_KEYS)
    busiest = marts.top_routes(silver, routes).select(*keys)
    q = F.percentile_approx("trip_duration_minutes", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        silver.join(busiest, keys)
        .groupBy(*keys, "pickup_hour")
        .agg(_rides().alias("rides"), F.avg("trip_duration_minutes").alias("avg_duration_min"), q.alias("q"))
        .select(
            *keys,
            "pickup_hour",
            "rides",
            "avg_duration_min",
            F.col("q")[0].alias("minutes_p50"),
            F.col("q")[1].alias("minutes_p90"),
        )
    )


def _hourly_counts(silver: DataFrame) -> DataFrame:
    """Trips per provider and pickup hour, with the hour as a wall-clock timestamp."""
    d = trip_date("pickup_datetime")
    hour_start = F.make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d), F.col("pickup_hour"), F.lit(0), F.lit(0)
    )
    return silver.groupBy("provider", hour_start.alias("hour_start")).agg(_rides().alias("ride_count"))


def _densify(counts: DataFrame, key: str, value: str, first: Column, last: Column, step: Column) -> DataFrame:
    """One row per provider and grid point from ``first`` to ``last``, 0 where ``counts`` has none.

    ``counts`` holds at most one row per provider and grid point.  Each of its
    rows yields the grid points from its own up to the provider's next row;
    the first one also those before it.  So the trips are aggregated once,
    nothing is joined, and the work grows with the length of the period.  A
    provider whose trips all fall outside the period still gets its zeros.
    """
    in_order = Window.partitionBy("provider").orderBy(key)
    begin = F.when(F.lag(key).over(in_order).isNull(), first).otherwise(F.greatest(F.col(key), first))
    end = F.least(F.coalesce(F.lead(key).over(in_order) - step, last), last)
    stretches = counts.select("provider", F.col(key).alias("_at"), value, begin.alias("_begin"), end.alias("_end"))
    points = F.explode(F.sequence("_begin", "_end", step)).alias(key)
    return stretches.where("_begin <= _end").select("provider", points, "_at", value).select(
        "provider", key, F.when(F.col(key) == F.col("_at"), F.col(value)).otherwise(0).cast("bigint").alias(value)
    )


def dense_hourly_demand(
    silver: DataFrame, start: _dt.date = PERIOD_START, end: _dt.date = PERIOD_END
) -> DataFrame:
    """Trips per provider for every hour of the period, zero for empty hours.

    Providers are those with a valid trip anywhere, inside the period or not.
    """
    first = _ntz(start)
    last = _ntz(_dt.datetime.combine(end, _dt.time(23)))
    return _densify(
        _hourly_counts(silver), "hour_start", "ride_count", first, last, F.expr("INTERVAL 1 HOUR")
    )


def rolling_7day_demand(
    silver: DataFrame, start: _dt.date = PERIOD_START, end: _dt.date = PERIOD_END, days: int = 7
) -> DataFrame:
    """Daily trips per provider over the period with a trailing ``days``-day mean.

    The mean uses only dates of the period, so its first days average fewer
    days.  The window sees one row per provider and date.
    """
    daily = silver.groupBy("provider", trip_date("pickup_datetime").alias("trip_date")).agg(
        _rides().alias("rides")
    )
    dense = _densify(daily, "trip_date", "rides", F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
    trailing = Window.partitionBy("provider").orderBy("trip_date").rowsBetween(-(days - 1), 0)
    return dense.withColumn("rides_7day_avg", F.avg("rides").over(trailing))


def zone_leader(silver: DataFrame) -> DataFrame:
    """Per pickup zone, the provider with the most trips and its share.

    Ties go to the provider name that sorts first: the minimum of
    (-trips, provider) picks it in the same aggregation that sums the zone.
    """
    per = silver.groupBy("pickup_location_id", "provider").agg(_rides().alias("rides"))
    best = F.min(F.struct((-F.col("rides")).alias("neg_rides"), F.col("provider").alias("provider")))
    zones = per.groupBy("pickup_location_id").agg(
        F.sum("rides").alias("zone_rides"), best.alias("best")
    )
    return zones.select(
        "pickup_location_id",
        "zone_rides",
        F.col("best.provider").alias("leader"),
        (-F.col("best.neg_rides")).alias("leader_rides"),
        share_pct(-F.col("best.neg_rides"), "zone_rides").alias("leader_share_pct"),
    )


def daily_peak_hour(silver: DataFrame) -> DataFrame:
    """Busiest pickup hour of each day and provider, the earliest on ties."""
    per = silver.groupBy(
        trip_date("pickup_datetime").alias("trip_date"), "provider", "pickup_hour"
    ).agg(_rides().alias("rides"))
    best = F.min(F.struct((-F.col("rides")).alias("neg_rides"), F.col("pickup_hour").alias("hour")))
    days = per.groupBy("trip_date", "provider").agg(F.sum("rides").alias("day_rides"), best.alias("best"))
    return days.select(
        "trip_date",
        "provider",
        "day_rides",
        F.col("best.hour").alias("peak_hour"),
        (-F.col("best.neg_rides")).alias("peak_rides"),
    )


def distinct_routes_approx(silver: DataFrame, rsd: float = ROUTE_SKETCH_RSD) -> DataFrame:
    """Exact trips and approximate distinct directional routes per provider (HyperLogLog++)."""
    route = F.struct("pickup_location_id", "dropoff_location_id")
    return silver.groupBy("provider").agg(
        _rides().alias("rides"), F.approx_count_distinct(route, rsd).alias("routes")
    )


def fare_quantiles_by_provider(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th-percentile fare per provider, NaN fares left out."""
    fares = silver.where(~F.isnan("fare_amount"))
    q = F.percentile_approx("fare_amount", [0.5, 0.9], accuracy)
    return fares.groupBy("provider").agg(_rides().alias("rides"), q.alias("q")).select(
        "provider", "rides", F.col("q")[0].alias("fare_p50"), F.col("q")[1].alias("fare_p90")
    )


def duration_quantiles_by_hour(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th-percentile trip minutes per pickup hour, all providers."""
    q = F.percentile_approx("trip_duration_minutes", [0.5, 0.9], accuracy)
    return silver.groupBy("pickup_hour").agg(_rides().alias("rides"), q.alias("q")).select(
        "pickup_hour", "rides", F.col("q")[0].alias("minutes_p50"), F.col("q")[1].alias("minutes_p90")
    )


# DuckDB statements of the exact analyses over the raw monthly tables.
PROVIDER_MARKET_SHARE_SQL = with_silver_trips("""
SELECT provider, COUNT(*) AS rides, COUNT(*) * 100.0 / SUM(COUNT(*)) OVER () AS share_pct
FROM silver_trips WHERE provider <> 'yellow' GROUP BY provider
""")

DAILY_MARKET_SHARE_SQL = with_silver_trips("""
SELECT CAST(pickup_datetime AS DATE) AS trip_date, provider, COUNT(*) AS rides,
       COUNT(*) * 100.0 / SUM(COUNT(*)) OVER (PARTITION BY CAST(pickup_datetime AS DATE)) AS share_pct
FROM silver_trips WHERE provider <> 'yellow' GROUP BY 1, 2
""")

TOP_ROUTES_PER_PROVIDER_SQL = with_silver_trips("""
SELECT provider, CAST(route_rank AS INTEGER) AS route_rank, pickup_location_id, dropoff_location_id,
       ride_count, avg_fare
FROM (
    SELECT provider, pickup_location_id, dropoff_location_id, COUNT(*) AS ride_count,
           AVG(fare_amount) AS avg_fare,
           ROW_NUMBER() OVER (PARTITION BY provider
                              ORDER BY COUNT(*) DESC, pickup_location_id, dropoff_location_id) AS route_rank
    FROM silver_trips GROUP BY 1, 2, 3
) WHERE route_rank <= 10
""")

WEEKDAY_HOUR_DEMAND_SQL = with_silver_trips("""
SELECT provider, pickup_day_of_week, pickup_hour, COUNT(*) AS ride_count, SUM(fare_amount) AS total_revenue
FROM silver_trips GROUP BY 1, 2, 3
""")

WEEKDAY_DAILY_AVERAGE_SQL = with_silver_trips("""
SELECT r.pickup_day_of_week, r.provider, r.ride_count, d.day_count,
       r.ride_count / d.day_count AS rides_per_day
FROM (SELECT pickup_day_of_week, provider, COUNT(*) AS ride_count FROM silver_trips GROUP BY 1, 2) r
JOIN (SELECT pickup_day_of_week, COUNT(DISTINCT CAST(pickup_datetime AS DATE)) AS day_count
      FROM silver_trips GROUP BY 1) d USING (pickup_day_of_week)
""")

DAILY_FARE_WEIGHTED_SQL = with_silver_trips("""
SELECT CAST(pickup_datetime AS DATE) AS trip_date, provider, COUNT(*) AS rides,
       AVG(fare_amount) AS avg_fare, SUM(fare_amount) AS total_revenue
FROM silver_trips GROUP BY 1, 2
""")

MONTHLY_PROVIDER_SUMMARY_SQL = with_silver_trips("""
SELECT strftime(pickup_datetime, '%Y-%m') AS month, provider, COUNT(*) AS rides,
       SUM(fare_amount) AS total_revenue, AVG(fare_amount) AS avg_fare, AVG(tip_amount) AS avg_tip,
       AVG(trip_distance) AS avg_distance
FROM silver_trips GROUP BY 1, 2
""")

TIP_RATE_BY_PROVIDER_HOUR_SQL = with_silver_trips("""
SELECT provider, pickup_hour, COUNT(*) AS rides, AVG(tip_amount) AS avg_tip, AVG(fare_amount) AS avg_fare,
       AVG(tip_amount) / AVG(fare_amount) * 100 AS tip_rate_pct
FROM silver_trips GROUP BY 1, 2
""")

PICKUP_ZONE_DEMAND_SQL = with_silver_trips("""
SELECT pickup_location_id, provider, COUNT(*) AS ride_count, SUM(fare_amount) AS total_revenue,
       AVG(trip_duration_minutes) AS avg_duration_min
FROM silver_trips GROUP BY 1, 2
""")

SPEED_BY_HOUR_SQL = with_silver_trips("""
SELECT provider, pickup_hour, COUNT(*) AS rides, AVG(speed_mph) AS avg_speed_mph,
       AVG(trip_duration_minutes) AS avg_duration_min, AVG(trip_distance) AS avg_distance
FROM silver_trips GROUP BY 1, 2
""")

ZONE_FLOW_BALANCE_SQL = with_silver_trips("""
SELECT zone_id, provider, SUM(p)::BIGINT AS pickups, SUM(d)::BIGINT AS dropoffs,
       (SUM(p) - SUM(d))::BIGINT AS net_outflow
FROM (
    SELECT pickup_location_id AS zone_id, provider, 1 AS p, 0 AS d FROM silver_trips
    UNION ALL
    SELECT dropoff_location_id, provider, 0, 1 FROM silver_trips
) GROUP BY 1, 2
""")

NIGHT_FARE_PREMIUM_SQL = with_silver_trips("""
SELECT provider, night_rides, day_rides, night_avg_fare, day_avg_fare,
       (night_avg_fare / day_avg_fare - 1) * 100 AS premium_pct
FROM (
    SELECT provider,
           COUNT(*) FILTER (WHERE pickup_hour IN (22, 23, 0, 1)) AS night_rides,
           COUNT(*) FILTER (WHERE pickup_hour NOT IN (22, 23, 0, 1)) AS day_rides,
           AVG(fare_amount) FILTER (WHERE pickup_hour IN (22, 23, 0, 1)) AS night_avg_fare,
           AVG(fare_amount) FILTER (WHERE pickup_hour NOT IN (22, 23, 0, 1)) AS day_avg_fare
    FROM silver_trips GROUP BY provider
)
""")

DISTANCE_HISTOGRAM_SQL = with_silver_trips("""
SELECT provider, bin_mile, COUNT(*) AS rides,
       COUNT(*) * 100.0 / SUM(COUNT(*)) OVER (PARTITION BY provider) AS share_pct
FROM (
    SELECT provider,
           CAST(CASE WHEN trip_distance >= 30 THEN 30 ELSE floor(trip_distance) END AS INTEGER) AS bin_mile
    FROM silver_trips
) GROUP BY 1, 2
""")

DENSE_HOURLY_DEMAND_SQL = with_silver_trips("""
SELECT g.provider, CAST(g.hour_start AS TIMESTAMP) AS hour_start, COUNT(s.provider) AS ride_count
FROM (
    SELECT provider,
           unnest(generate_series(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-02-29 23:00:00',
                                  INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT provider FROM silver_trips)
) g
LEFT JOIN silver_trips s
  ON s.provider = g.provider AND date_trunc('hour', s.pickup_datetime) = g.hour_start
GROUP BY 1, 2
""")

ROLLING_7DAY_DEMAND_SQL = with_silver_trips("""
SELECT provider, trip_date, rides,
       AVG(rides) OVER (PARTITION BY provider ORDER BY trip_date
                        ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rides_7day_avg
FROM (
    SELECT g.provider, g.trip_date, COUNT(s.provider) AS rides
    FROM (
        SELECT provider,
               CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-02-29', INTERVAL 1 DAY)) AS DATE)
                   AS trip_date
        FROM (SELECT DISTINCT provider FROM silver_trips)
    ) g
    LEFT JOIN silver_trips s
      ON s.provider = g.provider AND CAST(s.pickup_datetime AS DATE) = g.trip_date
    GROUP BY 1, 2
)
""")

ZONE_LEADER_SQL = with_silver_trips("""
SELECT pickup_location_id, zone_rides, provider AS leader, rides AS leader_rides,
       rides * 100.0 / zone_rides AS leader_share_pct
FROM (
    SELECT pickup_location_id, provider, COUNT(*) AS rides,
           SUM(COUNT(*)) OVER (PARTITION BY pickup_location_id)::BIGINT AS zone_rides,
           ROW_NUMBER() OVER (PARTITION BY pickup_location_id ORDER BY COUNT(*) DESC, provider) AS rn
    FROM silver_trips GROUP BY 1, 2
) WHERE rn = 1
""")

DAILY_PEAK_HOUR_SQL = with_silver_trips("""
SELECT trip_date, provider, day_rides, pickup_hour AS peak_hour, rides AS peak_rides
FROM (
    SELECT CAST(pickup_datetime AS DATE) AS trip_date, provider, pickup_hour, COUNT(*) AS rides,
           SUM(COUNT(*)) OVER (PARTITION BY CAST(pickup_datetime AS DATE), provider)::BIGINT AS day_rides,
           ROW_NUMBER() OVER (PARTITION BY CAST(pickup_datetime AS DATE), provider
                              ORDER BY COUNT(*) DESC, pickup_hour) AS rn
    FROM silver_trips GROUP BY 1, 2, 3
) WHERE rn = 1
""")

HOURLY_SURGE_INDEX_SQL = with_silver_trips("""
SELECT provider, pickup_hour, rides, fare_sum / miles AS fare_per_mile,
       (fare_sum / miles) / (SUM(fare_sum) OVER (PARTITION BY provider) / SUM(miles) OVER (PARTITION BY provider))
           AS surge_index
FROM (
    SELECT provider, pickup_hour, COUNT(*) AS rides, SUM(fare_amount) AS fare_sum, SUM(trip_distance) AS miles
    FROM silver_trips GROUP BY 1, 2
)
""")

PROVIDER_HOURLY_SHARE_SQL = with_silver_trips("""
SELECT pickup_hour, provider, COUNT(*) AS rides,
       COUNT(*) * 100.0 / SUM(COUNT(*)) OVER (PARTITION BY pickup_hour) AS share_pct
FROM silver_trips WHERE provider <> 'yellow' GROUP BY 1, 2
""")
