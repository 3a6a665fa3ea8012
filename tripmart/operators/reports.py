"""Parameterised reports over the gold tables.

Each report is a function from a gold DataFrame (and typed parameters) to a
small sorted DataFrame with rounded money, miles, minutes and rates.
Parameters become typed literals, never text pasted into SQL: a malformed
date or an out-of-range limit raises ``ValueError`` before any job runs.

Provider filters are exact and case-sensitive; an empty or absent provider
means no filter and an unknown one gives no rows.  Daily and hourly reports
average the stored hourly means without weights, as the published reports
always have (``daily_fare_weighted`` gives the trip-weighted figure).
"""

from __future__ import annotations

import datetime as _dt
from typing import Optional, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import day_name, ratio, round_half_away
from tripmart.operators.cleaning import with_silver_trips

DEFAULT_ROUTE_LIMIT = 20
MAX_ROUTE_LIMIT = 200
HEAD_TO_HEAD_PROVIDERS = ("uber", "lyft")


def parse_date(value: Optional[str | _dt.date], name: str = "date") -> Optional[_dt.date]:
    """An ISO ``YYYY-MM-DD`` date, or None for an absent or empty value."""
    if value is None or value == "":
        return None
    if isinstance(value, _dt.datetime):
        raise ValueError(f"{name} must be a date, not a timestamp: {value!r}")
    if isinstance(value, _dt.date):
        return value
    try:
        return _dt.date.fromisoformat(str(value))
    except ValueError:
        raise ValueError(f"{name} is not a YYYY-MM-DD date: {value!r}") from None


def check_limit(limit: int) -> int:
    """A route-list length between 1 and 200."""
    if isinstance(limit, bool) or not isinstance(limit, int):
        raise ValueError(f"limit must be an integer, got {limit!r}")
    if not 1 <= limit <= MAX_ROUTE_LIMIT:
        raise ValueError(f"limit must be between 1 and {MAX_ROUTE_LIMIT}, got {limit}")
    return limit


def filter_provider(df: DataFrame, provider: Optional[str]) -> DataFrame:
    """Rows of one provider, exact match; no filter for None or ''."""
    if provider is None or provider == "":
        return df
    return df.where(F.col("provider") == F.lit(str(provider)))


def filter_date_range(
    df: DataFrame, start_date: Optional[str] = None, end_date: Optional[str] = None
) -> DataFrame:
    """Rows with ``trip_date`` within inclusive, optional bounds."""
    start = parse_date(start_date, "start_date")
    end = parse_date(end_date, "end_date")
    if start is not None:
        df = df.where(F.col("trip_date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("trip_date") <= F.lit(end))
    return df


def filter_exact_date(df: DataFrame, date: Optional[str] = None) -> DataFrame:
    day = parse_date(date, "date")
    return df if day is None else df.where(F.col("trip_date") == F.lit(day))


def filter_providers(df: DataFrame, providers: Sequence[str]) -> DataFrame:
    return df.where(F.col("provider").isin(*providers))


def rides_per_day(
    hourly: DataFrame,
    provider: Optional[str] = None,
    start_date: Optional[str] = None,
    end_date: Optional[str] = None,
) -> DataFrame:
    """Daily trips, mean of hourly mean fares and revenue per provider."""
    rows = filter_date_range(filter_provider(hourly, provider), start_date, end_date)
    return (
        rows.groupBy("trip_date", "provider")
        .agg(
            F.sum("ride_count").alias("total_rides"),
            round_half_away(F.avg("avg_fare"), 2).alias("avg_fare_usd"),
            round_half_away(F.sum("total_revenue"), 2).alias("total_revenue_usd"),
        )
        .orderBy("trip_date", "provider")
    )


def rides_per_hour(
    hourly: DataFrame, provider: Optional[str] = None, date: Optional[str] = None
) -> DataFrame:
    """Hour-of-day profile: trips, mean hourly fare and duration per provider."""
    rows = filter_exact_date(filter_provider(hourly, provider), date)
    return (
        rows.groupBy("pickup_hour", "provider")
        .agg(
            F.sum("ride_count").alias("total_rides"),
            round_half_away(F.avg("avg_fare"), 2).alias("avg_fare_usd"),
            round_half_away(F.avg("avg_duration_min"), 1).alias("avg_duration_min"),
        )
        .orderBy("pickup_hour", "provider")
    )


def provider_summary(summary: DataFrame) -> DataFrame:
    """All providers, busiest first, with rounded means and totals."""
    return summary.select(
        "provider",
        "total_rides",
        round_half_away("avg_fare", 2).alias("avg_fare_usd"),
        round_half_away("avg_tip", 2).alias("avg_tip_usd"),
        round_half_away("avg_distance_miles", 2).alias("avg_distance_miles"),
        round_half_away("avg_duration_min", 1).alias("avg_duration_min"),
        round_half_away("total_revenue", 2).alias("total_revenue_usd"),
        round_half_away("avg_speed_mph", 1).alias("avg_speed_mph"),
    ).orderBy(F.desc("total_rides"), "provider")


def head_to_head(summary: DataFrame, providers: Sequence[str] = HEAD_TO_HEAD_PROVIDERS) -> DataFrame:
    """Uber against Lyft (or the given providers): volume, fares, tip rate, fare per mile.

    Rates are ratios of the unrounded means.  Empty, not an error, when
    neither provider is present.
    """
    return filter_providers(summary, providers).select(
        "provider",
        "total_rides",
        round_half_away("avg_fare", 2).alias("avg_fare_usd"),
        round_half_away(ratio("avg_tip", "avg_fare") * 100, 1).alias("tip_rate_pct"),
        round_half_away("avg_distance_miles", 2).alias("avg_distance_miles"),
        round_half_away(ratio("avg_fare", "avg_distance_miles"), 2).alias("fare_per_mile"),
        round_half_away("avg_duration_min", 1).alias("avg_duration_min"),
        round_half_away("total_revenue", 2).alias("total_revenue_usd"),
    ).orderBy("provider")


def top_routes(
    routes: DataFrame, provider: Optional[str] = None, limit: int = DEFAULT_ROUTE_LIMIT
) -> DataFrame:
    """The busiest stored routes, optionally of one provider.

    The stored table was cut to its busiest routes across all providers
    first, so a small provider can get fewer rows than ``limit``, or none.
    Route keys are unique in the stored table, so no regrouping is needed.
    """
    n = check_limit(limit)
    return (
        filter_provider(routes, provider)
        .select(
            "pickup_location_id",
            "dropoff_location_id",
            "provider",
            F.col("ride_count").alias("total_rides"),
            round_half_away("avg_fare", 2).alias("avg_fare_usd"),
            round_half_away("avg_duration_min", 1).alias("avg_duration_min"),
        )
        .orderBy(F.desc("total_rides"), "pickup_location_id", "dropoff_location_id", "provider")
        .limit(n)
    )


def day_of_week(dow: DataFrame, provider: Optional[str] = None) -> DataFrame:
    """Weekly profile with day names, by weekday then provider."""
    return (
        filter_provider(dow, provider)
        .select(
            "pickup_day_of_week",
            "provider",
            F.col("ride_count").alias("total_rides"),
            round_half_away("avg_fare", 2).alias("avg_fare_usd"),
            day_name("pickup_day_of_week").alias("day_name"),
        )
        .orderBy("pickup_day_of_week", "provider")
    )


# DuckDB statements of the reports with their default and example
# parameters, over the raw monthly tables.  Each builds its gold table from
# the silver definition first.
_HOURLY_GOLD = """
, rides_per_hour AS (
    SELECT provider, CAST(pickup_datetime AS DATE) AS trip_date, pickup_hour, COUNT(*) AS ride_count,
           AVG(fare_amount) AS avg_fare, AVG(trip_duration_minutes) AS avg_duration_min,
           SUM(fare_amount) AS total_revenue
    FROM silver_trips GROUP BY 1, 2, 3
)
"""
_SUMMARY_GOLD = """
, provider_summary AS (
    SELECT provider, COUNT(*) AS total_rides, AVG(fare_amount) AS avg_fare, AVG(tip_amount) AS avg_tip,
           AVG(trip_distance) AS avg_distance_miles, AVG(trip_duration_minutes) AS avg_duration_min,
           SUM(fare_amount) AS total_revenue, AVG(speed_mph) AS avg_speed_mph
    FROM silver_trips GROUP BY provider
)
"""
_ROUTES_GOLD = """
, top_routes AS (
    SELECT pickup_location_id, dropoff_location_id, provider, COUNT(*) AS ride_count,
           AVG(fare_amount) AS avg_fare, AVG(trip_duration_minutes) AS avg_duration_min
    FROM silver_trips GROUP BY 1, 2, 3
    ORDER BY ride_count DESC, pickup_location_id, dropoff_location_id, provider
    LIMIT 500
)
"""
_DOW_GOLD = """
, dow_demand AS (
    SELECT pickup_day_of_week, provider, COUNT(*) AS ride_count, AVG(fare_amount) AS avg_fare
    FROM silver_trips GROUP BY 1, 2
)
"""


def _rides_per_day_sql(where: str = "") -> str:
    return with_silver_trips(_HOURLY_GOLD + f"""
SELECT trip_date, provider, CAST(SUM(ride_count) AS BIGINT) AS total_rides,
       ROUND(AVG(avg_fare), 2) AS avg_fare_usd, ROUND(SUM(total_revenue), 2) AS total_revenue_usd
FROM rides_per_hour {where}
GROUP BY trip_date, provider ORDER BY trip_date, provider
""")


def _rides_per_hour_sql(where: str = "") -> str:
    return with_silver_trips(_HOURLY_GOLD + f"""
SELECT pickup_hour, provider, CAST(SUM(ride_count) AS BIGINT) AS total_rides,
       ROUND(AVG(avg_fare), 2) AS avg_fare_usd, ROUND(AVG(avg_duration_min), 1) AS avg_duration_min
FROM rides_per_hour {where}
GROUP BY pickup_hour, provider ORDER BY pickup_hour, provider
""")


def _top_routes_sql(where: str, limit: int) -> str:
    return with_silver_trips(_ROUTES_GOLD + f"""
SELECT pickup_location_id, dropoff_location_id, provider, ride_count AS total_rides,
       ROUND(avg_fare, 2) AS avg_fare_usd, ROUND(avg_duration_min, 1) AS avg_duration_min
FROM top_routes {where}
ORDER BY total_rides DESC, pickup_location_id, dropoff_location_id, provider
LIMIT {limit}
""")


def _day_of_week_sql(where: str = "") -> str:
    return with_silver_trips(_DOW_GOLD + f"""
SELECT pickup_day_of_week, provider, ride_count AS total_rides, ROUND(avg_fare, 2) AS avg_fare_usd,
       CASE pickup_day_of_week WHEN 1 THEN 'Sunday' WHEN 2 THEN 'Monday' WHEN 3 THEN 'Tuesday'
            WHEN 4 THEN 'Wednesday' WHEN 5 THEN 'Thursday' WHEN 6 THEN 'Friday'
            WHEN 7 THEN 'Saturday' ELSE '?' END AS day_name
FROM dow_demand {where}
ORDER BY pickup_day_of_week, provider
""")


RIDES_PER_DAY_SQL = _rides_per_day_sql()
RIDES_PER_DAY_UBER_SECOND_WEEK_SQL = _rides_per_day_sql(
    "WHERE provider = 'uber' AND trip_date >= DATE '2024-01-08' AND trip_date <= DATE '2024-01-14'"
)
RIDES_PER_HOUR_SQL = _rides_per_hour_sql()
RIDES_PER_HOUR_LYFT_ON_DATE_SQL = _rides_per_hour_sql(
    "WHERE provider = 'lyft' AND trip_date = DATE '2024-01-15'"
)
PROVIDER_SUMMARY_REPORT_SQL = with_silver_trips(_SUMMARY_GOLD + """
SELECT provider, total_rides, ROUND(avg_fare, 2) AS avg_fare_usd, ROUND(avg_tip, 2) AS avg_tip_usd,
       ROUND(avg_distance_miles, 2) AS avg_distance_miles, ROUND(avg_duration_min, 1) AS avg_duration_min,
       ROUND(total_revenue, 2) AS total_revenue_usd, ROUND(avg_speed_mph, 1) AS avg_speed_mph
FROM provider_summary ORDER BY total_rides DESC, provider
""")
HEAD_TO_HEAD_SQL = with_silver_trips(_SUMMARY_GOLD + """
SELECT provider, total_rides, ROUND(avg_fare, 2) AS avg_fare_usd,
       ROUND(avg_tip / avg_fare * 100, 1) AS tip_rate_pct,
       ROUND(avg_distance_miles, 2) AS avg_distance_miles,
       ROUND(avg_fare / avg_distance_miles, 2) AS fare_per_mile,
       ROUND(avg_duration_min, 1) AS avg_duration_min, ROUND(total_revenue, 2) AS total_revenue_usd
FROM provider_summary WHERE provider IN ('uber', 'lyft') ORDER BY provider
""")
TOP_ROUTES_REPORT_SQL = _top_routes_sql("", 20)
TOP_ROUTES_LYFT_SQL = _top_routes_sql("WHERE provider = 'lyft'", 200)
DAY_OF_WEEK_SQL = _day_of_week_sql()
DAY_OF_WEEK_YELLOW_SQL = _day_of_week_sql("WHERE provider = 'yellow'")
