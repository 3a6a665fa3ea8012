"""Demand over time: effects of weather and holidays, lasting changes, and a forecast.

Trips are counted per provider and day or hour first.  What follows works on
these counts, which grow with the calendar and not with the trips.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import micros_between
from tripmart.operators.cleaning import with_silver_trips

HOUR = 3_600_000_000
WEEK_HOURS = 168


def daily_rides(trips: DataFrame, first: str, last: str) -> DataFrame:
    """``(provider, trip_date, rides)`` of every date from ``first`` to ``last``, days without trips included."""
    day = F.col("pickup_datetime").cast("date")
    start, end = F.lit(first).cast("date"), F.lit(last).cast("date")
    counts = trips.where(day.between(start, end)).groupBy("provider", day.alias("trip_date")).agg(F.count("*").alias("rides"))
    dates = counts.select("provider").distinct().select("provider", F.explode(F.sequence(start, end)).alias("trip_date"))
    return dates.join(counts, ["provider", "trip_date"], "left").fillna(0, ["rides"])


def weather_holiday_demand(trips: DataFrame, calendar: DataFrame, first: str, last: str) -> DataFrame:
    """Trips on holidays, wet, dry and unknown days against what dry days of the same weekdays have.

    Each date is matched with the mean of all dry dates of its weekday, so the
    weekly cycle cancels out.  ``calendar`` names dates as numbers
    (``day_id``, yyyymmdd); a date that it lacks, or whose rain isn't known,
    is ``unknown`` unless it is a holiday.
    """
    rain = F.nanvl("precipitation_mm", F.lit(None))
    dry_or_wet = F.when(rain.isNull(), "unknown").when(rain > 0, "wet").otherwise("dry")
    kinds = calendar.select("day_id", F.when(F.col("is_holiday"), "holiday").otherwise(dry_or_wet).alias("day_kind"))
    days = daily_rides(trips, first, last).withColumn("day_id", F.date_format("trip_date", "yyyyMMdd").cast("long"))
    days = days.join(kinds, "day_id", "left").fillna("unknown", ["day_kind"])
    same_weekday = Window.partitionBy("provider", F.dayofweek("trip_date"))
    usual = F.avg(F.when(F.col("day_kind") == "dry", F.col("rides"))).over(same_weekday)
    found = days.withColumn("usual", usual).groupBy("provider", "day_kind").agg(
        F.count("*").alias("days"),
        F.sum("rides").alias("rides"),
        # A weekday without any dry date leaves nothing to compare with.
        F.when(F.count("usual") == F.count("*"), F.sum("usual")).alias("usual_rides"),
    )
    return found.withColumn("demand_index", F.try_divide("rides", "usual_rides") * 100)


def demand_changes(trips: DataFrame, first: str, last: str, days: int = 14) -> DataFrame:
    """Dates on which the level of a provider's demand shifted for good.

    The ``days`` before each date are compared with those from it on; both hold
    whole weeks, so a weekly cycle alone gives no difference.  The score is the
    difference in units of its own chance variation.  A change is a score of 4
    or more with a shift of a tenth, the largest one within ``days - 1`` days.
    """
    in_order = Window.partitionBy("provider").orderBy("trip_date")
    counts = daily_rides(trips, first, last)
    counts = counts.select(
        "provider",
        "trip_date",
        F.sum("rides").over(in_order.rowsBetween(-days, -1)).alias("rides_before"),
        F.sum("rides").over(in_order.rowsBetween(0, days - 1)).alias("rides_after"),
    )
    whole = F.col("trip_date").between(F.date_add(F.lit(first).cast("date"), days), F.date_sub(F.lit(last).cast("date"), days - 1))
    before, after = F.col("rides_before"), F.col("rides_after")
    score = F.coalesce(F.try_divide((after - before).cast("double"), F.sqrt(after + before)), F.lit(0.0))
    scored = counts.where(whole).withColumn("shift_score", score)
    size = F.abs("shift_score")
    earlier = F.coalesce(F.max(size).over(in_order.rowsBetween(1 - days, -1)), F.lit(-1.0))
    later = F.coalesce(F.max(size).over(in_order.rowsBetween(1, days - 1)), F.lit(-1.0))
    lasting = (size >= 4) & (10 * F.abs(after - before) >= before) & (size > earlier) & (size >= later)
    return scored.withColumn("is_change", lasting)


# --- forecast ------------------------------------------------------------------


def _weighted(decay: float) -> Callable[[Column], Column]:
    """Mean of the same hour in past weeks; a week counts ``decay`` times as much as the one after it."""

    def forecast(weeks: Column) -> Column:
        start = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("weight"))
        add = lambda a, n: F.struct((a["sum"] * decay + n).alias("sum"), (a["weight"] * decay + 1).alias("weight"))
        return F.aggregate(weeks, start, add, lambda a: a["sum"] / a["weight"])

    return forecast


def _median(weeks: Column) -> Column:
    ordered, n = F.array_sort(weeks), F.size(weeks)
    low, high = F.floor((n - 1) / 2).cast("int") + 1, F.floor(n / 2).cast("int") + 1
    return (F.element_at(ordered, low) + F.element_at(ordered, high)) / 2


WEEK_BEFORE = "week before"

# Ways to forecast an hour from the counts of the same hour in the weeks before, oldest first.
METHODS: dict[str, Callable[[Column], Column]] = {
    WEEK_BEFORE: lambda weeks: F.element_at(weeks, -1).cast("double"),
    "recent weeks": _weighted(0.6),
    "all weeks": _weighted(0.9),
    "median": _median,
}


def forecasts(trips: DataFrame, known_from: str, start: str, tested_weeks: int = 2) -> DataFrame:
    """Every method's forecast of the week from ``start`` on and of the ``tested_weeks`` before it.

    Returns ``(provider, week, hour, method, forecast, actual)``; ``week`` is 0
    for the week to forecast and negative for the known weeks.  A forecast of
    any week uses only trips of the weeks before it.
    """
    start_at, known = F.lit(start).cast("timestamp_ntz"), F.lit(known_from).cast("timestamp_ntz")
    hour = F.floor(micros_between(start_at, "pickup_datetime") / HOUR)
    counted = trips.where((F.col("pickup_datetime") >= known)).select("provider", hour.alias("hour")).where(F.col("hour") < WEEK_HOURS)
    counted = counted.groupBy("provider", "hour").agg(F.count("*").alias("rides"))
    # Whole weeks only, so that all hours of the week have an equally long past.
    weeks = F.floor(micros_between(known, start_at) / (HOUR * WEEK_HOURS))
    first = -weeks * WEEK_HOURS
    providers = counted.where("hour < 0").select("provider").distinct()
    grid = providers.select("provider", F.explode(F.sequence(first, F.lit(WEEK_HOURS - 1).cast("long"))).alias("hour"))
    grid = grid.join(counted, ["provider", "hour"], "left").fillna(0, ["rides"])
    series = grid.groupBy("provider", F.pmod("hour", F.lit(WEEK_HOURS)).alias("hour"))
    series = series.agg(F.array_sort(F.collect_list(F.struct("hour", "rides")))["rides"].alias("weeks"))
    targets = []
    for week in range(-tested_weeks, 1):
        past = F.slice("weeks", 1, F.size("weeks") - 1 + week)
        for name, method in METHODS.items():
            actual = F.element_at("weeks", week - 1)
            targets.append(F.struct(F.lit(week).alias("week"), F.lit(name).alias("method"), method(past).alias("forecast"), actual.alias("actual")))
    return series.select("provider", "hour", F.inline(F.array(*targets)))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Summed absolute error of each provider's forecasts, per week and method."""
    error = F.sum(F.abs(F.col("forecast") - F.col("actual")))
    return forecasts.groupBy("provider", "week", "method").agg(error.alias("error"))


def chosen_forecast(forecasts: DataFrame) -> DataFrame:
    """The forecasts of week 0 by the method that did best for the provider in the weeks before."""
    tested = forecast_errors(forecasts.where("week < 0")).groupBy("provider", "method").agg(F.sum("error").alias("error"))
    best = tested.groupBy("provider").agg(F.min(F.struct("error", "method"))["method"].alias("method"))
    return forecasts.where("week = 0").join(best, ["provider", "method"])


def hourly_demand_forecast(trips: DataFrame, known_from: str, start: str) -> DataFrame:
    """Trips expected in every hour of the week from ``start`` on, beside those that came.

    Learned from the trips between ``known_from`` and ``start`` alone.
    """
    found = chosen_forecast(forecasts(trips, known_from, start))
    hour_start = F.lit(start).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour").cast("int"))
    return found.select("provider", hour_start.alias("hour_start"), F.col("forecast").alias("forecast_rides"), F.col("actual").alias("actual_rides"))


def forecast_quality(trips: DataFrame, known_from: str, start: str) -> DataFrame:
    """Error of the forecast per provider beside that of repeating the week before."""
    made = forecasts(trips, known_from, start)
    chosen = forecast_errors(chosen_forecast(made)).select("provider", "method", F.col("error").alias("forecast_error"))
    repeated = forecast_errors(made.where((F.col("week") == 0) & (F.col("method") == WEEK_BEFORE)))
    return chosen.join(repeated.select("provider", F.col("error").alias("week_before_error")), "provider")


# DuckDB statements of the same results for January and February 2024.
_DAILY = """
, days AS (
    SELECT provider, CAST(d AS DATE) AS trip_date, (
        SELECT COUNT(*) FROM silver_trips t WHERE t.provider = p.provider AND CAST(pickup_datetime AS DATE) = CAST(d AS DATE)
    ) AS rides
    FROM (SELECT DISTINCT provider FROM silver_trips WHERE pickup_datetime >= '2024-01-01' AND pickup_datetime < '2024-03-01') p,
         generate_series(DATE '2024-01-01', DATE '2024-02-29', INTERVAL 1 DAY) g(d)
)"""

WEATHER_HOLIDAY_DEMAND_SQL = with_silver_trips(_DAILY + """,
kinds AS (
    SELECT days.*, dayofweek(trip_date) AS weekday,
           CASE WHEN is_holiday THEN 'holiday' WHEN precipitation_mm IS NULL OR isnan(precipitation_mm) THEN 'unknown'
                WHEN precipitation_mm > 0 THEN 'wet' ELSE 'dry' END AS day_kind
    FROM days LEFT JOIN calendar ON day_id = CAST(strftime(trip_date, '%Y%m%d') AS BIGINT)
),
dry AS (SELECT provider, weekday, AVG(rides) AS usual FROM kinds WHERE day_kind = 'dry' GROUP BY 1, 2)
SELECT provider, day_kind, COUNT(*) AS days, CAST(SUM(rides) AS BIGINT) AS rides,
       CASE WHEN COUNT(usual) = COUNT(*) THEN SUM(usual) END AS usual_rides,
       SUM(rides) / NULLIF(CASE WHEN COUNT(usual) = COUNT(*) THEN SUM(usual) END, 0) * 100 AS demand_index
FROM kinds LEFT JOIN dry USING (provider, weekday) GROUP BY 1, 2
""")

DEMAND_CHANGES_SQL = with_silver_trips(_DAILY + """,
sums AS (
    SELECT a.provider, a.trip_date,
           CAST(SUM(b.rides) FILTER (b.trip_date < a.trip_date) AS BIGINT) AS rides_before,
           CAST(SUM(b.rides) FILTER (b.trip_date >= a.trip_date) AS BIGINT) AS rides_after
    FROM days a JOIN days b ON a.provider = b.provider AND b.trip_date BETWEEN a.trip_date - 14 AND a.trip_date + 13
    WHERE a.trip_date BETWEEN '2024-01-15' AND '2024-02-16' GROUP BY 1, 2
),
scores AS (SELECT *, COALESCE((rides_after - rides_before) / NULLIF(sqrt(rides_after + rides_before), 0), 0) AS shift_score FROM sums)
SELECT *, abs(shift_score) >= 4 AND abs(rides_after - rides_before) >= 0.1 * rides_before AND NOT EXISTS (
    SELECT 1 FROM scores o WHERE o.provider = s.provider AND o.trip_date <> s.trip_date
       AND abs(o.trip_date - s.trip_date) <= 13
       AND (abs(o.shift_score) > abs(s.shift_score) OR abs(o.shift_score) = abs(s.shift_score) AND o.trip_date < s.trip_date)
) AS is_change FROM scores s
""")
