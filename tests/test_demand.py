"""Forecast, lasting changes, weather, quantile summaries and zone ranks against brute force and planted cases."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import mismatches
from tripmart.operators import demand, network
from tripmart.plans import fare_summaries
from tripmart.plans import queries as q
from tripmart.sources.lake import Lake

KNOWN, START = "2024-01-01", "2024-02-23"


@pytest.fixture(scope="module")
def valid(spark, sf01):
    return q.valid_trips(spark, sf01).checkpoint()


def daily_trips(spark, rides_of):
    """Made-up trips at noon: ``rides_of(date)`` on each day of January and February 2024."""
    days = [dt.datetime(2024, 1, 1, 12) + dt.timedelta(days=i) for i in range(60)]
    rows = [("x", day, int(rides_of(day))) for day in days]
    rows = spark.createDataFrame(rows, "provider string, pickup_datetime timestamp_ntz, n int")
    return rows.select("provider", "pickup_datetime", F.explode(F.array_repeat(F.lit(1), F.col("n"))))


def test_forecast_is_better_than_repeating_the_week_before(spark, valid):
    rows = demand.hourly_demand_forecast(valid, KNOWN, START).collect()
    providers = {r.provider for r in valid.select("provider").distinct().collect()}
    assert len(rows) == 168 * len(providers)
    assert {r.hour_start for r in rows} == {dt.datetime(2024, 2, 23) + dt.timedelta(hours=h) for h in range(168)}
    assert all(r.forecast_rides >= 0 for r in rows)
    errors = demand.forecast_quality(valid, KNOWN, START).collect()
    assert sum(r.forecast_error for r in errors) == pytest.approx(sum(abs(r.forecast_rides - r.actual_rides) for r in rows))
    assert sum(r.forecast_error for r in errors) < 0.9 * sum(r.week_before_error for r in errors)
    last_week = valid.where("pickup_datetime >= '2024-02-23' AND pickup_datetime < '2024-03-01'").count()
    assert sum(r.actual_rides for r in rows) == last_week


def test_later_trips_leave_the_forecast_as_it_is(valid):
    whole = demand.hourly_demand_forecast(valid, KNOWN, START).drop("actual_rides").collect()
    known = demand.hourly_demand_forecast(valid.where(F.col("pickup_datetime") < START), KNOWN, START)
    assert not mismatches(known.drop("actual_rides").collect(), whole)
    assert known.agg(F.sum("actual_rides")).first()[0] == 0


@pytest.mark.parametrize("shift", [None, dt.datetime(2024, 1, 30)])
def test_only_lasting_shifts_are_changes(spark, shift):
    weekly = lambda day: 100 + 40 * (day.weekday() >= 5) - 20 * (day.weekday() == 1)
    level = lambda day: 1.3 if shift and day >= shift else 1
    found = demand.demand_changes(daily_trips(spark, lambda d: weekly(d) * level(d)), "2024-01-01", "2024-02-29").collect()
    assert len(found) == 33
    assert [r.trip_date for r in found if r.is_change] == ([shift.date()] if shift else [])


def test_wet_days_are_compared_with_dry_days_of_their_weekday(spark):
    """Made-up calendar: every fourth day is wet and has half the trips; one holiday, one day without a row."""
    wet = lambda day: day.toordinal() % 4 == 0
    trips = daily_trips(spark, lambda d: (100 + 10 * d.weekday()) / (2 if wet(d) else 1))
    days = [dt.datetime(2024, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    rows = [(int(f"{d:%Y%m%d}"), i == 14, 3.0 if wet(d) else 0.0) for i, d in enumerate(days) if i != 37]
    calendar = spark.createDataFrame(rows, "day_id long, is_holiday boolean, precipitation_mm double")
    found = {r.day_kind: r for r in demand.weather_holiday_demand(trips, calendar, "2024-01-01", "2024-02-29").collect()}
    assert found["wet"].demand_index == pytest.approx(50) and found["dry"].demand_index == pytest.approx(100)
    assert (found["holiday"].days, found["unknown"].days) == (1, 1)
    rainy = calendar.withColumn("precipitation_mm", F.lit(1.0))
    assert {r.usual_rides for r in demand.weather_holiday_demand(trips, rainy, "2024-01-01", "2024-02-29").collect()} == {None}


def test_zone_ranks_equal_a_matrix_solution(spark, valid):
    rows = valid.groupBy("pickup_location_id", "dropoff_location_id").count().collect()
    rows = [tuple(r) for r in rows if r[0] != 7]  # a zone from which no trip starts
    zones = sorted({a for a, _, _ in rows} | {b for _, b, _ in rows})
    place, n = {z: i for i, z in enumerate(zones)}, len(zones)
    moves = np.zeros((n, n))
    for a, b, trips in rows:
        moves[place[b], place[a]] += trips
    left = moves.sum(0)
    moves = np.where(left > 0, moves / np.maximum(left, 1), 1 / n)
    expected = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    found = {r.zone_id: r.zone_rank for r in network.zone_rank(valid.where("pickup_location_id <> 7")).collect()}
    assert left[place[7]] == 0 and sum(found.values()) == pytest.approx(1)
    assert [found[z] for z in zones] == pytest.approx(expected, rel=1e-6)
    assert network.zone_rank(valid.where("false")).count() == 0


def test_fare_summaries_stay_within_their_error_and_need_no_earlier_files(spark, sf01, valid, scratch):
    lake, files = Lake(scratch), q.raw_datasets(spark, sf01)
    named = {n: (p, q.FEEDS[f]) for f, d in files.items() for n, p in d.items()}
    fare_summaries.update_fare_summaries(spark, lake, {n: f for n, f in named.items() if n.endswith("_01")})
    for _ in range(2):
        # January's files are out of reach; a repeated update changes nothing.
        fare_summaries.update_fare_summaries(spark, lake, {n: f for n, f in named.items() if n.endswith("_02")})
    found = {(r.provider, r.period): r for r in fare_summaries.fare_quantiles(spark, lake).collect()}
    exact = {}
    for r in valid.select("provider", "pickup_datetime", "fare_amount", "pickup_location_id", "dropoff_location_id").collect():
        for period in (f"{r.pickup_datetime:%Y-%m}", "all"):
            exact.setdefault((r.provider, period), []).append((r.fare_amount, r[3:]))
    assert found.keys() == exact.keys()
    for key, trips in exact.items():
        fares, row = np.sort([f for f, _ in trips if f == f]), found[key]
        assert row.rides == len(trips)
        for share, value in ((0.5, row.fare_p50), (0.9, row.fare_p90)):
            first, last = np.searchsorted(fares, value, "left") + 1, np.searchsorted(fares, value, "right")
            assert last >= first and max(first - share * len(fares), share * len(fares) - last) <= 0.01 * len(fares) + 1
        assert row.routes == pytest.approx(len({route for _, route in trips}), rel=0.05)
