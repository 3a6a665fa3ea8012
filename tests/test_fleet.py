"""Shared rides and simultaneous trips on hand-made trips, and ride-hail measures that need raw columns."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.rows import START, seconds
from tripmart.operators import fleet, ride_hail
from tripmart.schema import SILVER_SCHEMA


def silver(spark, rows):
    """Made-up silver trips from ``(provider, start, minutes, pickup zone, dropoff zone)``; starts in seconds from 08:00."""
    made = []
    for provider, start, minutes, a, b in rows:
        at = seconds(start)
        made.append((provider, at, at + dt.timedelta(minutes=minutes), a, b, 5.0, 20.0, 1.0, None, at.hour, 1, float(minutes), 9.0))
    return spark.createDataFrame(made, SILVER_SCHEMA)


def test_poolable_trips_across_hours_and_borders(spark):
    trips = [
        ("a", -120.0, 20, 1, 2), ("a", 60.0, 20, 1, 2),  # 07:58 and 08:01
        ("a", 3300.0, 20, 1, 2), ("a", 3600.0, 20, 1, 2),  # exactly five minutes apart, in two hours
        ("a", 7000.0, 20, 1, 2), ("a", 7300.000001, 20, 1, 2),  # a microsecond too far
        ("a", 9000.0, 20, 1, 2), ("a", 9000.0, 20, 2, 1), ("b", 9000.0, 20, 1, 2),  # other direction, other provider
        ("b", 20000.0, 20, 3, 3), ("b", 20000.0, 20, 3, 3),  # one trip, stored twice
        ("b", 30000.0, 20, 3, 3), ("b", 30000.0, 21, 3, 3),  # two trips
    ]
    found = {(r.provider, r.pickup_hour): (r.rides, r.poolable_rides) for r in fleet.poolable_trips(silver(spark, trips)).collect()}
    assert found == {
        ("a", 7): (1, 1), ("a", 8): (2, 2), ("a", 9): (2, 1), ("a", 10): (3, 0),
        ("b", 10): (1, 0), ("b", 13): (1, 0), ("b", 16): (2, 2),
    }


def test_trips_under_way_are_carried_over_hours_and_days(spark):
    trips = [
        ("a", 0.0, 30, 1, 2), ("a", 1800.0, 30, 1, 2),  # one ends as the other starts
        ("a", 3600.0 * 15.5, 150, 1, 2), ("a", 3600.0 * 16 + 0.5, 1, 1, 2),  # from 23:30 on, past midnight
    ]
    found = {r.hour_start: (r.peak_trips, round(r.avg_trips, 6)) for r in fleet.trips_under_way(silver(spark, trips)).collect()}
    midnight = dt.datetime(2024, 1, 8)
    assert found == {
        START: (1, 1.0),
        midnight - dt.timedelta(hours=1): (1, 0.5),
        midnight: (2, round(1 + 1 / 60, 6)),
        midnight + dt.timedelta(hours=1): (1, 1.0),
    }


def test_waits_count_fractions_of_a_second(spark):
    """Made-up requests: null, after the pickup, at the pickup, and with fractions."""
    waits = [(None,), (seconds(1),), (START,), (seconds(-60.5),), (seconds(-90.25),)]
    rows = [(1, 8, START, request) for (request,) in waits] + [(2, 8, START, None)]
    trips = spark.createDataFrame(rows, "pickup_location_id int, pickup_hour int, pickup_datetime timestamp_ntz, _request_datetime timestamp_ntz")
    found = {r.pickup_location_id: r for r in ride_hail.ride_hail_waits(trips).collect()}
    assert (found[1].rides, found[1].waits) == (5, 3)
    assert found[1].avg_wait_min == pytest.approx((60.5 + 90.25) / 3 / 60, rel=1e-12)
    assert found[1].wait_p90_min == pytest.approx(90.25 / 60, rel=1e-12)
    assert found[2][2:] == (1, 0, None, None)


def test_driver_pay_share_leaves_unpaid_trips_out_of_the_sums(spark):
    rows = [("a", START, 20.0, 15.0), ("a", START, 30.0, None), ("a", START, 10.0, 0.0), ("b", dt.datetime(2024, 2, 1), 9.0, None)]
    trips = spark.createDataFrame(rows, "provider string, pickup_datetime timestamp_ntz, fare_amount double, _driver_pay double")
    found = {r.provider: tuple(r) for r in ride_hail.driver_pay_share(trips).collect()}
    assert found == {"a": ("2024-01", "a", 3, 2, 30.0, 15.0, 50.0), "b": ("2024-02", "b", 1, 0, None, None, None)}


def test_restated_days_are_those_with_late_trips(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    rows = [("a", day(1), 5.0, "x_2024_01"), ("a", day(1), 7.0, "x_2024_02"), ("a", day(2), 5.0, "x_2024_01"), ("a", day(3), 5.0, "x_2024_02")]
    trips = spark.createDataFrame(rows, "provider string, pickup_datetime timestamp_ntz, fare_amount double, _dataset string")
    found = ride_hail.restated_days(trips, "2024_01", "2024_02").collect()
    assert [tuple(r) for r in found] == [("a", dt.date(2024, 1, 1), 1, 2, 5.0, 12.0)]
