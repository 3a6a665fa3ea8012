"""Cleaning rules at their boundaries, one hand-built trip at a time."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tests.rows import START, fhvhv, fhvhv_frame, seconds, yellow, yellow_frame
from tripmart.feeds import FHVHV, YELLOW
from tripmart.operators import cleaning
from tripmart.schema import SILVER_SCHEMA


def kept_yellow(spark, **changes):
    return cleaning.clean(yellow_frame(spark, [yellow(**changes)]), YELLOW).collect()


def kept_fhvhv(spark, **changes):
    return cleaning.clean(fhvhv_frame(spark, [fhvhv(**changes)]), FHVHV).collect()


def outcome_yellow(spark, **changes) -> str:
    return cleaning.classify(yellow_frame(spark, [yellow(**changes)]), YELLOW).first().outcome


def test_valid_trip_measures(spark):
    (row,) = kept_yellow(spark)
    assert row.provider == "yellow"
    assert row.pickup_hour == 8
    assert row.pickup_day_of_week == 1
    assert row.trip_duration_minutes == 30.0
    assert row.speed_mph == pytest.approx(5 / 0.501)
    assert row.passenger_count == 1


def test_silver_schema(spark):
    out = cleaning.clean(yellow_frame(spark, [yellow()]), YELLOW)
    assert [(f.name, f.dataType) for f in out.schema.fields] == [
        (f.name, f.dataType) for f in SILVER_SCHEMA.fields
    ]


@pytest.mark.parametrize(
    "field", ["tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]
)
def test_missing_field_drops(spark, field):
    assert kept_yellow(spark, **{field: None}) == []
    assert outcome_yellow(spark, **{field: None}) == "missing_field"


@pytest.mark.parametrize("miles", [0.0, -1.0, None, float("nan")])
def test_bad_distance_drops(spark, miles):
    assert kept_yellow(spark, trip_distance=miles) == []


def test_nan_distance_fails_at_speed(spark):
    assert outcome_yellow(spark, trip_distance=float("nan")) == "speed"


@pytest.mark.parametrize("fare", [0.0, -1.0, None])
def test_bad_fare_drops(spark, fare):
    assert kept_yellow(spark, fare_amount=fare) == []
    assert outcome_yellow(spark, fare_amount=fare) == "fare"


def test_nan_fare_negative_tip_and_old_dates_are_kept(spark):
    (nan_fare,) = kept_yellow(spark, fare_amount=float("nan"))
    assert math.isnan(nan_fare.fare_amount)
    assert kept_yellow(spark, tip_amount=-1.0)[0].tip_amount == -1.0
    old = kept_yellow(
        spark,
        tpep_pickup_datetime=dt.datetime(2009, 1, 2, 8, 0),
        tpep_dropoff_datetime=dt.datetime(2009, 1, 2, 8, 30),
    )
    assert len(old) == 1


@pytest.mark.parametrize("riders,kept", [(1.0, 1), (6.0, 1), (0.0, 0), (7.0, 0), (None, 0)])
def test_passenger_range(spark, riders, kept):
    assert len(kept_yellow(spark, passenger_count=riders)) == kept


def test_ride_hail_has_no_passenger_rule(spark):
    (row,) = kept_fhvhv(spark)
    assert row.passenger_count is None


@pytest.mark.parametrize("secs,kept", [(60, 1), (18000, 1), (59, 0), (18001, 0), (0, 0), (-120, 0)])
def test_duration_bounds(spark, secs, kept):
    rows = kept_yellow(spark, trip_distance=0.5, tpep_dropoff_datetime=seconds(secs))
    assert len(rows) == kept


def test_duration_truncates_each_timestamp_to_seconds(spark):
    rows = kept_yellow(
        spark,
        trip_distance=0.5,
        tpep_pickup_datetime=START + dt.timedelta(microseconds=900_000),
        tpep_dropoff_datetime=START + dt.timedelta(seconds=60, microseconds=100_000),
    )
    assert len(rows) == 1
    assert rows[0].trip_duration_minutes == 1.0


def test_speed_pad(spark):
    (fast,) = kept_yellow(spark, trip_distance=10.0, tpep_dropoff_datetime=seconds(360))
    assert fast.speed_mph == pytest.approx(99.0099, abs=1e-3)
    assert kept_yellow(spark, trip_distance=10.2, tpep_dropoff_datetime=seconds(360)) == []
    assert outcome_yellow(spark, trip_distance=10.2, tpep_dropoff_datetime=seconds(360)) == "speed"


@pytest.mark.parametrize(
    "licence,provider",
    [
        ("HV0002", "juno"),
        ("HV0003", "uber"),
        ("HV0004", "via"),
        ("HV0005", "lyft"),
        ("HV0099", "other"),
        ("hv0003", "other"),
        (" HV0005", "other"),
        ("HV0005 ", "other"),
        ("", "other"),
        (None, "other"),
    ],
)
def test_licence_decoding(spark, licence, provider):
    assert kept_fhvhv(spark, hvfhs_license_num=licence)[0].provider == provider


def test_tips_by_feed(spark):
    (y,) = kept_yellow(spark, tip_amount=None)
    (f,) = kept_fhvhv(spark, tips=None)
    assert y.tip_amount is None
    assert f.tip_amount == 0.0


def test_midnight_crossing_belongs_to_pickup(spark):
    (row,) = kept_yellow(
        spark,
        tpep_pickup_datetime=dt.datetime(2024, 1, 6, 23, 50),
        tpep_dropoff_datetime=dt.datetime(2024, 1, 7, 0, 10),
    )
    assert row.pickup_hour == 23
    assert row.pickup_day_of_week == 7


def test_repeated_rows_are_kept(spark):
    rows = cleaning.clean(yellow_frame(spark, [yellow(), yellow()]), YELLOW).collect()
    assert len(rows) == 2


def test_first_failed_rule_order(spark):
    # Fails distance, fare and passengers: counted under distance only.
    assert outcome_yellow(spark, trip_distance=0.0, fare_amount=0.0, passenger_count=0.0) == "distance"
    assert outcome_yellow(spark, passenger_count=9.0, tpep_dropoff_datetime=seconds(10)) == "passengers"
    assert outcome_yellow(spark) == "kept"


def test_outcomes_per_feed():
    assert cleaning.outcomes(YELLOW) == [
        "missing_field", "distance", "fare", "passengers", "duration", "speed", "kept"
    ]
    assert "passengers" not in cleaning.outcomes(FHVHV)


def test_clean_and_classify_agree(spark, sf01):
    from tripmart.sources.raw import scan_feed

    for feed in (YELLOW, FHVHV):
        raw = scan_feed(spark, sf01, feed)
        kept = cleaning.classify(raw, feed).where("outcome = 'kept'").count()
        assert kept == cleaning.clean(raw, feed).count()


def test_empty_input_keeps_schema(spark):
    out = cleaning.clean(yellow_frame(spark, []), YELLOW)
    assert out.count() == 0
    assert [(f.name, f.dataType) for f in out.schema.fields] == [
        (f.name, f.dataType) for f in SILVER_SCHEMA.fields
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_wall_clock_times_ignore_the_session_time_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # 01:50 to 03:10 on the night New York clocks jump forward: 80 wall-clock minutes.
        (row,) = kept_yellow(
            spark,
            trip_distance=10.0,
            tpep_pickup_datetime=dt.datetime(2024, 3, 10, 1, 50),
            tpep_dropoff_datetime=dt.datetime(2024, 3, 10, 3, 10),
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.trip_duration_minutes == 80.0
    assert row.pickup_hour == 1
    assert row.pickup_day_of_week == 1
