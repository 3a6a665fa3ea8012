"""Gold marts and reports: semantics, parameters, ordering and invariants."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.rows import fhvhv, fhvhv_frame, yellow, yellow_frame
from tripmart.feeds import FHVHV, YELLOW
from tripmart.operators import cleaning, marts, reports
from tripmart.plans import queries as q
from tripmart.schema import DOW_DEMAND_SCHEMA


def silver_of(spark, yellow_rows=(), fhvhv_rows=()):
    parts = []
    if yellow_rows:
        parts.append(cleaning.clean(yellow_frame(spark, list(yellow_rows)), YELLOW))
    if fhvhv_rows:
        parts.append(cleaning.clean(fhvhv_frame(spark, list(fhvhv_rows)), FHVHV))
    return cleaning.union_feeds(parts)


def at(hour: int, minutes: int = 20):
    start = dt.datetime(2024, 1, 8, hour, 0)
    return {"tpep_pickup_datetime": start, "tpep_dropoff_datetime": start + dt.timedelta(minutes=minutes)}


def test_null_tips_differ_by_feed(spark):
    silver = silver_of(
        spark,
        [yellow(tip_amount=2.0), yellow(tip_amount=None)],
        [fhvhv(tips=2.0), fhvhv(tips=None)],
    )
    tips = {r.provider: r.avg_tip for r in marts.provider_summary(silver).collect()}
    assert tips == {"yellow": 2.0, "uber": 1.0}


def test_daily_report_averages_hourly_means_unweighted(spark):
    silver = silver_of(
        spark,
        [yellow(fare_amount=10.0, **at(8))] + [yellow(fare_amount=30.0, **at(9)) for _ in range(3)],
    )
    (row,) = reports.rides_per_day(marts.rides_per_hour(silver)).collect()
    assert (row.total_rides, row.avg_fare_usd, row.total_revenue_usd) == (4, 20.0, 100.0)


def test_head_to_head_uses_ratios_of_means(spark):
    trips = [
        fhvhv(base_passenger_fare=10.0, tips=5.0, trip_miles=1.0),
        fhvhv(base_passenger_fare=30.0, tips=3.0, trip_miles=9.0),
    ]
    (row,) = reports.head_to_head(marts.provider_summary(silver_of(spark, fhvhv_rows=trips))).collect()
    assert row.provider == "uber"
    assert row.tip_rate_pct == 20.0
    assert row.fare_per_mile == 4.0


def test_head_to_head_without_uber_or_lyft_is_empty(spark):
    summary = marts.provider_summary(silver_of(spark, [yellow()]))
    assert reports.head_to_head(summary).count() == 0


def test_route_cut_precedes_provider_filter(spark):
    trips = []
    for zone in range(1, 501):
        trips += [fhvhv(PULocationID=zone, DOLocationID=zone)] * 2
    trips.append(fhvhv(hvfhs_license_num="HV0005"))
    routes = marts.top_routes(silver_of(spark, fhvhv_rows=trips))
    assert routes.count() == 500
    assert reports.top_routes(routes, provider="lyft", limit=200).count() == 0
    assert reports.top_routes(routes, provider="uber", limit=200).count() == 200


def test_top_routes_ties_break_by_keys(spark):
    trips = [fhvhv(PULocationID=z, DOLocationID=1) for z in (5, 3, 4)]
    top = marts.top_routes(silver_of(spark, fhvhv_rows=trips), limit=2).collect()
    assert [r.pickup_location_id for r in top] == [3, 4]


def test_provider_filter(spark):
    silver = silver_of(spark, [yellow()], [fhvhv()])
    dow = marts.dow_demand(silver)
    assert reports.day_of_week(dow, provider="").count() == 2
    assert reports.day_of_week(dow, provider=None).count() == 2
    assert reports.day_of_week(dow, provider="Uber").count() == 0
    # A made-up injection attempt is just an unknown provider name.
    assert reports.day_of_week(dow, provider="x' OR '1'='1").count() == 0
    assert [r.provider for r in reports.day_of_week(dow, provider="uber").collect()] == ["uber"]


def test_date_range(spark):
    silver = silver_of(
        spark,
        [
            yellow(tpep_pickup_datetime=dt.datetime(2024, 1, d, 8), tpep_dropoff_datetime=dt.datetime(2024, 1, d, 8, 20))
            for d in (7, 8, 9)
        ],
    )
    hourly = marts.rides_per_hour(silver)
    same_day = reports.rides_per_day(hourly, start_date="2024-01-08", end_date="2024-01-08").collect()
    assert [r.trip_date for r in same_day] == [dt.date(2024, 1, 8)]
    assert reports.rides_per_day(hourly, start_date="2024-01-09", end_date="2024-01-08").count() == 0
    assert reports.rides_per_day(hourly, start_date="2024-01-08").count() == 2
    assert reports.rides_per_hour(hourly, date="2024-01-09").count() == 1


@pytest.mark.parametrize("bad", ["2024-13-01", "yesterday", "2024-01-08' OR '1'='1", "2024/01/08"])
def test_malformed_dates_are_rejected(spark, bad):
    hourly = marts.rides_per_hour(silver_of(spark, [yellow()]))
    with pytest.raises(ValueError):
        reports.rides_per_day(hourly, start_date=bad)
    with pytest.raises(ValueError):
        reports.rides_per_hour(hourly, date=bad)


@pytest.mark.parametrize("limit,ok", [(1, True), (200, True), (0, False), (201, False), (True, False), ("20", False)])
def test_route_limit_bounds(spark, limit, ok):
    routes = marts.top_routes(silver_of(spark, [yellow()]))
    if ok:
        assert reports.top_routes(routes, limit=limit).count() == 1
    else:
        with pytest.raises(ValueError):
            reports.top_routes(routes, limit=limit)


def test_unknown_weekday_has_question_mark(spark):
    dow = spark.createDataFrame([(0, "yellow", 1, 2.0), (8, "yellow", 1, 2.0), (2, "yellow", 1, 2.0)], DOW_DEMAND_SCHEMA)
    names = {r.pickup_day_of_week: r.day_name for r in reports.day_of_week(dow).collect()}
    assert names == {0: "?", 8: "?", 2: "Monday"}


def test_nan_fare_stays_nan_in_reports(spark):
    summary = marts.provider_summary(silver_of(spark, [yellow(fare_amount=float("nan")), yellow()]))
    (row,) = reports.provider_summary(summary).collect()
    assert row.avg_fare_usd != row.avg_fare_usd


def test_report_order(spark, sf01):
    hourly = q.gold_rides_per_hour(spark, sf01)
    daily = [(r.trip_date, r.provider) for r in reports.rides_per_day(hourly).collect()]
    assert daily == sorted(daily)
    hours = [(r.pickup_hour, r.provider) for r in reports.rides_per_hour(hourly).collect()]
    assert hours == sorted(hours)
    summary = reports.provider_summary(q.gold_provider_summary(spark, sf01)).collect()
    assert [(-r.total_rides, r.provider) for r in summary] == sorted((-r.total_rides, r.provider) for r in summary)
    routes = reports.top_routes(q.gold_top_routes(spark, sf01), limit=200).collect()
    keys = [(-r.total_rides, r.pickup_location_id, r.dropoff_location_id, r.provider) for r in routes]
    assert keys == sorted(keys)
    weekly = [(r.pickup_day_of_week, r.provider) for r in reports.day_of_week(q.gold_dow_demand(spark, sf01)).collect()]
    assert weekly == sorted(weekly)


def test_gold_invariants(spark, sf01):
    silver = q.valid_trips(spark, sf01)
    n, revenue, groups = silver.agg(
        F.count(F.lit(1)),
        F.sum("fare_amount"),
        F.count_distinct("pickup_location_id", "dropoff_location_id", "provider"),
    ).first()
    gold = marts.gold_tables(silver)
    assert gold["rides_per_hour"].agg(F.sum("ride_count")).first()[0] == n
    assert gold["provider_summary"].agg(F.sum("total_rides")).first()[0] == n
    assert gold["dow_demand"].agg(F.sum("ride_count")).first()[0] == n
    assert gold["rides_per_hour"].agg(F.sum("total_revenue")).first()[0] == pytest.approx(revenue)
    assert gold["provider_summary"].agg(F.sum("total_revenue")).first()[0] == pytest.approx(revenue)
    assert gold["top_routes"].count() == min(500, groups)


def test_repartitioned_input_gives_the_same_reports(spark, sf01):
    silver = q.valid_trips(spark, sf01)
    shuffled = silver.repartition(13, "pickup_location_id")
    a = reports.provider_summary(marts.provider_summary(silver)).collect()
    b = reports.provider_summary(marts.provider_summary(shuffled)).collect()
    assert [(r.provider, r.total_rides, r.avg_fare_usd) for r in a] == [(r.provider, r.total_rides, r.avg_fare_usd) for r in b]
    ta = reports.top_routes(marts.top_routes(silver), limit=200).collect()
    tb = reports.top_routes(marts.top_routes(shuffled), limit=200).collect()
    assert [tuple(r)[:4] for r in ta] == [tuple(r)[:4] for r in tb]


def test_one_pass_gold_equals_separate_aggregates(spark, sf01):
    from tests.compare import mismatches

    silver = q.valid_trips(spark, sf01)
    separate = marts.gold_tables(silver)
    one_pass = marts.gold_from_base(marts.gold_base(silver))
    for table in separate:
        assert one_pass[table].columns == separate[table].columns
        assert not mismatches(one_pass[table].collect(), separate[table].collect()), table


def test_one_pass_gold_keeps_null_tips_out_of_the_mean(spark):
    silver = silver_of(spark, [yellow(tip_amount=2.0), yellow(tip_amount=None)], [fhvhv(tips=None)])
    tips = {r.provider: r.avg_tip for r in marts.gold_from_base(marts.gold_base(silver))["provider_summary"].collect()}
    assert tips == {"yellow": 2.0, "uber": 0.0}
