"""Empty and degenerate inputs: results keep their schema and never fail."""

from __future__ import annotations

import os

from tests.rows import yellow, yellow_frame
from tripmart.feeds import YELLOW
from tripmart.operators import analytics, cleaning, marts, reports
from tripmart.sources import landing
from tripmart.sources.raw import read_manifest


def empty_silver(spark):
    return cleaning.clean(yellow_frame(spark, []), YELLOW)


def test_marts_and_reports_on_no_trips(spark):
    silver = empty_silver(spark)
    gold = marts.gold_tables(silver)
    assert all(df.count() == 0 for df in gold.values())
    one_pass = marts.gold_from_base(marts.gold_base(silver))
    assert all(df.count() == 0 for df in one_pass.values())
    assert reports.rides_per_day(gold["rides_per_hour"]).count() == 0
    assert reports.head_to_head(gold["provider_summary"]).count() == 0


def test_analyses_on_no_trips(spark):
    silver = empty_silver(spark)
    for analysis in (
        analytics.provider_market_share,
        analytics.dense_hourly_demand,
        analytics.rolling_7day_demand,
        analytics.weekday_daily_average,
        analytics.zone_leader,
        analytics.zone_flow_balance,
        analytics.fare_quantiles_by_provider,
        analytics.hourly_surge_index,
    ):
        assert analysis(silver).count() == 0, analysis.__name__


def test_provider_with_trips_only_outside_the_period_gets_zeros(spark):
    import datetime as dt

    stray = yellow(
        tpep_pickup_datetime=dt.datetime(2008, 12, 31, 10, 0),
        tpep_dropoff_datetime=dt.datetime(2008, 12, 31, 10, 20),
    )
    silver = cleaning.clean(yellow_frame(spark, [stray]), YELLOW)
    dense = analytics.dense_hourly_demand(silver).collect()
    assert len(dense) == 1440 and sum(r.ride_count for r in dense) == 0
    rolling = analytics.rolling_7day_demand(silver).collect()
    assert len(rolling) == 60 and all(r.rides_7day_avg == 0 for r in rolling)


def test_landing_an_empty_manifest(spark, sf001, scratch):
    manifest = read_manifest(spark, sf001).where("false")
    assert landing.land_raw(spark, manifest, sf001, os.path.join(scratch, "raw")).count() == 0


def test_stream_with_no_arrivals(spark, scratch):
    from tripmart.streaming.clean_stream import read_stream_silver, start_clean_stream

    incoming = os.path.join(scratch, "in")
    os.makedirs(os.path.join(incoming, "yellow"))
    start_clean_stream(spark, incoming, os.path.join(scratch, "silver"), os.path.join(scratch, "ck")).awaitTermination()
    assert read_stream_silver(spark, os.path.join(scratch, "silver")).count() == 0
