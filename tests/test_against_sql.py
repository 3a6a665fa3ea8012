"""Each query against an independent DuckDB statement of the same result."""

from __future__ import annotations

import pytest

from tests.compare import mismatches
from tests.conftest import duck
from tripmart.operators import analytics, cleaning, demand, fares, fleet, marts, places, quality, reports
from tripmart.plans import jobs
from tripmart.plans import queries as q

CASES = {
    "silver_trips": (q.silver_trips, cleaning.SILVER_TRIPS_UNION_SQL),
    "clean_yellow": (q.clean_yellow, cleaning.CLEAN_YELLOW_SQL),
    "clean_fhvhv": (q.clean_fhvhv, cleaning.CLEAN_FHVHV_SQL),
    "scan_raw_yellow": (q.scan_raw_yellow, quality.SCAN_RAW_YELLOW_SQL),
    "gold_rides_per_hour": (q.gold_rides_per_hour, marts.RIDES_PER_HOUR_SQL),
    "gold_provider_summary": (q.gold_provider_summary, marts.PROVIDER_SUMMARY_SQL),
    "gold_top_routes": (q.gold_top_routes, marts.TOP_ROUTES_SQL),
    "gold_dow_demand": (q.gold_dow_demand, marts.DOW_DEMAND_SQL),
    "all_routes_summary": (q.all_routes_summary, marts.ALL_ROUTES_SQL),
    "build_gold": (q.build_gold, jobs.BUILD_GOLD_COUNTS_SQL),
    "refresh_all": (q.refresh_all, jobs.REFRESH_ALL_COUNTS_SQL),
    "gold_reconciliation": (q.gold_reconciliation, jobs.GOLD_RECONCILIATION_SQL),
    "report_rides_per_day": (q.report_rides_per_day, reports.RIDES_PER_DAY_SQL),
    "report_rides_per_day_filtered": (
        q.report_rides_per_day_filtered,
        reports.RIDES_PER_DAY_UBER_SECOND_WEEK_SQL,
    ),
    "report_rides_per_hour": (q.report_rides_per_hour, reports.RIDES_PER_HOUR_SQL),
    "report_rides_per_hour_on_date": (
        q.report_rides_per_hour_on_date,
        reports.RIDES_PER_HOUR_LYFT_ON_DATE_SQL,
    ),
    "report_provider_summary": (q.report_provider_summary, reports.PROVIDER_SUMMARY_REPORT_SQL),
    "report_head_to_head": (q.report_head_to_head, reports.HEAD_TO_HEAD_SQL),
    "report_top_routes": (q.report_top_routes, reports.TOP_ROUTES_REPORT_SQL),
    "report_top_routes_provider": (q.report_top_routes_provider, reports.TOP_ROUTES_LYFT_SQL),
    "report_day_of_week": (q.report_day_of_week, reports.DAY_OF_WEEK_SQL),
    "report_day_of_week_provider": (q.report_day_of_week_provider, reports.DAY_OF_WEEK_YELLOW_SQL),
    "provider_market_share": (q.provider_market_share, analytics.PROVIDER_MARKET_SHARE_SQL),
    "daily_market_share": (q.daily_market_share, analytics.DAILY_MARKET_SHARE_SQL),
    "top_routes_per_provider": (q.top_routes_per_provider, analytics.TOP_ROUTES_PER_PROVIDER_SQL),
    "weekday_hour_demand": (q.weekday_hour_demand, analytics.WEEKDAY_HOUR_DEMAND_SQL),
    "weekday_daily_average": (q.weekday_daily_average, analytics.WEEKDAY_DAILY_AVERAGE_SQL),
    "daily_fare_weighted": (q.daily_fare_weighted, analytics.DAILY_FARE_WEIGHTED_SQL),
    "monthly_provider_summary": (q.monthly_provider_summary, analytics.MONTHLY_PROVIDER_SUMMARY_SQL),
    "tip_rate_by_provider_hour": (q.tip_rate_by_provider_hour, analytics.TIP_RATE_BY_PROVIDER_HOUR_SQL),
    "pickup_zone_demand": (q.pickup_zone_demand, analytics.PICKUP_ZONE_DEMAND_SQL),
    "speed_by_hour": (q.speed_by_hour, analytics.SPEED_BY_HOUR_SQL),
    "zone_flow_balance": (q.zone_flow_balance, analytics.ZONE_FLOW_BALANCE_SQL),
    "night_fare_premium": (q.night_fare_premium, analytics.NIGHT_FARE_PREMIUM_SQL),
    "distance_histogram": (q.distance_histogram, analytics.DISTANCE_HISTOGRAM_SQL),
    "dense_hourly_demand": (q.dense_hourly_demand, analytics.DENSE_HOURLY_DEMAND_SQL),
    "rolling_7day_demand": (q.rolling_7day_demand, analytics.ROLLING_7DAY_DEMAND_SQL),
    "hourly_surge_index": (q.hourly_surge_index, analytics.HOURLY_SURGE_INDEX_SQL),
    "provider_hourly_share": (q.provider_hourly_share, analytics.PROVIDER_HOURLY_SHARE_SQL),
    "zone_leader": (q.zone_leader, analytics.ZONE_LEADER_SQL),
    "daily_peak_hour": (q.daily_peak_hour, analytics.DAILY_PEAK_HOUR_SQL),
    "trip_rejection_counts": (q.trip_rejection_counts, quality.TRIP_REJECTION_COUNTS_SQL),
    "rejections_by_dataset": (q.rejections_by_dataset, quality.REJECTIONS_BY_DATASET_SQL),
    "rejected_trips": (q.rejected_trips, quality.REJECTED_TRIPS_SQL),
    "raw_duplicate_rows": (q.raw_duplicate_rows, quality.RAW_DUPLICATE_ROWS_SQL),
    "out_of_period_trips": (q.out_of_period_trips, quality.OUT_OF_PERIOD_TRIPS_SQL),
    "licence_code_audit": (q.licence_code_audit, quality.LICENCE_CODE_AUDIT_SQL),
    "raw_schema_check": (q.raw_schema_check, quality.RAW_SCHEMA_CHECK_SQL),
    "airport_route_demand": (q.airport_route_demand, places.AIRPORT_ROUTE_DEMAND_SQL),
    "route_class_comparison": (q.route_class_comparison, places.ROUTE_CLASS_COMPARISON_SQL),
    "like_for_like_fares": (q.like_for_like_fares, fares.LIKE_FOR_LIKE_FARES_SQL),
    "poolable_trips": (q.poolable_trips, fleet.POOLABLE_TRIPS_SQL),
    "trips_under_way": (q.trips_under_way, fleet.TRIPS_UNDER_WAY_SQL),
    "weather_holiday_demand": (q.weather_holiday_demand, demand.WEATHER_HOLIDAY_DEMAND_SQL),
    "demand_changes": (q.demand_changes, demand.DEMAND_CHANGES_SQL),
}

ROUNDED = {name for name in CASES if name.startswith("report_")}


def _check(spark, folder, name):
    query, sql = CASES[name]
    df = query(spark, folder)
    actual = df.collect()
    cur = duck(folder).execute(sql)
    expected_columns = [c[0] for c in cur.description]
    expected = cur.fetchall()
    assert df.columns == expected_columns
    bad = mismatches(actual, expected, rounded=name in ROUNDED)
    assert not bad, f"{name}: {len(bad)} differing rows, first {bad[:3]}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, sf01, name):
    _check(spark, sf01, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_on_odd_rows(spark, odd, name):
    """The same on tables with nulls, repeated rows and repeated keys."""
    _check(spark, odd, name)
