"""Laws of the analyses, and the approximate ones against brute force."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tripmart.operators import analytics, marts
from tripmart.plans import queries as q


@pytest.fixture(scope="module")
def trips(spark, sf01):
    cached = q.valid_trips(spark, sf01).cache()
    yield cached
    cached.unpersist(blocking=True)


@pytest.fixture(scope="module")
def trips_pd(trips) -> pd.DataFrame:
    return trips.toPandas()


def test_market_share_sums_to_100(trips, trips_pd):
    rows = analytics.provider_market_share(trips).collect()
    assert sum(r.share_pct for r in rows) == pytest.approx(100.0)
    assert sum(r.rides for r in rows) == int((trips_pd.provider != "yellow").sum())
    assert "yellow" not in {r.provider for r in rows}


def test_daily_share_sums_to_100_each_day(trips):
    per_day = analytics.daily_market_share(trips).groupBy("trip_date").agg(F.sum("share_pct").alias("s"))
    assert all(r.s == pytest.approx(100.0) for r in per_day.collect())


def test_flow_balance_sums_to_zero_per_provider(trips):
    sums = analytics.zone_flow_balance(trips).groupBy("provider").agg(F.sum("net_outflow").alias("s"))
    assert all(r.s == 0 for r in sums.collect())


def test_histogram_covers_every_trip(trips, trips_pd):
    hist = analytics.distance_histogram(trips).toPandas()
    assert hist.groupby("provider").rides.sum().to_dict() == trips_pd.groupby("provider").size().to_dict()
    assert hist.bin_mile.max() <= analytics.MAX_DISTANCE_BIN
    for _, share in hist.groupby("provider").share_pct.sum().items():
        assert share == pytest.approx(100.0)


def test_weekday_hour_sums_to_weekday_totals(trips):
    heat = analytics.weekday_hour_demand(trips).groupBy("provider", "pickup_day_of_week").agg(
        F.sum("ride_count").alias("n")
    )
    dow = marts.dow_demand(trips)
    joined = heat.join(dow, ["provider", "pickup_day_of_week"], "full")
    assert joined.where("n IS NULL OR ride_count IS NULL OR n <> ride_count").count() == 0


def test_dense_hours_cover_the_period(trips, trips_pd):
    dense = analytics.dense_hourly_demand(trips).toPandas()
    providers = trips_pd.provider.nunique()
    assert len(dense) == 1440 * providers
    in_period = trips_pd[
        (trips_pd.pickup_datetime >= "2024-01-01") & (trips_pd.pickup_datetime < "2024-03-01")
    ]
    assert dense.ride_count.sum() == len(in_period)


def test_rolling_mean_by_brute_force(trips, trips_pd):
    out = analytics.rolling_7day_demand(trips).toPandas().sort_values(["provider", "trip_date"])
    for provider, grp in out.groupby("provider"):
        rides = grp.rides.tolist()
        for i, value in enumerate(grp.rides_7day_avg.tolist()):
            window = rides[max(0, i - 6): i + 1]
            assert value == pytest.approx(sum(window) / len(window))
        assert len(grp) == 60


def test_zone_leader_by_brute_force(trips, trips_pd):
    counts = trips_pd.groupby(["pickup_location_id", "provider"]).size().reset_index(name="n")
    expected = {}
    for zone, grp in counts.groupby("pickup_location_id"):
        best = grp.sort_values(["n", "provider"], ascending=[False, True]).iloc[0]
        expected[int(zone)] = (best.provider, int(best.n), int(grp.n.sum()))
    actual = {
        r.pickup_location_id: (r.leader, r.leader_rides, r.zone_rides)
        for r in analytics.zone_leader(trips).collect()
    }
    assert actual == expected


def test_daily_peak_hour_by_brute_force(trips, trips_pd):
    df = trips_pd.assign(trip_date=trips_pd.pickup_datetime.dt.date)
    counts = df.groupby(["trip_date", "provider", "pickup_hour"]).size().reset_index(name="n")
    expected = {}
    for (d, p), grp in counts.groupby(["trip_date", "provider"]):
        best = grp.sort_values(["n", "pickup_hour"], ascending=[False, True]).iloc[0]
        expected[(d, p)] = (int(best.pickup_hour), int(best.n), int(grp.n.sum()))
    actual = {
        (r.trip_date, r.provider): (r.peak_hour, r.peak_rides, r.day_rides)
        for r in analytics.daily_peak_hour(trips).collect()
    }
    assert actual == expected


def test_distinct_routes_within_five_percent(trips, trips_pd):
    exact = trips_pd.groupby("provider").apply(
        lambda g: len(set(zip(g.pickup_location_id, g.dropoff_location_id))), include_groups=False
    )
    for r in analytics.distinct_routes_approx(trips).collect():
        assert abs(r.routes - exact[r.provider]) <= 0.05 * exact[r.provider]
        assert r.rides == int((trips_pd.provider == r.provider).sum())


def _rank_ok(values, returned, quantile) -> bool:
    ordered = sorted(values)
    n = len(ordered)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == returned]
    return any(abs(r - quantile * n) <= 0.01 * n + 1 for r in ranks)


def test_fare_quantiles_within_rank_error(trips, trips_pd):
    for r in analytics.fare_quantiles_by_provider(trips).collect():
        fares = [f for f in trips_pd[trips_pd.provider == r.provider].fare_amount if not math.isnan(f)]
        assert r.rides == len(fares)
        assert _rank_ok(fares, r.fare_p50, 0.5)
        assert _rank_ok(fares, r.fare_p90, 0.9)


def test_duration_quantiles_within_rank_error(trips, trips_pd):
    for r in analytics.duration_quantiles_by_hour(trips).collect():
        minutes = trips_pd[trips_pd.pickup_hour == r.pickup_hour].trip_duration_minutes.tolist()
        assert r.rides == len(minutes)
        assert _rank_ok(minutes, r.minutes_p50, 0.5)
        assert _rank_ok(minutes, r.minutes_p90, 0.9)


def test_fare_quantiles_skip_nan(spark):
    from tests.rows import yellow, yellow_frame
    from tripmart.feeds import YELLOW
    from tripmart.operators import cleaning

    silver = cleaning.clean(
        yellow_frame(spark, [yellow(fare_amount=float("nan")), yellow(fare_amount=10.0), yellow(fare_amount=20.0)]),
        YELLOW,
    )
    (row,) = analytics.fare_quantiles_by_provider(silver).collect()
    assert row.rides == 2
    assert row.fare_p50 in (10.0, 20.0)


def test_night_premium_null_without_night_trips(spark):
    from tests.rows import yellow, yellow_frame
    from tripmart.feeds import YELLOW
    from tripmart.operators import cleaning

    silver = cleaning.clean(yellow_frame(spark, [yellow()]), YELLOW)
    (row,) = analytics.night_fare_premium(silver).collect()
    assert (row.night_rides, row.day_rides, row.night_avg_fare, row.premium_pct) == (0, 1, None, None)


def test_top_routes_per_provider_ranks(trips):
    rows = analytics.top_routes_per_provider(trips).toPandas()
    for _, grp in rows.groupby("provider"):
        assert grp.route_rank.tolist() == list(range(1, len(grp) + 1))
        assert grp.ride_count.is_monotonic_decreasing


def test_surge_index_weights_back_to_one(trips):
    rows = analytics.hourly_surge_index(trips).toPandas()
    trips_pd = trips.select("provider", "pickup_hour", "fare_amount", "trip_distance").toPandas()
    for provider, grp in rows.groupby("provider"):
        miles = trips_pd[trips_pd.provider == provider].groupby("pickup_hour").trip_distance.sum()
        weighted = sum(grp.set_index("pickup_hour").surge_index * miles) / miles.sum()
        assert weighted == pytest.approx(1.0)


def test_hourly_share_sums_to_100_each_hour(trips):
    sums = analytics.provider_hourly_share(trips).groupBy("pickup_hour").agg(F.sum("share_pct").alias("s"))
    assert all(r.s == pytest.approx(100.0) for r in sums.collect())


def test_route_duration_by_hour_by_brute_force(trips, trips_pd):
    rows = analytics.route_duration_by_hour(trips, routes=50).toPandas()
    keys = ["pickup_location_id", "dropoff_location_id", "provider"]
    counts = trips_pd.groupby(keys).size().reset_index(name="n")
    top = counts.sort_values(["n"] + keys, ascending=[False, True, True, True]).head(50)
    assert set(map(tuple, rows[keys].drop_duplicates().values)) == set(map(tuple, top[keys].values))
    picked = trips_pd.merge(top[keys], on=keys)
    for _, r in rows.iterrows():
        grp = picked[
            (picked.pickup_location_id == r.pickup_location_id)
            & (picked.dropoff_location_id == r.dropoff_location_id)
            & (picked.provider == r.provider)
            & (picked.pickup_hour == r.pickup_hour)
        ].trip_duration_minutes.tolist()
        assert r.rides == len(grp)
        assert r.avg_duration_min == pytest.approx(sum(grp) / len(grp))
        assert _rank_ok(grp, r.minutes_p50, 0.5) and _rank_ok(grp, r.minutes_p90, 0.9)
    assert rows.rides.sum() == len(picked)


def test_route_duration_takes_any_positive_number_of_routes(trips):
    assert analytics.route_duration_by_hour(trips, routes=1_000_000).agg({"rides": "sum"}).first()[0] == trips.count()
    with pytest.raises(ValueError):
        analytics.route_duration_by_hour(trips, routes=0)
