"""Physical plans: pushed filters, pruned reads, no needless shuffles, no Python in the hot path."""

from __future__ import annotations

import pytest

from tests.test_against_sql import CASES
from tripmart.feeds import FHVHV, YELLOW
from tripmart.operators import analytics, cleaning, marts
from tripmart.plans import queries as q
from tripmart.sources.raw import scan_feed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    """The formatted physical plan, with every scan's pushed filters and read schema."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("feed", [YELLOW, FHVHV], ids=lambda f: f.name)
def test_cleaning_is_one_narrow_stage_with_pushed_filters(spark, sf01, feed):
    text = plan(cleaning.clean(scan_feed(spark, sf01, feed), feed))
    assert "Exchange" not in text
    assert f"IsNotNull({feed.pickup})" in text
    assert f"GreaterThan({feed.fare},0.0)" in text
    assert f"GreaterThan({feed.distance},0.0)" in text
    assert "[codegen id" in text


def test_scan_reads_only_needed_columns(spark, sf01):
    text = plan(cleaning.clean(scan_feed(spark, sf01, YELLOW), YELLOW))
    read_schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read_schemas
    for line in read_schemas:
        assert "VendorID" not in line and "total_amount" not in line and "RatecodeID" not in line


def test_marts_aggregate_partially_before_the_shuffle(spark, sf01):
    text = plan(marts.rides_per_hour(q.valid_trips(spark, sf01)))
    assert "partial_count" in text and "partial_avg" in text


def test_top_routes_is_a_bounded_top_k(spark, sf01):
    text = plan(marts.top_routes(q.valid_trips(spark, sf01)))
    assert "TakeOrderedAndProject" in text and "Arguments: 500," in text


def test_per_provider_ranking_limits_before_the_shuffle(spark, sf01):
    df = analytics.top_routes_per_provider(q.valid_trips(spark, sf01))
    df.collect()
    assert "WindowGroupLimit" in plan(df)


CROSS_JOIN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", sorted(CASES))
def test_no_python_evaluation_and_no_cross_join(spark, sf001, name):
    query, _ = CASES[name]
    text = plan(query(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)
    assert not any(node in text for node in CROSS_JOIN_NODES)


@pytest.mark.parametrize(
    "analysis",
    [analytics.dense_hourly_demand, analytics.rolling_7day_demand, analytics.weekday_daily_average],
    ids=lambda f: f.__name__,
)
def test_trips_are_scanned_once(spark, sf01, analysis):
    df = analysis(q.valid_trips(spark, sf01))
    df.collect()
    final = plan(df).split("== Initial Plan ==")[0]
    # One scan per raw monthly file; a second use of an aggregate is a reused exchange.
    assert final.count("Scan parquet") == 4


def test_route_statistics_broadcast_only_the_bounded_top_k(spark, sf01):
    text = plan(analytics.route_duration_by_hour(q.valid_trips(spark, sf01)))
    assert "BroadcastHashJoin" in text
    exchange = text[text.index("BroadcastExchange"):]
    assert "TakeOrderedAndProject" in exchange and "Arguments: 500," in exchange
