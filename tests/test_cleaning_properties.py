"""Random raw rows: Spark's classification against a plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from tripmart.feeds import YELLOW
from tripmart.operators import cleaning
from tripmart.schema import YELLOW_RAW_SCHEMA

START = dt.datetime(2024, 1, 1)

EDGE_NUMBERS = [float("nan"), 0.0, -1.0, 1e9]


@st.composite
def sometimes_null(draw, values):
    """``values`` nine times in ten, null otherwise."""
    return None if draw(st.integers(0, 9)) == 0 else draw(values)


@st.composite
def number(draw, low: float, high: float):
    """Mostly a plausible value, sometimes NaN, zero, negative or absurdly large."""
    if draw(st.integers(0, 5)) == 0:
        return draw(st.sampled_from(EDGE_NUMBERS))
    return draw(st.floats(min_value=low, max_value=high, allow_nan=False))


@st.composite
def raw_row(draw):
    """A raw yellow row (made up for the test) with the faults real feeds carry."""
    pickup = draw(sometimes_null(st.integers(0, 60 * 24 * 3600).map(lambda s: START + dt.timedelta(seconds=s))))
    if pickup is not None:
        pickup += dt.timedelta(microseconds=draw(st.integers(0, 999_999)))
    seconds = draw(st.one_of(st.integers(-200, 19_000), st.sampled_from([0, 59, 60, 18_000, 18_001])))
    dropoff = None if pickup is None or draw(st.integers(0, 9)) == 0 else (
        pickup + dt.timedelta(seconds=seconds, microseconds=draw(st.integers(0, 999_999)))
    )
    riders = draw(sometimes_null(st.one_of(st.integers(-1, 9).map(float), st.just(float("nan")))))
    return (
        pickup,
        dropoff,
        draw(sometimes_null(st.integers(1, 265))),
        draw(sometimes_null(st.integers(1, 265))),
        draw(sometimes_null(number(0.0, 40.0))),
        draw(sometimes_null(number(0.0, 120.0))),
        riders,
        draw(sometimes_null(number(-2.0, 30.0))),
    )


def gt(x: float, bound: float) -> bool:
    """x > bound with NaN larger than every number, as Spark compares."""
    return math.isnan(x) or x > bound


def expected_outcome(row) -> str:
    pickup, dropoff, pu, do, miles, fare, passengers, _tip = row
    if pickup is None or dropoff is None or pu is None or do is None:
        return "missing_field"
    if miles is None or not gt(miles, 0):
        return "distance"
    if fare is None or not gt(fare, 0):
        return "fare"
    if passengers is None or math.isnan(passengers) or not 1 <= passengers <= 6:
        return "passengers"
    seconds = (dropoff.replace(microsecond=0) - pickup.replace(microsecond=0)).total_seconds()
    minutes = seconds / 60
    if not 1 <= minutes <= 300:
        return "duration"
    speed = miles / (minutes / 60 + 0.001)
    if math.isnan(speed) or not speed < 100:
        return "speed"
    return "kept"


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(rows=st.lists(raw_row(), min_size=50, max_size=150))
def test_classification_matches_the_rules(spark, rows):
    schema = T.StructType(YELLOW_RAW_SCHEMA.fields + [T.StructField("_row", T.IntegerType())])
    frame = spark.createDataFrame([r + (i,) for i, r in enumerate(rows)], schema)
    got = {r._row: r.outcome for r in cleaning.classify(frame, YELLOW).select("_row", "outcome").collect()}
    want = {i: expected_outcome(r) for i, r in enumerate(rows)}
    assert got == want
    kept = {r._row for r in cleaning.clean(frame, YELLOW).select("_row").collect()}
    assert kept == {i for i, o in want.items() if o == "kept"}


LICENCES = ["HV0002", "HV0003", "HV0004", "HV0005", "hv0003", " HV0005", "HV0005 ", "", "HV0099", None]
DECODED = {"HV0002": "juno", "HV0003": "uber", "HV0004": "via", "HV0005": "lyft"}


@st.composite
def ride_hail_row(draw):
    """A raw ride-hail row (made up for the test): the yellow faults plus messy licence codes."""
    pickup, dropoff, pu, do, miles, fare, _riders, tip = draw(raw_row())
    return (draw(st.sampled_from(LICENCES)), pickup, dropoff, pu, do, miles, fare, tip)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(rows=st.lists(ride_hail_row(), min_size=50, max_size=150))
def test_ride_hail_cleaning_matches_the_rules(spark, rows):
    from tripmart.feeds import FHVHV
    from tripmart.schema import FHVHV_RAW_SCHEMA

    schema = T.StructType(FHVHV_RAW_SCHEMA.fields + [T.StructField("_row", T.IntegerType())])
    frame = spark.createDataFrame([r + (i,) for i, r in enumerate(rows)], schema)
    got = {r._row: r.outcome for r in cleaning.classify(frame, FHVHV).select("_row", "outcome").collect()}
    # The same rules as yellow without the passenger rule: give every row one valid rider.
    want = {i: expected_outcome((r[1], r[2], r[3], r[4], r[5], r[6], 1.0, r[7])) for i, r in enumerate(rows)}
    assert got == want
    for row in cleaning.clean(frame, FHVHV).select("_row", "provider", "tip_amount", "passenger_count").collect():
        licence, tip = rows[row._row][0], rows[row._row][7]
        assert row.provider == DECODED.get(licence, "other")
        assert row.passenger_count is None
        assert (row.tip_amount == 0.0) if tip is None else (row.tip_amount == tip or math.isnan(tip))
