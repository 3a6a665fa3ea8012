"""Fare estimates and column profiles against plain computations."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.compare import mismatches
from tripmart.operators import fares, quality
from tripmart.plans import queries as q

WEEKS = ("2024-01-01", "2024-02-23", "2024-03-01")


@pytest.fixture(scope="module")
def valid(spark, odd):
    return q.valid_trips(spark, odd).checkpoint()


def test_estimates_are_much_better_than_a_median_fare(valid):
    rows = fares.upfront_fare_estimate(valid, *WEEKS).collect()
    assert len(rows) == valid.where("pickup_datetime >= '2024-02-23' AND pickup_datetime < '2024-03-01'").count()
    assert all(0 < r.estimated_fare < math.inf for r in rows)
    error = fares.estimate_quality(valid, *WEEKS).first()
    assert error.estimate_error <= 0.6 * error.median_fare_error


def test_estimates_depend_on_known_trips_and_the_trip_itself_only(valid):
    late = F.col("pickup_datetime") >= WEEKS[1]
    changed = valid.where(~late | (F.col("pickup_hour") == 8)).withColumn("fare_amount", F.when(late, 7.0).otherwise(F.col("fare_amount")))
    before = fares.upfront_fare_estimate(valid, *WEEKS).where(F.hour("pickup_datetime") == 8)
    after = fares.upfront_fare_estimate(changed.repartition(5), *WEEKS)
    assert not mismatches(before.drop("fare_amount").collect(), after.drop("fare_amount").collect())


def test_distances_without_known_trips_get_a_fare_by_the_mile(spark, valid):
    far = valid.where(f"pickup_datetime >= '{WEEKS[1]}'").limit(1).withColumn("trip_distance", F.lit(4e5))
    known = valid.where(f"pickup_datetime < '{WEEKS[1]}'")
    found = fares.upfront_fare_estimate(known.unionByName(far), *WEEKS).first()
    assert found.estimated_fare > 4e5


def test_column_profile_of_odd_values(spark):
    """Made-up columns with nulls, NaN, two zeros, blanks and a name with a dot."""
    rows = [(1, 0.0, "a", None), (1, -0.0, "A", None), (3, math.nan, " ", None), (None, math.nan, "", None), (5, None, None, None), (5, -2.5, "a", None)]
    table = spark.createDataFrame(rows, "`n.o` int, x double, s string, empty double")
    found = {r.column_name: tuple(r)[2:] for r in quality.column_profile(table, "d").collect()}
    assert found == {
        "n.o": (6, 1, 3, 1.0, 5.0),
        "x": (6, 1, 3, -2.5, 0.0),
        "s": (6, 1, 4, None, None),
        "empty": (6, 6, 0, None, None),
    }
    assert {r.row_count for r in quality.column_profile(table.where("false"), "d").collect()} == {0}


def test_distinct_counts_of_all_files_are_close(spark, sf01):
    for row in q.raw_column_profile(spark, sf01).where("dataset = 'fhvhv_2024_01'").collect():
        exact = spark.read.parquet(f"{sf01}/fhvhv_2024_01.parquet").select(F.count_distinct(row.column_name)).first()[0]
        assert abs(row.distinct_count - exact) <= 0.05 * exact
