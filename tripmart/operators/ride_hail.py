"""Ride-hail measures that need raw columns beyond the silver schema.

The functions take cleaned trips that carry the raw columns they name, with an
underscore in front (see ``cleaning.standardize``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import micros_between

QUANTILE_ACCURACY = 1000


def driver_pay_share(trips: DataFrame) -> DataFrame:
    """Drivers' share of the fares per pickup month and company, as a ratio of sums.

    Only trips with a known ``_driver_pay`` enter the sums; zero and negative
    pay counts as stored.
    """
    paid = F.col("_driver_pay").isNotNull()
    month = F.substring(F.col("pickup_datetime").cast("date").cast("string"), 1, 7)
    fare, pay = F.sum(F.when(paid, F.col("fare_amount"))), F.sum("_driver_pay")
    return trips.groupBy(month.alias("month"), "provider").agg(
        F.count("*").alias("rides"),
        F.count("_driver_pay").alias("paid_rides"),
        fare.alias("total_fare"),
        pay.alias("total_pay"),
        (pay / fare * 100).alias("pay_share_pct"),
    )


def ride_hail_waits(trips: DataFrame) -> DataFrame:
    """Minutes from ``_request_datetime`` to pickup, fractions of a second included, per pickup zone and hour.

    A null request, or one after the pickup, gives no wait.  The 90th
    percentile is approximate, with a rank error of a thousandth.
    """
    request, pickup = F.col("_request_datetime"), F.col("pickup_datetime")
    wait = F.when(request <= pickup, micros_between(request, pickup) / 60_000_000)
    return trips.withColumn("_wait", wait).groupBy("pickup_location_id", "pickup_hour").agg(
        F.count("*").alias("rides"),
        F.count("_wait").alias("waits"),
        F.avg("_wait").alias("avg_wait_min"),
        F.percentile_approx("_wait", 0.9, QUANTILE_ACCURACY).alias("wait_p90_min"),
    )


def restated_days(trips: DataFrame, first: str, later: str) -> DataFrame:
    """Daily figures that changed when the files of month ``later`` followed those of ``first``.

    ``_dataset`` names the file of each trip; months are written ``yyyy_mm``.
    """
    before, after = F.col("_dataset").endswith(first), F.col("_dataset").endswith(later)
    days = trips.where(before | after).groupBy("provider", F.col("pickup_datetime").cast("date").alias("trip_date"))
    return days.agg(
        F.count_if(before).alias("rides_before"),
        F.count("*").alias("rides_after"),
        F.sum(F.when(before, F.col("fare_amount"))).alias("revenue_before"),
        F.sum("fare_amount").alias("revenue_after"),
    ).where("rides_before > 0 AND rides_after > rides_before")
