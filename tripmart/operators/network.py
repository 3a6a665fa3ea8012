"""The network of trips between zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Share of a zone's weight that follows its trips; the rest is spread evenly.
FOLLOWED = 0.85
# Rounds end when no rank changes by more than this share of itself.
TOLERANCE = 1e-9


def zone_rank(trips: DataFrame) -> DataFrame:
    """Weight of each zone in the network: it counts more if trips come from zones that count much.

    Each zone passes its weight on along its trips, in proportion to their
    number; what zones without outgoing trips have is spread evenly.  The trips
    are counted per route first, and that table is written to the checkpoint
    folder.  A round then joins it with the ranks, one number per zone.
    """
    counts = trips.groupBy(F.col("pickup_location_id").alias("a"), F.col("dropoff_location_id").alias("b"))
    counts = counts.agg(F.count("*").alias("n"))
    leaving = counts.groupBy("a").agg(F.sum("n").alias("leaving"))
    shares = counts.join(leaving, "a").select("a", "b", (F.col("n") / F.col("leaving")).alias("share")).checkpoint()
    spark = trips.sparkSession
    zones = [r.a for r in shares.select("a").union(shares.select("b")).distinct().collect()]
    ranks, change = dict.fromkeys(zones, 1 / len(zones)) if zones else {}, float(len(zones))
    while change > TOLERANCE:
        now = spark.createDataFrame(list(ranks.items()), "a int, rank double")
        came = shares.join(now, "a").groupBy("b").agg((F.sum(F.col("rank") * F.col("share")) * FOLLOWED).alias("came"))
        arrived = dict(map(tuple, came.collect()))
        rest = (1 - sum(arrived.values())) / len(zones)
        following = {z: arrived.get(z, 0.0) + rest for z in zones}
        change = max(abs(following[z] / ranks[z] - 1) for z in zones)
        ranks = following
    return spark.createDataFrame(list(ranks.items()), "zone_id int, zone_rank double")
