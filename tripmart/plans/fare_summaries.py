"""Fare quantiles and distinct routes that stay current as files land.

Quantiles and distinct counts can't be added up, but their sketches can.  Each
raw dataset leaves one small row per provider and pickup month: its trips, a
sketch of the fares and one of the routes.  A new or corrected dataset replaces
its own rows; answers come from merging all rows, and earlier files aren't read
again.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.feeds import Feed
from tripmart.operators import cleaning
from tripmart.sources.lake import DATASET, Lake, read_table, write_counted
from tripmart.sources.raw import join_path, scan_dataset

# Sizes of the sketches: ranks are within 0.4 %, distinct counts within 2.5 % in 99 of 100 cases.
FARE_SKETCH = 800
ROUTE_SKETCH = 14

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("provider", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("rides", T.LongType()),
        T.StructField("fares", T.BinaryType()),
        T.StructField("routes", T.BinaryType()),
        T.StructField(DATASET, T.StringType()),
    ]
)


def summary_path(lake: Lake) -> str:
    return join_path(lake.root, "gold", "fare_summaries")


def summarize_fares(trips: DataFrame) -> DataFrame:
    """Trips and sketches of fares and routes per provider and pickup month; NaN fares are left out."""
    month = F.substring(F.col("pickup_datetime").cast("date").cast("string"), 1, 7)
    fare = F.when(~F.isnan("fare_amount"), F.col("fare_amount"))
    route = F.col("pickup_location_id").cast("long") * 2**32 + F.col("dropoff_location_id")
    return trips.groupBy("provider", month.alias("period")).agg(
        F.count("*").alias("rides"),
        F.kll_sketch_agg_double(fare, FARE_SKETCH).alias("fares"),
        F.hll_sketch_agg(route, ROUTE_SKETCH).alias("routes"),
    )


def update_fare_summaries(spark: SparkSession, lake: Lake, files: Mapping[str, tuple[str, Feed]]) -> None:
    """Summarize raw datasets ``{name: (path, feed)}``, replacing what the lake holds of them."""
    for name, (path, feed) in sorted(files.items()):
        found = summarize_fares(cleaning.clean(scan_dataset(spark, path, feed), feed))
        write_counted(found, join_path(summary_path(lake), f"{DATASET}={name}"), description=f"summarize fares of {name}")


def fare_quantiles(spark: SparkSession, lake: Lake) -> DataFrame:
    """Trips, median and 90th-percentile fare and distinct routes per provider and month, and for ``all`` months."""
    stored = read_table(spark, summary_path(lake), SUMMARY_SCHEMA)
    both = stored.withColumn("period", F.explode(F.array("period", F.lit("all"))))
    merged = both.groupBy("provider", "period").agg(
        F.sum("rides").alias("rides"), F.kll_merge_agg_double("fares").alias("fares"), F.hll_union_agg("routes").alias("routes")
    )
    any_fare = F.kll_sketch_get_n_double("fares") > 0
    quantile = lambda q: F.when(any_fare, F.kll_sketch_get_quantile_double("fares", F.lit(q)))
    return merged.select(
        "provider",
        "period",
        "rides",
        quantile(0.5).alias("fare_p50"),
        quantile(0.9).alias("fare_p90"),
        F.hll_sketch_estimate("routes").alias("routes"),
    )
