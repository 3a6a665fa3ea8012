"""Batch write jobs: raw to silver, silver to gold, full refresh, validation.

Silver is stored one folder per raw dataset; gold is derived from stored
per-dataset partial sums of silver (``gold/partial_sums``), so one scan of
silver feeds all four gold tables and a new month can be added without
rereading the others (see ``incremental.update_datasets``).

Every job replaces its tables in full, so a rerun never duplicates rows and
a failed run is repaired by running again.  The four gold tables of a build are
published together (see ``sources.releases``): readers keep the previous ones
until the last is written.  Row counts are collected during each write.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable, Mapping, Optional, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.feeds import FEEDS, Feed
from tripmart.operators import cleaning, marts
from tripmart.operators.cleaning import with_silver_trips
from tripmart.schema import SILVER_SCHEMA
from tripmart.sources.lake import (
    DATASET,
    Lake,
    gold_release,
    read_gold,
    read_partial_sums,
    read_silver,
    read_silver_by_dataset,
    read_table,
    replace_by_dataset,
    write_counted,
)
from tripmart.sources.raw import join_path, scan_dataset
from tripmart.sources.releases import new_release, publish_release

GOLD_TABLES = ("rides_per_hour", "provider_summary", "top_routes", "dow_demand")

TABLE_COUNT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)
LAYER_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)
CHECK_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("expected", T.LongType()),
        T.StructField("actual", T.LongType()),
        T.StructField("ok", T.BooleanType()),
    ]
)


class ReconciliationError(RuntimeError):
    """A refresh produced gold tables that disagree with silver."""


def clean_dataset_job(spark: SparkSession, path: str, name: str, feed: Feed, lake: Lake) -> int:
    """Clean one raw dataset into ``silver/<feed>/dataset=<name>``, replacing that folder only."""
    silver = cleaning.clean(scan_dataset(spark, path, feed), feed)
    return write_counted(silver, lake.silver_dataset(feed.name, name), description=f"clean {name} into silver")


def clean_feed_datasets(spark: SparkSession, datasets: Mapping[str, str], feed: Feed, lake: Lake) -> dict[str, int]:
    """Replace a feed's silver in full with its raw datasets ``{name: path}``; rows stored of each.

    Each dataset is cleaned into its own ``dataset=<name>`` folder.  Without datasets the feed has no trips.
    """
    if not datasets:
        schema = T.StructType([*SILVER_SCHEMA.fields, T.StructField(DATASET, T.StringType())])
        write_counted(spark.createDataFrame([], schema), lake.silver(feed.name), partition_by=[DATASET])
        return {}
    parts = {name: cleaning.clean(scan_dataset(spark, path, feed), feed) for name, path in datasets.items()}
    return replace_by_dataset(spark, lake.silver(feed.name), parts, f"silver {feed.name}")


def clean_feed_job(spark: SparkSession, datasets: Mapping[str, str], feed: Feed, lake: Lake) -> int:
    """``clean_feed_datasets`` with the rows stored of all datasets together."""
    return sum(clean_feed_datasets(spark, datasets, feed, lake).values())


def silver_union(spark: SparkSession, lake: Lake, feeds: Sequence[str] = tuple(FEEDS)) -> DataFrame:
    """Stored silver tables of all feeds, read with the declared schema and stacked."""
    return cleaning.union_feeds(read_silver(spark, lake, f) for f in feeds)


def write_gold_table(table: str, gold: DataFrame, release: str) -> int:
    """Store one gold table in an unpublished release.  The hourly table is stored in time order."""
    if table == "rides_per_hour":
        gold = gold.orderBy("trip_date", "pickup_hour", "provider")
    return write_counted(gold, join_path(release, table), description=f"store gold {table}")


def release_gold(
    spark: SparkSession, lake: Lake, tables: Mapping[str, DataFrame], check: Optional[Callable[[str], object]] = None
) -> list[tuple[str, int]]:
    """Store gold tables as a new release and publish it once all are written; their row counts.

    ``check`` gets the release before that; if it raises, readers keep the old one.
    """
    release = new_release(spark, lake.gold_releases)
    counts = [(name, write_gold_table(name, table, release)) for name, table in tables.items()]
    if check is not None:
        check(release)
    publish_release(spark, release, tables)
    return counts


def store_partial_sums(silver_by_dataset: DataFrame, lake: Lake) -> int:
    """Replace the per-dataset partial sums of silver at both gold grains (``gold/partial_sums``).

    One aggregate over silver feeds all four gold tables.
    """
    return write_counted(
        marts.gold_base(silver_by_dataset, by=[DATASET]),
        lake.partial_sums,
        partition_by=[DATASET],
        description="aggregate silver into gold partial sums",
    )


def store_dataset_sums(silver: DataFrame, dataset: str, lake: Lake) -> int:
    """Replace the partial sums of one dataset; those of others stay."""
    target = join_path(lake.partial_sums, f"{DATASET}={dataset}")
    return write_counted(marts.gold_base(silver), target, description=f"aggregate {dataset} into gold partial sums")


def gold_from_partial_sums(
    spark: SparkSession, lake: Lake, check: Optional[Callable[[str], object]] = None
) -> list[tuple[str, int]]:
    """Release the four gold tables derived from the stored partial sums of every dataset.

    The stored partial sums are the lineage cut: each gold table is a small
    re-aggregation of them, so silver is not read here at all.
    """
    return release_gold(spark, lake, marts.gold_from_base(marts.regroup_base(read_partial_sums(spark, lake))), check)


def build_gold_job(
    spark: SparkSession, lake: Lake, check: Optional[Callable[[str], object]] = None
) -> list[tuple[str, int]]:
    """Read stored silver of both feeds, store the four gold tables, return their row counts.

    Silver is read and aggregated once (per dataset, at both gold grains);
    the gold tables are derived from those stored partial sums.
    """
    silver = cleaning.union_feeds(read_silver_by_dataset(spark, lake, f) for f in FEEDS)
    store_partial_sums(silver, lake)
    return gold_from_partial_sums(spark, lake, check)


def refresh_all_job(
    spark: SparkSession, lake: Lake, raw: Mapping[str, Mapping[str, str]]
) -> list[tuple[str, str, int]]:
    """Clean every feed's datasets ``{feed: {name: path}}`` into silver, then rebuild gold.

    One row count per written table: silver per feed, then the four gold tables.
    """
    out = []
    for feed_name in FEEDS:
        n = clean_feed_job(spark, raw[feed_name], FEEDS[feed_name], lake)
        out.append(("silver", feed_name, n))
    out += [("gold", name, n) for name, n in build_gold_job(spark, lake)]
    return out


def _totals(layer: str, table: str, rows: DataFrame, rides: Column, fare: Column) -> DataFrame:
    return rows.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(rides), F.lit(0)).cast("bigint").alias("trip_count"),
        F.coalesce(F.sum(fare), F.lit(0.0)).alias("fare_total"),
    ).select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "row_count", "trip_count", "fare_total")


def gold_totals(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rows, trips and summed fares of each gold table of the newest release.

    Tables that hold mean fares count them once per trip.
    """
    fares = {
        "rides_per_hour": ("ride_count", F.col("total_revenue")),
        "provider_summary": ("total_rides", F.col("total_revenue")),
        "top_routes": ("ride_count", F.col("ride_count") * F.col("avg_fare")),
        "dow_demand": ("ride_count", F.col("ride_count") * F.col("avg_fare")),
    }
    release = gold_release(spark, lake)
    rows = [_totals("gold", t, read_gold(spark, lake, t, release), F.col(n), fare) for t, (n, fare) in fares.items()]
    return reduce(DataFrame.unionAll, rows)


def table_totals(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rows, trips and summed fares of each stored silver and gold table; 0 for an empty one."""
    silver = [_totals("silver", f, read_silver(spark, lake, f), F.lit(1), F.col("fare_amount")) for f in FEEDS]
    return reduce(DataFrame.unionAll, [*silver, gold_totals(spark, lake)])


def reconcile(
    spark: SparkSession, lake: Lake, updated: Mapping[str, Feed] | None = None, release: Optional[str] = None
) -> DataFrame:
    """Checks that stored gold, of the newest release or the given one, agrees with stored silver.

    Trip totals of the hourly, provider and weekday tables must equal the
    silver row count, and the route table must hold min(500, route groups)
    rows.  One aggregation job per table; results are four small rows.

    After an update, ``updated`` names the datasets it replaced.  Only their
    silver is read then; the others are represented by their partial sums.
    """
    if updated is None:
        trips = silver_union(spark, lake)
    else:
        stored = [read_table(spark, lake.silver_dataset(f.name, n), SILVER_SCHEMA) for n, f in updated.items()]
        trips = cleaning.union_feeds(stored)
    routes = trips.select(*marts.ROUTE_KEYS, F.lit(1).cast("long").alias("rides"))
    if updated is not None:
        sums = read_partial_sums(spark, lake)
        others = sums.where((F.col("hourly") == 0) & ~F.col(DATASET).isin(*updated))
        routes = routes.unionByName(others.select(*marts.ROUTE_KEYS, "rides"))
    silver_rows, route_groups = routes.agg(
        F.coalesce(F.sum("rides"), F.lit(0)), F.count_distinct(*marts.ROUTE_KEYS)
    ).first()

    release = release or gold_release(spark, lake)

    def total(table: str, column: str) -> int:
        return int(read_gold(spark, lake, table, release).agg(F.coalesce(F.sum(column), F.lit(0))).first()[0])

    stored_routes = read_gold(spark, lake, "top_routes", release).count()
    checks = [
        ("rides_per_hour_total", silver_rows, total("rides_per_hour", "ride_count")),
        ("provider_summary_total", silver_rows, total("provider_summary", "total_rides")),
        ("dow_demand_total", silver_rows, total("dow_demand", "ride_count")),
        ("top_routes_size", min(marts.TOP_ROUTES_LIMIT, route_groups), stored_routes),
    ]
    rows = [(name, int(exp), int(act), int(exp) == int(act)) for name, exp, act in checks]
    return spark.createDataFrame(rows, CHECK_SCHEMA)


def reconcile_or_fail(
    spark: SparkSession, lake: Lake, updated: Mapping[str, Feed] | None = None, release: Optional[str] = None
) -> DataFrame:
    """``reconcile``, raising ``ReconciliationError`` if any check fails."""
    result = reconcile(spark, lake, updated, release)
    failed = [r.check_name for r in result.collect() if not r.ok]
    if failed:
        raise ReconciliationError(f"gold does not reconcile with silver: {', '.join(failed)}")
    return result


# DuckDB statements of what the write jobs report, over the raw monthly
# tables: silver rows per feed and the row count of each gold table.
_GOLD_COUNTS = """
SELECT 'rides_per_hour' AS table_name,
       (SELECT COUNT(*) FROM (SELECT DISTINCT provider, CAST(pickup_datetime AS DATE), pickup_hour
                              FROM silver_trips)) AS row_count
UNION ALL SELECT 'provider_summary', (SELECT COUNT(DISTINCT provider) FROM silver_trips)
UNION ALL SELECT 'top_routes',
       (SELECT LEAST(500, COUNT(*)) FROM (SELECT DISTINCT pickup_location_id, dropoff_location_id, provider
                                          FROM silver_trips))
UNION ALL SELECT 'dow_demand',
       (SELECT COUNT(*) FROM (SELECT DISTINCT pickup_day_of_week, provider FROM silver_trips))
"""

BUILD_GOLD_COUNTS_SQL = with_silver_trips(_GOLD_COUNTS)

REFRESH_ALL_COUNTS_SQL = with_silver_trips(f"""
SELECT 'silver' AS layer, 'yellow' AS table_name,
       (SELECT COUNT(*) FROM silver_trips WHERE provider = 'yellow') AS row_count
UNION ALL SELECT 'silver', 'fhvhv', (SELECT COUNT(*) FROM silver_trips WHERE provider <> 'yellow')
UNION ALL SELECT 'gold', table_name, row_count FROM ({_GOLD_COUNTS})
""")

GOLD_RECONCILIATION_SQL = with_silver_trips("""
SELECT check_name, expected, expected AS actual, TRUE AS ok FROM (
    SELECT 'rides_per_hour_total' AS check_name, (SELECT COUNT(*) FROM silver_trips) AS expected
    UNION ALL SELECT 'provider_summary_total', (SELECT COUNT(*) FROM silver_trips)
    UNION ALL SELECT 'dow_demand_total', (SELECT COUNT(*) FROM silver_trips)
    UNION ALL SELECT 'top_routes_size',
           (SELECT LEAST(500, COUNT(*)) FROM (SELECT DISTINCT pickup_location_id, dropoff_location_id, provider
                                              FROM silver_trips))
)
""")
