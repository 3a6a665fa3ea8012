"""Command line: land, refresh, load, update, report, analyze and stream.

    python -m tripmart land    --source s3a://bucket/incoming --lake s3a://bucket/trips
    python -m tripmart refresh --lake s3a://bucket/trips
    python -m tripmart update  --lake s3a://bucket/trips --dataset yellow_2024_03
    python -m tripmart load    --source s3a://bucket/incoming --lake s3a://bucket/trips
    python -m tripmart report  rides_per_day --lake s3a://bucket/trips --provider uber
    python -m tripmart analyze zone_leader --lake s3a://bucket/trips
    python -m tripmart stream-clean  --incoming ... --silver ... --checkpoint ...
    python -m tripmart stream-hourly --silver ... --sink ... --checkpoint ...

The Spark session takes its settings from the environment (spark-defaults,
``PYSPARK_SUBMIT_ARGS``); with ``spark-submit``, submit a script that calls
``tripmart.__main__.main()``.  Status tables and reports are printed as JSON
lines.  ``refresh`` cleans every dataset landed in ``<lake>/raw`` and fails
when gold does not reconcile with silver; ``load`` lands, cleans and aggregates
what the manifest lists.
"""

from __future__ import annotations

import argparse
import sys
from typing import Optional, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripmart.feeds import FEEDS, feed_of_dataset
from tripmart.operators import analytics, fares, fleet, marts, reports
from tripmart.plans import incremental, jobs
from tripmart.plans.load import load_from_manifest
from tripmart.sources import landing
from tripmart.sources.lake import Lake, read_gold
from tripmart.sources.raw import read_manifest

REPORTS = {
    "rides_per_day": ("rides_per_hour", reports.rides_per_day, ("provider", "start_date", "end_date")),
    "rides_per_hour": ("rides_per_hour", reports.rides_per_hour, ("provider", "date")),
    "provider_summary": ("provider_summary", reports.provider_summary, ()),
    "head_to_head": ("provider_summary", reports.head_to_head, ()),
    "top_routes": ("top_routes", reports.top_routes, ("provider", "limit")),
    "day_of_week": ("dow_demand", reports.day_of_week, ("provider",)),
}


# Analyses of stored silver trips, by command-line name.
ANALYSES = {
    "provider_market_share": analytics.provider_market_share,
    "daily_market_share": analytics.daily_market_share,
    "provider_hourly_share": analytics.provider_hourly_share,
    "top_routes_per_provider": analytics.top_routes_per_provider,
    "weekday_hour_demand": analytics.weekday_hour_demand,
    "weekday_daily_average": analytics.weekday_daily_average,
    "daily_fare_weighted": analytics.daily_fare_weighted,
    "monthly_provider_summary": analytics.monthly_provider_summary,
    "tip_rate_by_provider_hour": analytics.tip_rate_by_provider_hour,
    "pickup_zone_demand": analytics.pickup_zone_demand,
    "speed_by_hour": analytics.speed_by_hour,
    "zone_flow_balance": analytics.zone_flow_balance,
    "night_fare_premium": analytics.night_fare_premium,
    "distance_histogram": analytics.distance_histogram,
    "dense_hourly_demand": analytics.dense_hourly_demand,
    "rolling_7day_demand": analytics.rolling_7day_demand,
    "hourly_surge_index": analytics.hourly_surge_index,
    "route_duration_by_hour": analytics.route_duration_by_hour,
    "zone_leader": analytics.zone_leader,
    "daily_peak_hour": analytics.daily_peak_hour,
    "distinct_routes_approx": analytics.distinct_routes_approx,
    "fare_quantiles_by_provider": analytics.fare_quantiles_by_provider,
    "duration_quantiles_by_hour": analytics.duration_quantiles_by_hour,
    "all_routes_summary": marts.all_routes,
    "like_for_like_fares": fares.like_for_like_fares,
    "poolable_trips": fleet.poolable_trips,
    "trips_under_way": fleet.trips_under_way,
}


def print_rows(df: DataFrame, out=None) -> None:
    """Print a result as JSON lines, fetching one partition at a time."""
    for line in df.toJSON().toLocalIterator():
        print(line, file=out or sys.stdout)


def landed_datasets(spark: SparkSession, lake: Lake) -> dict[str, dict[str, str]]:
    """Every landed dataset of each feed, ``{feed: {name: path}}``, by the feed its name starts with."""
    found: dict[str, dict[str, str]] = {f: {} for f in FEEDS}
    for name in landing.landed_names(spark, lake.raw_root):
        found[feed_of_dataset(name).name][name] = lake.raw(name)
    return found


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripmart", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("land", help="land manifest datasets into <lake>/raw")
    p.add_argument("--source", required=True, help="folder with the manifest and the monthly files")
    p.add_argument("--lake", required=True)

    p = sub.add_parser("load", help="land, clean and aggregate every dataset of the manifest, accounting for its rows")
    p.add_argument("--source", required=True, help="folder with the manifest and the monthly files")
    p.add_argument("--lake", required=True)

    p = sub.add_parser("refresh", help="clean landed raw data into silver and rebuild gold")
    p.add_argument("--lake", required=True)

    p = sub.add_parser("update", help="clean newly landed datasets into silver and refresh gold incrementally")
    p.add_argument("--lake", required=True)
    p.add_argument("--dataset", action="append", required=True)

    p = sub.add_parser("report", help="run a report over stored gold")
    p.add_argument("name", choices=sorted(REPORTS))
    p.add_argument("--lake", required=True)
    p.add_argument("--provider")
    p.add_argument("--start-date")
    p.add_argument("--end-date")
    p.add_argument("--date")
    p.add_argument("--limit", type=int, default=reports.DEFAULT_ROUTE_LIMIT)

    p = sub.add_parser("analyze", help="run an analysis over the lake's stored silver trips")
    p.add_argument("name", choices=sorted(ANALYSES))
    p.add_argument("--lake", required=True)

    p = sub.add_parser("stream-clean", help="clean raw files arriving in <incoming>/<feed>/")
    p.add_argument("--incoming", required=True)
    p.add_argument("--silver", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--files-per-trigger", type=int, default=1)
    p.add_argument("--every", help="trigger interval such as '5 minutes'; default: take what is there and stop")

    p = sub.add_parser("stream-hourly", help="maintain hourly demand from the cleaned-trip stream")
    p.add_argument("--silver", required=True)
    p.add_argument("--sink", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--every", help="trigger interval; default: take what is there and stop")
    return parser


def run(args: argparse.Namespace, spark: SparkSession) -> Optional[DataFrame]:
    """Run one command; returns the status table or report it printed, if any."""
    if args.command == "land":
        lake = Lake(args.lake)
        return landing.land_raw(spark, read_manifest(spark, args.source), args.source, lake.raw_root)
    if args.command == "load":
        return load_from_manifest(spark, read_manifest(spark, args.source), args.source, Lake(args.lake))
    if args.command == "refresh":
        lake = Lake(args.lake)
        counts = jobs.refresh_all_job(spark, lake, landed_datasets(spark, lake))
        jobs.reconcile_or_fail(spark, lake)
        return spark.createDataFrame(counts, jobs.LAYER_COUNT_SCHEMA)
    if args.command == "update":
        lake = Lake(args.lake)
        new = {n: (lake.raw(n), feed_of_dataset(n)) for n in args.dataset}
        counts = incremental.update_datasets(spark, lake, new)
        jobs.reconcile_or_fail(spark, lake, updated={name: feed for name, (_, feed) in new.items()})
        return spark.createDataFrame(counts, jobs.LAYER_COUNT_SCHEMA)
    if args.command == "report":
        table, report, params = REPORTS[args.name]
        values = {p: getattr(args, p) for p in params}
        # Reject bad parameters before touching storage.
        for name in ("start_date", "end_date", "date"):
            if name in values:
                reports.parse_date(values[name], name)
        if "limit" in values:
            reports.check_limit(values["limit"])
        return report(read_gold(spark, Lake(args.lake), table), **values)
    if args.command == "analyze":
        return ANALYSES[args.name](jobs.silver_union(spark, Lake(args.lake)))
    if args.command == "stream-clean":
        from tripmart.streaming.clean_stream import start_clean_stream

        query = start_clean_stream(
            spark, args.incoming, args.silver, args.checkpoint, args.files_per_trigger,
            available_now=args.every is None, processing_time=args.every,
        )
        query.awaitTermination()
        return None
    if args.command == "stream-hourly":
        from tripmart.streaming.hourly_stream import start_hourly_stream

        query = start_hourly_stream(
            spark, args.silver, args.sink, args.checkpoint,
            available_now=args.every is None, processing_time=args.every,
        )
        query.awaitTermination()
        return None
    raise ValueError(f"unknown command {args.command!r}")


def main(argv: Optional[Sequence[str]] = None, spark: Optional[SparkSession] = None) -> int:
    args = build_parser().parse_args(argv)
    session = spark or SparkSession.builder.appName(f"tripmart-{args.command}").getOrCreate()
    result = run(args, session)
    if result is not None:
        print_rows(result)
    return 0


if __name__ == "__main__":
    sys.exit(main())
