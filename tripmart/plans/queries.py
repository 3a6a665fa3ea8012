"""Ready-made jobs over a folder of raw monthly trip files.

Each function takes ``(spark, source_dir)``, where ``source_dir`` holds the
monthly trip files ``<feed>_<year>_<month>.parquet`` and the ``datasets``
manifest, and returns a DataFrame.  Jobs whose purpose is to store tables
write them to a fresh lake under the session's checkpoint folder and return
what they stored, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.feeds import FEEDS, FHVHV, YELLOW, feed_named
from tripmart.operators import analytics, cleaning, demand, fares, fleet, marts, network, places, quality, reports, ride_hail
from tripmart.plans import fare_summaries, jobs, load
from tripmart.plans.workspace import checkpoint_root, scratch_path
from tripmart.sources.files import exists
from tripmart.sources.lake import Lake, read_gold, read_silver, replace_by_dataset
from tripmart.sources.landing import land_raw
from tripmart.sources.raw import (
    dataset_names,
    dataset_path,
    read_manifest,
    resolve_uri,
    scan_dataset,
    scan_feed,
)


def raw_datasets(spark: SparkSession, source_dir: str) -> dict[str, dict[str, str]]:
    """Each feed's monthly datasets in a source folder: ``{feed: {name: path}}``."""
    return {f: {n: dataset_path(source_dir, n) for n in dataset_names(spark, source_dir, f)} for f in FEEDS}


def new_lake(spark: SparkSession, label: str) -> Lake:
    return Lake(scratch_path(spark, label))


# --- silver ---------------------------------------------------------------


def valid_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid trips of both feeds cleaned straight from the raw files (not stored)."""
    return cleaning.union_feeds(
        cleaning.clean(scan_feed(spark, source_dir, feed), feed) for feed in (YELLOW, FHVHV)
    )


def clean_yellow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean both yellow months into ``silver/yellow`` and return the stored rows."""
    lake = new_lake(spark, "clean-yellow")
    jobs.clean_feed_job(spark, raw_datasets(spark, source_dir)["yellow"], YELLOW, lake)
    return read_silver(spark, lake, "yellow")


def clean_fhvhv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean both ride-hail months into ``silver/fhvhv`` and return the stored rows."""
    lake = new_lake(spark, "clean-fhvhv")
    jobs.clean_feed_job(spark, raw_datasets(spark, source_dir)["fhvhv"], FHVHV, lake)
    return read_silver(spark, lake, "fhvhv")


def silver_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean both feeds into stored silver, then read both back as one trip table."""
    lake = new_lake(spark, "silver")
    raw = raw_datasets(spark, source_dir)
    for name, feed in FEEDS.items():
        jobs.clean_feed_job(spark, raw[name], feed, lake)
    return jobs.silver_union(spark, lake)


# --- gold -----------------------------------------------------------------


def _stored_gold(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Build one gold table from the raw files, store it and read it back."""
    lake = new_lake(spark, f"gold-{table}")
    jobs.release_gold(spark, lake, {table: marts.gold_tables(valid_trips(spark, source_dir))[table]})
    return read_gold(spark, lake, table)


def gold_rides_per_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored hourly demand and fares per provider, date and pickup hour."""
    return _stored_gold(spark, source_dir, "rides_per_hour")


def gold_provider_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored all-time totals and means per provider."""
    return _stored_gold(spark, source_dir, "provider_summary")


def gold_top_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored 500 busiest route-provider combinations overall."""
    return _stored_gold(spark, source_dir, "top_routes")


def gold_dow_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored trips and mean fare per pickup weekday and provider."""
    return _stored_gold(spark, source_dir, "dow_demand")


def all_routes_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every route and provider with trips, mean fare and duration, uncut."""
    return marts.all_routes(valid_trips(spark, source_dir))


def build_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean both feeds into silver, then build and store gold; row count per gold table."""
    lake = new_lake(spark, "build-gold")
    raw = raw_datasets(spark, source_dir)
    for name, feed in FEEDS.items():
        jobs.clean_feed_job(spark, raw[name], feed, lake)
    counts = jobs.build_gold_job(spark, lake)
    return spark.createDataFrame(counts, jobs.TABLE_COUNT_SCHEMA)


def refresh_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of silver and gold; one row count per written table."""
    lake = new_lake(spark, "refresh")
    counts = jobs.refresh_all_job(spark, lake, raw_datasets(spark, source_dir))
    return spark.createDataFrame(counts, jobs.LAYER_COUNT_SCHEMA)


def gold_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh, then check gold against silver; raises if a check fails."""
    lake = new_lake(spark, "reconcile")
    jobs.refresh_all_job(spark, lake, raw_datasets(spark, source_dir))
    return jobs.reconcile_or_fail(spark, lake)


# --- reports over stored gold --------------------------------------------


def report_rides_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily demand per provider over the whole period."""
    return reports.rides_per_day(gold_rides_per_hour(spark, source_dir))


def report_rides_per_day_filtered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily Uber demand for the second week of January 2024."""
    return reports.rides_per_day(
        gold_rides_per_hour(spark, source_dir),
        provider="uber",
        start_date="2024-01-08",
        end_date="2024-01-14",
    )


def report_rides_per_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hour-of-day demand profile per provider."""
    return reports.rides_per_hour(gold_rides_per_hour(spark, source_dir))


def report_rides_per_hour_on_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hour-of-day Lyft demand on 2024-01-15."""
    return reports.rides_per_hour(gold_rides_per_hour(spark, source_dir), provider="lyft", date="2024-01-15")


def report_provider_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """All providers, busiest first, rounded."""
    return reports.provider_summary(gold_provider_summary(spark, source_dir))


def report_head_to_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uber against Lyft."""
    return reports.head_to_head(gold_provider_summary(spark, source_dir))


def report_top_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 busiest stored routes of all providers."""
    return reports.top_routes(gold_top_routes(spark, source_dir))


def report_top_routes_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lyft's busiest stored routes, up to 200."""
    return reports.top_routes(gold_top_routes(spark, source_dir), provider="lyft", limit=200)


def report_day_of_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly demand profile per provider with day names."""
    return reports.day_of_week(gold_dow_demand(spark, source_dir))


def report_day_of_week_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly demand profile of the yellow taxis."""
    return reports.day_of_week(gold_dow_demand(spark, source_dir), provider="yellow")


# --- analyses of valid trips ----------------------------------------------


def provider_market_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of ride-hail trips per company."""
    return analytics.provider_market_share(valid_trips(spark, source_dir))


def daily_market_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily share of ride-hail trips per company."""
    return analytics.daily_market_share(valid_trips(spark, source_dir))


def top_routes_per_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each provider's ten busiest routes."""
    return analytics.top_routes_per_provider(valid_trips(spark, source_dir))


def weekday_hour_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and revenue per provider, weekday and hour."""
    return analytics.weekday_hour_demand(valid_trips(spark, source_dir))


def weekday_daily_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean trips per calendar day of each weekday and provider."""
    return analytics.weekday_daily_average(valid_trips(spark, source_dir))


def daily_fare_weighted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip-weighted mean fare per day and provider."""
    return analytics.daily_fare_weighted(valid_trips(spark, source_dir))


def monthly_provider_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals and means per pickup month and provider."""
    return analytics.monthly_provider_summary(valid_trips(spark, source_dir))


def tip_rate_by_provider_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tip rate per provider and pickup hour."""
    return analytics.tip_rate_by_provider_hour(valid_trips(spark, source_dir))


def pickup_zone_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, revenue and mean duration per pickup zone and provider."""
    return analytics.pickup_zone_demand(valid_trips(spark, source_dir))


def speed_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean speed, duration and distance per provider and pickup hour."""
    return analytics.speed_by_hour(valid_trips(spark, source_dir))


def zone_flow_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickups minus dropoffs per zone and provider."""
    return analytics.zone_flow_balance(valid_trips(spark, source_dir))


def night_fare_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late-night against daytime mean fares per provider."""
    return analytics.night_fare_premium(valid_trips(spark, source_dir))


def distance_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per provider in one-mile distance bins."""
    return analytics.distance_histogram(valid_trips(spark, source_dir))


def dense_hourly_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly trips per provider over January and February 2024, zeros included."""
    return analytics.dense_hourly_demand(valid_trips(spark, source_dir))


def rolling_7day_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily trips per provider with a trailing seven-day mean."""
    return analytics.rolling_7day_demand(valid_trips(spark, source_dir))


def hourly_surge_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fare per mile by pickup hour relative to each provider's all-day fare per mile."""
    return analytics.hourly_surge_index(valid_trips(spark, source_dir))


def provider_hourly_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ride-hail market share per pickup hour of day."""
    return analytics.provider_hourly_share(valid_trips(spark, source_dir))


def route_duration_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip minutes per pickup hour on the 500 busiest routes."""
    return analytics.route_duration_by_hour(valid_trips(spark, source_dir))


def zone_leader(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leading provider of each pickup zone."""
    return analytics.zone_leader(valid_trips(spark, source_dir))


def daily_peak_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Busiest pickup hour of each day and provider."""
    return analytics.daily_peak_hour(valid_trips(spark, source_dir))


def distinct_routes_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct routes per provider."""
    return analytics.distinct_routes_approx(valid_trips(spark, source_dir))


def fare_quantiles_by_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile fare per provider."""
    return analytics.fare_quantiles_by_provider(valid_trips(spark, source_dir))


def duration_quantiles_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile duration per pickup hour."""
    return analytics.duration_quantiles_by_hour(valid_trips(spark, source_dir))


# --- data quality of the raw files ---------------------------------------


def trip_rejection_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows per feed and cleaning outcome (first failed rule or 'kept')."""
    return quality.union_all(
        quality.rejection_counts(quality.classified_feed(spark, source_dir, feed), feed)
        for feed in (YELLOW, FHVHV)
    )


def rejections_by_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows per monthly file and cleaning outcome, to see which month is dirty."""
    return quality.union_all(
        quality.rejection_counts_by_dataset(quality.classified_feed(spark, source_dir, feed), feed)
        for feed in (YELLOW, FHVHV)
    )


def rejected_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every dropped raw row in a quarantine table (one folder per dataset) and return it."""
    lake = new_lake(spark, "quarantine")
    parts = {
        name: quality.rejected_rows(
            cleaning.classify(scan_dataset(spark, dataset_path(source_dir, name), feed, name), feed), feed
        )
        for feed in (YELLOW, FHVHV)
        for name in dataset_names(spark, source_dir, feed.name)
    }
    replace_by_dataset(spark, lake.quarantine("rejected_trips"), parts, "quarantine")
    return spark.read.parquet(lake.quarantine("rejected_trips")).select(*quality.REJECTED_COLUMNS)


def raw_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct rows and extra copies of each raw monthly file."""
    return quality.union_all(
        quality.duplicate_summary(spark.read.parquet(dataset_path(source_dir, name)), name)
        for feed in FEEDS
        for name in dataset_names(spark, source_dir, feed)
    )


def out_of_period_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickups before, inside and after each raw file's month."""
    return quality.union_all(
        quality.period_summary(
            spark.read.parquet(dataset_path(source_dir, name)).select(FEEDS[feed].pickup),
            name,
            FEEDS[feed].pickup,
        )
        for feed in FEEDS
        for name in dataset_names(spark, source_dir, feed)
    )


def licence_code_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw licence value with its decoded provider and row count."""
    return quality.licence_audit(scan_feed(spark, source_dir, FHVHV))


def scan_raw_yellow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both yellow months stacked despite their differing passenger-count types."""
    return quality.raw_yellow_scan(spark, list(raw_datasets(spark, source_dir)["yellow"].values()))


def raw_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each readable manifest dataset, the columns its feed needs and their types.

    Only Parquet footers are read; a dataset whose file is missing yields no rows, other faults are raised.
    """
    rows = []
    for entry in read_manifest(spark, source_dir).orderBy("name").collect():
        uri = resolve_uri(source_dir, entry.uri)
        if not exists(spark, uri):
            continue
        schema = spark.read.parquet(uri).schema
        rows += quality.schema_check_rows(entry.name, feed_named(entry.feed), schema)
    return spark.createDataFrame(rows, quality.SCHEMA_CHECK_SCHEMA)


def raw_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps, variety and range of every column of each readable manifest dataset."""
    profiles = []
    for entry in read_manifest(spark, source_dir).orderBy("name").collect():
        uri = resolve_uri(source_dir, entry.uri)
        if exists(spark, uri):
            profiles.append(quality.column_profile(spark.read.parquet(uri), entry.name))
    return quality.union_all(profiles)


def land_raw_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every manifest dataset into a new, empty raw layer; one status row each."""
    lake = new_lake(spark, "landing")
    return land_raw(spark, read_manifest(spark, source_dir), source_dir, lake.raw_root)


def load_from_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land, clean and aggregate everything the manifest lists into a new lake; the rows of each dataset."""
    return load.load_from_manifest(spark, read_manifest(spark, source_dir), source_dir, new_lake(spark, "load"))


# --- places and ride-hail measures -------------------------------------------


def airport_route_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where airport trips come from and go to."""
    return places.airport_route_demand(valid_trips(spark, source_dir), spark.read.parquet(dataset_path(source_dir, "zones")))


def route_class_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airport trips against short hops in the city's core."""
    return places.route_class_comparison(valid_trips(spark, source_dir), spark.read.parquet(dataset_path(source_dir, "zones")))


def ride_hail_trips_with(spark: SparkSession, source_dir: str, column: str) -> DataFrame:
    """Valid ride-hail trips that carry one more raw column, as ``_<column>``."""
    parts = []
    for name in dataset_names(spark, source_dir, FHVHV.name):
        raw = spark.read.parquet(dataset_path(source_dir, name))
        kept = [f.name for f in FHVHV.raw_schema.fields]
        parts.append(cleaning.clean(raw.select(*kept, F.col(column).alias(f"_{column}")), FHVHV))
    return cleaning.union_feeds(parts)


def driver_pay_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of the fare each company passes on to its drivers, month by month."""
    return ride_hail.driver_pay_share(ride_hail_trips_with(spark, source_dir, "driver_pay"))


def ride_hail_waits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where and when customers wait longest between request and pickup."""
    return ride_hail.ride_hail_waits(ride_hail_trips_with(spark, source_dir, "request_datetime"))


def restated_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """January's published daily figures that changed once the February files arrived."""
    trips = cleaning.union_feeds(cleaning.clean(scan_feed(spark, source_dir, f, tag=True), f) for f in (YELLOW, FHVHV))
    return ride_hail.restated_days(trips, "2024_01", "2024_02")


# --- demand over time and trips at the same time ---------------------------------


def poolable_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips that could have been shared: another left on the same route within five minutes."""
    return fleet.poolable_trips(valid_trips(spark, source_dir))


def trips_under_way(spark: SparkSession, source_dir: str) -> DataFrame:
    """Greatest and mean number of trips on the road at once, per provider and hour."""
    return fleet.trips_under_way(valid_trips(spark, source_dir))


def weather_holiday_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand on holidays and wet days of January and February 2024 against dry days of the same weekdays."""
    calendar = spark.read.parquet(dataset_path(source_dir, "calendar"))
    return demand.weather_holiday_demand(valid_trips(spark, source_dir), calendar, "2024-01-01", "2024-02-29")


def demand_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dates in January and February 2024 on which a provider's demand shifted for good."""
    return demand.demand_changes(valid_trips(spark, source_dir), "2024-01-01", "2024-02-29")


def hourly_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips expected in every hour of the last week of February 2024, learned from all before."""
    return demand.hourly_demand_forecast(valid_trips(spark, source_dir), "2024-01-01", "2024-02-23")


def forecast_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error of that forecast beside the error of repeating the week before."""
    return demand.forecast_quality(valid_trips(spark, source_dir), "2024-01-01", "2024-02-23")


def zone_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weight of each zone in the network of trips."""
    checkpoint_root(spark)  # where the routes are kept between rounds
    return network.zone_rank(valid_trips(spark, source_dir))


def fare_quantiles_updated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fare quantiles and distinct routes per provider and month, updated month by month as the files landed."""
    lake = new_lake(spark, "fare-summaries")
    files = {n: (p, FEEDS[f]) for f, months in raw_datasets(spark, source_dir).items() for n, p in months.items()}
    for month in sorted({name.split("_", 1)[1] for name in files}):
        fare_summaries.update_fare_summaries(spark, lake, {n: f for n, f in files.items() if n.endswith(month)})
    return fare_summaries.fare_quantiles(spark, lake)


# --- fares -----------------------------------------------------------------------


def upfront_fare_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fares of the last week of February 2024 as they could have been quoted before each trip."""
    return fares.upfront_fare_estimate(valid_trips(spark, source_dir), "2024-01-01", "2024-02-23", "2024-03-01")


def like_for_like_fares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean fares of every two providers on the same routes at the same hours."""
    return fares.like_for_like_fares(valid_trips(spark, source_dir))
