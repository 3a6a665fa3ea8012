"""The whole batch from a manifest: land, clean, aggregate, and account for every dataset's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.feeds import FEEDS, feed_named
from tripmart.plans import jobs
from tripmart.sources.lake import DATASET, Lake, read_partial_sums
from tripmart.sources.landing import FAILED, LANDED, land_raw

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("raw_rows", T.LongType()),
        T.StructField("valid_trips", T.LongType()),
        T.StructField("rejected_rows", T.LongType()),
    ]
)


def counted_in_gold(spark: SparkSession, lake: Lake) -> dict[str, int]:
    """Trips of each raw dataset in the sums from which the gold tables are made."""
    hourly = read_partial_sums(spark, lake).where("hourly = 1")
    return {r[DATASET]: r.rides for r in hourly.groupBy(DATASET).agg(F.sum("rides").alias("rides")).collect()}


def load_from_manifest(spark: SparkSession, manifest: DataFrame, source_dir: str, lake: Lake) -> DataFrame:
    """Land, clean and aggregate the datasets of a manifest ``(name, feed, uri)``; one ledger row for each.

    The manifest decides alone which datasets take part: silver and gold are
    replaced in full, and a dataset's feed is the one written there.  Datasets
    landed by an earlier run aren't copied again.  A dataset that can't be read
    is ``failed``, without counts, and doesn't stop the others.

    The trips of every dataset are followed into gold.  If some got lost or
    doubled, or if the totals of gold and silver differ, the run fails and
    readers keep the gold tables that they had.
    """
    entries = manifest.select("name", "feed").collect()
    status = {r.name: r.status for r in land_raw(spark, manifest, source_dir, lake.raw_root).collect()}
    valid: dict[str, int] = {}
    for feed in FEEDS.values():
        mine = [e.name for e in entries if feed_named(e.feed) is feed and status[e.name] != FAILED]
        valid |= jobs.clean_feed_datasets(spark, {name: lake.raw(name) for name in mine}, feed, lake)

    def check(release: str) -> None:
        counted = counted_in_gold(spark, lake)
        astray = [name for name, trips in valid.items() if counted.get(name, 0) != trips]
        if astray or counted.keys() - valid.keys():
            raise jobs.ReconciliationError(f"gold and silver differ in the trips of {astray or sorted(counted)}")
        jobs.reconcile_or_fail(spark, lake, release=release)

    jobs.build_gold_job(spark, lake, check)
    raw = {name: spark.read.parquet(lake.raw(name)).count() for name in valid}
    landed = [(n, LANDED, raw[n], valid[n], raw[n] - valid[n]) for n in valid]
    failed = [(e.name, FAILED, None, None, None) for e in entries if e.name not in valid]
    return spark.createDataFrame(landed + failed, LEDGER_SCHEMA)
