"""Bring a lake up to date with newly landed or republished trip files, without a rebuild.

Silver and the partial sums behind gold are stored one folder per raw
dataset.  An update cleans only the given datasets, replaces their folders in
full (also by nothing, if no trip is valid) and derives the gold tables from
all partial sums, which are small.  So a dataset the lake already holds is
never counted twice, a repeated update changes nothing, and an update that
stopped half way is repaired by running it again.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession

from tripmart.feeds import Feed
from tripmart.plans import jobs
from tripmart.schema import SILVER_COLUMNS, SILVER_SCHEMA
from tripmart.sources.lake import Lake, read_table


def read_dataset(spark: SparkSession, lake: Lake, feed: str, name: str) -> DataFrame:
    """The stored silver trips that came from one raw dataset."""
    return read_table(spark, lake.silver_dataset(feed, name), SILVER_SCHEMA).select(*SILVER_COLUMNS)


def update_datasets(
    spark: SparkSession, lake: Lake, new_files: Mapping[str, tuple[str, Feed]]
) -> list[tuple[str, str, int]]:
    """Clean raw datasets ``{name: (path, feed)}`` into the lake and refresh gold.

    Returns (layer, table, rows) for the silver rows written per feed and for
    each gold table.
    """
    written: dict[str, int] = {}
    for name, (path, feed) in sorted(new_files.items()):
        written[feed.name] = written.get(feed.name, 0) + jobs.clean_dataset_job(spark, path, name, feed, lake)
        jobs.store_dataset_sums(read_dataset(spark, lake, feed.name, name), name, lake)
    out = [("silver", feed_name, rows) for feed_name, rows in sorted(written.items())]
    return out + [("gold", table, rows) for table, rows in jobs.gold_from_partial_sums(spark, lake)]
