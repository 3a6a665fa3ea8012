"""Continuous cleaning of raw trip files as they arrive.

Raw files arrive in one folder per feed (``<incoming>/yellow``,
``<incoming>/fhvhv``).  Monthly files of one feed may carry different
physical types for the same column (the yellow passenger count is bigint in
one month and double in the next), and a Parquet stream reads every file
with one schema, which fails on such a file.  So the stream tracks the
arriving files themselves (a ``binaryFile`` source; only paths are read),
and each micro-batch reads its new files with Spark's Parquet reader, casts
them to the feed's declared raw schema and cleans them.

Each file's valid trips are written to a hidden staging folder and then
published as ``<silver>/<feed>/dataset=<file name>`` with one rename, so a
stream reading silver sees a file whole or not at all.  These are the folders
that the batch jobs write, so both can fill one silver table.  A file that is
already published adds nothing, whether a failed batch is replayed or the
stream starts anew with an empty checkpoint; one that failed before publishing
is written again from the start.  File names must be unique within a feed.

A month may also arrive as a folder of Parquet files (``<incoming>/yellow/
yellow_2024_01.parquet/part-0.parquet``).  It is cleaned and published as a
whole when its first file is seen, so a folder must be moved into place
complete, as a single file must.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripmart.feeds import FEEDS, feed_named
from tripmart.operators import cleaning
from tripmart.schema import SILVER_COLUMNS, SILVER_SCHEMA
from tripmart.sources.files import committed_children, is_committed, publish
from tripmart.sources.lake import DATASET, write_counted
from tripmart.sources.raw import join_path, scan_dataset

# Hidden folder (ignored by Spark's file listing) where files are written before publishing.
STAGING = "_staging"

# Schema of Spark's binaryFile source; the stream selects only the path.
ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def arrivals(spark: SparkSession, incoming_root: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream of newly arrived raw Parquet files under ``<incoming>/<feed>/``: (feed, path).

    For a file in a folder of its own below the feed, ``path`` is that folder.
    """
    files = (
        spark.readStream.format("binaryFile")
        .schema(ARRIVAL_SCHEMA)
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_trigger)
        .load(incoming_root)
        .select("path")
    )
    month = F.regexp_extract("path", f"^.*/({'|'.join(FEEDS)})/[^/]+", 0)
    path = F.when(month != "", month).otherwise(F.col("path"))
    return files.select(F.element_at(F.split(path, "/"), -2).alias("feed"), path.alias("path"))


def clean_batch(silver_root: str):
    """foreachBatch function: clean each new file or folder into ``<silver>/<feed>/dataset=<file name>``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The batch holds file paths only, at most files_per_trigger of them.
        for feed_name, path in sorted(set(batch.collect())):
            feed = feed_named(feed_name)
            folder = f"{DATASET}={path.rsplit('/', 1)[-1].removesuffix('.parquet')}"
            final = join_path(silver_root, feed.name, folder)
            if is_committed(spark, final):
                continue
            staging = join_path(silver_root, STAGING, feed.name, folder)
            write_counted(cleaning.clean(scan_dataset(spark, path, feed), feed), staging)
            publish(spark, staging, final)

    return run


def start_clean_stream(
    spark: SparkSession,
    incoming_root: str,
    silver_root: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
    processing_time: Optional[str] = None,
) -> StreamingQuery:
    """Start cleaning arriving files into silver.

    With ``available_now`` the query takes every file present, then stops
    (a restartable batch run); otherwise it triggers every
    ``processing_time``.  A batch takes up to ``files_per_trigger`` files; those
    of a month that arrives as a folder count one by one.
    """
    writer = (
        arrivals(spark, incoming_root, files_per_trigger)
        .writeStream.foreachBatch(clean_batch(silver_root))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute"
    )
    return writer.start()


def read_stream_silver(spark: SparkSession, silver_root: str, feeds=tuple(FEEDS)) -> DataFrame:
    """Valid trips the stream has committed so far, in the silver schema."""
    frames = []
    for feed in feeds:
        root = join_path(silver_root, feed)
        files = [join_path(root, name) for name in committed_children(spark, root)]
        if files:
            frames.append(spark.read.schema(SILVER_SCHEMA).parquet(*files).select(*SILVER_COLUMNS))
    if not frames:
        return spark.createDataFrame([], SILVER_SCHEMA)
    out = frames[0]
    for more in frames[1:]:
        out = out.unionByName(more)
    return out
