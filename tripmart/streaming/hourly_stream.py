"""Hourly demand per provider, maintained continuously from cleaned trips.

The cleaned-trip folders written by the cleaning stream are read as a
Parquet stream and aggregated per provider, pickup date and pickup hour
with Spark's stateful streaming aggregation.  There is no watermark: a late
trip (a February file holding a January pickup) still updates its own
hour, and no trip is ever dropped.  The state holds one entry per provider
and calendar hour, so it grows with the calendar, not with the trips.

Each micro-batch emits only the hours it changed (update mode).  They are
merged into the sink table: a new snapshot is the previous one with the
changed hours replaced.  ``SNAPSHOTS`` folders are used in turn, and the rows
carry the number of their batch.  A batch replayed after a failure rebuilds
the same snapshot from the same previous one, so results never double.
Readers take the newest committed snapshot.  A sink belongs to one checkpoint.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripmart.feeds import FEEDS
from tripmart.operators import marts
from tripmart.schema import RIDES_PER_HOUR_SCHEMA, SILVER_SCHEMA
from tripmart.sources.files import committed_children
from tripmart.sources.lake import write_counted
from tripmart.sources.raw import join_path

HOUR_KEYS = ["provider", "trip_date", "pickup_hour"]
VERSION = "version"
SNAPSHOTS = 3
SNAPSHOT_SCHEMA = T.StructType(RIDES_PER_HOUR_SCHEMA.fields + [T.StructField(VERSION, T.LongType())])


def trip_stream(spark: SparkSession, silver_root: str, feeds=tuple(FEEDS)) -> DataFrame:
    """Stream of cleaned trips from the silver folders of ``feeds``, which need not exist yet."""
    folders = join_path(silver_root, "{" + ",".join(feeds) + "}")
    return spark.readStream.schema(SILVER_SCHEMA).option("recursiveFileLookup", "true").parquet(folders)


def _snapshot_path(sink_root: str, version: int) -> str:
    return join_path(sink_root, f"snapshot_{version % SNAPSHOTS}")


def _newest_snapshot(spark: SparkSession, sink_root: str, before: Optional[int] = None) -> DataFrame:
    """The newest committed snapshot, or the newest of a batch earlier than ``before``; empty if there is none."""
    folders = [join_path(sink_root, name) for name in committed_children(spark, sink_root)]
    newest = None
    if folders:
        stored = spark.read.schema(SNAPSHOT_SCHEMA).parquet(*folders)
        newest = stored.where(F.lit(True) if before is None else F.col(VERSION) < before).agg(F.max(VERSION)).first()[0]
    if newest is None:
        return spark.createDataFrame([], RIDES_PER_HOUR_SCHEMA)
    return spark.read.schema(RIDES_PER_HOUR_SCHEMA).parquet(_snapshot_path(sink_root, newest))


def read_hourly_sink(spark: SparkSession, sink_root: str) -> DataFrame:
    """The newest committed snapshot of the hourly table (empty before the first batch)."""
    return _newest_snapshot(spark, sink_root)


def upsert_batch(sink_root: str):
    """foreachBatch function: replace the changed hours in a new snapshot of the sink."""

    def run(updates: DataFrame, batch_id: int) -> None:
        previous = _newest_snapshot(updates.sparkSession, sink_root, before=batch_id)
        # The updates are read once: each reading runs the stateful aggregation and writes its state.
        rows = previous.withColumn("changed", F.lit(False)).unionByName(
            updates.select(*RIDES_PER_HOUR_SCHEMA.names, F.lit(True).alias("changed"))
        )
        values = F.struct(*[name for name in RIDES_PER_HOUR_SCHEMA.names if name not in HOUR_KEYS])
        newest = rows.groupBy(*HOUR_KEYS).agg(F.max_by(values, "changed").alias("values"))
        current = newest.select(*HOUR_KEYS, "values.*")
        write_counted(current.withColumn(VERSION, F.lit(batch_id).cast("long")), _snapshot_path(sink_root, batch_id))

    return run


def start_hourly_stream(
    spark: SparkSession,
    silver_root: str,
    sink_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: Optional[str] = None,
) -> StreamingQuery:
    """Start maintaining the hourly table at ``sink_root`` from the trips under ``silver_root``."""
    updates = marts.rides_per_hour(trip_stream(spark, silver_root)).select(
        *[F.col(f.name).cast(f.dataType) for f in RIDES_PER_HOUR_SCHEMA.fields]
    )
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(upsert_batch(sink_root))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute"
    )
    return writer.start()
