"""Streaming cleaning and hourly demand: arrival one file at a time, restarts, replays."""

from __future__ import annotations

import os
import shutil

from tests.compare import mismatches
from tripmart.operators import marts
from tripmart.plans import queries as q
from tripmart.plans.jobs import silver_union
from tripmart.sources.lake import Lake
from tripmart.sources.raw import dataset_path
from tripmart.streaming.clean_stream import read_stream_silver, start_clean_stream
from tripmart.streaming.hourly_stream import SNAPSHOTS, read_hourly_sink, start_hourly_stream

ORDER = ["yellow_2024_01", "fhvhv_2024_01", "yellow_2024_02", "fhvhv_2024_02"]


def deliver(folder: str, incoming: str, name: str) -> None:
    feed_dir = os.path.join(incoming, name.split("_", 1)[0])
    os.makedirs(feed_dir, exist_ok=True)
    shutil.copy(dataset_path(folder, name), os.path.join(feed_dir, f"{name}.parquet"))


def forget_last_commit(checkpoint: str) -> int:
    """Remove the newest batch commit record (and its checksum); returns that batch id."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        path = os.path.join(commits, name)
        if os.path.exists(path):
            os.remove(path)
    return last


def last_file_taken(checkpoint: str) -> str:
    """The log entry of the file that the newest batch took."""
    log = os.path.join(checkpoint, "sources", "0")
    with open(os.path.join(log, str(max(int(f) for f in os.listdir(log) if f.isdigit())))) as file:
        return file.read()


def test_clean_stream_restarts_without_loss_or_duplicates(spark, sf001, scratch):
    incoming, silver, ckpt = (os.path.join(scratch, p) for p in ("in", "silver", "ckpt"))
    for name in ORDER:
        deliver(sf001, incoming, name)
        # A new query from the same checkpoint each time: a stop and restart per file.
        start_clean_stream(spark, incoming, silver, ckpt).awaitTermination()
    expected = q.valid_trips(spark, sf001).collect()
    assert not mismatches(read_stream_silver(spark, silver).collect(), expected)


def test_clean_stream_replayed_batch_is_not_counted_twice(spark, sf001, scratch):
    incoming, silver, ckpt = (os.path.join(scratch, p) for p in ("in", "silver", "ckpt"))
    for name in ORDER:
        deliver(sf001, incoming, name)
    start_clean_stream(spark, incoming, silver, ckpt).awaitTermination()
    # Forget that the last batch committed, as a crash right after its write would.
    forget_last_commit(ckpt)
    start_clean_stream(spark, incoming, silver, ckpt).awaitTermination()
    expected = q.valid_trips(spark, sf001).collect()
    assert not mismatches(read_stream_silver(spark, silver).collect(), expected)


def test_hourly_stream_counts_late_trips_and_survives_restarts(spark, sf001, scratch):
    incoming, silver, sink = (os.path.join(scratch, p) for p in ("in", "silver", "hourly"))
    clean_ckpt, hourly_ckpt = os.path.join(scratch, "ck1"), os.path.join(scratch, "ck2")
    for name in ORDER:
        deliver(sf001, incoming, name)
        start_clean_stream(spark, incoming, silver, clean_ckpt).awaitTermination()
        start_hourly_stream(spark, silver, sink, hourly_ckpt).awaitTermination()
    expected = marts.rides_per_hour(q.valid_trips(spark, sf001)).collect()
    assert not mismatches(read_hourly_sink(spark, sink).collect(), expected)
    # One batch ran per file, and the oldest snapshot was replaced.
    assert len(os.listdir(sink)) == SNAPSHOTS < len(ORDER)


def test_new_checkpoint_loses_no_file_and_repeats_none(spark, sf001, scratch):
    incoming, lake = os.path.join(scratch, "in"), Lake(os.path.join(scratch, "lake"))
    silver = os.path.join(lake.root, "silver")
    for i, name in enumerate(ORDER):
        deliver(sf001, incoming, name)
        start_clean_stream(spark, incoming, silver, os.path.join(scratch, f"ckpt{i}")).awaitTermination()
    expected = q.valid_trips(spark, sf001).collect()
    assert not mismatches(read_stream_silver(spark, silver).collect(), expected)
    # Batch jobs read the same table.
    assert not mismatches(silver_union(spark, lake).collect(), expected)


def test_hourly_sink_replay_is_idempotent(spark, sf001, scratch):
    incoming, silver, sink = (os.path.join(scratch, p) for p in ("in", "silver", "hourly"))
    clean_ckpt, hourly_ckpt = os.path.join(scratch, "ck1"), os.path.join(scratch, "ck2")
    for name in ORDER:
        deliver(sf001, incoming, name)
    start_clean_stream(spark, incoming, silver, clean_ckpt).awaitTermination()
    start_hourly_stream(spark, silver, sink, hourly_ckpt).awaitTermination()
    forget_last_commit(hourly_ckpt)
    start_hourly_stream(spark, silver, sink, hourly_ckpt).awaitTermination()
    expected = marts.rides_per_hour(q.valid_trips(spark, sf001)).collect()
    assert not mismatches(read_hourly_sink(spark, sink).collect(), expected)


def test_empty_sink_reads_as_empty_table(spark, scratch):
    assert read_hourly_sink(spark, os.path.join(scratch, "nothing")).count() == 0
    assert read_stream_silver(spark, os.path.join(scratch, "nothing")).count() == 0


def test_batch_stopped_before_publishing_is_written_again(spark, sf001, scratch):
    incoming, silver, ckpt = (os.path.join(scratch, p) for p in ("in", "silver", "ckpt"))
    for name in ORDER:
        deliver(sf001, incoming, name)
    start_clean_stream(spark, incoming, silver, ckpt).awaitTermination()
    forget_last_commit(ckpt)
    # Put the last file back where a run stopped before publishing would have left it.
    last = next(n for n in ORDER if n in last_file_taken(ckpt))
    feed = last.split("_", 1)[0]
    published = os.path.join(silver, feed, f"dataset={last}")
    staged = os.path.join(silver, "_staging", feed, f"dataset={last}")
    os.makedirs(os.path.dirname(staged), exist_ok=True)
    os.rename(published, staged)
    start_clean_stream(spark, incoming, silver, ckpt).awaitTermination()
    expected = q.valid_trips(spark, sf001).collect()
    assert not mismatches(read_stream_silver(spark, silver).collect(), expected)


def test_streams_take_a_month_that_arrives_as_a_folder(spark, sf001, scratch):
    incoming, silver, sink = (os.path.join(scratch, p) for p in ("in", "silver", "hourly"))
    clean_ckpt, hourly_ckpt = os.path.join(scratch, "ck1"), os.path.join(scratch, "ck2")
    for name in ORDER[:3]:
        month = os.path.join(incoming, name.split("_", 1)[0], f"{name}.parquet")
        spark.read.parquet(dataset_path(sf001, name)).repartition(3).write.parquet(month)
    deliver(sf001, incoming, ORDER[3])
    # With one file a batch, the other files of a folder come in later batches and add nothing.
    for files_per_trigger in (1, 100):
        start_clean_stream(
            spark, incoming, silver, f"{clean_ckpt}-{files_per_trigger}", files_per_trigger
        ).awaitTermination()
    start_hourly_stream(spark, silver, sink, hourly_ckpt).awaitTermination()
    expected = q.valid_trips(spark, sf001)
    assert not mismatches(read_stream_silver(spark, silver).collect(), expected.collect())
    assert not mismatches(read_hourly_sink(spark, sink).collect(), marts.rides_per_hour(expected).collect())
    assert sorted(os.listdir(os.path.join(silver, "yellow"))) == ["dataset=yellow_2024_01", "dataset=yellow_2024_02"]


def test_hourly_stream_updates_each_hour_once_per_batch(spark, sf001, scratch):
    incoming, silver, sink = (os.path.join(scratch, p) for p in ("in", "silver", "hourly"))
    clean_ckpt, hourly_ckpt = os.path.join(scratch, "ck1"), os.path.join(scratch, "ck2")
    for name in ORDER[:3]:
        deliver(sf001, incoming, name)
        start_clean_stream(spark, incoming, silver, clean_ckpt).awaitTermination()
        query = start_hourly_stream(spark, silver, sink, hourly_ckpt)
        query.awaitTermination()
        arrived = spark.read.parquet(os.path.join(silver, name.split("_", 1)[0], f"dataset={name}"))
        state = query.lastProgress["stateOperators"][0]
        assert state["numRowsUpdated"] == marts.rides_per_hour(arrived).count()
        assert state["numRowsTotal"] == read_hourly_sink(spark, sink).count()
