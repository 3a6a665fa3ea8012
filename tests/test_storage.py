"""Landing, refresh, incremental merge and reconciliation on real storage."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import mismatches
from tripmart.feeds import FHVHV, YELLOW
from tripmart.operators import cleaning, marts
from tripmart.plans import incremental, jobs
from tripmart.plans import queries as q
from tripmart.sources import landing
from tripmart.sources.lake import Lake, gold_release, read_gold, read_silver
from tripmart.sources.raw import dataset_path, read_manifest, scan_feed


def raw_count(spark, folder, name):
    return spark.read.parquet(dataset_path(folder, name)).count()


def test_land_new_then_skip(spark, sf001, scratch):
    raw_root = os.path.join(scratch, "raw")
    manifest = read_manifest(spark, sf001)
    first = {r.name: r for r in landing.land_raw(spark, manifest, sf001, raw_root).collect()}
    assert first["fhvhv_2023_12"].status == "failed"
    assert first["fhvhv_2023_12"].error
    for name in ("yellow_2024_01", "yellow_2024_02", "fhvhv_2024_01", "fhvhv_2024_02"):
        assert first[name].status == "landed"
        assert first[name].row_count == raw_count(spark, sf001, name)
        assert first[name].error is None
    second = {r.name: r.status for r in landing.land_raw(spark, manifest, sf001, raw_root).collect()}
    assert second == {n: ("failed" if n == "fhvhv_2023_12" else "skipped") for n in first}


def test_landing_keeps_rows_columns_and_types(spark, sf001, scratch):
    raw_root = os.path.join(scratch, "raw")
    landing.land_raw(spark, read_manifest(spark, sf001), sf001, raw_root).collect()
    for name in ("yellow_2024_02", "fhvhv_2024_01"):
        source = spark.read.parquet(dataset_path(sf001, name))
        landed = spark.read.parquet(os.path.join(raw_root, name))
        assert [(f.name, f.dataType) for f in landed.schema] == [(f.name, f.dataType) for f in source.schema]
        assert landed.exceptAll(source).count() == 0 and source.exceptAll(landed).count() == 0


def test_stopped_landing_is_redone_completely(spark, sf001, scratch):
    raw_root = os.path.join(scratch, "raw")
    manifest = read_manifest(spark, sf001)
    landing.land_raw(spark, manifest.where("name = 'yellow_2024_01'"), sf001, raw_root).collect()
    # A write that stopped before its commit: some rows, no _SUCCESS marker.
    (
        spark.read.parquet(dataset_path(sf001, "fhvhv_2024_01")).limit(50)
        .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .parquet(os.path.join(raw_root, "fhvhv_2024_01"))
    )
    before = sorted(os.listdir(os.path.join(raw_root, "yellow_2024_01")))
    status = {r.name: r for r in landing.land_raw(spark, manifest, sf001, raw_root).collect()}
    assert status["yellow_2024_01"].status == "skipped"
    assert status["fhvhv_2024_01"].status == "landed"
    assert status["fhvhv_2024_01"].row_count == raw_count(spark, sf001, "fhvhv_2024_01")
    assert spark.read.parquet(os.path.join(raw_root, "fhvhv_2024_01")).count() == raw_count(
        spark, sf001, "fhvhv_2024_01"
    )
    assert sorted(os.listdir(os.path.join(raw_root, "yellow_2024_01"))) == before


def test_pending_datasets(spark, sf001, scratch):
    raw_root = os.path.join(scratch, "raw")
    manifest = read_manifest(spark, sf001)
    everything = {r.name for r in landing.pending_datasets(spark, manifest, raw_root).collect()}
    assert everything == {r.name for r in manifest.collect()}
    landing.land_raw(spark, manifest.where("name IN ('yellow_2024_01', 'fhvhv_2024_02')"), sf001, raw_root).collect()
    pending = {r.name for r in landing.pending_datasets(spark, manifest, raw_root).collect()}
    assert pending == {"yellow_2024_02", "fhvhv_2024_01", "fhvhv_2023_12"}


def test_refresh_rerun_overwrites(spark, sf001, scratch):
    lake = Lake(scratch)
    paths = q.raw_datasets(spark, sf001)
    first = jobs.refresh_all_job(spark, lake, paths)
    second = jobs.refresh_all_job(spark, lake, paths)
    assert first == second
    counts = {(layer, t): n for layer, t, n in second}
    assert read_silver(spark, lake, "yellow").count() == counts[("silver", "yellow")]
    for table in jobs.GOLD_TABLES:
        assert read_gold(spark, lake, table).count() == counts[("gold", table)]
    assert counts[("gold", "top_routes")] <= 500
    assert {r.check_name: r.ok for r in jobs.reconcile(spark, lake).collect()} == {
        "rides_per_hour_total": True,
        "provider_summary_total": True,
        "dow_demand_total": True,
        "top_routes_size": True,
    }


def test_reconciliation_fails_on_a_broken_gold_table(spark, sf001, scratch):
    lake = Lake(scratch)
    jobs.refresh_all_job(spark, lake, q.raw_datasets(spark, sf001))
    broken = read_gold(spark, lake, "dow_demand").limit(3).checkpoint()
    broken.write.mode("overwrite").parquet(os.path.join(gold_release(spark, lake), "dow_demand"))
    with pytest.raises(jobs.ReconciliationError):
        jobs.reconcile_or_fail(spark, lake)


def test_stored_gold_equals_in_memory_gold(spark, sf001, scratch):
    lake = Lake(scratch)
    jobs.refresh_all_job(spark, lake, q.raw_datasets(spark, sf001))
    memory = marts.gold_tables(q.valid_trips(spark, sf001))
    for table in jobs.GOLD_TABLES:
        assert not mismatches(read_gold(spark, lake, table).collect(), memory[table].collect())


def test_hourly_table_is_stored_in_time_order(spark, sf001, scratch):
    lake = Lake(scratch)
    jobs.refresh_all_job(spark, lake, q.raw_datasets(spark, sf001))
    folder = os.path.join(gold_release(spark, lake), "rides_per_hour")
    files = sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))
    keys = []
    for f in files:
        keys += [(r.trip_date, r.pickup_hour) for r in spark.read.parquet(f).collect()]
    assert keys == sorted(keys)


def _by_month(spark, folder):
    """The raw files as ``refresh_all_job`` takes January's and ``update_datasets`` February's."""
    files = q.raw_datasets(spark, folder)
    january = {f: {n: p for n, p in d.items() if n.endswith("_01")} for f, d in files.items()}
    february = {n: (p, FHVHV if f == "fhvhv" else YELLOW) for f, d in files.items() for n, p in d.items() if n.endswith("_02")}
    return files, january, february


def test_update_after_refresh_in_any_order_equals_a_full_build(spark, sf001, scratch):
    lake = Lake(scratch)
    files, january, february = _by_month(spark, sf001)
    expected = marts.rides_per_hour(q.valid_trips(spark, sf001)).collect()
    jobs.refresh_all_job(spark, lake, january)
    for _ in range(2):
        incremental.update_datasets(spark, lake, february)
        assert not mismatches(read_gold(spark, lake, "rides_per_hour").collect(), expected)
        # A refresh that already holds February, then the same months once more.
        jobs.refresh_all_job(spark, lake, files)


def test_update_adds_late_january_trips(spark, sf001, scratch):
    lake = Lake(scratch)
    _, january, february = _by_month(spark, sf001)
    trips = lambda: read_gold(spark, lake, "rides_per_hour").where(F.month("trip_date") == 1).agg(F.sum("ride_count")).first()[0]
    jobs.refresh_all_job(spark, lake, january)
    before = trips()
    incremental.update_datasets(spark, lake, february)
    assert trips() > before


def test_update_of_a_withdrawn_month_leaves_nothing_of_it(spark, sf001, scratch):
    lake = Lake(os.path.join(scratch, "lake"))
    files, january, _ = _by_month(spark, sf001)
    jobs.refresh_all_job(spark, lake, files)
    for feed, kind in (("yellow", YELLOW), ("fhvhv", FHVHV)):
        name = f"{feed}_2024_02"
        empty = os.path.join(scratch, name)
        spark.read.parquet(files[feed][name]).limit(0).write.parquet(empty)
        incremental.update_datasets(spark, lake, {name: (empty, kind)})
    fresh = Lake(os.path.join(scratch, "fresh"))
    jobs.refresh_all_job(spark, fresh, january)
    assert not mismatches(jobs.table_totals(spark, lake).collect(), jobs.table_totals(spark, fresh).collect())
    assert all(r.ok for r in jobs.reconcile(spark, lake).collect())


def test_an_update_stopped_before_gold_is_repaired_by_a_rerun(spark, sf001, scratch):
    lake = Lake(scratch)
    _, january, february = _by_month(spark, sf001)
    jobs.refresh_all_job(spark, lake, january)
    name = "yellow_2024_02"
    jobs.clean_dataset_job(spark, february[name][0], name, YELLOW, lake)
    incremental.update_datasets(spark, lake, february)
    expected = marts.rides_per_hour(q.valid_trips(spark, sf001)).collect()
    assert not mismatches(read_gold(spark, lake, "rides_per_hour").collect(), expected)


def test_every_month_in_the_folder_is_read(spark, sf001, scratch):
    for feed, files in q.raw_datasets(spark, sf001).items():
        for name, path in files.items():
            os.symlink(path, os.path.join(scratch, f"{name}.parquet"))
        os.symlink(files[f"{feed}_2024_02"], os.path.join(scratch, f"{feed}_2024_03.parquet"))
    assert list(q.raw_datasets(spark, scratch)["yellow"]) == ["yellow_2024_01", "yellow_2024_02", "yellow_2024_03"]
    assert q.valid_trips(spark, scratch).count() > q.valid_trips(spark, sf001).count()
    assert {r.dataset for r in q.raw_duplicate_rows(spark, scratch).collect()} >= {"yellow_2024_03", "fhvhv_2024_03"}


def test_quarantine_matches_rejection_counts(spark, sf001):
    rejected = q.rejected_trips(spark, sf001)
    per_reason = {
        (r.feed, r.reason): r["count"] for r in rejected.groupBy("feed", "reason").count().collect()
    }
    counts = {(r.feed, r.outcome): r.row_count for r in q.trip_rejection_counts(spark, sf001).collect()}
    for key, n in counts.items():
        if key[1] != "kept":
            assert per_reason.get(key, 0) == n
    raw_total = sum(
        raw_count(spark, sf001, n) for n in ("yellow_2024_01", "yellow_2024_02", "fhvhv_2024_01", "fhvhv_2024_02")
    )
    assert sum(counts.values()) == raw_total


def _gold_rows(spark, lake):
    return {t: read_gold(spark, lake, t).collect() for t in jobs.GOLD_TABLES}


def test_update_with_new_months_equals_full_refresh(spark, sf001, scratch):
    everything = q.raw_datasets(spark, sf001)
    january = {f: {n: p for n, p in d.items() if n.endswith("_01")} for f, d in everything.items()}
    february = {n: (p, FHVHV if f == "fhvhv" else YELLOW) for f, d in everything.items() for n, p in d.items() if n.endswith("_02")}

    full = Lake(os.path.join(scratch, "full"))
    jobs.refresh_all_job(spark, full, everything)
    step = Lake(os.path.join(scratch, "step"))
    jobs.refresh_all_job(spark, step, january)
    incremental.update_datasets(spark, step, february)

    expected, actual = _gold_rows(spark, full), _gold_rows(spark, step)
    for table in jobs.GOLD_TABLES:
        assert not mismatches(actual[table], expected[table]), table
    for feed in ("yellow", "fhvhv"):
        assert not mismatches(read_silver(spark, step, feed).collect(), read_silver(spark, full, feed).collect())
    assert all(r.ok for r in jobs.reconcile(spark, step).collect())

    # The same months again replace their own partitions: nothing doubles.
    incremental.update_datasets(spark, step, february)
    again = _gold_rows(spark, step)
    for table in jobs.GOLD_TABLES:
        assert not mismatches(again[table], expected[table]), table


def test_update_and_its_check_read_only_new_silver(spark, sf001, scratch):
    lake = Lake(os.path.join(scratch, "lake"))
    january = {f.name: {f"{f.name}_2024_01": dataset_path(sf001, f"{f.name}_2024_01")} for f in (YELLOW, FHVHV)}
    jobs.refresh_all_job(spark, lake, january)
    # Put the trips of January out of reach.
    os.rename(lake.silver_dataset("yellow", "yellow_2024_01"), os.path.join(scratch, "away"))
    incremental.update_datasets(spark, lake, {"yellow_2024_02": (dataset_path(sf001, "yellow_2024_02"), YELLOW)})
    assert all(r.ok for r in jobs.reconcile(spark, lake, {"yellow_2024_02": YELLOW}).collect())
    assert not all(r.ok for r in jobs.reconcile(spark, lake).collect())


def test_update_of_an_empty_lake(spark, sf001, scratch):
    lake = Lake(scratch)
    new = {
        n: (p, FHVHV if f == "fhvhv" else YELLOW) for f, d in q.raw_datasets(spark, sf001).items() for n, p in d.items()
    }
    counts = {(layer, t): n for layer, t, n in incremental.update_datasets(spark, lake, new)}
    memory = marts.gold_tables(q.valid_trips(spark, sf001))
    for table in jobs.GOLD_TABLES:
        assert counts[("gold", table)] == memory[table].count()
        assert not mismatches(read_gold(spark, lake, table).collect(), memory[table].collect()), table


def test_rejections_by_dataset_cover_each_file(spark, odd):
    per_file = {}
    for r in q.rejections_by_dataset(spark, odd).collect():
        per_file[r.dataset] = per_file.get(r.dataset, 0) + r.row_count
    assert per_file == {
        n: raw_count(spark, odd, n) for n in ("yellow_2024_01", "yellow_2024_02", "fhvhv_2024_01", "fhvhv_2024_02")
    }


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_full_refresh_drops_datasets_no_longer_given(spark, sf001, scratch, mode):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    _full_refresh_drops_datasets(session, sf001, scratch)


def _full_refresh_drops_datasets(spark, sf001, scratch):
    lake = Lake(scratch)
    everything = q.raw_datasets(spark, sf001)
    jobs.refresh_all_job(spark, lake, everything)
    january = {f: {n: p for n, p in d.items() if n.endswith("_01")} for f, d in everything.items()}
    counts = {(layer, t): n for layer, t, n in jobs.refresh_all_job(spark, lake, january)}
    for feed in ("yellow", "fhvhv"):
        stored = spark.read.parquet(lake.silver(feed))
        assert {r.dataset for r in stored.select("dataset").distinct().collect()} == {f"{feed}_2024_01"}
        assert stored.count() == counts[("silver", feed)]
