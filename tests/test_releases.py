"""Gold tables become visible together; builds without trips; the ledger of a load."""

from __future__ import annotations

import os

import pytest

from tests.compare import mismatches
from tripmart.feeds import FEEDS
from tripmart.operators import marts
from tripmart.plans import jobs, load
from tripmart.plans import queries as q
from tripmart.schema import GOLD_SCHEMAS
from tripmart.sources.lake import Lake, gold_release, read_gold
from tripmart.sources.raw import read_manifest
from tripmart.sources.releases import new_release, publish_release


def gold_rows(spark, lake, release=None):
    return {t: read_gold(spark, lake, t, release).collect() for t in jobs.GOLD_TABLES}


def same(one, other):
    return not any(mismatches(one[t], other[t]) for t in jobs.GOLD_TABLES)


@pytest.fixture
def january(spark, sf001, scratch):
    """A lake refreshed from January's files, and all files."""
    lake, files = Lake(scratch), q.raw_datasets(spark, sf001)
    jobs.refresh_all_job(spark, lake, {f: {n: p for n, p in d.items() if n.endswith("_01")} for f, d in files.items()})
    return lake, files


def test_a_stopped_refresh_changes_nothing_for_readers(spark, january, monkeypatch):
    lake, files = january
    before = gold_rows(spark, lake)
    write, written = jobs.write_gold_table, []

    def stop_at_the_third(table, gold, release):
        if len(written) == 2:
            raise OSError("stopped")
        written.append(table)
        return write(table, gold, release)

    monkeypatch.setattr(jobs, "write_gold_table", stop_at_the_third)
    with pytest.raises(OSError, match="stopped"):
        jobs.refresh_all_job(spark, lake, files)
    assert same(gold_rows(spark, lake), before)
    monkeypatch.undo()
    jobs.refresh_all_job(spark, lake, files)
    memory = marts.gold_tables(q.valid_trips(spark, os.path.dirname(files["yellow"]["yellow_2024_01"])))
    assert same(gold_rows(spark, lake), {t: df.collect() for t, df in memory.items()})


def test_a_reader_at_work_keeps_its_release(spark, january):
    lake, files = january
    release, before = gold_release(spark, lake), gold_rows(spark, lake)
    open_table = read_gold(spark, lake, "top_routes")
    jobs.refresh_all_job(spark, lake, files)
    assert gold_release(spark, lake) > release
    assert same(gold_rows(spark, lake, release), before)
    assert not mismatches(open_table.collect(), before["top_routes"])


def test_unfinished_releases_cannot_be_published(spark, january):
    lake, _ = january
    release = new_release(spark, lake.gold_releases)
    jobs.write_gold_table("dow_demand", read_gold(spark, lake, "dow_demand"), release)
    with pytest.raises(ValueError, match="top_routes not written"):
        publish_release(spark, release, ["dow_demand", "top_routes"])
    assert gold_release(spark, lake) < release
    with pytest.raises(FileNotFoundError, match="no gold tables"):
        gold_release(spark, Lake(os.path.join(lake.root, "elsewhere")))


@pytest.mark.parametrize("months", [True, False])
def test_a_refresh_without_valid_trips_stores_empty_tables(spark, january, scratch, months):
    """From files without rows, and without any file."""
    lake, files = january
    empty = {f: {} for f in FEEDS}
    for feed, datasets in files.items() if months else ():
        for name, path in datasets.items():
            empty[feed][name] = os.path.join(scratch, "none", name)
            spark.read.parquet(path).where("false").write.parquet(empty[feed][name])
    assert {n for _, _, n in jobs.refresh_all_job(spark, lake, empty)} == {0}
    for table, schema in GOLD_SCHEMAS.items():
        found = read_gold(spark, lake, table)
        assert found.columns == schema.names and found.count() == 0
    assert {(r.row_count, r.trip_count, r.fare_total) for r in jobs.table_totals(spark, lake).collect()} == {(0, 0, 0.0)}
    jobs.reconcile_or_fail(spark, lake)


def test_ledger_accounts_for_every_raw_row(spark, odd, scratch):
    lake = Lake(scratch)
    ledger = {r.name: r for r in load.load_from_manifest(spark, read_manifest(spark, odd), odd, lake).collect()}
    outcomes = {}
    for r in q.rejections_by_dataset(spark, odd).collect():
        kept = outcomes.setdefault(r.dataset, {True: 0, False: 0})
        kept[r.outcome == "kept"] += r.row_count
    assert ledger.keys() == {r.name for r in read_manifest(spark, odd).collect()}
    for name, row in ledger.items():
        if name in outcomes:
            rejected, valid = outcomes[name][False], outcomes[name][True]
            assert row[1:] == ("landed", valid + rejected, valid, rejected)
        else:
            assert row[1:] == ("failed", None, None, None)
    hourly = read_gold(spark, lake, "rides_per_hour").groupBy().sum("ride_count").first()[0]
    assert hourly == sum(r.valid_trips or 0 for r in ledger.values())


def test_the_manifest_alone_decides_what_takes_part(spark, sf001, scratch):
    lake = Lake(scratch)
    manifest = read_manifest(spark, sf001)
    load.load_from_manifest(spark, manifest, sf001, lake)
    one = manifest.where("name = 'yellow_2024_02'")
    again = load.load_from_manifest(spark, one, sf001, lake).collect()
    assert [r.status for r in again] == ["landed"]
    assert {r.provider for r in read_gold(spark, lake, "provider_summary").collect()} == {"yellow"}


def test_a_load_that_loses_trips_fails_and_leaves_gold_as_it_was(spark, sf001, scratch, monkeypatch):
    lake = Lake(scratch)
    manifest = read_manifest(spark, sf001)
    load.load_from_manifest(spark, manifest.where("feed = 'yellow'"), sf001, lake)
    before, store = gold_rows(spark, lake), jobs.store_partial_sums
    monkeypatch.setattr(jobs, "store_partial_sums", lambda silver, lake: store(silver.where("pickup_hour > 0"), lake))
    with pytest.raises(jobs.ReconciliationError):
        load.load_from_manifest(spark, manifest, sf001, lake)
    assert same(gold_rows(spark, lake), before)
